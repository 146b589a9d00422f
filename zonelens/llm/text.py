"""Words and word shingles of a text, as numpy can work on them.

A word is a run of bytes other than space and the control characters 9 to 13.
Where a caller asks for folded words, only A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: Rows that a task turns into Python objects at once.
ROWS_AT_ONCE = 1_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds few texts and results at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column."""
    return column.cast(pa.large_binary()).to_pylist()


def folded_words(text: bytes | None) -> list[bytes]:
    """Words with A-Z lower-cased; none for a null text."""
    return text.lower().split() if text else []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers 0..n of the hash base and of its inverse, modulo 2^64."""
    if len(_powers[0]) <= n:
        size = 1 << n.bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """One 64-bit hash per shingle of ``width`` folded words, in text order.

    A text with fewer words gives one shingle of all its words; a text
    without words gives none. Hashes come from one running polynomial sum
    over the text, so a shingle costs a subtraction whatever its length."""
    found = folded_words(text)
    if not found:
        return np.empty(0, np.uint64)
    joined = np.frombuffer(b" ".join(found), np.uint8)
    power, inverse = _power_tables(len(joined))
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * power[: len(joined)], out=sums[1:])
    gaps = np.flatnonzero(joined == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(joined)]))
    width = min(width, len(found))
    starts, ends = starts[: len(found) - width + 1], ends[width - 1 :]
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` with the largest ``n``: about ``most``, never more.

    A histogram over steps of a few percent says from which count on; rows of
    one step come together or not at all. ``counts`` is read twice."""
    step = F.floor(F.log2("n") * 16).cast("int")
    fitting, least = 0, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        fitting += row["count"]
        if fitting > most:
            break
        least = row["step"]
    return counts.where(step >= least) if least is not None else counts.limit(0)
