"""Quality rules: word and line counts, and the share of content lines.

A conditional random field labels the lines of a text as content or
boilerplate from their shape. It learns from documents with a quality label,
whose lines all take the document's label; the lines that only poor documents
hold (listings, shouting, symbol noise) tell the two apart. Half of what it
learns from joins a piece of a good text and one of a poor text, so that it
also finds where the two meet in a page. A text is kept if it passes the fixed
rules and enough of it is content.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelens.llm import crf
from zonelens.llm.text import as_bytes

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
#: Labelled documents the line model is fitted on, lines of a training sequence, and sequences from one text.
TRAINING_DOCUMENTS = 4_000
TRAINING_LINES = 64
TRAINING_PIECES = 8

SYMBOLS = b"#*$%&|<>"
_UPPER, _DIGITS = bytes(range(65, 91)), b"0123456789"
_LETTERS = _UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
FEATURES = 10


def _line_features(line: bytes, repeated: bool) -> tuple[float, ...]:
    """The shape of a line that has a word."""
    words, size = line.split(), len(line)
    letters = size - len(line.translate(None, _LETTERS))
    return (
        1.0,
        letters / size,
        (size - len(line.translate(None, _UPPER))) / (letters or 1),
        (size - len(line.translate(None, _DIGITS))) / size,
        min(1.0, (size - len(line.translate(None, SYMBOLS))) / len(words)),
        min(1.0, line.count(b"!") / len(words)),
        min(2.0, size / len(words) / 8),
        math.log1p(len(words)) / 4,
        float(repeated),
        float(line.rstrip()[-1:] in b".?!:;"),
    )


def _lines(text: bytes) -> tuple[list[tuple[float, ...]], list[int], int]:
    """Features and sizes of the lines with a word, and how many of them repeat an earlier one."""
    seen: set[bytes] = set()
    features, sizes, repeats = [], [], 0
    for line in text.split(b"\n"):
        if line.strip():
            again = line in seen
            repeats += again
            seen.add(line)
            features.append(_line_features(line, again))
            sizes.append(len(line))
    return features, sizes, repeats


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = bytearray(len(words))
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered[at : at + 3] = b"\1\1\1"
    return sum(covered)


def fit_line_model(docs: DataFrame, labels: DataFrame, count: int = TRAINING_DOCUMENTS) -> crf.Field:
    """The line model, from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    It learns from ``count`` labelled documents, chosen by a hash of their
    ids. Without labelled text, it takes every line for content."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = (
        known.groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)
    ).select(F.col("doc_id").alias("labelled"), "quality")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = TRAINING_LINES * TRAINING_PIECES
        for batch in batches:
            rows = [np.array(_lines(text)[0][:most], np.float32).tobytes() for text in as_bytes(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], names=["lines", "quality"])

    texts = docs.where(F.length("text") > 0).select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    pieces: tuple[list[np.ndarray], list[np.ndarray]] = [], []  # of poor and of good texts
    for row in sorted(texts.select("text", "quality").mapInArrow(describe, "lines binary, quality int").collect()):
        lines = np.frombuffer(row["lines"], np.float32).reshape(-1, FEATURES)
        pieces[row["quality"]].extend(lines[at : at + TRAINING_LINES] for at in range(0, len(lines), TRAINING_LINES))
    sequences = [(piece, np.full(len(piece), label)) for label in (0, 1) for piece in pieces[label]]
    half = TRAINING_LINES // 2
    for number in range(max(map(len, pieces)) if all(pieces) else 0):
        parts, order = [own[number % len(own)] for own in pieces], (0, 1) if number % 2 else (1, 0)
        joined = [parts[label][:half] for label in order]
        sequences.append((np.concatenate(joined), np.repeat(order, [*map(len, joined)])))
    return crf.fit(sequences) if sequences else crf.untrained(FEATURES)


def quality(text: Column | str, model: crf.Field) -> Column:
    """A struct of counts of a text column and its ``content_share``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in three-word windows found twice or
    more) and the share of bytes in content lines. All are 0 for a null,
    empty or blank text."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.arrow_udf(", ".join(f"{n} long" for n in names) + ", content_share double")
    def measure(texts: pa.Array) -> pa.Array:
        rows = []
        for text in as_bytes(texts):
            text = text or b""
            words = text.split()
            features, sizes, repeats = _lines(text)
            scores = (np.array(features) @ model.weights).tolist() if features else []
            content = sum(size for size, label in zip(sizes, crf.viterbi(scores, model.moves)) if label)
            rows.append((
                len(words),
                len(b"".join(words).decode("utf-8", "replace")),
                len(text) - len(text.translate(None, SYMBOLS)),
                repeats,
                repeated_words(words),
                content / sum(sizes) if sizes else 0.0,
            ))
        columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in [pa.int64()] * 5 + [pa.float64()]]
        return pa.StructArray.from_arrays(columns, names=[*names, "content_share"])

    return measure(text)


def fails_rules(q: Column) -> Column:
    """Whether a ``quality`` struct breaks a fixed rule: too few words, or too many repeated."""
    return (q["n_words"] < MIN_WORDS) | (q["n_repeat_words"] * 100 > q["n_words"] * MAX_REPEATED_PERCENT)


def is_kept(q: Column, min_content: float = MIN_CONTENT_SHARE) -> Column:
    """Whether a text passes the fixed rules and has enough content."""
    return ~fails_rules(q) & (q["content_share"] >= min_content)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all their columns."""
    return docs.where(is_kept(quality("text", fit_line_model(docs, labels))))
