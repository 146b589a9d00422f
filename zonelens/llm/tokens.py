"""Token counts of documents under a byte-level BPE vocabulary file.

The text is cut where white space follows a visible character: no token of a
byte-level vocabulary crosses such a place, so every pre-token (a word with
the white space before it) has the same number of pieces wherever it occurs.
The pieces of each distinct pre-token are therefore counted once for the whole
corpus and multiplied by the pre-token frequencies of the documents; no ids of
a text are ever held. The most frequent pre-tokens are joined within the tasks,
so that only the rare ones are shuffled, once. Very long ones aren't moved:
their pieces are counted where they are met.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zonelens.llm.text import few_rows, most_frequent
from zonelens.plans.catalog import Scratch

VOCABULARY = "byte_bpe_50k.json"
#: Distinct pre-tokens a task remembers before it starts afresh.
REMEMBERED = 400_000
#: Pre-tokens whose sizes every task gets, and the greatest length of those sent or shuffled.
SENT, SENT_LENGTH = 65_536, 256

# The separators U+001C to U+001F are white space to Python, not to vocabularies.
_PARTS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")


def vocabulary_text(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file's text, from ``folder`` or ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def tokenizer(vocabulary: str) -> Tokenizer:
    """The tokenizer of a vocabulary text, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
    loaded = Tokenizer.from_str(vocabulary)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def pre_tokens(text: str) -> list[str]:
    """The text in parts that are encoded independently; joined, they give it back."""
    return _PARTS.findall(text)


def byte_spelling() -> list[str]:
    """How vocabulary files spell each byte: as itself if it is a printable
    character, else as the next free code point from 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in plain else next(free)) for b in range(256)]


class Merger:
    """Token ids of single pre-tokens, by the vocabulary's merge rules.

    tiktoken merges a short part several times faster than the tokenizers
    library, by the same rules: the pair whose token has the lowest id comes
    first. Parts with characters beyond common Latin ones, whose classes
    differ between Unicode versions, and special tokens go to the library, as
    does everything if the vocabulary's ids don't follow its merge rules."""

    _UNUSUAL = r"[^\t-\r -~\u00a1-\u024f]"
    _SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, vocabulary: str):
        self.library = tokenizer(vocabulary)
        special = [re.escape(t.content) for t in self.library.get_added_tokens_decoder().values()]
        self.for_library = re.compile("|".join([self._UNUSUAL, *special])).search
        model = json.loads(vocabulary)["model"]
        rules = [rule.replace(" ", "") if isinstance(rule, str) else "".join(rule) for rule in model["merges"]]
        self.in_order = [model["vocab"][made] for made in rules] == list(range(256, 256 + len(rules)))
        if self.in_order:
            byte_of = {c: b for b, c in enumerate(byte_spelling())}
            ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["vocab"].items() if i < 256 + len(rules)}
            self.merge = tiktoken.Encoding(
                "merge rules", pat_str=self._SPLIT, mergeable_ranks=ranks, special_tokens={}
            ).encode_ordinary

    def ids(self, part: str) -> list[int]:
        if self.in_order and not self.for_library(part):
            return self.merge(part)
        return self.library.encode(part, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def merger(vocabulary: str) -> Merger:
    return Merger(vocabulary)


@lru_cache(maxsize=64)
def _long_pieces(vocabulary: str, part: str) -> int:
    return len(merger(vocabulary).ids(part))


def pre_token_counts(docs: DataFrame, least: int = 1) -> DataFrame:
    """``part, n``: the distinct pre-tokens of all texts and how often they occur.

    With ``least`` above 1, tasks leave out what they have met less often, which
    saves most of the shuffle where only frequent pre-tokens matter."""

    def counted(counts: Counter[str]) -> pa.RecordBatch:
        found = {part: n for part, n in counts.items() if n >= least}
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["part", "n"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(pre_tokens(text) if text else ())
            if len(counts) > REMEMBERED:
                yield counted(counts)
                counts.clear()
        yield counted(counts)

    return docs.select("text").mapInArrow(tally, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024, sent: int = SENT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row.

    Counts are those of the tokenizers library without added special tokens,
    whatever the number of pre-tokens ``sent`` to all tasks. A null or empty
    text has no bytes and no tokens; repeated rows and null doc_ids are kept
    as they are; an empty table gives an empty result."""
    scratch = Scratch(docs.sparkSession, "token_counts")

    @F.arrow_udf("long")
    def pieces(parts: pa.Array) -> pa.Array:
        return pa.array(map(len, map(merger(vocabulary).ids, parts.to_pylist())), pa.int64())

    repeated = scratch.keep(pre_token_counts(docs, least=2).where(F.length("part") <= SENT_LENGTH))
    known = {row["part"]: row["pieces"] for row in most_frequent(repeated, sent).select("part", pieces("part").alias("pieces")).collect()}
    scratch.drop(repeated)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row with the pieces of its frequent and very long pre-tokens, and how often it has each rare one."""
        for batch in few_rows(batches):
            counted, ends, parts, times = [], [0], [], []
            for text in batch.column("text").to_pylist():
                own = Counter(pre_tokens(text)) if text else {}
                rare = [part for part in own if part not in known and len(part) <= SENT_LENGTH]
                parts += rare
                times += map(own.pop, rare)
                ends.append(len(parts))
                counted.append(sum(n * (known.get(part) or _long_pieces(vocabulary, part)) for part, n in own.items()))
            pairs = pa.StructArray.from_arrays([pa.array(parts, pa.string()), pa.array(times, pa.int64())], names=["part", "n"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(counted, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)],
                names=["row", "doc_id", "n_bytes", "counted", "rare"])

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    # Rows are numbered before they are stored, so the numbers hold for every later use.
    rows = scratch.keep(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", n_bytes, "text").mapInArrow(
        split, "row long, doc_id long, n_bytes long, counted long, rare array<struct<part: string, n: long>>"))

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many pieces a row has of each pre-token; equal pre-tokens follow each other."""
        merge, last, size = merger(vocabulary).ids, None, 0
        for batch in batches:
            sizes = []
            for part in batch.column("part").to_pylist():
                if part != last:
                    last, size = part, len(merge(part))
                sizes.append(size)
            pieces_of_row = pc.multiply(batch.column("n"), pa.array(sizes, pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pieces_of_row], names=["row", "pieces"])

    # One shuffle brings equal pre-tokens together; a join of their sizes would take two more.
    rare = rows.select("row", F.inline("rare")).repartition("part").sortWithinPartitions("part")
    rest = rare.mapInArrow(sized, "row long, pieces long").groupBy("row").agg(F.sum("pieces").alias("rest"))
    n_tokens = F.col("counted") + F.coalesce("rest", F.lit(0))
    return rows.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))
