"""Byte-level BPE encoding and decoding of documents with a word lexicon.

The most frequent pre-tokens of the whole corpus are encoded once and
compiled into a shared-suffix transducer (see ``lexicon``). It is sent to
every executor as a file and memory-mapped by the tasks. A task looks each
distinct pre-token up there and merges only unseen ones, by the vocabulary's
own merge rules, so the ids are exact whatever the lexicon holds.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.llm.lexicon import Lexicon, compile_lexicon
from zonelens.llm.text import few_rows, most_frequent
from zonelens.llm.tokens import byte_spelling, merger, pre_token_counts, pre_tokens, tokenizer
from zonelens.plans.catalog import staged

LEXICON_WORDS = 65_536
#: Characters of text whose words are looked up in one go.
LOOKED_UP_TOGETHER = 500_000
#: Distinct pre-tokens whose ids a task remembers before it starts afresh.
REMEMBERED = 100_000


def frequent_pre_tokens(docs: DataFrame, count: int = LEXICON_WORDS) -> list[str]:
    """The most frequent pre-tokens of all texts that occur twice or more: about ``count``, never more."""
    with staged(pre_token_counts(docs).where("n > 1"), "pre_tokens") as repeated:
        return [row["part"] for row in most_frequent(repeated, count).collect()]


def share_lexicon(spark: SparkSession, words: list[str], vocabulary: str) -> str:
    """Compile the words' transducer and send it to all executors; gives its file name."""
    encoded = tokenizer(vocabulary).encode_batch(words, add_special_tokens=False)
    flat = compile_lexicon([(word.encode(), e.ids) for word, e in zip(words, encoded)])
    folder = tempfile.mkdtemp(prefix="lexicon-")  # Spark serves the file from here to late executors too
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    np.save(f"{folder}/{name}", flat)
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def _grouped(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, in groups of about ``LOOKED_UP_TOGETHER`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= LOOKED_UP_TOGETHER:
            yield group
            group, size = [], 0
    yield group


def encode(docs: DataFrame, vocabulary: str, words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id`` and the ``ids`` (array of int) of every row's text.

    The ids are those of the tokenizers library without added special tokens.
    A null or empty text gives an empty array; repeated rows and null doc_ids
    are kept as they are."""
    name = share_lexicon(docs.sparkSession, frequent_pre_tokens(docs, words), vocabulary)

    def ids_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, merge = Lexicon(np.load(SparkFiles.get(name), mmap_mode="r")), merger(vocabulary).ids
        ids: dict[str, bytes] = {}  # four bytes each
        for batch in few_rows(batches):
            encoded = []
            for texts in _grouped(batch.column("text").to_pylist()):
                split = [pre_tokens(text) if text else [] for text in texts]
                parts = dict.fromkeys(chain.from_iterable(split))
                unseen = [p for p in parts if p not in ids]
                if len(ids) + len(unseen) > REMEMBERED:
                    ids.clear()
                    unseen = list(parts)
                for part, rank in zip(unseen, lexicon.find([p.encode() for p in unseen]).tolist()):
                    ids[part] = array("i", merge(part) if rank < 0 else lexicon.ids_at(rank).tolist()).tobytes()
                encoded += [b"".join(map(ids.__getitem__, own)) for own in split]
            ends = np.cumsum([0, *map(len, encoded)]) // 4
            arrays = pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32))
            )
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), arrays], names=["doc_id", "ids"])

    # Not a column function: Spark would run it again for every use of the ids.
    return docs.select("doc_id", "text").mapInArrow(ids_of, "doc_id long, ids array<int>")


@lru_cache(maxsize=2)
def _bytes_by_id(vocabulary: str) -> list[bytes]:
    """What each id stands for."""
    byte_of = {c: b for b, c in enumerate(byte_spelling())}
    entries = tokenizer(vocabulary).get_vocab(with_added_tokens=True)
    table = [b""] * (max(entries.values()) + 1)
    for spelled, i in entries.items():
        known = all(c in byte_of for c in spelled)
        table[i] = bytes(byte_of[c] for c in spelled) if known else spelled.encode()
    return table


def decode(ids: Column | str, vocabulary: str) -> Column:
    """The text that an array of ids stands for; null for null.

    Bytes that aren't UTF-8 become U+FFFD, as in the tokenizers library."""

    table = _bytes_by_id(vocabulary)  # goes to the tasks, which then need no tokenizer

    @F.arrow_udf("string")
    def text_of(arrays: pa.Array) -> pa.Array:
        ends, flat = arrays.offsets.to_numpy(), arrays.values.to_numpy(zero_copy_only=False)
        texts = [
            b"".join(map(table.__getitem__, flat[a:b].tolist())).decode("utf-8", "replace")
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())
        ]
        return pa.array(texts, pa.string(), mask=arrays.is_null().to_numpy(zero_copy_only=False))

    return text_of(ids)
