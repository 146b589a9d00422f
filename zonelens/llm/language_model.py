"""Log probabilities of whole documents, by word counts and by a recurrent network.

Word counts cover every learning text. The network (see ``gru``) predicts the
frequent words one by one and the others by class; within a class, a rare word
has its share of the class's counts, so the score is the probability of the
text itself. After a start on a bounded set of texts, every task trains the
network on all learning texts of its partition, and the results are averaged.

The counts of the most frequent words travel to all tasks; other words, of
which there may be any number, meet their counts in a join.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from zonelens.llm import gru
from zonelens.llm.text import as_bytes, folded_words, most_frequent
from zonelens.plans.catalog import work_dir

#: Words whose counts every task holds.
KNOWN_WORDS = 65_536
#: Texts the network starts on, before all others.
FIRST_TEXTS, FIRST_PASSES = 2_000, 5
FIRST_RATE, RATE = 5e-3, 2e-3
#: What word counts alone add to the network's probabilities; new words need it.
COUNT_SHARE = 0.1
#: Distinct words a task remembers before it starts afresh.
REMEMBERED = 400_000

_END = b"\n"  # closes every text; no word can be equal to it
_WORD_ROW = "word binary, class int, n long"


def _tokens(text: bytes | None) -> list[bytes]:
    return [*folded_words(text), _END]


def _class(word: bytes) -> int:
    """The class of a rare word, from its ending."""
    return zlib.crc32(word[-3:]) % gru.RARE_CLASSES


class Totals(NamedTuple):
    """Sums over a set of words."""

    tokens: int
    distinct: int

    @property
    def mass(self) -> float:
        """What a word's count plus one half is measured against; one unseen word is in it."""
        return self.tokens + 0.5 * (self.distinct + 1)


class Counts(NamedTuple):
    table: DataFrame  # word, class, n
    known: dict[bytes, int]  # the most frequent words, in order
    all: Totals
    rare: list[Totals]  # of each class, without the network's own words


def count_words(texts: DataFrame) -> Counts:
    """Token counts over all ``texts`` (their end included)."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in as_bytes(batch.column(0)):
                counts.update(_tokens(text))
            if len(counts) > REMEMBERED:
                yield _word_rows(counts)
                counts.clear()
        yield _word_rows(counts)

    path = work_dir(texts.sparkSession, "word_counts")
    parts = texts.select("text").mapInArrow(tally, _WORD_ROW)
    parts.groupBy("word", "class").agg(F.sum("n").alias("n")).write.parquet(path)
    table = texts.sparkSession.read.parquet(path)
    top = most_frequent(table.where(F.col("word") != F.lit(_END)), KNOWN_WORDS - 1).collect()
    top += table.where(F.col("word") == F.lit(_END)).collect()  # however frequent other words are
    known = {bytes(row["word"]): row["n"] for row in sorted(top, key=lambda r: (-r["n"], r["word"]))}
    sums = {row["class"]: Totals(row["tokens"], row["distinct"]) for row in table.groupBy("class").agg(
        F.sum("n").alias("tokens"), F.count("*").alias("distinct")).collect()}
    rare = [sums.get(c, Totals(0, 0)) for c in range(gru.RARE_CLASSES)]
    everything = Totals(sum(t.tokens for t in rare), sum(t.distinct for t in rare))
    for word in list(known)[: gru.FREQUENT]:
        c = _class(word)
        rare[c] = Totals(rare[c].tokens - known[word], rare[c].distinct - 1)
    return Counts(table, known, everything, rare)


def _word_rows(counts: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(counts.keys(), pa.binary()), pa.array(map(_class, counts), pa.int32()),
         pa.array(counts.values(), pa.int64())],
        names=["word", "class", "n"],
    )


class _Places(dict):
    """A word's place: in the list of known words, or behind it by class."""

    def __init__(self, known: list[bytes]):
        super().__init__()
        self.known = known
        self._restart()
        place = np.arange(len(known) + gru.RARE_CLASSES)
        classes = np.concatenate(([_class(word) for word in known], np.arange(gru.RARE_CLASSES))).astype(int)
        own = (place < gru.FREQUENT) & (place < len(known))
        #: The network's symbol at each place.
        self.symbols = np.where(own, place, gru.FREQUENT + classes).astype(np.int32)

    def _restart(self) -> None:
        self.clear()
        self.update((word, i) for i, word in enumerate(self.known))

    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self.known) + _class(word)
        return place

    def of(self, text: bytes | None) -> np.ndarray:
        if len(self) > REMEMBERED:
            self._restart()
        tokens = _tokens(text)
        return np.fromiter(map(self.__getitem__, tokens), np.int32, len(tokens))


def _train(texts: DataFrame, start: np.ndarray, known: list[bytes], rate: float, passes: int = 1) -> np.ndarray:
    """Train on all ``texts``: each partition trains from ``start``, and
    the results are averaged by their number of tokens."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, places = gru.Learner(start, rate), _Places(known)
        for batch in batches:
            encoded = [places.symbols[places.of(text)] for text in as_bytes(batch.column(0))]
            for _ in range(passes):
                learner.learn(encoded)
        if learner.tokens:
            yield pa.RecordBatch.from_pydict({"tokens": [learner.tokens], "weights": [learner.flat.tobytes()]})

    def add(total: tuple, other: tuple) -> tuple:
        return total[0] + other[0], total[1] + other[1]

    trained = texts.select("text").mapInArrow(learn, "tokens long, weights binary").rdd.map(
        lambda row: (row["tokens"], row["tokens"] * np.frombuffer(row["weights"], np.float32).astype(np.float64))
    )
    tokens, weights = trained.treeAggregate((0, 0.0), add, add, depth=2)
    return (weights / tokens).astype(np.float32) if tokens else start


def symbol_counts(counts: Counts) -> np.ndarray:
    """How often each of the network's symbols occurs."""
    own = list(counts.known.values())[: gru.FREQUENT]
    return np.array([*own, *[0] * (gru.FREQUENT - len(own)), *(t.tokens for t in counts.rare)], float)


def train_network(texts: DataFrame, counts: Counts) -> np.ndarray:
    """The network's parameters, learned from all ``texts``."""
    known = list(counts.known)
    # Ids are chosen before their texts are fetched, so that one task gets only the texts it needs.
    chosen = texts.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIRST_TEXTS)
    first = texts.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").repartition(1)
    start = _train(first, gru.starting_point(symbol_counts(counts)), known, FIRST_RATE, FIRST_PASSES)
    return _train(texts, start, known, RATE)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` per row.

    Learns from the rows where ``held_out`` (a column of ``docs``) is false
    and scores all. Both scores are log10 probabilities of the whole text and
    its end: ``base_score`` by smoothed word counts, ``score`` by the network.
    A null text counts as empty; repeated rows and null doc_ids are kept."""
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    learning = rows.where(~F.col("held_out"))
    counts = count_words(learning)
    weights = train_network(learning, counts)
    known, total, rare = counts.known, math.log10(counts.all.mass), [math.log10(t.mass) for t in counts.rare]
    prior = symbol_counts(counts)
    prior[gru.FREQUENT :] += [0.5 * (t.distinct + 1) for t in counts.rare]
    prior /= prior.sum()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, others = _Places(list(known)), np.zeros(gru.RARE_CLASSES)
        amounts = np.log10(np.array(list(known.values())) + 0.5)
        own = np.arange(len(known)) < gru.FREQUENT
        by_count = np.concatenate((amounts - total, others))
        in_class = np.concatenate((np.where(own, 0, amounts - [rare[_class(word)] for word in known]), others))
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            found = [places.of(text) for text in texts]
            network = gru.log_likelihoods(weights, [places.symbols[f] for f in found], prior, COUNT_SHARE)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("held_out"),
                    pa.array([zlib.crc32(text or b"") for text in texts], pa.int64()),
                    pa.array(map(len, found), pa.int64()),
                    pa.array([int((f < len(known)).sum()) for f in found], pa.int64()),
                    pa.array([float(by_count[f].sum()) for f in found], pa.float64()),
                    pa.array([float(n / math.log(10) + in_class[f].sum()) for n, f in zip(network, found)], pa.float64()),
                ],
                names=["doc_id", "held_out", "crc", "n_tokens", "n_known", "base_score", "score"],
            )

    def other_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column("text"))
            words = [{word: n for word, n in Counter(folded_words(text)).items() if word not in known} for text in texts]
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            crcs = np.fromiter((zlib.crc32(text or b"") for text in texts), np.int64, len(texts))
            every = list(chain.from_iterable(words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(texts)), sizes))),
                    pa.array(np.repeat(crcs, sizes)),
                    pa.array(every, pa.binary()),
                    pa.array(map(_class, every), pa.int32()),
                    pa.array(chain.from_iterable(w.values() for w in words), pa.int64()),
                ],
                names=["doc_id", "crc", "word", "class", "times"],
            )

    scored = rows.mapInArrow(
        score, "doc_id long, held_out boolean, crc long, n_tokens long, n_known long, base_score double, score double"
    )
    others = rows.select("doc_id", "text").mapInArrow(
        other_words, "doc_id long, crc long, word binary, class int, times long"
    )
    times, n = F.col("times"), F.coalesce("n", F.lit(0))
    class_total = F.element_at(F.array(*map(F.lit, rare)), F.col("class") + 1)
    tail = (
        others.join(counts.table.select("word", "n"), "word", "left")
        .groupBy("doc_id", "crc").agg(
            F.sum(F.when(n > 0, times).otherwise(0)).alias("more_known"),
            F.sum(times * (F.log10(n + 0.5) - total)).alias("more_base"),
            F.sum(times * (F.log10(n + 0.5) - class_total)).alias("more_score"),
        )
        .withColumnsRenamed({"doc_id": "tail_id", "crc": "tail_crc"})
    )
    # Repeated rows add up in the tail, so each takes its share of it.
    copies = F.count("*").over(W.partitionBy("doc_id", "crc"))
    return scored.withColumn("copies", copies).join(
        tail, F.col("doc_id").eqNullSafe(F.col("tail_id")) & (F.col("crc") == F.col("tail_crc")), "left"
    ).select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce(F.col("more_known") / F.col("copies"), F.lit(0)).cast("long")).alias("n_known"),
        F.lit(counts.all.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce(F.col("more_base") / F.col("copies"), F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce(F.col("more_score") / F.col("copies"), F.lit(0.0))).alias("score"),
    )
