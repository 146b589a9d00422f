"""Language identification by rank order of character n-grams.

A language's profile is its most frequent n-grams of one to three letters over
all learning texts, in order of frequency. A document's own most frequent
n-grams are compared with each profile: every n-gram counts by how far its
rank is out of place, or the full profile length if the profile lacks it. The
language with the smallest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

PROFILE_SIZE = 400
UNKNOWN = "und"
_BITS = np.int64(21)  # hold a code point
_BLANK = 0x110000  # the first number that is none
_BLOCK = 400_000  # characters whose n-grams are held at a time


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _grams(text: str) -> Iterator[np.ndarray]:
    """Codes of all n-grams of a text in lower case, block by block. Each run of
    other characters between letters counts as one blank, as do the text's edges."""
    whole = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    at = 0
    while at < len(whole):
        block = whole[at : at + _BLOCK]
        if at + _BLOCK < len(whole):  # no n-gram reaches past a blank, so cut there
            others = np.flatnonzero(~_letters()[block])
            if len(others):
                block = block[: others[-1] + 1]
            else:
                longer = ~_letters()[whole[at + _BLOCK :]]
                block = whole[at : at + _BLOCK + (int(longer.argmax()) + 1 if longer.any() else len(longer))]
        at += len(block)
        points = np.concatenate(([_BLANK], np.where(_letters()[block], block, _BLANK), [_BLANK])).astype(np.int64)
        letter = points != _BLANK
        kept = letter | np.concatenate(([True], letter[:-1]))
        points, letter = points[kept], letter[kept]
        if letter.any():
            two = points[:-1] << _BITS | points[1:]
            three = two[:-1] << _BITS | points[2:]
            yield np.concatenate((points[letter], two, three[letter[1:-1]]))


def _counted(blocks: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes and their counts, over any number of blocks."""
    codes, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    waiting, size = [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        own, times = np.unique(np.concatenate(waiting), return_counts=True)
        if not len(codes):
            return own, times
        every, place = np.unique(np.concatenate((codes, own)), return_inverse=True)
        return every, np.bincount(place, np.concatenate((counts, times))).astype(np.int64)

    for block in blocks:
        waiting.append(block)
        size += len(block)
        if size >= 3 * _BLOCK:
            codes, counts = merged()
            waiting, size = [], 0
    return merged() if waiting else (codes, counts)


def _ranked(text: str | None, size: int) -> np.ndarray:
    grams, counts = _counted(_grams(text or ""))
    return grams[np.argsort(-counts, kind="stable")[:size]]


def language_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language in ``lang``, ties by code.

    Rows with a null text or language teach nothing."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[int]] = {}
            for row, lang in enumerate(batch.column(1).to_pylist()):
                by_lang.setdefault(lang, []).append(row)
            for lang, rows in by_lang.items():
                texts = batch.column(0)
                codes, counts = _counted(chain.from_iterable(_grams(texts[row].as_py()) for row in rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang, pa.string()), len(codes)), pa.array(codes), pa.array(counts)],
                    names=["lang", "gram", "n"],
                )

    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    counts = known.mapInArrow(tally, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def predict_language(text: Column | str, profiles: dict[str, list[int]]) -> Column:
    """``struct(lang, score)`` of a text column.

    The score is the share of the largest possible distance that the winner
    stays below, 0 to 1; ties go to the first language by name. A text that is
    null or has no letter is ``und`` with score 0, as is every text when
    nothing was learned."""
    names = sorted(profiles)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        size = max(map(len, profiles.values()), default=0)
        grams = np.unique(np.concatenate([np.array(p, np.int64) for p in profiles.values()] or [np.empty(0, np.int64)]))
        rank = np.full((len(names), len(grams) + 1), -1, np.int64)  # the last column: in no profile
        for row, name in zip(rank, names):
            row[np.searchsorted(grams, profiles[name])] = np.arange(len(profiles[name]))
        langs, scores = [], []
        for text in texts:
            own = _ranked(text.as_py(), size)
            if not len(own):
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            at[grams[at] != own] = len(grams)
            theirs = rank[:, at]
            distance = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(own)))).sum(axis=1)
            best = int(np.argmin(distance))
            langs.append(names[best])
            scores.append(1 - float(distance[best]) / (size * len(own)))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang", "score"])

    return predict(text)
