"""Benchmark items inside documents: a MinHash containment search by item size.

An item is found when at least ``threshold`` of its distinct five-word
shingles occur in a document. A whole long document has next to no Jaccard
similarity with a short item, so items are partitioned by size and each size
class is searched in windows of a matching length: an item that lies in a
document then makes up a fair share of some window, and one of the window's
``HASHES`` minima equals the item's with near certainty. Every candidate is
verified on the exact shingle sets of the whole document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelens.llm.text import as_bytes, mix, shingle_hashes

HASHES = 48
BLOCK = 8
ITEM_BYTES_PER_PASS = 16 << 20

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_LAST = np.uint64(2**64 - 1)

FOUND = "doc_id long, item_id long, item_shingles long, shared_shingles long, containment double"


class _SizeClass:
    """Items whose shingles fit windows of ``blocks`` blocks, by minimum.

    A bit table over the leading bits of the items' minima passes over nearly
    all windows; the rest are looked up in the sorted minima."""

    def __init__(self, blocks: int, members: list[int], sets: list[tuple[int, np.ndarray]]):
        self.blocks = blocks
        minima = np.stack([(sets[i][1] * _FACTORS[:, None]).min(axis=1) for i in members], axis=1)
        order = np.argsort(minima, axis=1)
        self.minima = np.take_along_axis(minima, order, axis=1)
        self.items = np.array(members)[order]
        self.shift = np.uint64(64 - (len(members).bit_length() + 6))
        self.present = np.zeros((HASHES, 1 << (len(members).bit_length() + 6)), bool)
        for row, values in zip(self.present, self.minima):
            row[values >> self.shift] = True

    def matches(self, h: int, windows: np.ndarray) -> Iterator[tuple[int, int]]:
        """(window, item) where both have the same minimum under hash ``h``."""
        at = np.flatnonzero(self.present[h][windows >> self.shift])
        first = np.searchsorted(self.minima[h], windows[at], "left")
        last = np.searchsorted(self.minima[h], windows[at], "right")
        for i in np.flatnonzero(last > first):
            for item in self.items[h, first[i] : last[i]]:
                yield at[i], int(item)


class ItemIndex:
    """Items partitioned by size, with their minima under each hash function."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.sets = [(item_id, np.unique(shingle_hashes(text))) for item_id, text in items]
        by_size = defaultdict(list)
        for i, (_, shingles) in enumerate(self.sets):
            if len(shingles):
                blocks = 1 << max(0, int(np.ceil(np.log2(len(shingles) / BLOCK))))
                by_size[blocks].append(i)
        self.classes = [_SizeClass(blocks, members, self.sets) for blocks, members in sorted(by_size.items())]

    def search(self, texts: list[bytes | None]) -> Iterator[tuple[int, int, int]]:
        """(text index, item index, shared shingles) of each candidate item."""
        shingles = [shingle_hashes(t) for t in texts]
        counts = np.array([-(-len(s) // BLOCK) for s in shingles], np.int64)
        ends = np.cumsum(counts)
        # A text's last shingle pads its last block, so blocks never straddle texts.
        padded = np.concatenate(
            [np.pad(s, (0, -len(s) % BLOCK), mode="edge") for s in shingles if len(s)] or [np.empty(0, np.uint64)]
        )
        blocks = np.ascontiguousarray(padded.reshape(-1, BLOCK).T)
        owner = np.repeat(np.arange(len(texts)), counts)
        candidates = set()
        for h, factor in enumerate(_FACTORS):
            minima, width = (blocks * factor).min(axis=0) if blocks.size else np.empty(0, np.uint64), 1
            for sizes in self.classes:
                while width < sizes.blocks:  # minima over twice as many blocks, up to the text's end
                    ahead = np.full_like(minima, _LAST)
                    ahead[:-width] = np.where(owner[width:] == owner[:-width], minima[width:], _LAST)
                    minima, width = np.minimum(minima, ahead), width * 2
                candidates.update((int(owner[at]), item) for at, item in sizes.matches(h, minima))
        of_text = defaultdict(list)
        for text, item in candidates:
            of_text[text].append(item)
        for text, found in sorted(of_text.items()):
            own = np.unique(shingles[text])
            for item in sorted(found):
                yield text, item, int(np.isin(self.sets[item][1], own, assume_unique=True).sum())


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The distinct items in blocks for one pass each; one empty block if there are none."""
    texts = items.where(F.octet_length("text") > 0).select("item_id", F.col("text").cast("binary").alias("text"))
    block, size = [], 0
    for row in texts.distinct().orderBy("item_id", "text").toLocalIterator():
        block.append((row["item_id"], bytes(row["text"])))
        size += len(row["text"])
        if size >= ITEM_BYTES_PER_PASS:
            yield block
            block, size = [], 0
    yield block


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document holds the item.

    ``items`` has ``item_id`` and ``text``. Comparison folds A-Z; a text of
    fewer than five words counts as one shingle, so such an item is found
    only in a document of exactly these words. Null and empty texts match
    nothing, on either side. Rows repeated in a table give one pair; a null
    id stays null in the pair. Without items or documents the result is
    empty. Items travel to the tasks in blocks of at most
    ``ITEM_BYTES_PER_PASS`` bytes of text, with one pass over the documents
    for each block, so any number of items can be searched."""
    out = None
    for block in _blocks(items):
        found = _find_block(docs, block, threshold)
        out = found if out is None else out.unionByName(found)
    return out.distinct()


def _find_block(docs: DataFrame, items: list[tuple[int, bytes]], threshold: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items)
        for batch in batches:
            ids, rows = batch.column("doc_id"), []
            for text, item, shared in index.search(as_bytes(batch.column("text"))):
                item_id, shingles = index.sets[item]
                if shared >= threshold * len(shingles):
                    rows.append((ids[text].as_py(), item_id, len(shingles), shared, shared / len(shingles)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                    [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()])],
                names=["doc_id", "item_id", "item_shingles", "shared_shingles", "containment"],
            )

    return docs.select("doc_id", "text").mapInArrow(search, FOUND)


def _holds_item(items: list[tuple[int, bytes]], threshold: float) -> Column:
    """Whether the row's own text holds any of the items."""

    @F.arrow_udf("boolean")
    def holds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(items)
        for texts in batches:
            held = np.zeros(len(texts), bool)
            for text, item, shared in index.search(as_bytes(texts)):
                held[text] |= shared >= threshold * len(index.sets[item][1])
            yield pa.array(held)

    return holds("text")


def drop_contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the rows whose text holds an item; columns stay as they are.

    Every row is judged by its own text, whatever its doc_id."""
    for block in _blocks(items):
        docs = docs.where(~_holds_item(block, threshold))
    return docs
