"""Byte-balanced shards of indivisible groups, by Karmarkar-Karp differencing.

Equal texts form a group that must stay in one shard. Groups larger than one
cell's fair share are units of their own (there can be no more of them than
cells); all others fall into a fixed number of hash cells, so the list of
units has a fixed bound whatever the size of the corpus. The differencing
then runs over the units' sizes: every unit starts as a partial partition with
one filled shard, and the two partial partitions with the largest spread are
combined in opposite order until one is left.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

CELLS = 16_384
SLOT_CELLS = 1_024
ROW_OVERHEAD = 8


def differencing(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, balanced by Karmarkar-Karp differencing.

    A partial partition holds its shard sums in falling order, less the
    smallest of them, and beside each the units placed there (as a tree of
    pairs, so that combining costs the same at every size)."""
    heap = []
    for unit, size in enumerate(sizes):
        heap.append((-size, unit, [size] + [0] * (shards - 1), [unit] + [None] * (shards - 1)))
    heapq.heapify(heap)
    serial = len(sizes)
    while len(heap) > 1:
        _, _, sums, units = heapq.heappop(heap)
        _, _, other_sums, other_units = heapq.heappop(heap)
        merged = sorted(
            ((a + b, i) for i, (a, b) in enumerate(zip(sums, reversed(other_sums)))), reverse=True
        )
        low = merged[-1][0]
        placed = []
        for _, i in merged:
            a, b = units[i], other_units[shards - 1 - i]
            placed.append(b if a is None else a if b is None else (a, b))
        heapq.heappush(heap, (low - merged[0][0], serial, [s - low for s, _ in merged], placed))
        serial += 1
    shard_of = [0] * len(sizes)
    for shard, tree in enumerate(heap[0][3] if heap else []):
        todo = [tree]
        while todo:
            node = todo.pop()
            if isinstance(node, tuple):
                todo += node
            elif node is not None:
                shard_of[node] = shard
    return shard_of


def assign_shards(docs: DataFrame, shards: int = 24, cells: int = CELLS) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` per row.

    ``size`` is the text's UTF-8 length plus 8. ``slot`` numbers the rows of
    a shard from 0 without gaps. A null text counts as no bytes (size 8,
    checksum 0) and groups with the empty text; repeated rows each get a
    slot; null doc_ids are placed like others; an empty table gives no rows.
    ``law`` is ``bytes``: sizes are balanced, so ``grown_shard`` is null."""
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id"),
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("group"),
    )
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    total = groups.agg(F.sum("size")).first()[0] or 0
    cell = F.pmod(F.xxhash64("group"), F.lit(cells)).cast("int")
    large = F.col("size") > total / cells  # at most `cells` groups can be
    units = (
        groups.groupBy(F.when(large, F.col("group")).alias("group"), F.when(~large, cell).alias("cell"))
        .agg(F.sum("size").alias("size"))
        .orderBy(F.desc("size"), "cell", "group")
        .collect()
    )
    placed = list(zip(units, differencing([u["size"] for u in units], shards)))
    cell_shard = {u["cell"]: s for u, s in placed if u["group"] is None}
    small = spark.createDataFrame(list(cell_shard.items()), "cell int, cell_shard int")
    big = spark.createDataFrame([(u["group"], s) for u, s in placed if u["group"] is not None],
                                "group binary, group_shard int")
    sharded = (
        rows.join(F.broadcast(big), "group", "left")
        .withColumn("cell", cell)
        .join(F.broadcast(small), "cell", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("group_shard", "cell_shard").alias("shard"))
    )
    return with_slots(sharded).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def with_slots(sharded: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 in a ``slot`` column.

    Rows are numbered inside small parts of a shard, and each part starts
    where the parts before it end, so no task holds a whole shard."""
    part: Column = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_CELLS)).cast("int")
    parts = sharded.withColumn("part", part)
    starts = parts.groupBy("shard", "part").count().select(
        "shard", "part",
        (F.sum("count").over(W.partitionBy("shard").orderBy("part")) - F.col("count")).alias("start"),
    )
    place = F.row_number().over(W.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return (
        parts.withColumn("place", place)
        .join(F.broadcast(starts), ["shard", "part"])
        .withColumn("slot", F.col("start") + F.col("place") - 1)
        .drop("part", "place", "start")
    )
