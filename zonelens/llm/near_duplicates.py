"""Near-duplicate documents by an LSH forest, confirmed on full shingle sets.

Texts with the same set of five-word shingles are one node. Every node has a
signature of MinHash values in each of several trees; a tree is the sorted
order of its signatures. Candidates are neighbours in a tree with a common
prefix. In a sparse region the shortest prefix is enough; where more nodes
share it, it is lengthened until only a few do, so candidates stay linear in
the number of nodes. Candidates whose set sizes or whole signatures rule out
the wanted similarity are dropped before any shingle set is moved.

A dense region can hide a similar pair behind closer neighbours. Its nodes are
therefore compared once more, exactly, across the components found so far: two
sets similar enough must share one of their rarest shingles (prefix filter).
That goes in rounds. Each holder of a shingle first meets only the next few of
other components; what links is merged before holders further away meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from zonelens.llm.components import components
from zonelens.llm.text import as_bytes, few_rows, mix, shingle_hashes
from zonelens.plans.catalog import Scratch

TREES = 20
DEPTH = 10
NEIGHBOURS = 4
#: How likely a pair of just the wanted similarity may lack a common prefix in every tree.
MISSED = 1e-6
#: Standard deviations by which two signatures may agree less than expected of similar sets.
DEVIATIONS = 7
#: Holders of a shingle that meet in the first round; each further round covers so many times more.
FIRST_HOLDERS = 8

_FACTORS = (mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_CHUNK = 4_096
_KEY_BYTES = 1 + 4 * DEPTH


def _node(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _signature(shingles: np.ndarray) -> bytes:
    """The minima under every hash function, so that byte order is number order."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for at in range(0, len(low), _CHUNK):
        np.minimum(minima, (_FACTORS[:, None] * low[at : at + _CHUNK]).min(axis=1), out=minima)
    return minima.astype(">u4").tobytes()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        sets = [np.unique(shingle_hashes(t)) for t in as_bytes(batch.column("text"))]
        signatures = [_signature(s) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("_row_key"),
                pa.array(map(len, sets), pa.int64()),
                pa.array([_node(s) if len(s) else None for s in sets], pa.binary()),
                pa.array(signatures, pa.binary()),
                pa.array([s and s[3::4] for s in signatures], pa.binary()),  # enough to count equal minima
            ],
            names=["doc_id", "_row_key", "n_shingles", "node", "signature", "brief"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        sets = [np.unique(shingle_hashes(t)).view(np.int64) for t in as_bytes(batch.column("text"))]
        ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([_node(s) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets) if sets else np.empty(0, np.int64))),
            ],
            names=["node", "shingles"],
        )


def _shortest_prefix(percent: int) -> int:
    """The most values that a pair of this similarity still shares in some tree."""
    fitting = [d for d in range(1, DEPTH + 1) if (1 - (percent / 100) ** d) ** TREES <= MISSED]
    return max(fitting, default=1)


def _neighbours(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes that follow each other within ``NEIGHBOURS`` places and
    share the region's prefix; a node without partner marks a dense region.

    The prefix has ``depth`` values, and one more than a node shares with the
    first one beyond those places. The next node needs only ``depth``."""
    keys, nodes = np.empty((0, _KEY_BYTES), np.uint8), np.empty(0, object)
    for batch in batches:
        own = b"".join(batch.column("key").to_pylist())
        keys = np.concatenate((keys[-NEIGHBOURS - 1 :], np.frombuffer(own, np.uint8).reshape(-1, _KEY_BYTES)))
        fresh = np.array(batch.column("node").to_pylist(), object)
        nodes = np.concatenate((nodes[-NEIGHBOURS - 1 :], fresh))
        # One place per step and node: how many values it shares with the node so many places on.
        shared = np.full((NEIGHBOURS + 2, len(keys)), -1)
        for step in range(1, NEIGHBOURS + 2):
            same = keys[:-step] == keys[step:]
            values = same[:, 1:].reshape(-1, DEPTH, 4).all(axis=2)
            shared[step, : len(same)] = np.where(same[:, 0], np.logical_and.accumulate(values, axis=1).sum(axis=1), -1)
        wanted = np.maximum(depth, shared[-1] + 1)
        a, b = [], []
        for step in range(1, NEIGHBOURS + 2):
            near = shared[step] >= (wanted if 1 < step <= NEIGHBOURS else depth)
            near[: max(0, len(near) - step - len(fresh))] = False  # paired with the batch before
            at = np.flatnonzero(near)
            if step <= NEIGHBOURS:
                a += nodes[at].tolist()
                b += nodes[at + step].tolist()
            else:
                crowd = np.unique(at[:, None] + np.arange(step + 1))
                a += nodes[crowd].tolist()
                b += [None] * len(crowd)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["a", "b"])


def _similar(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return shared * 100 >= (size_a + size_b - shared) * percent


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    similar = _similar(shared, F.size("set_a"), F.size("set_b"), percent)
    return pairs.join(b, "b").join(a, "a").where(similar).select("a", "b")


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs that set sizes and signatures don't rule out."""
    equal = percent / 100 + (1 - percent / 100) / 256  # one byte of each minimum is compared
    minima = TREES * DEPTH
    least = equal * minima - DEVIATIONS * (minima * equal * (1 - equal)) ** 0.5

    @F.arrow_udf("boolean")
    def agree(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(-1, minima) for side in (a, b))
        return pa.array((a == b).sum(axis=1) >= least)

    a, b = (nodes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"size_{side}"),
                         F.col("brief").alias(f"brief_{side}")) for side in "ab")
    fits = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    return pairs.join(b, "b").join(a, "a").where(fits).where(agree("brief_a", "brief_b")).select("a", "b")


def _holders(sets: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, with their holders numbered by component.

    A set of n shingles can only be similar to one that holds any of its
    n - ceil(n * percent / 100) + 1 rarest, in one common order of rarity.
    Shingles that only one component holds are left out."""
    size = F.size("shingles")
    prefix = size - F.ceil(size * percent / 100) + 1
    listed = sets.select("node", size.alias("size"), prefix.alias("prefix"), F.explode("shingles").alias("shingle"))
    rarity = listed.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    place = F.row_number().over(W.partitionBy("node").orderBy(F.desc("holders"), "shingle"))
    # Shingles of one holder come first in the order and match nothing, so the
    # prefix ends where the shared shingles, counted from the most common, begin.
    shared = listed.join(rarity, "shingle").withColumn("place", place)
    kept = shared.where(F.col("place") > F.col("size") - F.col("prefix"))
    labelled = kept.join(found, "node", "left").select(
        "shingle", "node", "size", "place", F.coalesce("component", "node").alias("component")
    )
    mixed = labelled.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    labelled = labelled.join(mixed.where("low < high").select("shingle"), "shingle", "left_semi")
    by_component = W.partitionBy("shingle").orderBy("component")
    return labelled.withColumn("number", F.row_number().over(W.partitionBy("shingle").orderBy("component", "node"))).withColumn(
        "behind", F.count("*").over(by_component)  # the last holder of the same component
    )


def _meeting(holders: DataFrame, first: int, end: int, percent: int) -> DataFrame:
    """Pairs of a holder with the ``first`` to ``end``-th one of the components behind its own.

    The rarest shingle that two sets share must leave enough more common ones
    behind it, in either set, for the overlap that their sizes ask for."""
    a = holders.select("shingle", F.col("behind"), F.col("node").alias("a"), F.col("size").alias("size_a"),
                       F.col("place").alias("place_a"))
    b = holders.select(F.col("shingle").alias("same"), "number", F.col("node").alias("b"), "size", "place")
    next_ones = F.col("number").between(F.col("behind") + first, F.col("behind") + end - 1)
    enough = F.least("place_a", "place") * (100 + percent) >= (F.col("size_a") + F.col("size")) * percent
    return a.join(b, (F.col("shingle") == F.col("same")) & next_ones & enough).select("a", "b").distinct()


def _apart(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs whose nodes are in different components."""
    for side in "ab":
        pairs = pairs.join(found.select(F.col("node").alias(side), F.col("component").alias(f"component_{side}")), side, "left")
    return pairs.where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select("a", "b")


def _row_key() -> Column:
    """A key of a row's id and text, also for a null id; only rows equal in both share it."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("text"))))


def _one_of_each(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``rows`` with one row of each ``_row_key`` that ``repeated`` lists; only those rows are shuffled."""
    if repeated.isEmpty():
        return rows
    single = rows.join(repeated, "_row_key", "left_anti")
    return single.unionByName(rows.join(repeated, "_row_key", "left_semi").dropDuplicates(["_row_key"]))


def _grouped(docs: DataFrame, percent: int, linkable: Column, scratch: Scratch) -> DataFrame:
    """``doc_id, _row_key, n_shingles, first`` for every row, where ``first`` is
    the row (``no_id, doc_id, _row_key``) of smallest doc_id in its group.

    Rows that aren't ``linkable`` lead to no others; ``first`` is null for
    texts without words."""
    depth = _shortest_prefix(percent)
    rows = docs.select("doc_id", "text", _row_key().alias("_row_key"))
    sketches = scratch.keep(rows.mapInArrow(
        _sketch, "doc_id long, _row_key binary, n_shingles long, node binary, signature binary, brief binary"
    ))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row_key")

    def nodes_with(*columns: str) -> DataFrame:
        linked = sketches.where(F.col("node").isNotNull() & linkable)
        return linked.groupBy("node").agg(F.min(row).alias("first_row"), *(F.first(c).alias(c) for c in columns))

    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    order = nodes_with("signature").select("node", "signature", tree.alias("tree")).select(
        F.concat(
            F.unhex(F.lpad(F.hex("tree"), 2, "0")),
            F.substring("signature", F.col("tree") * 4 * DEPTH + 1, F.lit(4 * DEPTH)),
        ).alias("key"),
        "node",
    )
    near = scratch.keep(
        order.repartitionByRange("key", "node").sortWithinPartitions("key", "node")
        .mapInArrow(lambda batches: _neighbours(batches, depth), "a binary, b binary")
        .select(F.when(F.col("b") < F.col("a"), F.col("b")).otherwise(F.col("a")).alias("a"),
                F.greatest("a", "b").alias("b"), F.col("b").isNull().alias("dense"))
        .distinct()
    )
    signed, sketches = sketches, scratch.keep(sketches.drop("signature"))  # most of the table, and no longer needed
    scratch.drop(signed)
    nodes = nodes_with("n_shingles", "brief")
    firsts = nodes.select("node", "first_row")
    likely = scratch.keep(_likely(near.where("not dense").select("a", "b"), nodes, percent))
    dense = near.where("dense").select(F.col("a").alias("node"))
    used = likely.select(F.explode(F.array("a", "b")).alias("node")).union(dense).distinct()
    wanted = used.join(firsts, "node").select(F.col("first_row._row_key").alias("_row_key"))
    repeated = sketches.join(wanted, "_row_key", "left_semi").groupBy("_row_key").count().where("count > 1")
    texts = _one_of_each(rows.join(wanted, "_row_key", "left_semi"), repeated.select("_row_key"))
    sets = scratch.keep(texts.mapInArrow(_sets, "node binary, shingles array<long>"))

    links = scratch.keep(_confirmed(likely, sets, percent))
    found = components(links)
    if not dense.isEmpty():
        holders = scratch.keep(_holders(sets.join(dense, "node", "left_semi"), found, percent))
        most = holders.agg(F.max("number")).first()[0] or 0
        first, width = 1, FIRST_HOLDERS
        while first < most:
            met = _apart(_meeting(holders, first, first + width, percent), found)
            fresh = scratch.keep(_confirmed(_likely(met, nodes, percent), sets, percent))
            if not fresh.isEmpty():
                merged = found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(fresh)
                found = components(merged)
            scratch.drop(fresh)
            first, width = first + width, width * FIRST_HOLDERS
        scratch.drop(holders)
    scratch.drop(near, likely, sets, links)
    found = found.join(firsts, "node")
    linked = found.join(found.groupBy("component").agg(F.min("first_row").alias("linked_row")), "component")
    groups = firsts.join(linked.select("node", "linked_row"), "node", "left").select(
        "node", F.coalesce("linked_row", "first_row").alias("first")
    )
    return sketches.select("doc_id", "_row_key", "n_shingles", "node").join(groups, "node", "left").drop("node")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    Documents are linked when their sets of five-word shingles (A-Z folded)
    overlap by at least ``percent`` %; a component's id is the smallest doc_id that
    links lead to, and the document of that id is kept. A text of fewer than
    five words is one shingle. A null, empty or blank text is linked with
    nothing. A row with a null doc_id has no component and is kept; rows that
    repeat a doc_id are judged by their own text, and all are kept if the id
    is. An empty table gives no rows."""
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("first.doc_id", "doc_id"))
    return (
        _grouped(docs, percent, F.col("doc_id").isNotNull(), Scratch(docs.sparkSession, "near_duplicates"))
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, all columns kept.

    Every row is judged by its own text, whether its doc_id is null, repeated
    or unique. The row of smallest doc_id stays; rows without words all stay."""
    scratch = Scratch(docs.sparkSession, "near_duplicates")
    first = F.col("first._row_key")
    rows = _grouped(docs, percent, F.lit(True), scratch).where(first.isNotNull())
    verdicts = rows.groupBy("_row_key").agg(F.first(F.col("_row_key") == first).alias("kept"), F.count("*").alias("n"))
    marked = Scratch(docs.sparkSession, "near_duplicates").keep(verdicts.where("not kept or n > 1"))
    scratch.drop()
    keyed = docs.select(F.struct(*docs.columns).alias("row"), _row_key().alias("_row_key"))
    left = keyed.join(marked.where("not kept"), "_row_key", "left_anti")
    return _one_of_each(left, marked.where("kept").select("_row_key")).select("row.*")
