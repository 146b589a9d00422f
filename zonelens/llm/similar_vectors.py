"""Links between embeddings of high cosine similarity, by coded vectors.

Every vector is turned by one random rotation and stored as a short code: its
signs (the binary code), further bits for each entry, and correction factors.
The scalar product of one vector's signs with another vector, divided by the
first one's correction factor, is an unbiased estimate of their cosine, and
the random rotation bounds its error. Pairs whose bound lies below the wanted
similarity are dropped. The further bits then enclose the true angle; only a
pair whose interval holds the threshold is computed again from full vectors.

Vectors meet in cells: a cell holds all vectors that reach far enough in its
random direction. A similar pair shares a dozen cells on average, so the
chance that it shares none is below one in a hundred thousand. It counts
in the first cell that both share. Tasks return counts and spanning
links, never all pairs of a group, and large cells are compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelens.llm.components import components
from zonelens.llm.vectors import dimension, usable_vectors
from zonelens.plans.catalog import work_dir

#: Cells that a pair of just the wanted similarity shares on average.
SHARED_CELLS = 12
#: Vectors compared with each other in one task at a time.
BLOCK = 2_000
#: Standard deviations that an estimate may be off before a similar pair is dropped.
CONFIDENCE = 6.0
_LEVELS = 127  # of a code's entries, on either side of zero
_STEP = 32  # steps of a direction's entries to one standard deviation
_CHUNK = 2_048
_SIGN_BIT = -(2**63)
_CODED = "vec_id long, hash_1 long, hash_2 long, code binary, scale double, slack double"
_PLACED = "cell int, part int, other int, node binary, copies long, code binary, scale double, slack double"
_FOUND = "a binary, b binary, links long"


def _rotation(size: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _share_of_cells(limit: float, similarity: float) -> float:
    """How likely a random direction reaches ``limit`` in both of two similar vectors."""
    normal, steps, reach = NormalDist(), 400, 8.0
    rest = math.sqrt(1 - similarity**2)
    places = [limit + (i + 0.5) * reach / steps for i in range(steps)]
    return sum(normal.pdf(x) * normal.cdf((similarity * x - limit) / rest) for x in places) * reach / steps


class Cells:
    """Random directions, and how far a vector must reach to be in their cells."""

    def __init__(self, vectors: int, size: int, similarity: float):
        self.count = 1 << max(6, round(math.log2(2 * math.sqrt(max(1, vectors)))))
        self.size = size
        low, high = -8.0, 8.0
        while high - low > 1e-6:
            middle = (low + high) / 2
            enough = self.count * _share_of_cells(middle, similarity) > SHARED_CELLS
            low, high = (middle, high) if enough else (low, middle)
        self.limit = low

    def directions(self, first: int) -> np.ndarray:
        """The directions of up to ``_CHUNK`` cells from number ``first``, in whole steps."""
        made = np.random.default_rng((11, first)).standard_normal((min(_CHUNK, self.count - first), self.size))
        return np.clip(np.rint(made * _STEP), -_LEVELS, _LEVELS)

    def holding(self, codes: np.ndarray, scales: np.ndarray, end: int | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """First cell of each chunk (up to cell ``end``), and which vectors its cells hold.

        Whole numbers make the answer the same in every task."""
        for first in range(0, self.count if end is None else end, _CHUNK):
            reach = codes @ self.directions(first).T
            yield first, reach >= (self.limit * _STEP / scales)[:, None]


def _codes(batch: pa.RecordBatch | pa.Table, size: int) -> np.ndarray:
    """The codes as a matrix of whole numbers."""
    return np.frombuffer(b"".join(batch.column("code").to_pylist()), np.int8).reshape(-1, size).astype(np.float64)


def _coded(vectors: DataFrame, size: int) -> DataFrame:
    """Code and correction factors of every usable vector that isn't zero."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = _rotation(size)
        for batch in batches:
            places, matrix = usable_vectors(batch.column("vector"), size)
            largest = np.abs(matrix).max(axis=1, initial=0)
            places, matrix = places[largest > 0], matrix[largest > 0] / largest[largest > 0, None]
            turned = matrix / np.linalg.norm(matrix, axis=1)[:, None] @ rotation
            scales = np.abs(turned).max(axis=1, initial=0) / _LEVELS
            codes = np.rint(turned / scales[:, None])
            # The angle between a vector and its code, from their distance: exact also where it is small.
            units = codes / np.linalg.norm(codes, axis=1)[:, None]
            slack = 2 * np.arcsin(np.minimum(1, np.linalg.norm(turned - units, axis=1) / 2))
            own = batch.take(pa.array(places))
            yield pa.RecordBatch.from_arrays(
                [own.column("vec_id"), own.column("hash_1"), own.column("hash_2"),
                 pa.array([c.tobytes() for c in codes.astype(np.int8)], pa.binary()), pa.array(scales), pa.array(slack)],
                names=["vec_id", "hash_1", "hash_2", "code", "scale", "slack"],
            )

    return vectors.mapInArrow(encode, _CODED)


def _node(vec_id: Column) -> Column:
    """A key that sorts like the smallest vec_id of a vector's copies, null last."""
    number = F.coalesce(F.hex(vec_id.bitwiseXOR(F.lit(_SIGN_BIT))), F.lit("F" * 16))
    return F.unhex(F.concat(*(F.lpad(part, 16, "0") for part in (number, F.hex("hash_1"), F.hex("hash_2")))))


def _vec_id(node: Column) -> Column:
    number = F.conv(F.hex(F.substring(node, 1, 8)), 16, -10).cast("long").bitwiseXOR(F.lit(_SIGN_BIT))
    return F.when(F.hex(F.substring(node, 1, 8)) != "F" * 16, number)


def _cell_sizes(nodes: DataFrame, cells: Cells) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(cells.count, np.int64)
        for batch in batches:
            scales = batch.column("scale").to_numpy()
            codes = _codes(batch, cells.size)
            for at in range(0, len(codes), _CHUNK):
                for first, held in cells.holding(codes[at : at + _CHUNK], scales[at : at + _CHUNK]):
                    sizes[first : first + held.shape[1]] += held.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(cells.count), pa.int32()), "size": sizes})

    counted = nodes.select("code", "scale").mapInArrow(count, "cell int, size long").groupBy("cell").agg(F.sum("size").alias("size"))
    sizes = np.zeros(cells.count, np.int64)
    for row in counted.collect():
        sizes[row["cell"]] = row["size"]
    return sizes


def _placed(nodes: DataFrame, cells: Cells, parts: np.ndarray) -> DataFrame:
    """Every node once for each of its cells; in a cell of several parts, once for each part it is compared with."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), _CHUNK):
                batch = whole.slice(at, _CHUNK)
                own = np.frombuffer(b"".join(n[-4:] for n in batch.column("node").to_pylist()), ">u4").astype(np.int64)
                for first, held in cells.holding(_codes(batch, cells.size), batch.column("scale").to_numpy()):
                    rows, found = np.nonzero(held)
                    split = parts[first + found]
                    ends = np.cumsum(split)
                    others = np.arange(split.sum()) - np.repeat(ends - split, split)
                    rows, found = np.repeat(rows, split), np.repeat(first + found, split)
                    rest = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found, pa.int32()), pa.array(own[rows] % parts[found], pa.int32()),
                         pa.array(others, pa.int32()), *(rest.column(c) for c in ("node", "copies", "code", "scale", "slack"))],
                        names=[part.split()[0] for part in _PLACED.split(", ")],
                    )

    return nodes.select("node", "copies", "code", "scale", "slack").mapInArrow(place, _PLACED)


def _share_earlier_cell(a: np.ndarray, b: np.ndarray, cells: Cells, cell: int, codes: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Which pairs (rows of ``codes``) share a cell before this one."""
    shared = np.zeros(len(a), bool)
    for first, held in cells.holding(codes, scales, end=cell):
        held = held[:, : cell - first]
        bits = np.packbits(held[:, held.sum(axis=0) > 1], axis=1)
        for at in range(0, len(a), _CHUNK * 8):
            pairs = slice(at, at + _CHUNK * 8)
            shared[pairs] |= (bits[a[pairs]] & bits[b[pairs]]).any(axis=1)
    return shared


def _smallest_reachable(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """The smallest row that links lead to, for each of ``count`` rows."""
    label = np.arange(count)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            return label


def _compare(table: pa.Table, cells: Cells, similarity: float) -> pa.Table:
    """Links in one cell, or between two of its parts: ``a, null, links`` counts
    the links of a node, ``a, b, null`` is a spanning link, and ``a, b, 0`` a pair to compute again."""
    table = table.sort_by("node")
    codes, scales = _codes(table, cells.size), table.column("scale").to_numpy()
    slack, copies = table.column("slack").to_numpy(), table.column("copies").to_numpy()
    part, size, cell = table.column("part").to_numpy(), cells.size, table.column("cell")[0].as_py()
    norms = np.linalg.norm(codes, axis=1)
    signs = np.where(codes < 0, -1.0, 1.0).astype(np.float32) / np.float32(math.sqrt(size))
    units = (codes / norms[:, None]).astype(np.float32)
    factor = (signs * units).sum(axis=1)
    # The least product of signs and another vector that a pair of the wanted similarity may have.
    freedom = math.sqrt(max(1, size - 1))
    wander = np.sqrt(np.maximum(0, 1 - factor**2) * (1 - similarity**2)) * min(CONFIDENCE, freedom) / freedom
    least = factor * similarity - wander - 0.02  # the codes' own slack, and rounding
    a, b = [], []
    for at in range(0, len(codes), 500):
        rows, others = np.nonzero(signs[at : at + 500] @ units[at:].T >= least[at : at + 500, None])
        above = others > rows
        a.append(at + rows[above])
        b.append(at + others[above])
    a, b = np.concatenate(a), np.concatenate(b)
    if part.min() != part.max():
        across = part[a] != part[b]
        a, b = a[across], b[across]
    angle = np.empty(len(a))
    for at in range(0, len(a), 1 << 16):
        i, j = a[at : at + (1 << 16)], b[at : at + (1 << 16)]
        angle[at : at + (1 << 16)] = np.arccos(np.clip(np.einsum("pd,pd->p", codes[i], codes[j]) / norms[i] / norms[j], -1, 1))
    widest, apart = math.acos(similarity), slack[a] + slack[b] + 1e-7
    near = angle - apart <= widest
    a, b, sure = a[near], b[near], (angle + apart <= widest)[near]
    first = ~_share_earlier_cell(a, b, cells, cell, codes, scales)
    a, b, sure = a[first], b[first], sure[first]
    linked_a, linked_b = a[sure], b[sure]
    links = np.bincount(linked_a, copies[linked_b], len(codes)) + np.bincount(linked_b, copies[linked_a], len(codes))
    label = _smallest_reachable(linked_a, linked_b, len(codes))
    counted, led = np.flatnonzero(links), np.flatnonzero(label != np.arange(len(codes)))
    nodes = table.column("node").combine_chunks()
    left = nodes.take(pa.array(np.concatenate((counted, led, a[~sure]))))
    right = pa.concat_arrays([pa.nulls(len(counted), pa.binary()), nodes.take(pa.array(np.concatenate((label[led], b[~sure]))))])
    unsure = [*links[counted].astype(int).tolist(), *[None] * len(led), *[0] * int((~sure).sum())]
    return pa.table({"a": left, "b": right, "links": pa.array(unsure, pa.int64())})


def _computed_again(pairs: DataFrame, nodes: DataFrame, vectors: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs whose full vectors are similar enough, by cosine in double precision."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    hashes = nodes.select("node", "hash_1", "hash_2").join(wanted, "node")
    full = vectors.select("hash_1", "hash_2", "vector").join(hashes, ["hash_1", "hash_2"])
    full = full.groupBy("node").agg(F.first("vector").alias("vector"))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (usable_vectors(batch.column(c), size)[1] for c in ("vector_a", "vector_b"))
            x, y = (v / np.abs(v).max(axis=1, initial=0)[:, None] for v in (x, y))
            cosine = np.einsum("pd,pd->p", x, y) / np.linalg.norm(x, axis=1) / np.linalg.norm(y, axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(cosine >= similarity))

    sides = [full.withColumnsRenamed({"node": side, "vector": f"vector_{side}"}) for side in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "vector_a", "vector_b").mapInArrow(exact, "a binary, b binary")


def link_similar(table: DataFrame, similarity: float = 0.9, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``table``.

    Vectors link from a cosine of ``similarity``. ``n_links`` counts the other
    rows that a row links with directly; ``component_id`` is the smallest key that
    links lead to, its own included, and the row of that key is kept. A vector
    that is null, zero, holds null or non-finite entries, or has another length
    than most, links with nothing. A row with a null key takes part, but names
    a component only if all its rows lack a key; it is then kept. Rows that
    repeat a key are judged by their own vectors."""
    spark = table.sparkSession
    # Copies of a vector have the same two hashes and are one node.
    vectors = table.select(
        F.col(key).cast("long").alias("vec_id"), F.col(column).alias("vector"),
        F.xxhash64(F.lit(1), column).alias("hash_1"), F.xxhash64(F.lit(2), column).alias("hash_2"),
    )
    size = dimension(vectors, "vector")
    path = work_dir(spark, "similar_vectors")
    _coded(vectors, max(1, size)).groupBy("hash_1", "hash_2").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"),
        *(F.first(c).alias(c) for c in ("code", "scale", "slack")),
    ).withColumn("node", _node(F.col("vec_id"))).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    cells = Cells(nodes.count(), max(1, size), similarity)
    parts = np.maximum(1, -(-_cell_sizes(nodes, cells) // BLOCK))
    placed = _placed(nodes, cells, parts)
    low, high = F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    placed.groupBy("cell", low, high).applyInArrow(lambda t: _compare(t, cells, similarity), _FOUND).write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")
    again = _computed_again(found.where("links = 0").select("a", "b"), nodes, vectors, max(1, size), similarity).checkpoint()

    copies = nodes.select(F.col("node").alias("b"), F.col("copies").alias("links"))
    both_ways = again.union(again.select("b", "a")).join(copies, "b").select(F.col("a").alias("node"), "links")
    counts = found.where("b is null").select(F.col("a").alias("node"), "links").union(both_ways)
    counts = counts.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.where("b is not null and links is null").select("a", "b").union(again))
    linked = nodes.select("hash_1", "hash_2", "node", "copies").join(counts, "node", "left").join(groups, "node", "left").select(
        "hash_1", "hash_2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        _vec_id(F.coalesce("component", "node")).alias("component_id"),
    )
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return vectors.join(linked, ["hash_1", "hash_2"], "left").select(
        F.col("vec_id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id")
    ).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
