"""IPv4 ranges, CIDR blocks and range lookups, all as equi-joins.

CIDR blocks are either nested or disjoint, so "which block contains this
address" becomes, for each prefix length L present in the block table, an
equality between ``block_start(ip, L)`` and the block's start. There are at
most 33 lengths, so a lookup is at most 33 hash probes per address and never a
nested-loop (BETWEEN) join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelens.functions.ipv4 import shl, shr, block_start, ipv4_to_long

# A registry table holds about 3x10^5 blocks. Broadcast it up to this many
# rows (about 60 MB: start, end, length, country, source per block).
MAX_BROADCAST_BLOCKS = 1_000_000


def _pow2(k: Column) -> Column:
    return shl(F.lit(1).cast("long"), k)


def cidr_cover(start: Column, end: Column) -> Column:
    """Array of (prefix_start, prefix_len) blocks exactly covering
    ``[start, end]`` with the fewest blocks.

    A block is in the minimal cover iff it lies inside the range and its
    parent block does not. For each size 2^k only the first and the last
    aligned block inside the range can be such a block, so 66 candidates are
    tested; no recursion and no UDF."""
    s, e = start.cast("long"), end.cast("long")

    def fits(x: Column, k: Column) -> Column:
        return (x >= s) & (x + _pow2(k) - 1 <= e)

    def maximal(x: Column, k: Column) -> Column:
        parent = shl(shr(x, k + 1), k + 1)
        return fits(x, k) & ((k == 32) | ~fits(parent, k + 1))

    def candidates(k: Column) -> Column:
        first = shl(shr(s + _pow2(k) - 1, k), k)
        last = shl(shr(e + 1, k), k) - _pow2(k)
        mk = lambda x: F.when(maximal(x, k), F.struct(x.alias("prefix_start"), (F.lit(32) - k).alias("prefix_len")))
        return F.array(mk(first), mk(last))

    all_c = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(32)), candidates))
    return F.array_sort(F.array_distinct(F.filter(all_c, lambda x: x.isNotNull())))


def ranges_to_cidrs(df: DataFrame, start: str, end: str) -> DataFrame:
    """One row per minimal CIDR block of each ``[start, end]`` row, with
    ``prefix_start``, ``prefix_end`` and ``prefix_len`` added."""
    out = df.withColumn("_blk", F.explode(cidr_cover(F.col(start), F.col(end))))
    return (
        out.withColumn("prefix_start", F.col("_blk.prefix_start"))
        .withColumn("prefix_len", F.col("_blk.prefix_len").cast("int"))
        .withColumn("prefix_end", F.col("prefix_start") + _pow2(F.lit(32) - F.col("prefix_len")) - 1)
        .drop("_blk")
    )


def _block_lengths(blocks: DataFrame) -> tuple[list[int], int]:
    row = blocks.agg(F.collect_set("prefix_len").alias("l"), F.count("*").alias("n")).first()
    return sorted(int(x) for x in (row["l"] or [])), int(row["n"] or 0)


def lookup_ip_registry(addresses: DataFrame, blocks: DataFrame, ip4: str = "ip4",
                       fields: list[str] | None = None) -> DataFrame:
    """Add the most specific block containing each address (longest prefix);
    unmatched addresses are kept with nulls.

    With a block table under the broadcast bound, each present prefix length
    is one broadcast hash join (longest length first) and the plan has no
    shuffle. A larger table is probed once per length through an exploded
    equi-join, then the longest match per address is kept."""
    fields = fields or ["prefix_start", "prefix_end", "prefix_len", "country", "source"]
    lengths, n = _block_lengths(blocks)
    payload = [c for c in fields if c not in ("prefix_start", "prefix_len")]
    if n <= MAX_BROADCAST_BLOCKS:
        out = addresses
        found = []
        for L in sorted(lengths, reverse=True):
            side = blocks.where(F.col("prefix_len") == L).select(
                F.col("prefix_start").alias(f"_s{L}"), F.struct(*fields).alias(f"_b{L}"))
            out = out.join(F.broadcast(side), block_start(F.col(ip4), F.lit(L)) == F.col(f"_s{L}"), "left")
            found.append(F.col(f"_b{L}"))
            out = out.drop(f"_s{L}")
        best = F.coalesce(*found) if len(found) > 1 else (found[0] if found else F.lit(None))
        out = out.withColumn("_best", best)
        cols = [c for c in out.columns if not (c.startswith("_b") or c == "_best")]
        if not found:
            return addresses.select("*", *[F.lit(None).alias(c) for c in fields])
        return out.select(*cols, *[F.col(f"_best.{c}").alias(c) for c in fields])
    # Large registry: one exploded equi-join, then the longest match per address.
    probes = addresses.select(F.col(ip4).alias("_ip"), F.explode(F.array(*[F.lit(L) for L in lengths])).alias("prefix_len"))
    probes = probes.withColumn("prefix_start", block_start(F.col("_ip"), F.col("prefix_len")))
    hits = probes.join(blocks.select(*fields), ["prefix_len", "prefix_start"])
    best = hits.groupBy("_ip").agg(F.max_by(F.struct(*fields), F.col("prefix_len")).alias("_best"))
    out = addresses.join(best, F.col(ip4) == F.col("_ip"), "left")
    return out.select(*addresses.columns, *[F.col(f"_best.{c}").alias(c) for c in fields + payload[:0]])


def smallest_networks(addresses: DataFrame, networks: DataFrame, ip4: str = "ip4") -> DataFrame:
    """Add ``network``, the smallest of any number of overlapping ranges that
    holds each address: a struct of ``size`` (last minus first address),
    ``range_start`` and the other columns of ``networks``; null where none does.

    ``networks`` has ``range_start`` and ``range_end``, which need not be CIDR
    bounds. Ranges are cut into CIDR blocks, and each block keeps its smallest
    range, for that holds all of the block's addresses. An address then meets
    at most one block per prefix length, by equality, and the smallest range of
    these blocks is the smallest of all. Equal sizes go to the lower range."""
    rest = [c for c in networks.columns if c not in ("range_start", "range_end")]
    network = F.struct((F.col("range_end") - F.col("range_start")).alias("size"), "range_start", *rest)
    blocks = (
        ranges_to_cidrs(networks.select("range_start", "range_end", network.alias("network")), "range_start", "range_end")
        .groupBy("prefix_len", "prefix_start").agg(F.min("network").alias("network"))
    )
    lengths = F.sequence(F.lit(0), F.lit(32))
    probes = addresses.select(ip4).distinct().select(ip4, F.explode(lengths).alias("prefix_len")).withColumn(
        "prefix_start", block_start(F.col(ip4), F.col("prefix_len")))
    found = probes.join(blocks, ["prefix_len", "prefix_start"]).groupBy(ip4).agg(F.min("network").alias("network"))
    return addresses.join(found, ip4, "left")


def prefix_ranges(prefixes: DataFrame, col: str = "ip_prefix") -> DataFrame:
    """Parse ``a.b.c.d/n`` into the aligned block's ``p_start``, ``p_end``, ``p_len``."""
    p = F.col(col)
    ok = p.rlike(r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}/[0-9]{1,2}$")
    addr = ipv4_to_long(F.substring_index(p, "/", 1))
    plen = F.substring_index(p, "/", -1).cast("int")
    good = ok & addr.isNotNull() & (plen <= 32)
    start = block_start(addr, plen)
    return prefixes.where(F.coalesce(good, F.lit(False))).select(
        col, start.alias("p_start"), (start + _pow2(F.lit(32) - plen) - 1).alias("p_end"), plen.alias("p_len"))


def prefix_overlaps(prefixes: DataFrame, blocks: DataFrame, col: str = "ip_prefix") -> DataFrame:
    """Registered blocks overlapping each CIDR prefix, with ``relation``
    'within' (prefix inside or equal to the block) or 'contains'.

    Two containment equi-joins: a prefix probes each block length up to its
    own ('within'); each block probes each prefix length below its own
    ('contains')."""
    pr = prefix_ranges(prefixes.select(col).distinct(), col)
    b = blocks.select("prefix_start", "prefix_end", "prefix_len", "source")
    blens, _ = _block_lengths(b)
    plens = sorted(int(r[0]) for r in pr.select("p_len").distinct().collect())
    within_probe = pr.withColumn("L", F.explode(F.array(*[F.lit(x) for x in blens] or [F.lit(-1)]))).where(
        F.col("L") <= F.col("p_len"))
    within = within_probe.join(
        b, (F.col("prefix_len") == F.col("L")) & (F.col("prefix_start") == block_start(F.col("p_start"), F.col("L")))
    ).select(col, "prefix_start", "prefix_end", "prefix_len", "source", F.lit("within").alias("relation"))
    contains_probe = b.withColumn("P", F.explode(F.array(*[F.lit(x) for x in plens] or [F.lit(-1)]))).where(
        F.col("P") < F.col("prefix_len"))
    contains = contains_probe.join(
        pr, (F.col("p_len") == F.col("P")) & (F.col("p_start") == block_start(F.col("prefix_start"), F.col("P")))
    ).select(col, "prefix_start", "prefix_end", "prefix_len", "source", F.lit("contains").alias("relation"))
    return within.unionByName(contains)
