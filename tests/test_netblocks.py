"""CIDR splitting and address lookups against plain Python."""

import ipaddress
import random
from zonelens.operators.netblocks import lookup_ip_registry, prefix_overlaps, ranges_to_cidrs


def _py_cidrs(s, e):
    nets = ipaddress.summarize_address_range(ipaddress.IPv4Address(s), ipaddress.IPv4Address(e))
    return sorted((int(n.network_address), int(n.broadcast_address), n.prefixlen) for n in nets)


def test_ranges_match_ipaddress(spark):
    rnd = random.Random(7)
    ranges = [(0, 2**32 - 1), (167772160, 167772160 + 767), (5, 5), (2**31, 2**31 + 1000), (2**32 - 3, 2**32 - 1)]
    for _ in range(300):
        a = rnd.randrange(0, 2**32)
        b = min(2**32 - 1, a + rnd.choice([1, 7, 255, 256, 1000, 70000, 2**24 + 5]))
        ranges.append((a, b))
    df = spark.createDataFrame([(i, s, e) for i, (s, e) in enumerate(ranges)], "id int, s bigint, e bigint")
    got = {}
    for r in ranges_to_cidrs(df, "s", "e").collect():
        got.setdefault(r.id, []).append((r.prefix_start, r.prefix_end, r.prefix_len))
    for i, (s, e) in enumerate(ranges):
        assert sorted(got[i]) == _py_cidrs(s, e), (s, e)


def test_768_addresses(spark):
    df = spark.createDataFrame([(167772160, 167772160 + 767)], "s bigint, e bigint")
    got = sorted((r.prefix_start, r.prefix_len) for r in ranges_to_cidrs(df, "s", "e").collect())
    assert got == [(167772160, 23), (167772160 + 512, 24)]


def _blocks(spark, cidrs):
    rows = []
    for c, country in cidrs:
        n = ipaddress.IPv4Network(c)
        rows.append((int(n.network_address), int(n.broadcast_address), n.prefixlen, country, "test"))
    return spark.createDataFrame(rows, "prefix_start bigint, prefix_end bigint, prefix_len int, country string, "
                                       "source string")


def test_prefix_overlaps_relations(spark):
    blocks = _blocks(spark, [("10.0.0.0/8", "AA"), ("10.1.2.0/24", "BB"), ("192.168.0.0/16", "CC")])
    prefixes = spark.createDataFrame([("10.1.0.0/16",), ("10.1.2.7/24",), ("8.8.8.0/24",), ("bad",)], "ip_prefix string")
    got = sorted((r.ip_prefix, r.prefix_len, r.relation) for r in prefix_overlaps(prefixes, blocks).collect())
    assert got == [("10.1.0.0/16", 8, "within"), ("10.1.0.0/16", 24, "contains"),
                   ("10.1.2.7/24", 8, "within"), ("10.1.2.7/24", 24, "within")]
