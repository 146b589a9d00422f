"""Smallest networks around addresses, WHOIS dumps and groups of look-alikes, on built rows."""

import datetime as dt
import ipaddress
import json
import random

from zonelens.operators.clusters import campaigns
from zonelens.operators.netblocks import smallest_networks


def test_smallest_network_matches_search(spark):
    r = random.Random(8)
    networks = []
    for i in range(150):
        start = r.choice([0, r.randrange(2**12), 2**32 - 5_000 + r.randrange(4_000)])
        networks.append((start, min(2**32 - 1, start + r.choice([0, 1, 9, 300, 2_000, 2**31])), f"org {i}"))
    addresses = [*range(0, 5_000, 7), *range(2**32 - 5_100, 2**32, 11), 2**32 - 1, 2**31]
    found = smallest_networks(
        spark.createDataFrame([(a,) for a in addresses], "ip4 long"),
        spark.createDataFrame(networks, "range_start long, range_end long, org string")).collect()
    assert len(found) == len(addresses)
    for row in found:
        holding = [(end - start, start, org) for start, end, org in networks if start <= row.ip4 <= end]
        assert (tuple(row.network) if row.network else None) == min(holding, default=None)


def dump_line(first="192.0.2.0", last="192.0.2.255", **fields):
    """A made-up WHOIS object."""
    return json.dumps({"inetnum": f"{first} - {last}", "last_modified": "2024-05-06", **fields})


def test_campaigns(spark):
    day = dt.date(2026, 3, 5)
    suspects = [("a-bank.test", "Bank"), ("b-bank.test", "Bank"), ("b-bank.test", "Shop"), ("c-shop.test", "Shop"),
                ("d-shop.test", "Shop"), ("e-shop.test", "Shop"), ("f-shop.test", "Shop")]
    records = [("B-Bank.test", "A", "192.0.2.1", day), ("a-bank.test", "A", "192.0.2.1", day - dt.timedelta(1)),
               ("c-shop.test", "NS", "ns1.test", day), ("b-bank.test", "NS", "ns1.test", day),
               ("c-shop.test", "MX", "192.0.2.9", day), ("d-shop.test", "A", "192.0.2.9", day),  # same text, other type
               ("e-shop.test", "A", "192.0.2.7", day), ("harmless.test", "A", "192.0.2.7", day),
               ("harmless.test", "NS", "ns2.test", day), ("d-shop.test", "NS", "ns2.test", day)]
    # One address serves so many domains that it links nobody.
    records += [(f"site{i}.test", "A", "192.0.2.50", day) for i in range(4)]
    records += [("d-shop.test", "A", "192.0.2.50", day), ("e-shop.test", "A", "192.0.2.50", day)]
    rows = campaigns(spark.createDataFrame(suspects, "apex string, brand string"),
                     spark.createDataFrame(records, "apex string, query_type string, response string, observed_date date"), max_degree=5)
    assert sorted((r.campaign_id, r.domains, r.brands, r.first_seen) for r in rows.collect()) == [
        ("a-bank.test", 3, ["Bank", "Shop"], day - dt.timedelta(1)), ("d-shop.test", 1, ["Shop"], day),
        ("e-shop.test", 1, ["Shop"], day), ("f-shop.test", 1, ["Shop"], None)]
