"""Sharding and URL verdicts."""

import zlib
from collections import Counter, defaultdict

import pytest

from llm_rows import ODD_ROWS
from zonelens.llm.sharding import assign_shards, differencing
from zonelens.llm.urls import judge_urls


def test_differencing_balances_and_places_all():
    assert sorted(Counter(differencing([8, 7, 6, 5, 4], 2)).values()) == [2, 3]
    sizes = [(i * 7919) % 1000 + 1 for i in range(2_000)]
    sums = Counter()
    for size, shard in zip(sizes, differencing(sizes, 24)):
        sums[shard] += size
    assert len(sums) == 24 and max(sums.values()) - min(sums.values()) < 0.001 * min(sums.values())
    assert differencing([], 3) == [] and differencing([5], 3) == [0]


def test_shards_keep_equal_texts_together(documents):
    rows = [*ODD_ROWS, *((i, f"text {i % 700} " * (i % 40)) for i in range(100, 2_000))]
    found = assign_shards(documents(rows), shards=6, cells=256).collect()
    assert len(found) == len(rows)
    by_text, slots = defaultdict(set), defaultdict(list)
    for r in found:
        by_text[r.size, r.text_crc32].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(shards) == 1 for shards in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    expected = Counter((len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for _, t in rows)
    assert Counter((r.size, r.text_crc32) for r in found) == expected
    assert assign_shards(documents([])).count() == 0


@pytest.fixture
def suffixes(spark):
    return spark.createDataFrame([("com",), ("net",), ("org",)], "rule string")


def test_url_rules_and_reputation(spark, suffixes):
    rules = {"org/": "allow", "example.org/es/": "block", "bad.com/": "block"}
    pages = [
        (1, "http://A.Example.ORG/es/1?q", "a.example.org", "/es/1", "example.org/es/", "block"),
        (2, "https://example.org/en#x", "example.org", "/en", "org/", "allow"),
        (3, "http://notbad.com/", "notbad.com", "/", None, None),
        (4, "http://bad.com", "bad.com", "", None, None),
        (5, None, "", "", None, None),
        (6, "no url", "", "", None, None),
        (None, "x://bad.com/a://b", "bad.com", "/a://b", "bad.com/", "block"),
    ]
    many = [(100 + i, f"http://{'good' if i % 2 else 'poor'}{i % 10}.net/{i}") for i in range(400)]
    table = spark.createDataFrame([*((p[0], p[1]) for p in pages), *many], "page_id long, url string")
    outcomes = spark.createDataFrame([(100 + i, i % 2) for i in range(300)] + [(None, 1), (101, None)], "page_id long, good int")
    found = {(r.page_id, r.host): r for r in judge_urls(table, outcomes, suffixes, rules).collect()}
    assert len(found) == len(pages) + len(many)
    for page_id, _, host, path, rule, verdict in pages:
        r = found[page_id, host]
        assert (r.path, r.rule) == (path, rule) and r.verdict in ({verdict} if verdict else {"allow", "block"})
    assert all(r.verdict == ("allow" if host.startswith("good") else "block")
               for (_, host), r in found.items() if host.endswith(".net"))
    assert judge_urls(table.limit(0), outcomes, suffixes, rules).count() == 0
    assert judge_urls(table, outcomes.limit(0), suffixes, rules).count() == len(found)
