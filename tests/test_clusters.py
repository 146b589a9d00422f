"""Clusters of domains linked by shared values, against a plain union-find."""

from collections import defaultdict

from pyspark.sql import functions as F

from table_folders import data_dir
from zonelens.operators.clusters import connected_components, shared_infrastructure_clusters
from zonelens.plans.catalog import Scratch, Tables
from zonelens.plans.fdns import history


def union_find_clusters(rows, max_degree):
    by_value = defaultdict(set)
    nodes = set()
    for apex, qt, resp in rows:
        if apex == "" or qt not in ("A", "NS", "MX"):
            continue
        nodes.add(apex)
        by_value[(qt, resp)].add(apex)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for apexes in by_value.values():
        if len(apexes) > max_degree:
            continue
        first, *rest = sorted(apexes)
        for a in rest:
            ra, rb = find(first), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    out = {}
    for ms in members.values():
        cid = min(ms)
        for m in ms:
            out[m] = (cid, len(ms))
    return out


def test_chain_and_degree_cap(spark):
    # A chain a-b-c-d-e through distinct shared addresses, a separate pair,
    # a singleton, and one address shared by more than the cap.
    rows = [("a.li", "A", "1"), ("b.li", "A", "1"), ("b.li", "NS", "n1"), ("c.li", "NS", "n1"),
            ("c.li", "MX", "m1"), ("d.li", "MX", "m1"), ("d.li", "A", "2"), ("e.li", "A", "2"),
            ("x.se", "A", "9"), ("y.se", "A", "9"), ("solo.ch", "TXT", "t"), ("solo.ch", "A", "7"),
            ("", "A", "1")]
    rows += [(f"h{i}.nu", "A", "hot") for i in range(6)]
    df = spark.createDataFrame(rows, "apex string, query_type string, response string")
    got = {r.apex: (r.cluster_id, r.cluster_size) for r in shared_infrastructure_clusters(df, 5).collect()}
    assert got == union_find_clusters(rows, 5)
    assert got["e.li"] == ("a.li", 5) and got["h3.nu"] == ("h3.nu", 1)


def test_matches_union_find_on_tables(spark):
    recs = history(Tables(spark, data_dir("odd"))).select("apex", "query_type", "response")
    rows = [tuple(r) for r in recs.where(F.col("query_type").isin("A", "NS", "MX")).collect()]
    got = {r.apex: (r.cluster_id, r.cluster_size) for r in shared_infrastructure_clusters(recs, 500).collect()}
    assert got == union_find_clusters(rows, 500)


def test_links_are_not_sent_through_the_driver(spark, monkeypatch):
    plans, keep = [], Scratch.keep

    def recorded(self, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(self, df)

    monkeypatch.setattr(Scratch, "keep", recorded)
    edges = spark.createDataFrame([(f"d{i}", f"v{(i + n) // 2}") for i in range(4) for n in range(2)], "apex string, value string")
    found = connected_components(edges.select("apex").distinct(), edges).collect()
    assert sorted(tuple(row) for row in found) == [(f"d{i}", "d0") for i in range(4)]
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)
