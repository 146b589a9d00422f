"""Stored forms that answer a question from a small part of their rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from zonelens.operators import corpus as C
from zonelens.plans import corpus, fdns

STATE = "apex string, query_type string, response string, ttl long, source string, last_seen date"


def test_update_of_one_domain_rewrites_one_bucket(spark, tmp_path):
    table, day = str(tmp_path / "current"), dt.date(2026, 3, 1)
    state = lambda i, days, source="x": (f"d{i}.test", "A", "192.0.2.1", 60, source, day + dt.timedelta(days))
    touched = fdns.upsert_current(spark, spark.createDataFrame([state(i, 1) for i in range(200)], STATE), table, buckets=8)
    assert touched == list(range(8))
    files = lambda: {os.path.join(folder, f) for folder, _, names in os.walk(table) for f in names if f.endswith(".parquet")}
    before = files()
    rewritten = fdns.upsert_current(spark, spark.createDataFrame([state(7, 5)], STATE), table, buckets=8)
    assert len(rewritten) == 1
    assert {os.path.basename(os.path.dirname(f)) for f in before ^ files()} == {f"bucket={rewritten[0]}"}
    fdns.upsert_current(spark, spark.createDataFrame([state(7, 0), state(8, 1, "a")], STATE), table, buckets=8)  # a late day
    rows = {r.apex: r for r in fdns.read_current(spark, table).collect()}
    assert len(rows) == 200 and rows["d7.test"].last_seen == day + dt.timedelta(5) and rows["d8.test"].source == "a"
    assert fdns.upsert_current(spark, spark.createDataFrame([], STATE), table, buckets=8) == []


def test_update_computes_the_states_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def counted(ttl):
        computed.add(1)
        return ttl

    rows = [(f"d{i}.test", "A", "192.0.2.1", 60, "x", dt.date(2026, 3, 1)) for i in range(20)]
    states = spark.createDataFrame(rows, STATE).withColumn("ttl", F.udf(counted, "long")("ttl"))
    fdns.upsert_current(spark, states, str(tmp_path / "current"), buckets=4)
    assert computed.value == len(rows) == fdns.read_current(spark, str(tmp_path / "current")).count()


def test_update_writes_the_table_once(spark, tmp_path, monkeypatch):
    stored, staged = [], fdns.staged
    monkeypatch.setattr(fdns, "staged", lambda df, job, *a: (stored.append(job), staged(df, job, *a))[1])
    for days in (1, 2):
        state = ("d.test", "A", "192.0.2.1", 60, "x", dt.date(2026, 3, days))
        fdns.upsert_current(spark, spark.createDataFrame([state], STATE), str(tmp_path / "current"), buckets=4)
    assert stored == ["daily_states"] * 2  # and no copy of the table itself
    assert [r.last_seen.day for r in fdns.read_current(spark, str(tmp_path / "current")).collect()] == [2]


def test_pieces_find_what_a_scan_finds(spark, tmp_path):
    names = ["Norvexa-login.com", "my-norvexa.se", "norvex.com", "vexanor.com", "xn.io", "a.b", "aaaa.com", "exa-norv.com", "my-norvexa.se"]
    docs = spark.createDataFrame([(n, n.rsplit(".")[-1]) for n in names], "fqdn string, tld string")
    corpus.store_name_pieces(docs, str(tmp_path))
    for text in ("norvexa", "NORV", "aaa", "exa", ".com", "nothing"):
        found = corpus.domain_search_substring(spark, str(tmp_path), text)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, C.search_substring(docs, text).collect()))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "In(piece, [" in plan  # reaches the scan


def test_fuzzy_search_with_and_without_limit(spark):
    docs = spark.createDataFrame([("quilpay.com", "com", "quilpay", 1), ("quillpay.se", "se", "quillpay", 2), ("far.se", "se", "far", 3)],
                                 "fqdn string, tld string, label string, extra int")
    ranked = C.search_domains(docs, "quillpay", "fuzzy", fields=["extra"], limit=5).orderBy("rank").collect()
    assert [tuple(r) for r in ranked] == [(1, "quillpay.se", "se", 0, 2), (2, "quilpay.com", "com", 1, 1)]
    every = C.search_domains(docs, "quillpay", "fuzzy")
    assert sorted(map(tuple, every.collect())) == [("quillpay.se", "se", 0), ("quilpay.com", "com", 1)]
