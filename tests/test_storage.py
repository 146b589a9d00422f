"""Stored tables: slice replacement, retention, archive, publication and the
daily target-day run are rerunnable."""

import datetime as dt
import os

from pyspark.sql import functions as F

from table_folders import data_dir
from zonelens.operators import records as R
from zonelens.plans import corpus as PC
from zonelens.plans import fdns as PF
from zonelens.plans.catalog import Tables, work_dir
from zonelens.schemas import RECORD_COLUMNS, STORED_RECORDS
from zonelens.sources import tables as ST

D1, D2 = dt.date(2026, 5, 29), dt.date(2026, 5, 30)


def recs(spark, rows):
    return spark.createDataFrame(
        [("a.li", "a.li", "A", ip, 1, "", 0, "", "", "zonefile", src, d) for ip, src, d in rows],
        "apex string, query_name string, query_type string, response string, ttl bigint, country string, "
        "asn bigint, asn_name string, ip_prefix string, basis string, source string, observed_date date")


def stored(spark, root):
    return sorted(tuple(r) for r in PF.read_stored_history(spark, root).collect())


def stored_rows(spark, root):
    return sorted(tuple(r) for r in ST.read_history(spark, root, STORED_RECORDS).select(*RECORD_COLUMNS).collect())


def test_slice_replacement_is_idempotent(spark):
    root = work_dir(spark, "test_slices")
    first = recs(spark, [("1.1.1.1", "li", D1), ("1.1.1.1", "li", D1), ("2.2.2.2", "se", D1)])
    slices = [("li", D1), ("se", D1)]
    PF.store_history(spark, first, root, slices)
    once = stored(spark, root)
    PF.store_history(spark, first, root, slices)
    assert stored(spark, root) == once and len(once) == 3  # duplicates kept, rerun changes nothing
    # An empty reload of (li, D1) clears that slice and leaves (se, D1).
    PF.store_history(spark, first.limit(0), root, [("li", D1)])
    assert [r[3] for r in stored(spark, root)] == ["2.2.2.2"]
    # The response-clustered copy holds the same rows.
    by_resp = sorted(tuple(r) for r in PF.read_stored_history(spark, root, "by_response").collect())
    assert by_resp == stored(spark, root)


def test_only_large_slices_are_range_partitioned(spark, monkeypatch):
    ranged, write = [], ST.write_clustered
    monkeypatch.setattr(ST, "write_clustered", lambda df, *a, **k: (ranged.append(df.count()), write(df, *a, **k)))
    rows = recs(spark, [(f"1.1.1.{i}", "li", D1) for i in range(9)] + [("2.2.2.2", "se", D2)]).repartition(4)
    for limit, expected in ((ST.ROWS_IN_A_TASK, []), (5, [9])):
        root = work_dir(spark, "test_slice_sizes")
        ST.replace_history_slices(spark, ST.with_month(rows), root, [], ["apex", "response"], limit)
        assert ranged == expected
        assert stored_rows(spark, root) == sorted(tuple(r) for r in rows.collect())
    files = os.listdir(ST.history_slice_path(root, "se", D2))
    assert len([f for f in files if f.endswith(".parquet")]) == 1


def test_slices_are_archived_as_they_are_stored(spark, monkeypatch):
    root, plans, write = work_dir(spark, "test_archive_slices"), [], ST.overwrite_partitions
    PF.store_history(spark, recs(spark, [("1.1.1.1", s, d) for s in ("li", "se") for d in (D1, D2)]), root, [])
    monkeypatch.setattr(ST, "overwrite_partitions", lambda df, *a: (
        plans.append(df._jdf.queryExecution().executedPlan().toString()), write(df, *a)))
    assert PF.archive_history(spark, root, f"{root}/archive", D2) == 2
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)
    archived = PF.read_with_archive(spark, f"{root}/by_apex", f"{root}/archive").where("archived")
    assert sorted((r.source, r.observed_date) for r in archived.collect()) == [("li", D1), ("se", D1)]


def test_retention_and_archive(spark):
    root = work_dir(spark, "test_retention")
    rows = recs(spark, [("1.1.1.1", "li", dt.date(2026, 5, 24)), ("2.2.2.2", "li", dt.date(2026, 5, 25))])
    PF.store_history(spark, rows, root, [])
    assert PF.apply_retention(spark, root, dt.date(2026, 11, 20), 180) == 1
    assert [r.response for r in PF.read_stored_history(spark, root).collect()] == ["2.2.2.2"]
    assert [r.response for r in PF.read_stored_history(spark, root, "by_response").collect()] == ["2.2.2.2"]

    root2 = work_dir(spark, "test_archive")
    PF.store_history(spark, rows, root2, [])
    store2, archive = f"{root2}/by_apex", f"{root2}/archive"
    assert PF.archive_history(spark, root2, archive, dt.date(2026, 5, 25)) == 1
    assert PF.archive_history(spark, root2, archive, dt.date(2026, 5, 25)) == 0  # nothing moves twice
    both = sorted((r.response, r.archived) for r in PF.read_with_archive(spark, store2, archive).collect())
    assert both == [("1.1.1.1", True), ("2.2.2.2", False)]


def test_snapshot_retention_keeps_newest(spark):
    root = work_dir(spark, "test_snapshots")
    days = [dt.date(2026, 5, d) for d in range(18, 28)]
    PF.store_history(spark, recs(spark, [("1.1.1.1", "li", d) for d in days]), root, [])
    PF.drop_old_snapshots(spark, root, 7)
    kept = sorted(r.observed_date for r in PF.read_stored_history(spark, root).collect())
    assert kept == days[-7:]


def test_snapshot_retention_tells_bases_of_one_source_apart(spark):
    root = work_dir(spark, "test_two_bases")
    days = [dt.date(2026, 5, d) for d in range(18, 22)]
    lists = recs(spark, [("1.1.1.1", "li", d) for d in days[:2]]).withColumn("basis", F.lit("toplist"))
    PF.store_history(spark, recs(spark, [("2.2.2.2", "li", d) for d in days]).union(lists), root, [])
    assert PF.drop_old_snapshots(spark, root, 2) == 2
    for copy in ("by_apex", "by_response"):
        kept = sorted((r.basis, r.observed_date) for r in PF.read_stored_history(spark, root, copy).collect())
        assert kept == [("toplist", d) for d in days[:2]] + [("zonefile", d) for d in days[2:]]


def test_publication_replaces_partition(spark):
    root = work_dir(spark, "test_docs")
    tables = Tables(spark, data_dir("sf0.001"))
    docs = PC.cctld_documents(tables)
    PC.publish_snapshot(spark, docs, root)
    n = PC.read_documents(spark, root).count()
    PC.publish_snapshot(spark, docs, root)
    PC.publish_snapshot(spark, docs.limit(0), root)  # an empty load publishes nothing
    assert PC.read_documents(spark, root).count() == n == docs.count()


def test_target_day_run_is_rerunnable(spark):
    tables = Tables(spark, data_dir("sf0.001"))
    root = work_dir(spark, "test_target_day")
    T = dt.date(2026, 5, 31)
    docs = PC.cctld_documents(tables, T)
    first = PF.run_target_day(spark, tables, root, T, 7, documents=docs)
    hist = lambda: sorted(tuple(r) for r in ST.read_history(spark, f"{root}/history/by_apex").drop("month").collect())
    cur = lambda: sorted(tuple(r) for r in PF.read_current(spark, f"{root}/current").collect())
    h1, c1 = hist(), cur()
    second = PF.run_target_day(spark, tables, root, T, 7, documents=docs)
    assert hist() == h1 and cur() == c1
    documents = spark.read.parquet(ST.latest_version_path(spark, f"{root}/documents"))
    profiles = R.apex_profiles(R.filter_records(spark.createDataFrame(
        ST.read_history(spark, f"{root}/history/by_apex").collect()), basis="zonefile"))
    known = {r.apex for r in profiles.select("apex").collect()}
    updated = sum(r.fqdn in known and r.fqdn.endswith("." + r.tld) for r in documents.select("fqdn", "tld").collect())
    assert first["documents_updated"] == second["documents_updated"] == updated > 0
    picks = PF.latest_source_day(spark, data_dir("sf0.001"), T)
    assert first["slices"] == picks.select("source").distinct().count()


def test_current_state_is_the_same_in_any_order_of_days(spark):
    tables = Tables(spark, data_dir("sf0.001"))
    days, results = [dt.date(2026, 5, 22), dt.date(2026, 5, 31)], []
    for order in (days, days[::-1]):
        root = work_dir(spark, "test_day_order")
        for day in order:
            PF.run_target_day(spark, tables, root, day)
        current = PF.read_current(spark, f"{root}/current")
        results.append(sorted(tuple(r) for r in current.collect()))
    assert results[0] == results[1] != []


def test_slices_from_partitioned_landing(spark):
    from zonelens.sources.measurements import read_measurements, slices_from_paths

    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "dns_measurements.parquet"))
    landing = work_dir(spark, "test_landing")
    raw.write.partitionBy("basis", "source", "year", "month", "day").parquet(landing)
    scan = read_measurements(spark, landing, basis="zonefile")
    expected = sorted({(r.source, dt.date(r.year, r.month, r.day))
                       for r in raw.where("basis = 'zonefile'").select("source", "year", "month", "day").collect()})
    assert PF.raw_slices(scan, basis="zonefile") == expected
    assert slices_from_paths(["/x/flat.parquet"]) is None
