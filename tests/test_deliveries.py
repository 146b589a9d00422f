"""Tables kept up to date day by day equal one load of everything."""

import datetime as dt
from collections import Counter

from table_folders import data_dir
from zonelens.plans import deliveries, fdns, network, zone_corpus
from zonelens.plans.catalog import Tables


def test_current_state_after_backfill_and_replay(spark):
    tables = data_dir("sf0.001")
    runs = fdns.current_state_upsert(spark, tables).orderBy("run").collect()
    newest = max(r.observed_date for r in runs)
    assert runs[-1].observed_date == newest and (runs[-1].inserted, runs[-1].raised) == (0, 0)
    assert sum(r.inserted for r in runs) == runs[-1].table_keys == fdns.fdns_current_state(spark, tables).count()


def test_repeated_deliveries_change_nothing(spark):
    tables = data_dir("sf0.001")
    rows = deliveries.stored_tables_reload(spark, tables).collect()
    got = {(r.table_name, r.day): r.row_count for r in rows}
    assert {name for name, _ in got} == {"ranking", "zone_records", "address_registry", "resolution", "reverse_dns"}
    for name, load, day in (("ranking", network.toplist_load, "observed_date"),
                            ("address_registry", network.rir_delegations_load, "last_modified"),
                            ("resolution", network.active_resolution_load, "observed_date")):
        once = Counter(r[day] for r in load(spark, tables).select(day).collect())
        assert {d: n for (table, d), n in got.items() if table == name} == once


def test_corrected_delivery_clears_rejects_and_old_rows(spark, tmp_path):
    day, other = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    t = Tables(spark, data_dir("sf0.001"))
    schema = "list_date date, line_no long, line string"
    stored = lambda name: sorted((r[0], r[1]) for r in spark.read.parquet(f"{tmp_path}/{name}").select(
        *(("observed_date", "domain") if name == "ranking" else ("list_date", "line"))).collect())
    deliver = lambda rows: deliveries.store_ranking(t, spark.createDataFrame(rows, schema), str(tmp_path))
    deliver([(day, 1, "1,one.com"), (day, 2, "broken"), (other, 1, "1,two.com"), (other, 2, "worse")])
    assert stored("ranking_rejects") == [(day, "broken"), (other, "worse")]
    deliver([(day, 1, "1,one.com"), (day, 2, "2,mended.com")])
    assert stored("ranking_rejects") == [(other, "worse")]
    assert stored("ranking") == [(day, "mended.com"), (day, "one.com"), (other, "two.com")]
    deliver([(other, 1, "nothing usable")])
    assert stored("ranking") == [(day, "mended.com"), (day, "one.com")]
    assert stored("ranking_rejects") == [(other, "nothing usable")]


def test_zone_documents_are_published_once_and_archived(spark, tmp_path):
    t, root = Tables(spark, data_dir("sf0.001")), str(tmp_path)
    lines = lambda day, names: spark.createDataFrame(
        [("com", day, f"{name}.com.\t300\tIN\tNS\tns1.host.net.") for name in names], "tld string, snapshot_date date, line string")
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 8)
    documents = lambda part="documents": sorted(
        (r.fqdn, r.is_new, r.snapshot_date) for r in spark.read.parquet(f"{root}/{part}").select("fqdn", "is_new", "snapshot_date").collect())
    zone_corpus.publish_zones(t, lines(first, ["old", "gone"]), root, first, 7)
    assert documents() == [("gone.com", False, first), ("old.com", False, first)]
    for _ in range(2):
        zone_corpus.publish_zones(t, lines(second, ["old", "new"]), root, second, 7)
        assert documents() == [("new.com", True, second), ("old.com", False, second)]
        assert documents("archive") == [("gone.com", False, first), ("old.com", False, first)]
    zone_corpus.publish_zones(t, lines(second, []), root, second, 7)
    assert len(documents()) == 2
