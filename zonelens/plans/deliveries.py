"""Stored tables that take daily deliveries, also late or repeated ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.operators.records import latest_version
from zonelens.plans.catalog import Tables, staged, work_dir
from zonelens.plans.fdns import history
from zonelens.sources import rankings as RK
from zonelens.sources import registry as RG
from zonelens.sources import resolution as RS
from zonelens.sources import tables as ST
from zonelens.sources import zonefile as ZF


def store_ranking(t: Tables, lines: DataFrame, root: str) -> None:
    """Replace the delivered ranking days; rejected lines go beside them."""
    days = lines.select("list_date", F.col("list_date").alias("observed_date"))
    ST.replace_partitions(RK.load_ranking(lines, t.matcher), f"{root}/ranking", ["observed_date"], days, ["rank"])
    ST.replace_partitions(RK.ranking_rejects(lines), f"{root}/ranking_rejects", ["list_date"], days)


def store_zone_records(t: Tables, lines: DataFrame, root: str) -> None:
    """Replace the delivered (TLD, day) zone files; rejected lines go beside them."""
    place = ["snapshot_date", "tld"]
    ST.replace_partitions(ZF.load_zone_records(lines), f"{root}/zone_records", place, lines, ["owner"])
    ST.replace_partitions(ZF.zone_rejects(lines), f"{root}/zone_rejects", place, lines)


def store_registry(t: Tables, lines: DataFrame, root: str) -> None:
    """Merge registry files into the block table. The newest file decides a
    block; a block that a newer file lacks stays."""
    table = f"{root}/address_registry"
    blocks, before = RG.load_rir_delegations(lines), ST.latest_version_path(t.spark, table)
    if before:
        blocks = t.spark.read.parquet(before).unionByName(blocks)
    latest = latest_version(blocks, ["prefix_start", "prefix_end"], [F.desc("last_modified"), F.asc("source")])
    latest.write.parquet(ST.new_version(t.spark, table))


def _merge_days(t: Tables, rows: DataFrame, table: str, day: dt.date, keys: list[str], order: list[Column]) -> None:
    """Merge one day's rows into that day's partition; the first in ``order`` stays."""
    if ST.path_exists(t.spark, table):
        stored = t.spark.read.schema(rows.schema).parquet(table).where(F.col("observed_date") == F.lit(day))
        rows = stored.select(*rows.columns).unionByName(rows)
    with staged(latest_version(rows, [*keys, "observed_date"], order), "merged_day") as merged:
        ST.overwrite_partitions(merged, table, ["observed_date"], keys)


def store_resolution(t: Tables, answers: DataFrame, root: str, day: dt.date) -> None:
    """Merge one day's resolver answers; the latest answer per value stays."""
    _merge_days(t, RS.dns_observations(answers, t.matcher), f"{root}/resolution", day,
                ["fqdn", "record_type", "value"], [F.desc("observed_at"), F.desc("ttl")])


def store_reverse_dns(t: Tables, answers: DataFrame, root: str, day: dt.date, attribution: DataFrame) -> None:
    """Merge one day's reverse lookups; the latest answer per address stays."""
    _merge_days(t, RS.rdns_observations(answers, t.matcher, attribution), f"{root}/reverse_dns", day,
                ["ip4"], [F.desc("last_seen"), F.asc("ptr")])


def _days(lines: DataFrame, day: Column) -> list[dt.date]:
    """The delivered days, oldest first, and the newest once more."""
    days = sorted(r["day"] for r in lines.select(day.alias("day")).distinct().collect())
    return days + days[-1:]


def stored_tables_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver every input day by day into five stored tables, the newest day
    twice, and count each table's rows per day."""
    t, root = Tables(spark, tables_dir), work_dir(spark, "deliveries")
    for name, column, store in (("toplist_lines", "list_date", store_ranking),
                                ("zone_lines", "snapshot_date", store_zone_records),
                                ("rir_lines", "file_date", store_registry)):
        lines = t.read(name)
        for day in _days(lines, F.col(column)):
            store(t, lines.where(F.col(column) == F.lit(day)), root)
    observed = F.to_date("observed_at")
    answers, ptr = t.read("dns_answers"), t.read("ptr_answers")
    for day in _days(answers, observed):
        store_resolution(t, answers.where(observed == F.lit(day)), root, day)
    with staged(RS.address_attribution(history(t), ptr.select("ip")), "attribution") as attribution:
        for day in _days(ptr, observed):
            store_reverse_dns(t, ptr.where(observed == F.lit(day)), root, day, attribution)

    counts = None
    for name, column in (("ranking", "observed_date"), ("zone_records", "snapshot_date"),
                         ("address_registry", "last_modified"), ("resolution", "observed_date"),
                         ("reverse_dns", "observed_date")):
        table = f"{root}/{name}"
        path = ST.latest_version_path(spark, table) or table
        if ST.path_exists(spark, path):
            per_day = spark.read.parquet(path).groupBy(F.lit(name).alias("table_name"), F.col(column).alias("day"))
            rows = per_day.agg(F.count("*").alias("row_count"))
            counts = rows if counts is None else counts.unionByName(rows)
    return counts if counts is not None else spark.createDataFrame([], "table_name string, day date, row_count long")
