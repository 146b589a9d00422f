"""Clusters of domains with shared infrastructure, kept up to date day by day.

Under one root lie two tables, each with one partition per day: ``links`` has
every (domain, value) pair on the day it was first seen, ``log`` every domain
whose cluster was new or changed that day. A day's records meet these tables
only; earlier records are never read again.

A cluster enters the day as a single node and merges with others through the
day's new links. Only where a value has come to be held by too many domains
may a cluster fall apart; its members then enter as nodes of their own, with
all their links.

A node is named by the day its domain was first seen and the domain, so the
smallest name in a cluster is its oldest member, and newcomers never rename it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.operators.clusters import LINK_TYPES, connected_components, spread, value_links
from zonelens.operators.records import latest_version
from zonelens.plans import params as P
from zonelens.plans.catalog import Scratch, Tables, staged, work_dir
from zonelens.plans.fdns import history
from zonelens.sources.tables import path_exists

LINKS = "apex string, value string, observed_date date"
LOG = "apex string, node string, cluster string, previous string, observed_date date"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _store_day(rows: DataFrame, path: str, day: dt.date) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/observed_date={day.isoformat()}")


def extend_clusters(records: DataFrame, day: dt.date, root: str, max_degree: int = P.CLUSTER_MAX_DEGREE) -> None:
    """Bring the clusters under ``root`` up to date with the ``records`` of ``day``.

    Days go in ascending order. Running a day again, also after it broke off,
    replaces what it stored; after a correction of an earlier day, run the
    days from there on again."""
    spark, earlier = records.sparkSession, F.col("observed_date") < F.lit(day)
    scratch = Scratch(spark, "cluster_log")
    known = _stored(spark, f"{root}/links", LINKS).where(earlier).drop("observed_date")
    log = _stored(spark, f"{root}/log", LOG).where(earlier)

    today = scratch.keep(value_links(records))
    repeated = known.join(today, ["apex", "value"], "left_semi")
    _store_day(today.join(spread(repeated), ["apex", "value"], "left_anti"), f"{root}/links", day)
    new = spark.read.schema("apex string, value string").parquet(f"{root}/links/observed_date={day.isoformat()}")

    if new.isEmpty():  # nothing can have changed
        scratch.drop()
        return _store_day(log.drop("observed_date").limit(0), f"{root}/log", day)

    # What a day brings is kept by itself: being small on most days, it is then
    # taken to the stored links and members, which stay where they are.
    members = scratch.keep(latest_version(log, ["apex"], [F.col("observed_date").desc()]).select("apex", "node", "cluster"))

    # Values that linked domains until yesterday and are now held by too many.
    links = known.withColumn("known", F.lit(True)).unionByName(new.withColumn("known", F.lit(False)))
    held = links.join(new.select("value").distinct(), "value", "left_semi").groupBy("value").agg(
        F.count("*").alias("holders"), F.count_if("known").alias("before"))
    outgrown = scratch.keep(held.where(F.col("before").between(2, max_degree) & (F.col("holders") > max_degree)).select("value"))
    shaken = scratch.keep(known.join(outgrown, "value", "left_semi").select("apex").distinct())
    doubtful = scratch.keep(members.join(shaken, "apex", "left_semi").select("cluster", F.lit(True).alias("alone")).distinct())

    arrived = scratch.keep(new.select("apex").distinct())
    newcomers = arrived.join(spread(members.join(arrived, "apex", "left_semi")), "apex", "left_anti").withColumn(
        "node", F.concat(F.lit(f"{day.isoformat()}|"), "apex"))
    placed = scratch.keep(
        members.join(doubtful, "cluster", "left")
        .select("apex", "node", "cluster", F.coalesce("alone", F.lit(False)).alias("alone"))
        .unionByName(newcomers.select("apex", "node", F.lit(None).cast("string").alias("cluster"), F.lit(True).alias("alone")))
        .withColumn("part", F.when(F.col("alone"), F.col("node")).otherwise(F.col("cluster"))))

    alone = scratch.keep(placed.where("alone").select("apex", "part"))
    values = scratch.keep(links.join(alone, "apex", "left_semi").select("value").union(new.select("value")).distinct())
    holders = scratch.keep(links.join(values, "value", "left_semi").select("apex", "value"))
    linking = holders.groupBy("value").count().where(F.col("count").between(2, max_degree))
    linked = scratch.keep(holders.join(spread(linking), "value", "left_semi"))
    edges = scratch.keep(linked.join(spread(placed.select("apex", "part")), "apex").select(F.col("part").alias("apex"), "value").distinct())
    nodes = edges.select("apex").union(alone.select("part")).distinct()
    merged = connected_components(nodes, edges).select(F.col("apex").alias("part"), F.col("cluster_id").alias("now"))

    changed = placed.join(merged, "part").where(~F.col("now").eqNullSafe(F.col("cluster")))
    _store_day(changed.select("apex", "node", F.col("now").alias("cluster"), F.col("cluster").alias("previous")), f"{root}/log", day)
    scratch.drop()


def membership_log(spark: SparkSession, root: str) -> DataFrame:
    """``observed_date, apex, cluster_id, previous_id``: every domain that was
    new or changed its cluster on a day. A domain's newest row has its cluster."""
    start = F.lit(len("2000-01-01|") + 1)
    return _stored(spark, f"{root}/log", LOG).select(
        "observed_date", "apex", F.substr("cluster", start).alias("cluster_id"), F.substr("previous", start).alias("previous_id"))


def cluster_membership_log(spark: SparkSession, tables_dir: str, max_degree: int = P.CLUSTER_MAX_DEGREE) -> DataFrame:
    """Follow the clusters of domains through every measured day: who joined, and which groups merged or split."""
    root = work_dir(spark, "cluster_membership_log")
    rows = history(Tables(spark, tables_dir)).where(F.col("query_type").isin(LINK_TYPES) & (F.col("apex") != ""))
    # A link that is measured again changes nothing, so each is delivered on its first day.
    first = rows.groupBy("apex", "query_type", "response").agg(F.min("observed_date").alias("observed_date"))
    with staged(first, "dated_links") as dated:
        for day in sorted(r["observed_date"] for r in dated.select("observed_date").distinct().collect()):
            extend_clusters(dated.where(F.col("observed_date") == F.lit(day)), day, root, max_degree)
    return membership_log(spark, root)
