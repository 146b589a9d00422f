"""One ledger of when and where every domain was seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.operators.corpus import clean_list_names
from zonelens.plans import ct, fdns, network
from zonelens.plans.catalog import Tables
from zonelens.plans.corpus import zone_rollup
from zonelens.streaming.events import distinct_events


def ledger(sightings: DataFrame) -> DataFrame:
    """``dataset, apex, day`` rows -> per apex its first and last day, number
    of days, datasets, and the datasets that had it first."""
    per_day = sightings.where(F.col("apex") != "").groupBy("apex", "day").agg(
        F.array_sort(F.collect_set("dataset")).alias("datasets"))
    return per_day.groupBy("apex").agg(
        F.min("day").alias("first_seen"),
        F.max("day").alias("last_seen"),
        F.count("*").alias("days"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("datasets")))).alias("datasets"),
        F.min_by("datasets", "day").alias("first_datasets"),
    )


def domain_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger over lists, zone files, events, measurements, rankings,
    resolver answers and certificates."""
    t = Tables(spark, tables_dir)
    named = {
        "lists": clean_list_names(t.read("domain_lists")).select("fqdn", F.col("list_date").alias("day")),
        "zones": zone_rollup(t).select(F.col("apex").alias("fqdn"), F.col("snapshot_date").alias("day")),
        "events": distinct_events(t.read("zone_events")).select(F.col("name").alias("fqdn"), F.col("event_date").alias("day")),
    }
    loaded = {
        "measurements": fdns.history(t),
        "rankings": network.toplist_load(spark, tables_dir),
        "resolutions": network.active_resolution_load(spark, tables_dir),
        "certificates": ct.observations(t),
    }
    parts = [t.matcher.annotate(df.distinct(), "fqdn", suffix_col=None).select(F.lit(name).alias("dataset"), "apex", "day")
             for name, df in named.items()]
    parts += [df.select(F.lit(name).alias("dataset"), F.lower("apex").alias("apex"), F.col("observed_date").alias("day"))
              for name, df in loaded.items()]
    sightings = parts[0]
    for part in parts[1:]:
        sightings = sightings.unionByName(part)
    return ledger(sightings)
