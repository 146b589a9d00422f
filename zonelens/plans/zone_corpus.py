"""gTLD zone files -> published, searchable domain documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.functions.names import last_two_labels
from zonelens.operators import brands as BR
from zonelens.operators import corpus as C
from zonelens.operators import zones as Z
from zonelens.plans import params as P
from zonelens.plans.catalog import Tables, work_dir
from zonelens.plans.corpus import publish_snapshot, read_documents, register_views
from zonelens.plans.deliveries import store_zone_records
from zonelens.sources import tables as ST
from zonelens.sources import zonefile as ZF

_PLACE = ["snapshot_date", "tld"]


def zone_documents(rollup: DataFrame, brands: DataFrame, target: dt.date, look_back: int) -> DataFrame:
    """One document per domain of each TLD's newest snapshot in the
    ``look_back`` days up to ``target``, with its delegation, brand matches and
    scores. ``is_new``: the TLD's snapshot before that one lacks the domain."""
    dates = rollup.select("tld", "snapshot_date").distinct()
    recent = F.col("snapshot_date").between(F.lit(target - dt.timedelta(days=look_back - 1)), F.lit(target))
    used = dates.where(recent).groupBy("tld").agg(F.max("snapshot_date").alias("data_date"))
    before = dates.join(used, "tld").where("snapshot_date < data_date").groupBy("tld").agg(
        F.max("snapshot_date").alias("snapshot_date"))
    known = rollup.join(before, ["tld", "snapshot_date"], "left_semi").select(
        "tld", F.col("apex").alias("fqdn"), F.lit(True).alias("known"))
    zone = F.struct("nameservers", F.col("ns_ttl").cast("int").alias("ns_ttl"), "has_dnssec", "record_count").alias("zone")
    names = rollup.join(used.withColumn("snapshot_date", F.col("data_date")), ["tld", "snapshot_date"]).select(
        "tld", F.col("apex").alias("fqdn"), "data_date", zone)
    docs = C.document_defaults(C.label_features(names)).withColumn("snapshot_date", F.lit(target))
    for field in ("nameservers", "ns_ttl", "has_dnssec", "record_count"):
        docs = docs.withColumn(field, F.col(f"zone.{field}"))
    none = F.array().cast("array<string>")
    marked = (
        docs.withColumn("ns_apex", F.coalesce(last_two_labels(F.get("nameservers", 0)), F.lit("")))
        .join(BR.brands_of_names(docs, brands), ["fqdn", "tld"], "left")
        .join(known, ["tld", "fqdn"], "left")
        .join(before.select("tld", F.lit(True).alias("compared")), "tld", "left")
        .withColumn("brand_matches", F.coalesce("brands", none))
        .withColumn("brand_kinds", F.coalesce("brand_kinds", none))
        .withColumn("is_new", F.col("compared").isNotNull() & F.col("known").isNull())
    )
    return BR.score_domains(marked).select(*C.DOCUMENT_COLUMNS)


def archive_snapshots(spark: SparkSession, root: str, archive: str) -> int:
    """Move all but each TLD's newest published snapshot to ``archive``;
    returns how many were moved. The archive has the same layout."""
    docs = read_documents(spark, root)
    current = docs.groupBy("tld").agg(F.max("snapshot_date").alias("newest"))
    older = docs.join(current, "tld").where("snapshot_date < newest").drop("newest")
    ST.overwrite_partitions(older, archive, ["tld", "snapshot_date"], ["fqdn"])
    return ST.clear_partitions(spark, root, older.select("tld", "snapshot_date"))


def publish_zones(t: Tables, lines: DataFrame, root: str, target: dt.date, look_back: int) -> None:
    """Bring zone files into the tables under ``root``: ``zone_records`` and
    their rejects, ``delegations``, ``documents`` (older ones go to
    ``archive``) and ``statistics`` per TLD. A delivery without usable records
    publishes nothing, and a repeated one changes nothing."""
    spark = t.spark
    store_zone_records(t, lines, root)
    if not ST.path_exists(spark, f"{root}/zone_records"):
        return
    days = lines.select(*_PLACE).distinct()
    records = spark.read.parquet(f"{root}/zone_records").join(days, _PLACE, "left_semi")
    ST.replace_partitions(Z.zone_rollup(records), f"{root}/delegations", _PLACE, days, ["apex"])
    if not ST.path_exists(spark, f"{root}/delegations"):
        return
    rollup = spark.read.parquet(f"{root}/delegations")
    publish_snapshot(spark, zone_documents(rollup, t.read("brands"), target, look_back), f"{root}/documents")
    if not ST.path_exists(spark, f"{root}/documents"):
        return
    archive_snapshots(spark, f"{root}/documents", f"{root}/archive")
    register_views(spark, f"{root}/documents", "zone_domains")
    current = C.current_snapshots(read_documents(spark, f"{root}/documents"))
    ST.overwrite_partitions(C.risk_band_counts(current), f"{root}/statistics", ["tld"])


def zone_corpus_publish(spark: SparkSession, tables_dir: str, target: dt.date = P.TARGET_DATE,
                        look_back: int = P.LOOK_BACK_DAYS) -> DataFrame:
    """Publish the domains of each gTLD's newest zone file; gives the current documents."""
    t, root = Tables(spark, tables_dir), work_dir(spark, "zone_corpus")
    lines = t.read("zone_lines")
    publish_zones(t, lines, root, target, look_back)
    if ST.path_exists(spark, f"{root}/documents"):
        return C.current_snapshots(read_documents(spark, f"{root}/documents")).select(*C.DOCUMENT_COLUMNS)
    return zone_documents(Z.zone_rollup(ZF.load_zone_records(lines)), t.read("brands"), target, look_back).limit(0)
