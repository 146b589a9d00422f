"""Certificate-transparency and event jobs, and the host-name suffix map."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.operators import brands as BR
from zonelens.operators import ct as CTO
from zonelens.operators.suffixes import registrable_domains as _registrable
from zonelens.plans.catalog import Tables, work_dir
from zonelens.plans.corpus import zone_rollup
from zonelens.plans.fdns import history
from zonelens.operators.corpus import clean_list_names
from zonelens.sources import ct as CT
from zonelens.streaming.events import distinct_events


def observations(t: Tables) -> DataFrame:
    return CT.ct_observations(t.read("ct_entries"), t.matcher)


def ct_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the log entries, append observations partitioned by month and
    quarantine undecodable entries; returns the stored observations."""
    t = Tables(spark, tables_dir)
    decoded = CT.decode_entries(t.read("ct_entries")).persist(StorageLevel.MEMORY_AND_DISK)
    root = work_dir(spark, "ct_observations")
    obs = CT.observations_from_decoded(decoded, t.matcher)
    obs.withColumn("month", F.date_format("observed_date", "yyyyMM").cast("int")).write.mode("append").partitionBy(
        "month").parquet(f"{root}/observations")
    CT.ct_rejects(decoded).write.mode("append").parquet(f"{root}/rejects")
    decoded.unpersist()
    stored = spark.read.parquet(f"{root}/observations")
    return stored.select("fqdn", "apex", "observed_date", "ct_log_source", "cert_index", "has_wildcard")


def ct_daily_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CTO.ct_daily_state(CTO.ct_state_rows(observations(Tables(spark, tables_dir))))


def ct_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CTO.ct_trends(CTO.ct_state_rows(observations(Tables(spark, tables_dir))))


def ct_trends_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CTO.ct_trends_exact(observations(Tables(spark, tables_dir)))


def ct_new_apexes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CTO.ct_new_apexes_daily(observations(Tables(spark, tables_dir)))


def ct_unlisted_apexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Certificate apexes missing from every list, zone file and measurement."""
    t = Tables(spark, tables_dir)
    listed = clean_list_names(t.read("domain_lists")).select(F.lower("fqdn").alias("name"))
    zoned = zone_rollup(t).select(F.lower("apex").alias("name"))
    measured = history(t).select(F.col("apex").alias("name"))
    known = listed.unionByName(zoned).unionByName(measured)
    return CTO.ct_unlisted_apexes(observations(t), known)


def registrable_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every host name of the measurements with its suffix and apex."""
    t = Tables(spark, tables_dir)
    raw = t.read("dns_measurements")
    hosts = raw.select(F.explode(F.array(
        "query_name", "ns_address", "mx_address", "cname_name", "dname_name", "soa_mname")).alias("host"))
    return _registrable(hosts, t.read("suffix_rules"))


def new_domains_brand_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly registered domains from the event stream that look like a brand."""
    t = Tables(spark, tables_dir)
    ev = distinct_events(t.read("zone_events")).where(F.col("topic") == "newly_registered_domain")
    names = ev.groupBy("name").agg(F.min("event_time").alias("first_event"), F.first("collapsed").alias("collapsed"))
    m = BR.match_brands(names, ["name"], "collapsed", t.read("brands"))
    return m.join(names.select("name", "first_event"), "name").select(
        "name", "brand", "first_event", "match_kind", "distance")


def ct_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log entries that could not be decoded, with log, index and reason."""
    return CT.ct_rejects(CT.decode_entries(Tables(spark, tables_dir).read("ct_entries")))


def ct_fqdn_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Certificate names with their measured addresses, network, country and
    DNSSEC validation, stored by month."""
    t = Tables(spark, tables_dir)
    rows = CTO.enrich_observations(observations(t), history(t), t.read("dnssec_checks"))
    root = work_dir(spark, "ct_enriched")
    rows.withColumn("month", F.date_format("observed_date", "yyyyMM").cast("int")).write.partitionBy("month").parquet(root)
    return spark.read.parquet(root).select(*rows.columns)


def ct_network_daily_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain and day: estimated names, networks, countries and addresses,
    and the share validated by DNSSEC, read from stored mergeable states."""
    root = work_dir(spark, "ct_network_states")
    CTO.network_state_rows(ct_fqdn_enrichment(spark, tables_dir)).write.parquet(root)
    return CTO.merged_network_states(spark.read.parquet(root), ["apex", "observed_date"])
