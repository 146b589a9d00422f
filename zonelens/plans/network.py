"""Address, ranking and resolution jobs: registry blocks, address lookups,
prefix overlaps, rankings, active and reverse resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelens.functions.ipv4 import ipv4_to_long
from zonelens.operators import netblocks as NB
from zonelens.operators import pivots
from zonelens.plans import params as P
from zonelens.plans.catalog import Tables, work_dir
from zonelens.plans.fdns import history
from zonelens.sources import rankings as RK
from zonelens.sources import registry as RG
from zonelens.sources import resolution as RS


# --- registry -------------------------------------------------------------------

def rir_delegations_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RG.load_rir_delegations(Tables(spark, tables_dir).read("rir_lines"))


def _hosting_addresses(t: Tables) -> DataFrame:
    a = history(t).where(F.col("query_type") == "A").select(F.col("response").alias("ip")).distinct()
    return a.withColumn("ip4", ipv4_to_long(F.col("ip"))).where(F.col("ip4").isNotNull())


def ip_registry_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    blocks = RG.load_rir_delegations(t.read("rir_lines"))
    return NB.lookup_ip_registry(_hosting_addresses(t), blocks).select(
        "ip", "ip4", "prefix_start", "prefix_end", "prefix_len", "country", "source")


def prefix_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    prefixes = history(t).where(F.col("query_type") == "A").select("ip_prefix")
    blocks = RG.load_rir_delegations(t.read("rir_lines"))
    return NB.prefix_overlaps(prefixes, blocks)


def ip_country_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses whose measured country differs from their registry block's."""
    t = Tables(spark, tables_dir)
    a = history(t).where((F.col("query_type") == "A") & (F.col("country") != ""))
    per = a.groupBy(F.col("response").alias("ip"), F.col("country").alias("measured_country")).agg(
        F.count_distinct("apex").alias("apexes"))
    blocks = RG.load_rir_delegations(t.read("rir_lines"))
    addrs = per.select("ip").distinct().withColumn("ip4", ipv4_to_long(F.col("ip"))).where(F.col("ip4").isNotNull())
    reg = NB.lookup_ip_registry(addrs, blocks, fields=["prefix_start", "prefix_len", "country"]).select(
        "ip", F.col("country").alias("registry_country"))
    return (
        per.join(reg, "ip")
        .where((F.col("registry_country") != "") & (F.col("registry_country") != F.col("measured_country")))
        .select("ip", "measured_country", "registry_country", "apexes")
    )


# --- rankings -------------------------------------------------------------------

def toplist_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return RK.load_ranking(t.read("toplist_lines"), t.matcher)


def top_ranked_targets(spark: SparkSession, tables_dir: str, n: int = P.TOP_TARGETS) -> DataFrame:
    """The ``n`` best-ranked names of the newest ranking."""
    ranks = toplist_load(spark, tables_dir)
    newest = ranks.agg(F.max("observed_date").alias("observed_date"))
    latest = ranks.join(F.broadcast(newest), "observed_date", "left_semi")
    return latest.orderBy("rank", "domain").limit(n).select("rank", "domain", "apex")


def ranking_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ranked domain's best rank per day against the previous ranking day."""
    ranks = toplist_load(spark, tables_dir)
    best = ranks.groupBy("observed_date", "domain").agg(F.min("rank").alias("rank"))
    days = ranks.select("observed_date").distinct().withColumn(
        "prev_date", F.lag("observed_date").over(Window.orderBy("observed_date")))
    cur = best.join(F.broadcast(days.where(F.col("prev_date").isNotNull())), "observed_date")
    prev = best.select(F.col("observed_date").alias("prev_date"), "domain", F.col("rank").alias("prev_rank"))
    return cur.join(prev, ["prev_date", "domain"], "left").select(
        "observed_date", "domain", "rank", "prev_rank", (F.col("prev_rank") - F.col("rank")).alias("change"))


# --- resolution ---------------------------------------------------------------------

def active_resolution_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return RS.dns_observations(t.read("dns_answers"), t.matcher)


def ptr_targets(spark: SparkSession, tables_dir: str, limit: int = P.PTR_TARGETS) -> DataFrame:
    return RS.ptr_targets(active_resolution_load(spark, tables_dir), limit)


def ptr_lookup_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ptr = t.read("ptr_answers")
    attribution = RS.address_attribution(history(t), ptr.select("ip"))
    return RS.rdns_observations(ptr, t.matcher, attribution)


def rdns_provider_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = ptr_lookup_load(spark, tables_dir)
    return rows.groupBy("ptr_apex").agg(
        F.count_distinct("ip4").alias("addresses"),
        F.count_distinct("observed_date").alias("days"),
        F.count_distinct(F.when(F.col("asn") != 0, F.col("asn"))).alias("asns"),
    )


def toplist_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking lines rejected by the loader, with list date, line number and reason."""
    return RK.ranking_rejects(Tables(spark, tables_dir).read("toplist_lines"))


def rir_delegations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registry file: lines read, delegations kept and whether it loaded."""
    return RG.delegation_load_report(Tables(spark, tables_dir).read("rir_lines"))


def resolution_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (fqdn, record type, value) of active resolution: first and last
    day seen and the number of days, as dns_history does for measurements."""
    obs = active_resolution_load(spark, tables_dir)
    return obs.groupBy("fqdn", "apex", "record_type", "value").agg(
        F.min("observed_date").alias("first_seen"),
        F.max("observed_date").alias("last_seen"),
        F.count_distinct("observed_date").alias("days_seen"),
    )


def rir_whois_json_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk WHOIS dumps as a registry table of exact blocks."""
    return RG.load_rir_whois_json(Tables(spark, tables_dir).read("rir_whois_json"))


def rir_whois_json_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of bulk WHOIS dumps that can't be used, with the reason."""
    return RG.whois_rejects(Tables(spark, tables_dir).read("rir_whois_json"))


def hosting_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosted domains and addresses per organisation named in WHOIS dumps; the
    dumps' broken lines are stored beside, for a look at them."""
    t = Tables(spark, tables_dir)
    lines = t.read("rir_whois_json")
    RG.whois_rejects(lines).write.parquet(f"{work_dir(spark, 'hosting_by_owner')}/rejects")
    return pivots.hosting_by_owner(history(t), RG.whois_networks(lines))
