"""Pivots over the record history and profiles: from an address, nameserver
or mail host to the domains sharing it, hosting attribution, cohorts,
infrastructure index, clusters and rankings.

Shared infrastructure is heavily skewed (parking nameservers, CDN addresses),
so every pivot returns counts or one row per (host, domain), never a domain
array per host. Distinct counts are planned by Spark as two-level
aggregations (first by (host, domain), then by host), which spreads a hot
host over many tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelens.functions.ipv4 import ipv4_to_long, is_dotted_quad
from zonelens.functions.names import last_label
from zonelens.operators.netblocks import smallest_networks
from zonelens.operators.suffixes import SuffixMatcher


def domains_by_response(records: DataFrame, query_type: str, seeds: DataFrame | None = None) -> DataFrame:
    """One row per (response, apex) of a record type: rows, first and last day.

    ``seeds`` (column ``response``) restricts the pivot to some hosts with a
    semi join."""
    r = records.where(F.col("query_type") == query_type)
    if seeds is not None:
        r = r.join(seeds.select("response").distinct(), "response", "left_semi")
    return r.groupBy("response", "apex").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("observed_date").alias("first_seen"),
        F.max("observed_date").alias("last_seen"),
    )


def domains_of_hosts(records: DataFrame, hosts: list[tuple[str, str]]) -> DataFrame:
    """One row per given (record type, response) and domain that ever had it.

    The pairs are literals, so they reach the scan of a stored history."""
    given = reduce(or_, [(F.col("response") == host) & (F.col("query_type") == kind) for kind, host in hosts], F.lit(False))
    return records.where(given).groupBy("query_type", "response", "apex").agg(
        F.count("*").alias("records"),
        F.min("observed_date").alias("first_seen"),
        F.max("observed_date").alias("last_seen"),
    )


def ns_change_alerts(profiles: DataFrame, matcher: SuffixMatcher, parking: str) -> DataFrame:
    """Providers that serve a domain but did not on its previous measured day,
    if they are the ``parking`` provider or were never seen on an earlier day.

    A nameserver's provider is its registrable domain, or the host itself
    where it has none."""
    served = profiles.where((F.col("apex") != "") & (F.size("nameservers") > 0)).select(
        "apex", "observed_date", "nameservers", F.explode("nameservers").alias("host"))
    served = matcher.annotate(served, "host", suffix_col=None, apex_col="provider").withColumn(
        "provider", F.when(F.col("provider") != "", F.col("provider")).otherwise(F.lower("host")))
    first = served.groupBy("provider").agg(F.min("observed_date").alias("first_day"))
    days = served.groupBy("apex", "observed_date", "nameservers").agg(F.collect_set("provider").alias("providers"))
    before = Window.partitionBy("apex").orderBy("observed_date")
    added = days.select(
        "apex", "observed_date", F.lag("observed_date").over(before).alias("previous_date"),
        F.lag("nameservers").over(before).alias("old_nameservers"), F.col("nameservers").alias("new_nameservers"),
        F.array_except("providers", F.lag("providers").over(before)).alias("added"),
    ).withColumn("provider", F.explode("added"))
    reason = F.when(F.col("provider") == parking, "parking").when(F.col("first_day") == F.col("observed_date"), "new_provider")
    return added.join(first, "provider").withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "apex", "observed_date", "provider", "reason", "previous_date", "old_nameservers", "new_nameservers")


def top_shared_responses(records: DataFrame, query_type: str = "A", k: int = 5,
                         source: str | None = None) -> DataFrame:
    """The ``k`` responses with most rows (ties by response), with distinct
    domains; ``source`` limits the rows to one measurement source."""
    rows = records.where(F.col("query_type") == query_type)
    if source is not None:
        rows = rows.where(F.col("source") == source)
    per = rows.groupBy("response").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("apex").alias("domains"))
    top = per.orderBy(F.col("records").desc(), F.col("response").asc()).limit(k)
    w = Window.orderBy(F.col("records").desc(), F.col("response").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "response", "records", "domains")


def _smallest_per_key(df: DataFrame, key: str | list[str], value: str) -> DataFrame:
    """Smallest ``value`` per key, as a window top-1 over distinct pairs (a
    hash aggregate, then a partial top-1 before the shuffle) rather than a
    string minimum, which Spark can only aggregate by sorting."""
    keys = [key] if isinstance(key, str) else key
    pairs = df.select(*keys, value).distinct()
    w = Window.partitionBy(*keys).orderBy(F.col(value).asc())
    return pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def hosting_by_asn(records: DataFrame) -> DataFrame:
    """Per ASN (0 = unknown): distinct domains and addresses, rows, and the
    smallest non-empty network name."""
    a = records.where(F.col("query_type").isin("A", "AAAA"))
    # Several distinct counts multiply their input rows, so repeats are added up first.
    once = a.groupBy("asn", "apex", "response").agg(F.count(F.lit(1)).alias("records"))
    counts = once.groupBy("asn").agg(
        F.count_distinct("apex").alias("domains"),
        F.count_distinct("response").alias("addresses"),
        F.sum("records").alias("records"),
    )
    names = _smallest_per_key(a.where(F.col("asn_name") != ""), "asn", "asn_name")
    return counts.join(names, "asn", "left").select(
        "asn", F.coalesce("asn_name", F.lit("")).alias("asn_name"), "domains", "addresses", "records")


def hosting_by_country(records: DataFrame) -> DataFrame:
    """Per country: distinct domains, addresses and known networks, and rows."""
    a = records.where(F.col("query_type").isin("A", "AAAA"))
    once = a.groupBy("country", "apex", "response", "asn").agg(F.count(F.lit(1)).alias("records"))
    return once.groupBy("country").agg(
        F.count_distinct("apex").alias("domains"),
        F.count_distinct("response").alias("addresses"),
        F.count_distinct(F.when(F.col("asn") != 0, F.col("asn"))).alias("asns"),
        F.sum("records").alias("records"),
    )


def network_shared_customers(records: DataFrame) -> DataFrame:
    """Each pair of networks that host the same domains: how many they share
    (``shared``), share on one day (``same_day``) and host in all, and
    ``overlap``, the shared part of the smaller network.

    Most domains use one network and drop out before any pair is made. The
    others are first counted by the networks and days that they use, so pairs
    are made once for each such combination, not for each domain."""
    hosted = records.where(F.col("query_type").isin("A", "AAAA") & (F.col("asn") != 0) & (F.col("apex") != ""))
    used = hosted.groupBy(F.lower("apex").alias("apex"), F.col("asn").cast("long").alias("asn")).agg(
        F.array_sort(F.collect_set("observed_date")).alias("days"))
    sizes = used.groupBy("asn").agg(F.count("*").alias("domains"))
    combinations = (
        used.groupBy("apex").agg(F.array_sort(F.collect_list(F.struct("asn", "days"))).alias("networks"))
        .where(F.size("networks") > 1)
        .groupBy("networks").agg(F.count("*").alias("n"))
    )
    later = F.slice("networks", F.col("place") + 2, F.size("networks"))
    pairs = (
        combinations.select("n", "networks", F.posexplode("networks").alias("place", "a"))
        .select("n", "a", F.explode(later).alias("b"))
        .groupBy(F.col("a.asn").alias("asn_a"), F.col("b.asn").alias("asn_b"))
        .agg(F.sum("n").alias("shared"),
             F.sum(F.when(F.arrays_overlap("a.days", "b.days"), F.col("n")).otherwise(0)).alias("same_day"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(sizes.toDF(f"asn_{side}", f"domains_{side}"), f"asn_{side}")
    return pairs.select("asn_a", "asn_b", "shared", "same_day", "domains_a", "domains_b",
                        (F.col("shared") / F.least("domains_a", "domains_b")).alias("overlap"))


def ns_cohorts(profiles: DataFrame) -> DataFrame:
    """Domains sharing exactly the same (sorted) nameserver set: how many,
    and the smallest apex."""
    p = profiles.where(F.size("nameservers") > 0)
    counts = p.groupBy("nameservers").agg(F.count(F.lit(1)).alias("domains"))
    first = _smallest_per_key(p, "nameservers", "apex").withColumnRenamed("apex", "first_apex")
    return counts.join(first, "nameservers").select("nameservers", "domains", "first_apex")


def ns_apex_cohorts(profiles: DataFrame) -> DataFrame:
    """Per registered domain of the first nameserver: domains, distinct
    nameserver sets, signed domains."""
    p = profiles.where(F.col("ns_apex") != "")
    return p.groupBy("ns_apex").agg(
        F.count(F.lit(1)).alias("domains"),
        F.count_distinct(F.array_join("nameservers", " ")).alias("ns_sets"),
        F.count_if("has_dnssec").alias("signed"),
    )


def mail_provider_reach(profiles: DataFrame, matcher: SuffixMatcher) -> DataFrame:
    """Per registered domain of mail hosts: domains using it, hosts under it,
    and self-hosted domains."""
    mx = profiles.select("apex", F.explode("mx_records").alias("mx"))
    mx = matcher.annotate(mx, "mx", suffix_col=None, apex_col="mx_apex")
    mx = mx.where(F.col("mx_apex") != "")
    return mx.groupBy("mx_apex").agg(
        F.count_distinct("apex").alias("domains"),
        F.count_distinct("mx").alias("hosts"),
        F.count_distinct(F.when(F.col("apex") == F.col("mx_apex"), F.col("apex"))).alias("self_hosted"),
    )


def dnssec_adoption(profiles: DataFrame) -> DataFrame:
    src = F.when(F.col("apex") == "", F.lit("")).otherwise(last_label("apex"))
    return (
        profiles.groupBy(src.alias("source"), "observed_date")
        .agg(F.count(F.lit(1)).alias("domains"), F.count_if("has_dnssec").alias("signed"))
        .withColumn("share", F.col("signed").cast("double") / F.col("domains").cast("double"))
    )


def a_record_changes(profiles: DataFrame) -> DataFrame:
    """Per apex: days profiled, day-to-day changes of its A set, distinct A."""
    w = Window.partitionBy("apex").orderBy("observed_date")
    prev = F.lag("a_records").over(w)
    churn = profiles.select("apex", F.when(prev.isNotNull() & (prev != F.col("a_records")), 1).otherwise(0).alias("c"))
    per = churn.groupBy("apex").agg(F.count(F.lit(1)).alias("days"), F.sum("c").cast("long").alias("changes"))
    addrs = profiles.select("apex", F.explode("a_records").alias("a")).groupBy("apex").agg(
        F.count_distinct("a").alias("distinct_a"))
    return per.join(addrs, "apex", "left").select(
        "apex", "days", "changes", F.coalesce("distinct_a", F.lit(0).cast("long")).alias("distinct_a"))


def infrastructure_index(records: DataFrame, matcher: SuffixMatcher) -> DataFrame:
    """Per (host, role) of NS and MX responses: domains referencing it, the
    host's own A addresses (matched case-insensitively on the query name)
    and its registrable domain."""
    hosts = records.where(F.col("query_type").isin("NS", "MX")).select(
        F.col("response").alias("host"), F.col("query_type").alias("role"), "apex")
    per = hosts.groupBy("host", "role").agg(F.count_distinct("apex").alias("domains"))
    addrs = (
        records.where(F.col("query_type") == "A")
        .select(F.lower("query_name").alias("_name"), "response")
        .join(per.select(F.lower("host").alias("_name")).distinct(), "_name", "left_semi")
        .groupBy("_name").agg(F.array_sort(F.collect_set("response")).alias("addresses"))
    )
    out = per.withColumn("_name", F.lower("host")).join(addrs, "_name", "left")
    out = matcher.annotate(out, "host", suffix_col=None, apex_col="host_apex")
    return out.select(
        "host", "role", "host_apex", "domains",
        F.coalesce("addresses", F.array().cast("array<string>")).alias("addresses"),
    )


def prefix_popularity(records: DataFrame, k: int = 10) -> DataFrame:
    """Per week (Monday start): the ``k`` prefixes hosting most distinct domains."""
    a = records.where((F.col("query_type") == "A") & (F.col("ip_prefix") != ""))
    per = a.groupBy(F.to_date(F.date_trunc("week", F.col("observed_date"))).alias("week_start"), "ip_prefix").agg(
        F.count_distinct("apex").alias("domains"), F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("week_start").orderBy(F.col("domains").desc(), F.col("records").desc(),
                                                 F.col("ip_prefix").asc())
    return per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "week_start", "rank", "ip_prefix", "domains", "records")


def hosting_by_owner(records: DataFrame, networks: DataFrame) -> DataFrame:
    """Per organisation: the ``networks`` (one row per range, with ``org``) that
    hosting addresses belong to, these addresses, and the domains on them.

    An address belongs to the smallest network that holds it; addresses
    without one count for the organisation ''."""
    hosted = records.where((F.col("query_type") == "A") & is_dotted_quad("response")).select("apex", "response").distinct()
    addresses = hosted.select("response").distinct().withColumn("ip4", ipv4_to_long("response"))
    owned = smallest_networks(addresses, networks.select("range_start", "range_end", "org")).select(
        "response", F.coalesce("network.org", F.lit("")).alias("org"),
        F.when(F.col("network").isNotNull(), F.struct("network.range_start", "network.size")).alias("network"))
    per_network = owned.groupBy("org", "network").agg(F.count("*").alias("addresses"))
    sizes = per_network.groupBy("org").agg(F.count("network").alias("networks"), F.sum("addresses").alias("addresses"))
    domains = hosted.join(owned, "response").select("org", "apex").distinct().groupBy("org").agg(F.count("*").alias("domains"))
    return sizes.join(domains, "org").select("org", "networks", "addresses", "domains")
