"""Forward-DNS record history: normalisation, latest state, profiles, history.

``normalize_records`` turns wide raw measurements into the narrow history
(one row per usable response, duplicates kept). Every other operator here
takes that history as input and is a pure DataFrame transformation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelens.functions.names import last_two_labels, strip_trailing_dots
from zonelens.operators.suffixes import SuffixMatcher
from zonelens.sources.measurements import file_day

# The record types the history keeps, by the type of the answer.
SUPPORTED_TYPES = ["A", "AAAA", "NS", "MX", "CNAME", "DNAME", "TXT", "SOA", "DS", "DNSKEY"]
# The record types a domain profile is built from.
PROFILE_TYPES = ["A", "AAAA", "NS", "MX", "DS", "DNSKEY"]

_HOST_VALUE = {
    "NS": "ns_address",
    "MX": "mx_address",
    "CNAME": "cname_name",
    "DNAME": "dname_name",
    "SOA": "soa_mname",
}
_TEXT_VALUE = {"A": "ip4_address", "AAAA": "ip6_address", "TXT": "txt_text"}


def response_value() -> Column:
    """The loaded value of a raw row, chosen by its ``response_type``."""
    rt = F.col("response_type")
    expr = None
    for t, c in _TEXT_VALUE.items():
        expr = (F.when(rt == t, F.col(c))) if expr is None else expr.when(rt == t, F.col(c))
    for t, c in _HOST_VALUE.items():
        expr = expr.when(rt == t, strip_trailing_dots(F.col(c)))
    expr = expr.when(rt == "DS", F.coalesce(F.col("ds_key_tag").cast("string"), F.lit("0")))
    expr = expr.when(rt == "DNSKEY", F.coalesce(F.col("dnskey_algorithm").cast("string"), F.lit("0")))
    return expr


def unsigned32_or_zero(c: Column) -> Column:
    """Decimal digits with a value below 2^32, else 0 (AS sets, text, overflow)."""
    ok = c.rlike("^0*[0-9]{1,10}$")
    v = F.when(ok, c.cast("long"))
    return F.when(v < F.lit(4294967296), v).otherwise(F.lit(0).cast("long"))


def normalize_records(
    raw: DataFrame,
    matcher: SuffixMatcher,
    observed_date: Column | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Raw measurements -> ``dns_records`` rows.

    The type filter is written on the raw ``response_type`` so it reaches the
    Parquet scan. ``observed_date`` defaults to the file's day; a target-day
    run passes the requested date instead. ``keep`` names extra raw columns to
    carry along (for example a data date)."""
    rows = raw.where(F.col("response_type").isin(SUPPORTED_TYPES))
    out = rows.select(
        strip_trailing_dots(F.col("query_name")).alias("query_name"),
        F.col("response_type").alias("query_type"),
        response_value().alias("response"),
        F.coalesce(F.col("response_ttl"), F.lit(0).cast("long")).alias("ttl"),
        F.coalesce(F.col("country"), F.lit("")).alias("country"),
        unsigned32_or_zero(F.col("as")).alias("asn"),
        F.coalesce(F.col("as_full"), F.lit("")).alias("asn_name"),
        F.coalesce(F.col("ip_prefix"), F.lit("")).alias("ip_prefix"),
        "basis",
        "source",
        (observed_date if observed_date is not None else file_day()).alias("observed_date"),
        *(keep or []),
    ).where(F.col("response").isNotNull() & (F.col("response") != ""))
    out = matcher.annotate(out, "query_name", suffix_col=None, apex_col="apex")
    cols = ["apex", "query_name", "query_type", "response", "ttl", "country", "asn", "asn_name",
            "ip_prefix", "basis", "source", "observed_date"]
    return out.select(*cols, *(keep or []))


def filter_records(
    records: DataFrame,
    types: list[str] | None = None,
    date: dt.date | None = None,
    basis: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Slice the history by record types, day, basis and source."""
    out = records
    if types is not None:
        out = out.where(F.col("query_type").isin(list(types)))
    if date is not None:
        out = out.where(F.col("observed_date") == F.lit(date))
    if basis is not None:
        out = out.where(F.col("basis") == basis)
    if source is not None:
        out = out.where(F.col("source") == source)
    return out


KEY = ["apex", "query_type", "response"]


def _state_rows(records: DataFrame) -> DataFrame:
    return records.select(*KEY, "ttl", "source", F.col("observed_date").alias("last_seen"))


def daily_current(records: DataFrame, date: dt.date | None = None) -> DataFrame:
    """One current-state row per (apex, query_type, response).

    Per key the newest day wins; among that day's rows the smallest source,
    then the smallest ttl. With ``date`` only that day is rolled. Planned as
    a window top-1 (partial top-1 before the shuffle), not a struct minimum,
    which would force a sort-based aggregation."""
    recs = records if date is None else records.where(F.col("observed_date") == F.lit(date))
    return merge_current(None, _state_rows(recs))


def daily_states(records: DataFrame) -> DataFrame:
    """One state per (apex, query_type, response, day): ``last_seen`` is the
    day; ttl and source from the smallest source, then smallest ttl."""
    return latest_version(_state_rows(records), [*KEY, "last_seen"], [F.col("source").asc(), F.col("ttl").asc()])


def latest_version(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
) -> DataFrame:
    """Keep the first row per key under ``order`` (highest version first).

    Planned as a window top-1, which Spark runs as a partial per-partition
    top-1 before the shuffle (WindowGroupLimit), so duplicates do not cross
    the network."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merge_current(current: DataFrame | None, daily: DataFrame) -> DataFrame:
    """Upsert daily states into the current table: the higher ``last_seen``
    wins; on equal days the smaller (source, ttl), so the merge is
    order-independent and replaying a day changes nothing."""
    cols = ["apex", "query_type", "response", "ttl", "source", "last_seen"]
    both = daily.select(*cols) if current is None else current.select(*cols).unionByName(daily.select(*cols))
    return newest_states(both)


def newest_states(states: DataFrame, placed_by: list[str] | None = None) -> DataFrame:
    """The newest state of each key; on equal days the smaller (source, ttl).
    ``placed_by`` names columns that follow from the key and by which the rows
    are partitioned already, which saves a shuffle."""
    order = [F.col("last_seen").desc(), F.col("source").asc(), F.col("ttl").asc()]
    return latest_version(states, [*(placed_by or []), *KEY], order)


def _sorted_set(cond: Column) -> Column:
    return F.array_sort(F.collect_set(F.when(cond, F.col("response"))))


def apex_profiles(records: DataFrame) -> DataFrame:
    """Per (basis, observed_date, apex): sorted distinct A, AAAA, NS and MX
    responses, ``ns_apex``, ``has_dnssec`` and ``record_count``.

    Only A, AAAA, NS, MX, DS and DNSKEY rows take part; subdomain rows count
    towards their apex; duplicates count in ``record_count``. The sets are
    built with partial aggregation, so each task ships one small set per apex
    rather than its rows."""
    qt = F.col("query_type")
    prof = (
        records.where(qt.isin(PROFILE_TYPES))
        .groupBy("basis", "observed_date", "apex")
        .agg(
            _sorted_set(qt == "A").alias("a_records"),
            _sorted_set(qt == "AAAA").alias("aaaa_records"),
            _sorted_set(qt == "NS").alias("nameservers"),
            _sorted_set(qt == "MX").alias("mx_records"),
            F.max(qt.isin("DS", "DNSKEY")).alias("has_dnssec"),
            F.count(F.lit(1)).alias("record_count"),
        )
    )
    first_ns = F.get(F.col("nameservers"), 0)
    return prof.withColumn("ns_apex", F.coalesce(last_two_labels(first_ns), F.lit(""))).select(
        "basis", "observed_date", "apex", "a_records", "aaaa_records", "nameservers", "mx_records",
        "ns_apex", "has_dnssec", "record_count",
    )


def load_summary(records: DataFrame) -> DataFrame:
    """Per (observed_date, basis, source): records, A records, distinct ASNs."""
    return records.groupBy("observed_date", "basis", "source").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("query_type") == "A").alias("a_records"),
        F.count_distinct(F.when(F.col("asn") != 0, F.col("asn"))).alias("asns"),
    )


def dns_history(records: DataFrame, apexes: DataFrame | None = None) -> DataFrame:
    """Every (apex, type, response) ever seen, with first/last day, days seen,
    rows and sources.

    Rows are first rolled to (key, day, source) counts; the day and source
    sets per key are then bounded by the retention window and the number of
    sources, so ``collect_set`` on them stays small."""
    recs = records if apexes is None else records.join(apexes.select("apex").distinct(), "apex", "left_semi")
    return _history_from_per_day(_per_day(recs))


def _per_day(records: DataFrame) -> DataFrame:
    return records.groupBy(*KEY, "observed_date", "source").agg(F.count(F.lit(1)).alias("n"))


def _history_from_per_day(per_day: DataFrame) -> DataFrame:
    return per_day.groupBy(*KEY).agg(
        F.min("observed_date").alias("first_seen"),
        F.max("observed_date").alias("last_seen"),
        F.size(F.collect_set("observed_date")).cast("long").alias("days_seen"),
        F.sum("n").alias("records"),
        F.size(F.collect_set("source")).cast("long").alias("sources"),
    )


def record_runs(records: DataFrame) -> DataFrame:
    """Unbroken runs of each (apex, type, response) over the apex's measured days.

    The apex's measured days are numbered once (a window per apex over at most
    one row per day); each key's days are then numbered per key, and
    ``day_index - key_row_number`` is constant within a run (gaps and
    islands). No window ever holds all keys of an apex."""
    key_days = records.select(*KEY, "observed_date").distinct()
    apex_days = key_days.select("apex", "observed_date").distinct()
    apex_days = apex_days.withColumn(
        "day_index", F.row_number().over(Window.partitionBy("apex").orderBy("observed_date"))
    )
    kd = key_days.join(apex_days, ["apex", "observed_date"])
    grp = F.col("day_index") - F.row_number().over(Window.partitionBy(*KEY).orderBy("observed_date"))
    return (
        kd.withColumn("grp", grp)
        .groupBy(*KEY, "grp")
        .agg(
            F.min("observed_date").alias("run_start"),
            F.max("observed_date").alias("run_end"),
            F.count(F.lit(1)).alias("days"),
        )
        .drop("grp")
    )


def daily_changes(records: DataFrame) -> DataFrame:
    """Per (day, record type): keys first seen and last seen that day.

    The grid of days and types is every measured day crossed with the ten
    supported types, kept where the type occurs at all (a semi join on a
    table of at most ten rows)."""
    per_day = _per_day(records)
    hist = _history_from_per_day(per_day)
    first = hist.groupBy(F.col("first_seen").alias("observed_date"), "query_type").agg(
        F.count(F.lit(1)).alias("first_seen_keys"))
    last = hist.groupBy(F.col("last_seen").alias("observed_date"), "query_type").agg(
        F.count(F.lit(1)).alias("last_seen_keys"))
    # Days and types come from the same per-day rows as the history, so the
    # record history is read and shuffled once.
    types = per_day.select("query_type").distinct()
    grid = (
        per_day.select("observed_date").distinct()
        .withColumn("query_type", F.explode(F.array(*[F.lit(t) for t in SUPPORTED_TYPES])))
        .join(F.broadcast(types), "query_type", "left_semi")
    )
    return (
        grid.join(first, ["observed_date", "query_type"], "left")
        .join(last, ["observed_date", "query_type"], "left")
        .select(
            "observed_date", "query_type",
            F.coalesce("first_seen_keys", F.lit(0).cast("long")).alias("first_seen_keys"),
            F.coalesce("last_seen_keys", F.lit(0).cast("long")).alias("last_seen_keys"),
        )
    )


def subdomain_counts(records: DataFrame) -> DataFrame:
    """Per apex: distinct lower-cased query names, rows and days measured."""
    return records.groupBy("apex").agg(
        F.count_distinct(F.lower("query_name")).alias("names"),
        F.count(F.lit(1)).alias("records"),
        F.size(F.collect_set("observed_date")).cast("long").alias("days"),
    )


def retention_keep(records: DataFrame, as_of: dt.date, days: int = 180) -> DataFrame:
    """Rows still inside the retention: ``observed_date + days > as_of``."""
    return records.where(F.date_add(F.col("observed_date"), days) > F.lit(as_of))


def newest_snapshots(records: DataFrame, keep: int = 7) -> DataFrame:
    """Per (basis, source): its ``keep`` newest days with their row counts."""
    per_day = records.groupBy("basis", "source", "observed_date").agg(F.count(F.lit(1)).alias("records"))
    rank = F.row_number().over(Window.partitionBy("basis", "source").orderBy(F.col("observed_date").desc()))
    return per_day.withColumn("_r", rank).where(F.col("_r") <= keep).drop("_r")
