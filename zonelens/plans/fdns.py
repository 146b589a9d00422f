"""Forward-DNS jobs: load the record history, roll current state, profiles,
history, pivots and reports. Each job takes a Spark session and the folder
holding the input tables and returns a DataFrame."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonelens.operators import pivots, records as R
from zonelens.operators.clusters import shared_infrastructure_clusters as clusters
from zonelens.plans import params as P
from zonelens.plans.catalog import Tables, staged, work_dir
from zonelens.schemas import DNS_RECORDS, RECORD_COLUMNS, STORED_RECORDS
from zonelens.sources import measurements as M
from zonelens.sources import tables as ST


#: The stored copies of the history, and what each is clustered by.
HISTORY_COPIES = {
    "by_apex": ["apex", "query_type", "response"],
    "by_response": ["response", "query_type", "apex"],
}


#: Folder of a stored history among the input tables.
STORED_HISTORY = "dns_history"


def history(t: Tables, copy: str = "by_apex") -> DataFrame:
    """The normalised record history: the stored one if the tables' folder
    holds it (see ``store_history``), else made from every raw measurement."""
    stored = f"{t.root}/{STORED_HISTORY}"
    if ST.path_exists(t.spark, f"{stored}/{copy}"):
        return read_stored_history(t.spark, stored, copy)
    return R.normalize_records(t.read("dns_measurements"), t.matcher)


def _raw(spark: SparkSession, tables_dir: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, tables_dir)
    return t, t.read("dns_measurements")


# --- load -----------------------------------------------------------------

def store_history(spark: SparkSession, recs: DataFrame, root: str, slices: list[tuple[str, dt.date]],
                  copies: Iterable[str] = tuple(HISTORY_COPIES)) -> None:
    """Replace the given (source, day) slices in the copies of the history
    under ``root``: one clustered by apex, one by response for reverse pivots.

    All copies are written from the same stored rows, so the raw rows are read
    and normalised once. These are stored by slice, so that a copy can sort
    each slice on its own."""
    with staged(ST.with_month(recs), "normalised_records", ST.HISTORY_PARTITIONS) as rows:
        for copy in copies:
            ST.replace_history_slices(spark, rows, f"{root}/{copy}", slices, HISTORY_COPIES[copy])


def read_stored_history(spark: SparkSession, root: str, copy: str = "by_apex") -> DataFrame:
    schema = STORED_RECORDS
    return ST.read_history(spark, f"{root}/{copy}", schema).select(*RECORD_COLUMNS)


def raw_slices(raw: DataFrame, basis: str | None = None, sources: list[str] | None = None
               ) -> list[tuple[str, dt.date]]:
    """The (source, day) slices of a raw scan of ``read_measurements(...,
    basis, sources)`` (pass the same filters).

    With files laid out under ``basis=/source=/year=/month=/day=`` the slices
    come from the scan's file listing, which the planner holds already, so no
    job runs; a flat table falls back to a distinct query on its location
    columns."""
    from_paths = M.slices_from_paths(raw.inputFiles(), basis, sources)
    if from_paths is not None:
        return from_paths
    rows = raw.select("source", M.file_day().alias("d")).distinct().collect()
    return [(r["source"], r["d"]) for r in rows]


def fdns_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every raw measurement into the stored history, replacing each
    (source, day) slice, and return the stored rows."""
    t, raw = _raw(spark, tables_dir)
    root = work_dir(spark, "fdns_history")
    store_history(spark, R.normalize_records(raw, t.matcher), root, raw_slices(raw))
    return read_stored_history(spark, root)


def fdns_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All days' states upserted into a stored current table; the newest day wins."""
    table = f"{work_dir(spark, 'current_state')}/current"
    upsert_current(spark, R.daily_states(history(Tables(spark, tables_dir))), table)
    return read_current(spark, table)


def _state_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("apex"), F.lit(buckets)).cast("int")


def read_current(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop("bucket")


def upsert_current(spark: SparkSession, states: DataFrame, table: str, buckets: int = P.STATE_BUCKETS) -> list[int]:
    """Merge daily states into the current-state table, which is split into
    ``buckets`` by a hash of the domain; gives the buckets that it rewrote.

    Only buckets that ``states`` touch are read and replaced, each at once, so
    the cost of a day follows its own domains. Running an upsert again, also
    after it broke off, gives the same table. A table keeps its number of buckets."""
    with staged(states.withColumn("bucket", _state_bucket(buckets)), "daily_states") as placed:
        return _merge_placed(spark, placed, table)


def _merge_placed(spark: SparkSession, placed: DataFrame, table: str) -> list[int]:
    """Merge stored states that know their bucket into the table.

    Rows are shuffled once, by bucket, which is also how they are written. The
    old buckets are replaced only after all of the new ones are written, so
    they can be read meanwhile."""
    touched = sorted(r["bucket"] for r in placed.select("bucket").distinct().collect())
    if touched:
        rows = placed
        if ST.path_exists(spark, table):  # other buckets' folders are not read
            rows = rows.unionByName(spark.read.parquet(table).where(F.col("bucket").isin(touched)))
        ST.overwrite_partitions(R.newest_states(rows.repartition("bucket"), ["bucket"]), table, ["bucket"])
    return touched


def current_state_upsert(spark: SparkSession, tables_dir: str, since: dt.date = P.ARCHIVE_BEFORE) -> DataFrame:
    """Maintain the current-state table day by day and report each run.

    The days from ``since`` on come first, then the earlier ones as a
    backfill, then the newest once more as a replay. A run of one day only adds
    keys or moves their ``last_seen`` to that day, so what it changed follows
    from two counts of the table before and after it."""
    store, hist = _stored(spark, tables_dir, "current_state_upsert")
    table = f"{_root(store)}/current"
    days = sorted(r["observed_date"] for r in hist.select("observed_date").distinct().collect())
    order = [d for d in days if d >= since] + [d for d in days if d < since] + days[-1:]
    runs, seen_on = [], dict.fromkeys(days, 0)  # keys last seen on each day
    for run, day in enumerate(order, 1):
        before = sum(seen_on.values()), seen_on[day]
        states = R.daily_states(hist.where(F.col("observed_date") == F.lit(day)))
        with staged(states.withColumn("bucket", _state_bucket(P.STATE_BUCKETS)), "daily_states") as placed:
            day_keys = placed.count()
            _merge_placed(spark, placed, table)
        seen_on |= {r["last_seen"]: r["count"] for r in read_current(spark, table).groupBy("last_seen").count().collect()}
        keys = sum(seen_on.values())
        inserted = keys - before[0]
        runs.append((run, day, day_keys, inserted, seen_on[day] - before[1] - inserted, keys))
    return spark.createDataFrame(
        runs, "run int, observed_date date, day_keys long, inserted long, raised long, table_keys long")


def fdns_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.load_summary(history(Tables(spark, tables_dir)))


def apex_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.apex_profiles(history(Tables(spark, tables_dir)))


def _zonefile_profiles(t: Tables, day: dt.date | None = None) -> DataFrame:
    recs = R.filter_records(history(t), basis="zonefile", date=day)
    return R.apex_profiles(recs)


def dnssec_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivots.dnssec_adoption(_zonefile_profiles(Tables(spark, tables_dir)))


def a_record_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivots.a_record_changes(_zonefile_profiles(Tables(spark, tables_dir)))


def ns_cohorts(spark: SparkSession, tables_dir: str, day: dt.date = P.TARGET_DATE) -> DataFrame:
    return pivots.ns_cohorts(_zonefile_profiles(Tables(spark, tables_dir), day))


def ns_apex_cohorts(spark: SparkSession, tables_dir: str, day: dt.date = P.TARGET_DATE) -> DataFrame:
    return pivots.ns_apex_cohorts(_zonefile_profiles(Tables(spark, tables_dir), day))


def mail_provider_reach(spark: SparkSession, tables_dir: str, day: dt.date = P.TARGET_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pivots.mail_provider_reach(_zonefile_profiles(t, day), t.matcher)


def dns_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dns_history(history(Tables(spark, tables_dir)))


def dns_record_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.record_runs(history(Tables(spark, tables_dir)))


def dns_daily_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_changes(history(Tables(spark, tables_dir)))


def subdomain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.subdomain_counts(history(Tables(spark, tables_dir)))


def domains_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivots.domains_by_response(history(Tables(spark, tables_dir)), "A")


def domains_by_nameserver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivots.domains_by_response(history(Tables(spark, tables_dir)), "NS")


def domains_by_mail_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivots.domains_by_response(history(Tables(spark, tables_dir)), "MX")


def pivot_from_hosts(spark: SparkSession, tables_dir: str,
                     hosts: list[tuple[str, str]] = P.PIVOT_HOSTS) -> DataFrame:
    """All domains that ever used one of the given (record type, host) pairs.

    A stored history is read in response order, where a filter on the response
    skips most row groups; without one, the raw measurements are searched."""
    return pivots.domains_of_hosts(history(Tables(spark, tables_dir), "by_response"), hosts)


def ns_change_alerts(spark: SparkSession, tables_dir: str, parking: str = P.PARKING_PROVIDER) -> DataFrame:
    """Domains whose nameservers moved to a parking provider or to a provider never seen before."""
    t = Tables(spark, tables_dir)
    return pivots.ns_change_alerts(_zonefile_profiles(t), t.matcher, parking)


def top_shared_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivots.top_shared_responses(history(Tables(spark, tables_dir)), "A", 5)


def hosting_by_asn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivots.hosting_by_asn(history(Tables(spark, tables_dir)))


def hosting_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivots.hosting_by_country(history(Tables(spark, tables_dir)))


def network_shared_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks that host the same domains, at once or one after the other."""
    return pivots.network_shared_customers(history(Tables(spark, tables_dir)))


def infrastructure_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pivots.infrastructure_index(history(t), t.matcher)


def prefix_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivots.prefix_popularity(history(Tables(spark, tables_dir)), 10)


def shared_infrastructure_clusters(spark: SparkSession, tables_dir: str,
                                   max_degree: int = P.CLUSTER_MAX_DEGREE) -> DataFrame:
    return clusters(history(Tables(spark, tables_dir)), max_degree)


def measurement_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, raw = _raw(spark, tables_dir)
    return M.measurement_sources(raw)


def latest_source_day(spark: SparkSession, tables_dir: str, target: dt.date = P.TARGET_DATE,
                      look_back: int = P.LOOK_BACK_DAYS) -> DataFrame:
    _, raw = _raw(spark, tables_dir)
    return M.latest_source_day(raw, target, look_back)


def measurement_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file slice: failed, unsupported, empty, loaded, repeated, late.

    Repeats are counted on a 128-bit fingerprint of the whole row (two
    independent 64-bit hashes), so the shuffle carries fingerprints rather
    than full rows."""
    _, raw = _raw(spark, tables_dir)
    # Hashes pass over nulls, so where they stand is hashed as well.
    cols = [h for c in raw.columns for h in (F.col(c), F.col(c).isNull())]
    day = M.file_day()
    rt = F.col("response_type")
    value = R.response_value()
    loaded_type = rt.isin(R.SUPPORTED_TYPES)
    rows = raw.select(
        "basis", "source", day.alias("observed_date"),
        F.xxhash64(*cols).alias("h1"), F.xxhash64(F.lit("second"), *cols).alias("h2"),
        rt.isNull().alias("failed"),
        (rt.isNotNull() & ~loaded_type).alias("unsupported"),
        (loaded_type & (value.isNull() | (value == ""))).alias("empty"),
        (F.to_date(F.col("measured_at")) < day).alias("late"),
    )
    per_row = rows.groupBy("basis", "source", "observed_date", "h1", "h2", "failed", "unsupported", "empty", "late").agg(
        F.count(F.lit(1)).alias("n"))
    out = per_row.groupBy("basis", "source", "observed_date").agg(
        F.sum("n").alias("raw_rows"),
        F.sum(F.when(F.col("failed"), F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("unsupported"), F.col("n")).otherwise(0)).alias("unsupported"),
        F.sum(F.when(F.col("empty"), F.col("n")).otherwise(0)).alias("empty_value"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("late"),
    )
    return out.select(
        "basis", "source", "observed_date", "raw_rows", "failed", "unsupported", "empty_value",
        (F.col("raw_rows") - F.col("failed") - F.col("unsupported") - F.col("empty_value")).alias("loaded"),
        (F.col("raw_rows") - F.col("distinct_rows")).alias("repeated"),
        "late",
    )


# --- storage maintenance ----------------------------------------------------

def _stored(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, DataFrame]:
    t, raw = _raw(spark, tables_dir)
    root = work_dir(spark, job)
    store = f"{root}/by_apex"
    store_history(spark, R.normalize_records(raw, t.matcher), root, raw_slices(raw), ["by_apex"])
    return store, ST.read_history(spark, store, STORED_RECORDS)


def _root(store: str) -> str:
    return store.rsplit("/", 1)[0]


def _drop_slices(spark: SparkSession, root: str, slices: list[tuple[str, dt.date]]) -> int:
    """Empty the slices in every stored copy of the history; returns how many."""
    for copy in _copies(spark, root):
        ST.drop_history_slices(spark, copy, slices, ST.read_history(spark, copy, STORED_RECORDS))
    return len(slices)


def _copies(spark: SparkSession, root: str) -> list[str]:
    return [f"{root}/{copy}" for copy in HISTORY_COPIES if ST.path_exists(spark, f"{root}/{copy}")]


def apply_retention(spark: SparkSession, root: str, as_of: dt.date, days: int) -> int:
    """Delete the history slices whose day has expired; returns how many."""
    hist = ST.read_history(spark, f"{root}/by_apex", STORED_RECORDS)
    expired = (
        hist.select("source", "observed_date").distinct()
        .where(F.date_add(F.col("observed_date"), days) <= F.lit(as_of)).collect()
    )
    return _drop_slices(spark, root, [(r["source"], r["observed_date"]) for r in expired])


def records_retention(spark: SparkSession, tables_dir: str, as_of: dt.date = P.RETENTION_AS_OF,
                      days: int = P.RETENTION_DAYS) -> DataFrame:
    """Drop expired slices from the stored history and return what is kept."""
    store, _ = _stored(spark, tables_dir, "records_retention")
    apply_retention(spark, _root(store), as_of, days)
    return ST.read_history(spark, store, STORED_RECORDS).select(*RECORD_COLUMNS)


def drop_old_snapshots(spark: SparkSession, root: str, keep: int) -> int:
    """Keep each (basis, source)'s ``keep`` newest days and remove the others
    from every copy; returns how many were removed.

    A slice that another basis of the same source name still needs is written
    again without the expired basis."""
    hist = ST.read_history(spark, f"{root}/by_apex", STORED_RECORDS)
    place = ["basis", "source", "observed_date"]
    kept = R.newest_snapshots(hist, keep).select(*place)
    removed = [tuple(r) for r in hist.select(*place).distinct().join(kept, place, "left_anti").collect()]
    used = {(r["source"], r["observed_date"]) for r in kept.collect()}
    expired = {(source, day) for _, source, day in removed}
    _drop_slices(spark, root, sorted(expired - used))
    if shared := sorted(expired & used):
        slices = spark.createDataFrame(shared, "source string, observed_date date")
        staged = work_dir(spark, "kept_snapshots")
        hist.join(F.broadcast(slices), ["source", "observed_date"], "left_semi").join(
            F.broadcast(kept), place, "left_semi").write.parquet(staged)
        for copy in _copies(spark, root):
            ST.write_clustered(spark.read.parquet(staged), copy, ST.HISTORY_PARTITIONS,
                               HISTORY_COPIES[copy.rsplit("/", 1)[1]], mode="overwrite")
    return len(removed)


def snapshot_retention(spark: SparkSession, tables_dir: str, keep: int = P.SNAPSHOTS_KEPT) -> DataFrame:
    store, _ = _stored(spark, tables_dir, "snapshot_retention")
    drop_old_snapshots(spark, _root(store), keep)
    hist = ST.read_history(spark, store, STORED_RECORDS)
    return hist.groupBy("basis", "source", "observed_date").agg(F.count(F.lit(1)).alias("records"))


def archive_history(spark: SparkSession, root: str, archive: str, before: dt.date) -> int:
    """Move history days before ``before`` into ``archive`` laid out by
    year/month/day; the live slices are removed once the archive write
    succeeded. A rerun finds nothing left to move.

    Slices are copied one by one, as they are stored already in the order that
    the archive keeps, so no row is shuffled."""
    hist = ST.read_history(spark, f"{root}/by_apex", STORED_RECORDS)
    old = hist.where(F.col("observed_date") < F.lit(before))
    slices = [(r["source"], r["observed_date"]) for r in old.select("source", "observed_date").distinct().collect()]
    if not slices:
        return 0
    dated = (
        old.select(*RECORD_COLUMNS)
        .withColumn("year", F.year("observed_date"))
        .withColumn("mon", F.month("observed_date"))
        .withColumn("day", F.dayofmonth("observed_date"))
    )
    place = ["year", "mon", "day", "source"]

    def copy(source: str, day: dt.date) -> None:
        rows = dated.where((F.col("source") == source) & (F.col("observed_date") == F.lit(day)))
        ST.overwrite_partitions(rows.sortWithinPartitions(*place, "apex"), archive, place)

    ST.for_each_slice(copy, slices)
    return _drop_slices(spark, root, slices)


def read_with_archive(spark: SparkSession, store: str, archive: str) -> DataFrame:
    live = ST.read_history(spark, store, STORED_RECORDS).select(*RECORD_COLUMNS)
    out = live.withColumn("archived", F.lit(False))
    if ST.path_exists(spark, archive):
        arch = spark.read.schema(
            T.StructType(DNS_RECORDS.fields + [T.StructField(c, T.IntegerType()) for c in ("year", "mon", "day")])
        ).option("basePath", archive).parquet(archive).select(*RECORD_COLUMNS)
        out = out.unionByName(arch.withColumn("archived", F.lit(True)))
    return out


def records_archive(spark: SparkSession, tables_dir: str, before: dt.date = P.ARCHIVE_BEFORE) -> DataFrame:
    store, _ = _stored(spark, tables_dir, "records_archive")
    archive = f"{_root(store)}/archive"
    archive_history(spark, _root(store), archive, before)
    return read_with_archive(spark, store, archive)


# --- daily entry point -------------------------------------------------------

def run_target_day(
    spark: SparkSession,
    t: Tables,
    root: str,
    target: dt.date = P.TARGET_DATE,
    look_back: int = P.LOOK_BACK_DAYS,
    documents: DataFrame | None = None,
) -> dict:
    """The daily forward-DNS run for ``target``.

    For each (basis, source), its newest file day within the look-back is
    loaded stamped with ``target`` (``data_date`` keeps the file's day); the
    (source, target) slices are cleared first. The same rows then upsert the
    current-state table (a new version), write the load summary and, when
    ``documents`` are given, enrich them (a new version). Every write fails
    the run on error; a rerun rebuilds the same tables."""
    from zonelens.plans.corpus import write_enriched

    raw = t.read("dns_measurements")
    # One pick per (basis, source): a handful of rows. Turned into literal
    # predicates on the location columns, they prune the scan to the chosen
    # day directories (or row groups) instead of joining the whole table.
    picks = [(r["basis"], r["source"], r["data_date"])
             for r in M.latest_source_day(raw, target, look_back).collect()]
    chosen_cond = F.lit(False)
    for basis, source, day in picks:
        chosen_cond = chosen_cond | (
            (F.col("basis") == basis) & (F.col("source") == source) & (F.col("year") == day.year)
            & (F.col("month") == day.month) & (F.col("day") == day.day))
    chosen = raw.where(chosen_cond).withColumn("data_date", M.file_day())
    recs = R.normalize_records(chosen, t.matcher, observed_date=F.lit(target), keep=["data_date"])
    slices = sorted({(source, target) for _, source, _ in picks})
    loaded_sources = [source for source, _ in slices]
    hist = f"{root}/history"
    store_history(spark, recs, hist, slices)
    schema = T.StructType(STORED_RECORDS.fields + [T.StructField("data_date", T.DateType())])
    loaded = ST.read_history(spark, f"{hist}/by_apex", schema).where(F.col("observed_date") == F.lit(target))
    loaded = loaded.where(F.col("source").isin(loaded_sources))

    upsert_current(spark, R.daily_states(loaded), f"{root}/current")

    R.load_summary(loaded).write.mode("overwrite").parquet(f"{root}/load_summary/observed_date={target.isoformat()}")

    updated = None
    if documents is not None:
        profiles = R.apex_profiles(R.filter_records(loaded, basis="zonefile"))
        updated = write_enriched(spark, documents, profiles, target, f"{root}/documents")
    return {"history": hist, "slices": len(slices), "documents_updated": updated}


def fdns_target_day_run(spark: SparkSession, tables_dir: str, target: dt.date = P.TARGET_DATE,
                        look_back: int = P.LOOK_BACK_DAYS) -> DataFrame:
    """Run the daily entry point for ``target`` and return the loaded rows."""
    from zonelens.operators import corpus as C

    t = Tables(spark, tables_dir)
    root = work_dir(spark, "fdns_target_day")
    docs = C.domain_documents(t.read("domain_lists"), target, look_back)
    run_target_day(spark, t, root, target, look_back, documents=docs)
    schema = T.StructType(STORED_RECORDS.fields + [T.StructField("data_date", T.DateType())])
    stored = ST.read_history(spark, f"{root}/history/by_apex", schema)
    return stored.where(F.col("observed_date") == F.lit(target)).select(*RECORD_COLUMNS, "data_date")
