"""Corpus jobs: registration lists and zone files -> published documents,
features, statistics, search, brand matching, enrichment and scoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zonelens.operators import brands as BR
from zonelens.operators import corpus as C
from zonelens.operators import records as R
from zonelens.operators import zones as Z
from zonelens.operators.clusters import campaigns
from zonelens.operators.ct import ct_trends_exact as _ct_exact
from zonelens.plans import params as P
from zonelens.plans.catalog import Scratch, Tables, work_dir
from zonelens.plans.fdns import history
from zonelens.sources import ct as CT
from zonelens.sources import tables as ST
from zonelens.sources.rankings import load_ranking
from zonelens.sources.zonefile import load_zone_records


# --- documents --------------------------------------------------------------

def publish_snapshot(spark: SparkSession, docs: DataFrame, root: str) -> None:
    """Replace the (tld, snapshot_date) partitions present in ``docs``; an
    empty load publishes nothing."""
    ST.overwrite_partitions(docs, root, ["tld", "snapshot_date"], ["fqdn"])


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("basePath", root).parquet(root)


def cctld_documents(t: Tables, target: dt.date = P.TARGET_DATE, look_back: int = P.LOOK_BACK_DAYS) -> DataFrame:
    return C.domain_documents(t.read("domain_lists"), target, look_back)


def cctld_corpus_publish(spark: SparkSession, tables_dir: str, target: dt.date = P.TARGET_DATE,
                         look_back: int = P.LOOK_BACK_DAYS) -> DataFrame:
    """Publish each TLD's newest list as documents and return the current
    view (one snapshot per TLD, the newest)."""
    t = Tables(spark, tables_dir)
    root = work_dir(spark, "documents")
    publish_snapshot(spark, cctld_documents(t, target, look_back), root)
    if not ST.path_exists(spark, root):
        return cctld_documents(t, target, look_back).limit(0)
    current = C.current_snapshots(read_documents(spark, root)).select(*C.DOCUMENT_COLUMNS)
    register_views(spark, root)
    return current


def register_views(spark: SparkSession, root: str, prefix: str = "domains") -> list[str]:
    """Expose published documents as views: ``<prefix>_<tld>`` holds each
    TLD's current snapshot, ``<prefix>_current`` all TLDs' current snapshots
    and ``<prefix>_all`` every published snapshot. Re-registering after a
    publish moves one TLD's view to its new snapshot and leaves the others
    as they were."""
    docs = read_documents(spark, root)
    current = C.current_snapshots(docs)
    docs.createOrReplaceTempView(f"{prefix}_all")
    current.createOrReplaceTempView(f"{prefix}_current")
    names = []
    for row in docs.select("tld").distinct().collect():  # one row per TLD (about 1,500 at most)
        tld = row["tld"]
        if tld and tld.isalnum():
            name = f"{prefix}_{tld}"
            current.where(F.col("tld") == tld).createOrReplaceTempView(name)
            names.append(name)
    return names


def label_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    names = C.clean_list_names(t.read("domain_lists")).select("fqdn", "tld").distinct()
    return C.label_features(names).select("fqdn", "tld", *C.FEATURE_COLUMNS)


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.corpus_stats(Tables(spark, tables_dir).read("domain_lists"))


def list_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.list_quality(Tables(spark, tables_dir).read("domain_lists"))


def fdns_enrich_documents(spark: SparkSession, tables_dir: str, target: dt.date = P.TARGET_DATE) -> DataFrame:
    """Merge the zone-file profiles of the target day into the published
    documents, writing a new document version."""
    t = Tables(spark, tables_dir)
    docs = cctld_documents(t, target)
    profiles = R.apex_profiles(R.filter_records(history(t), basis="zonefile", date=target))
    root = work_dir(spark, "documents_enriched")
    write_enriched(spark, docs, profiles, target, root)
    stored = read_documents(spark, ST.latest_version_path(spark, root))
    return stored.select("fqdn", "tld", "publish_date", "snapshot_date", *C.PROFILE_FIELDS)


def write_enriched(spark: SparkSession, docs: DataFrame, profiles: DataFrame, enrich_date: dt.date,
                   root: str) -> int:
    """Write enriched documents as a new version under ``root`` and return
    the number of documents updated."""
    updates = Observation()
    enriched = C.enrich_documents(docs, profiles, enrich_date).observe(
        updates, F.count_if("enriched").alias("updated"))
    ST.overwrite_partitions(enriched.drop("enriched"), ST.new_version(spark, root), ["tld", "publish_date"], ["fqdn"])
    return updates.get["updated"]


# --- zones --------------------------------------------------------------------

def zone_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_zone_records(Tables(spark, tables_dir).read("zone_lines"))


def zone_rollup(t: Tables, snapshot: dt.date | None = None) -> DataFrame:
    """Delegations of every zone file, or of those of one day."""
    records = load_zone_records(t.read("zone_lines"))
    return Z.zone_rollup(records if snapshot is None else records.where(F.col("snapshot_date") == F.lit(snapshot)))


def zone_apex_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_rollup(Tables(spark, tables_dir))


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Z.diff_snapshots(zone_rollup(Tables(spark, tables_dir)))


def all_domains(t: Tables, target: dt.date = P.TARGET_DATE) -> DataFrame:
    newest = Z.newest_delegating(load_zone_records(t.read("zone_lines")))
    return C.all_domains(cctld_documents(t, target), Z.zone_rollup(newest))


def all_domains_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The global current corpus, also registered as the view ``all_domains``."""
    corpus = all_domains(Tables(spark, tables_dir))
    corpus.createOrReplaceTempView("all_domains")
    return corpus


# --- search and brands ---------------------------------------------------------

def domain_search_prefix(spark: SparkSession, tables_dir: str, text: str = P.SEARCH_PREFIX) -> DataFrame:
    return C.search_prefix(all_domains(Tables(spark, tables_dir)), text)


#: Folder of stored name pieces among the input tables.
NAME_PIECES = "name_pieces"


def store_name_pieces(corpus: DataFrame, root: str) -> None:
    """Replace the stored pieces of all names, in the order of pieces, so that
    a search reads only the row groups that hold its own."""
    ST.write_sorted(C.name_pieces(corpus), f"{root}/{NAME_PIECES}", ["piece", "fqdn"])


def domain_search_substring(spark: SparkSession, tables_dir: str, text: str = P.SEARCH_SUBSTRING) -> DataFrame:
    """Names with ``text`` anywhere in them: from stored pieces where the
    tables' folder has them, else by a scan of the corpus."""
    t = Tables(spark, tables_dir)
    stored = f"{t.root}/{NAME_PIECES}"
    if len(text) >= C.PIECE and ST.path_exists(spark, stored):
        return C.search_pieces(spark.read.parquet(stored), text)
    return C.search_substring(all_domains(t), text)


def domain_search_fuzzy(spark: SparkSession, tables_dir: str, word: str = P.SEARCH_FUZZY_WORD,
                        max_distance: int = P.SEARCH_FUZZY_MAX_DISTANCE,
                        limit: int = P.SEARCH_FUZZY_LIMIT) -> DataFrame:
    return C.search_fuzzy(all_domains(Tables(spark, tables_dir)), word, max_distance, limit)


def domain_search_filtered(spark: SparkSession, tables_dir: str, day: dt.date = P.TARGET_DATE) -> DataFrame:
    """Three analyst searches in one pass over the corpus: an exact name, a
    name ending, and signed, hosted names with a hyphen under some TLDs."""
    t = Tables(spark, tables_dir)
    profiles = R.apex_profiles(R.filter_records(history(t), basis="zonefile", date=day)).select(
        F.col("apex").alias("fqdn"), "a_records", "ns_apex", "has_dnssec")
    docs = all_domains(t).select("fqdn", "tld").join(profiles, "fqdn", "left").select(
        "fqdn", "tld", F.coalesce("a_records", F.array().cast("array<string>")).alias("a_records"),
        F.coalesce("ns_apex", F.lit("")).alias("ns_apex"), F.coalesce("has_dnssec", F.lit(False)).alias("has_dnssec"))
    name = F.lower("fqdn")
    signed = F.col("tld").isin(*P.SEARCH_TLDS) & name.contains("-") & F.col("has_dnssec") & (F.size("a_records") > 0)
    found = F.array_compact(F.array(
        F.when(name == P.SEARCH_EXACT, "exact"), F.when(name.endswith(P.SEARCH_ENDING), "suffix"),
        F.when(signed, "filtered")))
    return docs.select(F.explode(found).alias("search"), "*")


def brand_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    corpus = all_domains(t)
    return BR.match_brands(corpus, ["fqdn", "tld"], "collapsed", t.read("brands"))


def impersonation_campaigns(spark: SparkSession, tables_dir: str,
                            max_degree: int = P.CLUSTER_MAX_DEGREE) -> DataFrame:
    """Brand look-alikes grouped by the addresses, nameservers and mail hosts they share."""
    t = Tables(spark, tables_dir)
    matches = BR.match_brands(all_domains(t), ["fqdn", "tld"], "collapsed", t.read("brands"))
    suspects = Scratch(spark, "campaigns").keep(matches.select(F.lower("fqdn").alias("apex"), "brand").distinct())
    return campaigns(suspects, history(t), max_degree)


def consolidate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus rows with certificate activity and best rank of the newest
    ranking, joined on the lower-cased name as apex."""
    t = Tables(spark, tables_dir)
    corpus = all_domains(t).select("fqdn", "tld").withColumn("_apex", F.lower("fqdn"))
    ct = _ct_exact(CT.ct_observations(t.read("ct_entries"), t.matcher)).select(
        F.col("apex").alias("_apex"), F.col("fqdn_count").alias("ct_fqdns"),
        F.col("first_seen").alias("ct_first_seen"), F.col("last_seen").alias("ct_last_seen"))
    ranks = load_ranking(t.read("toplist_lines"), t.matcher)
    newest = ranks.agg(F.max("observed_date").alias("observed_date"))
    best = (
        ranks.join(F.broadcast(newest), "observed_date", "left_semi")
        .groupBy(F.col("apex").alias("_apex")).agg(F.min("rank").alias("best_rank"))
    )
    return (
        corpus.join(ct, "_apex", "left").join(best, "_apex", "left")
        .select("fqdn", "tld", F.coalesce("ct_fqdns", F.lit(0).cast("long")).alias("ct_fqdns"),
                "ct_first_seen", "ct_last_seen", "best_rank")
    )


def score_domains(spark: SparkSession, tables_dir: str, target: dt.date = P.TARGET_DATE) -> DataFrame:
    """Score the enriched ccTLD documents: brand matches, lexical and
    infrastructure signals and newness against the previous list."""
    t = Tables(spark, tables_dir)
    docs = cctld_documents(t, target)
    profiles = R.apex_profiles(R.filter_records(history(t), basis="zonefile", date=target))
    docs = C.enrich_documents(docs, profiles, target).drop("enriched")
    per_doc = BR.brands_of_names(docs, t.read("brands"))
    lists = t.read("domain_lists")
    names = C.clean_list_names(lists).select("tld", "list_date", "fqdn")
    # A name is new when the TLD's previous list (before the one published) lacks it.
    prev_dates = (
        docs.select("tld", "data_date").distinct()
        .join(lists.select("tld", "list_date").distinct(), "tld")
        .where(F.col("list_date") < F.col("data_date"))
        .groupBy("tld").agg(F.max("list_date").alias("list_date"))
    )
    prev_names = names.join(prev_dates, ["tld", "list_date"], "left_semi").select(
        "tld", "fqdn", F.lit(True).alias("_seen_before")).distinct()
    scored_in = (
        docs.join(per_doc, ["fqdn", "tld"], "left")
        .join(prev_names, ["tld", "fqdn"], "left")
        .join(prev_dates.select("tld", F.lit(True).alias("_has_prev")), "tld", "left")
        .withColumn("brand_kinds", F.coalesce("brand_kinds", F.array().cast("array<string>")))
        .withColumn("brand_matches", F.coalesce("brands", F.array().cast("array<string>")))
        .withColumn("is_new", F.coalesce(F.col("_has_prev"), F.lit(False)) & F.col("_seen_before").isNull())
    )
    scored = BR.score_domains(scored_in)
    return scored.select("fqdn", "tld", "snapshot_date", "brand_matches", "is_new", "signals", "risk_score",
                         "risk_band", "categories")


def zone_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-file lines that look like records but cannot be parsed, with the reason."""
    from zonelens.sources.zonefile import zone_rejects
    return zone_rejects(Tables(spark, tables_dir).read("zone_lines"))


def risk_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per TLD and snapshot: scored documents, new names and counts per risk band."""
    return C.risk_band_counts(score_domains(spark, tables_dir))
