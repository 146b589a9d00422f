"""Domain corpus: registration lists -> documents with lexical features,
enrichment from DNS profiles, current views, statistics and search.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonelens.functions import names as N
from zonelens.sources.measurements import available_tlds, latest_partitions

PROFILE_FIELDS = ["a_records", "aaaa_records", "nameservers", "mx_records", "ns_apex", "has_dnssec", "record_count"]


def clean_list_names(lists: DataFrame, line_col: str = "line") -> DataFrame:
    """List lines with edge white space (Unicode, tabs, CR) removed; blank
    results dropped; case kept. Adds ``fqdn``."""
    return lists.withColumn("fqdn", N.strip_unicode_ws(F.col(line_col))).where(F.col("fqdn") != "")


def label_features(df: DataFrame, fqdn: str = "fqdn", tld: str = "tld") -> DataFrame:
    """Add the lexical features of a name within its TLD.

    All features are native expressions; ratios are rounded half-to-even."""
    out = df.withColumn("sld", N.sld_of(F.col(fqdn), F.col(tld)))
    out = out.withColumn("label", N.label_of("sld"))
    lab = F.col("label")
    n = F.length(lab)
    vowels = F.regexp_count(lab, F.lit("[aeiou]"))
    digits = F.regexp_count(lab, F.lit(r"(?U)\p{Nd}"))
    return (
        out.withColumn("fqdn_reversed", N.reverse_labels(F.col(fqdn)))
        .withColumn("collapsed", N.collapsed_of(lab))
        .withColumn("label_len", n.cast("int"))
        .withColumn("hyphen_count", F.regexp_count(lab, F.lit("-")).cast("int"))
        .withColumn("digit_count", digits.cast("int"))
        .withColumn("alpha_count", F.regexp_count(lab, F.lit(r"(?U)\p{L}")).cast("int"))
        .withColumn("has_year_token", N.has_year_token(lab))
        .withColumn("vowel_ratio", N.ratio4(vowels, n))
        .withColumn("digit_ratio", N.ratio4(digits, n))
    )


FEATURE_COLUMNS = ["fqdn_reversed", "sld", "label", "collapsed", "label_len", "hyphen_count", "digit_count",
                   "alpha_count", "has_year_token", "vowel_ratio", "digit_ratio"]


def _empty_strings() -> Column:
    return F.array().cast(T.ArrayType(T.StringType()))


def document_defaults(df: DataFrame) -> DataFrame:
    """Neutral values of the fields that enrichment and scoring fill later."""
    return (
        df.withColumn("nameservers", _empty_strings())
        .withColumn("a_records", _empty_strings())
        .withColumn("aaaa_records", _empty_strings())
        .withColumn("mx_records", _empty_strings())
        .withColumn("ns_apex", F.lit(""))
        .withColumn("has_dnssec", F.lit(False))
        .withColumn("ns_ttl", F.lit(0).cast("int"))
        .withColumn("record_count", F.lit(0).cast("long"))
        .withColumn("risk_score", F.lit(0.0))
        .withColumn("risk_band", F.lit("clean"))
        .withColumn("signals", F.create_map().cast(T.MapType(T.StringType(), T.DoubleType())))
        .withColumn("categories", _empty_strings())
        .withColumn("brand_matches", _empty_strings())
        .withColumn("is_new", F.lit(False))
    )


DOCUMENT_COLUMNS = [
    "fqdn", "fqdn_reversed", "tld", "sld", "label", "collapsed", "label_len", "hyphen_count", "digit_count",
    "alpha_count", "has_year_token", "vowel_ratio", "digit_ratio", "nameservers", "a_records", "aaaa_records",
    "mx_records", "ns_apex", "has_dnssec", "ns_ttl", "record_count", "risk_score", "risk_band", "signals",
    "categories", "brand_matches", "is_new", "snapshot_date", "data_date",
]


def newest_lists(lists: DataFrame, target: dt.date, look_back: int = 7) -> DataFrame:
    """Per discovered TLD, its newest list date within the look-back: the
    ``(tld, data_date)`` pairs to publish (one row per TLD)."""
    tlds = available_tlds(lists)
    dates = lists.select("tld", "list_date").distinct().join(tlds, "tld", "left_semi")
    return latest_partitions(dates, ["tld"], "list_date", target, look_back)


def domain_documents(lists: DataFrame, target: dt.date, look_back: int = 7) -> DataFrame:
    """Each TLD's newest list within the look-back -> one document per
    distinct name, with features and neutral defaults; ``snapshot_date`` is
    the target, ``data_date`` the list used."""
    pick = newest_lists(lists, target, look_back)
    chosen = lists.join(
        pick.select("tld", F.col("data_date").alias("list_date"), "data_date"), ["tld", "list_date"], "left_semi"
    )
    chosen = chosen.join(pick.select("tld", "data_date"), "tld")
    names = clean_list_names(chosen).select("tld", "fqdn", "data_date").distinct()
    docs = label_features(names).withColumn("snapshot_date", F.lit(target))
    return document_defaults(docs).select(*DOCUMENT_COLUMNS)


def enrich_documents(docs: DataFrame, profiles: DataFrame, enrich_date: dt.date) -> DataFrame:
    """Update-only merge of apex profiles into documents.

    A document matches the profile whose apex equals its ``fqdn`` and whose
    apex's last label equals its ``tld``. A match takes the profile's seven
    fields (an empty array replaces a full one) and ``snapshot_date`` becomes
    ``enrich_date``; ``publish_date`` keeps the document's own date. Profiles
    without a document add nothing. Adds a boolean ``enriched``."""
    p = profiles.select(
        F.col("apex").alias("_p_apex"),
        N.last_label(F.col("apex")).alias("_p_tld"),
        *[F.col(c).alias(f"_p_{c}") for c in PROFILE_FIELDS],
    )
    j = docs.join(p, (F.col("fqdn") == F.col("_p_apex")) & (F.col("tld") == F.col("_p_tld")), "left")
    hit = F.col("_p_apex").isNotNull()
    out = j.withColumn("publish_date", F.col("snapshot_date")).withColumn("enriched", hit)
    for c in PROFILE_FIELDS:
        out = out.withColumn(c, F.when(hit, F.col(f"_p_{c}")).otherwise(F.col(c)))
    out = out.withColumn("snapshot_date", F.when(hit, F.lit(enrich_date)).otherwise(F.col("snapshot_date")))
    return out.drop(*[c for c in out.columns if c.startswith("_p_")])


def current_snapshots(docs: DataFrame, tld_col: str = "tld", date_col: str = "snapshot_date",
                      as_of: dt.date | None = None) -> DataFrame:
    """One current snapshot per TLD: the newest date (on or before ``as_of``
    when given), other TLDs untouched.

    The per-TLD newest dates form a table of one row per TLD, joined back
    with a semi join (Catalyst broadcasts it when its measured size is
    small)."""
    if as_of is not None:
        docs = docs.where(F.col(date_col) <= F.lit(as_of))
    newest = docs.groupBy(tld_col).agg(F.max(date_col).alias(date_col))
    return docs.join(newest, [tld_col, date_col], "left_semi")


def all_domains(cctld_docs: DataFrame, zone_rollup: DataFrame) -> DataFrame:
    """One corpus over every TLD from ccTLD documents and gTLD zone rollups.

    The zone part is each TLD's newest snapshot. Where a TLD is in both, the
    part with the newer snapshot wins, the ccTLD part on ties."""
    cc = cctld_docs.select("fqdn", "tld", "snapshot_date").withColumn("source", F.lit("cctld"))
    zr = current_snapshots(zone_rollup).select(F.col("apex").alias("fqdn"), "tld", "snapshot_date")
    zn = zr.withColumn("source", F.lit("zone"))
    both = cc.unionByName(zn)
    parts = both.groupBy("tld", "source").agg(F.max("snapshot_date").alias("part_date"))
    w = Window.partitionBy("tld").orderBy(F.col("part_date").desc(), F.col("source").asc())
    winner = parts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("tld", "source")
    corpus = both.join(winner, ["tld", "source"], "left_semi")
    return label_features(corpus).select(
        "fqdn", "tld", "source", "snapshot_date", "label", "collapsed", "label_len", "has_year_token"
    )


def _consecutive_pairs(dates: DataFrame, key: str, date_col: str) -> DataFrame:
    """(key, date, prev_date) for every date of a key that has an earlier one."""
    w = Window.partitionBy(key).orderBy(date_col)
    return (
        dates.select(key, date_col).distinct()
        .withColumn("prev_date", F.lag(date_col).over(w))
    )


def corpus_stats(lists: DataFrame) -> DataFrame:
    """Per (tld, list_date): distinct names, and names new or removed since
    the TLD's previous list (null for its first list)."""
    names = clean_list_names(lists).select("tld", "list_date", "fqdn").distinct()
    pairs = _consecutive_pairs(lists, "tld", "list_date")
    cur = names.join(pairs, ["tld", "list_date"])
    prev = names.join(
        pairs.where(F.col("prev_date").isNotNull()).select(
            "tld", F.col("list_date").alias("cur_date"), F.col("prev_date").alias("list_date")),
        ["tld", "list_date"],
    ).select("tld", F.col("cur_date").alias("list_date"), "fqdn")
    diff = (
        cur.where(F.col("prev_date").isNotNull()).select("tld", "list_date", "fqdn", F.lit(True).alias("in_cur"))
        .join(prev.withColumn("in_prev", F.lit(True)), ["tld", "list_date", "fqdn"], "full")
        .groupBy("tld", "list_date")
        .agg(
            F.count_if(F.col("in_cur") & F.col("in_prev").isNull()).alias("new_names"),
            F.count_if(F.col("in_prev") & F.col("in_cur").isNull()).alias("removed_names"),
        )
    )
    counts = names.groupBy("tld", "list_date").agg(F.count(F.lit(1)).alias("names"))
    out = pairs.join(counts, ["tld", "list_date"], "left").join(diff, ["tld", "list_date"], "left")
    has_prev = F.col("prev_date").isNotNull()
    return out.select(
        "tld", "list_date",
        F.coalesce("names", F.lit(0).cast("long")).alias("names"),
        F.when(has_prev, F.coalesce("new_names", F.lit(0).cast("long"))).alias("new_names"),
        F.when(has_prev, F.coalesce("removed_names", F.lit(0).cast("long"))).alias("removed_names"),
    )


def list_quality(lists: DataFrame) -> DataFrame:
    """Per (tld, list_date): lines, blank, trimmed, damaged (U+FFFD), distinct
    names and repeated lines."""
    cleaned = N.strip_unicode_ws(F.col("line"))
    df = lists.withColumn("c", cleaned)
    blank = F.col("c") == ""
    out = df.groupBy("tld", "list_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank"),
        F.count_if(~blank & (F.col("c") != F.col("line"))).alias("trimmed"),
        F.count_if(F.col("line").contains("�")).alias("damaged"),
        F.count_distinct(F.when(~blank, F.col("c"))).alias("names"),
    )
    return out.withColumn("repeated", F.col("lines") - F.col("blank") - F.col("names")).select(
        "tld", "list_date", "lines", "blank", "trimmed", "damaged", "names", "repeated")


# --- search ---------------------------------------------------------------

def _ends_with(text: str) -> Column:
    """Names ending with ``text``, as a prefix test on the reversed name."""
    return F.lower("fqdn_reversed").startswith(".".join(reversed(text.lower().split("."))))


SEARCH_MODES = {
    "exact": lambda text: F.lower("fqdn") == text.lower(),
    "prefix": lambda text: F.lower("fqdn").startswith(text.lower()),
    "suffix": _ends_with,
    "substring": lambda text: F.lower("fqdn").contains(text.lower()),
}


def search_prefix(docs: DataFrame, text: str) -> DataFrame:
    return docs.where(SEARCH_MODES["prefix"](text)).select("fqdn", "tld")


def search_substring(docs: DataFrame, text: str) -> DataFrame:
    return docs.where(SEARCH_MODES["substring"](text)).select("fqdn", "tld")


PIECE = 3


def name_pieces(docs: DataFrame) -> DataFrame:
    """``piece, fqdn, tld``: every distinct run of three characters of each name in lower case."""
    name = F.lower("fqdn")
    starts = F.sequence(F.lit(1), F.length(name) - PIECE + 1)
    pieces = F.array_distinct(F.transform(starts, lambda at: F.substring(name, at, F.lit(PIECE))))
    return docs.where(F.length("fqdn") >= PIECE).select(F.explode(pieces).alias("piece"), "fqdn", "tld")


def search_pieces(pieces: DataFrame, text: str) -> DataFrame:
    """Names that contain ``text`` (three characters or more), from stored ``name_pieces``.

    Only names that have all pieces of the text are tested for the text itself."""
    text = text.lower()
    wanted = sorted({text[i : i + PIECE] for i in range(len(text) - PIECE + 1)})
    if not wanted:
        raise ValueError(f"a text of at least {PIECE} characters is needed")
    full = pieces.where(F.col("piece").isin(wanted)).groupBy("fqdn", "tld").agg(F.count("*").alias("n"))
    # Names that stand twice in the corpus have each piece twice.
    return full.where((F.col("n") % len(wanted) == 0) & F.lower("fqdn").contains(text)).select(
        F.explode(F.array_repeat("fqdn", (F.col("n") / len(wanted)).cast("int"))).alias("fqdn"), "tld")


def search_fuzzy(docs: DataFrame, word: str, max_distance: int = 2, limit: int | None = 100,
                 fields: list[str] | None = None) -> DataFrame:
    """Labels within ``max_distance`` edits of ``word``, closest first.

    ``levenshtein`` with a threshold stops early on far labels; the top
    ``limit`` are taken with a per-partition top-k before a single merge and get
    a ``rank``. Without a limit all hits come, unranked. ``fields`` adds columns."""
    dist = F.levenshtein(F.col("label"), F.lit(word), max_distance).cast("int")
    keep = ["fqdn", "tld", "distance", *(fields or [])]
    hits = docs.withColumn("distance", dist).where(F.col("distance") >= 0).select(*keep)
    if limit is None:
        return hits
    top = hits.orderBy("distance", "fqdn", "tld").limit(limit)
    rank = F.row_number().over(Window.orderBy("distance", "fqdn", "tld")).cast("int").alias("rank")
    return top.select(rank, *keep)


def search_domains(
    docs: DataFrame,
    text: str | None = None,
    mode: str = "substring",
    filters: dict[str, object] | None = None,
    present: list[str] | None = None,
    fields: list[str] | None = None,
    limit: int | None = None,
    max_distance: int = 2,
) -> DataFrame:
    """Analyst name search over documents.

    ``mode`` is exact, prefix, suffix (a prefix test on the reversed name),
    substring or fuzzy (label within ``max_distance`` edits, closest first).
    ``filters`` are term filters (column -> value, or list of values);
    ``present`` names array or string fields that must be non-empty;
    ``fields`` projects extra columns; ``limit`` keeps the first rows by
    (fqdn, tld), or by distance for fuzzy search, where only limited hits have a rank."""
    out = docs
    for col, value in (filters or {}).items():
        out = out.where(F.col(col).isin(list(value)) if isinstance(value, (list, tuple, set)) else
                        (F.col(col) == F.lit(value)))
    for col in present or []:
        dtype = dict(out.dtypes)[col]
        out = out.where(F.size(col) > 0 if dtype.startswith("array") else (F.col(col).isNotNull() & (F.col(col) != "")))
    keep = ["fqdn", "tld", *[f for f in (fields or []) if f not in ("fqdn", "tld")]]
    if text is None:
        hits = out.select(*keep)
    elif mode == "fuzzy":
        return search_fuzzy(out, text, max_distance, limit, keep[2:])
    else:
        hits = out.where(SEARCH_MODES[mode](text)).select(*keep)
    return hits.orderBy("fqdn", "tld").limit(limit) if limit else hits


def risk_band_counts(scored: DataFrame) -> DataFrame:
    """Per TLD and snapshot: documents, new names and documents per risk band."""
    return scored.groupBy("tld", "snapshot_date").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if("is_new").alias("new_names"),
        F.count_if(F.col("risk_band") == "high").alias("high"),
        F.count_if(F.col("risk_band") == "medium").alias("medium"),
        F.count_if(F.col("risk_band") == "low").alias("low"),
        F.count_if(F.col("risk_band") == "clean").alias("clean"),
    )


def consolidate(docs: DataFrame, *derived: DataFrame, key: str = "apex") -> DataFrame:
    """Apply columns derived from other datasets to documents.

    Each derived frame has one row per ``key`` (an apex) plus its columns; it
    is left-joined on the lower-cased ``fqdn``, so documents are never added
    or dropped. Derived frames are joined in order; later ones may not repeat
    earlier columns."""
    out = docs.withColumn("_key", F.lower("fqdn"))
    for d in derived:
        out = out.join(d.withColumnRenamed(key, "_key"), "_key", "left")
    return out.drop("_key")
