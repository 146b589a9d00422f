"""Brand impersonation matching and rule-based scoring.

A name matches a brand when its collapsed label equals a brand token,
contains it, or is one edit away from it. Instead of testing every name
against every token, both sides are expanded into probe strings and joined on
equality, so the plan is a hash join:

* a token contributes itself and its one-character deletions;
* a name contributes its collapsed label, its one-character deletions, and
  its substrings of each token length present.

Every true match shares at least one probe string with its token (equality:
the label; containment: a substring; one edit: a deletion on one side or
both). Candidates are then verified exactly with ``levenshtein`` and
``contains``, and the distance is taken over all tokens of the brand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelens.functions.names import strip_unicode_ws

# Each token expands to itself plus one deletion per character (about ten
# probe strings); at this bound the probe table stays near 20 MB.
MAX_BROADCAST_TOKENS = 50_000


def clean_tokens(brands: DataFrame) -> DataFrame:
    """``brand, token`` with tokens trimmed and lower-cased, blanks dropped."""
    return (
        brands.select("brand", F.lower(strip_unicode_ws("token")).alias("token"))
        .where(F.col("token") != "")
        .distinct()
    )


def _deletions(s: Column) -> Column:
    """The string itself plus every string with one character removed."""
    n = F.length(s)
    dels = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, n)),
    )
    return F.array_union(F.array(s), F.when(n > 0, dels).otherwise(F.array().cast("array<string>")))


def _substrings(s: Column, lengths: list[int]) -> Column:
    n = F.length(s)
    parts = []
    for L in lengths:
        subs = F.transform(F.sequence(F.lit(1), F.greatest(n - L + 1, F.lit(1))), lambda i: F.substring(s, i, L))
        parts.append(F.when(n >= L, subs).otherwise(F.array().cast("array<string>")))
    return F.flatten(F.array(*parts)) if parts else F.array().cast("array<string>")


def match_brands(names: DataFrame, keys: list[str], collapsed: str, brands: DataFrame) -> DataFrame:
    """One row per matching (keys..., brand) with ``match_kind`` and ``distance``."""
    tokens = clean_tokens(brands)
    stats = tokens.agg(F.count("*").alias("n"), F.collect_set(F.length("token")).alias("lens")).first()
    lengths = sorted(int(x) for x in (stats["lens"] or []))
    small = int(stats["n"] or 0) <= MAX_BROADCAST_TOKENS

    token_keys = tokens.select("brand", F.explode(_deletions(F.col("token"))).alias("probe")).distinct()
    if small:
        token_keys = F.broadcast(token_keys)
    c = F.col(collapsed)
    probes = names.select(
        *keys, c.alias("_collapsed"),
        F.explode(F.array_distinct(F.concat(_deletions(c), _substrings(c, lengths)))).alias("probe"),
    )
    cands = probes.join(token_keys, "probe").select(*keys, "_collapsed", "brand").distinct()
    tok = F.broadcast(tokens) if small else tokens
    checked = cands.join(tok, "brand")
    lev = F.levenshtein(F.col("_collapsed"), F.col("token"))
    agg = checked.groupBy(*keys, "brand").agg(
        F.max(F.col("_collapsed") == F.col("token")).alias("_exact"),
        F.max(F.col("_collapsed").contains(F.col("token"))).alias("_sub"),
        F.max(lev <= 1).alias("_edit"),
        F.min(lev).alias("distance"),
    )
    kind = (
        F.when(F.col("_exact"), F.lit("exact"))
        .when(F.col("_sub"), F.lit("substring"))
        .when(F.col("_edit"), F.lit("edit"))
    )
    return (
        agg.withColumn("match_kind", kind)
        .where(F.col("match_kind").isNotNull())
        .select(*keys, "brand", "match_kind", F.col("distance").cast("int").alias("distance"))
    )


def brands_of_names(docs: DataFrame, brands: DataFrame) -> DataFrame:
    """Per matching (fqdn, tld): its sorted ``brands`` and ``brand_kinds`` (how they match)."""
    return match_brands(docs, ["fqdn", "tld"], "collapsed", brands).groupBy("fqdn", "tld").agg(
        F.array_sort(F.collect_set("brand")).alias("brands"),
        F.array_sort(F.collect_set("match_kind")).alias("brand_kinds"),
    )


# --- scoring -------------------------------------------------------------

# Default signal weights for ``score_domains``; callers pass their own.
DEFAULT_RULES: list[tuple[str, str, str, float]] = [
    # (signal, category, SQL condition over a document, weight)
    ("brand_exact", "impersonation", "array_contains(brand_kinds, 'exact')", 0.6),
    ("brand_substring", "impersonation", "array_contains(brand_kinds, 'substring')", 0.45),
    ("brand_edit", "impersonation", "array_contains(brand_kinds, 'edit')", 0.5),
    ("year_token", "lexical", "has_year_token", 0.1),
    ("many_hyphens", "lexical", "hyphen_count >= 2", 0.1),
    ("digit_heavy", "lexical", "digit_ratio >= 0.5", 0.1),
    ("no_nameservers", "infrastructure", "size(nameservers) = 0", 0.05),
    ("parked_ns", "infrastructure", "ns_apex rlike '(?i)park'", 0.15),
    ("unsigned", "infrastructure", "size(nameservers) > 0 and not has_dnssec", 0.05),
    ("new_name", "lifecycle", "is_new", 0.2),
]
# Band thresholds on the score, highest first.
DEFAULT_BANDS: list[tuple[float, str]] = [(0.7, "high"), (0.4, "medium"), (0.15, "low")]


def score_domains(
    docs: DataFrame,
    rules: list[tuple[str, str, str, float]] | None = None,
    bands: list[tuple[float, str]] | None = None,
) -> DataFrame:
    """Fill ``signals`` (signal -> weight, firing rules only), ``risk_score``
    (sum of weights, capped at 1.0), ``risk_band`` and ``categories``.

    Rules are SQL conditions evaluated natively per document; documents need
    the columns the rules name (``brand_kinds`` is an array of match kinds)."""
    rules = rules if rules is not None else DEFAULT_RULES
    bands = bands if bands is not None else DEFAULT_BANDS
    fired = [F.when(F.coalesce(F.expr(cond), F.lit(False)), F.struct(F.lit(sig).alias("k"), F.lit(float(w)).alias("v"),
                                                              F.lit(cat).alias("c")))
             for sig, cat, cond, w in rules]
    hits = F.filter(F.array(*fired), lambda x: x.isNotNull())
    out = docs.withColumn("_hits", hits)
    out = out.withColumn("signals", F.map_from_entries(F.transform("_hits", lambda x: F.struct(x["k"], x["v"]))))
    out = out.withColumn(
        "risk_score",
        F.bround(F.least(F.aggregate("_hits", F.lit(0.0), lambda acc, x: acc + x["v"]), F.lit(1.0)), 4),
    )
    band = None
    for thr, name in bands:
        cond = F.col("risk_score") >= F.lit(thr)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    band = band.otherwise(F.lit("clean")) if band is not None else F.lit("clean")
    out = out.withColumn("risk_band", band)
    out = out.withColumn("categories", F.array_sort(F.array_distinct(F.transform("_hits", lambda x: x["c"]))))
    return out.drop("_hits")
