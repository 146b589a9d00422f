"""URL verdicts from rules and from the reputation of hosts.

A page that no rule decides is judged by its host. The host's labelled pages
are few, so its rate of good pages is shrunk by empirical Bayes: every level
(suffix, registered domain, host) has a beta prior centred on the posterior
mean of the level above, as strong as the spread between the units of that
level suggests. A page is allowed if its host's posterior stays above the
wanted rate at the chosen number of standard deviations.

DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from zonelens.operators.suffixes import SuffixMatcher

#: Lower bound on the share of good pages, and how many deviations it allows for.
MIN_GOOD = 0.5
DEVIATIONS = 1.0
#: Limits of a prior's strength, in pages.
WEAKEST, STRONGEST = 1.0, 1_000.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest fitting rule, or null. A rule is a host with the start of a
    path, like ``example.org/en/``; it fits the host and its subdomains."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _prior_strength(level: Row | None) -> float:
    """Pages that a unit's prior is worth, from the spread of the units' rates
    beyond what chance explains (method of moments)."""
    if level is None or level["units"] < 2 or not 0 < level["good"] < level["pages"]:
        return WEAKEST
    pages, spare = level["pages"], level["units"] - 1
    rate = level["good"] / pages
    spread = (level["good_by_rate"] - level["good"] * rate) / (rate * (1 - rate))
    room = pages - level["squares"] / pages - spare
    correlation = (spread - spare) / room if room > 0 else 0.0
    return min(STRONGEST, max(WEAKEST, 1 / correlation - 1)) if correlation > 0 else STRONGEST


def host_reputation(pages: DataFrame, outcomes: DataFrame, suffix_rules: DataFrame) -> DataFrame:
    """``host, n_labelled, good_rate, good_deviation`` of each host in ``pages``.

    ``pages`` has ``page_id`` and ``host``; ``outcomes`` has ``page_id`` and
    ``good`` (0 or 1; the worst counts if a page has several). Without any
    outcome every host gets a rate of one half."""
    known = outcomes.where(F.col("good").isin(0, 1) & F.col("page_id").isNotNull())
    labels = known.groupBy("page_id").agg(F.min("good").alias("good"))
    hosts = pages.join(labels, "page_id", "left").groupBy("host").agg(
        F.count("good").alias("pages"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")
    )
    counts = SuffixMatcher(suffix_rules).annotate(hosts, "host", suffix_col="suffix", apex_col="domain")
    counts = counts.withColumn("domain", F.when(F.col("domain") == "", F.col("host")).otherwise(F.col("domain"))).checkpoint()
    by_unit = counts.rollup("suffix", "domain", "host").agg(
        F.grouping_id().alias("level"), F.sum("pages").alias("pages"), F.sum("good").alias("good")
    )
    spread = by_unit.where(F.col("pages") > 0).groupBy("level").agg(
        F.count("*").alias("units"), F.sum("pages").alias("pages"), F.sum("good").alias("good"),
        F.sum(F.col("pages") * F.col("pages")).alias("squares"),
        F.sum(F.col("good") * F.col("good") / F.col("pages")).alias("good_by_rate"),
    )
    levels = {row["level"]: row for row in spread.collect()}  # at most four rows
    everything = levels.get(7)
    rate = F.lit((everything["good"] + 1) / (everything["pages"] + 2) if everything else 0.5)

    def shrunk(name: str, level: int, prior: Column) -> Column:
        strength = _prior_strength(levels.get(level))
        return (F.col(f"{name}_good") + strength * prior) / (F.col(f"{name}_pages") + strength)

    def totals(unit: str) -> DataFrame:
        return counts.groupBy(unit).agg(F.sum("pages").alias(f"{unit}_pages"), F.sum("good").alias(f"{unit}_good"))

    units = (
        counts.withColumnsRenamed({"pages": "host_pages", "good": "host_good"})
        .join(totals("domain"), "domain").join(totals("suffix"), "suffix")
        .withColumn("rate", shrunk("suffix", 3, rate))
        .withColumn("rate", shrunk("domain", 1, F.col("rate")))
        .withColumn("rate", shrunk("host", 0, F.col("rate")))
    )
    evidence = F.col("host_pages") + _prior_strength(levels.get(0))
    return units.select(
        "host", F.col("host_pages").alias("n_labelled"), F.col("rate").alias("good_rate"),
        F.sqrt(F.col("rate") * (1 - F.col("rate")) / (evidence + 1)).alias("good_deviation"),
    )


def judge_urls(pages: DataFrame, outcomes: DataFrame, suffix_rules: DataFrame, rules: dict[str, str],
               min_good: float = MIN_GOOD, deviations: float = DEVIATIONS) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the host's reputation, per row of ``pages``.

    ``rules`` maps a rule to ``allow`` or ``block``. A null url, or one
    without ``://``, has an empty host and path, which is judged like any
    other host. Repeated rows and null page_ids are kept; a page without an
    id has no outcome."""
    url = F.col("url")
    parts = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    reputation = host_reputation(parts, outcomes, suffix_rules)
    bound = F.col("good_rate") - deviations * F.col("good_deviation")
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    return (
        parts.join(reputation, "host")
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        .select(
            "page_id", "host", "path", "rule",
            F.coalesce(by_rule, F.when(bound >= min_good, "allow").otherwise("block")).alias("verdict"),
            "n_labelled", "good_rate", "good_deviation",
        )
    )
