"""Registrable domains under public-suffix style rules.

A rule table holds plain rules (``co.uk``), wildcard rules (``*.qv``,
``a.*.jp``) and exception rules (``!www.qv``). The registrable domain (apex)
of a host is its public suffix plus one more label.

Plan shape: the rules are folded into one small lookup keyed by a suffix
string, with three flags (plain rule, wildcard below it, exception). A host is
probed once per possible suffix depth with an equi-join on the host's last
``k`` labels, so the work per row is ``depth`` hash probes and no shuffle of
the (large) side carrying the hosts. Rules with a wildcard between other
labels add one probe per place of the wildcard. The lookup is broadcast only
after its row count has been checked against ``MAX_BROADCAST_RULES``; a larger
table falls back to a regular shuffled join chosen by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelens.functions.names import col_of, strip_trailing_dots, strip_unicode_ws

# Public-suffix lists hold about 10^4 rules. At this bound the folded lookup
# is about 10 MB (key plus three flags per row), small enough to broadcast.
MAX_BROADCAST_RULES = 200_000


def clean_rules(rules: DataFrame, rule_col: str = "rule") -> DataFrame:
    """Rules trimmed and lower-cased; blank rows and ``//`` comments skipped."""
    r = F.lower(strip_unicode_ws(rule_col))
    return (
        rules.select(r.alias("rule"))
        .where((F.col("rule") != "") & ~F.col("rule").startswith("//"))
    )


def suffix_lookup(rules: DataFrame, rule_col: str = "rule") -> DataFrame:
    """One row per suffix key: ``key, plain, wild, exc, shape``.

    ``plain``: the key is a rule. ``wild``: ``*.key`` is a rule, so any one
    label below ``key`` is a suffix. ``exc``: ``!key`` is a rule, so ``key``
    minus its first label is the suffix. ``shape`` has one character per label
    of the key: ``*`` where any label fits, else ``x``."""
    r = clean_rules(rules, rule_col)
    kind = (
        F.when(F.col("rule").startswith("!"), F.lit("exc"))
        .when(F.col("rule").startswith("*."), F.lit("wild"))
        .otherwise(F.lit("plain"))
    )
    key = (
        F.when(kind == "exc", F.expr("substring(rule, 2)"))
        .when(kind == "wild", F.expr("substring(rule, 3)"))
        .otherwise(F.col("rule"))
    )
    labels = F.transform(F.split("key", r"\.", -1), lambda label: F.when(label == "*", "*").otherwise("x"))
    return (
        r.select(key.alias("key"), kind.alias("kind"))
        .where(F.col("key") != "")
        .groupBy("key")
        .agg(
            F.max(F.col("kind") == "plain").alias("plain"),
            F.max(F.col("kind") == "wild").alias("wild"),
            F.max(F.col("kind") == "exc").alias("exc"),
        )
        .withColumn("shape", F.array_join(labels, ""))
    )


def _last_labels(host: Column, shape: str) -> Column:
    """The host's last labels, as many as ``shape`` has, with ``*`` where it has one."""
    last = F.substring_index(host, ".", -len(shape))
    if "*" not in shape:
        return last
    labels = F.split(last, r"\.", -1)
    return F.concat_ws(".", *[F.lit("*") if c == "*" else F.get(labels, F.lit(i)) for i, c in enumerate(shape)])


class SuffixMatcher:
    """Adds ``suffix`` and ``apex`` columns for a host column.

    Build once per rules table; the constructor runs one small action to learn
    the shapes of the rules and their count (for the broadcast size check)."""

    def __init__(self, rules: DataFrame, rule_col: str = "rule"):
        # The folded rules are small (checked below) and probed once per
        # shape by every use, so they are cached once rather than rebuilt.
        self.lookup = suffix_lookup(rules, rule_col).cache()
        counts = {r["shape"]: r["count"] for r in self.lookup.groupBy("shape").count().collect()}
        self.shapes = sorted(counts, key=lambda shape: (len(shape), shape))
        self.rule_count = sum(counts.values())
        self.broadcastable = self.rule_count <= MAX_BROADCAST_RULES

    def _probe_side(self, i: int) -> DataFrame:
        side = self.lookup.where(F.col("shape") == self.shapes[i]).select(
            F.col("key").alias(f"_sfx_key{i}"),
            F.col("plain").alias(f"_sfx_plain{i}"),
            F.col("wild").alias(f"_sfx_wild{i}"),
            F.col("exc").alias(f"_sfx_exc{i}"),
        )
        return F.broadcast(side) if self.broadcastable else side

    def annotate(
        self,
        df: DataFrame,
        host: Column | str,
        suffix_col: str | None = "suffix",
        apex_col: str = "apex",
        normalize: bool = True,
    ) -> DataFrame:
        """Return ``df`` with ``suffix_col`` (optional) and ``apex_col``.

        ``normalize`` lower-cases the host and strips trailing dots first. A
        null or empty host gives an empty apex and suffix."""
        h = col_of(host)
        if normalize:
            h = F.lower(strip_trailing_dots(h))
        hcol, ncol = "_sfx_host", "_sfx_n"
        out = df.withColumn(hcol, F.coalesce(h, F.lit(""))).withColumn(
            ncol, F.when(F.col(hcol) == "", F.lit(0)).otherwise(F.size(F.split(F.col(hcol), r"\.", -1)))
        )
        n = F.col(ncol)
        depths, excs = [], []
        for i, shape in enumerate(self.shapes):
            cand, k = f"_sfx_cand{i}", len(shape)
            out = out.withColumn(cand, F.when(n >= k, _last_labels(F.col(hcol), shape)))
            out = out.join(self._probe_side(i), F.col(cand) == F.col(f"_sfx_key{i}"), "left")
            depths.append(F.when(F.col(f"_sfx_plain{i}"), F.lit(k)))
            depths.append(F.when(F.col(f"_sfx_wild{i}") & (n >= k + 1), F.lit(k + 1)))
            excs.append(F.when(F.col(f"_sfx_exc{i}"), F.lit(k - 1)))
        exc_depth = F.greatest(*excs, F.lit(None).cast("int")) if excs else F.lit(None).cast("int")
        rule_depth = F.greatest(*depths, F.lit(1)) if depths else F.lit(1)
        depth = F.greatest(F.coalesce(exc_depth, rule_depth), F.lit(1))
        dcol = "_sfx_depth"
        out = out.withColumn(dcol, depth)
        d = F.col(dcol)
        suffix = F.when(n == 0, F.lit("")).otherwise(
            F.call_function("substring_index", F.col(hcol), F.lit("."), -d)
        )
        apex = F.when(n >= d + 1, F.call_function("substring_index", F.col(hcol), F.lit("."), -(d + 1))).otherwise(
            F.lit("")
        )
        if suffix_col:
            out = out.withColumn(suffix_col, suffix)
        out = out.withColumn(apex_col, apex)
        helper = [c for c in out.columns if c.startswith("_sfx_")]
        return out.drop(*helper)


def with_apex(df: DataFrame, host: Column | str, rules: DataFrame, apex_col: str = "apex") -> DataFrame:
    """Add the registrable domain of ``host`` as ``apex_col``."""
    return SuffixMatcher(rules).annotate(df, host, suffix_col=None, apex_col=apex_col)


def registrable_domains(hosts: DataFrame, rules: DataFrame, host_col: str = "host") -> DataFrame:
    """Distinct hosts (lower-cased, trailing dots removed) -> host, suffix, apex."""
    h = F.lower(strip_trailing_dots(F.col(host_col)))
    distinct_hosts = hosts.select(h.alias("host")).where(F.col("host").isNotNull() & (F.col("host") != "")).distinct()
    return SuffixMatcher(rules).annotate(distinct_hosts, "host", normalize=False).select("host", "suffix", "apex")
