"""Zone-file (master file) text -> resource records, with a reject table.

One record per line: ``owner ttl class type rdata``, fields separated by runs
of spaces or tabs, rdata being the rest of the line. Blank lines, ``;``
comments and ``$`` directives are skipped. Parsing is one regular expression
per line, evaluated natively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.functions.names import strip_trailing_dots

_FIELDS = r"^([^ \t]*)[ \t]+([^ \t]*)[ \t]+([^ \t]*)[ \t]+([^ \t]*)[ \t]+(.*?)\s*$"


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Annotate zone lines with parsed fields and a ``reason`` (null = accepted,
    'skip' = not a record)."""
    line = F.col("line")
    skip = (
        (F.trim(F.regexp_replace(line, r"\s", " ")) == "")
        | F.ltrim(F.regexp_replace(line, r"\s", " ")).startswith(";")
        | line.startswith("$")
    )
    matched = line.rlike(_FIELDS)
    g = [F.regexp_extract(line, _FIELDS, i) for i in range(1, 6)]
    ttl_ok = g[1].rlike("^0*[0-9]{1,10}$") & (F.when(g[1].rlike("^0*[0-9]{1,10}$"), g[1].cast("long")) < F.lit(2**31))
    reason = (
        F.when(skip, F.lit("skip"))
        .when(~matched | (g[4] == ""), F.lit("fewer than five fields"))
        .when(~ttl_ok, F.lit("bad ttl"))
    )
    return lines.select(
        "tld", "snapshot_date", "line",
        F.lower(strip_trailing_dots(g[0])).alias("owner"),
        F.when(ttl_ok, g[1].cast("long")).alias("ttl"),
        F.upper(g[2]).alias("rclass"),
        F.upper(g[3]).alias("rtype"),
        g[4].alias("rdata"),
        reason.alias("reason"),
    )


def load_zone_records(lines: DataFrame) -> DataFrame:
    """Accepted records: tld, snapshot_date, owner, ttl, rclass, rtype, rdata."""
    return parse_zone_lines(lines).where(F.col("reason").isNull()).select(
        "tld", "snapshot_date", "owner", "ttl", "rclass", "rtype", "rdata")


def zone_rejects(lines: DataFrame) -> DataFrame:
    """Lines that look like records but cannot be parsed, with the reason."""
    return parse_zone_lines(lines).where(F.col("reason").isNotNull() & (F.col("reason") != "skip")).select(
        "tld", "snapshot_date", "line", "reason")
