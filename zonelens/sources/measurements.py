"""Forward-DNS measurement files: scan, discovery of sources and days.

Measurement files land under ``basis=<b>/source=<s>/year=/month=/day=``. The
scan uses an explicit schema, so partition columns come from the path and a
filter on basis, source or day prunes whole directories. A flat table that
carries the same five columns reads the same way (filters are then pushed to
Parquet row groups instead).
"""

from __future__ import annotations

import datetime as dt
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.schemas import RAW_MEASUREMENT


def read_measurements(
    spark: SparkSession,
    path: str,
    basis: str | None = None,
    sources: list[str] | None = None,
) -> DataFrame:
    """Scan raw measurements, optionally limited to one basis and some sources."""
    df = spark.read.schema(RAW_MEASUREMENT).parquet(path)
    if basis is not None:
        df = df.where(F.col("basis") == basis)
    if sources is not None:
        df = df.where(F.col("source").isin(list(sources)))
    return df


_SLICE_PATH = re.compile(r"/basis=([^/]+)/source=([^/]+)/year=(\d+)/month=(\d+)/day=(\d+)/")


def slices_from_paths(
    paths: list[str], basis: str | None = None, sources: list[str] | None = None
) -> list[tuple[str, dt.date]] | None:
    """Distinct (source, day) of measurement file paths under the given
    basis and sources, or None when the paths do not carry the
    ``basis=/source=/year=/month=/day=`` layout."""
    out = set()
    for p in paths:
        m = _SLICE_PATH.search(p)
        if not m:
            return None
        b, src = unquote(m.group(1)), unquote(m.group(2))
        if (basis is None or b == basis) and (sources is None or src in sources):
            out.add((src, dt.date(int(m.group(3)), int(m.group(4)), int(m.group(5)))))
    return sorted(out) if paths else None


def file_day() -> F.Column:
    """The day of a measurement file, from its year/month/day location."""
    return F.make_date(F.col("year"), F.col("month"), F.col("day"))


def measurement_sources(raw: DataFrame) -> DataFrame:
    """Per (basis, source) with data: number of file days, first and last day.

    Only the location columns are read, so the scan carries no value column."""
    return (
        raw.select("basis", "source", file_day().alias("d"))
        .groupBy("basis", "source")
        .agg(
            F.count_distinct("d").alias("days"),
            F.min("d").alias("first_day"),
            F.max("d").alias("last_day"),
        )
    )


def latest_partitions(
    days: DataFrame,
    keys: list[str],
    day_col: str,
    target: dt.date,
    look_back: int = 7,
) -> DataFrame:
    """Per key, the newest ``day_col`` in ``[target - (look_back-1), target]``.

    Keys without a day in the window are skipped. Returns ``keys``,
    ``data_date`` and ``requested_date`` (= target)."""
    lo = target - dt.timedelta(days=look_back - 1)
    return (
        days.where(F.col(day_col).between(F.lit(lo), F.lit(target)))
        .groupBy(*keys)
        .agg(F.max(day_col).alias("data_date"))
        .withColumn("requested_date", F.lit(target))
    )


def latest_source_day(raw: DataFrame, target: dt.date, look_back: int = 7) -> DataFrame:
    """Each (basis, source)'s newest file day within the look-back window."""
    days = raw.select("basis", "source", file_day().alias("d"))
    return latest_partitions(days, ["basis", "source"], "d", target, look_back)


def available_tlds(lists: DataFrame, tld_col: str = "tld") -> DataFrame:
    """Distinct TLDs of 2 to 6 letters a-z that are not ``xn`` labels."""
    t = F.col(tld_col)
    return lists.where(t.rlike("^[a-z]{2,6}$") & ~t.startswith("xn")).select(t.alias("tld")).distinct()
