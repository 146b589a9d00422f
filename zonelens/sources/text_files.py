"""Readers for landed text files: registration lists, ranking CSVs and zone
files, one line per row, gzip handled by Spark's text source.

Each reader returns the same shape as the corresponding line table, so the
parsers in ``zonelens.sources`` and ``zonelens.operators`` apply unchanged.
Bytes that are not valid UTF-8 become U+FFFD, as a damaged list line does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelens.functions.names import strip_unicode_ws


def _lines(spark: SparkSession, path: str, line_numbers: bool = False) -> DataFrame:
    df = spark.read.text(path).select(F.make_valid_utf8(F.col("value")).alias("line"))
    if line_numbers:
        # An increasing number in file order (unique, not dense): Spark reads
        # a text file's splits in order, and the id grows within each split.
        df = df.withColumn("line_no", F.monotonically_increasing_id())
    return df


def read_apex_list(spark: SparkSession, path: str, tld: str, snapshot_date: dt.date) -> DataFrame:
    """A headerless list, one name per line -> ``apex, tld, snapshot_date``.

    White space (Unicode, tabs, CR) is stripped at both ends, blank lines are
    dropped, case is kept."""
    names = _lines(spark, path).select(strip_unicode_ws(F.col("line")).alias("apex")).where(F.col("apex") != "")
    return names.select("apex", F.lit(tld).alias("tld"), F.lit(snapshot_date).alias("snapshot_date"))


def read_list_lines(spark: SparkSession, path: str, tld: str, list_date: dt.date) -> DataFrame:
    """A registration list file as ``tld, list_date, line`` rows."""
    return _lines(spark, path).select(F.lit(tld).alias("tld"), F.lit(list_date).alias("list_date"), "line")


def read_ranking_lines(spark: SparkSession, path: str, list_date: dt.date) -> DataFrame:
    """A ranking CSV (unzipped) as ``list_date, line_no, line`` rows."""
    df = _lines(spark, path, line_numbers=True)
    return df.select(F.lit(list_date).alias("list_date"), "line_no", "line")


def read_zone_lines(spark: SparkSession, path: str, tld: str, snapshot_date: dt.date) -> DataFrame:
    """A zone file as ``tld, snapshot_date, line`` rows."""
    return _lines(spark, path).select(F.lit(tld).alias("tld"), F.lit(snapshot_date).alias("snapshot_date"), "line")


def read_registry_lines(spark: SparkSession, path: str, registry: str, file_date: dt.date) -> DataFrame:
    """A registry statistics file as ``registry, file_date, line`` rows."""
    return _lines(spark, path).select(F.lit(registry).alias("registry"), F.lit(file_date).alias("file_date"), "line")
