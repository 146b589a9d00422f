"""Stored tables on plain Parquet: idempotent slice replacement, clustered
writes, partition removal, archive and versioned rewrites.

Plain Parquet has no MERGE or transaction, so:

* a slice (one source and day) is replaced with Spark's dynamic partition
  overwrite, and a slice that must end up empty (an empty reload, an expired
  or archived day) is overwritten with an empty frame, so a rerun is
  harmless;
* an update (current state, enriched documents) writes a new version
  directory and never overwrites the path it reads from;
* files are clustered (sorted within files; what doesn't fit one file is
  range-partitioned first) so that
  Parquet row-group statistics skip data on lookups by the sort key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HISTORY_PARTITIONS = ["month", "source", "observed_date"]
#: Rows of a slice that one task sorts: a few hundred MB in memory.
ROWS_IN_A_TASK = 2_000_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def with_month(df: DataFrame, date_col: str = "observed_date") -> DataFrame:
    return df.withColumn("month", F.date_format(F.col(date_col), "yyyyMM").cast("int"))


def history_slice_path(root: str, source: str, day: dt.date) -> str:
    return f"{root}/month={day.strftime('%Y%m')}/source={source}/observed_date={day.isoformat()}"


def write_clustered(
    df: DataFrame,
    root: str,
    partition_by: list[str],
    sort_by: list[str],
    files_per_partition: int | None = None,
    mode: str = "append",
) -> None:
    """Write ``df`` partitioned by ``partition_by`` with files clustered on
    ``sort_by``: rows are range-partitioned on the partition columns plus the
    whole sort key, so that one busy first key spreads over several tasks,
    then sorted within each file. ``mode="overwrite"`` replaces
    only the partitions present in ``df`` (dynamic partition overwrite).

    Without ``files_per_partition`` the number of ranges follows
    ``spark.sql.shuffle.partitions`` and adaptive execution merges small
    ones, so task size follows the data rather than the core count."""
    cols = [F.col(c) for c in partition_by + sort_by]
    ranged = df.repartitionByRange(files_per_partition, *cols) if files_per_partition else df.repartitionByRange(*cols)
    (
        ranged.sortWithinPartitions(*partition_by, *sort_by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(root)
    )


def write_sorted(df: DataFrame, path: str, sort_by: list[str]) -> None:
    """Replace a table by ``df``, sorted over all of its files."""
    df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by).write.mode("overwrite").parquet(path)


def clear_slice(spark: SparkSession, root: str, source: str, day: dt.date, like: DataFrame) -> None:
    """Replace one (source, day) slice with an empty one (Spark overwrites
    the slice's folder). ``like`` gives the stored columns."""
    data_cols = [c for c in like.columns if c not in HISTORY_PARTITIONS]
    like.select(*data_cols).limit(0).write.mode("overwrite").parquet(history_slice_path(root, source, day))


def replace_history_slices(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    slices: Iterable[tuple[str, dt.date]],
    sort_by: list[str],
    rows_in_a_task: int = ROWS_IN_A_TASK,
) -> None:
    """Replace the (source, observed_date) slices of a month-partitioned history.

    Slices with new rows are replaced by a dynamic partition overwrite, for
    every basis at once; named slices without new rows are overwritten with
    an empty slice. Running the same load twice leaves the same content.

    ``records`` are read once for each slice, so they should come from storage
    that is partitioned by ``HISTORY_PARTITIONS``. A slice of up to
    ``rows_in_a_task`` rows is sorted by one task into one file, without a
    shuffle; only larger ones are range-partitioned."""
    counts = {(r["source"], r["observed_date"]): r["count"]
              for r in records.groupBy("source", "observed_date").count().collect()}

    def replace(source: str, day: dt.date) -> None:
        own = records.where(F.col("source").eqNullSafe(source) & (F.col("observed_date") == F.lit(day)))
        if counts[source, day] > rows_in_a_task:
            write_clustered(own, root, HISTORY_PARTITIONS, sort_by, mode="overwrite")
        else:
            overwrite_partitions(own.coalesce(1).sortWithinPartitions(*HISTORY_PARTITIONS, *sort_by), root, HISTORY_PARTITIONS)

    for_each_slice(replace, counts)
    written = {(source or "", day) for source, day in counts}  # stored folders don't tell an empty name from none
    drop_history_slices(spark, root, [sd for sd in slices if sd not in written], records)


def read_history(spark: SparkSession, root: str, schema=None) -> DataFrame:
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def drop_history_slices(spark: SparkSession, root: str, slices: Iterable[tuple[str, dt.date]],
                        like: DataFrame) -> int:
    """Empty whole (source, day) slices; returns how many were emptied.

    Each slice is one small overwrite job."""
    return for_each_slice(lambda source, day: clear_slice(spark, root, source, day, like), slices)


def for_each_slice(job: Callable[[str, dt.date], None], slices: Iterable[tuple[str, dt.date]]) -> int:
    """Run ``job(source, day)`` for every slice; returns how many there were.

    The jobs are submitted from a few driver threads at once, which Spark
    schedules concurrently."""
    todo = list(slices)
    if not todo:
        return 0
    with ThreadPoolExecutor(max_workers=min(8, len(todo))) as pool:
        list(pool.map(lambda sd: job(*sd), todo))
    return len(todo)


def overwrite_partitions(df: DataFrame, root: str, partition_by: list[str], sort_by: list[str] | None = None) -> None:
    """Replace exactly the partitions present in ``df`` (dynamic overwrite).

    An empty ``df`` replaces nothing. With ``sort_by``, rows are first brought
    together by partition, large partitions split and small ones joined, so
    the number of files doesn't multiply with the number of tasks."""
    out = df
    if sort_by:
        out = out.hint("rebalance", *map(F.col, partition_by)).sortWithinPartitions(*partition_by, *sort_by)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(root)
    )


def clear_partitions(spark: SparkSession, root: str, places: DataFrame) -> int:
    """Empty the stored partitions that ``places`` lists (one column for each
    partition column, in order); returns how many held anything."""
    stored, cleared = None, 0
    for place in places.distinct().collect():
        path = "/".join([root, *(f"{column}={value}" for column, value in place.asDict().items())])
        if path_exists(spark, path):
            stored = stored or spark.read.parquet(root).drop(*places.columns).schema
            spark.createDataFrame([], stored).write.mode("overwrite").parquet(path)
            cleared += 1
    return cleared


def replace_partitions(df: DataFrame, root: str, partition_by: list[str], delivered: DataFrame,
                       sort_by: list[str] | None = None) -> None:
    """Replace every partition that ``delivered`` (rows of the delivery) names,
    also where ``df`` has nothing for it any more."""
    overwrite_partitions(df, root, partition_by, sort_by)
    gone = delivered.select(*partition_by).distinct().join(df.select(*partition_by).distinct(), partition_by, "left_anti")
    clear_partitions(df.sparkSession, root, gone)


def _versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(d[2:]) for d in list_dirs(spark, root) if d.startswith("v=") and d[2:].isdigit())


def new_version(spark: SparkSession, root: str) -> str:
    """Path of the next version of a table. Versions are numbered in the order
    they are written, whatever days they hold."""
    return f"{root}/v={max(_versions(spark, root), default=0) + 1}"


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    """The version under ``root`` that was written last."""
    versions = _versions(spark, root)
    return f"{root}/v={versions[-1]}" if versions else None
