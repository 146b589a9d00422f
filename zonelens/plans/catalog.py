"""Where a job finds its input tables and its working storage.

A ``Tables`` catalog maps table names to Parquet paths under one root
(``<root>/<name>.parquet``, a file or a partitioned directory) and reads each
with its explicit schema. Working storage for jobs that write (history,
documents, stream checkpoints) lives under the cluster's shared checkpoint
folder, read from the session setting ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from zonelens.operators.suffixes import SuffixMatcher
from zonelens.schemas import INPUT_SCHEMAS


class Tables:
    def __init__(self, spark: SparkSession, root: str, paths: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.paths = dict(paths or {})

    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self.root}/{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Scan a table with its explicit schema."""
        reader = self.spark.read
        if name in INPUT_SCHEMAS:
            reader = reader.schema(INPUT_SCHEMAS[name])
        return reader.parquet(self.path(name))

    @cached_property
    def matcher(self) -> SuffixMatcher:
        """Registrable-domain matcher over this root's ``suffix_rules``, as
        they are when the job first needs them."""
        return SuffixMatcher(self.read("suffix_rules"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a folder every executor can reach"
        )
    return d.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/zonelens/{job}/{uuid.uuid4().hex}"


class Scratch:
    """Intermediate tables of one run, in a fresh folder under the shared
    checkpoint folder.

    Writing a table cuts its lineage, like a checkpoint, but computes it only
    once."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_dir(spark, job)
        self.written: list[tuple[DataFrame, str]] = []

    def keep(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """``df``, written once and read back; in a folder for each value of ``partition_by``."""
        path = f"{self.root}/{uuid.uuid4().hex}"
        df.write.parquet(path, partitionBy=partition_by)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self.written.append((kept, path))
        return kept

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this object wrote, by default all of them."""
        tables = tables or [kept for kept, _ in self.written]
        for kept, folder in self.written:
            if any(kept is table for table in tables):
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def staged(df: DataFrame, job: str, partition_by: list[str] | None = None) -> Iterator[DataFrame]:
    """``df`` written once to shared storage, for steps that read it more than
    once or replace what it was read from. Its folder goes with the block."""
    scratch = Scratch(df.sparkSession, job)
    kept = scratch.keep(df, partition_by)
    try:
        yield kept
    finally:
        scratch.drop(kept)
