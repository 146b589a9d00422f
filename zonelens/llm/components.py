"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.plans.catalog import Scratch


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``), where the
    component is its smallest node.

    Each round a node takes the smallest label among its neighbours and then
    that label's own label, so labels cross long chains in few rounds. Every
    round is written to the shared checkpoint folder and replaces the one
    before; they end when no label changes."""
    scratch = Scratch(links.sparkSession, "components")
    both = scratch.keep(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = scratch.keep(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label"))
    )
    while True:
        offers = (
            both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("offer"))
        )
        parents = labels.select(F.col("node").alias("parent"), F.col("label").alias("parent_label"))
        step = scratch.keep(
            labels.join(offers, labels["node"] == offers["a"])
            .withColumn("next", F.least("label", "offer"))
            .join(parents, F.col("next") == F.col("parent"))
            .select("node", F.least("next", "parent_label").alias("label"), F.col("label").alias("before"))
        )
        scratch.drop(labels)
        labels = step
        if step.where(F.col("label") != F.col("before")).isEmpty():
            scratch.drop(both)
            return labels.select("node", F.col("label").alias("component"))
