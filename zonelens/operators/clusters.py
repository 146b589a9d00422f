"""Clusters of domains linked by shared addresses, nameservers or mail hosts.

The graph is bipartite: apexes on one side, shared values (record type,
response) on the other. Values held by more than ``max_degree`` apexes are
dropped first, so no group ever grows past that bound. Connected components
come from min-label propagation: each round, a value takes the smallest
label of its apexes, each apex the smallest label of its values, and then
the label of its label (pointer jumping), so labels travel along long chains
in few rounds. Rounds run until no label changes, and each round's labels
are written to the shared checkpoint folder to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelens.plans.catalog import Scratch

LINK_TYPES = ["A", "NS", "MX"]


def spread(side: DataFrame) -> DataFrame:
    """One side of a join that shuffles both. The links of domains grow with the
    records, and their files look small enough to be sent through the driver to
    every task, round after round."""
    return side.hint("merge")


def value_links(records: DataFrame) -> DataFrame:
    """Each non-empty apex with every value of its A, NS and MX rows, once."""
    rows = records.where(F.col("query_type").isin(LINK_TYPES) & (F.col("apex") != ""))
    return rows.select("apex", F.concat_ws("|", "query_type", "response").alias("value")).distinct()


def shared_value_edges(records: DataFrame, max_degree: int = 500) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): non-empty apexes of A/NS/MX rows, and apex-value links
    for values held by at most ``max_degree`` apexes."""
    pairs = value_links(records)
    nodes = pairs.select("apex").distinct()
    degree = pairs.groupBy("value").agg(F.count(F.lit(1)).alias("deg"))
    edges = pairs.join(degree.where(F.col("deg") <= max_degree).select("value").transform(spread), "value", "left_semi")
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """apex, cluster_id (smallest apex of its component)."""
    scratch = Scratch(nodes.sparkSession, "components")
    labels = scratch.keep(nodes.select("apex", F.col("apex").alias("label"), F.lit(True).alias("_changed")))
    edges = scratch.keep(edges)
    while True:
        value_label = edges.join(spread(labels), "apex").groupBy("value").agg(F.min("label").alias("vlabel"))
        offer = edges.join(spread(value_label), "value").groupBy("apex").agg(F.min("vlabel").alias("offer"))
        step = labels.join(spread(offer), "apex", "left").select(
            "apex", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("_old"))
        # Pointer jumping: a label's own label (from the stored labels of
        # the previous round) is in the same component and no larger. Many
        # apexes share one label; adaptive skew handling splits that side.
        parent = labels.select(F.col("apex").alias("_p"), F.col("label").alias("_pl"))
        jumped = step.join(spread(parent), F.col("label") == F.col("_p"), "left").select(
            "apex", "_old", F.least("label", F.coalesce("_pl", "label")).alias("label"))
        new = scratch.keep(jumped.select("apex", "label", (F.col("label") < F.col("_old")).alias("_changed")))
        scratch.drop(labels)
        labels = new
        if labels.where("_changed").isEmpty():
            scratch.drop(edges)
            return labels.select("apex", F.col("label").alias("cluster_id"))


def shared_infrastructure_clusters(records: DataFrame, max_degree: int = 500) -> DataFrame:
    """One row per apex: cluster_id and cluster_size."""
    nodes, edges = shared_value_edges(records, max_degree)
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "cluster_id").select("apex", "cluster_id", "cluster_size")


def campaigns(suspects: DataFrame, records: DataFrame, max_degree: int = 500) -> DataFrame:
    """Suspicious domains that share infrastructure, one row per group:
    ``campaign_id`` (its smallest domain), ``domains``, ``brands``, ``first_seen``.

    ``suspects`` has an ``apex`` in lower case for each ``brand`` it imitates.
    An A, NS or MX value links the suspects that have it, unless more than
    ``max_degree`` domains of any kind do; links through other domains don't
    count. A suspect without links or records is a group of its own."""
    nodes = suspects.select("apex").distinct()
    _, edges = shared_value_edges(records, max_degree)
    own = edges.select(F.lower("apex").alias("apex"), "value").join(nodes, "apex", "left_semi").distinct()
    measured = records.where(F.col("query_type").isin(LINK_TYPES)).groupBy(F.lower("apex").alias("apex")).agg(
        F.min("observed_date").alias("first_seen"))
    members = connected_components(nodes, own).join(measured, "apex", "left")
    brands = members.join(suspects, "apex").groupBy("cluster_id").agg(F.array_sort(F.collect_set("brand")).alias("brands"))
    return members.groupBy("cluster_id").agg(
        F.count("*").alias("domains"), F.min("first_seen").alias("first_seen")
    ).join(brands, "cluster_id").select(F.col("cluster_id").alias("campaign_id"), "domains", "brands", "first_seen")
