"""Distributed union-find over an edge list. Uses only the DataFrame API and never collects a component in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.llm.staging import Staging


def union_find(links: DataFrame, staging: Staging) -> DataFrame:
    """Map each non-root `node` in `links` (`source`, `target`) to `root`, the smallest node in its connected component.

    In each iteration, every node takes its smallest neighbour as its parent (union). That edge is then redirected to
    the grandparent (path splitting), and every other edge to the parents of its endpoints, until every component is a
    star. Long chains shrink by a constant factor per iteration (Liu and Tarjan, "Simple Concurrent Connected Components
    Algorithms", 2022).
    """
    edges = staging.step(_canonicalise_edges(links.withColumn("moved", F.lit(True))))
    while not edges.filter("moved").isEmpty():
        parents = staging.step(edges.groupBy("node").agg(F.min("root").alias("parent")))
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        redirected_edges = edges_with_parents.selectExpr(
            "if(root = parent, node, parent) AS source",
            "coalesce(above, root) AS target",
            "root != parent OR above IS NOT NULL AS moved",
        )
        edges = staging.step(_canonicalise_edges(redirected_edges))
    return edges.drop("moved")


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("source", "target").alias("node"), F.least(
        "source", "target"
    ).alias("root")
    return (
        edges.filter("source != target")
        .groupBy(*endpoints)
        .agg(F.bool_or("moved").alias("moved"))
    )
