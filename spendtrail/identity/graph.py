"""Iterative graph algorithms whose iteration count is logarithmic in the length of the longest chain.

Each iteration is materialised as a table. This truncates the lineage and leaves plain shuffles on both sides of the
next iteration's joins, so adaptive query execution can split partitions skewed by high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.workspace import materialize_to_parquet

# Pointer lookups per iteration. Each iteration multiplies the distance covered by this value plus one.
_HOPS_PER_PASS = 3


def resolve_pointer_chains(pointers_df: DataFrame) -> DataFrame:
    """Replace each `target` with the terminal node of its chain, using pointer jumping.

    Each `source` must have exactly one pointer. Raises `ValueError` if the pointers contain a cycle.
    """
    state_df = materialize_to_parquet(
        pointers_df.withColumn("arrived", F.lit(False)), "pointers"
    )
    max_chain_length = state_df.count()
    hops_covered = 1
    while not state_df.filter("NOT arrived").isEmpty():
        if hops_covered > max_chain_length * (_HOPS_PER_PASS + 1):
            raise ValueError("The pointers contain a loop")
        next_hop_df = state_df.selectExpr(
            "source AS target", "target AS next_target", "arrived AS next_arrived"
        )
        unresolved_df = state_df.filter("NOT arrived")
        for _ in range(_HOPS_PER_PASS):
            unresolved_df = unresolved_df.join(
                next_hop_df, "target", "left"
            ).selectExpr(
                "source",
                "coalesce(next_target, target) AS target",
                "coalesce(next_arrived, true) AS arrived",
            )
        state_df = materialize_to_parquet(
            unresolved_df.unionByName(state_df.filter("arrived")), "pointers"
        )
        hops_covered *= _HOPS_PER_PASS + 1
    return state_df.drop("arrived")


def connected_components(links_df: DataFrame) -> DataFrame:
    """Label each `node` of a (`source`, `target`) edge list with its `root`, the minimum node in its component.

    Implements FastSV (Zhang, Azad and Hu, 2020). Each node tracks a parent, and each iteration propagates the minimum
    grandparent in its neighbourhood to the node and to that parent. A component is never collected into a single task.
    """
    bidirectional_df = links_df.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    edges_df = materialize_to_parquet(bidirectional_df.distinct(), "edges")
    parents_df = materialize_to_parquet(
        edges_df.groupBy("node").agg(F.expr("least(node, min(neighbour)) AS parent")),
        "parents",
    )
    while True:
        ancestors_df = parents_df.join(
            parents_df.toDF("parent", "grandparent"), "parent"
        )
        messages_df = edges_df.join(
            ancestors_df.selectExpr("node AS neighbour", "grandparent"), "neighbour"
        ).drop("neighbour")
        min_grandparents_df = (
            ancestors_df.unionByName(messages_df, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("parent").alias("parent"), F.min("grandparent").alias("offer"))
        )
        candidates_df = min_grandparents_df.selectExpr(
            "stack(2, node, parent, parent, NULL) AS (node, former)", "offer"
        )
        updated_df = materialize_to_parquet(
            candidates_df.groupBy("node").agg(
                F.min("offer").alias("parent"),
                F.expr("min(offer) < min(former) AS moved"),
            ),
            "parents",
        )
        parents_df = updated_df.drop("moved")
        if updated_df.filter("moved").isEmpty():
            return parents_df.withColumnRenamed("parent", "root")
