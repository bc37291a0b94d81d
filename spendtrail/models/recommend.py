"""Recommend products with a three-step random walk (Cooper et al., 2014).

The walk goes from a customer to a product they bought, then to another buyer of that product, then to one of that
buyer's products. An account that buys everything, such as a marketplace, therefore adds negligible weight per product.

The last two steps form a sparse item-to-item transition table, with an entry for each pair of products that share a
buyer, which is joined to the purchase histories. Probabilities are scaled to integers so that sums are independent of
summation order and results are deterministic.
"""

from datetime import date
from itertools import pairwise
from math import ceil, nan
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.operators.ordering import row_number, with_running_aggregates
from spendtrail.operators.pairs import BLOCK_SIZE, compute_cooccurrence_weights
from spendtrail.operators.sales import get_dated_sales, is_purchase
from spendtrail.operators.sieve import split_by_bloom_filter
from spendtrail.session import get_shuffle_partitions
from spendtrail.workspace import materialize_to_parquet

_SCALE = 2**20
# Customers are hashed into groups of about this size; each group shares one copy of the transitions it needs.
# The score matrix for one group and a full product block takes 64 MB.
GROUP_SIZE = 16_384
# `cost` is the negated score, so the best candidate sorts first.
_CANDIDATES_TYPE = "array<struct<cost: long, item: long>>"


class HitRates(NamedTuple):
    """Hit rate per method: among customers who later bought a new product, the share who bought a recommended one."""

    customers: int
    recommended: float
    most_popular: float


def product_purchases(lines: DataFrame, catalog: DataFrame, cutoff: date) -> DataFrame:
    """Count purchase `days` before `cutoff` (possibly 0) for each customer and catalog product they ever bought."""
    purchases = (
        get_dated_sales(lines)
        .filter(is_purchase())
        .join(catalog.select("sku"), "sku", "left_semi")
    )
    day = F.col("day")
    return purchases.groupBy("email", "sku").agg(
        F.count_distinct(F.when(day < cutoff, day)).alias("days")
    )


def recommend(
    purchases: DataFrame,
    catalog: DataFrame,
    top_k: int = 5,
    shelf_size: int = BLOCK_SIZE,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Recommend `top_k` unpurchased products to each customer with a purchase history.

    Returns `email`, `method`, `place` and `sku` for two methods: the random `walk` and a most-`popular` baseline.
    The walk is exact, following every transition. Popularity breaks ties and is the fallback when the walk reaches
    too few products.
    """
    history = purchases.filter("days > 0")
    buyer_counts = catalog.select("sku").join(
        history.groupBy("sku").agg(F.count("*").alias("buyers")), "sku", "left"
    )
    products = materialize_to_parquet(
        with_running_aggregates(
            buyer_counts, [], [F.desc("buyers"), "sku"], item=row_number()
        ),
        "products",
    )
    num_products = products.count()
    # A basket holds each product at most once, so its size is bounded by the catalog size.
    items = F.collect_list(F.struct("item", "days")).alias("items")
    baskets = materialize_to_parquet(
        history.join(products, "sku").groupBy("email").agg(items), "baskets"
    )

    # Item IDs are popularity ranks, so only the first (basket size + top_k) IDs need to be checked.
    unpurchased_expr = f"array_except(sequence(1L, least(size(items) + {top_k}, {num_products})), items.item)"
    popular_recs = baskets.selectExpr(
        "email",
        "'popular' AS method",
        f"slice({unpurchased_expr}, 1, {top_k}) AS chosen",
    )

    walk_candidates = _top_candidates_per_block(
        baskets,
        _build_item_transitions(baskets, products, num_products, shelf_size),
        top_k,
        group_size,
    )
    candidates = walk_candidates.union(
        popular_recs.selectExpr(
            "email", "transform(chosen, one -> struct(0L AS cost, one AS item))"
        )
    )
    ranked_items = F.array_distinct(
        F.sort_array(F.flatten(F.collect_list("offers")))["item"]
    )
    walk_recs = candidates.groupBy("email").agg(
        F.lit("walk").alias("method"), F.slice(ranked_items, 1, top_k).alias("chosen")
    )

    recommendations = walk_recs.union(popular_recs).selectExpr(
        "email", "method", "posexplode(chosen) AS (position, item)"
    )
    return recommendations.join(products, "item").selectExpr(
        "email", "method", "position + 1 AS place", "sku"
    )


def _build_item_transitions(
    baskets: DataFrame, products: DataFrame, num_products: int, shelf_size: int
) -> DataFrame:
    """Return the `successors` of each `item` per product block (`shelf`), with scaled transition probabilities.

    Each product also gets a self-transition with a null probability, which is used to exclude purchased products.
    """
    items = baskets.selectExpr(
        "email AS basket",
        f"{_SCALE} div size(items) AS weight",
        "explode(items.item) AS sku",
    )
    pairs = compute_cooccurrence_weights(items, num_products, shelf_size)
    symmetric_pairs = pairs.selectExpr(
        "stack(2, sku_a, sku_b, sku_b, sku_a) AS (item, successor)", "weight"
    )
    transitions = symmetric_pairs.join(products, "item").selectExpr(
        "item", "successor", "weight div buyers AS chance"
    )
    with_self_loops = transitions.union(
        products.selectExpr("item", "item AS successor", "NULL AS chance")
    )
    block_id = F.pmod(
        "successor", F.lit(max(1, ceil(num_products / shelf_size)))
    ).alias("shelf")
    return with_self_loops.groupBy("item", block_id).agg(
        F.collect_list(F.struct("successor", "chance")).alias("successors")
    )


def _top_candidates_per_block(
    baskets: DataFrame, transitions: DataFrame, top_k: int, group_size: int
) -> DataFrame:
    """Return the `top_k` highest-scoring unpurchased products per `email` and product block, as `offers`.

    This is a blocked sparse matrix multiplication. Each tile (one customer group and one product block) is summed in
    an array within a single task, so individual walk steps are never materialized as rows and the work for a
    bestseller is spread across all tasks.
    """

    def select_top_candidates(tile: pa.Table) -> pa.Table:
        list_arrays = [
            tile[name].combine_chunks() for name in ("customers", "successors")
        ]
        (emails, days), (successors, probabilities) = (
            list_array.flatten().flatten() for list_array in list_arrays
        )
        customers = emails.dictionary_encode()
        row_indices = customers.indices.to_numpy()
        days = days.to_numpy()
        items, col_indices = np.unique(successors.to_numpy(), return_inverse=True)
        is_self_loop = probabilities.is_null().to_numpy(zero_copy_only=False)
        probabilities = probabilities.fill_null(0).to_numpy()

        scores = np.zeros((len(customers.dictionary), len(items)), np.int64)
        is_purchased = np.zeros(scores.shape, bool)
        slices = (
            [slice(*bounds) for bounds in pairwise(list_array.offsets.to_pylist())]
            for list_array in list_arrays
        )
        for buyer_slice, successor_slice in zip(*slices):
            transition_row = np.zeros(len(items), np.int64)
            transition_row[col_indices[successor_slice]] = probabilities[
                successor_slice
            ]
            scores[row_indices[buyer_slice]] += days[buyer_slice, None] * transition_row
            is_purchased[
                np.ix_(
                    row_indices[buyer_slice],
                    col_indices[successor_slice][is_self_loop[successor_slice]],
                )
            ] = True
        scores[is_purchased] = 0

        all_rows = np.arange(len(scores))
        costs, top_items = np.zeros((2, len(scores), top_k), np.int64)
        for rank in range(top_k):
            best_cols = scores.argmax(axis=1)
            costs[:, rank], top_items[:, rank] = (
                -scores[all_rows, best_cols],
                items[best_cols],
            )
            scores[all_rows, best_cols] = 0
        has_score = costs < 0
        candidates = pa.StructArray.from_arrays(
            [costs[has_score], top_items[has_score]], ["cost", "item"]
        )
        offsets = pa.array(np.r_[0, has_score.sum(axis=1).cumsum()], pa.int32())
        return pa.table(
            {
                "email": customers.dictionary,
                "offers": pa.ListArray.from_arrays(offsets, candidates),
            }
        )

    group_id = F.pmod(
        F.xxhash64("email"), F.lit(max(1, ceil(baskets.count() / group_size)))
    ).alias("group")
    purchases = baskets.select(group_id, "email", F.inline("items"))
    buyers_by_item = purchases.groupBy("group", "item").agg(
        F.collect_list(F.struct("email", "days")).alias("customers")
    )
    # An explicit partition count stops AQE from coalescing tiles, which are small only until they are expanded.
    tiles = buyers_by_item.join(transitions, "item").repartition(
        get_shuffle_partitions(baskets.sparkSession), "group", "shelf"
    )
    return (
        tiles.drop("item")
        .groupBy("group", "shelf")
        .applyInArrow(select_top_candidates, f"email string, offers {_CANDIDATES_TYPE}")
    )


def compute_hit_rates(recommendations: DataFrame, purchases: DataFrame) -> HitRates:
    """Evaluate `recommend` against the products that customers bought for the first time after the cutoff."""
    holdout = purchases.filter("days = 0")
    num_evaluated = (
        purchases.groupBy("email")
        .agg(F.expr("min(days) = 0 AND max(days) > 0 AS judged"))
        .filter("judged")
        .count()
    )
    candidates, _ = split_by_bloom_filter(
        recommendations, holdout.select("email", "sku")
    )
    hits = candidates.join(holdout, ["email", "sku"], "left_semi")
    hit_counts = dict(hits.groupBy("method").agg(F.count_distinct("email")).collect())
    return HitRates(
        num_evaluated,
        *(
            hit_counts.get(method, 0) / num_evaluated if num_evaluated else nan
            for method in ("walk", "popular")
        ),
    )
