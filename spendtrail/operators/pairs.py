"""Compute weighted product co-occurrence: for each product pair, the total weight of the baskets containing both."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products are hashed into blocks (the `shelf` column) of about this size, which bounds the basket items per row.
BLOCK_SIZE = 512


def compute_cooccurrence_weights(
    items: DataFrame, num_products: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the total basket `weight` for each co-occurring product pair, with `sku_a` < `sku_b`.

    `items` must hold distinct rows of `basket`, the basket's `weight` and `sku`, covering `num_products` products.

    This is a blocked sparse matrix multiplication. A tile holds one basket's items from one or two blocks. Identical
    tiles are merged, which also spreads a large basket across many tasks, and pair weights are partially aggregated
    within each task, so individual pair occurrences are never shuffled.
    """
    num_blocks = max(1, ceil(num_products / block_size))
    block_id = F.pmod(F.xxhash64("sku"), F.lit(num_blocks)).alias("shelf")
    basket_blocks = items.groupBy("basket", "weight", block_id).agg(
        F.sort_array(F.collect_list("sku")).alias("skus")
    )
    tiles = basket_blocks.filter("size(skus) > 1").selectExpr(
        "weight", "skus", "if(false, skus, NULL) AS others"
    )
    if num_blocks > 1:
        block_pairs = basket_blocks.join(
            basket_blocks.selectExpr(
                "basket", "shelf AS other_shelf", "skus AS others"
            ),
            "basket",
        )
        tiles = tiles.union(
            block_pairs.filter("shelf < other_shelf").select("weight", "skus", "others")
        )
    merged_tiles = tiles.groupBy("skus", "others").agg(F.sum("weight").alias("weight"))
    pairs = merged_tiles.selectExpr("*", "posexplode(skus) AS (place, sku)").selectExpr(
        "weight", "sku", "explode(coalesce(others, slice(skus, 1, place))) AS partner"
    )
    pair_key = F.least("sku", "partner").alias("sku_a"), F.greatest(
        "sku", "partner"
    ).alias("sku_b")
    return pairs.groupBy(*pair_key).agg(F.sum("weight").alias("weight"))
