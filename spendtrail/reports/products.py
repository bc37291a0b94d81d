"""Product reports: recent sales, reorder intervals, return rates and market basket analysis."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.functions.money import safe_divide, sum_where
from spendtrail.operators.pairs import BLOCK_SIZE, compute_cooccurrence_weights
from spendtrail.operators.sales import (
    get_dated_sales,
    is_purchase,
    sales_between,
    typed_sales,
)
from spendtrail.workspace import materialize_to_parquet

MIN_PAIR_ORDERS = 2
# Maximum number of large orders tracked in the bitmask, limited by the 64 bits of a long.
_LARGE_ORDER_THRESHOLD = 64


def compute_recent_sku_sales(
    lines_df: DataFrame, catalog_df: DataFrame, as_of: date, days: int = 120
) -> DataFrame:
    """Aggregate units sold, units returned and revenue by SKU and day for the `days` days before `as_of`."""
    recent_df = sales_between(
        lines_df, since=as_of - timedelta(days), before=as_of
    ).filter("sku <> ''")
    units = F.col("units")
    totals_df = recent_df.groupBy("sku", F.col("day").alias("order_day")).agg(
        sum_where(units, units > 0).cast("double").alias("qty_sold"),
        sum_where(-units, units < 0).cast("double").alias("qty_returned"),
        F.sum("revenue").cast("double").alias("revenue"),
    )
    enriched_df = totals_df.join(catalog_df.select("sku", "sku_name"), "sku", "left")
    return enriched_df.select(
        "sku", "order_day", "sku_name", "qty_sold", "qty_returned", "revenue"
    )


def compute_reorder_intervals(lines_df: DataFrame) -> DataFrame:
    """Compute buyer counts, repeat buyer counts and reorder interval statistics for each SKU.

    Percentiles are exact. They come from a histogram of the intervals in days, whose size is bounded by the date range.
    """
    purchases_df = (
        get_dated_sales(lines_df)
        .filter("sku <> ''")
        .filter(is_purchase())
        .select("sku", "email", "day")
        .distinct()
    )
    purchase_window = Window.partitionBy("email", "sku").orderBy("day")
    gaps_df = purchases_df.select(
        "sku",
        F.row_number().over(purchase_window).alias("place"),
        F.datediff("day", F.lag("day").over(purchase_window)).alias("gap"),
    )
    histogram_df = gaps_df.groupBy("sku", "gap").agg(
        F.expr("count_if(place = 1) AS buyers"),
        F.expr("count_if(place = 2) AS repeat_buyers"),
        F.count("gap").alias("gaps"),
    )
    sku_window = Window.partitionBy("sku")
    cumulative_df = histogram_df.withColumns(
        {
            "at_or_below": F.sum("gaps").over(sku_window.orderBy("gap")),
            "all_gaps": F.sum("gaps").over(sku_window),
        }
    )

    def gap_percentile(percent: int) -> Column:
        return F.expr(
            f"min(gap) FILTER (WHERE at_or_below * 100 >= all_gaps * {percent})"
        )

    return cumulative_df.groupBy("sku").agg(
        F.sum("buyers").alias("buyers"),
        F.sum("repeat_buyers").alias("repeat_buyers"),
        F.sum("gaps").alias("gap_count"),
        safe_divide(F.expr("sum(gap * gaps)"), F.sum("gaps")).alias("mean_gap_days"),
        gap_percentile(50).alias("median_gap_days"),
        gap_percentile(90).alias("p90_gap_days"),
    )


def compute_return_rates(lines_df: DataFrame) -> DataFrame:
    """Compute units sold, units returned, return rate and mean days to return for each SKU.

    Each return is matched to the customer's latest purchase of that SKU on or before the return date. Returns with no
    such purchase are counted as unmatched.
    """
    units = F.col("units")
    daily_df = (
        get_dated_sales(lines_df)
        .filter("sku <> ''")
        .groupBy("email", "sku", "day")
        .agg(
            sum_where(units, units > 0).alias("sold"),
            sum_where(-units, units < 0).alias("returned"),
        )
    )
    last_purchase_date = F.max(F.when(daily_df.sold > 0, daily_df.day)).over(
        Window.partitionBy("email", "sku").orderBy("day")
    )
    return_lag_df = daily_df.withColumn("wait", F.datediff("day", last_purchase_date))
    is_matched = F.isnotnull("wait")
    return return_lag_df.groupBy("sku").agg(
        F.sum("sold").cast("double").alias("qty_sold"),
        F.sum("returned").cast("double").alias("qty_returned"),
        safe_divide(F.sum("returned"), F.sum("sold")).alias("return_rate"),
        sum_where("returned", ~is_matched).cast("double").alias("qty_unmatched"),
        safe_divide(
            F.sum(return_lag_df.returned * return_lag_df.wait),
            sum_where("returned", is_matched),
        ).alias("mean_days_to_return"),
    )


def find_frequent_product_pairs(
    lines_df: DataFrame, shelf_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return all SKU pairs that co-occur in at least two orders, with their lift.

    Two optimizations avoid quadratic pair expansion on large orders while keeping the result exact. First, SKUs in
    fewer than two orders are pruned. Second, membership in the largest orders is encoded as a bitmask per SKU, and the
    number of bits two SKUs share is added to their pair count. Within those orders, only SKUs with at least two bits
    set are expanded, since only they can form a frequent pair from large orders alone.
    """
    purchases_df = (
        typed_sales(lines_df)
        .filter("order_id IS NOT NULL AND sku <> ''")
        .filter(is_purchase())
    )
    items_df = materialize_to_parquet(
        purchases_df.select("order_id", "sku").distinct(), "basket_items"
    )
    order_sizes_df = materialize_to_parquet(
        items_df.groupBy("order_id").count(), "basket_sizes"
    )
    large_orders = (
        order_sizes_df.filter(F.col("count") > shelf_size // 8)
        .orderBy(F.desc("count"), "order_id")
        .take(_LARGE_ORDER_THRESHOLD)
    )
    large_order_ids = F.array(*(F.lit(row.order_id) for row in large_orders)).cast(
        f"array<{dict(items_df.dtypes)['order_id']}>"
    )
    indexed_df = items_df.withColumn(
        "wide_no", F.array_position(large_order_ids, F.col("order_id")).cast("int")
    )
    sku_counts_df = indexed_df.groupBy("sku").agg(
        F.count("*").alias("orders"),
        F.expr("bit_or(if(wide_no > 0, shiftleft(1L, wide_no - 1), 0L)) AS wide"),
    )
    frequent_skus_df = materialize_to_parquet(
        sku_counts_df.filter(F.col("orders") >= MIN_PAIR_ORDERS), "basket_products"
    )

    candidates_df = indexed_df.join(frequent_skus_df, "sku").filter(
        "wide_no = 0 OR bit_count(wide) > 1"
    )
    weighted_df = candidates_df.selectExpr(
        "order_id AS basket", "int(wide_no = 0) AS weight", "sku"
    )
    pairs_df = compute_cooccurrence_weights(
        weighted_df, frequent_skus_df.count(), shelf_size
    )
    for side in "ab":
        pairs_df = pairs_df.join(
            frequent_skus_df.toDF(
                *(f"{name}_{side}" for name in frequent_skus_df.columns)
            ),
            f"sku_{side}",
        )
    pair_counts_df = pairs_df.withColumn(
        "pair_orders", F.expr("weight + bit_count(wide_a & wide_b)")
    )
    lift = F.expr(
        f"double(pair_orders) * {order_sizes_df.count()} / (double(orders_a) * orders_b) AS lift"
    )
    frequent_pairs_df = pair_counts_df.filter(F.col("pair_orders") >= MIN_PAIR_ORDERS)
    return frequent_pairs_df.select(
        "sku_a", "sku_b", "pair_orders", "orders_a", "orders_b", lift
    )
