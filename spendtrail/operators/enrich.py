"""Enrich order lines with attributes from the customer's order history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.dates import age_days, cohort_month, cutoff_date, year_week
from spendtrail.operators.metrics import first_orders
from spendtrail.operators.sales import typed_sales
from spendtrail.operators.skew import SkewAwareLookup


def with_first_order(sales: DataFrame) -> DataFrame:
    """Add the customer's `first_order_date` to every typed sale, or null where the email is null.

    Uses a join because a window partitioned by email would sort all lines of the hottest key in a single task.
    """
    return SkewAwareLookup(first_orders(sales), "email").join_to(sales, "left")


def enrich_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each line's `order_date` and add its week, revenue and columns derived from the customer's first order.

    No rows are dropped, and an empty email is treated as a regular key.
    """
    input_cols = [
        F.col("day").alias(name) if name.lower() == "order_date" else f"`{name}`"
        for name in lines.columns
    ]
    return with_first_order(typed_sales(lines, strict)).select(
        *input_cols,
        year_week("day").alias("week"),
        (F.col("units") * F.col("unit_price")).cast("double").alias("product_rev"),
        "first_order_date",
        age_days("day", "first_order_date").alias("age"),
        cutoff_date("first_order_date", 60).alias("cutoff_60_days"),
        cohort_month("first_order_date").alias("first_order_month"),
    )
