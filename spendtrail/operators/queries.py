"""Queries that compute the customer log and its intermediate results from a directory of shop tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.functions.dates import (
    age_days,
    cohort_month,
    cutoff_date,
    is_mature,
    within_horizon,
    year_week,
)
from spendtrail.functions.money import as_double, line_revenue
from spendtrail.functions.parsing import to_order_date
from spendtrail.operators.customer_log import (
    build_log,
    build_long_format_log,
    sort_log,
    with_legacy_counts,
)
from spendtrail.operators.enrich import enrich_lines, with_first_order
from spendtrail.operators.metrics import (
    first_orders,
    horizon_metrics,
    lifetime_metrics,
    with_horizons,
)
from spendtrail.operators.profile import (
    log_schema_and_preview,
    preview,
    profile_lines,
    profile_log,
)
from spendtrail.operators.sales import customer_sales
from spendtrail.sources.shop import RUN_DATE, order_lines


def customer_log(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return each customer's spend, orders and average order value over their lifetime and first 30 to 365 days."""
    return build_log(order_lines(spark, data_dir), as_of)


def legacy_customer_log(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return the customer log sorted by email with legacy order counts, for comparison with legacy snapshots."""
    return sort_log(with_legacy_counts(customer_log(spark, data_dir, as_of)))


def custom_horizon_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    horizons: Sequence[int] = (0, 7, 14, 45, 270, 730),
) -> DataFrame:
    """Return spend, orders and average order value for `horizons`, one row per customer and completed horizon."""
    return build_long_format_log(order_lines(spark, data_dir), as_of, horizons)


def lifetime_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first and latest order dates and lifetime spend, orders and average order value."""
    return lifetime_metrics(customer_sales(order_lines(spark, data_dir)))


def early_customer_value(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, days: int = 60
) -> DataFrame:
    """Return spend, orders and average order value within one horizon, for customers who have completed it."""
    return horizon_metrics(customer_sales(order_lines(spark, data_dir)), days, as_of)


def lifetime_and_early_value(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, days: int = 60
) -> DataFrame:
    """Return lifetime metrics joined with one horizon's metrics, which are null until the customer completes it."""
    sales_df = customer_sales(order_lines(spark, data_dir))
    return with_horizons(
        lifetime_metrics(sales_df), [horizon_metrics(sales_df, days, as_of)]
    )


def customer_first_orders(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, days: int = 60
) -> DataFrame:
    """Return each customer's first order date, cohort, horizon cutoff date and whether the horizon is complete."""
    return first_orders(customer_sales(order_lines(spark, data_dir))).withColumns(
        {
            "cohort": cohort_month("first_order_date"),
            "cutoff_date": cutoff_date("first_order_date", days),
            "mature": is_mature("first_order_date", days, as_of),
        }
    )


def lines_within_horizon(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE, days: int = 60
) -> DataFrame:
    """Return the order lines included in one horizon's metrics, to trace a customer's value to individual sales."""
    sales_df = with_first_order(customer_sales(order_lines(spark, data_dir)))
    with_age_df = sales_df.withColumn("age", age_days("day", "first_order_date"))
    horizon_df = with_age_df.filter(
        within_horizon(F.col("age"), days) & is_mature("first_order_date", days, as_of)
    )
    return horizon_df.select(
        "line_id", "order_id", "email", "first_order_date", "age", as_double("revenue")
    )


def parse_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order date, week and revenue from each order line's raw strings."""
    day = to_order_date(F.col("order_date"))
    revenue = line_revenue(F.col("quantity"), F.col("price"))
    return order_lines(spark, data_dir).select(
        "line_id",
        day.alias("order_day"),
        year_week(day).alias("week"),
        revenue.cast("double").alias("product_rev"),
    )


def enrich_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line with its week, revenue, and the customer's first order date, age, 60-day cutoff and cohort."""
    return enrich_lines(order_lines(spark, data_dir))


def preview_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three order lines sorted by all columns, as a deterministic preview of the input."""
    lines_df = order_lines(spark, data_dir)
    return preview(lines_df, order_by=lines_df.columns)


def profile_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the input's schema and a preview, and return its row count, non-null counts, missing dates and date range."""
    lines_df = order_lines(spark, data_dir)
    log_schema_and_preview(lines_df)
    return profile_lines(lines_df)


def profile_customer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and column names of the customer log that a run would publish."""
    return profile_log(customer_log(spark, data_dir))
