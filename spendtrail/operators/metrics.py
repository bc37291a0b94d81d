"""Individual customer log metrics, for callers that need a subset or want to combine them differently.

Joining them all reproduces the log, but scans the lines once per component; `build_log` scans them only once.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.dates import is_mature
from spendtrail.operators.customer_log import build_log_from_ledger, measure_columns
from spendtrail.operators.ledger import build_daily_ledger
from spendtrail.operators.sales import get_dated_sales
from spendtrail.schema import LIFETIME, horizon_names


def first_orders(sales: DataFrame) -> DataFrame:
    """Return the `first_order_date` of each non-null email in typed sales."""
    return (
        sales.filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.min("day").alias("first_order_date"))
    )


def lifetime_totals(sales: DataFrame) -> DataFrame:
    """Aggregate typed sales by email: `first_order_date`, `latest_order_date`, exact `spend` and distinct `orders`."""
    order_totals = sales.groupBy("email", "order_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("revenue").alias("spend"),
    )
    return order_totals.groupBy("email").agg(
        F.min("first_day").alias("first_order_date"),
        F.max("last_day").alias("latest_order_date"),
        F.sum("spend").alias("spend"),
        F.count("order_id").alias("orders"),
    )


def lifetime_metrics(sales: DataFrame) -> DataFrame:
    """Return the customer log's first six columns: email, first and latest order dates, and the lifetime measures."""
    measure_exprs = measure_columns(LIFETIME)
    return lifetime_totals(sales).selectExpr(
        "email", "first_order_date", "latest_order_date", *measure_exprs
    )


def recency_frequency_spend(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's `recency_days`, `order_count` and exact `spend` from the sales before `as_of`."""
    return lifetime_totals(get_dated_sales(lines, before=as_of)).select(
        "email",
        F.datediff(F.lit(as_of), "latest_order_date").alias("recency_days"),
        F.col("orders").cast("int").alias("order_count"),
        "spend",
    )


def horizon_metrics(sales: DataFrame, days: int, as_of: date) -> DataFrame:
    """Return `email` and the log's three columns for one horizon, for customers whose horizon has ended by `as_of`."""
    log = build_log_from_ledger(build_daily_ledger(sales), as_of, [days])
    return log.filter(is_mature("first_order_date", days, as_of)).select(
        "email", *horizon_names(days)
    )


def with_horizons(
    lifetime: DataFrame, metrics_by_horizon: Iterable[DataFrame]
) -> DataFrame:
    """Left join each `horizon_metrics` result onto `lifetime_metrics`. Customers missing a horizon get nulls for it."""
    for metrics in metrics_by_horizon:
        lifetime = lifetime.join(metrics, "email", "left")
    return lifetime
