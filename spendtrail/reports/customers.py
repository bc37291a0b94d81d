"""Customer-level reports: order sequence, trailing spend, inactivity and control group assignment."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.functions.dates import cohort_month
from spendtrail.functions.money import as_double
from spendtrail.operators.ledger import daily_purchases, sequenced_order_days
from spendtrail.operators.metrics import first_orders
from spendtrail.operators.ordering import (
    RunningAggregate,
    row_number,
    with_running_aggregates,
)
from spendtrail.operators.rolling import (
    rolling_distinct_count,
    window_boundary_aggregates,
)
from spendtrail.operators.sales import customer_sales, get_dated_sales


def build_order_sequence(lines: DataFrame) -> DataFrame:
    """Number each customer's orders by day and ID (undated last), adding days between orders and running spend."""
    orders = (
        customer_sales(lines)
        .filter("order_id IS NOT NULL")
        .groupBy("email", "order_id")
        .agg(
            F.min("day").alias("order_day"),
            F.count("*").alias("line_count"),
            F.sum("revenue").alias("order_value"),
        )
    )
    sequenced_orders = with_running_aggregates(
        orders,
        ["email"],
        [F.asc_nulls_last("order_day"), "order_id"],
        order_no=row_number(),
        running_spend=RunningAggregate(F.sum, F.col("order_value")),
        previous_day=RunningAggregate(F.max, F.col("order_day"), inclusive=False),
    )
    return sequenced_orders.select(
        "email",
        "order_id",
        "order_day",
        "line_count",
        as_double("order_value"),
        "order_no",
        F.datediff("order_day", "previous_day").alias("days_since_previous"),
        as_double("running_spend"),
    )


def compute_trailing_metrics(
    lines: DataFrame, windows: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Compute spend and distinct order count over each trailing window, per customer and order day."""
    customer_days = (
        sequenced_order_days(get_dated_sales(lines))
        .groupBy("email", "day")
        .agg(
            F.sum("spend").alias("spend"),
            *window_boundary_aggregates("order_id", windows),
        )
    )
    customer_window = Window.partitionBy("email").orderBy("day_no")
    metrics = []
    for size in windows:
        metrics.append(
            F.sum("spend")
            .over(customer_window.rangeBetween(1 - size, 0))
            .cast("double")
            .alias(f"spend_last_{size}")
        )
        metrics.append(
            rolling_distinct_count(size, customer_window).alias(f"orders_last_{size}")
        )
    return customer_days.withColumn("day_no", F.unix_date("day")).select(
        "email", F.col("day").alias("order_day"), *metrics
    )


def find_overdue_customers(
    lines: DataFrame, as_of: date, min_purchase_days: int = 3, gap_multiple: float = 2
) -> DataFrame:
    """Return regular customers inactive for more than `gap_multiple` times their median gap between purchases."""
    customer_days = daily_purchases(get_dated_sales(lines, before=as_of)).withColumn(
        "purchase_day", F.expr("if(bought, day, NULL)")
    )
    preceding_window = (
        Window.partitionBy("email")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = customer_days.withColumn(
        "gap", F.datediff("purchase_day", F.max("purchase_day").over(preceding_window))
    )
    customers = gaps.groupBy("email").agg(
        F.count("purchase_day").cast("int").alias("purchase_days"),
        F.max("purchase_day").alias("last_purchase_date"),
        F.median("gap").alias("median_gap_days"),
        F.datediff(F.lit(as_of), F.max("purchase_day")).alias("silent_days"),
        F.sum("spend").cast("double").alias("spend"),
    )
    is_regular = customers.purchase_days >= min_purchase_days
    return customers.filter(
        is_regular & (customers.silent_days > customers.median_gap_days * gap_multiple)
    )


def assign_control_group(
    lines: DataFrame, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all customers with a dated sale, flagging exactly ceil(share * cohort size) per cohort as `in_control`.

    Customers are ranked by a seeded hash of their email, so the sample does not depend on row order or on the number
    of lines per customer.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"The share must be between 0 and 1, got {share}")
    exact_share = Fraction(share).limit_denominator(1_000_000)
    customers = first_orders(get_dated_sales(lines)).select(
        "email",
        cohort_month("first_order_date").alias("cohort"),
        F.xxhash64(F.lit(seed), "email").alias("lot"),
    )
    ranked = with_running_aggregates(
        customers, ["cohort"], ["lot", "email"], place=row_number()
    )
    # Small enough to broadcast: one row per calendar month.
    cohort_sizes = F.broadcast(
        ranked.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    )
    in_control = (F.col("place") - 1) * exact_share.denominator < F.col(
        "cohort_size"
    ) * exact_share.numerator
    return ranked.join(cohort_sizes, "cohort").select(
        "email", "cohort", "cohort_size", in_control.alias("in_control")
    )
