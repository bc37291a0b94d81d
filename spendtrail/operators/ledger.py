"""Aggregate sales into a daily ledger per customer, and a ledger into totals per horizon.

The data is skewed: one email may account for a third of all lines. Lines are therefore pre-aggregated on keys finer
than the email, which bounds each customer's row count by the date range, before they are shuffled by customer.
`to_aged_ledger` is the fast path for customers who are known not to be hot keys.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.functions.dates import age_days, is_mature, month_number
from spendtrail.operators.sales import is_purchase
from spendtrail.operators.skew import repartition_by_workload, get_salt_count
from spendtrail.schema import validate_horizons

LEDGER_MEASURES = ("spend", "orders")


def daily_spend(sales: DataFrame) -> DataFrame:
    """Return a ledger without order counts: `email`, `day`, `spend`."""
    return sales.groupBy("email", "day").agg(F.sum("revenue").alias("spend"))


def daily_purchases(sales: DataFrame) -> DataFrame:
    """Return `daily_spend` plus a `bought` flag, which is false on days with only returns or unparseable quantities."""
    return sales.groupBy("email", "day").agg(
        F.sum("revenue").alias("spend"), F.bool_or(is_purchase()).alias("bought")
    )


def monthly_spend(sales: DataFrame) -> DataFrame:
    """Sum `spend` per customer and `month` (a `month_number`), for months with at least one line."""
    return sales.groupBy("email", month_number("day").alias("month")).agg(
        F.sum("revenue").alias("spend")
    )


def order_days(sales: DataFrame, keys: Sequence[str] = ("email",)) -> DataFrame:
    """Sum `spend` per customer, order and day. Days are kept separate because an order may span a cutoff."""
    return sales.groupBy(*keys, "order_id", "day").agg(F.sum("revenue").alias("spend"))


def sequenced_order_days(
    sales: DataFrame, keys: Sequence[str] = ("email",)
) -> DataFrame:
    """Return `order_days` plus the `previous_day` and `next_day` within the same order.

    Undated rows sort last, so `previous_day` is null on exactly one row of every order. The result is partitioned by
    customer and a `salt` hashed from the order ID, so it can be aggregated per day without another shuffle.
    """
    salt = F.pmod(F.xxhash64("order_id"), F.lit(get_salt_count(sales)))
    order_window = Window.partitionBy(*keys, "salt", "order_id").orderBy(
        F.asc_nulls_last("day")
    )
    salted = order_days(sales, keys).withColumn("salt", salt).repartition(*keys, "salt")
    adjacent_days = {
        "previous_day": F.lag("day").over(order_window),
        "next_day": F.lead("day").over(order_window),
    }
    return salted.withColumns(adjacent_days)


def build_daily_ledger(sales: DataFrame, keys: Sequence[str] = ("email",)) -> DataFrame:
    """Aggregate `spend` and newly started `orders` per customer and `day`, with at most one row per salt.

    An order falls within a horizon if and only if its earliest line does. Counting it only on that day turns every
    distinct count into a plain sum, so Spark does not have to expand the input once per horizon.
    """
    new_order_count = F.expr("count_if(order_id IS NOT NULL AND previous_day IS NULL)")
    by_day = sequenced_order_days(sales, keys).groupBy(*keys, "salt", "day")
    return by_day.agg(
        F.sum("spend").alias("spend"), new_order_count.alias("orders")
    ).drop("salt")


def merge_salted_rows(ledger: DataFrame, work: int = 0) -> DataFrame:
    """Merge the salted rows from `build_daily_ledger` into one row per customer and day.

    The result is partitioned by customer, so `with_age` adds no shuffle. `work` is the downstream workload, measured
    in lines, and determines the number of tasks.
    """
    sums = (F.sum(measure).alias(measure) for measure in LEDGER_MEASURES)
    return (
        repartition_by_workload(ledger, "email", work)
        .groupBy("email", "day")
        .agg(*sums)
    )


def with_age(ledger: DataFrame, keys: Sequence[str] = ("email",)) -> DataFrame:
    """Add the customer's `first_order_date` to a ledger, and each row's `age` in days since that date."""
    with_first_date = ledger.withColumn(
        "first_order_date", F.min("day").over(Window.partitionBy(*keys))
    )
    return with_first_date.withColumn("age", age_days("day", "first_order_date"))


def to_aged_ledger(sales: DataFrame) -> DataFrame:
    """Add `orders`, `first_order_date` and `age` to each sale, using a single sort.

    No shuffle is needed if `sales` is partitioned by customer. `orders` is 1 on one of the earliest lines of each
    order, and 0 on all others.
    """
    # Lead with a hash: sorting is fast when the keys' 8-byte prefixes differ, but similar emails share a prefix.
    customer_window = Window.partitionBy(F.xxhash64("email"), "email").orderBy(
        "order_id", F.asc_nulls_last("day")
    )
    is_first_line = F.isnotnull("order_id") & ~F.col("order_id").eqNullSafe(
        F.lag("order_id").over(customer_window)
    )
    first_day = F.min("day").over(
        customer_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    ledger = sales.withColumns(
        {"orders": is_first_line.cast("long"), "first_order_date": first_day}
    )
    return ledger.withColumn("age", age_days("day", "first_order_date"))


def horizon_totals(
    aged_ledger: DataFrame,
    horizons: Sequence[int],
    keys: Sequence[str] = ("email",),
    measures: Sequence[str] = LEDGER_MEASURES,
) -> DataFrame:
    """Aggregate an aged ledger into exact totals per customer, regardless of horizon maturity.

    Columns: `first_order_date`, `latest_order_date`, each measure over the lifetime (`spend`) and within each horizon
    (`spend_30`).
    """
    validate_horizons(horizons)
    agg_exprs = ["min(day) AS first_order_date", "max(day) AS latest_order_date"]
    for measure in measures:
        agg_exprs.append(f"sum({measure}) AS {measure}")
        agg_exprs += [
            f"sum({measure}) FILTER (WHERE age <= {days}) AS {measure}_{days}"
            for days in horizons
        ]
    return aged_ledger.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def unpivot_horizons(
    totals: DataFrame,
    horizons: Sequence[int],
    as_of: date,
    measures: Sequence[str] = LEDGER_MEASURES,
) -> DataFrame:
    """Unpivot `horizon_totals` to one row per customer and `horizon_days`, with its measures and a `mature` flag."""
    stack_args = ", ".join(
        ", ".join([str(days), *(f"{measure}_{days}" for measure in measures)])
        for days in horizons
    )
    stack_expr = (
        f"stack({len(horizons)}, {stack_args}) AS (horizon_days, {', '.join(measures)})"
    )
    unpivoted = totals.drop(*measures).selectExpr("*", stack_expr)
    return unpivoted.withColumn(
        "mature", is_mature("first_order_date", F.col("horizon_days"), as_of)
    )
