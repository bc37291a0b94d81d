"""Data quality reports on how late-arriving, duplicate and conflicting order lines affect the customer log."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.dates import loaded_before
from spendtrail.operators.ledger import (
    unpivot_horizons,
    build_daily_ledger,
    horizon_totals,
    with_age,
)
from spendtrail.operators.sales import customer_sales, get_dated_sales, typed_sales
from spendtrail.operators.skew import SkewAwareLookup
from spendtrail.schema import HORIZONS


def find_restatements(
    lines_df: DataFrame, as_of: date, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return the horizon metrics published on `as_of` that change when late-arriving lines are included.

    Only customers with late-arriving lines can be affected, so only their lines are aggregated. The old and new values
    are computed in a single pass.
    """
    is_on_time = loaded_before(as_of)
    late_customer_lookup = SkewAwareLookup(
        get_dated_sales(lines_df.filter(~is_on_time)).select("email").distinct(),
        "email",
    )
    sales_df = get_dated_sales(late_customer_lookup.join_to(lines_df, "left_semi"))
    versioned_df = sales_df.withColumn(
        "side",
        F.explode(F.when(is_on_time, F.lit(["old", "new"])).otherwise(F.lit(["new"]))),
    )
    keys = ["email", "side"]
    metrics_df = unpivot_horizons(
        horizon_totals(
            with_age(build_daily_ledger(versioned_df, keys), keys), horizons, keys
        ),
        horizons,
        as_of,
    )

    comparison_df = (
        metrics_df.filter("mature")
        .groupBy("email", "horizon_days")
        .agg(
            *(
                F.expr(
                    f"max({sql_expr}) FILTER (WHERE side = '{side}') AS {side}_{name}"
                )
                for name, sql_expr in (
                    ("first_date", "first_order_date"),
                    ("spend", "spend"),
                    ("orders", "int(orders)"),
                )
                for side in ("old", "new")
            )
        )
    )
    changed_df = comparison_df.filter(
        "old_first_date <> new_first_date OR old_spend <> new_spend OR old_orders <> new_orders"
    )
    return changed_df.withColumns(
        {name: F.col(name).cast("double") for name in ("old_spend", "new_spend")}
    )


def compute_duplicate_spend(lines_df: DataFrame) -> DataFrame:
    """Compute the spend added by duplicate rows for each customer with a line that was loaded more than once."""
    line_totals_df = (
        customer_sales(lines_df)
        .groupBy("email", "line_id")
        .agg(
            F.count("*").alias("loads"),
            F.sum("revenue").alias("counted"),
            F.expr("min(struct(loaded_at, revenue)).revenue AS original"),
        )
    )
    # Cast to precision 37 to leave one digit of headroom, so the subtraction does not lose decimal scale.
    customers_df = line_totals_df.groupBy("email").agg(
        F.sum("loads").alias("row_count"),
        F.expr("sum(loads - 1) AS extra_rows"),
        F.expr("double(sum(counted)) AS counted_spend"),
        F.expr("double(sum(cast(counted AS decimal(37,7)) - original)) AS extra_spend"),
        F.expr("double(sum(original)) AS clean_spend"),
    )
    return customers_df.filter("extra_rows > 0")


def find_order_conflicts(lines_df: DataFrame) -> DataFrame:
    """Return orders whose lines span multiple customers or multiple dates."""
    sales_df = (
        typed_sales(lines_df)
        .filter("order_id IS NOT NULL")
        .withColumn("email", F.expr("nullif(email, '')"))
    )
    grouped_df = sales_df.groupingSets(
        [["order_id", "email"], ["order_id", "day"]], "order_id", "email", "day"
    ).agg(
        (F.grouping("email") == 1).alias("per_day"),
        F.count("*").alias("row_count"),
        F.sum("revenue").alias("revenue"),
        F.expr("count_if(units < 0) AS returns"),
    )
    orders_df = grouped_df.groupBy("order_id").agg(
        F.count("email").alias("customers"),
        F.count("day").alias("day_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.expr("sum(row_count) FILTER (WHERE per_day) AS row_count"),
        F.expr("double(sum(revenue) FILTER (WHERE per_day)) AS revenue"),
        F.expr("sum(returns) > 0 AS has_return"),
    )
    return orders_df.filter("customers > 1 OR day_count > 1")
