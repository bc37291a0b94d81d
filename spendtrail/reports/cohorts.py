"""Monthly acquisition cohort reports. After aggregating to cohorts, row counts are bounded by the date range."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.functions.dates import (
    age_days,
    cohort_month,
    is_mature,
    month_label,
    month_number,
)
from spendtrail.functions.money import aov, as_double, safe_divide, sum_where
from spendtrail.operators.ledger import (
    unpivot_horizons,
    daily_spend,
    build_daily_ledger,
    horizon_totals,
    monthly_spend,
    with_age,
)
from spendtrail.operators.sales import get_dated_sales
from spendtrail.schema import HORIZONS


def _forward_fill(
    df: DataFrame, position_col: str, last_position: Column, output_col: str
) -> DataFrame:
    """Forward-fill gaps in `position_col` per cohort through `last_position`, with each position in `output_col`."""
    next_position = F.lead(position_col).over(
        Window.partitionBy("cohort").orderBy(position_col)
    )
    ranges = df.withColumn("_through", F.coalesce(next_position - 1, last_position))
    return ranges.withColumn(
        output_col, F.explode(F.sequence(position_col, "_through"))
    ).drop("_through")


def compute_value_by_horizon(
    lines: DataFrame, as_of: date, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute spend, orders and repeat rate per cohort and horizon, for customers who have completed the horizon."""
    totals = horizon_totals(
        with_age(build_daily_ledger(get_dated_sales(lines))), horizons
    )
    customer_horizons = unpivot_horizons(
        totals.withColumn("cohort", cohort_month("first_order_date")), horizons, as_of
    )
    mature = F.col("mature")
    cohort_totals = customer_horizons.groupBy("cohort", "horizon_days").agg(
        F.count("*").alias("customers"),
        F.count_if(mature).alias("mature_customers"),
        sum_where("spend", mature).alias("spend"),
        sum_where("orders", mature).alias("order_count"),
        F.expr("count_if(mature AND orders >= 2) AS repeaters"),
    )
    return cohort_totals.select(
        "cohort",
        "horizon_days",
        "customers",
        "mature_customers",
        as_double("spend"),
        "order_count",
        safe_divide(cohort_totals.spend, cohort_totals.mature_customers).alias(
            "spend_per_customer"
        ),
        aov(cohort_totals.spend, cohort_totals.order_count).alias("aov"),
        safe_divide(cohort_totals.repeaters, cohort_totals.mature_customers).alias(
            "repeat_rate"
        ),
    )


def compute_retention_matrix(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute retention rate and revenue per cohort and month offset, including months with no activity."""
    customer_months = monthly_spend(get_dated_sales(lines, before=as_of))
    with_cohort = customer_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("email"))
    )
    cohort_totals = with_cohort.groupBy("cohort", "month").agg(
        F.count("*").alias("active"), F.sum("spend").alias("spend")
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("month")
    running_columns = {
        "cohort_size": F.first("active").over(cumulative_window),
        "cumulative": F.sum("spend").over(cumulative_window),
    }
    running_totals = cohort_totals.withColumns(running_columns)

    filled = _forward_fill(
        running_totals,
        "month",
        month_number(F.lit(as_of - timedelta(days=1))),
        "calendar_month",
    )
    active_customers = F.expr("if(calendar_month = month, active, 0)")
    return filled.select(
        month_label(filled.cohort).alias("cohort"),
        (filled.calendar_month - filled.cohort).alias("month_offset"),
        "cohort_size",
        active_customers.alias("active_customers"),
        safe_divide(active_customers, filled.cohort_size).alias("retention"),
        F.expr("if(calendar_month = month, double(spend), 0) AS revenue"),
        safe_divide(filled.cumulative, filled.cohort_size).alias(
            "cumulative_per_customer"
        ),
    )


def compute_value_curve(lines: DataFrame, as_of: date, max_age: int = 365) -> DataFrame:
    """Compute cumulative spend per cohort and age in days, for customers who have reached that age."""
    ledger = with_age(
        daily_spend(get_dated_sales(lines, before=as_of + timedelta(days=1)))
    )
    totals_by_age = (
        ledger.filter(F.col("age") <= max_age)
        .groupBy("first_order_date", "age")
        .agg(F.expr("count_if(age = 0) AS customers"), F.sum("spend").alias("spend"))
    )
    # Add spend at the age when it occurred, and subtract it at the first age those customers have not yet reached.
    events = totals_by_age.withColumns(
        {
            "cohort": cohort_month("first_order_date"),
            "unreached": age_days(F.lit(as_of), "first_order_date") + 1,
        }
    ).selectExpr(
        "cohort",
        "stack(2, age, customers, spend, unreached, -customers, -spend) AS (age, customers, spend)",
    )
    deltas = (
        events.filter(F.col("age") <= max_age)
        .groupBy("cohort", "age")
        .agg(F.sum("customers").alias("customers"), F.sum("spend").alias("spend"))
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("age")
    running_totals = deltas.withColumns(
        {
            "mature_customers": F.sum("customers").over(cumulative_window),
            "cumulative_spend": F.sum("spend").over(cumulative_window),
        }
    )
    curve = _forward_fill(running_totals, "age", F.lit(max_age), "age_days").filter(
        "mature_customers > 0"
    )
    return curve.select(
        "cohort",
        "age_days",
        "mature_customers",
        as_double("cumulative_spend"),
        safe_divide(curve.cumulative_spend, curve.mature_customers).alias(
            "spend_per_customer"
        ),
    )


def project_cohorts(
    lines: DataFrame, as_of: date, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Project each cohort's spend per customer to the longest horizon using the chain-ladder method.

    The growth factor between consecutive horizons is estimated from all customers who have completed both, and applied
    to those who have not. Customers with no completed horizon are excluded.
    """
    horizons = sorted(horizons)
    totals = horizon_totals(
        with_age(daily_spend(get_dated_sales(lines))), horizons, measures=["spend"]
    )
    longest_completed = F.coalesce(
        *(
            F.when(is_mature("first_order_date", days, as_of), days)
            for days in reversed(horizons)
        )
    )
    with_maturity = totals.withColumns(
        {"cohort": cohort_month("first_order_date"), "reached": longest_completed}
    )
    cohort_totals = (
        with_maturity.filter("reached IS NOT NULL")
        .groupBy("cohort", "reached")
        .agg(
            F.count("*").alias("customers"),
            *(F.sum(f"spend_{days}").alias(f"spend_{days}") for days in horizons),
        )
    )

    def total_spend(days: int, completed: int) -> Column:
        return F.expr(
            f"sum(if(reached >= {completed}, spend_{days}, NULL)) OVER ()"
        ).cast("double")

    reached_horizon = F.col("reached")
    observed = F.coalesce(
        *(F.when(reached_horizon == days, F.col(f"spend_{days}")) for days in horizons)
    )
    projected = observed.cast("double")
    for horizon, next_horizon in pairwise(horizons):
        base_spend = total_spend(horizon, completed=next_horizon)
        growth_factor = total_spend(next_horizon, completed=next_horizon) / base_spend
        projected *= F.when(
            (reached_horizon < next_horizon) & (base_spend > 0), growth_factor
        ).otherwise(1.0)

    customer_count = F.sum("customers")
    return (
        cohort_totals.withColumns({"observed": observed, "projected": projected})
        .groupBy("cohort")
        .agg(
            customer_count.alias("customers"),
            sum_where("customers", reached_horizon == horizons[-1]).alias(
                "complete_customers"
            ),
            safe_divide(F.sum("observed"), customer_count).alias(
                "observed_per_customer"
            ),
            safe_divide(F.sum("projected"), customer_count).alias(
                "projected_per_customer"
            ),
        )
    )
