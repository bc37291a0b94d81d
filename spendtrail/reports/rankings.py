"""Exact customer rankings that avoid a single-partition sort."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.functions.dates import cohort_month, is_mature
from spendtrail.functions.money import as_double, order_count, safe_divide
from spendtrail.operators.ledger import daily_spend, horizon_totals, with_age
from spendtrail.operators.metrics import recency_frequency_spend
from spendtrail.operators.ordering import (
    row_number,
    with_running_aggregates,
    with_tiers,
)
from spendtrail.operators.sales import customer_sales, get_dated_sales
from spendtrail.operators.skew import SkewAwareLookup

NUM_TIERS = 5


def score_rfm(lines_df: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's recency, order count and spend, with a quintile score from 1 (worst) to 5 for each."""
    customers_df = recency_frequency_spend(lines_df, as_of)
    score_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": F.col("spend"),
    }
    return with_tiers(customers_df, NUM_TIERS, **score_exprs).withColumn(
        "spend", as_double("spend")
    )


def compute_spend_concentration(lines_df: DataFrame) -> DataFrame:
    """Compute spend and cumulative share of total spend per customer percentile, starting with the top spenders."""
    customers_df = (
        customer_sales(lines_df).groupBy("email").agg(F.sum("revenue").alias("spend"))
    )
    spend_df = customers_df.select("spend", F.xxhash64("email").alias("tiebreak"))
    ranked_df = with_running_aggregates(
        spend_df, [], [F.desc("spend"), "tiebreak"], place=row_number()
    )
    top_percent = F.expr(
        f"int((100 * place - 1) div {ranked_df.count()}) + 1 AS top_percent"
    )
    percentiles_df = ranked_df.groupBy(top_percent).agg(
        F.count("*").alias("customers"),
        F.sum("spend").alias("spend"),
        F.min("spend").cast("double").alias("min_spend"),
        F.max("spend").cast("double").alias("max_spend"),
    )
    cumulative_share = safe_divide(
        F.expr("sum(spend) OVER (ORDER BY top_percent)"), F.expr("sum(spend) OVER ()")
    )
    return percentiles_df.withColumn("cumulative_share", cumulative_share).withColumn(
        "spend", as_double("spend")
    )


def get_top_customers_per_cohort(lines_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each cohort's `top_n` customers by lifetime spend. Distinct orders are counted only for those."""
    sales_df = customer_sales(lines_df)
    customers_df = sales_df.groupBy("email").agg(
        cohort_month(F.min("day")).alias("cohort"), F.sum("revenue").alias("spend")
    )
    cohort_spend_df = customers_df.groupBy("cohort").agg(
        F.sum("spend").alias("cohort_spend")
    )
    # Filtering on the row number lets Spark keep only each task's top rows per cohort before the shuffle.
    spend_rank = F.row_number().over(
        Window.partitionBy("cohort").orderBy(F.desc("spend"), "email")
    )
    top_customers_df = (
        customers_df.withColumn("place", spend_rank)
        .filter(F.col("place") <= top_n)
        .join(cohort_spend_df, "cohort")
    )

    top_customer_lines_df = SkewAwareLookup(top_customers_df, "email").join_to(
        sales_df.select("email", "order_id")
    )
    totals_df = top_customer_lines_df.groupBy(*top_customers_df.columns).agg(
        order_count("order_id").alias("lifetime_order_cnt")
    )
    return totals_df.select(
        "cohort",
        "place",
        "email",
        totals_df.spend.cast("double").alias("lifetime_spend"),
        "lifetime_order_cnt",
        safe_divide(totals_df.spend, totals_df.cohort_spend).alias("cohort_share"),
    )


def compute_tier_migration(
    lines_df: DataFrame, as_of: date, early_days: int = 30, late_days: int = 365
) -> DataFrame:
    """Compute spend tier transitions from `early_days` to `late_days` for customers who completed the later horizon."""
    horizons = (early_days, late_days)
    totals_df = horizon_totals(
        with_age(daily_spend(get_dated_sales(lines_df))), horizons, measures=["spend"]
    )
    spend_df = totals_df.filter(is_mature("first_order_date", late_days, as_of)).select(
        *(f"spend_{days}" for days in horizons)
    )
    tier_exprs = {f"tier_{days}": F.col(f"spend_{days}") for days in horizons}
    avg_exprs = {
        f"avg_spend_{days}_days": safe_divide(F.sum(f"spend_{days}"), F.count("*"))
        for days in horizons
    }
    transitions_df = (
        with_tiers(spend_df, NUM_TIERS, **tier_exprs)
        .groupBy(*tier_exprs)
        .agg(
            F.count("*").alias("customers"),
            *(expr.alias(name) for name, expr in avg_exprs.items()),
        )
    )
    tier_share = safe_divide(
        transitions_df.customers,
        F.sum("customers").over(Window.partitionBy(f"tier_{early_days}")),
    )
    return transitions_df.select(
        *tier_exprs,
        "customers",
        tier_share.alias(f"share_of_tier_{early_days}"),
        *avg_exprs,
    )
