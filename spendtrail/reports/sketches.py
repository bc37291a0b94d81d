"""Approximate reports built on fixed-size mergeable sketches, for cases where exact results are not worth a shuffle."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.operators.ledger import (
    unpivot_horizons,
    daily_spend,
    horizon_totals,
    with_age,
)
from spendtrail.operators.sales import get_dated_sales
from spendtrail.operators.skew import find_frequent_values
from spendtrail.schema import HORIZONS

# 2^14 HyperLogLog buckets: at most 16 kB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / accuracy.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = (25, 50, 90, 99)


def build_daily_sketches(lines_df: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct `customers` and `orders` for each `day`."""
    return (
        get_dated_sales(lines_df)
        .groupBy("day")
        .agg(
            F.hll_sketch_agg("email", HLL_LG_CONFIG_K).alias("customers"),
            F.hll_sketch_agg("order_id", HLL_LG_CONFIG_K).alias("orders"),
        )
    )


def estimate_activity_by_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per day, month, year and overall from `build_daily_sketches` output."""
    periods_df = sketches_df.selectExpr(
        "customers",
        "orders",
        """
        stack(
            4, 'day', string(day), 'month', left(string(day), 7), 'year', left(string(day), 4), 'all', 'all'
        ) AS (grain, period)
        """,
    )
    return periods_df.groupBy("grain", "period").agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
            for name in ("customers", "orders")
        )
    )


def estimate_spend_percentiles(
    lines_df: DataFrame, as_of: date, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Estimate spend percentiles of mature customers by first order year and horizon."""
    totals_df = horizon_totals(
        with_age(daily_spend(get_dated_sales(lines_df))), horizons, measures=["spend"]
    )
    mature_df = unpivot_horizons(totals_df, horizons, as_of, ["spend"]).filter("mature")
    probabilities = [percent / 100 for percent in PERCENTILES]
    estimates = F.percentile_approx(
        F.col("spend").cast("double"), probabilities, PERCENTILE_ACCURACY
    )
    return mature_df.groupBy(
        F.year("first_order_date").alias("first_year"), "horizon_days"
    ).agg(
        F.count("*").alias("customers"),
        *(estimates[i].alias(f"p{percent}") for i, percent in enumerate(PERCENTILES)),
    )


def find_frequent_emails(lines_df: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return every email, including the empty string, that appears in at least a `min_support` fraction of rows.

    False positives are possible, but never with a frequency below half of `min_support`.
    """
    return find_frequent_values(
        lines_df, F.col("email"), min_support
    ).withColumnRenamed("value", "email")
