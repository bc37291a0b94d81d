"""Forecast each product category's daily revenue as its recent level times the shop's day-of-week seasonality."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.operators.sales import sales_between, with_category
from spendtrail.workspace import checkpoint_dataframe

# Both lookback windows are whole weeks, so every weekday is weighted equally.
LEVEL_DAYS = 56
SEASONALITY_DAYS = 364


class ForecastErrors(NamedTuple):
    """Total absolute error of the forecast and of a seasonal naive baseline that repeats each category's last week."""

    forecast: float
    last_week_repeated: float


def forecast_revenue(
    lines: DataFrame,
    catalog: DataFrame,
    cutoff: date,
    days: int = 28,
    level_days: int = LEVEL_DAYS,
    seasonality_days: int = SEASONALITY_DAYS,
) -> DataFrame:
    """Return actual, forecast and last week's revenue per category and day for the `days` days after `cutoff`.

    Only categories with sales by `cutoff` are included. The level is the mean over the last `level_days`. Weekday
    effects within a single category are mostly noise, so seasonality is estimated across all categories over the last
    `seasonality_days`.
    """
    sales = sales_between(lines, before=cutoff + timedelta(days + 1))
    days_ahead = F.datediff("day", F.lit(cutoff)).alias("ahead")
    sku_revenue = sales.groupBy("sku", days_ahead).agg(
        F.sum("revenue").alias("revenue")
    )
    by_category = with_category(sku_revenue, catalog).groupBy("category", "ahead")
    daily_revenue = checkpoint_dataframe(
        by_category.agg(F.sum("revenue").alias("revenue"))
    )
    history = daily_revenue.filter("ahead <= 0")

    level_expr = f"double(sum(if(ahead > -{level_days}, revenue, 0))) / least({level_days}, 1 - min(ahead))"
    last_week_expr = ", ".join(
        f"sum(if(ahead > -7 AND pmod(ahead, 7) = {weekday}, revenue, 0))"
        for weekday in range(7)
    )
    levels = history.groupBy("category").agg(
        F.expr(f"{level_expr} AS level"),
        F.expr(f"array({last_week_expr}) AS last_week"),
    )
    future = levels.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))

    weekday = F.col("ahead") % 7
    return future.join(daily_revenue, ["category", "ahead"], "left").select(
        "category",
        F.date_add(F.lit(cutoff), "ahead").alias("order_day"),
        F.expr("double(coalesce(revenue, 0)) AS actual_revenue"),
        (
            F.col("level")
            * F.get(F.lit(_weekday_factors(history, seasonality_days)), weekday)
        ).alias("forecast_revenue"),
        F.get("last_week", weekday).cast("double").alias("last_week_revenue"),
    )


def _weekday_factors(history: DataFrame, lookback_days: int) -> list[float]:
    """Return each weekday's revenue relative to the daily mean, starting with the cutoff's weekday."""
    by_weekday = (
        history.filter(F.col("ahead") > -lookback_days)
        .groupBy(F.expr("pmod(ahead, 7)"))
        .sum("revenue")
    )
    totals = {
        weekday: max(float(revenue), 0.0)
        for weekday, revenue in sorted(by_weekday.collect())
    }
    mean = sum(totals.values()) / 7
    return [totals.get(weekday, 0.0) / mean if mean else 1.0 for weekday in range(7)]


def compute_forecast_errors(forecast: DataFrame) -> ForecastErrors:
    """Compute the total absolute error of the forecast and the baseline in the output of `forecast_revenue`."""
    error_exprs = (
        f"coalesce(sum(abs({name} - actual_revenue)), 0)"
        for name in ("forecast_revenue", "last_week_revenue")
    )
    return ForecastErrors(*forecast.selectExpr(*error_exprs).first())
