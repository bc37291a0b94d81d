"""Acquisition reports: customer value by the product category and discount of the first purchase."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.money import safe_divide
from spendtrail.operators.ledger import (
    unpivot_horizons,
    build_daily_ledger,
    horizon_totals,
    with_age,
)
from spendtrail.operators.sales import get_dated_sales, with_category
from spendtrail.schema import HORIZONS


def compute_value_by_category(
    lines: DataFrame,
    catalog: DataFrame,
    as_of: date,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Compute spend and repeat rate per horizon, by the category of each customer's highest-revenue first-day line."""
    sales = get_dated_sales(lines)
    acquisition_sku = F.expr("min(struct(day, -revenue, isnull(sku), sku)).sku AS sku")
    totals = horizon_totals(with_age(build_daily_ledger(sales)), horizons).join(
        sales.groupBy("email").agg(acquisition_sku), "email"
    )
    sku_totals = (
        unpivot_horizons(totals, horizons, as_of)
        .filter("mature")
        .groupBy("sku", "horizon_days")
        .agg(
            F.count("*").alias("customers"),
            F.sum("spend").alias("spend"),
            F.expr("count_if(orders >= 2) AS repeaters"),
        )
    )
    customer_count = F.sum("customers")
    return (
        with_category(sku_totals, catalog)
        .groupBy("category", "horizon_days")
        .agg(
            customer_count.alias("customers"),
            safe_divide(F.sum("spend"), customer_count).alias("spend_per_customer"),
            safe_divide(F.sum("repeaters"), customer_count).alias("repeat_rate"),
        )
    )


def compute_value_by_discount(
    lines: DataFrame,
    catalog: DataFrame,
    as_of: date,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Compute first-day and subsequent spend per horizon, by each customer's first-day discount off list price.

    The discount bands are `none`, `light` (up to 20% off), `deep`, and `unknown` if no purchased item has a list price.
    """
    priced_sales = get_dated_sales(lines).join(
        catalog.filter("list_price > 0").select("sku", "list_price"), "sku", "left"
    )
    comparable_filter = (
        "FILTER (WHERE units > 0 AND unit_price IS NOT NULL AND list_price IS NOT NULL)"
    )
    # Reserve two digits of precision so that the multiplications below do not lose scale.
    daily_totals = priced_sales.groupBy("email", "day").agg(
        F.sum("revenue").alias("spend"),
        F.expr(f"sum(revenue) {comparable_filter}").cast("decimal(36,7)").alias("paid"),
        F.expr(f"sum(units * list_price) {comparable_filter}")
        .cast("decimal(36,7)")
        .alias("listed"),
    )
    band_expr = """
        CASE
            WHEN listed IS NULL THEN 'unknown'
            WHEN paid >= listed THEN 'none'
            WHEN paid * 5 >= listed * 4 THEN 'light'
            ELSE 'deep'
        END
    """
    ledger = with_age(daily_totals).selectExpr(
        "*",
        f"max(if(age = 0, {band_expr}, NULL)) OVER (PARTITION BY email) AS discount_band",
        "max(if(age = 0, spend, NULL)) OVER (PARTITION BY email) AS first_spend",
        "if(age > 0, spend, 0) AS later",
    )
    totals = horizon_totals(
        ledger,
        horizons,
        keys=["email", "discount_band", "first_spend"],
        measures=["later"],
    )
    customer_count = F.count("*")
    return (
        unpivot_horizons(totals, horizons, as_of, ["later"])
        .filter("mature")
        .groupBy("discount_band", "horizon_days")
        .agg(
            customer_count.alias("customers"),
            safe_divide(F.sum("first_spend"), customer_count).alias("first_day_spend"),
            safe_divide(F.sum("later"), customer_count).alias("later_spend"),
        )
    )
