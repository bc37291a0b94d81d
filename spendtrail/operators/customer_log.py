"""Build the customer log: each customer's spend over their lifetime and within each horizon from their first order."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spendtrail.functions.dates import age_days
from spendtrail.functions.money import (
    AMOUNT_PARTS,
    combine_amount_parts,
    split_amount,
    aov,
    as_double,
)
from spendtrail.operators.ledger import (
    LEDGER_MEASURES,
    to_aged_ledger,
    unpivot_horizons,
    build_daily_ledger,
    horizon_totals,
    with_age,
)
from spendtrail.operators.sales import customer_sales, get_dated_sales
from spendtrail.operators.skew import apply_per_key
from spendtrail.schema import (
    HORIZONS,
    LEGACY_COPIED_HORIZON,
    LEGACY_OVERWRITTEN_HORIZONS,
    LIFETIME,
    MeasureNames,
    horizon_names,
)


def measure_columns(
    names: MeasureNames, spend: str = "spend", orders: str = "orders"
) -> list[str]:
    """Return SQL expressions for spend, order count and average order value, cast and aliased for output."""
    return [
        f"double({spend}) AS {names.spend}",
        f"int({orders}) AS {names.orders}",
        f"try_divide(double({spend}), {orders}) AS {names.aov}",
    ]


def project_log(
    totals: DataFrame,
    as_of: Column | date,
    horizons: Sequence[int] = HORIZONS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project `horizon_totals` onto the customer log schema, followed by the columns in `keep`.

    A horizon that has not ended by the run date `as_of` is null rather than 0, so it does not bias averages downward.
    """
    columns = measure_columns(LIFETIME)
    for days in horizons:
        spend, orders = (
            f"if(tenure >= {days}, {measure}_{days}, NULL)"
            for measure in LEDGER_MEASURES
        )
        columns += measure_columns(horizon_names(days), spend, orders)
    with_tenure = totals.withColumn(
        "tenure", age_days(F.lit(as_of), "first_order_date")
    )
    return with_tenure.selectExpr(
        "email", "first_order_date", "latest_order_date", *columns, *keep
    )


def build_log_from_ledger(
    ledger: DataFrame, as_of: date, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Build the customer log from the output of `build_daily_ledger`."""
    return project_log(horizon_totals(with_age(ledger), horizons), as_of, horizons)


def build_log(
    lines: DataFrame,
    as_of: date,
    horizons: Sequence[int] = HORIZONS,
    strict: bool = False,
    find_hot: bool = False,
    key_counts: Sequence[Row] | None = None,
) -> DataFrame:
    """Build the customer log, one row per customer, with a single scan of the sales lines and no join.

    Emails are matched exactly and rows are not deduplicated. `as_of` only determines which horizons are mature:
    later sales still count. An undated line counts towards lifetime totals but not towards any horizon.

    By default every customer is treated as a potential hot key, which takes three shuffles. With `find_hot`, an eager
    scan of the emails detects the hot keys, and all other lines are shuffled only once. The output is the same.
    Pass `key_counts` from a profile of these lines to skip that scan.
    """
    sales = customer_sales(lines, strict)

    def aggregate_salted(df: DataFrame) -> DataFrame:
        return build_log_from_ledger(build_daily_ledger(df), as_of, horizons)

    def aggregate_unsalted(df: DataFrame) -> DataFrame:
        totals = horizon_totals(
            to_aged_ledger(df), horizons, measures=(*AMOUNT_PARTS, "orders")
        )
        suffixes = ["", *(f"_{days}" for days in horizons)]
        spend_cols = {
            f"spend{suffix}": combine_amount_parts(
                *(part + suffix for part in AMOUNT_PARTS)
            )
            for suffix in suffixes
        }
        return project_log(totals.withColumns(spend_cols), as_of, horizons)

    if not find_hot:
        return aggregate_salted(sales)
    return apply_per_key(
        sales.withColumns(split_amount("revenue")),
        "email",
        aggregate_unsalted,
        aggregate_salted,
        key_counts=key_counts,
    )


def build_long_format_log(
    lines: DataFrame, as_of: date, horizons: Sequence[int]
) -> DataFrame:
    """Build the customer log in long format: one row per customer and horizon that has ended by `as_of`."""
    totals = horizon_totals(
        with_age(build_daily_ledger(get_dated_sales(lines))), horizons
    )
    mature_totals = unpivot_horizons(totals, horizons, as_of).filter("mature")
    return mature_totals.select(
        "email",
        "horizon_days",
        "first_order_date",
        as_double("spend"),
        F.col("orders").cast("int").alias("order_count"),
        aov(F.col("spend"), F.col("orders")).alias("aov"),
    )


def with_legacy_counts(log: DataFrame) -> DataFrame:
    """Overwrite the longer horizons' order counts with the 60-day count, for comparison with legacy snapshots."""
    legacy_count = F.col(horizon_names(LEGACY_COPIED_HORIZON).orders)
    return log.withColumns(
        {
            horizon_names(days).orders: legacy_count
            for days in LEGACY_OVERWRITTEN_HORIZONS
        }
    )


def sort_log(log: DataFrame) -> DataFrame:
    """Sort by email in code point order, within and across partitions."""
    return log.orderBy("email")
