"""Money arithmetic. Amounts stay exact until output, so results do not depend on row order or partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendtrail.functions.parsing import PRICE_TYPE, QUANTITY_TYPE, to_decimal

# An amount in units of 1e-7, split into three base-10^10 longs. Spark sums these much faster than one wide decimal.
AMOUNT_PARTS = ("high", "middle", "low")


def line_revenue(quantity: Column, price: Column, strict: bool = False) -> Column:
    """Multiply the raw quantity by the raw unit price; null if either cannot be parsed. Product returns are negative."""
    return to_decimal(quantity, QUANTITY_TYPE, strict) * to_decimal(
        price, PRICE_TYPE, strict
    )


def split_amount(amount_col: str) -> dict[str, Column]:
    """Split a scale-7 decimal column into `AMOUNT_PARTS`, which can be summed over 900 million rows without overflow."""
    # A double represents 15 digits exactly, so only larger amounts need decimal arithmetic.
    units_sql = f"rint(double({amount_col}) * 1e7)"
    fast_exprs = (
        "0L",
        f"bigint({units_sql}) div {10**10}",
        f"bigint({units_sql}) % {10**10}",
    )
    decimal_exprs = (
        f"{amount_col} div {10**13}",
        f"{amount_col} % {10**13} div 1000",
        f"bigint({amount_col} % 1000 * {10**7})",
    )
    return {
        name: F.expr(f"if(abs({units_sql}) < 1e15, {fast_expr}, {decimal_expr})")
        for name, fast_expr, decimal_expr in zip(
            AMOUNT_PARTS, fast_exprs, decimal_exprs
        )
    }


def combine_amount_parts(high: str, middle: str, low: str) -> Column:
    """Combine summed `split_amount` columns into the double nearest to the exact total."""
    fits_in_double = f"{high} = 0 AND abs({middle}) < 1e5 AND abs({low}) < 1e15"
    zero_sql = "cast(0 AS decimal(38,0))"
    units_sql = f"aggregate(array({high}, {middle}, {low}), {zero_sql}, (total, part) -> total * {10**10} + part)"
    return F.expr(
        f"if({fits_in_double}, ({middle} * {10**10} + {low}) / 1e7, double(string({units_sql}) || 'e-7'))"
    )


def multiply_amount(amount_col: str, count_col: str) -> Column:
    """Multiply an amount by an integer count, keeping all seven decimal places. Spark rounds a plain product to six."""
    integer_product = f"cast(floor({amount_col}) * {count_col} AS decimal(30,0))"
    fractional_product = (
        f"cast({amount_col} - floor({amount_col}) AS decimal(7,7)) * {count_col}"
    )
    return F.expr(
        f"if({count_col} = 1, {amount_col}, {integer_product} + {fractional_product})"
    )


def order_count(order_id: Column | str) -> Column:
    """Return an aggregate for the exact count of distinct orders, ignoring null ids."""
    return F.count_distinct(order_id).cast("int")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator)


def aov(spend: Column, orders: Column) -> Column:
    """Return the average order value (spend per distinct order, not per line), or null if there are no orders."""
    return safe_divide(spend, orders)


def sum_where(amount: Column | str, condition: Column) -> Column:
    """Return an aggregate that sums `amount` over the rows matching `condition`, or 0 if none match."""
    value = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def as_double(col_name: str) -> Column:
    """Cast an exact amount column to double for output, keeping its name."""
    return F.col(col_name).cast("double").alias(col_name)
