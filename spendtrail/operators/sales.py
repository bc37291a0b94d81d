"""Parse raw sales lines into typed sales. This is the first step of every job."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from spendtrail.functions.parsing import (
    PRICE_TYPE,
    QUANTITY_TYPE,
    with_pushdown_barrier,
    raise_if_malformed,
    to_decimal,
    to_order_date,
)
from spendtrail.functions.text import is_customer
from spendtrail.schema import SALES_COLUMNS, require_columns


def _has_type(df: DataFrame, col_name: str, *types: type) -> bool:
    return any(
        field.name.lower() == col_name and isinstance(field.dataType, types)
        for field in df.schema
    )


def typed_sales_columns(lines_df: DataFrame, strict: bool = False) -> dict[str, Column]:
    """Return `order_date` as a date and `quantity` and `price` as decimals, from either string or typed columns."""
    require_columns(lines_df, SALES_COLUMNS)
    if _has_type(lines_df, "order_date", DateType, TimestampType, TimestampNTZType):
        typed_cols = {"order_date": F.to_date("order_date")}
    else:
        typed_cols = {"order_date": to_order_date(F.col("order_date"))}
    for name, decimal_type in (("quantity", QUANTITY_TYPE), ("price", PRICE_TYPE)):
        raw_col = F.col(name)
        is_numeric = _has_type(lines_df, name, NumericType)
        typed_cols[name] = (
            raw_col.try_cast(decimal_type)
            if is_numeric
            else to_decimal(raw_col, decimal_type)
        )
    if strict:
        return {
            name: raise_if_malformed(F.col(name).cast("string"), col)
            for name, col in typed_cols.items()
        }
    return typed_cols


def raw_order_day(lines_df: DataFrame) -> Column:
    """Return the date part of `order_date`. Grouping by it allows each distinct date to be parsed only once."""
    if _has_type(lines_df, "order_date", DateType, TimestampType, TimestampNTZType):
        return F.to_date("order_date")
    return F.substring("order_date", 1, 10)


def union_channels(**channels: DataFrame) -> DataFrame:
    """Union several sales channels into one typed DataFrame.

    Order IDs are only unique within a channel, so they are prefixed with the channel name.
    """
    typed_dfs = []
    for name, df in channels.items():
        order_id = F.concat(F.lit(f"{name}:"), F.col("order_id").cast("string"))
        typed_dfs.append(
            df.withColumns({**typed_sales_columns(df), "order_id": order_id}).select(
                *SALES_COLUMNS
            )
        )
    return reduce(DataFrame.union, typed_dfs)


def typed_sales(lines_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add `day`, `units`, `unit_price` (each null if unparseable) and `revenue` (0 if unknown) to every line."""
    cols = typed_sales_columns(lines_df, strict)
    typed_df = lines_df.withColumns(
        {
            "day": cols["order_date"],
            "units": cols["quantity"],
            "unit_price": cols["price"],
        }
    )
    return typed_df.withColumn("revenue", F.expr("coalesce(units * unit_price, 0)"))


def drop_blank_customers(df: DataFrame) -> DataFrame:
    """Keep the rows whose email is neither null nor empty."""
    return df.filter(is_customer(F.col("email")))


def customer_sales(lines_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the typed sales of known customers, including those without a valid date."""
    return drop_blank_customers(typed_sales(lines_df, strict))


def sales_between(
    lines_df: DataFrame, since: date | None = None, before: date | None = None
) -> DataFrame:
    """Return typed sales with a valid date in [`since`, `before`), regardless of email. Both bounds are optional.

    ISO dates sort lexicographically, so string dates are filtered on the raw column to allow predicate pushdown.
    """
    is_string = _has_type(lines_df, "order_date", StringType)
    date_col = F.col("order_date" if is_string else "day")
    sales_df = typed_sales(lines_df)
    if since is not None:
        sales_df = sales_df.filter(date_col >= since.isoformat())
    if before is not None:
        sales_df = sales_df.filter(date_col < before.isoformat())
    return sales_df.withColumn("day", with_pushdown_barrier("day")).filter(
        "day IS NOT NULL"
    )


def get_dated_sales(lines_df: DataFrame, before: date | None = None) -> DataFrame:
    """Return the typed sales with a known customer and a valid date, optionally only those made `before` a date."""
    return drop_blank_customers(sales_between(lines_df, before=before))


def is_purchase() -> Column:
    """Return whether a typed sale has a positive quantity. False for returns and unparseable quantities."""
    return F.expr("coalesce(units > 0, false)")


def purchase_days(lines_df: DataFrame, before: date) -> DataFrame:
    """Return the distinct (`email`, `day`) pairs that have a purchase."""
    return (
        get_dated_sales(lines_df, before)
        .filter(is_purchase())
        .select("email", "day")
        .distinct()
    )


def with_category(df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Add `category` by joining the catalog on `sku`, defaulting to `unknown`."""
    return df.join(catalog_df.select("sku", "category"), "sku", "left").fillna(
        {"category": "unknown"}
    )
