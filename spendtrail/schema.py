"""The customer log schema. Projections, files and tables are all generated from a single list of horizons."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructType

HORIZONS = (30, 60, 90, 120, 150, 180, 365)
SALES_COLUMNS = ("email", "order_id", "order_date", "quantity", "price")

# The legacy file layout overwrites the order counts of these horizons with the 60-day count.
LEGACY_COPIED_HORIZON = 60
LEGACY_OVERWRITTEN_HORIZONS = (120, 150, 180, 365)


class MeasureNames(NamedTuple):
    """Names of the spend, order count and average order value columns for one period."""

    spend: str
    orders: str
    aov: str


LIFETIME = MeasureNames("lifetime_spend", "lifetime_order_cnt", "lifetime_aov")


def horizon_names(days: int) -> MeasureNames:
    """Return the measure column names for a customer's first `days` days."""
    return MeasureNames(f"spend_{days}_days", f"freq_{days}_days", f"aov_{days}_days")


def build_log_schema(horizons: Sequence[int] = HORIZONS) -> StructType:
    """Build the customer log schema in file column order, excluding the partition column."""
    schema = StructType().add("email", StringType())
    schema.add("first_order_date", DateType()).add("latest_order_date", DateType())
    for names in (LIFETIME, *map(horizon_names, horizons)):
        schema.add(names.spend, DoubleType()).add(names.orders, IntegerType()).add(
            names.aov, DoubleType()
        )
    return schema


def validate_horizons(horizons: Sequence[int]) -> None:
    """Raise `ValueError` unless the horizons are distinct, non-negative integers."""
    if len(set(horizons)) != len(horizons) or not all(
        isinstance(days, int) and days >= 0 for days in horizons
    ):
        raise ValueError(
            f"Horizons must be distinct, non-negative numbers of days, got {list(horizons)}"
        )


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise `ValueError` listing any `required_columns` missing from `df`. Matching is case-insensitive."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in required_columns if name.lower() not in existing_columns
    ]
    if missing_columns:
        raise ValueError(
            f"The source lacks the columns {missing_columns}; it has {df.columns}"
        )
