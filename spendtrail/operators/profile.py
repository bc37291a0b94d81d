"""Summary statistics of a job's input and output, for logging."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.money import sum_where
from spendtrail.functions.text import is_customer
from spendtrail.operators.sales import typed_sales_columns, raw_order_day
from spendtrail.operators.skew import PartialAggregate, compute_totals_and_key_counts

logger = logging.getLogger(__name__)


def preview(
    df: DataFrame, num_rows: int = 3, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `num_rows` rows, sorted by `order_by` if given and in read order otherwise."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def log_schema_and_preview(lines_df: DataFrame) -> None:
    """Log each column's type and a preview of the rows."""
    logger.info("Input columns: %s", dict(lines_df.dtypes))
    for row in preview(lines_df).collect():
        logger.info("Input row: %s", row.asDict())


def profile_lines(lines_df: DataFrame, find_hot: bool = False) -> DataFrame:
    """Return one row with the row count, per-column non-null counts, null and unparseable date counts, and date range.

    With `find_hot`, the same scan detects hot customer keys and appends a `key_counts` column for `build_log`.
    """
    count_cols = {
        "row_count": F.lit(1),
        **{f"filled_{name}": F.col(f"`{name}`") for name in lines_df.columns},
    }
    aggregates = [
        *(
            PartialAggregate(name, F.coalesce(F.sum(f"`{name}`"), F.lit(0)))
            for name in count_cols
        ),
        PartialAggregate("null_dates", sum_where("row_count", F.isnull("order_date"))),
        PartialAggregate("undated_rows", sum_where("row_count", F.isnull("day"))),
        PartialAggregate("min_date", F.min("day"), F.min),
        PartialAggregate("max_date", F.max("day"), F.max),
    ]
    order_date = raw_order_day(lines_df).alias("order_date")
    day = typed_sales_columns(lines_df)["order_date"]
    if find_hot:
        non_null_flags = (
            col.isNotNull().cast("int").alias(name) for name, col in count_cols.items()
        )
        flagged_df = lines_df.select("email", order_date, *non_null_flags).withColumn(
            "day", day
        )
        return compute_totals_and_key_counts(
            flagged_df, aggregates, "email", is_customer(F.col("email"))
        ).fillna(0)
    daily_df = lines_df.groupBy(order_date).agg(
        *(F.count(col).alias(name) for name, col in count_cols.items())
    )
    return daily_df.withColumn("day", day).agg(*(agg.taken() for agg in aggregates))


def profile_columns(df: DataFrame, date_cols: Mapping[str, Column]) -> DataFrame:
    """Return each column's type, row count, non-null count and, for `date_cols`, date range, using a single scan."""
    null_date = F.lit(None).cast("date")
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(f"`{name}`").alias("filled_rows"),
            (F.min(date_cols[name]) if name in date_cols else null_date).alias(
                "min_date"
            ),
            (F.max(date_cols[name]) if name in date_cols else null_date).alias(
                "max_date"
            ),
        )
        for name, data_type in df.dtypes
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def profile_log(log_df: DataFrame) -> DataFrame:
    """Return one row with the customer log's row count and column names."""
    return log_df.agg(
        F.count("*").alias("row_count"),
        F.lit(",".join(log_df.columns)).alias("column_names"),
    )
