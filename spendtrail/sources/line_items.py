"""Read sales line items from a table, files or a SQL query."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from spendtrail.schema import SALES_COLUMNS, require_columns


def map_columns(
    df: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename source columns to the five sales columns, raising `ValueError` if any is missing.

    `column_mapping` maps each sales column name to its source column name.
    """
    column_mapping = column_mapping or {}
    require_columns(
        df,
        [
            *column_mapping.values(),
            *(name for name in SALES_COLUMNS if name not in column_mapping),
        ],
    )
    if not column_mapping:
        return df
    mapped_names = {
        name.lower() for name in (*column_mapping, *column_mapping.values())
    }
    passthrough_columns = [
        f"`{name}`" for name in df.columns if name.lower() not in mapped_names
    ]
    return df.select(
        *(df[f"`{source}`"].alias(target) for target, source in column_mapping.items()),
        *passthrough_columns,
    )


def read_line_items(
    spark: SparkSession,
    source: DataFrame | str,
    file_format: str | None = None,
    column_mapping: Mapping[str, str] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read line items from `source`: a DataFrame, a catalog table, or a path (with `file_format` and `options`)."""
    if isinstance(source, DataFrame):
        return map_columns(source, column_mapping)
    reader = spark.read.options(**(options or {}))
    return map_columns(
        reader.load(source, file_format) if file_format else reader.table(source),
        column_mapping,
    )


def read_query(
    spark: SparkSession,
    sql: str,
    args: Mapping[str, Any] | None = None,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read line items from `sql`, binding `args` to its `:name` parameters. Nothing is collected to the driver."""
    return map_columns(spark.sql(sql, args=dict(args or {})), column_mapping)
