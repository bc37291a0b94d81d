"""Readers for the shop tables, each stored as a Parquet file or directory under a common data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

# Default run date for the named queries.
RUN_DATE = date(2024, 7, 1)

ORDER_LINES_SCHEMA = (
    "line_id bigint, order_id bigint, email string, order_date string, quantity string, price string, "
    "sku string, sku_name string, loaded_at timestamp_ntz"
)
LINE_EDITS_SCHEMA = (
    "edit_id bigint, line_id bigint, edit_kind string, edited_at timestamp_ntz, order_id bigint, email string, "
    "order_date string, quantity string, price string, sku string, loaded_at timestamp_ntz"
)


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a shop table."""
    return f"{data_dir}/{table_name}.parquet"


def read_shop_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a shop table from Parquet."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop's raw order lines."""
    return read_shop_table(spark, data_dir, "order_lines")


def sku_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalog, which has one row per `sku`."""
    return read_shop_table(spark, data_dir, "sku_catalog")
