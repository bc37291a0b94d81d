"""Named queries that run the readers and writers against a directory of shop tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.functions.dates import snapshot_date
from spendtrail.operators.customer_log import build_log
from spendtrail.schema import SALES_COLUMNS
from spendtrail.sources.catalog import create_snapshot_table, register_partitions
from spendtrail.sources.line_items import read_line_items, read_query
from spendtrail.sources.shop import RUN_DATE, order_lines, get_table_path
from spendtrail.sources.snapshots import read_snapshots, write_snapshot
from spendtrail.workspace import create_scratch_folder, make_unique_name

WAREHOUSE_TABLES = ("lineitem", "orders", "customer", "part")
# Join on the order key last so the lines are already partitioned for the per-order aggregation. However, unless forced,
# AQE does not split a skewed join whose output partitioning is reused downstream. The bitwise NOT of the order key is
# equally unique but is no longer the join key, which enables skew join optimization at the cost of an extra shuffle.
WAREHOUSE_SALES_SQL = """
    SELECT c_name, if(:invert, ~o_orderkey, o_orderkey) AS o_orderkey, o_orderdate, l_quantity, p_retailprice
    FROM (IDENTIFIER(:lineitem) JOIN IDENTIFIER(:part) ON l_partkey = p_partkey)
    JOIN (IDENTIFIER(:orders) JOIN IDENTIFIER(:customer) ON o_custkey = c_custkey) ON l_orderkey = o_orderkey
"""
WAREHOUSE_COLUMNS = {
    "email": "c_name",
    "order_id": "o_orderkey",
    "order_date": "o_orderdate",
    "quantity": "l_quantity",
    "price": "p_retailprice",
}


def scan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five raw sales columns used by the daily job."""
    return read_line_items(
        spark, get_table_path(data_dir, "order_lines"), "parquet"
    ).select(*SALES_COLUMNS)


def customer_log_from_sql(
    spark: SparkSession, data_dir: str, as_of: date = date(1996, 3, 1)
) -> DataFrame:
    """Build the customer log from a SQL query over normalized warehouse tables."""
    tables = {
        name: f"parquet.`{get_table_path(data_dir, name)}`" for name in WAREHOUSE_TABLES
    }
    invert_order_key = (
        spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin").lower() != "true"
    )
    return build_log(
        read_query(
            spark,
            WAREHOUSE_SALES_SQL,
            {**tables, "invert": invert_order_key},
            WAREHOUSE_COLUMNS,
        ),
        as_of,
    )


def store_customer_log_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Write the customer log as a date-partitioned CSV snapshot and read it back without using the catalog."""
    folder = create_scratch_folder(spark, "snapshots")
    write_snapshot(
        build_log(order_lines(spark, data_dir), as_of), folder, snapshot_date(as_of)
    )
    return read_snapshots(spark, folder)


def register_snapshot_partition(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Write a Parquet snapshot, register it as a partition of a new table, and count customers per partition."""
    folder = create_scratch_folder(spark, "snapshots")
    table = make_unique_name("customer_log")
    write_snapshot(
        build_log(order_lines(spark, data_dir), as_of),
        folder,
        snapshot_date(as_of),
        "parquet",
    )
    create_snapshot_table(spark, table, folder, file_format="parquet")
    register_partitions(spark, table, [snapshot_date(as_of)])
    return (
        spark.table(table)
        .groupBy("partition_date")
        .agg(F.count("*").alias("customers"))
    )
