"""Entry points that run the archive jobs on a folder of shop tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.archive.audit import audit_snapshots, reconcile_snapshot
from spendtrail.archive.erase import erase_customers
from spendtrail.archive.erase_sources import SourceFolders, erase_from_sources
from spendtrail.archive.history import (
    build_change_feed,
    purchases_with_snapshot,
    build_scd2_history,
    value_trend,
)
from spendtrail.archive.retention import RETENTION_DAYS, expire_snapshots
from spendtrail.functions.dates import snapshot_date
from spendtrail.plans.outlet import parse_exports
from spendtrail.sources.catalog import (
    recover_partitions,
    list_registered_dates,
    resolve_backing_table,
)
from spendtrail.sources.portable import write_portable_ddl
from spendtrail.sources.shop import RUN_DATE, order_lines, read_shop_table
from spendtrail.workspace import (
    save_table,
    create_scratch_folder,
    create_local_dataframe,
    make_unique_name,
)


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_shop_table(spark, data_dir, "log_archive")


def audit_archived_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the customer log's data quality rules in each snapshot."""
    return audit_snapshots(_archive(spark, data_dir))


def reconcile_archived_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return customers whose metrics differ between the snapshot for a run date and the outlet's sales files."""
    sales_df = parse_exports(read_shop_table(spark, data_dir, "outlet_exports"))
    return reconcile_snapshot(_archive(spark, data_dir), sales_df, snapshot_date(as_of))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the full snapshots into a change feed of added, removed and changed customers."""
    return build_change_feed(_archive(spark, data_dir))


def snapshot_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, activity and spend metrics for each snapshot."""
    return value_trend(_archive(spark, data_dir))


def compact_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table with one row per customer version and its validity period."""
    return save_table(
        build_scd2_history(_archive(spark, data_dir)),
        create_scratch_folder(spark, "snapshot_history"),
    )


def snapshot_as_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer's daily shop purchases to their latest outlet snapshot before the purchase date."""
    return purchases_with_snapshot(
        order_lines(spark, data_dir), _archive(spark, data_dir)
    )
