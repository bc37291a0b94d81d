"""Batch jobs that run on a folder of shop tables. Each writes to scratch storage and returns the stored result."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.functions.dates import loaded_before, snapshot_date
from spendtrail.operators.customer_log import build_log
from spendtrail.operators.sales import union_channels
from spendtrail.plans.audience import export_audience
from spendtrail.plans.backfill import backfill
from spendtrail.plans.crawl import crawl
from spendtrail.plans.daily import publish_daily
from spendtrail.plans.export import export_legacy, read_export
from spendtrail.plans.nightly import publish_cleansed
from spendtrail.plans.outlet import ingest_exports, parse_exports
from spendtrail.plans.validate import validate_lines
from spendtrail.sources.catalog import create_snapshot_table, describe_table
from spendtrail.sources.shop import RUN_DATE, order_lines, read_shop_table
from spendtrail.workspace import create_scratch_folder, make_unique_name

MONTHLY_RUN_DATES = (
    date(2024, 5, 1),
    date(2024, 6, 1),
    date(2024, 7, 1),
    date(2024, 8, 1),
)


def publish_daily_customer_log(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Run the daily job and return the snapshot read back from the table."""
    table = make_unique_name("customer_log")
    publish_daily(
        spark,
        order_lines(spark, data_dir),
        create_scratch_folder(spark, "snapshots"),
        table,
        as_of,
    )
    return spark.table(table)


def create_customer_log_table(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Create the snapshot table, publish to it, rerun the setup to simulate a redeployment, and describe the table."""
    folder = create_scratch_folder(spark, "snapshots")
    table = make_unique_name("customer_log")
    create_snapshot_table(spark, table, folder)
    publish_daily(spark, order_lines(spark, data_dir), folder, table, as_of)
    create_snapshot_table(spark, table, folder)
    return describe_table(spark, table)


def backfill_missed_snapshots(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    since: date = date(2024, 1, 1),
) -> DataFrame:
    """Backfill snapshots for all run dates from `since` through `as_of` without a successful daily run."""
    folder = create_scratch_folder(spark, "snapshots")
    table = make_unique_name("customer_log")
    backfill(
        order_lines(spark, data_dir),
        read_shop_table(spark, data_dir, "job_runs"),
        folder,
        table,
        since,
        as_of,
    )
    return spark.table(table)


def export_legacy_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Export the customer log in the legacy layout and return the written rows with their position in the export."""
    folder = create_scratch_folder(spark, "legacy_export")
    export_legacy(
        build_log(order_lines(spark, data_dir), as_of), folder, snapshot_date(as_of)
    )
    return read_export(spark, folder, snapshot_date(as_of))


def validate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the order lines and return the quarantined ones with their validation errors."""
    quarantined = validate_lines(
        order_lines(spark, data_dir), create_scratch_folder(spark, "validated")
    ).quarantined
    return quarantined.select(
        "line_id", "order_id", "email", "order_date", "quantity", "price", "faults"
    )


def ingest_outlet_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the outlet's CSV files and return every data line with its status and typed values."""
    result = ingest_exports(
        read_shop_table(spark, data_dir, "outlet_exports"),
        create_scratch_folder(spark, "outlet_sales"),
    )
    return result.accepted.unionByName(
        result.quarantined.drop("line_text"), allowMissingColumns=True
    )


def combined_customer_log(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Build one customer log from shop and outlet sales. Horizons start at the first purchase in either channel."""
    outlet_lines = parse_exports(read_shop_table(spark, data_dir, "outlet_exports"))
    return build_log(
        union_channels(shop=order_lines(spark, data_dir), outlet=outlet_lines), as_of
    )


def crawl_folder_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the outlet's exports and archived snapshots, and return the inferred columns, types and partitions."""
    files = read_shop_table(spark, data_dir, "outlet_exports").unionByName(
        read_shop_table(spark, data_dir, "log_archive")
    )
    return crawl(
        files,
        create_scratch_folder(spark, "crawled"),
        f"{make_unique_name('crawled')}_",
    )


def publish_cleansed_log(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Run the nightly pipeline and return the row count, customer count and spend after each stage."""
    table_names = ("order_lines", "line_edits", "email_changes", "erasure_requests")
    sources = (read_shop_table(spark, data_dir, name) for name in table_names)
    return publish_cleansed(
        *sources,
        create_scratch_folder(spark, "nightly"),
        make_unique_name("cleansed_log"),
        as_of,
    )


def sync_value_audience(
    spark: SparkSession, data_dir: str, since: date = date(2024, 6, 1)
) -> DataFrame:
    """Export the advertising audience from data before `since`, then from all data, and return the changes."""
    lines = order_lines(spark, data_dir)
    requests = read_shop_table(spark, data_dir, "erasure_requests")
    folder = create_scratch_folder(spark, "audience")
    export_audience(
        lines.filter(loaded_before(since)),
        requests.filter(F.to_date("requested_at") < since),
        folder,
        1,
    )
    return export_audience(lines, requests, folder, 2)
