"""Retention policy for full snapshots: keep recent snapshots and the last snapshot of each period."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.sources.catalog import (
    list_registered_dates,
    resolve_backing_table,
    get_table_location,
    unregister_partitions,
)
from spendtrail.sources.snapshots import list_partition_dates, get_partition_path
from spendtrail.workspace import create_local_dataframe

RETENTION_DAYS = 3
PERIOD_MONTHS = {"month": 1, "quarter": 3, "year": 12}
_REPORT_SCHEMA = "partition_date date, verdict string, rows_before bigint, rows_after bigint, registered boolean"


def classify_snapshot_dates(
    dates: Collection[date], as_of: date, keep_days: int, period: str
) -> dict[date, str]:
    """Classify each snapshot date as `recent`, `period_end` or `expired`.

    A date is `recent` if it is at most `keep_days` before `as_of`. An older date is `period_end` if it is the last
    snapshot of its period, and `expired` otherwise.
    """
    if keep_days < 0 or period not in PERIOD_MONTHS:
        raise ValueError(
            f"keep_days must not be negative, and period must be one of {list(PERIOD_MONTHS)}"
        )
    latest_by_period = {
        (day.year, (day.month - 1) // PERIOD_MONTHS[period]): day
        for day in sorted(dates)
    }
    recent_dates = (day for day in dates if (as_of - day).days <= keep_days)
    statuses = dict.fromkeys(sorted(dates), "expired")
    return (
        statuses
        | dict.fromkeys(latest_by_period.values(), "period_end")
        | dict.fromkeys(recent_dates, "recent")
    )


def expire_snapshots(
    spark: SparkSession,
    table: str,
    as_of: date,
    keep_days: int = RETENTION_DAYS,
    period: str = "quarter",
    dry_run: bool = False,
) -> DataFrame:
    """Unregister expired partitions from `table`, then reread it and report on each date that had rows.

    Each partition is dropped from the catalog atomically, so readers never see a partial snapshot, and the operation
    is idempotent. Empty partitions are left in place and never count as a period's last snapshot. No files are deleted:
    `list_expired_folders` lists the folders that the storage lifecycle policy may now remove. Until they are removed,
    `recover_partitions` registers those partitions again.
    """
    backing_table = resolve_backing_table(spark, table)
    counts_before = _count_rows_by_date(spark, table)
    statuses = classify_snapshot_dates(counts_before, as_of, keep_days, period)
    if not dry_run:
        unregister_partitions(
            spark,
            backing_table,
            [day for day, status in statuses.items() if status == "expired"],
        )
    counts_after = _count_rows_by_date(spark, table)
    registered_dates = set(list_registered_dates(spark, backing_table))
    report = [
        (
            day,
            status,
            counts_before[day],
            counts_after.get(day, 0),
            day in registered_dates,
        )
        for day, status in statuses.items()
    ]
    return create_local_dataframe(spark, report, _REPORT_SCHEMA)


def list_expired_folders(
    spark: SparkSession,
    table: str,
    as_of: date,
    keep_days: int = RETENTION_DAYS,
    period: str = "quarter",
) -> list[str]:
    """List the folders of expired partitions no longer registered in `table`, including those from earlier runs."""
    backing_table = resolve_backing_table(spark, table)
    folder = get_table_location(spark, backing_table)
    registered_dates = set(list_registered_dates(spark, backing_table))
    statuses = classify_snapshot_dates(
        list_partition_dates(spark, folder), as_of, keep_days, period
    )
    return [
        get_partition_path(folder, day)
        for day in statuses
        if statuses[day] == "expired" and day not in registered_dates
    ]


def _count_rows_by_date(spark: SparkSession, table: str) -> dict[date, int]:
    counts_df = (
        spark.table(table).groupBy(F.col("partition_date").cast("string")).count()
    )
    return {
        date.fromisoformat(day): row_count for day, row_count in counts_df.collect()
    }
