"""Backfill point-in-time snapshots for the dates on which the daily job never succeeded."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.dates import snapshot_date
from spendtrail.operators.customer_log import project_log
from spendtrail.operators.ledger import (
    build_daily_ledger,
    horizon_totals,
    merge_salted_rows,
    with_age,
)
from spendtrail.operators.sales import get_dated_sales
from spendtrail.schema import HORIZONS
from spendtrail.sources.catalog import (
    create_snapshot_table,
    register_partitions,
    get_table_format,
)
from spendtrail.sources.snapshots import overwrite_partitions

logger = logging.getLogger(__name__)


def find_missed_run_dates(
    job_runs_df: DataFrame, start_date: date, end_date: date
) -> list[date]:
    """Return the dates from `start_date` through `end_date` on which no successful run started."""
    started_on = F.to_date("started_at")
    succeeded_df = job_runs_df.filter(
        (F.col("outcome") == "succeeded") & started_on.between(start_date, end_date)
    )
    succeeded_dates = {
        row[0] for row in succeeded_df.select(started_on).distinct().collect()
    }
    all_dates = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [run_date for run_date in all_dates if run_date not in succeeded_dates]


def build_logs_for_run_dates(
    lines_df: DataFrame, run_dates: Sequence[date], horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Build the customer log for each run date from the sales made before it, with a `partition_date` column.

    Filtering out later days changes neither a customer's nor an order's first day, so all run dates share one ledger.
    It is exploded by run date only after the last shuffle, when even the largest customer has one row per day. That
    shuffle's partition count scales with the number of lines and run dates, which keeps per-task memory bounded.
    """
    salted_df = build_daily_ledger(get_dated_sales(lines_df, before=max(run_dates)))
    ledger_df = with_age(
        merge_salted_rows(salted_df, work=lines_df.count() * len(run_dates))
    )
    run_date = F.explode(F.array(*map(F.lit, run_dates)))
    exploded_df = ledger_df.withColumn("run_date", run_date).filter("day < run_date")
    totals_df = horizon_totals(exploded_df, horizons, keys=["email", "run_date"])
    snapshots_df = totals_df.withColumn("partition_date", F.date_sub("run_date", 1))
    return project_log(
        snapshots_df, F.col("run_date"), horizons, keep=["partition_date"]
    )


def backfill(
    lines_df: DataFrame,
    job_runs_df: DataFrame,
    folder: str,
    table: str,
    start_date: date,
    end_date: date,
    horizons: Sequence[int] = HORIZONS,
) -> list[date]:
    """Publish a snapshot for every missed run date from `start_date` through `end_date`, and return those run dates."""
    spark = lines_df.sparkSession
    create_snapshot_table(spark, table, folder, horizons)
    run_dates = find_missed_run_dates(job_runs_df, start_date, end_date)
    if run_dates:
        partition_dates = [snapshot_date(run_date) for run_date in run_dates]
        logs_df = build_logs_for_run_dates(
            lines_df, run_dates, horizons
        ).sortWithinPartitions("partition_date", "email")
        overwrite_partitions(
            logs_df, folder, partition_dates, get_table_format(spark, table)
        )
        register_partitions(spark, table, partition_dates)
    logger.info(
        "Backfilled the run dates %s", [run_date.isoformat() for run_date in run_dates]
    )
    return run_dates
