"""The daily job: read all sales lines, build the customer log and publish it as yesterday's snapshot."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.functions.dates import snapshot_date
from spendtrail.operators.customer_log import build_log
from spendtrail.operators.profile import (
    log_schema_and_preview,
    profile_columns,
    profile_lines,
)
from spendtrail.schema import HORIZONS
from spendtrail.sources.catalog import (
    create_partitioned_table,
    create_snapshot_table,
    register_partitions,
    get_table_format,
)
from spendtrail.sources.line_items import read_line_items
from spendtrail.sources.snapshots import overwrite_partitions, write_snapshot
from spendtrail.workspace import create_local_dataframe

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """Summary of a run's input and published snapshot."""

    partition_date: date
    input_profile: dict[str, Any]
    columns: list[str]
    row_count: int


def publish_daily(
    spark: SparkSession,
    source: DataFrame | str,
    folder: str,
    table: str,
    as_of: date,
    *,
    horizons: Sequence[int] = HORIZONS,
    strict: bool = False,
    single_file: bool = False,
    report_table: str | None = None,
) -> PublishResult:
    """Build the customer log for run date `as_of` and publish it to `table`, whose data is stored in `folder`.

    `source` is a DataFrame or a table name. Any failing step fails the job. Every step is idempotent, so a rerun or a
    restart after an interruption at any point produces exactly one complete snapshot for the date and leaves all
    other partitions unchanged.

    Every source column is profiled. If `report_table` is set, the input and output profiles are also written to that
    table, stored in `folder`/_reports. A rerun overwrites the report for its own date.
    """
    lines_df = read_line_items(spark, source)
    create_snapshot_table(spark, table, folder, horizons)

    log_schema_and_preview(lines_df)
    profile = profile_lines(lines_df, find_hot=True).first().asDict()
    key_counts = profile.pop("key_counts")
    logger.info("Input profile: %s", profile)

    log_df = build_log(
        lines_df, as_of, horizons, strict, find_hot=True, key_counts=key_counts
    )
    partition_date = snapshot_date(as_of)
    row_count = write_snapshot(
        log_df, folder, partition_date, get_table_format(spark, table), single_file
    )
    register_partitions(spark, table, [partition_date])
    logger.info(
        "Published %d rows for %s in %s, with the columns %s",
        row_count,
        partition_date,
        table,
        log_df.columns,
    )
    if report_table:
        published_df = (
            spark.table(table)
            .filter(F.col("partition_date") == partition_date)
            .drop("partition_date")
        )
        write_run_report(
            _build_run_report(lines_df, profile, published_df, as_of),
            f"{folder}/_reports",
            report_table,
            partition_date,
        )
    return PublishResult(partition_date, profile, log_df.columns, row_count)


def write_run_report(
    report_df: DataFrame, folder: str, table: str, partition_date: date
) -> None:
    """Write a run's report to a registered Parquet table, overwriting the partition for `partition_date`."""
    create_partitioned_table(
        report_df.sparkSession, table, folder, report_df.schema, "parquet", {}
    )
    overwrite_partitions(
        report_df.withColumn("partition_date", F.lit(partition_date)),
        folder,
        [partition_date],
        "parquet",
    )
    register_partitions(report_df.sparkSession, table, [partition_date])


def _build_run_report(
    lines_df: DataFrame, profile: dict[str, Any], published_df: DataFrame, as_of: date
) -> DataFrame:
    output_profile_df = profile_columns(
        published_df,
        {name: F.col(name) for name, dtype in published_df.dtypes if dtype == "date"},
    )
    date_ranges = {"order_date": (profile["min_date"], profile["max_date"])}
    input_stats = [
        (
            name,
            dtype,
            profile["row_count"],
            profile[f"filled_{name}"],
            *date_ranges.get(name.lower(), (None, None)),
        )
        for name, dtype in lines_df.dtypes
    ]
    input_profile_df = create_local_dataframe(
        lines_df.sparkSession, input_stats, output_profile_df.schema.simpleString()
    )
    report_df = input_profile_df.selectExpr("'input' AS side", "*").union(
        output_profile_df.selectExpr("'output' AS side", "*")
    )
    return report_df.select(F.lit(as_of).alias("run_date"), "*")
