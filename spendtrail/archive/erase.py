"""Apply right-to-be-forgotten requests to every snapshot of a table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.archive.requests import (
    ErasureError,
    build_erasure_lookup,
    mark_erased,
    find_email_matches,
    remove_lines,
)
from spendtrail.functions.parsing import to_double
from spendtrail.operators.skew import SkewAwareLookup
from spendtrail.sources.catalog import (
    resolve_backing_table,
    get_table_location,
    get_table_format,
)
from spendtrail.sources.snapshots import (
    list_partition_dates,
    is_spark_part_file,
    read_raw_snapshots,
    overwrite_partitions,
)
from spendtrail.sources.text_files import read_text_lines
from spendtrail.workspace import checkpoint_dataframe


def erase_customers(spark: SparkSession, table: str, requests: DataFrame) -> DataFrame:
    """Delete the rows of `table` whose `email` appears in `requests`, ignoring case and surrounding spaces.

    Partitions without a match are not rewritten. CSV files from external writers are filtered line by line, including
    malformed lines, and all other lines are preserved. A partition with a match in files written by this library is
    rewritten from its rows. The files are then rescanned, and the job fails if a requested email remains.

    Returns, per partition date, the row counts before and after, the number of rows erased and the remaining spend.
    """
    backing_table = resolve_backing_table(spark, table)
    folder = get_table_location(spark, backing_table)
    file_format = get_table_format(spark, backing_table)
    columns = spark.table(table).drop("partition_date").columns

    def read_partitions(dates: Sequence[date] | None = None) -> DataFrame:
        # Read CSV fields as strings, since the table parses some values, such as a count written as `2.0`, as null.
        if file_format == "csv":
            return read_raw_snapshots(
                spark, folder, dates or list_partition_dates(spark, folder), columns
            )
        # Cast from strings: a date literal goes through Java's legacy calendar, which shifts or rejects very early dates.
        date_values = [F.lit(day.isoformat()).cast("date") for day in dates or ()]
        return spark.table(table).filter(
            F.col("partition_date").isin(date_values) if dates else F.lit(True)
        )

    def compute_partition_stats() -> DataFrame:
        spend = (
            to_double(F.col("lifetime_spend"))
            if file_format == "csv"
            else F.col("lifetime_spend")
        )
        aggs = (
            F.count("*").alias("rows"),
            F.count("erased").alias("erased"),
            F.sum(spend).alias("spend"),
        )
        return checkpoint_dataframe(
            mark_erased(read_partitions(), erasure_lookup)
            .groupBy("partition_date")
            .agg(*aggs)
        )

    with build_erasure_lookup(requests) as erasure_lookup:
        stats_before = stats_after = compute_partition_stats()
        if file_format == "csv" and _erase_from_external_files(
            spark, folder, erasure_lookup, len(columns)
        ):
            stats_after = compute_partition_stats()
        if dates := [
            row.partition_date for row in stats_after.filter("erased > 0").collect()
        ]:
            retained_df = (
                mark_erased(read_partitions(dates), erasure_lookup)
                .filter("erased IS NULL")
                .drop("erased")
            )
            overwrite_partitions(
                retained_df.hint("rebalance", "partition_date"),
                folder,
                dates,
                file_format,
            )
            spark.catalog.refreshTable(backing_table)
            stats_after = compute_partition_stats()
    spark.catalog.refreshTable(backing_table)
    if not stats_after.filter("erased > 0").isEmpty():
        raise ErasureError(f"Requested addresses are still in {table}")

    before_df = stats_before.selectExpr(
        "partition_date", "rows AS rows_before", "erased AS rows_erased"
    )
    after_df = stats_after.selectExpr(
        "partition_date", "rows AS rows_after", "spend AS spend_after"
    )
    return before_df.join(after_df, "partition_date", "left").fillna(0)


def _erase_from_external_files(
    spark: SparkSession, folder: str, forgotten: SkewAwareLookup, width: int
) -> bool:
    """Remove matching lines from externally written CSV files and return whether any were removed.

    In rows with exactly `width` fields, only the first field is an email. In other lines, any field may be one.
    """
    search_fields = F.when(
        F.size("fields") == width, F.slice("fields", 1, 1)
    ).otherwise(F.col("fields"))
    lines_df = read_text_lines(spark, folder, ~is_spark_part_file())
    matches_df = checkpoint_dataframe(
        find_email_matches(lines_df, forgotten, search_fields)
    )
    if matches_df.isEmpty():
        return False
    remove_lines(lines_df, matches_df, folder)
    if not find_email_matches(
        read_text_lines(spark, folder, ~is_spark_part_file()), forgotten, search_fields
    ).isEmpty():
        raise ErasureError(f"Requested addresses are still in the files of {folder}")
    return True
