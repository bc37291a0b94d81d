"""Date-partitioned snapshots of the customer log, stored in one `partition_date=yyyy-MM-dd` directory per date."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegerType

from spendtrail import storage
from spendtrail.functions.parsing import (
    with_pushdown_barrier,
    to_count,
    to_double,
    to_exact_date,
)
from spendtrail.functions.text import csv_fields
from spendtrail.schema import HORIZONS, build_log_schema
from spendtrail.session import CONCURRENT_WRITER_SETTINGS, session_settings

# Shared by the writer, reader and table definition so that emails containing commas, quotes, leading or trailing
# spaces, or line breaks round-trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multi-line CSV files are not splittable (one task per file), so limit them to a few hundred megabytes.
MAX_ROWS_PER_FILE = 1_000_000
# Read each line after the header verbatim by disabling quoting and using a separator that never occurs in text.
RAW_LINE_OPTIONS = {"header": "true", "quote": "", "sep": "\uffff\ufffe"}
# Matches Spark part file names. Only these files are known to have balanced quotes, making multi-line parsing safe.
SPARK_PART_FILE_PATTERN = (
    r"^part-\d+-[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}[.-]c\d+\."
)

_CELL_PARSERS = {
    DateType(): to_exact_date,
    DoubleType(): to_double,
    IntegerType(): to_count,
}


def get_format_options(file_format: str) -> dict[str, str]:
    """Return the reader and writer options for snapshots in `file_format`."""
    return dict(CSV_OPTIONS) if file_format == "csv" else {}


def get_partition_path(folder: str, partition_date: date) -> str:
    """Return the path of the partition directory for `partition_date`."""
    return f"{folder}/partition_date={partition_date.isoformat()}"


def parse_cell(raw_col: Column, data_type: DataType) -> Column:
    """Parse a string column as `data_type`, returning null for invalid values. Counts may be formatted as `2.0`."""
    parser = _CELL_PARSERS.get(data_type)
    return parser(raw_col) if parser else F.nullif(raw_col, F.lit(""))


def overwrite_partitions(
    df: DataFrame,
    folder: str,
    dates: Collection[date],
    file_format: str = "csv",
    max_rows_per_file: int = MAX_ROWS_PER_FILE,
) -> int:
    """Overwrite the partitions for `dates` with `df`, which must include `partition_date`, and return the row count.

    Spark writes to a hidden staging directory and commits only after every task succeeds, so an interrupted run leaves
    existing snapshots intact. Other partitions are never modified. Set `max_rows_per_file` to 0 for no limit.
    """
    options = get_format_options(file_format)
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.count("*").alias("rows"),
        F.concat_ws(" ", F.collect_set("partition_date")).alias("dates"),
    )
    writer = observed_df.write.options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=max_rows_per_file, **options
    )
    writer.save(folder, file_format, "overwrite", partitionBy="partition_date")

    # Dynamic partition overwrite skips dates with no rows, which would leave stale data in those partitions.
    metrics = observation.get
    empty_df = df.drop("partition_date").limit(0)
    for partition_date in dates:
        if partition_date.isoformat() not in metrics["dates"]:
            empty_df.write.save(
                get_partition_path(folder, partition_date),
                file_format,
                "overwrite",
                **options,
            )
    return metrics["rows"]


def write_snapshot(
    log_df: DataFrame,
    folder: str,
    partition_date: date,
    file_format: str = "csv",
    single_file: bool = False,
) -> int:
    """Write `log_df` as the snapshot for `partition_date`, overwriting any existing one, and return the row count.

    Rows are sorted by email within each file. `single_file` writes from a single task, so use it only for small logs.
    """
    sorted_df = (log_df.repartition(1) if single_file else log_df).sortWithinPartitions(
        "email"
    )
    snapshot_df = sorted_df.withColumn("partition_date", F.lit(partition_date))
    # Without concurrent writers, Spark would buffer and re-sort all rows by the constant partition column.
    with session_settings(log_df.sparkSession, CONCURRENT_WRITER_SETTINGS):
        return overwrite_partitions(
            snapshot_df,
            folder,
            [partition_date],
            file_format,
            0 if single_file else MAX_ROWS_PER_FILE,
        )


def list_partition_dates(spark: SparkSession, folder: str) -> list[date]:
    """Return the sorted partition dates in `folder`, ignoring directories named with an invalid date."""
    dates = []
    for path in storage.glob_paths(spark, folder, "partition_date=????-??-??"):
        try:
            dates.append(date.fromisoformat(path.rpartition("=")[2]))
        except ValueError:
            continue
    return sorted(dates)


def has_snapshots(spark: SparkSession, folder: str, file_format: str) -> bool:
    """Return whether any partition in `folder` contains a `file_format` file."""
    partition_paths = (
        get_partition_path(folder, stored_date)
        for stored_date in list_partition_dates(spark, folder)
    )
    return any(
        storage.glob_paths(spark, path, f"*.{file_format}") for path in partition_paths
    )


def is_spark_part_file() -> Column:
    """Return a boolean column that is true for rows read from a Spark part file."""
    return F.col("_metadata.file_name").rlike(SPARK_PART_FILE_PATTERN)


def read_raw_snapshots(
    spark: SparkSession, folder: str, dates: Collection[date], columns: Sequence[str]
) -> DataFrame:
    """Read the CSV snapshots for `dates` as strings, mapping fields to `columns` by position, plus `partition_date`.

    Files not written by Spark are parsed line by line, so an unclosed quote loses one line rather than the rest of
    the file. In those files, lines that are malformed or have the wrong field count are dropped, and the first
    non-blank line is treated as the header.
    """
    lines_df = _scan_csv(spark, folder, dates, ["line_text"], RAW_LINE_OPTIONS).filter(
        ~is_spark_part_file()
    )
    parsed_df = lines_df.select(
        with_pushdown_barrier(csv_fields(lines_df.line_text)).alias("fields"),
        "partition_date",
    )
    field_cols = (
        F.nullif(parsed_df.fields[index], F.lit("")) for index in range(len(columns))
    )
    external_df = parsed_df.filter(F.size("fields") == len(columns)).select(
        *field_cols, "partition_date"
    )
    return read_raw_spark_snapshots(spark, folder, dates, columns).union(external_df)


def read_raw_spark_snapshots(
    spark: SparkSession, folder: str, dates: Collection[date], columns: Sequence[str]
) -> DataFrame:
    """Like `read_raw_snapshots`, but return only rows from files written by Spark."""
    return _scan_csv(spark, folder, dates, columns, CSV_OPTIONS).filter(
        is_spark_part_file()
    )


def cast_log_columns(
    raw_df: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Cast the string columns of `raw_df` to the types in the log schema."""
    schema = build_log_schema(horizons)
    return raw_df.withColumns(
        {field.name: parse_cell(F.col(field.name), field.dataType) for field in schema}
    )


def _scan_csv(
    spark: SparkSession,
    folder: str,
    dates: Collection[date],
    columns: Sequence[str],
    options: dict[str, str],
) -> DataFrame:
    raw_schema = ", ".join(
        [*(f"{name} string" for name in columns), "partition_date date"]
    )
    reader = spark.read.schema(raw_schema).options(
        **options, **({"basePath": folder} if dates else {})
    )
    return reader.csv(
        [get_partition_path(folder, partition_date) for partition_date in dates]
    )


def read_snapshots(
    spark: SparkSession,
    folder: str,
    partition_date: date | None = None,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Read the CSV snapshots for one date, or all dates, into a typed DataFrame without using the catalog.

    Fields are mapped by position rather than by header name, so files in the legacy layout are also supported.
    """
    dates = [
        stored_date
        for stored_date in list_partition_dates(spark, folder)
        if partition_date in (None, stored_date)
    ]
    return cast_log_columns(
        read_raw_snapshots(spark, folder, dates, build_log_schema(horizons).names),
        horizons,
    )
