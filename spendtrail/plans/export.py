"""Export the customer log in the legacy file layout, for downstream consumers that still depend on it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendtrail import storage
from spendtrail.operators.customer_log import sort_log, with_legacy_counts
from spendtrail.schema import (
    LEGACY_COPIED_HORIZON,
    LEGACY_OVERWRITTEN_HORIZONS,
    horizon_names,
    build_log_schema,
)
from spendtrail.sources.snapshots import (
    MAX_ROWS_PER_FILE,
    get_partition_path,
    read_raw_spark_snapshots,
    overwrite_partitions,
    cast_log_columns,
)


def export_legacy(
    log_df: DataFrame, folder: str, partition_date: date, single_file: bool = False
) -> None:
    """Write one partition as CSV, replacing the four longer horizons' order counts with the 60-day header and value.

    Rows are sorted by email when the files are read in file name order. `single_file` writes from one task, so it is
    only suitable for small logs. An existing export for the date remains intact until the new one is complete.
    """
    copied_col = horizon_names(LEGACY_COPIED_HORIZON).orders
    overwritten_cols = {
        horizon_names(days).orders for days in LEGACY_OVERWRITTEN_HORIZONS
    }
    header = [
        copied_col if name in overwritten_cols else name for name in log_df.columns
    ]
    sorted_df = sort_log(with_legacy_counts(log_df))
    output_df, rows_per_file = (
        (sorted_df.coalesce(1), 0) if single_file else (sorted_df, MAX_ROWS_PER_FILE)
    )
    export_df = output_df.withColumn("partition_date", F.lit(partition_date)).toDF(
        *header, "partition_date"
    )
    overwrite_partitions(export_df, folder, [partition_date], "csv", rows_per_file)
    # Spark adds a second dot to file names in partitioned writes, which the legacy layout does not allow.
    for path in storage.glob_paths(
        log_df.sparkSession, get_partition_path(folder, partition_date), "part-*.c*.csv"
    ):
        stem, counter, extension = path.rsplit(".", 2)
        storage.rename(log_df.sparkSession, path, f"{stem}-{counter}.{extension}")


def read_export(spark: SparkSession, folder: str, partition_date: date) -> DataFrame:
    """Read one exported partition, adding `row_no`: each row's position when the files are read in file name order."""
    export_df = cast_log_columns(
        read_raw_spark_snapshots(
            spark, folder, [partition_date], build_log_schema().names
        )
    ).drop("partition_date")
    with_file_df = export_df.withColumn("file", F.col("_metadata.file_name"))
    row_offset = F.sum("count").over(Window.orderBy("file")) - F.col("count")
    offsets_df = (
        with_file_df.groupBy("file")
        .count()
        .select("file", row_offset.alias("rows_before"))
    )

    with_position_df = with_file_df.withColumn(
        "position", F.monotonically_increasing_id()
    )
    row_no = F.col("rows_before") + F.row_number().over(
        Window.partitionBy("file").orderBy("position")
    )
    return with_position_df.join(offsets_df, "file", "left").select(
        row_no.alias("row_no"), *export_df.columns
    )
