"""Manage the catalog table over a snapshot directory. All operations are idempotent."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendtrail import storage
from spendtrail.functions.parsing import parse_cell_sql
from spendtrail.functions.text import csv_fields_sql, sql_literal
from spendtrail.schema import HORIZONS, build_log_schema
from spendtrail.sources.snapshots import (
    RAW_LINE_OPTIONS,
    list_partition_dates,
    get_format_options,
    get_partition_path,
)

_LINES_SUFFIX = "_lines"


def _identifier_clause(table: str) -> str:
    return f"IDENTIFIER({sql_literal(table)})"


def _get_table_details(spark: SparkSession, table: str) -> dict[str, str]:
    return {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {_identifier_clause(table)}").collect()
    }


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return the storage location of `table` from the catalog."""
    return _get_table_details(spark, table)["Location"]


def get_table_format(spark: SparkSession, table: str) -> str:
    """Return the file format of `table` from the catalog."""
    return _get_table_details(spark, table)["Provider"].lower()


def create_snapshot_table(
    spark: SparkSession,
    table: str,
    folder: str,
    horizons: Sequence[int] = HORIZONS,
    file_format: str = "csv",
) -> None:
    """Create an external, date-partitioned table over `folder` if it does not exist, preserving files and partitions.

    Raises `ValueError` if the table exists with a different location or columns, as it would not reflect written data.
    """
    create_partitioned_table(
        spark,
        table,
        folder,
        build_log_schema(horizons),
        file_format,
        get_format_options(file_format),
    )


def create_archive_view(
    spark: SparkSession,
    view: str,
    folder: str,
    horizons: Sequence[int] = HORIZONS,
    file_pattern: str = "[^/]+",
) -> None:
    """Create a typed view over externally written CSV snapshots whose file names match the regex `file_pattern`.

    A CSV table would read a count written as `2.0` as null and drop the rows after an unclosed quote. Partitions are
    therefore registered in a backing table of raw text lines (see `resolve_backing_table`), and `view` validates and
    parses each line.
    """
    schema = build_log_schema(horizons)
    backing_table = view + _LINES_SUFFIX
    create_partitioned_table(
        spark,
        backing_table,
        folder,
        StructType().add("line_text", "string"),
        "csv",
        RAW_LINE_OPTIONS,
    )
    column_exprs = (
        f"{parse_cell_sql(f'fields[{i}]', field.dataType.simpleString())} AS {field.name}"
        for i, field in enumerate(schema)
    )
    split_sql = f"SELECT explode(array({csv_fields_sql('line_text')})) AS fields, partition_date FROM {_identifier_clause(backing_table)}"
    anchored_pattern = sql_literal(rf"^(?:{file_pattern})\z")
    valid_rows_sql = f"({split_sql} WHERE _metadata.file_name RLIKE {anchored_pattern}) WHERE size(fields) = {len(schema)}"
    create_or_replace_view(
        spark,
        view,
        f"SELECT {', '.join(column_exprs)}, partition_date FROM {valid_rows_sql}",
    )


def resolve_backing_table(spark: SparkSession, name: str) -> str:
    """Return the name of the table that holds the location and partitions of a snapshot table or archive view."""
    return (
        name + _LINES_SUFFIX
        if _get_table_details(spark, name)["Type"] == "VIEW"
        else name
    )


def create_or_replace_view(spark: SparkSession, view: str, sql: str) -> None:
    """Register `sql` in the catalog as `view`, replacing any existing definition."""
    spark.sql(f"CREATE OR REPLACE VIEW {_identifier_clause(view)} AS {sql}")


def create_partitioned_table(
    spark: SparkSession,
    table: str,
    folder: str,
    schema: StructType,
    file_format: str,
    options: Mapping[str, str],
) -> None:
    """Create an external table with `schema`, partitioned by `partition_date`, or validate the existing table."""
    location = storage.qualify_path(spark, folder)
    if spark.catalog.tableExists(table):
        existing_location = get_table_location(spark, table)
        if location not in (
            storage.qualify_path(spark, existing_location),
            storage.qualify_path(spark, unquote(existing_location)),
        ):
            raise ValueError(
                f"Table {table} is stored in {existing_location}, not in {folder}"
            )
        if spark.table(table).columns != [*schema.names, "partition_date"]:
            raise ValueError(
                f"Table {table} has other columns than {schema.names}; was it made for other horizons?"
            )
        return
    storage.ensure_folder(spark, folder)
    columns_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    option_clauses = (
        f"{sql_literal(key)} = {sql_literal(value)}"
        for key, value in {"path": location, **options}.items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_identifier_clause(table)} ({columns_ddl}, partition_date date) USING {file_format} "
        f"OPTIONS ({', '.join(option_clauses)}) PARTITIONED BY (partition_date)"
    )


def register_partitions(
    spark: SparkSession, table: str, dates: Collection[date]
) -> None:
    """Add partitions for `dates` to `table`, then refresh it to invalidate cached listings of replaced files."""
    if dates:
        partition_specs = " ".join(
            f"PARTITION (partition_date = '{day.isoformat()}')" for day in dates
        )
        spark.sql(
            f"ALTER TABLE {_identifier_clause(table)} ADD IF NOT EXISTS {partition_specs}"
        )
    spark.catalog.refreshTable(table)


def unregister_partitions(
    spark: SparkSession, table: str, dates: Collection[date]
) -> None:
    """Drop the partitions for `dates` from the external table `table` without deleting their files."""
    if _get_table_details(spark, table)["Type"] != "EXTERNAL":
        raise ValueError(
            f"{table} is not an external table, so dropping its dates would delete their files"
        )
    if dates:
        partition_specs = ", ".join(
            f"PARTITION (partition_date = '{day.isoformat()}')" for day in dates
        )
        spark.sql(
            f"ALTER TABLE {_identifier_clause(table)} DROP IF EXISTS {partition_specs}"
        )
    spark.catalog.refreshTable(table)


def list_registered_dates(spark: SparkSession, table: str) -> list[date]:
    """Return the sorted partition dates registered in the catalog for `table`."""
    partitions = spark.sql(f"SHOW PARTITIONS {_identifier_clause(table)}").collect()
    return sorted(
        date.fromisoformat(row.partition.removeprefix("partition_date="))
        for row in partitions
    )


def count_snapshot_files(
    spark: SparkSession, folder: str, file_pattern: str
) -> dict[date, int]:
    """Count the files in each date partition whose names match the regex `file_pattern`.

    Spark lists the partition directories in parallel without opening any files.
    """
    partition_paths = [
        get_partition_path(folder, day) for day in list_partition_dates(spark, folder)
    ]
    files_df = spark.read.load(partition_paths, "binaryFile", recursiveFileLookup=True)
    partition_date = F.regexp_extract(
        "path", rf"/partition_date=(\d{{4}}-\d\d-\d\d)/(?:{file_pattern})\z", 1
    )
    is_direct_child = F.substring_index(
        "path", "/", storage.qualify_path(spark, folder).count("/") + 3
    ) == F.col("path")
    counts_df = (
        files_df.filter(is_direct_child & (partition_date != ""))
        .groupBy(partition_date.cast("date"))
        .count()
    )
    return dict(counts_df.collect())


def recover_partitions(
    spark: SparkSession, table: str, file_pattern: str = "[^/]+"
) -> dict[date, int]:
    """Register every date partition that contains a matching file, and return the file count per date.

    Spark's built-in `RECOVER PARTITIONS` would also register invalid dates such as `partition_date=2024-02-30`, which
    makes subsequent reads of the table fail.
    """
    table = resolve_backing_table(spark, table)
    file_counts = count_snapshot_files(
        spark, get_table_location(spark, table), file_pattern
    )
    register_partitions(
        spark,
        table,
        sorted(set(file_counts) - set(list_registered_dates(spark, table))),
    )
    return file_counts


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """Return one row per column of `table` with its catalog metadata and non-null count."""
    column_structs = [
        f"named_struct('column_no', {position}, 'column_name', {sql_literal(column.name)}, "
        f"'data_type', {sql_literal(column.dataType)}, 'is_partition', {column.isPartition}, "
        f"'filled_rows', count(`{column.name}`))"
        for position, column in enumerate(spark.catalog.listColumns(table), start=1)
    ]
    return (
        spark.table(table)
        .selectExpr(f"array({', '.join(column_structs)}) AS columns")
        .select(F.inline("columns"))
    )
