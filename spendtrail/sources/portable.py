"""Generate Hive DDL for the snapshot table, compatible with most file-based SQL engines."""

import re
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import SparkSession

from spendtrail import storage
from spendtrail.functions.text import sql_literal
from spendtrail.schema import HORIZONS, build_log_schema


def build_portable_ddl(
    table: str,
    location: str,
    dates: Collection[date],
    horizons: Sequence[int] = HORIZONS,
) -> list[str]:
    """Return DDL that creates `table` over the CSV snapshots at `location`, then adds each partition in date order.

    The table does not support CSV quoting, so it misparses rows whose email contains a comma, quote or line break.
    """
    if not re.fullmatch(r"\w+(\.\w+)*", table, re.ASCII):
        raise ValueError(f"Not a table name that every engine accepts: {table!r}")
    columns_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString().upper()}"
        for field in build_log_schema(horizons)
    )
    create_table_sql = (
        f"CREATE EXTERNAL TABLE IF NOT EXISTS {table} ({columns_ddl}) PARTITIONED BY (partition_date DATE) "
        f"ROW FORMAT DELIMITED FIELDS TERMINATED BY ',' LOCATION {sql_literal(location)} "
        "TBLPROPERTIES ('skip.header.line.count'='1')"
    )
    add_partition_sql = f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION"
    return [
        create_table_sql,
        *(f"{add_partition_sql} (partition_date = '{day}')" for day in sorted(dates)),
    ]


def write_portable_ddl(
    spark: SparkSession,
    path: str,
    table: str,
    location: str,
    dates: Collection[date],
    horizons: Sequence[int] = HORIZONS,
) -> list[str]:
    """Write the `build_portable_ddl` statements to the SQL file at `path` and return them without executing them."""
    statements = build_portable_ddl(table, location, dates, horizons)
    storage.write_text(
        spark, path, "".join(f"{statement};\n" for statement in statements)
    )
    return statements
