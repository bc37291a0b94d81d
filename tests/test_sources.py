"""Test readers, snapshot files, the catalog table and scratch storage using synthetic emails and files."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spendtrail import storage
from spendtrail.operators.customer_log import build_log
from spendtrail.sources.catalog import (
    create_snapshot_table,
    recover_partitions,
    register_partitions,
    list_registered_dates,
)
from spendtrail.sources.line_items import read_line_items, read_query
from spendtrail.sources.snapshots import (
    get_partition_path,
    read_snapshots,
    write_snapshot,
)
from spendtrail.workspace import (
    checkpoint_dataframe,
    save_table,
    create_scratch_folder,
    get_checkpoint_dir,
)
from tests.compare import assert_same_rows
from tests.frames import AS_OF, read_data_files, make_sales_lines

JUNE_29 = date(2024, 6, 29)
JUNE_30 = date(2024, 6, 30)
EDGE_CASE_EMAILS = [
    "x,y",
    'q"r',
    " padded ",
    " ",
    '""',
    "back\\",
    "two\nlines",
    "cr\r\n",
    "#1",
    "null",
    "email",
]
EDGE_CASE_EMAILS += ["\ufeffa", "\x00", '\x00"', '"\x00']


@pytest.fixture(scope="module")
def log(spark):
    lines = make_sales_lines(
        spark, *((email, "1", "2024-05-01", "3", "0.1") for email in EDGE_CASE_EMAILS)
    )
    return checkpoint_dataframe(build_log(lines, AS_OF))


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_read_line_items_applies_column_mapping(spark, tmp_path):
    write_file(
        tmp_path / "sales.csv",
        "buyer,email,order_id,order_date,Qty.,price\na,ignored,1,2024-01-01,2,3\n",
    )
    lines = read_line_items(
        spark,
        str(tmp_path),
        "csv",
        {"email": "buyer", "quantity": "Qty."},
        {"header": "true"},
    )
    assert_same_rows(
        build_log(lines, AS_OF).select("email", "lifetime_spend"), [("a", 6.0)]
    )


def test_query_parameters_are_bound_as_values(spark):
    sql = "SELECT :who AS email, 1 AS order_id, :day AS order_date, 1 AS quantity, 2 AS cost"
    params = {"who": "o'neil", "day": JUNE_29}
    assert read_query(spark, sql, params, {"price": "cost"}).first().email == "o'neil"
    with pytest.raises(ValueError, match="amount"):
        read_query(spark, sql, params, {"price": "amount"})
    with pytest.raises(ValueError, match="price"):
        read_query(spark, sql, params)


@pytest.mark.parametrize("file_format", ["csv", "parquet", "orc"])
def test_snapshot_round_trips_after_partition_registration(
    spark, log, folder, table, file_format
):
    create_snapshot_table(spark, table, folder, file_format=file_format)
    assert write_snapshot(log, folder, JUNE_30, file_format) == len(EDGE_CASE_EMAILS)
    assert spark.table(table).isEmpty()
    for _ in range(2):
        register_partitions(spark, table, [JUNE_30])
        create_snapshot_table(spark, table, folder, file_format=file_format)
    assert_same_rows(
        spark.table(table), log.withColumn("partition_date", F.lit(JUNE_30))
    )


def test_single_file_snapshot_is_sorted_by_email(spark, log, folder):
    write_snapshot(log.repartition(4), folder, JUNE_30, single_file=True)
    assert len(read_data_files(folder)) == 1
    assert [row.email for row in read_snapshots(spark, folder).collect()] == sorted(
        EDGE_CASE_EMAILS
    )


@pytest.mark.parametrize("kept", [2, 0])
def test_overwrite_replaces_only_target_partition(spark, log, folder, kept):
    for partition_date in (JUNE_29, JUNE_30):
        write_snapshot(log.repartition(3), folder, partition_date)
    other_partition_files = read_data_files(get_partition_path(folder, JUNE_29))
    assert (
        write_snapshot(
            log.filter(F.col("email").isin(EDGE_CASE_EMAILS[:kept])), folder, JUNE_30
        )
        == kept
    )
    assert read_snapshots(spark, folder, JUNE_30).count() == kept
    assert read_data_files(get_partition_path(folder, JUNE_29)) == other_partition_files


def test_failed_write_preserves_previous_snapshot(spark, log, folder):
    write_snapshot(log, folder, JUNE_30)
    failing_expr = F.when(
        F.col("email") == "null", F.raise_error("disk full")
    ).otherwise(F.lit(-1.0))
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        write_snapshot(
            log.repartition(4).withColumn("lifetime_spend", failing_expr),
            folder,
            JUNE_30,
        )
    assert_same_rows(read_snapshots(spark, folder).drop("partition_date"), log)


def test_legacy_files_map_columns_by_position_and_allow_float_counts(spark, tmp_path):
    text = (
        ",".join(["freq_60_days"] * 27)
        + "\na,2024-01-01,2024-01-02"
        + ",9.0,2.0,4.5" * 8
        + "\n"
    )
    write_file(tmp_path / "partition_date=2024-06-30/old.csv", text)
    write_file(tmp_path / "partition_date=2024-02-30/old.csv", text)
    (row,) = read_snapshots(spark, str(tmp_path)).collect()
    assert (
        row.lifetime_order_cnt,
        row.freq_365_days,
        row.aov_365_days,
        row.partition_date,
    ) == (2, 2, 4.5, JUNE_30)
    assert read_snapshots(spark, str(tmp_path), JUNE_29).collect() == []


def test_partition_recovery_registers_only_valid_dates_with_data_files(
    spark, log, folder, table
):
    write_snapshot(log, folder, JUNE_30, single_file=True)
    for invalid_dir in (
        "_staging",
        "partition_date=2024-02-30",
        "partition_date=2024-01-01/partition_date=2024-01-02",
    ):
        write_file(Path(folder, invalid_dir, "a.csv"), "header\nrow\n")
    create_snapshot_table(spark, table, folder)
    assert (
        recover_partitions(spark, table)
        == recover_partitions(spark, table)
        == {JUNE_30: 1}
    )
    assert list_registered_dates(spark, table) == [JUNE_30]
    assert spark.table(table).count() == len(EDGE_CASE_EMAILS)


def test_create_snapshot_table_rejects_location_or_schema_mismatch(
    spark, folder, table
):
    create_snapshot_table(spark, table, folder)
    with pytest.raises(ValueError, match="is stored in"):
        create_snapshot_table(spark, table, f"{folder}2")
    with pytest.raises(ValueError, match="horizons"):
        create_snapshot_table(spark, table, folder, horizons=[7])


def test_save_table_rejects_overwriting_its_input(spark, folder):
    saved_df = save_table(spark.range(3), folder)
    with pytest.raises(ValueError, match="own input"):
        save_table(saved_df.filter("id > 0"), folder)
    assert save_table(saved_df, f"{folder}2").count() == 3


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = create_scratch_folder(spark, "test")
    second_path = create_scratch_folder(spark, "test")
    assert first_path != second_path and first_path.startswith(
        get_checkpoint_dir(spark)
    )


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    write_file(tmp_path / "kept.txt", "kept")
    temp_folder = storage.TemporaryFolder(spark, str(tmp_path), "test")
    write_file(Path(temp_folder.path, "part.txt"), "scratch")
    temp_folder.discard()
    assert list(tmp_path.iterdir()) == [tmp_path / "kept.txt"]


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
