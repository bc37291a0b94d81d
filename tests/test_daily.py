"""Tests for the daily job's input scans, profiling and snapshot writes. All rows are synthetic."""

import pytest

from spendtrail.operators.customer_log import build_log
from spendtrail.operators.profile import profile_lines
from spendtrail.plans.daily import publish_daily
from spendtrail.session import CONCURRENT_WRITER_SETTINGS
from spendtrail.sources import snapshots
from spendtrail.workspace import save_table
from tests.compare import assert_same_rows
from tests.frames import (
    AS_OF,
    read_data_files,
    make_sales_lines,
    track_input_rows,
    task_figures,
)


@pytest.mark.parametrize(
    ("frequent", "scans"), [("'market'", 3), ("if(id % 2 = 0, '', NULL)", 2)]
)
def test_profiling_and_hot_key_detection_share_one_scan(
    spark, folder, table, frequent, scans
):
    email = f"if(id % 5 = 0, {frequent}, string(id)) AS email"
    df = spark.range(20_000).selectExpr(
        email, "id order_id", "'2024-06-01' order_date", "1 quantity", "1 price"
    )
    lines = save_table(df, f"{folder}_lines")
    with track_input_rows(spark) as rows_read:
        publish_daily(spark, lines, folder, table, AS_OF)
    assert sum(rows_read) // 20_000 == scans


def test_shared_scan_counts_duplicate_null_and_undated_lines(spark, folder, table):
    rows = [
        *[("a", "1", "2024-06-01T23:30", "1", "2")] * 2,
        ("a", None, "2024-02-30", None, "2"),
        (None, "2", "2023-01-01", "1", None),
        ("", "3", "", "", ""),
        (None, None, None, None, None),
    ]
    lines = make_sales_lines(spark, *rows).selectExpr(
        "*", "email AS value", "price AS `list.price`"
    )
    profile = publish_daily(spark, lines, folder, table, AS_OF).input_profile
    assert profile == profile_lines(lines).first().asDict()
    assert list(profile.values())[:-2] == [6, 4, 4, 5, 4, 4, 4, 4, 1, 3]
    assert_same_rows(spark.table(table).drop("partition_date"), build_log(lines, AS_OF))


@pytest.mark.parametrize("rows", [[], [(None, "1", "2024-06-01", "1", "2")]])
def test_profiles_input_without_customers(spark, folder, table, rows):
    lines = make_sales_lines(spark, *rows)
    result = publish_daily(spark, lines, folder, table, AS_OF)
    assert result.input_profile == profile_lines(lines).first().asDict()
    assert (result.input_profile["row_count"], result.row_count) == (len(rows), 0)


def test_snapshot_write_peak_memory_does_not_exceed_single_sort(spark, folder):
    log = spark.range(5_000).selectExpr("string(id) AS email")
    with task_figures(spark, lambda task: task.peakExecutionMemory()) as sort_memory:
        log.sortWithinPartitions("email").write.csv(f"{folder}_plain")
    with task_figures(
        spark, lambda task: task.peakExecutionMemory()
    ) as snapshot_memory:
        snapshots.write_snapshot(log, folder, AS_OF)
    assert 0 < max(snapshot_memory) <= max(sort_memory)
    assert all(spark.conf.get(key, None) is None for key in CONCURRENT_WRITER_SETTINGS)


def test_snapshot_files_are_row_limited_and_sorted_with_null_and_duplicate_emails(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_ROWS_PER_FILE", 2)
    log = make_sales_lines(
        spark, *((email, "1") for email in ("b", None, "c", "a", "b"))
    ).select("email", "order_id")
    assert snapshots.write_snapshot(log.coalesce(1), folder, AS_OF) == 5
    rows_per_file = [
        content.decode().splitlines()[1:]
        for content in read_data_files(folder).values()
    ]
    assert rows_per_file == [[",1", "a,1"], ["b,1", "b,1"], ["c,1"]]
