"""Tests for the files the archive jobs leave in storage. All archive data, including malformed lines, is synthetic."""

import logging
from datetime import date
from pathlib import Path

import pytest

from spendtrail.archive import erase
from spendtrail.archive.erase import erase_customers
from spendtrail.archive.erase_sources import SourceFolders, erase_from_sources
from spendtrail.archive.requests import ErasureError
from spendtrail.plans.daily import publish_daily
from spendtrail.sources.catalog import create_snapshot_table, recover_partitions
from spendtrail.sources.snapshots import get_partition_path, read_snapshots
from spendtrail.workspace import create_local_dataframe
from tests.compare import assert_same_rows
from tests.frames import AS_OF, read_data_files, make_sales_lines
from tests.odd_shop import TEXT_LINES_SCHEMA

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
MARCH = date(2024, 3, 31)


def row(email: str, spend: float = 12.0) -> str:
    return f"{email},2023-01-01,2023-06-01" + f",{spend},2.0,4.0" * 8


@pytest.fixture
def archive(spark):
    files = {
        f"snapshots/partition_date={JANUARY}/a.csv": [
            row("ann"),
            row("bob"),
            row(""),
            "cut,short",
        ],
        f"snapshots/partition_date={JANUARY}/b.csv": [row("ann", 20.0)],
        f"snapshots/partition_date={FEBRUARY}/a.csv": [row(" ANN")],
        f"snapshots/partition_date={MARCH}/a.csv": [row("bob")],
        "snapshots/_staging/a.csv": [row("cat")],
    }
    lines = [
        (path, line_no, text)
        for path, rows in files.items()
        for line_no, text in enumerate(["header", *rows], 1)
    ]
    return create_local_dataframe(spark, lines, TEXT_LINES_SCHEMA)


@pytest.fixture
def old_file(spark, folder, table):
    """Create a CSV file in a registered partition, with an unclosed quote followed by three valid rows."""
    path = Path(get_partition_path(folder, JANUARY), "old.csv")
    path.parent.mkdir(parents=True)
    path.write_text(
        "\n".join(
            [
                "header",
                row("bob"),
                '"cut,2023',
                row("ann"),
                row("cat"),
                row("dan"),
                '"ANN,cut',
                "",
            ]
        )
    )
    create_snapshot_table(spark, table, folder)
    recover_partitions(spark, table)
    return path


def test_unclosed_quote_does_not_hide_rows_from_read_or_erasure(
    spark, old_file, folder, table
):
    assert_same_rows(
        read_snapshots(spark, folder).select("email"),
        [("ann",), ("bob",), ("cat",), ("dan",)],
    )
    expected_lines = [
        line for line in old_file.read_text().splitlines() if "ann" not in line.lower()
    ]
    report_df = erase_customers(
        spark, table, create_local_dataframe(spark, [("ann",)], "email string")
    )
    assert_same_rows(report_df, [(JANUARY, 4, 1, 3, 36.0)])
    assert (
        list(read_data_files(folder)) == [old_file]
        and old_file.read_text().splitlines() == expected_lines
    )


def test_erasure_raises_if_requested_email_remains(spark, old_file, table, monkeypatch):
    monkeypatch.setattr(erase, "remove_lines", lambda *args: None)
    with pytest.raises(ErasureError):
        erase_customers(
            spark, table, create_local_dataframe(spark, [("ann",)], "email string")
        )


def test_source_erasure_preserves_other_data_and_keeps_original_receipts_on_rerun(
    spark, tmp_path
):
    source_dirs = SourceFolders(
        *(str(tmp_path / name) for name in SourceFolders._fields)
    )
    sales = [(1, "Ann@x ", "01"), (2, "bob@x", "01"), (3, None, "02")]
    lines_df = create_local_dataframe(spark, sales, "id int, email string, day string")
    email_changes = [
        ("ann@x", "ANN@x", "a"),
        ("bob@x", "cy@x", "b"),
        ("cy@x", "ann@x", "b"),
    ]
    changes_df = create_local_dataframe(
        spark, email_changes, "old_email string, new_email string, day string"
    )
    for df, target_dir in zip((lines_df, lines_df, changes_df), source_dirs):
        df.write.parquet(target_dir, partitionBy="day", compression="none")
    for target_dir in source_dirs[3:]:
        Path(target_dir).mkdir()
        Path(target_dir, "a.csv").write_text(
            'Email\n1, ann@X\n"cut bob@x\n\n"cut an"n@x\nbob@x,2\n'
        )
    unaffected_files = read_data_files(f"{source_dirs.edits}/day=02")
    requests_df = create_local_dataframe(
        spark,
        [(1, "ann@x"), (2, " ANN@X"), (3, None), (4, "")],
        "request_id long, email string",
    )

    for _ in range(2):
        receipts_df = erase_from_sources(
            spark, source_dirs, requests_df, str(tmp_path / "receipts")
        )
        assert_same_rows(
            receipts_df,
            [
                (1, 1, 1, 2, 2, 2),
                (2, 1, 1, 2, 2, 2),
                (3, 0, 0, 0, 0, 0),
                (4, 0, 0, 0, 0, 0),
            ],
        )
    assert b"ann@x" not in b"".join(read_data_files(tmp_path).values()).lower()
    assert read_data_files(f"{source_dirs.edits}/day=02") == unaffected_files
    assert_same_rows(
        spark.read.parquet(source_dirs.shop_lines).drop("day"),
        [(1, None), (2, "bob@x"), (3, None)],
    )
    assert_same_rows(
        spark.read.parquet(source_dirs.address_changes), [email_changes[1]]
    )
    assert (
        Path(source_dirs.outlet_lines, "a.csv").read_text()
        == 'Email\n"cut bob@x\n\nbob@x,2\n'
    )


def test_erasure_removes_customer_from_daily_csv_snapshots(spark, folder, table):
    lines_df = make_sales_lines(
        spark,
        *(
            (f"{name}@shop.test", "1", "2024-01-01", "1", "1")
            for name in ("gone", "kept")
        ),
    )
    publish_daily(spark, lines_df, folder, table, AS_OF)
    erase_customers(
        spark,
        table,
        create_local_dataframe(spark, [("GONE@shop.test",)], "email string"),
    )
    content = b"".join(read_data_files(folder).values())
    assert b"kept@" in content and b"gone@" not in content
