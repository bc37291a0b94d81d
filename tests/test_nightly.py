"""Tests for the nightly job's input scans and its reconciliation of edge-case rows. All rows are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from spendtrail.functions.money import multiply_amount
from spendtrail.plans.nightly import publish_cleansed
from spendtrail.plans.validate import validate_lines
from spendtrail.workspace import save_table, create_local_dataframe
from tests.compare import assert_same_rows
from tests.frames import AS_OF, track_input_rows

LINE_SCHEMA = "line_id long, order_id long, email string, order_date string, quantity string, price string, sku string"
DAY, NOON = "2024-06-01", datetime(2024, 6, 2, 12)


def run_nightly(lines, folder, table, edits=(), email_changes=(), erasure_requests=()):
    spark = lines.sparkSession
    feeds = (
        create_local_dataframe(
            spark,
            edits,
            f"edit_id long, edit_kind string, edited_at timestamp_ntz, {LINE_SCHEMA}",
        ),
        create_local_dataframe(
            spark,
            email_changes,
            "change_id long, old_email string, new_email string, changed_at timestamp_ntz",
        ),
        create_local_dataframe(spark, list(zip(erasure_requests)), "email string"),
    )
    return [
        tuple(row)[1:]
        for row in sorted(
            publish_cleansed(lines, *feeds, folder, table, AS_OF).collect()
        )
    ]


def test_stage_report_does_not_rescan_input_per_stage(
    spark, folder, table, as_at_scale
):
    email = "if(id % 5 = 0, 'market', string(id % 200)) AS email"
    columns = (
        f"'{DAY}' AS order_date",
        "'1' AS quantity",
        "'1' AS price",
        "'A' AS sku",
    )
    lines = save_table(
        spark.range(20_000).selectExpr("id line_id", "id order_id", email, *columns),
        f"{folder}_lines",
    )
    with track_input_rows(spark) as rows_read:
        report = run_nightly(
            lines, folder, table, [(1, "delete", NOON, 1)], [(1, "2", "3", NOON)], ["4"]
        )
    assert report[5] == ("erased", 19_999, 159, 19_899.0, 100.0)
    assert sum(rows_read) < 18 * 20_000


def test_stage_report_reconciles_duplicates_nulls_and_partially_erased_customers(
    spark, folder, table
):
    rows = [
        *[(1, 1, "old", DAY, "0.001", "0.0001", None)] * 3,
        (1, 1, "old", DAY, "1", "1", None),
        *[(2, None, None, None, "1", "2", None)] * 2,
        (3, 3, "", DAY, "1", "4", "A"),
        (4, 4, "Faulty", "soon", "1", "8", "A"),
        (5, 5, " Gone", DAY, "1", "16", "A"),
        (6, 6, "new", DAY, "-1", "32", "A"),
        *[(7, 7, "deleted", DAY, "1", "64", "A")] * 2,
        (8, 8, "unpriced", "", None, "", "A"),
    ]
    edits = [
        (1, "delete", NOON, 7),
        (2, "upsert", NOON, 9, 9, "GONE", DAY, "1", "128"),
        (3, None, NOON, 6, 6, "gone "),
    ]
    email_changes = [(1, "old", "new", NOON), (2, " Gone", "new", NOON)]
    assert run_nightly(
        create_local_dataframe(spark, rows, LINE_SCHEMA),
        folder,
        table,
        edits,
        email_changes,
        ["gone", "faulty", None, ""],
    ) == [
        ("loaded", 13, 6, 121.0000003, 8.0),
        ("deduplicated", 9, 6, 57.0000001, 6.0),
        ("edited", 9, 6, 121.0000001, 6.0),
        ("validated", 8, 5, 113.0000001, 6.0),
        ("readdressed", 8, 3, 113.0000001, 6.0),
        ("erased", 8, 2, -30.9999999, 150.0),
        ("published", 2, 2, -30.9999999, 0.0),
    ]
    quarantined = spark.read.parquet(f"{folder}/quarantined_lines")
    assert_same_rows(
        quarantined, [(4, 4, None, "soon", "1", "8", "A", None, "order_date")]
    )
    assert_same_rows(
        spark.read.parquet(f"{folder}/quarantined_edits").select("edit_id", "email"),
        [(3, None)],
    )


def test_empty_input_reports_zeros(spark, folder, table):
    assert [
        row[1:]
        for row in run_nightly(
            create_local_dataframe(spark, [], LINE_SCHEMA), folder, table
        )
    ] == [(0, 0, 0.0, 0.0)] * 7


def test_validation_to_scratch_scans_once_and_matches_persisted_output(
    spark, odd_lines, folder
):
    with track_input_rows(spark) as rows_read:
        scratch_dfs = validate_lines(odd_lines)
    assert sum(rows_read) == odd_lines.count()
    for scratch_df, persisted_df in zip(scratch_dfs, validate_lines(odd_lines, folder)):
        assert scratch_df.dtypes == persisted_df.dtypes
        assert_same_rows(scratch_df, persisted_df)


@pytest.mark.parametrize(
    ("amount", "count", "product"),
    [
        ("-0.0000001", 3, "-0.0000003"),
        ("1.9999999", 10**12 + 1, "1999999900001.9999999"),
        ("999999999999999999999999.9999999", 2, "1999999999999999999999999.9999998"),
    ],
)
def test_multiply_amount_preserves_decimal_precision(spark, amount, count, product):
    df = create_local_dataframe(
        spark, [(Decimal(amount), count)], "revenue decimal(32,7), copies long"
    )
    assert df.select(multiply_amount("revenue", "copies")).first()[0] == Decimal(
        product
    )
