"""Test batch job outputs, idempotency and failure recovery using synthetic data."""

import csv
import io
import logging
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spendtrail.operators.customer_log import build_log
from spendtrail.plans import daily, nightly
from spendtrail.plans.audience import export_audience
from spendtrail.plans.backfill import backfill
from spendtrail.plans.crawl import crawl
from spendtrail.plans.daily import publish_daily
from spendtrail.plans.export import export_legacy
from spendtrail.plans.outlet import ingest_exports
from spendtrail.plans.queries import crawl_folder_schemas
from spendtrail.plans.validate import MalformedLinesError, validate_lines
from spendtrail.schema import build_log_schema
from spendtrail.sources.catalog import list_registered_dates
from spendtrail.sources.shop import read_shop_table
from spendtrail.workspace import create_local_dataframe
from tests.compare import assert_same_rows
from tests.frames import AS_OF, read_data_files, make_sales_lines
from tests.odd_shop import TEXT_LINES_SCHEMA

SAMPLE_SALE = ("a@shop.test", "1", "2024-06-01", "2", "5")


def stop(*arguments):
    raise InterruptedError


def test_daily_job_writes_csv_with_empty_nulls_and_reports_profile(
    spark, folder, table, caplog
):
    lines = make_sales_lines(spark, SAMPLE_SALE, ("", "2", "soon", "1", "1"))
    with caplog.at_level(logging.INFO, "spendtrail"):
        publication = publish_daily(spark, lines, folder, table, AS_OF)
    (content,) = read_data_files(f"{folder}/partition_date=2024-06-30").values()
    expected_row = "a@shop.test,2024-06-01,2024-06-01" + ",10.0,1,10.0" * 2 + "," * 18
    assert content.decode().splitlines() == [
        ",".join(build_log_schema().names),
        expected_row,
    ]
    assert (publication.row_count, publication.columns) == (1, build_log_schema().names)
    assert (
        publication.input_profile["undated_rows"],
        publication.input_profile["max_date"],
    ) == (1, date(2024, 6, 1))
    assert "Input row" in caplog.text and "'price': 'string'" in caplog.text


def test_daily_job_profiles_all_columns_and_keeps_latest_report_per_date(
    spark, folder, table
):
    lines = make_sales_lines(spark, SAMPLE_SALE, (None, "2", "", None, "1")).withColumn(
        "unused", F.lit(1)
    )
    for source, run_date in (
        (lines.limit(0), AS_OF),
        (lines, AS_OF - timedelta(1)),
        (lines, AS_OF),
    ):
        profile = publish_daily(
            spark, source, folder, table, run_date, report_table=f"{table}_reports"
        ).input_profile
    assert [profile[f"filled_{name}"] for name in lines.columns] == [1, 2, 2, 1, 2, 2]
    reports = spark.table(f"{table}_reports")
    assert reports.count() == 2 * (6 + 27) and spark.table(table).count() == 2
    email_profiles = reports.filter("column_name = 'email'").select(
        "side", "data_type", "row_count", "filled_rows"
    )
    assert_same_rows(
        email_profiles, [("input", "string", 2, 1), ("output", "string", 1, 1)] * 2
    )


def test_nightly_job_publishes_nothing_on_failure_and_is_idempotent(
    spark, odd_dir, folder, table, monkeypatch
):
    table_names = ("order_lines", "line_edits", "email_changes", "erasure_requests")
    arguments = (
        *(read_shop_table(spark, odd_dir, name) for name in table_names),
        folder,
        table,
        AS_OF,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(nightly, "validate_lines", stop)
        nightly.publish_cleansed(*arguments)
    assert not Path(folder).exists() and not spark.catalog.tableExists(table)

    first_run_rows = nightly.publish_cleansed(*arguments).collect()
    assert_same_rows(nightly.publish_cleansed(*arguments), first_run_rows)
    erased_emails = arguments[3].selectExpr("nullif(lower(trim(email)), '') AS email")
    for name in ("cleansed", "quarantined_lines", "quarantined_edits"):
        stored_emails = spark.read.parquet(f"{folder}/{name}").selectExpr(
            "lower(trim(email)) AS email"
        )
        assert (
            stored_emails.count() > 0
            and stored_emails.join(erased_emails, "email").isEmpty()
        )


def test_audience_export_has_no_plaintext_emails_and_is_idempotent(spark, folder):
    def make_erasure_requests(*emails):
        return create_local_dataframe(spark, list(zip(emails)), "email string")

    lines = make_sales_lines(spark, SAMPLE_SALE, ("b@shop.test", "2", None, "1", "3"))
    export_audience(lines, make_erasure_requests(), folder, 1)
    for _ in range(2):
        changes = export_audience(
            lines.union(lines), make_erasure_requests("B@shop.test "), folder, 2
        )
        assert_same_rows(
            changes.drop("email_hash"), [("update", 20.0), ("remove", None)]
        )
    assert not any(
        b"@shop.test" in content for content in read_data_files(folder).values()
    )
    with pytest.raises(ValueError, match="cannot follow"):
        export_audience(lines, make_erasure_requests(), folder, 1)


def test_daily_job_writes_nothing_when_required_column_is_missing(spark, folder, table):
    with pytest.raises(ValueError, match="quantity"):
        publish_daily(
            spark,
            make_sales_lines(spark, SAMPLE_SALE).drop("quantity"),
            folder,
            table,
            AS_OF,
        )
    assert not Path(folder).exists() and not spark.catalog.tableExists(table)


def test_daily_job_propagates_step_failure_and_succeeds_on_retry(
    spark, folder, table, monkeypatch
):
    make_sales_lines(spark, SAMPLE_SALE).createOrReplaceTempView(f"{table}_source")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily, "register_partitions", stop)
        publish_daily(spark, f"{table}_source", folder, table, AS_OF)
    assert spark.table(table).count() == 0
    publish_daily(spark, f"{table}_source", folder, table, AS_OF)
    assert spark.table(table).count() == 1


def test_backfill_writes_only_missed_dates_and_is_idempotent(spark, folder, table):
    lines = make_sales_lines(
        spark, SAMPLE_SALE, ("a@shop.test", "2", "2024-06-03", "1", "7")
    )
    runs = [
        (datetime(2024, 6, 2, 23), "succeeded"),
        (datetime(2024, 6, 2), None),
        (datetime(2024, 6, 3), "failed"),
    ]
    job_runs = create_local_dataframe(
        spark, runs, "started_at timestamp_ntz, outcome string"
    )
    assert (
        backfill(lines, job_runs, folder, table, date(2024, 6, 2), date(2024, 6, 2))
        == []
    )
    for _ in range(2):
        missed_dates = backfill(
            lines, job_runs, folder, table, date(2024, 6, 1), date(2024, 6, 4)
        )
    assert [run_date.day for run_date in missed_dates] == [1, 3, 4]
    assert list_registered_dates(spark, table) == [
        run_date - timedelta(1) for run_date in missed_dates
    ]
    spend_by_date = spark.table(table).select("partition_date", "lifetime_spend")
    assert_same_rows(
        spend_by_date, [(date(2024, 6, 2), 10.0), (date(2024, 6, 3), 17.0)]
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_legacy_export_uses_legacy_header_and_is_sorted_across_files(
    odd_lines, folder, as_at_scale, single_file
):
    log = build_log(odd_lines, AS_OF)
    export_legacy(log, folder, date(2024, 6, 30), single_file)
    contents = read_data_files(f"{folder}/partition_date=2024-06-30").values()
    files = [
        list(csv.reader(io.StringIO(content.decode(), newline="")))
        for content in contents
    ]
    assert (len(files) == 1) == single_file
    assert all(
        len(header) == 27 and header.count("freq_60_days") == 5 for header, *_ in files
    )
    assert [row[0] for _, *rows in files for row in rows] == sorted(
        row.email for row in log.collect()
    )


def test_failed_export_leaves_previous_files_unchanged(spark, folder):
    log = build_log(make_sales_lines(spark, SAMPLE_SALE), AS_OF)
    export_legacy(log, folder, AS_OF)
    previous_files = read_data_files(folder)
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        export_legacy(
            log.withColumn("lifetime_spend", F.raise_error("disk full").cast("double")),
            folder,
            AS_OF,
        )
    assert read_data_files(folder) == previous_files


def test_validation_preserves_all_lines_and_casts_accepted_lines(odd_lines, folder):
    accepted, quarantined = validate_lines(odd_lines, folder)
    passthrough_columns = [
        "line_id",
        "order_id",
        "email",
        "sku",
        "sku_name",
        "loaded_at",
    ]
    assert_same_rows(
        accepted.select(passthrough_columns).union(
            quarantined.select(passthrough_columns)
        ),
        odd_lines.select(passthrough_columns),
    )
    assert quarantined.drop("faults").exceptAll(odd_lines).isEmpty()
    assert accepted.dtypes[3:6] == [
        ("order_date", "date"),
        ("quantity", "decimal(12,3)"),
        ("price", "decimal(19,4)"),
    ]


def test_strict_validation_publishes_all_or_nothing(spark, odd_lines, folder):
    with pytest.raises(MalformedLinesError):
        validate_lines(odd_lines, folder, strict=True)
    assert not Path(folder).exists()
    incomplete_lines = make_sales_lines(spark, SAMPLE_SALE, (None, None, "", None, ""))
    assert validate_lines(incomplete_lines, folder, strict=True).accepted.count() == 2


def test_daily_job_accepts_ingested_exports(spark, folder, table):
    csv_lines = [
        "Qty,Unit Price,Email,Date,Order",
        '2,5,"a,b",06/01/2024 10:00,#1',
        "2,5,cut short",
    ]
    lines = create_local_dataframe(
        spark,
        [("a.csv", line_no, text) for line_no, text in enumerate(csv_lines, 1)],
        TEXT_LINES_SCHEMA,
    )
    accepted, quarantined = ingest_exports(lines, folder)
    assert_same_rows(quarantined, [("a.csv", 3, "bad_line", "2,5,cut short")])
    publish_daily(spark, accepted, f"{folder}/log", table, AS_OF)
    assert_same_rows(
        spark.table(table).select("email", "spend_30_days"), [("a,b", 10.0)]
    )


def test_crawl_maps_columns_by_header_infers_types_and_discovers_partitions(
    spark, folder, table
):
    files = {
        "Sales/day=2024-01-01/a.csv": [
            "Id,Unit Price,Sold,Paid",
            *(f"{n}.0,{n},01/02/2024,true" for n in range(40)),
        ],
        "Sales/day=2024-01-01/b.csv": [
            "Sold,Id,Unit Price,Id",
            "2024-01-03 10:30,#REF,2.5,x",
            "cut,short",
        ],
        "Sales/_staging/c.csv": ["Hidden", "1"],
        "notes/2023/d.csv": ["text,", "hello,"],
        "Towns.csv": ["Postcode", "01000", "75001", '"cut'],
        "unused/e.csv": ["Only Header"],
    }
    rows = [
        (path, line_no, text)
        for path, csv_lines in files.items()
        for line_no, text in enumerate(csv_lines, 1)
    ]
    for _ in range(2):
        columns = crawl(
            create_local_dataframe(spark, rows, TEXT_LINES_SCHEMA), folder, f"{table}_"
        )
    expected = [
        ("notes", 1, "text", "string", False, 1, 0),
        ("notes", 2, "column__2", "string", False, 0, 0),
        ("notes", 3, "partition_0", "bigint", True, 1, 0),
        ("sales", 1, "id", "bigint", False, 41, 1),
        ("sales", 2, "sold", "timestamp_ntz", False, 41, 0),
        ("sales", 3, "unit_price", "double", False, 41, 0),
        ("sales", 4, "id__4", "string", False, 1, 0),
        ("sales", 5, "paid", "boolean", False, 40, 0),
        ("sales", 6, "day", "date", True, 41, 0),
        ("towns", 1, "postcode", "string", False, 2, 0),
        ("unused", 1, "only_header", "string", False, 0, 0),
    ]
    assert_same_rows(columns, expected)
    catalog_columns = spark.catalog.listColumns(f"{table}_sales")
    catalog_schema = [
        (column.name, column.dataType, column.isPartition) for column in catalog_columns
    ]
    assert catalog_schema == [row[2:5] for row in expected[3:9]]
    second_file_rows = spark.table(f"{table}_sales").filter("paid IS NULL")
    assert_same_rows(
        second_file_rows,
        [(None, datetime(2024, 1, 3, 10, 30), 2.5, "x", None, date(2024, 1, 1))],
    )

    assert_same_rows(spark.table(f"{table}_towns"), [("01000",), ("75001",)])
    quarantined = spark.read.parquet(f"{folder}/quarantine")
    assert_same_rows(
        quarantined.select("reason"),
        [("broken_line",), ("stray_file",), ("wrong_field_count",)],
    )
    stored_count = sum(
        spark.table(f"{table}_{name}").count()
        for name in ("notes", "sales", "towns", "unused")
    )
    assert stored_count + quarantined.count() == len(rows) - len(files)
    type_mismatches = spark.read.parquet(f"{folder}/misfits").drop("table")
    assert_same_rows(type_mismatches, [("Sales/day=2024-01-01/b.csv", 2, "id", "#REF")])


def test_crawl_infers_archived_log_schema(spark, shop_dir):
    columns = (
        crawl_folder_schemas(spark, shop_dir)
        .filter("table_name = 'snapshots'")
        .orderBy("column_no")
        .collect()
    )
    expected_types = [
        field.dataType.simpleString().replace("int", "bigint")
        for field in build_log_schema()
    ]
    assert [column.data_type for column in columns] == [*expected_types, "date"]
    assert [column.column_name for column in columns if column.is_partition] == [
        "partition_date"
    ]
