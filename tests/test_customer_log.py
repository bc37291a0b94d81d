"""Tests for the customer log: hand-computed results, properties and query plan. All sales are synthetic."""

import re
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from spendtrail.operators.customer_log import build_log, sort_log, with_legacy_counts
from spendtrail.operators.ledger import build_daily_ledger
from spendtrail.operators.metrics import (
    horizon_metrics,
    lifetime_metrics,
    with_horizons,
)
from spendtrail.operators.queries import customer_log
from spendtrail.operators.sales import customer_sales
from spendtrail.operators.skew import get_salt_count
from spendtrail.schema import HORIZONS, build_log_schema
from spendtrail.workspace import create_local_dataframe
from tests.compare import assert_same_rows
from tests.frames import AS_OF, get_physical_plan, make_sales_lines

# The first customer orders 0, 30, 31, 90, 120, 150, 180, 365 and 366 days after their first purchase.
BOUNDARY_LINES = [
    ("a@shop.test", "A1", "2023-01-01", "2", "10.00"),
    ("a@shop.test", "A1", "2023-01-01", "1", "5.00"),
    ("a@shop.test", "A2", "2023-01-31", "1", "15.00"),
    ("a@shop.test", "A3", "2023-02-01", "1", "20.00"),
    ("a@shop.test", "A4", "2023-04-01", "1", "40.00"),
    ("a@shop.test", "A5", "2023-05-01", "1", "50.00"),
    ("a@shop.test", "A6", "2023-05-31", "1", "60.00"),
    ("a@shop.test", "A7", "2023-06-30", "1", "70.00"),
    ("a@shop.test", "A8", "2024-01-01", "1", "80.00"),
    ("a@shop.test", "A9", "2024-01-02", "1", "90.00"),
    ("b@shop.test", "B1", "2024-06-01", "3", "4.00"),
    ("c@shop.test", "C1", "2024-06-02", "0.5", "14.00"),
    ("d@shop.test", "D1", "2024-04-01", "1", "10.00"),
    ("d@shop.test", "D1", "2024-04-01", "1", "10.00"),
    ("d@shop.test", "D1", "2024-05-15", "1", "10.00"),
    ("d@shop.test", "D2", "2024-05-20", "-1", "10.00"),
    ("A@shop.test", "G1", "2024-07-05", "1", "0.00"),
    ("", "X1", "2023-01-01", "1", "99.00"),
]
INCOMPLETE_LINES = [
    (None, "N1", "2024-01-01", "1", "10.00"),
    ("e@shop.test", "E1", "2024-05-01", "1", None),
    ("f@shop.test", "F1", "2024-05-01", "1", "10.00"),
    ("f@shop.test", "F2", None, "1", "30.00"),
    ("g@shop.test", None, "2024-05-01", "1", "10.00"),
    ("h@shop.test", "H1", "2024-06-01T23:30:00-05:00", "1", "5.00"),
]
MALFORMED_LINE = ("i@shop.test", "I1", "not-a-date", "abc", "5.00")


def make_log_row(
    email: str, first_date: str | None, latest_date: str | None, *periods: tuple
) -> tuple:
    """Build an expected log row from (spend, orders) pairs for the lifetime and each mature horizon."""
    metrics = [
        value
        for spend, orders in periods
        for value in (float(spend), orders, spend / orders if orders else None)
    ]
    dates = [day and date.fromisoformat(day) for day in (first_date, latest_date)]
    return (email, *dates, *metrics, *[None] * (24 - len(metrics)))


def test_horizon_and_maturity_boundaries_are_inclusive(spark):
    horizon_totals = (40, 2), (60, 3), (100, 4), (150, 5), (210, 6), (280, 7), (360, 8)
    expected = [
        make_log_row("A@shop.test", "2024-07-05", "2024-07-05", (0, 1)),
        make_log_row(
            "a@shop.test", "2023-01-01", "2024-01-02", (450, 9), *horizon_totals
        ),
        make_log_row("b@shop.test", "2024-06-01", "2024-06-01", (12, 1), (12, 1)),
        make_log_row("c@shop.test", "2024-06-02", "2024-06-02", (7, 1)),
        make_log_row(
            "d@shop.test",
            "2024-04-01",
            "2024-05-20",
            (20, 2),
            (20, 1),
            (20, 2),
            (20, 2),
        ),
    ]
    log = sort_log(build_log(make_sales_lines(spark, *BOUNDARY_LINES), AS_OF))
    assert list(map(tuple, log.collect())) == expected
    assert log.schema.simpleString() == build_log_schema().simpleString()


def test_keeps_customers_with_missing_or_malformed_values(spark):
    expected = [
        make_log_row("e@shop.test", "2024-05-01", "2024-05-01", (0, 1), (0, 1), (0, 1)),
        make_log_row(
            "f@shop.test", "2024-05-01", "2024-05-01", (40, 2), (10, 1), (10, 1)
        ),
        make_log_row(
            "g@shop.test", "2024-05-01", "2024-05-01", (10, 0), (10, 0), (10, 0)
        ),
        make_log_row("h@shop.test", "2024-06-01", "2024-06-01", (5, 1), (5, 1)),
        make_log_row("i@shop.test", None, None, (0, 1)),
    ]
    assert_same_rows(
        build_log(make_sales_lines(spark, *INCOMPLETE_LINES, MALFORMED_LINE), AS_OF),
        expected,
    )


def test_strict_mode_only_fails_on_malformed_values(spark):
    assert (
        len(
            build_log(
                make_sales_lines(spark, *INCOMPLETE_LINES), AS_OF, strict=True
            ).collect()
        )
        == 4
    )
    with pytest.raises(SparkRuntimeException, match="Malformed value"):
        build_log(make_sales_lines(spark, MALFORMED_LINE), AS_OF, strict=True).collect()


def test_legacy_counts_do_not_change_average_order_value(spark):
    row = with_legacy_counts(
        build_log(make_sales_lines(spark, *BOUNDARY_LINES[:10]), AS_OF)
    ).first()
    assert (
        row.freq_90_days,
        row.freq_120_days,
        row.freq_365_days,
        row.aov_365_days,
    ) == (4, 3, 3, 45.0)


def test_sums_avoid_floating_point_cancellation(spark):
    amounts = [
        ("999999999", "999999999999999"),
        ("0.001", "0.0001"),
        ("-999999999", "999999999999999"),
    ]
    lines = make_sales_lines(
        spark,
        *(("a", str(i), "2024-01-01", *values) for i, values in enumerate(amounts)),
    )
    assert build_log(lines, AS_OF).first().lifetime_spend == 1e-7


def test_accepts_typed_input_columns(spark):
    schema = "email string, order_id int, order_date timestamp_ntz, quantity int, price double"
    lines = create_local_dataframe(
        spark, [("a@shop.test", 1, datetime(2024, 6, 1, 23, 30), 3, 0.1)], schema
    )
    expected = make_log_row(
        "a@shop.test", "2024-06-01", "2024-06-01", (0.3, 1), (0.3, 1)
    )
    assert tuple(build_log(lines, AS_OF).first()) == expected


@pytest.mark.parametrize("horizons", [(30, 30), (-1,), (1.5,)])
def test_rejects_invalid_horizons(spark, horizons):
    with pytest.raises(ValueError, match="Horizons"):
        build_log(make_sales_lines(spark), AS_OF, horizons)


def test_joined_lifetime_and_horizon_metrics_match_log(odd_lines):
    sales = customer_sales(odd_lines)
    joined = with_horizons(
        lifetime_metrics(sales),
        [horizon_metrics(sales, days, AS_OF) for days in HORIZONS],
    )
    assert_same_rows(joined, build_log(odd_lines, AS_OF))


def brute_force_log(sales: list[tuple]) -> list[tuple]:
    def aggregate(rows: list[tuple]) -> tuple:
        return sum(amount for *_, amount in rows), len(
            {order_id for _, order_id, *_ in rows if order_id}
        )

    log = []
    for email in {email for email, *_ in sales if email}:
        history = [sale for sale in sales if sale[0] == email]
        dates = sorted(day for _, _, day, _ in history if day)
        end_dates = [dates[0] + timedelta(horizon) for horizon in HORIZONS if dates]
        periods = [
            aggregate([sale for sale in history if sale[2] and sale[2] <= end])
            for end in end_dates
            if end <= AS_OF
        ]
        first_date, latest_date = (
            (str(dates[0]), str(dates[-1])) if dates else (None, None)
        )
        log.append(
            make_log_row(email, first_date, latest_date, aggregate(history), *periods)
        )
    return log


SALES_STRATEGY = st.tuples(
    st.sampled_from([None, "", "a", "A", "b"]),
    st.sampled_from([None, "1", "2", "3"]),
    st.none()
    | st.sampled_from([-1, 0, 29, 30, 60, 61, 180, 365, 395, 396]).map(
        lambda days: AS_OF - timedelta(days)
    ),
    st.integers(-5, 20),
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(sales=st.lists(SALES_STRATEGY, max_size=30), partitions=st.integers(1, 5))
def test_log_matches_brute_force_for_any_input_and_partitioning(
    spark, sales, partitions
):
    rows = [
        (email, order_id, day and str(day), "1", str(amount))
        for email, order_id, day, amount in sales
    ]
    assert_same_rows(
        build_log(make_sales_lines(spark, *rows).repartition(partitions), AS_OF),
        brute_force_log(sales),
    )


def test_plan_has_one_pruned_scan_and_no_join_or_expand(spark, shop_dir):
    log = customer_log(spark, shop_dir)
    plan = get_physical_plan(log)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 3)
    assert not re.search("Join|Expand|Python|SinglePartition", plan)
    formatted = get_physical_plan(log, "formatted")
    assert (
        "ReadSchema: struct<order_id:bigint,email:string,order_date:string,quantity:string,price:string>"
        in formatted
    )
    assert "Not(EqualTo(email,))" in formatted


def test_daily_ledger_size_is_bounded_for_hot_key(spark):
    order_date = "DATE '2024-01-01' + int(id % 5) AS order_date"
    columns = (
        "'hub' AS email",
        "id AS order_id",
        order_date,
        "1 AS quantity",
        "2 AS price",
    )
    lines = spark.range(100_000).selectExpr(*columns)
    ledger = build_daily_ledger(customer_sales(lines)).collect()
    assert len(ledger) <= 5 * get_salt_count(lines)
    assert sum(row.orders for row in ledger) == 100_000
