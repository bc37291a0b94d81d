"""Test report estimates and samples against exact results, and cover edge cases."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from math import ceil

import pytest

from spendtrail.reports import queries
from spendtrail.reports.customers import assign_control_group
from spendtrail.reports.loads import detect_volume_anomalies
from spendtrail.reports.products import find_frequent_product_pairs
from spendtrail.reports.sketches import PERCENTILES, find_frequent_emails
from spendtrail.sql_text import load_sql
from tests.compare import assert_matches_sql, assert_same_rows, run_reference_sql
from tests.frames import get_physical_plan


@pytest.fixture(params=["shop_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT period, count(DISTINCT email), count(DISTINCT order_id)
        FROM (
            SELECT *, unnest([strftime(day, '%Y-%m-%d'), strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) AS period
            FROM ($customer_sales) WHERE day IS NOT NULL
        )
        GROUP BY period
    """
    exact = {period: counts for period, *counts in run_reference_sql(sql, data_dir)}
    estimates = {
        period: counts
        for _, period, *counts in queries.approx_active_customers(
            spark, data_dir
        ).collect()
    }
    assert estimates == {
        period: pytest.approx(counts, rel=0.05, abs=2)
        for period, counts in exact.items()
    }


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = "SELECT year(first_day), horizon_days, list(spend::DOUBLE) FROM ($horizon_values) WHERE mature GROUP BY ALL"
    exact = {
        (year, days): sorted(spends)
        for year, days, spends in run_reference_sql(sql, data_dir)
    }
    rows = queries.approx_horizon_spend_percentiles(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for year, days, customer_count, *estimates in rows:
        spends = exact[year, days]
        assert customer_count == len(spends) and estimates == sorted(estimates)
        for percentile, estimate in zip(PERCENTILES, estimates):
            assert (
                bisect_left(spends, estimate) / customer_count
                <= percentile / 100 + 0.005
            )
            assert (
                bisect_right(spends, estimate) / customer_count
                >= percentile / 100 - 0.005
            )


def test_finds_frequent_emails_when_cardinality_exceeds_sketch_capacity(
    spark, as_at_scale
):
    email_expr = """
        CASE
            WHEN id % 1000 = 1 THEN 'at the limit'
            WHEN id % 2100 = 2 THEN 'below half of it'
            WHEN id % 4 = 0 THEN ''
            ELSE string(id)
        END AS email
    """
    lines = (
        spark.range(0, 1_000_000, numPartitions=4)
        .selectExpr(email_expr)
        .union(spark.range(9_000).selectExpr("NULL"))
    )
    frequent_emails = find_frequent_emails(lines).collect()
    assert {row.total_rows for row in frequent_emails} == {1_000_000}
    assert {row.email: row.approx_rows for row in frequent_emails} == pytest.approx(
        {"": 250_000, "at the limit": 1_000}, abs=250
    )


@pytest.mark.parametrize("tenths", [0, 1, 3, 10])
def test_control_group_samples_exact_fraction_of_each_cohort(
    odd_lines, as_at_scale, tenths
):
    rows = assign_control_group(odd_lines, tenths / 10).collect()
    cohort_sizes = Counter(row.cohort for row in rows)
    control_sizes = Counter(row.cohort for row in rows if row.in_control)
    assert all(row.cohort_size == cohort_sizes[row.cohort] for row in rows)
    assert all(
        control_sizes[cohort] == ceil(size * tenths / 10)
        for cohort, size in cohort_sizes.items()
    )


def test_control_group_depends_on_seed_but_not_duplicates_or_partitioning(odd_lines):
    assignments = assign_control_group(odd_lines, seed=1).collect()
    assert_same_rows(
        assign_control_group(odd_lines.union(odd_lines).repartition(5), seed=1),
        assignments,
    )
    assert set(assign_control_group(odd_lines, seed=2).collect()) != set(assignments)


def test_control_group_is_not_biased_towards_repeat_customers(spark, shop_dir):
    in_control = {
        row.email: row.in_control
        for row in queries.sample_customers_by_cohort(spark, shop_dir).collect()
    }
    repeat_customers = run_reference_sql(
        "SELECT email FROM ($customer_sales) GROUP BY email HAVING count(DISTINCT day) > 1",
        shop_dir,
    )
    control_fraction = sum(in_control[email] for (email,) in repeat_customers) / len(
        repeat_customers
    )
    assert control_fraction == pytest.approx(
        sum(in_control.values()) / len(in_control), abs=0.02
    )


def test_product_pairs_match_reference_sql_when_baskets_are_split_into_blocks(
    odd_lines, odd_dir
):
    assert_matches_sql(
        find_frequent_product_pairs(odd_lines, shelf_size=3),
        load_sql("sku_pairs_bought_together"),
        odd_dir,
    )


def test_order_with_all_products_is_counted_without_pair_explosion(spark):
    product_count = 50_000
    lines = spark.range(product_count).selectExpr(
        "explode(array(-1, id div 2)) AS order_id",
        "string(id) AS sku",
        "'' AS email",
        "'' AS order_date",
        "1 AS quantity",
        "1 AS price",
    )
    assert_same_rows(
        find_frequent_product_pairs(lines).groupBy("pair_orders", "orders_a").count(),
        [(2, 2, product_count // 2)],
    )


def test_multiple_large_orders_keep_all_frequent_pairs_without_pair_explosion(spark):
    large_and_single_item_orders = spark.range(60_000).selectExpr(
        "explode(array(-1 - id % 3, id)) AS order_id", "id"
    )
    overlapping_lines = spark.range(3).selectExpr("-2 AS order_id", "3 * id")
    lines = large_and_single_item_orders.union(overlapping_lines).selectExpr(
        "order_id",
        "string(id) AS sku",
        "'' AS email",
        "'' AS order_date",
        "1 AS quantity",
        "1 AS price",
    )
    pairs = find_frequent_product_pairs(lines).select("sku_a", "sku_b", "pair_orders")
    assert_same_rows(pairs, [("0", "3", 2), ("0", "6", 2), ("3", "6", 2)])


def test_volume_anomalies_flag_missing_and_duplicate_loads_but_not_weekly_seasonality(
    spark,
):
    sales = spark.range(20 * 7 * 100).selectExpr(
        "'a' AS email",
        "id AS order_id",
        "DATE '2024-01-01' + int(id div 100) AS order_date",
        "1 quantity",
        "1 price",
    )
    baseline = sales.filter("weekday(order_date) < 6 OR order_id % 10 = 0")
    lines = baseline.filter("order_date <> '2024-04-02'").union(
        baseline.filter("order_date = '2024-04-11'")
    )
    volumes = detect_volume_anomalies(lines, date(2024, 5, 1))
    anomalies = volumes.filter("verdict IN ('too_few', 'too_many')")
    assert_same_rows(
        anomalies,
        [
            (date(2024, 4, 2), 0, 100, "too_few"),
            (date(2024, 4, 11), 200, 100, "too_many"),
        ],
    )
    days_without_history = volumes.filter("verdict = 'no_history'").select("order_day")
    assert_same_rows(
        days_without_history, [(date(2024, 1, day),) for day in range(1, 22)]
    )


def test_date_range_filter_is_pushed_down_and_dates_are_parsed_once(spark, shop_dir):
    recent_sales = queries.sku_sales_last_120_days(spark, shop_dir)
    assert (
        "GreaterThanOrEqual(order_date,2024-03-03), LessThan(order_date,2024-07-01)"
        in get_physical_plan(recent_sales, "formatted")
    )
    assert get_physical_plan(recent_sales).count("RLIKE(order_date") == 1
