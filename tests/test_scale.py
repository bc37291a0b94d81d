"""Test per-task row counts on synthetic data with long histories or a hot key holding a third of the rows."""

from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F
from spendtrail.models.recommend import recommend
from spendtrail.operators import skew
from spendtrail.operators.customer_log import build_log
from spendtrail.plans.backfill import build_logs_for_run_dates
from spendtrail.plans.daily import publish_daily
from spendtrail.reports.activity import compute_weekly_sales
from spendtrail.session import session_settings
from spendtrail.sources.queries import customer_log_from_sql
from tests.compare import assert_same_rows
from tests.frames import (
    AS_OF,
    get_physical_plan,
    make_sales_lines,
    track_shuffle_read_rows,
    track_output_rows,
)


def sales(spark, customer_count: int, order_date: date):
    return spark.range(customer_count).selectExpr(
        "id AS line_id",
        "id AS order_id",
        "id || '@shop.test' AS email",
        f"'{order_date}' AS order_date",
        "1 AS quantity",
        "1 AS price",
        # The first line is loaded last, advancing event time past the notification times of all other lines.
        f"cast(DATE '{order_date}' + if(id = 0, 405, 400) AS timestamp_ntz) AS loaded_at",
    )


def test_hot_order_key_is_split_without_forcing_skew_join_optimization(
    spark, tmp_path, as_at_scale
):
    line_exprs = (
        "if(id % 3 = 0, 0, id div 4) AS l_orderkey",
        "id % 1000 AS l_partkey",
        "double(id % 977) AS l_quantity",
    )
    order_exprs = (
        "id AS o_orderkey",
        "id % 999 AS o_custkey",
        "DATE '1995-01-01' AS o_orderdate",
    )
    tables = {
        "lineitem": spark.range(120_000).selectExpr(*line_exprs),
        "orders": spark.range(30_000).selectExpr(*order_exprs),
        "customer": spark.range(999).selectExpr(
            "id AS c_custkey", "string(id) AS c_name"
        ),
        "part": spark.range(1000).selectExpr(
            "id AS p_partkey", "id / 7 AS p_retailprice"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    # Use Spark's defaults, with size thresholds scaled down to match the test data.
    scaled_defaults = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "64",
    }
    with session_settings(spark, scaled_defaults), track_shuffle_read_rows(
        spark
    ) as task_rows:
        assert len(customer_log_from_sql(spark, str(tmp_path)).collect()) == 999
    assert max(task_rows) < 12_000


def test_hot_customer_shuffle_read_does_not_grow_with_backfill_dates(
    spark, as_at_scale
):
    email = F.expr("if(line_id % 3 = 0, 'market@shop.test', string(line_id % 300))")
    order_date = F.expr("string(date_add(DATE '2024-01-01', int(line_id % 10)))")
    lines = sales(spark, 120_000, AS_OF).withColumns(
        {"email": email, "order_date": order_date}
    )
    max_task_rows = []
    for date_count in (1, 60):
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": "32"}
        ), track_shuffle_read_rows(spark) as task_rows:
            assert (
                len(
                    build_logs_for_run_dates(
                        lines, [AS_OF - timedelta(days) for days in range(date_count)]
                    ).collect()
                )
                == 201 * date_count
            )
        max_task_rows.append(max(task_rows))
    assert max_task_rows[0] == max_task_rows[1] < 12_000


def test_recommendations_avoid_exploding_successors_and_are_independent_of_block_size(
    spark,
):
    lines = spark.range(3_000).selectExpr(
        "string(id % 500) AS email", "string(pmod(hash(id), 40)) AS sku"
    )
    purchases = lines.groupBy("email", "sku").agg(F.count("*").alias("days"))
    catalog = spark.range(40).selectExpr("string(id) AS sku")
    baseline = recommend(purchases, catalog)
    assert "inline(successors" not in get_physical_plan(baseline)
    assert_same_rows(
        recommend(purchases, catalog, shelf_size=16, group_size=100), baseline
    )


def test_backfill_rows_per_task_stay_bounded_as_lines_and_dates_grow(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000)
    for customer_count, date_count in ((2_000, 4), (5_000, 8)):
        run_dates = [AS_OF - timedelta(days) for days in range(date_count)]
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": "4"}
        ), track_output_rows(spark) as task_rows:
            build_logs_for_run_dates(
                sales(spark, customer_count, date(2024, 1, 1)), run_dates
            ).write.parquet(f"{folder}/{date_count}")
        assert sum(task_rows) == customer_count * date_count and max(task_rows) < 1_500


def test_daily_job_shuffles_non_skewed_customers_once_and_splits_hot_key(
    spark, folder, table, as_at_scale
):
    email = F.expr("if(line_id % 3 = 0, 'market@shop.test', email)")
    lines = sales(spark, 18_000, date(2024, 1, 1)).withColumn("email", email)
    with track_shuffle_read_rows(spark) as task_rows:
        publish_daily(spark, lines, folder, table, AS_OF)
    assert sum(task_rows) < 12_000 + 2 * 6_000 + 500 and max(task_rows) < 3_000
    assert_same_rows(spark.table(table).drop("partition_date"), build_log(lines, AS_OF))


def test_non_skewed_customer_sums_are_exact_without_high_precision_decimals(spark):
    quantities = ("1", "-3", "0.001", "999999999.999", "-999999999.999", None)
    prices = (
        "0.0001",
        "19.99",
        "999.9999",
        "99999999.9999",
        "100000000",
        "999999999999999.9999",
    )
    rows = []
    for customer_id, (quantity, price) in enumerate(product(quantities, prices)):
        purchases = [
            ("2022-01-01", quantity, price),
            ("2022-02-15", quantity, price),
            ("2022-03-15", "0.001", "0.0003"),
        ]
        refunds = [("2022-04-15", quantity, f"-{price}"), (None, quantity, f"-{price}")]
        rows += [
            (f"{customer_id}@shop.test", str(index % 3), *line)
            for index, line in enumerate(purchases + refunds)
        ]
    lines = make_sales_lines(
        spark, *rows, ("undated@shop.test", None, None, "2", "1.5")
    )
    log = build_log(lines, AS_OF, find_hot=True)
    decimal_log = build_log(lines, AS_OF)
    assert log.dtypes == decimal_log.dtypes and sorted(log.collect()) == sorted(
        decimal_log.collect()
    )
    assert "sum(revenue" not in get_physical_plan(
        log
    ) and "sum(spend" not in get_physical_plan(log)


def test_daily_job_bounds_output_rows_per_task_to_limit_retry_cost(
    spark, folder, table, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000)
    with track_output_rows(spark) as task_rows:
        publish_daily(
            spark, sales(spark, 16_000, date(2024, 1, 1)), folder, table, AS_OF
        )
    assert sum(task_rows) == 16_000 and max(task_rows) < 1_500


@pytest.mark.parametrize("key_type", ["int", "long"])
def test_sparse_lookup_matches_regular_join(spark, as_at_scale, key_type):
    df = spark.range(300).selectExpr(
        "id", f"cast(nullif(id % 100, 0) AS {key_type}) AS key"
    )
    with skew.SkewAwareLookup(
        spark.range(0, 200, 7).selectExpr("id AS key", "-id AS found"),
        "key",
        sparse=True,
    ) as lookup:
        for how in ("left", "left_semi"):
            assert_same_rows(lookup.join_to(df, how), df.join(lookup.rows, "key", how))


def test_weekly_customer_counts_avoid_distinct_aggregation_and_handle_year_boundary(
    spark,
):
    order_date = F.expr("string(DATE '2022-12-30' + int(line_id))")
    weekly_sales = compute_weekly_sales(
        sales(spark, 5, AS_OF).withColumns(
            {"email": F.lit("a@shop.test"), "order_date": order_date}
        )
    )
    assert "distinct email" not in get_physical_plan(weekly_sales)
    expected = [("2022-52", 2, 1, 1), ("2023-00", 1, 1, 0), ("2023-01", 2, 1, 0)]
    assert_same_rows(
        weekly_sales.select("week", "order_count", "customers", "new_customers"),
        expected,
    )
