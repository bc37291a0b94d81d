"""Classify named queries as exact or approximate, and test the approximate ones on empty input."""

import pytest

from spendtrail.registry import discover_queries

QUERIES = discover_queries()
# Estimates, samples, inferred schemas and trained models have their own tests.
APPROXIMATE_QUERIES = (
    "approx_active_customers",
    "approx_heavy_emails",
    "approx_horizon_spend_percentiles",
    "cluster_customers",
    "compare_flags_with_reviews",
    "crawl_folder_schemas",
    "fit_purchase_dropout_model",
    "flag_unusual_accounts",
    "forecast_customer_value",
    "forecast_daily_revenue",
    "forecast_purchase_days",
    "predict_first_year_spend",
    "predict_repeat_purchase",
    "recommend_next_skus",
    "sample_customers_by_cohort",
)
# Serving view names vary between runs; the streaming tests compare the remaining columns.
EXACT_QUERIES = [name for name in QUERIES if name not in (*APPROXIMATE_QUERIES,)]


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
