"""Tests for model accuracy on held-out data, computed independently of the metrics that the models report."""

import logging
from datetime import date
from math import exp, lgamma, log

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendtrail.models import dropout, first_year, outlook, queries, recommend, segments
from spendtrail.models.outliers import score_accounts
from spendtrail.sources.shop import order_lines, sku_catalog, get_table_path
from spendtrail.workspace import create_local_dataframe
from tests.compare import assert_same_rows, run_reference_sql
from tests.frames import make_sales_lines


@pytest.fixture
def reported(caplog):
    """Return a function that fetches the evaluation metrics most recently logged by a query."""
    caplog.set_level(logging.INFO, queries.logger.name)
    return lambda: [
        record for record in caplog.records if record.name == queries.logger.name
    ][-1].args[0]


def test_first_year_spend_rank_correlation_and_total_on_test_split(
    spark, shop_dir, reported
):
    predictions = queries.predict_first_year_spend(spark, shop_dir).toPandas()
    test_split = predictions[predictions.data_split == "test"]
    spearman = test_split.predicted_spend.rank().corr(test_split.spend_365_days.rank())
    total_ratio = test_split.predicted_spend.sum() / test_split.spend_365_days.sum()
    assert np.isfinite(predictions.predicted_spend).all()
    assert spearman >= 0.55 and 0.75 <= total_ratio <= 1.25
    assert tuple(reported()) == pytest.approx((len(test_split), spearman, total_ratio))


def test_repeat_purchase_model_meets_auc_and_brier_thresholds(
    spark, shop_dir, reported
):
    predictions = queries.predict_repeat_purchase(spark, shop_dir).toPandas()
    labels = predictions.bought_again
    probability = predictions.probability
    auc = (probability.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    relative_brier = ((probability - labels) ** 2).mean() / labels.var(ddof=0)
    assert probability.between(0, 1).all() and auc >= 0.8 and relative_brier <= 0.85
    assert tuple(reported()) == pytest.approx((auc, relative_brier), abs=1e-3)


def test_value_forecast_top_decile_beats_past_spend_baseline(spark, shop_dir, reported):
    predictions = queries.forecast_customer_value(spark, shop_dir).toPandas()
    trimmed = predictions.drop(predictions.past_spend.idxmax()).sort_values("email")
    total_ratio = trimmed.predicted_spend.sum() / trimmed.actual_spend.sum()
    top_spend = [
        trimmed.nlargest(len(trimmed) // 10, col).actual_spend.sum()
        for col in ("predicted_spend", "past_spend")
    ]
    assert (
        (predictions.predicted_spend >= 0).all()
        and 0.65 <= total_ratio <= 1.35
        and top_spend[0] > top_spend[1]
    )
    assert tuple(reported()) == pytest.approx((total_ratio, *top_spend))


def test_revenue_forecast_beats_seasonal_naive_baseline(spark, shop_dir, reported):
    forecast = queries.forecast_daily_revenue(spark, shop_dir).toPandas()
    sql = """
        SELECT coalesce(category, 'unknown'), isodow(day), sum(revenue)::DOUBLE
        FROM ($typed_sales) LEFT JOIN sku_catalog USING (sku)
        WHERE DATE '2024-06-02' - day BETWEEN 0 AND 6 GROUP BY ALL
    """
    last_week = {
        (category, weekday): revenue
        for category, weekday, revenue in run_reference_sql(sql, shop_dir)
    }
    baseline = [
        last_week.get((row.category, row.order_day.isoweekday()), 0)
        for row in forecast.itertuples()
    ]
    errors = [
        (forecast.actual_revenue - estimate).abs().sum()
        for estimate in (forecast.forecast_revenue, baseline)
    ]
    assert errors[0] < errors[1]
    assert list(reported()) == pytest.approx(errors)


def test_segments_are_compact_and_centroids_are_saved(spark, shop_dir, folder):
    customers = queries.cluster_customers(spark, shop_dir, model_dir=folder).toPandas()
    log_features = np.log1p(
        customers[["recency_days", "order_count", "spend"]].clip(lower=0)
    )
    z_scores = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = z_scores.groupby(customers.segment).mean()
    squared_distances = (
        (z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == list(range(5))
        and centroids.spend.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        squared_distances[customers.index, customers.segment].sum()
        <= 0.37 * z_scores.size
    )
    saved_centroids = (
        spark.read.parquet(f"{folder}/centres").orderBy("segment").toPandas()
    )
    assert list(saved_centroids.customers) == list(
        customers.segment.value_counts().sort_index()
    )
    assert list(saved_centroids.spend_z) == pytest.approx(list(centroids.spend))


def reference_log_likelihood(
    histories: list[tuple], r: float, alpha: float, a: float, b: float
) -> float:
    def log_beta(p: float, q: float) -> float:
        return lgamma(p) + lgamma(q) - lgamma(p + q)

    total = 0.0
    for x, t, tenure in histories:
        log_alive = log_beta(a, b + x) - (r + x) * log(alpha + tenure)
        log_churned = (
            log_beta(a + 1, b + x - 1) - (r + x) * log(alpha + t) if x else -np.inf
        )
        total += (
            lgamma(r + x)
            - lgamma(r)
            + r * log(alpha)
            - log_beta(a, b)
            + np.logaddexp(log_alive, log_churned)
        )
    return total / len(histories)


def test_dropout_model_maximizes_likelihood(spark, shop_dir, reported):
    rows = queries.fit_purchase_dropout_model(spark, shop_dir).collect()
    histories = [(row.repeat_days, row.last_age, row.tenure) for row in rows]
    (parameters,) = {(row.r, row.alpha, row.a, row.b) for row in rows}
    fitted_log_likelihood = reference_log_likelihood(histories, *parameters)
    assert reported().log_likelihood == pytest.approx(fitted_log_likelihood)
    perturbed = np.array(parameters) * np.exp(
        np.random.default_rng(0).normal(scale=0.02, size=(60, 4))
    )
    assert (
        max(reference_log_likelihood(histories, *point) for point in perturbed)
        < fitted_log_likelihood + 1e-6
    )


def test_alive_probability_is_numerically_stable_for_daily_buyers(spark):
    histories = [
        (0, 0, 500),
        (2, 30, 90),
        (1_000, 1_000, 1_001),
        (1_000, 1_000, 19_000),
    ]
    df = create_local_dataframe(
        spark, histories, "repeat_days int, last_age int, tenure int"
    )
    scored = dropout.with_alive_probability(df, dropout.Parameters(0.5, 10.0, 2.0, 0.5))
    dropout_odds = [
        0,
        2 / 1.5 * (100 / 40) ** 2.5,
        2 / 999.5 * exp(1000.5 * log(1011 / 1010)),
        np.inf,
    ]
    assert [row.p_alive for row in scored.collect()] == pytest.approx(
        [1 / (1 + odds) for odds in dropout_odds]
    )


@pytest.mark.parametrize("a", [0.3, 1.0, 2.5])
def test_expected_purchase_days_match_monte_carlo_simulation(spark, a):
    r = 0.6
    alpha = 25.0
    b = 3.0
    days = 90
    draws = 400_000
    histories = [(0, 0, 10), (3, 200, 260), (1_000, 1_000, 1_001)]
    df = create_local_dataframe(
        spark, histories, "repeat_days int, last_age int, tenure int"
    )
    rng = np.random.default_rng(0)
    for row in dropout.with_expected_purchases(
        df, dropout.Parameters(r, alpha, a, b), days
    ).collect():
        purchases_if_alive = rng.poisson(
            days * rng.gamma(r + row.repeat_days, 1 / (alpha + row.tenure), draws)
        )
        purchases_until_dropout = rng.geometric(
            rng.beta(a, b + row.repeat_days, draws).clip(1e-12)
        )
        simulated = (
            np.minimum(purchases_if_alive, purchases_until_dropout)
            .clip(max=days)
            .mean()
        )
        assert row.expected_days == pytest.approx(row.p_alive * simulated, rel=0.01)


def test_expected_purchase_days_beat_historical_rate_baseline(spark, shop_dir):
    forecast = queries.forecast_purchase_days(spark, shop_dir).toPandas()
    baseline = 180 * forecast.repeat_days / forecast.tenure
    errors = [
        ((estimate - forecast.actual_days) ** 2).sum()
        for estimate in (forecast.expected_days, baseline)
    ]
    assert errors[0] < errors[1] / 2
    assert 0.8 <= forecast.expected_days.sum() / forecast.actual_days.sum() <= 1.2


def test_recommendations_exclude_purchased_skus_and_beat_popularity_baseline(
    spark, shop_dir, reported
):
    recs = (
        queries.recommend_next_skus(spark, shop_dir)
        .toPandas()
        .sort_values("place")
        .groupby("email")
        .agg(list)
    )
    sql = """
        SELECT email, sku, min(day) < DATE '2024-01-01' FROM ($customer_sales) JOIN sku_catalog USING (sku)
        WHERE units > 0 AND day IS NOT NULL GROUP BY email, sku
    """
    purchases = pd.DataFrame(
        run_reference_sql(sql, shop_dir), columns=["email", "sku", "known"]
    )
    history, holdout = (
        purchases[purchases.known == known].groupby("email").sku.agg(set)
        for known in (True, False)
    )
    assert list(recs.index) == list(history.index) and all(
        ranks == [1, 2, 3, 4, 5] for ranks in recs.place
    )
    assert all(len(set(skus) - history[email]) == 5 for email, skus in recs.sku.items())

    bestsellers = (
        purchases[purchases.known]
        .groupby("sku")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    evaluated = history.index.intersection(holdout.index)
    hits = sum(bool(holdout[email] & set(recs.sku[email])) for email in evaluated)
    baseline_recs = {
        email: [sku for sku in bestsellers if sku not in history[email]]
        for email in evaluated
    }
    baseline_hits = sum(
        bool(holdout[email] & set(baseline_recs[email][:5])) for email in evaluated
    )
    assert hits >= 1.25 * baseline_hits
    assert tuple(reported()) == pytest.approx(
        (len(evaluated), hits / len(evaluated), baseline_hits / len(evaluated))
    )


def test_recommendations_are_independent_of_catalog_block_size(
    spark, odd_dir, odd_lines
):
    catalog = sku_catalog(spark, odd_dir)
    purchases = recommend.product_purchases(odd_lines, catalog, date(2024, 1, 1))
    expected = recommend.recommend(purchases, catalog).collect()
    assert_same_rows(recommend.recommend(purchases, catalog, shelf_size=3), expected)
    # The marketplace account has bought every product, so there is nothing left to recommend to it.
    assert "market@hub.test" not in {row.email for row in expected}


@pytest.mark.parametrize("shelf_size", [16, 512])
def test_random_walk_recommendations_match_numpy_reference(
    spark, as_at_scale, shelf_size
):
    rng = np.random.default_rng(1)
    days = np.zeros((1200, 90), int)
    for basket in days[1:]:
        items = rng.choice(88, rng.integers(1, 40), replace=False)
        basket[items] = rng.integers(1, 4, len(items))
    # The first customer's only product has no co-purchases, and nobody has bought the last product.
    days[0, 88] = 1
    bought = np.sign(days)
    buyers = bought.sum(axis=0)
    transitions = (
        bought.T
        @ (bought * (2**20 // bought.sum(axis=1, keepdims=True)))
        // np.maximum(buyers, 1)[:, None]
    )
    expected = [
        (f"{customer}@shop.test", rank, f"P{item:02}")
        for customer, scores in enumerate(np.where(bought, -1, days @ transitions))
        for rank, item in enumerate(np.lexsort((-buyers, -scores))[:5], 1)
    ]

    rows = [
        (f"{customer}@shop.test", f"P{item:02}", days[customer, item])
        for customer, item in np.argwhere(days)
    ]
    purchases = create_local_dataframe(
        spark, rows, "email string, sku string, days long"
    )
    catalog = create_local_dataframe(
        spark, [(f"P{item:02}",) for item in range(90)], "sku string"
    )
    actual = (
        recommend.recommend(purchases, catalog, shelf_size=shelf_size)
        .where("method = 'walk'")
        .drop("method")
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("module", "query"),
    [
        (dropout, queries.fit_purchase_dropout_model),
        (segments, queries.cluster_customers),
    ],
)
def test_fit_raises_when_not_converged(spark, shop_dir, monkeypatch, module, query):
    monkeypatch.setattr(module, "_MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not converged"):
        query(spark, shop_dir)


def test_accounts_reviewed_as_anomalous_score_higher_than_ordinary_accounts(
    spark, data_root
):
    rows = {
        row.verdict: row
        for row in queries.compare_flags_with_reviews(
            spark, f"{data_root}/sf0.1"
        ).collect()
    }
    reviewed_sql = """
        SELECT count(DISTINCT email) FROM account_reviews SEMI JOIN ($customer_sales) USING (email)
        WHERE verdict IN ('ordinary', 'reseller', 'shared_address', 'return_abuse')
    """
    assert [(sum(row.accounts for row in rows.values()),)] == run_reference_sql(
        reviewed_sql, f"{data_root}/sf0.1"
    )
    assert (
        len(rows) == 4
        and min(rows.values(), key=lambda row: row.mean_score).verdict == "ordinary"
    )


def test_outlier_accounts_are_flagged_with_reason(spark, shop_dir):
    # Inject three synthetic outlier accounts into the shop's order lines.
    outliers = [("shared", f"s{i}", "2024-03-01", "1", "0.1") for i in range(400)]
    outliers += [("reseller", "r", "2024-03-01", "5000", "0.01")]
    for month in range(1, 13):
        outliers += [
            ("returner", str(month), f"2023-{month:02}-01", units, "9")
            for units in ("1", "-1")
        ]
    lines = order_lines(spark, shop_dir).withColumn(
        "order_id", F.col("order_id").cast("string")
    )
    scored = score_accounts(
        lines.unionByName(make_sales_lines(spark, *outliers), allowMissingColumns=True)
    ).toPandas()
    reasons = scored.set_index("email").reason
    assert list(reasons[["shared", "reseller", "returner"]]) == [
        "frequent_orders",
        "bulk_orders",
        "heavy_returns",
    ]
    assert scored.flagged[scored.order_count.idxmax()] and scored.flagged.mean() < 0.02
    assert np.isfinite(scored.score).all()


@pytest.mark.parametrize(
    ("query", "module", "fit"),
    [
        (queries.predict_first_year_spend, first_year, "fit_first_year"),
        (queries.predict_repeat_purchase, outlook, "fit_repeat_model"),
    ],
)
def test_saved_model_scores_without_retraining(
    spark, odd_dir, folder, monkeypatch, query, module, fit
):
    expected = query(spark, odd_dir, model_dir=folder).collect()
    monkeypatch.delattr(module, fit)
    assert_same_rows(query(spark, odd_dir, model_dir=folder), expected)


@pytest.mark.parametrize(
    ("query", "first_hidden_day", "columns"),
    [
        (queries.predict_repeat_purchase, "2024-04-02", ["email", "probability"]),
        (queries.forecast_customer_value, "2024-01-01", ["email", "predicted_spend"]),
        (queries.forecast_purchase_days, "2024-01-01", ["email", "expected_days"]),
        (queries.recommend_next_skus, "2024-01-01", ["email", "place", "sku"]),
        (
            queries.forecast_daily_revenue,
            "2024-06-03",
            ["category", "order_day", "forecast_revenue"],
        ),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, odd_dir, odd_lines, folder, query, first_hidden_day, columns
):
    odd_lines.where(F.col("order_date") < first_hidden_day).write.parquet(
        get_table_path(folder, "order_lines")
    )
    sku_catalog(spark, odd_dir).write.parquet(get_table_path(folder, "sku_catalog"))
    assert_same_rows(
        query(spark, folder).select(columns), query(spark, odd_dir).select(columns)
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.predict_first_year_spend, "first_year_facts"),
        (queries.predict_repeat_purchase, "repeat_purchase_facts"),
        (queries.forecast_customer_value, "customer_value_facts"),
        (queries.forecast_daily_revenue, "daily_revenue_facts"),
        (queries.fit_purchase_dropout_model, "purchase_histories"),
    ],
)
def test_observed_columns_match_reference_sql(spark, odd_dir, query, statement):
    expected = run_reference_sql(f"${statement}", odd_dir)
    assert_same_rows(
        [row[: len(expected[0])] for row in query(spark, odd_dir).collect()], expected
    )
