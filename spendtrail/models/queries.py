"""Entry points that run the models on a directory of shop tables and log their evaluation metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendtrail.models import (
    dropout,
    first_year,
    outliers,
    outlook,
    recency_chain,
    recommend,
    revenue,
    segments,
)
from spendtrail.models.regression import load_model, save_model
from spendtrail.operators.ledger import daily_purchases
from spendtrail.operators.metrics import recency_frequency_spend
from spendtrail.operators.sales import get_dated_sales
from spendtrail.sources.shop import RUN_DATE, order_lines, read_shop_table, sku_catalog
from spendtrail.workspace import (
    checkpoint_dataframe,
    save_table,
    create_scratch_folder,
    materialize_to_parquet,
)

logger = logging.getLogger(__name__)


def predict_first_year_spend(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    train_before: date = date(2023, 1, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each customer's 365-day spend from their first 30 days, reusing any model saved in `model_dir`."""
    model_dir = model_dir or create_scratch_folder(spark, "first_year_model")
    examples = checkpoint_dataframe(
        first_year.build_first_month_examples(
            order_lines(spark, data_dir), as_of, train_before
        )
    )
    model = load_model(spark, model_dir) or save_model(
        first_year.fit_first_year(examples), model_dir
    )
    predictions = first_year.predict_first_year(examples, model)
    logger.info("%s", first_year.evaluate_first_year(predictions))
    return predictions


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 4, 1),
    days: int = 90,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each customer's probability of buying within `days` days after `cutoff`.

    Reuses any model saved in `model_dir`.
    """
    model_dir = model_dir or create_scratch_folder(spark, "repeat_model")
    ledger = checkpoint_dataframe(
        daily_purchases(get_dated_sales(order_lines(spark, data_dir)))
    )
    model = load_model(spark, model_dir) or save_model(
        outlook.fit_repeat_model(ledger, cutoff, days), model_dir
    )
    predictions = checkpoint_dataframe(
        outlook.predict_repeats(
            outlook.build_customer_features(ledger, cutoff, days), model
        )
    )
    logger.info("%s", outlook.evaluate_repeat_predictions(predictions))
    return predictions


def forecast_customer_value(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2023, 12, 31),
    days: int = 180,
) -> DataFrame:
    """Forecast each existing customer's spend in the `days` days after `cutoff`, alongside past and actual spend."""
    ledger = checkpoint_dataframe(
        daily_purchases(get_dated_sales(order_lines(spark, data_dir)))
    )
    model = outlook.fit_purchase_count_model(ledger, cutoff, days)
    predictions = outlook.predict_spend(
        checkpoint_dataframe(outlook.build_customer_features(ledger, cutoff, days)),
        model,
        days,
    )
    logger.info("%s", outlook.evaluate_spend_predictions(predictions))
    return predictions


def cluster_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Cluster customers into five RFM segments and write the segment sizes and centroids to `model_dir`."""
    segmented = segments.segment_customers(
        recency_frequency_spend(order_lines(spark, data_dir), as_of)
    )
    save_table(
        segments.compute_segment_centroids(segmented),
        f"{model_dir or create_scratch_folder(spark, 'segments')}/centres",
    )
    return segmented.drop(*segments.COORDINATES)


def fit_purchase_dropout_model(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Fit a BG/NBD model to all customers and return each customer's probability of still being active."""
    histories = checkpoint_dataframe(
        dropout.purchase_histories(order_lines(spark, data_dir), as_of)
    )
    fit_result = dropout.fit_dropout_model(histories)
    logger.info("%s", fit_result)
    return dropout.with_alive_probability(histories, fit_result.parameters)


def forecast_purchase_days(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 1, 1), days: int = 180
) -> DataFrame:
    """Return each customer's expected (BG/NBD) and actual number of purchase days in the `days` days from `as_of`."""
    lines = order_lines(spark, data_dir)
    histories = checkpoint_dataframe(dropout.purchase_histories(lines, as_of))
    fit_result = dropout.fit_dropout_model(histories)
    logger.info("%s", fit_result)
    expected = dropout.with_expected_purchases(histories, fit_result.parameters, days)
    return expected.join(
        dropout.count_holdout_purchase_days(lines, as_of, days), "email", "left"
    ).fillna({"actual_days": 0})


def recency_chain_value(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return a customer's expected discounted future revenue by months since their last purchase."""
    return recency_chain.compute_recency_state_values(
        order_lines(spark, data_dir), as_of
    )


def recommend_next_skus(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Recommend five products per customer that similar customers bought before `cutoff` but the customer did not."""
    catalog = sku_catalog(spark, data_dir)
    purchases = materialize_to_parquet(
        recommend.product_purchases(order_lines(spark, data_dir), catalog, cutoff),
        "purchases",
    )
    recommendations = materialize_to_parquet(
        recommend.recommend(purchases, catalog), "recommendations"
    )
    logger.info("%s", recommend.compute_hit_rates(recommendations, purchases))
    return recommendations.filter("method = 'walk'").drop("method")


def forecast_daily_revenue(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 6, 2)
) -> DataFrame:
    """Return forecast and actual daily revenue per product category for the four weeks after `cutoff`."""
    forecast = revenue.forecast_revenue(
        order_lines(spark, data_dir), sku_catalog(spark, data_dir), cutoff
    )
    logger.info("%s", revenue.compute_forecast_errors(forecast))
    return forecast.drop("last_week_revenue")


def flag_unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase features and anomaly score, with a reason for accounts flagged for review."""
    return outliers.score_accounts(order_lines(spark, data_dir))


def compare_flags_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise anomaly scores and flags by staff review outcome: ordinary, reseller, shared or return abuse."""
    reviews = read_shop_table(spark, data_dir, "account_reviews")
    return outliers.summarise_review_outcomes(
        flag_unusual_accounts(spark, data_dir), reviews
    )
