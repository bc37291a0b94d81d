"""Predict a customer's 365-day spend from their first 30 days, eleven months before the actual value is known."""

from datetime import date
from math import nan
from typing import NamedTuple

from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.dates import is_mature
from spendtrail.models.regression import (
    Model,
    feature_vector,
    fit_model,
    with_prediction,
)
from spendtrail.operators.ledger import daily_purchases, with_age
from spendtrail.operators.sales import get_dated_sales

_EARLY_SPEND = "greatest(spend_30_days, 0)"
FEATURES = (
    _EARLY_SPEND,
    f"{_EARLY_SPEND} / (1 + repeat_days)",
    "repeat_days",
    "last_purchase_age",
)


class FirstYearQuality(NamedTuple):
    """Metrics comparing predicted and actual spend on the `test` split."""

    customers: int
    spearman: float
    predicted_to_actual: float


def build_first_month_examples(
    lines: DataFrame, as_of: date, train_before: date
) -> DataFrame:
    """Return first-month features and, if known, 365-day spend for customers with at least 30 days of history.

    `data_split` is `score` while a customer's first year is incomplete. Otherwise it is `train` if they were acquired
    before `train_before`, and `test` if not.
    """
    customers = (
        with_age(daily_purchases(get_dated_sales(lines)))
        .groupBy("email", "first_order_date")
        .agg(
            F.expr("double(sum(spend) FILTER (WHERE age <= 30)) AS spend_30_days"),
            F.expr("double(sum(spend) FILTER (WHERE age <= 365)) AS spend_365_days"),
            F.expr("count_if(bought AND age BETWEEN 1 AND 30) AS repeat_days"),
            F.expr("max(if(bought AND age <= 30, age, 0)) AS last_purchase_age"),
        )
    )
    has_full_year = is_mature("first_order_date", 365, as_of)
    split = (
        F.when(~has_full_year, "score")
        .when(customers.first_order_date < train_before, "train")
        .otherwise("test")
    )
    split_and_label = {
        "data_split": split,
        "spend_365_days": F.when(has_full_year, customers.spend_365_days),
    }
    return customers.filter(is_mature("first_order_date", 30, as_of)).withColumns(
        split_and_label
    )


def fit_first_year(examples: DataFrame) -> Model:
    """Fit a regression of spend in days 31 to 365 on the `train` split.

    Residuals are scaled by the customer's early spend plus the typical early spend, so a marketplace account that
    spends as much as thousands of shoppers has no more influence on the fit than one of them.
    """
    train = examples.filter("data_split = 'train'")
    typical_spend = (
        train.selectExpr(f"exp(avg(log1p({_EARLY_SPEND})))").first()[0] or 1.0
    )
    weight = f"pow(1 + {_EARLY_SPEND} / {typical_spend}, -2)"
    return fit_model(
        train, "gaussian", FEATURES, "spend_365_days - spend_30_days", weight
    )


def predict_first_year(examples: DataFrame, model: Model) -> DataFrame:
    """Return each customer's `predicted_spend`: actual 30-day spend plus the prediction for the rest of the year."""
    return with_prediction(examples, model, FEATURES).selectExpr(
        "email",
        "data_split",
        "spend_30_days",
        "spend_365_days",
        "spend_30_days + greatest(prediction, 0) AS predicted_spend",
    )


def evaluate_first_year(predictions: DataFrame) -> FirstYearQuality:
    """Compute Spearman correlation and the predicted-to-actual ratio on the `test` split; NaN with too few rows."""
    test = predictions.filter("data_split = 'test'")
    num_customers, spend_ratio = test.selectExpr(
        "count(*)", "try_divide(sum(predicted_spend), sum(spend_365_days))"
    ).first()
    pairs = test.select(feature_vector(["predicted_spend", "spend_365_days"]))
    spearman = (
        float(Correlation.corr(pairs, "features", "spearman").first()[0][0, 1])
        if num_customers > 1
        else nan
    )
    return FirstYearQuality(
        num_customers, spearman, nan if spend_ratio is None else spend_ratio
    )
