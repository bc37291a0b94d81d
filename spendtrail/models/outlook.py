"""Predict whether existing customers will buy again after a cutoff date, and how much they will spend.

Both models are trained on features and labels from one period earlier, so all labels are known at the cutoff. Sales
lines after the cutoff are used only for evaluation.
"""

from datetime import date, timedelta
from math import nan
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.models.regression import Model, fit_model, with_prediction
from spendtrail.operators.ordering import row_number, with_running_aggregates

FEATURES = (
    "log1p(purchases)",
    "log1p(purchases_90)",
    "log1p(purchases_365)",
    "log1p(recency_days)",
    "log1p(tenure_days)",
    # Expected number of purchases since the customer was last active, at their historical purchase rate.
    "log1p(recency_days * greatest(purchases - 1, 0) / (tenure_days - recency_days + 30))",
)


class RepeatQuality(NamedTuple):
    """The area under the ROC curve, and the squared error relative to always predicting the base rate."""

    area_under_roc: float
    relative_squared_error: float


class SpendQuality(NamedTuple):
    """The predicted-to-actual spend ratio, and the actual spend of the top decile by prediction and by past spend."""

    predicted_to_actual: float
    top_tenth_by_prediction: float
    top_tenth_by_past_spend: float


def build_customer_features(days: DataFrame, cutoff: date, period: int) -> DataFrame:
    """Aggregate `daily_purchases` into features at `cutoff` and labels for the next `period` days, per existing customer."""
    with_days_ago = days.withColumn("ago", F.datediff(F.lit(cutoff), "day")).filter(
        F.col("ago") >= -period
    )
    customers = with_days_ago.groupBy("email").agg(
        F.expr("min(ago) FILTER (WHERE ago >= 0) AS recency_days"),
        F.expr("max(ago) AS tenure_days"),
        F.expr("count_if(bought AND ago >= 0) AS purchases"),
        F.expr("count_if(bought AND ago BETWEEN 0 AND 89) AS purchases_90"),
        F.expr("count_if(bought AND ago BETWEEN 0 AND 364) AS purchases_365"),
        F.expr("double(sum(if(ago >= 0, spend, 0))) AS past_spend"),
        F.expr("count_if(bought AND ago < 0) AS actual_purchases"),
        F.expr("double(sum(if(ago < 0, spend, 0))) AS actual_spend"),
    )
    return customers.filter("recency_days IS NOT NULL")


def _build_prior_period_features(
    days: DataFrame, cutoff: date, period: int
) -> DataFrame:
    return build_customer_features(days, cutoff - timedelta(period), period)


def fit_repeat_model(days: DataFrame, cutoff: date, period: int) -> Model:
    """Fit a logistic regression for whether a customer makes any purchase within `period` days."""
    return fit_model(
        _build_prior_period_features(days, cutoff, period),
        "binomial",
        FEATURES,
        "actual_purchases > 0",
    )


def predict_repeats(customers: DataFrame, model: Model) -> DataFrame:
    """Return the repeat purchase `probability` and actual outcome for each row of `build_customer_features`."""
    return with_prediction(customers, model, FEATURES).selectExpr(
        "email",
        "recency_days",
        "actual_purchases > 0 AS bought_again",
        "prediction AS probability",
    )


def evaluate_repeat_predictions(predictions: DataFrame) -> RepeatQuality:
    """Evaluate the output of `predict_repeats`. The metrics are NaN unless both classes are present."""
    scored = predictions.selectExpr("double(bought_again) AS label", "probability")
    relative_error = scored.selectExpr(
        "try_divide(avg(pow(probability - label, 2)), var_pop(label))"
    ).first()[0]
    if relative_error is None:
        return RepeatQuality(nan, nan)
    return RepeatQuality(
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(scored),
        relative_error,
    )


def fit_purchase_count_model(days: DataFrame, cutoff: date, period: int) -> Model:
    """Fit a Poisson regression for the number of purchase days within `period` days.

    Unlike spend, this count is bounded, so a few very large accounts cannot dominate the fit.
    """
    return fit_model(
        _build_prior_period_features(days, cutoff, period),
        "poisson",
        FEATURES,
        "actual_purchases",
    )


def predict_spend(customers: DataFrame, model: Model, period: int) -> DataFrame:
    """Predict spend as expected purchase days times spend per purchase day, smoothed with one typical purchase."""
    buyers = customers.filter("purchases > 0")
    typical_spend_df = buyers.selectExpr(
        "expm1(avg(log1p(greatest(past_spend, 0) / purchases)))"
    )
    typical_spend = typical_spend_df.first()[0] or 0.0
    spend_expr = f"least(prediction, {period}) * (greatest(past_spend, 0) + {typical_spend}) / (purchases + 1)"
    scored = with_prediction(customers, model, FEATURES)
    return scored.selectExpr(
        "email", "past_spend", "actual_spend", f"{spend_expr} AS predicted_spend"
    )


def evaluate_spend_predictions(predictions: DataFrame) -> SpendQuality:
    """Evaluate the output of `predict_spend`, excluding the largest account because it would dominate both metrics."""
    top_spender = predictions.selectExpr(
        "min(struct(-past_spend, email)).email"
    ).first()[0]
    eval_df = predictions.filter(F.col("email") != F.lit(top_spender))
    num_customers, spend_ratio = eval_df.selectExpr(
        "count(*)", "try_divide(sum(predicted_spend), sum(actual_spend))"
    ).first()
    rankings = eval_df.selectExpr(
        "email",
        "actual_spend",
        "stack(2, 'predicted', predicted_spend, 'past', past_spend) AS (ranking, score)",
    )
    ranked = with_running_aggregates(
        rankings, ["ranking"], [F.desc("score"), "email"], place=row_number()
    )
    top_decile_spend = dict(
        ranked.filter(F.col("place") <= num_customers // 10)
        .groupBy("ranking")
        .sum("actual_spend")
        .collect()
    )
    return SpendQuality(
        nan if spend_ratio is None else spend_ratio,
        top_decile_spend.get("predicted", 0.0),
        top_decile_spend.get("past", 0.0),
    )
