"""Compute account outlier scores to detect resellers, shared addresses and return abuse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.operators.sales import customer_sales
from spendtrail.workspace import checkpoint_dataframe

# Maps each flag reason to the SQL expression for the metric behind it.
SIGNALS = {
    "frequent_orders": "log1p(orders_per_month)",
    "bulk_orders": "log1p(units_per_order)",
    "high_spend": "log1p(greatest(spend, 0))",
    "heavy_returns": "return_share * log1p(return_lines)",
}
VERDICTS = ("ordinary", "reseller", "shared_address", "return_abuse")
FLAG_THRESHOLD = 2.0
# Lower bound on the scaling denominator, so that a tiny deviation on a near-constant metric does not score as extreme.
_MIN_SPREAD = 0.25


def compute_account_features(lines: DataFrame) -> DataFrame:
    """Aggregate spend, order frequency, order size and returns per customer."""
    orders = (
        customer_sales(lines)
        .groupBy("email", "order_id")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("revenue").alias("spend"),
            F.expr("sum(greatest(units, 0)) AS bought"),
            F.expr("sum(greatest(-units, 0)) AS returned"),
            F.expr("count_if(units < 0) AS return_lines"),
        )
    )
    return orders.groupBy("email").agg(
        F.count("order_id").alias("order_count"),
        F.expr("double(sum(spend)) AS spend"),
        F.expr(
            "count(order_id) / (1 + coalesce(datediff(max(last_day), min(first_day)), 0) / 30) AS orders_per_month"
        ),
        F.expr("double(sum(bought)) / count(*) AS units_per_order"),
        F.sum("return_lines").alias("return_lines"),
        F.expr(
            "coalesce(try_divide(double(sum(returned)), greatest(sum(bought), sum(returned))), 0) AS return_share"
        ),
    )


def score_accounts(lines: DataFrame, flag_score: float = FLAG_THRESHOLD) -> DataFrame:
    """Return `compute_account_features` plus `score`, `flagged` and, for flagged accounts, the strongest `reason`.

    Each metric is scaled so that the median is 0 and the 99th percentile is 1; both are robust to outliers. The score
    is the Euclidean norm of an account's scaled excess over the median across all metrics.
    """
    features = checkpoint_dataframe(compute_account_features(lines))
    percentile_exprs = (
        f"percentile_approx({metric}, array(0.5, 0.99))" for metric in SIGNALS.values()
    )
    metric_percentiles = features.selectExpr(*percentile_exprs).first()
    excess = {}
    for (reason, metric), percentiles in zip(SIGNALS.items(), metric_percentiles):
        median, p99 = percentiles or (0.0, 0.0)
        excess[reason] = F.greatest(
            (F.expr(metric) - median) / max(p99 - median, _MIN_SPREAD), F.lit(0.0)
        )
    score = F.sqrt(sum(value * value for value in excess.values()))
    reasons = (
        F.struct(value.alias("excess"), F.lit(reason).alias("reason"))
        for reason, value in excess.items()
    )
    top_signal = F.greatest(*reasons)
    flagged = score >= flag_score
    return features.withColumns(
        {
            "score": score,
            "flagged": flagged,
            "reason": F.when(flagged, top_signal.reason),
        }
    )


def summarise_review_outcomes(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the number of reviewed `accounts`, the number `flagged` and the mean score for each staff `verdict`.

    Only each account's latest review with a valid verdict is used. Staff choose which accounts to review, so the
    results show how well the score separates the verdicts, not how prevalent each one is.
    """
    valid_reviews = reviews.filter(F.col("verdict").isin(*VERDICTS))
    latest_verdicts = valid_reviews.groupBy("email").agg(
        F.expr("max(struct(reviewed_at, review_id, verdict)).verdict AS verdict")
    )
    return (
        scored.join(latest_verdicts, "email")
        .groupBy("verdict")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if("flagged").alias("flagged"),
            F.avg("score").alias("mean_score"),
        )
    )
