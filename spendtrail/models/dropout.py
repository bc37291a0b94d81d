"""The BG/NBD model of repeat purchases and unobserved dropout (Fader, Hardie and Lee, 2005), with time in days.

A customer with x repeat purchase days, the last at age t, who has been observed for T days has the log-likelihood

    sum over j < x of ln((r + j) (b + j) / (a + b + j))  +  r ln alpha - (r + x) ln(alpha + T)  +  ln(1 + exp(z))

where z = ln(a / (b + x - 1)) + (r + x) ln((alpha + T) / (alpha + t)) is the log-odds of having dropped out, and the
last term is omitted for x = 0. The first term needs only the histogram of x, whose size is bounded by the number of
days observed. Spark sums the other terms and their first and second derivatives, so each Newton step is a single
aggregation over all customers.
"""

from collections.abc import Callable
from datetime import date, timedelta
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.operators.sales import purchase_days
from spendtrail.workspace import checkpoint_dataframe

# The fit has converged when a Newton step's predicted gain in mean log-likelihood falls below this tolerance.
_GAIN_TOLERANCE = 1e-6
_MAX_PASSES = 200
_HESSIAN_INDICES = list(combinations_with_replacement(range(4), 2))


class Parameters(NamedTuple):
    """Across customers, purchase rates follow Gamma(r, alpha) and post-purchase dropout probabilities Beta(a, b)."""

    r: float
    alpha: float
    a: float
    b: float


class Fit(NamedTuple):
    """The fitted parameters with their mean log-likelihood per customer."""

    parameters: Parameters
    log_likelihood: float


class _TaylorExpansion(NamedTuple):
    """A function's value, gradient and Hessian at one point."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def purchase_histories(lines: DataFrame, as_of: date) -> DataFrame:
    """Return `repeat_days` (x), `last_age` (t) and `tenure` (T) for each customer with a purchase before `as_of`."""
    first_day = F.min("day")
    return (
        purchase_days(lines, as_of)
        .groupBy("email")
        .agg(
            (F.count("*") - 1).cast("int").alias("repeat_days"),
            F.datediff(F.max("day"), first_day).alias("last_age"),
            F.datediff(F.lit(as_of), first_day).alias("tenure"),
        )
    )


def count_holdout_purchase_days(lines: DataFrame, since: date, days: int) -> DataFrame:
    """Count purchase days (`actual_days`) per customer in the `days` days from `since`, omitting those with none."""
    holdout = purchase_days(lines, since + timedelta(days)).where(F.col("day") >= since)
    return holdout.groupBy("email").agg(F.count("*").cast("int").alias("actual_days"))


def _with_log_odds(histories: DataFrame, parameters: Parameters) -> DataFrame:
    """Add the parameters as columns, plus the dropout log-odds `z`, which is null for x = 0."""
    z = "ln(a / (b + (repeat_days - 1))) + (r + repeat_days) * log1p((tenure - last_age) / (alpha + last_age))"
    constants = (
        f"{value!r}D AS {name}" for name, value in parameters._asdict().items()
    )
    return histories.selectExpr("*", *constants).selectExpr(
        "*", f"if(repeat_days > 0, {z}, NULL) AS z"
    )


def with_alive_probability(histories: DataFrame, parameters: Parameters) -> DataFrame:
    """Add the parameters as columns, plus `p_alive`, the probability that the customer has not dropped out."""
    p_alive = F.expr("coalesce(1 / (1 + exp(z)), 1)")
    return (
        _with_log_odds(histories, parameters).withColumn("p_alive", p_alive).drop("z")
    )


def with_expected_purchases(
    histories: DataFrame, parameters: Parameters, days: int
) -> DataFrame:
    """Add `p_alive` and `expected_days`, the expected number of purchase days in the next `days` days.

    For an active customer, the probability of a k-th purchase is the negative binomial probability of at least k
    purchases times the probability of not dropping out after any earlier one. Unlike the closed form, the sum over k
    has no pole at a = 1.
    """
    r, alpha, a, b = parameters

    @F.pandas_udf("double")
    def expected_if_alive(repeat_days: pd.Series, tenure: pd.Series) -> pd.Series:
        x = repeat_days.to_numpy()
        future_share = days / (alpha + tenure.to_numpy() + days)
        pmf = (1 - future_share) ** (r + x)
        tail_prob = np.ones(len(x))
        survival_prob = np.ones(len(x))
        total = np.zeros(len(x))
        for k in range(days):
            tail_prob -= pmf
            total += np.maximum(tail_prob, 0) * survival_prob
            pmf *= future_share * (r + x + k) / (k + 1)
            survival_prob *= (b + x + k) / (a + b + x + k)
        return pd.Series(total)

    scored = with_alive_probability(histories, parameters).drop(*Parameters._fields)
    return scored.withColumn(
        "expected_days", scored.p_alive * expected_if_alive("repeat_days", "tenure")
    )


def fit_dropout_model(histories: DataFrame) -> Fit:
    """Fit the BG/NBD parameters to the output of `purchase_histories` by maximum likelihood."""
    history_counts = checkpoint_dataframe(
        histories.groupBy("repeat_days", "last_age", "tenure").agg(
            F.count("*").alias("customers")
        )
    )
    repeat_histogram = dict(
        history_counts.groupBy("repeat_days").sum("customers").collect()
    )
    initial_parameters = Parameters(r=0.5, alpha=30.0, a=1.0, b=3.0)
    if not repeat_histogram:
        return Fit(initial_parameters, float("nan"))
    num_customers = sum(repeat_histogram.values())
    tail_counts = num_customers - np.cumsum(
        [repeat_histogram.get(x, 0) for x in range(max(repeat_histogram))]
    )

    def mean_log_likelihood(log_parameters: np.ndarray) -> _TaylorExpansion:
        """Evaluate the objective and its derivatives in log-parameter space, which keeps the parameters positive."""
        values = np.exp(log_parameters)
        parameters = Parameters(*values.tolist())
        parts = zip(
            _count_terms(tail_counts, parameters),
            _timing_terms(history_counts, parameters),
        )
        value, gradient, hessian = (
            (counts + timing) / num_customers for counts, timing in parts
        )
        return _TaylorExpansion(
            value,
            gradient * values,
            hessian * np.outer(values, values) + np.diag(gradient * values),
        )

    optimum, value = _maximise(mean_log_likelihood, np.log(initial_parameters))
    return Fit(Parameters(*np.exp(optimum).tolist()), float(value))


def _count_terms(tail_counts: np.ndarray, parameters: Parameters) -> _TaylorExpansion:
    """Sum the j < x terms over all customers, where `tail_counts[j]` is the number of customers with x > j."""
    r, _, a, b = parameters
    j = np.arange(len(tail_counts))
    value = 0.0
    gradient = np.zeros(4)
    hessian = np.zeros((4, 4))
    for sign, base, direction in (
        (1, r, (1, 0, 0, 0)),
        (1, b, (0, 0, 0, 1)),
        (-1, a + b, (0, 0, 1, 1)),
    ):
        weights = sign * tail_counts
        value += weights @ np.log(base + j)
        gradient += np.multiply(weights @ (base + j) ** -1, direction)
        hessian -= weights @ (base + j) ** -2 * np.outer(direction, direction)
    return _TaylorExpansion(value, gradient, hessian)


def _timing_terms(
    history_counts: DataFrame, parameters: Parameters
) -> _TaylorExpansion:
    """Sum the terms that depend on t and T over all customers in one Spark aggregation."""
    df = _with_log_odds(history_counts, parameters).selectExpr(
        "*",
        "coalesce(1 / (1 + exp(-z)), 0) AS gone",
        "r + repeat_days AS shape",
        "1 / (alpha + tenure) AS per_tenure",
        "1 / (alpha + last_age) AS per_age",
        "1 / (b + greatest(repeat_days - 1, 0)) AS per_b",
    )
    base = "-r * log1p(tenure / alpha) + repeat_days * ln(per_tenure)"
    # Numerically stable softplus, ln(1 + exp(z)); the naive form overflows for daily buyers.
    value = f"{base} + coalesce(greatest(z, 0) + log1p(exp(-abs(z))), 0)"
    # Derivatives of r ln alpha - (r + x) ln(alpha + T) and of z with respect to (r, alpha, a, b). Omitted ones are 0.
    base_gradient = (
        "-log1p(tenure / alpha)",
        "r / alpha - shape * per_tenure",
        "0",
        "0",
    )
    base_hessian = {
        (0, 1): "1 / alpha - per_tenure",
        (1, 1): "shape * pow(per_tenure, 2) - r / pow(alpha, 2)",
    }
    z_gradient = (
        "ln(per_age / per_tenure)",
        "shape * (per_tenure - per_age)",
        "1 / a",
        "-per_b",
    )
    z_hessian = {
        (0, 1): "per_tenure - per_age",
        (1, 1): "shape * (pow(per_age, 2) - pow(per_tenure, 2))",
        (2, 2): "-pow(a, -2)",
        (3, 3): "pow(per_b, 2)",
    }
    gradient_exprs = [
        f"{base_gradient[i]} + gone * ({z_gradient[i]})" for i in range(4)
    ]
    hessian_exprs = [
        f"{base_hessian.get((i, k), 0)} + gone * ({z_hessian.get((i, k), 0)})"
        f" + gone * (1 - gone) * ({z_gradient[i]}) * ({z_gradient[k]})"
        for i, k in _HESSIAN_INDICES
    ]
    total, *sums = df.selectExpr(
        *(
            f"sum(customers * ({term}))"
            for term in (value, *gradient_exprs, *hessian_exprs)
        )
    ).first()
    hessian = np.zeros((4, 4))
    for (i, k), entry in zip(_HESSIAN_INDICES, sums[4:]):
        hessian[i, k] = hessian[k, i] = entry
    return _TaylorExpansion(total, np.array(sums[:4]), hessian)


def _maximise(
    objective: Callable[[np.ndarray], _TaylorExpansion], point: np.ndarray
) -> tuple[np.ndarray, float]:
    """Maximise `objective` by trust-region Newton steps. Absolute eigenvalues ensure ascent where it is not concave."""
    current, trust_radius = objective(point), 1.0
    for _ in range(_MAX_PASSES):
        eigenvalues, eigenvectors = np.linalg.eigh(current.hessian)
        step = eigenvectors @ (
            eigenvectors.T @ current.gradient / np.maximum(np.abs(eigenvalues), 1e-9)
        )
        step *= trust_radius / max(trust_radius, np.abs(step).max())
        if current.gradient @ step < _GAIN_TOLERANCE:
            return point, current.value
        candidate = objective(point + step)
        if candidate.value > current.value:
            point = point + step
            current = candidate
            trust_radius = min(2 * trust_radius, 2.0)
        else:
            trust_radius = np.abs(step).max() / 4
    raise RuntimeError(
        f"The dropout model has not converged after {_MAX_PASSES} passes"
    )
