"""Estimate customer value with a Markov chain whose states are months since the last purchase."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.functions.dates import month_number
from spendtrail.functions.money import safe_divide, sum_where
from spendtrail.operators.ledger import monthly_spend
from spendtrail.operators.sales import get_dated_sales
from spendtrail.workspace import create_local_dataframe


def compute_recency_transitions(
    lines: DataFrame, as_of: date, max_idle: int
) -> DataFrame:
    """Compute the next month's purchase rate and mean revenue for each `months_idle` state, capped at `max_idle`.

    Each interval from one active month to the next, or to the end of the observation period, passes through states
    0, 1, 2 and so on. Intervals are aggregated by length first, which avoids generating a row per idle customer-month.
    """
    customer_window = Window.partitionBy("email").orderBy("month")
    end_month = F.coalesce(
        F.lead("month").over(customer_window),
        month_number(F.lit(as_of - timedelta(days=1))),
    )
    intervals = monthly_spend(get_dated_sales(lines, before=as_of)).select(
        (end_month - F.col("month")).alias("months"),
        F.lead("spend").over(customer_window).alias("next_spend"),
    )
    by_length = (
        intervals.filter("months > 0")
        .groupBy("months")
        .agg(
            F.count("*").alias("stretches"),
            F.count("next_spend").alias("purchases"),
            F.sum("next_spend").alias("spend"),
        )
    )
    states = by_length.withColumn(
        "last_state", F.least(by_length.months - 1, F.lit(max_idle))
    ).selectExpr("*", "explode(sequence(0, last_state)) AS months_idle")
    is_last = states.months_idle == states.last_state
    observations = F.sum(
        states.stretches
        * F.when(is_last, states.months - states.last_state).otherwise(1)
    )
    return states.groupBy("months_idle").agg(
        observations.alias("observations"),
        safe_divide(sum_where("purchases", is_last), observations).alias("buy_rate"),
        safe_divide(sum_where("spend", is_last), observations).alias("next_revenue"),
    )


def compute_recency_state_values(
    lines: DataFrame, as_of: date, max_idle: int = 12, discount: float = 0.99
) -> DataFrame:
    """Return `compute_recency_transitions` plus each state's `future_value`: expected revenue, discounted monthly."""
    states = compute_recency_transitions(lines, as_of, max_idle).collect()
    transition_matrix = np.zeros((max_idle + 1, max_idle + 1))
    revenue = np.zeros(max_idle + 1)
    for state in states:
        transition_matrix[state.months_idle, 0] += state.buy_rate
        transition_matrix[state.months_idle, min(state.months_idle + 1, max_idle)] += (
            1 - state.buy_rate
        )
        revenue[state.months_idle] = state.next_revenue
    values = np.linalg.solve(
        np.eye(max_idle + 1) - discount * transition_matrix, revenue
    )
    schema = "months_idle int, observations bigint, buy_rate double, next_revenue double, future_value double"
    return create_local_dataframe(
        lines.sparkSession,
        [(*state, values[state.months_idle]) for state in sorted(states)],
        schema,
    )
