"""Validate archived snapshots against the customer log's data quality rules and reconcile them with source sales."""

from collections.abc import Iterable
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.archive.rows import (
    LOG_COLUMNS,
    archive_lines,
    is_snapshot_row,
    latest_rows,
    lines_of_date,
    typed_columns,
)
from spendtrail.operators.metrics import lifetime_totals
from spendtrail.operators.sales import get_dated_sales
from spendtrail.schema import HORIZONS, LIFETIME, horizon_names

# The legacy writer summed floats, so amounts within this tolerance are treated as equal.
MONEY_TOLERANCE = 0.001


def _join_with_or(conditions: Iterable[str]) -> str:
    return " OR ".join(f"({condition})" for condition in conditions)


def _violation_conditions() -> dict[str, str]:
    """Map each data quality rule to a SQL predicate that is true for rows that violate it."""
    horizon_cols = [horizon_names(days) for days in HORIZONS]
    return {
        "no_email": "email IS NULL",
        "dates_reversed": "first_order_date > latest_order_date",
        "wrong_maturity": _join_with_or(
            f"({cols.spend} IS NOT NULL) <> (datediff(partition_date, first_order_date) + 1 >= {days})"
            for days, cols in zip(HORIZONS, horizon_cols)
        ),
        "falling_counts": _join_with_or(
            f"{longer.orders} < {shorter.orders}"
            for shorter, longer in pairwise(horizon_cols)
        ),
        "wrong_aov": _join_with_or(
            f"abs({cols.aov} * {cols.orders} - {cols.spend}) > {MONEY_TOLERANCE}"
            for cols in (LIFETIME, *horizon_cols)
        ),
    }


def audit_snapshots(text_lines: DataFrame) -> DataFrame:
    """Count parsed rows, malformed lines, duplicate emails and violations of each rule per snapshot date."""
    violations = _violation_conditions()
    lines_df = archive_lines(text_lines).filter("partition_date IS NOT NULL")
    parsed_df = lines_df.select(
        "partition_date",
        "line_no",
        is_snapshot_row().alias("typed"),
        *typed_columns(LOG_COLUMNS),
    )
    email_counts_df = parsed_df.groupBy("partition_date", "email").agg(
        F.count_if("typed").alias("typed_rows"),
        F.expr("count_if(line_no > 1 AND NOT typed) AS bad_lines"),
        *(
            F.expr(f"count_if(typed AND ({condition})) AS {name}")
            for name, condition in violations.items()
        ),
    )
    return email_counts_df.groupBy("partition_date").agg(
        F.sum("typed_rows").alias("typed_rows"),
        F.sum("bad_lines").alias("bad_lines"),
        F.expr("count_if(email IS NOT NULL AND typed_rows > 1) AS repeated_emails"),
        *(F.sum(name).alias(name) for name in violations),
    )


def reconcile_snapshot(
    text_lines: DataFrame, sales_lines: DataFrame, partition_date: date
) -> DataFrame:
    """Return customers whose lifetime metrics in a snapshot differ from those rebuilt from sales through its date."""
    value_cols = ["first_order_date", LIFETIME.spend, LIFETIME.orders]
    archived_df = latest_rows(
        lines_of_date(text_lines, partition_date), value_cols
    ).select("email", *value_cols, F.lit(True))
    archived_df = archived_df.toDF(
        "email", "archived_first_date", "archived_spend", "archived_orders", "archived"
    )
    rebuilt_df = lifetime_totals(
        get_dated_sales(sales_lines, before=partition_date + timedelta(days=1))
    ).selectExpr(
        "email",
        "first_order_date AS rebuilt_first_date",
        "double(spend) AS rebuilt_spend",
        "int(orders) AS rebuilt_orders",
    )
    verdict_sql = f"""
        CASE
            WHEN rebuilt_spend IS NULL THEN 'only_archived'
            WHEN archived IS NULL THEN 'only_rebuilt'
            WHEN (
                archived_first_date = rebuilt_first_date
                AND archived_orders = rebuilt_orders
                AND abs(archived_spend - rebuilt_spend) <= {MONEY_TOLERANCE}
            ) IS NOT TRUE THEN 'differs'
        END
    """
    compared_df = archived_df.join(rebuilt_df, "email", "full").withColumn(
        "verdict", F.expr(verdict_sql)
    )
    metric_cols = (
        f"{side}_{metric}"
        for metric in ("first_date", "spend", "orders")
        for side in ("archived", "rebuilt")
    )
    return compared_df.filter("verdict IS NOT NULL").select(
        "email", "verdict", *metric_cols
    )
