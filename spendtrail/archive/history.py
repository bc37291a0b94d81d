"""Track customer changes across snapshots.

Each date holds a full snapshot, so dates are compared rather than summed. An email has at most one row per date, so
the per-email windows and the list of dates are both bounded by the number of calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.archive.audit import MONEY_TOLERANCE
from spendtrail.archive.rows import VALUE_COLUMNS, latest_rows
from spendtrail.operators.as_of import as_of_join
from spendtrail.operators.ledger import daily_spend
from spendtrail.operators.sales import get_dated_sales
from spendtrail.workspace import checkpoint_dataframe


def _with_adjacent_snapshots(
    text_lines: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Pack each row's `value_cols` into the struct `now` and add columns describing the adjacent snapshots.

    `previous_date` and `next_date` are the adjacent snapshot dates in the archive. `before` holds the email's values in
    the previous snapshot, or null if it was absent. `stays` is true if the email is present in the next snapshot.
    """
    current_values = F.struct(*value_cols).alias("now")
    snapshots_df = checkpoint_dataframe(
        latest_rows(text_lines, value_cols).select(
            "email", "partition_date", current_values
        )
    )
    date_window = Window.orderBy("partition_date")
    dates_df = snapshots_df.select("partition_date").distinct()
    adjacent_dates_df = dates_df.withColumns(
        {
            "previous_date": F.lag("partition_date").over(date_window),
            "next_date": F.lead("partition_date").over(date_window),
        }
    )
    email_window = Window.partitionBy("email").orderBy("partition_date")
    return snapshots_df.join(
        F.broadcast(adjacent_dates_df), "partition_date"
    ).withColumns(
        {
            "before": F.when(
                F.lag("partition_date").over(email_window) == F.col("previous_date"),
                F.lag("now").over(email_window),
            ),
            "stays": F.coalesce(
                F.lead("partition_date").over(email_window) == F.col("next_date"),
                F.lit(False),
            ),
        }
    )


def build_change_feed(text_lines: DataFrame) -> DataFrame:
    """Return customers added, removed or changed (latest order date, order count or spend) since the prior snapshot."""
    timeline_df = _with_adjacent_snapshots(
        text_lines, ["latest_order_date", "lifetime_order_cnt", "lifetime_spend"]
    )
    transitions_df = timeline_df.selectExpr(
        "email",
        """
        stack(
            2,
            previous_date, partition_date, before, now,
            partition_date, if(stays, NULL, next_date), now, NULL
        ) AS (previous_date, partition_date, old, new)
        """,
    ).filter("previous_date IS NOT NULL AND partition_date IS NOT NULL")
    change_kind = f"""
        CASE
            WHEN old IS NULL THEN 'added'
            WHEN new IS NULL THEN 'removed'
            WHEN old.latest_order_date IS DISTINCT FROM new.latest_order_date
                OR old.lifetime_order_cnt IS DISTINCT FROM new.lifetime_order_cnt
                OR isnull(old.lifetime_spend) <> isnull(new.lifetime_spend)
                OR abs(old.lifetime_spend - new.lifetime_spend) > {MONEY_TOLERANCE}
            THEN 'changed'
        END
    """
    return transitions_df.selectExpr(
        "partition_date",
        "email",
        "previous_date",
        f"{change_kind} AS change_kind",
        "old.latest_order_date AS old_latest_date",
        "new.latest_order_date AS new_latest_date",
        "old.lifetime_order_cnt AS old_orders",
        "new.lifetime_order_cnt AS new_orders",
        "old.lifetime_spend AS old_spend",
        "new.lifetime_spend AS new_spend",
    ).filter("change_kind IS NOT NULL")


def build_scd2_history(text_lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive snapshots in which a customer was unchanged.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive), which is null for the current version.
    """
    email_window = Window.partitionBy("email").orderBy("partition_date")
    version = F.count_if(F.expr("before IS DISTINCT FROM now")).over(email_window)
    numbered_df = _with_adjacent_snapshots(text_lines, VALUE_COLUMNS).withColumn(
        "version", version
    )
    versions_df = numbered_df.groupBy("email", "version").agg(
        F.min("partition_date").alias("valid_from"),
        F.max_by("next_date", "partition_date").alias("valid_to"),
        F.count("*").cast("int").alias("snapshot_count"),
        *(F.expr(f"any_value(now.{name}) AS {name}") for name in VALUE_COLUMNS),
    )
    return versions_df.drop("version")


def value_trend(text_lines: DataFrame) -> DataFrame:
    """Compute customer count, activity and spend per snapshot. Averages exclude customers newer than the horizon."""
    value_cols = [
        "latest_order_date",
        "lifetime_spend",
        "lifetime_order_cnt",
        "spend_90_days",
        "spend_365_days",
    ]
    metrics = {
        "active_90": "count_if(datediff(partition_date, latest_order_date) BETWEEN 0 AND 89)",
        "repeat_customers": "count_if(lifetime_order_cnt >= 2)",
        "total_spend": "coalesce(sum(lifetime_spend), 0)",
        "avg_spend_90_days": "avg(spend_90_days)",
        "avg_spend_365_days": "avg(spend_365_days)",
    }
    by_date = latest_rows(text_lines, value_cols).groupBy("partition_date")
    totals_df = by_date.agg(
        F.count("*").alias("customers"),
        *(F.expr(sql).alias(name) for name, sql in metrics.items()),
    )
    customer_change = F.col("customers") - F.lag("customers").over(
        Window.orderBy("partition_date")
    )
    return totals_df.select(
        "partition_date",
        "customers",
        customer_change.alias("customer_change"),
        *metrics,
    )


def purchases_with_snapshot(sales_lines: DataFrame, text_lines: DataFrame) -> DataFrame:
    """As-of join each customer's daily revenue to their latest snapshot row strictly before that day."""
    snapshots_df = latest_rows(
        text_lines, ["lifetime_spend", "lifetime_order_cnt"]
    ).drop("file_path", "line_no")
    daily_df = daily_spend(get_dated_sales(sales_lines))
    return as_of_join(
        daily_df,
        snapshots_df,
        ["email"],
        F.date_sub("day", 1),
        F.col("partition_date"),
        "known",
    ).selectExpr(
        "email",
        "day AS order_day",
        "double(spend) AS revenue",
        "known.partition_date",
        "known.lifetime_spend AS outlet_spend",
        "known.lifetime_order_cnt AS outlet_orders",
    )
