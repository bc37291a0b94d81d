"""Reports on customer activity, retention and churn over time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.functions.dates import month_label, week_start, year_week
from spendtrail.functions.money import sum_where
from spendtrail.operators.ledger import daily_spend, monthly_spend
from spendtrail.operators.rolling import (
    rolling_distinct_count,
    window_boundary_aggregates,
)
from spendtrail.operators.sales import get_dated_sales, purchase_days, sales_between

GROWTH_STATES = ("new", "retained", "reactivated", "lapsed")


def compute_weekly_sales(lines: DataFrame) -> DataFrame:
    """Compute weekly revenue, orders and customers, with revenue split into first-day, returning and anonymous."""
    sales = sales_between(lines).withColumn("email", F.expr("nullif(email, '')"))
    week_start_date = week_start("day")
    weekly_orders = sales.groupBy(week_start_date.alias("start")).agg(
        F.count_distinct("order_id").alias("order_count")
    )

    # Count each customer on their first active day of the week to avoid a per-task hash table of customer-week pairs.
    customer_days = daily_spend(sales).withColumn(
        "previous", F.lag("day").over(Window.partitionBy("email").orderBy("day"))
    )
    is_identified = F.isnotnull("email")
    is_first_day = is_identified & F.isnull("previous")
    revenue_segments = {
        "first_day_revenue": is_first_day,
        "returning_revenue": is_identified & ~is_first_day,
        "anonymous_revenue": ~is_identified,
    }
    weekly_totals = customer_days.groupBy(week_start_date.alias("start")).agg(
        F.sum("spend").cast("double").alias("revenue"),
        F.count_if(
            is_first_day | (is_identified & (F.col("previous") < week_start_date))
        ).alias("customers"),
        F.count_if(is_first_day).alias("new_customers"),
        *(
            sum_where("spend", condition).cast("double").alias(name)
            for name, condition in revenue_segments.items()
        ),
    )
    week = year_week("start").alias("week")
    return weekly_totals.join(weekly_orders, "start").select(
        week, "revenue", "order_count", "customers", "new_customers", *revenue_segments
    )


def compute_growth_accounting(lines: DataFrame) -> DataFrame:
    """Compute monthly customers and revenue by state: new, retained, reactivated or lapsed since the previous month."""
    customer_window = Window.partitionBy("email").orderBy("month")
    customer_months = monthly_spend(get_dated_sales(lines)).withColumns(
        {
            "previous": F.lag("month").over(customer_window),
            "following": F.lead("month").over(customer_window),
        }
    )
    states = customer_months.selectExpr(
        "spend",
        """
        stack(
            2,
            month, if(previous IS NULL, 'new', if(previous = month - 1, 'retained', 'reactivated')),
            month + 1, if(following <=> month + 1, NULL, 'lapsed')
        ) AS (month, state)
        """,
    ).filter("state IS NOT NULL")
    aggregates = [
        F.count_if(states.state == state).alias(f"{state}_customers")
        for state in GROWTH_STATES
    ]
    for state in GROWTH_STATES:
        aggregates.append(
            sum_where("spend", states.state == state)
            .cast("double")
            .alias(f"{state}_revenue")
        )
    totals = states.groupBy("month").agg(*aggregates)
    return totals.select(
        month_label(totals.month).alias("order_month"), *totals.columns[1:]
    )


def count_rolling_active_customers(
    lines: DataFrame, windows: Sequence[int] = (1, 30, 90, 365)
) -> DataFrame:
    """Compute the exact distinct customer count over each trailing window, for every day with a sale."""
    customer_window = Window.partitionBy("email").orderBy("day")
    customer_days = get_dated_sales(lines).select("email", "day").distinct()
    with_adjacent_days = customer_days.withColumns(
        {
            "previous_day": F.lag("day").over(customer_window),
            "next_day": F.lead("day").over(customer_window),
        }
    )
    daily_boundaries = (
        with_adjacent_days.groupBy("day")
        .agg(*window_boundary_aggregates("email", windows))
        .withColumn("day_no", F.unix_date("day"))
    )
    active_counts = (
        rolling_distinct_count(size, Window.orderBy("day_no")).alias(f"active_{size}")
        for size in windows
    )
    return daily_boundaries.select(F.col("day").alias("order_day"), *active_counts)


def compute_repeat_purchase_survival(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier curve of time to second purchase, by year of first purchase.

    Customers without a second purchase are censored at `as_of`, so recent customers are not treated as churned.
    """
    customer_window = Window.partitionBy("email").orderBy("day")
    sequence_columns = {
        "place": F.row_number().over(customer_window),
        "second": F.lead("day").over(customer_window),
    }
    customer_days = purchase_days(lines, as_of).withColumns(sequence_columns)
    wait_days = F.datediff(F.coalesce("second", F.lit(as_of)), "day")
    event_counts = (
        customer_days.filter("place = 1")
        .groupBy(F.year("day").alias("first_year"), wait_days.alias("wait_days"))
        .agg(
            F.count("second").alias("repeated"),
            F.count_if(F.isnull("second")).alias("censored"),
        )
    )
    year_window = Window.partitionBy("first_year")
    at_risk = F.sum(event_counts.repeated + event_counts.censored).over(
        year_window.orderBy(F.desc("wait_days"))
    )
    risk_table = event_counts.select(
        "first_year", "wait_days", at_risk.alias("at_risk"), "repeated", "censored"
    )
    return risk_table.withColumn(
        "survival",
        F.product(1 - risk_table.repeated / risk_table.at_risk).over(
            year_window.orderBy("wait_days")
        ),
    )
