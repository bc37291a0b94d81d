"""Load latency and completeness checks for snapshot input. The first aggregation reduces the data to one row per day."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.functions.money import as_double, safe_divide, sum_where
from spendtrail.operators.sales import sales_between

# Number of previous same-weekday counts in the baseline. Odd, so the median is a single middle value.
BASELINE_WEEKS = 7
# Days with fewer weeks of sales history than this are not checked for anomalies.
MIN_BASELINE_WEEKS = 3
# A day is anomalous if it differs from the baseline by more than both this factor and this many standard deviations.
VOLUME_FACTOR = 1.5
VOLUME_DEVIATIONS = 6


def compute_load_delays(lines: DataFrame) -> DataFrame:
    """Compute line count, revenue and their cumulative shares by the delay in days between sale and load.

    Lines loaded before their sale date count as having zero delay.
    """
    delay = F.greatest(F.datediff(F.to_date("loaded_at"), "day"), F.lit(0)).alias(
        "delay_days"
    )
    totals_by_delay = (
        sales_between(lines)
        .groupBy(delay)
        .agg(F.count("*").alias("line_count"), F.sum("revenue").alias("revenue"))
    )
    cumulative_shares = (
        safe_divide(
            F.sum(measure).over(Window.orderBy("delay_days")),
            F.sum(measure).over(Window.partitionBy()),
        ).alias(name)
        for measure, name in (
            ("line_count", "known_line_share"),
            ("revenue", "known_revenue_share"),
        )
    )
    return totals_by_delay.select("*", *cumulative_shares).withColumn(
        "revenue", as_double("revenue")
    )


def detect_volume_anomalies(lines: DataFrame, as_of: date) -> DataFrame:
    """Compare each day's `line_count` before `as_of` with the recent median for that weekday and assign a `verdict`.

    `too_few` suggests a missing load; `too_many` suggests a duplicate load or a promotion. Days with no lines are
    included unless their baseline is also zero. The baseline starts at the earliest week in the lookback with a sale on
    that weekday, and days with too few baseline weeks get `no_history`.
    """
    daily_counts = sales_between(lines, before=as_of).groupBy("day").count()
    week_offset = F.col("weeks_later")
    exploded_counts = daily_counts.withColumn(
        "weeks_later", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS)))
    )
    current_count, *prior_counts = (
        sum_where("count", week_offset == weeks) for weeks in range(BASELINE_WEEKS + 1)
    )
    with_history = exploded_counts.groupBy(
        F.date_add("day", 7 * week_offset).alias("order_day")
    ).agg(
        current_count.alias("line_count"),
        F.slice(F.array(*prior_counts), 1, F.max(week_offset)).alias("history"),
    )
    volumes = with_history.withColumn(
        "usual_lines",
        F.expr("coalesce(get(sort_array(history), size(history) >> 1), 0)"),
    )
    observed = volumes.line_count
    baseline = volumes.usual_lines
    # Variance-stabilizing transform: 2 * sqrt(Poisson count) has a standard deviation of about 1 regardless of the mean.
    is_significant = 2 * F.abs(F.sqrt(observed) - F.sqrt(baseline)) > VOLUME_DEVIATIONS
    verdict = (
        F.when(F.size("history") < MIN_BASELINE_WEEKS, "no_history")
        .when(is_significant & (observed * VOLUME_FACTOR < baseline), "too_few")
        .when(is_significant & (observed > baseline * VOLUME_FACTOR), "too_many")
        .otherwise("usual")
    )
    reported_days = volumes.filter(
        (volumes.order_day < as_of) & (observed + baseline > 0)
    )
    return reported_days.withColumn("verdict", verdict).drop("history")
