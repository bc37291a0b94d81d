"""Named queries that run each report against a directory of shop tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendtrail.reports import (
    acquisition,
    activity,
    cohorts,
    customers,
    loads,
    products,
    quality,
    rankings,
    sketches,
)
from spendtrail.sources.shop import RUN_DATE, order_lines, sku_catalog
from spendtrail.workspace import save_table, create_scratch_folder


def cohort_value_by_horizon(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute spend per customer, orders per customer and repeat rate by acquisition month and horizon."""
    return cohorts.compute_value_by_horizon(order_lines(spark, data_dir), as_of)


def cohort_retention_matrix(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute the monthly retention rate and revenue of each acquisition cohort."""
    return cohorts.compute_retention_matrix(order_lines(spark, data_dir), as_of)


def cohort_value_curve(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute cumulative spend per customer for each day of a cohort's first year, for payback analysis."""
    return cohorts.compute_value_curve(order_lines(spark, data_dir), as_of)


def project_immature_cohorts(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Project the 365-day value of immature cohorts from the spend growth of earlier customers."""
    return cohorts.project_cohorts(order_lines(spark, data_dir), as_of)


def value_by_first_category(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compare customer value by the product category of the first purchase."""
    return acquisition.compute_value_by_category(
        order_lines(spark, data_dir), sku_catalog(spark, data_dir), as_of
    )


def value_by_first_discount(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compare the subsequent spend of customers acquired at a discount and at full price."""
    return acquisition.compute_value_by_discount(
        order_lines(spark, data_dir), sku_catalog(spark, data_dir), as_of
    )


def weekly_new_and_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly revenue, orders and customers by new, returning and unknown buyers."""
    return activity.compute_weekly_sales(order_lines(spark, data_dir))


def monthly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month, with their revenue."""
    return activity.compute_growth_accounting(order_lines(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily counts of active customers over rolling 1, 30, 90 and 365-day windows."""
    return activity.count_rolling_active_customers(order_lines(spark, data_dir))


def second_purchase_survival(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compute the share of customers without a second purchase, by days since their first purchase."""
    return activity.compute_repeat_purchase_survival(
        order_lines(spark, data_dir), as_of
    )


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's orders in sequence, with days since the previous order and cumulative spend."""
    return customers.build_order_sequence(order_lines(spark, data_dir))


def trailing_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 30, 90 and 365-day spend and order counts for each customer and purchase date."""
    return customers.compute_trailing_metrics(order_lines(spark, data_dir))


def overdue_customers(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Find repeat customers inactive for more than twice their typical purchase interval, for win-back campaigns."""
    return customers.find_overdue_customers(order_lines(spark, data_dir), as_of)


def sample_customers_by_cohort(
    spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample a reproducible control group, stratified by acquisition month."""
    return customers.assign_control_group(order_lines(spark, data_dir), share, seed)


def rfm_scores(spark: SparkSession, data_dir: str, as_of: date = RUN_DATE) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value, for campaign segmentation."""
    return rankings.score_rfm(order_lines(spark, data_dir), as_of)


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of total spend from the top 1%, 2% and so on of customers."""
    return rankings.compute_spend_concentration(order_lines(spark, data_dir))


def top_customers_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-spending customers of each acquisition month."""
    return rankings.get_top_customers_per_cohort(order_lines(spark, data_dir))


def value_tier_migration(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Show how well a customer's 30-day spend tier predicts their 365-day tier."""
    return rankings.compute_tier_migration(order_lines(spark, data_dir), as_of)


def sku_sales_last_120_days(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Aggregate daily units and revenue per SKU for the 120 days before the run date."""
    return products.compute_recent_sku_sales(
        order_lines(spark, data_dir), sku_catalog(spark, data_dir), as_of
    )


def sku_reorder_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat buyer counts and reorder intervals per SKU, for scheduling reminders."""
    return products.compute_reorder_intervals(order_lines(spark, data_dir))


def sku_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rate and time to return per SKU, since late returns inflate short-horizon metrics."""
    return products.compute_return_rates(order_lines(spark, data_dir))


def sku_pairs_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU pairs that are frequently bought together, with their lift, for product bundling."""
    return products.find_frequent_product_pairs(order_lines(spark, data_dir))


def late_line_restatements(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Find published horizon metrics that late-arriving lines would change."""
    return quality.find_restatements(order_lines(spark, data_dir), as_of)


def reload_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much duplicate loads of a line inflate each customer's spend."""
    return quality.compute_duplicate_spend(order_lines(spark, data_dir))


def conflicting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that the customer log attributes to multiple customers or dates."""
    return quality.find_order_conflicts(order_lines(spark, data_dir))


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion latency to show when published metrics can be considered final."""
    return loads.compute_load_delays(order_lines(spark, data_dir))


def check_daily_volumes(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Compare each day's line count with its weekday baseline to detect missing or duplicate loads."""
    return loads.detect_volume_anomalies(order_lines(spark, data_dir), as_of)


def approx_active_customers(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers and orders per day, month, year and overall, from daily sketches in `sketch_dir`."""
    sketches_df = sketches.build_daily_sketches(order_lines(spark, data_dir))
    return sketches.estimate_activity_by_period(
        save_table(
            sketches_df,
            f"{sketch_dir or create_scratch_folder(spark, 'sketches')}/daily",
        )
    )


def approx_horizon_spend_percentiles(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Estimate customer spend percentiles at each horizon, since a few large accounts skew the mean."""
    return sketches.estimate_spend_percentiles(order_lines(spark, data_dir), as_of)


def approx_heavy_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter emails (marketplace, shared or placeholder addresses) that distort customer statistics."""
    return sketches.find_frequent_emails(order_lines(spark, data_dir))
