"""Identity resolution queries over a folder of shop tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendtrail.identity.changes import link_identities, build_log_by_current_email
from spendtrail.identity.spelling import find_typo_pairs, find_spelling_variants
from spendtrail.sources.shop import RUN_DATE, order_lines, read_shop_table


def email_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers duplicated in the log because their emails differ only in case or surrounding spaces."""
    return find_spelling_variants(order_lines(spark, data_dir))


def match_mistyped_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of emails at edit distance 1 as merge candidates."""
    return find_typo_pairs(order_lines(spark, data_dir))


def link_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each email to a person using the email change history, and report that person's combined spend."""
    return link_identities(
        order_lines(spark, data_dir), read_shop_table(spark, data_dir, "email_changes")
    )


def customer_log_by_current_email(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Build the customer log with each sale attributed to the customer's current email."""
    return build_log_by_current_email(
        order_lines(spark, data_dir),
        read_shop_table(spark, data_dir, "email_changes"),
        as_of,
    )
