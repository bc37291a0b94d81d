"""Resolve customer identities from email change events."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.identity.graph import connected_components, resolve_pointer_chains
from spendtrail.operators.customer_log import build_log
from spendtrail.operators.sales import customer_sales, drop_blank_customers
from spendtrail.operators.skew import SkewAwareLookup
from spendtrail.workspace import checkpoint_dataframe


def _filter_valid_changes(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(
        "old_email <> '' AND new_email <> '' AND old_email <> new_email"
    )


def link_identities(lines_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Map each customer email to a person: its connected component in the undirected graph of email changes."""
    edges_df = _filter_valid_changes(changes_df).selectExpr(
        "old_email AS source", "new_email AS target"
    )
    components_df = connected_components(edges_df).toDF("email", "person_email")
    sales_by_email = customer_sales(lines_df).groupBy("email")
    email_totals_df = checkpoint_dataframe(
        sales_by_email.agg(
            F.min("day").alias("first_day"), F.sum("revenue").alias("spend")
        )
    )
    person_totals_df = (
        components_df.join(email_totals_df, "email", "left")
        .groupBy("person_email")
        .agg(
            F.count("*").alias("addresses"),
            F.min("first_day").alias("joint_first_day"),
            F.sum("spend").alias("joint_spend"),
        )
    )
    return email_totals_df.join(
        SkewAwareLookup(person_totals_df, "person_email").join_to(components_df),
        "email",
        "left",
    ).selectExpr(
        "email",
        "coalesce(person_email, email) AS person_email",
        "coalesce(addresses, 1) AS address_count",
        "coalesce(joint_first_day, first_day) AS person_first_date",
        "double(coalesce(joint_spend, spend)) AS person_spend",
    )


def resolve_current_emails(changes_df: DataFrame) -> DataFrame:
    """Map each superseded `email` to its `current_email`.

    An address is redirected only if it is the `old_email` in the latest change that references it. Each redirect in a
    chain is therefore later than the previous one, which prevents cycles even if a customer reverts to an old address.
    """
    email_events_df = _filter_valid_changes(changes_df).selectExpr(
        "changed_at",
        "change_id",
        "stack(2, old_email, new_email, new_email, NULL) AS (source, target)",
    )
    latest_first = Window.partitionBy("source").orderBy(
        F.desc("changed_at"), F.desc("change_id")
    )
    redirects_df = email_events_df.withColumn(
        "place", F.row_number().over(latest_first)
    ).filter("place = 1 AND target IS NOT NULL")
    return resolve_pointer_chains(redirects_df.select("source", "target")).toDF(
        "email", "current_email"
    )


def build_log_by_current_email(
    lines_df: DataFrame, changes_df: DataFrame, as_of: date
) -> DataFrame:
    """Build the customer log keyed by current email. `source_emails` counts the addresses merged into each row."""
    email_lookup = SkewAwareLookup(resolve_current_emails(changes_df), "email")
    customer_lines_df = drop_blank_customers(lines_df)
    resolved_email = F.coalesce("current_email", "email")
    remapped_lines_df = email_lookup.join_to(customer_lines_df, "left").withColumn(
        "email", resolved_email
    )
    emails_df = (
        customer_lines_df.select("email")
        .distinct()
        .join(email_lookup.rows, "email", "left")
    )
    source_counts_df = emails_df.groupBy(resolved_email.alias("email")).agg(
        F.count("*").alias("source_emails")
    )
    return build_log(remapped_lines_df, as_of).join(source_counts_df, "email")
