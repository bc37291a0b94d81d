"""Nightly pipeline: clean the sales lines, publish the customer log, and report reconciliation totals per stage."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.archive.requests import build_erasure_lookup, mark_erased
from spendtrail.functions.money import multiply_amount, sum_where
from spendtrail.functions.text import is_customer
from spendtrail.identity.changes import resolve_current_emails
from spendtrail.operators.sales import typed_sales
from spendtrail.operators.skew import SkewAwareLookup, apply_per_key
from spendtrail.plans.daily import publish_daily, write_run_report
from spendtrail.plans.edits import (
    EDITED_COLUMNS,
    apply_edits,
    is_known_edit,
    winning_edits,
)
from spendtrail.plans.validate import validate_lines
from spendtrail.workspace import (
    checkpoint_dataframe,
    save_table,
    create_scratch_folder,
    materialize_to_parquet,
    create_local_dataframe,
)

STAGES = (
    "loaded",
    "deduplicated",
    "edited",
    "validated",
    "readdressed",
    "erased",
    "published",
)


def publish_cleansed(
    lines: DataFrame,
    edits: DataFrame,
    changes: DataFrame,
    requests: DataFrame,
    folder: str,
    table: str,
    as_of: date,
) -> DataFrame:
    """Deduplicate `lines`, apply `edits`, validate, apply email `changes` and erasure `requests`, and publish.

    Returns the row count, customer count and spend after each of the `STAGES`, also stored in the table `table`_stages.
    Writes `snapshots`, `cleansed`, `quarantined_lines` and `quarantined_edits` to `folder`; erased emails are masked in
    the quarantine tables too. Nothing is written there until every cleaning stage has succeeded, and a rerun
    overwrites all outputs.
    """
    spark = lines.sparkSession
    # Clustering lines by customer improves compression and map-side aggregation in all downstream stages.
    distinct_lines = apply_per_key(
        lines.select(*EDITED_COLUMNS),
        "email",
        _count_duplicates,
        _count_hot_key_duplicates,
    )
    deduplicated = materialize_to_parquet(distinct_lines, "deduplicated")
    validated, malformed = validate_lines(
        apply_edits(deduplicated, winning_edits(edits))
    )
    unknown_edits = edits.filter(~is_known_edit())
    edited_totals = materialize_to_parquet(
        _aggregate_edited_lines(validated, malformed), "edited_sums"
    )
    email_lookup = _build_email_status_lookup(
        edited_totals.select("email").union(unknown_edits.select("email")),
        changes,
        requests,
    )
    masked = _mask_erased_emails(
        _apply_email_changes(email_lookup.join_to(validated, "left"))
    )
    stage_totals = checkpoint_dataframe(
        _compute_stage_totals(
            _aggregate_loaded_lines(deduplicated),
            edited_totals,
            _aggregate_by_current_email(edited_totals, email_lookup),
        )
    )

    for name, quarantined in (
        ("quarantined_lines", malformed),
        ("quarantined_edits", unknown_edits),
    ):
        save_table(
            _mask_erased_emails(email_lookup.join_to(quarantined, "left")).select(
                quarantined.columns
            ),
            f"{folder}/{name}",
        )
    cleansed = save_table(masked.select(validated.columns), f"{folder}/cleansed")
    partition_date = publish_daily(
        spark, cleansed, f"{folder}/snapshots", table, as_of
    ).partition_date

    is_current_partition = F.col("partition_date") == partition_date
    published = spark.table(table).filter(is_current_partition)
    published_totals = published.selectExpr(
        str(len(STAGES)),
        "count(*)",
        "count(DISTINCT email)",
        "sum(lifetime_spend)",
        "0D",
    )
    stage_names = create_local_dataframe(
        spark, list(enumerate(STAGES, start=1)), "stage_no int, stage string"
    )
    report = stage_names.join(
        stage_totals.union(published_totals), "stage_no", "left"
    ).fillna(0)
    write_run_report(report, f"{folder}/stages", f"{table}_stages", partition_date)
    return (
        spark.table(f"{table}_stages")
        .filter(is_current_partition)
        .drop("partition_date")
    )


def _count_duplicates(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and count their `copies`, using a single sort that also clusters them by customer."""
    other_columns = lines.drop("email", "order_id").columns
    # Sort by the hash first because similar emails are slow to compare.
    duplicate_window = Window.partitionBy(
        F.xxhash64("email"), "email", "order_id", *other_columns
    ).orderBy("line_id")
    copy_count = F.count("*").over(
        duplicate_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    numbered = lines.withColumns(
        {"copies": copy_count, "place": F.row_number().over(duplicate_window)}
    )
    return numbered.filter("place = 1").drop("place")


def _count_hot_key_duplicates(lines: DataFrame) -> DataFrame:
    """Hot-key variant of `_count_duplicates`. Aggregates map-side, so no task receives every copy of a line."""
    return (
        lines.groupBy(*lines.columns)
        .agg(F.count("*").alias("copies"))
        .sortWithinPartitions("email", "order_id")
    )


def _build_email_status_lookup(
    emails: DataFrame, changes: DataFrame, requests: DataFrame
) -> SkewAwareLookup:
    """Build a lookup of emails with a new `current_email` or an erasure request (`forgotten`) for either address."""
    with build_erasure_lookup(requests) as erasure_lookup:
        changed_emails = mark_erased(
            resolve_current_emails(changes), erasure_lookup, "current_email"
        )
        erased_emails = (
            mark_erased(emails, erasure_lookup)
            .filter("erased")
            .selectExpr("email", "erased AS named")
            .distinct()
        )
        statuses = changed_emails.join(erased_emails, "email", "full").withColumn(
            "forgotten", F.coalesce("named", "erased")
        )
        return SkewAwareLookup(
            statuses.select("email", "current_email", "forgotten"), "email", sparse=True
        )


def _apply_email_changes(df: DataFrame) -> DataFrame:
    return df.withColumn("email", F.coalesce("current_email", "email"))


def _mask_erased_emails(df: DataFrame) -> DataFrame:
    return df.withColumn("email", F.expr("if(forgotten, NULL, email)"))


def _aggregate_loaded_lines(deduplicated: DataFrame) -> DataFrame:
    """Aggregate `rows` and `spend` per email, before and after deduplication."""
    return (
        typed_sales(deduplicated)
        .groupBy("email")
        .agg(
            F.sum("copies").alias("rows"),
            F.sum(multiply_amount("revenue", "copies")).alias("spend"),
            F.count("*").alias("kept_rows"),
            F.sum("revenue").alias("kept_spend"),
        )
    )


def _aggregate_edited_lines(validated: DataFrame, malformed: DataFrame) -> DataFrame:
    """Aggregate `rows` and `spend` per email, before and after validation."""
    valid_sales = typed_sales(validated).selectExpr("email", "revenue", "true AS kept")
    invalid_sales = typed_sales(malformed).selectExpr(
        "email", "revenue", "false AS kept"
    )
    return (
        valid_sales.union(invalid_sales)
        .groupBy("email")
        .agg(
            F.count("*").alias("rows"),
            F.sum("revenue").alias("spend"),
            F.count_if("kept").alias("kept_rows"),
            sum_where("revenue", F.col("kept")).alias("kept_spend"),
        )
    )


def _aggregate_by_current_email(
    edited_totals: DataFrame, email_lookup: SkewAwareLookup
) -> DataFrame:
    """Aggregate validated `rows` and `spend` per current email, in total and split by erasure status."""
    with_status = edited_totals.join(email_lookup.rows, "email", "left").fillna(
        {"forgotten": False}
    )
    is_erased = F.col("forgotten")
    return (
        _apply_email_changes(with_status)
        .groupBy("email")
        .agg(
            F.sum("kept_rows").alias("rows"),
            F.sum("kept_spend").alias("spend"),
            sum_where("kept_rows", ~is_erased).alias("kept_rows"),
            sum_where("kept_spend", ~is_erased).alias("kept_spend"),
            sum_where("kept_rows", is_erased).alias("erased_rows"),
            sum_where("kept_spend", is_erased).alias("erased_spend"),
        )
    )


def _compute_stage_totals(
    loaded_totals: DataFrame, edited_totals: DataFrame, current_email_totals: DataFrame
) -> DataFrame:
    def unpivot_stages(totals: DataFrame, *stage_exprs: str) -> DataFrame:
        return totals.selectExpr(
            f"stack({len(stage_exprs)}, {', '.join(stage_exprs)}) AS (stage_no, email, rows, spend)"
        )

    total_columns = "email, rows, spend"
    kept_columns = "email, kept_rows, kept_spend"
    erased_columns = "NULL, erased_rows, erased_spend"
    by_email = (
        unpivot_stages(loaded_totals, f"1, {total_columns}", f"2, {kept_columns}")
        .union(
            unpivot_stages(edited_totals, f"3, {total_columns}", f"4, {kept_columns}")
        )
        .union(
            unpivot_stages(
                current_email_totals,
                f"5, {total_columns}",
                f"6, {kept_columns}",
                f"6, {erased_columns}",
            )
        )
    )
    is_identified = is_customer(F.col("email"))
    return (
        by_email.filter("rows > 0")
        .groupBy("stage_no")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_if(is_identified).alias("customers"),
            sum_where("spend", is_identified).cast("double").alias("customer_spend"),
            sum_where("spend", ~is_identified).cast("double").alias("anonymous_spend"),
        )
    )
