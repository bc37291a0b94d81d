"""Incrementally export an advertising audience of hashed email addresses and their spend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.text import fold_email
from spendtrail.operators.sales import typed_sales
from spendtrail.sources.batches import BatchTable


def build_value_audience(
    lines_df: DataFrame, erasure_requests_df: DataFrame
) -> DataFrame:
    """Return `email_hash` and exact `spend` for each normalized email with positive spend and no erasure request."""
    sales_df = typed_sales(lines_df).filter(F.col("email").contains("@"))
    spend_df = (
        sales_df.groupBy(fold_email("email").alias("email"))
        .agg(F.sum("revenue").alias("spend"))
        .filter("spend > 0")
    )
    members_df = spend_df.join(
        erasure_requests_df.select(fold_email("email").alias("email")).distinct(),
        "email",
        "left_anti",
    )
    return members_df.select(F.sha2("email", 256).alias("email_hash"), "spend")


def export_audience(
    lines_df: DataFrame, erasure_requests_df: DataFrame, folder: str, export_id: int
) -> DataFrame:
    """Write the changes since the previous export as CSV to `folder`/changes/export=`export_id`, and return them.

    Each changed member has an `action`: `add`, `update` or `remove`. The full audience is stored as the baseline for
    the next export. No file contains a plaintext email address, and rerunning the latest export is idempotent.
    """
    spark = lines_df.sparkSession
    audience_table = BatchTable(spark, f"{folder}/audiences")
    if export_id < max(audience_table.batches(), default=export_id):
        raise ValueError(
            f"Export {export_id} cannot follow export {max(audience_table.batches())}"
        )
    current_df = audience_table.write(
        build_value_audience(lines_df, erasure_requests_df), export_id
    )
    previous_df = audience_table.read().filter(
        F.col("batch") == max(audience_table.batches(before=export_id), default=-1)
    )

    joined_df = current_df.join(
        previous_df.selectExpr("email_hash", "spend AS old_spend"), "email_hash", "full"
    )
    action = "CASE WHEN old_spend IS NULL THEN 'add' WHEN spend IS NULL THEN 'remove' ELSE 'update' END AS action"
    changes_df = joined_df.filter("spend IS DISTINCT FROM old_spend").selectExpr(
        "email_hash", action, "double(spend) spend"
    )
    path = f"{folder}/changes/export={export_id}"
    changes_df.write.csv(path, mode="overwrite", header=True)
    return spark.read.csv(path, changes_df.schema, header=True)
