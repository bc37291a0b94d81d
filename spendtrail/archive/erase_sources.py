"""Apply right-to-be-forgotten requests to the source data so that later runs cannot reintroduce erased customers."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.archive.requests import (
    ErasureError,
    build_erasure_lookup,
    mark_erased,
    find_email_matches,
    remove_lines,
)
from spendtrail.functions.text import fold_email
from spendtrail.operators.skew import SkewAwareLookup
from spendtrail.sources.batches import BatchTable
from spendtrail.sources.text_files import read_text_lines
from spendtrail.storage import OwnedFolder
from spendtrail.workspace import checkpoint_dataframe, save_table, make_unique_name


class SourceFolders(NamedTuple):
    """Paths of three Parquet tables and two raw CSV folders. Field names double as the receipt's count columns."""

    shop_lines: str
    edits: str
    address_changes: str
    outlet_lines: str
    archive_lines: str


_EMAIL_COLUMNS = {
    "shop_lines": ["email"],
    "edits": ["email"],
    "address_changes": ["old_email", "new_email"],
}


def erase_from_sources(
    spark: SparkSession, folders: SourceFolders, requests: DataFrame, receipts_path: str
) -> DataFrame:
    """Apply the erasure `requests` and return one receipt per request: its `request_id` and match count per source.

    In sales lines and edits, only the email is set to null, which preserves revenue. Address changes and raw lines are
    deleted. Only partitions and files with a match are rewritten. The job fails if any match remains.

    Receipts contain no email addresses. They are written to `receipts_path` before anything is erased and are
    immutable, so a rerun or a restart after an interruption reports the counts from the first run.
    """
    receipts_table = BatchTable(spark, receipts_path)
    with build_erasure_lookup(requests) as erasure_lookup:
        sources = {
            name: _read_source(spark, name, folder)
            for name, folder in folders._asdict().items()
        }
        matches = {
            name: checkpoint_dataframe(_find_erasure_matches(name, df, erasure_lookup))
            for name, df in sources.items()
        }

        batch_ids = receipts_table.batches()
        new_requests = (
            requests.join(receipts_table.read(), "request_id", "left_anti")
            if batch_ids
            else requests
        )
        receipts_table.write(
            _build_receipts(new_requests, matches), max(batch_ids, default=0) + 1
        )

        for name, folder in folders._asdict().items():
            if matches[name].isEmpty():
                continue
            if name in _EMAIL_COLUMNS:
                _erase_from_table(name, sources[name], folder, erasure_lookup)
            else:
                remove_lines(sources[name], matches[name], folder)
            # `count` scans all partitions in parallel, whereas `isEmpty` would scan a few at a time.
            if _find_erasure_matches(
                name, _read_source(spark, name, folder), erasure_lookup
            ).count():
                raise ErasureError(f"Requested addresses are still in {folder}")
    return receipts_table.read().drop("batch").join(requests, "request_id", "left_semi")


def _read_source(spark: SparkSession, source_name: str, folder: str) -> DataFrame:
    if source_name not in _EMAIL_COLUMNS:
        return read_text_lines(spark, folder)
    # Read partition values as strings so that rows are written back to their original partition directories.
    schema = spark.read.parquet(folder, recursiveFileLookup=True).schema
    for partition_col in _partition_columns(spark, folder):
        schema.add(partition_col, "string")
    return spark.read.schema(schema).parquet(folder)


def _partition_columns(spark: SparkSession, folder: str) -> list[str]:
    data_cols = spark.read.parquet(folder, recursiveFileLookup=True).columns
    return spark.read.parquet(folder).drop(*data_cols).columns


def _find_erasure_matches(
    source_name: str, df: DataFrame, erasure_lookup: SkewAwareLookup
) -> DataFrame:
    """Return one row, with its `folded_email`, for each distinct requested email in each source row."""
    if source_name not in _EMAIL_COLUMNS:
        return find_email_matches(df, erasure_lookup)
    emails = F.array_distinct(F.array(*map(fold_email, _EMAIL_COLUMNS[source_name])))
    return erasure_lookup.join_to(
        df.select(F.explode(emails).alias("folded_email")), "left_semi"
    )


def _build_receipts(requests: DataFrame, matches: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select("folded_email", F.lit(name).alias("source"))
        for name, df in matches.items()
    )
    counts_df = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("folded_email")
        .pivot("source", list(matches))
        .count()
    )
    requested_df = requests.select(
        "request_id", fold_email("email").alias("folded_email")
    )
    return (
        requested_df.join(counts_df, "folded_email", "left")
        .drop("folded_email")
        .fillna(0)
    )


def _erase_from_table(
    source_name: str, df: DataFrame, folder: str, erasure_lookup: SkewAwareLookup
) -> None:
    flagged_df = df.withColumn("is_match", F.lit(False))
    for email_col in _EMAIL_COLUMNS[source_name]:
        flagged_df = mark_erased(flagged_df, erasure_lookup, email_col)
        flagged_df = flagged_df.withColumn(
            "is_match", F.expr("is_match OR erased IS NOT NULL")
        ).drop("erased")
    delete_rows = source_name == "address_changes"
    redacted_email = F.expr("if(is_match, NULL, email)")
    cleaned_df = (
        flagged_df.filter("NOT is_match")
        if delete_rows
        else flagged_df.withColumn("email", redacted_email)
    )

    if not (partition_cols := _partition_columns(df.sparkSession, folder)):
        # Spark clears an unpartitioned table before overwriting it, so keep a staged copy until the write succeeds.
        staging_folder = OwnedFolder(
            df.sparkSession, make_unique_name(f"{folder.rstrip('/')}_cleaned")
        )
        save_table(
            save_table(cleaned_df.select(df.columns), staging_folder.path), folder
        )
        staging_folder.discard()
        return

    partition_key = F.struct(*partition_cols).alias("part")
    status_df = flagged_df.groupBy(partition_key).agg(
        F.bool_or("is_match").alias("affected"), F.every("is_match").alias("emptied")
    )
    with SkewAwareLookup(status_df.filter("affected"), "part") as affected_partitions:
        emptied_partitions = (
            affected_partitions.rows.filter("emptied").collect() if delete_rows else []
        )
        writer = (
            affected_partitions.join_to(
                cleaned_df.select("*", partition_key), "left_semi"
            )
            .select(df.columns)
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            folder, mode="overwrite", partitionBy=partition_cols
        )
    # Dynamic partition overwrite skips partitions with no output rows, so clear their old rows explicitly.
    for row in emptied_partitions:
        partition_path = "/".join(
            f"{key}={value}" for key, value in row.part.asDict().items()
        )
        df.drop(*partition_cols).limit(0).write.parquet(
            f"{folder}/{partition_path}", mode="overwrite"
        )
