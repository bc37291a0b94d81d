"""Match table rows and raw CSV lines against the email addresses in erasure requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.text import fold_email
from spendtrail.operators.sieve import split_by_bloom_filter
from spendtrail.operators.skew import SkewAwareLookup
from spendtrail.sources.text_files import with_csv_fields, write_text_files

LINE_KEY = ["file_path", "line_no"]


class ErasureError(RuntimeError):
    """Raised when a requested email address is still present after erasure."""


def build_erasure_lookup(requests: DataFrame) -> SkewAwareLookup:
    """Build a lookup of the distinct, non-empty `folded_email` values requested, each with `erased` set to true."""
    requested_df = requests.select(
        fold_email("email").alias("folded_email"), F.lit(True).alias("erased")
    )
    return SkewAwareLookup(
        requested_df.filter("folded_email <> ''").distinct(),
        "folded_email",
        sparse=True,
    )


def mark_erased(
    df: DataFrame, erasure_lookup: SkewAwareLookup, email_col: str = "email"
) -> DataFrame:
    """Add `erased`: true where `email_col` is in the lookup, ignoring case and surrounding spaces, otherwise null."""
    return erasure_lookup.join_to(
        df.withColumn("folded_email", fold_email(email_col)), "left"
    ).drop("folded_email")


def find_email_matches(
    text_lines: DataFrame,
    erasure_lookup: SkewAwareLookup,
    search_fields: Column | str = "fields",
) -> DataFrame:
    """Return one row per non-header line (`file_path`, `line_no`) and requested `folded_email` found in it.

    A well-formed line matches if one of its `search_fields` equals the email. A malformed line has no parsed fields,
    so it matches any email that it contains as a substring, ignoring quotes.
    """
    data_lines_df = text_lines.filter("line_no > 1")
    fields_df = with_csv_fields(data_lines_df).select(
        *LINE_KEY, F.explode(search_fields).alias("field")
    )
    field_matches_df = erasure_lookup.join_to(
        fields_df.select(*LINE_KEY, fold_email("field").alias("folded_email")),
        "left_semi",
    )

    def to_unquoted_bytes(text: Column | str) -> Column:
        return F.replace(text, F.lit('"')).cast("binary")

    # Explode each line into all substrings of the requested emails' lengths to turn the search into an equi-join.
    emails_df = erasure_lookup.rows.select(
        "folded_email", to_unquoted_bytes("folded_email").alias("stretch")
    )
    email_lengths = (
        emails_df.filter("length(stretch) > 0")
        .agg(F.collect_set(F.length("stretch")))
        .first()[0]
    )
    quoted_df = with_csv_fields(data_lines_df.filter(F.col("line_text").contains('"')))
    malformed_df = quoted_df.filter("fields IS NULL").select(
        *LINE_KEY, to_unquoted_bytes(F.lower("line_text")).alias("text")
    )
    sizes_df = malformed_df.withColumn(
        "size", F.explode(F.lit(email_lengths).cast("array<int>"))
    ).filter("size <= length(text)")
    offsets_df = sizes_df.withColumn(
        "start", F.expr("explode(sequence(1, length(text) - size + 1))")
    )
    substrings_df = offsets_df.selectExpr(
        *LINE_KEY, "substring(text, start, size) AS stretch"
    )
    # Each line yields thousands of substrings, too many to shuffle, so prefilter them with a Bloom filter.
    candidates_df, _ = split_by_bloom_filter(substrings_df, emails_df.select("stretch"))
    return field_matches_df.unionByName(
        candidates_df.join(emails_df, "stretch").drop("stretch")
    ).distinct()


def remove_lines(
    text_lines: DataFrame, lines_to_remove: DataFrame, folder: str
) -> None:
    """Rewrite the affected files in `folder` without `lines_to_remove`. Other files are left untouched."""
    with SkewAwareLookup(
        lines_to_remove.select("file_path").distinct(), "file_path"
    ) as affected_files:
        if not affected_files.rows.isEmpty():
            line_key = F.struct(*LINE_KEY).alias("line")
            with SkewAwareLookup(
                lines_to_remove.select(line_key).distinct(), "line", sparse=True
            ) as removal_lookup:
                lines_df = affected_files.join_to(text_lines, "left_semi").select(
                    "*", line_key
                )
                write_text_files(removal_lookup.join_to(lines_df, "left_anti"), folder)
