"""Fuzzy matching of near-duplicate email addresses that likely belong to the same customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.money import order_count
from spendtrail.functions.text import fold_email
from spendtrail.operators.sales import customer_sales
from spendtrail.operators.skew import SkewAwareLookup
from spendtrail.workspace import materialize_to_parquet

# Number of segments per email in the blocking step, which cheaply prunes emails that have no near-duplicate.
BLOCKING_SEGMENTS = 4


def find_spelling_variants(lines_df: DataFrame) -> DataFrame:
    """Find emails with multiple variants that differ only in case or surrounding spaces, and aggregate their sales."""
    sales_df = customer_sales(lines_df)
    normalised_email = fold_email("email").alias("folded_email")
    email_totals_df = sales_df.groupBy("email").agg(
        F.count("*").alias("row_count"),
        F.min("day").alias("first_day"),
        F.sum("revenue").alias("spend"),
    )
    combined_df = email_totals_df.groupBy(normalised_email).agg(
        F.count("*").cast("int").alias("spellings"),
        F.expr("min(struct(-row_count, email)).email AS main_spelling"),
        F.min("first_day").alias("first_order_date"),
        F.sum("spend").cast("double").alias("lifetime_spend"),
    )
    variant_lookup = SkewAwareLookup(
        combined_df.filter("spellings > 1 AND folded_email <> ''"), "folded_email"
    )
    # An order can appear under several variants, so count distinct orders from the lines instead of summing counts.
    variant_lines_df = variant_lookup.join_to(
        sales_df.select(normalised_email, "order_id"), "left_semi"
    )
    order_counts_df = variant_lines_df.groupBy("folded_email").agg(
        order_count("order_id").alias("lifetime_order_cnt")
    )
    return variant_lookup.rows.join(order_counts_df, "folded_email")


def find_typo_pairs(lines_df: DataFrame) -> DataFrame:
    """Find all pairs of normalised emails at edit distance 1 (one insertion, deletion or substitution).

    Such emails become equal after deleting the same position from both, or one position from the longer. Joining on
    these deletion variants finds every pair, at a cost proportional to the email lengths and the size of the result.
    """
    raw_counts_df = (
        lines_df.filter(F.col("email").contains("@")).groupBy("email").count()
    )
    normalised_df = raw_counts_df.groupBy(fold_email("email").alias("email")).agg(
        F.sum("count").alias("rows")
    )
    emails_df = materialize_to_parquet(
        normalised_df.withColumn("number", F.monotonically_increasing_id()), "addresses"
    )

    deletions_df = materialize_to_parquet(
        _with_deletion_hashes(_find_candidate_segments(emails_df)), "shortened"
    )
    # Deleting any character in a run of repeats gives the same string, so only match insertions on the first one.
    insertions_df = deletions_df.filter("starts_run").selectExpr(
        "rest", "0 AS place_b", "place", "number AS a"
    )
    substitutions_df = deletions_df.filter("place > 0").selectExpr(
        "rest", "place AS place_b", "place", "number AS a"
    )
    right_df = deletions_df.selectExpr("rest", "place AS place_b", "number AS b")
    pairs_df = (
        substitutions_df.union(insertions_df)
        .join(right_df, ["rest", "place_b"])
        .filter("place_b = 0 OR a < b")
    )
    for side in "ab":
        pairs_df = pairs_df.join(
            emails_df.selectExpr(
                f"number AS {side}", f"struct(email, rows) AS twin_{side}"
            ),
            side,
        )
    # The join only compared hashes, so verify the actual strings to rule out collisions.
    variant_b_sql = "if(place_b = 0, twin_b.email, overlay(twin_b.email PLACING '' FROM place FOR 1))"
    matches_df = pairs_df.filter(
        f"overlay(twin_a.email PLACING '' FROM place FOR 1) = {variant_b_sql}"
    )
    return matches_df.selectExpr(
        "least(twin_a, twin_b) AS a", "greatest(twin_a, twin_b) AS b"
    ).selectExpr(
        "a.email AS email_a",
        "b.email AS email_b",
        "a.rows AS rows_a",
        "b.rows AS rows_b",
        "if(a.rows >= b.rows, a.email, b.email) AS likely_email",
    )


def _with_deletion_hashes(candidates_df: DataFrame) -> DataFrame:
    """Compute `rest`, the hash of each email with the character at each candidate position (`place`) deleted.

    Position 0 holds the hash of the full email. A string's hash is the XOR of its (character, position) hashes.
    A deletion shifts the later characters left by one, so a running XOR yields every deletion hash in a single pass,
    regardless of the email's length.
    """
    explode_chars = "posexplode(array_prepend(split(email, ''), '')) AS (place, letter)"
    chars_df = candidates_df.selectExpr("number", "cuts", explode_chars)
    char_hashes_df = chars_df.selectExpr(
        "*",
        "if(place = 0, 0L, xxhash64(letter, place)) AS staying",
        "if(place = 0, 0L, xxhash64(letter, place - 1)) AS moved",
    )
    running_window = "PARTITION BY number ORDER BY place"
    full_window = (
        f"{running_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    deletion_hash = f"(bit_xor(moved) OVER ({full_window})) ^ (bit_xor(staying ^ moved) OVER ({running_window})) ^ staying"
    deletions_df = char_hashes_df.selectExpr(
        "*",
        f"if(place = 0, bit_xor(staying) OVER ({full_window}), {deletion_hash}) AS rest",
        f"letter <> lag(letter) OVER ({running_window}) AS starts_run",
    )
    is_candidate = (
        "place = 0 OR exists(cuts, cut -> place BETWEEN cut.first AND cut.last)"
    )
    return deletions_df.filter(is_candidate).select(
        "number", "place", "rest", "starts_run"
    )


def _find_candidate_segments(emails_df: DataFrame) -> DataFrame:
    """Return the emails that may have a near-duplicate, with the position ranges (`cuts`) where the edit may occur.

    A single edit falls within one segment of the shorter email, so both emails share the prefix before that segment
    and the suffix after it. Each email gets one such blocking key per segment for its own length, and another for a
    match that is one character shorter. A unique key prunes its segment. Keys are only counted, so hot keys cost no
    more than others.
    """
    segment_exprs = [
        f"struct(int({length_sql} * {segment} div {BLOCKING_SEGMENTS}) AS head, "
        f"int({length_sql} - {length_sql} * {segment + 1} div {BLOCKING_SEGMENTS}) AS tail, {length_sql} AS size)"
        for length_sql in ("length(email)", "(length(email) - 1)")
        for segment in range(BLOCKING_SEGMENTS)
    ]
    explode_segments = f"posexplode(array({', '.join(segment_exprs)})) AS (cut_no, cut)"
    blocking_keys_df = emails_df.selectExpr("*", explode_segments).selectExpr(
        "number",
        "cut_no",
        "xxhash64(cut.size, left(email, cut.head), right(email, cut.tail)) AS key",
    )
    key_counts_df = blocking_keys_df.groupBy("key").agg(
        F.count("*").alias("owners"),
        F.min("number").alias("number"),
        F.min("cut_no").alias("cut_no"),
    )
    pruned_masks_df = (
        key_counts_df.filter("owners = 1")
        .groupBy("number")
        .agg(F.expr("bit_or(shiftleft(1, cut_no)) AS cleared"))
    )

    segments_df = emails_df.join(pruned_masks_df, "number", "left").selectExpr(
        "*", explode_segments
    )
    segments_df = segments_df.filter("getbit(coalesce(cleared, 0), cut_no) = 0")
    collect_ranges = "collect_list(struct(cut.head AS first, length(email) - cut.tail AS last)) AS cuts"
    return segments_df.groupBy("number", "email").agg(F.expr(collect_ranges))
