"""Remove exact and near-duplicate lines from a corpus with MinHash LSH. Uses only built-in DataFrame functions."""

from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.functions.parsing import with_pushdown_barrier
from spendtrail.llm.staging import Staging
from spendtrail.llm.texts import variant
from spendtrail.llm.union_find import union_find
from spendtrail.operators.sieve import filter_by_keys
from spendtrail.session import session_settings

_DOC_KEY = ["doc_id", "variant"]
# In a short line, one differing shingle can be alone in its bin and change every band, so use several signatures.
_FEW_SHINGLES, _SHORT_LINE_SIGNATURES = 32, 4
_PARITY_WORDS = 16
_TILE_LINES = 1024
# Size Spark's fast aggregation hash map to hold the bins of all lines in a task.
_AGG_HASH_MAP_CONF = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "18"}


def drop_fuzzy_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_chars: int = 8,
    bands: int = 9,
    band_rows: int = 4,
) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first of each cluster by `doc_id` and then line number.

    Two lines match if the Jaccard similarity of their character shingle sets is at least `threshold`, and matches are
    transitive. A line shorter than a shingle matches only its exact duplicates. Exact duplicates are always found.
    Near duplicates are found if they share a signature band: with the defaults, recall is 99.1% at similarity 0.8 and
    99.99% at 0.9. Every match is verified on all shingles of both lines, compared by their 64-bit hashes.

    Returns every input row and column, with duplicate lines removed from `text`, plus `n_dropped_lines`, which
    overwrites any column of that name. Lines are split on line feeds. Blank lines are always kept, and a null text
    stays null. Rows with the same id and text count as one document and get the same result; rows with a null id
    pass through unchanged. Empty input returns an empty result.
    """
    if not 0 < threshold <= 1 or min(shingle_chars, bands, band_rows) < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and all sizes at least 1"
        )
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", variant().alias("variant"), "text"
    )
    with Staging(docs.sparkSession, "lines") as staging:
        line_hashes = staging.step(_lines(texts).drop("line"))
        by_line = line_hashes.groupBy("line_id", "check")
        distinct_lines = staging.step(
            by_line.agg(F.min("place").alias("keeper"), F.count("*").alias("copies"))
        )
        exact_duplicates = line_hashes.join(
            distinct_lines.filter("copies > 1").hint("shuffle_hash"),
            ["line_id", "check"],
        )

        with session_settings(docs.sparkSession, _AGG_HASH_MAP_CONF):
            band_keys = staging.step(
                compute_lsh_band_keys(_lines(texts), shingle_chars, bands, band_rows)
            )
        line_buckets = band_keys.select("line_id", F.explode("buckets").alias("bucket"))
        shared_buckets = staging.step(
            line_buckets.groupBy("bucket").count().filter("count > 1").select("bucket")
        )
        bucket_members = staging.step(filter_by_keys(line_buckets, shared_buckets))
        candidates = staging.step(
            _with_text(
                filter_by_keys(distinct_lines, bucket_members.select("line_id")),
                texts,
                staging,
            )
        )

        roots = _cluster_lines(
            bucket_members, candidates, threshold, shingle_chars, staging
        )
        clustered = _with_root(candidates.select("line_id", "place"), roots)
        near_duplicates = clustered.join(
            staging.step(clustered.groupBy("root").agg(F.min("place").alias("keeper"))),
            "root",
        )

        duplicates = exact_duplicates.select("place", "keeper").union(
            near_duplicates.select("place", "keeper")
        )
        drop_positions = duplicates.filter("place != keeper").select("place.*")
        dropped_lines = staging.result(
            drop_positions.groupBy(*_DOC_KEY).agg(
                F.collect_list("line_no").alias("dropped")
            )
        )
    return _remove_lines(docs, dropped_lines)


def compute_lsh_band_keys(
    lines: DataFrame, shingle_chars: int, bands: int, band_rows: int
) -> DataFrame:
    """Return `buckets` for each distinct `line_id`: one hash per band of its MinHash signature.

    Each shingle is hashed into one of `band_rows` bins, and a band holds the minimum of each bin under that band's
    permutation. A shingle therefore costs one operation per band rather than one per signature row. Every grouping key
    starts with `line_id`, so the shingles need no shuffle after the one that deduplicates the lines.
    """
    # UTF-16 bytes allow constant-time access by offset, whereas substring on a string scans from the beginning.
    encoded = lines.groupBy("line_id").agg(
        F.encode(F.min("line"), "UTF-16LE").alias("wide")
    )
    last_start = F.greatest(F.length("wide") - 2 * shingle_chars, F.lit(0)) + 1
    num_signatures = F.when(
        last_start < 2 * _FEW_SHINGLES, _SHORT_LINE_SIGNATURES
    ).otherwise(1)
    seeded = encoded.select(
        "*", F.explode(F.sequence(F.lit(1), num_signatures)).alias("seed")
    )
    starts = seeded.select(
        "*", F.explode(F.sequence(F.lit(1), last_start, F.lit(2))).alias("start")
    )
    hashed = starts.withColumn(
        "hash", F.xxhash64("seed", F.substring("wide", "start", 2 * shingle_chars))
    )
    binned = hashed.selectExpr(
        "line_id",
        f"seed * {band_rows} + shiftright(shiftrightunsigned(hash, 32) * {band_rows}, 32) AS bin",
        "hash & 2147483647 AS hash",
    )

    # Multiplying by an odd number permutes the 31-bit values.
    multipliers = [Random(band).getrandbits(31) | 1 for band in range(bands)]
    min_hashes = binned.groupBy("line_id", "bin").agg(
        *(
            F.expr(f"min(hash * {factor}L & 2147483647) AS least_{band}")
            for band, factor in enumerate(multipliers)
        )
    )
    buckets = F.array(
        *(
            F.bit_xor(F.xxhash64(F.lit(band), "bin", f"least_{band}"))
            for band in range(bands)
        )
    )
    return (
        min_hashes.groupBy("line_id", F.expr(f"bin div {band_rows} AS seed"))
        .agg(buckets.alias("buckets"))
        .drop("seed")
    )


def _lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank line with its position (`place`), its hash (`line_id`) and a collision `check` hash."""
    lines = texts.select(
        *_DOC_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(F.ltrim("line", F.lit(" \t\v\f\r")) != "").select(
        F.xxhash64("line").alias("line_id"),
        F.xxhash64(F.lit(1), "line").alias("check"),
        F.struct(*_DOC_KEY, "line_no").alias("place"),
        "line",
    )


def _with_text(line_refs: DataFrame, texts: DataFrame, staging: Staging) -> DataFrame:
    """Look up the text (`line`) of each referenced line at its first occurrence (`place`)."""
    entries = F.collect_list(
        F.struct("line_id", "copies", F.col("keeper").alias("place"))
    ).alias("entries")
    by_doc = staging.step(
        line_refs.groupBy("keeper.doc_id", "keeper.variant").agg(entries)
    )
    matched_docs = filter_by_keys(texts, by_doc.select(*_DOC_KEY)).join(
        by_doc, _DOC_KEY
    )
    split_docs = matched_docs.select(
        "entries", with_pushdown_barrier(F.split("text", "\n")).alias("lines")
    )
    return (
        split_docs.select(F.inline("entries"), "lines")
        .withColumn("line", F.expr("lines[place.line_no]"))
        .drop("lines")
    )


def _with_root(lines: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lines.join(roots.toDF("line_id", "root"), "line_id", "left")
    return joined.withColumn("root", F.coalesce("root", "line_id"))


def _cluster_lines(
    bucket_members: DataFrame,
    candidates: DataFrame,
    threshold: float,
    shingle_chars: int,
    staging: Staging,
) -> DataFrame:
    """Return the connected components of matching lines, without verifying all pairs in each bucket.

    Each line is first verified against its bucket's most frequent line, which merges a cluster of near duplicates in
    linear time. Only lines still in different components are then compared with the rest of their bucket. The result
    is the same as that of an all-pairs comparison within each bucket.
    """
    texts = candidates.select("line_id", "line")
    with_counts = bucket_members.join(candidates.select("line_id", "copies"), "line_id")
    pivots = staging.step(
        with_counts.groupBy("bucket").agg(
            F.expr("max(struct(copies, line_id)).line_id AS target")
        )
    )
    pivot_pairs = staging.step(
        bucket_members.join(pivots, "bucket").filter("line_id != target")
    )
    edges = staging.step(
        _verify_pairs(
            pivot_pairs.selectExpr("line_id AS source", "target"),
            texts,
            threshold,
            shingle_chars,
        )
    )
    roots = union_find(edges, staging)

    pairs = _cross_component_pairs(
        staging.step(_with_root(pivot_pairs.drop("target"), roots)),
        texts,
        threshold,
        shingle_chars,
        staging,
    )
    extra_edges = staging.step(_verify_pairs(pairs, texts, threshold, shingle_chars))
    return (
        roots
        if extra_edges.isEmpty()
        else union_find(extra_edges.union(roots), staging)
    )


def _cross_component_pairs(
    labelled_lines: DataFrame,
    texts: DataFrame,
    threshold: float,
    shingle_chars: int,
    staging: Staging,
) -> DataFrame:
    """Return candidate pairs from the same bucket but different components, pruned without false negatives.

    Lines outside a bucket's largest component are joined to the others in tiles of bounded size. Each shingle flips
    one bit of its line's parity bitmap, so the Hamming distance between two bitmaps is a lower bound on the number of
    shingles in which the lines differ.
    """
    component_sizes = labelled_lines.groupBy("bucket", "root").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.count("*").alias("parts"),
        F.expr("max(struct(count, root)).root AS largest"),
        F.ceil(F.sum("count") / _TILE_LINES).alias("tiles"),
    )
    unresolved = staging.step(
        labelled_lines.join(staging.step(bucket_stats.filter("parts > 1")), "bucket")
    )

    unresolved_texts = texts.join(unresolved.select("line_id"), "line_id", "left_semi")
    shingled = unresolved_texts.select(
        "line_id",
        with_pushdown_barrier(_shingle_hashes(F.col("line"), shingle_chars)).alias(
            "shingles"
        ),
    )
    shingles = shingled.select(
        "line_id", F.explode(F.array_distinct("shingles")).alias("shingle")
    )
    bits = shingles.selectExpr(
        "line_id", f"int(pmod(shingle, {64 * _PARITY_WORDS})) AS bit"
    )
    word_exprs = (
        f"bit_xor(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0L))"
        for word in range(_PARITY_WORDS)
    )
    bitmaps = bits.groupBy("line_id").agg(
        F.count("*").alias("size"), F.array(*map(F.expr, word_exprs)).alias("parity")
    )
    with_bitmaps = staging.step(unresolved.join(bitmaps, "line_id"))

    replicated_lines = with_bitmaps.filter("root != largest").withColumn(
        "tile", F.expr("explode(sequence(0L, tiles - 1))")
    )
    tiled_lines = with_bitmaps.withColumn("tile", F.pmod("line_id", "tiles"))
    hamming_distance = " + ".join(
        f"bit_count(a.parity[{word}] ^ b.parity[{word}])"
        for word in range(_PARITY_WORDS)
    )
    return (
        replicated_lines.alias("a")
        .join(tiled_lines.alias("b"), ["bucket", "tile"])
        .filter("b.root = b.largest OR a.root < b.root")
        .filter(
            f"{hamming_distance} <= (a.size + b.size) * {(1 - threshold) / (1 + threshold) + 1e-9}D"
        )
        .selectExpr("a.line_id AS source", "b.line_id AS target")
    )


def _shingle_hashes(line: Column, shingle_chars: int) -> Column:
    """Return a 64-bit hash per shingle, duplicates included. Integer sets are much cheaper to build than string sets."""

    # UTF-32 uses four bytes per character, so a shingle can be sliced by offset.
    def hash_shingles(encoded: Column) -> Column:
        starts = F.sequence(
            F.lit(1),
            F.greatest(F.length(encoded) - 4 * shingle_chars, F.lit(0)) + 1,
            F.lit(4),
        )
        return F.transform(
            starts,
            lambda start: F.xxhash64(F.substring(encoded, start, 4 * shingle_chars)),
        )

    return F.transform(F.array(F.encode(line, "UTF-32")), hash_shingles)[0]


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: float, shingle_chars: int
) -> DataFrame:
    distinct_pairs = pairs.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()
    pair_texts = distinct_pairs.join(texts.toDF("source", "left"), "source").join(
        texts.toDF("target", "right"), "target"
    )
    # A generator evaluates both arrays once; plain columns would be inlined into the filter at every reference.
    shingle_arrays = F.struct(
        _shingle_hashes(F.col("left"), shingle_chars).alias("a"),
        _shingle_hashes(F.col("right"), shingle_chars).alias("b"),
    )
    shingled = pair_texts.select("source", "target", F.inline(F.array(shingle_arrays)))
    with_min_size = shingled.withColumn(
        "needed",
        with_pushdown_barrier(F.size(F.array_union("a", "b")) * (1 + threshold)),
    )
    # Skip array_distinct for pairs that have too few shingles even with duplicates counted.
    size_filter = "needed <= size(a) + size(b) + 1e-7"
    jaccard_filter = (
        "needed <= size(array_distinct(a)) + size(array_distinct(b)) + 1e-7"
    )
    return with_min_size.filter(f"{size_filter} AND {jaccard_filter}").select(
        "source", "target"
    )


def _remove_lines(docs: DataFrame, dropped_lines: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", variant().alias("variant"), F.struct("*").alias("row"))
    joined = rows.join(dropped_lines.hint("shuffle_hash"), _DOC_KEY, "left")
    has_dropped_lines = F.col("dropped").isNotNull()
    split_docs = joined.withColumn(
        "lines", F.when(has_dropped_lines, F.split("row.text", "\n"))
    )
    kept_line_nos = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    text = F.when(
        has_dropped_lines,
        F.array_join(
            F.transform(kept_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
        ),
    )
    row = F.col("row").withField("text", F.coalesce(text, "row.text"))
    dropped_count = (
        F.when(has_dropped_lines, F.size("dropped")).otherwise(0).cast("long")
    )
    return split_docs.select(
        row.withField("n_dropped_lines", dropped_count).alias("row")
    ).select("row.*")
