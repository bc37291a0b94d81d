"""Mitigate data skew, so that hot keys such as a marketplace's email address do not overload a single task."""

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spendtrail import storage
from spendtrail.operators.sieve import split_by_bloom_filter
from spendtrail.session import get_shuffle_partitions
from spendtrail.workspace import save_table, get_checkpoint_dir

# A key's partial results are merged in a single task, so more salts would only move the bottleneck to that task.
MAX_SALTS = 16_384
# A key is hot if it would fill a shuffle partition by itself. The row share threshold is clamped to these bounds.
MIN_HOT_SHARE, MAX_HOT_SHARE = 0.001, 0.02
# Keys with fewer rows than this do not justify separate handling, regardless of their share.
MIN_HOT_ROWS = 1_000
# A task needs a few hundred megabytes to sort this many order lines and aggregate them per customer.
ROWS_PER_TASK = 1_000_000


def get_salt_count(df: DataFrame) -> int:
    """Return the number of salts needed to spread a hot key across the session's shuffle partitions."""
    return min(4 * get_shuffle_partitions(df.sparkSession), MAX_SALTS)


def repartition_by_workload(df: DataFrame, key: str, work: int) -> DataFrame:
    """Repartition `df` by `key` so that a workload of `work` rows gives each task about `ROWS_PER_TASK` or fewer.

    Spark sizes tasks by compressed input bytes, which is a poor estimate when rows are later widened or exploded.
    """
    num_tasks = ceil(work / ROWS_PER_TASK)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if num_tasks <= min(num_cores, get_shuffle_partitions(df.sparkSession)):
        return df.repartition(key)
    return df.repartition(ceil(num_tasks / num_cores) * num_cores, key)


class PartialAggregate(NamedTuple):
    """A two-phase aggregate: `of_rows` computes partial results and `merge` combines them."""

    name: str
    of_rows: Column
    merge: Callable[[str], Column] = F.sum

    def taken(self) -> Column:
        """Return the aggregate expression over input rows, aliased to `name`."""
        return self.of_rows.alias(self.name)

    def merged(self) -> Column:
        """Return the aggregate expression that merges partial results, aliased to `name`."""
        return self.merge(f"`{self.name}`").alias(self.name)


def find_frequent_values(
    df: DataFrame,
    value: Column,
    min_share: float,
    aggregates: Sequence[PartialAggregate] = (),
) -> DataFrame:
    """Find the heavy hitters of `value`, returning the columns `value`, `approx_rows` and `total_rows`.

    The result includes every value found in at least `min_share` of the non-null rows and none found in less than half
    that share, so it has at most 2 / min_share rows. A single scan builds frequent-item sketches without shuffling
    input rows. With 20 / min_share counters, a count is overestimated by less than min_share / 4 of the rows.

    The same scan computes any `aggregates` over all rows as extra columns. If no value is frequent, they are returned
    in a row with a null `value`.
    """
    num_counters = ceil(20 / min_share)
    # Merge the per-task sketches in groups first, so that no single task has to merge them all.
    values_df = df.withColumns({"value": value, "part": F.spark_partition_id() % 256})
    partial_df = (
        (values_df if aggregates else values_df.filter("value IS NOT NULL"))
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
            F.count("value").alias("total_rows"),
            *(agg.taken() for agg in aggregates),
        )
    )
    # Spark cannot combine zero sketches. Unlike a global aggregate, a grouped one skips the combine in empty tasks.
    merged_df = partial_df.groupBy((partial_df.part >= 0).alias("whole")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("total_rows").alias("total_rows"),
        *(agg.merged() for agg in aggregates),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {ceil(2 / min_share)})")
    min_count = F.col("total_rows") * (0.75 * min_share)
    frequent_items = F.filter(
        top_k, lambda entry: entry["item"].isNotNull() & (entry["count"] >= min_count)
    )
    exploded_items = (
        F.inline_outer(frequent_items) if aggregates else F.inline(frequent_items)
    )
    return merged_df.select(exploded_items.alias("value", "approx_rows"), "*").drop(
        "whole", "sketch"
    )


def _find_hot_key_hashes(
    df: DataFrame,
    key: str,
    condition: Column | None = None,
    aggregates: Sequence[PartialAggregate] = (),
) -> DataFrame:
    """Use `find_frequent_values` to find the hashes of keys, including null, that would fill a shuffle partition."""
    hot_share = min(
        max(1 / get_shuffle_partitions(df.sparkSession), MIN_HOT_SHARE), MAX_HOT_SHARE
    )
    key_hash = (
        F.xxhash64(key) if condition is None else F.when(condition, F.xxhash64(key))
    )
    return find_frequent_values(df, key_hash, hot_share, aggregates)


def compute_totals_and_key_counts(
    df: DataFrame, aggregates: Sequence[PartialAggregate], key: str, condition: Column
) -> DataFrame:
    """Return one row with `aggregates` over all rows and the `key_counts` for `apply_per_key`, using a single scan.

    The aggregates are null for empty input. Keys are counted only in rows that satisfy `condition`.
    """
    key_count = F.struct(
        "value", F.coalesce("approx_rows", F.lit(0)).alias("approx_rows"), "total_rows"
    )
    total_cols = (F.first(f"`{agg.name}`").alias(agg.name) for agg in aggregates)
    # These few rows all come from one merged sketch, so they are already in a single partition.
    hot_keys_df = _find_hot_key_hashes(df, key, condition, aggregates).coalesce(1)
    return hot_keys_df.agg(*total_cols, F.collect_list(key_count).alias("key_counts"))


def apply_per_key(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    hot_transform: Callable[[DataFrame], DataFrame],
    fanout: int = 1,
    key_counts: Sequence[Row] | None = None,
) -> DataFrame:
    """Apply a per-key transformation, with a single shuffle for regular keys and a separate path for hot keys.

    The key column is scanned eagerly to detect hot keys. Their rows are passed without repartitioning to
    `hot_transform`, which must keep them distributed across tasks. All other rows are passed to `transform`,
    partitioned by `key` into tasks sized for `fanout` copies of each row. Pass the `key_counts` from
    `compute_totals_and_key_counts` to skip the scan.
    """
    frequent_keys = (
        _find_hot_key_hashes(df, key).collect() if key_counts is None else key_counts
    )
    estimated_rows = fanout * (
        frequent_keys[0].total_rows if frequent_keys else df.count()
    )
    hot_hashes = sorted(
        row.value for row in frequent_keys if row.approx_rows >= MIN_HOT_ROWS
    )
    if not hot_hashes:
        return transform(repartition_by_workload(df, key, estimated_rows))
    is_hot = F.xxhash64(key).isin(hot_hashes)
    return transform(
        repartition_by_workload(df.filter(~is_hot), key, estimated_rows)
    ).unionByName(hot_transform(df.filter(is_hot)))


class SkewAwareLookup:
    """A materialized lookup table with one row per `key`, for joining to DataFrames with skewed keys.

    Its files are kept until the application exits. In a long-running job, use a `with` block to delete them earlier.
    Set `sparse` if most of the rows it is joined to will have no match.
    """

    def __init__(self, df: DataFrame, key: str, sparse: bool = False):
        spark = df.sparkSession
        self._key, self._sparse = key, sparse
        self._folder = storage.TemporaryFolder(
            spark, get_checkpoint_dir(spark), "lookup"
        )
        self.rows = save_table(df, self._folder.path)
        self._is_small = storage.fits_broadcast_threshold(spark, self._folder.path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard()

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Return the equivalent of `df.join(lookup, key, how)`, handling skewed keys.

        The lookup is broadcast if its measured size fits the broadcast threshold. Otherwise, rows with hot keys
        (including null) are broadcast-joined to just their lookup rows, of which there are at most 2,000. Only the
        remaining rows are shuffled, and adaptive query execution handles any residual skew. A sparse lookup also
        avoids shuffling the rows that a Bloom filter of its keys rules out.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A {how} join cannot be split by the keys of its left side"
            )
        if self._is_small:
            return df.join(F.broadcast(self.rows), self._key, how)
        keys_df = self.rows.select(self._key)
        if not self._sparse or keys_df.dtypes != df.select(self._key).dtypes:
            return self._join_around_hot_keys(df, how)
        candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df)
        joined_df = self._join_around_hot_keys(candidates_df, how)
        return (
            joined_df.unionByName(unmatched_df, allowMissingColumns=True)
            if how in ("left", "left_anti")
            else joined_df
        )

    def _join_around_hot_keys(self, df: DataFrame, how: str) -> DataFrame:
        hot_hashes = sorted(
            row.value for row in _find_hot_key_hashes(df, self._key).collect()
        )
        if not hot_hashes:
            return df.join(self.rows, self._key, how)
        is_hot = F.xxhash64(self._key).isin(hot_hashes)
        hot_joined_df = df.filter(is_hot).join(
            F.broadcast(self.rows.filter(is_hot)), self._key, how
        )
        return df.filter(~is_hot).join(self.rows, self._key, how).union(hot_joined_df)
