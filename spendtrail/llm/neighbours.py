"""Approximate nearest neighbour search using query-aware LSH (QALSH) with collision counting.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search" (2015).
"""

from math import ceil, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendtrail.session import get_shuffle_partitions

# Probability that a vector exactly one radius from the query falls in a window extending one radius to either side.
_COLLISION_PROBABILITY = 2 * NormalDist().cdf(1) - 1
_LEAST_GROWTH, _MOST_GROWTH = 1.1, 8.0
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    projections: int = 128,
    recall: float = 0.97,
    tile_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours by Euclidean distance, excluding the query's own id.

    Both inputs have `vec_id` and `embedding`. The result has `query_id`, a 1-based `rank`, `vec_id` and the exact
    `distance`; ties go to the smaller id. Each true neighbour is found with a probability of about `recall` or more.
    More `projections` leave fewer candidates to verify.

    All vectors are indexed in shards of about `tile_rows` rows. Each task searches one shard for one block of that many
    queries, so nothing is broadcast. Shards are partitioned by id, so duplicate vectors do not cause skew.

    Rows with a null id are ignored, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. A query is compared only with vectors of the same dimension. Rows that share an id are deduplicated, keeping
    the minimum distance. If either input is empty, the result is empty.
    """
    if min(k, projections, tile_rows) < 1 or not 0 < recall < 1:
        raise ValueError(
            "k, projections and tile_rows must be at least 1, and recall between 0 and 1"
        )
    collision_stddev = sqrt(
        projections * _COLLISION_PROBABILITY * (1 - _COLLISION_PROBABILITY)
    )
    min_collisions = min(
        max(
            int(
                projections * _COLLISION_PROBABILITY
                - NormalDist().inv_cdf(recall) * collision_stddev
            ),
            1,
        ),
        projections,
    )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _NEIGHBOUR_SCHEMA.empty_table()
        index = CollisionIndex(
            shard["vec_id"].to_numpy(), _to_embedding_matrix(shard), projections, seed
        )
        query_ids = block["vec_id"].to_numpy()
        ids, distances = zip(
            *(
                index.search(query, query_id, k, min_collisions)
                for query, query_id in zip(_to_embedding_matrix(block), query_ids)
            )
        )
        repeated_query_ids = np.repeat(
            query_ids, [len(neighbour_ids) for neighbour_ids in ids]
        )
        return pa.table(
            [repeated_query_ids, np.concatenate(ids), np.concatenate(distances)],
            schema=_NEIGHBOUR_SCHEMA,
        )

    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    num_shards, num_blocks = (
        max(ceil(df.count() / tile_rows), 1) for df in (vectors, queries)
    )
    tile_cols = ["shard", "block", "dimensions"]
    tiled_dfs = _assign_tiles(
        vectors, "shard", num_shards, "block", num_blocks
    ), _assign_tiles(queries, "block", num_blocks, "shard", num_shards)
    # Tiles are small but compute-heavy, so set the partition count explicitly to stop AQE from coalescing them.
    left, right = (
        df.repartition(get_shuffle_partitions(df.sparkSession), *tile_cols).groupBy(
            *tile_cols
        )
        for df in tiled_dfs
    )
    candidates = left.cogroup(right).applyInArrow(
        search_tile, "query_id long, vec_id long, distance double"
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("distance").alias("distance")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).filter(F.col("rank") <= k)


class CollisionIndex:
    """An in-memory index of one shard, with the vectors sorted by their projection onto each random direction."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projections: int, seed: int
    ):
        self._ids, self._vectors = ids, vectors
        self._directions = np.random.default_rng(seed).standard_normal(
            (projections, vectors.shape[1])
        )
        projected = self._directions @ vectors.T
        order = np.argsort(projected, axis=1)
        self._rows = order.astype(np.min_scalar_type(len(ids))).ravel()
        # Complex numbers sort by real part first, so a single searchsorted call covers all projections.
        self._arrays = np.arange(projections)
        self._sorted = (
            self._arrays[:, None] + 1j * np.take_along_axis(projected, order, axis=1)
        ).ravel()
        self._first_radius = max(
            np.median(np.abs(projected[0])) / 1000, np.finfo(float).tiny
        )
        self.verified = 0

    def search(
        self, query: np.ndarray, query_id: int, k: int, needed: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the `k` nearest vectors among those with at least `needed` collisions.

        Uses virtual rehashing: widen the windows, counting only the newly covered ranges, until `k` verified vectors
        lie within the radius. By then, any closer vector has been verified with high probability.
        """
        centres = self._directions @ query
        low = high = np.searchsorted(self._sorted, self._arrays + 1j * centres)
        collisions = np.zeros(len(self._ids), np.int64)
        visited = self._ids == query_id
        ids = self._ids[:0]
        distances = np.empty(0)
        radius = self._first_radius
        while True:
            new_low = np.searchsorted(
                self._sorted, self._arrays + 1j * (centres - radius)
            )
            new_high = np.searchsorted(
                self._sorted, self._arrays + 1j * (centres + radius), "right"
            )
            new_ranges = zip(
                np.r_[new_low, high].tolist(), np.r_[low, new_high].tolist()
            )
            collisions += np.bincount(
                np.concatenate([self._rows[a:b] for a, b in new_ranges]),
                minlength=len(visited),
            )
            low, high = new_low, new_high

            candidates = np.flatnonzero((collisions >= needed) & ~visited)
            if len(candidates):
                visited[candidates] = True
                self.verified += len(candidates)
                exact_distances = np.sqrt(
                    np.square(self._vectors[candidates] - query).sum(axis=1)
                )
                ids, distances = _top_k(
                    np.r_[ids, self._ids[candidates]],
                    np.r_[distances, exact_distances],
                    k,
                )
            kth_distance = distances[-1] if len(ids) == k else np.inf
            if kth_distance <= radius or visited.all():
                return ids, distances
            # Collision counts grow no faster than the radius, so this step is unlikely to overshoot.
            top_k_cutoff = np.partition(collisions, -min(k + 1, len(visited)))[
                -min(k + 1, len(visited))
            ]
            radius = min(
                radius
                * min(max(needed / max(top_k_cutoff, 1), _LEAST_GROWTH), _MOST_GROWTH),
                kth_distance,
            )


def _top_k(
    ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, distances))
    top_idx = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_idx], distances[top_idx]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    # Spark orders NaN above infinity, and array_contains returns null if the value is absent and the array has a null.
    max_abs = F.greatest(F.abs(F.array_max(embedding)), F.abs(F.array_min(embedding)))
    is_valid = (
        (max_abs > 0)
        & (max_abs < float("inf"))
        & ~F.array_contains(embedding.cast("array<double>"), float("inf"))
    )
    return df.filter(F.col("vec_id").isNotNull() & is_valid).select(
        F.col("vec_id").cast("long"), "embedding"
    )


def _assign_tiles(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    return df.select(
        "*",
        F.size("embedding").alias("dimensions"),
        F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
        .cast("int")
        .alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
