from math import inf, nan

import numpy as np
import pytest

from spendtrail.llm.neighbours import CollisionIndex, nearest_neighbours
from spendtrail.llm.queries import nearest_embeddings
from spendtrail.sources.shop import read_shop_table
from spendtrail.workspace import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )


def compute_recall(result_rows, vectors, query_ids):
    """Return recall@10 against brute-force search, also asserting that ranks and distances are exact."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = 0
    for query_id in query_ids:
        distances = dict(
            zip(ids.tolist(), np.linalg.norm(matrix - vectors[query_id], axis=1))
        )
        del distances[query_id]
        neighbours = sorted(row[1:] for row in result_rows if row[0] == query_id)
        assert [rank for rank, _, _ in neighbours] == list(range(1, 11))
        assert neighbours == sorted(neighbours, key=lambda row: (row[2], row[1]))
        assert all(
            distance == pytest.approx(distances[vec_id], rel=1e-12)
            for _, vec_id, distance in neighbours
        )
        hits += len(
            {row[1] for row in neighbours}
            & set(
                sorted(distances, key=lambda vec_id: (distances[vec_id], vec_id))[:10]
            )
        )
    return hits / (10 * len(query_ids))


def test_query_meets_recall_target(spark, data_root):
    vectors = dict(
        read_shop_table(spark, f"{data_root}/sf0.1", "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    result_df = nearest_embeddings(spark, f"{data_root}/sf0.1")
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            result_df.collect(),
            vectors,
            [vec_id for vec_id in vectors if vec_id % 100 == 0],
        )
        >= 0.95
    )


def test_tiled_search_handles_multiscale_clusters_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(1)
    points = np.concatenate(
        [rng.normal(size=(300, 16)) * scale + scale for scale in (1e-6, 1, 1e6)]
    )
    vectors = dict(enumerate([*points.tolist(), *[points[450].tolist()] * 450]))
    vectors_df = make_vectors_df(spark, list(vectors.items()))
    result_rows = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 4 = 0"), tile_rows=300
    ).collect()
    assert compute_recall(result_rows, vectors, range(0, len(vectors), 4)) >= 0.95


def test_search_verifies_small_fraction_of_vectors():
    points = np.random.default_rng(2).normal(size=(8000, 16))
    index = CollisionIndex(np.arange(8000), points, projections=128, seed=0)
    for query_id in range(20):
        index.search(points[query_id], query_id, k=10, needed=77)
    assert index.verified < 0.05 * 20 * 8000


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [1.0, -inf],
    ]
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (None, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (2, [1.0, -1.0]),
        (4, [-1.0, 0.0]),
    ]
    vectors_df = make_vectors_df(spark, [*rows, (5, [1.0, 0.0, 0.0])])
    result_rows = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3, 4)")
    ).collect()
    assert sorted(map(tuple, result_rows)) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, 2.0),
    ]


def test_empty_vectors_or_queries_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = make_vectors_df(spark, [])
    assert (
        nearest_neighbours(vectors_df, empty_df).collect()
        == nearest_neighbours(empty_df, vectors_df).collect()
        == []
    )
