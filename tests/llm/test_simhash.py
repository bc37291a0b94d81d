from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from spendtrail.llm.gray_index import GrayIndex, gray_rank, link_groups
from spendtrail.llm.queries import simhash_near_dedup
from spendtrail.llm.simhash import drop_near_duplicates, simhash_components
from spendtrail.sources.shop import read_shop_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_connected_components,
    generate_random_text,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in bit_columns),
        2,
    )


def brute_force_clusters(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    roots = brute_force_connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    return {(doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id in texts}


def generate_clustered_fingerprints(seed, count):
    rng = Random(seed)
    centers = [rng.getrandbits(64) for _ in range(5)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(6)))
        for _ in range(count)
    )
    return np.unique(
        np.array([rng.choice(centers) ^ mask for mask in flip_masks], np.uint64)
    )


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63, 2**64 - 1], np.uint64)
    assert (gray_rank(ranks ^ ranks >> np.uint64(1)) == ranks).all()


@pytest.mark.parametrize("count", [1, 2, 5, 700])
def test_index_finds_exactly_the_pairs_within_hamming_distance(count):
    fingerprints = generate_clustered_fingerprints(count, count)
    fingerprints = fingerprints[np.argsort(gray_rank(fingerprints))]
    matches = GrayIndex(fingerprints).search(
        fingerprints,
        np.zeros(len(fingerprints), int),
        np.full(len(fingerprints), len(fingerprints)),
        3,
    )
    assert set(zip(*matches)) == set(
        zip(*np.nonzero(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3))
    )


def test_link_groups_preserves_connected_components_within_each_group():
    groups = [
        generate_clustered_fingerprints(1, 500),
        generate_clustered_fingerprints(1, 300),
        generate_clustered_fingerprints(2, 1),
    ]
    fingerprints = np.concatenate(groups)
    group_sizes = np.array([len(group) for group in groups])
    group_ids = np.repeat(np.arange(3), group_sizes).tolist()
    values = fingerprints.tolist()
    edges = {
        frozenset(pair) for pair in zip(*link_groups(fingerprints, group_sizes, 3))
    }
    nodes = range(len(fingerprints))
    expected = brute_force_connected_components(
        nodes,
        lambda a, b: group_ids[a] == group_ids[b]
        and (values[a] ^ values[b]).bit_count() <= 3,
    )
    assert (
        brute_force_connected_components(nodes, lambda a, b: frozenset((a, b)) in edges)
        == expected
    )
    assert len(edges) < len(fingerprints)


@pytest.mark.parametrize("max_group", [4096, 16])
def test_components_match_brute_force_regardless_of_max_group_size(
    spark, as_at_scale, max_group
):
    rng = Random(1)
    words = generate_random_text(1, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords",
        "äö İ ǅ 😀😀 日本語",
        "la " * 70_000,
    ]
    for i in range(300):
        edited_words = list(words)
        edited_words[rng.randrange(400)] = f"edit{i}"
        texts.append(" ".join(edited_words))
        words = edited_words if i % 10 == 0 else words
    actual = simhash_components(
        documents(spark, enumerate(texts)), max_group=max_group
    ).collect()
    assert {
        (row[0], row[1] % 2**64, row[2]) for row in actual
    } == brute_force_clusters(dict(enumerate(texts)))


def test_keeps_one_row_per_cluster(spark):
    text = generate_random_text(1, 100)
    docs_df = documents(
        spark,
        [
            (5, text),
            *[(3, text.upper())] * 2,
            (None, text),
            (7, None),
            (8, ""),
            (9, "x"),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [0, 3, 7, 9]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, shop_dir):
    texts = dict(
        read_shop_table(spark, shop_dir, "documents").select("doc_id", "text").collect()
    )
    expected = {
        (doc_id, f"{fingerprint:016x}", root)
        for doc_id, fingerprint, root in brute_force_clusters(texts)
    }
    assert set(map(tuple, simhash_near_dedup(spark, shop_dir).collect())) == expected
