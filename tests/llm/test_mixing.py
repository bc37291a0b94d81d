from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from spendtrail.llm.mixing import apply_mix, apportion, assign_cyclic_weights, plan_mix
from spendtrail.llm.queries import source_mix
from spendtrail.workspace import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cross_join,
    generate_random_text,
    with_conflicting_columns,
)


def make_docs_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, source string, text string")
    )


def reference_apportionment(votes, seats):
    allocation = [0] * len(votes)
    for _ in range(seats):
        allocation[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * allocation[party] + 1),
            )
        ] += 1
    return allocation


def reference_targets(source_sizes):
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        tokens_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * tokens_per_weight > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * tokens_per_weight for source, weight in weights.items()
            }
        targets |= {
            source: 2 * source_sizes[source]
            for source in capped_sources
            if weights.pop(source)
        }


def assert_mix_matches_targets(plan_rows, tolerance):
    source_sizes = Counter()
    sampled_tokens = Counter()
    for row in plan_rows:
        source_sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
        assert 0 <= row.taken <= 2 * row.size
    targets = reference_targets(source_sizes)
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
    assert all(
        abs(sampled_tokens[source] - target) <= tolerance
        for source, target in targets.items()
    )


def test_apportionment_matches_sequential_sainte_lague(spark):
    rng = Random(1)
    cases = [
        ([5, 5, 5], 4),
        ([9, 3, 1], 5),
        ([7], 3),
        ([4, 0, 2], 0),
        ([10**6, 1, 0], 500),
        ([1] * 40, 7),
    ]
    cases += [
        ([rng.randint(1, 30) ** 3 for _ in range(12)], rng.randint(1, 400))
        for _ in range(30)
    ]
    rows = [
        (case_id, party, party_votes, sum(votes), len(votes), total_seats)
        for case_id, (votes, total_seats) in enumerate(cases)
        for party, party_votes in enumerate(votes)
    ]
    parties_df = create_local_dataframe(
        spark,
        rows,
        "house int, party int, votes long, total long, parties long, size long",
    )
    result_df = apportion(
        parties_df,
        ["house"],
        "party",
        *map(F.col, ("votes", "total", "parties", "size"))
    )
    assert [row.seats for row in sorted(result_df.collect())] == [
        seats for case in cases for seats in reference_apportionment(*case)
    ]


def test_mix_is_order_independent_with_edge_cases_and_skewed_source(spark, as_at_scale):
    sources = ["hot", "hot", "hot", None, "", "null", "é", "😀", "￿"]
    rows = [
        (i, sources[i % 9], generate_random_text(i, 1 + i % 90)) for i in range(600)
    ]
    rows += [(1000 + i, "odd", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "hot", "no id"),
        (2000, "void", None),
        (2001, "long", generate_random_text(0, 9000)),
        *[rows[5]] * 30,
    ]
    docs_df = make_docs_df(spark, rows)
    plan_df, reordered_plan_df = (
        plan_mix(
            df, assign_cyclic_weights(df, (3, 1, 2)), block_tokens=8, shard_docs=100
        )
        for df in (docs_df, make_docs_df(spark, rows[::-1]).repartition(5))
    )
    plan_rows = plan_df.collect()
    assert len(plan_rows) == len(rows) and Counter(plan_rows) == Counter(
        reordered_plan_df.collect()
    )
    assert_mix_matches_targets(plan_rows, tolerance=24)
    assert {row.shard for row in plan_rows if row.source == "hot"} == {0, 1, 2}

    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert_no_python_or_cross_join(mixed_df)
    texts = {doc_id: text for doc_id, _, text in rows}
    remaining_tokens = Counter()
    for row in plan_rows:
        remaining_tokens[row.doc_id] += row.taken
    for row in mixed_df.collect():
        assert texts[row.doc_id].startswith(row.text)
        remaining_tokens[row.doc_id] -= len(row.text.encode().split())
    assert not any(remaining_tokens.values())


def test_sampling_depends_on_seed_and_excludes_unweighted_sources(spark):
    docs_df = make_docs_df(
        spark, [(i, "ab"[i % 2], generate_random_text(i, 16)) for i in range(200)]
    )
    weights_df = create_local_dataframe(
        spark, [("a", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    first_sample, second_sample = (
        plan_mix(docs_df, weights_df, 0.2, seed=seed).filter("taken > 0").collect()
        for seed in (1, 2)
    )
    assert {row.source for row in first_sample} == {"a"} and sum(
        row.taken for row in first_sample
    ) == 640
    assert {row.doc_id for row in first_sample} != {row.doc_id for row in second_sample}


@pytest.mark.parametrize("rows", [[], [(1, "a", None), (2, None, "")]])
def test_samples_nothing_when_input_has_no_tokens(spark, rows):
    docs_df = make_docs_df(spark, rows)
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, [1]))
    assert [(row.target, row.taken) for row in plan_df.collect()] == [(0, 0)] * len(
        rows
    )


def test_query_meets_source_targets_within_tolerance(spark, shop_dir):
    assert_mix_matches_targets(source_mix(spark, shop_dir).collect(), tolerance=64)
