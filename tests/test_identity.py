"""Check near-duplicate detection and graph algorithms against brute force. All email addresses are synthetic."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from spendtrail.identity.graph import connected_components, resolve_pointer_chains
from spendtrail.identity.spelling import find_typo_pairs
from spendtrail.workspace import create_local_dataframe
from tests.compare import assert_same_rows

LINKS_SCHEMA = "source int, target int"


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def test_typo_pairs_are_exactly_those_at_edit_distance_one(spark):
    rng = random.Random(3)
    emails = [
        "".join(rng.choices("aAb@ \U0001f381", k=rng.randint(0, 5))) for _ in range(300)
    ]
    for length in range(1, 40):
        original = "".join(rng.choices("aab", k=length)) + "@x"
        position = rng.randrange(len(original))
        replacement = rng.choice(
            ["", "z", original[position] * 2, original[position] + "z"]
        )
        emails += [
            original,
            original[:position] + replacement + original[position + 1 :],
        ]
    counts = Counter(email.strip(" ").lower() for email in emails if "@" in email)
    expected = [
        (a, b, counts[a], counts[b], a if counts[a] >= counts[b] else b)
        for a, b in combinations(sorted(counts), 2)
        if edit_distance(a, b) == 1
    ]
    assert_same_rows(
        find_typo_pairs(
            create_local_dataframe(spark, [(None,), *zip(emails)], "email string")
        ),
        expected,
    )


def test_typo_search_scales_to_long_runs_of_one_character(spark):
    emails = [("a" * 60_000 + "@x",), ("a" * 60_001 + "@x",), ("a" * 59_998 + "bb@x",)]
    pairs = find_typo_pairs(create_local_dataframe(spark, emails, "email string"))
    assert_same_rows(
        pairs.selectExpr("length(email_a)", "length(email_b)"), [(60_002, 60_003)]
    )


def test_connected_components_of_long_chains_cycles_and_star(spark):
    nodes = random.Random(5).sample(range(1_000), 1_000)
    components = [
        nodes[:400],
        sorted(nodes[400:600]),
        nodes[600:603],
        nodes[603:604],
        nodes[604:],
    ]
    chain, ordered_chain, cycle, singleton, star = components
    edges = [
        *pairwise(chain),
        *pairwise(ordered_chain),
        *pairwise(cycle * 2),
        singleton * 2,
    ]
    edges += [(leaf, star[0]) for leaf in star[1:]]
    expected = [
        (node, min(component)) for component in components for node in component
    ]
    assert_same_rows(
        connected_components(create_local_dataframe(spark, edges, LINKS_SCHEMA)),
        expected,
    )


def test_connected_components_of_random_graph(spark):
    rng = random.Random(8)
    edges = [(rng.randrange(2_000), rng.randrange(2_000)) for _ in range(1_100)]
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    expected = [(node, min(component)) for node, component in components.items()]
    assert_same_rows(
        connected_components(create_local_dataframe(spark, edges, LINKS_SCHEMA)),
        expected,
    )


def test_long_pointer_chain_resolves_to_terminal_node(spark):
    pointers = create_local_dataframe(
        spark, [*pairwise(range(301)), (-1, 150), (-2, -3)], LINKS_SCHEMA
    )
    assert_same_rows(
        resolve_pointer_chains(pointers),
        [*((node, 300) for node in range(-1, 300)), (-2, -3)],
    )


def test_pointer_cycle_raises_instead_of_looping_forever(spark):
    with pytest.raises(ValueError, match="loop"):
        resolve_pointer_chains(
            create_local_dataframe(spark, [(1, 2), (2, 3), (3, 1)], LINKS_SCHEMA)
        )
