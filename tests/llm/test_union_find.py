from itertools import pairwise
from random import Random

from spendtrail.llm.staging import Staging
from spendtrail.llm.union_find import union_find
from spendtrail.workspace import create_local_dataframe
from tests.compare import assert_same_rows


def test_finds_components_in_chain_cycle_star_and_random_graphs(spark):
    rng = Random(1)
    nodes = rng.sample(range(-500, 500), 1000)
    components = [
        nodes[:200],
        sorted(nodes[200:400]),
        nodes[400:403],
        nodes[403:404],
        nodes[404:700],
        nodes[700:],
    ]
    chain, sorted_chain, cycle, singleton, star, random_graph = components
    edges = [
        *pairwise(chain),
        *pairwise(sorted_chain),
        *pairwise(cycle * 3),
        singleton * 2,
    ]
    edges += [(leaf, max(star)) for leaf in star]
    edges += [
        (node, neighbor)
        for i, node in enumerate(random_graph[1:], 1)
        for neighbor in rng.choices(random_graph[:i], k=2)
    ]
    with Staging(spark, "test") as staging:
        roots_df = union_find(
            create_local_dataframe(spark, edges, "source long, target long"), staging
        )
        assert_same_rows(
            roots_df,
            [
                (node, min(component))
                for component in components
                for node in sorted(component)[1:]
            ],
        )
