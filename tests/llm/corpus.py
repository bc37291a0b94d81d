"""Small test corpora. All text is synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.workspace import create_local_dataframe
from tests.frames import get_physical_plan

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "variant",
    "row",
    "size",
    "count",
    "key",
    "line",
    "lines",
    "line_id",
    "place",
    "dropped",
    "fingerprint",
    "node",
    "anchor",
    "spans",
    "score",
    "toxic",
    "n_words",
    "kept",
    "shard",
    "target",
    "taken",
    "left",
    "identity",
    "entry",
    "conversation",
    "part",
    "messages",
    "block",
    "rank",
    "distance",
    "rest",
    "component_id",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "a\xa0b c\x1cd\x85e",
    "\x00 nul",
    "ÄÖ İ ǅ 😀😀 日本語",
    "x" * 20_000,
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows, with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_local_dataframe(spark, list(rows), "doc_id long, text string")
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that operators must tolerate: names that collide with internal ones, and an unsortable map."""
    unsortable_col = F.create_map(F.lit("extra"), F.lit(1))
    return df.withColumns(
        {
            **{name: F.lit("extra") for name in CONFLICTING_COLUMNS},
            "tags": unsortable_col,
        }
    )


def generate_random_text(seed: int, num_words: int, vocab_size: int = 100_000) -> str:
    """Generate a string of random words of varying length."""
    word_ids = Random(seed).choices(range(1, vocab_size + 1), k=num_words)
    return " ".join(
        f"{word_id * 2654435761:x}"[: 3 + word_id % 9] for word_id in word_ids
    )


def brute_force_connected_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component by checking every pair."""
    nodes = sorted(nodes)
    roots = {node: node for node in nodes}
    for index, right in enumerate(nodes):
        for left in nodes[:index]:
            if roots[left] != roots[right] and has_edge(left, right):
                new_root, old_root = sorted((roots[left], roots[right]))
                roots = {
                    node: new_root if root == old_root else root
                    for node, root in roots.items()
                }
    return roots


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python operators, Cartesian products or nested loop joins."""
    plan = get_physical_plan(df)
    assert not any(
        operator in plan
        for operator in ("Python", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )
