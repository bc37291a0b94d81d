"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendtrail.llm.gray_index import link_groups
from spendtrail.llm.staging import Staging
from spendtrail.llm.texts import select_id_and_bytes, map_slices, variant
from spendtrail.llm.union_find import union_find
from spendtrail.operators.skew import SkewAwareLookup

_SEED = 42
_VOTE_BATCH_SIZE = 2**16 - 1
# A candidate group contains the fingerprints for which `fingerprint & mask` equals `pattern`.
_GROUP_KEY = ["mask", "pattern"]


def fingerprint(text: bytes, shingle_size: int = 3) -> int:
    """Compute a text's 64-bit SimHash from the XXH64 hashes of its word shingles, after ASCII lowercasing.

    A bit is set if it is set in more than half of the hashes. A text with fewer than `shingle_size` words is treated
    as a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(votes > len(hashes) // 2), "little")


def simhash_components(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3, max_group: int = 4096
) -> DataFrame:
    """Find the connected components of documents whose fingerprints are within Hamming distance `max_distance`.

    Returns one row per input row with `doc_id`, `fingerprint` (64 bits stored as a long) and `component_id`, the
    minimum `doc_id` in the component.

    Fingerprints are deduplicated, then split into candidate groups of at most `max_group` members so that every
    near-duplicate pair shares a group. Each group is searched with a Gray code index. No matching pair is missed.

    Null and empty texts have fingerprint 0 and are matched like any other text. A row with a null id is assigned the
    component of an identical fingerprint if one exists, and a null component otherwise. Rows with the same id should
    have the same text, or their components may merge. Empty input returns an empty DataFrame.
    """
    if shingle_size < 1 or not 0 <= max_distance < 64 or max_group < 2**max_distance:
        raise ValueError(
            "Shingles need a word, and max_group must be at least 2 to the power of max_distance"
        )

    def compute_fingerprints(batch: pa.RecordBatch) -> list:
        values = [fingerprint(text, shingle_size) for text in batch["text"].to_pylist()]
        return [batch["doc_id"], np.array(values, np.uint64).view(np.int64)]

    with Staging(docs.sparkSession, "simhash") as staging:
        fingerprints = staging.result(
            map_slices(
                select_id_and_bytes(docs),
                compute_fingerprints,
                "doc_id long, fingerprint long",
            )
        )
        nodes = staging.step(
            fingerprints.dropna()
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("node"))
        )
        roots = union_find(
            _find_near_duplicate_edges(
                _build_candidate_groups(nodes, max_distance, max_group, staging),
                max_distance,
            ),
            staging,
        )
        components = nodes.join(roots, "node", "left").selectExpr(
            "fingerprint", "coalesce(root, node) AS component_id"
        )
        return (
            SkewAwareLookup(components, "fingerprint")
            .join_to(fingerprints, "left")
            .select("doc_id", "fingerprint", "component_id")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one full row for the minimum `doc_id` in each component. All rows with a null id are retained."""
    components = simhash_components(docs, shingle_size, max_distance)
    canonical_ids = (
        components.filter("doc_id = component_id").select("doc_id").distinct()
    )
    unique_docs = (
        docs.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), variant()).alias("row"))
    )
    return (
        unique_docs.join(canonical_ids, "doc_id", "left_semi")
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def _build_candidate_groups(
    nodes: DataFrame, max_distance: int, max_group: int, staging: Staging
) -> DataFrame:
    """Bucket fingerprints into candidate groups and return one `members` array per group.

    The bits are divided into `max_distance + 1` bands. By the pigeonhole principle, near-duplicate fingerprints match
    in at least one band. Oversized groups are split recursively on the bits that vary among their members.
    """
    n_bands = max_distance + 1

    def build_masks_sql(bits_sql: str) -> str:
        set_bits_sql = (
            f"filter(sequence(0, 63), place -> getbit({bits_sql}, place) = 1)"
        )
        band_bits_sql = f"filter({set_bits_sql}, (place, n) -> n % {n_bands} = way)"
        return f"transform(sequence(0, {n_bands - 1}), way -> aggregate({band_bits_sql}, 0L, (m, place) -> m | 1L << place))"

    def explode_bands(members: DataFrame) -> DataFrame:
        exploded = members.withColumn("more", F.explode("masks")).withColumn(
            "mask", F.expr("mask | more")
        )
        return exploded.selectExpr(
            "node", "fingerprint", "mask", "fingerprint & mask AS pattern"
        )

    initial_masks = nodes.sparkSession.sql(f"SELECT {build_masks_sql('-1L')}").first()[
        0
    ]
    members = explode_bands(
        nodes.withColumns(
            {"mask": F.lit(0).cast("long"), "masks": F.lit(initial_masks)}
        )
    )
    members_by_depth = []
    while True:
        group_stats = members.groupBy(*_GROUP_KEY).agg(
            F.count("*").alias("size"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        oversized_groups = staging.step(
            group_stats.filter(group_stats["size"] > max_group).selectExpr(
                *_GROUP_KEY, f"{build_masks_sql('varying')} AS masks"
            )
        )
        if oversized_groups.isEmpty():
            break
        members_by_depth.append(
            members.join(oversized_groups, _GROUP_KEY, "left_anti").withColumn(
                "depth", F.lit(len(members_by_depth))
            )
        )
        members = staging.step(
            explode_bands(members.join(oversized_groups, _GROUP_KEY)).distinct()
        )

    all_members = reduce(
        DataFrame.unionByName,
        members_by_depth,
        members.withColumn("depth", F.lit(len(members_by_depth))),
    )
    groups = all_members.groupBy("depth", *_GROUP_KEY).agg(
        F.collect_list(F.struct("fingerprint", "node")).alias("members")
    )
    return groups.filter(F.size("members") > 1).select("members")


def _find_near_duplicate_edges(groups: DataFrame, max_distance: int) -> DataFrame:
    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints, nodes = (
                field.to_numpy() for field in batch["members"].flatten().flatten()
            )
            group_sizes = batch["members"].value_lengths().to_numpy()
            sources, targets = link_groups(
                fingerprints.view(np.uint64), group_sizes, max_distance
            )
            yield pa.record_batch({"source": nodes[sources], "target": nodes[targets]})

    return groups.mapInArrow(generate_edges, "source long, target long")
