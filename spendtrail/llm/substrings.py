"""Deduplicate exact substrings across documents, using fixed-size word blocks as anchors.

Any passage of the minimum length contains a full block of half that length, regardless of block alignment in the
earlier document. Only those blocks are indexed. Every sliding window of the same size probes the index, and hits are
extended into full matches.
"""

from functools import reduce
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from spendtrail.llm.staging import Staging
from spendtrail.llm.texts import (
    SPANS_TYPE,
    Words,
    select_id_and_bytes,
    map_slices,
    merge_spans,
)

_DOC_KEY = ["doc_id", "variant"]
# One probe is shuffled per word in the corpus, so its position and text checksum are packed into one long, `place`.
_UNPACK_EXPRS = (
    "anchor",
    "doc_id",
    "place & 4294967295 AS variant",
    "int(shiftright(place, 32)) AS position",
)


class _WindowSizes(NamedTuple):
    """The minimum passage length to remove (`window`) and the anchor length (`block`), both in words."""

    window: int
    block: int


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, waves: int = 3
) -> DataFrame:
    """Remove every sequence of `min_words` or more words that also appears in a document with a smaller `doc_id`.

    Matching uses the original input, and repeats within a single document are kept. Returns one row per input row with
    `doc_id`, `n_words`, `n_removed`, `removed_spans` (end-exclusive word ranges) and the remaining `text`. Whitespace
    is preserved except after removed words.

    The index has one row per anchor, so a passage shared by many documents costs one row per document rather than one
    per pair, and adaptive query execution splits the skewed join. `waves` is the number of probe passes: higher values
    need more scans but less disk space.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other. Rows with a null id
    are excluded from matching and left intact. Empty input returns an empty DataFrame.
    """
    if min_words < 1 or waves < 1:
        raise ValueError("min_words and waves must be at least 1")
    sizes = _WindowSizes(min_words, min((min_words + 1) // 2, 63))
    texts = select_id_and_bytes(docs).withColumn("variant", F.crc32("text"))
    texts_with_id = texts.filter("doc_id IS NOT NULL")

    with Staging(docs.sparkSession, "passages") as staging:
        blocks = staging.step(
            _hash_anchors(texts_with_id, sizes.block, stride=sizes.block).selectExpr(
                *_UNPACK_EXPRS
            )
        )
        index = staging.step(
            blocks.groupBy("anchor").agg(F.min("doc_id").alias("first"))
        )
        hits_by_wave = [
            staging.step(_probe_anchor_index(texts_with_id, index, sizes, wave, waves))
            for wave in range(waves)
        ]
        hits = reduce(DataFrame.union, hits_by_wave)
        matched_blocks = blocks.join(
            staging.step(hits.select("anchor").distinct()), "anchor"
        )
        contexts = staging.step(
            _build_anchor_contexts(texts_with_id, matched_blocks, sizes)
        )
        extended_matches = staging.step(
            _extend_matches(texts_with_id, hits, contexts, sizes, staging)
        )
        confirmed_spans = extended_matches.select(
            *_DOC_KEY, F.explode("repeats").alias("span")
        )
        spans = confirmed_spans.union(
            _extend_against_all(extended_matches, contexts, sizes, staging)
        )
        spans_by_doc = staging.result(
            spans.groupBy(*_DOC_KEY).agg(F.collect_list("span").alias("spans"))
        )

    schema = f"doc_id long, n_words long, n_removed long, removed_spans {SPANS_TYPE}, text binary"
    return map_slices(
        texts.join(spans_by_doc, _DOC_KEY, "left"), _remove_spans, schema
    ).withColumn("text", F.col("text").cast("string"))


def _hash_anchors(
    texts: DataFrame, width: int, stride: int = 1, wave: int = 0, waves: int = 1
) -> DataFrame:
    def hash_windows(rows: pa.RecordBatch) -> list:
        row_indices, positions, hashes = Words(rows["text"].to_pylist()).windows(width)
        selected = np.flatnonzero(
            positions % stride == 0 if stride > 1 else hashes % waves == wave
        )
        row_indices = row_indices[selected]
        packed_positions = (
            positions[selected] << 32 | rows["variant"].to_numpy()[row_indices]
        )
        return [
            hashes[selected],
            rows["doc_id"].to_numpy()[row_indices],
            packed_positions,
        ]

    return map_slices(texts, hash_windows, "anchor long, doc_id long, place long")


def _probe_anchor_index(
    texts: DataFrame, index: DataFrame, sizes: _WindowSizes, wave: int, waves: int
) -> DataFrame:
    """Return the sliding windows in hash bucket `wave` that match a block from an earlier document."""
    index = index.filter(F.pmod("anchor", F.lit(waves)) == wave)
    probes = _hash_anchors(texts, sizes.block, wave=wave, waves=waves)
    return (
        probes.join(index.hint("shuffle_hash"), "anchor")
        .filter("first < doc_id")
        .selectExpr(*_UNPACK_EXPRS)
    )


def _build_anchor_contexts(
    texts: DataFrame, blocks: DataFrame, sizes: _WindowSizes
) -> DataFrame:
    """Return the distinct contexts around `blocks`, each with the minimum `doc_id` that contains it.

    A `context` consists of `lead` preceding words, the block itself, and enough trailing words to cover every window
    in which it is the first full block.
    """

    def extract_contexts(rows: pa.RecordBatch) -> list:
        records = []
        for row in rows.to_pylist():
            words = row["text"].split()
            for anchor, position in map(dict.values, row["blocks"]):
                prefix_len = min(position, sizes.block - 1)
                records.append(
                    (
                        anchor,
                        prefix_len,
                        b" ".join(
                            words[position - prefix_len : position + sizes.window]
                        ),
                        row["doc_id"],
                    )
                )
        return list(zip(*records))

    blocks_by_doc = blocks.groupBy(*_DOC_KEY).agg(
        F.collect_list(F.struct("anchor", "position")).alias("blocks")
    )
    contexts = map_slices(
        texts.join(blocks_by_doc, _DOC_KEY),
        extract_contexts,
        "anchor long, lead int, context binary, doc_id long",
    )
    return contexts.groupBy("anchor", "lead", "context").agg(
        F.min("doc_id").alias("first")
    )


def _extend_matches(
    texts: DataFrame,
    hits: DataFrame,
    contexts: DataFrame,
    sizes: _WindowSizes,
    staging: Staging,
) -> DataFrame:
    """Extend hits word by word against the earliest occurrence of their anchor, merging overlapping matches.

    Hits within one block length almost always belong to the same repeat, so only the first is extended. Unresolved
    windows that could still match are returned in `open`, and their anchors in `open_anchors`.
    """

    def extend_batch(rows: pa.RecordBatch) -> list:
        row_indices, _, hashes = Words(rows["text"].to_pylist()).windows(sizes.block)
        anchors_by_row = np.split(
            hashes, np.searchsorted(row_indices, np.arange(1, len(rows)))
        )
        results = (
            _extend_in_text(row, anchors, sizes)
            for row, anchors in zip(rows.to_pylist(), anchors_by_row)
        )
        return [rows["doc_id"], rows["variant"], *zip(*results)]

    hit_buckets = hits.groupBy(
        *_DOC_KEY, F.expr(f"position - position % {sizes.block} AS base")
    ).agg(
        F.min_by("anchor", "position").alias("anchor"),
        F.expr(f"bit_or(shiftleft(1L, position % {sizes.block})) AS marks"),
    )
    earliest_contexts = contexts.groupBy("anchor").agg(
        F.min(F.struct("first", "lead", "context")).alias("source")
    )
    buckets_by_doc = (
        hit_buckets.join(staging.step(earliest_contexts), "anchor")
        .groupBy(*_DOC_KEY)
        .agg(
            F.collect_list(
                F.struct("base", "marks", "source.lead", "source.context")
            ).alias("bunches")
        )
    )
    schema = f"repeats {SPANS_TYPE}, open array<struct<start: int, digest: binary>>, open_anchors array<long>"
    return map_slices(
        texts.join(buckets_by_doc, _DOC_KEY),
        extend_batch,
        f"doc_id long, variant long, {schema}",
    )


def _extend_in_text(
    row: dict, anchors: np.ndarray, sizes: _WindowSizes
) -> tuple[list, list, list]:
    words = row["text"].split()
    is_hit = np.zeros(len(words), bool)
    is_covered = np.zeros(len(words), bool)
    bit_offsets = np.arange(sizes.block)
    for bucket_start, hit_mask, prefix_len, context in map(dict.values, row["bunches"]):
        positions = bucket_start + np.flatnonzero(hit_mask >> bit_offsets & 1)
        is_hit[positions] = True
        first_hit = int(positions[0])
        context_words = context.split()
        start = first_hit - _common_prefix_length(
            words[max(first_hit - prefix_len, 0) : first_hit][::-1],
            context_words[:prefix_len][::-1],
        )
        end = first_hit + _common_prefix_length(
            words[first_hit : first_hit + sizes.window], context_words[prefix_len:]
        )
        if end - start >= sizes.window:
            is_covered[start:end] = True

    starts = np.arange(max(len(words) - sizes.window + 1, 0))
    hit_cumsum = np.r_[0, np.cumsum(is_hit)]
    covered_cumsum = np.r_[0, np.cumsum(is_covered)]
    has_hit = hit_cumsum[starts + sizes.block] > hit_cumsum[starts]
    starts = starts[
        has_hit
        & (
            covered_cumsum[starts + sizes.window] - covered_cumsum[starts]
            < sizes.window
        )
    ]
    hit_positions = np.flatnonzero(is_hit)
    is_unresolved = np.searchsorted(starts, hit_positions, "right") > np.searchsorted(
        starts, hit_positions - sizes.block, "right"
    )

    span_bounds = np.flatnonzero(
        np.diff(is_covered, prepend=False, append=False)
    ).tolist()
    unresolved_windows = [
        (start, _window_digest(words, start, sizes)) for start in starts.tolist()
    ]
    return (
        list(zip(span_bounds[::2], span_bounds[1::2])),
        unresolved_windows,
        anchors[hit_positions[is_unresolved]].tolist(),
    )


def _extend_against_all(
    extended_matches: DataFrame,
    contexts: DataFrame,
    sizes: _WindowSizes,
    staging: Staging,
) -> DataFrame:
    """Match unresolved windows against every occurrence of their anchors by joining on 128-bit window digests."""

    def hash_context_windows(rows: pa.RecordBatch) -> list:
        records = []
        for prefix_len, context, first_doc_id in map(dict.values, rows.to_pylist()):
            words = context.split()
            starts = range(min(prefix_len, len(words) - sizes.window) + 1)
            records += (
                (_window_digest(words, start, sizes), first_doc_id) for start in starts
            )
        return list(zip(*records))

    unresolved_anchors = extended_matches.select(
        F.explode("open_anchors").alias("anchor")
    ).distinct()
    candidate_contexts = contexts.join(
        staging.step(unresolved_anchors), "anchor"
    ).selectExpr("lead", "context AS text", "first")
    candidate_digests = map_slices(
        candidate_contexts, hash_context_windows, "digest binary, first long"
    )
    digest_index = candidate_digests.groupBy("digest").agg(
        F.min("first").alias("first")
    )
    matches = extended_matches.select(*_DOC_KEY, F.inline("open")).join(
        staging.step(digest_index), "digest"
    )
    return matches.filter("first < doc_id").selectExpr(
        *_DOC_KEY, f"struct(start, start + {sizes.window} AS end) AS span"
    )


def _common_prefix_length(left: list[bytes], right: list[bytes]) -> int:
    return (
        len(left)
        if left == right
        else sum(takewhile(bool, map(bytes.__eq__, left, right)))
    )


def _window_digest(words: list[bytes], start: int, sizes: _WindowSizes) -> bytes:
    return xxh3_128_digest(b" ".join(words[start : start + sizes.window]))


def _remove_spans(rows: pa.RecordBatch) -> list:
    texts = rows["text"].to_pylist()
    words = Words(texts)
    n_removed = np.zeros(len(texts), np.int64)
    removed_spans = [[]] * len(texts)
    for i, spans in enumerate(rows["spans"].to_pylist()):
        if spans:
            starts, ends = merge_spans(
                *np.array([(span["start"], span["end"]) for span in spans]).T
            )
            n_removed[i], removed_spans[i] = (ends - starts).sum(), list(
                zip(starts.tolist(), ends.tolist())
            )
            text = texts[i]
            byte_offsets = np.r_[
                words.starts[words.offsets[i] : words.offsets[i + 1]]
                - words.text_starts[i],
                len(text),
            ]
            texts[i] = b"".join(
                text[start:end]
                for start, end in zip(
                    [0, *byte_offsets[ends]], [*byte_offsets[starts], len(text)]
                )
            )
    return [rows["doc_id"], words.counts, n_removed, removed_spans, texts]
