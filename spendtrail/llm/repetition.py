"""Quality filter that detects repetitive text using a word-level suffix array."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendtrail.llm.texts import (
    SPANS_TYPE,
    Words,
    select_id_and_bytes,
    map_slices,
    merge_spans,
)

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes. Each remaining byte starts exactly one code point of a word.
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    f"longest_repeat long, repeat_spans {SPANS_TYPE}"
)


def check_repetition(
    docs: DataFrame,
    min_words: int = 8,
    max_covered_fraction: float = 0.25,
    max_repeat_words: int = 200,
) -> DataFrame:
    """Compute repetition metrics for each document and flag whether to keep it, in a single scan with no shuffle.

    A repeat is a sequence of at least `min_words` words that occurs twice or more in a text. Occurrences may overlap.

    Returns one row per input row with `doc_id`; `n_words`, `word_chars`, `n_symbols` and `n_dup_lines` (non-blank
    lines that duplicate an earlier line); `repeat_spans`, the union of all repeats as end-exclusive word ranges;
    `n_repeat_words` and `covered_fraction`, the count and fraction of words in those spans; `longest_repeat`, in
    words; and `kept`, which is true if neither threshold is exceeded.

    Null and empty texts score 0 on every metric and are kept. Rows are evaluated independently, so null and duplicate
    ids pass through. Empty input returns an empty DataFrame. Worst-case memory is O(n log n) in the longest text.
    """
    if min_words < 1:
        raise ValueError("A repeat needs at least one word")
    metrics = map_slices(
        select_id_and_bytes(docs),
        lambda batch: _compute_repetition_metrics(batch, min_words),
        _METRICS_SCHEMA,
    )
    covered_fraction = F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))
    passes_filter = (covered_fraction <= max_covered_fraction) & (
        F.col("longest_repeat") <= max_repeat_words
    )
    return metrics.withColumns(
        {"covered_fraction": covered_fraction, "kept": passes_filter}
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array and the suffix ranks for prefix lengths 1, 2, 4, ... The last symbol must be unique.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    suffix_array = np.arange(len(symbols))
    active_indices = np.arange(len(symbols))
    keys, ranks = symbols, []
    while len(active_indices):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffix_array[active_indices][sort_order]
        suffix_array[active_indices] = suffixes
        is_group_start = np.r_[True, keys[1:] != keys[:-1]]
        rank = ranks[-1].copy() if ranks else np.empty(len(symbols), np.int32)
        rank[suffixes] = np.maximum.accumulate(active_indices * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.r_[is_group_start[1:], True]))
        active_indices = active_indices[tied]
        suffixes = suffixes[tied]
        keys = (
            rank[suffixes].astype(np.int64) * len(symbols)
            + rank[suffixes + (1 << len(ranks))]
        )
        ranks.append(rank)
    return suffix_array, ranks


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and lengths of repeat occurrences that are not contained in a longer repeat.

    Suffixes with a common prefix form an interval of the suffix array. The innermost interval containing a suffix
    gives the longest repeat starting there. Its length is the larger of the suffix's longest common prefix (LCP)
    values with its two neighbours.
    """
    suffix_array, ranks = build_suffix_array(symbols)
    prefix_ranks = ranks[min(min_length.bit_length(), len(ranks)) - 1][suffix_array]
    candidate_indices = np.flatnonzero(prefix_ranks[1:] == prefix_ranks[:-1])
    left_suffixes = suffix_array[candidate_indices]
    right_suffixes = suffix_array[candidate_indices + 1]
    lcp = np.zeros(len(left_suffixes), np.int64)
    for level in reversed(range(len(ranks))):
        lcp += (
            ranks[level][left_suffixes + lcp] == ranks[level][right_suffixes + lcp]
        ) * (1 << level)

    repeat_lengths = np.zeros(len(symbols), np.int64)
    repeat_lengths[left_suffixes] = lcp
    repeat_lengths[right_suffixes] = np.maximum(repeat_lengths[right_suffixes], lcp)
    # Skip repeats shorter than the one starting at the previous position, since they are just suffixes of it.
    starts = np.flatnonzero(
        (repeat_lengths >= min_length)
        & (repeat_lengths >= np.r_[0, repeat_lengths[:-1]])
    )
    return starts, repeat_lengths[starts]


def _compute_repetition_metrics(batch: pa.RecordBatch, min_words: int) -> list:
    texts = batch["text"].to_pylist()
    words = Words(texts)
    # Build one suffix array for the whole batch by giving each text a disjoint alphabet and a unique sentinel.
    sentinels = np.arange(len(texts)) * (len(words.starts) + 1)
    symbols = np.insert(
        sentinels[words.owners] + words.ids() + 1, words.offsets[1:], sentinels
    )
    text_offsets = words.offsets + np.arange(len(texts) + 1)

    starts, lengths = find_maximal_repeats(symbols, min_words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest_repeat, np.searchsorted(text_offsets, starts, "right") - 1, lengths
    )

    starts, ends = merge_spans(starts, starts + lengths)
    row_indices = np.searchsorted(text_offsets, starts, "right") - 1
    n_repeat_words = np.bincount(row_indices, ends - starts, len(texts)).astype(
        np.int64
    )
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets[row_indices], ends - text_offsets[row_indices]],
        ["start", "end"],
    )
    spans_by_text = pa.ListArray.from_arrays(
        np.searchsorted(starts, text_offsets), spans
    )
    return [
        batch["doc_id"],
        words.counts,
        *zip(*map(_count_text_stats, texts)),
        n_repeat_words,
        longest_repeat,
        spans_by_text,
    ]


def _count_text_stats(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(text.translate(None, _UNCOUNTED_BYTES)),
        n_symbols,
        len(lines) - len(set(lines)),
    )
