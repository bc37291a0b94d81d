"""Word tokenisation, and helpers that pass whole texts to Python tasks as UTF-8 bytes in slices of about 1 MB."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Words are delimited by the same six whitespace characters that `bytes.split` and `bytes.strip` use.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start: int, end: int>>"

_SLICE_BYTES = 1 << 20
# Odd 64-bit multipliers taken from the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_STIR = 0xBF58476D1CE4E5B9


def word_count(text: Column | str) -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def variant() -> Column:
    """Return a checksum of `text`. Used with `doc_id` as a join key, it distinguishes texts that share an id."""
    return F.crc32(text_bytes())


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` in the format that `map_slices` expects."""
    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))


def slice_bounds(texts: pa.Array) -> list[tuple[int, int]]:
    """Return row ranges of about 1 MB of text each, to keep intermediate arrays small. Texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1
    return list(pairwise([0, *split_points.tolist(), len(texts)])) if len(texts) else []


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply `func` to slices of `df`, whose `text` must not be null. `func` returns the columns of `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slice_bounds(batch["text"]):
                columns = [
                    (
                        values.cast(data_type)
                        if isinstance(values, pa.Array)
                        else pa.array(values, data_type)
                    )
                    for values, data_type in zip(
                        func(batch[start:end]), arrow_schema.types
                    )
                ]
                if columns:
                    yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(count)` for each count in `counts`."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted by start."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.r_[True, has_gap]], max_ends[np.r_[has_gap, True]]


class Words:
    """A flat index of the words in a batch of texts: text i holds words `offsets[i]` up to `offsets[i + 1]`."""

    def __init__(self, texts: Sequence[bytes]):
        self._data = b" ".join([b"", *texts, b" " * 16])
        self._bytes = np.frombuffer(self._data, np.uint8)
        self._in_word = (self._bytes != 32) & (self._bytes - np.uint8(9) > 4)
        boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words, so that two ids are equal if and only if their words are."""
        buffers = [
            None,
            pa.py_buffer(np.r_[0, np.cumsum(self.lengths)]),
            pa.py_buffer(self._bytes[self._in_word]),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)
        return words.dictionary_encode().indices.to_numpy()

    def load(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read `lengths` bytes (at most eight) from each offset in `starts` and pack them into a uint64."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return uint64_view[starts] << (64 - 8 * np.minimum(lengths, 8)).astype(
            np.uint64
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        hashes = mix64(
            self.load(self.starts, self.lengths)
            + self.lengths.astype(np.uint64) * np.uint64(_GOLDEN)
        )
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        byte_offsets = 8 * (positions_within_groups(extra_chunks) + 1)
        chunks = self.load(
            self.starts[word_idx] + byte_offsets, self.lengths[word_idx] - byte_offsets
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(chunks - byte_offsets.astype(np.uint64) * np.uint64(_GOLDEN)),
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word position and rolling polynomial hash of each `width`-word n-gram in a text."""
        powers = np.cumprod(np.full(len(self.starts), _GOLDEN, np.uint64))
        inverses = np.cumprod(
            np.full(len(self.starts), pow(_GOLDEN, -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.r_[np.uint64(0), np.cumsum(self.hashes() * powers)]
        window_counts = np.maximum(self.counts - width + 1, 0)
        text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        positions = positions_within_groups(window_counts)
        first = self.offsets[text_idx] + positions
        return (
            text_idx,
            positions,
            ((prefix_sums[first + width] - prefix_sums[first]) * inverses[first]).view(
                np.int64
            ),
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    for multiplier in (_STIR, _GOLDEN):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(32))
