"""A toxicity classifier trained with counterfactual logit pairing to reduce false positives on identity terms."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.llm.paired_logistic import SparseRows, fit_paired_logistic, sigmoid
from spendtrail.llm.staging import Staging
from spendtrail.llm.texts import Words, map_slices, slice_bounds, mix64

# Neutral identity terms, grouped by category. Terms in the same category are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "transgender",
        "nonbinary",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "protestant",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "protestants",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "american",
        "arab",
        "latino",
        "mexican",
        "indian",
        "chinese",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male"),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

_STEM_BYTES = range(3, 13)
# Word separators: non-alphanumeric ASCII characters, plus Latin-1 and general punctuation.
_ASCII_SEPARATOR_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_UNICODE_SEPARATOR_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
# Added to a text's word count, so that a single word in a very short text does not dominate.
_SMOOTHING_WORDS = 100
# Minimum ratio of a term's density in toxic texts to its density in non-toxic texts for it to become a feature.
_MIN_LIFT = 3.0
_SPARSE_ROW_SCHEMA = "columns array<int>, values array<float>"


class ToxicityModel(NamedTuple):
    """A logistic model: hashed words and prefixes, two `weights` per term (density, then presence), and a bias."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text is scored as having no features."""
        terms, weights, bias = self

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            logits = [
                _extract_features(texts[start:end], terms).times(weights)
                for start, end in slice_bounds(texts)
            ]
            return pa.array(sigmoid(np.concatenate([np.empty(0), *logits]) + bias))

        return toxicity(_to_valid_utf8(text))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    pairing: float = 10.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 10_000,
    max_pairs: int = 20_000,
    max_terms: int = 4096,
    seed: int = 0,
) -> ToxicityModel:
    """Train a classifier using only the text of the `docs` labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Each identity term in a sentence is replaced with the other terms in its category to form counterfactual pairs.
    Score differences within a pair are penalised with strength `pairing`; 0 gives plain logistic regression.

    Spark draws a seeded sample of at most `max_examples` labelled texts and `max_pairs` pairs, and selects the
    `max_terms` words and prefixes most indicative of toxicity. Only count-based features are collected to the driver.

    Null ids and labels are ignored, an id with conflicting labels is toxic, texts are deduplicated, and null text is
    treated as empty. Unless both classes are present, the model predicts the smoothed toxic rate for every text, which
    is 1/4 if there are no examples.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    with Staging(docs.sparkSession, "toxicity") as staging:
        matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
        sampled_labels = staging.step(_sample(matched_labels, max_examples, seed))
        labelled = docs.select("doc_id", _to_valid_utf8("text").alias("text")).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        texts = staging.step(labelled.select("toxic", "text").distinct())
        total_count, toxic_count = texts.agg(
            F.count("*"), F.count_if(F.col("toxic") == 1)
        ).first()
        if toxic_count in (0, total_count):
            odds = (toxic_count + 0.25) / (total_count - toxic_count + 0.75)
            return ToxicityModel(
                np.empty(0, np.int64), np.empty(0), float(np.log(odds))
            )

        vocabulary = (
            _select_discriminative_terms(texts, toxic_count / total_count)
            .limit(max_terms)
            .toArrow()
        )
        terms = vocabulary["term"].to_numpy()
        features = map_slices(
            texts,
            lambda batch: [
                batch["toxic"],
                *_to_list_arrays(_extract_features(batch["text"], terms)),
            ],
            f"toxic int, {_SPARSE_ROW_SCHEMA}",
        )
        examples = _sample(features, max_examples, seed).toArrow()
        pairs = map_slices(
            texts,
            lambda batch: _build_counterfactual_pairs(batch["text"], identity_terms),
            "text string, other string",
        )
        deltas = map_slices(
            _sample(pairs, max_pairs, seed),
            lambda batch: _compute_feature_deltas(batch, terms),
            _SPARSE_ROW_SCHEMA,
        ).toArrow()

    # Scale features by log lift, so that the most discriminative terms are regularised the least.
    scale = np.repeat(np.log(vocabulary["lift"].to_numpy()), 2)
    weights, bias = fit_paired_logistic(
        _from_list_arrays(examples, scale),
        examples["toxic"].to_numpy(),
        _from_list_arrays(deltas, scale),
        len(scale),
        pairing,
    )
    has_weight = weights.reshape(-1, 2).any(axis=1)
    return ToxicityModel(
        terms[has_weight], (weights * scale).reshape(-1, 2)[has_weight].ravel(), bias
    )


def _to_valid_utf8(text: Column | str) -> Column:
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    return df.orderBy(F.xxhash64(F.lit(seed), *df.columns)).limit(max_rows)


def _words(texts: pa.Array) -> Words:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_SEPARATOR_PATTERN, " "
    ).cast(pa.large_binary())
    return Words(
        [text.translate(_ASCII_SEPARATOR_TABLE) for text in normalised.to_pylist()]
    )


def _hash_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and hashes for prefixes of increasing length, to match inflections, then for whole words."""
    word_idx = np.arange(len(words.starts))
    prefixes = words.load(words.starts, 8)
    for size in _STEM_BYTES:
        long_enough = np.flatnonzero(words.lengths[word_idx] >= size)
        word_idx = word_idx[long_enough]
        prefixes = prefixes[long_enough]
        if size <= 8:
            stems = prefixes & np.uint64((1 << 8 * size) - 1)
        else:
            stems = mix64(prefixes) ^ words.load(words.starts[word_idx] + 8, size - 8)
        yield word_idx, stems.view(np.int64)
    yield np.arange(len(words.starts)), words.hashes().view(np.int64)


def _smoothed_density(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return counts * _SMOOTHING_WORDS / (lengths + _SMOOTHING_WORDS)


def _extract_features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    words = _words(texts)
    index = pd.Index(terms)
    width = max(len(terms), 1)
    flat_idx = []
    for word_idx, hashes in _hash_terms(words):
        term_idx = index.get_indexer(hashes)
        matched = np.flatnonzero(term_idx >= 0)
        flat_idx.append(words.owners[word_idx[matched]] * width + term_idx[matched])
    flat_idx, counts = np.unique(np.concatenate(flat_idx), return_counts=True)
    rows, term_idx = np.divmod(flat_idx, width)
    values = np.c_[_smoothed_density(counts, words.counts[rows]), np.log1p(counts) / 4]
    return SparseRows(
        len(texts),
        np.repeat(rows, 2),
        (2 * term_idx[:, None] + [0, 1]).ravel(),
        values.ravel(),
    )


def _select_discriminative_terms(texts: DataFrame, toxic_share: float) -> DataFrame:
    """Return the terms that are much denser in toxic texts, ranked best first by a likelihood ratio of their densities.

    Among terms with a common prefix and identical statistics, only the longest is kept, so that `trash` does not also
    make `tra` a feature.
    """

    def compute_term_stats(batch: pa.RecordBatch) -> list:
        words = _words(batch["text"])
        by_length = list(_hash_terms(words))
        word_idx, hashes = map(np.concatenate, zip(*by_length))
        length_ranks = np.repeat(
            np.arange(len(by_length)), [len(indices) for indices, _ in by_length]
        )
        term_idx, terms = pd.factorize(hashes)
        occurrence_idx = np.empty(len(terms), np.int64)
        occurrence_idx[term_idx] = np.arange(len(term_idx))
        roots = words.load(
            words.starts, np.minimum(words.lengths, _STEM_BYTES[0])
        ).view(np.int64)

        flat_idx, counts = np.unique(
            term_idx * len(batch) + words.owners[word_idx], return_counts=True
        )
        term_idx, text_idx = np.divmod(flat_idx, len(batch))
        # Round up to a multiple of 2**-20, so that floating-point sums do not depend on summation order.
        density = (
            np.ceil(
                np.minimum(_smoothed_density(counts, words.counts[text_idx]), 1) * 2**20
            )
            / 2**20
        )
        toxic = batch["toxic"].to_numpy()[text_idx]
        sums = (
            np.bincount(term_idx, weights, len(terms))
            for weights in (toxic, density * toxic, density * (1 - toxic))
        )
        return [
            terms,
            roots[word_idx[occurrence_idx]],
            length_ranks[occurrence_idx],
            *sums,
        ]

    stat_cols = ("texts", "toxic", "clean")
    partial_stats = map_slices(
        texts,
        compute_term_stats,
        "term long, root long, length int, texts double, toxic double, clean double",
    )
    term_stats = partial_stats.groupBy("term", "root", "length").agg(
        *(F.sum(name).alias(name) for name in stat_cols)
    )
    lift = (F.col("toxic") / toxic_share + 0.5) / (
        F.col("clean") / (1 - toxic_share) + 0.5
    )
    candidates = term_stats.where((F.col("texts") >= 2) & (lift >= _MIN_LIFT))
    longest_terms = candidates.groupBy("root", *stat_cols).agg(
        F.expr("max(struct(length, term)).term AS term")
    )
    return longest_terms.orderBy(F.desc(F.col("toxic") * F.log(lift)), "term").select(
        "term", lift.alias("lift")
    )


def _build_counterfactual_pairs(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> list:
    """Pair each sentence containing an identity term with copies that substitute the other terms in its category."""
    category_by_term = {
        term.lower(): category for category in identity_terms for term in category
    }
    if not category_by_term:
        return []
    term_pattern = "|".join(map(re.escape, category_by_term))
    term_regex = re.compile(rf"\b(?:{term_pattern})\b")
    lowered = pc.utf8_lower(texts)
    pairs = []
    for text in lowered.filter(
        pc.match_substring_regex(lowered, term_pattern)
    ).to_pylist():
        for sentence in re.split(r"[.!?\n]", text):
            for term in set(term_regex.findall(sentence)):
                fragments = re.split(rf"\b{re.escape(term)}\b", sentence)
                pairs += (
                    (sentence, other.join(fragments))
                    for other in category_by_term[term]
                    if other.lower() != term
                )
    return list(zip(*pairs))


def _compute_feature_deltas(pairs: pa.RecordBatch, terms: np.ndarray) -> list[pa.Array]:
    original = _extract_features(pairs["text"], terms)
    swapped = _extract_features(pairs["other"], terms)
    width = 2 * max(len(terms), 1)
    flat_idx = np.r_[
        original.rows * width + original.columns, swapped.rows * width + swapped.columns
    ]
    flat_idx, inverse = np.unique(flat_idx, return_inverse=True)
    deltas = np.bincount(
        inverse, np.r_[original.values, -swapped.values], len(flat_idx)
    )
    return _to_list_arrays(
        SparseRows(
            len(pairs), *np.divmod(flat_idx[deltas != 0], width), deltas[deltas != 0]
        )
    )


def _to_list_arrays(matrix: SparseRows) -> list[pa.Array]:
    offsets = np.searchsorted(matrix.rows, np.arange(matrix.count + 1))
    return [
        pa.ListArray.from_arrays(offsets, entries)
        for entries in (matrix.columns, matrix.values.astype(np.float32))
    ]


def _from_list_arrays(table: pa.Table, scale: np.ndarray) -> SparseRows:
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    rows = np.repeat(
        np.arange(len(table), dtype=np.int32),
        pc.list_value_length(table["columns"]).to_numpy(),
    )
    return SparseRows(len(table), rows, columns, values * scale[columns])
