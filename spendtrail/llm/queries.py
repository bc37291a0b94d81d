"""Queries that run the LLM operators on full tables in a data directory, using production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from spendtrail.llm.fuzzy_lines import drop_fuzzy_lines
from spendtrail.llm.mixing import assign_cyclic_weights, plan_mix
from spendtrail.llm.neighbours import nearest_neighbours
from spendtrail.llm.perspectives import rotate_perspectives
from spendtrail.llm.piece_model import PieceModel, read_piece_model
from spendtrail.llm.pieces import encode_texts
from spendtrail.llm.repetition import check_repetition
from spendtrail.llm.simhash import simhash_components
from spendtrail.llm.substrings import remove_repeated_passages
from spendtrail.llm.toxicity import ToxicityModel, train_toxicity
from spendtrail.sources.shop import read_shop_table

SOURCE_WEIGHTS = (3, 1, 2)


def standard_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece model from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return read_piece_model(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
        )
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split of `doc_id`, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents in `data_dir`, excluding the holdout set."""
    labels = read_shop_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_shop_table(spark, data_dir, "documents"), labels)


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics. Documents under 20 words or over 30% repeated fail regardless of other thresholds."""
    metrics = check_repetition(read_shop_table(spark, data_dir, "documents"))
    base_failed = (F.col("n_words") < 20) | (
        100 * F.col("n_repeat_words") > 30 * F.col("n_words")
    )
    return metrics.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        *("covered_fraction", "longest_repeat", "repeat_spans"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from each participant's perspective, with loss spans for training."""
    return rotate_perspectives(read_shop_table(spark, data_dir, "conversations"))


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids and flag whether it round-trips through decoding."""
    return encode_texts(
        read_shop_table(spark, data_dir, "documents"), standard_piece_model()
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_shop_table(spark, data_dir, "documents")
    )
    normalised_text = F.trim(F.regexp_replace("text", r"\s{2,}+|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
        "removed_spans",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum `doc_id` in its near-duplicate cluster."""
    components = simhash_components(read_shop_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return drop_fuzzy_lines(
        read_shop_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix of 1.5 times the corpus size, with source weights cycling through 3, 1 and 2."""
    docs = read_shop_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "shard",
        "shard_blocks",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours among all embeddings for each vector whose `vec_id` is divisible by 100."""
    vectors = read_shop_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0")
    ).withColumnRenamed("distance", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag the holdout set used to evaluate the classifier."""
    score = toxicity_model(spark, data_dir).score("text")
    docs = read_shop_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
