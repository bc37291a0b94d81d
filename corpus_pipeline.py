"""Corpus preprocessing pipeline: toxicity filtering, line and document deduplication, source mixing and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and `sf_dir` is the data
folder containing the `documents` and `labels` tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendtrail.llm.fuzzy_lines import drop_fuzzy_lines
from spendtrail.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
    round_to_documents,
)
from spendtrail.llm.pieces import encode_texts
from spendtrail.llm.queries import SOURCE_WEIGHTS, standard_piece_model, toxicity_model
from spendtrail.llm.simhash import drop_near_duplicates
from spendtrail.llm.staging import Staging
from spendtrail.llm.texts import WORD_PATTERN
from spendtrail.sources.shop import read_shop_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.5, using a classifier trained on `labels`. Null text counts as empty."""
    return docs.filter(toxicity_model(spark, sf_dir).score("text") < 0.5)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines. Drop rows that lose all their words, but keep rows that had none to begin with."""
    deduped_df = drop_fuzzy_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    )
    filtered_df = deduped_df.filter(
        (F.col("n_dropped_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return _refresh_n_chars(
        filtered_df.select("rest.*", "text").to(docs.schema.toNullable())
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated rows keep their id; empty texts are dropped.

    A text is truncated only if rounding to whole documents would miss its source's target by more than 1%.
    """
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return _refresh_n_chars(apply_mix(docs, round_to_documents(plan)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including repeated rows, as SentencePiece token ids."""
    return encode_texts(docs, standard_piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage to read."""
    docs = read_shop_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with Staging(spark, "corpus") as staging:
        for _, stage in intermediate_stages:
            docs = staging.step(stage(spark, docs, sf_dir))
        return staging.result(final_stage(spark, docs, sf_dir))


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
