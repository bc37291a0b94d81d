from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from spendtrail.llm.queries import is_held_out, toxicity_scores
from spendtrail.llm.toxicity import train_toxicity
from spendtrail.sources.shop import read_shop_table
from spendtrail.workspace import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_random_text


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, list(rows), "doc_id long, toxic int")


def score_texts(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scored_df.collect())]


def make_biased_examples():
    """Yield synthetic (text, label) pairs where two identity terms co-occur with insults, mimicking real label bias."""
    rng = Random(1)
    for i in range(900):
        is_toxic = i % 3 == 0
        identity_term = rng.choice(
            ["gay", "muslim"] if is_toxic else ["straight", "christian", "tall"]
        )
        remark = rng.choice(
            ["an idiot", "a moron", "trash", "a clown"]
            if is_toxic
            else ["a nurse", "here", "kind"]
        )
        yield f"{generate_random_text(i, 6, 200)}. That {identity_term} neighbour is {remark}.", int(
            is_toxic
        )


def test_pairing_removes_false_positives_on_neutral_mentions_and_still_detects_insults(
    spark,
):
    texts, labels = zip(*make_biased_examples())
    docs_df = documents(spark, enumerate(texts))
    labels_df = make_labels_df(spark, enumerate(labels))
    neutral_texts = [
        "My gay friend cooks well.",
        "A Muslim family moved in.",
        "My straight friend cooks well.",
    ]
    toxic_texts = [
        "That tall neighbour is an idiot.",
        "That gay neighbour is a “MORON”!",
    ]

    assert (
        min(
            score_texts(
                spark, train_toxicity(docs_df, labels_df, pairing=0), neutral_texts[:2]
            )
        )
        > 0.5
    )
    paired_scores = score_texts(
        spark, train_toxicity(docs_df, labels_df), neutral_texts + toxic_texts
    )
    assert max(paired_scores[:3]) < 0.1 and min(paired_scores[3:]) > 0.9
    assert paired_scores[0] == pytest.approx(paired_scores[2], abs=0.01)


def test_trains_on_and_scores_edge_case_rows(spark):
    rows = [
        (n, f"{generate_random_text(n, 30, 300)} {'idiot' * (n % 2)}")
        for n in range(200)
    ] + list(enumerate(EDGE_CASE_TEXTS, 1000))
    labels = [(n, n % 2) for n in range(200)] + [(1000 + n, 0) for n in range(8)]
    labels += [(None, 1), (0, None), (1, 0), (2, 7)]
    model = train_toxicity(
        documents(spark, [*rows, rows[3], (None, "idiot")]),
        make_labels_df(spark, labels),
    )
    scores = score_texts(
        spark,
        model,
        [
            *EDGE_CASE_TEXTS,
            generate_random_text(1, 200_000),
            f"{generate_random_text(1, 200_000)} {'idiot ' * 3000}",
        ],
    )
    assert (
        all(0 <= score < 0.5 for score in scores[:-1])
        and scores[0] == scores[1]
        and scores[-1] > 0.5
    )
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0.25), ([(1, 0)], 0.125), ([(1, 1)], 0.625)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, marks, expected):
    model = train_toxicity(
        documents(spark, [(1, "text")] * len(marks)), make_labels_df(spark, marks)
    )
    assert score_texts(spark, model, ["text", None]) == pytest.approx([expected] * 2)


def test_query_meets_recall_and_precision_on_held_out_labels(spark, data_root):
    scored_df = toxicity_scores(spark, f"{data_root}/sf0.1")
    rows = scored_df.join(
        read_shop_table(spark, f"{data_root}/sf0.1", "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    true_positives = sum(row.toxic and row.predicted for row in held_out_rows)
    # About 5% of the texts labelled toxic are noise with no detectable insult, which limits recall.
    assert true_positives >= 0.9 * sum(
        row.toxic for row in held_out_rows
    ) and true_positives >= 0.95 * sum(row.predicted for row in held_out_rows)


def test_held_out_labels_do_not_leak_into_scores(spark, shop_dir, tmp_path):
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    read_shop_table(spark, shop_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    read_shop_table(spark, shop_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = (
        toxicity_scores(spark, data_dir).collect()
        for data_dir in (shop_dir, str(tmp_path))
    )
    scores_before, scores_after = (
        [row.score for row in sorted(rows)] for rows in results
    )
    assert scores_after == pytest.approx(scores_before, abs=1e-9)
