from collections import Counter

import corpus_pipeline
from spendtrail.llm.pieces import decode_token_ids
from spendtrail.llm.queries import standard_piece_model
from spendtrail.sources.shop import read_shop_table
from spendtrail.workspace import materialize_to_parquet, create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline_stages(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = materialize_to_parquet(
            stage(spark, docs_df, data_dir), name
        )
    return results


def test_each_stage_transforms_synthetic_and_edge_case_rows(spark, shop_dir):
    # The toxic text and duplicates are synthetic test data.
    clean_text = generate_random_text(1, 300)
    footer = generate_random_text(2, 40)
    texts = [
        f"{clean_text}\n{footer}",
        "You stupid idiot, worthless moron, pathetic loser.",
        f"{generate_random_text(3, 50)}\n{footer}!",
    ]
    texts += [
        f"{clean_text}\n{footer}",
        f"{clean_text}\n{footer}".upper(),
        generate_random_text(4, 30_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, None, ("a", "b", None)[doc_id % 3], None)
        for doc_id, text in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(
        create_local_dataframe(
            spark,
            [*rows, rows[0], (None, generate_random_text(5, 80), "en", "a", 1)],
            SCHEMA,
        )
    )

    *intermediate_dfs, encoded_df = run_pipeline_stages(
        spark, docs_df, shop_dir
    ).values()
    assert all(df.dtypes == docs_df.dtypes for df in intermediate_dfs)
    non_toxic_rows, line_deduped_rows, deduped_rows, mixed_rows = (
        df.collect() for df in intermediate_dfs
    )
    id_counts = [
        Counter(row.doc_id for row in stage_rows)
        for stage_rows in (
            docs_df.collect(),
            non_toxic_rows,
            line_deduped_rows,
            deduped_rows,
        )
    ]
    assert [before - after for before, after in zip(id_counts, id_counts[1:])] == [
        {1: 1},
        {3: 1},
        {0: 1, 4: 1, 7: 1, 8: 1},
    ]
    assert [(row.text, row.n_chars) for row in deduped_rows if row.doc_id == 2] == [
        (generate_random_text(3, 50), len(generate_random_text(3, 50)))
    ]

    words_before, words_after = (
        sum(len((row.text or "").encode().split()) for row in stage_rows)
        for stage_rows in (deduped_rows, mixed_rows)
    )
    assert abs(words_after - 1.5 * words_before) <= 3 * 64
    decoded_rows = encoded_df.select(
        "doc_id", decode_token_ids("token_ids", standard_piece_model())
    ).collect()
    assert Counter(map(tuple, decoded_rows)) == Counter(
        (row.doc_id, row.text) for row in mixed_rows
    )


def test_mix_does_not_truncate_when_whole_documents_are_within_tolerance(
    spark, tmp_path
):
    rows = [
        (
            doc_id,
            generate_random_text(doc_id, 41 + doc_id % 7),
            "en",
            ("a", "b", None)[doc_id % 3],
            None,
        )
        for doc_id in range(600)
    ]
    mixed_rows = corpus_pipeline.mix_sources(
        spark, create_local_dataframe(spark, rows, SCHEMA), str(tmp_path)
    ).collect()
    assert [row.doc_id for row in mixed_rows if row.text != rows[row.doc_id][1]] == []

    input_words, sampled_words = Counter(), Counter()
    for _, text, _, source, _ in rows:
        input_words[source] += len(text.split())
    for row in mixed_rows:
        sampled_words[row.source] += len(row.text.split())
    remaining_budget = 1.5 * input_words.total() - 2 * input_words["a"]
    targets = {
        "a": 2 * input_words["a"],
        "b": remaining_budget / 3,
        None: 2 * remaining_budget / 3,
    }
    assert all(
        abs(sampled_words[source] - target) <= 0.01 * target
        for source, target in targets.items()
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_local_dataframe(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_local_dataframe(spark, [], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_run_encodes_non_toxic_documents_from_data_dir(spark, shop_dir):
    rows = corpus_pipeline.run(spark, shop_dir).drop("token_ids").collect()
    assert all(row.round_trips and row.n_tokens > 0 for row in rows)
    id_counts = Counter(row.doc_id for row in rows)
    labels = read_shop_table(spark, shop_dir, "labels").collect()
    toxic_retained, clean_retained = (
        [row.doc_id in id_counts for row in labels if row.toxic == label]
        for label in (1, 0)
    )
    assert (
        max(id_counts.values()) == 2
        and sum(toxic_retained) <= 0.15 * len(toxic_retained)
        and sum(clean_retained) >= 0.7 * len(clean_retained)
    )
