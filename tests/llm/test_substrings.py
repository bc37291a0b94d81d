from collections import Counter
from random import Random

import pytest

from spendtrail.llm.queries import substring_dedup
from spendtrail.llm.substrings import remove_repeated_passages
from spendtrail.sql_text import load_sql
from tests.compare import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_random_text


def brute_force_deduplicate(rows, width):
    tokenized_rows = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for start in range(len(words) - width + 1):
            first_doc_by_ngram.setdefault(words[start : start + width], doc_id)
    for doc_id, words in tokenized_rows:
        starts = [] if doc_id is None else range(len(words) - width + 1)
        removed_positions = {
            pos + offset
            for pos in starts
            if first_doc_by_ngram[words[pos : pos + width]] < doc_id
            for offset in range(width)
        }
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), tuple(
            sorted(removed_positions)
        ), remaining_words


def assert_matches_brute_force(spark, rows, width, num_batches=2):
    actual = remove_repeated_passages(
        documents(spark, rows), width, num_batches
    ).collect()
    assert Counter(
        (
            *row[:3],
            tuple(pos for span in row.removed_spans for pos in range(*span)),
            tuple(row.text.encode().split()),
        )
        for row in actual
    ) == Counter(brute_force_deduplicate(rows, width))
    return {row.doc_id: row for row in actual}


def test_removes_passages_at_any_offset_only_when_min_length_is_met(spark):
    rows = []
    for offset in range(26):
        full_passage = generate_random_text(offset, 50)
        short_passage = generate_random_text(100 + offset, 49)
        rows.append(
            (
                offset,
                f"{generate_random_text(200 + offset, offset)} {full_passage} first {short_passage}",
            )
        )
        rows.append(
            (
                1000 + offset,
                f"{short_passage} Later\n{full_passage.replace(' ', chr(9))}  stays\n",
            )
        )
    results_by_id = assert_matches_brute_force(spark, rows, 50)
    assert {results_by_id[1000 + offset].n_removed for offset in range(26)} == {50}
    assert results_by_id[1000].text.endswith(" Later\nstays\n")


@pytest.mark.parametrize("width", [1, 7, 10])
def test_handles_anchors_with_many_distinct_contexts(spark, as_at_scale, width):
    assert_matches_brute_force(
        spark,
        [(n * 7 % 41 - 20, generate_random_text(n, n * 2, 2)) for n in range(41)],
        width,
    )


def test_handles_near_duplicates_edge_case_rows_and_long_text(spark):
    rng = Random(1)
    base_words = generate_random_text(1, 300).split()
    passage = generate_random_text(2, 60)
    rows = list(enumerate(EDGE_CASE_TEXTS))
    for doc_id in range(100, 250):
        rows.append(
            (doc_id, " ".join(word for word in base_words if rng.random() > 0.01))
        )
    rows += [
        (20, f"{passage} {passage}"),
        (20, f"{passage} {passage}"),
        (20, f"other {passage}"),
        (None, passage),
        (21, passage),
        (21, "short"),
    ]
    rows += [(300, f"{generate_random_text(3, 200_000)} {passage}")]
    assert_matches_brute_force(spark, rows, 50)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, []), waves=1).collect() == []


def test_query_matches_sql(spark, shop_dir):
    result_df = substring_dedup(spark, shop_dir).drop("removed_spans")
    assert_matches_sql(result_df, load_sql("words_without_earlier_passages"), shop_dir)
