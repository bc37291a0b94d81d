from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spendtrail.llm.queries import repetition_quality
from spendtrail.llm.repetition import (
    check_repetition,
    find_maximal_repeats,
    build_suffix_array,
)
from spendtrail.sql_text import load_sql
from tests.compare import assert_matches_sql
from tests.frames import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_random_text

SEQUENCES = st.lists(st.integers(1, 3), max_size=60).map(lambda symbols: [*symbols, 0])


def find_repeated_starts(items, width):
    windows = [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]
    counts = Counter(windows)
    return [start for start, window in enumerate(windows) if counts[window] > 1]


def find_repeated_positions(items, width):
    return {
        start + offset
        for start in find_repeated_starts(items, width)
        for offset in range(width)
    }


@settings(deadline=None)
@given(SEQUENCES)
def test_suffix_array_is_sorted(symbols):
    assert build_suffix_array(np.array(symbols))[0].tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, st.integers(1, 9))
def test_maximal_repeats_match_brute_force(symbols, min_length):
    starts, lengths = find_maximal_repeats(np.array(symbols), min_length)
    repeats = {
        (start, start + width)
        for width in range(min_length, len(symbols))
        for start in find_repeated_starts(symbols, width)
    }
    maximal_repeats = {
        (start, end)
        for start, end in repeats
        if (start - 1, end) not in repeats and (start, end + 1) not in repeats
    }
    assert set(zip(starts, starts + lengths)) == maximal_repeats


def test_metrics_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "#$ x\n\n \n#$ x\n \n#$ x\r\n",
        *(generate_random_text(n, 150, 2) for n in range(20)),
    ]
    texts += texts[-3:]
    for row in check_repetition(documents(spark, enumerate(texts))).collect():
        text = texts[row.doc_id] or ""
        words = [word.decode() for word in text.encode().split()]
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(map(text.count, "#*$%&|<>"))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert [pos for span in row.repeat_spans for pos in range(*span)] == sorted(
            find_repeated_positions(words, 8)
        )
        assert row.n_repeat_words == len(find_repeated_positions(words, 8))


def test_rejects_text_exceeding_either_threshold(spark):
    short_passage = generate_random_text(1, 20)
    long_passage = generate_random_text(2, 201)
    texts = [
        f"{short_passage} {generate_random_text(3, 120)} {short_passage}",
        f"{short_passage} {generate_random_text(3, 119)} {short_passage}",
        f"{long_passage} {generate_random_text(4, 3000)} {long_passage}",
    ]
    rows = sorted(check_repetition(documents(spark, enumerate(texts))).collect())
    assert [(row.longest_repeat, row.kept) for row in rows] == [
        (20, True),
        (20, False),
        (201, False),
    ]


def test_handles_long_texts_null_ids_and_duplicate_rows(spark):
    passage = generate_random_text(1, 10)
    rows = [
        (None, f"{passage} {generate_random_text(2, 300_000)} {passage}"),
        (1, "a " * 200_000),
        (1, "a " * 200_000),
    ]
    actual = (
        check_repetition(documents(spark, rows))
        .select("doc_id", "n_repeat_words", "longest_repeat")
        .collect()
    )
    assert Counter(map(tuple, actual)) == {(None, 20, 10): 1, (1, 200_000, 199_999): 2}
    assert check_repetition(documents(spark, [])).collect() == []


def test_query_matches_sql_and_keeps_non_repetitive_documents(spark, shop_dir):
    result_df = repetition_quality(spark, shop_dir)
    assert_matches_sql(
        result_df.select(result_df.columns[:6]), load_sql("repetition_counts"), shop_dir
    )
    assert "Exchange" not in get_physical_plan(result_df)
    for row in result_df.collect():
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not row.kept if row.base_failed else row.kept or row.n_repeat_words > 0
