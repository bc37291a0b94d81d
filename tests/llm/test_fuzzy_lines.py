from collections import Counter, defaultdict
from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from spendtrail.llm.fuzzy_lines import (
    _verify_pairs,
    compute_lsh_band_keys,
    drop_fuzzy_lines,
)
from spendtrail.llm.queries import fuzzy_line_dedup
from spendtrail.sources.shop import read_shop_table
from spendtrail.workspace import create_local_dataframe
from tests.frames import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cross_join,
    documents,
    brute_force_connected_components,
    generate_random_text,
)


def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def is_similar(a, b):
    return 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) and 5 * len(
        a & b
    ) >= 4 * len(a | b)


def brute_force_deduplicate(texts, is_candidate_pair=lambda a, b: True):
    first_positions = {}
    for doc_id, text in sorted(texts.items()):
        for line_number, line in enumerate((text or "").split("\n")):
            if line.encode().split():
                first_positions.setdefault(line, (doc_id, line_number))
    lines = {position: line for line, position in first_positions.items()}
    shingle_sets = {position: shingles(line) for position, line in lines.items()}
    roots = brute_force_connected_components(
        shingle_sets,
        lambda a, b: is_similar(shingle_sets[a], shingle_sets[b])
        and is_candidate_pair(lines[a], lines[b]),
    )

    def drop_duplicate_lines(doc_id, text):
        indexed_lines = (
            ((doc_id, line_number), line)
            for line_number, line in enumerate(text.split("\n"))
        )
        return "\n".join(
            line
            for position, line in indexed_lines
            if line not in first_positions or roots.get(position) == position
        )

    return {
        doc_id: text and drop_duplicate_lines(doc_id, text)
        for doc_id, text in texts.items()
    }


def compute_buckets(spark, lines):
    lines_df = create_local_dataframe(
        spark, list(enumerate(lines)), "line_id long, line string"
    ).withColumn("place", F.col("line_id"))
    band_keys_df = compute_lsh_band_keys(lines_df, 8, 9, 4)
    assert_no_python_or_cross_join(band_keys_df)
    buckets_by_line = defaultdict(set)
    for line_id, buckets in band_keys_df.collect():
        buckets_by_line[lines[line_id]].update(buckets)
    return buckets_by_line


def edited(line, rng, num_edits):
    chars = list(line)
    for index in rng.sample(range(len(line)), num_edits):
        chars[index] = rng.choice("XYZ😀é")
    return "".join(chars)


def test_transitive_duplicates_exact_duplicates_and_edge_cases_match_brute_force(spark):
    rng = Random(1)
    line = generate_random_text(1, 30)
    texts = [*EDGE_CASE_TEXTS, "one\n\none\n \ntwo\r\ntwo", "x" * 30]
    for i in range(25):
        line = edited(line, rng, 1)
        texts.append(
            f"{generate_random_text(100 + i, 12)}\n{line}\nAll rights reserved."
        )
    long_line = generate_random_text(2, 20_000)
    texts += [long_line, f"head\n{edited(long_line, rng, 50)}"]
    docs_df = documents(spark, enumerate(texts))
    result_df = drop_fuzzy_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_dropped_lines"]
    assert_no_python_or_cross_join(result_df)
    rows = result_df.collect()
    assert {row.doc_id: row.text for row in rows} == brute_force_deduplicate(
        dict(enumerate(texts))
    )
    assert max(rows).n_dropped_lines == 1 and {row.variant for row in rows} == {"extra"}


def test_finds_all_within_bucket_matches_among_near_threshold_lines(spark, as_at_scale):
    rng = Random(2)
    base_line = generate_random_text(3, 14)
    lines = sorted({edited(base_line, rng, rng.randint(1, 3)) for _ in range(500)})
    buckets = compute_buckets(spark, lines)
    expected = brute_force_deduplicate(
        dict(enumerate(lines)), lambda a, b: not buckets[a].isdisjoint(buckets[b])
    )
    assert 10 < sum(map(bool, expected.values())) < 400
    assert (
        dict(
            drop_fuzzy_lines(documents(spark, enumerate(lines)))
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )


def test_lsh_banding_finds_pairs_at_threshold_and_separates_unrelated_lines(spark):
    pairs = []
    for i in range(1200):
        suffix_length = (1, 3, 7, 20, 60, 200)[i % 6]
        line = "".join(
            Random(i).choices("abcdefghijklmnopqrstuvwxyzäß語", k=5 * suffix_length + 7)
        )
        pairs.append((line, line[:-suffix_length]))
    buckets = compute_buckets(spark, [line for pair in pairs for line in pair])
    assert sum(not buckets[a].isdisjoint(buckets[b]) for a, b in pairs) >= 0.98 * len(
        pairs
    )
    assert (
        max(Counter(bucket for line, _ in pairs for bucket in buckets[line]).values())
        == 1
    )


def test_pair_verification_is_exact_and_avoids_regex(spark):
    # Synthetic lines: near the threshold, with multibyte characters, with repeated shingles, and shorter than a shingle.
    multibyte_line = "".join(Random(4).choices("abcdefghä語😀", k=57))
    lines = [
        multibyte_line[:length] for length in (57, 48, 47, 46, 12, 11, 10, 8, 7, 1)
    ]
    lines += [
        multibyte_line * 2,
        multibyte_line * 9,
        f"\ufeff{multibyte_line[:11]}",
        "x" * 7,
        "x" * 8,
        "x" * 500,
        "x" * 7 + "\x00",
    ]
    pairs = list(combinations(range(len(lines)), 2))
    lines_df = create_local_dataframe(
        spark, list(enumerate(lines)), "line_id long, line string"
    )
    edges_df = _verify_pairs(
        create_local_dataframe(spark, pairs, "source long, target long"),
        lines_df,
        0.8,
        8,
    )
    expected = [
        (a, b) for a, b in pairs if is_similar(shingles(lines[a]), shingles(lines[b]))
    ]
    assert (0, 2) in expected and (0, 3) not in expected
    assert sorted(map(tuple, edges_df.collect())) == expected
    assert "regexp" not in get_physical_plan(edges_df)


def test_handles_null_and_duplicate_ids(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (2, "b\nc"), (2, "d\na"), (None, "a\na")]
    result_df = drop_fuzzy_lines(
        documents(spark, rows).withColumn("n_dropped_lines", F.lit("extra"))
    )
    expected = [
        (1, "a\nb", 0),
        (1, "a\nb", 0),
        (2, "c", 1),
        (2, "d", 1),
        (None, "a\na", 0),
    ]
    assert Counter(
        map(tuple, result_df.select("doc_id", "text", "n_dropped_lines").collect())
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_fuzzy_lines(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    texts = dict(
        read_shop_table(spark, f"{data_root}/sf0.001", "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = dict(
        fuzzy_line_dedup(spark, f"{data_root}/sf0.001")
        .select("doc_id", "text")
        .collect()
    )
    assert actual == brute_force_deduplicate(texts)
