"""Tests for benchmark contamination detection against a reference edit distance implementation."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from storemart.llm import queries
from storemart.llm.decontamination import find_best_match, drop_contaminated, find_leaks
from storemart.session import create_local_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    deterministic_settings,
    with_conflicting_columns,
)
from tests.support import edit_distance, query_duckdb, plan_of, rows_of

ITEMS_SCHEMA = "item_id long, text string"


def _reference_best_match(pattern, text):
    """Return the minimum edit distance to any substring and the first best match's end, by dynamic programming."""
    costs = [0] * (len(text) + 1)
    for row, pattern_token in enumerate(pattern, start=1):
        prev_costs, costs = costs, [row]
        for column, text_token in enumerate(text):
            costs.append(
                min(
                    prev_costs[column] + (pattern_token != text_token),
                    prev_costs[column + 1] + 1,
                    costs[column] + 1,
                )
            )
    return min(costs), costs.index(min(costs))


@deterministic_settings
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text) == _reference_best_match(pattern, text)


@pytest.mark.parametrize("block_bytes", [2**20, 300])
def test_finds_exactly_the_matches_within_edit_threshold(spark, block_bytes):
    rng = random.Random(1)
    vocabulary = "ab cd ef gh ij kl mn".split()
    items = [
        rng.choices(vocabulary, k=length) for length in (5, 9, 10, 13, 24, 40, 70, 90)
    ]
    texts = []
    for i in range(80):
        words = list(items[i % len(items)])
        for _ in range(rng.randint(0, len(words) // 2)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 1)
            )
        texts.append(
            rng.choices(vocabulary, k=i % 3 * 9)
            + words
            + rng.choices(vocabulary, k=i % 5 * 4)
        )

    expected = [
        (doc_id, item_id, edits)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := _reference_best_match(item, words)[0])
        <= (len(item) // 4 if len(item) >= 10 else 0)
    ]
    benchmark = create_local_df(
        spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
    )
    actual = rows_of(
        find_leaks(
            make_corpus(spark, enumerate(map(" ".join, texts))),
            benchmark,
            block_bytes=block_bytes,
        )
    )
    assert [
        (doc_id, leak.item_id, leak.edits) for doc_id, leaks in actual for leak in leaks
    ] == expected
    assert 30 < len(expected) < 80
    for doc_id, leaks in actual:
        for leak in leaks:
            span = " ".join(texts[doc_id])[leak.start : leak.end]
            assert edit_distance(items[leak.item_id], span.split()) == leak.edits


def test_handles_case_punctuation_and_short_items(spark):
    items = [
        (1, "What is the capital of Île-de-France?"),
        (2, "Yes."),
        (3, "今日はとても良い天気ですね"),
        (4, "?!"),
        (5, None),
    ]
    texts = [
        "Q: WHAT is\nthe capital, of île de France",
        "yes",
        "yes and no",
        "「今日はとても悪い天気ですね」",
        "what is the",
        "capital of",
    ]
    actual = rows_of(
        find_leaks(
            make_corpus(spark, enumerate(texts)),
            create_local_df(spark, items, ITEMS_SCHEMA),
        )
    )
    assert [list(map(tuple, leaks)) for _, leaks in actual] == [
        [(1, 0, 3, 40)],
        [(2, 0, 0, 3)],
        [],
        [(3, 1, 1, 14)],
        [],
        [],
    ]


@pytest.mark.parametrize("block_bytes", [2**20, 200])
def test_keeps_clean_edge_case_rows_and_drops_document_with_trailing_leak(
    spark, block_bytes
):
    docs = with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS))
    benchmark = create_local_df(
        spark,
        [
            (None, LONG_TEXT[-150:]),
            (1, generate_text(1, 20)),
            (1, generate_text(1, 20)),
        ],
        ITEMS_SCHEMA,
    )
    clean_docs = drop_contaminated(
        docs, with_conflicting_columns(benchmark), block_bytes=block_bytes
    )
    assert clean_docs.columns == docs.columns
    assert rows_of(clean_docs, "doc_id", "text") == rows_of(
        make_corpus(spark, [row for row in EDGE_CASE_ROWS if row[0] != 7])
    )


def test_handles_empty_inputs(spark):
    assert rows_of(
        find_leaks(
            make_corpus(spark, [(1, "text")]), create_local_df(spark, [], ITEMS_SCHEMA)
        )
    ) == [(1, [])]
    assert (
        find_leaks(
            make_corpus(spark, []), create_local_df(spark, [(1, "text")], ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_finds_leaks_in_sample_corpus_without_shuffle(spark, sample_dir):
    exact_match_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text) ORDER BY 1"
    result = queries.benchmark_leaks(spark, sample_dir)
    assert (
        rows_of(result.filter("contaminated"), "doc_id")
        == query_duckdb(sample_dir, exact_match_sql)
        != []
    )
    assert "Exchange" not in plan_of(result)
