"""Tests for near-duplicate clustering, validated against a brute-force pairwise comparison."""

import re
from collections import defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from storemart.llm import near_duplicates, queries
from storemart.llm.minmax_hash import (
    pairwise_intersection_sizes,
    build_shingle_sets,
    compute_signatures,
)
from storemart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import query_duckdb, rows_of


def _shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def _brute_force_clusters(rows, threshold_percent):
    shingle_sets = {doc_id: _shingles(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= threshold_percent * len(shingle_sets[left] | shingle_sets[right]):
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (n, len(shingle_sets[n]), min(clusters[n]), n == min(clusters[n]))
        for n in sorted(shingle_sets)
    ]


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    universe = np.random.default_rng(0).integers(0, 2**63, (400, 10)).astype(np.uint64)
    matches = compute_signatures(list(universe[:, :8]), 64) == compute_signatures(
        list(universe[:, 3:]), 64
    )
    assert (
        matches[:, :64].mean()
        == pytest.approx(0.5, abs=0.015)
        == matches[:, 64:].mean()
    )
    # The min and max hashes both match less often than if they were independent, which lowers the variance.
    assert (matches[:, :64] & matches[:, 64:]).mean() == pytest.approx(
        5 / 10 * 4 / 9, abs=0.012
    )


def test_intersection_sizes_are_exact():
    texts = [replace_random_words(generate_text(0, 40), n, n) for n in range(5)] + [
        "Ab É",
        "aB\tÉ",
        "ab é",
        "a a a a a a a",
    ]
    expected = [
        [len(_shingles(left) & _shingles(right)) for right in texts] for left in texts
    ]
    assert (
        pairwise_intersection_sizes(build_shingle_sets(texts, 5)).tolist() == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(1, 24).split()
    other_words = generate_text(2, 23).split()
    rows = enumerate(map(" ".join, [words, words[:21], other_words, other_words[:20]]))
    actual = rows_of(
        find_near_duplicates(make_corpus(spark, rows), SimilarityConfig(threshold=0.85))
    )
    assert actual == [
        (0, 20, 0, True),
        (1, 17, 0, False),
        (2, 19, 2, True),
        (3, 16, 3, True),
    ]


def test_small_blocks_match_brute_force_for_large_clusters_chains_and_shared_passages(
    spark,
):
    original = generate_text(3, 120)
    long_text_words = generate_text(4, 400).split()
    texts = [replace_random_words(original, n, n % 5) for n in range(60)]
    texts += [replace_random_words(texts[n], 100 + n, 1) for n in range(0, 60, 3)]
    texts += [
        " ".join(
            word for position, word in enumerate(original.split()) if position % 41 != n
        )
        for n in range(30)
    ]
    texts += [
        " ".join(long_text_words[start : start + 100]) for start in range(0, 300, 7)
    ]
    texts += [
        f"{generate_text(5, 100)} {generate_text(200 + n, 5 + n)}" for n in range(30)
    ]
    rows = [(n * 37 % 211, text) for n, text in enumerate(texts)]
    expected = _brute_force_clusters(rows, 80)
    assert (
        rows_of(
            find_near_duplicates(
                make_corpus(spark, rows), SimilarityConfig(block_nodes=4)
            )
        )
        == expected
    )
    assert 10 < sum(row[3] for row in expected) < 60


def _near_misses_and_short_copies():
    original = generate_text(6, 150)
    return [
        original,
        *(replace_random_words(original, n, 3) for n in range(1500)),
        *(original[: -9 * n] for n in range(1, 12)),
    ]


def _two_dense_groups_that_share_buckets():
    return [
        replace_random_words(
            f"{generate_text(7, 170)} {generate_text(8 + n % 2, 30)}", n, 1
        )
        for n in range(3000)
    ]


@pytest.mark.parametrize(
    ("make", "kept"),
    [
        (_near_misses_and_short_copies, range(900, 1500)),
        (_two_dense_groups_that_share_buckets, [2]),
    ],
)
def test_large_groups_avoid_all_pairs_block_comparison(spark, make, kept):
    texts = make()
    with patch.object(
        near_duplicates, "_confirm", side_effect=near_duplicates._confirm
    ) as confirm_spy:
        actual = rows_of(
            find_near_duplicates(
                make_corpus(spark, enumerate(texts)),
                SimilarityConfig(0.85, block_nodes=8),
            )
        )
    assert sum(row[3] for row in actual) in kept
    # Comparing every pair of blocks would shuffle each text more than 70 times.
    assert sum(call.args[0].count() for call in confirm_spy.call_args_list) < 15 * len(
        texts
    )


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (None, "This row comes TWICE"),
        (9, replace_random_words(LONG_TEXT, 1, 100)),
        (10, ""),
        (11, "A b"),
        (11, "a B"),
    ]
    docs = with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS + extra_rows))
    actual = rows_of(find_near_duplicates(docs), "doc_id", "component_id", "kept")
    assert len(actual) == len(EDGE_CASE_ROWS + extra_rows)
    assert [row for row in actual if row != (row[0], row[0], True)] == [
        (9, 7, False),
        (11, 11, False),
        (None, 4, False),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [row[0] for row in rows_of(deduplicated, "doc_id")] == [
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        7,
        8,
        10,
        11,
        None,
        None,
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_corpus(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = _brute_force_clusters(
        query_duckdb(sample_dir, "SELECT doc_id, text FROM documents"), 85
    )
    assert rows_of(queries.near_duplicates(spark, sample_dir)) == expected
