"""Tests that the multiset hash is order-independent and homomorphic, and estimates text similarity."""

import pytest
from pyspark.sql import functions as F

from storemart.llm import fingerprints
from storemart.llm.fingerprints import (
    add,
    fingerprint,
    from_hex,
    estimate_similarity,
    subtract_fingerprints,
    to_hex,
)
from storemart.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_scalable_plan, plan_of, rows_of


def _compute_fingerprints(spark, *texts):
    return [
        tuple(row[1])
        for row in rows_of(
            fingerprints.fingerprint_documents(make_corpus(spark, enumerate(texts)))
        )
    ]


def test_fingerprint_ignores_order_and_blank_lines_but_not_content_or_multiplicity(
    spark,
):
    assert (
        len(
            set(_compute_fingerprints(spark, "a\nb\nc", "c\na\nb", "\nb\r\n\r\nc\na\n"))
        )
        == 1
    )
    assert (
        len(
            set(
                _compute_fingerprints(
                    spark, "a\nb", "a\nb\nb", "a\na\nb", "a\nB", "ab", "a\nb ", "a", ""
                )
            )
        )
        == 8
    )


def test_add_and_subtract_paragraphs_with_hex_round_trip(spark):
    whole, part, rest = (
        fingerprint(F.lit(text)) for text in ("a\nb\nb\nc", "b\nc", "b\na")
    )
    deserialized = from_hex(to_hex(whole))
    assert tuple(
        spark.range(1)
        .select(
            add(part, rest) == whole, subtract_fingerprints(deserialized, part) == rest
        )
        .first()
    ) == (True, True)


def test_incremental_update_matches_full_recompute(spark):
    pairs = [
        ("a\nb\nc", "a\nx\nc"),
        ("a\nb", "x\na\nb"),
        ("a\na\nb", "a"),
        (None, "a"),
        ("a", None),
        ("a", "a"),
    ]
    updated = fingerprints.update_fingerprint(fingerprint("old"), "old", "new")
    assert (
        rows_of(
            create_local_df(spark, pairs, "old string, new string").select(
                updated == fingerprint("new")
            )
        )
        == [(True,)] * 6
    )


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    def make_text(start_seed):
        return "\n".join(generate_text(start_seed + line, 5) for line in range(20))

    pairs = [
        (shift, make_text(100 * trial), make_text(100 * trial + shift))
        for shift in (0, 5, 10, 20)
        for trial in range(20)
    ]
    similarities = create_local_df(
        spark, pairs, "shift int, one string, other string"
    ).select(
        "shift",
        estimate_similarity(fingerprint("one"), fingerprint("other")).alias("near"),
    )
    means = dict(similarities.groupBy("shift").avg("near").collect())
    assert means[0] == 1 and means == pytest.approx(
        {0: 1, 5: 0.75, 10: 0.5, 20: 0}, abs=0.07
    )


def test_group_fingerprint_is_independent_of_document_boundaries(spark):
    docs = make_corpus(
        spark,
        [
            (1, "a\nb", "x"),
            (2, "c", "x"),
            (3, "c\na", None),
            (4, "b", None),
            (5, None, None),
        ],
        "lane string",
    )
    (expected,) = _compute_fingerprints(spark, "a\nb\nc")
    assert rows_of(fingerprints.fingerprint_groups(docs, "lane")) == [
        ("x", list(expected)),
        (None, list(expected)),
    ]


def test_handles_edge_case_rows_without_python_udfs_or_shuffle(spark):
    result = fingerprints.fingerprint_documents(
        with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS))
    )
    assert_scalable_plan(result)
    assert "Exchange" not in plan_of(result)
    rows = rows_of(result)
    assert [doc_id for doc_id, lanes in rows if not any(lanes)] == [1, 2, None]
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        len(lanes) == fingerprints.LANES for _, lanes in rows
    )
    assert fingerprints.fingerprint_documents(make_corpus(spark, [])).count() == 0


def test_empty_texts_are_similar_only_to_each_other(spark):
    revisions = create_local_df(
        spark, [(None, "", "a")], "text string, edited_text string, other_text string"
    )
    similarities = fingerprints.compare_revisions(with_conflicting_columns(revisions))
    assert rows_of(similarities, "near_edited", "near_other") == [(1.0, 0.0)]
