"""Tests for license detection by diagonal voting."""

import re
from importlib.resources import files

from storemart.llm import queries
from storemart.llm.license_templates import NOTICES, Template
from storemart.llm.licenses import find_licenses
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, plan_of, rows_of

LICENSE_WORDS = [f"w{number}" for number in range(30)]


def _find_license_spans(spark, texts, **options):
    rows = rows_of(find_licenses(make_corpus(spark, enumerate(texts)), **options))
    return [
        [(span.label, span.start, span.end, round(span.score, 3)) for span in spans]
        for _, _, spans in rows
    ]


def test_merges_nearby_diagonals_and_verifies_spans(spark):
    texts = [
        ["x", *LICENSE_WORDS, "x"],
        [
            *LICENSE_WORDS[:10],
            "x",
            "x",
            *LICENSE_WORDS[10:20],
            "x",
            *LICENSE_WORDS[20:],
        ],
        LICENSE_WORDS[:10] + LICENSE_WORDS[13:],
        [*LICENSE_WORDS[:10], "x", *LICENSE_WORDS[11:]],
        LICENSE_WORDS + LICENSE_WORDS,
        LICENSE_WORDS[:15] + ["x"] * 40 + LICENSE_WORDS[15:],
        LICENSE_WORDS[15:] + LICENSE_WORDS[:15],
        LICENSE_WORDS[:20],
    ]
    assert _find_license_spans(
        spark,
        map(" ".join, texts),
        templates=[Template("t", " ".join(LICENSE_WORDS), 0.7)],
    ) == [
        [("t", 1, 31, 1.0)],
        [("t", 0, 33, 0.909)],
        [("t", 0, 27, 0.9)],
        [("t", 0, 30, 0.967)],
        [("t", 0, 30, 1.0), ("t", 30, 60, 1.0)],
        [],
        [],
        [],
    ]


def test_detects_reworded_standard_notices_in_comments(spark):
    def to_reworded_comment(text):
        words = text.upper().split()
        words[12:13] = ["hereinafter", "so"]
        return "\n".join(
            " * " + " ".join(words[start : start + 7])
            for start in range(0, len(words), 7)
        )

    actual = _find_license_spans(
        spark,
        [
            f"{generate_text(1, 30)}\n{to_reworded_comment(notice.text)}\n{generate_text(2, 30)}"
            for notice in NOTICES
        ],
    )
    for notice, spans in zip(NOTICES, actual):
        assert any(
            label == notice.label and start == 30 and 0.9 < score < 1
            for label, start, _, score in spans
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    actual = rows_of(
        find_licenses(with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS)))
    )
    assert all(spans == [] for _, _, spans in actual)
    expected_word_counts = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 4),
        (5, 2),
        (5, 3),
        (6, 5),
        (7, 60_000),
        (8, 1),
        (None, 0),
        (None, 5),
    ]
    assert [row[:2] for row in actual] == expected_word_counts
    assert find_licenses(make_corpus(spark, [])).count() == 0


def test_license_scan_finds_all_family_name_occurrences_without_python_udfs(
    spark, sample_dir, tmp_path
):
    edge_cases = [
        "cc by cc by CC-BY",
        "mit",
        "MİT license, mit licenses, mit_license",
        LONG_TEXT + " Apache\nLicense",
        "",
        None,
    ]
    make_corpus(spark, enumerate(edge_cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    sql = files("storemart.llm").joinpath("license_family_names.sql").read_text()
    for input_dir in (str(tmp_path), sample_dir):
        result = queries.license_scan(spark, input_dir)
        assert_matches_sql(result.drop("labels", "score"), input_dir, sql)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan_of(result))
    assert {("", "", 0.0), ("cc-by", "cc-by,cc-by-nc", 1.0)} <= set(
        rows_of(result, "base_labels", "labels", "score")
    )
