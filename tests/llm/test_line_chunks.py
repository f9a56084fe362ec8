"""Tests for deduplicating repeated chunks of lines."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from storemart.llm import line_chunks, queries
from storemart.llm.line_chunks import (
    find_chunk_boundaries,
    find_repeated_chunks,
    remove_repeated_chunks,
)
from storemart.sources.parquet import read_raw_source
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import plan_of, rows_of, without_broadcasts


def _generate_lines(first_seed, count):
    return [generate_text(first_seed + i, 8) for i in range(count)]


SHARED_PASSAGE = _generate_lines(0, 16)


def test_chunk_boundaries_are_content_defined(spark):
    docs = make_corpus(
        spark,
        [
            (shift, "\n".join(_generate_lines(500, shift) + _generate_lines(0, 100)))
            for shift in range(6)
        ],
    )
    actual = rows_of(
        docs.select("doc_id", find_chunk_boundaries(F.split("text", "\n")))
    )
    assert (
        len(
            {
                tuple(boundary - shift for boundary in boundaries if boundary > shift)
                for shift, boundaries in actual
            }
        )
        == 1
    )
    assert 35 < len(actual[0][1]) < 65


def test_removes_duplicate_menus_and_identical_line_runs_but_keeps_isolated_lines(
    spark,
):
    menu = "\n".join(generate_text(1, 60).split())
    identical_lines = "\n".join([SHARED_PASSAGE[0]] * 5000)
    quote = f"\n\n{SHARED_PASSAGE[1]}\n\n"
    texts = [menu, f"{menu}\nstory", quote, quote, identical_lines, identical_lines]
    actual = [
        text
        for _, text, _ in rows_of(
            find_repeated_chunks(make_corpus(spark, enumerate(texts)))
        )
    ]
    assert (
        actual[:4] == [menu, "story", quote, quote]
        and actual[4].startswith(SHARED_PASSAGE[0])
        and actual[5] == ""
    )


def test_removes_entire_duplicate_passage_at_any_offset_and_keeps_first_occurrence(
    spark,
):
    contexts = [
        (_generate_lines(100 * n, n % 5), _generate_lines(100 * n + 50, n % 3))
        for n in range(1, 30)
    ]
    texts = ["\n".join(before + SHARED_PASSAGE + after) for before, after in contexts]
    actual = rows_of(find_repeated_chunks(make_corpus(spark, enumerate(texts))))
    assert actual[0] == (0, texts[0], [])
    for (_, text, removed), (before, after) in zip(actual[1:], contexts[1:]):
        assert text == "\n".join(before + after) and removed == list(
            range(len(before), len(before) + 16)
        )


@pytest.mark.parametrize(
    "lengths", [(51,), (26, 26), (26, 3, 26), (3, 51, 3), (26, 0, 26)]
)
def test_removes_duplicate_passage_with_few_paragraphs_at_any_offset(spark, lengths):
    passage = [
        generate_text(seed, word_count) for seed, word_count in enumerate(lengths)
    ]
    contexts = [
        (_generate_lines(100 * n, n % 5), _generate_lines(100 * n + 50, n % 3))
        for n in range(1, 30)
    ]
    texts = ["\n".join(before + passage + after) for before, after in contexts]
    actual = [
        text
        for _, text, _ in rows_of(
            find_repeated_chunks(make_corpus(spark, enumerate(texts)))
        )
    ]
    assert actual == [
        texts[0],
        *["\n".join(before + after) for before, after in contexts[1:]],
    ]


def test_removes_single_duplicate_line_only_if_over_fifty_words(spark):
    at_limit = generate_text(1, 50)
    padded = generate_text(2, 20).replace(" ", " \t  ")
    over_limit = generate_text(3, 51)
    texts = [
        at_limit,
        at_limit,
        padded,
        padded,
        over_limit,
        f"{over_limit}\n\nstory",
        over_limit,
    ]
    actual = [
        text
        for _, text, _ in rows_of(
            find_repeated_chunks(make_corpus(spark, enumerate(texts)))
        )
    ]
    assert actual == [*texts[:5], "\nstory", ""]


def test_removes_duplicates_within_a_document_but_keeps_single_lines(spark):
    texts = [
        "\n".join([*SHARED_PASSAGE, "between", *SHARED_PASSAGE]),
        "\n".join([SHARED_PASSAGE[3], *_generate_lines(70, 4), SHARED_PASSAGE[9]]),
        SHARED_PASSAGE[3],
    ]
    actual = rows_of(
        find_repeated_chunks(make_corpus(spark, enumerate(texts))), "doc_id", "text"
    )
    assert actual == [
        (0, "\n".join([*SHARED_PASSAGE, "between"])),
        (1, texts[1]),
        (2, texts[2]),
    ]


def test_only_first_and_last_chunks_of_a_long_duplicate_include_context_lines(spark):
    paragraphs = [generate_text(seed, 60) for seed in range(8)]
    docs = make_corpus(
        spark,
        enumerate(
            ["\n".join(paragraphs), "\n".join(["opening", *paragraphs, "closing"])]
        ),
    )
    ((candidates,),) = rows_of(
        line_chunks._find_candidate_chunks(docs, 2, 40, 50).filter("row_id = 1"),
        "suspects",
    )
    context_sizes = [
        (extent.start - extent.floor, extent.ceiling - extent.end)
        for extent, *_ in candidates
    ]
    assert context_sizes == [(1, 0), *[(0, 0)] * 6, (0, 1)]


def test_hash_collisions_do_not_remove_distinct_chunks(spark):
    original_chunks = line_chunks._chunks

    def build_colliding_chunks(*args):
        return F.transform(
            original_chunks(*args),
            lambda chunk: chunk.withField("chunk_hash", F.lit(0)),
        )

    texts = ["\n".join(_generate_lines(first_seed, 2)) for first_seed in (0, 10, 0)]
    with patch.object(line_chunks, "_chunks", build_colliding_chunks):
        actual = rows_of(
            find_repeated_chunks(make_corpus(spark, enumerate(texts))), "doc_id", "text"
        )
    assert actual == [(0, texts[0]), (1, texts[1]), (2, "")]


def test_preserves_schema_and_edge_case_rows_and_drops_fully_duplicated_documents(
    spark,
):
    passage = "\n".join(SHARED_PASSAGE)
    unchanged_rows = [*EDGE_CASE_ROWS, (20, passage), (20, passage)]
    rows = [
        *unchanged_rows,
        (None, passage),
        (21, LONG_TEXT),
        (22, passage + "\nthe end"),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [(*row, -1) for row in rows], "n_chars long")
    )
    result = remove_repeated_chunks(docs)
    assert result.dtypes == docs.dtypes
    expected = make_corpus(
        spark,
        [*[(*row, -1) for row in unchanged_rows], (22, "the end", 7)],
        "n_chars long",
    )
    assert rows_of(result, "doc_id", "text", "n_chars") == rows_of(expected)
    assert remove_repeated_chunks(make_corpus(spark, [])).count() == 0


def test_sample_corpus_matches_sequential_reference(spark, sample_dir):
    docs = read_raw_source(spark, sample_dir, "documents")
    first_occurrences, expected = {}, []
    for doc_id, text, boundaries in rows_of(
        docs.select("doc_id", "text", find_chunk_boundaries(F.split("text", "\n")))
    ):
        lines = text.split("\n")
        spans = [
            (start, end, tuple(lines[start:end]))
            for start in boundaries
            for end in boundaries[::-1]
            if end > start
        ]
        spans = [
            span
            for span in spans
            if len(span[2]) >= 2 or len(span[2][0].encode().split()) > 50
        ]
        eligible_spans = {
            span[0]: span for span in spans if len("".join(span[2]).encode()) >= 40
        }.values()
        repeated = set()
        for start, end, content in eligible_spans:
            first_id, first_end = first_occurrences.setdefault(content, (doc_id, end))
            repeated.update(
                range(max(start, first_end) if first_id == doc_id else start, end)
            )
        expected.append((lines, repeated))

    seen_lines = set()
    actual = rows_of(queries.repeated_lines(spark, sample_dir))
    for (_, text, removed, _), (lines, repeated) in zip(actual, expected, strict=True):
        assert repeated <= set(removed) and bool(repeated) == bool(removed)
        assert text == "\n".join(
            line for line_index, line in enumerate(lines) if line_index not in removed
        )
        for line_index, line in enumerate(lines):
            assert line_index not in removed or line in seen_lines
            seen_lines.add(line)
    assert sum(bool(repeated) for _, repeated in expected) > 50


def test_documents_are_shuffled_once(spark, sample_dir):
    result = remove_repeated_chunks(
        read_raw_source(without_broadcasts(spark), sample_dir, "documents")
    )
    result.collect()
    shuffles = [
        line
        for line in plan_of(result).splitlines()
        if "Exchange" in line and "(doc_id" in line
    ]
    assert (
        len([line for line in shuffles if "ReusedExchange" not in line])
        == 1
        < len(shuffles)
    )
