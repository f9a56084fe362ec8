"""Tests for language identification with rank-order n-gram profiles."""

import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storemart.llm import queries
from storemart.llm.languages import (
    count_ngrams,
    identify_languages,
    train_language_profiles,
)
from storemart.sources.parquet import read_raw_source
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    deterministic_settings,
    with_conflicting_columns,
)
from tests.support import rows_of

SAMPLES = {
    "de": "Der schnelle braune Fuchs springt über den faulen Hund, und die Kinder spielen draußen im Garten.",
    "en": "The quick brown fox jumps over the lazy dog, and the children are playing outside in the garden.",
    "ru": "Быстрая бурая лиса прыгает через ленивую собаку, а дети играют на улице в саду.",
}


def _count_ngrams(text):
    words = re.findall(r"[^\W\d_]+", text.lower())
    padded = f" {' '.join(words)} " if words else ""
    return Counter(
        ngram
        for n in (1, 2, 3)
        for i in range(len(padded) - n + 1)
        if (ngram := padded[i : i + n]) != " "
    )


def _decode_ngram(ngram):
    return int(ngram).to_bytes(6).decode("utf-16-be").lstrip("\0")


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(None, text, lang) for lang, text in SAMPLES.items()] + [
        (1, "zzz", None),
        (2, None, "xx"),
        (3, "42", "yy"),
    ]
    return train_language_profiles(
        with_conflicting_columns(make_corpus(spark, rows, "lang string")), size=120
    )


@deterministic_settings
@given(st.lists(st.text(alphabet="aBé 1.\n", max_size=12), min_size=1, max_size=4))
def test_ngram_counts_match_reference(texts):
    actual = {
        (text_index, _decode_ngram(ngram)): count
        for text_index, ngram, count in zip(*count_ngrams(texts))
    }
    assert actual == {
        (i, ngram): count
        for i, text in enumerate(texts)
        for ngram, count in _count_ngrams(text).items()
    }


def test_distances_match_out_of_place_measure(spark, profiles):
    def reference_distance(text, sample):
        text_counts = _count_ngrams(text)
        sample_counts = _count_ngrams(sample)
        ranked = sorted(
            text_counts,
            key=lambda ngram: (-text_counts[ngram], -len(ngram), ngram[::-1]),
        )[:120]
        profile = sorted(
            sample_counts, key=lambda ngram: (-sample_counts[ngram], len(ngram), ngram)
        )[:120]
        rank_diffs = [
            abs(rank - profile.index(ngram)) if ngram in profile else 120
            for rank, ngram in enumerate(ranked)
        ]
        return sum(rank_diffs) / (120 * len(ranked))

    texts = ["die Kinder und der Hund", "THE DOG AND THE FOX", "дети и лиса"]
    actual = rows_of(identify_languages(make_corpus(spark, enumerate(texts)), profiles))
    assert [row[1] for row in actual] == list(SAMPLES) == sorted(profiles.profiles)
    for text, (_, _, distance, score) in zip(texts, actual):
        best, second_best, _ = sorted(
            reference_distance(text, sample) for sample in SAMPLES.values()
        )
        assert (distance, score) == pytest.approx(
            (best, (second_best - best) / second_best)
        )


def test_texts_without_letters_are_undetermined_and_no_rows_are_dropped(
    spark, profiles
):
    actual = rows_of(
        identify_languages(
            with_conflicting_columns(
                make_corpus(spark, [*EDGE_CASE_ROWS, (9, "12 😀 ́")])
            ),
            profiles,
        )
    )
    assert [row[0] for row in actual if row[1] == "und"] == [1, 2, 3, 9, None]
    assert len(actual) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row[3] <= 1 for row in actual
    )


def test_ties_are_broken_alphabetically(spark, profiles):
    assert rows_of(identify_languages(make_corpus(spark, [(1, "漢字")]), profiles)) == [
        (1, "de", 1.0, 0.0)
    ]


def test_empty_training_set_returns_undetermined(spark):
    empty_profiles = train_language_profiles(make_corpus(spark, [], "lang string"))
    assert rows_of(
        identify_languages(make_corpus(spark, [(1, "text")]), empty_profiles)
    ) == [(1, "und", 1.0, 0.0)]
    assert identify_languages(make_corpus(spark, []), empty_profiles).count() == 0


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    predictions = queries.language_labels(spark, sample_dir).join(
        read_raw_source(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        >= 0.98
    )
