"""Tests for deobfuscation and toxicity scoring. All insults and their obfuscated forms are synthetic test data."""

import random
import tracemalloc
from itertools import pairwise, product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from storemart.llm import deobfuscation, queries
from storemart.llm.toxicity import drop_toxic, train_toxicity_model, score_toxicity
from storemart.session import create_local_df
from storemart.sources.parquet import read_raw_source
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of

INSULTS = ["idiot", "loser", "worthless", "disgusting"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60) + (n % 5 == 0) * f" {INSULTS[n % 4]} {INSULTS[n % 3]}")
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    return train_toxicity_model(
        with_conflicting_columns(make_corpus(spark, rows + EDGE_CASE_ROWS[:5])),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize(
    ("typed", "meant"),
    [
        ("1d10t", "idiot"),
        ("L0$3R", "loser"),
        ("i d i o t!", "idiot"),
        ("l.o.s.e.r", "loser"),
        ("wooorthlesssss", "worthless"),
        ("d 1 s g u u u s 7 i n g", "disgusting"),
        ("i d i o t l o s e r", "idiot loser"),
        ("idiot/loser", "idiot loser"),
        ("Idiot!! (loser)", "idiot loser"),
        ("dallem monnu", "dallem monnu"),
        ("", ""),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(model, typed, meant):
    assert model.characters.restore_texts([typed]).to_pylist() == [meant]


def _brute_force_decodings(char_model, obfuscated):
    """Return all minimum-cost decodings by enumerating every path through the lattice."""
    defaults = [deobfuscation._default_decoding(character) for character in obfuscated]
    is_repeat = [
        i > 0 and defaults[i] == defaults[i - 1] for i in range(len(obfuscated))
    ]
    candidates = [
        deobfuscation._candidate_decodings(
            c, is_repeat[i] + (is_repeat[i] and is_repeat[i - 1])
        )
        for i, c in enumerate(obfuscated)
    ]
    costs = {}
    for path in product(*[decodings.items() for decodings in candidates]):
        text = " ".join("".join(decoding for decoding, _ in path).split())
        cost, state = sum(cost for _, cost in path), char_model.word_start
        for character in text and text + " ":
            (surprisal,), (state,) = char_model.advance(
                np.array([state]), np.array([deobfuscation._encode_char(character)])
            )
            cost += int(surprisal)
        costs[text] = min(cost, costs.get(text, cost))
    return {text for text, cost in costs.items() if cost == min(costs.values())}


def test_decoder_finds_minimum_cost_path(model):
    rng = random.Random(0)
    obfuscated_spans = [
        "".join(rng.choices("aennost01$!-", k=rng.randint(1, 6))) for _ in range(300)
    ]
    for span, restored in zip(
        obfuscated_spans, model.characters.restore_texts(obfuscated_spans).to_pylist()
    ):
        assert restored in _brute_force_decodings(model.characters, span)


def test_fully_decodes_long_wildcard_sequence_in_bounded_memory(model):
    tracemalloc.start()
    (restored,) = model.characters.restore_texts(["*1" * 20_000 + " 1d10t"]).to_pylist()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert restored.endswith(" idiot") and peak_bytes < 100 * 2**20


def test_obfuscated_and_plain_insults_get_the_same_score(spark, model):
    clean_text = generate_text(1000, 60)
    suffixes = ["", " idiot loser", " 1d10t l o s e r", " idiiiot l-0-s-3-r"]
    scores = [
        score
        for _, score in rows_of(
            score_toxicity(
                make_corpus(
                    spark, enumerate(clean_text + suffix for suffix in suffixes)
                ),
                model,
            )
        )
    ]
    assert scores[0] < 0.1 and scores[1] > 0.9 and scores[1] == scores[2] == scores[3]


def _train_model(spark, examples):
    docs = make_corpus(spark, enumerate(text for text, _ in examples))
    return train_toxicity_model(
        docs,
        create_local_df(
            spark,
            [(n, int(toxic)) for n, (_, toxic) in enumerate(examples)],
            LABELS_SCHEMA,
        ),
    )


def _generate_rare_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.sample(ascii_lowercase, 8)) for _ in range(count)]


@pytest.mark.parametrize("edits", [0, 5])
def test_detects_insults_when_one_long_toxic_text_is_a_third_of_the_training_rows(
    spark, edits
):
    # The toxic text and its near-duplicates are synthetic test data.
    benign_words = _generate_rare_words(0, 1498)
    toxic_text = " ".join([*benign_words, "idiot", "loser"])
    base_examples = [
        (
            generate_text(n, 60) + (n % 5 == 0) * f" {INSULTS[n % 4]} {INSULTS[n % 3]}",
            n % 5 == 0,
        )
        for n in range(400)
    ]
    trained_model = _train_model(
        spark,
        base_examples
        + [(replace_random_words(toxic_text, n, edits), True) for n in range(200)],
    )
    texts = [
        " ".join(benign_words),
        generate_text(1000, 60),
        *(f"{generate_text(1000, 60)} {a} {b}" for a, b in pairwise(INSULTS)),
    ]
    assert rows_of(
        drop_toxic(make_corpus(spark, enumerate(texts)), trained_model), "doc_id"
    ) == [(0,), (1,)]


def test_lexicon_covers_all_insults_in_the_labeled_data(spark):
    # The insults are synthetic strings of random letters.
    insults = _generate_rare_words(1, 2100)
    toxic_examples = [
        (f"{generate_text(n, 3)} {insult}", True)
        for n, insult in enumerate(insults * 3)
    ]
    trained_model = _train_model(
        spark,
        toxic_examples + [(generate_text(5000 + n, 60), False) for n in range(4000)],
    )
    assert [
        insult
        for insult in insults
        if not f"{insult} ".startswith(tuple(trained_model.stems))
    ] == []


def test_restores_rare_words_despite_many_higher_frequency_contexts(spark):
    # The words and their obfuscated forms are synthetic test data.
    rare_words = [
        word[:5] + "aeiou"[n % 5] + word[5:]
        for n, word in enumerate(_generate_rare_words(2, 20))
    ]
    text = " ".join(_generate_rare_words(3, 30_000) * 4 + rare_words * 3)
    char_model = deobfuscation.train_character_model(make_corpus(spark, [(1, text)]))
    assert (
        char_model.restore_texts(
            [f"{word[:5]}*{word[6:]}" for word in rare_words]
        ).to_pylist()
        == rare_words
    )


def test_scores_and_keeps_edge_case_rows_and_preserves_columns(spark, model):
    docs = with_conflicting_columns(
        make_corpus(spark, [*EDGE_CASE_ROWS, (9, "worthless idiot")])
    )
    scores = rows_of(score_toxicity(docs, model))
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for _, score in scores
    )
    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns and rows_of(
        filtered, "doc_id", "text"
    ) == rows_of(make_corpus(spark, EDGE_CASE_ROWS))


def test_model_trained_on_empty_input_scores_one_half(spark):
    empty_model = train_toxicity_model(
        make_corpus(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(make_corpus(spark, []), empty_model).count() == 0
    assert rows_of(
        score_toxicity(make_corpus(spark, [(1, "1d10t"), (2, None)]), empty_model)
    ) == [(1, 0.5), (2, 0.5)]


def test_held_out_precision_and_recall_meet_thresholds(spark, sample_dir):
    scored = queries.toxicity_scores(spark, sample_dir)
    assert scored.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    held_out = scored.filter("held_out").join(
        read_raw_source(spark, sample_dir, "labels"), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = held_out.agg(
        *map(F.sum, [F.col("predicted") * F.col("toxic"), "predicted", "toxic"])
    ).first()
    assert (
        true_positives / predicted_positives >= 0.85
        and true_positives / actual_positives >= 0.7
    )
