"""Tests for the array utilities against plain Python equivalents."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from storemart.llm.arrays import SLICE_ROWS, iter_text_slices, split_words
from tests.llm.corpora import deterministic_settings


@deterministic_settings
@given(st.lists(st.text(alphabet="ab é😀\n", max_size=12), max_size=5))
def test_split_words_returns_correct_offsets_and_one_hash_per_distinct_word(texts):
    words = split_words(texts, lambda char: 0 if char.isspace() else ord(char))
    hash_by_word = {}
    for text_index, text in enumerate(texts):
        word_indices = range(words.bounds[text_index], words.bounds[text_index + 1])
        assert [
            text[words.starts[i] : words.starts[i] + words.lengths[i]]
            for i in word_indices
        ] == text.split()
        for index, word in zip(word_indices, text.split()):
            assert (
                hash_by_word.setdefault(word, words.hashes[index])
                == words.hashes[index]
            )
    assert len(set(hash_by_word.values())) == len(hash_by_word)


def test_slices_respect_size_limits_without_splitting_texts():
    texts = ["aaa", None, "bb", "c" * 50, "", "d"]
    assert list(iter_text_slices(pa.array(texts), max_bytes=5)) == [
        ["aaa", "", "bb"],
        ["c" * 50],
        ["", "d"],
    ]
    assert [
        len(text_slice)
        for text_slice in iter_text_slices(pa.array([""] * (SLICE_ROWS + 1)))
    ] == [SLICE_ROWS, 1]


def test_invalid_utf8_bytes_become_replacement_characters():
    # Synthetic, deliberately corrupted text.
    assert list(iter_text_slices(pa.array([b"a\xffb"]))) == [["a�b"]]
