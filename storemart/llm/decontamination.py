"""Detect benchmark contamination in a corpus using approximate word-level matching.

An item allowed `k` word edits is split into `k + 1` n-grams, so any match contains at least one of them unchanged.
The corpus is scanned for exact n-gram hits, and the words around each hit are verified with Myers' bit-parallel edit
distance ("A Fast Bit-Vector Algorithm for Approximate String Matching", 1999).

Words are case-insensitive runs of letters, marks and digits. Each ideograph or kana counts as a separate word.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.llm.arrays import (
    STANDALONE_TOKEN_FLAG,
    TokenizedTexts,
    positions_in_runs,
    iter_text_slices,
    split_words,
    make_text_udf,
    rolling_hashes,
)
from storemart.llm.frames import qualified_columns
from storemart.operators.combine import union_all
from storemart.operators.joins import prepare_for_skew_join
from storemart.session import materialize

BLOCK_BYTES = 2**24

_LEAK_FIELDS = ("item_id", "edits", "start", "end")
_LEAKS = f"array<struct<{', '.join(f'{name} long' for name in _LEAK_FIELDS)}>>"
_PREFILTER_BITS_PER_NGRAM = 16


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for matching a passage to a benchmark item.

    An item is allowed one word edit per `words_per_edit` words, or none if it has fewer than `exact_below` words.
    Items with fewer than `whole_text_below` words could appear in any text by chance, so they must match the
    entire text. Items that are null or have no words never match.
    """

    words_per_edit: int = 4
    exact_below: int = 10
    whole_text_below: int = 5

    def __post_init__(self):
        if self.words_per_edit < 2:
            raise ValueError(
                "With an edit for every word, an item would match every text."
            )

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each item length."""
        return np.where(lengths < self.exact_below, 0, lengths // self.words_per_edit)


def _encode_char(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    is_standalone = unicodedata.name(character, "").startswith(
        ("CJK", "HIRAGANA", "KATAKANA")
    )
    casefolded = character.casefold()
    return (
        ord(casefolded if len(casefolded) == 1 else character.lower()[0])
        + is_standalone * STANDALONE_TOKEN_FLAG
    )


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any substring of `text`, and the first such match's end.

    Each column of the distance matrix is encoded as two bit vectors holding its positive and negative deltas.
    """
    symbol_masks: dict[int, int] = {}
    for index, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << index
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vertical_pos = full_mask
    vertical_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, start=1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        distance += bool(horizontal_pos & high_bit) - bool(horizontal_neg & high_bit)
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = diagonal_zero & horizontal_pos << 1 & full_mask
        best = min(best, (distance, end))
    return best


class _NgramIndex:
    """Index over one block of benchmark items, holding their words and their n-gram hashes grouped by width."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        parts = [
            split_words(texts, _encode_char)
            for texts in [[], *iter_text_slices(items["text"].combine_chunks())]
        ]
        self.ids = items["item_id"].to_pylist()
        self.words = np.concatenate([part.hashes for part in parts])
        self.lengths = np.concatenate([np.diff(part.bounds) for part in parts])
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.budgets = tolerance.budgets(self.lengths)
        self.whole_text = self.lengths < tolerance.whole_text_below

        counts = (self.budgets + 1) * (self.lengths > 0)
        self.piece_item = np.repeat(np.arange(len(counts)), counts)
        ordinal = positions_in_runs(counts)
        item_length = self.lengths[self.piece_item]
        ngram_count = counts[self.piece_item]
        self.piece_offset = ordinal * item_length // ngram_count
        widths = (ordinal + 1) * item_length // ngram_count - self.piece_offset
        self.sieve = np.zeros(
            1 << (len(widths) * _PREFILTER_BITS_PER_NGRAM).bit_length(), bool
        )
        self.by_width = {}
        for width in np.unique(widths).tolist():
            ngrams = np.flatnonzero(widths == width)
            hashes = rolling_hashes(self.words, width)[
                self.firsts[self.piece_item[ngrams]] + self.piece_offset[ngrams]
            ]
            self.sieve[self._slots(hashes)] = True
            self.by_width[width] = (np.sort(hashes), ngrams[np.argsort(hashes)])

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & len(self.sieve) - 1

    def _suspect_stretches(
        self, words: TokenizedTexts
    ) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Return candidate word ranges around exact n-gram hits, by (text, item). Any match lies within one."""
        candidates = defaultdict(list)
        for width, (hashes, ngrams) in self.by_width.items():
            window_hashes = rolling_hashes(words.hashes, width)
            position = np.flatnonzero(self.sieve[self._slots(window_hashes)])
            lower, upper = (
                np.searchsorted(hashes, window_hashes[position], side)
                for side in ("left", "right")
            )
            ngram_idx = ngrams[
                np.repeat(lower, upper - lower) + positions_in_runs(upper - lower)
            ]
            position, item_idx = (
                np.repeat(position, upper - lower),
                self.piece_item[ngram_idx],
            )

            text_idx = np.searchsorted(words.bounds, position, side="right") - 1
            text_start = words.bounds[text_idx]
            text_end = words.bounds[text_idx + 1]
            aligned_start = position - self.piece_offset[ngram_idx]
            start = np.maximum(aligned_start - self.budgets[item_idx], text_start)
            end = np.minimum(
                aligned_start + self.lengths[item_idx] + self.budgets[item_idx],
                text_end,
            )
            is_eligible = ~self.whole_text[item_idx] | (
                text_end - text_start == self.lengths[item_idx]
            )
            for row in np.column_stack([text_idx, item_idx, start, end])[
                is_eligible
            ].tolist():
                candidates[row[0], row[1]].append((row[2], row[3]))
        return candidates

    def leaks(self, texts: list[str]) -> pa.Array:
        """Return the best match for every benchmark item found in each text."""
        words = split_words(texts, _encode_char)
        matches = [[] for _ in texts]
        for (text_idx, item_idx), ranges in self._suspect_stretches(words).items():
            pattern = self.words[
                self.firsts[item_idx] : self.firsts[item_idx] + self.lengths[item_idx]
            ].tolist()
            edits, end, range_start = min(
                _verify_candidates(pattern, words.hashes, ranges)
            )
            if edits <= self.budgets[item_idx]:
                start = (
                    end
                    - find_best_match(
                        pattern[::-1], words.hashes[range_start:end].tolist()[::-1]
                    )[1]
                )
                span = int(words.starts[start]), int(
                    words.starts[end - 1] + words.lengths[end - 1]
                )
                matches[text_idx].append((self.ids[item_idx], edits, *span))
        return pa.array(
            matches, pa.list_(pa.struct(dict.fromkeys(_LEAK_FIELDS, pa.int64())))
        )


def _verify_candidates(
    pattern: list[int], hashes: np.ndarray, ranges: list[tuple[int, int]]
) -> Iterator[tuple[int, ...]]:
    """Yield (edit distance, match end, range start) per range, merging overlaps so no word is scanned twice."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    for start, end in merged:
        edits, end_offset = find_best_match(pattern, hashes[start:end].tolist())
        yield edits, start + end_offset, start


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance, block_bytes: int
) -> tuple[DataFrame, Column]:
    """Return the rows of `docs` and a column expression for their leaks.

    The benchmark is collected and sent to tasks in blocks of about `block_bytes`. A single block needs no shuffle;
    with multiple blocks, the corpus is scanned once per block and the matches are joined back.
    """
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    n_blocks = ceil(
        (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) / block_bytes
    )

    def search(block: int) -> Column:
        index = _NgramIndex(
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block
            ).toArrow(),
            tolerance,
        )
        return make_text_udf(index.leaks, _LEAKS)("text")

    if n_blocks == 1:
        return docs, F.array_sort(search(0))
    scans = (
        docs.select(F.md5("text").alias("digest"), F.explode(search(n)).alias("leak"))
        for n in range(n_blocks)
    )
    leaks_df = prepare_for_skew_join(
        union_all(map(materialize, scans))
        .groupBy("digest")
        .agg(F.collect_set("leak").alias("leaks"))
    )
    joined_df = docs.join(leaks_df, F.md5(docs["text"]) == leaks_df["digest"], "left")
    return joined_df, F.array_sort(
        F.coalesce(leaks_df["leaks"], F.array().cast(_LEAKS))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search each row's full text for `benchmark` items (`item_id`, `text`) and return `doc_id` and `leaks`.

    Each leak holds the `item_id`, the minimum number of word `edits`, and the `start` and `end` code point offsets
    of the first best match. Null or empty texts and an empty benchmark produce no leaks. Null and duplicate ids on
    either side are passed through, and identical benchmark rows are deduplicated.
    Empty input returns an empty result, and extra columns are ignored.
    """
    texts_df = docs.select("doc_id", "text")
    df, leaks = _with_leaks(texts_df, benchmark, tolerance, block_bytes)
    return df.select("doc_id", leaks.alias("leaks"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak and return the rest unchanged."""
    df, leaks = _with_leaks(docs, benchmark, tolerance, block_bytes)
    return df.filter(F.size(leaks) == 0).select(qualified_columns(docs))
