"""Restore words obfuscated with leetspeak (`1d10t`), spacing (`i d i o t`) or repetition (`idiooot`).

Obfuscation is modelled as a noisy channel. Each input character has a few weighted candidate decodings, which
together form a lattice. The Viterbi algorithm finds the path that minimizes the channel cost plus the surprisal
under a character language model. Decoding is vectorized across all lattices in a slice.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.llm.arrays import (
    to_code_points,
    positions_in_runs,
    run_starts,
    iter_text_slices,
    make_text_udf,
    translate,
)

# Maps each digit or symbol to the letters it commonly replaces.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "gq",
    "!": "il",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "li",
    "€": "e",
}
PUNCTUATION = ".,;:?\"'()[]"

# Costs are negative log probabilities, quantized to 1/8 nat so that they are small integers.
_COST_PER_NAT = 8
LEET_COST = 2 * _COST_PER_NAT
SPACING_COST = 0
BREAK_COST = _COST_PER_NAT
DOUBLING_COST = 5 * _COST_PER_NAT
ELONGATION_COST = _COST_PER_NAT // 2

# Each distinct word is decoded once per slice, so larger slices repeat less work.
SLICE_BYTES = 2**20

# The language model predicts one of 32 symbols from up to five preceding ones, back to the previous word break.
# A symbol sequence is packed into a base-32 integer with a leading 1 as sentinel, so 1 is the empty context.
_CONTEXT_LENGTH = 5
_ALPHABET_SIZE = 32
_BREAK = 0
_DIGIT = 27
_OTHER_LETTERS = 28
_NOTHING = -1
_NO_CONTEXT = 1
_WORD_START = _ALPHABET_SIZE + _BREAK
# Number of n-grams smoothed per chunk.
_CHUNK_SIZE = 2**16

# Longer spans are decoded in segments of this many characters to bound the number of vectorized steps.
_LATTICE_LENGTH = 96
# Characters per search batch and lowest-cost states kept per character. Together they bound memory use.
_SEARCH_LENGTH = 2**17
_BEAM_WIDTH = 64


def _encode_char(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    if character.isalpha():
        return _OTHER_LETTERS + ord(character) % (_ALPHABET_SIZE - _OTHER_LETTERS)
    return _DIGIT if character.isdigit() else _BREAK


def _default_decoding(character: str) -> int:
    return ord(LEETSPEAK.get(character, character)[0])


class _Spans(NamedTuple):
    """Dictionary-encoded texts: a list of span indexes per text, plus the characters of the distinct spans."""

    lists: pa.ListArray
    points: np.ndarray
    bounds: np.ndarray
    symbols: np.ndarray
    repeats: np.ndarray

    def having(self, char_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the distinct spans that contain a character selected by `char_mask`."""
        return np.logical_or.reduceat(
            char_mask & (self.points != ord("\n")), self.bounds[:-1]
        )


def _split_spans(texts: Sequence[str]) -> _Spans:
    """Split texts on whitespace, except between single characters, which may form a spaced-out word."""
    token_lists = pc.utf8_split_whitespace(
        pa.array([text.lower() for text in texts], pa.string())
    )
    tokens = pc.ascii_trim(token_lists.flatten(), PUNCTUATION)
    offsets = token_lists.offsets.to_numpy()
    is_single_char = pc.utf8_length(pc.ascii_rtrim(tokens, "!")).to_numpy() <= 1
    is_span_start = np.ones(len(tokens) + 1, bool)
    is_span_start[1:-1] = ~(is_single_char[1:] & is_single_char[:-1])
    is_span_start[offsets] = True
    starts = np.flatnonzero(is_span_start)
    spans = pc.binary_join(
        pa.ListArray.from_arrays(starts, tokens), " "
    ).dictionary_encode()

    code_points, bounds = to_code_points(spans.dictionary.to_pylist())
    normalized = translate(code_points, _default_decoding)
    prev_idx = np.arange(len(code_points)) - 1 - (np.roll(code_points, 1) == ord(" "))
    is_repeat = normalized == normalized[prev_idx]
    repeats = is_repeat.astype(np.int8) + (is_repeat & is_repeat[prev_idx])
    span_lists = pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets), spans.indices
    )
    return _Spans(
        span_lists, code_points, bounds, translate(code_points, _encode_char), repeats
    )


def _sum_ngram_counts(ngrams: np.ndarray, counts: np.ndarray) -> pa.Table:
    totals = (
        pa.table({"gram": ngrams, "uses": counts})
        .group_by("gram", use_threads=False)
        .aggregate([("uses", "sum")])
    )
    return totals.rename_columns({"uses_sum": "uses"}).select(["gram", "uses"])


def count_char_ngrams(texts: Sequence[str]) -> pa.Table:
    """Count character n-grams in plain words and numbers only, so the model does not learn obfuscated spellings."""
    spans = _split_spans(texts)
    is_plain = ~spans.having(
        (spans.symbols == _BREAK) | (spans.symbols == _DIGIT) | (spans.repeats > 1)
    )
    is_plain |= ~spans.having(spans.symbols != _DIGIT)
    widths = np.diff(spans.bounds)
    is_plain &= widths > 1
    symbols = spans.symbols[1:][np.repeat(is_plain, widths)]
    counts = np.bincount(spans.lists.values.to_numpy(), minlength=len(is_plain))

    ngrams = sum(
        np.roll(symbols, lag) * _ALPHABET_SIZE**lag
        for lag in range(_CONTEXT_LENGTH + 1)
    )
    lengths = np.minimum(positions_in_runs(widths[is_plain]) + 1, _CONTEXT_LENGTH) + 1
    return _sum_ngram_counts(
        _suffix(ngrams, lengths), np.repeat(counts[is_plain], widths[is_plain])
    )


def _suffix(ngrams: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Return the last `length` symbols of each packed n-gram, which must be at least that long."""
    sentinel = 1 << 5 * length
    return ngrams & (sentinel - 1) | sentinel


def _longest_context(ngrams: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Return the index of each n-gram's longest suffix in the sorted `contexts`."""
    longest = np.zeros(len(ngrams), np.intp)
    for length in range(1, _CONTEXT_LENGTH + 1):
        suffixes = _suffix(ngrams, length)
        indexes = np.searchsorted(contexts, suffixes) % len(contexts)
        longest = np.where(
            (contexts[indexes] == suffixes) & (ngrams >= _ALPHABET_SIZE**length),
            indexes,
            longest,
        )
    return longest


def _candidate_decodings(character: str, repeats: int) -> dict[str, int]:
    """Return a character's candidate decodings and their costs, given `repeats` preceding equivalent characters."""
    decodings = (
        {character: 0}
        if _encode_char(character) != _BREAK
        else {" ": BREAK_COST, "": SPACING_COST}
    )
    decodings |= dict.fromkeys(LEETSPEAK.get(character, ""), LEET_COST)
    if repeats:
        cost = DOUBLING_COST if repeats == 1 else ELONGATION_COST
        decodings[""] = min(cost, decodings.get("", cost))
    return decodings


class _Arcs(NamedTuple):
    """Lattice arcs grouped by character class. Class `c` has `count[c]` arcs starting at offset `first[c]`."""

    first: np.ndarray
    count: np.ndarray
    point: np.ndarray
    symbol: np.ndarray
    cost: np.ndarray


def _build_arcs(spans: _Spans) -> tuple[np.ndarray, _Arcs]:
    """Return each character's class and the arcs per class. Class 0 terminates a lattice with a word break."""
    char_keys = spans.points * 3 + spans.repeats
    char_classes = np.bincount(char_keys)
    distinct_keys = np.flatnonzero(char_classes)
    char_classes[distinct_keys] = np.arange(len(distinct_keys)) + 1
    candidates = [
        {" ": 0},
        *(
            _candidate_decodings(chr(key // 3), key % 3)
            for key in distinct_keys.tolist()
        ),
    ]
    counts = np.array([len(decodings) for decodings in candidates])
    rows = [
        (
            (ord(decoding), _encode_char(decoding), cost)
            if decoding
            else (0, _NOTHING, cost)
        )
        for decodings in candidates
        for decoding, cost in decodings.items()
    ]
    return char_classes[char_keys], _Arcs(
        np.cumsum(counts) - counts, counts, *np.array(rows).T
    )


def _prune_to_beam(lattice: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Return the indexes of each lattice's lowest-cost states. Only runs of wildcards exceed the beam width."""
    state_counts = np.bincount(lattice)
    if state_counts.max() <= _BEAM_WIDTH:
        return np.arange(len(lattice))
    return np.argsort(lattice << 16 | cost, kind="stable")[
        positions_in_runs(state_counts) < _BEAM_WIDTH
    ]


def _slices_for_length(ngrams: np.ndarray, length: int) -> list[slice]:
    """Return slices covering the sorted `ngrams` of the given `length`, chunked to keep working arrays small."""
    start, stop = np.searchsorted(ngrams, np.array([1, 2]) * _ALPHABET_SIZE**length)
    return [
        slice(offset, min(offset + _CHUNK_SIZE, stop))
        for offset in range(start, stop, _CHUNK_SIZE)
    ]


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model as an automaton with one state per context (16 bytes per context, 8 per n-gram).

    `seen[state]` is a bitmask of the symbols with `surprise` and `next_state` entries, stored in order from offset
    `first[state]`. Any other symbol backs off to the `shorter` context and incurs the `backoff` penalty.
    """

    seen: np.ndarray
    first: np.ndarray
    shorter: np.ndarray
    backoff: np.ndarray
    surprise: np.ndarray
    next_state: np.ndarray
    word_start: int

    @staticmethod
    def from_counts(ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Build a model with interpolated Witten-Bell smoothing. `ngrams` must include all lower-order n-grams."""
        # The empty context stores every symbol, which guarantees that backoff terminates.
        unseen = np.setdiff1d(
            _NO_CONTEXT * _ALPHABET_SIZE + np.arange(_ALPHABET_SIZE),
            ngrams[ngrams < _ALPHABET_SIZE**2],
        )
        ngrams = np.concatenate([ngrams, unseen], dtype=np.int32)
        counts = np.pad(counts.astype(np.float32), (0, len(unseen)))[np.argsort(ngrams)]
        ngrams.sort()
        contexts = np.union1d(
            ngrams[run_starts(ngrams // _ALPHABET_SIZE)] // _ALPHABET_SIZE,
            np.int32([_WORD_START]),
        )
        state = np.searchsorted(contexts, ngrams // _ALPHABET_SIZE)
        n_successors = np.maximum(np.bincount(state, counts > 0, len(contexts)), 1)
        total = np.bincount(state, counts, len(contexts)) + n_successors

        seen = np.zeros(len(contexts), np.uint32)
        backoff_state = np.zeros(len(contexts), np.int32)
        prob = np.empty(len(ngrams), np.float32)
        next_state = np.empty(len(ngrams), np.int32)
        for length in range(_CONTEXT_LENGTH + 1):
            for chunk in _slices_for_length(ngrams, length + 1):
                chunk_state = state[chunk]
                backoff_prob = 1 / _ALPHABET_SIZE
                if length:
                    suffix_idx = np.searchsorted(ngrams, _suffix(ngrams[chunk], length))
                    backoff_state[chunk_state], backoff_prob = (
                        state[suffix_idx],
                        prob[suffix_idx],
                    )
                prob[chunk] = (
                    counts[chunk] + n_successors[chunk_state] * backoff_prob
                ) / total[chunk_state]
                next_state[chunk] = _longest_context(ngrams[chunk], contexts)
                np.bitwise_or.at(
                    seen,
                    chunk_state,
                    1 << (ngrams[chunk] % _ALPHABET_SIZE).astype(np.uint32),
                )

        offsets = np.searchsorted(ngrams, contexts * _ALPHABET_SIZE).astype(np.int32)
        backoff = (np.log(total / n_successors) * _COST_PER_NAT).astype(np.float32)
        word_start = int(np.searchsorted(contexts, _WORD_START))
        return CharacterModel(
            seen,
            offsets,
            backoff_state,
            backoff,
            np.log(prob) * -_COST_PER_NAT,
            next_state,
            word_start,
        )

    def advance(
        self, state: np.ndarray, symbol: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the transition cost (0 to 255) and next state for each (state, symbol) pair."""
        state, bit, cost = state.copy(), 1 << symbol, np.zeros(len(state), np.float32)
        unseen = np.arange(len(state))
        while len(unseen := unseen[(self.seen[state[unseen]] & bit[unseen]) == 0]):
            cost[unseen] += self.backoff[state[unseen]]
            state[unseen] = self.shorter[state[unseen]]
        ngram_idx = self.first[state] + np.bitwise_count(self.seen[state] & (bit - 1))
        return (
            np.minimum(np.rint(cost + self.surprise[ngram_idx]), 255).astype(np.intp),
            self.next_state[ngram_idx],
        )

    def restore_texts(self, texts: Sequence[str]) -> pa.Array:
        """Return the most likely decoding of each text as lowercase, space-separated words."""
        spans = _split_spans(texts)
        # A span of letters with no repeats has a single-path lattice, so it can skip the search.
        is_ambiguous = spans.having(
            (spans.symbols == _BREAK) | (spans.symbols == _DIGIT) | (spans.repeats > 0)
        )
        starts = spans.bounds[:-1][is_ambiguous]
        ends = spans.bounds[1:][is_ambiguous] - 1
        segment_counts = -((starts - ends) // _LATTICE_LENGTH)
        starts = (
            np.repeat(starts, segment_counts)
            + positions_in_runs(segment_counts) * _LATTICE_LENGTH
        )
        ends = np.minimum(starts + _LATTICE_LENGTH, np.repeat(ends, segment_counts))

        decoded = spans.points.astype(np.uint32)
        char_classes, arcs = _build_arcs(spans)
        batch_bounds = run_starts(np.cumsum(ends - starts) // _SEARCH_LENGTH)[1:]
        for lattices in zip(
            np.split(starts, batch_bounds), np.split(ends, batch_bounds)
        ):
            for positions, decodings in self._best_paths(char_classes, arcs, *lattices):
                decoded[positions] = decodings
        distinct = pc.ascii_trim(
            pa.array(
                decoded[decoded > 0].tobytes().decode("utf-32-le").split("\n")[1:-1]
            ),
            " ",
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                spans.lists.offsets, distinct.take(spans.lists.values)
            ),
            " ",
        )

    def restore(self, text: Column | str) -> Column:
        """Deobfuscate a text column. Nulls become empty strings."""
        return make_text_udf(self.restore_texts, "string", SLICE_BYTES)(text)

    def _best_paths(
        self,
        char_classes: np.ndarray,
        arcs: _Arcs,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Viterbi-decode the lattices from `starts` to `ends`, yielding positions and code points (0 if deleted)."""
        lattice = np.arange(len(starts))
        state = np.full_like(lattice, self.word_start)
        cost = np.zeros_like(lattice)
        backptr = np.zeros_like(lattice)
        trellis = []
        while len(lattice):
            position = starts[lattice] + len(trellis)
            char_class = np.where(position < ends[lattice], char_classes[position], 0)
            parent = np.repeat(np.arange(len(char_class)), arcs.count[char_class])
            arc = arcs.first[char_class][parent] + positions_in_runs(
                arcs.count[char_class]
            )

            src_state = state[parent]
            symbol = arcs.symbol[arc]
            is_epsilon = (symbol == _NOTHING) | (
                (symbol == _BREAK) & (src_state == self.word_start)
            )
            surprisal, next_state = self.advance(src_state, np.maximum(symbol, _BREAK))
            path_cost = (
                cost[parent] + arcs.cost[arc] + np.where(is_epsilon, 0, surprisal)
            )
            dst_state = np.where(is_epsilon, src_state, next_state)

            node = lattice[parent] * len(self.seen) + dst_state
            sort_order = np.argsort(node << 16 | path_cost, kind="stable")
            best = sort_order[run_starts(node[sort_order])]
            best = best[_prune_to_beam(lattice[parent[best]], path_cost[best])]
            parent = parent[best]
            is_final = char_class[parent] == 0
            trellis.append(
                (
                    position[parent],
                    np.where(is_epsilon[best], 0, arcs.point[arc[best]]),
                    backptr[parent],
                    is_final,
                )
            )
            backptr = np.flatnonzero(~is_final)
            lattice = lattice[parent[backptr]]
            state = dst_state[best[backptr]]
            cost = path_cost[best[backptr]]

        path_idx = np.empty(0, np.intp)
        for position, decoding, backptr, is_final in reversed(trellis):
            yield position[path_idx], decoding[path_idx]
            path_idx = np.concatenate([backptr[path_idx], backptr[is_final]])


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.concat_tables(
            count_char_ngrams(texts)
            for texts in iter_text_slices(batch["text"], SLICE_BYTES)
        )
        yield from _sum_ngram_counts(counts["gram"], counts["uses"]).to_batches()


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train a character n-gram model on the full text of every document, without pruning rare contexts."""
    longest_ngrams = docs.select("text").mapInArrow(
        _count_batch_ngrams, "gram long, uses long"
    )
    longest_ngrams = longest_ngrams.groupBy("gram").agg(F.sum("uses").alias("uses"))
    sentinels = F.array(
        *[F.lit(_ALPHABET_SIZE**length) for length in range(1, _CONTEXT_LENGTH + 2)]
    )
    ngram, sentinel = F.col("gram"), F.col("lead")
    counts = (
        longest_ngrams.withColumn("lead", F.explode(sentinels))
        .filter(ngram >= sentinel)
        .groupBy((ngram % sentinel + sentinel).cast("int").alias("gram"))
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    return CharacterModel.from_counts(
        counts["gram"].to_numpy(), counts["uses"].to_numpy()
    )
