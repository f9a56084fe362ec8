"""Min-max hashing of shingle sets (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard similarity,
and the same holds for the maximum. Keeping both halves the number of permutations needed for a signature. Since
the two cannot be the same element, the similarity estimate also has slightly lower variance than standard MinHash.
"""

from collections.abc import Sequence
from math import ceil, log

import numpy as np

from storemart.llm.arrays import run_starts, splitmix64, split_words, rolling_hashes

ROWS_PER_BAND = 6

_SEPARATORS = " \t\n\v\f\r"
_MATRIX_CELLS = 2**22


def _encode_char(character: str) -> int:
    if character in _SEPARATORS:
        return 0
    return ord(character.lower() if character.isascii() else character) + 1


def build_shingle_sets(texts: Sequence[str], width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct `width`-word shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `width` words yields
    one shingle, and a text with no words yields none.
    """
    words = split_words(texts, _encode_char)
    shingle_hashes = rolling_hashes(words.hashes, width)
    shingle_sets = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start < width:
            shingle_sets.append(rolling_hashes(words.hashes[start:end], end - start))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            shingle_sets.append(sorted_hashes[run_starts(sorted_hashes)])
    return shingle_sets


def compute_signatures(
    shingle_sets: Sequence[np.ndarray], num_permutations: int
) -> np.ndarray:
    """Return one signature row per set: the minimum under each permutation, then the maxima. Zeros for an empty set."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    hashes = splitmix64(np.concatenate(shingle_sets)).astype(np.uint32)
    signatures = np.zeros((2, num_permutations, len(shingle_sets)), np.uint32)
    permuted = np.empty_like(hashes)
    for i, (multiplier, offset) in enumerate(
        splitmix64(np.arange(2 * num_permutations)).astype(np.uint32).reshape(-1, 2)
    ):
        np.multiply(hashes, multiplier | 1, out=permuted)
        permuted += offset
        signatures[:, i, sizes > 0] = np.minimum.reduceat(
            permuted, starts
        ), np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * num_permutations, len(shingle_sets)).T


def bands_needed(similarity: float, miss_rate: float) -> int:
    """Return the even number of LSH bands that keeps the false negative rate at `similarity` within `miss_rate`."""
    return (
        2
        if similarity >= 1
        else 2 * ceil(log(miss_rate) / log(1 - similarity**ROWS_PER_BAND) / 2)
    )


def compute_band_keys(shingle_sets: Sequence[np.ndarray], num_bands: int) -> np.ndarray:
    """Return one row per set with one LSH key per band. Half the bands use minima and half use maxima."""
    banded_signatures = compute_signatures(
        shingle_sets, num_bands * ROWS_PER_BAND // 2
    ).reshape(len(shingle_sets), num_bands, ROWS_PER_BAND)
    keys = splitmix64(np.arange(num_bands))
    for row in range(ROWS_PER_BAND):
        keys = splitmix64(keys + banded_signatures[:, :, row])
    return keys.view(np.int64)


def pairwise_intersection_sizes(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return exact pairwise intersection sizes for a small number of sets, using an incidence matrix product."""
    sizes = [len(shingles) for shingles in shingle_sets]
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles, kind="stable")
    shingle_counts = np.diff(run_starts(shingles[order]), append=len(order))
    shared_counts = shingle_counts[shingle_counts > 1]
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[
        order[np.repeat(shingle_counts > 1, shingle_counts)]
    ]
    column_indices = np.repeat(np.arange(len(shared_counts)), shared_counts)

    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    block_size = _MATRIX_CELLS // len(shingle_sets)
    for block_start in range(0, len(shared_counts), block_size):
        block = slice(
            *np.searchsorted(column_indices, [block_start, block_start + block_size])
        )
        incidence = np.zeros(
            (len(shingle_sets), min(block_size, len(shared_counts) - block_start)),
            np.float32,
        )
        incidence[set_indices[block], column_indices[block] - block_start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
