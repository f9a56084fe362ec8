"""Vectorised NumPy text helpers for UDFs. Batches are processed in slices so memory is independent of batch size."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**18
SLICE_ROWS = 2**12

# Bit flag set on the symbol of a character that forms its own token, as in scripts written without spaces.
STANDALONE_TOKEN_FLAG = 1 << 21


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[list[str]]:
    """Yield consecutive slices of whole texts, up to `max_bytes` unless one text exceeds it. Nulls become empty."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    end_offsets = np.cumsum(pc.binary_length(encoded).to_numpy())
    start = 0
    while start < len(encoded):
        max_stop = np.searchsorted(
            end_offsets,
            (end_offsets[start - 1] if start else 0) + max_bytes,
            side="right",
        )
        stop = int(np.clip(max_stop, start + 1, start + SLICE_ROWS))
        yield [
            text.decode(errors="replace") for text in encoded[start:stop].to_pylist()
        ]
        start = stop


def make_text_udf(
    func: Callable[[list[str]], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap a function that returns one value per text as an Arrow UDF over a text column."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts, max_bytes)]
        )

    return F.arrow_udf(process_batch, return_type)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array with one field per keyword argument."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 hash, a bijection on 64-bit integers in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within its run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts into one code point array, with a newline before and after each text.

    Also returns the start offset of each text, followed by the total array length.
    """
    joined = "\n".join(["", *texts, ""])
    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.intp), offsets


def translate(
    code_points: np.ndarray, char_to_symbol: Callable[[str], int]
) -> np.ndarray:
    """Map code points to symbols through a lookup table, calling `char_to_symbol` once per distinct character."""
    lookup_table = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_code_points] = [
        char_to_symbol(chr(cp)) for cp in distinct_code_points.tolist()
    ]
    return lookup_table[code_points]


class TokenizedTexts(NamedTuple):
    """Flattened tokens for a batch of texts. The tokens of text `i` are at `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def split_words(
    texts: Sequence[str], char_to_symbol: Callable[[str], int]
) -> TokenizedTexts:
    """Tokenise texts into words, returning each word's 64-bit hash and its span within its text.

    `char_to_symbol` maps separators to 0 and normalises all other characters.
    """
    code_points, text_offsets = to_code_points(texts)
    symbols = translate(code_points, char_to_symbol)
    is_token_char = symbols != 0
    is_joinable = is_token_char & (symbols < STANDALONE_TOKEN_FLAG)
    continues_token = is_joinable[1:] & is_joinable[:-1]
    starts = np.flatnonzero(is_token_char[1:] & ~continues_token) + 1
    lengths = np.flatnonzero(is_token_char[:-1] & ~continues_token) + 1 - starts

    char_hashes = splitmix64(symbols[is_token_char] | positions_in_runs(lengths) << 22)
    hashes = np.diff(
        np.cumsum(char_hashes)[np.cumsum(lengths) - 1], prepend=np.uint64(0)
    )
    bounds = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        hashes, starts - np.repeat(text_offsets[:-1], np.diff(bounds)), lengths, bounds
    )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of `window_size` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:num_windows]
    for offset in range(1, window_size):
        window_hashes = (
            splitmix64(window_hashes) + hashes[offset : offset + num_windows]
        )
    return window_hashes
