"""Language identification with rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists character n-grams by descending frequency. A text is assigned the language whose profile has
the smallest out-of-place distance to the text's own most frequent n-grams.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemart.llm.arrays import (
    to_code_points,
    positions_in_runs,
    to_struct_array,
    run_starts,
    iter_text_slices,
    make_text_udf,
    translate,
)
from storemart.llm.frames import collect_at_most

UNDETERMINED = "und"
MAX_PROFILE_ROWS = 2_000_000

# An n-gram of one to three characters is packed into an integer, 16 bits each, last character in the lowest bits.
_MAX_NGRAM_LENGTH = 3
_BITS_PER_SYMBOL = 16
_WORD_BREAK = ord(" ")


def _encode_char(character: str) -> int:
    """Encode a letter or mark as its lowercase code point, and any other character as a word break.

    The few code points above 16 bits are mapped into the otherwise unused surrogate range, where they may collide.
    """
    if unicodedata.category(character)[0] not in "LM":
        return _WORD_BREAK
    code_point = ord(character.lower()[0])
    return (
        code_point if code_point < 2**_BITS_PER_SYMBOL else 0xD800 + code_point % 0x800
    )


def count_ngrams(
    texts: Sequence[str], pooled: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, n-gram and count. If `pooled`, aggregate all texts under index 0.

    Separators between words collapse to a single space, and each text is padded with a space at both ends.
    """
    code_points, bounds = to_code_points(texts)
    symbols = translate(code_points, _encode_char)
    text_ids = np.repeat(np.arange(-1, len(texts)), np.diff(bounds, prepend=0))
    keep_mask = np.ones(len(symbols), bool)
    keep_mask[1:] = (symbols[1:] != _WORD_BREAK) | (symbols[:-1] != _WORD_BREAK)
    symbols = symbols[keep_mask]
    text_ids = text_ids[keep_mask]

    # Sorting trigrams last character first also groups equal bigrams and unigrams, so one sort covers all lengths.
    first_symbols = np.roll(symbols, 2)[1:] * (text_ids[1:] == text_ids[:-1])
    reversed_trigrams = (
        symbols[1:] << 2 * _BITS_PER_SYMBOL
        | symbols[:-1] << _BITS_PER_SYMBOL
        | first_symbols
    )
    sorted_keys = np.sort(
        reversed_trigrams
        if pooled
        else reversed_trigrams | text_ids[1:] << _MAX_NGRAM_LENGTH * _BITS_PER_SYMBOL
    )
    starts, parts = run_starts(sorted_keys), []
    for length in range(_MAX_NGRAM_LENGTH, 0, -1):
        starts = starts[
            run_starts(
                sorted_keys[starts] >> (_MAX_NGRAM_LENGTH - length) * _BITS_PER_SYMBOL
            )
        ]
        keys = sorted_keys[starts]
        characters = [
            keys >> (_MAX_NGRAM_LENGTH - 1 - offset) * _BITS_PER_SYMBOL
            & 2**_BITS_PER_SYMBOL - 1
            for offset in range(length)
        ]
        ngrams = sum(
            character << offset * _BITS_PER_SYMBOL
            for offset, character in enumerate(characters)
        )
        is_valid = (characters[-1] != 0) & (ngrams != _WORD_BREAK)
        parts.append(
            (
                (keys >> _MAX_NGRAM_LENGTH * _BITS_PER_SYMBOL)[is_valid],
                ngrams[is_valid],
                np.diff(starts, append=len(sorted_keys))[is_valid],
            )
        )
    ngram_text_ids, ngrams, counts = map(np.concatenate, zip(*parts))
    return ngram_text_ids, ngrams, counts


def rank_ngrams(
    texts: Sequence[str], size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, n-gram and 0-based rank for each text's `size` most frequent n-grams.

    Ties are broken by length (longest first), then by the sort order of the reversed n-gram.
    """
    text_ids, ngrams, counts = count_ngrams(texts)
    order = np.argsort((text_ids << 32) - counts, kind="stable")
    ranks = positions_in_runs(np.bincount(text_ids))
    top_indices = order[ranks < size]
    return text_ids[top_indices], ngrams[top_indices], ranks[ranks < size]


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's n-grams in rank order. An n-gram missing from a profile gets the maximum penalty, `size`."""

    profiles: dict[str, np.ndarray]
    size: int

    def identify(self, text: Column | str, text_size: int = 400) -> Column:
        """Return a struct of `lang`, `distance` and `score`, based on the full text's top `text_size` n-grams.

        `distance` is the out-of-place distance divided by its maximum possible value. `score` is the relative
        margin over the second-best language. On a tie it is 0 and the language that sorts first is chosen. Texts
        that are null or contain no letters get `und` with score 0, as do all texts if there are no profiles.
        """
        labels = [*sorted(self.profiles), UNDETERMINED]
        vocabulary = np.unique(
            np.concatenate([np.empty(0, np.int64), *self.profiles.values()])
        )
        profile_indices = [
            np.searchsorted(vocabulary, self.profiles[label]) for label in labels[:-1]
        ]
        size = self.size

        def classify(texts: list[str]) -> pa.Array:
            text_ids, ngrams, ranks = rank_ngrams(texts, min(text_size, size))
            vocab_indices = (
                pc.index_in(pa.array(ngrams), pa.array(vocabulary))
                .fill_null(len(vocabulary))
                .to_numpy()
            )
            max_distances = (
                np.maximum(np.bincount(text_ids, minlength=len(texts)), 1) * size
            )
            distances = np.ones((len(profile_indices) + 2, len(texts)))
            for lang_index, indices in enumerate(profile_indices):
                profile_ranks = np.full(len(vocabulary) + 1, 2 * size)
                profile_ranks[indices] = np.arange(len(indices))
                penalties = np.minimum(
                    np.abs(profile_ranks[vocab_indices] - ranks), size
                )
                distances[lang_index] = (
                    np.bincount(text_ids, penalties, len(texts)) / max_distances
                )
            has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
            distances[:, ~has_letters] = 1
            best, second_best = np.sort(distances, axis=0)[:2]
            lang = pa.array(labels).take(
                np.where(has_letters, distances.argmin(axis=0), len(profile_indices))
            )
            return to_struct_array(
                lang=lang,
                distance=best,
                score=(second_best - best) / np.maximum(second_best, 1e-12),
            )

        return make_text_udf(classify, "lang string, distance double, score double")(
            text
        )


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            partial_counts = [
                pa.table(count_ngrams(text_slice, pooled=True)[1:], ["gram", "uses"])
                for text_slice in iter_text_slices(texts)
            ]
            totals = (
                pa.concat_tables(partial_counts)
                .group_by("gram", use_threads=False)
                .aggregate([("uses", "sum")])
            )
            columns = {
                "lang": pa.repeat(lang, len(totals)),
                "gram": totals["gram"],
                "uses": totals["uses_sum"],
            }
            yield from pa.table(columns).to_batches()


def train_language_profiles(docs: DataFrame, size: int = 1_000) -> LanguageProfiles:
    """Build a profile of the `size` most frequent n-grams for each `lang`, counted over the full `text`.

    Rows with a null in either column are dropped, and duplicate rows are counted each time they occur. Ties are
    broken by length (shortest first), then by sort order.
    """
    labelled_df = docs.select(F.col("lang").cast("string"), "text").dropna()
    ranked_df = (
        labelled_df.mapInArrow(_count_batch_ngrams, "lang string, gram long, uses long")
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("lang").orderBy(F.desc("uses"), "gram")
            ),
        )
        .filter(F.col("rank") <= size)
    )
    table = collect_at_most(
        ranked_df, MAX_PROFILE_ROWS, "n-grams in the profiles"
    ).sort_by("rank")
    languages = table["lang"].unique().to_pylist()
    return LanguageProfiles(
        {
            lang: table.filter(pc.field("lang") == lang)["gram"].to_numpy()
            for lang in languages
        },
        size,
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id`, `lang`, `distance` and `score` for every row, including those with null or duplicate ids.

    Null and empty texts are labelled `und`. Empty input gives an empty result, and extra columns are ignored.
    """
    return docs.select("doc_id", profiles.identify("text").alias("found")).select(
        "doc_id", "found.*"
    )
