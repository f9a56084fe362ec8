"""Toxicity scoring for documents, robust to spelling obfuscation intended to evade filters.

Each text is first deobfuscated by the noisy-channel decoder, then scored against a lexicon of word stems learned
from labelled documents. No per-language word list is needed, and every prediction can be traced to specific words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.llm.arrays import to_struct_array, iter_text_slices, make_text_udf
from storemart.llm.deobfuscation import (
    SLICE_BYTES,
    CharacterModel,
    train_character_model,
)
from storemart.llm.near_duplicates import find_near_duplicates
from storemart.session import materialize

THRESHOLD = 0.7

# A word's stems are its prefixes of these lengths, plus the whole word with a trailing space.
_STEM_LENGTHS = (4, 5, 6, 7)
# Minimum association with toxic texts (0 to 1) and evidence (log-likelihood ratio) for a stem to enter the lexicon.
_MIN_ASSOCIATION = 0.4
_MIN_EVIDENCE = 5.0
# Each occurrence of a selected stem reduces a toxic text's sample weight by up to this fraction for later selections.
_EXPLAINED_WEIGHT_FACTOR = 0.1
_RIDGE_PENALTY = 0.05


class _StemCounts(NamedTuple):
    """Sparse counts: text `text[i]` has `uses[i]` distinct words with stem `stem[i]`. `n_words` is per text."""

    text: np.ndarray
    stem: np.ndarray
    uses: np.ndarray
    n_words: np.ndarray


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Split texts on whitespace and return each word's text index and the dictionary-encoded words."""
    tokens = pc.ascii_split_whitespace(texts)
    mask = pc.not_equal(tokens.flatten(), "")
    return (
        pc.list_parent_indices(tokens).filter(mask).to_numpy(),
        tokens.flatten().filter(mask).dictionary_encode(),
    )


def _extract_stems(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Extract all stems and return each stem's word index and the stems themselves."""
    lengths = pc.utf8_length(words).to_numpy()
    word_idx = [np.flatnonzero(lengths >= length) for length in _STEM_LENGTHS]
    stems = [
        pc.utf8_slice_codeunits(words.take(idx), 0, length)
        for idx, length in zip(word_idx, _STEM_LENGTHS)
    ]
    whole_words = pc.binary_join_element_wise(words, "", " ")
    return np.concatenate([*word_idx, np.arange(len(words))]), pa.concat_arrays(
        [*stems, whole_words]
    )


def _count_lexicon_stems(texts: pa.Array, lexicon: Sequence[str]) -> _StemCounts:
    text_idx, words = _tokenize(texts)
    word_idx, stems = _extract_stems(words.dictionary)
    lookup = pa.table(
        {
            "word": word_idx.astype(np.int32),
            "stem": pc.index_in(stems, pa.array(lexicon, pa.string())),
        }
    )
    matches = pa.table({"text": text_idx, "word": words.indices}).join(
        lookup.drop_null(), "word", join_type="inner", use_threads=False
    )
    counts = matches.group_by(["text", "stem"], use_threads=False).aggregate(
        [("word", "count_distinct")]
    )
    counts = counts.sort_by([("text", "ascending"), ("stem", "ascending")])
    columns = [
        counts[name].to_numpy() for name in ("text", "stem", "word_count_distinct")
    ]
    return _StemCounts(*columns, np.bincount(text_idx, minlength=len(texts)))


def _build_features(counts: _StemCounts, weights: np.ndarray) -> np.ndarray:
    """Build the features: intercept, total stem weight and text length (long texts match some stems by chance)."""
    total_weight = np.bincount(
        counts.text, weights[counts.stem] * counts.uses, len(counts.n_words)
    )
    return np.column_stack(
        [
            np.ones(len(total_weight)),
            np.log1p(total_weight),
            np.log1p(counts.n_words / 200),
        ]
    )


def _predict_probability(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((features * coefficients).sum(axis=1) / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier: the decoder's language model, weighted stems and logistic regression coefficients."""

    characters: CharacterModel
    stems: list[str]
    weights: np.ndarray
    coefficients: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score as texts with no lexicon stem."""

        def score_batch(texts: list[str]) -> pa.Array:
            counts = _count_lexicon_stems(
                self.characters.restore_texts(texts), self.stems
            )
            return pa.array(
                _predict_probability(
                    _build_features(counts, self.weights), self.coefficients
                )
            )

        return make_text_udf(score_batch, "double", SLICE_BYTES)(text)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, char_model: CharacterModel, limit: int
) -> DataFrame:
    """Sample at most `limit` labelled documents by id hash and return their deobfuscated texts and labels."""
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return materialize(
        deduplicated.select(
            "doc_id", "toxic", char_model.restore("text").alias("restored")
        )
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per cluster of exact or near duplicates, so that repeated texts are not overweighted.

    A cluster with both labels keeps one example of each, since the few words that differ may be the toxic ones.
    """
    clusters = find_near_duplicates(
        examples.select("doc_id", F.col("restored").alias("text"))
    )
    labelled = clusters.join(examples.select("doc_id", "toxic"), "doc_id")
    representatives = materialize(
        labelled.groupBy("component_id", "toxic").agg(F.min("doc_id").alias("doc_id"))
    )
    return examples.join(
        F.broadcast(representatives.select("doc_id")), "doc_id", "left_semi"
    )


def _count_batch_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic in (False, True):
            for texts in iter_text_slices(
                batch["restored"].filter(pc.equal(batch["toxic"], is_toxic)),
                SLICE_BYTES,
            ):
                text_idx, words = _tokenize(pa.array(texts))
                doc_frequency = np.bincount(
                    np.unique(text_idx << 32 | words.indices.to_numpy()) & 0xFFFFFFFF
                )
                word_idx, stems = _extract_stems(words.dictionary)
                counts = doc_frequency[word_idx]
                yield pa.record_batch(
                    {"stem": stems, "toxic": counts * is_toxic, "uses": counts}
                )


def _find_candidate_stems(examples: DataFrame) -> tuple[list[str], float]:
    """Return the candidate lexicon stems and the base rate: the fraction of all stem occurrences in toxic texts.

    Reweighting can only lower a stem's association and evidence, so a stem pruned here could never be selected.
    """
    counts = examples.mapInArrow(
        _count_batch_stems, "stem string, toxic long, uses long"
    )
    counts = materialize(
        counts.groupBy("stem").agg(
            F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses")
        )
    )
    toxic, uses = F.col("toxic"), F.col("uses")
    total_toxic, total_uses = counts.agg(F.sum(toxic), F.sum(uses)).first()
    base_rate = ((total_toxic or 0) + 0.5) / ((total_uses or 0) + 1)
    toxic_llr = toxic * F.log(toxic / uses / base_rate)
    clean_llr = F.when(
        uses > toxic, (uses - toxic) * F.log((1 - toxic / uses) / (1 - base_rate))
    ).otherwise(0)
    candidates = (
        counts.filter(toxic / uses > base_rate + _MIN_ASSOCIATION * (1 - base_rate))
        .filter(toxic_llr + clean_llr >= _MIN_EVIDENCE)
        .orderBy(F.desc(toxic_llr), F.desc(F.length("stem")), "stem")
    )
    return [row.stem for row in candidates.collect()], base_rate


def _fit_stem_weights(
    stems: list[str], counts: _StemCounts, labels: np.ndarray, base_rate: float
) -> np.ndarray:
    """Greedily select stems by strongest evidence and return their weights. Unselected stems have weight 0.

    Texts already explained by selected stems are progressively downweighted, which excludes harmless words common
    in toxic texts. Selecting a stem excludes its prefixes and, if it is nearly always toxic, its longer forms too.
    """
    toxic_mask = labels[counts.text]
    clean_counts = np.bincount(counts.stem, counts.uses * ~toxic_mask, len(stems))
    text_idx = counts.text[toxic_mask]
    stem_idx = counts.stem[toxic_mask]
    uses = counts.uses[toxic_mask]
    sample_weights = np.ones(len(labels))
    eligible = np.ones(len(stems), bool)
    weights = np.zeros(len(stems))
    while eligible.any():
        support = np.bincount(stem_idx, uses * sample_weights[text_idx], len(stems))
        toxic_rate = np.clip(
            support / np.maximum(support + clean_counts, 1e-9), 1e-9, 1 - 1e-9
        )
        evidence = support * np.log(toxic_rate / base_rate) + clean_counts * np.log(
            (1 - toxic_rate) / (1 - base_rate)
        )
        eligible &= (toxic_rate > base_rate + _MIN_ASSOCIATION * (1 - base_rate)) & (
            evidence >= _MIN_EVIDENCE
        )
        if not eligible.any():
            break
        best = int(np.argmax(evidence * eligible))
        association = (
            (support[best] + base_rate) / (support[best] + clean_counts[best] + 1)
            - base_rate
        ) / (1 - base_rate)
        weights[best] = -np.log1p(-association)
        eligible &= [
            not (
                stems[best].startswith(s)
                or association > 0.8
                and s.startswith(stems[best])
            )
            for s in stems
        ]
        sample_weights[text_idx[stem_idx == best]] *= (
            1 - _EXPLAINED_WEIGHT_FACTOR * association
        ) ** uses[stem_idx == best]
    return weights


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression using damped Newton steps."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        probs = _predict_probability(features, coefficients)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(coefficients))
        coefficients -= 0.5 * np.linalg.solve(
            hessian, features.T @ (probs - labels) + _RIDGE_PENALTY * coefficients
        )
    return coefficients


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train the character model on all of `docs`, and the lexicon on `labels` (`doc_id`, `toxic` as 0 or 1).

    The lexicon is fitted to at most `max_examples` labelled documents, which bounds the data broadcast and collected.
    Exact and near duplicates among them count once per label. Label rows with a null or no matching document are
    ignored. A duplicate id counts once, using its maximum text value, and is toxic if any of its labels is. Without
    labels, every text scores 0.5.
    """
    char_model = train_character_model(docs)
    examples = _deduplicate_examples(
        _sample_examples(docs, labels, char_model, max_examples)
    )
    stems, base_rate = _find_candidate_stems(examples)

    def count_stems_per_text(texts: list[str]) -> pa.Array:
        counts = _count_lexicon_stems(pa.array(texts), stems)
        offsets = np.searchsorted(counts.text, np.arange(len(texts) + 1))
        lists = [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (counts.stem, counts.uses)
        ]
        return to_struct_array(stem=lists[0], uses=lists[1], n_words=counts.n_words)

    count_udf = make_text_udf(
        count_stems_per_text,
        "stem array<int>, uses array<int>, n_words long",
        SLICE_BYTES,
    )
    table = (
        examples.select("doc_id", "toxic", count_udf("restored").alias("found"))
        .toArrow()
        .sort_by("doc_id")
        .flatten()
    )
    counts = _StemCounts(
        pc.list_parent_indices(table["found.stem"]).to_numpy(),
        pc.list_flatten(table["found.stem"]).to_numpy(),
        pc.list_flatten(table["found.uses"]).to_numpy(),
        table["found.n_words"].to_numpy(),
    )
    is_toxic = table["toxic"].to_numpy()
    weights = _fit_stem_weights(stems, counts, is_toxic, base_rate)
    selected = np.flatnonzero(weights)
    coefficients = _fit_logistic(_build_features(counts, weights), is_toxic)
    return ToxicityModel(
        char_model,
        [stems[index] for index in selected],
        weights[selected],
        coefficients,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score` for every row, including null or duplicate ids and texts of any length.

    Null and empty texts score as texts with no toxic word. Empty input gives an empty result, and extra
    columns are ignored.
    """
    return docs.select("doc_id", model.score("text").alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. Each row is scored independently on its own text."""
    return docs.filter(model.score("text") < threshold)
