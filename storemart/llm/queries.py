"""Queries that run each corpus operator with its production settings on the full tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `benchmark` (item_id, text)
and `pages` (page_id, url, html), each stored as `<name>.parquet`.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.llm import languages, mixing, site_templates, toxicity
from storemart.llm.decontamination import find_leaks
from storemart.llm.license_templates import FAMILY_NAMES
from storemart.llm.licenses import find_licenses
from storemart.llm.line_chunks import find_repeated_chunks
from storemart.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from storemart.llm.secret_scan import PATTERNS, find_secrets
from storemart.session import materialize, create_local_df
from storemart.sources.parquet import read_raw_source

# Weights are assigned round-robin to sources in code point order. The token budget is MIX_SHARE times the corpus size.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to this fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on `docs`, holding out a third of the labels for evaluation."""
    return toxicity.train_toxicity_model(
        docs, read_raw_source(spark, data_dir, "labels").filter(~_in_fold(3, 1))
    )


def compute_mix_targets(sizes: dict[mixing.Source, int]) -> dict[mixing.Source, float]:
    """Return each source's target token count in the training mix, given the source sizes."""
    weights = dict(zip(sizes, cycle(SOURCE_WEIGHTS)))
    return mixing.allocate_token_budget(
        sizes, weights, MIX_SHARE * sum(sizes.values()), MAX_EPOCHS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a similarity threshold of 0.85, and whether it is kept."""
    return find_near_duplicates(
        read_raw_source(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, its prediction, and whether it was held out from training."""
    docs = read_raw_source(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, build_toxicity_model(spark, docs, data_dir))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(3, 1).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes. The `base` columns cover only the four family names."""
    matches = find_licenses(read_raw_source(spark, data_dir, "documents"))
    return matches.withColumn(
        "base", F.filter("spans", lambda span: span["template"] < len(FAMILY_NAMES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _join_sorted_distinct(F.col("base.label")).alias("base_labels"),
        _join_sorted_distinct(F.col("spans.label")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_raw_source(spark, data_dir, "pages")
    return site_templates.extract_main_text(
        pages, site_templates.learn_templates(pages)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of tokens the training mix uses from each document, with its source's size and target."""
    packed = mixing.pack_documents(
        materialize(
            mixing.with_token_counts(
                read_raw_source(spark, data_dir, "documents")
            ).drop("text")
        )
    )
    targets = compute_mix_targets(packed.sizes)
    source_rows = [
        (source, size, targets[source]) for source, size in packed.sizes.items()
    ]
    sources = create_local_df(
        spark, source_rows, "name string, source_size long, target double"
    )
    usage = packed.usage(targets).join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    )
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document, and report the removed lines."""
    deduplicated = find_repeated_chunks(read_raw_source(spark, data_dir, "documents"))
    return deduplicated.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document. The counts and the digest cover only the three fixed patterns."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_secrets(read_raw_source(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the matched items and their positions."""
    matches = find_leaks(
        read_raw_source(spark, data_dir, "documents"),
        read_raw_source(spark, data_dir, "benchmark"),
    )
    n_items = F.size("leaks").cast("long")
    return matches.select(
        "doc_id", (n_items > 0).alias("contaminated"), n_items.alias("n_items"), "leaks"
    )


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it is in the quarter held out from training."""
    docs = read_raw_source(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = languages.identify_languages(
        docs, languages.train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        "distance",
    )
