"""Build a training data mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input columns, regardless of their names. Every stage processes texts of any length without
truncation and returns an empty DataFrame for empty input.

    python corpus_pipeline.py <data directory> <new output directory for the shards>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from storemart.llm import mixing
from storemart.llm.decontamination import drop_contaminated
from storemart.llm.line_chunks import remove_repeated_chunks
from storemart.llm.near_duplicates import drop_near_duplicates
from storemart.llm.queries import compute_mix_targets, build_toxicity_model
from storemart.llm.toxicity import drop_toxic
from storemart.session import build_session, scratch_folder, temporary_copies
from storemart.sources.parquet import read_raw_source


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`.

    Each row is classified by its text, regardless of id. Null and empty texts contain no toxic words and are kept.
    """
    return drop_toxic(docs, build_toxicity_model(spark, docs, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove chunks of lines that occur earlier in the corpus, and drop documents made up entirely of them.

    A single line is removed only if it has over 50 words, so null, empty and shorter one-line texts are unchanged.
    Null ids sort last, and identical rows get the same result.
    """
    return remove_repeated_chunks(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked transitively at a five-word shingle similarity of 0.8.

    The lowest id is kept, with nulls last. Texts without words are not clustered. Rows with the same id and text
    are deduplicated to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`.

    Each row is checked by its text, regardless of id. Null and empty texts are kept, and null items never match.
    """
    return drop_contaminated(docs, read_raw_source(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into blocks and assign the blocks to shards by target weight. Returns one row per slot.

    Every row is packed, including those with null or duplicate ids. Null sources sort last, and texts without
    words do not appear in any block.
    """
    packed = mixing.pack_documents(mixing.with_token_counts(docs))
    return packed.blocks(compute_mix_targets(packed.sizes))


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result as Parquet to the shared scratch directory."""
    docs = read_raw_source(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        stage_dir = scratch_folder(spark, stage_name)
        with temporary_copies(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(stage_dir)
        docs = spark.read.schema(result_df.schema).parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into shards of a training mix."
    )
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    arguments = parser.parse_args()
    mixing.write_shards(run(build_session(), arguments.data_dir), arguments.output)
