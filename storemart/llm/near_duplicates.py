"""Cluster near-duplicate documents with min-max hash LSH, verifying every edge against the full shingle sets.

An LSH bucket may contain a large fraction of the corpus, so buckets are never expanded into pairs:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each candidate node is assigned to an anchor, the most central node it shares a bucket with. An anchor's nodes
   are hash-partitioned into blocks of bounded size, and exact comparison within each block yields a spanning forest.
   This shuffles every text once and resolves nearly all buckets.
3. A bucket is unresolved if it spans multiple blocks and multiple components. Its outliers (`stray`) are the nodes
   outside the component of its most central node. Large sets of outliers are repartitioned with that node as their
   anchor, for as long as this keeps merging them.
4. The number of shingles an outlier shares with other components bounds the size of its matches, which prunes most
   candidates. The rest are compared block against block, wherever their sizes allow a match.

No bucket is capped, and the connected components equal those of an all-pairs comparison within every bucket.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count
from math import inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemart.llm.arrays import to_struct_array, iter_text_slices, make_text_udf
from storemart.llm.forests import (
    EDGE_SCHEMA,
    find_local_components,
    find_connected_components,
)
from storemart.llm.frames import qualified_columns, row_hash
from storemart.llm.minmax_hash import (
    compute_band_keys,
    bands_needed,
    pairwise_intersection_sizes,
    build_shingle_sets,
)
from storemart.operators.joins import skew_aware_join, prepare_for_skew_join
from storemart.session import materialize

# Minimum weight of a node, in shingles, when sizing a block and one side of a tile, respectively.
_NODE_SHINGLES = 4096
_TILED_NODE_SHINGLES = 1024
# Groups that would fit in a few tiles are split into up to this many partitions per side to increase parallelism.
_PARALLEL_PARTS = 16
# Outliers are repartitioned if they fill more than this many blocks. The pass repeats if at most this fraction remains.
_SKEW_THRESHOLD_BLOCKS = 8
_REPEAT_PASS_THRESHOLD = 0.75


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their `shingle_words`-word shingles is at least `threshold`.

    `miss_rate` is the LSH false negative rate for a pair exactly at the threshold; it is far lower for closer pairs.
    A block holds about `block_nodes` texts, or fewer if they are long. This bounds task memory and does not affect
    the results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5
    block_nodes: int = 256

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding cannot exclude a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @property
    def block_shingles(self) -> int:
        """The capacity of a block, in shingles."""
        return self.block_nodes * _NODE_SHINGLES


def _document_key(docs: DataFrame) -> Column:
    """Build a key that distinguishes documents even without unique ids and sorts by id, nulls last."""
    doc_id = docs["doc_id"]
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text"),
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's document key, shingle set digest, shingle count and LSH buckets."""
    shingle_words = similarity.shingle_words
    num_bands = bands_needed(similarity.threshold, similarity.miss_rate)

    def sketch_batch(texts: list[str]) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, shingle_words)
        return to_struct_array(
            digest=pa.array(
                [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ]
            ),
            size=np.array([len(shingles) for shingles in shingle_sets]),
            buckets=pa.ListArray.from_arrays(
                np.arange(len(shingle_sets) + 1) * num_bands,
                compute_band_keys(shingle_sets, num_bands).ravel(),
            ),
        )

    sketch = make_text_udf(
        sketch_batch, "digest binary, size long, buckets array<long>"
    )("text")
    return docs.select(
        _document_key(docs).alias("identity"), sketch.alias("sketch")
    ).select("identity", "sketch.*")


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with their shared buckets. `centrality` is the sum of those buckets' sizes."""
    node_buckets = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    return (
        skew_aware_join(node_buckets, shared_buckets, "bucket")
        .groupBy("node", "size")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum("count").alias("centrality"),
        )
    )


def _assign_anchors(candidates: DataFrame) -> DataFrame:
    """Assign each node an `anchor`, the most central node in any of its buckets."""
    node_buckets = candidates.withColumn("bucket", F.explode("buckets"))
    centres = node_buckets.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node")).alias("centre")
    )
    return (
        skew_aware_join(node_buckets, centres, "bucket")
        .groupBy("node", "size")
        .agg(F.max("centre")["node"].alias("anchor"))
    )


def _assign_blocks(
    anchored_nodes: DataFrame,
    similarity: SimilarityConfig,
    seed: int = 0,
    block_threshold: int = 0,
) -> DataFrame:
    """Assign each node a `block` (anchor, partition number), for anchors with more than `block_threshold` blocks."""
    num_blocks = F.ceil(
        F.sum(F.greatest("size", F.lit(_NODE_SHINGLES))) / similarity.block_shingles
    )
    block_counts = (
        anchored_nodes.groupBy("anchor")
        .agg(num_blocks.alias("parts"))
        .filter(F.col("parts") > block_threshold)
    )
    block = F.struct(
        "anchor", F.pmod(F.xxhash64("node", F.lit(seed)), F.col("parts")).alias("part")
    )
    return skew_aware_join(anchored_nodes, block_counts, "anchor").select(
        "node", block.alias("block")
    )


def _replicate_anchors(node_blocks: DataFrame) -> DataFrame:
    """Replicate each anchor to all of its blocks."""
    return node_blocks.union(
        node_blocks.select(F.col("block.anchor").alias("node"), "block")
    ).distinct()


def _confirm(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare full shingle sets within each `block` and link each node to the minimum node of its local component."""
    shingle_words, (numerator, denominator) = similarity.shingle_words, similarity.ratio

    def build_spanning_forest(block: pa.Table) -> pa.Table:
        shingle_sets = [
            shingles
            for batch in iter_text_slices(block["text"].combine_chunks())
            for shingles in build_shingle_sets(batch, shingle_words)
        ]
        overlap = pairwise_intersection_sizes(shingle_sets)
        is_match = denominator * overlap >= numerator * (
            overlap.diagonal() + overlap.diagonal()[:, None] - overlap
        )
        return find_local_components(
            *block["node"].to_numpy()[np.argwhere(np.triu(is_match, 1)).T]
        )

    return (
        skew_aware_join(texts, members, "node")
        .groupBy("block")
        .applyInArrow(build_spanning_forest, EDGE_SCHEMA)
    )


def _with_component(df: DataFrame, component_edges: DataFrame) -> DataFrame:
    components = component_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_unresolved_groups(
    candidates: DataFrame, node_blocks: DataFrame, component_edges: DataFrame
) -> DataFrame:
    """Group the members of unresolved buckets by their most central node. `stray` flags those outside its component.

    Buckets with the same `centre` overlap heavily, so they are merged into one group to avoid comparing pairs twice.
    """
    node_buckets = _with_component(
        candidates.join(node_blocks, "node"), component_edges
    ).withColumn("bucket", F.explode("buckets"))
    unresolved_buckets = (
        node_buckets.groupBy("bucket")
        .agg(
            F.max(F.struct("centrality", "node", "component")).alias("main"),
            (_has_multiple_values("component") & _has_multiple_values("block")).alias(
                "open"
            ),
        )
        .filter("open")
    )
    centre = F.col("main.node").alias("centre")
    is_outlier = (F.col("component") != F.col("main.component")).alias("stray")
    return (
        skew_aware_join(node_buckets, unresolved_buckets, "bucket")
        .select(centre, "node", "size", "component", is_outlier)
        .distinct()
    )


def _with_max_match_size(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add `reach`, the size of the largest shingle set an outlier could match, and drop outliers that cannot match.

    An outlier's overlap with any new match is bounded by the number of its shingles that occur in other components.
    """
    shingle_words, (numerator, denominator) = similarity.shingle_words, similarity.ratio

    def build_shingle_arrays(batch: list[str]) -> pa.Array:
        return pa.array(
            [
                shingles.view(np.int64)
                for shingles in build_shingle_sets(batch, shingle_words)
            ],
            pa.list_(pa.int64()),
        )

    nodes = groups.groupBy("node", "component").agg(F.max("stray").alias("stray"))
    shingles = skew_aware_join(texts, nodes, "node").withColumn(
        "shingle",
        F.explode_outer(make_text_udf(build_shingle_arrays, "array<long>")("text")),
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(_has_multiple_values("component").alias("bridges"))
        .filter("bridges")
    )
    overlap_bounds = (
        skew_aware_join(shingles.filter("stray"), shared_shingles, "shingle")
        .groupBy("node")
        .count()
    )
    max_match_size = F.floor(
        F.coalesce("count", F.lit(0)) * (numerator + denominator) / numerator
    ) - F.col("size")
    return (
        skew_aware_join(groups, overlap_bounds, "node", "left")
        .withColumn("reach", F.when(F.col("stray"), max_match_size))
        .filter(
            ~F.col("stray")
            | (F.col("reach") * denominator >= F.col("size") * numerator)
        )
    )


def _partition_groups(groups: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Range-partition each group twice with bounded load: its outliers by `reach`, and all its nodes by `size`.

    `side` names the sort key and `level` is the node's value for it. Only a histogram of those values is sorted.
    """
    weighted = groups.withColumn(
        "load", F.greatest("size", F.lit(_TILED_NODE_SHINGLES))
    )
    unpivoted = weighted.unpivot(
        ["centre", "node", "load"], ["reach", "size"], "side", "level"
    ).dropna()
    side_window = Window.partitionBy("centre", "side")
    load = F.col("load")
    min_partitions = F.least(
        F.ceil(4 * F.sum("nodes").over(side_window) / similarity.block_nodes),
        F.lit(_PARALLEL_PARTS),
    )
    histogram = (
        unpivoted.groupBy("centre", "side", "level")
        .agg(F.sum(load).alias("load"), F.count("*").alias("nodes"))
        .withColumn("below", F.sum(load).over(side_window.orderBy("level")) - load)
        .withColumn(
            "capacity",
            F.least(
                F.sum(load).over(side_window) / min_partitions,
                F.lit(similarity.block_shingles),
            ),
        )
    )
    partition_id = F.floor(
        (F.col("below") + F.pmod(F.xxhash64("node"), load)) / F.col("capacity")
    )
    joined = skew_aware_join(
        unpivoted.drop("load"), histogram, ["centre", "side", "level"]
    )
    return joined.select("centre", "side", "level", "node", partition_id.alias("part"))


def _build_tiles(partitions: DataFrame) -> DataFrame:
    """Pair partitions into blocks so each outlier is compared with every group member no larger than its `reach`."""
    rows = partitions.filter(F.col("side") == "reach").withColumnRenamed("part", "row")
    columns = partitions.filter(F.col("side") == "size").withColumnRenamed(
        "part", "column"
    )
    level = F.col("level")
    max_match_size = F.col("widest")
    min_size = F.col("smallest")
    tiles = (
        rows.groupBy("centre", "row")
        .agg(F.max(level).alias("widest"))
        .join(
            columns.groupBy("centre", "column").agg(F.min(level).alias("smallest")),
            "centre",
        )
        .filter(max_match_size >= min_size)
    )
    outliers = skew_aware_join(rows, tiles, ["centre", "row"]).filter(level >= min_size)
    candidates = skew_aware_join(columns, tiles, ["centre", "column"]).filter(
        level <= max_match_size
    )
    return (
        outliers.unionByName(candidates)
        .select("node", F.struct("centre", "row", "column").alias("block"))
        .distinct()
    )


def _link_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return an edge from every matched node to the minimum node of its connected component."""
    candidates = materialize(_find_candidates(nodes))
    node_blocks = materialize(_assign_blocks(_assign_anchors(candidates), similarity))
    candidate_keys = nodes.join(node_blocks, "node", "left_semi").select(
        "identity", "node"
    )
    texts = docs.select(_document_key(docs).alias("identity"), "text").join(
        candidate_keys.hint("shuffle_hash"), "identity"
    )
    texts = materialize(texts.select("node", "text").distinct())

    component_edges = find_connected_components(
        _confirm(_replicate_anchors(node_blocks), texts, similarity)
    )
    outlier_count = inf
    for seed in count(1):
        groups = materialize(
            _find_unresolved_groups(candidates, node_blocks, component_edges)
        )
        outlier_blocks = _assign_blocks(
            groups.filter("stray").withColumnRenamed("centre", "anchor"),
            similarity,
            seed,
            _SKEW_THRESHOLD_BLOCKS,
        )
        previous_count = outlier_count
        outlier_count = outlier_blocks.count()
        if not 0 < outlier_count <= _REPEAT_PASS_THRESHOLD * previous_count:
            break
        component_edges = find_connected_components(
            component_edges.union(
                _confirm(_replicate_anchors(outlier_blocks), texts, similarity)
            )
        )
    if groups.isEmpty():
        return component_edges
    partitions = materialize(
        _partition_groups(
            materialize(_with_max_match_size(groups, texts, similarity)), similarity
        )
    )
    tile_edges = materialize(_confirm(_build_tiles(partitions), texts, similarity))
    return (
        component_edges
        if tile_edges.isEmpty()
        else find_connected_components(component_edges.union(tile_edges))
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row sketches and, for each non-empty shingle set, its component's minimum document key (`first`)."""
    sketches = materialize(_compute_sketches(docs, similarity))
    distinct_sketches = (
        sketches.filter(F.col("size") > 0)
        .groupBy("digest", "size", "buckets")
        .agg(F.min("identity").alias("identity"))
    )
    # Materialize the node ids before anything reads them, so task retries cannot change them.
    nodes = materialize(
        distinct_sketches.withColumn("node", F.monotonically_increasing_id())
    )
    members = _with_component(nodes, _link_components(docs, nodes, similarity))
    representatives = members.groupBy("component").agg(F.min("identity").alias("first"))
    return sketches, skew_aware_join(members, representatives, "component").select(
        "digest", "first"
    )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum id in its component) and `kept` for every row.

    Text that is null or has no words matches nothing and is kept. Each component keeps the document with the
    minimum id; null ids sort last, and ties are broken by a hash of the text. Rows with the same id and text are
    treated as one document and get the same result.
    Empty input produces an empty result, and extra columns are ignored.
    """
    sketches, representatives = _cluster_documents(docs, similarity)
    representative_key = F.coalesce("first", "identity")
    return skew_aware_join(sketches, representatives, "digest", "left").select(
        "identity.doc_id",
        F.col("size").alias("n_shingles"),
        representative_key["doc_id"].alias("component_id"),
        (representative_key == F.col("identity")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `find_near_duplicates` keeps, unchanged and deduplicated by id and text."""
    sketches, representatives = _cluster_documents(docs, similarity)
    duplicate_keys = (
        skew_aware_join(sketches, representatives, "digest")
        .filter(F.col("first") != F.col("identity"))
        .select("identity")
        .distinct()
    )
    keyed_docs = docs.select(
        _document_key(docs).alias("identity"),
        row_hash(docs).alias("tiebreak"),
        F.struct(qualified_columns(docs)).alias("row"),
    )
    ranked_docs = keyed_docs.withColumn(
        "copy", F.row_number().over(Window.partitionBy("identity").orderBy("tiebreak"))
    )
    return (
        ranked_docs.filter(F.col("copy") == 1)
        .join(prepare_for_skew_join(duplicate_keys), "identity", "left_anti")
        .select("row.*")
    )
