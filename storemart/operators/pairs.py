"""Exact co-occurrence counts of frequent item pairs, for baskets of any size.

Regular baskets are expanded into pairs locally, which their size limit keeps cheap. Oversized baskets would
produce a quadratic number of pairs, so they go through a prefix filter (Chaudhuri et al., 2006): a pair that
shares n baskets is still generated at least once if each item defers its n - 1 largest baskets. The few largest
baskets therefore generate no pairs and are only probed for candidates found elsewhere. The remaining items of
the other oversized baskets are split into chunks, and each pair of chunks is a separate unit of work.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.operators.combine import union_all
from storemart.operators.dedupe import top_n_per_group
from storemart.operators.joins import skew_aware_join
from storemart.session import materialize

MAX_REGULAR_BASKET_SIZE = 256

_PAIR_KEY = ["item_a", "item_b"]


def _pairs_within_chunks(chunks: DataFrame) -> DataFrame:
    """Generate the pairs within each bounded, sorted `items` array."""
    exploded_df = chunks.select(
        "items", F.posexplode("items").alias("position", "item_a")
    )
    subsequent_items = F.slice("items", F.col("position") + 2, F.size("items"))
    return exploded_df.select("item_a", F.explode(subsequent_items).alias("item_b"))


def _pairs_across_chunks(chunks: DataFrame) -> DataFrame:
    """Generate the pairs that span two chunks of a basket, joining on both chunk indexes to distribute the work."""
    chunk = F.col("chunk")
    last_chunk = F.col("chunks") - 1
    lower_chunks = chunks.filter(chunk < last_chunk).select(
        "basket",
        chunk.alias("i"),
        F.explode(F.sequence(chunk + 1, last_chunk)).alias("j"),
        F.col("items").alias("xs"),
    )
    upper_chunks = chunks.filter(chunk > 0).select(
        "basket",
        F.explode(F.sequence(F.lit(0), chunk - 1)).alias("i"),
        chunk.alias("j"),
        F.col("items").alias("ys"),
    )
    chunk_pairs = lower_chunks.hint("merge").join(upper_chunks, ["basket", "i", "j"])
    pairs = chunk_pairs.withColumn("x", F.explode("xs")).withColumn(
        "y", F.explode("ys")
    )
    return pairs.select(
        F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b")
    )


def _collect_sorted_items(basket_items: DataFrame, *keys: str) -> DataFrame:
    return basket_items.groupBy(*keys).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_KEY).agg(F.count("*").alias("baskets"))


def _find_deferred_pair_baskets(
    partial_counts: DataFrame,
    deferred_items: DataFrame,
    oversized_items: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Return one row per candidate pair and basket that contains both items but was deferred by either."""
    deferred_by_item = deferred_items.groupBy("item").agg(
        F.collect_list("basket").alias("aside")
    )
    candidates = skew_aware_join(
        partial_counts, deferred_by_item.toDF("item_a", "aside_a"), "item_a"
    )
    candidates = skew_aware_join(
        candidates, deferred_by_item.toDF("item_b", "aside_b"), "item_b"
    )
    deferred_baskets = F.array_union("aside_a", "aside_b")
    probes = candidates.filter(
        F.col("baskets") + F.size(deferred_baskets) >= min_baskets
    ).select(*_PAIR_KEY, F.explode(deferred_baskets).alias("basket"))
    for item_col in _PAIR_KEY:
        probes = probes.join(
            oversized_items.select("basket", F.col("item").alias(item_col)),
            ["basket", item_col],
            "left_semi",
        )
    return probes.select(*_PAIR_KEY)


def find_frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    max_regular_size: int = MAX_REGULAR_BASKET_SIZE,
) -> DataFrame:
    """Return pairs `item_a` < `item_b` that co-occur in at least `min_baskets` baskets, with the count in `baskets`.

    `basket_items` must hold distinct, non-null (`basket`, `item`) rows. It is read repeatedly, so materialize it first.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    oversized_baskets = materialize(
        basket_sizes.filter(F.col("size") > max_regular_size)
    )
    if oversized_baskets.isEmpty():
        return _count_pairs(
            _pairs_within_chunks(_collect_sorted_items(basket_items, "basket"))
        ).filter(F.col("baskets") >= min_baskets)

    regular_baskets = _collect_sorted_items(
        basket_items.join(oversized_baskets, "basket", "left_anti"), "basket"
    )
    oversized_items = materialize(basket_items.join(oversized_baskets, "basket"))
    deferred_items = top_n_per_group(
        oversized_items, ["item"], [F.desc("size"), "basket"], min_baskets - 1
    )
    chunked_items = (
        oversized_items.join(deferred_items, ["basket", "item"], "left_anti")
        .withColumn("chunks", F.ceil(F.col("size") / max_regular_size))
        .withColumn("chunk", F.pmod(F.xxhash64("basket", "item"), F.col("chunks")))
    )
    chunks = _collect_sorted_items(chunked_items, "basket", "chunks", "chunk")
    partial_counts = materialize(
        _count_pairs(
            union_all(
                [
                    _pairs_within_chunks(regular_baskets),
                    _pairs_within_chunks(chunks),
                    _pairs_across_chunks(chunks),
                ]
            )
        )
    )
    deferred_counts = _count_pairs(
        _find_deferred_pair_baskets(
            partial_counts, deferred_items, oversized_items, min_baskets
        )
    )
    total_counts = (
        partial_counts.unionByName(deferred_counts)
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("baskets").alias("baskets"))
    )
    return total_counts.filter(F.col("baskets") >= min_baskets)
