"""Skew handling: hot key detection and indexing of exact duplicate rows."""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.functions.text import map_lookup

# Session config: keys with at most this many rows are never treated as hot.
HOT_KEY_ROWS_CONF = "spark.storemart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 25_000

DUPLICATE_INDEX_COL = "_copy"

_NUM_HASH_BUCKETS = 8192
_DUPLICATES_PER_CHUNK = 10_000
_HOT_KEY_MIN_SHARE = 1 / 1024


class HotKeys(NamedTuple):
    """`ways` is the number of splits for a row's key (1 unless hot); `pieces` is the total across hot buckets."""

    ways: Column
    pieces: int


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return split counts for keys with over about 0.1% of the rows, or None if there are none. Runs one job.

    Rows are counted in a fixed number of hash buckets, which reads only the key columns and keeps the shuffle
    small. The few other keys that hash to a hot key's bucket are also split, which is harmless.
    """
    bucket = F.pmod(F.hash(*keys), F.lit(_NUM_HASH_BUCKETS))
    min_rows = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
    )
    large_bucket = F.when(F.col("count") > min_rows, F.struct("bucket", "count"))
    total_rows, bucket_sizes = (
        df.groupBy(bucket.alias("bucket"))
        .count()
        .agg(F.sum("count"), F.collect_list(large_bucket))
        .first()
    )

    threshold = max(min_rows, (total_rows or 0) * _HOT_KEY_MIN_SHARE)
    splits_by_bucket = {
        bucket_id: ceil(size / threshold)
        for bucket_id, size in bucket_sizes
        if size > threshold
    }
    if not splits_by_bucket:
        return None
    return HotKeys(
        F.when(
            bucket.isin(*splits_by_bucket), map_lookup(bucket, splits_by_bucket)
        ).otherwise(1),
        sum(splits_by_bucket.values()),
    )


def add_duplicate_index(df: DataFrame) -> DataFrame:
    """Add `DUPLICATE_INDEX_COL`, a 0-based index within each group of identical rows.

    Duplicates usually arrive in the same load, so their physical location cannot be used to distribute them.
    Instead, they are counted, and the counts are split into chunks, repartitioned and exploded back into rows.
    The index depends only on row values, so task retries are deterministic and filters still push down to the scan.
    """
    duplicate_count = F.col("_copies")
    chunk_start = F.col("_first")
    return (
        df.groupBy(df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_first",
            F.explode(
                F.sequence(F.lit(0), duplicate_count - 1, F.lit(_DUPLICATES_PER_CHUNK))
            ),
        )
        .repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *df.columns,
            chunk_start,
        )
        .select(
            *df.columns,
            F.explode(
                F.sequence(
                    chunk_start,
                    F.least(chunk_start + _DUPLICATES_PER_CHUNK, duplicate_count) - 1,
                )
            ).alias(DUPLICATE_INDEX_COL),
        )
    )
