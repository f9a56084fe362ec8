"""Deduplication and row selection: latest record per key, most complete record and top N per group."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemart.functions.columns import ColumnOrName


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based rank in `rank_col`.

    Spark applies rank limits of up to 1,000 within each task before the shuffle, so a hot key shuffles at most
    `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn(rank_col, row_number)
        .filter(F.col(rank_col) <= n)
        .withColumn(rank_col, F.col(rank_col).cast("long"))
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group according to `order_by`."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def get_latest_records(df: DataFrame, *keys: str, by: str = "loaded_at") -> DataFrame:
    """Return the latest record for each key, dropping rows in which any key column is null."""
    non_null_df = df
    for key in keys:
        non_null_df = non_null_df.filter(F.col(key).isNotNull())
    return first_per_group(non_null_df, keys, [F.desc(by)])


def dedupe_most_complete(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    tiebreak: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Keep the row with the most non-null `fields` per key, breaking ties by `tiebreak` and then by `fields`."""
    non_null_count = sum(F.col(name).isNotNull().cast("int") for name in fields)
    return first_per_group(df, keys, [non_null_count.desc(), *tiebreak, *fields])


def dedupe_stream(stream: DataFrame) -> DataFrame:
    """Drop exact duplicates from a stream, regardless of how late they arrive.

    Unlike a batch `distinct`, streaming deduplication does no partial aggregation before the shuffle, so all
    duplicates of a row would go to one task. To limit that skew, each Arrow batch is deduplicated first.
    """

    def dedupe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(dedupe_batches, stream.schema).dropDuplicates()


def drop_blank_and_header_rows(
    df: DataFrame, key: str, header_pattern: str
) -> DataFrame:
    """Drop sheet rows whose cleaned key is null, is empty or matches a repeated header row."""
    return df.filter(~F.col(key).rlike(rf"\A\z|{header_pattern}"))
