"""Putting the results of several tables into one report."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Record = Mapping[str, Column | str | int | None]


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of all frames, matched by column name. A column that a frame lacks is null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def union_with_label(label: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """All rows of all frames, with each frame's name in a first column called `label`."""
    return union_all(
        frame.select(F.lit(name).alias(label), "*") for name, frame in frames.items()
    )


def merge_single_row_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge summaries of at most one row each into exactly one row."""
    stacked = union_all(summaries)
    return stacked.agg(*[F.max(name).alias(name) for name in stacked.columns])


def explode_records(records: Iterable[Record]) -> Column:
    """A generator that turns each input row into one row per record. Plain values are literals."""
    records = list(records)
    names = list(records[0])
    values = [record[name] for record in records for name in names]
    return F.stack(*map(F.lit, [len(records), *values])).alias(*names)


def aggregate_to_rows(df: DataFrame, records: Iterable[Record]) -> DataFrame:
    """One row per record of aggregates, all computed in a single pass, even over an empty table."""
    return df.agg(explode_records(records))


def count_table_rows(frames: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count several tables in one job."""
    if not frames:
        return {}
    counts = union_with_label(
        "name", {name: frame.groupBy().count() for name, frame in frames.items()}
    )
    return dict(counts.collect())
