"""Generic data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("row_count"))
    )


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with their `row_count`."""
    return _value_counts(df, columns).filter(F.col("row_count") > 1)


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with nulls in `columns`, once per null column, identified by `column_name`."""
    null_columns = F.array_compact(
        F.array(*[F.when(F.col(name).isNull(), name) for name in columns])
    )
    any_null = F.lit(False)
    for name in columns:
        any_null |= F.col(name).isNull()
    return df.filter(any_null).select(F.explode(null_columns).alias("column_name"), "*")


def check_relationship(
    child_df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_column: str | None = None,
) -> DataFrame:
    """Return non-null values of `column` that are missing from the parent table, with their `row_count`.

    Both sides are deduplicated first, so a hot key contributes only one row to the join.
    """
    parent_keys = parent_df.select(
        F.col(parent_column or column).alias(column)
    ).distinct()
    return _value_counts(child_df, [column]).join(parent_keys, column, "left_anti")


def check_accepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return non-null values that are not in `accepted_values`, with their `row_count`."""
    return _value_counts(df.filter(~F.col(column).isin(*accepted_values)), [column])
