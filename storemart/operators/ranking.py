"""Global ranking and share-of-total calculations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemart.functions.numbers import coalesce_zero, ratio
from storemart.operators.series import Series


def rank_by_value(value_col: str, label_col: str) -> Column:
    """Return a 1-based rank by `value_col` descending, with nulls last and ties broken by `label_col`.

    Intended for summaries with one row per label, such as a segment or category, that fit in a single partition.
    Use `rank_with_running_share` for tables that grow with data volume.
    """
    return (
        F.row_number()
        .over(Window.orderBy(F.desc_nulls_last(value_col), F.asc_nulls_last(label_col)))
        .cast("long")
    )


def share_of_total(value_col: str) -> Column:
    """Return each row's share of the total. Intended for summaries with one row per label."""
    return ratio(value_col, F.sum(value_col).over(Window.partitionBy()))


def rank_with_running_share(
    df: DataFrame, value_col: str, tiebreak_col: str, rank_col: str, share_col: str
) -> DataFrame:
    """Rank a table of any size by non-null `value_col` descending and add the cumulative share of the total."""
    series = Series(keys=(), order=[-F.col(value_col), tiebreak_col])
    partitioned_df = series.split(df)
    ranked_df = series.preceding(
        partitioned_df, F.sum, _rows_before=F.lit(1), _value_before=value_col
    )
    running_total = coalesce_zero("_value_before") + F.col(value_col)
    return ranked_df.select(
        *df.columns,
        (coalesce_zero("_rows_before") + 1).alias(rank_col),
        ratio(running_total, partitioned_df.agg(F.sum(value_col)).scalar()).alias(
            share_col
        ),
    )
