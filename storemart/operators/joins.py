"""Joins that handle skewed keys.

Adaptive query execution (AQE) splits skewed partitions by size in bytes, and `skew_aware_join` ensures that it
can. Raw feeds may also contain many exact duplicates, which compress too well for AQE to detect the skew, so
`salted_join` uses row counts instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemart.operators.skew import (
    DUPLICATE_INDEX_COL,
    HotKeys,
    find_hot_keys,
    add_duplicate_index,
)

_MAX_PARTITIONS = 2**24


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare a DataFrame that was just grouped or deduplicated by a key for a skew join on that key.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. A plain join
    would reuse the aggregation's partitioning and send all rows of a hot key to one task. Coalescing to more
    partitions than exist merges none, but makes Spark discard the known output partitioning. The DataFrame
    then gets its own shuffle, or is broadcast if runtime statistics show that it is small.
    """
    return aggregated_df.coalesce(_MAX_PARTITIONS)


def skew_aware_join(
    df: DataFrame, aggregated_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `aggregated_df` on its grouping key, allowing AQE to split skewed partitions."""
    return df.join(
        prepare_for_skew_join(aggregated_df),
        [on] if isinstance(on, str) else list(on),
        how,
    )


def _salt_hot_keys(
    skewed_df: DataFrame, other_df: DataFrame, hot_keys: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Distribute each hot key's rows across salt values and replicate the other side's rows for each salt."""
    indexed_df = add_duplicate_index(skewed_df.filter(hot_keys.ways > 1))
    salted_hot_df = indexed_df.withColumn(
        salt_col,
        F.pmod(
            F.hash(*skewed_df.columns) + F.col(DUPLICATE_INDEX_COL), hot_keys.ways
        ).cast("int"),
    )
    salted_df = (
        skewed_df.filter(hot_keys.ways == 1)
        .withColumn(salt_col, F.lit(0))
        .unionByName(salted_hot_df.drop(DUPLICATE_INDEX_COL))
    )
    return salted_df, other_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), hot_keys.ways - 1))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    unique_right: bool = False,
) -> DataFrame:
    """Perform an `inner`, `left` or `left_anti` join, salting only the hot keys of either side.

    Runs one count job per side. Set `unique_right` to skip the right side's job if it has one row per key.
    """
    left_hot_keys = find_hot_keys(left, [key])
    right_hot_keys = (
        None
        if unique_right
        else find_hot_keys(right.filter(F.col(key).isNotNull()), [key])
    )
    salted_left = left
    salted_right = right
    salt_cols = []
    if left_hot_keys:
        salt_cols.append("_left_salt")
        salted_left, salted_right = _salt_hot_keys(
            salted_left, salted_right, left_hot_keys, salt_cols[-1]
        )
    if right_hot_keys:
        salt_cols.append("_right_salt")
        salted_right, salted_left = _salt_hot_keys(
            salted_right, salted_left, right_hot_keys, salt_cols[-1]
        )
    if not right_hot_keys or how == "inner":
        return salted_left.join(salted_right, [key, *salt_cols], how).drop(*salt_cols)

    # A replicated left row may match on some salts but not others, so find unmatched rows with a separate anti join.
    unmatched_df = salted_join(
        left, right.select(key).distinct(), key, "left_anti", unique_right=True
    )
    if how == "left_anti":
        return unmatched_df
    return (
        salted_left.join(salted_right, [key, *salt_cols])
        .drop(*salt_cols)
        .unionByName(unmatched_df, allowMissingColumns=True)
    )


def _join_on_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    keys_df = prepare_for_skew_join(
        other_df.select([F.col(key).alias(f"_listed_{key}") for key in keys])
    )
    return df.join(
        keys_df, [F.col(key).eqNullSafe(F.col(f"_listed_{key}")) for key in keys], how
    )


def filter_to_key_range(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the min/max range of `key` in `wanted`. Runs one job to compute the bounds.

    The predicate is pushed down to the scan. IDs increase over time, so lookups of recent IDs skip older files.
    """
    bounds = wanted.agg(F.min(key).cast("string"), F.max(key).cast("string")).first()
    return df.filter(
        F.col(key).between(
            *[F.lit(bound).cast(df.schema[key].dataType) for bound in bounds]
        )
    )


def semi_join_on_keys(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large table whose key is in `wanted`. Null-safe on all but the first key column."""
    candidates = filter_to_key_range(df, wanted, keys[0])
    return _join_on_keys(candidates, wanted.select(*keys).distinct(), keys, "left_semi")


def anti_join_on_keys(
    df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `excluded_df`, using null-safe equality."""
    return _join_on_keys(df, excluded_df, keys, "left_anti")


def flag_unknown_reference(
    df: DataFrame, lookup_df: DataFrame, column: str, lookup_col: str, flag_col: str
) -> DataFrame:
    """Flag rows whose `column` is null, empty or not in `lookup_df` (case-insensitive). Preserves the row count."""
    lookup_keys = (
        lookup_df.select(F.upper(lookup_col).alias("_name"))
        .filter(F.col("_name") != "")
        .distinct()
    )
    keyed_df = df.withColumn("_name", F.upper(column))
    joined_df = skew_aware_join(
        keyed_df, lookup_keys.withColumn("_known", F.lit(True)), "_name", "left"
    )
    return joined_df.select(*df.columns, F.col("_known").isNull().alias(flag_col))


def expand_states_as_of(
    states: DataFrame,
    keys: Sequence[str],
    state_date_col: str,
    days: DataFrame,
    keep: Column,
) -> DataFrame:
    """Expand each state matching `keep` to one row per date in `days` for which it is the latest strictly prior state.

    This turns an as-of join into an equi-join on the keys and date, so events are never sorted or compared with
    a key's full history. `states` must have one row per key and `state_date_col`, and `days` a single date
    column, so both the window size and the collected array are bounded by the number of calendar days.
    """
    (day_col,) = days.columns
    start = F.col(state_date_col)
    end = F.col("_until")
    effective_days = F.when(end == F.date_add(start, 1), F.array(end)).otherwise(
        F.filter("_days", lambda day: (day > start) & (end.isNull() | (day <= end)))
    )
    return (
        states.withColumn(
            "_until",
            F.lead(state_date_col).over(
                Window.partitionBy(*keys).orderBy(state_date_col)
            ),
        )
        .filter(keep)
        .withColumn("_days", days.agg(F.collect_set(day_col)).scalar())
        .select(*states.columns, F.explode(effective_days).alias(day_col))
    )
