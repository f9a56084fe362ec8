"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def qualified_columns(df: DataFrame) -> list[Column]:
    """Return the columns of `df` as escaped, qualified references that stay unambiguous after a join."""
    return [df["`" + name.replace("`", "``") + "`"] for name in df.columns]


def row_hash(df: DataFrame) -> Column:
    """Hash row values to distinguish rows with missing or duplicate ids. Skips columns with map or variant data."""
    hashable = [
        "map<" not in dtype and "variant" not in dtype for _, dtype in df.dtypes
    ]
    return F.xxhash64(
        *[
            column
            for column, is_hashable in zip(qualified_columns(df), hashable)
            if is_hashable
        ]
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect `df` as an Arrow table, raising `ValueError` instead of truncating if it exceeds `limit` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"There are more than {limit:,} {description}.")
    return table
