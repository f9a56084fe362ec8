"""Aggregate expressions. All support partial aggregation, so a hot key shuffles only one row per task."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from storemart.functions.columns import ColumnOrName, as_column
from storemart.functions.numbers import coalesce_money, coalesce_zero


def sum_or_zero(value: ColumnOrName) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return coalesce_zero(F.sum(value))


def sum_money(amount: ColumnOrName) -> Column:
    """Return the exact decimal sum of the non-null amounts, or 0 if there are none."""
    return coalesce_money(F.sum(amount))


def latest_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the latest non-null value. A null `order_by` counts as oldest; ties go to the greatest value."""
    value = as_column(value)
    sort_key = F.struct(as_column(order_by).alias("at"), value.alias("value"))
    return F.max(F.when(value.isNotNull(), sort_key))["value"]
