"""Helpers for accepting either a Column or a column name, as Spark's built-in functions do."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> Column:
    """Reference a column by its escaped name, since names from file headers may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
