"""Skew-resistant ordered window operations, such as lag and running totals.

A window sends all rows of a key to one task. `Series.split` detects hot keys and splits their rows into
contiguous ranges. Each range then gets one carry row that summarizes all preceding ranges, so a regular window
over the range gives the exact result. Without hot keys, the plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from storemart.functions.columns import ColumnOrName, as_column
from storemart.operators.skew import (
    DUPLICATE_INDEX_COL,
    find_hot_keys,
    add_duplicate_index,
)
from storemart.session import materialize

_RANGE_ID_COL = "_piece"
_CARRY_COL = "_carried"


def _materialize_range_partitions(partitioned_df: DataFrame) -> DataFrame:
    """Add range IDs and materialize them for consistent reads, since range boundaries are nondeterministic."""
    return materialize(
        partitioned_df.withColumn(_RANGE_ID_COL, F.spark_partition_id()).drop(
            DUPLICATE_INDEX_COL
        )
    )


@dataclass(frozen=True)
class Series:
    """Rows partitioned by `keys` and sorted by `order`, nulls first. With no keys, the whole table is one series.

    Rows that tie on `order` must be interchangeable, and ties should be rare if there are no keys. Call `split`
    before the other methods, and select the required columns at the end.
    """

    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    descending: bool = False

    def reversed(self) -> "Series":
        """Return the same series with its sort direction reversed."""
        return replace(self, descending=not self.descending)

    def split(self, df: DataFrame) -> DataFrame:
        """Range-partition oversized series. Runs one count job and materializes the repartitioned rows."""
        if not self.keys:
            return _materialize_range_partitions(df.repartitionByRange(*self.order))
        hot_keys = find_hot_keys(df, self.keys)
        if hot_keys is None:
            return df
        # Break ties with a hash so that even exact duplicates are distributed across ranges.
        range_cols = [*self.keys, *self.order, F.hash(*df.columns, DUPLICATE_INDEX_COL)]
        partitioned_df = _materialize_range_partitions(
            add_duplicate_index(df.filter(hot_keys.ways > 1)).repartitionByRange(
                hot_keys.pieces, *range_cols
            )
        )
        return df.filter(hot_keys.ways == 1).unionByName(
            partitioned_df, allowMissingColumns=True
        )

    def previous(self, df: DataFrame, **values: ColumnOrName) -> DataFrame:
        """Add a column per keyword argument with its value from the previous row, or null for the first row."""
        last_by = F.min_by if self.descending else F.max_by
        return self._look_back(
            df,
            values,
            summarize=lambda name: last_by(name, F.struct(*self.order)),
            look=lambda name, window: F.lag(name).over(window),
        )

    def preceding(
        self, df: DataFrame, aggregate: Callable[[str], Column], **values: ColumnOrName
    ) -> DataFrame:
        """Add a column per keyword argument with its `F.sum`, `F.min` or `F.max` over all preceding rows."""
        return self._look_back(
            df,
            values,
            summarize=aggregate,
            look=lambda name, window: aggregate(name).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )

    def _sorted(self, columns: Sequence[ColumnOrName]) -> list[Column]:
        return [
            F.desc(column) if self.descending else F.asc(column) for column in columns
        ]

    def _look_back(
        self,
        df: DataFrame,
        values: dict[str, ColumnOrName],
        summarize: Callable[[str], Column],
        look: Callable[[str, WindowSpec], Column],
    ) -> DataFrame:
        def apply_window(input_df: DataFrame, window: WindowSpec) -> DataFrame:
            return input_df.withColumns({name: look(name, window) for name in values})

        values_df = df.withColumns(
            {name: as_column(value) for name, value in values.items()}
        )
        if _RANGE_ID_COL not in values_df.columns:
            return apply_window(
                values_df,
                Window.partitionBy(*self.keys).orderBy(*self._sorted(self.order)),
            )

        range_summaries = (
            values_df.filter(F.col(_RANGE_ID_COL).isNotNull())
            .groupBy(*self.keys, _RANGE_ID_COL)
            .agg(*[summarize(name).alias(name) for name in values])
        )
        carry_df = apply_window(
            range_summaries,
            Window.partitionBy(*self.keys).orderBy(*self._sorted([_RANGE_ID_COL])),
        )
        seeded_df = values_df.unionByName(
            carry_df.withColumn(_CARRY_COL, F.lit(True)), allowMissingColumns=True
        )
        range_window = Window.partitionBy(*self.keys, _RANGE_ID_COL).orderBy(
            F.asc_nulls_last(_CARRY_COL), *self._sorted(self.order)
        )
        return (
            apply_window(seeded_df, range_window)
            .filter(F.col(_CARRY_COL).isNull())
            .drop(_CARRY_COL)
        )


def consecutive_day_run_id(keys: Sequence[str], date_col: str) -> Column:
    """Return an ID shared by the rows in a run of consecutive days (gaps and islands).

    Requires one row per key and day, so the window size is bounded by the number of calendar days.
    """
    return F.unix_date(date_col) - F.row_number().over(
        Window.partitionBy(*keys).orderBy(date_col)
    )
