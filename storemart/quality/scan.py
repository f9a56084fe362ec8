"""Threshold checks on the raw layer that catch a bad export before downstream models are built."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from storemart.functions.numbers import MONEY_TOTAL_TYPE
from storemart.models.catalog import Tables
from storemart.operators.combine import Record, aggregate_to_rows, union_all
from storemart.quality.violations import check_unique


@dataclass(frozen=True)
class Threshold:
    """A table-level aggregate, its allowed range and the severity of a violation.

    If `over_repeats_of` is set, the aggregate is computed over that column's duplicate values instead.
    """

    table: str
    name: str
    measure: Callable[[], Column]
    low: int | None = None
    high: int | None = None
    severity: str = "fail"
    over_repeats_of: str | None = None

    def result(self) -> Record:
        """Build the report record for this check. A null measure passes."""
        measured = self.measure()
        is_out_of_range = (measured < F.lit(self.low)) | (measured > F.lit(self.high))
        return {
            "table_name": self.table,
            "check_name": self.name,
            "measured": measured.cast(MONEY_TOTAL_TYPE),
            "status": F.when(is_out_of_range, self.severity).otherwise("pass"),
        }


def _row_count() -> Column:
    return F.count("*")


def scan_not_empty(table: str) -> Threshold:
    """Fail if the table has no rows."""
    return Threshold(table, "not_empty", _row_count, low=1)


def scan_row_count(table: str, warn_below: int, warn_above: int) -> Threshold:
    """Warn if the row count is outside the expected range."""
    return Threshold(
        table, "row_count_band", _row_count, warn_below, warn_above, severity="warn"
    )


def scan_duplicate_count(table: str, column: str) -> Threshold:
    """Fail if the column contains duplicate non-null values."""
    return Threshold(
        table, f"duplicate_{column}", _row_count, high=0, over_repeats_of=column
    )


def scan_missing_count(table: str, column: str) -> Threshold:
    """Fail if the column contains nulls."""
    return Threshold(
        table, f"missing_{column}", lambda: F.count_if(F.col(column).isNull()), high=0
    )


def scan_min(table: str, column: str, min_value: int = 0) -> Threshold:
    """Fail if any value is below `min_value`."""
    return Threshold(table, f"min_{column}", lambda: F.min(column), low=min_value)


RAW_THRESHOLDS = (
    scan_not_empty("raw_orders"),
    scan_row_count("raw_orders", warn_below=100, warn_above=10_000),
    scan_duplicate_count("raw_orders", "order_id"),
    scan_missing_count("raw_orders", "order_id"),
    scan_min("raw_orders", "net_revenue"),
    scan_min("raw_orders", "gross_amount"),
    scan_min("raw_orders", "discount_amount"),
    scan_not_empty("raw_inventory_snapshots"),
    scan_missing_count("raw_inventory_snapshots", "product_id"),
    scan_min("raw_inventory_snapshots", "qty_on_hand"),
)


def scan(tables: Tables, thresholds: Sequence[Threshold] = RAW_THRESHOLDS) -> DataFrame:
    """Return one row per threshold with the measured value and `pass`, `warn` or `fail`.

    Thresholds over the same input are evaluated in a single aggregation.
    """
    results_by_input: dict[tuple[str, str | None], list[Record]] = {}
    for threshold in thresholds:
        results_by_input.setdefault(
            (threshold.table, threshold.over_repeats_of), []
        ).append(threshold.result())
    return union_all(
        aggregate_to_rows(
            check_unique(tables[table], [key]) if key else tables[table], results
        )
        for (table, key), results in results_by_input.items()
    )


def get_overall_status(results: Iterable[Row]) -> str:
    """Return `fail` if any check in the report failed, otherwise `pass`. Warnings do not fail a scan."""
    return "fail" if any(result.status == "fail" for result in results) else "pass"
