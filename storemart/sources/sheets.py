"""Load the three manually edited tabs of the operations spreadsheet into raw tables.

Each tab is first read as a grid: one row per sheet row, with its position `row_no` and a variable-length array of
string `cells`.
"""

import re
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.functions.numbers import coalesce_zero
from storemart.functions.text import SPACE
from storemart.operators.combine import union_with_label
from storemart.operators.series import Series
from storemart.session import create_local_df
from storemart.sources.exports import load_in_order
from storemart.sources.files import Folder
from storemart.sources.records import read_records
from storemart.sources.schemas import TAB_COLUMNS, TABS, SchemaError, conform_to_schema
from storemart.sources.warehouse import Warehouse

# Zero-based index of each tab's header row. The zone tab starts with a title and a blank row.
HEADER_ROWS = {"ops_zone_master": 2, "ops_driver_roster": 0, "ops_vehicle_log": 0}

# A row's original position in its tab. Sanitized headers never start with an underscore, so this cannot collide.
SHEET_ROW_COL = "_row_no"


def read_tab_parquet(spark: SparkSession, data_dir: str, tab: str) -> DataFrame:
    """Read a tab's grid from a Parquet export with five cell columns and an array of extra cells."""
    cells = F.concat(F.array(*TAB_COLUMNS[tab]), F.coalesce("extra_cells", F.array()))
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/{tab}.parquet"), tab
    ).select("row_no", cells.alias("cells"))


def read_tab_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab's grid from a single CSV file. Every record becomes a row, including empty lines."""
    line_series = Series(keys=(), order=["file", "line"])
    numbered_df = line_series.preceding(
        line_series.split(read_records(spark, path)), F.sum, rows_above=F.lit(1)
    )
    return numbered_df.select(coalesce_zero("rows_above").alias("row_no"), "cells")


def read_grid(spark: SparkSession, sheets_dir: str, tab: str) -> DataFrame:
    """Read a tab's grid from `<tab>.csv` if it exists, falling back to `<tab>.parquet`."""
    if Folder(spark, sheets_dir).holds(f"{tab}.csv"):
        return read_tab_csv(spark, f"{sheets_dir}/{tab}.csv")
    return read_tab_parquet(spark, sheets_dir, tab)


def sanitize_headers(headers: Sequence[str | None]) -> list[str]:
    """Convert headers to unique column names, e.g. `Cost (KES)` to `cost__kes` and a second `Notes` to `notes_2`."""
    names: list[str] = []
    for header in headers:
        name = re.sub("[^a-z0-9_]", "_", (header or "").lower()).strip("_") or "col"
        if name in names:
            name = next(
                f"{name}_{suffix}"
                for suffix in count(2)
                if f"{name}_{suffix}" not in names
            )
        names.append(name)
    return names


def normalize_rows(grid: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop blank rows, and pad or truncate the rest to one non-null string column per name."""
    has_content = F.array_join("cells", "").rlike(f"[^{SPACE}]")
    cells = [
        F.coalesce(F.get("cells", index), F.lit("")).alias(name)
        for index, name in enumerate(names)
    ]
    return grid.filter(has_content).select(F.col("row_no").alias(SHEET_ROW_COL), *cells)


def load_sheet(grid: DataFrame, header_row: int) -> DataFrame | None:
    """Return a grid's data rows with column names from its header, or None if it has no header or no data rows."""
    leading_rows = grid.orderBy("row_no").take(header_row + 1)
    if len(leading_rows) <= header_row or not leading_rows[header_row].cells:
        return None
    header = leading_rows[header_row]
    data_rows = normalize_rows(
        grid.filter(F.col("row_no") > header.row_no), sanitize_headers(header.cells)
    )
    return None if data_rows.isEmpty() else data_rows


def load_sheets(warehouse: Warehouse, sheets_dir: str) -> list[str]:
    """Overwrite the raw tables of the three tabs, and return the loaded table names.

    An empty tab leaves its existing table unchanged. If `sheets_dir` is a warehouse with no file for a tab, the
    tab's table is copied from that warehouse.
    """
    filenames = Folder(warehouse.spark, sheets_dir).names()
    source_warehouse = Warehouse(warehouse.spark, sheets_dir)

    def read_tab(tab: str) -> DataFrame | None:
        if {f"{tab}.csv", f"{tab}.parquet"}.isdisjoint(
            filenames
        ) and source_warehouse.exists(tab):
            return source_warehouse.read(tab)
        return load_sheet(read_grid(warehouse.spark, sheets_dir, tab), HEADER_ROWS[tab])

    return load_in_order(warehouse, list(TABS), read_tab)


def match_columns(
    actual: Sequence[str], wanted: Sequence[str], tab: str
) -> list[str | None]:
    """Return the stored column name for each column in `wanted`, or None if it was deleted.

    Columns are matched by name, so they may be reordered. A renamed column is matched by position if no column has
    moved, or by elimination if it is the only unmatched one. Any other mapping is ambiguous and raises `SchemaError`.
    """
    missing = [name for name in wanted if name not in actual]
    extra = [name for name in actual if name not in wanted]
    if all(
        name in missing or actual.index(name) == position
        for position, name in enumerate(wanted)
    ):
        return [*actual, *[None] * len(wanted)][: len(wanted)]
    if missing and extra and len(missing) + len(extra) > 2:
        raise SchemaError(
            f"{tab} has moved columns, and lacks {', '.join(missing)} but has {', '.join(extra)}"
        )
    rename_map = dict(zip(missing, extra, strict=False))
    return [rename_map.get(name) if name in missing else name for name in wanted]


def read_stored_tab(warehouse: Warehouse, tab: str) -> DataFrame:
    """Read a stored tab with the columns that the models expect. The result is empty if the tab was never loaded."""
    expected_columns = TAB_COLUMNS[tab]
    if not warehouse.exists(tab):
        return create_local_df(warehouse.spark, [], TABS[tab]).select(
            "row_no", *expected_columns
        )
    stored_df = warehouse.read(tab)
    columns = [
        name or F.lit("")
        for name in match_columns(
            stored_df.drop(SHEET_ROW_COL).columns, expected_columns, tab
        )
    ]
    return stored_df.select(SHEET_ROW_COL, *columns).toDF("row_no", *expected_columns)


def unpivot_stored_tabs(warehouse: Warehouse) -> DataFrame:
    """Unpivot the stored tabs to one row per cell, so that tabs with different columns share one schema."""
    unpivoted_tabs = {
        tab: warehouse.read(tab).unpivot(
            SHEET_ROW_COL, None, "column_name", "cell_value"
        )
        for tab in warehouse.published(TABS)
    }
    if not unpivoted_tabs:
        return create_local_df(
            warehouse.spark,
            [],
            "tab string, row_no bigint, column_name string, cell_value string",
        )
    return union_with_label("tab", unpivoted_tabs).withColumnRenamed(
        SHEET_ROW_COL, "row_no"
    )
