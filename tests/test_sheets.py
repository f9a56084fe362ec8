"""Test loading the manually edited spreadsheet. All cell values are synthetic test data."""

import pytest

from storemart.plans import jobs
from storemart.session import create_local_df
from storemart.sources.exports import LoadError
from storemart.sources.schemas import TAB_COLUMNS, TABS, SchemaError
from storemart.sources.sheets import (
    HEADER_ROWS,
    load_sheet,
    load_sheets,
    match_columns,
    read_stored_tab,
    read_tab_csv,
    sanitize_headers,
)
from tests.shops import ROSTER_HEADER_ROWS, make_clean_shop, grid_to_tab_rows
from tests.support import query_duckdb, rows_of, write_sources


def test_sanitize_headers_returns_unique_valid_column_names():
    headers = [
        "Active?",
        " Cost (KES)",
        "",
        None,
        "Odomètre",
        "a",
        "A",
        "a_2",
        "_row_no",
    ]
    assert sanitize_headers(headers) == [
        "active",
        "cost__kes",
        "col",
        "col_2",
        "odom_tre",
        "a",
        "a_2",
        "a_2_2",
        "row_no",
    ]


def test_load_sheet_pads_short_rows_truncates_long_rows_and_drops_blank_rows(spark):
    rows = [
        *[
            (70, ["a", "b", "cut"]),
            (10, ["title"]),
            (20, []),
            (30, ["Row No", "Name"]),
            (40, [" short "]),
        ],
        *[(50, [" ", None, "\t"]), (60, [None, "", "only beyond the header"])],
    ]
    sheet_df = load_sheet(
        create_local_df(spark, rows, "row_no bigint, cells array<string>"), header_row=2
    )
    assert sheet_df.columns == ["_row_no", "row_no", "name"]
    assert rows_of(sheet_df) == [(40, " short ", ""), (60, "", ""), (70, "a", "b")]


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir", "empty_dir"])
def test_stored_cells_match_reference_implementation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for tab, header_row in HEADER_ROWS.items():
        rows = query_duckdb(data_dir, f"FROM {tab} ORDER BY row_no")[header_row:]
        grid = [
            (row[0], [cell or "" for cell in [*row[1:6], *(row[6] or [])]])
            for row in rows
        ]
        for row_no, cells in grid[1:]:
            columns = sanitize_headers(grid[0][1])
            if "".join(cells).strip():
                expected += [
                    (tab, row_no, *cell)
                    for cell in zip(columns, cells + [""] * len(columns), strict=False)
                ]
    assert rows_of(jobs.load_ops_sheets(spark, data_dir)) == sorted(expected)


def test_empty_tab_does_not_overwrite_existing_table(warehouse, clean_dir, tmp_path):
    load_sheets(warehouse, clean_dir)
    empty_tabs = {
        "ops_driver_roster": grid_to_tab_rows(
            "ops_driver_roster", [*ROSTER_HEADER_ROWS, ["", " "]]
        ),
        "ops_vehicle_log": [],
    }
    assert load_sheets(
        warehouse, write_sources(tmp_path / "later", make_clean_shop() | empty_tabs)
    ) == ["ops_zone_master"]
    assert [warehouse.read(tab).count() for tab in TABS] == [1, 1, 1]


def test_load_stops_at_first_unreadable_tab(warehouse, tmp_path):
    data_dir = write_sources(tmp_path / "sheet", make_clean_shop())
    (tmp_path / "sheet/ops_driver_roster.parquet").write_text(
        "deliberately not Parquet"
    )
    with pytest.raises(LoadError, match="ops_driver_roster"):
        load_sheets(warehouse, data_dir)
    assert warehouse.published(TABS) == ["ops_zone_master"]


def test_csv_tab_columns_are_matched_by_name_with_positional_fallback(
    warehouse, tmp_path
):
    data_dir = write_sources(tmp_path / "sheet", make_clean_shop())
    reordered_csv = 'Areas\n,,\nZone Name,Zone ID,County,Dispatch Hub,Active?\n"Two\nlines",Z1\n,,,,\nB,Z2,nbo,,y,stray\n'
    (tmp_path / "sheet/ops_zone_master.csv").write_text(reordered_csv)
    (tmp_path / "sheet/ops_vehicle_log.csv").write_text("Plate,What\nQAA 1,van\n")
    load_sheets(warehouse, data_dir)
    assert rows_of(read_stored_tab(warehouse, "ops_zone_master")) == [
        (3, "Z1", "Two\nlines", "", "", ""),
        (5, "Z2", "B", "nbo", "", "y"),
    ]
    assert rows_of(read_stored_tab(warehouse, "ops_vehicle_log")) == [
        (1, "QAA 1", "van", "", "", "")
    ]


def test_csv_tab_counts_empty_lines_and_keeps_all_columns(spark, tmp_path):
    header = [*(f"h{i}" for i in range(709)), ""]
    row = [str(i) for i in range(710)]
    (tmp_path / "tab.csv").write_text(
        "\n".join(["Title", "", ",".join(header), ",".join(row)])
    )
    sheet_df = load_sheet(read_tab_csv(spark, str(tmp_path / "tab.csv")), header_row=2)
    assert sheet_df.columns == ["_row_no", *header[:-1], "col"] and rows_of(
        sheet_df
    ) == [(3, *row)]


def test_renamed_headers_are_matched_only_when_unambiguous():
    def match_header(header: str) -> list[str | None]:
        return match_columns(header.split(), TAB_COLUMNS["ops_driver_roster"], "roster")

    assert match_header("day driver_name mobile zone status notes") == [
        "day",
        "driver_name",
        "mobile",
        "zone",
        "status",
    ]
    assert match_header("date zone driver_name mobile status") == [
        "date",
        "driver_name",
        "mobile",
        "zone",
        "status",
    ]
    assert match_header("date driver_name zone status") == [
        "date",
        "driver_name",
        None,
        "zone",
        "status",
    ]
    with pytest.raises(SchemaError, match="lacks driver_name, phone"):
        match_header("date zone driver mobile status")
