"""Tests for loading CSV exports. All edge-case strings and malformed files are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storemart.plans import jobs
from storemart.session import settings, create_local_df
from storemart.sources.exports import (
    GZIP_PART_ROWS,
    LoadError,
    control_totals,
    load_csv,
    load_exports,
    write_csv,
)
from storemart.sources.schemas import (
    EXPORTS,
    SchemaError,
    conform_to_schema,
    validate_casts,
)
from tests.support import rows_of, count_rows_read, source

SUPPLIERS_HEADER = "supplier_id,supplier_name,lead_time_days,payment_terms,country\n"
PAYMENTS_HEADER = "payment_id,order_id,method,amount,status,paid_at,loaded_at\n"
PRODUCTS_HEADER = ",".join(EXPORTS["raw_products"].names) + "\n"

EDGE_CASE_STRINGS = [
    *[
        "a,b",
        'say "hi"',
        '"',
        '""',
        '"quoted"',
        "back\\slash",
        "ends\\",
        '\\"',
        "#comment",
        "null",
        "NaN",
        "007",
    ],
    *[" padded ", " ", "\t", "two\nlines", "\n", "cr\rlf\r\nend", "\r"],
    *["Crème 🌿", "\ufeffmark", "a\x00b", "x" * 70_000],
]


def test_round_trip_preserves_strings_and_converts_empty_to_null(spark, tmp_path):
    rows = [
        (text, number, text)
        for number, text in enumerate([*EDGE_CASE_STRINGS, "", None])
    ]
    df = create_local_df(spark, rows, "first string, number bigint, last string")
    write_csv(df, str(tmp_path / "t.csv"))
    loaded_df = load_csv(spark, str(tmp_path / "t.csv"), df.schema)
    expected = [(number, text or None, text or None) for text, number, _ in rows]
    assert rows_of(loaded_df, "number", "first", "last") == expected


@pytest.mark.parametrize("block_bytes", ["700", "128m"])
def test_multiline_values_load_correctly_regardless_of_block_size(
    spark, tmp_path, block_bytes
):
    values = (
        ['a "b", c', "two\r\nlines", "plain", "plain"] * 100
        + ['1,"\n' * 500]
        + ["plain"] * 300
    )
    lines = [
        f'{number},"{value.replace(chr(34), chr(34) * 2)}"'
        for number, value in enumerate(values)
    ]
    (tmp_path / "t.csv").write_bytes(
        "\r\n".join(["number,value", *lines[:9], "   ", "", *lines[9:]]).encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        loaded_df = load_csv(spark, str(tmp_path / "t.csv"))
    assert rows_of(loaded_df) == list(enumerate(values))
    assert (len(loaded_df.inputFiles()) > 10) == (block_bytes == "700")


@pytest.mark.parametrize("middle", ["one line", "two\nlines"])
def test_load_does_not_materialize_blocks_of_single_line_records(
    spark, tmp_path, middle
):
    values = ["a, b"] * 1000 + [middle] + ["plain"] * 1000
    lines = [f'{number},"{value}"\n' for number, value in enumerate(values)]
    (tmp_path / "t.csv").write_text("".join(["number,value\n", *lines]))
    scratch_dir = tmp_path / "shared"
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "1000"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "storemart.session.scratch_folder",
            lambda *_: str(scratch_dir / uuid4().hex),
        )
        loaded_df = load_csv(spark, str(tmp_path / "t.csv"))
    assert rows_of(loaded_df) == list(enumerate(values))
    assert (
        0
        < sum(
            pq.read_metadata(part).num_rows for part in scratch_dir.rglob("*.parquet")
        )
        < len(values) / 10
    )


@pytest.mark.parametrize("first", ["one line", "two\nlines"])
def test_reading_header_does_not_scan_entire_file(spark, warehouse, tmp_path, first):
    row_count = 5000
    (tmp_path / "suppliers.csv").write_text(
        SUPPLIERS_HEADER + f'S0,"{first}",1,,\n' + "S1,Plain,2,,\n" * (row_count - 1)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        rows_read = count_rows_read(
            spark, lambda: load_exports(warehouse, str(tmp_path))
        )
    # One scan counts the blocks and one parses them. A third materializes any blocks with multiline values.
    assert round(rows_read / row_count) == 2 + ("\n" in first)
    assert warehouse.read("raw_suppliers").count() == row_count


def test_load_accepts_empty_parts_duplicate_rows_and_case_insensitive_headers(
    warehouse, tmp_path
):
    (tmp_path / "suppliers.csv").mkdir()
    parts = [
        "",
        SUPPLIERS_HEADER,
        SUPPLIERS_HEADER + "S1,,1,,\n\n,,,,\n",
        SUPPLIERS_HEADER.upper() + 'S1,"",1,,\n',
    ]
    for index, content in enumerate(parts):
        (tmp_path / f"suppliers.csv/{index}.csv").write_text(content)
    load_exports(warehouse, str(tmp_path))
    assert rows_of(warehouse.read("raw_suppliers")) == [
        ("S1", None, 1, None, None)
    ] * 2 + [(None,) * 5]


@pytest.mark.parametrize(
    ("header", "detect"),
    [
        (SUPPLIERS_HEADER.replace("country", "county"), False),
        (SUPPLIERS_HEADER.replace("\n", ",notes\n"), True),
        ("\n", False),
    ],
    ids=["renamed", "longer", "blank"],
)
def test_header_mismatch_in_any_part_fails_load(warehouse, tmp_path, header, detect):
    (tmp_path / "suppliers.csv").mkdir()
    (tmp_path / "suppliers.csv/0.csv").write_text(SUPPLIERS_HEADER + "S1,,1,,\n" * 200)
    (tmp_path / "suppliers.csv/1.csv").write_text(header)
    with pytest.raises(LoadError, match="raw_suppliers") as exc_info:
        load_exports(warehouse, str(tmp_path), detect)
    assert "has the header" in str(exc_info.value.__cause__)
    assert not warehouse.exists("raw_suppliers")


def test_empty_file_raises_missing_header_error(spark, tmp_path):
    (tmp_path / "t.csv").write_text("")
    with pytest.raises(LoadError, match="has no header"):
        load_csv(spark, str(tmp_path / "t.csv"))


def test_short_row_error_reports_line_number_after_block_size_changes(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b\n" + "1,2\n" * 1000 + "3\n" + "1,2\n" * 100)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        loaded_df = load_csv(
            spark, str(tmp_path / "t.csv"), StructType.fromDDL("a int, b int")
        )
    with pytest.raises(PySparkException, match="line 1002: 1 cells, not 2"):
        loaded_df.collect()


def test_gzip_export_compresses_limits_rows_per_part_and_round_trips(spark, tmp_path):
    edge_cases_df = create_local_df(
        spark, list(enumerate(EDGE_CASE_STRINGS)), "id bigint, text string"
    )
    df = (
        spark.range(GZIP_PART_ROWS)
        .withColumn("text", F.lit("delivered"))
        .unionByName(edge_cases_df)
        .coalesce(1)
    )
    write_csv(df, str(tmp_path / "plain.csv"))
    write_csv(df, str(tmp_path / "packed.csv"), gzip=True)
    csv_sizes, gzip_sizes = (
        [part.stat().st_size for part in tmp_path.glob(f"*/part-*.{ext}")]
        for ext in ("csv", "gz")
    )
    assert len(gzip_sizes) == 2 and sum(gzip_sizes) < sum(csv_sizes) / 3
    loaded_df = load_csv(spark, str(tmp_path / "packed.csv"), df.schema)
    assert loaded_df.count() == df.count() and df.exceptAll(loaded_df).isEmpty()


@pytest.mark.parametrize(
    ("kind", "cell"),
    [
        *[
            ("decimal(18,2)", '"1,5"'),
            ("decimal(18,2)", "12.345"),
            ("bigint", "2.9"),
            ("date", "2026-09-01 noon"),
        ],
        *[
            ("timestamp_ntz", "2026-09-01T10:00:00+03:00"),
            ("string", '5" nail\n2,7" nail'),
            ("string", '"open'),
        ],
    ],
)
def test_lossy_cast_or_malformed_quote_fails_read(spark, tmp_path, kind, cell):
    (tmp_path / "t.csv").write_text(f"id,value\n1,{cell}\n")
    with pytest.raises(
        PySparkException, match="holds a value that is not|misplaced quote at line 2"
    ):
        load_csv(
            spark, str(tmp_path / "t.csv"), StructType.fromDDL(f"id int, value {kind}")
        ).collect()


@pytest.mark.parametrize(
    ("column", "fits", "misfit"),
    [
        ("quantity", 2.0, 2.9),
        ("unit_price", 1.23, 1.239),
        ("unit_price", "1.230", "1.239"),
    ],
)
def test_staging_accepts_only_lossless_casts(spark, column, fits, misfit):
    items_df = source(spark, "raw_order_items", {})
    assert rows_of(
        conform_to_schema(items_df.withColumn(column, F.lit(fits)), "raw_order_items"),
        column,
    ) == [(Decimal(str(fits)),)]
    with pytest.raises(PySparkException, match=f"{column} holds a value"):
        validate_casts(items_df.withColumn(column, F.lit(misfit)), "raw_order_items")


def test_schema_inference_falls_back_to_string_on_non_numeric_last_row(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b,c\n" + "1,1,\n" * 5000 + "n/a,1.5,true\n")
    assert load_csv(spark, str(tmp_path / "t.csv")).dtypes == [
        ("a", "string"),
        ("b", "double"),
        ("c", "boolean"),
    ]


def test_round_trip_preserves_typed_values(spark, tmp_path):
    rows = [
        (
            Decimal("-9999999999999999.99"),
            date(1969, 12, 31),
            datetime(2026, 3, 8, 2, 30, 0, 1),
            True,
            -(2**63),
        ),
        (None, None, None, None, None),
    ]
    df = create_local_df(
        spark,
        rows,
        "money decimal(18,2), day date, moment timestamp_ntz, flag boolean, count bigint",
    )
    write_csv(df, str(tmp_path / "t.csv"))
    assert rows_of(load_csv(spark, str(tmp_path / "t.csv"), df.schema)) == rows


def test_control_totals_use_type_specific_aggregation(spark):
    rows = [
        (
            "é🌿",
            Decimal("1.50"),
            True,
            date(1970, 1, 3),
            datetime(1969, 12, 31, 23, 59, 59, 5),
            None,
        )
    ] * 2
    df = create_local_df(
        spark,
        rows,
        "a string, b decimal(18,2), c boolean, d date, e timestamp_ntz, f bigint",
    )
    totals = rows_of(
        control_totals({"t": df}),
        "column_name",
        "row_count",
        "null_count",
        "control_total",
    )
    assert totals == [
        ("a", 2, 0, 4),
        ("b", 2, 0, 3),
        ("c", 2, 0, 2),
        ("d", 2, 0, 4),
        ("e", 2, 0, -2),
        ("f", 2, 2, 0),
    ]


def test_type_is_inferred_only_if_all_values_match(spark, tmp_path):
    columns = {
        "flag": ("boolean", ["TRUE", "false", ""]),
        "count": ("bigint", ["+1", "-9223372036854775808", "007"]),
        "too.big": ("double", ["1", "9223372036854775808", ""]),
        "money": ("double", ["1", "-.5", "2."]),
        "day": ("date", ["2026-02-28", "", "2024-02-29"]),
        "moment": ("timestamp", ["2026-03-08T02:30:00", "2026-03-08T02:30:00.25", ""]),
        "impossible": ("string", ["2026-02-28", "2026-02-30", ""]),
        "mixed": ("string", ["2026-02-28", "2026-03-08T02:30:00", ""]),
        "nearly": ("string", ["1", "NaN", "1d"]),
        "padded": ("string", ["1", " 2", '"3\n"']),
        "blank": ("string", ["", '""', ""]),
    }
    rows = [
        list(columns),
        *zip(*[values for _, values in columns.values()], strict=True),
    ]
    (tmp_path / "orders.csv").write_text("".join(",".join(row) + "\n" for row in rows))
    inferred_df = jobs.infer_csv_types(
        spark, str(tmp_path), str(tmp_path / "warehouse")
    )
    expected = [
        (position, name, dtype)
        for position, (name, (dtype, _)) in enumerate(columns.items(), start=1)
    ]
    assert rows_of(inferred_df, "column_no", "column_name", "inferred_type") == expected


def test_schema_inference_runs_in_same_scan_as_write(spark, warehouse, tmp_path):
    row_count = 5000
    (tmp_path / "orders.csv").write_text(
        "id,amount,day,_misfit0\n" + "O1,1.50,2026-09-01,\n,,,\n" * (row_count // 2)
    )
    rows_read = count_rows_read(
        spark, lambda: load_exports(warehouse, str(tmp_path), detect=True)
    )
    assert round(rows_read / row_count) == 2
    stored_df = warehouse.read("raw_orders")
    assert stored_df.dtypes == [
        ("id", "string"),
        ("amount", "double"),
        ("day", "date"),
        ("_misfit0", "string"),
    ]
    assert rows_of(stored_df) == [("O1", 1.5, date(2026, 9, 1), None)] * (
        row_count // 2
    ) + [(None,) * 4] * (row_count // 2)


@pytest.mark.parametrize(
    ("early", "late", "kind", "values"),
    [
        ("007", "n/a", "string", ("007", "n/a")),
        ("1", "1.5", "double", (1.0, 1.5)),
        ("", "true", "boolean", (None, True)),
        ("", "text", "string", (None, "text")),
        ("2026-02-30", "", "string", ("2026-02-30", None)),
        ("text", "1", "string", ("text", "1")),
    ],
)
def test_schema_inference_preserves_values_when_first_rows_are_unrepresentative(
    warehouse, tmp_path, early, late, kind, values
):
    (tmp_path / "orders.csv").write_text(
        "id,value\n" + f"O1,{early}\n" * 500 + f"O2,{late}\n"
    )
    load_exports(warehouse, str(tmp_path), detect=True)
    stored_df = warehouse.read("raw_orders")
    assert stored_df.dtypes == [("id", "string"), ("value", kind)]
    assert rows_of(stored_df) == [("O1", values[0])] * 500 + [("O2", values[1])]
    assert not warehouse.unused_folders("raw_orders")


def test_load_overwrites_only_tables_with_an_export_file(warehouse, tmp_path):
    for name in ("monday", "tuesday"):
        (tmp_path / name).mkdir()
    (tmp_path / "monday/suppliers.csv").write_text(SUPPLIERS_HEADER + "S1,Old,1,,\n")
    payment = "Y1,O1,card,5,paid,2026-09-01 10:00:00,2026-09-01T11:00:00\n"
    (tmp_path / "monday/payments.csv").write_text(PAYMENTS_HEADER + payment)
    (tmp_path / "tuesday/suppliers.csv").write_text(
        SUPPLIERS_HEADER + "S2,New,2,,\n" * 2, "utf-8-sig", newline="\r\n"
    )

    assert load_exports(warehouse, str(tmp_path / "monday")) == [
        "raw_suppliers",
        "raw_payments",
    ]
    for _ in range(2):
        assert load_exports(warehouse, str(tmp_path / "tuesday")) == ["raw_suppliers"]
        assert (
            rows_of(warehouse.read("raw_suppliers"))
            == [("S2", "New", 2, None, None)] * 2
        )
    assert rows_of(warehouse.read("raw_payments"), "paid_at") == [
        (datetime(2026, 9, 1, 10),)
    ]


@pytest.mark.parametrize(
    "broken",
    [
        PRODUCTS_HEADER + "P2,,,,cheap,,,\n",
        PRODUCTS_HEADER + "P2,too short\n",
        PRODUCTS_HEADER.replace("brand", "maker") + "P2,,,,,,,\n",
    ],
    ids=["bad value", "short row", "other header"],
)
def test_load_stops_at_first_malformed_file(warehouse, tmp_path, spark, broken):
    warehouse.replace(
        "raw_products", source(spark, "raw_products", {"product_id": "P1"})
    )
    (tmp_path / "suppliers.csv").write_text(SUPPLIERS_HEADER + "S1,,,,\n")
    (tmp_path / "products.csv").write_text(broken)
    (tmp_path / "payments.csv").write_text(PAYMENTS_HEADER)

    with pytest.raises(LoadError, match="raw_products"):
        load_exports(warehouse, str(tmp_path))
    assert rows_of(warehouse.read("raw_products"), "product_id") == [("P1",)]
    assert warehouse.published(EXPORTS) == ["raw_suppliers", "raw_products"]


def test_load_fails_when_directory_has_no_exports(warehouse, tmp_path):
    with pytest.raises(LoadError, match="none of the exports"):
        load_exports(warehouse, str(tmp_path / "mistyped"))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strings_cast_to_declared_type_or_fail_with_column_name(spark, ansi):
    def make_suppliers(lead_time: str):
        schema = ", ".join(f"{name} string" for name in EXPORTS["raw_suppliers"].names)
        return create_local_df(spark, [("S1", None, lead_time, None, None)], schema)

    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert rows_of(
            conform_to_schema(make_suppliers("3"), "raw_suppliers"), "lead_time_days"
        ) == [(3,)]
        with pytest.raises(
            PySparkException, match="raw_suppliers.lead_time_days .* soon"
        ):
            validate_casts(make_suppliers("soon"), "raw_suppliers")
    with pytest.raises(SchemaError, match="country"):
        conform_to_schema(make_suppliers("3").drop("country"), "raw_suppliers")
