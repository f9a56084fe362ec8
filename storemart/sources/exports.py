"""Load the nine CSV exports into raw tables, using declared or inferred schemas."""

import logging
import operator
import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from functools import reduce
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from storemart.functions.aggregates import sum_money
from storemart.functions.columns import quoted
from storemart.functions.dates import epoch_seconds
from storemart.functions.numbers import MONEY_TOTAL_TYPE
from storemart.operators.combine import Record, union_with_label, aggregate_to_rows
from storemart.session import run_concurrently, create_local_df, temporary_copies
from storemart.sources.files import Folder
from storemart.sources.records import read_records
from storemart.sources.schemas import EXPORTS, FEEDS, LOAD_DATE, strict_cast
from storemart.sources.warehouse import TableVersion, Warehouse

log = logging.getLogger(__name__)

# RFC 4180 with a header: quotes are escaped by doubling; backslashes and surrounding whitespace are preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip files are not splittable and are read by a single task, so cap the size of each part file.
GZIP_PART_ROWS = 250_000

_INFERENCE_SAMPLE_ROWS = 100
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"

# Inferable types, most specific first, with the regex that their values must match.
TYPE_INFERENCE_PATTERNS = {
    "boolean": r"(?i:true|false)",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"T\d{2}:\d{2}:\d{2}(?:\.\d++)?",
}

# Writes a DataFrame and returns a scan of the written data.
Materializer = Callable[[DataFrame], DataFrame]


class LoadError(RuntimeError):
    """Raised when a file or tab fails to load. Its table and all subsequent tables are left unchanged."""


def get_export_filename(table: str) -> str:
    """Return the file or directory name of a raw table's export, e.g. `orders.csv` for `raw_orders`."""
    return f"{table.removeprefix('raw_')}.csv"


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write `df` to a new directory of CSV part files, optionally gzipped, that `load_csv` can read back."""
    compression_options = (
        {"compression": "gzip", "maxRecordsPerFile": GZIP_PART_ROWS} if gzip else {}
    )
    df.write.options(
        **CSV_OPTIONS,
        **compression_options,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    ).csv(path)


def _assert_header(names: list[str]) -> Column:
    """Return an expression that is null if a record's cells match `names` case-insensitively, and raises otherwise."""
    cells = F.col("cells")
    lowercase_cells = F.array(
        *[F.lower(F.get(cells, index)) for index in range(len(names))]
    )
    matches_ignoring_case = (F.size(cells) == len(names)) & (
        lowercase_cells == F.lit([name.lower() for name in names])
    )
    message = F.concat(
        "file",
        F.lit(" has the header "),
        cells.cast("string"),
        F.lit(f" where {names} is expected"),
    )
    return F.when(
        (cells != F.lit(names)) & ~matches_ignoring_case, F.raise_error(message)
    )


def _read_as_strings(
    spark: SparkSession, path: str, expected_names: list[str] | None
) -> DataFrame:
    """Read the CSV data rows with one string column per header field.

    Only one header is fetched eagerly. Headers of other part files are validated as their rows are read.
    """
    records = read_records(spark, path)
    cells = F.col("cells")
    is_header = F.col("line") == 0
    header = records.filter(is_header).select(cells).first()
    if header is None:
        raise LoadError(f"{path} has no header")
    names = expected_names or header.cells
    if [name.lower() for name in header.cells] != [name.lower() for name in names]:
        raise LoadError(
            f"{path} has the header {header.cells} where {names} is expected"
        )

    message = F.format_string(
        f"%s, line %d: %d cells, not {len(names)}",
        "file",
        F.col("line") + 1,
        F.size(cells),
    )
    is_blank = (F.size(cells) == 1) & (F.trim(cells[0]) == "")
    validated_row = (
        F.when(is_header, _assert_header(names))
        .when(F.size(cells) == len(names), F.array(cells))
        .when(~is_blank, F.raise_error(message))
    )
    data_rows = records.select(F.explode(validated_row).alias("cells"))
    return data_rows.select(
        [
            F.nullif(cells[index], F.lit("")).alias(name)
            for index, name in enumerate(names)
        ]
    )


def load_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    store: Materializer | None = None,
) -> DataFrame:
    """Read a CSV file or directory with headers, applying `schema` if provided and inferring types otherwise.

    Empty strings become null and blank lines are skipped. The read fails on a malformed row, a value that cannot
    be cast losslessly or a header that differs from the schema. `store` is passed to `infer_column_types`.
    """
    raw_df = _read_as_strings(spark, path, schema and schema.names)
    if schema:
        return raw_df.select([strict_cast(raw_df, field, path) for field in schema])
    return raw_df.select(
        [
            quoted(name).cast(dtype).alias(name)
            for name, dtype in infer_column_types(raw_df, store).items()
        ]
    )


def _matches_type(name: str, dtype: str) -> Column:
    """Return whether a string column's value parses as `dtype`, or null if the value is empty."""
    value = quoted(name)
    return F.when(
        value != "",
        value.rlike(rf"\A{TYPE_INFERENCE_PATTERNS[dtype]}\z")
        & value.try_cast(dtype).isNotNull(),
    )


def infer_column_types(
    df: DataFrame, store: Materializer | None = None
) -> dict[str, str]:
    """Infer the most specific type that matches all values of each string column, falling back to `string`.

    A sample of the first rows eliminates most types. The remaining candidates are validated against every row in
    one pass. Spark's schema inference is not used because it also parses `NaN`, `1d` and `12:30` as numbers and times.

    With `store`, that pass also writes all rows cast to the sampled types, followed by a mismatch flag per
    candidate. The caller then only needs to parse the input again if a later row changes a type.
    """
    sample_rows = df.take(_INFERENCE_SAMPLE_ROWS)
    candidates = [
        (name, dtype)
        for name in df.columns
        for dtype, pattern in TYPE_INFERENCE_PATTERNS.items()
        if all(
            re.fullmatch(pattern, row[name], re.ASCII)
            for row in sample_rows
            if row[name]
        )
    ]

    def resolve_types(valid_mask: list[bool]) -> dict[str, str]:
        valid_candidates = list(compress(candidates, valid_mask))
        return {
            name: next(
                (dtype for column, dtype in valid_candidates if column == name),
                "string",
            )
            for name in df.columns
        }

    non_empty_mask = [any(row[name] for row in sample_rows) for name, _ in candidates]
    # Make flag names longer than any input column name to avoid collisions.
    flag_names = [
        "_misfit".ljust(max(map(len, df.columns)), "_") + str(index)
        for index in range(len(candidates))
    ]
    flagged_df = df.select(
        *[
            quoted(name).try_cast(dtype).alias(name)
            for name, dtype in resolve_types(non_empty_mask).items()
        ],
        *[
            (~_matches_type(*candidate)).alias(flag)
            for candidate, flag in zip(candidates, flag_names, strict=True)
        ],
    )
    if store:
        flagged_df = store(flagged_df)

    # Only a mismatch, or a value in a column that was empty in the sample, can change a type.
    # Predicate pushdown skips row groups that contain neither.
    predicates = [
        F.col(flag) if non_empty else F.col(flag).isNotNull()
        for flag, non_empty in zip(flag_names, non_empty_mask, strict=True)
    ]
    mismatches = (
        flagged_df.filter(reduce(operator.or_, predicates))
        .agg(*map(F.some, flag_names))
        .first()
        if candidates
        else []
    )
    return resolve_types(
        [
            non_empty if mismatch is None else not mismatch
            for non_empty, mismatch in zip(non_empty_mask, mismatches, strict=True)
        ]
    )


def _stage_with_inferred_types(
    warehouse: Warehouse, table: str, path: str
) -> TableVersion:
    """Stage an export during type inference, rewriting it only if the final types differ from the sampled ones."""
    staged_versions = []

    def stage_and_read(flagged_df: DataFrame) -> DataFrame:
        staged_versions.append(warehouse.draft(table, flagged_df))
        return warehouse.open(staged_versions[-1])

    df = load_csv(warehouse.spark, path, store=stage_and_read)
    (staged_version,) = staged_versions
    if set(df.dtypes) <= set(warehouse.open(staged_version).dtypes):
        # Readers only see the columns in the version's schema, so this hides the flag columns.
        return replace(staged_version, schema=df.schema.jsonValue())
    warehouse.discard(staged_version)
    return warehouse.draft(table, df)


def stage_by_load_date(warehouse: Warehouse, feed: str, df: DataFrame) -> TableVersion:
    """Stage a feed partitioned by load date, so that jobs can prune or expire old loads."""
    dated_df = df.withColumn(LOAD_DATE, F.to_date("loaded_at"))
    return warehouse.draft(feed, dated_df.hint("rebalance", LOAD_DATE), LOAD_DATE)


def load_in_order(
    warehouse: Warehouse,
    tables: list[str],
    read_table: Callable[[str], DataFrame | TableVersion | None],
    by_date: Collection[str] = (),
) -> list[str]:
    """Overwrite each table with the DataFrame or staged version from `read_table`, and return the loaded table names.

    Tables are staged concurrently but published in order, stopping at the first failure. A table is skipped if
    `read_table` returns None. Tables in `by_date` are partitioned by load date.
    """

    def stage_table(table: str) -> TableVersion | None:
        try:
            with temporary_copies(warehouse.spark):
                if not isinstance(source := read_table(table), DataFrame):
                    return source
                return (
                    stage_by_load_date(warehouse, table, source)
                    if table in by_date
                    else warehouse.draft(table, source)
                )
        except Exception as error:
            raise LoadError(f"Could not load {table}") from error

    loaded_tables = []
    for table, version in zip(
        tables, run_concurrently(warehouse.spark, stage_table, tables), strict=True
    ):
        if version is None:
            log.warning("Nothing to load for %s; its table is unchanged.", table)
        else:
            warehouse.publish(version)
            loaded_tables.append(table)
    return loaded_tables


def load_exports(
    warehouse: Warehouse, csv_dir: str, detect: bool = False, by_date: bool = False
) -> list[str]:
    """Overwrite the nine raw tables from the CSV exports in `csv_dir`, and return the loaded table names.

    Missing exports are skipped, but a directory with none raises, since the path is probably wrong. With `detect`,
    types are inferred instead of declared. With `by_date`, the six feeds are partitioned by load date.
    """
    spark = warehouse.spark
    folder = Folder(spark, csv_dir)
    available_tables = [
        table for table in EXPORTS if folder.holds(get_export_filename(table))
    ]
    if not available_tables:
        raise LoadError(f"{csv_dir} holds none of the exports")

    def read_export(table: str) -> DataFrame | TableVersion | None:
        if table not in available_tables:
            return None
        path = f"{csv_dir}/{get_export_filename(table)}"
        if detect and not by_date:
            return _stage_with_inferred_types(warehouse, table, path)
        return load_csv(spark, path, None if detect else EXPORTS[table])

    return load_in_order(
        warehouse, list(EXPORTS), read_export, FEEDS if by_date else ()
    )


def _checksum_term(field: StructField) -> Column:
    value = quoted(field.name)
    match field.dataType:
        case StringType():
            return F.length(value)
        case BooleanType():
            return value.cast("int")
        case DateType():
            return F.unix_date(value)
        case TimestampNTZType():
            return epoch_seconds(value).cast(MONEY_TOTAL_TYPE)
        case _:
            return value.cast(MONEY_TOTAL_TYPE)


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute a row count, null count and checksum per column, for reconciliation with the source system.

    The checksum sums numeric values, string lengths, true booleans, or days or seconds since the Unix epoch.
    """

    def build_column_totals(field: StructField) -> Record:
        return {
            "column_name": field.name,
            "row_count": F.count("*"),
            "null_count": F.count_if(quoted(field.name).isNull()),
            "control_total": sum_money(_checksum_term(field)),
        }

    return union_with_label(
        "table_name",
        {
            name: aggregate_to_rows(df, map(build_column_totals, df.schema))
            for name, df in tables.items()
        },
    )


def column_types(warehouse: Warehouse, tables: list[str]) -> DataFrame:
    """List the position and type of every column in the given tables, for reviewing inferred schemas."""
    rows = [
        (table, name, position, dtype.removesuffix("_ntz"))
        for table in tables
        for position, (name, dtype) in enumerate(warehouse.read(table).dtypes, start=1)
    ]
    schema = (
        "table_name string, column_name string, column_no bigint, inferred_type string"
    )
    return create_local_df(warehouse.spark, rows, schema)
