"""Helpers for building test tables and comparing results."""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from storemart.session import create_local_df
from storemart.sources.schemas import SOURCES
from storemart.sources.warehouse import TableVersion, Warehouse

_TYPE_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(18,2)": Decimal,
}
_DUCKDB_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz"}


def make_source_rows(table: str, rows: Iterable[Mapping]) -> list[dict]:
    """Conform partial rows to a raw source's schema.

    Omitted columns are null, except `loaded_at`, which has a default. Dates, timestamps and decimals may be strings.
    """

    def parse_value(value, dtype):
        return (
            _TYPE_PARSERS[dtype](value)
            if isinstance(value, str) and dtype in _TYPE_PARSERS
            else value
        )

    fields = [(field.name, field.dataType.simpleString()) for field in SOURCES[table]]
    return [
        {
            name: parse_value(({"loaded_at": "2026-06-01"} | row).get(name), dtype)
            for name, dtype in fields
        }
        for row in rows
    ]


def source(spark: SparkSession, table: str, *rows: Mapping) -> DataFrame:
    """Create a DataFrame from the given rows using a raw source's schema."""
    return create_local_df(
        spark,
        [tuple(row.values()) for row in make_source_rows(table, rows)],
        SOURCES[table],
    )


def write_source(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows of a raw source to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            make_source_rows(table, rows), to_arrow_schema(SOURCES[table])
        ),
        path,
    )


def write_sources(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all twelve sources to a directory and return its path. Omitted sources are written as empty tables."""
    for table in SOURCES:
        write_source(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `data_dir` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def _sort_key(row: Sequence) -> list:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [repr(non_floats), [value for value in row if isinstance(value, float)]]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given columns of it, as tuples sorted with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding error."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that a DataFrame has the same schema and rows as a DuckDB query, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(sql)
        duckdb_dtypes = [
            (name, str(dtype).lower()) for name, dtype, *_ in result.description
        ]
        expected_rows = result.fetchall()
    expected_dtypes = [
        (name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in duckdb_dtypes
    ]
    assert (
        df.dtypes == expected_dtypes
    ), f"found columns {df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)
    return len(expected_rows)


def plan_of(df: DataFrame) -> str:
    """Return the physical plan as a string. This is the final adaptive plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Python UDFs, cross joins or forced broadcasts.

    The DataFrame must be planned with automatic broadcast joins disabled.
    """
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop|BroadcastExchange",
        plan_of(df),
    )


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the number of rows its tasks read from files."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForTag(tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_publishing(table: str, after: int = 0) -> Iterator[None]:
    """Simulate a crash by raising `Stopped` just before `table` is published, allowing `after` publishes of it first."""
    original_publish = Warehouse.publish
    attempts = count()

    def failing_publish(
        self: Warehouse, version: TableVersion, **metadata: str
    ) -> None:
        if version.table == table and next(attempts) >= after:
            raise Stopped(table)
        original_publish(self, version, **metadata)

    with patch.object(Warehouse, "publish", failing_publish):
        yield


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_char != right_char),
                    prev_costs[column + 1] + 1,
                    costs[column] + 1,
                )
            )
    return costs[-1]
