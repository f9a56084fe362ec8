"""Clean raw exports: keep the latest row per key, and quarantine invalid rows and the rows that reference them."""

import operator
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.models.catalog import Tables
from storemart.operators.combine import count_table_rows
from storemart.operators.dedupe import get_latest_records
from storemart.operators.joins import skew_aware_join
from storemart.plans.build import CONTROL_COLUMNS, mart_summary
from storemart.quality import rules
from storemart.session import (
    run_concurrently,
    materialize,
    settings,
    create_local_df,
    temporary_copies,
)
from storemart.sources.files import Folder
from storemart.sources.schemas import (
    EXPORTS,
    FEEDS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    SOURCES,
    STOCK_QUANTITIES,
    TAB_COLUMNS,
    TABS,
)
from storemart.sources.sheets import SHEET_ROW_COL
from storemart.sources.warehouse import Warehouse

# Parent order columns required by the business rules.
_ORDER_DETAILS = ("order_timestamp", "net_revenue")

# Each task writes one file of valid rows and one of invalid rows. Spark sorts only if a task reaches this many open files.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def _get_violation_rule(table: str) -> tuple[Column, str] | None:
    return {
        "raw_payments": (rules.is_overpayment(), "overpayment"),
        "raw_deliveries": (rules.has_invalid_delivery_times(), "impossible_times"),
        "raw_inventory_snapshots": (
            rules.any_negative(*STOCK_QUANTITIES),
            "negative_quantity",
        ),
        "raw_supplier_orders": (rules.is_over_received(), "over_receipt"),
    }.get(table)


def _get_parent_tables(table: str) -> dict[str, str]:
    return {column: parent for child, column, parent in FOREIGN_KEYS if child == table}


def _iter_dependency_layers() -> Iterator[list[str]]:
    pending = list(SOURCES)
    while pending:
        layer = [
            table
            for table in pending
            if not set(_get_parent_tables(table).values()) & set(pending)
        ]
        pending = [table for table in pending if table not in layer]
        yield layer


def add_quarantine_reason(df: DataFrame, table: str, accepted: Warehouse) -> DataFrame:
    """Drop an export's superseded rows and add a `reason` column: the first failed validation, or null if valid."""
    # Plain null checks are pushed down to the scan, which can then skip row groups with no null keys.
    has_null_key = reduce(
        operator.or_, [F.col(name).isNull() for name in PRIMARY_KEYS[table]]
    )
    current_df = (
        get_latest_records(df, *PRIMARY_KEYS[table]).unionByName(
            df.filter(has_null_key)
        )
        if table in FEEDS
        else df
    )
    reason = F.when(has_null_key, "missing_key")
    for column, parent in _get_parent_tables(table).items():
        detail_columns = _ORDER_DETAILS if parent == "raw_orders" else ()
        parent_df = accepted.read(parent).select(
            column, F.lit(True).alias(f"known_{column}"), *detail_columns
        )
        current_df = skew_aware_join(current_df, parent_df, column, "left")
        reason = reason.when(F.col(column).isNull(), f"missing_{column}")
        reason = reason.when(F.col(f"known_{column}").isNull(), f"unknown_{column}")
    if rule := _get_violation_rule(table):
        reason = reason.when(*rule)
    return current_df.select(*df.columns, reason.alias("reason"))


def _split_and_write(
    df: DataFrame, table: str, accepted: Warehouse, quarantine: Warehouse
) -> None:
    """Write an export partitioned by validity in one pass, then move each partition's files to its warehouse."""
    spark = df.sparkSession
    is_invalid = F.col("faulty")
    flagged_df = add_quarantine_reason(df, table, accepted).withColumn(
        "faulty", F.col("reason").isNotNull()
    )
    with temporary_copies(spark) as temp_paths:
        materialized_df = materialize(flagged_df, partition_by="faulty")
        invalid_dir, valid_dir = (
            Folder(spark, f"{temp_paths[-1]}/faulty={value}")
            for value in ("true", "false")
        )
        quarantine.adopt(
            table, materialized_df.filter(is_invalid).drop("faulty"), invalid_dir
        )
        accepted.adopt(
            table,
            materialized_df.filter(~is_invalid).drop("faulty", "reason"),
            valid_dir,
        )


def repair_sources(tables: Tables, accepted: Warehouse, quarantine: Warehouse) -> None:
    """Write valid export rows and the unfiltered sheet tabs to `accepted`, and invalid rows to `quarantine`.

    Foreign keys are checked against accepted parent rows only, so quarantining an order cascades to its lines,
    payments and deliveries.
    """

    def repair_table(table: str) -> None:
        if table in TABS:
            accepted.replace(
                table,
                tables[table].select(
                    F.col("row_no").alias(SHEET_ROW_COL), *TAB_COLUMNS[table]
                ),
            )
        else:
            _split_and_write(tables[table], table, accepted, quarantine)

    with settings(tables.spark, _CONCURRENT_WRITER_CONF):
        for layer in _iter_dependency_layers():
            list(run_concurrently(tables.spark, repair_table, layer))


def repair_summary(
    tables: Tables, accepted: Warehouse, quarantine: Warehouse, marts: Tables
) -> DataFrame:
    """Return each export's superseded, quarantined and accepted row counts, and its fact's control total, if any."""
    readers = (tables.__getitem__, quarantine.read, accepted.read)
    source_counts, invalid_counts, valid_counts = run_concurrently(
        tables.spark,
        lambda read: count_table_rows({t: read(t) for t in EXPORTS}),
        readers,
    )
    rows = [
        (
            t,
            t.replace("raw_", "fct_"),
            source_counts[t] - invalid_counts[t] - valid_counts[t],
            invalid_counts[t],
            valid_counts[t],
        )
        for t in EXPORTS
    ]
    schema = "table_name string, mart string, superseded_rows bigint, quarantined_rows bigint, accepted_rows bigint"
    totals_df = mart_summary(
        marts.pick(row[1] for row in rows if row[1] in CONTROL_COLUMNS)
    )
    return (
        create_local_df(tables.spark, rows, schema)
        .join(totals_df, "mart", "left")
        .drop("mart", "row_count")
    )
