"""Job entry points, each run against a directory of raw sources.

A job writes its tables under `warehouse_dir`, or to a new directory inside `spark.checkpoint.dir` if none is
given, and returns a result table or report. Every job is safe to restart after an interruption.
"""

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.defaults import AS_OF, DASHBOARD_PERIODS, MONTH_CLOSES
from storemart.models.catalog import MARTS, STAGING, Tables
from storemart.models.staging import get_staging_model_name
from storemart.operators.combine import count_table_rows
from storemart.plans import (
    build,
    catalogue,
    gates,
    history,
    incremental,
    quarantine,
    repair,
    restatement,
    retention,
)
from storemart.plans.backfill import backfill
from storemart.plans.daily import DailyRun
from storemart.quality.checks import AcceptedValues
from storemart.reports import dashboards
from storemart.session import run_concurrently, create_local_df
from storemart.sources.exports import column_types, control_totals, load_exports
from storemart.sources.parquet import read_raw_source
from storemart.sources.schemas import EXPORTS, FEEDS, LOAD_DATE, SOURCES, validate_casts
from storemart.sources.sheets import load_sheets, unpivot_stored_tabs
from storemart.sources.warehouse import Warehouse

# Maps each dimension built from the operations sheet to its source tab.
OPS_DIMENSIONS = {
    "dim_delivery_zones": "ops_zone_master",
    "dim_drivers": "ops_driver_roster",
    "dim_vehicles": "ops_vehicle_log",
}


def load_raw_csv(
    spark: SparkSession,
    csv_dir: str,
    warehouse_dir: str | None = None,
    by_date: bool = False,
) -> DataFrame:
    """Overwrite the nine raw tables from their CSV exports, and return control totals for each stored column."""
    warehouse = Warehouse(spark, warehouse_dir)
    loaded_tables = load_exports(warehouse, csv_dir, by_date=by_date)
    return control_totals(
        {table: warehouse.read(table).drop(LOAD_DATE) for table in loaded_tables}
    )


def infer_csv_types(
    spark: SparkSession, csv_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw tables from CSV exports using schema inference, and return each column's inferred type."""
    warehouse = Warehouse(spark, warehouse_dir)
    return column_types(warehouse, load_exports(warehouse, csv_dir, detect=True))


def load_ops_sheets(
    spark: SparkSession, sheets_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the three string-typed raw tables from the sheet tabs, and return one row per stored cell."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_sheets(warehouse, sheets_dir)
    return unpivot_stored_tabs(warehouse)


def append_and_expire_raw(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    cutoffs: Sequence[datetime] = MONTH_CLOSES,
    keep_days: int = retention.RETENTION_DAYS,
) -> DataFrame:
    """Append new feed loads to the stored raw tables, expire old loads, and return a report per run and feed.

    Runs once for each cutoff before `as_of` with the rows loaded by then, and once more with the remaining rows.
    """
    feeds = Tables.from_folder(spark, data_dir).pick(FEEDS)
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse.root == data_dir.rstrip("/"):
        raise ValueError(
            "The feeds must land outside the warehouse that they are appended to."
        )
    runs = [
        *[(cutoff.date(), cutoff) for cutoff in sorted(cutoffs) if cutoff < as_of],
        (as_of.date(), None),
    ]
    rows = [
        row
        for run_date, until in runs
        for row in retention.append_and_expire(
            feeds, warehouse, run_date, keep_days, until
        )
    ]
    return create_local_df(spark, rows, retention.REPORT_SCHEMA)


def build_staging_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and clean the twelve sources, register them and their staging models as views, and return row counts."""
    list(
        run_concurrently(
            spark,
            lambda table: validate_casts(
                read_raw_source(spark, data_dir, table), table
            ),
            EXPORTS,
        )
    )
    tables = Tables.from_folder(spark, data_dir)
    tables.register([*SOURCES, *STAGING])
    return build.staging_summary(tables)


def build_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    marts: Collection[str] = tuple(MARTS),
    by_date: bool = False,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the given marts (default: all) without checks, and return each one's row count and control total."""
    tables = Tables.from_folder(spark, data_dir, as_of)
    warehouse = Warehouse(spark, warehouse_dir)
    refreshed_tables = build.refresh_marts(tables, warehouse, marts, by_date)
    return build.mart_summary(refreshed_tables.pick(marts))


def repair_and_build_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    by_date: bool = False,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Deduplicate and validate the exports, build all marts from the valid rows, and return row counts per export.

    Valid rows and the sheet tabs are written under `accepted`, which other jobs can use as their `data_dir`.
    Invalid rows are written under `quarantine` with their rejection reasons.
    """
    tables = Tables.from_folder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    accepted_warehouse, quarantine_warehouse = (
        Warehouse(spark, f"{warehouse.root}/{name}")
        for name in ("accepted", "quarantine")
    )
    repair.repair_sources(tables, accepted_warehouse, quarantine_warehouse)
    marts = build.refresh_marts(
        Tables.from_folder(spark, accepted_warehouse.root, as_of),
        warehouse,
        by_date=by_date,
    )
    return repair.repair_summary(
        tables, accepted_warehouse, quarantine_warehouse, marts
    )


def rebuild_from_files(
    spark: SparkSession,
    csv_dir: str,
    sheets_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    by_date: bool = False,
) -> DataFrame:
    """Load the CSV exports and sheet tabs, rebuild every mart from them and return the published daily metrics.

    If a load fails, nothing is built.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_exports(warehouse, csv_dir, by_date=by_date)
    load_sheets(warehouse, sheets_dir)
    tables = Tables.from_folder(spark, warehouse.root, as_of).using_stored_tabs(
        warehouse
    )
    return build.refresh_marts(tables, warehouse, by_date=by_date)[
        "published_daily_metrics"
    ]


def write_partitioned_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the order, line and delivery facts partitioned by date, and return row and order counts per partition."""
    tables = Tables.from_folder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    refreshed_tables = build.refresh_marts(
        tables, warehouse, build.DATE_PARTITION_SPECS, by_date=True
    )
    return build.partition_summary(refreshed_tables.pick(build.DATE_PARTITION_SPECS))


def gated_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    marts: Collection[str] | None = None,
    by_date: bool = False,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build the marts with quality checks, and report which were published, failed or were skipped."""
    tables = Tables.from_folder(spark, data_dir, as_of)
    warehouse = Warehouse(spark, warehouse_dir)
    outcomes = gates.build_with_checks(tables, warehouse, marts, by_date).outcomes()
    return create_local_df(
        spark,
        outcomes,
        "mart string, status string, failed_staging_checks bigint, row_count bigint",
    )


def refresh_ops_dimensions(
    spark: SparkSession, sheets_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the operations sheet, and publish each of its three dimensions that passes its checks."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_sheets(warehouse, sheets_dir)
    tables = Tables.from_folder(spark, warehouse.root).using_stored_tabs(warehouse)
    report = gates.build_with_checks(tables, warehouse, OPS_DIMENSIONS)

    row_counts = count_table_rows(
        tables.pick([*OPS_DIMENSIONS, *OPS_DIMENSIONS.values()])
    )
    rejected_counts = {
        result.model: result.failures
        for result in report.results
        if result.check_name == AcceptedValues.name
    }
    rows = [
        (
            dimension,
            row_counts[tab],
            row_counts[dimension],
            rejected_counts[get_staging_model_name(tab)],
            dimension in report.published_rows,
        )
        for dimension, tab in OPS_DIMENSIONS.items()
    ]
    schema = "dimension string, sheet_rows bigint, dimension_rows bigint, rejected_values bigint, published boolean"
    return create_local_df(spark, rows, schema)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    sheets_dir: str | None = None,
    by_date: bool = False,
    resume: bool = True,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load the sheet, run the gated build and scan the raw layer, and return the status of each stage."""
    tables = Tables.from_folder(spark, data_dir, as_of)
    job = DailyRun(
        tables, sheets_dir or data_dir, Warehouse(spark, warehouse_dir), by_date
    )
    job.run(resume)
    return (
        job.log()
        .select("stage_no", "stage", "status", "good_count", "bad_count")
        .orderBy("stage_no")
    )


def backfill_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    start: date,
    end: date,
    fact: str = "fct_orders",
    dependants: bool = True,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Backfill a stored fact over an inclusive date range, refresh its stored downstream marts, and return the fact."""
    tables = Tables.from_folder(spark, data_dir, as_of)
    warehouse = Warehouse(spark, warehouse_dir)
    fact_df = backfill(tables, warehouse, fact, start, end)
    if dependants:
        build.refresh_dependants(tables, warehouse, fact)
    return fact_df


def merge_fct_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime] = MONTH_CLOSES,
) -> DataFrame:
    """Upsert new and changed orders and lines, batch by batch, and return one current row per order."""
    return incremental.merge_orders(
        Tables.from_folder(spark, data_dir), Warehouse(spark, warehouse_dir), cutoffs
    )


def incremental_inventory_movements(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoffs: Sequence[datetime] = MONTH_CLOSES,
) -> DataFrame:
    """Upsert new, late-arriving and corrected snapshots, batch by batch, and return the stock movements."""
    return incremental.merge_stock(
        Tables.from_folder(spark, data_dir), Warehouse(spark, warehouse_dir), cutoffs
    )


def restate_late_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    close: datetime = MONTH_CLOSES[-1],
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Refresh the published daily metrics, and return the days before `close` whose headline metrics changed.

    If the metrics table does not exist yet, it is first initialized as of `close`.
    """
    tables = Tables.from_folder(spark, data_dir, as_of)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.exists(restatement.METRICS_TABLE):
        restatement.store_initial_metrics(tables, warehouse, close)
    old_df = warehouse.read(restatement.METRICS_TABLE)
    new_df = restatement.refresh_metrics(tables, warehouse)
    return restatement.find_changed_days(old_df, new_df).filter(
        F.col("metric_date") < close.date()
    )


def order_status_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the order status history, with one row per order and status validity period."""
    history_df = history.build_status_history(
        Tables.from_folder(spark, data_dir)["raw_orders"]
    )
    return Warehouse(spark, warehouse_dir).replace(history.STATUS_HISTORY, history_df)


def quarantine_order_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write accepted and quarantined order lines to separate tables, and return every feed row with its `verdict`."""
    tables = Tables.from_folder(spark, data_dir)
    classified_df = quarantine.quarantine_lines(
        Warehouse(spark, warehouse_dir),
        tables["raw_order_items"],
        tables["raw_orders"],
        tables["raw_products"],
    )
    return classified_df.select(
        "order_item_id", "order_id", "product_id", "loaded_at", "verdict"
    )


def serve_dashboard_periods(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
    periods: Sequence[int] = DASHBOARD_PERIODS,
) -> DataFrame:
    """Return the KPIs of three dashboards for each period, computed only from the stored daily metrics.

    The metrics table is built first if it is missing. Each period's daily rows are registered as the
    `dashboard_charts` temp view.
    """
    warehouse = _ensure_marts(spark, data_dir, warehouse_dir, ["metrics_daily"], as_of)
    metrics_df = warehouse.read("metrics_daily")
    dashboards.period_charts(metrics_df, as_of, periods).createOrReplaceTempView(
        "dashboard_charts"
    )
    return dashboards.period_kpis(metrics_df, as_of, periods)


def build_data_catalogue(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build any missing marts, then publish a data catalogue describing every mart column."""
    return catalogue.publish_catalogue(
        _ensure_marts(spark, data_dir, warehouse_dir, MARTS, as_of)
    )


def _ensure_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    marts: Collection[str],
    as_of: datetime,
) -> Warehouse:
    """Return a warehouse containing `marts`, building any that are missing.

    If `warehouse_dir` is not given and `data_dir` already contains all of them, `data_dir` is used.
    """
    if warehouse_dir is None and len(
        Warehouse(spark, data_dir).published(marts)
    ) == len(marts):
        warehouse_dir = data_dir
    warehouse = Warehouse(spark, warehouse_dir)
    if missing_marts := [mart for mart in marts if not warehouse.exists(mart)]:
        build.refresh_marts(
            Tables.from_folder(spark, data_dir, as_of), warehouse, missing_marts
        )
    return warehouse
