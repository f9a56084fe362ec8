"""Restate the stored daily metrics for late-arriving data, and report which past days changed."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.dates import on_days
from storemart.functions.numbers import coalesce_zero
from storemart.models.catalog import Tables
from storemart.models.metrics import DATE_COLUMN_BY_TABLE
from storemart.operators.combine import union_all
from storemart.operators.joins import semi_join_on_keys
from storemart.plans.batches import (
    Batch,
    is_initial_batch,
    is_stale_batch,
    get_pending_batches,
    build_watermark_metadata,
)
from storemart.plans.build import refresh_dependants
from storemart.sources.warehouse import Warehouse

# The source table for reports and the published view.
METRICS_TABLE = "metrics_daily"

HEADLINE_METRICS = (
    "total_orders",
    "net_revenue",
    "total_gross_margin",
    "deliveries_delivered",
    "stockout_products",
)

_ORDER_ITEMS_TABLE = "raw_order_items"


def _get_affected_dates(tables: Tables, batch: Batch) -> list[date | None]:
    batch_dfs = {
        feed: load_range.rows_of(tables[feed]) for feed, load_range in batch.items()
    }
    date_dfs = [
        batch_dfs[feed].select(F.to_date(column).alias("day"))
        for feed, column in DATE_COLUMN_BY_TABLE.items()
    ]
    orders_with_new_lines = semi_join_on_keys(
        tables["raw_orders"], batch_dfs[_ORDER_ITEMS_TABLE], ["order_id"]
    )
    date_dfs.append(orders_with_new_lines.select(F.col("order_date").alias("day")))
    return [row.day for row in union_all(date_dfs).distinct().collect()]


def restate_batch(tables: Tables, warehouse: Warehouse, batch: Batch) -> None:
    """Upsert metrics for the dates a batch affects, recomputed from all rows loaded so far. Other dates are unchanged.

    Rows with a null date are treated as one additional date.
    """
    if is_stale_batch(batch, warehouse, METRICS_TABLE):
        return
    tables_as_of_batch = tables.using(
        {
            feed: load_range.rows_so_far(tables[feed])
            for feed, load_range in batch.items()
        }
    )
    if is_initial_batch(batch):
        metrics_df = tables_as_of_batch[METRICS_TABLE]
    else:
        affected_dates = _get_affected_dates(tables, batch)
        unaffected_df = warehouse.read(METRICS_TABLE).filter(
            ~on_days("metric_date", affected_dates)
        )
        metrics_df = unaffected_df.unionByName(
            tables_as_of_batch.for_days(
                METRICS_TABLE, lambda date_col: on_days(date_col, affected_dates)
            )
        )
    warehouse.publish(
        warehouse.draft(METRICS_TABLE, metrics_df),
        **build_watermark_metadata(batch, warehouse, METRICS_TABLE),
    )


def store_initial_metrics(
    tables: Tables, warehouse: Warehouse, cutoff: datetime
) -> None:
    """Initialize the metrics table from the rows loaded before `cutoff`."""
    restate_batch(
        tables,
        warehouse,
        get_pending_batches(
            warehouse,
            METRICS_TABLE,
            tables.pick([*DATE_COLUMN_BY_TABLE, _ORDER_ITEMS_TABLE]),
            [cutoff],
        )[0],
    )


def refresh_metrics(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Process the rows loaded since the last refresh, and return the published metrics.

    Builds and backfills do not record a watermark, so the first refresh after one recomputes every date.
    """
    for batch in get_pending_batches(
        warehouse,
        METRICS_TABLE,
        tables.pick([*DATE_COLUMN_BY_TABLE, _ORDER_ITEMS_TABLE]),
    ):
        restate_batch(tables, warehouse, batch)
    refresh_dependants(tables, warehouse, METRICS_TABLE)
    return warehouse.read(METRICS_TABLE)


def find_changed_days(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the days on which any headline metric differs between two versions. A missing day counts as zeros."""

    def prefix_metric_columns(metrics_df: DataFrame, prefix: str) -> DataFrame:
        dated_df = metrics_df.dropna(subset=["metric_date"])
        return dated_df.select(
            "metric_date",
            *[F.col(name).alias(f"{prefix}_{name}") for name in HEADLINE_METRICS],
        )

    column_pairs = [(f"old_{name}", f"new_{name}") for name in HEADLINE_METRICS]
    joined_df = prefix_metric_columns(old_df, "old").join(
        prefix_metric_columns(new_df, "new"), "metric_date", "full"
    )
    filled_df = joined_df.select(
        "metric_date",
        *[coalesce_zero(name).alias(name) for pair in column_pairs for name in pair],
    )
    return filled_df.filter(
        F.greatest(
            *[F.col(old_col) != F.col(new_col) for old_col, new_col in column_pairs]
        )
    )
