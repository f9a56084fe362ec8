"""Incremental batch upserts for the order fact and the stock movements table.

Both tables hold only the latest row per key, and match a full rebuild from the latest rows regardless of how
the feeds are split into batches.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemart.functions.dates import date_literal
from storemart.models.catalog import Tables
from storemart.models.facts import MOVEMENT_COLUMNS, order_totals, with_stock_change
from storemart.operators.dedupe import first_per_group, get_latest_records
from storemart.operators.joins import semi_join_on_keys
from storemart.plans.batches import (
    Batch,
    is_initial_batch,
    is_stale_batch,
    get_pending_batches,
    build_watermark_metadata,
)
from storemart.session import materialize, temporary_copies
from storemart.sources.keyed import KeyedTable
from storemart.sources.schemas import SNAPSHOT_KEY, STOCK_SERIES_KEY
from storemart.sources.warehouse import Warehouse

CURRENT_ORDERS = KeyedTable("fct_orders_current", ["order_id"], dated_by="order_date")
STOCK_MOVEMENTS = KeyedTable(
    "inventory_movements", SNAPSHOT_KEY, dated_by="snapshot_date"
)

_ORDERS = "raw_orders"
_LINES = "raw_order_items"
_SNAPSHOTS = "raw_inventory_snapshots"


def _filter_to_affected_orders(
    orders: DataFrame, lines: DataFrame, batch: Batch
) -> tuple[DataFrame, DataFrame]:
    """Filter both feeds to the rows needed to recompute the orders affected by a batch.

    A line can be resent under a different order, which also affects its previous order. Every version of each
    line is therefore needed to determine an order's current lines.
    """
    line_key = ["order_item_id"]
    batch_orders = batch[_ORDERS].rows_of(orders)
    line_versions = semi_join_on_keys(lines, batch[_LINES].rows_of(lines), line_key)
    affected_order_ids = materialize(
        batch_orders.select("order_id")
        .union(line_versions.select("order_id"))
        .distinct()
    )
    affected_line_ids = materialize(
        semi_join_on_keys(lines, affected_order_ids, ["order_id"]).select(line_key)
    )
    return semi_join_on_keys(
        orders, affected_order_ids, ["order_id"]
    ), semi_join_on_keys(lines, affected_line_ids, line_key)


def merge_order_batch(tables: Tables, warehouse: Warehouse, batch: Batch) -> None:
    """Upsert the orders that a batch adds or changes, or whose lines it adds, changes or reassigns.

    Earlier rows are read from the feeds, so the lines need no separate copy. The watermark is committed
    together with the rows, and a batch behind the table's watermark is skipped.
    """
    if is_stale_batch(batch, warehouse, CURRENT_ORDERS.name):
        return
    orders, lines = (
        batch[feed].rows_so_far(tables[feed]) for feed in (_ORDERS, _LINES)
    )
    with temporary_copies(warehouse.spark):
        if not is_initial_batch(batch):
            orders, lines = _filter_to_affected_orders(orders, lines, batch)
        order_headers = get_latest_records(orders, "order_id").drop("loaded_at")
        updates_df = order_totals(
            order_headers,
            get_latest_records(lines, "order_item_id"),
            unique_orders=True,
        )
        CURRENT_ORDERS.upsert(
            warehouse,
            materialize(updates_df),
            **build_watermark_metadata(batch, warehouse, CURRENT_ORDERS.name)
        )


def merge_orders(
    tables: Tables, warehouse: Warehouse, cutoffs: Sequence[datetime] = ()
) -> DataFrame:
    """Merge the orders and lines loaded since the last run, and return the current order fact."""
    for batch in get_pending_batches(
        warehouse, CURRENT_ORDERS.name, tables.pick([_ORDERS, _LINES]), cutoffs
    ):
        merge_order_batch(tables, warehouse, batch)
    return CURRENT_ORDERS.read(warehouse)


def merge_stock_batch(warehouse: Warehouse, snapshots: DataFrame, **notes: str) -> None:
    """Upsert a batch of snapshots, and update the stored rows adjacent to late-arriving or corrected ones.

    Each stored row holds the next snapshot date in its series, so a simple filter finds the rows that a batch
    can affect and older history is never shuffled.
    """
    incoming_df = snapshots.dropna(subset=list(SNAPSHOT_KEY))
    min_batch_date = date_literal(incoming_df.agg(F.min("snapshot_date")).first()[0])
    candidates_df = incoming_df.withColumns(
        {
            "prev_qty_on_hand": F.lit(None).cast("long"),
            "next_snapshot_date": F.lit(None).cast("date"),
            "is_new": F.lit(True),
        }
    )
    stored_prev_qty = F.col("prev_qty_on_hand")
    stored_next_date = F.col("next_snapshot_date")
    if warehouse.exists(STOCK_MOVEMENTS.name):
        existing_df = STOCK_MOVEMENTS.read(warehouse).filter(
            stored_next_date.isNull() | (stored_next_date >= min_batch_date)
        )
        candidates_df = candidates_df.unionByName(
            existing_df.withColumn("is_new", F.lit(False)).select(candidates_df.columns)
        )

    series_window = Window.partitionBy(*STOCK_SERIES_KEY).orderBy("snapshot_date")
    # A row dated before the batch is included only as a predecessor. Its own predecessor was not read and is unchanged.
    prev_qty = F.when(
        F.col("snapshot_date") >= min_batch_date,
        F.lag("qty_on_hand").over(series_window),
    ).otherwise(stored_prev_qty)
    next_date = F.lead("snapshot_date").over(series_window)
    is_changed = (
        F.col("is_new")
        | ~prev_qty.eqNullSafe(stored_prev_qty)
        | ~next_date.eqNullSafe(stored_next_date)
    )
    recomputed_df = first_per_group(
        candidates_df, SNAPSHOT_KEY, [F.desc("loaded_at"), "is_new"]
    ).withColumns(
        {
            "changed": is_changed,
            "prev_qty_on_hand": prev_qty,
            "next_snapshot_date": next_date,
        }
    )
    updates_df = with_stock_change(
        recomputed_df.filter("changed").drop("changed", "is_new")
    )
    STOCK_MOVEMENTS.upsert(warehouse, materialize(updates_df), **notes)


def merge_stock(
    tables: Tables, warehouse: Warehouse, cutoffs: Sequence[datetime] = ()
) -> DataFrame:
    """Merge the snapshots loaded since the last run, and return the current stock movements."""
    for batch in get_pending_batches(
        warehouse, STOCK_MOVEMENTS.name, tables.pick([_SNAPSHOTS]), cutoffs
    ):
        snapshots = batch[_SNAPSHOTS].rows_of(tables[_SNAPSHOTS])
        with temporary_copies(warehouse.spark):
            merge_stock_batch(
                warehouse,
                snapshots,
                **build_watermark_metadata(batch, warehouse, STOCK_MOVEMENTS.name)
            )
    return STOCK_MOVEMENTS.read(warehouse).select(*MOVEMENT_COLUMNS)
