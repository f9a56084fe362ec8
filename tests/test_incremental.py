"""Test that incremental tables match a full rebuild regardless of batch boundaries, interruptions and replays."""

from datetime import datetime
from itertools import pairwise

import pytest

from storemart import crosscheck
from storemart.models.catalog import Tables
from storemart.models.facts import MOVEMENT_COLUMNS
from storemart.plans import incremental, jobs, restatement
from storemart.plans.batches import (
    LoadWindow,
    get_pending_batches,
    build_watermark_metadata,
    get_watermarks,
)
from tests.shops import make_clean_shop
from tests.support import (
    Stopped,
    assert_matches_sql,
    rows_of,
    source,
    stop_before_publishing,
)

AUGUST = datetime(2026, 8, 1)
SEPTEMBER = datetime(2026, 9, 1)
MONTHLY_LOADS = [
    LoadWindow(start, end, end)
    for start, end in pairwise([None, AUGUST, SEPTEMBER, None])
]
BATCHES = [
    dict.fromkeys(["raw_orders", "raw_order_items"], window) for window in MONTHLY_LOADS
]

# Out-of-order load windows, with one replayed.
OUT_OF_ORDER_LOADS = [MONTHLY_LOADS[index] for index in (1, 2, 0, 1)]


def test_each_feed_resumes_from_its_own_watermark(spark, warehouse):
    july = datetime(2026, 7, 1)
    latest_load = datetime(2026, 9, 5)
    feeds = {
        "fast": source(spark, "raw_orders", {"loaded_at": latest_load}),
        "slow": source(spark, "raw_orders", {"loaded_at": july}),
    }
    cutoffs = [SEPTEMBER, AUGUST, datetime(2027, 1, 1)]
    batches = get_pending_batches(warehouse, "t", feeds, cutoffs)
    assert [batch["fast"] for batch in batches] == [
        *MONTHLY_LOADS[:2],
        LoadWindow(SEPTEMBER, None, latest_load),
    ]
    assert [batch["slow"] for batch in batches] == [
        (None, AUGUST, july),
        (july, SEPTEMBER, july),
        (july, None, july),
    ]
    warehouse.publish(
        warehouse.draft("t", feeds["fast"]),
        **build_watermark_metadata(batches[0], warehouse, "t"),
    )
    assert get_pending_batches(warehouse, "t", feeds, cutoffs) == batches[1:]


@pytest.mark.parametrize(
    ("refresh", "model", "lagging"),
    [
        *[(incremental.merge_orders, "fct_orders", feed) for feed in BATCHES[0]],
        *[
            (restatement.refresh_metrics, "metrics_daily", feed)
            for feed in (*BATCHES[0], "raw_deliveries", "raw_inventory_snapshots")
        ],
    ],
)
def test_lagging_feed_loses_no_rows(spark, warehouse, refresh, model, lagging):
    def make_feed(name: str, caught_up: bool):
        first_row, second_row = make_clean_shop()[name]
        if name != lagging:
            return source(
                spark, name, first_row | {"loaded_at": "2026-06-03"}, second_row
            )
        return source(
            spark,
            name,
            first_row,
            *[second_row | {"loaded_at": "2026-06-02"}] * caught_up,
        )

    refresh(Tables(spark, lambda name: make_feed(name, False)), warehouse)
    complete_tables = Tables(spark, lambda name: make_feed(name, True))
    assert rows_of(refresh(complete_tables, warehouse)) == rows_of(
        complete_tables[model]
    )


def test_interrupted_merge_resumes_with_different_cutoffs_and_replay_is_idempotent(
    spark, messy_dir, warehouse
):
    fact_table = incremental.CURRENT_ORDERS
    with stop_before_publishing(fact_table.name, after=1), pytest.raises(Stopped):
        jobs.merge_fct_orders(spark, messy_dir, warehouse.root)
    assert get_watermarks(warehouse, fact_table.name, BATCHES[0]) == dict.fromkeys(
        BATCHES[0], AUGUST
    )

    merged_df = jobs.merge_fct_orders(
        spark, messy_dir, warehouse.root, cutoffs=[datetime(2026, 9, 20)]
    )
    assert_matches_sql(merged_df, messy_dir, crosscheck.sql("merge_fct_orders"))
    for batch in reversed(BATCHES):
        incremental.merge_order_batch(
            Tables.from_folder(spark, messy_dir), warehouse, batch
        )
    assert rows_of(fact_table.read(warehouse)) == rows_of(merged_df)


def test_merge_handles_item_reassigned_to_late_arriving_order(spark, warehouse):
    july = "2026-07-01"
    august = "2026-08-10"
    september = "2026-09-10"
    order_loads = [("O1", july), ("O2", september), ("O1", september)]
    item = {"order_item_id": "L1", "quantity": 3}
    feeds = {
        "raw_orders": source(
            spark,
            "raw_orders",
            *[{"order_id": order_id, "loaded_at": ts} for order_id, ts in order_loads],
        ),
        "raw_order_items": source(
            spark,
            "raw_order_items",
            item | {"order_id": "O1", "loaded_at": july},
            item | {"order_id": "O2", "loaded_at": august},
        ),
    }
    states = []
    for batch in BATCHES:
        incremental.merge_order_batch(Tables(spark, feeds.get), warehouse, batch)
        states.append(
            dict(
                rows_of(
                    incremental.CURRENT_ORDERS.read(warehouse),
                    "order_id",
                    "total_quantity",
                )
            )
        )
    assert states == [{"O1": 3}, {"O1": 0}, {"O1": 0, "O2": 3}]


def test_stock_merge_handles_duplicate_and_out_of_order_batches(
    spark, messy_dir, warehouse
):
    snapshots_df = Tables.from_folder(spark, messy_dir)["raw_inventory_snapshots"]
    for window in OUT_OF_ORDER_LOADS:
        incremental.merge_stock_batch(warehouse, window.rows_of(snapshots_df))
    merged_df = incremental.STOCK_MOVEMENTS.read(warehouse).select(*MOVEMENT_COLUMNS)
    assert_matches_sql(
        merged_df, messy_dir, crosscheck.sql("incremental_inventory_movements")
    )


def test_late_snapshot_recomputes_next_delta_without_rewriting_older_partitions(
    spark, warehouse
):
    def merge_snapshots(quantities: dict[str, int]) -> None:
        series_key = {"product_id": "P1", "warehouse_id": "W1"}
        rows = [
            series_key | {"snapshot_date": f"2026-{day}", "qty_on_hand": units}
            for day, units in quantities.items()
        ]
        incremental.merge_stock_batch(
            warehouse, source(spark, "raw_inventory_snapshots", *rows)
        )

    merge_snapshots({"01-15": 1, "03-15": 10, "07-15": 100, "09-15": 1000})
    files_before = set(incremental.STOCK_MOVEMENTS.read(warehouse).inputFiles())
    merge_snapshots({"05-15": 50})
    merge_snapshots({})
    stored_df = incremental.STOCK_MOVEMENTS.read(warehouse)
    assert rows_of(stored_df, "qty_on_hand", "qty_change_day") == [
        (1, None),
        (10, 9),
        (50, 40),
        (100, 50),
        (1000, 900),
    ]
    assert len(files_before & set(stored_df.inputFiles())) == 2


def test_metrics_restatement_matches_full_rebuild_and_is_idempotent(
    spark, sample_dir, warehouse
):
    rebuild_sql = crosscheck.sql("metrics_daily")
    assert not jobs.restate_late_metrics(spark, sample_dir, warehouse.root).isEmpty()
    assert_matches_sql(warehouse.read("metrics_daily"), sample_dir, rebuild_sql)
    assert jobs.restate_late_metrics(spark, sample_dir, warehouse.root).isEmpty()
    assert_matches_sql(warehouse.read("metrics_daily"), sample_dir, rebuild_sql)


def test_order_status_history_is_idempotent(spark, messy_dir, warehouse):
    first_run_rows = rows_of(
        jobs.order_status_history(spark, messy_dir, warehouse.root)
    )
    assert (
        rows_of(jobs.order_status_history(spark, messy_dir, warehouse.root))
        == first_run_rows
    )
