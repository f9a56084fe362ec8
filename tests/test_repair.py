"""Test splitting exports into accepted and quarantined rows. The invalid rows are synthetic test data."""

from pathlib import Path
from uuid import uuid4

import pytest

from storemart.models.catalog import Tables
from storemart.plans import jobs, repair
from storemart.sources.files import Folder
from storemart.sources.schemas import EXPORTS
from storemart.sources.warehouse import Warehouse
from tests.shops import make_clean_shop
from tests.support import rows_of, count_rows_read, write_sources

COUNT_COLUMNS = ("superseded_rows", "quarantined_rows", "accepted_rows")


def test_repair_reads_feed_once(spark, tmp_path):
    shop = make_clean_shop()
    line = shop["raw_order_items"][0]
    lines = [
        line | {"order_item_id": f"L{n}"} | ({} if n % 100 else {"order_id": "lost"})
        for n in range(5000)
    ]
    tables = Tables.from_folder(
        spark, write_sources(tmp_path / "dirty", shop | {"raw_order_items": lines})
    )
    accepted, quarantine = (
        Warehouse(spark, str(tmp_path / name)) for name in ("accepted", "quarantine")
    )

    rows_read = count_rows_read(
        spark, lambda: repair.repair_sources(tables, accepted, quarantine)
    )
    assert len(lines) <= rows_read < 1.1 * len(lines)
    assert [
        target.read("raw_order_items").count() for target in (accepted, quarantine)
    ] == [4950, 50]


@pytest.mark.parametrize("movable", [True, False])
def test_repair_handles_null_keys_duplicates_and_empty_exports(
    spark, warehouse, tmp_path, monkeypatch, movable
):
    scratch_dir = tmp_path / "shared"
    monkeypatch.setattr(
        "storemart.session.scratch_folder", lambda *_: str(scratch_dir / uuid4().hex)
    )
    if not movable:
        monkeypatch.setattr(Folder, "move_to", lambda *_: False)
    shop = make_clean_shop()
    snapshot = shop["raw_inventory_snapshots"][0] | {"qty_on_hand": 1}
    shop["raw_inventory_snapshots"] = [
        *[snapshot] * 2,
        snapshot | {"qty_on_hand": 2, "loaded_at": "2026-12-01"},
        *[snapshot | {"qty_on_hand": 3, "warehouse_id": None}] * 2,
        snapshot | {"qty_on_hand": 4, "snapshot_date": None},
        snapshot | {"qty_on_hand": 5, "product_id": ""},
    ]
    shop["raw_payments"], shop["raw_deliveries"] = [{"payment_id": "Y1"}], []
    summary_df = jobs.repair_and_build_marts(
        spark, write_sources(tmp_path / "dirty", shop), warehouse.root
    )

    counts = {
        table: row_counts
        for table, *row_counts in rows_of(summary_df, "table_name", *COUNT_COLUMNS)
    }
    assert counts["raw_inventory_snapshots"] == [2, 4, 1]
    assert counts["raw_payments"] == [0, 1, 0] and counts["raw_deliveries"] == [0, 0, 0]
    accepted, quarantine = (
        Warehouse(spark, f"{warehouse.root}/{name}")
        for name in ("accepted", "quarantine")
    )
    assert rows_of(accepted.read("raw_inventory_snapshots"), "qty_on_hand") == [(2,)]
    reasons = rows_of(
        quarantine.read("raw_inventory_snapshots"), "qty_on_hand", "reason"
    )
    assert reasons == [
        (3, "missing_key"),
        (3, "missing_key"),
        (4, "missing_key"),
        (5, "unknown_product_id"),
    ]
    for table, schema in EXPORTS.items():
        accepted_df = accepted.read(table)
        quarantined_df = quarantine.read(table)
        assert accepted_df.schema == schema and quarantined_df.columns == [
            *schema.names,
            "reason",
        ]
        assert [quarantined_df.count(), accepted_df.count()] == counts[table][1:]
        assert not accepted.unused_folders(table) and not quarantine.unused_folders(
            table
        )
    assert not list(scratch_dir.iterdir())


def test_folder_move_requires_existing_source_and_new_destination(spark, tmp_path):
    for name in ("copy", "taken"):
        Folder(spark, str(tmp_path / name)).create_text("rows", name)
    source_folder = Folder(spark, str(tmp_path / "copy"))
    assert not source_folder.move_to(str(tmp_path / "taken"))
    assert source_folder.move_to((tmp_path / "table/write").as_uri())
    assert not source_folder.move_to(str(tmp_path / "again"))
    contents_by_path = {
        path.relative_to(tmp_path): path.read_text() for path in tmp_path.rglob("rows")
    }
    assert contents_by_path == {
        Path("table/write/rows"): "copy",
        Path("taken/rows"): "taken",
    }
