"""Test appending loads to the raw layer and expiring old partitions."""

from datetime import date
from pathlib import Path

import pytest

from storemart.plans.retention import append_and_expire
from storemart.sources.warehouse import Warehouse
from tests.support import Stopped, rows_of, source, stop_before_publishing

FEED = "raw_payments"


def run(warehouse, day, *load_times):
    """Run the job on the given day in June with five-day retention. Return appended, expired and stored row counts."""
    feed_df = source(
        warehouse.spark,
        FEED,
        *[
            {"payment_id": "same", "loaded_at": f"2026-06-{load_time}"}
            for load_time in load_times
        ],
    )
    return append_and_expire(
        {FEED: feed_df}, warehouse, date(2026, 6, day), keep_days=5
    )[0][2:5]


def list_partition_days(warehouse):
    return sorted(
        path.name[-2:] for path in Path(warehouse.root).glob("**/load_date=*")
    )


def test_appends_exactly_once_despite_partial_load_lagging_feed_interruption_and_rerun(
    warehouse,
):
    load_times = ["01T10:00", "03T10:00", "04T09:00", "04T10:00"]
    assert run(warehouse, 6, *load_times) == (4, 0, 4)
    unchanged_folders = warehouse.current(FEED).folders_of([date(2026, 6, 3)])

    load_times += ["04T10:00", "04T11:00", "05T10:00"]
    with stop_before_publishing(FEED), pytest.raises(Stopped):
        run(warehouse, 7, *load_times)
    assert run(warehouse, 7, *load_times) == (3, 1, 6)
    version = warehouse.current(FEED)
    assert run(warehouse, 7, *load_times) == run(warehouse, 6, *load_times) == (0, 0, 6)
    assert warehouse.current(FEED) == version and set(unchanged_folders) < set(
        version.folders
    )
    assert [
        f"{row[0]:%dT%H:%M}" for row in rows_of(warehouse.read(FEED), "loaded_at")
    ] == load_times[1:]
    assert list_partition_days(warehouse) == ["03", "04", "05"]


def test_expired_folders_from_earlier_run_are_listed_as_unused_not_deleted(
    spark, warehouse
):
    warehouse.replace(
        FEED,
        source(spark, FEED, {"loaded_at": "2026-06-01"}, {"loaded_at": "2026-06-08"}),
    )
    assert run(warehouse, 6, "08T12:00") == (1, 0, 3)
    reopened = Warehouse(spark, warehouse.root)
    assert run(reopened, 9) == (0, 1, 2)
    assert "01" in list_partition_days(reopened)
    assert len(reopened.unused_folders(FEED)) == 1
