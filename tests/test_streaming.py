"""Test that streaming output converges to the batch result regardless of arrival order or interruptions."""

import random
from pathlib import Path

import pytest

from storemart import crosscheck
from storemart.sources.parquet import stream_feed
from storemart.streaming import deliveries
from tests.shops import make_messy_shop
from tests.support import assert_matches_sql, rows_of, write_source

NUM_ARRIVALS = 3


def write_feed_file(
    data_dir: Path, feed: str, file_index: int, rows: list[dict] | None = None
) -> None:
    """Write a Parquet part file for a feed, using the given rows or one slice of the shuffled messy dataset."""
    if rows is None:
        all_rows = make_messy_shop()[feed]
        rows = random.Random(feed).sample(all_rows, len(all_rows))[
            file_index::NUM_ARRIVALS
        ]
    write_source(
        data_dir / f"{feed}.parquet" / f"part-{file_index}.parquet", feed, rows
    )


def test_running_stream_processes_backlog_in_bounded_micro_batches(
    spark, warehouse, tmp_path
):
    for file_index in range(NUM_ARRIVALS):
        write_feed_file(tmp_path, "raw_deliveries", file_index)
    stream_df = stream_feed(spark, str(tmp_path), "raw_deliveries", max_bytes=1)
    query = deliveries.start_current_deliveries_stream(
        stream_df, warehouse, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert (
        sum(progress.numInputRows > 0 for progress in query.recentProgress)
        == NUM_ARRIVALS
    )
    current_df = deliveries.CURRENT_DELIVERIES.read(warehouse)
    assert_matches_sql(current_df, str(tmp_path), crosscheck.sql("latest_deliveries"))
