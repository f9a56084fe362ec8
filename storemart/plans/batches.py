"""Batching of feeds by load time, and watermark tracking for stored tables.

Feeds load at different intervals and any of them may lag, so each has its own watermark.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.dates import timestamp_ntz_literal
from storemart.operators.combine import union_with_label
from storemart.sources.warehouse import Warehouse

_WATERMARK_KEY_TEMPLATE = "resume_at.{}"


class LoadWindow(NamedTuple):
    """A `loaded_at` interval from `start` (inclusive) to `end` (exclusive). A bound of None is unbounded.

    `resume_at` is the feed's watermark once the rows in this window have been applied.
    """

    start: datetime | None
    end: datetime | None
    resume_at: datetime | None = None

    def rows_of(self, feed: DataFrame) -> DataFrame:
        """Return the rows loaded within this window."""
        df = self.rows_so_far(feed)
        return (
            df.filter(F.col("loaded_at") >= timestamp_ntz_literal(self.start))
            if self.start
            else df
        )

    def rows_so_far(self, feed: DataFrame) -> DataFrame:
        """Return all rows loaded before the end of this window."""
        return (
            feed.filter(F.col("loaded_at") < timestamp_ntz_literal(self.end))
            if self.end
            else feed
        )


# Load windows that are applied in one step, keyed by feed name. All share the same `end`.
Batch = Mapping[str, LoadWindow]


def get_watermarks(
    warehouse: Warehouse, table: str, feeds: Iterable[str]
) -> dict[str, datetime | None]:
    """Return the load time from which `table` should resume each feed, or None to start from the beginning."""
    version = warehouse.current(table)
    raw_watermarks = {
        feed: version and version.notes.get(_WATERMARK_KEY_TEMPLATE.format(feed))
        for feed in feeds
    }
    return {
        feed: datetime.fromisoformat(value) if value else None
        for feed, value in raw_watermarks.items()
    }


def is_initial_batch(batch: Batch) -> bool:
    """Return whether the batch reads every feed from the beginning."""
    return not any(window.start for window in batch.values())


def is_stale_batch(batch: Batch, warehouse: Warehouse, table: str) -> bool:
    """Return whether any watermark is past the end of the batch, so that applying it would revert newer data."""
    watermarks = get_watermarks(warehouse, table, batch)
    return any(
        window.end and watermarks[feed] and window.end < watermarks[feed]
        for feed, window in batch.items()
    )


def build_watermark_metadata(
    batch: Batch, warehouse: Warehouse, table: str
) -> dict[str, str]:
    """Build the watermark metadata to publish with a batch. Replaying a batch never moves a watermark back."""
    watermarks = get_watermarks(warehouse, table, batch)
    candidates = {
        feed: [ts for ts in (window.resume_at, watermarks[feed]) if ts]
        for feed, window in batch.items()
    }
    return {
        _WATERMARK_KEY_TEMPLATE.format(feed): max(timestamps).isoformat()
        for feed, timestamps in candidates.items()
        if timestamps
    }


def get_pending_batches(
    warehouse: Warehouse,
    table: str,
    feeds: Mapping[str, DataFrame],
    cutoffs: Sequence[datetime] = (),
) -> list[Batch]:
    """Return the pending batches for `table`: one per cutoff past all watermarks, then one for the remaining rows.

    A feed's latest load may still be in progress, so the next run reprocesses it. Applying rows is idempotent.
    """
    watermarks = get_watermarks(warehouse, table, feeds)
    latest_load_dfs = {
        name: LoadWindow(watermarks[name], None).rows_of(feed).agg(F.max("loaded_at"))
        for name, feed in feeds.items()
    }
    latest_load_times = {
        name: ts
        for name, ts in union_with_label("feed", latest_load_dfs).collect()
        if ts
    }
    pending_cutoffs = [
        cutoff
        for cutoff in cutoffs
        if all(start < cutoff for start in watermarks.values() if start)
    ]
    batches = []
    for end in [
        *sorted(
            cutoff
            for cutoff in pending_cutoffs
            if any(cutoff <= ts for ts in latest_load_times.values())
        ),
        None,
    ]:
        next_watermarks = watermarks | {
            name: min(ts, end or ts) for name, ts in latest_load_times.items()
        }
        batches.append(
            {
                name: LoadWindow(watermarks[name], end, next_watermarks[name])
                for name in feeds
            }
        )
        watermarks = next_watermarks
    return batches
