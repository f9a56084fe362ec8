"""Raw layer ingestion and retention: incrementally append each feed by load date and expire old partitions."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.dates import timestamp_ntz_literal
from storemart.plans.batches import LoadWindow
from storemart.session import run_concurrently
from storemart.sources.exports import stage_by_load_date
from storemart.sources.warehouse import TableVersion, Warehouse

log = logging.getLogger(__name__)

RETENTION_DAYS = 90
REPORT_SCHEMA = (
    "run_date date, table_name string, appended_rows bigint, expired_rows bigint, stored_rows bigint, "
    "first_load_date date, last_load_date date"
)


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


def _get_latest_load_stats(df: DataFrame) -> tuple[int, dict[str, str]]:
    """Return the total row count and metadata with the latest load's timestamp and row count."""
    load_counts = df.groupBy("loaded_at").count()
    total_count, latest_loaded_at, latest_count = load_counts.agg(
        F.sum("count"), F.max("loaded_at"), F.max_by("count", "loaded_at")
    ).first()
    return total_count or 0, (
        {
            "newest_load": latest_loaded_at.isoformat(),
            "newest_load_rows": str(latest_count),
        }
        if latest_loaded_at
        else {}
    )


def _prepare_stored_version(
    warehouse: Warehouse, table_name: str
) -> TableVersion | None:
    """Return a feed's current version. After a full load, partition it by load date if needed and add load stats."""
    version = warehouse.current(table_name)
    if version is None or "rows" in version.notes:
        return version
    if not version.partition_by:
        version = stage_by_load_date(warehouse, table_name, warehouse.open(version))
    row_count, load_stats = _get_latest_load_stats(warehouse.open(version))
    return replace(version, notes=load_stats | {"rows": str(row_count)})


def _append_and_expire_feed(
    warehouse: Warehouse,
    table_name: str,
    feed_df: DataFrame,
    cutoff_date: date,
    until: datetime | None,
) -> tuple:
    """Append and expire rows in one commit. Return the appended, expired and stored row counts and the date range."""
    previous_version = _prepare_stored_version(warehouse, table_name)
    metadata, folders = (
        (previous_version.notes, previous_version.folders)
        if previous_version
        else ({}, [])
    )
    cutoff_date = max(
        cutoff_date, date.fromisoformat(metadata.get("horizon", date.min.isoformat()))
    )
    watermark = (
        datetime.fromisoformat(metadata["newest_load"])
        if "newest_load" in metadata
        else None
    )
    incoming_df = LoadWindow(watermark, until).rows_of(feed_df)
    already_ingested_count = int(metadata.get("newest_load_rows", 0))
    is_at_watermark = (
        F.col("loaded_at") == timestamp_ntz_literal(watermark)
        if watermark
        else F.lit(False)
    )
    # The latest stored load may have been incomplete. If its row count has grown since, re-ingest it in full.
    if (
        watermark
        and incoming_df.filter(is_at_watermark).count() <= already_ingested_count
    ):
        incoming_df = incoming_df.filter(~is_at_watermark)
        is_at_watermark = F.lit(False)
        already_ingested_count = 0
    incoming_count, load_stats = _get_latest_load_stats(incoming_df)

    rewritten_folders = []
    if (
        watermark
        and not incoming_df.filter(F.to_date("loaded_at") == watermark.date()).isEmpty()
    ):
        rewritten_folders = previous_version.folders_of([watermark.date()])
        incoming_df = incoming_df.unionByName(
            warehouse.open(previous_version, [watermark.date()])
            .filter(~is_at_watermark)
            .select(feed_df.columns)
        )
    staged_version = stage_by_load_date(
        warehouse,
        table_name,
        incoming_df.filter(F.col("loaded_at") >= timestamp_ntz_literal(cutoff_date)),
    )
    retained_folders = [
        folder
        for folder in folders
        if _parse_partition_date(folder) >= cutoff_date
        and folder not in rewritten_folders
    ]
    dropped_count = (
        warehouse.open(
            replace(
                previous_version,
                folders=[f for f in folders if f not in retained_folders],
            )
        ).count()
        if previous_version
        else 0
    )

    previous_count = int(metadata.get("rows", 0))
    appended_count = incoming_count - already_ingested_count
    stored_count = (
        previous_count - dropped_count + warehouse.open(staged_version).count()
    )
    metadata = (
        metadata
        | load_stats
        | {"rows": str(stored_count), "horizon": cutoff_date.isoformat()}
    )
    new_version = replace(
        staged_version,
        folders=retained_folders + staged_version.folders,
        notes=metadata,
    )
    if new_version != warehouse.current(table_name):
        warehouse.publish(new_version)
    if orphaned_folders := warehouse.free_own_folders(table_name):
        log.warning(
            "%s no longer uses these folders of earlier runs; they can be removed: %s",
            table_name,
            orphaned_folders,
        )
    load_dates = [_parse_partition_date(folder) for folder in new_version.folders]
    return (
        appended_count,
        previous_count + appended_count - stored_count,
        stored_count,
        min(load_dates, default=None),
        max(load_dates, default=None),
    )


def append_and_expire(
    feeds: Mapping[str, DataFrame],
    warehouse: Warehouse,
    run_date: date,
    keep_days: int = RETENTION_DAYS,
    until: datetime | None = None,
) -> list[tuple]:
    """Append each feed's new rows, up to `until` if given, and expire load date partitions older than `keep_days`.

    Each feed resumes from its own watermark, and partitions that neither gain rows nor expire are left untouched.
    Reruns are idempotent, and expired rows are never re-ingested. Expired folders are deleted if this `warehouse`
    instance wrote them; those from earlier runs are logged for the retention job. Returns rows of `REPORT_SCHEMA`.
    """

    def process_feed(table_name: str) -> tuple:
        return (
            run_date,
            table_name,
            *_append_and_expire_feed(
                warehouse,
                table_name,
                feeds[table_name],
                run_date - timedelta(days=keep_days),
                until,
            ),
        )

    return list(run_concurrently(warehouse.spark, process_feed, feeds))
