"""Date-range backfills for stored fact tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from storemart.models.catalog import Tables
from storemart.plans.build import DATE_PARTITION_SPECS, is_partitioned_by_date
from storemart.sources.warehouse import Warehouse


def backfill(
    tables: Tables, warehouse: Warehouse, fact: str, start: date, end: date
) -> DataFrame:
    """Overwrite the partitions from `start` to `end` inclusive with current source data and return the stored table.

    Partitions in the range that no longer have source rows are emptied. Other partitions and rows with a null date
    are neither read nor rewritten, except for a one-time rewrite if the table is not yet partitioned by date.
    """
    if start > end:
        raise ValueError(
            f"The start of a backfill ({start}) must not be after its end ({end})."
        )
    if fact not in DATE_PARTITION_SPECS:
        raise ValueError(
            f"Only {', '.join(DATE_PARTITION_SPECS)} can be backfilled by date, not {fact}."
        )
    spec = DATE_PARTITION_SPECS[fact]
    if warehouse.exists(fact) and not is_partitioned_by_date(warehouse, fact):
        warehouse.replace(
            fact, spec.dated(warehouse.read(fact)), spec.partition_by, [spec.cluster_by]
        )
    partition_dates = [
        start + timedelta(days=offset) for offset in range((end - start).days + 1)
    ]
    backfill_df = spec.dated(tables.for_days(fact, lambda day: day.between(start, end)))
    version = warehouse.draft_days(
        fact, backfill_df, spec.partition_by, partition_dates, [spec.cluster_by]
    )
    warehouse.publish(version)
    return warehouse.open(version)
