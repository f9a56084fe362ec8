"""Live tables from the delivery stream: current delivery status and on-time metrics per 15-minute window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storemart.models.facts import delivery_times, is_completed
from storemart.models.metrics import delivery_measures, alias_measures
from storemart.models.staging import normalize_delivery_zone_ids
from storemart.operators.dedupe import dedupe_stream
from storemart.sources.keyed import KeyedTable
from storemart.sources.warehouse import Warehouse
from storemart.streaming.runner import start_upserts

# Partitioned by ingestion time, so late events are written to the latest partition like any other.
CURRENT_DELIVERIES = KeyedTable(
    "deliveries_live", ["delivery_id"], dated_by="loaded_at", newest_by="loaded_at"
)
DELIVERY_WINDOWS = KeyedTable(
    "delivery_windows_live", ["window_start", "zone_id"], dated_by="window_start"
)

WINDOW_LENGTH = "15 minutes"
WINDOW_METRICS = ("deliveries_delivered", "deliveries_on_time", "on_time_delivery_rate")


def _with_delivery_times(events: DataFrame) -> DataFrame:
    return delivery_times(normalize_delivery_zone_ids(events))


def start_current_deliveries_stream(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest event per delivery. Older events arriving out of order are ignored."""
    enriched = _with_delivery_times(events)
    updates = enriched.select(*enriched.drop("loaded_at").columns, "loaded_at")
    return start_upserts(
        updates, warehouse, CURRENT_DELIVERIES.name, CURRENT_DELIVERIES.upsert, every
    )


def start_delivery_windows_stream(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that counts deduplicated completed and on-time events per zone and 15-minute window."""
    completed = _with_delivery_times(
        events.filter(is_completed() & F.col("delivered_at").isNotNull())
    )
    window_metrics = (
        dedupe_stream(
            completed.select(
                "delivery_id", "loaded_at", "zone_id", "delivered_at", "on_time_flag"
            )
        )
        .groupBy(
            "zone_id",
            F.window("delivered_at", WINDOW_LENGTH)["start"].alias("window_start"),
        )
        .agg(*alias_measures(delivery_measures(), WINDOW_METRICS))
        .withColumnRenamed("on_time_delivery_rate", "on_time_rate")
    )
    return start_upserts(
        window_metrics, warehouse, DELIVERY_WINDOWS.name, DELIVERY_WINDOWS.upsert, every
    )
