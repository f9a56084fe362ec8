"""Live stockout alerts, with the start date of each stockout, from the inventory stream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storemart.models.facts import is_stockout
from storemart.operators.joins import semi_join_on_keys
from storemart.session import materialize
from storemart.sources.keyed import KeyedTable
from storemart.sources.schemas import SNAPSHOT_KEY, STOCK_SERIES_KEY
from storemart.sources.warehouse import Warehouse
from storemart.streaming.runner import start_upserts

# The latest stock count for each day, retained because correcting any past day can extend or shorten a stockout.
LIVE_COUNTS = KeyedTable(
    "stock_counts_live", SNAPSHOT_KEY, dated_by="snapshot_date", newest_by="loaded_at"
)
# The current state of each series, so new counts can be applied incrementally without scanning history.
SERIES_STATES = KeyedTable(
    "stock_series_live", STOCK_SERIES_KEY, dated_by="last_snapshot_date", period="month"
)
STOCKOUT_ALERTS = "stockout_alerts_live"


def _counts_to_states(counts: DataFrame) -> DataFrame:
    """Convert each stock count to a partial series state that covers only that snapshot."""
    snapshot_date = F.col("snapshot_date")
    out_of_stock = is_stockout()
    return counts.select(
        *STOCK_SERIES_KEY,
        snapshot_date.alias("last_snapshot_date"),
        "qty_available",
        F.when(out_of_stock, snapshot_date).alias("out_since"),
        out_of_stock.cast("long").alias("snapshots_out"),
        F.when(~out_of_stock, snapshot_date).alias("last_stocked"),
    )


def _merge_states(states: DataFrame) -> DataFrame:
    """Merge each series' partial states for disjoint date ranges. The number of days bounds the window size."""
    last_stocked = F.col("last_stocked")
    in_current_stockout = last_stocked.isNull() | (F.col("out_since") > last_stocked)
    return (
        states.withColumn(
            "last_stocked",
            F.max(last_stocked).over(Window.partitionBy(*STOCK_SERIES_KEY)),
        )
        .groupBy(*STOCK_SERIES_KEY)
        .agg(
            F.max("last_snapshot_date").alias("last_snapshot_date"),
            F.max_by("qty_available", "last_snapshot_date").alias("qty_available"),
            F.min(F.when(in_current_stockout, F.col("out_since"))).alias("out_since"),
            F.sum(
                F.when(in_current_stockout, F.col("snapshots_out")).otherwise(0)
            ).alias("snapshots_out"),
            F.max(last_stocked).alias("last_stocked"),
        )
    )


def _compute_updated_states(warehouse: Warehouse, counts: DataFrame) -> DataFrame:
    """Return the updated state of every series in `counts`, which must already be stored in `LIVE_COUNTS`.

    Counts after a series' latest snapshot are merged incrementally, and those before its last in-stock date have
    no effect. A series is recomputed from history only if it has a late or corrected count between those dates.
    """
    if not warehouse.exists(SERIES_STATES.name):
        return _merge_states(_counts_to_states(counts))
    series_key = list(STOCK_SERIES_KEY)
    snapshot_date = F.col("snapshot_date")
    existing_states = materialize(
        semi_join_on_keys(SERIES_STATES.read(warehouse), counts, series_key)
    )
    counts_with_state = counts.join(
        existing_states.select(*series_key, "last_snapshot_date", "last_stocked"),
        series_key,
        "left",
    )
    is_newer = F.coalesce(snapshot_date > F.col("last_snapshot_date"), F.lit(True))
    merged_states = _merge_states(
        existing_states.unionByName(
            _counts_to_states(counts_with_state.filter(is_newer))
        )
    )

    last_stocked = F.col("last_stocked")
    affects_state = (
        last_stocked.isNull()
        | (snapshot_date > last_stocked)
        | ((snapshot_date == last_stocked) & is_stockout())
    )
    stale_keys = materialize(
        counts_with_state.filter(~is_newer & affects_state)
        .select(series_key)
        .distinct()
    )
    if stale_keys.isEmpty():
        return merged_states
    recomputed_states = _merge_states(
        _counts_to_states(
            semi_join_on_keys(LIVE_COUNTS.read(warehouse), stale_keys, series_key)
        )
    )
    return merged_states.join(stale_keys, series_key, "left_anti").unionByName(
        recomputed_states
    )


def apply_stock_batch(warehouse: Warehouse, counts: DataFrame) -> None:
    """Upsert a batch of stock counts, then insert, update or delete the alerts for the affected series."""
    states = materialize(
        _compute_updated_states(warehouse, LIVE_COUNTS.upsert(warehouse, counts).added)
    )
    SERIES_STATES.upsert(warehouse, states)
    updated_alerts = states.filter(F.col("snapshots_out") > 0).drop("last_stocked")
    unchanged_alerts = warehouse.read_or_empty(
        STOCKOUT_ALERTS, updated_alerts.schema
    ).join(states, list(STOCK_SERIES_KEY), "left_anti")
    warehouse.replace(
        STOCKOUT_ALERTS, unchanged_alerts.unionByName(updated_alerts).hint("rebalance")
    )


def start_stockout_alerts_stream(
    snapshots: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain one alert per out-of-stock product and warehouse, updating it for late and corrected counts."""
    counts = snapshots.dropna(subset=list(SNAPSHOT_KEY)).select(
        *SNAPSHOT_KEY, "qty_available", "loaded_at"
    )
    return start_upserts(counts, warehouse, STOCKOUT_ALERTS, apply_stock_batch, every)
