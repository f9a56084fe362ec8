"""Helpers for starting checkpointed streams that can restart without losing or duplicating rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from storemart.session import materialize, settings, temporary_copies
from storemart.sources.warehouse import Warehouse

# Session config for the number of state partitions, which is fixed when a stream first starts. Unlike batch
# queries, streams cannot coalesce excess shuffle partitions, so the default is one per core.
STATE_PARTITIONS_SETTING = "spark.storemart.statePartitions"

# State never expires, so RocksDB keeps it on executor disks rather than on the heap.
_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a read to every write.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store config that a stream captures at startup. Session values override the defaults."""
    num_partitions = spark.conf.get(
        STATE_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    store_conf = {
        key: spark.conf.get(key, default) for key, default in STATE_DEFAULTS.items()
    }
    return store_conf | {"spark.sql.shuffle.partitions": num_partitions}


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    table: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the stream that maintains `table`, resuming from the checkpoint in the table's directory.

    With a `trigger_interval` such as "1 minute", it runs until stopped. Otherwise it processes the available data and stops.
    """
    writer = writer.option("checkpointLocation", f"{warehouse.root}/{table}/checkpoint")
    with settings(warehouse.spark, _get_state_store_settings(warehouse.spark)):
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()


def start_upserts(
    changes: DataFrame,
    warehouse: Warehouse,
    table: str,
    upsert_fn: Callable[[Warehouse, DataFrame], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call `upsert_fn` on each micro-batch of `changes`. It must be idempotent, as a restart can replay a batch."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_copies(warehouse.spark):
            upsert_fn(warehouse, materialize(batch_df, warehouse.spark))

    return start(
        changes.writeStream.outputMode("update").foreachBatch(process_batch),
        warehouse,
        table,
        trigger_interval,
    )
