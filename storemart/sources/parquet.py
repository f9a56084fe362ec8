"""Read raw sources from a data directory, preferring warehouse tables and falling back to `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from storemart.sources.schemas import FEEDS, conform_to_schema
from storemart.sources.warehouse import Warehouse

# Cap the micro-batch size so that a large backlog is processed incrementally and progress survives a restart.
MAX_BYTES_PER_BATCH = 64 * 2**30


def read_raw_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source with its stored schema."""
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.read(table)
        if warehouse.exists(table)
        else spark.read.parquet(f"{data_dir}/{table}.parquet")
    )


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source and conform it to its declared schema."""
    return conform_to_schema(read_raw_source(spark, data_dir, table), table)


def stream_feed(
    spark: SparkSession, data_dir: str, feed: str, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Read a feed as a file stream with its declared schema.

    For a warehouse table, the stream only sees data published before it started, so restart it after each load.
    """
    reader = spark.readStream.schema(FEEDS[feed]).options(
        maxBytesPerTrigger=max_bytes, recursiveFileLookup=True
    )
    warehouse = Warehouse(spark, data_dir)
    # The braces make the path a glob pattern, which lets Spark stream a single file as well as a directory.
    return reader.parquet(
        warehouse.path_pattern(feed)
        if warehouse.exists(feed)
        else f"{data_dir}/{{{feed}.parquet}}"
    )
