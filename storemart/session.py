"""Spark session setup and shared session utilities."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storemart.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A build has more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds JARs to its session, and per-session class loaders slow down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

_temp_copy_paths: ContextVar[list[str]] = ContextVar("temporary_copies")


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("storemart").config(
        map=SESSION_SETTINGS | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Name a new folder inside the shared one that the cluster sets in `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="storemart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/storemart-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write `df` to a scratch directory as Parquet and read it back, using `spark` if provided.

    Unlike a cache, the copy survives executor loss and gives the optimizer accurate size statistics. With
    `partition_by`, the output is partitioned into `<column>=<value>` subdirectories.
    """
    spark = spark or df.sparkSession
    path = scratch_folder(spark, "step")
    df.write.parquet(path, partitionBy=partition_by)
    _temp_copy_paths.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def pin_partitions(df: DataFrame) -> DataFrame:
    """Pin a file scan's partitioning so that later changes to settings or executors do not affect it.

    Nothing is persisted, so each action rereads the files. Unlike with `df.rdd`, the rows stay in the JVM.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[Sequence[str]]:
    """On exit, delete only the copies that this thread created with `materialize` inside the block.

    Yields a live list of the copies' paths, in creation order.
    """
    paths: list[str] = []
    token = _temp_copy_paths.set(paths)
    try:
        yield paths
    finally:
        _temp_copy_paths.reset(token)
        for path in paths:
            Folder(spark, path).remove()


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as job statuses, without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Run independent Spark jobs concurrently and yield results in input order, raising at the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            for future in futures:
                yield future.result()
        finally:
            pool.shutdown(cancel_futures=True)
