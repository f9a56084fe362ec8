"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place destroys the old table before the new one is complete. Instead, every
write goes to a new directory, and a small version file, created last, lists the directories in the table:

    <root>/<table>/data/write_id=<id>/[<date column>=<day>/]part-*.parquet
    <root>/<table>/versions/<number>.json

An interrupted job therefore leaves readers on the previous version, a draft can be validated before it is
published, and date partitions can be overwritten without copying the rest. Data from earlier runs is never
deleted; `unused_folders` lists what a retention job may remove. Concurrent writes to a table are not supported.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storemart.functions.columns import quoted
from storemart.functions.dates import on_days
from storemart.session import scratch_folder, create_local_df
from storemart.sources.files import Folder

# Spark's partition value for rows with a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_VERSION_FILE_GLOB = "*.json"


class MissingTableError(LookupError):
    """Raised when a table has no published version."""


def day_partition_dir(column: str, day: date | None) -> str:
    """Return the name of a date partition's directory within a write directory."""
    return f"{column}={day or _NULL_PARTITION}"


def _new_write_dir() -> str:
    return f"write_id=w{uuid.uuid4().hex}"


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table. `notes` is metadata committed with the data, where a job can record its progress."""

    table: str
    schema: dict
    folders: list[str]
    partition_by: str | None = None
    notes: dict[str, str] = field(default_factory=dict)

    def folders_of(self, days: Collection[date | None]) -> list[str]:
        """Return the partition directories for the given days."""
        partition_dirs = {day_partition_dir(self.partition_by, day) for day in days}
        return [
            folder
            for folder in self.folders
            if folder.rpartition("/")[2] in partition_dirs
        ]


class Warehouse:
    """Manages the tables under a root directory, by default a new one in the cluster's shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or scratch_folder(spark, "warehouse")).rstrip("/")
        self._written: set[str] = set()

    def current(self, table: str) -> TableVersion | None:
        """Return the latest published version, or None if there is none."""
        versions_dir = self._versions(table)
        latest_file = versions_dir.last_name(_VERSION_FILE_GLOB)
        return (
            TableVersion(**json.loads(versions_dir.read_text(latest_file)))
            if latest_file
            else None
        )

    def exists(self, table: str) -> bool:
        """Return whether the table has a published version."""
        return self._versions(table).last_name(_VERSION_FILE_GLOB) is not None

    def published(self, tables: Iterable[str]) -> list[str]:
        """Filter `tables` to those with a published version."""
        return [table for table in tables if self.exists(table)]

    def require(self, table: str) -> TableVersion:
        """Return the latest published version, or raise `MissingTableError` if there is none."""
        version = self.current(table)
        if version is None:
            raise MissingTableError(f"{table} has not been published under {self.root}")
        return version

    def read(
        self, table: str, days: Collection[date | None] | None = None
    ) -> DataFrame:
        """Read the published table, optionally limited to the partitions for `days`."""
        return self.open(self.require(table), days)

    def path_pattern(self, table: str) -> str:
        """Return a glob pattern matching exactly the directories of the published version."""
        return (
            f"{self._data(table)}/{{{','.join(self.require(table).folders) or 'none'}}}"
        )

    def read_or_empty(self, table: str, schema: StructType | str) -> DataFrame:
        """Read the published table, or return an empty DataFrame with `schema` if it does not exist yet."""
        version = self.current(table)
        return (
            self.open(version) if version else create_local_df(self.spark, [], schema)
        )

    def open(
        self, version: TableVersion, days: Collection[date | None] | None = None
    ) -> DataFrame:
        """Read a draft or published version. With `days`, other partitions are pruned before file listing."""
        if days is not None and version.partition_by is None:
            raise ValueError(f"{version.table} is not stored by date")
        schema = StructType.fromJson(version.schema)
        folders = version.folders if days is None else version.folders_of(days)
        if not folders:
            return create_local_df(self.spark, [], schema)
        base_path = self._data(version.table)
        reader = self.spark.read.schema(schema)
        if version.partition_by:
            reader = reader.option("basePath", base_path)
        df = reader.parquet(*[f"{base_path}/{folder}" for folder in folders])
        return (
            df.select([quoted(name) for name in schema.names])
            if version.partition_by
            else df
        )

    def draft(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ) -> TableVersion:
        """Write a complete new version without publishing it.

        `partition_by` names a date column. With `cluster_by`, rows are range-partitioned by date and that key,
        so a small partition gets one file, a skewed date or key gets many, and readers can skip row groups by key.
        """
        write_dir = _new_write_dir()
        path = f"{self._data(table)}/{write_dir}"
        if partition_by is None:
            df.write.parquet(path)
            self._written.add(path)
            return TableVersion(table, df.schema.jsonValue(), [write_dir])
        if cluster_by:
            sort_cols = [partition_by, *cluster_by]
            # Only exact duplicates from the same input partition stay together, and those already fit in one task.
            tiebreakers = [F.xxhash64(*map(quoted, df.columns)), F.spark_partition_id()]
            df = df.repartitionByRange(*sort_cols, *tiebreakers).sortWithinPartitions(
                *sort_cols
            )
        df.write.partitionBy(partition_by).parquet(path)
        day_dirs = [
            name
            for name in Folder(self.spark, path).names()
            if name.startswith(f"{partition_by}=")
        ]
        self._written.update([path, *(f"{path}/{day}" for day in day_dirs)])
        return TableVersion(
            table,
            df.schema.jsonValue(),
            [f"{write_dir}/{day}" for day in day_dirs],
            partition_by,
        )

    def draft_days(
        self,
        table: str,
        df: DataFrame,
        partition_by: str,
        days: Collection[date | None],
        cluster_by: Sequence[str] = (),
    ) -> TableVersion:
        """Draft a version that overwrites the partitions for `days` with their rows from `df` and keeps the rest."""
        previous = self.current(table)
        if previous and previous.partition_by != partition_by:
            raise ValueError(
                f"{table} is not stored by {partition_by}; rebuild it in full."
            )
        if (
            previous
            and StructType.fromJson(previous.schema).simpleString()
            != df.schema.simpleString()
        ):
            raise ValueError(
                f"The columns of {table} have changed; rebuild it in full."
            )
        staged = self.draft(
            table, df.filter(on_days(partition_by, days)), partition_by, cluster_by
        )
        unchanged_folders = (
            set(previous.folders) - set(previous.folders_of(days))
            if previous
            else set()
        )
        return replace(staged, folders=sorted(unchanged_folders) + staged.folders)

    def publish(self, version: TableVersion, **notes: str) -> None:
        """Atomically commit a draft as the table's current version."""
        versions_dir = self._versions(version.table)
        latest_file = versions_dir.last_name(_VERSION_FILE_GLOB)
        number = int(latest_file.removesuffix(".json")) + 1 if latest_file else 1
        versions_dir.create_text(
            f"{number:010d}.json",
            json.dumps(asdict(replace(version, notes=version.notes | notes))),
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the whole table and return a DataFrame that reads the new version."""
        version = self.draft(table, df, partition_by, cluster_by)
        self.publish(version)
        return self.open(version)

    def adopt(self, table: str, df: DataFrame, staging_dir: Folder) -> None:
        """Overwrite a table with `df`, which must be all the rows that this run has written to `staging_dir`.

        The files are moved into the table if possible, and rewritten otherwise. The table takes the schema of `df`.
        """
        write_dir = _new_write_dir()
        path = f"{self._data(table)}/{write_dir}"
        if staging_dir.move_to(path):
            self._written.add(path)
            self.publish(TableVersion(table, df.schema.jsonValue(), [write_dir]))
        else:
            self.replace(table, df)

    def discard(self, draft: TableVersion) -> None:
        """Delete the directories that this instance wrote for an unpublished draft."""
        paths = [f"{self._data(draft.table)}/{folder}" for folder in draft.folders]
        for path in self._written.intersection(paths, self.unused_folders(draft.table)):
            Folder(self.spark, path).remove()

    def unused_folders(self, table: str) -> list[str]:
        """List directories the published version does not reference: old versions, replaced partitions and drafts."""
        version = self.current(table)
        used = set(version.folders) if version else set()
        base_path, partly_used, unused = (
            self._data(table),
            {folder.partition("/")[0] for folder in used} - used,
            [],
        )
        for write_dir in Folder(self.spark, base_path).names():
            if write_dir in partly_used:
                unused += [
                    f"{write_dir}/{day}"
                    for day in Folder(self.spark, f"{base_path}/{write_dir}").names()
                    if "=" in day
                ]
            else:
                unused.append(write_dir)
        return [f"{base_path}/{folder}" for folder in unused if folder not in used]

    def free_own_folders(self, table: str) -> list[str]:
        """Delete the unused directories written by this instance and return the remaining unused ones."""
        unused = self.unused_folders(table)
        for path in self._written.intersection(unused):
            Folder(self.spark, path).remove()
        return [path for path in unused if path not in self._written]

    def _data(self, table: str) -> str:
        return f"{self.root}/{table}/data"

    def _versions(self, table: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{table}/versions")
