"""Test that tables are replaced atomically and that upserts rewrite only the affected partitions."""

import random
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from storemart.session import (
    run_concurrently,
    materialize,
    scratch_folder,
    create_local_df,
    temporary_copies,
)
from storemart.sources.files import Folder
from storemart.sources.warehouse import MissingTableError, Warehouse
from tests.support import rows_of

JAN, FEB, MAR = (date(2026, month, 5) for month in (1, 2, 3))


def dated(spark, *rows):
    return create_local_df(spark, rows, "id string, day date, version int")


def test_draft_is_not_visible_until_published(spark, warehouse):
    draft = warehouse.draft("t", spark.range(2))
    with pytest.raises(MissingTableError):
        warehouse.read("t")
    warehouse.publish(draft, progress="half")
    reopened = Warehouse(spark, warehouse.root)
    assert rows_of(reopened.read("t")) == [(0,), (1,)]
    assert reopened.current("t").notes == {"progress": "half"}


def test_failed_write_does_not_affect_existing_table_or_readers(spark, warehouse):
    original_df = warehouse.replace("t", spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "t", spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
        )
    assert warehouse.read("t").count() == 2
    assert warehouse.replace("t", original_df.union(original_df)).count() == 4
    assert original_df.count() == 2


def test_only_superseded_folders_are_listed_as_unused(spark, warehouse):
    superseded_df = warehouse.replace("t", spark.range(1))
    warehouse.replace("t", spark.range(2))
    (unused_folder,) = warehouse.unused_folders("t")
    assert all(unused_folder in path for path in superseded_df.inputFiles())


def test_partition_overwrite_keeps_other_partitions_and_clears_targets_without_rows(
    spark, warehouse
):
    warehouse.replace(
        "t",
        dated(spark, ("a", JAN, 1), ("b", FEB, 1), ("c", MAR, 1), ("d", None, 1)),
        "day",
    )
    warehouse.publish(
        warehouse.draft_days(
            "t", dated(spark, ("e", FEB, 2), ("ignored", JAN, 2)), "day", [FEB, MAR]
        )
    )
    assert rows_of(warehouse.read("t")) == [
        ("a", JAN, 1),
        ("d", None, 1),
        ("e", FEB, 2),
    ]
    assert rows_of(warehouse.read("t", [None])) == [("d", None, 1)]
    assert all(f"day={FEB}" in path for path in warehouse.read("t", [FEB]).inputFiles())


def test_partition_overwrite_rejects_schema_mismatch(spark, warehouse):
    warehouse.replace("t", dated(spark, ("a", JAN, 1)), "day")
    with pytest.raises(ValueError, match="rebuild it in full"):
        warehouse.draft_days(
            "t", dated(spark, ("b", FEB, 1)).drop("version"), "day", [FEB]
        )


def test_temporary_copies_deletes_only_files_materialized_inside_context(spark):
    def first_file_exists(files: list[str]) -> bool:
        return Path(files[0].removeprefix("file://")).exists()

    outer_files = materialize(spark.range(3)).inputFiles()
    with temporary_copies(spark):
        inner_files = materialize(spark.range(3)).inputFiles()
        assert first_file_exists(inner_files)
    assert first_file_exists(outer_files) and not first_file_exists(inner_files)


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "première")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "première"


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock(
        **{
            "conf.get.return_value": checkpoint_dir,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    return session


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared/")
    first_path = scratch_folder(session, "step")
    second_path = scratch_folder(session, "step")
    assert (
        first_path.startswith("hdfs:///shared/storemart-") and first_path != second_path
    )


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_cluster_session(None), "step")


def test_run_concurrently_yields_results_in_order_until_first_failure(spark):
    results = run_concurrently(spark, lambda divisor: 6 // divisor, [1, 2, 0, 3])
    assert [next(results), next(results)] == [6, 3]
    with pytest.raises(ZeroDivisionError):
        next(results)
