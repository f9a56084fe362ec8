"""Tests for CLI option handling and the exit codes that report check results to a scheduler."""

from datetime import date, datetime

import pytest

from storemart.cli import main
from tests.support import rows_of

pytestmark = pytest.mark.usefixtures("spark")


def test_job_that_writes_tables_requires_warehouse_dir(clean_dir, capsys):
    with pytest.raises(SystemExit):
        main(["build_marts", "--data-dir", clean_dir])
    assert "--warehouse-dir" in capsys.readouterr().err


def test_backfill_uses_start_and_end_options(clean_dir, warehouse):
    dir_args = ["--data-dir", clean_dir, "--warehouse-dir", warehouse.root]
    assert (
        main(
            ["backfill_fact", *dir_args, "--start", "2026-09-30", "--end", "2026-09-30"]
        )
        == 0
    )
    assert rows_of(warehouse.read("fct_orders"), "order_date") == [(date(2026, 9, 30),)]


def test_writes_output_for_as_of_timestamp(spark, clean_dir, tmp_path):
    output_path = str(tmp_path / "health")
    assert (
        main(
            [
                "mart_health",
                "--data-dir",
                clean_dir,
                "--as-of",
                "2026-10-05T06:00",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    health_df = spark.read.parquet(output_path)
    assert rows_of(health_df, "checked_at", "metric_freshness_lag_days") == [
        (datetime(2026, 10, 5, 6), 5)
    ]


@pytest.mark.parametrize("command", ["raw_quality_scan", "check_over_receipt"])
def test_exit_code_reflects_check_results(clean_dir, messy_dir, command):
    assert main([command, "--data-dir", clean_dir]) == 0
    assert main([command, "--data-dir", messy_dir]) == 1
