"""Test that physical query plans scale to large tables."""

import re
from datetime import date

import pytest

from storemart import crosscheck
from storemart.cli import COMMANDS
from storemart.models import queries as models
from storemart.operators.skew import HOT_KEY_ROWS_CONF
from storemart.plans import jobs
from storemart.quality import queries as quality
from storemart.reports import queries as reports
from storemart.session import settings
from storemart.sources.schemas import FEEDS
from tests.shops import make_clean_shop
from tests.support import (
    assert_scalable_plan,
    plan_of,
    without_broadcasts,
    write_sources,
)

# Queries with reference SQL have their plans checked in the cross-check tests. The audit requires stored marts.
QUERIES_WITHOUT_SQL = [
    name
    for name, query in COMMANDS.items()
    if query.__module__.endswith(".queries")
    and name not in (*crosscheck.SQL_FILES, "audit_marts")
]


@pytest.fixture(scope="module")
def cluster(spark):
    return without_broadcasts(spark)


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line for line in plan.splitlines() if "FileScan" in line and f"/{table}" in line
    ]


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    cluster, clean_dir, name
):
    assert_scalable_plan(COMMANDS[name](cluster, clean_dir))


def test_daily_metrics_scan_each_feed_once_with_column_pruning(cluster, clean_dir):
    plan = plan_of(models.metrics_daily(cluster, clean_dir))
    assert plan.count("FileScan") == 4 and "Window" not in plan
    assert (
        "struct<snapshot_date:date,qty_available:bigint>"
        in find_file_scans(plan, "raw_inventory_snapshots")[0]
    )
    assert "EqualTo(order_status,delivered)" in find_file_scans(plan, "raw_orders")[0]


def test_dashboard_date_filter_is_pushed_down(cluster, clean_dir):
    plan = plan_of(reports.recent_daily_metrics(cluster, clean_dir))
    for column in ("order_date", "snapshot_date", "delivered_at"):
        assert f"GreaterThanOrEqual({column},2026-07-03" in plan


def test_period_filter_is_pushed_down_to_order_and_line_scans_despite_hot_key(
    cluster, tmp_path
):
    shop = make_clean_shop()
    data_dir = write_sources(tmp_path, shop | {"raw_orders": shop["raw_orders"] * 30})
    with settings(cluster, {HOT_KEY_ROWS_CONF: "20"}):
        results = reports.finance_kpis(cluster, data_dir, days=1), models.fct_orders(
            cluster, data_dir, *[date(2026, 9, 30)] * 2
        )
    for plan in map(plan_of, results):
        assert "_left_salt" in plan
        assert all(
            "GreaterThanOrEqual(order_date,2026-09-30)" in scan
            for scan in find_file_scans(plan, "raw_orders")
        )
        assert all(
            "GreaterThanOrEqual(order_id,O2)" in scan
            for scan in find_file_scans(plan, "raw_order_items")
        )


@pytest.mark.parametrize(
    ("report", "most"), [(quality.mart_check_report, 0), (quality.full_check_report, 2)]
)
def test_check_reports_do_not_recompute_facts_per_check(
    cluster, clean_dir, report, most
):
    plan = plan_of(report(cluster, clean_dir))
    assert max(len(find_file_scans(plan, feed)) for feed in FEEDS) == most


def test_delivery_timing_check_does_not_scan_order_lines(cluster, clean_dir):
    assert not find_file_scans(
        plan_of(quality.check_delivery_timing(cluster, clean_dir)), "raw_order_items"
    )


def test_latest_records_are_selected_before_shuffle_and_joined_without_reshuffle(
    cluster, clean_dir
):
    plan = plan_of(reports.payment_reconciliation(cluster, clean_dir))
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2
    assert plan.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize(
    "query", [models.fct_inventory_snapshots, models.dim_drivers, models.dim_vehicles]
)
def test_query_uses_single_shuffle(cluster, clean_dir, query):
    assert plan_of(query(cluster, clean_dir)).count("Exchange") == 1


def test_suite_scans_table_once_for_all_column_checks(cluster, clean_dir):
    plan = plan_of(quality.staging_check_report(cluster, clean_dir))
    assert [
        len(find_file_scans(plan, table))
        for table in ("raw_order_items", "raw_products")
    ] == [1, 1]


def test_date_filter_prunes_stored_fact_partitions(spark, clean_dir, warehouse):
    jobs.build_marts(spark, clean_dir, warehouse.root, ["fct_orders"], by_date=True)
    orders_df = warehouse.read("fct_orders")
    filtered_df = orders_df.filter(orders_df.order_date == date(2026, 9, 30))
    assert re.search(r"PartitionFilters: \[.*= 2026-09-30", plan_of(filtered_df))
