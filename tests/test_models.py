"""Test the star schema models against hand-computed results."""

from datetime import date, datetime

import pytest

from storemart.models import dimensions, facts, metrics, queries, staging
from storemart.models.catalog import MARTS, PUBLISHED, Tables, upstream
from storemart.models.published import PERSONAL_COLUMNS
from storemart.reports import dashboards
from tests.shops import grid_to_tab_rows
from tests.support import rows_of, source

DAY_1 = date(2026, 9, 29)
DAY_2 = date(2026, 9, 30)


def make_delivery(day: date, status: str, arrival_time: str) -> dict:
    times = {
        "dispatch_at": "09:00",
        "promised_at": "10:00",
        "delivered_at": arrival_time,
    }
    return {"delivery_status": status} | {
        name: f"{day}T{time}" for name, time in times.items()
    }


def count(snapshot_date: date | None, warehouse_id: str, quantity: int | None) -> dict:
    key = {
        "snapshot_date": snapshot_date,
        "product_id": "P1",
        "warehouse_id": warehouse_id,
    }
    return key | {"qty_on_hand": quantity, "qty_available": quantity}


def test_order_totals_sum_items_and_default_to_zero(spark):
    orders_df = source(
        spark, "raw_orders", {"order_id": "O1"}, {"order_id": "O2"}, {"order_id": None}
    )
    items_df = source(
        spark,
        "raw_order_items",
        {"order_id": "O1", "quantity": 2, "unit_cost": "6.00", "line_total": "20.00"},
        {"order_id": "O1", "quantity": 1, "unit_cost": "4.00", "line_total": "5.00"},
        {"order_id": None, "quantity": 9, "unit_cost": "9.00", "line_total": "9.00"},
    )
    columns = [
        "order_id",
        "item_count",
        "total_quantity",
        "items_subtotal",
        "items_cost",
        "gross_margin",
    ]
    assert rows_of(facts.order_totals(orders_df, items_df), *columns) == [
        ("O1", 2, 3, 25, 16, 9),
        ("O2", 0, 0, 0, 0, 0),
        (None, 0, 0, 0, 0, 0),
    ]


def test_fct_orders_filters_by_date_only_when_both_bounds_are_given(spark, clean_dir):
    assert rows_of(queries.fct_orders(spark, clean_dir, DAY_2, DAY_2), "order_id") == [
        ("O2",)
    ]
    assert queries.fct_orders(spark, clean_dir, start=DAY_2).count() == 2


def test_sub_minute_delay_truncates_to_zero_minutes_but_is_flagged_late(spark):
    deliveries = [
        make_delivery(DAY_1, "delivered", arrival_time)
        for arrival_time in ("09:58:30", "10:00:00", "10:00:30")
    ]
    times_df = facts.delivery_times(source(spark, "raw_deliveries", *deliveries, {}))
    assert rows_of(times_df, "minutes_vs_promise", "on_time_flag") == [
        (-1, True),
        (0, False),
        (0, True),
        (None, False),
    ]


def test_stock_delta_uses_previous_snapshot_regardless_of_date_gap(spark):
    quantities = {1: 10, 2: 7, 20: 7, 21: 0, 22: None}
    snapshots = [
        count(date(2026, 9, day), "W1", quantity)
        for day, quantity in quantities.items()
    ]
    movements_df = facts.inventory_movements(
        source(spark, "raw_inventory_snapshots", *snapshots)
    )
    actual = [
        row[1:]
        for row in rows_of(
            movements_df, "snapshot_date", "qty_change_day", "stockout_flag"
        )
    ]
    assert actual == [(None, False), (-3, False), (0, False), (-7, True), (None, False)]


def test_lead_time_is_measured_in_calendar_days(spark):
    times = {"ordered_at": "2026-09-01T23:59", "received_at": "2026-09-02T00:01"}
    overnight_order = times | {"ordered_qty": 100, "received_qty": 90}
    orders_df = source(
        spark,
        "raw_supplier_orders",
        overnight_order,
        {"ordered_qty": 0, "received_qty": 5},
    )
    assert rows_of(
        facts.supplier_lead_times(orders_df), "actual_lead_days", "fill_rate"
    ) == [(1, 0.9), (None, None)]


def test_dim_vehicles_keeps_latest_non_null_cost(spark):
    grid = [
        ["QAA 1", "hiace", "2026-01-01", "5K"],
        ["qaa-1", "van", "2026-02-01", "n/a"],
    ]
    services_df = staging.stage_vehicle_log(
        source(spark, "ops_vehicle_log", *grid_to_tab_rows("ops_vehicle_log", grid))
    )
    assert rows_of(dimensions.dim_vehicles(services_df)) == [
        ("QAA1", "Unknown", 2, date(2026, 1, 1), date(2026, 2, 1), 5000, 5000)
    ]


def test_dim_dates_matches_calendar(spark):
    days = map(
        date.fromordinal,
        range(date(2025, 1, 1).toordinal(), date(2028, 1, 1).toordinal()),
    )
    assert rows_of(dimensions.dim_dates(spark)) == [
        (
            d,
            d.year,
            (d.month + 2) // 3,
            d.month,
            int(f"{d:%U}"),
            d.day,
            f"{d:%A}",
            f"{d:%B}",
            d.weekday() >= 5,
        )
        for d in days
    ]


@pytest.fixture(scope="module")
def daily(spark):
    deliveries_df = source(
        spark,
        "raw_deliveries",
        make_delivery(DAY_1, "delivered", "09:30"),
        make_delivery(DAY_2, "delivered", "09:30"),
        *[make_delivery(DAY_2, "delivered_late", "11:00")] * 2,
        make_delivery(DAY_2, "failed", "09:30"),
        {"delivery_status": "delivered"},
    )
    stock_only_day = date(2026, 10, 1)
    snapshots = [
        count(stock_only_day, "W1", 0),
        count(stock_only_day, "W2", -1),
        count(None, "W1", 0),
    ]
    stock_df = source(spark, "raw_inventory_snapshots", *snapshots)
    orders_df = facts.order_totals(
        source(spark, "raw_orders"), source(spark, "raw_order_items")
    )
    return metrics.metrics_daily(
        orders_df, facts.delivery_times(deliveries_df), facts.stock_levels(stock_df)
    )


def test_on_time_rate_denominator_includes_late_and_excludes_failed_deliveries(daily):
    day_df = daily.filter(daily.metric_date == DAY_2)
    assert rows_of(
        day_df, "deliveries_delivered", "on_time_delivery_rate", "avg_delivery_minutes"
    ) == [(3, 1 / 3, 90.0)]


def test_stock_only_day_has_zero_sums_and_null_ratios(daily):
    assert rows_of(daily.filter(daily.metric_date > DAY_2)) == [
        (date(2026, 10, 1), *[0] * 8, None, 0, 0, None, None, 2)
    ]


def test_null_date_rows_are_not_merged_across_sources(daily):
    null_date_df = daily.filter(daily.metric_date.isNull())
    assert rows_of(null_date_df, "deliveries_delivered", "stockout_products") == [
        (0, 1),
        (1, 0),
    ]


def test_dashboard_averages_daily_rates_while_weekly_rate_is_volume_weighted(daily):
    as_of = datetime(2026, 10, 1)
    assert (
        dashboards.operations_kpis(dashboards.recent_daily_metrics(daily, as_of))
        .first()
        .avg_on_time_rate
        == 2 / 3
    )
    assert dashboards.on_time_rate(daily, as_of).first().on_time_rate == 0.5


def test_facts_and_published_views_exclude_pii_columns(spark, clean_dir):
    tables = Tables.from_folder(spark, clean_dir)
    for name in {*MARTS, *PUBLISHED} - {"dim_customers", "dim_drivers"}:
        assert set(tables[name].columns).isdisjoint(PERSONAL_COLUMNS), name


def test_masked_customers_preserves_schema_and_registers_view(spark, clean_dir):
    assert (
        queries.masked_customers(spark, clean_dir).dtypes
        == queries.dim_customers(spark, clean_dir).dtypes
    )
    (customer,) = rows_of(spark.table("masked_customers"))
    assert customer == (
        "C1",
        "A***",
        None,
        "a***@***",
        "***01",
        None,
        None,
        None,
        "new",
    )


def test_upstream_returns_transitive_dependencies():
    assert {"stg_ops_driver_roster", "stg_ops_zone_master"} <= upstream("dim_drivers")
    assert upstream("mart_health") & MARTS.keys() == {
        "metrics_daily",
        "fct_orders",
        "fct_order_items",
        "fct_deliveries",
        "fct_inventory_snapshots",
    }
    assert not upstream("dim_dates")
