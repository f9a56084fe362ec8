"""Test that reports and checks read the stored marts, and that corrections propagate to published tables."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from storemart.models import queries as models
from storemart.models.catalog import MARTS
from storemart.plans import jobs
from storemart.quality import queries as quality
from storemart.quality.audit import audit
from storemart.reports import queries as reports
from storemart.sources.warehouse import MissingTableError, Warehouse
from tests.shops import make_clean_shop
from tests.support import rows_of, write_sources

OCTOBER = date(2026, 10, 20)


@pytest.fixture
def built(spark, clean_dir, warehouse) -> Warehouse:
    """Build marts from clean data, then write newer sources with a late-arriving order line and a new order."""
    jobs.build_marts(spark, clean_dir, warehouse.root)
    shop = make_clean_shop()
    late_load = {"loaded_at": "2026-10-21"}
    shop["raw_order_items"].append(
        shop["raw_order_items"][1] | late_load | {"order_item_id": "L3"}
    )
    shop["raw_orders"].append(
        shop["raw_orders"][1] | late_load | {"order_id": "O3", "order_date": OCTOBER}
    )
    write_sources(Path(warehouse.root), shop)
    return warehouse


def test_health_and_checks_reflect_stored_marts_after_backfill(spark, built):
    def get_mart_health() -> list[tuple]:
        return rows_of(
            models.mart_health(spark, built.root, datetime(2026, 10, 31)),
            "metric_freshness_lag_days",
            "total_orders",
        )

    assert get_mart_health() == [(31, 2)] and audit(built).passed
    versions_before = {mart: built.current(mart) for mart in MARTS}
    jobs.backfill_fact(spark, built.root, built.root, date(2026, 9, 30), OCTOBER)
    assert [mart for mart in MARTS if built.current(mart) != versions_before[mart]] == [
        "fct_orders",
        "metrics_daily",
        "mart_health",
    ]
    assert get_mart_health() == [(11, 3)] and rows_of(
        built.read("mart_health"), "total_orders"
    ) == [(3,)]
    assert rows_of(
        reports.finance_kpis(spark, built.root),
        "total_net_revenue",
        "total_gross_margin",
    ) == [(60, 24)]

    assert rows_of(quality.check_order_totals(spark, built.root)) == [("O2", 40, 20)]
    report_df = quality.mart_check_report(spark, built.root)
    assert rows_of(report_df.filter("status = 'fail'"), "check_name", "failures") == [
        ("check_order_totals", 1)
    ]
    assert not any("/raw_" in path for path in report_df.inputFiles())


def test_restatement_propagates_to_dashboards_and_published_view(spark, built):
    restated_df = jobs.restate_late_metrics(
        spark, built.root, built.root, close=datetime(2026, 10, 1)
    )
    assert rows_of(
        restated_df, "metric_date", "old_total_gross_margin", "new_total_gross_margin"
    ) == [(date(2026, 9, 30), 8, 16)]
    assert rows_of(spark.table("published_daily_metrics")) == rows_of(
        models.metrics_daily(spark, built.root)
    )
    assert rows_of(
        reports.finance_kpis(spark, built.root, days=1), "total_net_revenue"
    ) == [(Decimal(40),)]


def test_audit_error_names_missing_mart(warehouse):
    with pytest.raises(MissingTableError, match="fct_orders"):
        audit(warehouse)


def test_dashboard_periods_require_only_stored_metrics(spark, clean_dir, warehouse):
    jobs.build_marts(spark, clean_dir, warehouse.root, ["metrics_daily"])
    periods_df = jobs.serve_dashboard_periods(
        spark, warehouse.root, periods=[2, 0, 1, 2]
    )
    assert rows_of(periods_df, "period_days", "metric_days", "margin_pct") == [
        (0, 0, 0.0),
        (1, 1, 0.4),
        (2, 2, 0.4),
    ]
    assert [
        (row.period_days, row.metric_date.day)
        for row in spark.table("dashboard_charts").collect()
    ] == [(1, 30), (2, 29), (2, 30)]


def test_data_catalogue_profiles_every_stored_column(spark, sample_dir, warehouse):
    catalogue = {
        (row.mart, row.column_name): row
        for row in jobs.build_data_catalogue(
            spark, sample_dir, warehouse.root
        ).collect()
    }
    assert spark.table("data_catalogue").count() == len(catalogue)
    assert sum(row.handling is not None for row in catalogue.values()) == 7
    for mart in MARTS:
        arrow_table = warehouse.read(mart).toArrow()
        for name, column in zip(
            arrow_table.column_names, arrow_table.columns, strict=True
        ):
            row, distinct_count = catalogue.pop((mart, name)), len(
                column.drop_null().unique()
            )
            assert (row.row_count, row.null_count) == (len(column), column.null_count)
            assert row.distinct_count == (
                None
                if row.data_type == "double"
                else pytest.approx(distinct_count, rel=0.03, abs=1)
            )
    assert not catalogue


def test_quarantine_cascades_to_child_rows_and_accepted_rows_pass_staging_checks(
    spark, warehouse, tmp_path
):
    shop = make_clean_shop()
    shop["raw_orders"] += [
        shop["raw_orders"][0],
        shop["raw_orders"][1] | {"customer_id": "C9", "loaded_at": "2026-07-01"},
    ]
    summary_df = jobs.repair_and_build_marts(
        spark, write_sources(tmp_path / "dirty", shop), warehouse.root
    )
    assert rows_of(summary_df.filter("table_name = 'raw_orders'")) == [
        ("raw_orders", 2, 1, 1, 8)
    ]
    quarantine = Warehouse(spark, f"{warehouse.root}/quarantine")
    reasons = [
        rows_of(quarantine.read(table), "reason")
        for table in ("raw_orders", "raw_order_items", "raw_deliveries")
    ]
    assert reasons == [
        [("unknown_customer_id",)],
        [("unknown_order_id",)],
        [("unknown_order_id",)],
    ]
    assert (
        quality.staging_check_report(spark, f"{warehouse.root}/accepted")
        .filter("status = 'fail'")
        .isEmpty()
    )
