"""Tests for full builds, gated builds, backfills and the daily run: tables written, data preserved and restarts."""

from datetime import date, datetime

import pytest

from storemart import crosscheck
from storemart.models.catalog import MARTS, Tables
from storemart.plans import gates, jobs, quarantine
from storemart.plans.build import iter_dependency_layers, is_partitioned_by_date
from storemart.plans.daily import FAILED_CHECKS, RUN_LOG
from storemart.reports import queries as reports
from storemart.sources.exports import LoadError, get_export_filename, write_csv
from storemart.sources.schemas import EXPORTS, TABS
from tests.shops import (
    ZONE_HEADER_ROWS,
    make_clean_shop,
    make_messy_shop,
    grid_to_tab_rows,
)
from tests.support import (
    Stopped,
    assert_matches_sql,
    query_duckdb,
    rows_of,
    source,
    stop_before_publishing,
    write_sources,
)

DAY_1 = date(2026, 9, 29)
DAY_2 = date(2026, 9, 30)


def test_marts_are_built_in_dependency_order():
    layers = list(
        iter_dependency_layers(
            ["mart_health", "dim_dates", "metrics_daily", "fct_orders"]
        )
    )
    assert layers == [["dim_dates", "fct_orders"], ["metrics_daily"], ["mart_health"]]
    with pytest.raises(ValueError, match="fct_typo"):
        list(iter_dependency_layers(["fct_typo"]))


def test_csv_round_trip_preserves_values_and_reports_read_stored_metrics(
    spark, warehouse, tmp_path
):
    # CSV cannot distinguish empty strings from nulls, so replace empty strings with a space.
    shop = {
        table: [
            {name: " " if value == "" else value for name, value in row.items()}
            for row in rows
        ]
        for table, rows in make_messy_shop().items()
    }
    data_dir = write_sources(tmp_path / "shop", shop)
    for table, df in Tables.from_folder(spark, data_dir).pick(EXPORTS).items():
        write_csv(df, str(tmp_path / get_export_filename(table)))
    with stop_before_publishing("metrics_daily"), pytest.raises(Stopped):
        jobs.rebuild_from_files(spark, str(tmp_path), data_dir, warehouse.root)
    published_df = jobs.rebuild_from_files(
        spark, str(tmp_path), data_dir, warehouse.root
    )

    assert warehouse.published(MARTS) == list(MARTS)
    for metrics_df in (published_df, spark.table("published_daily_metrics")):
        assert_matches_sql(metrics_df, data_dir, crosscheck.sql("metrics_daily"))
    for mart in ("mart_health", "dim_drivers", "fct_inventory_snapshots"):
        assert_matches_sql(warehouse.read(mart), data_dir, crosscheck.sql(mart))
    for report in (reports.finance_kpis, reports.operations_kpis):
        report_df = report(spark, warehouse.root)
        assert all("/metrics_daily/" in path for path in report_df.inputFiles())
        assert_matches_sql(report_df, data_dir, crosscheck.sql(report.__name__))


def test_failed_load_publishes_no_marts(spark, clean_dir, warehouse, tmp_path):
    (tmp_path / "orders.csv").write_text("deliberately,not\nan,export\n")
    with pytest.raises(LoadError):
        jobs.rebuild_from_files(spark, str(tmp_path), clean_dir, warehouse.root)
    assert warehouse.published(MARTS) == []


def test_staging_models_and_sources_are_registered_as_views(spark, clean_dir):
    session = spark.newSession()
    jobs.build_staging_layer(session, clean_dir)
    query = "SELECT DISTINCT r.zone_id, s.zone_id FROM raw_deliveries r JOIN stg_deliveries s USING (delivery_id)"
    assert rows_of(session.sql(query)) == [("ZN001", "Z001")]


def test_partitioned_fact_is_pruned_by_date_and_sorted_by_product(
    spark, messy_dir, warehouse
):
    jobs.write_partitioned_facts(spark, messy_dir, warehouse.root)
    files = warehouse.read("fct_order_items", [DAY_2]).inputFiles()
    assert files and all(f"order_date={DAY_2}" in path for path in files)
    for path in files:
        product_ids = [
            row.product_id or "" for row in spark.read.parquet(path).collect()
        ]
        assert product_ids == sorted(product_ids)


def test_failed_model_blocks_only_downstream_models(
    spark, clean_dir, warehouse, tmp_path
):
    assert (
        rows_of(jobs.gated_build(spark, clean_dir, warehouse.root), "status")
        == [("published",)] * 15
    )

    shop = make_clean_shop()
    shop["raw_inventory_snapshots"][0]["qty_on_hand"] = -1
    shop["raw_supplier_orders"] *= 2
    shop["raw_orders"][0]["channel"] = "express"
    faulty_dir = write_sources(tmp_path / "faulty", shop)
    outcomes_df = jobs.gated_build(spark, faulty_dir, warehouse.root)

    assert_matches_sql(outcomes_df, faulty_dir, crosscheck.sql("gated_build"))
    assert rows_of(outcomes_df.filter("status != 'published'")) == [
        ("fct_inventory_snapshots", "failed", 0, None),
        ("fct_supplier_orders", "skipped", 1, None),
        ("mart_health", "skipped", 0, None),
        ("metrics_daily", "skipped", 0, None),
    ]
    assert rows_of(warehouse.read("fct_inventory_snapshots"), "qty_on_hand") == [
        (1,),
        (2,),
    ]
    assert warehouse.read("fct_supplier_orders").count() == 1
    assert rows_of(warehouse.read("fct_orders"), "channel") == [("express",), (None,)]
    assert rows_of(
        warehouse.read(gates.CHECK_RESULTS).filter("status = 'fail'"),
        "model",
        "check_name",
    ) == [
        ("fct_inventory_snapshots", "check_inventory_non_negative"),
        ("stg_supplier_orders", "unique"),
    ]


def test_invalid_county_blocks_zones_and_drivers_but_not_vehicles(
    spark, clean_dir, warehouse, tmp_path
):
    assert (
        rows_of(
            jobs.refresh_ops_dimensions(spark, clean_dir, warehouse.root), "published"
        )
        == [(True,)] * 3
    )

    zone_rows = grid_to_tab_rows(
        "ops_zone_master",
        [
            *ZONE_HEADER_ROWS,
            ["Z1", "A", "Atlantis"],
            ["Z2", "B", "nbo"],
            ["Z2", "B", "nbo"],
        ],
    )
    edited_dir = write_sources(
        tmp_path / "edited", make_clean_shop() | {"ops_zone_master": zone_rows}
    )
    assert rows_of(jobs.refresh_ops_dimensions(spark, edited_dir, warehouse.root)) == [
        ("dim_delivery_zones", 3, 2, 1, False),
        ("dim_drivers", 1, 1, 0, False),
        ("dim_vehicles", 1, 1, 0, True),
    ]
    assert rows_of(warehouse.read("dim_delivery_zones"), "zone_id") == [("Z001",)]
    assert warehouse.published(MARTS) == list(jobs.OPS_DIMENSIONS)


def test_invalid_candidate_does_not_replace_published_stock(
    spark, messy_dir, warehouse
):
    feed_df = Tables.from_folder(spark, messy_dir)["raw_inventory_snapshots"]
    valid_row = {"snapshot_date": DAY_1, "product_id": "P1", "warehouse_id": "W1"}
    negative_qty_row = valid_row | {"warehouse_id": "W2", "qty_on_hand": -1}
    rows = [
        valid_row,
        negative_qty_row,
        negative_qty_row,
        valid_row | {"product_id": None},
    ]
    invalid_df = source(
        spark,
        "raw_inventory_snapshots",
        *rows,
        valid_row | {"snapshot_date": DAY_2, "qty_reserved": -1},
    )

    assert gates.publish_stock(warehouse, "stock", invalid_df) == (5, 4, False)
    assert not warehouse.exists("stock")
    repaired_result = gates.publish_stock(
        warehouse, "stock", gates.repair_stock_feed(feed_df)
    )
    assert repaired_result.published and repaired_result.candidate_rows > 0
    assert not gates.publish_stock(warehouse, "stock", feed_df).published
    assert warehouse.read("stock").count() == repaired_result.candidate_rows


def test_backfill_overwrites_only_partitions_in_range(
    spark, clean_dir, warehouse, tmp_path
):
    jobs.build_marts(spark, clean_dir, warehouse.root, ["fct_orders"], by_date=True)
    day_1_files = warehouse.read("fct_orders", [DAY_1]).inputFiles()
    shop = make_clean_shop()
    shop["raw_orders"][0]["order_status"] = "returned"
    shop["raw_orders"][1]["order_date"] = new_date = date(2026, 10, 1)
    corrected_dir = write_sources(tmp_path / "corrected", shop)

    for _ in range(2):
        stored_df = jobs.backfill_fact(
            spark, corrected_dir, warehouse.root, DAY_2, new_date
        )
        assert rows_of(stored_df, "order_date", "order_status") == [
            (DAY_1, "delivered"),
            (new_date, "delivered"),
        ]
    assert warehouse.read("fct_orders", [DAY_1]).inputFiles() == day_1_files


def test_backfill_partitions_fact_by_date_and_rebuild_preserves_partitioning(
    spark, messy_dir, warehouse
):
    jobs.build_marts(spark, messy_dir, warehouse.root, ["fct_deliveries"])
    assert not is_partitioned_by_date(warehouse, "fct_deliveries")
    stored_df = jobs.backfill_fact(
        spark, messy_dir, warehouse.root, DAY_1, DAY_2, "fct_deliveries"
    )
    assert_matches_sql(
        stored_df.drop("delivered_date"), messy_dir, crosscheck.sql("fct_deliveries")
    )
    jobs.build_marts(spark, messy_dir, warehouse.root, ["fct_deliveries"])
    assert is_partitioned_by_date(warehouse, "fct_deliveries")


def test_backfill_rejects_reversed_date_range_before_writing(
    spark, clean_dir, tmp_path
):
    with pytest.raises(ValueError, match="must not be after"):
        jobs.backfill_fact(spark, clean_dir, str(tmp_path), DAY_2, DAY_1)
    assert list(tmp_path.iterdir()) == []


def test_each_order_line_is_accepted_or_quarantined_exactly_once(
    spark, messy_dir, warehouse
):
    for _ in range(2):
        jobs.quarantine_order_lines(spark, messy_dir, warehouse.root)
    accepted_df = warehouse.read(quarantine.ACCEPTED_LINES)
    quarantined_df = warehouse.read(quarantine.QUARANTINED_LINES)
    assert accepted_df.columns == EXPORTS["raw_order_items"].names
    assert accepted_df.count() == accepted_df.select("order_item_id").distinct().count()
    assert [(accepted_df.count() + quarantined_df.count(),)] == query_duckdb(
        messy_dir, "SELECT count(*) FROM raw_order_items"
    )


def test_interrupted_daily_run_resumes_from_failed_stage(spark, clean_dir, warehouse):
    with stop_before_publishing("fct_deliveries"), pytest.raises(Stopped):
        jobs.daily_run(spark, clean_dir, warehouse.root)
    assert rows_of(
        warehouse.read(RUN_LOG), "stage_no", "run_status", "status", "error"
    ) == [
        (1, "failed", "succeeded", None),
        (2, "failed", "failed", "Stopped: fct_deliveries"),
        (3, "failed", "skipped", None),
    ]
    tab_versions = [warehouse.current(tab) for tab in TABS]

    assert rows_of(jobs.daily_run(spark, clean_dir, warehouse.root)) == [
        (1, "load_ops_sheets", "succeeded", 3, 0),
        (2, "gated_build", "succeeded", 15, 0),
        (3, "raw_quality_scan", "succeeded", 10, 0),
    ]
    assert [warehouse.current(tab) for tab in TABS] == tab_versions
    assert (
        rows_of(warehouse.read(RUN_LOG).filter("seconds > 0"), "run_status")
        == [("succeeded",)] * 3
    )
    assert warehouse.read("fct_orders").count() == 2
    assert warehouse.read(FAILED_CHECKS).isEmpty()


def test_failed_build_skips_quality_scan_and_corrected_sheet_clears_alert(
    spark, clean_dir, warehouse, tmp_path
):
    zone_rows = grid_to_tab_rows(
        "ops_zone_master", [*ZONE_HEADER_ROWS, ["Z001", "Hill View", "Atlantis"]]
    )
    faulty_dir = write_sources(
        tmp_path / "faulty",
        make_clean_shop() | {"ops_zone_master": zone_rows, "ops_vehicle_log": []},
    )
    as_of = datetime(2026, 10, 2, 3)

    assert rows_of(jobs.daily_run(spark, faulty_dir, warehouse.root, as_of=as_of)) == [
        (1, "load_ops_sheets", "succeeded", 2, 1),
        (2, "gated_build", "failed", 13, 2),
        (3, "raw_quality_scan", "skipped", None, None),
    ]
    expected_alert = (
        as_of.date(),
        "gated_build",
        "stg_ops_zone_master",
        "accepted_values",
        "county",
        1,
    )
    assert rows_of(warehouse.read(FAILED_CHECKS)) == [expected_alert]

    assert (
        rows_of(jobs.daily_run(spark, clean_dir, warehouse.root, as_of=as_of), "status")
        == [("succeeded",)] * 3
    )
    assert warehouse.read(FAILED_CHECKS).isEmpty()
