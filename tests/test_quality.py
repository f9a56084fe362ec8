"""Test that data quality checks pass on clean data and trigger exactly at their thresholds."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from storemart import crosscheck
from storemart.models.catalog import Tables
from storemart.quality import monitoring, queries, rules, scan, suites
from storemart.session import create_local_df
from storemart.sources.schemas import SchemaError
from tests.support import (
    assert_matches_sql,
    edit_distance,
    query_duckdb,
    rows_of,
    source,
)


def test_clean_data_passes_all_checks(spark, clean_dir):
    assert (len(suites.STAGING_CHECKS), len(suites.MART_CHECKS)) == (44, 46)
    assert rows_of(queries.full_check_report(spark, clean_dir), "status") == [
        ("pass",)
    ] * len(suites.ALL_CHECKS)


def test_scan_fails_on_failures_but_not_on_warnings(spark, clean_dir, messy_dir):
    clean_results = queries.raw_quality_scan(spark, clean_dir).collect()
    assert Counter(result.status for result in clean_results) == {"pass": 9, "warn": 1}
    assert scan.get_overall_status(clean_results) == "pass"
    assert (
        scan.get_overall_status(queries.raw_quality_scan(spark, messy_dir).collect())
        == "fail"
    )


@pytest.mark.parametrize(
    ("rows", "status"),
    [(0, "warn"), (99, "warn"), (100, "pass"), (10_000, "pass"), (10_001, "warn")],
)
def test_row_count_bounds_are_inclusive(spark, rows, status):
    tables = Tables(spark, lambda _: spark.range(rows))
    assert (
        scan.scan(tables, [scan.scan_row_count("raw_orders", 100, 10_000)])
        .first()
        .status
        == status
    )


def test_overpayment_check_has_one_cent_tolerance(spark):
    cases = {
        "one cent": ("10.01", "paid"),
        "two cents": ("10.02", "paid"),
        "pending": ("99.00", "pending"),
    }
    payments = [
        {"payment_id": name, "order_id": "O1", "amount": amount, "status": status}
        for name, (amount, status) in cases.items()
    ]
    orders_df = source(spark, "raw_orders", {"order_id": "O1", "net_revenue": "10.00"})
    assert rows_of(
        rules.overpayment(source(spark, "raw_payments", *payments), orders_df),
        "payment_id",
    ) == [("two cents",)]


def test_order_totals_check_detects_stale_order_fact(spark, clean_dir):
    tables = Tables.from_folder(spark, clean_dir)
    drifted_total = F.expr("line_total + if(order_id = 'O1', 0.01, 0.02)")
    stale_tables = tables.using(
        {
            "fct_order_items": tables["fct_order_items"].withColumn(
                "line_total", drifted_total
            )
        }
    )
    assert rows_of(suites.ORDER_TOTALS.offending_rows(stale_tables), "order_id") == [
        ("O2",)
    ]


@pytest.mark.parametrize(("seconds_over", "status"), [(0, "pass"), (1, "fail")])
def test_freshness_check_uses_unrounded_age(spark, seconds_over, status):
    feeds = {
        "raw_orders": source(spark, "raw_orders", {"loaded_at": "2026-09-30T03:00"})
    }
    report_df = monitoring.check_freshness(
        feeds, datetime(2026, 10, 1, 3, 0, seconds_over)
    )
    assert rows_of(report_df, "age_minutes", "status") == [(1440, status)]


def test_missing_column_or_type_change_violates_data_contract(spark):
    payments_df = source(spark, "raw_payments")
    with pytest.raises(SchemaError, match="raw_payments lacks .* method"):
        monitoring.find_contract_violations(payments_df.drop("method"), "raw_payments")
    with pytest.raises(SchemaError, match="raw_payments.amount is double"):
        monitoring.find_contract_violations(
            payments_df.withColumn("amount", F.lit(1.0)), "raw_payments"
        )


@pytest.mark.parametrize(
    ("today", "flagged"), [(0, True), (3, False), (5, False), (6, True)]
)
def test_volume_anomaly_requires_over_25_percent_deviation_from_baseline(
    spark, today, flagged
):
    day = date(2026, 9, 30)
    rows = [(day - timedelta(weeks=weeks),) for weeks in (1, 2, 3, 4)] * 4 + [
        (day,)
    ] * today
    report_df = monitoring.detect_volume_anomalies(
        create_local_df(spark, rows, "day date"), "day", day, day
    )
    assert rows_of(report_df) == [(day, today, 4.0, flagged)]


def test_most_expensive_queries_include_only_recent_queries_with_known_cost(spark):
    now = datetime(2026, 10, 1)
    week_ago = datetime(2026, 9, 24)
    rows = [
        (1, "LOAD", now, "a", 9.0),
        (2, "QUERY", week_ago - timedelta(seconds=1), "a", 9.0),
        (3, "QUERY", now, "a", float("nan")),
        (4, "QUERY", now, "a", None),
        (5, "QUERY", now, None, 2.0),
        (5, "QUERY", now, "b", 2.0),
        (6, "QUERY", week_ago, "a", 3.0),
    ]
    schema = "job_id long, job_type string, creation_time timestamp_ntz, query_text string, gigabytes_billed double"
    top_queries_df = monitoring.most_expensive_queries(
        create_local_df(spark, rows, schema), now, count=2
    )
    assert [(job.job_id, job.query_text) for job in top_queries_df.collect()] == [
        (6, "a"),
        (5, "b"),
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir", "empty_dir"])
def test_zone_suggestions_match_brute_force_comparison(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    named_zones_sql = (
        "SELECT zone_id, zone_name FROM {{dim_delivery_zones}} WHERE zone_name > ''"
    )
    zones = query_duckdb(data_dir, crosscheck.expand_sql_references(named_zones_sql))
    unknown_zones_sql = "SELECT zone_raw, count(*) FROM {{stg_ops_driver_roster}} WHERE zone_unknown_flag GROUP BY ALL"
    expected = []
    for raw_zone, row_count in query_duckdb(
        data_dir, crosscheck.expand_sql_references(unknown_zones_sql)
    ):
        distance, zone_id, name = min(
            (edit_distance(raw_zone, name.upper()), zone_id, name)
            for zone_id, name in zones
        )
        if raw_zone:
            expected.append(
                (
                    raw_zone,
                    row_count,
                    *([zone_id, name, distance] if distance <= 2 else [None] * 3),
                )
            )
    assert rows_of(queries.suggest_zone_names(spark, data_dir)) == sorted(expected)


def test_query_cost_matches_sql_with_ties_nulls_and_duplicates(
    spark, sample_dir, tmp_path
):
    saturday = datetime(2026, 9, 5, 23, 59, 59, 999_999)
    sunday = datetime(2026, 9, 6)
    job_log_rows = [
        *[(1, saturday, "QUERY", "a", "z", 5, 1)] * 2,
        *[
            (2, saturday, "QUERY", "a", "y", 5, None),
            (3, saturday, "QUERY", "a", None, 10, 2),
        ],
        *[
            (4, saturday, "QUERY", None, None, 60, 3),
            (5, sunday, "QUERY", "a", "x", None, None),
        ],
        *[(6, None, "QUERY", "a", None, 7, 7), (7, sunday, "query", "a", None, 9, 9)],
    ]
    schema = "job_id long, creation_time timestamp_ntz, job_type string, team string, dashboard string"
    schema += ", total_bytes_billed long, total_bytes_processed long"
    create_local_df(spark, job_log_rows, schema).write.parquet(
        str(tmp_path / "job_log.parquet")
    )
    assert rows_of(queries.query_cost_by_team(spark, str(tmp_path))) == [
        (date(2026, 8, 30), "a", 3, 20, 3, 10, "y", 0.25),
        (date(2026, 8, 30), None, 1, 60, 3, 0, None, 0.75),
        (date(2026, 9, 6), "a", 1, 0, 0, 0, "x", None),
        (None, "a", 1, 7, 7, 0, None, 1.0),
    ]
    for data_dir in (str(tmp_path), sample_dir):
        assert_matches_sql(
            queries.query_cost_by_team(spark, data_dir),
            data_dir,
            crosscheck.sql("query_cost_by_team"),
        )
