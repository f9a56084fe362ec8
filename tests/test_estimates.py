"""Tests that sketch estimates stay within their error bounds, including on inputs too large for exact results."""

from datetime import timedelta

import numpy as np
import pytest

from storemart.models.catalog import Tables
from storemart.reports import estimates


@pytest.fixture(params=["messy_dir", "empty_dir", "large"])
def tables(spark, request):
    if request.param != "large":
        return Tables.from_folder(spark, request.getfixturevalue(request.param))
    large_df = spark.range(400_000, numPartitions=8).selectExpr(
        "'delivered' AS order_status",
        "date_add(DATE '2026-06-01', int(id % 5) * 10) AS order_date",
        "string(int(rand(1) * 150000)) AS customer_id",
        "string(int(pow(200000, rand(2)))) AS product_id",
        "'delivered' AS delivery_status",
        "if(id % 3 = 0, NULL, 'Z1') AS zone_id",
        "bigint(exp(8 + randn(3))) AS delivery_minutes",
    )
    return dict.fromkeys(["stg_orders", "stg_order_items", "fct_deliveries"], large_df)


def test_active_customer_estimates_are_within_five_percent(tables):
    delivered_df = (
        tables["stg_orders"]
        .where("order_status = 'delivered'")
        .select("order_date", "customer_id")
        .dropna()
    )
    customers_by_day = {
        day: list(group.customer_id)
        for day, group in delivered_df.toArrow().to_pandas().groupby("order_date")
    }
    actual = estimates.active_customers(tables["stg_orders"]).collect()
    assert sorted(row.order_date for row in actual) == sorted(customers_by_day)
    for day, order_rows, daily_estimate, monthly_estimate in actual:
        monthly_customers = set().union(
            *[
                ids
                for order_date, ids in customers_by_day.items()
                if day - timedelta(days=30) < order_date <= day
            ]
        )
        assert order_rows == len(customers_by_day[day])
        assert (daily_estimate, monthly_estimate) == pytest.approx(
            (len(set(customers_by_day[day])), len(monthly_customers)), rel=0.05
        )


def test_percentiles_are_observed_values_within_rank_error(tables):
    completed_filter = "delivery_status IN ('delivered', 'delivered_late') AND delivery_minutes IS NOT NULL"
    deliveries_pdf = (
        tables["fct_deliveries"]
        .where(completed_filter)
        .select("zone_id", "delivery_minutes")
        .toArrow()
        .to_pandas()
    )
    minutes_by_zone = {
        zone: group.delivery_minutes.to_numpy()
        for zone, group in deliveries_pdf.fillna("none").groupby("zone_id")
    }
    actual = estimates.delivery_percentiles(tables["fct_deliveries"]).collect()
    assert len(actual) == len(minutes_by_zone)
    for zone, delivery_count, *percentiles in actual:
        minutes = minutes_by_zone[zone or "none"]
        assert delivery_count == len(minutes)
        for quantile, value in zip([0.5, 0.9, 0.99], percentiles, strict=True):
            assert value in minutes
            assert (
                np.mean(minutes < value) - 0.005
                <= quantile
                <= np.mean(minutes <= value) + 0.005
            )


def test_best_sellers_include_all_heavy_hitters_and_exclude_rare_products(tables):
    exact_counts = dict(
        tables["stg_order_items"]
        .dropna(subset="product_id")
        .groupBy("product_id")
        .count()
        .collect()
    )
    total = sum(exact_counts.values())
    actual = estimates.best_sellers(tables["stg_order_items"]).collect()
    assert {
        product_id
        for product_id, line_count in exact_counts.items()
        if line_count >= total * 0.001
    } <= {row.product_id for row in actual}
    for product_id, estimated_count, total_lines in actual:
        assert total_lines == total
        assert (
            abs(estimated_count - exact_counts[product_id])
            <= total * 0.0005
            <= exact_counts[product_id]
        )
