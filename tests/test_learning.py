"""Test ML models against simple baselines on held-out data and check for leakage past the training cutoff."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from storemart import crosscheck
from storemart.defaults import AS_OF, TRADING_START, TRAINING_CUTOFF
from storemart.learning import queries
from storemart.learning.demand import forecast_demand
from storemart.learning.late_deliveries import predict_late_probabilities
from storemart.learning.recommendations import recommend
from storemart.learning.segments import FEATURES, behavioural_segments
from storemart.models.catalog import Tables
from storemart.reports.customers import purchase_history
from tests.support import assert_same_rows, query_duckdb, rows_of, source

FORECAST_START = date(2026, 9, 17)
FORECAST_END = date(2026, 9, 30)

SOLD_LINES_SQL = crosscheck.expand_sql_references("""
    SELECT customer_id, product_id, order_date, quantity
    FROM {{latest_lines}} JOIN {{latest_orders}} USING (order_id)
    WHERE order_status = 'delivered' AND order_date IS NOT NULL AND product_id IS NOT NULL
""")

DELIVERIES_SQL = crosscheck.expand_sql_references("""
    SELECT delivery_id, NOT on_time_flag, dispatch_at < TIMESTAMP '2026-09-01'
    FROM {{latest_deliveries}}
    WHERE delivery_status IN ('delivered', 'delivered_late') AND delivery_minutes + minutes_vs_promise IS NOT NULL
""")


def test_late_delivery_model_has_high_auc_and_beats_base_rate_brier_score(
    spark, sample_dir
):
    deliveries = query_duckdb(sample_dir, DELIVERIES_SQL)
    scored_pdf = (
        queries.predict_late_deliveries(spark, sample_dir).toArrow().to_pandas()
    )
    assert_same_rows(
        scored_pdf[["delivery_id", "was_late"]].values,
        [row[:2] for row in deliveries if not row[2]],
    )

    is_late = scored_pdf.was_late.to_numpy()
    probabilities = scored_pdf.late_probability.to_numpy()
    base_rate = np.mean([was_late for _, was_late, is_train in deliveries if is_train])
    assert np.mean(probabilities[is_late][:, None] > probabilities[~is_late]) >= 0.9
    assert np.mean((probabilities - is_late) ** 2) < 0.6 * np.mean(
        (base_rate - is_late) ** 2
    )


def test_late_probability_has_no_target_leakage(spark, messy_dir):
    deliveries_df = Tables.from_folder(spark, messy_dir)["latest_deliveries"]
    instant_arrival = F.when(
        F.to_date("dispatch_at") >= TRAINING_CUTOFF, F.col("dispatch_at")
    )
    delivered_df = deliveries_df.dropna(subset="delivered_at")
    altered_df = delivered_df.withColumn(
        "delivered_at", F.coalesce(instant_arrival, "delivered_at")
    )
    before, after = (
        dict(
            rows_of(
                predict_late_probabilities(df, TRAINING_CUTOFF),
                "delivery_id",
                "late_probability",
            )
        )
        for df in (deliveries_df, altered_df)
    )
    assert before and after == pytest.approx(before, abs=1e-6)
    assert all(0 <= probability <= 1 for probability in before.values())


def test_late_probability_defaults_to_half_without_training_data(spark, clean_dir):
    assert rows_of(queries.predict_late_deliveries(spark, clean_dir)) == [
        ("D1", False, 0.5),
        ("D2", False, 0.5),
    ]


def test_demand_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    sales_pdf = pd.DataFrame(
        query_duckdb(sample_dir, SOLD_LINES_SQL),
        columns=["customer", "product", "day", "units"],
    )
    units = sales_pdf[sales_pdf.units > 0].pivot_table("units", "product", "day", "sum")
    units = units.reindex(
        columns=pd.date_range(TRADING_START, FORECAST_END).date
    ).fillna(0)
    units = units[units.iloc[:, :-14].sum(axis=1) > 0].to_numpy()
    actual = units[:, -14:]
    baseline = np.tile(units[:, -21:-14], 2)

    forecast_pdf = (
        queries.forecast_product_demand(spark, sample_dir).toArrow().to_pandas()
    )
    forecast_pdf = forecast_pdf.pivot(index="product_id", columns="forecast_date")
    forecast = forecast_pdf.forecast_units.to_numpy()

    def compute_total_rmse(predicted: np.ndarray) -> float:
        return np.sqrt(np.mean((predicted - actual) ** 2, axis=1)).sum()

    assert np.array_equal(forecast_pdf.actual_units, actual) and (forecast >= 0).all()
    assert compute_total_rmse(forecast) <= 0.8 * compute_total_rmse(baseline)
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.15)


def test_forecast_and_recommendations_ignore_orders_after_cutoff(spark, messy_dir):
    tables = Tables.from_folder(spark, messy_dir)
    orders_df = tables["latest_orders"]
    items_df = tables["latest_order_items"]

    def run_forecast(df):
        return (
            forecast_demand(df, items_df, TRADING_START, FORECAST_START, FORECAST_END)
            .drop("actual_units")
            .collect()
        )

    assert_same_rows(
        run_forecast(orders_df),
        run_forecast(orders_df.where(orders_df.order_date < FORECAST_START)),
    )
    train_df = orders_df.where(orders_df.order_date < TRAINING_CUTOFF)
    assert rows_of(recommend(orders_df, items_df, TRAINING_CUTOFF)) == rows_of(
        recommend(train_df, items_df, TRAINING_CUTOFF)
    )


def test_clusters_have_low_inertia_and_assign_customers_to_nearest_centroid(
    spark, sample_dir
):
    customers_pdf = queries.cluster_customers(spark, sample_dir).toArrow().to_pandas()
    rfm_sql = crosscheck.expand_sql_references("""
        SELECT customer_id, DATE '2026-10-01' - max(order_date), count(*), coalesce(sum(net_revenue), 0)
        FROM {{latest_orders}}
        WHERE order_status = 'delivered' AND order_date IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY ALL
    """)
    assert_same_rows(
        customers_pdf.drop(columns="cluster_no").values,
        query_duckdb(sample_dir, rfm_sql),
    )

    log_features = np.log1p(customers_pdf[list(FEATURES)].to_numpy(float).clip(0))
    scaled = (log_features - log_features.mean(0)) / log_features.std(0)
    labels = customers_pdf.cluster_no.to_numpy() - 1
    centroids = np.array([scaled[labels == label].mean(0) for label in range(4)])
    assert ((scaled - centroids[labels]) ** 2).sum() <= 0.35 * (scaled**2).sum()
    assert (
        np.mean(((scaled[:, None] - centroids) ** 2).sum(2).argmin(1) == labels) >= 0.98
    )
    assert (np.diff(centroids[:, FEATURES.index("net_revenue")]) < 0).all()


@pytest.mark.parametrize("customers", [1, 3])
def test_identical_customers_share_one_segment(spark, customers):
    base_order = {"order_status": "delivered", "order_date": "2026-09-01"}
    orders_df = source(
        spark,
        "raw_orders",
        *[base_order | {"customer_id": f"C{n}"} for n in range(customers)],
    )
    assert (
        rows_of(behavioural_segments(purchase_history(orders_df, AS_OF)), "cluster_no")
        == [(1,)] * customers
    )


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_recommendations_fill_top_k_with_unpurchased_products_and_approach_popularity_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for customer, product, order_date, _ in query_duckdb(data_dir, SOLD_LINES_SQL):
        if customer is not None:
            (train_purchases if order_date < TRAINING_CUTOFF else holdout_purchases)[
                customer
            ].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(dict)
    for customer, rank, product in queries.recommend_products(
        spark, data_dir
    ).collect():
        recommendations[customer][rank] = product
    assert recommendations.keys() <= train_purchases.keys()
    hits = baseline_hits = 0
    for customer, purchased in train_purchases.items():
        eligible = [
            product for product in popularity_ranking if product not in purchased
        ]
        assert sorted(recommendations[customer]) == list(
            range(1, len(eligible[:5]) + 1)
        )
        assert len(set(recommendations[customer].values()) & set(eligible)) == len(
            recommendations[customer]
        )
        hits += len(
            holdout_purchases[customer] & set(recommendations[customer].values())
        )
        baseline_hits += len(holdout_purchases[customer] & set(eligible[:5]))
    assert hits >= 0.85 * baseline_hits


def test_co_purchased_product_outranks_more_popular_unrelated_product(spark):
    baskets = [["tea", "milk"]] * 6 + [["soap"]] * 8 + [["rice"]] * 7 + [["tea"]]
    base_order = {"order_status": "delivered", "order_date": "2026-06-01"}
    order_rows = [
        base_order | {"order_id": str(n), "customer_id": str(n)}
        for n in range(len(baskets))
    ]
    orders_df = source(spark, "raw_orders", *order_rows)
    item_rows = [
        {"order_id": str(n), "product_id": product}
        for n, basket in enumerate(baskets)
        for product in basket
    ]
    recommendations_df = recommend(
        orders_df, source(spark, "raw_order_items", *item_rows), TRAINING_CUTOFF
    )
    tea_buyer_df = recommendations_df.where(
        recommendations_df.customer_id == str(len(baskets) - 1)
    )
    assert rows_of(tea_buyer_df, "pick_no", "product_id") == [
        (1, "milk"),
        (2, "soap"),
        (3, "rice"),
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_late_deliveries,
        queries.forecast_product_demand,
        queries.cluster_customers,
        queries.recommend_products,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
