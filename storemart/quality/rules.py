"""Business rule checks, each returning the rows that violate the rule."""

import operator
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.functions.numbers import MONEY_TOTAL_TYPE
from storemart.functions.text import reconcile_id
from storemart.models.facts import is_completed
from storemart.operators.joins import salted_join
from storemart.operators.series import consecutive_day_run_id
from storemart.sources.schemas import SNAPSHOT_KEY, STOCK_QUANTITIES

# Amounts that differ by no more than this are treated as equal.
TOLERANCE = Decimal("0.01")

# Metrics that must not be negative. Gross margin is excluded because it can be.
NON_NEGATIVE_METRICS = (
    "gmv",
    "net_revenue",
    "total_orders",
    "total_items",
    "average_order_value",
    "avg_delivery_minutes",
    "stockout_products",
)


def any_negative(*columns: str) -> Column:
    """Return whether any of the columns is negative, or null if none is and at least one is null."""
    return reduce(operator.or_, [F.col(name) < 0 for name in columns])


def has_invalid_delivery_times() -> Column:
    """Return whether a delivery, joined to its order, was dispatched before the order or delivered before dispatch."""
    return (F.col("dispatch_at") < F.col("order_timestamp")) | (
        F.col("delivered_at") < F.col("dispatch_at")
    )


def is_overpayment(tolerance: Decimal = TOLERANCE) -> Column:
    """Return whether a payment, joined to its order, has status `paid` and exceeds the net revenue."""
    return (F.col("status") == "paid") & (
        F.col("amount") - F.col("net_revenue") > tolerance
    )


def is_over_received() -> Column:
    """Return whether a purchase order's received quantity exceeds the ordered quantity."""
    return F.col("received_qty") > F.col("ordered_qty")


def delivery_timing(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Return deliveries dispatched before their order was placed or delivered before dispatch."""
    delivery_times = deliveries.select(
        "delivery_id", "order_id", "dispatch_at", "delivered_at"
    )
    invalid_deliveries = salted_join(
        delivery_times, orders.select("order_id", "order_timestamp"), "order_id"
    ).filter(has_invalid_delivery_times())
    return invalid_deliveries.select(
        "delivery_id", "order_id", "order_timestamp", "dispatch_at", "delivered_at"
    )


def negative_inventory(snapshots: DataFrame) -> DataFrame:
    """Return snapshots with a negative quantity."""
    return snapshots.filter(any_negative(*STOCK_QUANTITIES)).select(
        *SNAPSHOT_KEY, *STOCK_QUANTITIES
    )


def metric_bounds(metrics: DataFrame) -> DataFrame:
    """Return the days on which a metric is outside its valid range."""
    delivered_count = F.col("deliveries_delivered")
    return metrics.filter(
        any_negative(*NON_NEGATIVE_METRICS)
        | ~F.col("on_time_delivery_rate").between(0, 1)
        | ((delivered_count > 0) & (F.col("deliveries_on_time") > delivered_count))
    )


def order_totals(
    orders: DataFrame, lines: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return orders whose subtotal differs from the sum of their line items, a sign of stale or duplicate rows."""
    line_totals = lines.groupBy("order_id").agg(
        F.sum("line_total").cast(MONEY_TOTAL_TYPE).alias("summed_line_total")
    )
    orders_with_totals = salted_join(
        orders.select("order_id", "items_subtotal"),
        line_totals,
        "order_id",
        unique_right=True,
    )
    return orders_with_totals.filter(
        F.abs(F.col("items_subtotal") - F.col("summed_line_total")) > tolerance
    )


def net_revenue(orders: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Return orders whose net revenue is not gross minus discount plus fee. Metrics sum the source value as is."""
    expected = (
        F.col("gross_amount") - F.col("discount_amount") + F.col("delivery_fee")
    ).cast(MONEY_TOTAL_TYPE)
    return orders.filter(F.abs(F.col("net_revenue") - expected) > tolerance).select(
        "order_id",
        "order_date",
        "order_status",
        "net_revenue",
        expected.alias("expected_net_revenue"),
    )


def find_unmatched_zone_ids(
    feed_df: DataFrame, column: str, zones: DataFrame
) -> DataFrame:
    """Return a feed's zone IDs that have no match in the sheet even after prefix normalization, with row counts.

    `listed_as` holds the sheet's ID when the two differ only in case, which means the fix belongs in the source system.
    """
    zone_counts = (
        feed_df.dropna(subset=[column])
        .groupBy(F.col(column).alias("zone_id"))
        .agg(F.count("*").alias("row_count"))
    )
    known_zones = zones.select(F.col("zone_id").alias("listed_as"))
    unmatched_zones = zone_counts.join(
        known_zones, reconcile_id("zone_id") == F.col("listed_as"), "left_anti"
    )
    return unmatched_zones.join(
        known_zones, reconcile_id(F.upper("zone_id")) == F.col("listed_as"), "left"
    )


def overpayment(
    payments: DataFrame, orders: DataFrame, tolerance: Decimal = TOLERANCE
) -> DataFrame:
    """Return payments with status `paid` that exceed their order's net revenue. Payments are not summed per order."""
    paid_payments = payments.filter(F.col("status") == "paid").select(
        "payment_id", "order_id", "status", "amount"
    )
    overpayments = salted_join(
        paid_payments, orders.select("order_id", "net_revenue"), "order_id"
    ).filter(is_overpayment(tolerance))
    return overpayments.selectExpr(
        "payment_id",
        "order_id",
        "amount AS paid_amount",
        "net_revenue AS order_net_revenue",
    )


def over_receipt(supplier_orders: DataFrame) -> DataFrame:
    """Return purchase orders whose received quantity exceeds the ordered quantity."""
    return supplier_orders.filter(is_over_received())


def find_perfect_on_time_streaks(deliveries: DataFrame, min_days: int = 3) -> DataFrame:
    """Return streaks of consecutive days with no late deliveries, per zone and overall (null `zone_id`).

    Occasional delays are normal, so a long streak suggests that late deliveries are not being reported.
    """
    completed = deliveries.filter(is_completed() & F.col("delivered_at").isNotNull())
    on_time_days = (
        completed.withColumn("day", F.to_date("delivered_at"))
        .groupingSets([["zone_id", "day"], ["day"]], "zone_id", "day")
        .agg(
            F.count("*").alias("deliveries"),
            F.every("on_time_flag").alias("perfect"),
            (F.grouping("zone_id") == 1).alias("all_zones"),
        )
        .filter(F.col("perfect") & (F.col("all_zones") | F.col("zone_id").isNotNull()))
    )
    streaks = on_time_days.withColumn(
        "run", consecutive_day_run_id(["zone_id"], "day")
    ).groupBy("zone_id", "run")
    return (
        streaks.agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.count("*").alias("run_days"),
            F.sum("deliveries").alias("deliveries"),
        )
        .filter(F.col("run_days") >= min_days)
        .drop("run")
    )
