"""Definitions of the fourteen daily metrics, shared by batch tables, dashboards and streaming jobs."""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.functions.aggregates import sum_money, sum_or_zero
from storemart.functions.dates import days_between, timestamp_ntz_literal
from storemart.functions.numbers import coalesce_zero, ratio
from storemart.models.facts import is_completed, is_sale
from storemart.operators.combine import merge_single_row_summaries

# The column that determines the metric date for each feed. Order lines use the date of their order.
DATE_COLUMN_BY_TABLE = {
    "raw_orders": "order_date",
    "raw_deliveries": "delivered_at",
    "raw_inventory_snapshots": "snapshot_date",
}

# These are null on days without activity; all other metrics default to 0.
RATIO_METRICS = ("average_order_value", "on_time_delivery_rate", "avg_delivery_minutes")

# Additive order metrics that do not require order lines.
HEADER_SUM_METRICS = (
    "total_orders",
    "gmv",
    "net_revenue",
    "total_discount",
    "total_delivery_fees",
)


def order_measures() -> dict[str, Column]:
    """Return the aggregate expressions for delivered orders, keyed by metric name."""
    return {
        "total_orders": F.count("*"),
        "gmv": sum_money("gross_amount"),
        "net_revenue": sum_money("net_revenue"),
        "total_discount": sum_money("discount_amount"),
        "total_delivery_fees": sum_money("delivery_fee"),
        "total_items": sum_or_zero("item_count"),
        "total_units": sum_or_zero("total_quantity"),
        "total_gross_margin": sum_money("gross_margin"),
        "average_order_value": ratio(F.sum("net_revenue"), F.count("*")),
    }


def delivery_measures() -> dict[str, Column]:
    """Return the aggregate expressions for completed deliveries, keyed by metric name."""
    return {
        "deliveries_delivered": F.count("*"),
        "deliveries_on_time": F.count_if("on_time_flag"),
        "on_time_delivery_rate": ratio(F.count_if("on_time_flag"), F.count("*")),
        "avg_delivery_minutes": F.avg("delivery_minutes"),
    }


def alias_measures(
    measures: Mapping[str, Column], only: Collection[str] | None = None
) -> list[Column]:
    """Return the measures as aliased aggregates, restricted to the names in `only` if provided."""
    return [
        measure.alias(name)
        for name, measure in measures.items()
        if only is None or name in only
    ]


def order_metrics_daily(
    orders: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Aggregate metrics for delivered orders by order date."""
    by_day = orders.filter(is_sale()).groupBy(F.col("order_date").alias("metric_date"))
    return by_day.agg(*alias_measures(order_measures(), only))


def delivery_metrics_daily(deliveries: DataFrame) -> DataFrame:
    """Aggregate metrics for completed deliveries by delivery date."""
    by_day = deliveries.filter(is_completed()).groupBy(
        F.to_date("delivered_at").alias("metric_date")
    )
    return by_day.agg(*alias_measures(delivery_measures()))


def stockouts_daily(stock: DataFrame) -> DataFrame:
    """Count stockout snapshots per day. A product that is out of stock in two warehouses counts twice."""
    by_day = stock.groupBy(F.col("snapshot_date").alias("metric_date"))
    return by_day.agg(F.count_if("stockout_flag").alias("stockout_products"))


def align_by_date(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Full outer join daily series on `metric_date`. Null dates never match, so those rows stay separate."""
    aligned = first
    for series in others:
        aligned = aligned.join(series, "metric_date", "full")
    return aligned.withColumns(
        {
            name: coalesce_zero(name)
            for name in aligned.columns[1:]
            if name not in RATIO_METRICS
        }
    )


def metrics_daily(
    orders: DataFrame, deliveries: DataFrame, stock: DataFrame
) -> DataFrame:
    """Compute all daily metrics. Each fact table is aggregated to one row per day before joining."""
    return align_by_date(
        order_metrics_daily(orders),
        delivery_metrics_daily(deliveries),
        stockouts_daily(stock),
    )


def mart_health(
    metrics: DataFrame,
    orders: DataFrame,
    deliveries: DataFrame,
    stock: DataFrame,
    line_tallies: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return a single-row summary of mart freshness and row counts."""
    latest_date = F.max("metric_date")
    summary = merge_single_row_summaries(
        metrics.agg(
            latest_date.alias("latest_metric_date"),
            days_between(latest_date, F.lit(as_of.date())).alias(
                "metric_freshness_lag_days"
            ),
        ),
        orders.agg(
            F.count("*").alias("total_orders"),
            F.max("order_date").alias("latest_order_date"),
        ),
        deliveries.agg(F.count("*").alias("total_deliveries")),
        stock.agg(F.count("*").alias("total_inventory_rows")),
        line_tallies.agg(sum_or_zero("lines").alias("total_order_items")),
    )
    leading_columns = summary.drop("latest_order_date").columns
    return summary.select(
        timestamp_ntz_literal(as_of).alias("checked_at"),
        *leading_columns,
        "latest_order_date"
    )
