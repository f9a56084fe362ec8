"""KPIs and chart data for the operations, commercial, finance and customer dashboards.

KPI averages are unweighted means of the daily values. By contrast, `on_time_rate`
is a ratio of sums.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.functions.aggregates import sum_money, sum_or_zero
from storemart.functions.numbers import coalesce_zero, ratio
from storemart.models.dimensions import date_parts
from storemart.models.metrics import alias_measures
from storemart.operators.combine import merge_single_row_summaries, union_all
from storemart.operators.ranking import rank_by_value, share_of_total

DASHBOARD_DAYS = 90
SIGNUP_MONTHS = 24


def recent_daily_metrics(
    metrics: DataFrame, as_of: datetime, days: int = DASHBOARD_DAYS
) -> DataFrame:
    """Filter daily metrics to dates from `days` days before `as_of` onward."""
    return metrics.filter(F.col("metric_date") >= as_of.date() - timedelta(days=days))


def kpi_aggregations() -> dict[str, Column]:
    """Return KPI aggregate expressions by name. `margin_pct` is a fraction of revenue, or 0 if there is no revenue."""
    return {
        "total_orders": sum_or_zero("total_orders"),
        "total_gmv": sum_money("gmv"),
        "total_net_revenue": sum_money("net_revenue"),
        "total_discount": sum_money("total_discount"),
        "total_delivery_fees": sum_money("total_delivery_fees"),
        "total_units": sum_or_zero("total_units"),
        "total_gross_margin": sum_money("total_gross_margin"),
        "avg_order_value": F.avg("average_order_value"),
        "avg_on_time_rate": F.avg("on_time_delivery_rate"),
        "avg_delivery_minutes": F.avg("avg_delivery_minutes"),
        "avg_stockouts": F.avg("stockout_products"),
        "margin_pct": coalesce_zero(
            ratio(F.sum("total_gross_margin"), F.sum("net_revenue"))
        ),
    }


def operations_kpis(metrics: DataFrame) -> DataFrame:
    """Return total orders and the daily averages of on-time rate, delivery time and stockouts."""
    kpi_names = (
        "total_orders",
        "avg_on_time_rate",
        "avg_delivery_minutes",
        "avg_stockouts",
    )
    return metrics.agg(*alias_measures(kpi_aggregations(), kpi_names))


def commercial_kpis(metrics: DataFrame) -> DataFrame:
    """Return total GMV, net revenue and units, and the mean of the daily average order values."""
    return metrics.agg(
        *alias_measures(
            kpi_aggregations(),
            ("total_gmv", "total_net_revenue", "total_units", "avg_order_value"),
        )
    )


def finance_kpis(metrics: DataFrame) -> DataFrame:
    """Return total net revenue, discounts, delivery fees and gross margin, and the margin rate."""
    kpi_names = (
        "total_net_revenue",
        "total_discount",
        "total_delivery_fees",
        "total_gross_margin",
        "margin_pct",
    )
    return metrics.agg(*alias_measures(kpi_aggregations(), kpi_names))


def period_kpis(
    metrics: DataFrame,
    as_of: datetime,
    lookback_days: Iterable[int] = (DASHBOARD_DAYS,),
) -> DataFrame:
    """Return one row of operations, commercial and finance KPIs per lookback period, even if it has no data."""
    return union_all(
        recent_daily_metrics(metrics, as_of, days).agg(
            F.lit(days).cast("long").alias("period_days"),
            F.date_sub(F.lit(as_of.date()), days).alias("from_date"),
            F.count("*").alias("metric_days"),
            *alias_measures(kpi_aggregations()),
        )
        for days in sorted(set(lookback_days))
    )


def period_charts(
    metrics: DataFrame,
    as_of: datetime,
    lookback_days: Iterable[int] = (DASHBOARD_DAYS,),
) -> DataFrame:
    """Return the daily metrics for each lookback period, ordered by `period_days` and date."""
    return union_all(
        recent_daily_metrics(metrics, as_of, days).select(
            F.lit(days).cast("long").alias("period_days"), "*"
        )
        for days in set(lookback_days)
    ).orderBy("period_days", "metric_date")


def on_time_rate(metrics: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Return the overall on-time delivery rate for the `as_of` date and the preceding `days` days."""
    period_metrics = recent_daily_metrics(metrics, as_of, days).filter(
        F.col("metric_date") <= as_of.date()
    )
    counts = period_metrics.agg(
        *[
            sum_or_zero(name).alias(name)
            for name in ("deliveries_delivered", "deliveries_on_time")
        ]
    )
    return counts.withColumn(
        "on_time_rate", ratio("deliveries_on_time", "deliveries_delivered")
    )


def count_customers_by(summary: DataFrame, group_column: str) -> DataFrame:
    """Aggregate the published customer summary by `group_column` and rank the groups, largest first."""
    counts = summary.groupBy(group_column).agg(
        F.sum("customer_count").alias("customer_count")
    )
    return counts.withColumn("size_rank", rank_by_value("customer_count", group_column))


def segment_share(summary: DataFrame) -> DataFrame:
    """Return each segment's customer count and share of all customers."""
    share = share_of_total("customer_count").alias("customer_share")
    return count_customers_by(summary, "segment").select(
        "segment", "customer_count", share, "size_rank"
    )


def signups_by_month(
    customers: DataFrame, as_of: datetime, months: int = SIGNUP_MONTHS
) -> DataFrame:
    """Count signups per calendar month. The cutoff can fall mid-month, so the first month may be partial."""
    recent_signups = customers.filter(
        F.col("signup_date") >= F.add_months(F.lit(as_of.date()), -months)
    )
    return recent_signups.groupBy(F.trunc("signup_date", "month").alias("month")).agg(
        F.count("*").alias("signups")
    )


def customer_kpis(summary: DataFrame, signups: DataFrame) -> DataFrame:
    """Return customer and segment counts, the largest segment and channel, and the latest month's signups."""
    largest_count = coalesce_zero(F.min_by("customer_count", "size_rank"))
    return merge_single_row_summaries(
        count_customers_by(summary, "segment").agg(
            sum_or_zero("customer_count").alias("total_customers"),
            F.count("*").alias("segment_count"),
            F.min_by("segment", "size_rank").alias("top_segment"),
            largest_count.alias("top_segment_count"),
        ),
        count_customers_by(summary, "acquisition_channel").agg(
            F.min_by("acquisition_channel", "size_rank").alias("top_channel"),
            largest_count.alias("top_channel_count"),
        ),
        signups.agg(
            coalesce_zero(F.max_by("signups", "month")).alias("latest_month_signups")
        ),
    )


def top_categories_by_margin(products_summary: DataFrame) -> DataFrame:
    """Return product categories in descending order of average margin."""
    return products_summary.orderBy("margin_rank").select("category", "avg_margin")


def weekly_trading(metrics: DataFrame) -> DataFrame:
    """Aggregate daily metrics by week, split into weekdays and weekend. Rows with a null date are dropped."""
    daily_metrics = metrics.dropna(subset=["metric_date"]).withColumns(
        date_parts(F.col("metric_date"))
    )
    return daily_metrics.groupBy("year", "week", "is_weekend").agg(
        F.min("metric_date").alias("first_date"),
        F.count("*").alias("trading_days"),
        sum_or_zero("total_orders").alias("total_orders"),
        sum_money("net_revenue").alias("net_revenue"),
        ratio(F.sum("deliveries_on_time"), F.sum("deliveries_delivered")).alias(
            "on_time_rate"
        ),
    )
