"""Report entry points. Each reads a directory holding either a warehouse with stored marts or only raw sources."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storemart.defaults import AS_OF, TRADING_START
from storemart.models import metrics
from storemart.models.catalog import PUBLISHED, Tables
from storemart.reports import (
    adhoc,
    customers,
    dashboards,
    estimates,
    logistics,
    sales,
    stock,
)
from storemart.reports.dashboards import DASHBOARD_DAYS

TOP_REVENUE_DAYS_SQL = """
SELECT metric_date, total_orders, net_revenue, on_time_delivery_rate
FROM published_daily_metrics
WHERE metric_date IS NOT NULL
ORDER BY net_revenue DESC, metric_date
"""


def _load_recent_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime, days: int, *series: str
) -> DataFrame:
    """Load the last `days` days of stored metrics, or compute only the requested `series` if none are stored.

    Inputs are filtered by date first, because Spark cannot push the predicate through the joins to every scan.
    """
    tables = Tables.as_served(spark, data_dir)
    if tables.is_given("metrics_daily"):
        return dashboards.recent_daily_metrics(tables["metrics_daily"], as_of, days)
    load_recent = partial(
        tables.for_days, wanted=lambda day: day >= as_of.date() - timedelta(days=days)
    )
    builders = {
        "orders": lambda: metrics.order_metrics_daily(load_recent("fct_orders")),
        "order_counts": lambda: metrics.order_metrics_daily(
            load_recent("stg_orders"), only=["total_orders"]
        ),
        "deliveries": lambda: metrics.delivery_metrics_daily(
            load_recent("fct_deliveries")
        ),
        "stockouts": lambda: metrics.stockouts_daily(load_recent("int_stock_levels")),
    }
    return metrics.align_by_date(
        *[
            dashboards.recent_daily_metrics(builders[name](), as_of, days)
            for name in series
        ]
    )


def recent_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = DASHBOARD_DAYS,
) -> DataFrame:
    """Return daily metrics for the dashboard charts over the last `days` days (default 90)."""
    return _load_recent_metrics(
        spark, data_dir, as_of, days, "orders", "deliveries", "stockouts"
    ).orderBy("metric_date")


def operations_kpis(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = DASHBOARD_DAYS,
) -> DataFrame:
    """Return the operations dashboard KPIs for the last `days` days (default 90)."""
    return dashboards.operations_kpis(
        _load_recent_metrics(
            spark, data_dir, as_of, days, "order_counts", "deliveries", "stockouts"
        )
    )


def commercial_kpis(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = DASHBOARD_DAYS,
) -> DataFrame:
    """Return the commercial dashboard KPIs for the last `days` days (default 90)."""
    return dashboards.commercial_kpis(
        _load_recent_metrics(spark, data_dir, as_of, days, "orders")
    )


def finance_kpis(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = DASHBOARD_DAYS,
) -> DataFrame:
    """Return the finance dashboard KPIs for the last `days` days (default 90)."""
    return dashboards.finance_kpis(
        _load_recent_metrics(spark, data_dir, as_of, days, "orders")
    )


def on_time_rate_last_week(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return the on-time rate of completed deliveries over the last `days` days (default 7)."""
    return dashboards.on_time_rate(
        _load_recent_metrics(spark, data_dir, as_of, days, "deliveries"), as_of, days
    )


def weekly_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, revenue and on-time rate per calendar week, split into weekdays and weekend."""
    return dashboards.weekly_trading(Tables.as_served(spark, data_dir)["metrics_daily"])


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and share per segment, ranked largest first."""
    return dashboards.segment_share(
        Tables.as_served(spark, data_dir)["published_customers_summary"]
    )


def customer_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count per acquisition channel, ranked largest first."""
    summary = Tables.as_served(spark, data_dir)["published_customers_summary"]
    return dashboards.count_customers_by(summary, "acquisition_channel")


def signups_by_month(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return customer signups per month over the last 24 months."""
    return dashboards.signups_by_month(
        Tables.as_served(spark, data_dir)["dim_customers"], as_of
    ).orderBy("month")


def customer_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the customer dashboard KPIs."""
    tables = Tables.as_served(spark, data_dir)
    signups = dashboards.signups_by_month(tables["dim_customers"], as_of)
    return dashboards.customer_kpis(tables["published_customers_summary"], signups)


def top_categories_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product categories in descending order of average margin."""
    return dashboards.top_categories_by_margin(
        Tables.as_served(spark, data_dir)["published_products_summary"]
    )


def query_published_views(
    spark: SparkSession, data_dir: str, text: str = TOP_REVENUE_DAYS_SQL
) -> DataFrame:
    """Register the published views and run a single SELECT over them. The default query lists the top revenue days."""
    Tables.as_served(spark, data_dir).register(PUBLISHED)
    return adhoc.query_published(spark, text)


def category_margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and gross margin by month and category, with subtotals."""
    tables = Tables.as_served(spark, data_dir)
    return sales.category_margins(
        tables["latest_orders"], tables["latest_order_items"], tables["stg_products"]
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by delivered revenue in each category."""
    tables = Tables.as_served(spark, data_dir)
    return sales.top_products(
        tables["latest_orders"], tables["latest_order_items"], tables["stg_products"]
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that are frequently bought together, with confidence and lift."""
    return sales.pair_affinity(Tables.as_served(spark, data_dir)["latest_order_items"])


def rolling_revenue_trend(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    trading_start: date = TRADING_START,
) -> DataFrame:
    """Return daily net revenue per channel up to yesterday, with rolling sums and week-over-week growth."""
    orders = Tables.as_served(spark, data_dir)["latest_orders"]
    return sales.revenue_trend(orders, trading_start, as_of.date() - timedelta(days=1))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total payments against its amount due."""
    tables = Tables.as_served(spark, data_dir)
    return sales.reconcile_payments(tables["latest_orders"], tables["latest_payments"])


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate of each monthly signup cohort by months since signup."""
    tables = Tables.as_served(spark, data_dir)
    return customers.cohort_retention(tables["dim_customers"], tables["latest_orders"])


def customer_value_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return recency, frequency and monetary value per customer, ranked to show revenue concentration."""
    tables = Tables.as_served(spark, data_dir)
    return customers.value_summary(
        tables["dim_customers"], tables["latest_orders"], as_of
    )


def zone_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly delivery performance per zone, with its county and dispatch hub."""
    tables = Tables.as_served(spark, data_dir)
    return logistics.zone_performance(
        tables["latest_deliveries"], tables["dim_delivery_zones"]
    )


def roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rostered drivers with dispatched deliveries per zone and day."""
    tables = Tables.as_served(spark, data_dir)
    return logistics.roster_coverage(
        tables["stg_ops_driver_roster"],
        tables["dim_delivery_zones"],
        tables["latest_deliveries"],
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's fill rate and actual versus agreed lead time."""
    tables = Tables.as_served(spark, data_dir)
    return stock.supplier_scorecard(
        tables["dim_suppliers"], tables["latest_supplier_orders"]
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of consecutive out-of-stock days per product and warehouse."""
    return stock.stockout_episodes(
        Tables.as_served(spark, data_dir)["latest_inventory_snapshots"]
    )


def stock_days_of_cover(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return days of stock cover per product and warehouse, flagged against the supplier's lead time."""
    tables = Tables.as_served(spark, data_dir)
    return stock.days_of_cover(
        tables["raw_inventory_snapshots"],
        tables["latest_orders"],
        tables["latest_order_items"],
        tables["stg_products"],
        tables["stg_suppliers"],
        as_of,
    )


def lines_sold_out_of_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines placed while the product's last known stock level was zero or negative."""
    tables = Tables.as_served(spark, data_dir)
    return stock.find_lines_sold_out_of_stock(
        tables["latest_orders"],
        tables["latest_order_items"],
        tables["latest_inventory_snapshots"],
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per day and over the trailing 30 days."""
    return estimates.active_customers(Tables.as_served(spark, data_dir)["stg_orders"])


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery minutes per zone."""
    return estimates.delivery_percentiles(
        Tables.as_served(spark, data_dir)["fct_deliveries"]
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that account for roughly 0.1% or more of all order lines, with estimated line counts."""
    return estimates.best_sellers(Tables.as_served(spark, data_dir)["stg_order_items"])
