"""Entry points that compute each model directly from a directory of raw sources, without persisting anything.

`mart_health` and the published views reflect what consumers see, so they read the directory's materialized marts.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from storemart.defaults import AS_OF
from storemart.functions.contacts import normalize_phone
from storemart.functions.dates import parse_mixed_date
from storemart.functions.numbers import parse_amount
from storemart.models import dimensions, metrics, published, staging
from storemart.models.catalog import MARTS, Tables
from storemart.operators.combine import union_with_label
from storemart.sources.warehouse import Warehouse


def _load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Tables.from_folder(spark, data_dir)[name]


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the mixed-format date in each driver roster and vehicle log row."""
    date_cols = {
        "ops_driver_roster": parse_mixed_date("date", staging.ROSTER_DATE_FORMATS),
        "ops_vehicle_log": parse_mixed_date(
            "last_service", staging.SERVICE_DATE_FORMATS
        ),
    }
    tables = Tables.from_folder(spark, data_dir)
    return union_with_label(
        "tab",
        {
            tab: tables[tab].select("row_no", col.alias("parsed_date"))
            for tab, col in date_cols.items()
        },
    )


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the phone number in each driver roster row to E.164 format."""
    return _load_table(spark, data_dir, "ops_driver_roster").select(
        "row_no", normalize_phone("phone").alias("phone_e164")
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the cost in each vehicle log row."""
    return _load_table(spark, data_dir, "ops_vehicle_log").select(
        "row_no", parse_amount("cost").alias("cost_kes")
    )


def stg_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier list with typed columns."""
    return _load_table(spark, data_dir, "stg_suppliers")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product catalogue with typed columns."""
    return _load_table(spark, data_dir, "stg_products")


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer accounts with typed columns."""
    return _load_table(spark, data_dir, "stg_customers")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the order feed with typed columns."""
    return _load_table(spark, data_dir, "stg_orders")


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the order line feed with typed columns."""
    return _load_table(spark, data_dir, "stg_order_items")


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the payment feed with typed columns."""
    return _load_table(spark, data_dir, "stg_payments")


def stg_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the delivery feed with typed columns and zone ids normalized to the spreadsheet's format."""
    return _load_table(spark, data_dir, "stg_deliveries")


def stg_inventory_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the inventory snapshot feed with typed columns."""
    return _load_table(spark, data_dir, "stg_inventory_snapshots")


def stg_supplier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the purchase order feed with typed columns."""
    return _load_table(spark, data_dir, "stg_supplier_orders")


def stg_ops_zone_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned zone tab, with one row per zone."""
    return _load_table(spark, data_dir, "stg_ops_zone_master")


def stg_ops_driver_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned driver roster, with unknown zones flagged."""
    return _load_table(spark, data_dir, "stg_ops_driver_roster")


def stg_ops_vehicle_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned vehicle service log."""
    return _load_table(spark, data_dir, "stg_ops_vehicle_log")


def int_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with aggregated line totals, as stored in `fct_orders`."""
    return _load_table(spark, data_dir, "int_order_totals")


def int_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries with timing measures, as stored in `fct_deliveries`."""
    return _load_table(spark, data_dir, "int_delivery_times")


def int_inventory_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots with stock movements, as stored in `fct_inventory_snapshots`."""
    return _load_table(spark, data_dir, "int_inventory_movements")


def int_supplier_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase orders with lead times, as stored in `fct_supplier_orders`."""
    return _load_table(spark, data_dir, "int_supplier_lead_times")


def fct_orders(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return order rows with line totals and margin, filtered to a date range if both bounds are provided."""
    tables = Tables.from_folder(spark, data_dir)
    return (
        tables.for_days("fct_orders", lambda day: day.between(start, end))
        if start and end
        else tables["fct_orders"]
    )


def fct_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines with order attributes, cost and margin."""
    return _load_table(spark, data_dir, "fct_order_items")


def fct_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delivery rows with travel time, delay and an on-time flag."""
    return _load_table(spark, data_dir, "fct_deliveries")


def fct_inventory_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all inventory snapshots with the change since the previous snapshot and a stockout flag."""
    return _load_table(spark, data_dir, "fct_inventory_snapshots")


def fct_supplier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchase order rows with lead time and fill rate."""
    return _load_table(spark, data_dir, "fct_supplier_orders")


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer account, including PII."""
    return _load_table(spark, data_dir, "dim_customers")


def dim_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per supplier."""
    return _load_table(spark, data_dir, "dim_suppliers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product, with its supplier name."""
    return _load_table(spark, data_dir, "dim_products")


def dim_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per warehouse referenced in orders."""
    return _load_table(spark, data_dir, "dim_warehouses")


def dim_delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivery zone, including inactive zones."""
    return _load_table(spark, data_dir, "dim_delivery_zones")


def dim_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vehicle, with its service dates and costs."""
    return _load_table(spark, data_dir, "dim_vehicles")


def dim_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per driver name on the roster, with the latest valid phone and assignment counts."""
    return dimensions.dim_drivers(
        staging.clean_driver_roster(_load_table(spark, data_dir, "ops_driver_roster"))
    )


def order_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine order metrics by order date."""
    return metrics.order_metrics_daily(_load_table(spark, data_dir, "fct_orders"))


def delivery_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four delivery metrics by delivery date."""
    return metrics.delivery_metrics_daily(
        _load_table(spark, data_dir, "fct_deliveries")
    )


def stockouts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of stockout snapshots per day."""
    return metrics.stockouts_daily(_load_table(spark, data_dir, "int_stock_levels"))


def metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fourteen order, delivery and inventory metrics, joined on date."""
    return _load_table(spark, data_dir, "metrics_daily")


def mart_health(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a single row with the marts' latest dates, freshness lag and row counts."""
    tables = Tables.from_folder(spark, data_dir, as_of)
    return tables.using_stored(
        Warehouse(spark, data_dir), MARTS.keys() - {"mart_health"}
    )["mart_health"]


def published_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily metrics published for ad-hoc queries."""
    return Tables.as_served(spark, data_dir)["published_daily_metrics"]


def published_customers_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts by segment and acquisition channel."""
    return Tables.as_served(spark, data_dir)["published_customers_summary"]


def published_products_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count and average price, cost and margin per category."""
    return Tables.as_served(spark, data_dir)["published_products_summary"]


def masked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with PII masked, and register the result as the `masked_customers` temporary view."""
    masked = published.masked_customers(
        Tables.as_served(spark, data_dir)["dim_customers"]
    )
    masked.createOrReplaceTempView("masked_customers")
    return masked
