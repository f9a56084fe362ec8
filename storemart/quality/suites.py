"""Data quality check suites for each model layer."""

from storemart.models.staging import (
    UNKNOWN_VEHICLE,
    VEHICLE_TYPES,
    get_staging_model_name,
)
from storemart.quality import rules
from storemart.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Rule,
    Unique,
)
from storemart.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, SNAPSHOT_KEY


def _primary_key_checks(model: str, column: str) -> list[Check]:
    return [Unique(model, column), NotNull(model, column)]


def _foreign_key_checks(model: str, column: str, parent: str) -> list[Check]:
    return [NotNull(model, column), Relationship(model, column, parent)]


def _export_checks() -> list[Check]:
    checks: list[Check] = []
    for table, key_columns in PRIMARY_KEYS.items():
        if len(key_columns) == 1:
            checks += _primary_key_checks(get_staging_model_name(table), *key_columns)
    for table, column, parent in FOREIGN_KEYS:
        checks += _foreign_key_checks(
            get_staging_model_name(table), column, get_staging_model_name(parent)
        )
    return checks


# Accepted values for the cleaned operations sheet columns.
ACCEPTED_VALUES = (
    AcceptedValues("stg_ops_zone_master", "county", ("Nairobi", "Kiambu")),
    AcceptedValues(
        "stg_ops_driver_roster", "status", ("active", "on_leave", "sick", "unknown")
    ),
    AcceptedValues(
        "stg_ops_vehicle_log",
        "vehicle_type",
        (*VEHICLE_TYPES.values(), UNKNOWN_VEHICLE),
    ),
)

OVERPAYMENT = Rule(
    "stg_payments",
    "overpayment",
    rules.overpayment,
    ("stg_payments", "stg_orders"),
    "amount",
)
DELIVERY_TIMING = Rule(
    "fct_deliveries",
    "check_delivery_timing",
    rules.delivery_timing,
    ("fct_deliveries", "int_order_times"),
)
NEGATIVE_INVENTORY = Rule(
    "fct_inventory_snapshots",
    "check_inventory_non_negative",
    rules.negative_inventory,
    ("int_stock_levels",),
)
METRIC_BOUNDS = Rule(
    "metrics_daily", "check_metric_bounds", rules.metric_bounds, ("metrics_daily",)
)
ORDER_TOTALS = Rule(
    "fct_orders",
    "check_order_totals",
    rules.order_totals,
    ("fct_orders", "int_line_tallies"),
)
OVER_RECEIPT = Rule(
    "fct_supplier_orders",
    "check_over_receipt",
    rules.over_receipt,
    ("fct_supplier_orders",),
)

STAGING_CHECKS = (
    *_export_checks(),
    *_primary_key_checks("stg_ops_zone_master", "zone_id"),
    NotNull("stg_ops_zone_master", "county"),
    NotNull("stg_ops_driver_roster", "driver_name_raw"),
    NotNull("stg_ops_vehicle_log", "vehicle_reg"),
    NotNull("stg_ops_vehicle_log", "vehicle_type"),
    *ACCEPTED_VALUES,
    OVERPAYMENT,
)

# Each of these checks is repeated on the downstream fact table, so a build can skip them.
INTERMEDIATE_CHECKS = (
    *_primary_key_checks("int_order_totals", "order_id"),
    *_primary_key_checks("int_delivery_times", "delivery_id"),
    *_primary_key_checks("int_supplier_lead_times", "supplier_order_id"),
    *[NotNull("int_inventory_movements", column) for column in SNAPSHOT_KEY],
)

MART_CHECKS = (
    *_primary_key_checks("fct_orders", "order_id"),
    *_foreign_key_checks("fct_orders", "customer_id", "dim_customers"),
    ORDER_TOTALS,
    *_primary_key_checks("fct_order_items", "order_item_id"),
    *_foreign_key_checks("fct_order_items", "order_id", "fct_orders"),
    *_foreign_key_checks("fct_order_items", "product_id", "dim_products"),
    *_primary_key_checks("fct_deliveries", "delivery_id"),
    *_foreign_key_checks("fct_deliveries", "order_id", "fct_orders"),
    DELIVERY_TIMING,
    NotNull("fct_inventory_snapshots", "snapshot_date"),
    NotNull("fct_inventory_snapshots", "warehouse_id"),
    *_foreign_key_checks("fct_inventory_snapshots", "product_id", "dim_products"),
    NEGATIVE_INVENTORY,
    *_primary_key_checks("fct_supplier_orders", "supplier_order_id"),
    *_foreign_key_checks("fct_supplier_orders", "supplier_id", "dim_suppliers"),
    OVER_RECEIPT,
    *_primary_key_checks("dim_customers", "customer_id"),
    *_primary_key_checks("dim_suppliers", "supplier_id"),
    *_primary_key_checks("dim_products", "product_id"),
    *_primary_key_checks("dim_warehouses", "warehouse_id"),
    *_primary_key_checks("dim_delivery_zones", "zone_id"),
    *_primary_key_checks("dim_drivers", "driver_id"),
    NotNull("dim_drivers", "driver_name"),
    *_primary_key_checks("dim_dates", "date_day"),
    *_primary_key_checks("metrics_daily", "metric_date"),
    METRIC_BOUNDS,
    NotNull("published_customers_summary", "segment"),
    NotNull("published_products_summary", "category"),
)

ALL_CHECKS = (
    *STAGING_CHECKS,
    *INTERMEDIATE_CHECKS,
    *MART_CHECKS,
    *_primary_key_checks("published_daily_metrics", "metric_date"),
)
