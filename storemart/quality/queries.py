"""Entry points that run each check and quality report against a data directory.

Mart checks read the stored mart if it exists and otherwise derive it from the raw sources.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.defaults import AS_OF, TRADING_START
from storemart.functions.text import format_composite_key
from storemart.models import staging
from storemart.models.catalog import Tables
from storemart.models.metrics import DATE_COLUMN_BY_TABLE
from storemart.operators.combine import union_with_label, union_all
from storemart.quality import (
    audit,
    identities,
    monitoring,
    rules,
    sheet_review,
    suites,
    violations,
)
from storemart.quality.checks import quality_report
from storemart.quality.scan import scan
from storemart.sources.parquet import read_raw_source
from storemart.sources.schemas import FEEDS, FOREIGN_KEYS, PRIMARY_KEYS
from storemart.sources.warehouse import Warehouse


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate primary keys in each export, whether from exact duplicates or later versions."""
    tables = Tables.from_folder(spark, data_dir)
    duplicates_by_table = {
        table: violations.check_unique(tables[table], key).select(
            format_composite_key(key).alias("key_value"), "row_count"
        )
        for table, key in PRIMARY_KEYS.items()
    }
    return union_with_label("table_name", duplicates_by_table)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows with a null primary or foreign key column, once per null column."""
    tables = Tables.from_folder(spark, data_dir)

    def find_null_keys(table: str) -> DataFrame:
        foreign_keys = [
            column
            for child, column, _ in FOREIGN_KEYS
            if child == table and column not in PRIMARY_KEYS[table]
        ]
        null_rows = violations.check_not_null(
            tables[table], [*PRIMARY_KEYS[table], *foreign_keys]
        )
        return null_rows.select(
            "column_name", F.col(PRIMARY_KEYS[table][0]).cast("string").alias("row_id")
        )

    return union_with_label(
        "table_name", {table: find_null_keys(table) for table in PRIMARY_KEYS}
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys in the exports that have no matching supplier, customer, order or product."""
    tables = Tables.from_folder(spark, data_dir)
    return union_all(
        violations.check_relationship(tables[table], column, tables[parent]).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("missing_value"),
            "row_count",
        )
        for table, column, parent in FOREIGN_KEYS
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned counties, roster statuses and vehicle types that are not accepted values."""
    tables = Tables.from_folder(spark, data_dir)
    return union_all(
        violations.check_accepted_values(
            tables[check.model], check.column, check.accepted
        ).select(
            F.lit(check.model).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.col(check.column).alias("bad_value"),
            "row_count",
        )
        for check in suites.ACCEPTED_VALUES
    )


def check_delivery_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries dispatched before their order was placed or delivered before dispatch."""
    return suites.DELIVERY_TIMING.offending_rows(Tables.as_served(spark, data_dir))


def check_inventory_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory snapshots with a negative quantity."""
    return suites.NEGATIVE_INVENTORY.offending_rows(Tables.as_served(spark, data_dir))


def check_metric_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a daily metric is outside its valid range."""
    return suites.METRIC_BOUNDS.offending_rows(Tables.as_served(spark, data_dir))


def check_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose subtotal differs between the order and order item fact tables."""
    return suites.ORDER_TOTALS.offending_rows(Tables.as_served(spark, data_dir))


def check_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose latest version has a net revenue other than gross minus discount plus delivery fee."""
    return rules.net_revenue(Tables.from_folder(spark, data_dir)["latest_orders"])


def check_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone IDs in orders and deliveries that have no match in the operations sheet."""
    tables = Tables.from_folder(spark, data_dir)
    zone_columns = {"raw_orders": "delivery_zone_id", "raw_deliveries": "zone_id"}
    zones = tables["dim_delivery_zones"]
    return union_with_label(
        "table_name",
        {
            feed: rules.find_unmatched_zone_ids(tables[feed], zone_columns[feed], zones)
            for feed in zone_columns
        },
    )


def check_overpayment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return individual payments with status `paid` that exceed their order's net revenue."""
    return suites.OVERPAYMENT.offending_rows(Tables.from_folder(spark, data_dir))


def check_over_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase orders whose received quantity exceeds the ordered quantity."""
    return suites.OVER_RECEIPT.offending_rows(Tables.as_served(spark, data_dir))


def check_stuck_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of three or more days with an on-time rate of exactly 100%, per zone and overall."""
    return rules.find_perfect_on_time_streaks(
        Tables.as_served(spark, data_dir)["fct_deliveries"]
    )


def staging_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks on the staging models."""
    return quality_report(Tables.from_folder(spark, data_dir), suites.STAGING_CHECKS)


def mart_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks on the marts and the published summaries."""
    return quality_report(
        audit.materialize_shared_facts(Tables.as_served(spark, data_dir)),
        suites.MART_CHECKS,
    )


def full_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the checks for every layer, to show where in the pipeline an issue first appears."""
    return quality_report(
        audit.materialize_shared_facts(Tables.as_served(spark, data_dir)),
        suites.ALL_CHECKS,
    )


def audit_marts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Run all mart checks using only the warehouse. Raises an error if a mart is not stored there."""
    return audit.audit(Warehouse(spark, warehouse_dir)).results


def raw_quality_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten threshold checks on raw orders and inventory. `scan.get_overall_status` gives the overall result."""
    return scan(Tables.from_folder(spark, data_dir))


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report when each feed was last loaded and whether it meets its freshness limit."""
    return monitoring.check_freshness(
        Tables.from_folder(spark, data_dir).pick(FEEDS), as_of
    )


def source_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed's schema and report nulls in required columns per load date."""
    results_by_feed = {
        feed: monitoring.find_contract_violations(
            read_raw_source(spark, data_dir, feed), feed
        )
        for feed in FEEDS
    }
    return union_with_label("table_name", results_by_feed)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving rows in each of the six feeds, to show when a day's data can be considered complete."""
    tables = Tables.from_folder(spark, data_dir)
    return monitoring.arrival_delays(tables.pick(FEEDS), tables["latest_orders"])


def query_cost_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bytes billed per team and week, including the dashboard portion, from the directory's `job_log`."""
    return monitoring.cost_by_team(read_raw_source(spark, data_dir, "job_log"))


def daily_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    trading_start: date = TRADING_START,
) -> DataFrame:
    """Compare daily order and inventory volumes with their baseline, from the first day that has one to yesterday."""
    tables = Tables.from_folder(spark, data_dir)
    start_date = trading_start + timedelta(weeks=monitoring.BASELINE_WEEKS)
    end_date = as_of.date() - timedelta(days=1)
    results_by_feed = {
        feed: monitoring.detect_volume_anomalies(
            tables[feed], DATE_COLUMN_BY_TABLE[feed], start_date, end_date
        )
        for feed in monitoring.VOLUME_FEEDS
    }
    return union_with_label("table_name", results_by_feed)


def _clean_sheet_tabs(tables: Tables) -> dict[str, DataFrame]:
    return {
        "ops_zone_master": staging.clean_zone_master(tables["ops_zone_master"]),
        "ops_driver_roster": staging.clean_driver_roster(tables["ops_driver_roster"]),
        "ops_vehicle_log": tables["stg_ops_vehicle_log"],
    }


def sheet_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate zone, assignment and service entries in the sheet, with their row numbers."""
    natural_keys = {
        "ops_zone_master": ["zone_id"],
        "ops_driver_roster": ["roster_date", "driver_name_raw", "zone_raw"],
        "ops_vehicle_log": ["vehicle_reg", "last_service_date"],
    }
    cleaned_tabs = _clean_sheet_tabs(Tables.from_folder(spark, data_dir))
    return union_with_label(
        "tab",
        {
            tab: sheet_review.find_duplicate_entries(cleaned_tabs[tab], key)
            for tab, key in natural_keys.items()
        },
    )


def sheet_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each raw county, active flag, status and vehicle description is normalized, to spot missing aliases."""
    column_mappings = {
        "ops_zone_master": {"county": "county", "active": "is_active"},
        "ops_driver_roster": {"status": "status"},
        "ops_vehicle_log": {"description": "vehicle_type"},
    }
    tables = Tables.from_folder(spark, data_dir)
    cleaned_tabs = _clean_sheet_tabs(tables)
    return union_with_label(
        "tab",
        {
            tab: sheet_review.summarize_value_mappings(
                tables[tab], cleaned_tabs[tab], mapping
            )
            for tab, mapping in column_mappings.items()
        },
    )


def suggest_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known zone for each unrecognized zone name in the roster."""
    tables = Tables.from_folder(spark, data_dir)
    return sheet_review.suggest_zone_matches(
        tables["stg_ops_driver_roster"], tables["dim_delivery_zones"]
    )


def link_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts that are transitively linked by a shared email or phone number."""
    return identities.find_duplicate_customers(
        Tables.from_folder(spark, data_dir)["stg_customers"]
    )


def link_driver_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group driver name variants that are transitively linked by a shared phone number."""
    return identities.find_driver_aliases(
        staging.clean_driver_roster(
            Tables.from_folder(spark, data_dir)["ops_driver_roster"]
        )
    )
