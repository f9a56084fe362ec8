"""Staging models: typed, standardized exports and cleaned spreadsheet tabs.

Exports keep every row so that data quality checks can detect duplicates. Unparseable sheet values become null.
"""

from pyspark.sql import DataFrame

from storemart.functions.contacts import normalize_phone
from storemart.functions.dates import DateFormat, parse_mixed_date
from storemart.functions.numbers import parse_amount
from storemart.functions.text import (
    canonicalize,
    classify_keywords,
    normalize_text,
    parse_flag,
    reconcile_id,
    title_case,
)
from storemart.operators.dedupe import dedupe_most_complete, drop_blank_and_header_rows
from storemart.operators.joins import flag_unknown_reference

# Maps the spellings used by dispatch to the canonical names of the counties served.
COUNTY_ALIASES = {
    "nairobi": "Nairobi",
    "nbo": "Nairobi",
    "kiambu": "Kiambu",
    "kbu": "Kiambu",
    "kia": "Kiambu",
}

# Roster statuses whose canonical value differs from their lowercased text.
STATUS_ALIASES = {"on leave": "on_leave", "": "unknown"}

# Maps description keywords to vehicle models. The first matching keyword takes precedence.
VEHICLE_TYPES = {
    "hiace": "Toyota Hiace",
    "npr": "Isuzu NPR",
    "canter": "Mitsubishi Canter",
    "nv200": "Nissan NV200",
    "probox": "Toyota Probox",
    "carry": "Suzuki Carry",
}
UNKNOWN_VEHICLE = "Unknown"

# Only the workshop's service dates use two-digit years.
ROSTER_DATE_FORMATS = (DateFormat.ISO, DateFormat.DAY_FIRST, DateFormat.MONTH_NAME)
SERVICE_DATE_FORMATS = (*ROSTER_DATE_FORMATS, DateFormat.SHORT_YEAR)


def get_staging_model_name(source: str) -> str:
    """Return the staging model name for a raw source, e.g. `stg_orders` for `raw_orders`."""
    return f"stg_{source.removeprefix('raw_')}"


def stage_export(raw: DataFrame) -> DataFrame:
    """Drop the load timestamp from a typed export."""
    return raw.drop("loaded_at")


def normalize_delivery_zone_ids(deliveries: DataFrame) -> DataFrame:
    """Normalize delivery zone IDs to the format used in the operations sheet."""
    return deliveries.withColumn("zone_id", reconcile_id("zone_id"))


def stage_deliveries(raw: DataFrame) -> DataFrame:
    """Stage the delivery export, normalizing `zone_id` for joins to the zone master."""
    return normalize_delivery_zone_ids(stage_export(raw))


def clean_zone_master(tab: DataFrame) -> DataFrame:
    """Clean the zone master tab, preserving duplicate zones."""
    cleaned_df = tab.select(
        "row_no",
        normalize_text("zone_id").alias("zone_id"),
        normalize_text("zone_name", "title").alias("zone_name"),
        canonicalize(normalize_text("county"), COUNTY_ALIASES, title_case).alias(
            "county"
        ),
        normalize_text("dispatch_hub").alias("dispatch_hub"),
        parse_flag("active").alias("is_active"),
    )
    return drop_blank_and_header_rows(cleaned_df, "zone_id", r"(?isu)\AZONE.ID")


def stage_zones(tab: DataFrame) -> DataFrame:
    """Clean and deduplicate the zone master, keeping the most complete row for each zone."""
    cleaned_df = clean_zone_master(tab).drop("row_no")
    return dedupe_most_complete(
        cleaned_df, ["zone_id"], ["zone_name", "county", "dispatch_hub", "is_active"]
    )


def clean_driver_roster(tab: DataFrame) -> DataFrame:
    """Clean the driver roster, preserving duplicate assignments."""
    cleaned_df = tab.select(
        "row_no",
        parse_mixed_date("date", ROSTER_DATE_FORMATS).alias("roster_date"),
        normalize_text("driver_name", "lower").alias("driver_name_raw"),
        normalize_phone("phone").alias("phone_e164"),
        normalize_text("zone", "upper").alias("zone_raw"),
        canonicalize(normalize_text("status"), STATUS_ALIASES).alias("status"),
    )
    return drop_blank_and_header_rows(cleaned_df, "driver_name_raw", r"\Adriver_name\z")


def stage_roster(tab: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean the driver roster and flag assignments whose zone name is not in `zones`."""
    return flag_unknown_reference(
        clean_driver_roster(tab), zones, "zone_raw", "zone_name", "zone_unknown_flag"
    )


def stage_vehicle_log(tab: DataFrame) -> DataFrame:
    """Clean the vehicle log, preserving duplicate service records."""
    cleaned_df = tab.select(
        "row_no",
        normalize_text("vehicle_reg", "key").alias("vehicle_reg"),
        classify_keywords("description", VEHICLE_TYPES, UNKNOWN_VEHICLE).alias(
            "vehicle_type"
        ),
        normalize_text("description").alias("description_raw"),
        parse_mixed_date("last_service", SERVICE_DATE_FORMATS).alias(
            "last_service_date"
        ),
        parse_amount("cost").alias("cost_kes"),
        normalize_text("remarks", "optional").alias("remarks"),
    )
    return drop_blank_and_header_rows(cleaned_df, "vehicle_reg", r"\AVEHICLE")
