"""Reports that help the owner of the operations sheet fix data entry errors at the source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.text import format_composite_key
from storemart.operators.combine import explode_records
from storemart.operators.dedupe import first_per_group
from storemart.operators.fuzzy import find_fuzzy_matches

MAX_EDIT_DISTANCE = 2


def find_duplicate_entries(entries: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate natural keys with their first and last row numbers, ignoring keys that contain a null."""
    key_counts = (
        entries.dropna(subset=list(key_columns))
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("row_count"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
    )
    duplicates = key_counts.filter(F.col("row_count") > 1)
    return duplicates.select(
        format_composite_key(key_columns).alias("key_text"),
        "row_count",
        "first_row_no",
        "last_row_no",
    )


def suggest_zone_matches(
    roster: DataFrame, zones: DataFrame, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return each unrecognized roster zone name with the closest known zone within `max_distance` edits, if any."""
    unknown_zones = (
        roster.filter(F.col("zone_unknown_flag") & (F.col("zone_raw") != ""))
        .groupBy("zone_raw")
        .agg(F.count("*").alias("roster_rows"))
    )
    named_zones = zones.filter(F.col("zone_name") != "").select(
        F.upper("zone_name").alias("listed"),
        F.col("zone_id").alias("suggested_zone_id"),
        F.col("zone_name").alias("suggested_zone_name"),
    )
    zone_lookup = first_per_group(named_zones, ["listed"], ["suggested_zone_id"])
    candidates = find_fuzzy_matches(
        unknown_zones, zone_lookup, "zone_raw", "listed", max_distance
    ).join(zone_lookup, "listed")
    best_matches = first_per_group(
        candidates, ["zone_raw"], ["distance", "suggested_zone_id"]
    )
    return unknown_zones.join(best_matches, "zone_raw", "left").select(
        "zone_raw",
        "roster_rows",
        "suggested_zone_id",
        "suggested_zone_name",
        "distance",
    )


def summarize_value_mappings(
    raw_df: DataFrame, cleaned_df: DataFrame, column_mapping: dict[str, str]
) -> DataFrame:
    """Return each distinct raw value in the given columns of a tab, with its cleaned value and row count.

    `column_mapping` maps each column of `raw_df` to report on to its counterpart in `cleaned_df`.
    """
    raw_values = raw_df.select("row_no", F.struct(*column_mapping).alias("typed"))
    value_pairs = explode_records(
        {
            "cell": raw_column,
            "typed_value": F.col("typed")[raw_column],
            "cleaned_value": F.col(cleaned_column).cast("string"),
        }
        for raw_column, cleaned_column in column_mapping.items()
    )
    return (
        cleaned_df.join(raw_values, "row_no")
        .select("row_no", value_pairs)
        .groupBy("cell", "typed_value", "cleaned_value")
        .agg(F.count("*").alias("row_count"), F.min("row_no").alias("first_row_no"))
    )
