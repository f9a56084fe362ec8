"""Dimension tables that need transformations beyond their staging model."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.functions.aggregates import latest_non_null
from storemart.functions.dates import date_range, sunday_week
from storemart.functions.numbers import MONEY_TOTAL_TYPE
from storemart.functions.text import surrogate_key

# Date range covered by the date dimension.
CALENDAR_START = date(2025, 1, 1)
CALENDAR_END = date(2027, 12, 31)

_SATURDAY = 5


def dim_products(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Enrich each product with its supplier name, which is null if the supplier is unknown."""
    joined = products.join(
        suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left"
    )
    return joined.select(
        *products.drop("supplier_id").columns, "supplier_id", "supplier_name"
    )


def dim_warehouses(orders: DataFrame) -> DataFrame:
    """Return the distinct warehouses in orders. No source provides names, so the id is used as the name."""
    return (
        orders.select("warehouse_id")
        .distinct()
        .withColumn("warehouse_name", F.col("warehouse_id"))
    )


def dim_drivers(roster: DataFrame) -> DataFrame:
    """Return one row per driver name, with a stable surrogate key, the latest valid phone and assignment counts."""
    drivers = roster.groupBy(F.col("driver_name_raw").alias("driver_name")).agg(
        latest_non_null("phone_e164", "roster_date").alias("phone_e164"),
        F.count("*").alias("roster_assignments"),
        F.count_if(F.col("status") == "active").alias("active_assignments"),
        F.min("roster_date").alias("first_assignment"),
        F.max("roster_date").alias("last_assignment"),
    )
    return drivers.select(surrogate_key("driver_name").alias("driver_id"), "*")


def dim_vehicles(services: DataFrame) -> DataFrame:
    """Aggregate service history per vehicle registration. The last service cost is the latest non-null cost."""
    return services.groupBy("vehicle_reg").agg(
        F.max("vehicle_type").alias("vehicle_type"),
        F.count("*").alias("service_count"),
        F.min("last_service_date").alias("first_service_date"),
        F.max("last_service_date").alias("last_service_date"),
        latest_non_null("cost_kes", "last_service_date").alias("last_service_cost_kes"),
        F.sum("cost_kes").cast(MONEY_TOTAL_TYPE).alias("total_cost_kes"),
    )


def date_parts(date_col: Column) -> dict[str, Column]:
    """Return the date dimension's attribute columns for a date. Weeks start on Sunday."""
    extractors = {
        "year": F.year,
        "quarter": F.quarter,
        "month": F.month,
        "week": sunday_week,
        "day": F.dayofmonth,
    }
    return {
        name: extract(date_col).cast("long") for name, extract in extractors.items()
    } | {
        "day_of_week": F.date_format(date_col, "EEEE"),
        "month_name": F.date_format(date_col, "MMMM"),
        "is_weekend": F.weekday(date_col) >= _SATURDAY,
    }


def dim_dates(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension, with one row per calendar day."""
    days = spark.range(1, numPartitions=1).select(
        F.explode(date_range(start, end)).alias("date_day")
    )
    return days.withColumns(date_parts(F.col("date_day")))
