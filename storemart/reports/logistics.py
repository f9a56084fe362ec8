"""Delivery reports joined with the operations sheet. Deliveries must be deduplicated to the latest record per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.dates import week_start
from storemart.functions.numbers import ratio
from storemart.models.facts import delivery_times, is_completed
from storemart.models.staging import normalize_delivery_zone_ids


def _get_dispatched_deliveries(deliveries: DataFrame) -> DataFrame:
    return normalize_delivery_zone_ids(
        deliveries.filter(F.col("dispatch_at").isNotNull())
    )


def zone_performance(deliveries: DataFrame, zones: DataFrame) -> DataFrame:
    """Return delivery counts, on-time rate and delivery time per zone and dispatch week, keeping unmatched zones."""
    completed = is_completed()
    aggregations = {
        "attempts": F.count("*"),
        "failed": F.count_if(F.col("delivery_status") == "failed"),
        "completed": F.count_if(completed),
        "on_time_rate": ratio(
            F.count_if(completed & F.col("on_time_flag")), F.count_if(completed)
        ),
        "avg_delivery_minutes": F.avg(F.when(completed, F.col("delivery_minutes"))),
    }
    weekly_metrics = (
        delivery_times(_get_dispatched_deliveries(deliveries))
        .groupBy("zone_id", week_start(F.to_date("dispatch_at")).alias("week_start"))
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    return weekly_metrics.join(zones, "zone_id", "left").select(
        "zone_id", "week_start", "zone_name", "county", "dispatch_hub", *aggregations
    )


def roster_coverage(
    roster: DataFrame, zones: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Compare active drivers with dispatched deliveries per zone and day.

    The roster identifies zones by name only, so zones with the same name are aggregated together.
    """
    zone_names = zones.filter(F.col("zone_name") != "").select(
        "zone_id", F.upper("zone_name").alias("zone_name")
    )
    driver_counts = (
        roster.filter((F.col("status") == "active") & ~F.col("zone_unknown_flag"))
        .groupBy(
            F.col("zone_raw").alias("zone_name"),
            F.col("roster_date").alias("work_date"),
        )
        .agg(F.count_distinct("driver_name_raw").alias("active_drivers"))
        .filter(F.col("work_date").isNotNull())
    )
    delivery_counts = (
        _get_dispatched_deliveries(deliveries)
        .groupBy("zone_id", F.to_date("dispatch_at").alias("work_date"))
        .count()
        .join(zone_names, "zone_id")
        .groupBy("zone_name", "work_date")
        .agg(F.sum("count").alias("deliveries"))
    )
    coverage = driver_counts.join(
        delivery_counts, ["zone_name", "work_date"], "full"
    ).fillna(0, ["active_drivers", "deliveries"])
    return coverage.withColumn(
        "deliveries_per_driver", ratio("deliveries", "active_drivers")
    )
