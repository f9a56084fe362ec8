"""Approximate aggregations using fixed-size sketches. Only the sketches are shuffled, not the input rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.models.facts import is_completed
from storemart.reports.sales import filter_delivered_orders

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
ACTIVE_DAYS = 30

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
PERCENTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}

# A frequent-items sketch of this size has a per-product count error under 0.022% of all order lines. A 0.075%
# threshold therefore reports every product above 0.1% and none below 0.05%.
TRACKED_PRODUCTS = 12_000
BEST_SELLER_SHARE = 0.00075
_MERGE_GROUPS = 256


def active_customers(orders: DataFrame) -> DataFrame:
    """Estimate daily and trailing 30-day distinct buyers for each day with sales."""
    daily_sketches = (
        filter_delivered_orders(orders)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("order_date")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("customer_id"), HLL_PRECISION).alias("buyers"),
        )
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(ACTIVE_DAYS - 1)))
        )
        .groupBy(F.date_add("order_date", "days_later").alias("order_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("order_rows"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("buyers"))).alias(
                "daily_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers_30d"),
        )
        .filter(F.col("order_rows").isNotNull())
    )


def delivery_percentiles(deliveries: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per zone for completed deliveries."""
    completed_deliveries = deliveries.filter(
        is_completed() & F.col("delivery_minutes").isNotNull()
    )
    percentiles = F.percentile_approx(
        "delivery_minutes", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return completed_deliveries.groupBy("zone_id").agg(
        F.count("*").alias("deliveries"),
        *[percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)],
    )


def best_sellers(order_lines: DataFrame) -> DataFrame:
    """Return products that account for roughly 0.1% or more of all order lines, with estimated line counts."""
    # Merge the per-partition sketches in two stages so that no single task has to merge them all.
    partial_sketches = (
        order_lines.filter(F.col("product_id").isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("lines"),
            F.expr(f"approx_top_k_accumulate(product_id, {TRACKED_PRODUCTS})").alias(
                "sketch"
            ),
        )
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_PRODUCTS}), {TRACKED_PRODUCTS})"
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would have no sketch to read.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("lines").alias("total_lines"), top_k.alias("tracked")
    )
    return merged.select(
        F.inline("tracked").alias("product_id", "estimated_lines"), "total_lines"
    ).filter(F.col("estimated_lines") >= F.col("total_lines") * BEST_SELLER_SHARE)
