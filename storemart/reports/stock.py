"""Inventory and purchasing reports. Input feeds must be deduplicated to their latest records unless noted otherwise.

Deduplicated snapshots have one row per day, so each product and warehouse window is bounded by the number of days.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemart.functions.aggregates import sum_or_zero
from storemart.functions.numbers import coalesce_zero, ratio
from storemart.models.facts import is_sale, is_stockout, supplier_lead_times
from storemart.operators.dedupe import first_per_group
from storemart.operators.joins import skew_aware_join, expand_states_as_of
from storemart.operators.series import consecutive_day_run_id
from storemart.reports.sales import join_order_lines
from storemart.sources.schemas import SNAPSHOT_KEY, STOCK_SERIES_KEY

SALES_RATE_DAYS = 28


def stockout_episodes(snapshots: DataFrame) -> DataFrame:
    """Return each run of consecutive stockout days, and whether the next day's snapshot shows a restock."""
    date_window = Window.partitionBy(*STOCK_SERIES_KEY).orderBy("snapshot_date")
    has_next_day_snapshot = F.lead("snapshot_date").over(date_window) == F.date_add(
        "snapshot_date", 1
    )
    stocked_next_day = has_next_day_snapshot & (
        F.lead("qty_available").over(date_window) > 0
    )
    return (
        snapshots.withColumn("stocked_next_day", stocked_next_day)
        .filter(is_stockout())
        .withColumn("run", consecutive_day_run_id(STOCK_SERIES_KEY, "snapshot_date"))
        .groupBy(*STOCK_SERIES_KEY, "run")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            F.count("*").alias("days_out"),
            (F.count_if("stocked_next_day") > 0).alias("restocked"),
        )
        .drop("run")
    )


def days_of_cover(
    snapshot_feed: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Compute days of cover from the latest snapshot and recent sales, flagging cover below the supplier lead time.

    `snapshot_feed` may still contain recounts and duplicates.
    """
    valid_snapshots = snapshot_feed.dropna(subset=list(SNAPSHOT_KEY))
    latest_stock = first_per_group(
        valid_snapshots,
        STOCK_SERIES_KEY,
        [F.desc("snapshot_date"), F.desc("loaded_at")],
    )
    as_of_date = as_of.date()
    is_recent = F.col("order_date").between(
        as_of_date - timedelta(days=SALES_RATE_DAYS), as_of_date - timedelta(days=1)
    )
    recent_sales = (
        join_order_lines(orders.filter(is_sale() & is_recent), lines, "warehouse_id")
        .groupBy(*STOCK_SERIES_KEY)
        .agg(F.sum("quantity").alias("units"))
    )
    lead_times = products.join(suppliers, "supplier_id").select(
        "product_id", "lead_time_days"
    )

    available_qty = F.col("qty_available")
    units_sold = F.col("units")
    sellable_qty = F.greatest(available_qty, F.lit(0)).cast("double")
    cover_days = F.when(
        available_qty.isNotNull() & (units_sold > 0),
        ratio(sellable_qty * SALES_RATE_DAYS, units_sold),
    )
    return (
        latest_stock.join(recent_sales, list(STOCK_SERIES_KEY), "left")
        .join(lead_times, "product_id", "left")
        .select(
            *STOCK_SERIES_KEY,
            "snapshot_date",
            available_qty,
            coalesce_zero(units_sold).alias("units_28d"),
            cover_days.alias("days_of_cover"),
            "lead_time_days",
            F.coalesce(cover_days < F.col("lead_time_days"), F.lit(False)).alias(
                "reorder_flag"
            ),
        )
    )


def find_lines_sold_out_of_stock(
    orders: DataFrame, lines: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return order lines whose latest product and warehouse snapshot before the order date showed a stockout."""
    order_columns = ["warehouse_id", "order_date", "order_status"]
    stock_levels = snapshots.select(*SNAPSHOT_KEY, "qty_available")
    stockout_days = expand_states_as_of(
        stock_levels,
        STOCK_SERIES_KEY,
        "snapshot_date",
        orders.select("order_date"),
        is_stockout(),
    )
    return skew_aware_join(
        join_order_lines(orders, lines, *order_columns),
        stockout_days,
        [*STOCK_SERIES_KEY, "order_date"],
    ).select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        *order_columns,
        "snapshot_date",
        "qty_available",
    )


def supplier_scorecard(suppliers: DataFrame, supplier_orders: DataFrame) -> DataFrame:
    """Compute each supplier's fill rate and compare actual lead times with the agreed lead time.

    Orders are pre-aggregated into a small lead time histogram, which gives the exact median without shuffling
    all of a large supplier's orders to one partition.
    """
    has_valid_quantities = F.col("received_qty").isNotNull() & (
        F.col("ordered_qty") > 0
    )
    histogram = (
        supplier_lead_times(supplier_orders)
        .groupBy("supplier_id", F.col("actual_lead_days").alias("lead"))
        .agg(
            F.count("*").alias("orders"),
            F.count("actual_lead_days").alias("timed"),
            F.count_if(F.col("received_at").isNull()).alias("open"),
            F.sum(F.when(has_valid_quantities, F.col("received_qty"))).alias(
                "received"
            ),
            F.sum(F.when(has_valid_quantities, F.col("ordered_qty"))).alias("ordered"),
        )
    )
    lead_days = F.col("lead")
    frequency = F.col("timed")
    supplier_window = Window.partitionBy("supplier_id")
    # Zero when exactly half of the orders are at or below this lead time, and positive when more than half are.
    midpoint_offset = 2 * F.sum(frequency).over(
        supplier_window.orderBy(lead_days)
    ) - F.sum(frequency).over(supplier_window)
    lower_median = F.min(F.when(F.col("past_half") >= 0, lead_days))
    upper_median = F.min(F.when(F.col("past_half") > 0, lead_days))
    return (
        suppliers.join(
            histogram.withColumn("past_half", midpoint_offset), "supplier_id", "left"
        )
        .groupBy("supplier_id", "supplier_name", "lead_time_days")
        .agg(
            sum_or_zero("orders").alias("purchase_orders"),
            sum_or_zero("open").alias("open_orders"),
            ratio(F.sum("received"), F.sum("ordered")).alias("fill_rate"),
            ratio(F.sum(lead_days * frequency), F.sum(frequency)).alias(
                "avg_lead_days"
            ),
            ((lower_median + upper_median) / 2).alias("median_lead_days"),
            sum_or_zero(F.when(lead_days > F.col("lead_time_days"), frequency)).alias(
                "late_orders"
            ),
        )
    )
