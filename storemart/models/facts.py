"""Business logic for the five fact tables. Rows are not deduplicated; data quality checks report duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.functions.dates import days_between, minutes_between
from storemart.functions.numbers import (
    MONEY_TOTAL_TYPE,
    coalesce_money,
    coalesce_zero,
    ratio,
)
from storemart.operators.joins import salted_join
from storemart.operators.series import Series
from storemart.sources.schemas import SNAPSHOT_KEY, STOCK_QUANTITIES, STOCK_SERIES_KEY

# Late deliveries count as completed. Excluding them would make the on-time rate always 100%.
COMPLETED_STATUSES = ("delivered", "delivered_late")

MOVEMENT_COLUMNS = (
    *SNAPSHOT_KEY,
    *STOCK_QUANTITIES,
    "prev_qty_on_hand",
    "qty_change_day",
    "stockout_flag",
)


def is_sale() -> Column:
    """Return whether an order counts as revenue."""
    return F.col("order_status") == "delivered"


def is_completed() -> Column:
    """Return whether a delivery attempt reached the customer."""
    return F.col("delivery_status").isin(*COMPLETED_STATUSES)


def is_stockout() -> Column:
    """Return whether a snapshot has no available stock. A null quantity is not a stockout."""
    return F.col("qty_available").isNotNull() & (F.col("qty_available") <= 0)


def line_item_cost() -> Column:
    """Return the cost of goods for an order line: quantity times unit cost."""
    return (F.col("quantity") * F.col("unit_cost")).cast(MONEY_TOTAL_TYPE)


def order_totals(
    orders: DataFrame, lines: DataFrame, unique_orders: bool = False
) -> DataFrame:
    """Add line count, units, subtotal, cost and margin to each order row, defaulting to zero if it has no lines.

    Set `unique_orders` if `orders` has one row per id, to skip hot key detection.
    """
    line_totals = lines.groupBy("order_id").agg(
        F.count("*").alias("item_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("line_total").alias("items_subtotal"),
        F.sum(line_item_cost()).alias("items_cost"),
    )
    if unique_orders:
        joined = orders.join(line_totals, "order_id", "left")
    else:
        joined = salted_join(orders, line_totals, "order_id", "left", unique_right=True)
    return (
        joined.withColumns(
            {name: coalesce_zero(name) for name in ("item_count", "total_quantity")}
        )
        .withColumns(
            {name: coalesce_money(name) for name in ("items_subtotal", "items_cost")}
        )
        .withColumn("gross_margin", F.col("items_subtotal") - F.col("items_cost"))
    )


def order_times(orders: DataFrame) -> DataFrame:
    """Select the id and timestamp of each order row."""
    return orders.select("order_id", "order_timestamp")


def order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Enrich each order line with its cost, margin and order attributes. Lines with no matching order are kept."""
    order_columns = ["order_date", "order_status", "channel", "customer_id"]
    return salted_join(
        lines, orders.select("order_id", *order_columns), "order_id", "left"
    ).select(
        "order_item_id",
        "order_id",
        "product_id",
        *order_columns,
        "quantity",
        "unit_price",
        "unit_cost",
        "line_total",
        line_item_cost().alias("line_cost"),
        (F.col("line_total") - line_item_cost()).alias("line_margin"),
    )


def line_tallies(line_fact: DataFrame) -> DataFrame:
    """Project the order line fact to `order_id` and the additive measures `lines` and `line_total`."""
    return line_fact.select("order_id", F.lit(1).alias("lines"), "line_total")


def line_tallies_from_staging(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return partial aggregates with the same totals as `line_tallies`, pre-aggregating to avoid join fan-out."""
    totals = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("line_total").alias("line_total")
    )
    fanout = F.coalesce("order_rows", F.lit(1))
    return totals.join(
        orders.groupBy("order_id").agg(F.count("*").alias("order_rows")),
        "order_id",
        "left",
    ).select(
        "order_id",
        (F.col("lines") * fanout).alias("lines"),
        (F.col("line_total") * fanout).alias("line_total"),
    )


def delivery_times(deliveries: DataFrame) -> DataFrame:
    """Add travel time, delay (negative when early) and an on-time flag to each delivery attempt.

    The flag compares full timestamps, so a delivery 30 seconds late has a 0-minute delay but is not on time.
    """
    return deliveries.withColumns(
        {
            "delivery_minutes": minutes_between("dispatch_at", "delivered_at"),
            "minutes_vs_promise": minutes_between("promised_at", "delivered_at"),
            "on_time_flag": F.coalesce(
                F.col("delivered_at") <= F.col("promised_at"), F.lit(False)
            ),
        }
    )


def stock_levels(snapshots: DataFrame) -> DataFrame:
    """Select each snapshot's key and quantities, and add a stockout flag."""
    return snapshots.select(
        *SNAPSHOT_KEY, *STOCK_QUANTITIES, is_stockout().alias("stockout_flag")
    )


def with_stock_change(snapshots: DataFrame) -> DataFrame:
    """Add the quantity change and stockout flag. Requires a `prev_qty_on_hand` column."""
    qty_change = F.col("qty_on_hand") - F.col("prev_qty_on_hand")
    return snapshots.withColumns(
        {"qty_change_day": qty_change, "stockout_flag": is_stockout()}
    )


def inventory_movements(snapshots: DataFrame) -> DataFrame:
    """Add the change since the previous snapshot, regardless of date gaps. A recount sorts after its original."""
    series = Series(STOCK_SERIES_KEY, ["snapshot_date", "loaded_at"])
    lagged = series.previous(series.split(snapshots), prev_qty_on_hand="qty_on_hand")
    return with_stock_change(lagged).select(*MOVEMENT_COLUMNS)


def supplier_lead_times(supplier_orders: DataFrame) -> DataFrame:
    """Add the lead time in calendar days and the fill rate to each purchase order."""
    return supplier_orders.withColumns(
        {
            "actual_lead_days": days_between("ordered_at", "received_at"),
            "fill_rate": ratio("received_qty", "ordered_qty"),
        }
    )
