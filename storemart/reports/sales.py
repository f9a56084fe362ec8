"""Sales and payment reports. Orders, order lines and payments must be deduplicated to the latest record per key."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemart.functions.aggregates import sum_money, sum_or_zero
from storemart.functions.dates import date_range
from storemart.functions.numbers import coalesce_money, coalesce_zero, ratio
from storemart.models.facts import is_sale, line_item_cost
from storemart.operators.dedupe import top_n_per_group
from storemart.operators.joins import skew_aware_join
from storemart.operators.pairs import find_frequent_pairs
from storemart.quality.rules import TOLERANCE
from storemart.session import materialize


def filter_delivered_orders(orders: DataFrame) -> DataFrame:
    """Return delivered orders with a non-null `order_date`."""
    return orders.filter(is_sale() & F.col("order_date").isNotNull())


def join_order_lines(
    orders: DataFrame, order_lines: DataFrame, *order_columns: str | Column
) -> DataFrame:
    """Join order lines to `orders` on `order_id`, adding the given order columns."""
    return skew_aware_join(
        order_lines, orders.select("order_id", *order_columns), "order_id"
    )


def category_margins(
    orders: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return revenue and margin by month and category, with monthly subtotals and a grand total.

    Lines are pre-aggregated by order and category, and one row per order is flagged to be counted in the
    subtotals. This replaces a distinct count with a plain count, and the rollup runs only on the small aggregate.
    """
    measures = {
        "units": F.col("quantity"),
        "revenue": F.col("line_total"),
        "cost": line_item_cost(),
    }
    order_category_totals = (
        order_lines.join(
            products.select("product_id", "category"), "product_id", "left"
        )
        .groupBy("order_id", "category")
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
    )
    monthly_category_totals = (
        order_category_totals.join(
            filter_delivered_orders(orders).select(
                "order_id", F.trunc("order_date", "month").alias("month")
            ),
            "order_id",
        )
        .withColumn(
            "is_first",
            F.row_number().over(Window.partitionBy("order_id").orderBy("category"))
            == 1,
        )
        .groupBy("month", "category")
        .agg(
            F.count("*").alias("orders_in_category"),
            F.count_if("is_first").alias("orders"),
            *[F.sum(name).alias(name) for name in measures],
        )
    )
    is_category_grain = F.grouping("category") == 0
    rollup = monthly_category_totals.rollup("month", "category").agg(
        F.when(is_category_grain, "category")
        .when(F.grouping("month") == 0, "month")
        .otherwise("total")
        .alias("grain"),
        F.when(is_category_grain, F.sum("orders_in_category"))
        .otherwise(F.sum("orders"))
        .alias("order_count"),
        sum_or_zero("units").alias("units"),
        sum_money("revenue").alias("revenue"),
        (sum_money("revenue") - sum_money("cost")).alias("gross_margin"),
    )
    return rollup.select(
        "grain",
        *rollup.drop("grain").columns,
        ratio("gross_margin", "revenue").alias("margin_rate"),
    )


def top_products(
    orders: DataFrame, order_lines: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products by delivered revenue in each category, with their share of category revenue."""
    product_sales = (
        join_order_lines(orders.filter(is_sale()), order_lines)
        .groupBy("product_id")
        .agg(
            sum_or_zero("quantity").alias("units"),
            sum_money("line_total").alias("revenue"),
        )
    )
    # Wrap the category in a struct to make the join key null-safe.
    product_lookup = products.select(
        "product_id", F.struct("category").alias("group"), "product_name"
    )
    enriched_sales = materialize(product_sales.join(product_lookup, "product_id"))
    category_totals = enriched_sales.groupBy("group").agg(
        F.sum("revenue").alias("category_revenue")
    )
    top_ranked = top_n_per_group(
        enriched_sales,
        ["group"],
        [F.desc("revenue"), "product_id"],
        top_n,
        "revenue_rank",
    )
    return top_ranked.join(category_totals, "group").select(
        "product_id",
        "group.category",
        "revenue_rank",
        "product_name",
        "units",
        "revenue",
        ratio("revenue", "category_revenue").alias("revenue_share"),
    )


def pair_affinity(order_lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` baskets, with their confidence and lift.

    Products in fewer than `min_orders` baskets cannot be in a frequent pair, so they are pruned before pairing.
    """
    basket_items = materialize(
        order_lines.select("order_id", "product_id")
        .dropna()
        .distinct()
        .toDF("basket", "item")
    )
    basket_count = basket_items.agg(F.count_distinct("basket").cast("double")).scalar()
    item_counts = materialize(
        basket_items.groupBy("item").count().filter(F.col("count") >= min_orders)
    )
    frequent_basket_items = basket_items.join(item_counts, "item", "left_semi")
    pairs = find_frequent_pairs(frequent_basket_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    pairs_with_orders_a = skew_aware_join(
        pairs, item_counts.toDF("product_a", "orders_a"), "product_a"
    )
    return skew_aware_join(
        pairs_with_orders_a, item_counts.toDF("product_b", "orders_b"), "product_b"
    ).select(
        *pairs.columns,
        "orders_a",
        "orders_b",
        ratio("pair_orders", "orders_a").alias("confidence"),
        ratio(
            F.col("pair_orders") * basket_count,
            F.col("orders_a").cast("double") * F.col("orders_b"),
        ).alias("lift"),
    )


def revenue_trend(orders: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return net revenue per channel for every day in a date range, with rolling sums and week-over-week growth.

    The date spine starts 31 days before `start_date` so that the earliest rolling windows are complete.
    """
    daily_revenue = (
        filter_delivered_orders(orders)
        .filter(F.col("channel").isNotNull())
        .groupBy("channel", F.col("order_date").alias("date_day"))
        .agg(F.sum("net_revenue").alias("net_revenue"))
    )
    materialized_revenue = materialize(daily_revenue)
    date_spine = F.explode(date_range(start_date - timedelta(days=31), end_date)).alias(
        "date_day"
    )
    gap_filled = (
        materialized_revenue.select("channel")
        .distinct()
        .select("channel", date_spine)
        .join(materialized_revenue, ["channel", "date_day"], "left")
    )

    channel_window = Window.partitionBy("channel").orderBy("date_day")
    month_window = Window.partitionBy("channel", F.trunc("date_day", "month")).orderBy(
        "date_day"
    )

    def rolling_revenue(start_days_ago: int, end_days_ago: int = 0) -> Column:
        return coalesce_money(
            F.sum("net_revenue").over(
                channel_window.rowsBetween(-start_days_ago, -end_days_ago)
            )
        )

    current_week = rolling_revenue(6)
    previous_week = rolling_revenue(13, 7)
    return gap_filled.select(
        "channel",
        "date_day",
        coalesce_money("net_revenue").alias("net_revenue"),
        current_week.alias("revenue_7d"),
        rolling_revenue(27).alias("revenue_28d"),
        coalesce_money(F.sum("net_revenue").over(month_window)).alias("month_to_date"),
        ratio(current_week - previous_week, previous_week).alias("weekly_growth"),
    ).filter(F.col("date_day") >= start_date)


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each order's amount due against its payments, including payments with no matching order."""
    amounts_due = orders.select(
        "order_id",
        F.when(is_sale(), F.col("net_revenue")).alias("due"),
        F.lit(True).alias("known"),
    )
    payment_totals = (
        payments.filter((F.col("status") == "paid") & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("paid"))
    )
    balances = amounts_due.join(payment_totals, "order_id", "full").select(
        "order_id",
        coalesce_money("due").alias("amount_due"),
        coalesce_zero("payments").alias("paid_count"),
        coalesce_money("paid").alias("paid_total"),
        (coalesce_money("paid") - coalesce_money("due")).alias("balance"),
        "known",
    )
    outcome = (
        F.when(F.col("known").isNull(), "no_order")
        .when(F.abs("balance") <= TOLERANCE, "settled")
        .when(F.col("balance") > 0, "overpaid")
        .when(F.col("paid_count") == 0, "unpaid")
        .otherwise("underpaid")
    )
    return balances.withColumn("outcome", outcome).drop("known")
