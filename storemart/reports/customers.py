"""Customer value and retention reports. Orders must be deduplicated to the latest record per key."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.aggregates import sum_money
from storemart.functions.dates import calendar_months_between, days_between
from storemart.functions.numbers import coalesce_money, coalesce_zero, ratio
from storemart.operators.ranking import rank_with_running_share
from storemart.reports.sales import filter_delivered_orders


def purchase_history(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Return recency, frequency and monetary value (RFM) for each customer with a delivered order."""
    last_order_date = F.max("order_date")
    orders_by_customer = (
        filter_delivered_orders(orders)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
    )
    return orders_by_customer.agg(
        last_order_date.alias("last_order_date"),
        days_between(last_order_date, F.lit(as_of.date())).alias("recency_days"),
        F.count("*").alias("order_count"),
        sum_money("net_revenue").alias("net_revenue"),
    )


def value_summary(
    customers: DataFrame, orders: DataFrame, as_of: datetime
) -> DataFrame:
    """Return every customer's purchase history, ranked by net revenue, with the cumulative revenue share."""
    customer_value = customers.join(
        purchase_history(orders, as_of), "customer_id", "left"
    ).select(
        "customer_id",
        "segment",
        coalesce_zero("order_count").alias("order_count"),
        coalesce_money("net_revenue").alias("net_revenue"),
        "last_order_date",
        "recency_days",
    )
    return rank_with_running_share(
        customer_value, "net_revenue", "customer_id", "revenue_rank", "cumulative_share"
    )


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the retention rate and net revenue of each monthly signup cohort by months since signup."""
    customer_cohorts = customers.dropna(subset=["signup_date"]).select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month")
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    # Pre-aggregate by customer and month so the guest account does not skew the join and each buyer counts once.
    monthly_revenue = (
        filter_delivered_orders(orders)
        .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("net_revenue").alias("net_revenue"))
    )
    cohort_activity = (
        monthly_revenue.join(customer_cohorts, "customer_id")
        .filter(F.col("month") >= F.col("cohort_month"))
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias(
                "months_since_signup"
            ),
        )
        .agg(
            F.count("*").alias("active_customers"),
            sum_money("net_revenue").alias("net_revenue"),
        )
    )
    return cohort_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since_signup",
        "cohort_size",
        "active_customers",
        ratio("active_customers", "cohort_size").alias("retention_rate"),
        "net_revenue",
    )
