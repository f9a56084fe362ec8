"""Feed and platform monitoring: freshness, data contracts, daily volumes and query cost."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storemart.functions.aggregates import sum_or_zero
from storemart.functions.dates import (
    days_between,
    timestamp_ntz_literal,
    minutes_between,
    week_start,
)
from storemart.functions.numbers import ratio
from storemart.models.dimensions import dim_dates
from storemart.models.metrics import DATE_COLUMN_BY_TABLE
from storemart.operators.combine import union_with_label
from storemart.operators.joins import skew_aware_join
from storemart.sources.schemas import FEEDS, validate_schema

# Maximum age of a feed's latest load. Unlisted feeds have no limit.
FRESHNESS_LIMIT_HOURS = {"raw_orders": 24, "raw_inventory_snapshots": 6}

# Feed columns that are null until the corresponding event occurs. All others are required.
OPTIONAL_COLUMNS = ("paid_at", "delivered_at", "received_qty", "received_at")

# Feeds monitored for daily volume, and the allowed deviation from the baseline of the preceding weeks.
VOLUME_FEEDS = ("raw_orders", "raw_inventory_snapshots")
BASELINE_WEEKS = 4
VOLUME_TOLERANCE_PERCENT = 25

# Event time columns per feed. The first non-null one is used.
EVENT_TIME_COLUMNS = {
    feed: (column,) for feed, column in DATE_COLUMN_BY_TABLE.items()
} | {
    "raw_order_items": ("order_date",),
    "raw_payments": ("paid_at",),
    "raw_supplier_orders": ("received_at", "ordered_at"),
}


def check_freshness(
    feeds: Mapping[str, DataFrame],
    as_of: datetime,
    limit_hours: Mapping[str, int] = FRESHNESS_LIMIT_HOURS,
) -> DataFrame:
    """Report when each feed was last loaded. A feed with a freshness limit fails if it is stale or empty."""

    def check_feed(table_name: str) -> DataFrame:
        last_loaded_at = F.max("loaded_at")
        max_age_hours = limit_hours.get(table_name)
        is_fresh = (
            F.lit(True)
            if max_age_hours is None
            else last_loaded_at
            >= timestamp_ntz_literal(as_of - timedelta(hours=max_age_hours))
        )
        return feeds[table_name].agg(
            last_loaded_at.alias("last_loaded_at"),
            minutes_between(last_loaded_at, timestamp_ntz_literal(as_of)).alias(
                "age_minutes"
            ),
            F.lit(max_age_hours).cast("long").alias("limit_hours"),
            F.when(is_fresh, "pass").otherwise("fail").alias("status"),
        )

    return union_with_label(
        "table_name", {table_name: check_feed(table_name) for table_name in feeds}
    )


def find_contract_violations(feed_df: DataFrame, table_name: str) -> DataFrame:
    """Count the rows with nulls in required columns per load date, and list the affected columns.

    Raises `SchemaError` immediately if the producer has dropped a declared column or changed its type.
    """
    validate_schema(feed_df, table_name)
    null_conditions = {
        column: F.col(column).isNull()
        for column in sorted(FEEDS[table_name].names)
        if column not in OPTIONAL_COLUMNS
    }
    daily_stats = feed_df.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.greatest(*null_conditions.values())).alias("broken_rows"),
        F.concat_ws(
            ",",
            *[
                F.when(F.some(is_null), column)
                for column, is_null in null_conditions.items()
            ],
        ).alias("broken_columns"),
    )
    return daily_stats.withColumn(
        "status", F.when(F.col("broken_rows") > 0, "fail").otherwise("pass")
    )


def detect_volume_anomalies(
    feed_df: DataFrame, date_column: str, start_date: date, end_date: date
) -> DataFrame:
    """Compare each day's row count with the mean for the same weekday in the preceding weeks and flag anomalies.

    A day with no rows counts as 0, so missed loads are detected.
    """
    rows_in_range = feed_df.filter(
        F.col(date_column).between(
            start_date - timedelta(weeks=BASELINE_WEEKS), end_date
        )
    )
    week_offset = F.col("weeks_later")
    row_count = F.col("count")
    shifted_counts = (
        rows_in_range.groupBy(date_column)
        .count()
        .withColumn(
            "weeks_later", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS)))
        )
        .select(
            F.date_add(date_column, week_offset * 7).alias("check_date"),
            week_offset,
            row_count,
        )
    )
    date_spine = dim_dates(feed_df.sparkSession, start_date, end_date).select(
        F.col("date_day").alias("check_date")
    )
    current_count = sum_or_zero(F.when(week_offset == 0, row_count))
    baseline_total = sum_or_zero(F.when(week_offset > 0, row_count))
    # Use integer arithmetic so that rounding never flags a day that is exactly at the threshold.
    is_anomaly = (
        F.abs(current_count * BASELINE_WEEKS - baseline_total) * 100
        > baseline_total * VOLUME_TOLERANCE_PERCENT
    )
    return (
        date_spine.join(shifted_counts, "check_date", "left")
        .groupBy("check_date")
        .agg(
            current_count.alias("row_count"),
            (baseline_total / BASELINE_WEEKS).alias("baseline"),
            is_anomaly.alias("is_anomaly"),
        )
    )


def arrival_delays(
    feeds: Mapping[str, DataFrame], latest_orders: DataFrame
) -> DataFrame:
    """Return each feed's distribution of days from event to load, with the cumulative share of rows arrived.

    Use it to size the lookback window of a backfill or restatement. Order items take their date from the latest
    version of their order, and rows without a date are excluded. There is one row per feed and distinct delay.
    """
    order_items = skew_aware_join(
        feeds["raw_order_items"],
        latest_orders.select("order_id", "order_date"),
        "order_id",
    )
    delays_by_feed = {
        table_name: feed_df.select(
            days_between(
                F.coalesce(*EVENT_TIME_COLUMNS[table_name]), "loaded_at"
            ).alias("days_late")
        )
        for table_name, feed_df in (
            dict(feeds) | {"raw_order_items": order_items}
        ).items()
    }
    delays = union_with_label("table_name", delays_by_feed).dropna()
    delay_counts = delays.groupBy("table_name", "days_late").agg(
        F.count("*").alias("row_count")
    )
    feed_window = Window.partitionBy("table_name")
    cumulative_count = F.sum("row_count").over(feed_window.orderBy("days_late"))
    return delay_counts.withColumn(
        "share_arrived", cumulative_count / F.sum("row_count").over(feed_window)
    )


def most_expensive_queries(
    job_log: DataFrame, as_of: datetime, days: int = 7, count: int = 20
) -> DataFrame:
    """Return the most expensive recent queries in a job log.

    The log has `job_id`, `job_type` (`QUERY` for a query), `creation_time`, `query_text` and `gigabytes_billed`.
    """
    gigabytes_billed = F.col("gigabytes_billed")
    is_recent = F.col("creation_time") >= timestamp_ntz_literal(
        as_of - timedelta(days=days)
    )
    return (
        job_log.filter(
            (F.col("job_type") == "QUERY")
            & is_recent
            & gigabytes_billed.isNotNull()
            & ~F.isnan(gigabytes_billed)
        )
        .select("job_id", "creation_time", "query_text", gigabytes_billed)
        .orderBy(
            gigabytes_billed.desc(),
            "job_id",
            "creation_time",
            F.asc_nulls_last("query_text"),
        )
        .limit(count)
    )


def cost_by_team(job_log: DataFrame) -> DataFrame:
    """Return the query bytes billed per team and week, including the portion attributable to dashboards.

    Duplicate log entries count once. Weeks start on Sunday. Jobs with a null team or date form their own groups,
    so no cost is dropped. Ties for the costliest dashboard are broken by name in ascending order.
    """
    query_jobs = job_log.filter(F.col("job_type") == "QUERY").select(
        "job_id",
        week_start(F.to_date("creation_time")).alias("week_start"),
        *["team", "dashboard", "total_bytes_billed", "total_bytes_processed"],
    )
    bytes_billed = F.col("billed")
    has_dashboard = F.col("dashboard").isNotNull()
    team_costs = (
        query_jobs.distinct()
        .groupBy("week_start", "team", "dashboard")
        .agg(
            F.count("*").alias("jobs"),
            sum_or_zero("total_bytes_billed").alias("billed"),
            sum_or_zero("total_bytes_processed").alias("processed"),
        )
        .groupBy("week_start", "team")
        .agg(
            F.sum("jobs").alias("query_jobs"),
            F.sum(bytes_billed).alias("bytes_billed"),
            F.sum("processed").alias("bytes_processed"),
            sum_or_zero(F.when(has_dashboard, bytes_billed)).alias(
                "dashboard_bytes_billed"
            ),
            F.min(F.when(has_dashboard, F.struct(-bytes_billed, "dashboard")))[
                "dashboard"
            ].alias("costliest_dashboard"),
        )
    )
    weekly_total = F.sum("bytes_billed").over(Window.partitionBy("week_start"))
    return team_costs.withColumn("share_of_week", ratio("bytes_billed", weekly_total))
