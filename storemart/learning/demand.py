"""Daily demand forecast per product: the product's level multiplied by store-wide weekday seasonality.

Most products have sales too sparse to estimate their own seasonality, so it is pooled across all products.
Levels are exponentially weighted toward recent days. Fitting takes only two aggregations.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.dates import date_range
from storemart.functions.numbers import coalesce_zero
from storemart.models.facts import is_sale
from storemart.reports.sales import join_order_lines
from storemart.session import materialize

# Half-life of the exponential decay used to weight past days in a product's level.
HALF_LIFE_DAYS = 56


def _mean_units_by_weekday(history_df: DataFrame, days: list[date]) -> list[float]:
    """Return store-wide mean units per weekday, Monday first. Weekdays not in `days` get the overall mean."""
    units_by_weekday = dict(history_df.groupBy(F.weekday("day")).sum("units").collect())
    day_counts = [sum(day.weekday() == weekday for day in days) for weekday in range(7)]
    overall_mean = sum(units_by_weekday.values()) / len(days)
    return [
        units_by_weekday.get(weekday, 0) / count if count else overall_mean
        for weekday, count in enumerate(day_counts)
    ]


def forecast_demand(
    orders_df: DataFrame,
    lines_df: DataFrame,
    history_start: date,
    start: date,
    end: date,
) -> DataFrame:
    """Return forecast and actual daily units from `start` to `end` for every product sold before `start`."""
    if not history_start < start <= end:
        raise ValueError(
            "A forecast needs at least one day of history and one day to forecast."
        )
    sales_df = orders_df.filter(
        is_sale() & F.col("order_date").between(history_start, end)
    )
    valid_lines_df = lines_df.filter(
        (F.col("quantity") > 0) & F.col("product_id").isNotNull()
    )
    daily_df = materialize(
        join_order_lines(sales_df, valid_lines_df, F.col("order_date").alias("day"))
        .groupBy("product_id", "day")
        .agg(F.sum("quantity").alias("units"))
    )
    history_df = daily_df.filter(F.col("day") < start)
    days = [
        history_start + timedelta(days=offset)
        for offset in range((start - history_start).days)
    ]
    seasonality = _mean_units_by_weekday(history_df, days)

    # Level = weighted product units / weighted seasonality over all days, so zero-sales days are included.
    weighted_total = sum(
        0.5 ** ((start - day).days / HALF_LIFE_DAYS) * seasonality[day.weekday()]
        for day in days
    )
    weight = F.pow(0.5, F.datediff(F.lit(start), "day") / HALF_LIFE_DAYS)
    levels_df = history_df.groupBy("product_id").agg(
        (F.sum(weight * F.col("units")) / weighted_total).alias("level")
    )
    return (
        levels_df.withColumn("day", F.explode(date_range(start, end)))
        .join(daily_df.filter(F.col("day") >= start), ["product_id", "day"], "left")
        .select(
            "product_id",
            F.col("day").alias("forecast_date"),
            coalesce_zero("units").alias("actual_units"),
            (F.col("level") * F.lit(seasonality)[F.weekday("day")]).alias(
                "forecast_units"
            ),
        )
    )
