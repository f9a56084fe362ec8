"""Entry points that train and apply each model directly from a directory of raw sources."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from storemart.defaults import AS_OF, TRADING_START, TRAINING_CUTOFF
from storemart.learning.demand import forecast_demand
from storemart.learning.late_deliveries import predict_late_probabilities
from storemart.learning.recommendations import recommend
from storemart.learning.segments import behavioural_segments
from storemart.models.catalog import Tables
from storemart.reports.customers import purchase_history


def predict_late_deliveries(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the late probability at dispatch and the actual outcome for each trip since `cutoff`."""
    return predict_late_probabilities(
        Tables.from_folder(spark, data_dir)["latest_deliveries"], cutoff
    )


def forecast_product_demand(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    trading_start: date = TRADING_START,
    days: int = 14,
) -> DataFrame:
    """Forecast daily units per product for the `days` days before `as_of`, training on earlier data."""
    tables = Tables.from_folder(spark, data_dir)
    start = as_of.date() - timedelta(days=days)
    end = as_of.date() - timedelta(days=1)
    return forecast_demand(
        tables["latest_orders"], tables["latest_order_items"], trading_start, start, end
    )


def cluster_customers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Cluster buyers into four behavioural segments by recency, frequency and monetary value (RFM)."""
    return behavioural_segments(
        purchase_history(Tables.from_folder(spark, data_dir)["latest_orders"], as_of)
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend the top five products for each customer, excluding those purchased before `cutoff`."""
    tables = Tables.from_folder(spark, data_dir)
    return recommend(tables["latest_orders"], tables["latest_order_items"], cutoff)
