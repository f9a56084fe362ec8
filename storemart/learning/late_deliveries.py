"""Predict, at dispatch time, the probability that a delivery will miss its promised time.

A ridge regression estimates travel time from the zone, driver and hour. A logistic regression then converts
the time allowed, relative to that estimate, into a probability. Training on trip duration rather than on the
binary late label alone gives good estimates even for zones with few trips.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.functions.dates import timestamp_ntz_literal, seconds_between
from storemart.functions.text import reconcile_id
from storemart.models.facts import is_completed
from storemart.session import materialize

# Feature hashing keeps the model size independent of zone and driver cardinality, and needs no vocabulary.
NUM_HASHED_FEATURES = 2**16

# Durations are clipped to this range, in minutes, so that outliers from clock resets do not distort the fit.
SHORTEST_TRIP, LONGEST_TRIP = 5, 600


def _log_minutes_until(timestamp_col: str) -> Column:
    minutes = seconds_between("dispatch_at", timestamp_col) / 60
    return F.log(
        F.least(F.greatest(minutes, F.lit(SHORTEST_TRIP)), F.lit(LONGEST_TRIP))
    )


def _dispatch_features() -> list[Column]:
    return [
        reconcile_id(F.upper("zone_id")).alias("zone"),
        F.col("driver_id"),
        F.hour("dispatch_at").cast("string").alias("hour"),
        _log_minutes_until("promised_at").alias("log_allowed"),
    ]


def _build_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=["zone", "driver_id", "hour"],
                outputCol="trip",
                numFeatures=NUM_HASHED_FEATURES,
            ),
            LinearRegression(
                featuresCol="trip",
                labelCol="log_taken",
                predictionCol="log_expected",
                regParam=0.01,
                tol=1e-4,
            ),
            VectorAssembler(
                inputCols=["log_allowed", "log_expected"], outputCol="timing"
            ),
            LogisticRegression(
                featuresCol="timing", labelCol="late", regParam=1e-5, tol=1e-4
            ),
        ]
    )


def predict_late_probabilities(deliveries_df: DataFrame, cutoff: date) -> DataFrame:
    """Train on completed trips dispatched before `cutoff`; return predictions and actual outcomes for later ones."""
    trips_df = deliveries_df.filter(is_completed()).dropna(
        subset=["dispatch_at", "delivered_at", "promised_at"]
    )
    trips_df = materialize(
        trips_df.select(
            "delivery_id",
            *_dispatch_features(),
            (F.col("dispatch_at") < timestamp_ntz_literal(cutoff)).alias("is_past"),
            (F.col("delivered_at") > F.col("promised_at")).alias("was_late"),
            _log_minutes_until("delivered_at").alias("log_taken"),
        )
    )
    train_df = trips_df.filter("is_past").withColumn(
        "late", F.col("was_late").cast("double")
    )
    test_df = trips_df.filter(~F.col("is_past")).drop("log_taken")

    train_count, late_count = train_df.agg(F.count("*"), F.count_if("was_late")).first()
    if 0 < late_count < train_count:
        test_df = _build_pipeline().fit(train_df).transform(test_df)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed late rate.
        probability = F.lit((late_count + 1) / (train_count + 2))
    return test_df.select(
        "delivery_id", "was_late", probability.alias("late_probability")
    )
