"""Behavioural customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.session import run_concurrently, materialize

FEATURES = ("recency_days", "order_count", "net_revenue")

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


def behavioural_segments(history_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each buyer's RFM features and `cluster_no`, with clusters numbered by descending spend.

    Features are log-transformed and standardised so that no feature's scale and no guest account dominates.
    """
    log_features = array_to_vector(
        F.array(*[F.log1p(F.greatest(F.col(name), F.lit(0))) for name in FEATURES])
    )
    buyers_df = materialize(history_df.select("customer_id", *FEATURES))
    if len(buyers_df.take(2)) < 2:
        return buyers_df.withColumn("cluster_no", F.lit(1).cast("long"))

    features_df = buyers_df.withColumn("logs", log_features)
    scaled_df = (
        StandardScaler(inputCol="logs", outputCol="features", withMean=True)
        .fit(features_df)
        .transform(features_df)
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, maxIter=100, tol=5e-3).fit(scaled_df)

    best_model = min(
        run_concurrently(history_df.sparkSession, fit_kmeans, SEEDS),
        key=lambda m: m.summary.trainingCost,
    )
    centroid_spend = [
        centroid[FEATURES.index("net_revenue")]
        for centroid in best_model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=lambda cluster: -centroid_spend[cluster]
    )
    cluster_rank = F.array_position(F.lit(clusters_by_spend), F.col("prediction"))
    return best_model.transform(scaled_df).select(
        *buyers_df.columns, cluster_rank.alias("cluster_no")
    )
