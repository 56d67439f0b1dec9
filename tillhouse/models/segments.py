"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.scratch import materialise

_RFM_COLUMNS = ("recency_days", "invoice_count", "spend")
_CUSTOMERS_PER_TASK = 100_000
_DECIMALS = 9


def segment_customers(customer_metrics: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardised RFM features."""
    customers = materialise(customer_metrics.select("customer_id", *_RFM_COLUMNS))
    log_features = [F.log1p(F.greatest(column, F.lit(0))) for column in _RFM_COLUMNS]
    # Round the statistics so that floating-point summation order doesn't affect the features.
    count, means, stddevs = customers.agg(
        F.count("*"),
        F.array(*(F.round(F.avg(value), _DECIMALS) for value in log_features)),
        F.array(*(F.round(F.stddev_pop(value), _DECIMALS) for value in log_features)),
    ).first()
    if count == 0:
        return customers.withColumn("segment", F.lit(0))

    z_scores = (
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    )
    features = customers.withColumn("features", array_to_vector(F.array(*z_scores)))
    # K-means initialisation depends on partitioning and row order, so make both deterministic.
    repartitioned = features.repartition(
        count // _CUSTOMERS_PER_TASK + 1, "customer_id"
    )
    k_means = KMeans(
        k=num_segments, seed=0, maxIter=100, tol=1e-3, predictionCol="segment"
    )
    model = k_means.fit(repartitioned.sortWithinPartitions("customer_id"))
    return model.transform(features).drop("features")
