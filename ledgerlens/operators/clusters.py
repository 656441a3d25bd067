"""Customer clusters on recency, frequency and spend, found without rules."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.storage import materialise

MEASURES = ("recency_days", "frequency", "monetary")
# Each seed starts from other centres; the tightest result stays.
SEEDS = (1, 2, 3, 4, 5)


def customer_clusters(rfm: DataFrame, clusters: int = 4) -> DataFrame:
    """Each scored customer's cluster beside their segment: customer_id, rfm_segment, cluster (from 0).

    Points are the logarithms of one plus each measure, brought to mean 0 and deviation 1 (0 throughout if all are
    equal). Every customer takes part in every step. Without customers the result is empty.
    """
    logs = materialise(rfm.select("customer_id", "rfm_segment", *[F.log1p(F.col(c).cast("double")).alias(c) for c in MEASURES]),
                       "cluster-logs")
    stats = logs.agg(*[f(c).alias(f"{name}_{c}") for c in MEASURES for name, f in (("mean", F.mean), ("dev", F.stddev_pop))]).first()
    if stats[0] is None:
        return logs.select("customer_id", "rfm_segment", F.lit(0).alias("cluster"))
    scaled = [(F.col(c) - stats[f"mean_{c}"]) / stats[f"dev_{c}"] if stats[f"dev_{c}"] > 1e-12 else F.lit(0.0) for c in MEASURES]
    points = materialise(logs.select("customer_id", "rfm_segment", array_to_vector(F.array(*scaled)).alias("features")),
                         "cluster-points")
    models = [KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-6).fit(points) for seed in SEEDS]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(points).select("customer_id", "rfm_segment", F.col("prediction").alias("cluster"))


def cluster_sizes(clustered: DataFrame) -> DataFrame:
    """Customers per segment and cluster."""
    return clustered.groupBy("rfm_segment", "cluster").agg(F.count(F.lit(1)).alias("customers"))
