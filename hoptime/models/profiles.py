"""Cluster stop pairs by their daily travel-time profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptime.schemas import PAIR, DURATION_COL

HOURS_PER_BLOCK = 3

_MAX_ITERATIONS = 200
_SEEDS = range(10)


def daily_profiles(samples: DataFrame, min_samples: int = 20) -> DataFrame:
    """Return each stop pair's median duration per three-hour block, divided by its overall median.

    Empty blocks default to 1.
    """
    block = F.floor(F.col("hour_of_day") / HOURS_PER_BLOCK)
    ratios = (
        F.coalesce(
            F.median(F.when(block == index, F.col(DURATION_COL)))
            / F.median(DURATION_COL),
            F.lit(1.0),
        )
        for index in range(24 // HOURS_PER_BLOCK)
    )
    return (
        samples.groupBy(*PAIR)
        .agg(F.array(*ratios).alias("profile"), F.count("*").alias("sample_count"))
        .filter(F.col("sample_count") >= min_samples)
        .drop("sample_count")
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a k-means `cluster_id` to materialized `daily_profiles`.

    Identical profiles are deduplicated into one weighted point so the initial centroids are
    distinct. If k-means still produces an empty cluster, it is retried with another seed.
    """
    features = array_to_vector(F.col("profile"))
    points = (
        profiles.groupBy("profile")
        .count()
        .select(features.alias("features"), "count")
        .cache()
    )
    try:
        k = min(num_clusters, points.count())
        if k < 2:
            return profiles.withColumn("cluster_id", F.lit(0))
        kmeans = KMeans(
            k=k,
            initMode="random",
            maxIter=_MAX_ITERATIONS,
            weightCol="count",
            predictionCol="cluster_id",
        )
        for seed in _SEEDS:
            model = kmeans.setSeed(seed).fit(points)
            if all(model.summary.clusterSizes):
                return model.transform(profiles.withColumn("features", features)).drop(
                    "features"
                )
    finally:
        points.unpersist()
    raise RuntimeError(f"k-means left a cluster empty from each of {len(_SEEDS)} seeds")
