"""Flag travel-time outliers by their distance from the bucket median, measured in MADs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptime.functions import histograms
from hoptime.functions.columns import prevent_pushdown
from hoptime.functions.times import time_bucket, utc_date
from hoptime.operators import history, joins
from hoptime.operators.joins import lookup
from hoptime.operators.keysets import BloomFilter
from hoptime.operators.statistics import (
    with_summary_stats,
    count_durations,
    build_histograms,
    segment_stats,
    summarize,
)
from hoptime.schemas import BUCKET, DURATION_COL
from hoptime.settings import CleaningSettings
from hoptime.sources.folders import materialize

# Samples with the same values in these columns share the same outlier flag.
DURATION_KEYS = (*BUCKET, DURATION_COL)


def score(samples: DataFrame, stats: DataFrame, cutoff: float) -> DataFrame:
    """Add `history_count`, `z_score` and `is_outlier` (0 or 1) from the bucket statistics.

    `samples` may be a streaming DataFrame. Samples are never flagged if their bucket has no
    statistics or a MAD of zero.
    """
    bucket_stats = stats.select(
        *BUCKET, "sample_count", "median_seconds", "mad_seconds"
    )
    bucket_sizes = bucket_stats.withColumnRenamed("sample_count", "count")
    return (
        lookup(samples, bucket_stats, BUCKET, spread_by=["id"], sizes=bucket_sizes)
        .withColumns(
            {
                "history_count": F.zeroifnull("sample_count"),
                "z_score": histograms.z_score(DURATION_COL),
            }
        )
        .withColumn("is_outlier", histograms.is_outlier("z_score", cutoff).cast("int"))
        .drop("sample_count", "median_seconds", "mad_seconds")
    )


def explode_matching_durations(
    stats: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Explode each bucket into one row per `histogram` duration that satisfies `predicate`."""
    durations = F.filter(F.col("histogram")["seconds"], predicate)
    return stats.withColumn(DURATION_COL, F.explode(durations)).drop("histogram")


def get_hot_duration_counts(stats: DataFrame) -> DataFrame:
    """Return row counts per duration for potentially hot buckets, to pass to `lookup` as `sizes`."""
    hot_buckets = stats.filter(F.col("sample_count") > joins.ROWS_PER_SALT)
    return hot_buckets.select(
        *BUCKET, F.inline("histogram").alias(DURATION_COL, "count")
    )


def segments_clean(samples: DataFrame, stats: DataFrame, cutoff: float) -> DataFrame:
    """Build the `segments_clean` table: every sample with its time columns and outlier flag.

    If `stats` has a `histogram` column, it must cover the samples. The few outlier durations are
    then read from it, so that other samples can skip the join with their bucket.
    """
    time_cols = {
        "time_bucket": time_bucket(),
        "arrive_date": utc_date(history.ARRIVAL_COL),
    }
    if "histogram" not in stats.columns:
        return score(samples, stats, cutoff).withColumns(time_cols)

    def is_outlier(seconds: Column) -> Column:
        return histograms.is_outlier(histograms.z_score(seconds), cutoff)

    outlier_keys = explode_matching_durations(stats, is_outlier).select(
        *DURATION_KEYS, F.lit(1).alias("is_outlier")
    )
    outlier_keys = materialize(outlier_keys)
    bloom_filter = BloomFilter.of(outlier_keys, DURATION_KEYS)
    sizes = get_hot_duration_counts(stats)
    candidates = lookup(
        bloom_filter.caught(samples),
        outlier_keys,
        DURATION_KEYS,
        spread_by=["id"],
        sizes=sizes,
    )
    flagged = candidates.unionByName(
        bloom_filter.passed(samples), allowMissingColumns=True
    )
    return flagged.withColumns({"is_outlier": F.zeroifnull("is_outlier"), **time_cols})


def count_inliers_per_bucket(samples: DataFrame, cutoff: float) -> DataFrame:
    """Count the non-outlier samples in each bucket as `kept_count`, without a join."""
    inlier_count = histograms.count(histograms.remove_outliers("histogram", cutoff))
    return summarize(samples).select(*BUCKET, inlier_count.alias("kept_count"))


def compute_outlier_rate_by_vehicle(samples: DataFrame, cutoff: float) -> DataFrame:
    """Compute the slow and fast outlier counts and the overall outlier rate for each vehicle."""
    z_score = F.col("z_score")
    return (
        score(samples, materialize(segment_stats(samples)), cutoff)
        .groupBy("vehicle_ref")
        .agg(
            F.count("*").alias("sample_count"),
            F.count_if(z_score > cutoff).alias("slow_outliers"),
            F.count_if(z_score < -cutoff).alias("fast_outliers"),
            F.avg("is_outlier").alias("outlier_share"),
        )
    )


def find_outliers_iteratively(samples: DataFrame, cutoff: float) -> DataFrame:
    """Return the samples removed by applying the outlier rule repeatedly until convergence.

    Each bucket iterates on its own histogram, so additional passes need no extra shuffles.
    """
    passes = F.posexplode(histograms.find_outliers_by_pass("histogram", cutoff))
    outlier_durations = (
        build_histograms(count_durations(samples, BUCKET), BUCKET)
        .select(*BUCKET, passes.alias("index", "durations"))
        .select(
            *BUCKET,
            F.explode("durations").alias(DURATION_COL),
            (F.col("index") + 1).alias("removed_in_round"),
        )
    )
    matched = lookup(
        samples,
        materialize(outlier_durations),
        [*BUCKET, DURATION_COL],
        "inner",
        spread_by=["id"],
    )
    return matched.select("id", DURATION_COL, "removed_in_round")


def sweep_settings(
    raw_df: DataFrame,
    min_seconds: int,
    upper_bounds: Sequence[int],
    cutoffs: Sequence[float],
) -> DataFrame:
    """Count the kept, outlier and dropped rows for each combination of upper bound and cutoff.

    Histograms are built once for the largest upper bound and reused for every combination.
    """
    samples = history.extract_samples(
        raw_df, CleaningSettings(min_seconds, max(upper_bounds))
    )
    exploded_bounds = F.explode(F.lit(list(upper_bounds))).alias("max_seconds")
    exploded_cutoffs = F.explode(F.lit(list(cutoffs))).alias("z_cutoff")
    bins_within_bound = F.filter(
        "histogram", lambda entry: entry["seconds"] <= F.col("max_seconds")
    )
    bounded_histograms = (
        build_histograms(count_durations(samples, BUCKET), BUCKET)
        .select("histogram", exploded_bounds)
        .withColumn("histogram", prevent_pushdown(bins_within_bound))
        .withColumn("sample_count", histograms.count("histogram"))
    )
    inlier_count = histograms.count(
        histograms.remove_outliers("histogram", F.col("z_cutoff"))
    )
    bucket_counts = (
        with_summary_stats(bounded_histograms)
        .select("*", exploded_cutoffs)
        .select("max_seconds", "z_cutoff", "sample_count", inlier_count.alias("kept"))
    )
    totals = (
        raw_df.agg(F.count("*").alias("raw_count"))
        .select("*", exploded_bounds)
        .select("*", exploded_cutoffs)
    )

    kept_count = F.zeroifnull(F.sum("kept"))
    sample_count = F.zeroifnull(F.sum("sample_count"))
    return (
        bucket_counts.unionByName(totals, allowMissingColumns=True)
        .groupBy("max_seconds", "z_cutoff")
        .agg(
            kept_count.alias("kept_count"),
            (sample_count - kept_count).alias("outlier_count"),
            (F.sum("raw_count") - sample_count).alias("dropped_count"),
        )
    )
