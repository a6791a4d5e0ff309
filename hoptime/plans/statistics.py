"""Jobs that summarise travel times."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hoptime.operators import statistics, trips
from hoptime.plans.common import load_history_incrementally, read_history, read_samples
from hoptime.schemas import BUCKET, ROBUST_STATS_COLS, SEGMENT_STATS_SCHEMA
from hoptime.settings import DEFAULT_LOCAL_TIMEZONE, DEFAULT_SPLIT, CleaningSettings
from hoptime.sources.folders import resolve_work_dir
from hoptime.sources.results import overwrite_table
from hoptime.streaming.runner import NUM_DELIVERIES, REPLAY_SETTINGS
from hoptime.streaming.statistics import LiveStats
from hoptime.warehouse.cleaned import IncrementalStats


def rebuild_segment_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cleaning: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Rebuild count, median, MAD, p10 and p90 per route, direction, stop pair, weekday and hour."""
    stats = statistics.segment_stats(read_samples(spark, data_dir, cleaning))
    return overwrite_table(
        stats, f"{resolve_work_dir(spark, out_dir)}/segment_stats", SEGMENT_STATS_SCHEMA
    )


def incremental_stats_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cleaning: CleaningSettings = CleaningSettings(),
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Aggregate the rows stored before `split`, merge in the rest, and return the changed buckets.

    A rerun with the same `out_dir` merges only new rows and returns the buckets they affect.
    """
    out_dir = resolve_work_dir(spark, out_dir)
    stats = IncrementalStats(spark, out_dir, cleaning)
    latest_batch = load_history_incrementally(
        read_history(spark, data_dir), split, f"{out_dir}/counted_ids", stats.add
    )
    return stats.changed_by(latest_batch).select(
        *BUCKET, "change_kind", *ROBUST_STATS_COLS
    )


def stream_segment_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cleaning: CleaningSettings = CleaningSettings(),
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Maintain exact bucket statistics over a stream of segments."""
    stats = LiveStats(
        spark, resolve_work_dir(spark, out_dir), cleaning, REPLAY_SETTINGS
    )
    stats.replay(data_dir, "raw_segments", deliveries=deliveries)
    return stats.read()


def stats_without_outliers(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Recompute each bucket's statistics, including the mean, after removing its outliers."""
    samples = read_samples(spark, data_dir, cleaning)
    return statistics.compute_stats_without_outliers(samples, cleaning.z_cutoff)


def weekday_weekend_stats(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Summarise each stop pair and hour by day type (weekday or weekend) for larger sample sizes."""
    return statistics.compute_day_type_stats(read_samples(spark, data_dir, cleaning))


def pair_stats_by_time_grain(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Summarise each stop pair overall, by day type, by weekday and by hour in one table."""
    return statistics.compute_stats_by_grain(read_samples(spark, data_dir, cleaning))


def segment_stats_local_time(
    spark: SparkSession,
    data_dir: str,
    cleaning: CleaningSettings = CleaningSettings(),
    zone: str = DEFAULT_LOCAL_TIMEZONE,
) -> DataFrame:
    """Summarise buckets in local time so they stay consistent across daylight-saving changes."""
    return statistics.compute_local_time_stats(
        read_samples(spark, data_dir, cleaning), zone
    )


def recency_weighted_estimates(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Compute each bucket's recency-weighted mean travel time, with a two-week half-life."""
    return statistics.compute_recency_weighted_means(
        read_samples(spark, data_dir, cleaning), cleaning.z_cutoff
    )


def median_confidence_ranges(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Compute an approximate 95% confidence interval for each bucket's median."""
    return statistics.compute_median_confidence_intervals(
        read_samples(spark, data_dir, cleaning)
    )


def approx_pair_percentiles(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Estimate each stop pair's p10, p50, p90 and p99 from a compact quantile sketch."""
    return statistics.approximate_percentiles(read_samples(spark, data_dir, cleaning))


def fill_empty_buckets(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Impute empty buckets from each stop pair's weekday and hour effects, using median polish."""
    return statistics.fit_median_polish(
        read_samples(spark, data_dir, cleaning), cleaning
    )


def trip_running_times(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Reconstruct trips and compare each trip's running time with the typical time for its segments."""
    return trips.compute_running_times(read_samples(spark, data_dir, cleaning))
