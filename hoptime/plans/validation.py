"""Prediction validation jobs. Trips arriving at or after `split` form the holdout set."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hoptime.operators import backtests, stability
from hoptime.plans.common import read_samples
from hoptime.settings import DEFAULT_SPLIT, CleaningSettings
from hoptime.sources.inputs import read_input


def backtest_by_time_bucket(
    spark: SparkSession,
    data_dir: str,
    cleaning: CleaningSettings = CleaningSettings(),
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Measure error, bias and prediction interval coverage by day of week and hour."""
    return backtests.evaluate_by_week_hour(
        read_samples(spark, data_dir, cleaning), split
    )


def backtest_busy_vs_quiet(
    spark: SparkSession,
    data_dir: str,
    cleaning: CleaningSettings = CleaningSettings(),
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Compare peak and off-peak prediction accuracy per route."""
    return backtests.evaluate_by_traffic_period(
        read_samples(spark, data_dir, cleaning), split
    )


def backtest_walk_forward(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Predict each week from all prior weeks to measure coverage and accuracy as history grows."""
    return backtests.run_walk_forward_backtest(read_samples(spark, data_dir, cleaning))


def prediction_rule_comparison(
    spark: SparkSession,
    data_dir: str,
    cleaning: CleaningSettings = CleaningSettings(),
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Compare median and mean predictors, with and without outliers, on the same holdout set."""
    samples_df = read_samples(spark, data_dir, cleaning)
    return backtests.compare_prediction_rules(samples_df, split, cleaning.z_cutoff)


def accuracy_by_sample_count(
    spark: SparkSession,
    data_dir: str,
    cleaning: CleaningSettings = CleaningSettings(),
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Measure prediction accuracy by training sample count."""
    return backtests.evaluate_by_sample_count(
        read_samples(spark, data_dir, cleaning), split
    )


def history_vs_schedule(
    spark: SparkSession,
    data_dir: str,
    cleaning: CleaningSettings = CleaningSettings(),
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Compare the accuracy of history-based predictions and the published schedule per route."""
    route_stops_df = read_input(spark, data_dir, "route_stops")
    return backtests.evaluate_against_schedule(
        read_samples(spark, data_dir, cleaning), route_stops_df, split
    )


def timetable_gaps(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Compute deviations from scheduled travel time by stop pair, day type and hour."""
    route_stops_df = read_input(spark, data_dir, "route_stops")
    return backtests.compute_schedule_deviations(
        read_samples(spark, data_dir, cleaning), route_stops_df
    )


def backtest_fallback_levels(
    spark: SparkSession,
    data_dir: str,
    cleaning: CleaningSettings = CleaningSettings(),
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Measure prediction accuracy at each fallback level."""
    return backtests.evaluate_by_fallback_level(
        read_samples(spark, data_dir, cleaning), split
    )


def consistency_across_hours(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Check whether each stop pair's travel time varies by hour of the week."""
    return stability.compute_spread_across_hours(
        read_samples(spark, data_dir, cleaning)
    )


def consistency_split_half(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Check that bucket medians are consistent between odd and even weeks."""
    return stability.compare_split_half_medians(read_samples(spark, data_dir, cleaning))


def prediction_drift_weekly(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Measure prediction drift per bucket as each week of data is added."""
    return stability.compute_weekly_drift(read_samples(spark, data_dir, cleaning))


def travel_time_shifts(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Find the stop pairs and weeks where median travel time rose or fell by 1.25x or more."""
    return stability.detect_level_shifts(read_samples(spark, data_dir, cleaning))
