"""Backtest predictions against the trips observed afterwards.

Samples before the split time form the training set and the rest form the test set. One aggregation
builds both histograms for each bucket, so the history is read once and no test row is ever joined.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptime.functions import histograms, times
from hoptime.functions.columns import bind_once
from hoptime.operators.history import ARRIVAL_COL
from hoptime.operators.patterns import get_scheduled_durations
from hoptime.operators.prediction import build_fallback_lookup
from hoptime.operators.statistics import (
    collect_histogram,
    count_where,
    with_summary_stats,
    count_durations,
    compute_medians,
    aggregate_per_group,
    summarize,
    weighted_mean,
    weighted_median,
)
from hoptime.schemas import BUCKET, PAIR, WEEK_HOUR_KEYS

# Morning and evening rush hours of an eastern North American city, in UTC.
BUSY_HOURS = (11, 12, 13, 20, 21, 22)


def build_holdout_buckets(samples: DataFrame, split_time: datetime) -> DataFrame:
    """Return the `tests` histogram and training statistics for each bucket with test samples."""
    is_test = F.col("is_test")
    counts = count_durations(
        samples, [*BUCKET, (F.col(ARRIVAL_COL) >= split_time).alias("is_test")]
    )
    buckets = aggregate_per_group(
        counts,
        BUCKET,
        collect_histogram(~is_test).alias("histogram"),
        count_where(~is_test).alias("sample_count"),
        collect_histogram(is_test).alias("tests"),
    )
    return with_summary_stats(buckets.filter(F.size("tests") > 0))


def _buckets_with_training_data(samples: DataFrame, split_time: datetime) -> DataFrame:
    return build_holdout_buckets(samples, split_time).filter(F.col("sample_count") > 0)


def _explode_test_durations(buckets: DataFrame) -> DataFrame:
    """Return one row per bucket and test duration `seconds`, with its sample count `n`."""
    return buckets.select("*", F.inline("tests"))


def _error(prediction_col: str = "median_seconds") -> Column:
    return F.col(prediction_col).cast("double") - F.col("seconds")


def _accuracy_metrics() -> list[Column]:
    return [
        F.sum("n").alias("test_count"),
        count_where(F.isnotnull("median_seconds")).alias("predicted_count"),
        weighted_mean(F.abs(_error())).alias("mae_seconds"),
        weighted_mean(_error()).alias("bias_seconds"),
    ]


def _mean_relative_error() -> Column:
    return weighted_mean(F.abs(_error()) / F.col("seconds")).alias(
        "mean_relative_error"
    )


def _interval_coverage() -> Column:
    in_interval = F.col("seconds").between(F.col("p10_seconds"), F.col("p90_seconds"))
    return weighted_mean(in_interval).alias("in_range_share")


def evaluate_by_week_hour(samples: DataFrame, split_time: datetime) -> DataFrame:
    """Compute MAE, bias and p10-p90 interval coverage per weekday and hour."""
    test_counts = _explode_test_durations(build_holdout_buckets(samples, split_time))
    return test_counts.groupBy(*WEEK_HOUR_KEYS).agg(
        *_accuracy_metrics(), _interval_coverage()
    )


def evaluate_by_traffic_period(samples: DataFrame, split_time: datetime) -> DataFrame:
    """Compute prediction error per route for weekday rush hours and for off-peak times."""
    is_busy = ~times.is_weekend() & F.col("hour_of_day").isin(*BUSY_HOURS)
    return (
        _explode_test_durations(_buckets_with_training_data(samples, split_time))
        .groupBy(
            "route_id", F.when(is_busy, "busy").otherwise("quiet").alias("traffic")
        )
        .agg(
            F.sum("n").alias("predicted_count"),
            weighted_mean(F.col("seconds")).alias("mean_actual_seconds"),
            weighted_mean(F.col("median_seconds")).alias("mean_predicted_seconds"),
            weighted_mean(F.abs(_error())).alias("mae_seconds"),
            weighted_median(F.abs(_error())).alias("median_error_seconds"),
        )
    )


def evaluate_by_sample_count(samples: DataFrame, split_time: datetime) -> DataFrame:
    """Compute relative error and interval coverage per power-of-two band of training count."""
    band_start = F.expr("shiftleft(1L, length(bin(sample_count)) - 1)")
    return (
        _explode_test_durations(
            _buckets_with_training_data(samples, split_time).withColumn(
                "band_start", band_start
            )
        )
        .groupBy("band_start")
        .agg(
            F.sum("n").alias("test_count"), _mean_relative_error(), _interval_coverage()
        )
    )


def compare_prediction_rules(
    samples: DataFrame, split_time: datetime, outlier_cutoff: float
) -> DataFrame:
    """Compute MAE and RMSE per route for four prediction rules on the same test set."""
    pair_medians = compute_medians(
        samples.filter(F.col(ARRIVAL_COL) < split_time), PAIR, "pair_median"
    )
    rules = {
        "bucket_median": F.col("median_seconds"),
        "bucket_mean": F.col("mean_seconds"),
        "clean_mean": bind_once(
            histograms.remove_outliers("histogram", outlier_cutoff),
            lambda inliers: histograms.mean(inliers, histograms.count(inliers)),
        ),
        "pair_median": F.col("pair_median"),
    }
    buckets = (
        _buckets_with_training_data(samples, split_time)
        .join(pair_medians, list(PAIR))
        .withColumn(
            "rules", F.map_from_arrays(F.lit(list(rules)), F.array(*rules.values()))
        )
    )
    error = _error("prediction")
    return (
        _explode_test_durations(buckets)
        .select(
            "route_id", "seconds", "n", F.explode("rules").alias("rule", "prediction")
        )
        .groupBy("route_id", "rule")
        .agg(
            F.sum("n").alias("test_count"),
            weighted_mean(F.abs(error)).alias("mae_seconds"),
            F.sqrt(weighted_mean(error * error)).alias("rmse_seconds"),
        )
    )


def evaluate_against_schedule(
    samples: DataFrame, route_stops: DataFrame, split_time: datetime
) -> DataFrame:
    """Compare historical median and schedule errors per route, on test samples that have both."""
    history_error = F.abs(_error())
    schedule_error = F.abs(_error("scheduled_seconds"))
    return (
        _explode_test_durations(
            _buckets_with_training_data(samples, split_time).join(
                get_scheduled_durations(route_stops), list(PAIR)
            )
        )
        .groupBy("route_id")
        .agg(
            F.sum("n").alias("test_count"),
            weighted_mean(history_error).alias("history_mae"),
            weighted_mean(schedule_error).alias("schedule_mae"),
            count_where(history_error < schedule_error).alias("history_wins"),
        )
    )


def compute_schedule_deviations(
    samples: DataFrame, route_stops: DataFrame
) -> DataFrame:
    """Compute the observed median minus the scheduled duration, per hop, day type and hour.

    Groups of any size are included; use `sample_count` to assess their reliability.
    """
    keys = (*PAIR, "day_type", "hour_of_day")
    scheduled = F.col("scheduled_seconds")
    slower_count = histograms.count(
        F.filter("histogram", lambda entry: entry["seconds"] > scheduled)
    )
    return (
        summarize(samples.withColumn("day_type", times.day_type()), keys)
        .join(get_scheduled_durations(route_stops), list(PAIR))
        .select(
            *keys,
            "sample_count",
            scheduled,
            "median_seconds",
            (F.col("median_seconds") - scheduled).alias("gap_seconds"),
            (slower_count / F.col("sample_count")).alias("slower_share"),
        )
    )


def evaluate_by_fallback_level(samples: DataFrame, split_time: datetime) -> DataFrame:
    """Compute the test sample count and accuracy metrics for each fallback level."""
    is_test = F.col(ARRIVAL_COL) >= split_time
    test_counts = count_durations(samples.filter(is_test), BUCKET)
    fallback_lookup = build_fallback_lookup(samples.filter(~is_test), test_counts)
    return (
        test_counts.join(fallback_lookup, list(BUCKET), "left")
        .withColumnRenamed("predicted_seconds", "median_seconds")
        .fillna({"level": "none"})
        .groupBy("level")
        .agg(*_accuracy_metrics(), _mean_relative_error())
        .drop("predicted_count")
    )


def run_walk_forward_backtest(samples: DataFrame) -> DataFrame:
    """Compute accuracy per route and week, predicting each week from all preceding weeks."""
    prior_weeks_window = (
        Window.partitionBy(*BUCKET)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        count_durations(
            samples, [*BUCKET, times.week_start(ARRIVAL_COL).alias("week_start")]
        )
        .withColumn("median_seconds", weighted_median().over(prior_weeks_window))
        .groupBy("route_id", "week_start")
        .agg(*_accuracy_metrics())
    )
