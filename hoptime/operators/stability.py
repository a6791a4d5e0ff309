"""Travel-time stability metrics: consistency within buckets and drift from week to week.

All windows here run over duration counts, never over samples, so their size depends only on the
date range and the duration bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoptime.functions.times import utc_date, week_start
from hoptime.operators.history import ARRIVAL_COL
from hoptime.operators.statistics import count_durations, summarize, weighted_median
from hoptime.schemas import BUCKET, PAIR, DURATION_COL
from hoptime.settings import MIN_BUCKET_SAMPLES


def compute_spread_across_hours(samples: DataFrame) -> DataFrame:
    """Compare between-bucket and within-bucket spread per stop pair, excluding sparse buckets."""
    n = F.col("n")
    bucket_median = F.col("median_seconds")
    within = F.sum(n * F.abs(F.col("seconds") - bucket_median))
    between = F.sum(n * F.abs(bucket_median - F.col("pair_median")))
    return (
        summarize(samples)
        .filter(F.col("sample_count") >= MIN_BUCKET_SAMPLES)
        .select(*PAIR, bucket_median, F.posexplode("histogram").alias("index", "cell"))
        .select(*PAIR, bucket_median, "index", "cell.*")
        .withColumn("pair_median", weighted_median().over(Window.partitionBy(*PAIR)))
        .groupBy(*PAIR)
        .agg(
            F.count_if(F.col("index") == 0).alias("bucket_count"),
            F.sum(n).alias("sample_count"),
            (within / F.sum(n)).alias("within_seconds"),
            (between / F.sum(n)).alias("between_seconds"),
            (between > within).alias("time_matters"),
        )
        .filter(F.col("bucket_count") > 1)
    )


def compare_split_half_medians(
    samples: DataFrame, min_samples_per_half: int = 2
) -> DataFrame:
    """Compare bucket medians between odd and even ISO weeks and aggregate the gaps per route."""
    is_odd = F.weekofyear(utc_date(ARRIVAL_COL)) % 2 == 1
    half_medians = (
        samples.groupBy(*BUCKET, is_odd.alias("is_odd"))
        .agg(F.count("*").alias("n"), F.median(DURATION_COL).alias("median"))
        .filter(F.col("n") >= min_samples_per_half)
    )
    bucket_gaps = (
        half_medians.groupBy(*BUCKET)
        .agg(
            F.count("*").alias("halves"),
            (F.max("median") - F.min("median")).alias("gap"),
            F.avg("median").alias("level"),
        )
        .filter(F.col("halves") == 2)
    )
    return bucket_gaps.groupBy("route_id").agg(
        F.count("*").alias("bucket_count"),
        F.avg("gap").alias("mean_gap_seconds"),
        F.max("gap").alias("max_gap_seconds"),
        F.avg(F.col("gap") / F.col("level")).alias("mean_relative_gap"),
    )


def compute_weekly_drift(samples: DataFrame) -> DataFrame:
    """Compute each bucket's cumulative median and its change for every week with new samples."""
    by_week = Window.partitionBy(*BUCKET).orderBy("week_start")
    median = F.col("median_seconds")
    return (
        count_durations(samples, [*BUCKET, week_start(ARRIVAL_COL).alias("week_start")])
        .select(
            *BUCKET,
            "week_start",
            F.sum("n").over(by_week).alias("sample_count"),
            weighted_median().over(by_week).alias("median_seconds"),
            F.lag("week_start")
            .over(by_week)
            .eqNullSafe(F.col("week_start"))
            .alias("is_repeat"),
        )
        .filter(~F.col("is_repeat"))
        .drop("is_repeat")
        .withColumn("change_seconds", median - F.lag(median).over(by_week))
    )


def detect_level_shifts(
    samples: DataFrame, min_samples_per_side: int = 10, min_ratio: float = 1.25
) -> DataFrame:
    """Find stop pairs whose median shifted by a factor of at least `min_ratio`, and in which week.

    Each week is a candidate change point that splits a pair's samples in two. The best split
    maximises the absolute difference of medians weighted by the product of the two sample counts,
    which favours shifts that are well supported on both sides.
    """
    by_pair = Window.partitionBy(*PAIR)
    week = F.unix_date("shift_week")
    before = by_pair.orderBy(week).rangeBetween(Window.unboundedPreceding, -1)
    # Sort descending: Spark updates a growing frame incrementally but recomputes a shrinking one.
    after = by_pair.orderBy(week.desc())
    split_stats = {
        "before_count": F.sum("n").over(before),
        "after_count": F.sum("n").over(after),
        "before_median": weighted_median().over(before),
        "after_median": weighted_median().over(after),
    }
    lower = F.least("before_median", "after_median")
    higher = F.greatest("before_median", "after_median")
    score = (
        F.col("before_count").cast("double") * F.col("after_count") * (higher - lower)
    )
    return (
        count_durations(samples, [*PAIR, week_start(ARRIVAL_COL).alias("shift_week")])
        .withColumns(split_stats)
        .filter(
            (F.col("before_count") >= min_samples_per_side)
            & (F.col("after_count") >= min_samples_per_side)
        )
        .groupBy(*PAIR)
        .agg(
            F.max_by(
                F.struct("shift_week", *split_stats), F.struct(score, -week)
            ).alias("best")
        )
        .select(*PAIR, "best.*")
        .filter(higher >= lower * min_ratio)
    )
