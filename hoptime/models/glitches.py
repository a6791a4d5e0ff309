"""Score segments for position glitches, including those in sparse buckets.

There are no ground-truth labels, but the cleaning rules are reliable for well-populated buckets,
impossible durations and buses that immediately return to the previous stop. These rule-based labels
train a logistic regression on features that do not need a well-populated bucket. The model then
scores every segment.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptime.functions import histograms
from hoptime.functions.times import epoch_day, week_hour
from hoptime.operators import history
from hoptime.operators.history import ARRIVAL_COL, DEPARTURE_COL
from hoptime.operators.joins import find_hot_values, lookup
from hoptime.operators.statistics import (
    collect_histogram,
    count_where,
    with_summary_stats,
    count_durations,
    build_histograms,
    aggregate_per_group,
)
from hoptime.schemas import BUCKET, PAIR, DURATION_COL
from hoptime.settings import MIN_BUCKET_SAMPLES, CleaningSettings
from hoptime.sources.folders import materialize

FEATURES = (
    "impossible",
    "surprise",
    "slowness",
    "fastness",
    "previous_oddness",
    "next_oddness",
    "turns_back",
    "vehicle_rate",
)

_FLAP_SECONDS = 60

# Pseudo-count of glitch-free hops used to smooth each vehicle's glitch rate.
_VEHICLE_PRIOR = 20

# Target number of segments per task. Each task sorts both endpoints of its segments in memory.
_SEGMENTS_PER_TASK = 300_000

_MEASURE_COLUMNS = (
    "id",
    "vehicle_ref",
    DURATION_COL,
    "bucket_samples",
    "ruling",
    "pair_median",
    "pair_mad",
)
_ENDPOINT_COLUMNS = ("from_stop_id", "to_stop_id", DEPARTURE_COL, ARRIVAL_COL)


def _has_vehicle_and_time(time_col: str) -> Column:
    return (F.col("vehicle_ref") != "") & F.isnotnull(time_col)


def _junction_key(stop_col: str, time_col: str) -> Column:
    """Hash vehicle, stop and time into a cheap-to-sort join key that links consecutive hops.

    If the vehicle or time is missing, the key is unique to the row so it matches no other.
    """
    return F.when(
        _has_vehicle_and_time(time_col), F.xxhash64("vehicle_ref", stop_col, time_col)
    ).otherwise(F.xxhash64("id", F.lit(stop_col)))


def _shift_key(time_col: str) -> Column:
    """Hash vehicle and day into a partition key shared by all hops at the same junction."""
    shift = F.xxhash64("vehicle_ref", epoch_day(time_col))
    return F.when(_has_vehicle_and_time(time_col), shift).otherwise(F.xxhash64("id"))


def _assign_shifts(segments: DataFrame) -> DataFrame:
    """Explode each segment into a row for its departure `shift` and, if different, its arrival."""
    shifts = F.array_distinct(
        F.array(_shift_key(DEPARTURE_COL), _shift_key(ARRIVAL_COL))
    )
    return segments.withColumn("shift", F.explode(shifts))


def _positive_seconds() -> Column:
    return F.when(F.col(DURATION_COL) < 1, 1).otherwise(F.col(DURATION_COL))


def _log_delay() -> Column:
    return F.log(_positive_seconds() / F.col("pair_median"))


def _compute_baseline_stats(
    segments: DataFrame, settings: CleaningSettings
) -> DataFrame:
    """Return each bucket's segment `count` with bucket-level and stop-pair-level statistics."""
    is_sample = history.is_duration_in_bounds(settings) & F.isnotnull(ARRIVAL_COL)
    masked_segments = segments.withColumn(
        DURATION_COL, F.when(is_sample, F.col(DURATION_COL))
    )
    has_duration = F.isnotnull("seconds")
    buckets = materialize(
        aggregate_per_group(
            count_durations(masked_segments, BUCKET),
            BUCKET,
            collect_histogram(has_duration).alias("histogram"),
            count_where(has_duration).alias("sample_count"),
            F.sum("n").alias("count"),
        )
    )
    bins = buckets.select(*PAIR, F.inline("histogram")).dropna()
    counts = bins.groupBy(*PAIR, "seconds").agg(F.sum("n").alias("n"))
    pair_stats = with_summary_stats(build_histograms(counts, PAIR)).select(
        *PAIR,
        F.col("median_seconds").alias("pair_median"),
        F.col("mad_seconds").alias("pair_mad"),
    )
    has_stops = F.isnotnull("from_stop_id") & F.isnotnull("to_stop_id")
    stats_struct = F.when(
        has_stops, F.struct("sample_count", "median_seconds", "mad_seconds")
    )
    bucket_stats = with_summary_stats(buckets).select(
        *BUCKET, "count", stats_struct.alias("bucket")
    )
    return materialize(lookup(bucket_stats, materialize(pair_stats), PAIR))


def _with_baseline_stats(raw: DataFrame, settings: CleaningSettings) -> DataFrame:
    """Add stop-pair statistics and the rule-based label `ruling` (null if no rule applies)."""
    segments = history.parse_history(raw).withColumns(week_hour(ARRIVAL_COL))
    baseline_stats = _compute_baseline_stats(segments, settings)

    z_score = histograms.z_score(
        DURATION_COL, "bucket.median_seconds", "bucket.mad_seconds"
    )
    has_reliable_stats = (
        F.col("bucket.sample_count") >= MIN_BUCKET_SAMPLES
    ) & z_score.isNotNull()
    is_outlier = histograms.is_outlier(z_score, settings.z_cutoff)
    rule_label = F.when(~history.is_duration_in_bounds(settings), True).when(
        has_reliable_stats, is_outlier
    )
    return (
        lookup(segments, baseline_stats, BUCKET, spread_by=["id"], sizes=baseline_stats)
        .withColumn("bucket_samples", F.zeroifnull("bucket.sample_count"))
        .withColumn("ruling", rule_label.cast("int"))
        .select(*_MEASURE_COLUMNS, *_ENDPOINT_COLUMNS)
    )


def _with_neighbours(
    segments: DataFrame, hot_shifts: list[int], num_partitions: int
) -> DataFrame:
    """Return each segment's `_MEASURE_COLUMNS` with features from its previous and next hops.

    Adjacent hops share a shift, so one shuffle covers both endpoints of a segment. The `hot_shifts`
    are too large for one task, so they are aggregated by junction and joined back instead.
    """
    is_arrival = F.col("arrives")
    abs_delay = F.abs(_log_delay())
    junction_aggs = {
        "previous_oddness": F.max(F.when(is_arrival, abs_delay)),
        "came_from": F.min(F.when(is_arrival, F.xxhash64("from_stop_id"))),
        "next_oddness": F.max(F.when(~is_arrival, abs_delay)),
    }
    neighbour_features = {
        "previous_oddness": F.when(~is_arrival, F.col("previous_oddness")),
        "turns_back": F.when(
            ~is_arrival, F.col("came_from") == F.xxhash64("to_stop_id")
        ),
        "next_oddness": F.when(is_arrival, F.col("next_oddness")),
    }

    def explode_endpoints(df: DataFrame) -> DataFrame:
        start_key = _junction_key("from_stop_id", DEPARTURE_COL)
        end_key = _junction_key("to_stop_id", ARRIVAL_COL)
        return (
            df.withColumn("arrives", F.explode(F.lit([False, True])))
            .filter(
                F.col("shift")
                == F.when(is_arrival, _shift_key(ARRIVAL_COL)).otherwise(
                    _shift_key(DEPARTURE_COL)
                )
            )
            .withColumn("junction", F.when(is_arrival, end_key).otherwise(start_key))
        )

    def merge_endpoints(endpoints: DataFrame) -> DataFrame:
        is_split = (_shift_key(DEPARTURE_COL) != _shift_key(ARRIVAL_COL)).alias(
            "is_split"
        )
        feature_aggs = (
            F.max(value).alias(name) for name, value in neighbour_features.items()
        )
        return (
            endpoints.groupBy(
                "shift",
                *_MEASURE_COLUMNS,
                is_split,
                F.xxhash64(*_ENDPOINT_COLUMNS).alias("course"),
            )
            .agg(F.count_if(~is_arrival).alias("copies"), *feature_aggs)
            .withColumn("course", F.when(F.col("is_split"), F.col("course")))
            .drop("shift", "is_split")
        )

    keyed_segments = _assign_shifts(materialize(segments) if hot_shifts else segments)
    is_hot = F.col("shift").isin(hot_shifts)
    junction_cols = ["shift", "junction"]
    regular_endpoints = explode_endpoints(
        keyed_segments.filter(~is_hot).repartition(num_partitions, "shift")
    )
    window_cols = {
        name: value.over(Window.partitionBy(*junction_cols))
        for name, value in junction_aggs.items()
    }
    enriched = merge_endpoints(regular_endpoints.withColumns(window_cols))
    if hot_shifts:
        hot_endpoints = explode_endpoints(keyed_segments.filter(is_hot))
        summary = hot_endpoints.groupBy(*junction_cols).agg(
            *(v.alias(name) for name, v in junction_aggs.items())
        )
        enriched = enriched.unionByName(
            merge_endpoints(
                lookup(hot_endpoints, summary, junction_cols, spread_by=["id"])
            )
        )

    # A segment that spans two shifts still has two partial rows. Merge them on `course`.
    enriched = materialize(enriched)
    is_complete = F.isnull("course")
    split_groups = enriched.filter(~is_complete).groupBy(*_MEASURE_COLUMNS, "course")
    merged = split_groups.agg(
        *(F.max(name).alias(name) for name in ("copies", *neighbour_features))
    )
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        enriched.filter(is_complete)
        .unionByName(merged)
        .withColumn("copies", copy_index)
    )


def glitch_features(raw: DataFrame, settings: CleaningSettings) -> DataFrame:
    """Return one row per stored segment, with `FEATURES` and a `label` where a rule applies."""
    hot_shifts = find_hot_values(
        raw,
        lambda sample: _assign_shifts(history.parse_history(sample)).select("shift"),
    )
    parallelism = raw.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(raw.count() / _SEGMENTS_PER_TASK))
    segments = _with_neighbours(
        _with_baseline_stats(raw, settings), hot_shifts, num_partitions
    )

    delay = _log_delay()
    rule_label = F.col("ruling")
    median = F.col("pair_median")
    vehicle_stats = segments.groupBy("vehicle_ref").agg(
        F.sum(rule_label).alias("vehicle_glitches"),
        F.count(rule_label).alias("vehicle_rulings"),
        F.count("*").alias("count"),
    )
    vehicle_stats = materialize(vehicle_stats)
    segments = lookup(
        segments, vehicle_stats, ["vehicle_ref"], spread_by=["id"], sizes=vehicle_stats
    )
    scaled_deviation = F.abs(_positive_seconds() - median) / F.greatest(
        "pair_mad", median / 10
    )

    # Exclude a segment's own label from its vehicle's glitch rate to avoid target leakage.
    other_glitch_count = F.col("vehicle_glitches") - F.zeroifnull(rule_label)
    other_label_count = F.col("vehicle_rulings") - rule_label.isNotNull().cast("int")
    derived_features = {
        "impossible": ~history.is_duration_in_bounds(settings),
        "surprise": F.log1p(scaled_deviation),
        "slowness": F.greatest(delay, F.lit(0.0)),
        "fastness": F.greatest(-delay, F.lit(0.0)),
        "vehicle_rate": other_glitch_count / (other_label_count + _VEHICLE_PRIOR),
    }
    is_flap = F.col("turns_back") & (F.col(DURATION_COL) <= _FLAP_SECONDS)
    return segments.withColumns(derived_features).select(
        "id",
        "vehicle_ref",
        DURATION_COL,
        "bucket_samples",
        F.when(is_flap, 1).otherwise(rule_label).alias("label"),
        *(F.zeroifnull(F.col(name).cast("double")).alias(name) for name in FEATURES),
    )


def glitch_scores(features: DataFrame) -> DataFrame:
    """Train on the labelled rows of materialized `glitch_features` and score every row from 0 to 1.

    If the labels contain only one class, training is skipped and every row gets that label.
    """
    labelled = features.filter(F.isnotnull("label"))
    glitch_rate = labelled.agg(F.avg("label")).first()[0] or 0.0
    if 0 < glitch_rate < 1:
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4),
        ]
        features = Pipeline(stages=stages).fit(labelled).transform(features)
        score = vector_to_array(F.col("probability"))[1]
    else:
        score = F.lit(glitch_rate)
    return features.select(
        "id",
        "vehicle_ref",
        DURATION_COL,
        "bucket_samples",
        F.col("label").alias("rule_label"),
        score.alias("glitch_score"),
    )
