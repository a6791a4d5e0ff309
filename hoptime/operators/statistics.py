"""Robust travel-time statistics per group of samples.

Samples are first counted per group and duration, which Spark pre-aggregates before the shuffle.
This limits each group to 1,791 counts, however large or skewed the input is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptime.functions import histograms, times
from hoptime.operators.history import ARRIVAL_COL, clamp_duration
from hoptime.operators.joins import lookup
from hoptime.schemas import BUCKET, PAIR, ROBUST_STATS_COLS, DURATION_COL
from hoptime.settings import CleaningSettings
from hoptime.sources.folders import materialize


def count_durations(samples: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Count samples per group and duration, returning the keys, `seconds` and the count `n`."""
    return samples.groupBy(*keys, F.col(DURATION_COL).alias("seconds")).agg(
        F.count("*").alias("n")
    )


def weighted_median(value: str | Column = "seconds") -> Column:
    """Aggregate `count_durations` rows into the exact median of `value`, weighted by `n`."""
    return F.percentile(value, 0.5, F.col("n"))


def weighted_mean(value: Column) -> Column:
    """Aggregate `count_durations` rows into the mean of non-null `value`, weighted by `n`."""
    n = F.col("n")
    return F.try_divide(
        F.sum(n * value.cast("double")), F.sum(F.when(value.isNotNull(), n))
    )


def count_where(condition: Column) -> Column:
    """Aggregate `count_durations` rows into the number of samples matching `condition`."""
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def collect_histogram(condition: Column | None = None) -> Column:
    """Aggregate `count_durations` rows into a histogram, optionally filtered by `condition`."""
    entry = F.struct("seconds", "n")
    return F.sort_array(
        F.collect_list(entry if condition is None else F.when(condition, entry))
    )


def aggregate_per_group(
    counts: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate the output of `count_durations` into one row per group.

    Group sizes are bounded, so rows are shuffled directly rather than as partially aggregated
    lists. Spark sorts the input of list aggregates by key, which is much faster with a hash as the
    leading sort column.
    """
    sort_key = F.xxhash64(*keys).alias("sort_key")
    return (
        counts.repartition(*keys)
        .groupBy(sort_key, *keys)
        .agg(*aggregates)
        .drop("sort_key")
    )


def build_histograms(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the output of `count_durations` into a `histogram` and `sample_count` per group."""
    return aggregate_per_group(
        counts,
        keys,
        collect_histogram().alias("histogram"),
        F.sum("n").alias("sample_count"),
    )


def with_summary_stats(groups: DataFrame) -> DataFrame:
    """Add the median, MAD, 10th and 90th percentiles and mean to the output of `build_histograms`.

    Spark prunes any of these columns that are not used downstream.
    """
    base_stats, mad = _build_summary_expressions()
    return groups.withColumns(base_stats).withColumn("mad_seconds", mad)


@cache
def _build_summary_expressions() -> tuple[dict[str, Column], Column]:
    """Build the large summary expressions, cached to avoid rebuilding them per micro-batch."""
    n = F.col("sample_count")
    base_stats = {
        "median_seconds": histograms.median("histogram", n),
        "p10_seconds": histograms.percentile("histogram", n, 10),
        "p90_seconds": histograms.percentile("histogram", n, 90),
        "mean_seconds": histograms.mean("histogram", n),
    }
    return base_stats, histograms.median_absolute_deviation(
        "histogram", n, "median_seconds"
    )


def summarize(samples: DataFrame, keys: Sequence[str] = BUCKET) -> DataFrame:
    """Return one row per group with its histogram and the columns from `with_summary_stats`."""
    return with_summary_stats(build_histograms(count_durations(samples, keys), keys))


def compute_medians(
    samples: DataFrame, keys: Sequence[str], output_col: str = "median_seconds"
) -> DataFrame:
    """Compute only the median per group, using one fewer shuffle than `summarize`.

    Spark's exact median keeps one counter per distinct duration, so its memory is also bounded.
    """
    return samples.groupBy(*keys).agg(F.median(DURATION_COL).alias(output_col))


def with_bucket_median(samples: DataFrame) -> DataFrame:
    """Add the bucket's `median_seconds` to each sample."""
    buckets = materialize(
        samples.groupBy(*BUCKET).agg(
            F.median(DURATION_COL).alias("median_seconds"), F.count("*").alias("count")
        )
    )
    return lookup(
        samples, buckets.drop("count"), BUCKET, spread_by=["id"], sizes=buckets
    )


def segment_stats(samples: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Compute the `segment_stats` table: robust statistics per bucket, outliers included.

    `also` lists additional `summarize` columns to keep.
    """
    label = times.time_bucket().alias("time_bucket")
    return summarize(samples).select(*BUCKET, label, *ROBUST_STATS_COLS, *also)


def compute_stats_without_outliers(samples: DataFrame, z_cutoff: float) -> DataFrame:
    """Compute statistics per bucket after a single pass of outlier removal."""
    trimmed = (
        summarize(samples)
        .select(
            *BUCKET,
            F.col("sample_count").alias("count_before"),
            histograms.remove_outliers("histogram", z_cutoff).alias("histogram"),
        )
        .withColumn("sample_count", histograms.count("histogram"))
    )
    removed_count = (F.col("count_before") - F.col("sample_count")).alias(
        "removed_count"
    )
    return with_summary_stats(trimmed).select(
        *BUCKET, removed_count, *ROBUST_STATS_COLS, "mean_seconds"
    )


def compute_day_type_stats(samples: DataFrame) -> DataFrame:
    """Compute statistics per stop pair, day type (weekday or weekend) and hour."""
    keys = (*PAIR, "day_type", "hour_of_day")
    day_type_samples = samples.withColumn("day_type", times.day_type())
    return summarize(day_type_samples, keys).select(*keys, *ROBUST_STATS_COLS)


def compute_local_time_stats(samples: DataFrame, time_zone: str) -> DataFrame:
    """Compute statistics per stop pair, local day of week and local hour in `time_zone`."""
    keys = (*PAIR, "local_day_of_week", "local_hour")
    local_time = F.from_utc_timestamp(ARRIVAL_COL, time_zone)
    local_samples = samples.withColumns(
        {
            "local_day_of_week": times.day_of_week(local_time),
            "local_hour": times.hour_of_day(local_time),
        }
    )
    return summarize(local_samples, keys).select(*keys, *ROBUST_STATS_COLS)


def compute_stats_by_grain(samples: DataFrame) -> DataFrame:
    """Compute stop pair statistics overall and by day type, day of week and hour in one scan."""
    grains = {
        "all": F.lit(0),
        "day_type": times.is_weekend().cast("int"),
        "day_of_week": F.col("day_of_week"),
        "hour_of_day": F.col("hour_of_day"),
    }
    grain_entries = F.explode(
        F.map_from_arrays(F.lit(list(grains)), F.array(*grains.values()))
    )
    keys = (*PAIR, "grain", "grain_value")
    exploded = samples.select(
        *PAIR, DURATION_COL, grain_entries.alias("grain", "grain_value")
    )
    return summarize(exploded, keys).select(
        *keys,
        "sample_count",
        "mean_seconds",
        "median_seconds",
        "p10_seconds",
        "p90_seconds",
    )


def compute_median_confidence_intervals(samples: DataFrame) -> DataFrame:
    """Compute each bucket's median with an approximate 95% distribution-free confidence interval.

    The number of samples below the true median is binomial with standard deviation sqrt(n) / 2,
    so the interval extends sqrt(n) ranks to either side. The bounds are null for buckets with too
    few samples to contain those ranks.
    """
    n = F.col("sample_count")
    lower_rank = F.floor((n + 1) / 2 - F.sqrt(n))

    def get_bound(rank: Column) -> Column:
        return histograms.value_at_rank("histogram", rank).cast("int")

    return build_histograms(count_durations(samples, BUCKET), BUCKET).select(
        *BUCKET,
        "sample_count",
        histograms.median("histogram", n).alias("median_seconds"),
        get_bound(lower_rank).alias("low_seconds"),
        get_bound(n + 1 - lower_rank).alias("high_seconds"),
    )


def count_daily_inliers(samples: DataFrame, z_cutoff: float) -> DataFrame:
    """Return `count_durations` rows per bucket and `arrive_date`, excluding outliers.

    A bucket has at most one date per week, so windows over its counts stay small and outliers can
    be filtered without a second scan of the history.
    """
    by_bucket = Window.partitionBy(*BUCKET)
    abs_deviation = F.abs(F.col("seconds") - F.col("median_seconds"))
    return (
        count_durations(
            samples, [*BUCKET, times.utc_date(ARRIVAL_COL).alias("arrive_date")]
        )
        .withColumn("median_seconds", weighted_median().over(by_bucket))
        .withColumn("mad_seconds", weighted_median(abs_deviation).over(by_bucket))
        .filter(~histograms.is_outlier(histograms.z_score("seconds"), z_cutoff))
    )


def compute_recency_weighted_means(
    samples: DataFrame, z_cutoff: float, half_life_days: float = 14
) -> DataFrame:
    """Compute each bucket's exponentially weighted mean, excluding outliers.

    Weights halve every `half_life_days`, with age measured from the bucket's latest date.
    `effective_count` is the effective sample size: the equivalent number of unweighted samples.
    """
    latest_date = F.max("arrive_date").over(Window.partitionBy(*BUCKET))
    n, weight = F.col("n"), F.col("weight")
    total_weight = F.sum(n * weight)
    return (
        count_daily_inliers(samples, z_cutoff)
        .withColumn(
            "weight",
            F.pow(0.5, F.datediff(latest_date, "arrive_date") / half_life_days),
        )
        .groupBy(*BUCKET)
        .agg(
            F.sum(n).alias("sample_count"),
            (F.sum(n * weight * F.col("seconds")) / total_weight).alias(
                "weighted_seconds"
            ),
            (total_weight * total_weight / F.sum(n * weight * weight)).alias(
                "effective_count"
            ),
        )
    )


def approximate_percentiles(samples: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate percentiles per stop pair with a mergeable sketch, within n / `accuracy` ranks."""
    percents = (10, 50, 90, 99)
    sketch = F.percentile_approx(
        DURATION_COL, [percent / 100 for percent in percents], accuracy
    )
    return samples.groupBy(*PAIR).agg(
        F.count("*").alias("sample_count"),
        *(
            sketch[index].alias(f"p{percent}_seconds")
            for index, percent in enumerate(percents)
        ),
    )


def fit_median_polish(
    samples: DataFrame, settings: CleaningSettings, num_iterations: int = 5
) -> DataFrame:
    """Estimate each stop pair's travel times as a day-of-week effect plus an hour effect.

    This is Tukey's median polish on the pair's bucket medians. A pair has at most 168 buckets, so
    the data is repartitioned by pair once and the iterations need no further shuffle.
    """
    by_day = Window.partitionBy(*PAIR, "day_of_week")
    by_hour = Window.partitionBy(*PAIR, "hour_of_day")
    median = F.col("median_seconds")
    day_effect = F.median(median - F.col("hour_effect")).over(by_day)
    hour_effect = F.median(median - F.col("day_effect")).over(by_hour)

    buckets = (
        compute_medians(samples, BUCKET)
        .repartition(*PAIR)
        .withColumn("hour_effect", F.lit(0.0))
    )
    for _ in range(num_iterations):
        buckets = buckets.withColumn("day_effect", day_effect)
        buckets = buckets.withColumn("hour_effect", hour_effect)

    hour_of_week = times.hour_of_week()
    fitted = F.col("day_effect") + F.col("hour_effect")
    return (
        buckets.groupBy(*PAIR)
        .agg(
            F.collect_set(F.struct("day_of_week", "day_effect")).alias("days"),
            F.collect_set(F.struct("hour_of_day", "hour_effect")).alias("hours"),
            F.map_from_entries(F.collect_list(F.struct(hour_of_week, median))).alias(
                "observed"
            ),
        )
        .select("*", F.inline("days"))
        .select("*", F.inline("hours"))
        .select(
            *BUCKET,
            F.try_element_at("observed", hour_of_week).alias("median_seconds"),
            clamp_duration(fitted, settings).alias("estimate_seconds"),
        )
    )
