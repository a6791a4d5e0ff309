"""Exact order statistics over duration histograms.

A histogram is an `array<struct<seconds, n>>` sorted by `seconds`, where `n` is the sample count for
that duration. Durations are whole seconds within the cleaning bounds, so with the default bounds a
histogram has at most 1,791 bins regardless of sample count. Histograms fit in a single column
value, can be merged by summing counts, and yield exact statistics.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoptime.functions.columns import ColumnOrName, as_column, bind_once

HISTOGRAM_TYPE = "array<struct<seconds: int, n: bigint>>"

# Upper quartile of the standard normal distribution; converts MAD units to standard deviations
# (Iglewicz and Hoaglin, "How to Detect and Handle Outliers", 1993).
MAD_SCALE = 0.6745


def count(histogram: ColumnOrName) -> Column:
    """Return the total number of samples."""
    return F.aggregate(histogram, F.expr("0L"), lambda acc, entry: acc + entry["n"])


def merge(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Merge two histograms, summing the counts of matching bins."""

    def merge_adjacent_bins(bins: Column) -> Column:
        def merge_with_next(entry: Column, index: Column) -> Column:
            seconds = entry["seconds"]
            prev_bin = F.get(bins, index - 1)
            next_bin = F.get(bins, index + 1)
            n = entry["n"] + F.when(
                next_bin["seconds"] == seconds, next_bin["n"]
            ).otherwise(0)
            is_first = ~prev_bin["seconds"].eqNullSafe(seconds)
            return F.when(is_first, F.struct(seconds.alias("seconds"), n.alias("n")))

        return F.array_compact(F.transform(bins, merge_with_next))

    return bind_once(F.sort_array(F.concat(left, right)), merge_adjacent_bins)


def mean(histogram: ColumnOrName, n: Column) -> Column:
    """Return the mean of the `n` samples, or null if there are none."""
    total_seconds = F.aggregate(
        histogram, F.expr("0L"), lambda acc, entry: acc + entry["n"] * entry["seconds"]
    )
    return F.try_divide(total_seconds, n)


def value_at_rank(histogram: ColumnOrName, rank: Column) -> Column:
    """Return the duration at a 1-based ascending `rank`, rounding fractional ranks up.

    An out-of-range rank returns null. The accumulator is a single number: it holds the remaining
    rank while positive, and the negated duration once the target bin is reached.
    """

    def scan_bin(acc: Column, entry: Column) -> Column:
        n = entry["n"]
        return F.when(acc > n, acc - n).when(acc > 0, -entry["seconds"]).otherwise(acc)

    initial = F.when(rank > 0, rank.cast("double"))
    return F.aggregate(
        histogram, initial, scan_bin, lambda acc: F.when(acc <= 0, F.abs(acc))
    )


def percentile(histogram: ColumnOrName, n: Column, percent: int) -> Column:
    """Return the nearest-rank percentile of the `n` samples, which is always an observed value."""
    return value_at_rank(histogram, n * percent / 100)


def median(histogram: ColumnOrName, n: Column) -> Column:
    """Return the median of the `n` samples, averaging the middle two when `n` is even."""
    return (value_at_rank(histogram, n / 2) + value_at_rank(histogram, (n + 1) / 2)) / 2


def median_absolute_deviation(
    histogram: ColumnOrName, n: Column, center: ColumnOrName
) -> Column:
    """Return the median absolute deviation of the `n` samples from `center`.

    This is the standard MAD when `center` is the sample median.
    """

    def compute_deviations(origin: Column) -> Column:
        return F.transform(
            histogram,
            lambda entry: F.struct(
                F.abs(entry["seconds"] - origin).alias("seconds"), entry["n"].alias("n")
            ),
        )

    return bind_once(
        F.sort_array(bind_once(center, compute_deviations)), lambda h: median(h, n)
    )


def z_score(
    seconds: ColumnOrName,
    center: ColumnOrName = "median_seconds",
    mad: ColumnOrName = "mad_seconds",
) -> Column:
    """Return the modified z-score of a duration, or null if the MAD is zero or null."""
    return F.try_divide(MAD_SCALE * (as_column(seconds) - as_column(center)), mad)


def is_outlier(score: ColumnOrName, threshold: float | Column) -> Column:
    """Return whether the absolute z-score exceeds `threshold`. A null score is not an outlier."""
    return F.coalesce(F.abs(score) > threshold, F.lit(False))


def remove_outliers(
    histogram: ColumnOrName,
    threshold: float | Column,
    center: ColumnOrName = "median_seconds",
    mad: ColumnOrName = "mad_seconds",
) -> Column:
    """Remove the bins whose absolute modified z-score exceeds `threshold`."""

    def filter_inliers(stats: Column) -> Column:
        return F.filter(
            histogram,
            lambda entry: ~is_outlier(
                z_score(entry["seconds"], stats[0], stats[1]), threshold
            ),
        )

    return bind_once(F.array(center, mad), filter_inliers)


def find_outliers_by_pass(histogram: ColumnOrName, threshold: float) -> Column:
    """Remove outliers until convergence and return the removed durations, one array per pass.

    Every pass except the last removes at least one bin, so one iteration per bin is enough.
    Iterations after convergence are no-ops.
    """

    def make_state(remaining: Column, removed: Column) -> Column:
        return F.struct(remaining.alias("left"), removed.alias("removed"))

    def run_pass(bins: Column, n: Column) -> Column:
        return bind_once(
            median(bins, n),
            lambda med: remove_outliers(
                bins, threshold, med, median_absolute_deviation(bins, n, med)
            ),
        )

    def step(state: Column, _entry: Column) -> Column:
        bins, removed = state["left"], state["removed"]

        def update_state(inliers: Column) -> Column:
            outliers = F.array_except(bins["seconds"], inliers["seconds"])
            next_bins = F.when(F.size(inliers) < F.size(bins), inliers)
            return make_state(next_bins, F.concat(removed, F.array(outliers)))

        next_state = bind_once(
            bind_once(count(bins), lambda n: run_pass(bins, n)), update_state
        )
        return F.when(bins.isNull(), state).otherwise(next_state)

    initial = make_state(as_column(histogram), F.array().cast("array<array<int>>"))
    return F.aggregate(histogram, initial, step)["removed"]
