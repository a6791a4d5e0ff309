"""Test histogram statistics against reference implementations on Python lists."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hoptime.functions import histograms
from hoptime.functions.histograms import HISTOGRAM_TYPE
from tests.support import evaluate

_rng = random.Random(1)
GROUPS = [
    [min(1800, 10 + int(_rng.paretovariate(0.7))) for _ in range(size)]
    for size in range(1, 130)
]


def build_histogram(values):
    return [
        {"seconds": seconds, "n": n} for seconds, n in sorted(Counter(values).items())
    ]


def over(spark, expression, groups=GROUPS):
    return evaluate(
        spark, expression, HISTOGRAM_TYPE, [build_histogram(group) for group in groups]
    )


def mad(values):
    return statistics.median(abs(value - statistics.median(values)) for value in values)


def find_outliers(values):
    median = statistics.median(values)
    mad_value = mad(values)
    return {
        value
        for value in values
        if mad_value and abs(0.6745 * (value - median) / mad_value) > 6
    }


def test_median_and_mad(spark):
    n = histograms.count("value")
    median = histograms.median("value", n)
    actual = over(
        spark, F.array(median, histograms.median_absolute_deviation("value", n, median))
    )
    assert actual == [(statistics.median(group), mad(group)) for group in GROUPS]


@pytest.mark.parametrize("percent", [10, 90])
def test_percentiles_use_nearest_rank(spark, percent):
    actual = over(
        spark, histograms.percentile("value", histograms.count("value"), percent)
    )
    assert actual == [
        sorted(group)[math.ceil(len(group) * percent / 100) - 1] for group in GROUPS
    ]


def test_out_of_range_ranks_return_null(spark):
    values_at_ranks = F.array(
        *(histograms.value_at_rank("value", F.lit(rank)) for rank in (-1, 0, 1, 3))
    )
    assert over(spark, values_at_ranks, [[20, 30], []]) == [
        (None, None, 20, None),
        (None,) * 4,
    ]


def test_counts_beyond_32_bits_stay_exact(spark):
    bins = [{"seconds": 20, "n": 10**12}, {"seconds": 31, "n": 10**12}]
    median = histograms.median("value", histograms.count("value"))
    assert evaluate(spark, median, HISTOGRAM_TYPE, [bins]) == [25.5]


def test_merging_adds_counts(spark):
    pairs = list(zip([[], *GROUPS], reversed(GROUPS)))
    merged = evaluate(
        spark,
        histograms.merge(F.col("value")[0], F.col("value")[1]),
        f"array<{HISTOGRAM_TYPE}>",
        [[build_histogram(left), build_histogram(right)] for left, right in pairs],
    )
    assert merged == [tuple(build_histogram(left + right)) for left, right in pairs]


def test_zero_mad_flags_no_outliers(spark):
    outliers_by_pass = histograms.find_outliers_by_pass("value", 6.0)
    assert over(spark, outliers_by_pass, [[60, 60, 60, 600]]) == [([],)]


def test_outlier_removal_repeats_until_convergence(spark):
    def compute_passes(values):
        outliers = find_outliers(values)
        return (
            sorted(outliers),
            *(
                compute_passes([v for v in values if v not in outliers])
                if outliers
                else ()
            ),
        )

    expected = [compute_passes(group) for group in GROUPS]
    assert max(map(len, expected)) > 3
    assert over(spark, histograms.find_outliers_by_pass("value", 6.0)) == expected
