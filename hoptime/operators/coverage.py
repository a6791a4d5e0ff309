"""Measure how much of the network the history covers and where data is sparse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptime.functions.columns import first_match, null_if_blank
from hoptime.functions.times import week_start
from hoptime.operators.history import ARRIVAL_COL
from hoptime.operators.patterns import get_published_hops
from hoptime.operators.statistics import count_daily_inliers
from hoptime.schemas import BUCKET, LINE_KEYS, PAIR
from hoptime.settings import MIN_BUCKET_SAMPLES

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14

WEEKLY_SKETCHES_SCHEMA = """
    week_start date NOT NULL, sample_count bigint NOT NULL,
    pair_sketch binary, bucket_sketch binary, vehicle_sketch binary
"""


def totals(raw_df: DataFrame, clean_df: DataFrame, stats: DataFrame) -> DataFrame:
    """Return one row counting raw rows, inliers, outliers, covered pairs and sparse buckets."""
    is_inlier = F.col("is_outlier") == 0
    pair_counts = clean_df.groupBy(*PAIR).agg(
        F.count_if(is_inlier).alias("kept"), F.count_if(~is_inlier).alias("flagged")
    )
    sparse_buckets = stats.filter(F.col("sample_count") < MIN_BUCKET_SAMPLES)
    return pair_counts.agg(
        F.zeroifnull(F.sum("kept")).alias("kept_count"),
        F.zeroifnull(F.sum("flagged")).alias("outlier_count"),
        F.count_if(F.col("kept") > 0).alias("distinct_pairs"),
    ).select(
        raw_df.agg(F.count("*")).scalar().alias("raw_count"),
        "*",
        sparse_buckets.agg(F.count("*")).scalar().alias("low_coverage_count"),
    )


def top_routes(inlier_counts: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top routes ranked by total `kept_count`, breaking ties by route id."""
    sort_key = F.struct(
        (-F.col("kept_count")).alias("behind"), "route_id", "kept_count"
    )
    return (
        inlier_counts.groupBy("route_id")
        .agg(F.sum("kept_count").alias("kept_count"))
        .orderBy(sort_key)
        .limit(limit)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("leaders"))
        .select(F.posexplode("leaders").alias("index", "route"))
        .select(
            "route.route_id",
            (F.col("index") + 1).alias("route_rank"),
            "route.kept_count",
        )
    )


def count_samples_per_bucket(samples: DataFrame) -> DataFrame:
    """Return the `sample_count` of each bucket."""
    return samples.groupBy(*BUCKET).agg(F.count("*").alias("sample_count"))


def thinnest_buckets(sizes: DataFrame, limit: int = 20) -> DataFrame:
    """Return the smallest buckets below `MIN_BUCKET_SAMPLES`, breaking ties by bucket key."""
    return (
        sizes.filter(F.col("sample_count") < MIN_BUCKET_SAMPLES)
        .select(*BUCKET, "sample_count")
        .orderBy("sample_count", *BUCKET)
        .limit(limit)
    )


def compute_route_coverage(
    samples: DataFrame,
    routes: DataFrame,
    outlier_cutoff: float,
    min_history_days: int = 60,
) -> DataFrame:
    """Compare the listed routes with those in the clean history and report their date ranges."""
    observed_routes = (
        count_daily_inliers(samples, outlier_cutoff)
        .groupBy("route_id")
        .agg(
            F.sum("n").alias("kept_count"),
            F.count_distinct("arrive_date").alias("active_days"),
            F.min("arrive_date").alias("first_date"),
            F.max("arrive_date").alias("last_date"),
        )
    )
    listed_routes = routes.select("route_id", F.lit(True).alias("listed"))
    status_conditions = {
        "missing": F.isnull("kept_count"),
        "unlisted": F.isnull("listed"),
    }
    has_enough_history = F.datediff("last_date", "first_date") >= min_history_days
    return observed_routes.join(listed_routes, "route_id", "full").select(
        "route_id",
        first_match(status_conditions, otherwise="present").alias("status"),
        F.zeroifnull("kept_count").alias("kept_count"),
        F.zeroifnull("active_days").alias("active_days"),
        "first_date",
        "last_date",
        F.coalesce(has_enough_history, F.lit(False)).alias("enough_history"),
    )


def compute_pair_coverage(samples: DataFrame, route_stops: DataFrame) -> DataFrame:
    """Count planned, observed and repeated pairs and well-sampled buckets per published line."""
    observed_pairs = (
        count_samples_per_bucket(samples)
        .groupBy(*PAIR)
        .agg(
            F.sum("sample_count").alias("samples"),
            F.count_if(F.col("sample_count") >= MIN_BUCKET_SAMPLES).alias("filled"),
        )
    )
    planned_pairs = get_published_hops(route_stops).select(*PAIR).distinct()
    line_counts = (
        planned_pairs.join(observed_pairs, list(PAIR), "left")
        .groupBy(*LINE_KEYS)
        .agg(
            F.count("*").alias("planned_pairs"),
            F.count("samples").alias("observed_pairs"),
            F.count_if(F.col("samples") > 1).alias("repeated_pairs"),
            F.sum("filled").alias("filled_buckets"),
        )
    )
    lines = route_stops.select(*LINE_KEYS).distinct()
    return (
        lines.join(line_counts, list(LINE_KEYS), "left")
        .fillna(0)
        .select(
            *LINE_KEYS,
            "planned_pairs",
            "observed_pairs",
            "repeated_pairs",
            F.try_divide("repeated_pairs", "planned_pairs").alias("repeated_share"),
            "filled_buckets",
        )
    )


def build_weekly_sketches(samples: DataFrame) -> DataFrame:
    """Compute weekly sample counts and HyperLogLog sketches of pairs, buckets and vehicles."""
    sketch_inputs = {
        "pair": F.xxhash64(*PAIR),
        "bucket": F.xxhash64(*BUCKET),
        "vehicle": null_if_blank("vehicle_ref"),
    }
    return samples.groupBy(week_start(ARRIVAL_COL).alias("week_start")).agg(
        F.count("*").alias("sample_count"),
        *(
            F.hll_sketch_agg(column, _HLL_LG_CONFIG_K).alias(f"{name}_sketch")
            for name, column in sketch_inputs.items()
        ),
    )


def compute_cumulative_coverage(sketches: DataFrame) -> DataFrame:
    """Compute running totals from `build_weekly_sketches`. The window has only one row per week."""
    cumulative_window = Window.orderBy("week_start")

    def estimate_distinct_count(name: str) -> Column:
        merged_sketch = F.hll_union_agg(f"{name}_sketch").over(cumulative_window)
        return F.hll_sketch_estimate(merged_sketch).alias(f"{name}_count")

    return sketches.select(
        "week_start",
        F.sum("sample_count").over(cumulative_window).alias("sample_count"),
        *map(estimate_distinct_count, ("pair", "bucket", "vehicle")),
    )
