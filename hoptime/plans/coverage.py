"""Jobs that measure how much of the network the history covers."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from hoptime.operators import coverage, outliers
from hoptime.plans.common import read_history, read_samples
from hoptime.settings import CleaningSettings
from hoptime.sources.folders import resolve_work_dir
from hoptime.sources.inputs import read_input
from hoptime.sources.results import overwrite_table
from hoptime.warehouse.cleaned import CleanedHistory

log = logging.getLogger(__name__)


def coverage_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cleaning: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Clean the history, then report raw, inlier and outlier counts and the stop pairs covered.

    The saved report also includes the settings used, the top routes and the lowest-coverage buckets.
    """
    raw = read_history(spark, data_dir)
    cleaned_history = CleanedHistory(spark, resolve_work_dir(spark, out_dir), cleaning)
    cleaned_history.rebuild(raw)
    log.info(
        "cleaned with %s; the full report goes to %s", cleaning, cleaned_history.out_dir
    )
    return cleaned_history.report(raw).totals.drop(*asdict(cleaning))


def top_routes(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """List the 15 routes with the most samples, excluding outliers."""
    samples = read_samples(spark, data_dir, cleaning)
    return coverage.top_routes(
        outliers.count_inliers_per_bucket(samples, cleaning.z_cutoff)
    )


def low_coverage_buckets(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """List the 20 smallest buckets among those with fewer than five samples."""
    return coverage.thinnest_buckets(
        coverage.count_samples_per_bucket(read_samples(spark, data_dir, cleaning))
    )


def route_coverage_check(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Check that each route in `bus_routes` has about two months of data, and flag unlisted routes."""
    samples = read_samples(spark, data_dir, cleaning)
    routes = read_input(spark, data_dir, "bus_routes")
    return coverage.compute_route_coverage(samples, routes, cleaning.z_cutoff)


def stop_pair_coverage(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Compute the share of published stop pairs with multiple samples, per route and direction."""
    route_stops = read_input(spark, data_dir, "route_stops")
    return coverage.compute_pair_coverage(
        read_samples(spark, data_dir, cleaning), route_stops
    )


def approx_coverage_growth(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cleaning: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Estimate cumulative distinct counts of stop pairs, buckets and vehicles from weekly sketches."""
    sketches = coverage.build_weekly_sketches(read_samples(spark, data_dir, cleaning))
    path = f"{resolve_work_dir(spark, out_dir)}/weekly_sketches"
    return coverage.compute_cumulative_coverage(
        overwrite_table(sketches, path, coverage.WEEKLY_SKETCHES_SCHEMA)
    )
