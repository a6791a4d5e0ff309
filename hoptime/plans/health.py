"""Jobs that monitor ingestion health and data freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptime.operators import health, history
from hoptime.plans.common import read_history
from hoptime.sources.inputs import read_feed, read_input


def poll_outcomes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, malformed, empty and non-empty polls per collector and hour."""
    return health.count_poll_outcomes(read_feed(spark, data_dir))


def collector_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over five minutes between successful polls, and count the failed polls in each."""
    return health.find_collector_outages(read_feed(spark, data_dir))


def route_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long ago each route last produced a segment."""
    routes = read_input(spark, data_dir, "bus_routes")
    return health.compute_route_freshness(read_history(spark, data_dir), routes)


def segment_flow_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segments per hour, including empty hours, alongside the count from a week earlier."""
    return health.compute_hourly_volume(
        history.get_valid_arrivals(read_history(spark, data_dir))
    )


def segment_flow_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between arrivals of over an hour citywide, or over a day on a single route."""
    return health.find_arrival_gaps(
        history.get_valid_arrivals(read_history(spark, data_dir))
    )


def storage_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ingestion lag per day, measured from a segment's arrival to when it was stored."""
    return health.compute_ingestion_lag(
        history.get_valid_arrivals(read_history(spark, data_dir))
    )
