"""Test optimizations for large, skewed data: pushdown, shuffle counts and hot key splitting."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from hoptime.operators import joins, sequences
from hoptime.operators.tracking import ARRIVAL_ORDER, track_vehicles
from hoptime.plans import (
    cleaning,
    statistics,
    tracking,
    validation,
)
from tests.support import make_input_df, get_physical_plan, report, collect_rows


@pytest.fixture
def as_if_large(spark):
    """Return a session with automatic broadcast joins and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def test_salted_join_spreads_hot_key_across_partitions(as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)
    facts_df = as_if_large.range(100_000).selectExpr(
        "id", "if(id % 2 = 0, NULL, id % 999) AS key"
    )
    lookup_df = (
        facts_df.select("key").distinct().withColumn("value", F.zeroifnull("key") + 1)
    )

    joined_df = joins.lookup(facts_df, lookup_df, ["key"], spread_by=["id"])

    matched_df = joined_df.filter(F.col("value") == F.zeroifnull("key") + 1)
    partition_sizes = [
        row["count"]
        for row in matched_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_000
    assert max(partition_sizes) < 20_000


def test_rows_with_same_timestamp_are_split_into_ordered_slices(as_if_large):
    skewed_df = as_if_large.range(600_000).selectExpr(
        "id", "'V' AS key", "timestamp_seconds(0) AS at"
    )
    slices = sequences.compute_balanced_slices(
        skewed_df, ["key"], ["at", "id"], seconds=900
    )
    slice_bounds = sorted(
        skewed_df.groupBy(slices).agg(F.min("id"), F.max("id")).collect()
    )
    assert max(max_id - min_id for _, min_id, max_id in slice_bounds) < 60_000
    assert all(
        previous[2] + 1 == current[1] for previous, current in pairwise(slice_bounds)
    )


@pytest.mark.parametrize("offset", range(3))
def test_hot_key_with_three_percent_of_rows_is_split(as_if_large, offset):
    key_expr = f"if(id % 33 = {offset}, -1, id % 5000) AS key"
    batch_df = as_if_large.range(1_000_000).selectExpr(
        "id", key_expr, "timestamp_seconds(0) AS at"
    )
    slices = sequences.compute_balanced_slices(
        batch_df, ["key"], ["at", "id"], seconds=900
    )
    assert (
        batch_df.groupBy("key", slices).count().agg(F.max("count")).first()[0] < 12_000
    )


def test_tracking_shuffles_twice_unless_duplicates_cause_skew(as_if_large, odd_data):
    assert (
        get_physical_plan(tracking.detect_segments(as_if_large, odd_data)).count(
            "Exchange"
        )
        == 2
    )
    duplicates_df = make_input_df(
        as_if_large, "observations", [report(1, "A", 0), report(2, "B", 60)] * 20_000
    )
    segments_df = track_vehicles(duplicates_df, ARRIVAL_ORDER).segments()
    assert get_physical_plan(segments_df).count("Exchange") == 3
    assert collect_rows(segments_df, "obs_id") == [(2,)]


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (statistics.stats_without_outliers, 2),
        (statistics.fill_empty_buckets, 2),
        (validation.backtest_by_time_bucket, 3),
        (validation.travel_time_shifts, 2),
    ],
)
def test_statistics_scan_and_parse_history_once(as_if_large, odd_data, job, shuffles):
    plan = get_physical_plan(job(as_if_large, odd_data))
    (scan,) = [line for line in plan.splitlines() if "FileScan" in line]
    assert "GreaterThanOrEqual(travel_time_seconds,10)" in scan
    assert not any(
        unused_column in scan
        for unused_column in ("trip_id", "vehicle_ref", "depart_time_utc")
    )
    assert plan.count("RLIKE") == 1
    assert plan.count("Exchange") == shuffles


@pytest.mark.parametrize("job", [tracking.detect_segments, tracking.stalled_vehicles])
def test_vehicle_windows_are_partitioned_by_slice(spark, odd_data, job):
    plan = get_physical_plan(job(spark, odd_data))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("slice#" in window for window in windows)


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    def generate_keys(num_partitions):
        ids_df = spark.range(200_000, numPartitions=num_partitions)
        return ids_df.withColumn(
            "number", sequences.generate_surrogate_key(["id"], above=2**40)
        )

    common_df = generate_keys(1).intersect(generate_keys(7))
    distinct_count, min_key = common_df.agg(
        F.count_distinct("number"), F.min("number")
    ).first()
    assert distinct_count == 200_000
    assert min_key > 2**40
