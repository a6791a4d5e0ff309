"""Reconstruct trips from a vehicle's stop-to-stop hops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoptime.functions.times import HOUR
from hoptime.operators.history import ARRIVAL_COL, DEPARTURE_COL
from hoptime.operators.joins import lookup
from hoptime.operators.sequences import aggregate_time_spans, with_session_start
from hoptime.operators.statistics import with_bucket_median
from hoptime.schemas import DURATION_COL


def compute_running_times(samples: DataFrame, max_gap_seconds: int = HOUR) -> DataFrame:
    """Return one row per trip with its total duration and the sum of its bucket medians.

    Trip ids are reused, so trips are sessionized: a gap over `max_gap_seconds` starts a new trip.
    """
    trip_keys = ["vehicle_ref", "trip_id"]
    has_trip_keys = (F.col("vehicle_ref") != "") & (F.col("trip_id") != "")
    spans = aggregate_time_spans(
        with_bucket_median(samples).filter(has_trip_keys),
        trip_keys,
        ARRIVAL_COL,
        max_gap_seconds,
        F.min(F.struct(ARRIVAL_COL, "id"))["id"].alias("first_id"),
        F.count("*").alias("segment_count"),
        F.sum(DURATION_COL).alias("actual_seconds"),
        F.sum("median_seconds").alias("usual_seconds"),
    )
    sum_cols = ("segment_count", "actual_seconds", "usual_seconds")
    return (
        with_session_start(spans, trip_keys, max_gap_seconds)
        .groupBy(*trip_keys, F.col("session_start").alias("first_arrival"))
        .agg(
            F.min_by("first_id", "first_at").alias("first_id"),
            F.max("last_at").alias("last_arrival"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .select("first_id", *trip_keys, "first_arrival", "last_arrival", *sum_cols)
    )


def with_previous_hop(
    segments: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add `value_col` from the same vehicle's previous hop as `output_col`.

    The previous hop ends at this hop's departure stop and time. Ties are broken by smallest id,
    excluding the hop itself, so only the two smallest ids per join key are needed and Spark drops
    the rest before the shuffle.
    """
    arrival_keys = ["vehicle_ref", "to_stop_id", ARRIVAL_COL]
    departure_keys = ["vehicle_ref", "from_stop_id", DEPARTURE_COL]
    hop = F.struct("id", F.col(value_col).alias("value"))
    candidates = (
        segments.filter(F.col("vehicle_ref") != "")
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy(*arrival_keys).orderBy("id"))
        )
        .filter(F.col("rank") <= 2)
        .groupBy(*arrival_keys)
        .agg(F.min(hop), F.max(hop))
        .toDF(*departure_keys, "first_hop", "second_hop")
    )
    first, second = (
        F.when(F.col(f"{candidate}.id") != F.col("id"), F.col(candidate))
        for candidate in ("first_hop", "second_hop")
    )
    return (
        lookup(segments, candidates, departure_keys, spread_by=["id"])
        .withColumn(output_col, F.coalesce(first, second)["value"])
        .drop("first_hop", "second_hop")
    )
