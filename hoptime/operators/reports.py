"""Validation and diagnostics of the bus reports in the `observations` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hoptime.functions.columns import blank_if_null
from hoptime.functions.times import seconds_between
from hoptime.operators.sequences import (
    SLICE_COL,
    compute_balanced_slices,
    median_from_ranks,
    with_running_max,
    with_ranks,
)
from hoptime.operators.tracking import ARRIVAL_ORDER, SERVICE_COLS
from hoptime.settings import TrackerSettings


def get_valid_reports(observations: DataFrame) -> DataFrame:
    """Keep observations with a timestamp, vehicle and next stop, and fill other null ids with ''.

    Supports streaming DataFrames. Duplicates are not removed.
    """
    has_required_fields = (
        F.isnotnull("recorded_at")
        & (F.col("vehicle_ref") != "")
        & (F.col("next_stop_id") != "")
    )
    return observations.filter(has_required_fields).withColumns(
        blank_if_null(*SERVICE_COLS)
    )


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order`, using partial aggregation before the shuffle."""
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    first_row = F.min(F.struct(*order, *other_cols)).alias("first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "first.*").select(*df.columns)


def compute_staleness(reports: DataFrame) -> DataFrame:
    """Summarize report age at poll time and count repeated reports for each vehicle."""
    age_counts = reports.groupBy(
        "vehicle_ref", seconds_between("recorded_at", "polled_at").alias("age")
    ).agg(F.count("*").alias("n"))
    age_stats = (
        with_ranks(age_counts, ["vehicle_ref"], "age")
        .groupBy("vehicle_ref")
        .agg(
            F.sum("n").alias("observation_count"),
            F.sum(F.when(F.col("age") < 0, F.col("n")).otherwise(0)).alias(
                "ahead_count"
            ),
            median_from_ranks("age").alias("median_age_seconds"),
            F.max("age").alias("max_age_seconds"),
        )
    )
    distinct_counts = reports.groupBy("vehicle_ref").agg(
        F.count_distinct("recorded_at").alias("instants")
    )
    return age_stats.join(distinct_counts, "vehicle_ref").select(
        "vehicle_ref",
        "observation_count",
        (F.col("observation_count") - F.col("instants")).alias("repeated_count"),
        "ahead_count",
        "median_age_seconds",
        "max_age_seconds",
    )


def find_late_reports(
    reports: DataFrame, slice_seconds: int = TrackerSettings.slice_seconds
) -> DataFrame:
    """Find reports that arrived after a newer report from the same vehicle, with their lag."""
    reports_with_max = with_running_max(
        reports,
        "newest_before",
        value="recorded_at",
        keys=["vehicle_ref"],
        order=ARRIVAL_ORDER.columns,
        slices=compute_balanced_slices(
            reports, ["vehicle_ref"], ARRIVAL_ORDER.columns, slice_seconds
        ),
    )
    return reports_with_max.filter(
        F.col("recorded_at") < F.col("newest_before")
    ).select(
        "obs_id",
        "vehicle_ref",
        "recorded_at",
        "newest_before",
        seconds_between("recorded_at", "newest_before").alias("seconds_behind"),
    )


def find_stop_runs(
    reports: DataFrame, slice_seconds: int = TrackerSettings.slice_seconds
) -> DataFrame:
    """Collapse consecutive reports with the same next stop into one row, based on the first report.

    Runs are first detected within time slices. Only the first and last run of a slice can cross a
    slice boundary, so only those two are merged in a window over the whole vehicle.
    """
    slice_window = Window.partitionBy("vehicle_ref", SLICE_COL)
    arrival_window = slice_window.orderBy(*ARRIVAL_ORDER.columns)
    report_struct = F.struct(*ARRIVAL_ORDER.columns, "route_id", "recorded_at")
    slices = compute_balanced_slices(
        reports, ["vehicle_ref"], ARRIVAL_ORDER.columns, slice_seconds
    )
    partial_runs = (
        reports.withColumn(SLICE_COL, slices)
        .withColumn(
            "piece", _run_number(_is_stop_change(arrival_window), arrival_window)
        )
        .groupBy("vehicle_ref", SLICE_COL, "piece", "next_stop_id")
        .agg(
            F.min(report_struct).alias("opening"),
            F.max("recorded_at").alias("last_seen"),
            F.count("*").alias("observation_count"),
        )
    )

    has_previous_run = F.col("piece") > 1
    is_interior_run = has_previous_run & (
        F.col("piece") < F.max("piece").over(slice_window)
    )
    run_window = slice_window.orderBy("opening")
    return (
        partial_runs.withColumn(SLICE_COL, F.when(is_interior_run, F.col(SLICE_COL)))
        .withColumn(
            "run",
            _run_number(has_previous_run | _is_stop_change(run_window), run_window),
        )
        .groupBy("vehicle_ref", SLICE_COL, "run", "next_stop_id")
        .agg(
            F.min("opening").alias("opening"),
            F.max("last_seen").alias("last_seen"),
            F.sum("observation_count").alias("observation_count"),
        )
        .select(
            "opening.obs_id",
            "vehicle_ref",
            "opening.route_id",
            "next_stop_id",
            F.col("opening.recorded_at").alias("first_seen"),
            "last_seen",
            seconds_between("opening.recorded_at", "last_seen").alias(
                "stalled_seconds"
            ),
            "observation_count",
        )
    )


def _is_stop_change(window: WindowSpec) -> Column:
    return ~F.lag("next_stop_id").over(window).eqNullSafe(F.col("next_stop_id"))


def _run_number(is_run_start: Column, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.count_if(is_run_start).over(cumulative_window)
