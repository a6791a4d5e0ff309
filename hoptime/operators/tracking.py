"""Track vehicles across reports and measure their stop-to-stop travel times.

A *run* is a vehicle's consecutive reports with the same next stop. When the next stop changes, the
time since the run's first report is the travel time from the old stop to the new one.

Many vehicles may share one placeholder id, which skews the key, so no step sorts all the reports
of a vehicle. `track_vehicles` first resolves reports within time slices, then passes only the
boundary rows (at most three per slice) through a per-vehicle window. Saved state is unioned in as
one extra row at that stage, so batch jobs, backfills and streams all run the same code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hoptime.functions.columns import blank_if_null, first_match, null_if_blank
from hoptime.functions.times import gap_exceeds, parse_timestamp, seconds_between
from hoptime.operators.joins import lookup
from hoptime.operators.sequences import SLICE_COL, SkewProfile
from hoptime.schemas import DURATION_COL
from hoptime.settings import TrackerSettings

SERVICE_COLS = ("route_id", "direction_id", "trip_id")
STATE_COLS = ("vehicle_ref", *SERVICE_COLS, "current_stop_id", "first_seen")

STATE_FIELDS = """
    vehicle_ref string NOT NULL, route_id string, direction_id string, trip_id string,
    current_stop_id string, first_seen timestamp
"""


@dataclass(frozen=True)
class ReportOrder:
    """The order in which a vehicle's reports are processed.

    Attributes:
        columns: The sort columns: a timestamp followed by integer tie-breakers.
        identity: The columns that identify a report.
        position_type: The SQL type of `position`.
    """

    columns: tuple[str, ...]
    identity: tuple[str, ...]
    position_type: str

    @property
    def clock(self) -> str:
        """The timestamp column that orders the reports."""
        return self.columns[0]

    def position(self) -> Column:
        """Return the report's sort key as a single comparable struct."""
        return F.struct(*self.columns)

    @property
    def state_schema(self) -> str:
        """The schema of `TrackingResult.state` for this ordering."""
        return f"{STATE_FIELDS}, change_kind string, last_position {self.position_type}"


FEED_ORDER = ReportOrder(
    columns=("polled_at", "poll_id", "activity_pos"),
    identity=("poll_id", "activity_pos"),
    position_type="struct<polled_at: timestamp, poll_id: bigint, activity_pos: int>",
)
ARRIVAL_ORDER = ReportOrder(
    columns=("polled_at", "obs_id"),
    identity=("obs_id",),
    position_type="struct<polled_at: timestamp, obs_id: bigint>",
)
# Requires at most one report per vehicle and timestamp.
EVENT_ORDER = ReportOrder(
    columns=("recorded_at",),
    identity=("obs_id",),
    position_type="struct<recorded_at: timestamp>",
)


def import_state(vehicle_state: DataFrame, order: ReportOrder) -> DataFrame:
    """Convert the `vehicle_state` input table to tracker state. Invalid timestamps become null."""
    return (
        vehicle_state.withColumns(blank_if_null(*SERVICE_COLS, "current_stop_id"))
        .withColumn("first_seen", parse_timestamp("current_stop_first_seen_utc"))
        .select(
            *STATE_COLS,
            F.lit("inserted").alias("change_kind"),
            F.lit(None).cast(order.position_type).alias("last_position"),
        )
    )


def find_out_of_order_reports(
    reports: DataFrame, state: DataFrame, order: ReportOrder
) -> DataFrame:
    """Return reports that sort before their vehicle's last processed report in `state`."""
    last_positions = state.select("vehicle_ref", "last_position")
    joined = lookup(
        reports, last_positions, ["vehicle_ref"], "inner", spread_by=order.identity
    )
    return joined.filter(order.position() < F.col("last_position")).drop(
        "last_position"
    )


@dataclass(frozen=True)
class TrackingResult:
    """The result of `track_vehicles`, from which segments and state are projected.

    Attributes:
        steps: The tracked reports, each with the vehicle's `previous` report, its `outcome` and the
            `seconds` since the previous stop was first seen. Persist this to use both projections.
        order: The order in which the reports were processed.
    """

    steps: DataFrame
    order: ReportOrder

    def segments(self) -> DataFrame:
        """Return one row per movement within the duration bounds, keyed by its arrival report.

        Route, direction and trip use the values at departure. Each falls back to the value at
        arrival only if it was missing at departure.
        """
        route, direction, trip = (
            F.coalesce(null_if_blank(f"previous.{name}"), name).alias(name)
            for name in SERVICE_COLS
        )
        return self.steps.filter(F.col("outcome") == "emitted").select(
            *self.order.identity,
            route,
            direction,
            "vehicle_ref",
            trip,
            F.col("previous.next_stop_id").alias("from_stop_id"),
            F.col("next_stop_id").alias("to_stop_id"),
            F.col("departed_at").alias("depart_time_utc"),
            F.col("recorded_at").alias("arrive_time_utc"),
            F.col("seconds").cast("int").alias(DURATION_COL),
        )

    def state(self) -> DataFrame:
        """Return each vehicle's state and `change_kind`, from which `track_vehicles` can resume."""
        change_conditions = {"kept": F.isnull("is_new"), "updated": F.col("was_saved")}
        return self.steps.filter(F.col("is_last") & F.isnull(SLICE_COL)).select(
            "vehicle_ref",
            *SERVICE_COLS,
            F.col("next_stop_id").alias("current_stop_id"),
            "first_seen",
            first_match(change_conditions, otherwise="inserted").alias("change_kind"),
            F.when(F.isnotnull(self.order.clock), self.order.position()).alias(
                "last_position"
            ),
        )


def track_vehicles(
    reports: DataFrame,
    order: ReportOrder,
    settings: TrackerSettings = TrackerSettings(),
    state: DataFrame | None = None,
    every_report: bool = False,
) -> TrackingResult:
    """Detect stop changes per vehicle and assign an outcome to each report.

    Args:
        reports: Reports with a timestamp, a vehicle and a next stop, and no null ids. Duplicate
            reports are dropped.
        order: The processing order. Reports are never reordered by another timestamp.
        settings: Duration bounds, idle timeout and optional route or direction filter.
        state: The initial state of each vehicle, from `import_state` or `TrackingResult.state`.
        every_report: Also keep reports whose next stop is unchanged. Segments and state do not
            need them, so by default they are dropped before the second shuffle.
    """
    for name in ("route_id", "direction_id"):
        if (filter_value := getattr(settings, name)) is not None:
            reports = reports.filter(F.col(name) == filter_value)
    skew_profile = SkewProfile(
        reports, ["vehicle_ref"], order.columns, settings.slice_seconds
    )
    if skew_profile.has_masses_of_copies():
        reports = reports.distinct()

    report = F.struct(*SERVICE_COLS, "next_stop_id", order.clock)
    is_reset = F.col("previous.next_stop_id") == ""
    if settings.idle_seconds is not None:
        is_reset |= gap_exceeds(
            f"previous.{order.clock}", order.clock, settings.idle_seconds
        )
    same_stop = F.col("previous.next_stop_id") == F.col("next_stop_id")
    breaks_run = is_reset | ~same_stop
    is_first = F.isnull("previous")

    unresolved = reports.withColumns(
        {
            SLICE_COL: skew_profile.slices(),
            "previous": F.lit(None),
            "first_seen": F.lit(None),
            "departed_at": F.lit(None),
        }
    )
    slice_window = Window.partitionBy("vehicle_ref", SLICE_COL)
    ordered_window = slice_window.orderBy(*order.columns)
    is_duplicate = order.position().eqNullSafe(
        F.lag(order.position()).over(ordered_window)
    )
    deduplicated = (
        unresolved.withColumn("is_copy", is_duplicate)
        .filter(~F.col("is_copy"))
        .drop("is_copy")
    )
    slice_resolved = _fill_from_adjacent_rows(
        deduplicated, ordered_window, report, breaks_run
    )

    # A slice's first report and first stop change depend on earlier slices, and later slices depend
    # on its last report. Set their slice to null so they share one window partition per vehicle.
    is_boundary = is_first | (breaks_run & F.isnull("departed_at")) | F.col("is_last")
    if not every_report:
        slice_resolved = slice_resolved.filter(is_boundary | breaks_run)
    regrouped = slice_resolved.withColumns(
        {SLICE_COL: F.when(~is_boundary, F.col(SLICE_COL)), "is_new": F.lit(True)}
    )
    if state is not None:
        state_rows = state.withColumnRenamed("current_stop_id", "next_stop_id").select(
            "vehicle_ref",
            *SERVICE_COLS,
            "next_stop_id",
            "first_seen",
            "last_position.*",
        )
        regrouped = regrouped.unionByName(state_rows, allowMissingColumns=True)
    state_first_window = slice_window.orderBy(
        F.asc_nulls_first("is_new"), *order.columns
    )
    resolved = _fill_from_adjacent_rows(
        regrouped, state_first_window, report, is_first | breaks_run
    )

    seconds = F.col("seconds")
    outcome_conditions = {
        "first_sighting": is_first | is_reset,
        "same_stop": same_stop,
        "no_departure": seconds.isNull(),
        "backwards": seconds < 0,
        "too_short": seconds < settings.min_seconds,
        "too_long": seconds > settings.max_seconds,
    }
    steps = resolved.select(
        "*",
        F.first("is_new").over(state_first_window).isNull().alias("was_saved"),
        seconds_between("departed_at", "recorded_at").alias("seconds"),
    ).withColumn("outcome", first_match(outcome_conditions, otherwise="emitted"))
    return TrackingResult(steps, order)


def _fill_from_adjacent_rows(
    df: DataFrame, window: WindowSpec, report: Column, starts_run: Column
) -> DataFrame:
    """Fill null tracking columns from adjacent rows in `window`, preserving existing values.

    `previous` is the preceding report, `first_seen` is the start of the current row's run, and
    `departed_at` is the start of the preceding report's run.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    run_start = F.coalesce("first_seen", F.when(starts_run, F.col("recorded_at")))
    latest_start = F.last(run_start, ignorenulls=True)
    return df.withColumns(
        {
            "previous": F.coalesce("previous", F.lag(report).over(window)),
            "is_last": F.lead("vehicle_ref").over(window).isNull(),
        }
    ).withColumns(
        {
            "first_seen": latest_start.over(running_window),
            "departed_at": F.coalesce(
                "departed_at", latest_start.over(preceding_window)
            ),
        }
    )


def count_outcomes(
    reports: DataFrame, order: ReportOrder, settings: TrackerSettings
) -> DataFrame:
    """Count reports per route and outcome, including those that are otherwise silently rejected."""
    steps = track_vehicles(reports, order, settings, every_report=True).steps
    return steps.groupBy("route_id", "outcome").agg(
        F.count("*").alias("observation_count")
    )
