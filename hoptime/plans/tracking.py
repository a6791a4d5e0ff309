"""Vehicle tracking jobs over the `observations` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptime.operators import reports, tracking
from hoptime.operators.tracking import ARRIVAL_ORDER, EVENT_ORDER, STATE_COLS
from hoptime.settings import CleaningSettings, TrackerSettings
from hoptime.sources.folders import cached, resolve_work_dir
from hoptime.sources.inputs import read_input
from hoptime.sources.ledgers import BatchKeyLedger
from hoptime.sources.tables import AppendTable
from hoptime.streaming.reports import ActiveVehicles, FirstReports, VehicleSessions
from hoptime.streaming.runner import NUM_DELIVERIES, REPLAY_SETTINGS
from hoptime.streaming.segments import LiveComparison, SegmentDetector
from hoptime.warehouse.fleet import Fleet
from hoptime.warehouse.history import History


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.get_valid_reports(read_input(spark, data_dir, "observations"))


def detect_segments(
    spark: SparkSession, data_dir: str, tracker: TrackerSettings = TrackerSettings()
) -> DataFrame:
    """Compute stop-to-stop travel times from observations in arrival order."""
    return tracking.track_vehicles(
        _read_reports(spark, data_dir), ARRIVAL_ORDER, tracker
    ).segments()


def detect_segments_event_time(
    spark: SparkSession, data_dir: str, tracker: TrackerSettings = TrackerSettings()
) -> DataFrame:
    """Compute travel times in event-time order to correct for late-arriving reports.

    Reports are deduplicated by vehicle and event time, keeping the first to arrive.
    """
    deduplicated_df = reports.get_first_row_per_key(
        _read_reports(spark, data_dir),
        keys=["vehicle_ref", "recorded_at"],
        order=ARRIVAL_ORDER.columns,
    )
    return tracking.track_vehicles(deduplicated_df, EVENT_ORDER, tracker).segments()


def resume_segments_from_state(
    spark: SparkSession, data_dir: str, tracker: TrackerSettings = TrackerSettings()
) -> DataFrame:
    """Resume segment detection from saved vehicle state, preserving in-progress segments."""
    initial_state = tracking.import_state(
        read_input(spark, data_dir, "vehicle_state"), ARRIVAL_ORDER
    )
    return tracking.track_vehicles(
        _read_reports(spark, data_dir), ARRIVAL_ORDER, tracker, initial_state
    ).segments()


def upsert_vehicle_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert observations into a stored copy of the vehicle state, exactly once across runs."""
    out_dir = resolve_work_dir(spark, out_dir)
    fleet = Fleet(spark, out_dir, ARRIVAL_ORDER)
    fleet.start_from(read_input(spark, data_dir, "vehicle_state"))
    ledger = BatchKeyLedger(spark, f"{out_dir}/merged_observations", "obs_id")
    ledger.take_in(_read_reports(spark, data_dir), fleet.advance)
    return fleet.state.read().select(*STATE_COLS, "change_kind")


def append_segments_to_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tracker: TrackerSettings = TrackerSettings(),
) -> DataFrame:
    """Append detected segments to a stored copy of the history, exactly once across runs.

    Returns all appended rows as stored, each with the `obs_id` that completed the segment.
    """
    out_dir = resolve_work_dir(spark, out_dir)
    history = History(spark, out_dir)
    lineage_table = AppendTable(
        spark, f"{out_dir}/segment_origins", "obs_id bigint, id bigint"
    )
    history.start_from(read_input(spark, data_dir, "raw_segments"))

    def append_batch(segments_df: DataFrame, load_id: str) -> None:
        with cached(history.prepare(segments_df, "obs_id")) as prepared_df:
            lineage_table.append(prepared_df, load_id)
            history.append(prepared_df, load_id)

    ledger = BatchKeyLedger(spark, f"{out_dir}/appended_observations", "obs_id")
    with cached(detect_segments(spark, data_dir, tracker)) as detected_df:
        ledger.take_in(detected_df, append_batch)
    appended_df = history.read(ledger.loads())
    return (
        lineage_table.read()
        .join(appended_df, "id")
        .select("obs_id", *appended_df.columns)
    )


def transition_outcomes(
    spark: SparkSession, data_dir: str, tracker: TrackerSettings = TrackerSettings()
) -> DataFrame:
    """Count observations by route and tracker outcome."""
    return tracking.count_outcomes(
        _read_reports(spark, data_dir), ARRIVAL_ORDER, tracker
    )


def stalled_vehicles(
    spark: SparkSession,
    data_dir: str,
    stall_seconds: int = CleaningSettings.max_seconds,
) -> DataFrame:
    """Find vehicles that report the same next stop for longer than `stall_seconds`."""
    stop_runs_df = reports.find_stop_runs(_read_reports(spark, data_dir).distinct())
    return stop_runs_df.filter(F.col("stalled_seconds") > stall_seconds)


def report_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report age and duplicate counts per vehicle to detect faulty clocks and devices."""
    return reports.compute_staleness(_read_reports(spark, data_dir).distinct())


def late_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports that arrived after a newer report from the same vehicle."""
    return reports.find_late_reports(_read_reports(spark, data_dir).distinct())


def detect_segments_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tracker: TrackerSettings = TrackerSettings(),
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Stream observations through the tracker and return the stored segments."""
    detector = SegmentDetector(
        spark, resolve_work_dir(spark, out_dir), tracker, REPLAY_SETTINGS
    )
    detector.replay(data_dir, "observations", deliveries=deliveries)
    return detector.segments.read()


def detect_segments_idle_timeout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tracker: TrackerSettings = TrackerSettings(idle_seconds=3600),
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Detect segments in a stream with an idle timeout, so state holds only active vehicles."""
    return detect_segments_stream(spark, data_dir, out_dir, tracker, deliveries)


def stream_live_vs_usual(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cleaning: CleaningSettings = CleaningSettings(),
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Compare live travel times with the historical baseline per route and 15-minute window."""
    out_dir = resolve_work_dir(spark, out_dir)
    comparison = LiveComparison(
        spark, out_dir, cleaning=cleaning, pacing=REPLAY_SETTINGS
    )
    comparison.learn(read_input(spark, data_dir, "raw_segments"))
    comparison.replay(data_dir, "observations", deliveries=deliveries)
    return comparison.read()


def stream_dedupe_observations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Deduplicate the observation stream, dropping reports that the feed redelivers."""
    deduplicator = FirstReports(
        spark, resolve_work_dir(spark, out_dir), REPLAY_SETTINGS
    )
    deduplicator.replay(data_dir, "observations", deliveries=deliveries)
    return deduplicator.table.read()


def stream_active_vehicles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Count streamed reports and distinct vehicles per route over a 15-minute sliding window."""
    counter = ActiveVehicles(
        spark, resolve_work_dir(spark, out_dir), pacing=REPLAY_SETTINGS
    )
    counter.replay(data_dir, "observations", deliveries=deliveries)
    return counter.read()


def stream_vehicle_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Sessionize each vehicle's report stream to show tracking coverage and gaps."""
    sessionizer = VehicleSessions(
        spark, resolve_work_dir(spark, out_dir), pacing=REPLAY_SETTINGS
    )
    sessionizer.replay(data_dir, "observations", deliveries=deliveries)
    return sessionizer.read()
