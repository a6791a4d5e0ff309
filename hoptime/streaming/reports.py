"""Streaming jobs over observations: report deduplication, active vehicle counts and sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoptime.functions.times import gap_exceeds, time_slice
from hoptime.operators.joins import lookup
from hoptime.operators.reports import get_first_row_per_key, get_valid_reports
from hoptime.operators.sequences import SLICE_COL, with_session_start
from hoptime.operators.tracking import ARRIVAL_ORDER
from hoptime.schemas import OBSERVATION_KEY_FIELDS, OBSERVATIONS_SCHEMA
from hoptime.settings import StreamSettings
from hoptime.sources.folders import cached
from hoptime.sources.tables import DailyLog, MergeTable, PeriodLog
from hoptime.streaming.runner import PERIOD_COLUMN, StreamJob, format_load_name

SIGHTINGS_SCHEMA = """
    obs_id bigint, route_id string, vehicle_ref string, recorded_at timestamp, period bigint
"""

ACTIVITY_SCHEMA = """
    route_id string NOT NULL, window_start timestamp NOT NULL, observation_count bigint,
    vehicle_count bigint, period bigint NOT NULL
"""

SESSION_STOPS_SCHEMA = """
    vehicle_ref string NOT NULL, session_start timestamp NOT NULL, next_stop_id string NOT NULL,
    last_at timestamp, observation_count bigint, period bigint NOT NULL
"""

_REPORT_KEY_FIELDS = "recorded_at timestamp, vehicle_ref string, next_stop_id string"


class FirstReports(StreamJob):
    """Appends each report exactly once, no matter how often or how late the feed redelivers it.

    The only deduplication state is the keys of past reports, stored and partitioned by period.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        pacing: StreamSettings = StreamSettings(),
    ) -> None:
        super().__init__(spark, out_dir, pacing)
        self.table = DailyLog(spark, f"{out_dir}/first_reports", OBSERVATIONS_SCHEMA)
        self._seen = self._seen_log("seen_reports", _REPORT_KEY_FIELDS)

    def start(self, observations: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of `observations`."""
        return self._for_each_batch(
            get_valid_reports(observations), self._append_firsts
        )

    def _append_firsts(self, batch_df: DataFrame, batch_id: int) -> None:
        load = format_load_name(batch_id)
        new_df = self._seen.admit(batch_df, load)
        self.table.append(
            get_first_row_per_key(new_df, self._seen.keys, ARRIVAL_ORDER.columns), load
        )


class ActiveVehicles(StreamJob):
    """Maintains exact report and vehicle counts per route over a 15-minute sliding window.

    An event-time watermark is unsuitable: one vehicle clock running ahead would cause all other
    reports to be dropped as late. Instead, observations are logged by period, and each batch
    recomputes the affected windows from only the observations that can fall within them.
    """

    WINDOW_MINUTES = 15
    SLIDE_MINUTES = 5

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        stale_seconds: int = 600,
        pacing: StreamSettings = StreamSettings(),
    ) -> None:
        super().__init__(spark, out_dir, pacing)
        self.stale_seconds = stale_seconds
        self.table = MergeTable(
            spark, f"{out_dir}/active_vehicles", ACTIVITY_SCHEMA, PERIOD_COLUMN
        )
        self._sightings = PeriodLog(
            spark, f"{out_dir}/sightings", SIGHTINGS_SCHEMA, PERIOD_COLUMN
        )

    def start(self, observations: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of `observations`, dropping any stale on arrival."""
        is_stale = gap_exceeds("recorded_at", "polled_at", self.stale_seconds)
        fresh_df = (
            get_valid_reports(observations)
            .filter(~is_stale)
            .select("*", self._period("recorded_at"))
        )
        return self._for_each_batch(fresh_df, self._recount)

    def read(self) -> DataFrame:
        """Return the current counts, including those of open windows."""
        return self.table.read().drop(PERIOD_COLUMN)

    def _in_windows(self, df: DataFrame) -> DataFrame:
        duration = f"{self.WINDOW_MINUTES} minutes"
        slide = f"{self.SLIDE_MINUTES} minutes"
        return df.select(
            "route_id", "vehicle_ref", F.window("recorded_at", duration, slide)
        )

    def _recount(self, batch_df: DataFrame, batch_id: int) -> None:
        load = format_load_name(batch_id)
        self.table.drop_superseded()
        periods = self._sightings.append(batch_df, load)
        obs_df = self._sightings.read(
            {period + delta for period in periods for delta in (-1, 0, 1)}
        )
        window_duration = timedelta(minutes=self.WINDOW_MINUTES)
        bounds = (
            F.min("recorded_at") - window_duration,
            F.max("recorded_at") + window_duration,
        )
        obs_df = obs_df.filter(
            F.col("recorded_at").between(*(batch_df.agg(b).scalar() for b in bounds))
        )
        affected_windows_df = (
            self._in_windows(batch_df).select("route_id", "window").distinct()
        )
        counts_df = (
            self._in_windows(obs_df.distinct())
            .groupBy("route_id", "window")
            .agg(
                F.count("*").alias("observation_count"),
                F.count_distinct("vehicle_ref").alias("vehicle_count"),
            )
        )
        updates_df = affected_windows_df.join(counts_df, ["route_id", "window"]).select(
            "*",
            F.col("window.start").alias("window_start"),
            self._period("window.start"),
        )
        with cached(updates_df):
            self.table.upsert(updates_df, load, ["route_id", "window_start"])


class VehicleSessions(StreamJob):
    """Sessionizes each vehicle's reports, splitting on polling gaps longer than `gap_seconds`.

    Spark's session windows emit only closed sessions and process each key in a single task. This
    table also includes open sessions, with one row per stop to keep distinct stop counts exact.
    Stored sessions are split at period boundaries, so a batch rewrites only the periods of its own
    reports, and late data can still extend or merge adjacent sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        gap_seconds: int = 600,
        pacing: StreamSettings = StreamSettings(),
    ) -> None:
        super().__init__(spark, out_dir, pacing)
        self.gap_seconds = gap_seconds
        self.table = MergeTable(
            spark, f"{out_dir}/sessions", SESSION_STOPS_SCHEMA, PERIOD_COLUMN
        )
        self._seen = self._seen_log("session_observations", OBSERVATION_KEY_FIELDS)

    def start(self, observations: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of `observations`."""
        return self._for_each_batch(get_valid_reports(observations), self._extend)

    def read(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        return (
            self._joined(self.table.read(), ["vehicle_ref"])
            .groupBy("vehicle_ref", "session_start")
            .agg(
                F.max("last_at").alias("session_end"),
                F.sum("observation_count").alias("observation_count"),
                F.count("*").alias("stop_count"),
            )
        )

    def _extend(self, batch_df: DataFrame, batch_id: int) -> None:
        load = format_load_name(batch_id)
        keys = ["vehicle_ref", PERIOD_COLUMN]
        self.table.drop_superseded()
        new_df = (
            self._seen.admit(batch_df, load)
            .select(
                *self._seen.keys,
                "vehicle_ref",
                "next_stop_id",
                self._period("polled_at"),
            )
            .distinct()
            .groupBy(*keys, time_slice("polled_at", self.gap_seconds), "next_stop_id")
            .agg(
                F.min("polled_at").alias("session_start"),
                F.max("polled_at").alias("last_at"),
                F.count("*").alias("observation_count"),
            )
        )
        with cached(new_df.select(*self.table.schema.names)) as segments_df:
            self.table.merge(
                segments_df, load, lambda old, new: self._joined(new.union(old), keys)
            )

    def _joined(self, segments_df: DataFrame, keys: list[str]) -> DataFrame:
        """Merge session segments at most `gap_seconds` apart per key, then aggregate by stop."""
        sliced_df = segments_df.withColumn(
            SLICE_COL, time_slice("session_start", self.gap_seconds)
        )
        last_at = F.max("last_at").alias("last_at")
        spans_df = sliced_df.groupBy(*keys, SLICE_COL).agg(
            F.min("session_start").alias("first_at"), last_at
        )
        starts_df = with_session_start(spans_df, keys, self.gap_seconds).drop(
            "first_at", "last_at"
        )
        return (
            lookup(sliced_df.drop("session_start"), starts_df, [*keys, SLICE_COL])
            .groupBy(*keys, "session_start", "next_stop_id")
            .agg(last_at, F.sum("observation_count").alias("observation_count"))
        )
