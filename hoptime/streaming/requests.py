"""Serve streaming travel-time predictions and match requests to their actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoptime.functions import times
from hoptime.operators import history, prediction
from hoptime.operators.joins import is_broadcastable, prefilter
from hoptime.operators.prediction import HOP_KEYS
from hoptime.operators.reports import get_first_row_per_key
from hoptime.operators.sequences import SLICE_COL, SkewProfile, with_reverse_running_min
from hoptime.schemas import BUCKET, PAIR, DURATION_COL
from hoptime.session import run_concurrently
from hoptime.settings import CleaningSettings, StreamSettings
from hoptime.sources.folders import cached
from hoptime.sources.tables import DailyLog, MergeTable, PeriodLog, SnapshotTable
from hoptime.streaming.firsts import deduplicate_stream
from hoptime.streaming.runner import PERIOD_COLUMN, StreamJob, format_load_name

_EVENT_FIELDS = """
    route_id string, direction_id string, from_stop_id string, to_stop_id string, at timestamp,
    slice bigint, period bigint
"""
TRIP_LOG_SCHEMA = f"segment_id bigint, actual_seconds int, {_EVENT_FIELDS}"
REQUEST_LOG_SCHEMA = f"request_id bigint, {_EVENT_FIELDS}"

OUTCOMES_SCHEMA = """
    request_id bigint NOT NULL, segment_id bigint NOT NULL, arrive_time_utc timestamp NOT NULL,
    actual_seconds int NOT NULL, period bigint NOT NULL
"""

_MATCH_KEYS = (*HOP_KEYS, SLICE_COL)


class Predictor(StreamJob):
    """Serves predictions from stored statistics, deduplicating retries however late they arrive."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        settings: CleaningSettings = CleaningSettings(),
        pacing: StreamSettings = StreamSettings(),
    ) -> None:
        super().__init__(spark, out_dir, pacing)
        self.settings = settings
        self.book = SnapshotTable(
            spark, f"{out_dir}/answer_book", prediction.PREDICTION_LOOKUP_SCHEMA
        )
        self.answers = DailyLog(
            spark, f"{out_dir}/live_answers", prediction.PREDICTIONS_SCHEMA
        )

    def learn(self, raw_df: DataFrame) -> None:
        """Rebuild the prediction lookup table. A running stream picks it up in its next batch."""
        self.book.replace(
            prediction.answer_book(history.extract_samples(raw_df, self.settings))
        )

    def start(self, requests: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of `prediction_requests`."""
        unique_requests = deduplicate_stream(requests, ["request_id"], ["asked_at"])
        return self._append_updates(
            unique_requests.withColumns(times.week_hour("travel_at")),
            self.answers,
            self._answer,
        )

    def _answer(self, requests: DataFrame) -> DataFrame:
        """Look up predictions for a batch of requests.

        A lookup table too large to broadcast is prefiltered, so only requested buckets are shuffled.
        """
        lookup_df = self.book.read()
        if not is_broadcastable(lookup_df):
            lookup_df = prefilter(lookup_df, requests, BUCKET)
        return prediction.lookup_predictions(lookup_df, requests)


class OutcomeMatcher(StreamJob):
    """Matches each request to the first trip on its hop within `wait_seconds` of its travel time.

    A stream-stream join would pair every request on a hot hop with every nearby trip, and without
    a watermark its state would grow unbounded. Instead, both sides are logged in time slices of
    `wait_seconds`. Each request is assigned to its own slice and the next, so the slices a batch
    touches can be matched independently, with a sort instead of a join. Logged rows are only
    re-sorted where the batch has new rows for the other side.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        wait_seconds: int = 1800,
        settings: CleaningSettings = CleaningSettings(),
        pacing: StreamSettings = StreamSettings(),
    ) -> None:
        if wait_seconds <= 0 or pacing.period_hours * times.HOUR % wait_seconds:
            raise ValueError("a period must be a whole number of waits")
        super().__init__(spark, out_dir, pacing)
        self.wait_seconds = wait_seconds
        self.settings = settings
        self.table = MergeTable(
            spark, f"{out_dir}/outcomes", OUTCOMES_SCHEMA, PERIOD_COLUMN
        )
        self._trips = PeriodLog(
            spark, f"{out_dir}/trip_log", TRIP_LOG_SCHEMA, PERIOD_COLUMN
        )
        self._requests = PeriodLog(
            spark, f"{out_dir}/request_log", REQUEST_LOG_SCHEMA, PERIOD_COLUMN
        )

    def start(self, raw_segments: DataFrame, requests: DataFrame) -> StreamingQuery:
        """Start or resume on `raw_segments` and `prediction_requests`. Rows may be out of order."""
        event_slice = times.time_slice("at", self.wait_seconds)
        trip_events = (
            history.extract_samples(raw_segments, self.settings)
            .withColumnsRenamed({history.ARRIVAL_COL: "at", "id": "segment_id"})
            .select(
                *PAIR, "at", "segment_id", F.col(DURATION_COL).alias("actual_seconds")
            )
            .withColumn(SLICE_COL, event_slice)
        )
        request_events = (
            requests.dropna(subset=[*HOP_KEYS, "travel_at"])
            .select(*PAIR, F.col("travel_at").alias("at"), "request_id")
            .withColumn(SLICE_COL, F.explode(F.array(event_slice, event_slice + 1)))
        )
        events = trip_events.unionByName(
            request_events, allowMissingColumns=True
        ).select("*", self._period(times.slice_start(SLICE_COL, self.wait_seconds)))
        return self._for_each_batch(events, self._match)

    def read(self) -> DataFrame:
        """Return the earliest outcome found so far for each matched request."""
        return self.table.read().drop(PERIOD_COLUMN)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        load_name = format_load_name(batch_id)
        self.table.drop_superseded()
        trip_periods, request_periods = run_concurrently(
            self.spark,
            lambda: self._trips.append(
                batch_df.filter(F.isnotnull("segment_id")), load_name
            ),
            lambda: self._requests.append(
                batch_df.filter(F.isnotnull("request_id")), load_name
            ),
        )
        new_trips = self._trips.read_load(trip_periods, load_name)
        new_requests = self._requests.read_load(request_periods, load_name)
        prior_requests = prefilter(
            self._requests.read_before(trip_periods, load_name), new_trips, _MATCH_KEYS
        )
        prior_trips = prefilter(
            self._trips.read_before(request_periods, load_name),
            new_requests,
            _MATCH_KEYS,
        )
        requests = new_requests.unionByName(prior_requests)
        trips = prefilter(new_trips, requests, _MATCH_KEYS).unionByName(prior_trips)

        # Outcomes are partitioned by travel time, which can fall one slice before the trip's.
        periods = {*trip_periods, *request_periods}
        outcome_periods = periods | {period - 1 for period in periods}
        with cached(trips.unionByName(requests, allowMissingColumns=True)) as events:
            self.table.merge(
                self._next_trips(events),
                load_name,
                _get_earliest_outcomes,
                outcome_periods,
            )

    def _next_trips(self, events: DataFrame) -> DataFrame:
        """Return the next trip within `wait_seconds`, if any, for each request and slice."""
        # Requests sort before trips on ties, so a trip with the same timestamp still matches.
        sort_columns = {
            "since": F.greatest("at", times.slice_start(SLICE_COL, self.wait_seconds)),
            "is_trip": F.isnotnull("segment_id").cast("int"),
            "id": F.coalesce("segment_id", "request_id"),
        }
        events = events.withColumns(sort_columns).drop(
            "segment_id", "request_id", PERIOD_COLUMN
        )
        skew_profile = SkewProfile(
            events, _MATCH_KEYS, list(sort_columns), self.wait_seconds
        )
        if skew_profile.has_masses_of_copies():
            events = events.distinct()

        is_trip = F.col("is_trip") == 1
        trip = F.struct(
            F.col("at").alias("arrive_time_utc"),
            F.col("id").alias("segment_id"),
            "actual_seconds",
        )
        groupings = {"either_way": [], "own_way": ["direction_id"]}
        candidates = with_reverse_running_min(
            events,
            groupings,
            F.when(is_trip, trip),
            _MATCH_KEYS,
            list(sort_columns),
            skew_profile,
        )
        is_any_direction = F.isnull("direction_id")
        next_trip = F.when(is_any_direction, F.col("either_way")).otherwise(
            F.col("own_way")
        )
        wait_micros = times.micros_between("at", "next_trip.arrive_time_utc")
        return (
            candidates.withColumn("next_trip", next_trip)
            .filter(
                ~is_trip & (wait_micros < self.wait_seconds * times.MICROS_PER_SECOND)
            )
            .select(F.col("id").alias("request_id"), "next_trip.*", self._period("at"))
        )


def _get_earliest_outcomes(stored: DataFrame, found: DataFrame) -> DataFrame:
    candidates = found.unionByName(stored)
    return get_first_row_per_key(
        candidates, ["request_id"], ["arrive_time_utc", "segment_id"]
    )
