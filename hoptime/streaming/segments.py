"""Track buses over a stream of observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoptime.functions.times import slice_start, time_slice, week_hour
from hoptime.operators import history
from hoptime.operators.history import ARRIVAL_COL
from hoptime.operators.prediction import with_baseline_duration
from hoptime.operators.reports import get_valid_reports
from hoptime.operators.statistics import compute_medians
from hoptime.operators.tracking import ARRIVAL_ORDER
from hoptime.schemas import (
    BUCKET,
    BUCKET_FIELDS,
    OBSERVATION_KEY_FIELDS,
    PAIR,
    PAIR_FIELDS,
    DURATION_COL,
    SEGMENT_FIELDS,
)
from hoptime.session import run_concurrently
from hoptime.settings import CleaningSettings, StreamSettings, TrackerSettings
from hoptime.sources.tables import DailyLog, MergeTable, SnapshotTable
from hoptime.streaming.runner import PERIOD_COLUMN, StreamJob, format_load_name
from hoptime.warehouse.fleet import Fleet

OBSERVED_SEGMENTS_SCHEMA = f"obs_id bigint NOT NULL, {SEGMENT_FIELDS}"

COMPARISON_SCHEMA = """
    route_id string NOT NULL, window_start timestamp NOT NULL, segment_count bigint,
    compared_count bigint, actual_seconds bigint, usual_seconds double, time_ratio double,
    period bigint NOT NULL
"""

_WINDOW_SECONDS = 15 * 60


class SegmentDetector(StreamJob):
    """Appends each stop-to-stop segment as soon as the observation that completes it arrives.

    If `idle_seconds` is set in the settings, inactive buses are evicted from the state.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        settings: TrackerSettings = TrackerSettings(),
        pacing: StreamSettings = StreamSettings(),
    ) -> None:
        super().__init__(spark, out_dir, pacing)
        self.fleet = Fleet(spark, out_dir, ARRIVAL_ORDER, settings)
        self.segments = DailyLog(spark, f"{out_dir}/segments", OBSERVED_SEGMENTS_SCHEMA)
        self._seen = self._seen_log("tracked_observations", OBSERVATION_KEY_FIELDS)

    def start(self, observations: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of `observations`."""
        return self._for_each_batch(observations, self._detect)

    def _detect(self, batch_df: DataFrame, batch_id: int) -> None:
        load_name = format_load_name(batch_id)
        new_reports = self._seen.admit(get_valid_reports(batch_df), load_name)
        self.fleet.advance(
            new_reports,
            load_name,
            lambda segments: self.segments.append(segments, load_name),
        )


class LiveComparison(StreamJob):
    """Compares live travel times with the historical baseline, per route and 15-minute window."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        tracker: TrackerSettings = TrackerSettings(),
        cleaning: CleaningSettings = CleaningSettings(),
        pacing: StreamSettings = StreamSettings(),
    ) -> None:
        super().__init__(spark, out_dir, pacing)
        self.cleaning = cleaning
        self.fleet = Fleet(spark, out_dir, ARRIVAL_ORDER, tracker)
        self.table = MergeTable(
            spark, f"{out_dir}/live_vs_usual", COMPARISON_SCHEMA, PERIOD_COLUMN
        )
        self._seen = self._seen_log("tracked_observations", OBSERVATION_KEY_FIELDS)
        self._by_bucket, self._by_pair = (
            SnapshotTable(
                spark, f"{out_dir}/{name}_medians", f"{fields}, median_seconds double"
            )
            for name, fields in (("bucket", BUCKET_FIELDS), ("pair", PAIR_FIELDS))
        )

    def learn(self, raw_df: DataFrame) -> None:
        """Compute and store the baseline medians that subsequent batches are compared with."""
        samples = history.extract_samples(raw_df, self.cleaning)
        run_concurrently(
            self.spark,
            lambda: self._by_bucket.replace(compute_medians(samples, BUCKET)),
            lambda: self._by_pair.replace(compute_medians(samples, PAIR)),
        )

    def start(self, observations: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of `observations`."""
        return self._for_each_batch(observations, self._compare)

    def read(self) -> DataFrame:
        """Return the current comparison. A `time_ratio` above 1 means slower than the baseline."""
        return self.table.read().drop("actual_seconds", "usual_seconds", PERIOD_COLUMN)

    def _compare(self, batch_df: DataFrame, batch_id: int) -> None:
        load_name = format_load_name(batch_id)

        def merge_segments(segments: DataFrame) -> None:
            self.table.drop_superseded()
            live_df = segments.filter(history.is_duration_in_bounds(self.cleaning))
            self.table.merge(
                live_df.select("*", self._period(ARRIVAL_COL)), load_name, self._add_up
            )

        self.fleet.advance(
            self._seen.admit(get_valid_reports(batch_df), load_name),
            load_name,
            merge_segments,
        )

    def _add_up(self, existing_df: DataFrame, live_df: DataFrame) -> DataFrame:
        window_start = slice_start(
            time_slice(ARRIVAL_COL, _WINDOW_SECONDS), _WINDOW_SECONDS
        )
        hop_totals = (
            live_df.withColumns(week_hour(ARRIVAL_COL))
            .groupBy(*BUCKET, window_start.alias("window_start"), PERIOD_COLUMN)
            .agg(F.count("*").alias("n"), F.sum(DURATION_COL).alias("seconds"))
        )
        segment_count = F.col("n")
        baseline = F.col("usual_seconds")
        metrics = {
            "segment_count": segment_count,
            "compared_count": F.when(baseline.isNotNull(), segment_count).otherwise(0),
            "actual_seconds": F.when(baseline.isNotNull(), F.col("seconds")),
            "usual_seconds": segment_count * baseline,
        }
        return (
            with_baseline_duration(
                hop_totals, self._by_bucket.read(), self._by_pair.read()
            )
            .withColumns(metrics)
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy("route_id", "window_start", PERIOD_COLUMN)
            .agg(*(F.sum(name).alias(name) for name in metrics))
            .withColumn("time_ratio", F.try_divide("actual_seconds", "usual_seconds"))
        )
