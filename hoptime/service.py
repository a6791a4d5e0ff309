"""Entry points for the three production pipeline stages, which share one output directory.

`collect` runs continuously, `clean` runs on a schedule, and `answer` reads the output of `clean`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from hoptime.operators import prediction
from hoptime.schemas import (
    PREDICTION_REQUESTS_SCHEMA,
    RAW_SEGMENTS_SCHEMA,
    VEHICLE_STATE_SCHEMA,
)
from hoptime.settings import CleaningSettings, StreamSettings, TrackerSettings
from hoptime.sources import results
from hoptime.sources.inbox import Inbox
from hoptime.streaming.collector import Collector
from hoptime.warehouse.cleaned import CleanedHistory
from hoptime.warehouse.history import History

log = logging.getLogger(__name__)


def collect(
    spark: SparkSession,
    inbox_dir: str,
    out_dir: str,
    saved_state: str | None = None,
    file_format: str = "json",
    poll_seconds: int = StreamSettings.poll_seconds,
    batch_bytes: int = StreamSettings.batch_bytes,
    once: bool = False,
    tracker: TrackerSettings = TrackerSettings(),
) -> DataFrame:
    """Ingest feed polls from a landing directory, either continuously or in a single run.

    The first run can bootstrap from `saved_state`, the path to a `vehicle_state` Parquet table.
    """
    collector = Collector(
        spark, out_dir, tracker, StreamSettings(None if once else poll_seconds)
    )
    if saved_state:
        collector.fleet.start_from(
            spark.read.schema(VEHICLE_STATE_SCHEMA).parquet(saved_state)
        )
    inbox = Inbox(spark, inbox_dir, "feed_polls", file_format)
    collector.heartbeats.watch(inbox)
    collector.run(inbox.stream(batch_bytes))
    return collector.heartbeats.read()


def clean(
    spark: SparkSession,
    out_dir: str,
    earlier_history: str | None = None,
    cleaning: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Append collected segments to the history, rebuild the cleaned tables and return a summary.

    The first run can bootstrap from `earlier_history`, the path to a `raw_segments` Parquet table.
    """
    history = History(spark, out_dir)
    if earlier_history:
        history.start_from(
            spark.read.schema(RAW_SEGMENTS_SCHEMA).parquet(earlier_history)
        )
    history.catch_up(Collector(spark, out_dir).segments)

    raw_df = history.read()
    cleaned_history = CleanedHistory(spark, out_dir, cleaning)
    cleaned_history.rebuild(raw_df, with_answers=True)
    report = cleaned_history.report(raw_df)
    for row in report.top_routes.collect() + report.thinnest_buckets.collect():
        log.info("%s", row.asDict())
    return report.totals


def answer(spark: SparkSession, out_dir: str, requests: str) -> DataFrame:
    """Serve predictions for a `prediction_requests` Parquet table from the latest `clean` run."""
    requests_df = spark.read.schema(PREDICTION_REQUESTS_SCHEMA).parquet(requests)
    prediction_lookup = CleanedHistory(spark, out_dir).answer_book()
    predictions_df = prediction.lookup_predictions(
        prediction_lookup, prediction.prepare_requests(requests_df)
    )
    return predictions_df.select(
        "request_id", "sample_count", *prediction.ESTIMATE_COLS
    )


def superseded(spark: SparkSession, out_dir: str) -> DataFrame:
    """List superseded result directories, which are no longer read and are safe to delete."""
    paths = [(path,) for path in results.list_superseded_paths(spark, out_dir)]
    return spark.createDataFrame(paths, "path string")
