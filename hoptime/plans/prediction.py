"""Jobs that serve travel-time prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptime.operators import prediction
from hoptime.operators.reports import get_valid_reports
from hoptime.operators.tracking import ARRIVAL_ORDER, import_state, track_vehicles
from hoptime.plans.common import read_history, read_samples, run_collector
from hoptime.session import run_concurrently, small_tasks
from hoptime.settings import CleaningSettings, TrackerSettings
from hoptime.sources.folders import materialize, resolve_work_dir
from hoptime.sources.inputs import read_input
from hoptime.sources.results import overwrite_table
from hoptime.streaming.requests import OutcomeMatcher, Predictor
from hoptime.streaming.runner import NUM_DELIVERIES, REPLAY_SETTINGS
from hoptime.warehouse.cleaned import CleanedHistory
from hoptime.warehouse.history import History

UPDATED_PREDICTIONS_SCHEMA = """
    request_id bigint NOT NULL, sample_count bigint NOT NULL, new_sample_count bigint NOT NULL,
    predicted_seconds double
"""


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "prediction_requests")


def predict_travel_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cleaning: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Predict the travel time for each request, with a p10-p90 range and the sample count."""
    predictions = prediction.predict(
        read_samples(spark, data_dir, cleaning), _requests(spark, data_dir)
    )
    return overwrite_table(
        predictions,
        f"{resolve_work_dir(spark, out_dir)}/answers",
        prediction.PREDICTIONS_SCHEMA,
    )


def prediction_statements(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Format each prediction as a sentence with route and stop names, weekday, hour and minutes."""
    predictions = prediction.predict(
        read_samples(spark, data_dir, cleaning), _requests(spark, data_dir)
    )
    routes, stops = (
        read_input(spark, data_dir, name) for name in ("bus_routes", "bus_stops")
    )
    return prediction.format_predictions(predictions, routes, stops)


def feed_to_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tracker: TrackerSettings = TrackerSettings(),
    cleaning: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Run the pipeline end to end: ingest the feed, append to the history, clean it and predict.

    `new_sample_count` is the number of a prediction's samples that came from the feed. A rerun
    with the same `out_dir` ingests only previously unprocessed polls.
    """
    out_dir = resolve_work_dir(spark, out_dir)
    history = History(spark, out_dir)
    collector, _ = run_concurrently(
        spark,
        lambda: run_collector(spark, data_dir, out_dir, tracker, deliveries=1),
        lambda: history.start_from(read_history(spark, data_dir)),
    )
    history.catch_up(collector.segments)

    cleaned_history = CleanedHistory(spark, out_dir, cleaning)
    cleaned_history.rebuild(history.read())

    is_from_feed = F.col("id") > history.last_imported_id()
    requests = _requests(spark, data_dir)
    samples = cleaned_history.clean()
    with small_tasks(samples):
        predictions = prediction.predict_with_new_sample_count(
            samples, requests, is_from_feed
        )
        return overwrite_table(
            predictions, f"{out_dir}/updated_answers", UPDATED_PREDICTIONS_SCHEMA
        )


def predict_with_fallback(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Predict with a fallback to coarser time grains for sparse buckets, and report the level used."""
    samples = read_samples(spark, data_dir, cleaning)
    return prediction.predict_with_fallback_levels(samples, _requests(spark, data_dir))


def predict_as_of(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Compute point-in-time predictions from the samples stored before the day of each request."""
    samples = read_samples(spark, data_dir, cleaning)
    return prediction.answer_as_of(samples, _requests(spark, data_dir))


def predict_multi_stop(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Predict travel time between any two stops on a route by summing the per-segment estimates."""
    samples = read_samples(spark, data_dir, cleaning)
    route_stops = read_input(spark, data_dir, "route_stops")
    return prediction.predict_multi_stop_rides(
        samples, _requests(spark, data_dir), route_stops
    )


def predict_fleet_arrivals(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Predict when each tracked vehicle will complete the segment it was last seen on.

    If no prediction is possible, `expected_at` is null and `reason` explains why.
    """
    saved_state = import_state(
        read_input(spark, data_dir, "vehicle_state"), ARRIVAL_ORDER
    )
    reports = get_valid_reports(read_input(spark, data_dir, "observations"))
    state = materialize(
        track_vehicles(reports, ARRIVAL_ORDER, state=saved_state).state()
    )
    route_stops = read_input(spark, data_dir, "route_stops")
    return prediction.estimate_arrivals(
        read_samples(spark, data_dir, cleaning), state, route_stops
    )


def prediction_evidence(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Return the five most recent samples supporting each prediction."""
    return prediction.get_supporting_trips(
        read_samples(spark, data_dir, cleaning), _requests(spark, data_dir)
    )


def unanswered_demand(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Count the requests per route that have few or no matching samples."""
    samples = read_samples(spark, data_dir, cleaning)
    return prediction.count_unanswered_requests(samples, _requests(spark, data_dir))


def stream_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cleaning: CleaningSettings = CleaningSettings(),
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Serve a stream of requests from precomputed statistics, deduplicating retries."""
    predictor = Predictor(
        spark, resolve_work_dir(spark, out_dir), cleaning, REPLAY_SETTINGS
    )
    predictor.learn(read_history(spark, data_dir))
    predictor.replay(data_dir, "prediction_requests", deliveries=deliveries)
    return predictor.answers.read().drop("mean_seconds")


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cleaning: CleaningSettings = CleaningSettings(),
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Join each streamed request to the first matching segment in the 30 minutes from `travel_at`."""
    matcher = OutcomeMatcher(
        spark,
        resolve_work_dir(spark, out_dir),
        settings=cleaning,
        pacing=REPLAY_SETTINGS,
    )
    matcher.replay(
        data_dir, "raw_segments", "prediction_requests", deliveries=deliveries
    )
    return matcher.read()
