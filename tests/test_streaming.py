"""Streaming tests for varying batch boundaries, crashes and redeliveries."""

import os
import time

import pytest
from hoptime.settings import StreamSettings, TrackerSettings
from hoptime.sources.inbox import Inbox
from hoptime.streaming.reports import ActiveVehicles, FirstReports, VehicleSessions
from hoptime.streaming.requests import OutcomeMatcher, Predictor
from hoptime.streaming.segments import SegmentDetector
from tests import odd_city
from tests.support import at, make_input_df, report, collect_rows, make_segment

RUN_ONCE_SETTINGS = StreamSettings(poll_seconds=None)

REQUEST = {
    "request_id": 1,
    "asked_at": at(0),
    "route_id": "R",
    "from_stop_id": "A",
    "to_stop_id": "B",
    "travel_at": at(3000),
}


def deliver(job, **tables):
    """Write records to each of the job's inputs and process them as one micro-batch."""
    streams = []
    for table, records in tables.items():
        inbox = Inbox(job.spark, f"{job.out_dir}/in/{table}", table)
        make_input_df(job.spark, table, records).write.parquet(
            inbox.folder.path, mode="append"
        )
        streams.append(inbox.stream())
    job.start(*streams).awaitTermination()


def land_poll_files(spark, output_dir, num_files):
    """Write the synthetic polls to files with mtimes one second apart, yielding each row count."""
    polls = sorted(
        odd_city.generate_tables()["feed_polls"],
        key=lambda p: (p["polled_at"], p["poll_id"]),
    )
    for i in range(num_files):
        chunk = polls[i * len(polls) // num_files : (i + 1) * len(polls) // num_files]
        make_input_df(spark, "feed_polls", chunk).coalesce(1).write.parquet(
            f"{output_dir}/{i}"
        )
        for path in (output_dir / str(i)).iterdir():
            os.utime(path, (1e9 + i,) * 2)
        yield len(chunk)


def test_running_stream_processes_each_delivery(spark, tmp_path):
    detector = SegmentDetector(spark, tmp_path, pacing=StreamSettings(poll_seconds=1))
    inbox = Inbox(spark, tmp_path / "inbox", "observations")
    query = detector.start(inbox.stream())
    try:
        for i, stop in enumerate("ABC"):
            inbox.land(
                make_input_df(spark, "observations", [report(i, stop, 40 * i)]),
                "obs_id",
            )
            while len(detector.fleet.state.loads()) <= i:
                query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(detector.segments.read(), "obs_id", "travel_time_seconds") == [
        (1, 40),
        (2, 40),
    ]


def test_redelivered_observations_are_deduplicated(spark, tmp_path):
    first_batch = [report(1, "A", 30), report(2, "B", 60), report(3, "C", 90)]
    job_classes = (SegmentDetector, FirstReports, ActiveVehicles, VehicleSessions)
    jobs = [
        job_cls(spark, tmp_path / job_cls.__name__, pacing=RUN_ONCE_SETTINGS)
        for job_cls in job_classes
    ]
    for job in jobs:
        deliver(job, observations=first_batch)
        deliver(job, observations=[*first_batch, report(4, "A", 120)])
    detector, deduplicator, counter, sessionizer = jobs
    assert collect_rows(detector.segments.read(), "obs_id") == [(2,), (3,), (4,)]
    assert collect_rows(deduplicator.table.read(), "obs_id") == [(1,), (2,), (3,), (4,)]
    assert collect_rows(counter.read()) == [
        ("R", at(start), 4, 1) for start in (-600, -300, 0)
    ]
    assert collect_rows(sessionizer.read()) == [("V", at(30), at(120), 4, 3)]


def test_new_observation_is_processed_regardless_of_lateness(spark, tmp_path):
    first = report(1, "A", 30)
    late = report(16, "C", 1000)
    third = report(31, "B", 930)
    job_classes = (SegmentDetector, FirstReports, VehicleSessions)
    jobs = [
        job_cls(spark, tmp_path / job_cls.__name__, pacing=RUN_ONCE_SETTINGS)
        for job_cls in job_classes
    ]
    for job in jobs:
        deliver(job, observations=[first, third])
        deliver(job, observations=[late, first])
    detector, deduplicator, sessionizer = jobs
    assert collect_rows(detector.segments.read(), "obs_id", "travel_time_seconds") == [
        (16, 70),
        (31, 900),
    ]
    assert collect_rows(deduplicator.table.read(), "obs_id") == [(1,), (16,), (31,)]
    assert collect_rows(sessionizer.read()) == [("V", at(30), at(930), 3, 3)]


def test_session_spans_periods(spark, tmp_path):
    sessionizer = VehicleSessions(spark, tmp_path, pacing=RUN_ONCE_SETTINGS)
    deliver(sessionizer, observations=[report(130, "A", 0), report(151, "A", 0)])
    deliver(sessionizer, observations=[report(110, "A", 0), report(110, "A", 0)])
    expected = [("V", at(3300), at(3900), 2, 1), ("V", at(4530), at(4530), 1, 1)]
    assert collect_rows(sessionizer.read()) == expected


def test_window_counts_span_periods(spark, tmp_path):
    counter = ActiveVehicles(spark, tmp_path, pacing=RUN_ONCE_SETTINGS)
    deliver(counter, observations=[report(1, "A", 3600, vehicle_ref="ahead")])
    deliver(counter, observations=[report(2, "A", 3599)])
    counts = collect_rows(counter.read(), "window_start", "vehicle_count")
    assert counts == [(at(2700), 1), (at(3000), 2), (at(3300), 2), (at(3600), 1)]


def test_rejects_period_change_for_existing_tables(spark, tmp_path):
    deliver(ActiveVehicles(spark, tmp_path, pacing=RUN_ONCE_SETTINGS), observations=[])
    daily_counter = ActiveVehicles(
        spark, tmp_path, pacing=StreamSettings(None, period_hours=24)
    )
    with pytest.raises(ValueError, match="period_hours=1"):
        deliver(daily_counter, observations=[])


def test_idle_vehicles_are_evicted_from_state(spark, tmp_path):
    detector = SegmentDetector(
        spark, tmp_path, TrackerSettings(idle_seconds=300), RUN_ONCE_SETTINGS
    )
    deliver(
        detector,
        observations=[report(0, "A", 0, vehicle_ref="idle"), report(1, "A", 30)],
    )
    deliver(detector, observations=[report(11, "A", 330, vehicle_ref="new")])
    assert collect_rows(detector.fleet.state.read(), "vehicle_ref") == [
        ("V",),
        ("new",),
    ]


def test_retried_request_is_deduplicated_across_batches(spark, tmp_path):
    predictor = Predictor(spark, tmp_path, pacing=RUN_ONCE_SETTINGS)
    predictor.learn(make_input_df(spark, "raw_segments", [make_segment(1, 60)]))
    deliver(predictor, prediction_requests=[REQUEST])
    predictor.learn(
        make_input_df(spark, "raw_segments", [make_segment(1, 60), make_segment(2, 80)])
    )
    deliver(predictor, prediction_requests=[REQUEST, REQUEST | {"request_id": 2}])
    assert collect_rows(
        predictor.answers.read(), "request_id", "predicted_seconds"
    ) == [(1, 60), (2, 70)]


def test_late_segment_with_earlier_event_time_replaces_outcome(spark, tmp_path):
    matcher = OutcomeMatcher(spark, tmp_path, pacing=RUN_ONCE_SETTINGS)
    deliver(
        matcher,
        raw_segments=[make_segment(1, 60, arrival=4000)],
        prediction_requests=[],
    )
    deliver(matcher, raw_segments=[], prediction_requests=[REQUEST])
    assert collect_rows(matcher.read()) == [(1, 1, at(4000), 60)]
    deliver(
        matcher,
        raw_segments=[make_segment(2, 70, arrival=3000)],
        prediction_requests=[],
    )
    deliver(
        matcher,
        raw_segments=[make_segment(3, 80, arrival=3900)],
        prediction_requests=[],
    )
    assert collect_rows(matcher.read()) == [(1, 2, at(3000), 70)]
