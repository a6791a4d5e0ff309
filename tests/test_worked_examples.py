"""Boundary tests for reports, using small synthetic histories and hand-computed results."""

from datetime import date

import pytest

from hoptime.plans import health, prediction, statistics, validation
from tests.odd_city import document
from tests.support import at, collect_rows, make_segment, write_inputs

HOUR, DAY, WEEK = 3600, 86400, 7 * 86400
SPLIT_SECONDS = 7 * WEEK
MICROSECOND = 1e-6


def make_trips(durations, arrival=0, **overrides):
    return [make_segment(0, seconds, arrival, **overrides) for seconds in durations]


def make_route_pattern(stops, scheduled_seconds, direction="0"):
    return [
        {
            "route_id": "R",
            "direction_id": direction,
            "stop_sequence": 10 * index,
            "stop_id": stop,
        }
        | {"scheduled_seconds": seconds}
        for index, (stop, seconds) in enumerate(zip(stops, [*scheduled_seconds, None]))
    ]


def make_request(request_id, **overrides):
    stop_pair = {"route_id": "R", "from_stop_id": "A", "to_stop_id": "B"}
    return (
        {"request_id": request_id, "asked_at": at(0), "travel_at": at(0)}
        | stop_pair
        | overrides
    )


def make_polls(*responses):
    return [
        {"poll_id": poll_id, "collector_id": 1, "polled_at": at(seconds)}
        | {"http_status": status, "payload": body}
        for poll_id, (seconds, status, body) in enumerate(responses)
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on segments and other tables; return rounded rows without the default stop-pair key."""

    def run_job(job, *segment_groups, **tables):
        history = [
            segment | {"id": i} for i, segment in enumerate(sum(segment_groups, []))
        ]
        rows = collect_rows(
            job(spark, write_inputs(tmp_path, raw_segments=history, **tables))
        )
        trimmed_rows = (
            row[4:] if row[:4] == ("R", "0", "A", "B") else row for row in rows
        )
        return [
            tuple(round(v, 3) if isinstance(v, float) else v for v in row)
            for row in trimmed_rows
        ]

    return run_job


def test_split_timestamp_is_in_test_set_and_ranges_are_inclusive(run):
    history = (
        make_trips([100, 110, 150]),
        make_trips([100, 151], SPLIT_SECONDS),
        make_trips([60], SPLIT_SECONDS - MICROSECOND),
    )
    assert run(
        validation.backtest_by_time_bucket,
        *history,
        make_trips([50], SPLIT_SECONDS + HOUR)
    ) == [
        (0, 0, 2, 2, 25.5, -15.5, 0.5),
        (0, 1, 1, 0, None, None, None),
    ]


def test_rush_hours_exclude_end_boundary_and_weekends(run):
    durations = {
        11 * HOUR: 110,
        14 * HOUR - 1: 130,
        14 * HOUR: 90,
        5 * DAY + 11 * HOUR: 100,
    }
    history = [
        make_trips([100], offset) + make_trips([x], SPLIT_SECONDS + offset)
        for offset, x in durations.items()
    ]
    assert run(validation.backtest_busy_vs_quiet, *history) == [
        ("R", "busy", 2, 120, 100, 20, 20),
        ("R", "quiet", 2, 95, 100, 5, 5),
    ]


def test_walk_forward_uses_only_prior_weeks_and_weekly_drift_is_reported(run):
    history = (
        make_trips([100, 120]),
        make_trips([200], WEEK),
        make_trips([100], 3 * WEEK),
    )
    assert run(validation.backtest_walk_forward, *history) == [
        ("R", date(2025, 3, 3), 2, 0, None, None),
        ("R", date(2025, 3, 10), 1, 1, 90, -90),
        ("R", date(2025, 3, 24), 1, 1, 20, 20),
    ]
    assert run(validation.prediction_drift_weekly, *history) == [
        (0, 0, date(2025, 3, 3), 2, 110, None),
        (0, 0, date(2025, 3, 10), 3, 120, 10),
        (0, 0, date(2025, 3, 24), 4, 110, -10),
    ]


def test_prediction_rules_differ_in_outlier_sensitivity(run):
    history = (
        make_trips([100, 110, 120, 870]),
        make_trips([10], HOUR),
        make_trips([100], SPLIT_SECONDS),
    )
    assert run(
        validation.prediction_rule_comparison, *history, make_trips([10], HOUR)
    ) == [
        ("R", "bucket_mean", 1, 200, 200),
        ("R", "bucket_median", 1, 15, 15),
        ("R", "clean_mean", 1, 10, 10),
        ("R", "pair_median", 1, 5, 5),
    ]


def test_sample_count_bins_start_at_powers_of_two(run):
    history = [
        make_trips([100] * n, n * HOUR) + make_trips([50 * n], SPLIT_SECONDS + n * HOUR)
        for n in (1, 2, 3, 4)
    ]
    expected = [(1, 1, 1, 0), (2, 2, 0.167, 0.5), (4, 1, 0.5, 0)]
    assert run(validation.accuracy_by_sample_count, *history) == expected


def test_schedule_ties_are_not_wins_and_loop_routes_use_first_occurrence(run):
    history = (make_trips([100]), make_trips([110, 90], SPLIT_SECONDS))
    stops = make_route_pattern("ABAB", [120, 60, 999])
    assert run(validation.history_vs_schedule, *history, route_stops=stops) == [
        ("R", 2, 10, 20, 1)
    ]


def test_schedule_deviations_include_single_sample_groups(run):
    history = make_trips([120, 130]), make_trips([90], 5 * DAY)
    assert run(
        validation.timetable_gaps, *history, route_stops=make_route_pattern("AB", [120])
    ) == [
        ("weekday", 0, 2, 120, 125, 5, 0.5),
        ("weekend", 0, 1, 120, 90, -30, 0),
    ]


def test_falls_back_to_next_level_below_five_samples(run):
    test_trips = [
        make_trips([80], SPLIT_SECONDS + offset) for offset in (0, DAY, 5 * DAY, HOUR)
    ]
    test_trips.append(make_trips([80], SPLIT_SECONDS, to_stop_id="C"))
    train_trips = make_trips([100] * 5) + make_trips([40] * 4, DAY)
    assert run(validation.backtest_fallback_levels, train_trips, *test_trips) == [
        ("bucket", 1, 20, 20, 0.25),
        ("day_type_hour", 1, 20, 20, 0.25),
        ("hour", 1, 20, 20, 0.25),
        ("none", 1, None, None, None),
        ("pair", 1, 20, 20, 0.25),
    ]


def test_hourly_consistency_ignores_buckets_below_five_samples(run):
    history = (
        make_trips([90, 100, 100, 100, 110]),
        make_trips([200] * 5, HOUR),
        make_trips([900] * 4, DAY),
    )
    assert run(validation.consistency_across_hours, *history) == [(2, 10, 2, 50, True)]


def test_split_half_consistency_requires_two_samples_per_half(run):
    history = (
        make_trips([90, 110]),
        make_trips([150, 150], WEEK),
        make_trips([9, 99], HOUR),
    )
    actual = run(
        validation.consistency_split_half, *history, make_trips([50, 50], WEEK + HOUR)
    )
    assert actual == [("R", 1, 50, 50, 0.4)]


def test_shift_requires_25_percent_change_and_ten_samples_per_side(run):
    durations_after = {"B": [125] * 10, "C": [124] * 10, "D": [200] * 9}
    history = [
        make_trips([100] * 10, to_stop_id=stop)
        + make_trips(durations, WEEK, to_stop_id=stop)
        for stop, durations in durations_after.items()
    ]
    assert run(validation.travel_time_shifts, *history) == [
        (date(2025, 3, 10), 10, 10, 100, 125)
    ]


def test_empty_bucket_is_imputed_from_additive_effects_and_clamped(run):
    history = make_trips([1000]), make_trips([1500], HOUR), make_trips([1400], DAY)
    actual = run(statistics.fill_empty_buckets, *history)
    assert [row[:3] for row in actual] == [
        (0, 0, 1000),
        (0, 1, 1500),
        (1, 0, 1400),
        (1, 1, None),
    ]
    assert (actual[1][3], actual[3][3]) == (1500, 1800)


def test_poll_is_counted_in_first_matching_category(run):
    valid_payload = document({"VehicleActivity": [0]})
    failed_responses = (0, None, None), (1, 400, valid_payload), (2, 399, "")
    polls = make_polls(
        *failed_responses, (HOUR - MICROSECOND, 200, "{}"), (HOUR, 200, valid_payload)
    )
    assert run(health.poll_outcomes_hourly, feed_polls=polls) == [
        (1, at(0), 4, 1, 1, 1, 1, 0),
        (1, at(HOUR), 1, 0, 0, 0, 0, 1),
    ]


def test_outage_must_exceed_five_minutes_and_excludes_boundary_failures(run):
    ok_responses = [(seconds, 200, "{}") for seconds in (0, 300, 600.5)]
    polls = make_polls(
        *ok_responses, *((seconds, 500, "") for seconds in (300, 400, 600.5, 9000))
    )
    assert run(health.collector_outages, feed_polls=polls) == [
        (1, at(300), at(600.5), 300, 1)
    ]


def test_route_is_stale_after_exactly_one_day(run):
    history = (
        make_trips([1], DAY),
        make_trips([60], 0, route_id="S"),
        make_trips([60], 0.5, route_id="T"),
    )
    assert run(health.route_freshness, *history, bus_routes=[{"route_id": "U"}]) == [
        ("R", at(DAY), 0, 1, False),
        ("S", at(0), DAY, 0, True),
        ("T", at(0.5), DAY - 1, 1, False),
        ("U", None, None, 0, True),
    ]


def test_hourly_flow_includes_empty_hours_and_prior_week_count(run):
    history = (
        make_trips([60]),
        make_trips([60], HOUR - MICROSECOND, vehicle_ref=""),
        make_trips([60], WEEK),
    )
    actual = run(health.segment_flow_hourly, *history)
    assert len(actual) == 169 and actual[0] == (at(0), 2, 1, 1, None)
    assert actual[-2:] == [(at(WEEK - HOUR), 0, 0, 0, None), (at(WEEK), 1, 1, 1, 2)]


def test_flow_gaps_must_exceed_threshold(run):
    history = [
        make_trips([60], offset)
        for offset in (0, HOUR, HOUR + DAY, HOUR + 2 * DAY + 0.5)
    ]
    assert run(health.segment_flow_gaps, *history) == [
        ("city", "", at(HOUR), at(HOUR + DAY), DAY),
        ("city", "", at(HOUR + DAY), at(HOUR + 2 * DAY + 0.5), DAY),
        ("route", "R", at(HOUR + DAY), at(HOUR + 2 * DAY + 0.5), DAY),
    ]


def test_storage_lags_are_truncated_toward_zero(run):
    overrides = {"recorded_at_utc": at(DAY).isoformat()}
    history = [
        make_trips([60], DAY - lag, **overrides) for lag in (-1, -0.9, 3600.9, 3601)
    ]
    actual = run(health.storage_lag_daily, *history)
    assert actual == [(date(2025, 3, 4), 4, 1, 1, 1800, 3601, 3601)]


def test_as_of_prediction_uses_only_data_stored_before_midnight(run):
    storage_times = {60: DAY - MICROSECOND, 80: DAY}
    request_times = (DAY - MICROSECOND, 2 * DAY - MICROSECOND, 2 * DAY)
    history = [
        make_trips([x], recorded_at_utc=at(offset).isoformat())
        for x, offset in storage_times.items()
    ]
    request_records = [
        make_request(n, asked_at=at(offset)) for n, offset in enumerate(request_times)
    ]
    actual = run(
        prediction.predict_as_of, *history, prediction_requests=request_records
    )
    assert actual == [(0, 0, None), (1, 1, 60), (2, 2, 70)]


def test_multi_stop_prediction_uses_fewest_segments_and_propagates_nulls(run):
    history = (
        make_trips([60]),
        make_trips([500], HOUR),
        make_trips([30], DAY, from_stop_id="B", to_stop_id="C"),
    )
    stops = make_route_pattern("ABCD", [1, 1, 1]) + make_route_pattern(
        "AC", [1], direction="1"
    )
    rides = [("C", "0"), ("C", None), ("D", None), ("A", None)]
    request_records = [
        make_request(n, to_stop_id=stop, direction_id=direction)
        for n, (stop, direction) in enumerate(rides)
    ]
    tables = {"prediction_requests": request_records, "route_stops": stops}
    actual = run(prediction.predict_multi_stop, *history, **tables)
    assert actual == [(0, "0", 2, 0, 90), (1, "1", 1, 1, None), (2, "0", 3, 1, None)]


def test_fleet_predictions_use_arrival_hour_or_report_failure_reason(run):
    start_time = at(HOUR - 10).isoformat()
    positions = [
        ("A", start_time),
        (None, start_time),
        ("Z", start_time),
        ("C", start_time),
        ("B", start_time),
        ("A", "?"),
    ]
    state_records = [
        {"vehicle_ref": str(vehicle), "route_id": "R", "direction_id": "0"}
        | {"current_stop_id": stop, "current_stop_first_seen_utc": first_seen}
        for vehicle, (stop, first_seen) in enumerate(positions)
    ]
    history = (make_trips([60]), make_trips([100], HOUR))
    tables = {"route_stops": make_route_pattern("ABC", [1, 1])}
    actual = run(
        prediction.predict_fleet_arrivals,
        *history,
        vehicle_state=state_records,
        **tables
    )
    assert [row[-2:] for row in actual] == [
        (at(HOUR + 90), None),
        (None, "no_stop"),
        (None, "off_pattern"),
        (None, "end_of_line"),
        (None, "no_history"),
        (None, "no_start_time"),
    ]
