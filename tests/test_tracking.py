import random
from itertools import groupby, pairwise

import pytest

from hoptime.operators import reports
from hoptime.operators.tracking import ARRIVAL_ORDER, import_state, track_vehicles
from hoptime.settings import TrackerSettings
from tests.support import at, make_input_df, report, collect_rows

HOP = ("vehicle_ref", "from_stop_id", "to_stop_id", "travel_time_seconds")

# Maps each vehicle to its reports (stop@seconds, in arrival order) and the expected segments.
CASES = {
    "plain": ("A@0 B@120", [("A", "B", 120)]),
    "timed from the first sighting": ("A@0 A@60 B@150", [("A", "B", 150)]),
    "too short, but moves on": ("A@0 B@9 C@109", [("B", "C", 100)]),
    "shortest": ("A@0 B@10", [("A", "B", 10)]),
    "longest": ("A@0 B@3600.9", [("A", "B", 3600)]),
    "too long, but moves on": ("A@0 B@3601 C@3701", [("B", "C", 100)]),
    "clock goes back": ("A@100 B@40 C@100", [("B", "C", 60)]),
    "fraction cut off": ("A@0.9 B@11.1", [("A", "B", 10)]),
    "fraction falls short": ("A@0.5 B@10.4", []),
    "never moves": ("A@0", []),
    "returns": ("A@0 B@60 A@120", [("A", "B", 60), ("B", "A", 60)]),
    "remembered however long": ("A@0 A@4000 B@4060", []),
}


def run_tracker(spark, records, state=None, **settings):
    observations_df = reports.get_valid_reports(
        make_input_df(spark, "observations", records)
    )
    return track_vehicles(
        observations_df, ARRIVAL_ORDER, TrackerSettings(**settings), state
    )


def test_segments_match_hand_computed_cases(spark):
    records = []
    for vehicle, (observations, _) in CASES.items():
        for stop, seconds in (
            observation.split("@") for observation in observations.split()
        ):
            records.append(
                report(len(records), stop, float(seconds), vehicle_ref=vehicle)
            )
    expected = sorted(
        (vehicle, *segment)
        for vehicle, (_, segments) in CASES.items()
        for segment in segments
    )
    assert collect_rows(run_tracker(spark, records).segments(), *HOP) == expected


def test_segment_is_attributed_to_departure_route(spark):
    records = [
        report(1, "A", 0, route_id="first"),
        report(2, "A", 60, route_id="left on", direction_id=None),
        report(3, "B", 150, route_id="arrived on", direction_id="1"),
    ]
    segments_df = run_tracker(spark, records).segments()
    assert collect_rows(segments_df, "route_id", "direction_id") == [("left on", "1")]


def test_saved_state_acts_as_the_first_report(spark):
    saved_positions = {
        "under way": ("A", at(-50).isoformat()),
        "no stop": ("", at(-50).isoformat()),
        "no time": ("A", "unknown"),
    }
    state_records = [
        {
            "vehicle_ref": vehicle,
            "current_stop_id": stop,
            "current_stop_first_seen_utc": first_seen,
        }
        for vehicle, (stop, first_seen) in saved_positions.items()
    ]
    records = [
        report(3 * index + step, stop, 100 * step, vehicle_ref=vehicle)
        for index, vehicle in enumerate(saved_positions)
        for step, stop in enumerate("ABC")
    ]
    state_df = import_state(
        make_input_df(spark, "vehicle_state", state_records), ARRIVAL_ORDER
    )
    assert collect_rows(run_tracker(spark, records, state_df).segments(), *HOP) == [
        ("no stop", "A", "B", 100),
        ("no stop", "B", "C", 100),
        ("no time", "B", "C", 100),
        ("under way", "A", "B", 150),
        ("under way", "B", "C", 100),
    ]


def test_vehicle_state_resets_after_idle_timeout(spark):
    records = [report(0, "A", 0), report(200, "A", 6000), report(202, "B", 6060)]
    assert collect_rows(run_tracker(spark, records).segments()) == []
    tracks_with_timeout = run_tracker(spark, records, idle_seconds=3600)
    assert collect_rows(tracks_with_timeout.segments(), *HOP) == [("V", "A", "B", 60)]


@pytest.mark.parametrize("slice_seconds", [1, 70, 400, 10**9])
def test_stop_runs_are_independent_of_slice_size(spark, slice_seconds):
    rng, stop, records = random.Random(3), "A", []
    for obs_id in range(1500):
        if rng.random() < (0.5 if obs_id % 300 < 200 else 0.02):
            stop = rng.choice("ABC")
        records.append(
            report(obs_id, stop, 30 * obs_id - rng.randrange(60), trip_id=str(obs_id))
        )
    runs = [
        list(run) for _, run in groupby(records, key=lambda row: row["next_stop_id"])
    ]
    expected_segments = [
        (next_run[0]["obs_id"], prev_run[-1]["trip_id"], prev_run[0]["recorded_at"])
        for prev_run, next_run in pairwise(runs)
        if 10
        <= (next_run[0]["recorded_at"] - prev_run[0]["recorded_at"]).total_seconds()
        <= 3600
    ]

    tracks = run_tracker(spark, records, slice_seconds=slice_seconds)
    runs_df = reports.find_stop_runs(
        make_input_df(spark, "observations", records), slice_seconds
    )

    assert (
        collect_rows(tracks.segments(), "obs_id", "trip_id", "depart_time_utc")
        == expected_segments
    )
    assert collect_rows(tracks.state(), "trip_id", "first_seen") == [
        ("1499", runs[-1][0]["recorded_at"])
    ]
    assert collect_rows(runs_df, "obs_id", "observation_count") == [
        (r[0]["obs_id"], len(r)) for r in runs
    ]
