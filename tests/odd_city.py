"""Synthetic data for a small city, with many ties, boundary values and malformed rows.

All ids, documents and corrupted strings here are invented for the tests.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from tests.support import at

WEEK_SECONDS = 7 * 86400

STOPS = ["A", "B", "C", "D", "a", "É", "𝔸", ""]
ROUTES = ["R1", "R1", "R1", "R2", "r1", "R1 ", "", None]
DIRECTIONS = ["0", "0", "0", "1", "", None]

INVALID_TIMESTAMPS = [
    "",
    "unknown",
    "2025-03-04",
    "2025-03-04T10:00:00",
    "2025-03-04 10:00:00Z",
    "2025-02-30T10:00:00Z",
    "2025-03-04T24:00:00Z",
    "2025-03-04T10:00:60Z",
    "2025-03-04T10:00:00.1234567Z",
    "2025-03-04T10:00:00Z\n",
    " 2025-03-04T10:00:00Z",
    "0000-01-01T00:00:00Z",
]

# Time gaps at and around the session, outage, stall and idle thresholds.
GAP_SECONDS = [
    0,
    9.999999,
    10,
    300,
    300.000001,
    600,
    600.000001,
    1800,
    1801,
    3600,
    3600.000001,
    WEEK_SECONDS,
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate records for every input table, keyed by table name."""
    rng = random.Random(seed)
    history = _generate_history(rng)
    return {
        "raw_segments": history,
        "prediction_requests": _requests(rng, history),
        "observations": _generate_observations(rng),
        "feed_polls": _generate_polls(rng),
        "vehicle_state": _make_saved_state(),
        "bus_routes": [
            {"route_id": route, "published_name": name}
            for route, name in [
                ("R1", "One %s"),
                ("R2", ""),
                ("R9", None),
                ("", "Nameless"),
            ]
        ],
        "bus_stops": [
            {"stop_id": stop, "stop_name": name}
            for stop, name in [
                ("A", 'Äst, "Old" '),
                ("B", None),
                ("C", ""),
                ("", "Nowhere"),
            ]
        ],
        "route_stops": _generate_patterns(rng),
    }


def _format_timestamp(rng: random.Random, timestamp: datetime) -> str:
    if rng.random() < 0.03:
        return rng.choice(INVALID_TIMESTAMPS)
    zone = timezone(timedelta(minutes=rng.choice([0, 0, 0, -300, 345])))
    text = timestamp.astimezone(zone).isoformat()
    return text.replace("+00:00", "Z") if rng.random() < 0.2 else text


def _generate_history(rng: random.Random) -> list[dict]:
    rows = []
    start_offsets = [
        0,
        86400 + 12 * 3600,
        86400 + 21 * 3600,
        6 * 86400 + 6.9 * 3600,
        WEEK_SECONDS - 200,
    ]
    for _ in range(420):
        week = rng.randrange(10)
        offset_seconds = (
            week * WEEK_SECONDS
            + rng.choice(start_offsets)
            + rng.choice([0, 0, 0.5, 60, 900])
        )
        trip_fields = {
            "route_id": rng.choice(ROUTES),
            "direction_id": rng.choice(DIRECTIONS),
            "vehicle_ref": rng.choice(["V1", "V2", "V3", "", None]),
            "trip_id": rng.choice(["T1", "T2", "", None]),
        }
        stops = rng.choice(["ABCDA", "ABCDA", "ABAB", "DCBA", rng.choices(STOPS, k=4)])
        for from_stop, to_stop in zip(stops, stops[1:]):
            slowdown_factor = 2 if week > 5 and from_stop == "B" else 1
            typical_seconds = (
                rng.choice([60, 60, rng.randint(50, 75)]) * slowdown_factor
            )
            seconds = rng.choice(
                [0, 9, 10, 170, 400, 900, 1800, 1801, 3600, *[typical_seconds] * 50]
            )
            recorded_offset = (
                offset_seconds
                + seconds
                + rng.choice([20, 20, -0.5, -2, 3600, 3601, 3 * 86400, WEEK_SECONDS])
            )
            row = trip_fields | {
                "from_stop_id": from_stop,
                "to_stop_id": to_stop,
                "depart_time_utc": _format_timestamp(rng, at(offset_seconds)),
                "arrive_time_utc": _format_timestamp(rng, at(offset_seconds + seconds)),
                "travel_time_seconds": rng.choice(
                    [None, -5, 61, 2**31 - 1, *[seconds] * 60]
                ),
                "recorded_at_utc": _format_timestamp(rng, at(recorded_offset)),
            }
            rows += [row] * rng.choice([1] * 15 + [2, 3])
            offset_seconds += seconds

    # Self-loop segments with equal departure and arrival times, so each could match as its own predecessor.
    timestamp = at(4000).isoformat()
    self_loop = dict.fromkeys(
        ["depart_time_utc", "arrive_time_utc", "recorded_at_utc"], timestamp
    ) | {
        "route_id": "R1",
        "direction_id": None,
        "vehicle_ref": "V9",
        "from_stop_id": "A",
        "to_stop_id": "A",
    }
    rows += [self_loop | {"travel_time_seconds": seconds} for seconds in (20, 45, 200)]
    ids = rng.sample(range(-500, 50_000), len(rows))
    return [row | {"id": row_id} for row, row_id in zip(rows, ids)]


def _requests(rng: random.Random, history: list[dict]) -> list[dict]:
    valid_arrivals = [
        row for row in history if row["arrive_time_utc"] not in INVALID_TIMESTAMPS
    ]
    rows = []
    for request_id, segment in enumerate(rng.sample(valid_arrivals, 400)):
        lead_time = timedelta(
            seconds=rng.choice([0, -0.000001, 30, 1799.999999, 1800, 86400, 9000])
        )
        row = {
            "request_id": request_id,
            "asked_at": at(rng.randrange(70) * 86400 + rng.choice([0, 5000])),
            "route_id": segment["route_id"],
            "direction_id": rng.choice([segment["direction_id"], None]),
            "from_stop_id": rng.choice([None, *[segment["from_stop_id"]] * 20]),
            "to_stop_id": rng.choice([*"ACDZ", *[segment["to_stop_id"]] * 8]),
            "travel_at": datetime.fromisoformat(segment["arrive_time_utc"]) - lead_time,
        }
        if rng.random() < 0.04:
            row["travel_at"] = None
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_observations(rng: random.Random) -> list[dict]:
    rows = []
    for vehicle in ["V1", "V2", "V3", "V4", "V5", "v1", "V1 ", "", None]:
        offset_seconds, stop = 0.0, "A"
        for _ in range(150):
            lag_seconds = rng.choice(
                [5] * 12
                + [0, 0.5, -0.5, -90, 35, 600, 600.000001, 7200, -2 * WEEK_SECONDS]
            )
            rows.append(
                {
                    "polled_at": at(offset_seconds),
                    "vehicle_ref": vehicle,
                    "route_id": rng.choice(ROUTES),
                    "direction_id": rng.choice(DIRECTIONS),
                    "trip_id": rng.choice(["T1", "T2", "", None]),
                    "next_stop_id": rng.choice([None, *[stop] * 30]),
                    "recorded_at": rng.choice(
                        [
                            None,
                            at(-2e9 - 0.25),
                            *[at(offset_seconds - lag_seconds)] * 60,
                        ]
                    ),
                }
            )
            offset_seconds += rng.choice(GAP_SECONDS + [30] * 30)
            if vehicle != "V5" and rng.random() < 0.35:
                stop = rng.choice(STOPS)
    ids = rng.sample(range(-50, 10_000), len(rows))
    rows = [row | {"obs_id": obs_id} for row, obs_id in zip(rows, ids)]
    return rows + rng.choices(rows, k=120)


def _make_saved_state() -> list[dict]:
    recent_timestamp = at(-100).isoformat()
    states = [
        ("V1", "D", recent_timestamp),
        ("V2", "A", recent_timestamp),
        ("V3", "", recent_timestamp),
        ("V4", "D", "unknown"),
        ("V5", "A", None),
        ("gone", None, recent_timestamp),
        ("", "A", recent_timestamp),
    ]
    return [
        {
            "vehicle_ref": vehicle,
            "route_id": "R0",
            "current_stop_id": stop,
            "current_stop_first_seen_utc": first_seen,
        }
        for vehicle, stop, first_seen in states
    ]


def _fuzz_value(rng: random.Random, value: object) -> object:
    valid_forms = [
        {"value": value},
        {"ref": value},
        {"lang": "en", "value": value},
        *[value] * 9,
    ]
    edge_cases = [
        None,
        "",
        0,
        0.0,
        False,
        True,
        7,
        2.5,
        3.0,
        "0",
        "[]",
        [],
        {},
        [value],
        {"value": 0},
    ]
    edge_cases += [{"a": 1, "b": 2}, {"value": None}, {"value": {"value": value}}]
    return rng.choice(edge_cases if rng.random() < 0.1 else valid_forms)


def _generate_activity(
    rng: random.Random, vehicle: str, offset_seconds: float
) -> object:
    def fuzz_object(fields: dict) -> object:
        return rng.choice([None, "", 0, [], {}, "text", 4, [fields], *[fields] * 150])

    journey = {
        "VehicleRef": _fuzz_value(rng, vehicle),
        "LineRef": _fuzz_value(rng, rng.choice(["R1", "QVT_K7"])),
        "PublishedLineName": _fuzz_value(rng, ["Ünø"]),
        "DirectionRef": _fuzz_value(rng, rng.choice(["0", 0, "1"])),
        "FramedVehicleJourneyRef": fuzz_object(
            {"DatedVehicleJourneyRef": _fuzz_value(rng, "T1")}
        ),
        "MonitoredCall": fuzz_object(
            {"StopPointRef": _fuzz_value(rng, "ABCD"[int(offset_seconds // 70) % 4])}
        ),
    }
    recorded_at = _format_timestamp(
        rng, at(offset_seconds - rng.choice([3, 3, 3.25, 200]))
    )
    recorded_at = rng.choice([None, 17, {"value": recorded_at}, *[recorded_at] * 60])
    return fuzz_object(
        {"RecordedAtTime": recorded_at, "MonitoredVehicleJourney": fuzz_object(journey)}
    )


def document(delivery: object) -> str:
    """Wrap a vehicle monitoring delivery in a SIRI JSON document."""
    return json.dumps(
        {"Siri": {"ServiceDelivery": {"VehicleMonitoringDelivery": delivery}}}
    )


def _generate_polls(rng: random.Random) -> list[dict]:
    rows = []
    for collector_id, vehicles in enumerate([["V1", "V2", "V2"], ["V3", "V4", "V6"]]):
        offset_seconds = 0.0
        for _ in range(130):
            delivery = {
                "VehicleActivity": [
                    _generate_activity(rng, vehicle, offset_seconds)
                    for vehicle in vehicles
                ]
            }
            valid = document(rng.choice([delivery, [delivery], [delivery, delivery]]))
            malformed = [
                None,
                "",
                "<html>",
                "null",
                "[]",
                valid[:-9],
                f"{valid} x",
                f"{valid}\n{valid}",
            ]
            unusable_deliveries = [
                [],
                None,
                [7, delivery],
                [[delivery]],
                {"VehicleActivity": {"a": {}}},
            ]
            rows.append(
                {
                    "collector_id": collector_id,
                    "polled_at": at(offset_seconds),
                    "http_status": rng.choice([None, 399, 400, 503, *[200] * 20]),
                    "payload": rng.choice(
                        [*malformed, *map(document, unusable_deliveries), *[valid] * 60]
                    ),
                }
            )
            offset_seconds += rng.choice(GAP_SECONDS + [0, 0.000001] + [30] * 30)
    ids = rng.sample(range(-9, 2**62), len(rows))
    return [row | {"poll_id": poll_id} for row, poll_id in zip(rows, ids)]


def _generate_patterns(rng: random.Random) -> list[dict]:
    patterns = [
        ("R1", "0", "ABCDABC"),
        ("R1", "1", "DCBAC"),
        ("R2", "0", "A"),
        ("", "", "ABD"),
    ]
    return [
        {
            "route_id": route,
            "direction_id": direction,
            "stop_sequence": index * 3 - 4,
            "stop_id": stop,
            "scheduled_seconds": None if index == 1 else rng.choice([60, 90]),
        }
        for route, direction, stops in patterns
        for index, stop in enumerate(stops)
    ]
