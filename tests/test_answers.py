"""Test predictions and stop order inference against hand-computed examples."""

import random
from itertools import pairwise

from hoptime.plans import cleaning, prediction, statistics
from tests.odd_city import WEEK_SECONDS
from tests.support import at, collect_rows, make_segment, write_inputs

TUESDAY_17H = 86400 + 17 * 3600


def make_request(request_id, seconds=TUESDAY_17H, **overrides):
    stop_pair = {
        "route_id": "R",
        "direction_id": "0",
        "from_stop_id": "A",
        "to_stop_id": "B",
    }
    return (
        stop_pair
        | {"request_id": request_id, "asked_at": at(0), "travel_at": at(seconds)}
        | overrides
    )


def test_prediction_statement_uses_display_names_and_rounds_half_up(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        raw_segments=[
            make_segment(1, 160, TUESDAY_17H),
            make_segment(2, 170, TUESDAY_17H + WEEK_SECONDS),
        ],
        prediction_requests=[make_request(1), make_request(2, seconds=0)],
        bus_routes=[{"route_id": "R", "published_name": "K5"}],
        bus_stops=[
            {"stop_id": "A", "stop_name": "Quay"},
            {"stop_id": "B", "stop_name": ""},
        ],
    )
    assert collect_rows(prediction.prediction_statements(spark, input_dir)) == [
        (1, 2, "K5, Quay → B, Tuesday at 5 PM usually takes ~2.8 minutes")
    ]


def test_null_direction_matches_all_directions_but_empty_direction_does_not(
    spark, tmp_path
):
    samples = [(60, "0"), (100, "1"), (200, None)]
    input_dir = write_inputs(
        tmp_path,
        raw_segments=[
            make_segment(x, x, TUESDAY_17H, direction_id=direction)
            for x, direction in samples
        ],
        prediction_requests=[
            make_request(1),
            make_request(2, direction_id=None),
            make_request(3, direction_id=""),
            make_request(4, route_id=None),
        ],
    )
    assert collect_rows(prediction.predict_travel_time(spark, input_dir)) == [
        (1, 1, 60, 60, 60, 60),
        (2, 3, 100, 120, 60, 200),
        (3, 1, 200, 200, 200, 200),
        (4, 0, None, None, None, None),
    ]


def test_local_hour_bucket_is_stable_across_dst_change(spark, tmp_path):
    segments = [
        make_segment(1, 60, 22 * 3600),
        make_segment(2, 80, WEEK_SECONDS + 21 * 3600),
    ]
    stats_df = statistics.segment_stats_local_time(
        spark, write_inputs(tmp_path, raw_segments=segments)
    )
    assert collect_rows(
        stats_df, "local_day_of_week", "local_hour", "sample_count"
    ) == [(0, 17, 2)]


def test_infers_stop_order_for_long_chains_and_cycles(spark, tmp_path):
    stops = [f"S{number:03d}" for number in random.Random(2).sample(range(1, 900), 385)]
    chain, cycle = stops[:257], ["S000", *stops[257:]]
    edges = [*pairwise(chain), *pairwise([*cycle, cycle[0]])]
    segments = [
        make_segment(
            index,
            60,
            from_stop_id=from_stop,
            to_stop_id=to_stop,
            route_id=str(from_stop in cycle),
        )
        for index, (from_stop, to_stop) in enumerate(edges)
    ]
    stop_order_df = cleaning.infer_stop_order(
        spark, write_inputs(tmp_path, raw_segments=segments)
    )
    assert collect_rows(
        stop_order_df, "chain_start", "stop_position", "stop_id", "chain_length"
    ) == [
        (route_stops[0], position, stop, len(route_stops))
        for route_stops in (cycle, chain)
        for position, stop in enumerate(route_stops, start=1)
    ]
