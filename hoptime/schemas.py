"""Schemas for input tables and tables shared across jobs."""

DURATION_COL = "travel_time_seconds"

LINE_KEYS = ("route_id", "direction_id")
PAIR = (*LINE_KEYS, "from_stop_id", "to_stop_id")
WEEK_HOUR_KEYS = ("day_of_week", "hour_of_day")
BUCKET = (*PAIR, *WEEK_HOUR_KEYS)

ROBUST_STATS_COLS = (
    "sample_count",
    "median_seconds",
    "mad_seconds",
    "p10_seconds",
    "p90_seconds",
)

FEED_POLLS_SCHEMA = """
    poll_id bigint NOT NULL, collector_id bigint NOT NULL, polled_at timestamp NOT NULL,
    http_status int, payload string
"""

REPORT_FIELDS = """
    vehicle_ref string, route_id string, direction_id string, trip_id string,
    next_stop_id string, recorded_at timestamp
"""

OBSERVATIONS_SCHEMA = (
    f"obs_id bigint NOT NULL, polled_at timestamp NOT NULL, {REPORT_FIELDS}"
)

OBSERVATION_KEY_FIELDS = "polled_at timestamp, obs_id bigint"

VEHICLE_STATE_SCHEMA = """
    vehicle_ref string NOT NULL, route_id string, direction_id string, trip_id string,
    current_stop_id string, current_stop_first_seen_utc string
"""

MOVEMENT_FIELDS = """
    route_id string, direction_id string, vehicle_ref string, trip_id string,
    from_stop_id string NOT NULL, to_stop_id string NOT NULL
"""

RAW_MOVEMENT_FIELDS = f"""
    id bigint NOT NULL, {MOVEMENT_FIELDS},
    depart_time_utc string NOT NULL, arrive_time_utc string NOT NULL, travel_time_seconds int
"""

RAW_SEGMENTS_SCHEMA = f"{RAW_MOVEMENT_FIELDS}, recorded_at_utc string NOT NULL"

PREDICTION_REQUESTS_SCHEMA = """
    request_id bigint NOT NULL, asked_at timestamp NOT NULL, route_id string, direction_id string,
    from_stop_id string, to_stop_id string, travel_at timestamp
"""

BUS_ROUTES_SCHEMA = "route_id string NOT NULL, published_name string"

BUS_STOPS_SCHEMA = "stop_id string NOT NULL, stop_name string"

ROUTE_STOPS_SCHEMA = """
    route_id string NOT NULL, direction_id string NOT NULL, stop_sequence int NOT NULL,
    stop_id string NOT NULL, scheduled_seconds int
"""

INPUT_SCHEMAS = {
    "feed_polls": FEED_POLLS_SCHEMA,
    "observations": OBSERVATIONS_SCHEMA,
    "vehicle_state": VEHICLE_STATE_SCHEMA,
    "raw_segments": RAW_SEGMENTS_SCHEMA,
    "prediction_requests": PREDICTION_REQUESTS_SCHEMA,
    "bus_routes": BUS_ROUTES_SCHEMA,
    "bus_stops": BUS_STOPS_SCHEMA,
    "route_stops": ROUTE_STOPS_SCHEMA,
}

# Key column of each append-only input table. Redelivered rows are exact duplicates.
INPUT_KEYS = {
    "feed_polls": "poll_id",
    "observations": "obs_id",
    "raw_segments": "id",
    "prediction_requests": "request_id",
}

ACTIVITY_KEY_FIELDS = "poll_id bigint NOT NULL, activity_pos int NOT NULL"

SEGMENT_FIELDS = f"""
    {MOVEMENT_FIELDS}, depart_time_utc timestamp, arrive_time_utc timestamp NOT NULL,
    travel_time_seconds int NOT NULL
"""

PAIR_FIELDS = """
    route_id string NOT NULL, direction_id string NOT NULL,
    from_stop_id string NOT NULL, to_stop_id string NOT NULL
"""

BUCKET_FIELDS = f"{PAIR_FIELDS}, day_of_week int NOT NULL, hour_of_day int NOT NULL"

ROBUST_STATS_FIELDS = """
    sample_count bigint NOT NULL,
    median_seconds double, mad_seconds double, p10_seconds double, p90_seconds double
"""

SEGMENT_STATS_SCHEMA = (
    f"{BUCKET_FIELDS}, time_bucket string NOT NULL, {ROBUST_STATS_FIELDS}"
)

SEGMENTS_CLEAN_SCHEMA = f"""
    id bigint NOT NULL, {SEGMENT_FIELDS}, day_of_week int NOT NULL, hour_of_day int NOT NULL,
    time_bucket string NOT NULL, is_outlier int NOT NULL, arrive_date date NOT NULL
"""
