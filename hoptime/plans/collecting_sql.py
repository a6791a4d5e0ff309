"""Expected output of the jobs in `collecting`, as DuckDB SQL."""

from hoptime.plans.common_sql import (
    SAVED_STATE_REPORTS,
    SEGMENT_COLS,
    parse_timestamp,
    build_tracking_ctes,
)

_FALSY_JSON_VALUES = """('null', '""', '0', '0.0', '-0', '-0.0', 'false', '[]', '{}')"""

FEED_ORDER = "polled_at NULLS FIRST, poll_id, activity_pos"


def _unwrap_json(value: str) -> str:
    return f"""
        CASE WHEN json_type({value}) <> 'OBJECT' THEN {value}
            WHEN len(json_keys({value})) = 1 THEN json_extract({value}, '$.*')[1]
            ELSE json_extract({value}, '$.value') END"""


def _extract_text(value: str) -> str:
    return f"CASE WHEN {value}::varchar NOT IN {_FALSY_JSON_VALUES} THEN {value} ->> '$' END"


def _is_malformed(value: str) -> str:
    return f"(json_type({value}) <> 'OBJECT' AND {value}::varchar NOT IN {_FALSY_JSON_VALUES})"


POLLS_CTE = """
    bodies AS MATERIALIZED (
        SELECT poll_id, collector_id, timezone('UTC', polled_at) AS polled_at, http_status,
            CASE WHEN http_status < 400 AND json_valid(payload) THEN payload END AS body
        FROM feed_polls
    ),
    deliveries AS (
        SELECT *, body -> '$.Siri.ServiceDelivery.VehicleMonitoringDelivery' AS delivery,
            if(json_type(delivery) = 'ARRAY', json_extract(delivery, '$[0].VehicleActivity'),
                json_extract(delivery, '$.VehicleActivity')) AS listed
        FROM bodies
    ),
    polls AS (
        SELECT poll_id, collector_id, polled_at, http_status, body IS NULL AS failed,
            if(json_type(listed) = 'ARRAY', json_extract(listed, '$[*]'), []) AS items
        FROM deliveries
    )
"""

ACTIVITIES_CTE = f"""
    {POLLS_CTE},
    activities AS (
        SELECT poll_id, polled_at, (generate_subscripts(items, 1) - 1)::int AS activity_pos,
            unnest(items) AS activity
        FROM polls
    ),
    parts AS MATERIALIZED (
        SELECT *, activity -> '$.MonitoredVehicleJourney' AS journey,
            journey -> '$.FramedVehicleJourneyRef' AS frame, journey -> '$.MonitoredCall' AS visit,
            activity ->> '$.RecordedAtTime' AS time_text
        FROM activities
    ),
    ids AS MATERIALIZED (
        SELECT *, {_unwrap_json("json_extract(journey, '$.VehicleRef')")} AS bus,
            {_unwrap_json("json_extract(journey, '$.LineRef')")} AS line,
            {_unwrap_json("json_extract(journey, '$.PublishedLineName')")} AS line_name,
            {_unwrap_json("json_extract(journey, '$.DirectionRef')")} AS direction,
            {_unwrap_json("json_extract(frame, '$.DatedVehicleJourneyRef')")} AS trip,
            {_unwrap_json("json_extract(visit, '$.StopPointRef')")} AS stop
        FROM parts
    ),
    readings AS (
        SELECT poll_id, activity_pos, polled_at, {_extract_text("bus")} AS vehicle_ref,
            coalesce({_extract_text("line")}, {_extract_text("line_name")}, '') AS route_id,
            coalesce(direction ->> '$', '') AS direction_id,
            coalesce({_extract_text("trip")}, '') AS trip_id, {_extract_text("stop")} AS next_stop_id,
            {parse_timestamp("time_text")} AS recorded_at,
            CASE WHEN json_type(activity) IS DISTINCT FROM 'OBJECT' OR {_is_malformed("journey")}
                    OR {_is_malformed("frame")} OR {_is_malformed("visit")} THEN 'malformed'
                WHEN recorded_at IS NULL THEN 'bad_time'
                WHEN vehicle_ref IS NULL THEN 'no_vehicle'
                WHEN next_stop_id IS NULL THEN 'no_stop' END AS reason
        FROM ids
    ),
    feed_reports AS (SELECT * EXCLUDE (reason) FROM readings WHERE reason IS NULL)
"""

FEED_REPORTS = f"WITH {ACTIVITIES_CTE} SELECT * FROM feed_reports"

REJECTION_REASONS = f"""
    WITH {ACTIVITIES_CTE} SELECT poll_id, activity_pos, reason FROM readings WHERE reason IS NOT NULL
"""


def _build_segments_query(source: str, extra_cols: str = "") -> str:
    return f"""
        WITH {ACTIVITIES_CTE}, {build_tracking_ctes(source, FEED_ORDER)}
        SELECT poll_id, activity_pos, {SEGMENT_COLS} {extra_cols} FROM segments"""


COLLECTED_SEGMENTS = _build_segments_query("feed_reports")

SINGLE_ROUTE_SEGMENTS = _build_segments_query(
    "(SELECT * FROM feed_reports WHERE route_id = 'QVT_K7' AND direction_id = '0')"
)

BACKFILLED_SEGMENTS = _build_segments_query(
    f"(SELECT * FROM feed_reports UNION ALL BY NAME {SAVED_STATE_REPORTS})",
    ", arrive_time_utc::date AS arrive_date",
)

STATE_WITH_TOTALS = f"""
    WITH {ACTIVITIES_CTE}, {build_tracking_ctes("feed_reports", FEED_ORDER)}
    SELECT f.*, count(s.took) AS segment_count, coalesce(sum(s.took), 0)::bigint AS total_seconds
    FROM final_state f LEFT JOIN segments s USING (vehicle_ref) GROUP BY ALL
"""

TICK_COUNTERS = f"""
    WITH {ACTIVITIES_CTE}
    SELECT poll_id, failed, count(activity_pos) AS vehicles_seen,
        count(activity_pos) - count(reason) AS processed, count(reason) AS skipped
    FROM polls LEFT JOIN readings USING (poll_id) GROUP BY ALL
"""

SCHEMA_PROFILE = f"""
    WITH {ACTIVITIES_CTE},
    objects AS (
        SELECT polled_at, unnest(['activity', 'journey', 'call']) AS level,
            unnest([activity, journey, visit]) AS part
        FROM parts
    ),
    members AS (
        SELECT polled_at, level, unnest(json_keys(part)) AS member_name,
            unnest(json_type(part, '$.*')) AS kind
        FROM objects WHERE json_type(part) = 'OBJECT'
    )
    SELECT level, member_name,
        CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
        count(*) AS activity_count, min(polled_at) AS first_polled_at,
        max(polled_at) AS last_polled_at
    FROM members GROUP BY ALL
"""
