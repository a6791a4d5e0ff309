"""DuckDB SQL reference queries for the jobs in `tracking`."""

from hoptime.plans.common_sql import (
    HISTORY_CTE,
    JOIN_MEDIANS,
    SAVED_STATE_REPORTS,
    SEGMENT_COLS,
    parse_timestamp,
    seconds_between,
    build_tracking_ctes,
)

_ARRIVAL_ORDER = "polled_at NULLS FIRST, obs_id"
_VEHICLE_WINDOW = f"(PARTITION BY vehicle_ref ORDER BY {_ARRIVAL_ORDER})"

_REPORTS_CTE = """
    reports AS (
        SELECT DISTINCT obs_id, timezone('UTC', polled_at) AS polled_at, vehicle_ref,
            coalesce(route_id, '') AS route_id, coalesce(direction_id, '') AS direction_id,
            coalesce(trip_id, '') AS trip_id, next_stop_id,
            timezone('UTC', recorded_at) AS recorded_at
        FROM observations WHERE recorded_at IS NOT NULL AND vehicle_ref <> '' AND next_stop_id <> ''
    )
"""

_TRACKING_CTE = f"{_REPORTS_CTE}, {build_tracking_ctes('reports', _ARRIVAL_ORDER)}"

_RESUMED_TRACKING_CTE = build_tracking_ctes(
    f"(SELECT * FROM reports UNION ALL BY NAME {SAVED_STATE_REPORTS})", _ARRIVAL_ORDER
)


def _sessionize_reports(gap_seconds: int) -> str:
    return f"""(
        SELECT *, count(*) FILTER (polled_at > before + INTERVAL {gap_seconds} SECOND)
            OVER {_VEHICLE_WINDOW} AS spell
        FROM (SELECT *, lag(polled_at) OVER {_VEHICLE_WINDOW} AS before FROM reports)
    )"""


def _deduplicate_reports(keys: str) -> str:
    return f"""(
        SELECT * FROM reports
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {_ARRIVAL_ORDER}) = 1
    )"""


def _format_utc_timestamp(column: str) -> str:
    return f"replace(strftime({column}, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS {column}"


SEGMENTS = f"WITH {_TRACKING_CTE} SELECT obs_id, {SEGMENT_COLS} FROM segments"

SEGMENTS_AS_TEXT = f"""
    SELECT * REPLACE ({_format_utc_timestamp("depart_time_utc")}, {_format_utc_timestamp("arrive_time_utc")})
    FROM ({SEGMENTS})
"""

RESUMED_SEGMENTS = f"WITH {_REPORTS_CTE}, {_RESUMED_TRACKING_CTE} SELECT obs_id, {SEGMENT_COLS} FROM segments"

EVENT_TIME_SEGMENTS = f"""
    WITH {_REPORTS_CTE}, {build_tracking_ctes(_deduplicate_reports("vehicle_ref, recorded_at"), "recorded_at")}
    SELECT obs_id, {SEGMENT_COLS} FROM segments
"""

SEGMENTS_WITHIN_SESSIONS = f"""
    WITH {_REPORTS_CTE}, {build_tracking_ctes(_sessionize_reports(3600), _ARRIVAL_ORDER, "vehicle_ref, spell")}
    SELECT obs_id, {SEGMENT_COLS} FROM segments
"""

MERGED_STATE = f"""
    WITH {_REPORTS_CTE}, {_RESUMED_TRACKING_CTE}
    SELECT *, if(vehicle_ref IN (SELECT vehicle_ref FROM vehicle_state), 'updated', 'inserted')
        AS change_kind
    FROM final_state SEMI JOIN reports USING (vehicle_ref)
    UNION ALL
    SELECT vehicle_ref, coalesce(route_id, ''), coalesce(direction_id, ''), coalesce(trip_id, ''),
        coalesce(current_stop_id, ''), {parse_timestamp("current_stop_first_seen_utc")}, 'kept'
    FROM vehicle_state ANTI JOIN reports USING (vehicle_ref)
"""

OUTCOME_COUNTS = f"""
    WITH {_TRACKING_CTE}
    SELECT s.route_id,
        CASE WHEN step = 1 THEN 'first_sighting' WHEN took IS NULL THEN 'same_stop'
            WHEN took < 0 THEN 'backwards' WHEN took < 10 THEN 'too_short'
            WHEN took <= 3600 THEN 'emitted' ELSE 'too_long' END AS outcome,
        count(*) AS observation_count
    FROM steps s LEFT JOIN runs USING (vehicle_ref, step) GROUP BY ALL
"""

STALLS = f"""
    WITH {_TRACKING_CTE}
    SELECT r.obs_id, vehicle_ref, r.route_id, r.next_stop_id, r.recorded_at AS first_seen,
        last_seen, {seconds_between("r.recorded_at", "last_seen")} AS stalled_seconds, observation_count
    FROM runs r JOIN (
        SELECT vehicle_ref, run, max(recorded_at) AS last_seen, count(*) AS observation_count
        FROM steps GROUP BY ALL
    ) USING (vehicle_ref, run)
    WHERE stalled_seconds > 1800
"""

STALENESS = f"""
    WITH {_REPORTS_CTE}
    SELECT vehicle_ref, count(*) AS observation_count,
        count(*) - count(DISTINCT recorded_at) AS repeated_count,
        count(*) FILTER (age < 0) AS ahead_count, median(age::double) AS median_age_seconds,
        max(age) AS max_age_seconds
    FROM (SELECT *, {seconds_between("recorded_at", "polled_at")} AS age FROM reports) GROUP BY ALL
"""

LATE_REPORTS = f"""
    WITH {_REPORTS_CTE}
    SELECT obs_id, vehicle_ref, recorded_at, max(recorded_at) OVER {_VEHICLE_WINDOW} AS newest_before,
        {seconds_between("recorded_at", "newest_before")} AS seconds_behind
    FROM reports QUALIFY recorded_at < newest_before
"""

DEDUPLICATED_REPORTS = f"""
    WITH {_REPORTS_CTE} SELECT * FROM {_deduplicate_reports("vehicle_ref, recorded_at, next_stop_id")}
"""

ACTIVE_VEHICLES = f"""
    WITH {_REPORTS_CTE}
    SELECT route_id, window_start, count(*) AS observation_count,
        count(DISTINCT vehicle_ref) AS vehicle_count
    FROM (
        SELECT *, time_bucket(INTERVAL 5 MINUTE, recorded_at) - to_minutes(unnest([0, 5, 10]))
            AS window_start
        FROM reports WHERE polled_at <= recorded_at + INTERVAL 600 SECOND
    ) GROUP BY ALL
"""

SESSIONS = f"""
    WITH {_REPORTS_CTE}
    SELECT vehicle_ref, min(polled_at) AS session_start, max(polled_at) AS session_end,
        count(*) AS observation_count, count(DISTINCT next_stop_id) AS stop_count
    FROM {_sessionize_reports(600)} GROUP BY vehicle_ref, spell
"""

LIVE_VERSUS_BASELINE = f"""
    WITH {_TRACKING_CTE}, {HISTORY_CTE},
    live AS (
        SELECT *, isodow(arrive_time_utc) - 1 AS day_of_week, hour(arrive_time_utc) AS hour_of_day
        FROM segments WHERE took <= 1800
    ),
    compared AS (
        SELECT *, coalesce(in_bucket, in_pair) AS usual FROM live {JOIN_MEDIANS}
    )
    SELECT route_id, time_bucket(INTERVAL 15 MINUTE, arrive_time_utc) AS window_start,
        count(*) AS segment_count, count(usual) AS compared_count,
        sum(took) FILTER (usual IS NOT NULL) / sum(usual) AS time_ratio
    FROM compared GROUP BY ALL
"""
