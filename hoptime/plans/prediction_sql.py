"""Expected output of the jobs in `prediction`, as DuckDB SQL."""

from hoptime.plans.collecting_sql import COLLECTED_SEGMENTS
from hoptime.plans.common_sql import (
    BUCKET_KEYS,
    HISTORY_CTE,
    JOIN_MEDIANS,
    PAIR_KEYS,
    ROUTE_PATTERN_CTE,
    PERCENTILE_AGGS,
)
from hoptime.plans.tracking_sql import MERGED_STATE

_REQUESTS_CTE = f"""
    {HISTORY_CTE},
    asked AS (
        SELECT DISTINCT request_id, {PAIR_KEYS}, timezone('UTC', asked_at) AS asked_on,
            timezone('UTC', travel_at) AS wanted,
            isodow(wanted) - 1 AS day_of_week, hour(wanted) AS hour_of_day
        FROM prediction_requests
    )
"""

_SAME_HOP = """
    s.route_id = q.route_id AND s.from_stop_id = q.from_stop_id AND s.to_stop_id = q.to_stop_id
    AND (q.direction_id IS NULL OR s.direction_id = q.direction_id)
"""
_SAME_HOUR = "s.hour_of_day = q.hour_of_day"
_BUCKET_JOIN_CONDITION = (
    f"{_SAME_HOP} AND s.day_of_week = q.day_of_week AND {_SAME_HOUR}"
)

_ESTIMATE_AGGS = "count(x) AS sample_count, median(x) AS predicted_seconds"

PREDICTIONS = f"""
    WITH {_REQUESTS_CTE}
    SELECT request_id, {_ESTIMATE_AGGS}, avg(x) AS mean_seconds, {PERCENTILE_AGGS}
    FROM asked q LEFT JOIN samples s ON {_BUCKET_JOIN_CONDITION} GROUP BY ALL
"""

PREDICTIONS_WITHOUT_MEAN = f"SELECT * EXCLUDE (mean_seconds) FROM ({PREDICTIONS})"

FORMATTED_PREDICTIONS = f"""
    WITH {_REQUESTS_CTE},
    answered AS (
        SELECT q.*, count(*) AS sample_count, (2 * median(x) + 6)::bigint // 12 AS tenths
        FROM asked q JOIN samples s ON {_BUCKET_JOIN_CONDITION} GROUP BY ALL
    )
    SELECT request_id, sample_count,
        concat(coalesce(nullif(published_name, ''), route_id), ', ',
            coalesce(nullif(a.stop_name, ''), from_stop_id), ' → ',
            coalesce(nullif(b.stop_name, ''), to_stop_id), strftime(wanted, ', %A at %-I %p'),
            ' usually takes ~', tenths // 10, '.', tenths % 10, ' minutes') AS statement
    FROM answered LEFT JOIN bus_routes USING (route_id)
    LEFT JOIN bus_stops a ON a.stop_id = from_stop_id
    LEFT JOIN bus_stops b ON b.stop_id = to_stop_id
"""

PREDICTIONS_WITH_FEED = f"""
    WITH {_REQUESTS_CTE},
    extended AS (
        SELECT {BUCKET_KEYS}, x, false AS is_new FROM samples
        UNION ALL
        SELECT {PAIR_KEYS}, isodow(arrive_time_utc) - 1, hour(arrive_time_utc), travel_time_seconds, true
        FROM ({COLLECTED_SEGMENTS}) WHERE travel_time_seconds <= 1800
    )
    SELECT request_id, count(x) AS sample_count, count(*) FILTER (is_new) AS new_sample_count,
        median(x) AS predicted_seconds
    FROM asked q LEFT JOIN extended s ON {_BUCKET_JOIN_CONDITION} GROUP BY ALL
"""

# Continues a WITH clause that must already define the `asked` and `known` CTEs.
FALLBACK_QUERY_BODY = f"""
    levels AS (
        SELECT request_id,
            list(x) FILTER ({_SAME_HOUR} AND s.day_of_week = q.day_of_week) AS narrow,
            list(x) FILTER ({_SAME_HOUR} AND (s.day_of_week > 4) = (q.day_of_week > 4)) AS wider,
            list(x) FILTER ({_SAME_HOUR}) AS wide, list(x) FILTER (x IS NOT NULL) AS whole
        FROM asked q LEFT JOIN known s ON {_SAME_HOP} AND wanted IS NOT NULL GROUP BY ALL
    ),
    chosen AS (
        SELECT request_id,
            CASE WHEN len(narrow) >= 5 THEN 'bucket' WHEN len(wider) >= 5 THEN 'day_type_hour'
                WHEN len(wide) >= 5 THEN 'hour' WHEN len(whole) > 0 THEN 'pair'
                ELSE 'none' END AS level,
            CASE level WHEN 'bucket' THEN narrow WHEN 'day_type_hour' THEN wider
                WHEN 'hour' THEN wide ELSE whole END AS durations
        FROM levels
    )
    SELECT request_id, level, coalesce(len(durations), 0) AS sample_count,
        list_median(durations) AS predicted_seconds
    FROM chosen
"""

FALLBACK_PREDICTIONS = (
    f"WITH {_REQUESTS_CTE}, known AS (SELECT * FROM samples), {FALLBACK_QUERY_BODY}"
)

PREDICTIONS_AS_OF = f"""
    WITH {_REQUESTS_CTE}
    SELECT request_id, {_ESTIMATE_AGGS}
    FROM asked q LEFT JOIN samples s ON {_BUCKET_JOIN_CONDITION} AND stored < date_trunc('day', asked_on)
    GROUP BY ALL
"""

MULTI_STOP_PREDICTIONS = f"""
    WITH {_REQUESTS_CTE}, {ROUTE_PATTERN_CTE},
    paths AS (
        SELECT request_id, q.route_id, a.direction_id, day_of_week, hour_of_day,
            a.place AS boards, b.place AS leaves
        FROM asked q
        JOIN pattern a ON a.route_id = q.route_id AND a.from_stop_id = q.from_stop_id
        JOIN pattern b ON b.route_id = a.route_id AND b.direction_id = a.direction_id
            AND b.from_stop_id = q.to_stop_id AND b.place > a.place
        WHERE wanted IS NOT NULL AND coalesce(q.direction_id = a.direction_id, true)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY request_id ORDER BY b.place - a.place, a.direction_id, a.place)
    ),
    legs AS (
        SELECT request_id, direction_id, coalesce(in_bucket, in_pair) AS usual
        FROM paths JOIN pattern USING (route_id, direction_id) {JOIN_MEDIANS}
        WHERE place >= boards AND place < leaves
    )
    SELECT request_id, direction_id, count(*)::int AS hop_count,
        (count(*) - count(usual))::int AS unknown_hops,
        if(unknown_hops = 0, sum(usual), NULL) AS predicted_seconds
    FROM legs GROUP BY request_id, direction_id
"""

FLEET_ARRIVALS = f"""
    WITH {HISTORY_CTE}, {ROUTE_PATTERN_CTE},
    buses AS (SELECT *, current_stop_id AS from_stop_id FROM ({MERGED_STATE})),
    hops AS (
        SELECT *, first_seen + to_seconds(typical) AS roughly,
            isodow(roughly) - 1 AS day_of_week, hour(roughly) AS hour_of_day
        FROM buses LEFT JOIN pattern USING (route_id, direction_id, from_stop_id)
        LEFT JOIN (SELECT {PAIR_KEYS}, median(x) AS typical FROM samples GROUP BY ALL) USING ({PAIR_KEYS})
        QUALIFY row_number() OVER (PARTITION BY vehicle_ref ORDER BY place) = 1
    )
    SELECT vehicle_ref, {PAIR_KEYS}, first_seen, coalesce(in_bucket, in_pair) AS usual_seconds,
        first_seen + to_seconds(usual_seconds) AS expected_at,
        CASE WHEN from_stop_id = '' THEN 'no_stop' WHEN place IS NULL THEN 'off_pattern'
            WHEN to_stop_id IS NULL THEN 'end_of_line' WHEN typical IS NULL THEN 'no_history'
            WHEN first_seen IS NULL THEN 'no_start_time' END AS reason
    FROM hops {JOIN_MEDIANS}
"""

SUPPORTING_TRIPS = f"""
    WITH {_REQUESTS_CTE}
    SELECT request_id,
        row_number() OVER (PARTITION BY request_id ORDER BY arrived DESC, id DESC)::int
            AS recency_rank,
        id AS segment_id, arrived AS arrive_time_utc, travel_time_seconds,
        count(*) OVER (PARTITION BY request_id) AS sample_count
    FROM asked q JOIN samples s ON {_BUCKET_JOIN_CONDITION} QUALIFY recency_rank <= 5
"""

UNANSWERED_DEMAND = f"""
    WITH {_REQUESTS_CTE}
    SELECT route_id, count(*) AS request_count, count(*) FILTER (n = 0) AS unanswered_count,
        count(*) FILTER (n BETWEEN 1 AND 4) AS thin_count, avg((n > 0)::int) AS answered_share
    FROM (
        SELECT request_id, coalesce(q.route_id, '') AS route_id, count(x) AS n
        FROM asked q LEFT JOIN samples s ON {_BUCKET_JOIN_CONDITION} GROUP BY ALL
    ) GROUP BY ALL
"""

REQUEST_OUTCOMES = f"""
    WITH {_REQUESTS_CTE}
    SELECT request_id, id AS segment_id, arrived AS arrive_time_utc,
        travel_time_seconds AS actual_seconds
    FROM asked q JOIN samples s
    ON {_SAME_HOP} AND arrived >= wanted AND arrived < wanted + INTERVAL 30 MINUTE
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY arrived, id) = 1
"""
