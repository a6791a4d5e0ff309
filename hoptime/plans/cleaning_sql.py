"""DuckDB SQL reference queries for the jobs in `cleaning`."""

from hoptime.plans.common_sql import (
    BUCKET_KEYS,
    HISTORY_CTE,
    PAIR_KEYS,
    ROUTE_PATTERN_CTE,
    SPLIT_TIMESTAMP,
    flag_outliers,
    seconds_between,
)

_TYPED_SEGMENT_COLS = """
    id, route_id, direction_id, vehicle_ref, trip_id, from_stop_id, to_stop_id,
    departed AS depart_time_utc, arrived AS arrive_time_utc, travel_time_seconds
"""
_TIME_BUCKET_COLS = (
    "day_of_week, hour_of_day, strftime(arrived, '%a-%H') AS time_bucket"
)

CLEAN_SEGMENTS = f"""
    WITH {HISTORY_CTE} SELECT {_TYPED_SEGMENT_COLS}, {_TIME_BUCKET_COLS}, out::int AS is_outlier FROM marked
"""

CALENDAR_SEGMENTS = f"""
    WITH {HISTORY_CTE}
    SELECT {_TYPED_SEGMENT_COLS}, arrived::date AS arrive_date, {_TIME_BUCKET_COLS},
        if(day_of_week > 4, 'weekend', 'weekday') AS day_type
    FROM arrivals WHERE x IS NOT NULL
"""

CHANGED_FLAGS = f"""
    WITH {HISTORY_CTE}, early AS (SELECT * FROM samples WHERE stored < {SPLIT_TIMESTAMP})
    SELECT id, if(was.out IS NULL, 'inserted', 'updated') AS change_kind,
        was.out::int AS was_outlier, marked.out::int AS is_outlier
    FROM marked LEFT JOIN ({flag_outliers("early")}) was USING (id)
    WHERE was.out IS DISTINCT FROM marked.out
"""

OUTLIER_SCORES = f"""
    WITH {HISTORY_CTE}
    SELECT id, coalesce(n, 0) AS history_count,
        0.6745::double * (x - med) / nullif(dev, 0) AS z_score,
        if(abs(z_score) > 6, 1, 0) AS is_outlier
    FROM samples LEFT JOIN (
        SELECT {BUCKET_KEYS}, count(*) AS n, median(x) AS med, mad(x) AS dev
        FROM samples WHERE arrived < {SPLIT_TIMESTAMP} GROUP BY ALL
    ) USING ({BUCKET_KEYS})
    WHERE arrived >= {SPLIT_TIMESTAMP}
"""

INVALID_SEGMENTS = f"""
    WITH {HISTORY_CTE}
    SELECT id, raw.route_id, raw.travel_time_seconds,
        CASE WHEN x IS NULL THEN 'no_duration' WHEN x < 10 THEN 'too_short'
            WHEN x > 1800 THEN 'too_long' WHEN arrived IS NULL THEN 'bad_arrival'
            WHEN departed IS NULL THEN 'bad_departure'
            WHEN '' IN (raw.from_stop_id, raw.to_stop_id) THEN 'no_stop'
            WHEN raw.from_stop_id = raw.to_stop_id THEN 'same_stop'
            WHEN x <> {seconds_between("departed", "arrived")} THEN 'duration_mismatch' END AS reason,
        id NOT IN (SELECT id FROM samples) AS dropped_by_cleaning
    FROM raw_segments raw JOIN typed USING (id) WHERE reason IS NOT NULL
"""

DISTINCT_MOVEMENTS = """
    SELECT * EXCLUDE (recorded_at_utc), count(*) OVER movement AS copies
    FROM (SELECT * REPLACE (coalesce(vehicle_ref, '') AS vehicle_ref) FROM raw_segments)
    WINDOW movement AS (
        PARTITION BY vehicle_ref, from_stop_id, to_stop_id, depart_time_utc, arrive_time_utc
    )
    QUALIFY id = min(id) OVER movement
"""

STOP_FLAPPING = f"""
    WITH {HISTORY_CTE}
    SELECT b.id, min(a.id) AS reversed_id, b.vehicle_ref, b.from_stop_id, b.to_stop_id,
        b.travel_time_seconds
    FROM typed a JOIN typed b ON a.vehicle_ref = b.vehicle_ref AND a.arrived = b.departed
        AND a.from_stop_id = b.to_stop_id AND a.to_stop_id = b.from_stop_id
    WHERE b.vehicle_ref <> '' AND b.from_stop_id <> b.to_stop_id AND b.x BETWEEN 0 AND 60
    GROUP BY ALL
"""

STOP_PAIR_CLASSIFICATIONS = f"""
    WITH {HISTORY_CTE}, {ROUTE_PATTERN_CTE},
    pairs AS (SELECT {PAIR_KEYS}, count(*) AS sample_count FROM samples GROUP BY ALL),
    placed AS (
        SELECT p.*, count(a.place + b.place) AS on_route,
            min(b.place - a.place - 1) FILTER (b.place > a.place)::int AS stops_skipped
        FROM pairs p
        LEFT JOIN pattern a USING (route_id, direction_id, from_stop_id)
        LEFT JOIN pattern b ON b.route_id = p.route_id AND b.direction_id = p.direction_id
            AND b.from_stop_id = p.to_stop_id
        GROUP BY ALL
    )
    SELECT {PAIR_KEYS}, sample_count,
        CASE WHEN published IS NULL THEN 'no_pattern' WHEN on_route = 0 THEN 'off_route'
            WHEN stops_skipped = 0 THEN 'adjacent' WHEN stops_skipped > 0 THEN 'skipping'
            ELSE 'backward' END AS fit,
        stops_skipped
    FROM placed LEFT JOIN (SELECT DISTINCT route_id, direction_id, true AS published FROM pattern)
    USING (route_id, direction_id)
"""

INFERRED_STOP_ORDER = f"""
    WITH RECURSIVE {HISTORY_CTE},
    moves AS (
        SELECT {PAIR_KEYS}, count(*) AS n FROM samples
        WHERE from_stop_id <> to_stop_id AND '' NOT IN (from_stop_id, to_stop_id) GROUP BY ALL
    ),
    links AS MATERIALIZED (
        SELECT * FROM moves
        QUALIFY 1 = row_number() OVER (
                PARTITION BY route_id, direction_id, from_stop_id ORDER BY n DESC, to_stop_id)
            AND 1 = row_number() OVER (
                PARTITION BY route_id, direction_id, to_stop_id ORDER BY n DESC, from_stop_id)
    ),
    stops AS (
        SELECT DISTINCT route_id, direction_id, unnest([from_stop_id, to_stop_id]) AS stop_id
        FROM moves
    ),
    walks AS (
        SELECT *, stop_id AS origin, 1 AS place FROM stops
        UNION ALL
        SELECT route_id, direction_id, to_stop_id, origin, place + 1
        FROM walks JOIN links USING (route_id, direction_id)
        WHERE from_stop_id = stop_id AND to_stop_id <> origin
    ),
    measured AS (
        SELECT *, max(place) OVER (PARTITION BY route_id, direction_id, origin) AS chain_length
        FROM walks
    )
    SELECT route_id, direction_id, stop_id, origin AS chain_start, place AS stop_position,
        chain_length
    FROM measured
    QUALIFY 1 = row_number() OVER (
        PARTITION BY route_id, direction_id, stop_id ORDER BY chain_length DESC, origin)
"""

VEHICLE_OUTLIER_RATES = f"""
    WITH {HISTORY_CTE}
    SELECT vehicle_ref, count(*) AS sample_count,
        count(*) FILTER (out AND x > med) AS slow_outliers,
        count(*) FILTER (out AND x < med) AS fast_outliers, avg(out::int) AS outlier_share
    FROM marked GROUP BY ALL
"""

ITERATIVE_OUTLIERS = f"""
    WITH RECURSIVE {HISTORY_CTE},
    passes AS (
        SELECT id, {BUCKET_KEYS}, x, out, 1 AS pass FROM marked
        UNION ALL
        SELECT id, {BUCKET_KEYS}, x,
            coalesce(
                abs(0.6745::double * (x - median(x) OVER b) / nullif(mad(x) OVER b, 0)) > 6, false),
            pass + 1
        FROM (SELECT * FROM passes QUALIFY bool_or(out) OVER (PARTITION BY {BUCKET_KEYS}))
        WHERE NOT out WINDOW b AS (PARTITION BY {BUCKET_KEYS})
    )
    SELECT id, x::int AS travel_time_seconds, pass AS removed_in_round FROM passes WHERE out
"""

SETTINGS_SWEEP = f"""
    WITH {HISTORY_CTE},
    settings AS (
        SELECT *, unnest([3, 6, 9]) AS z_cutoff
        FROM (SELECT unnest([900, 1800, 3600]) AS max_seconds)
    ),
    tried AS (SELECT * FROM settings JOIN arrivals ON x BETWEEN 10 AND max_seconds)
    SELECT max_seconds, z_cutoff, count(*) FILTER (NOT out) AS kept_count,
        count(*) FILTER (out) AS outlier_count,
        (SELECT count(*) FROM raw_segments) - count(out) AS dropped_count
    FROM settings LEFT JOIN ({flag_outliers("tried", f"max_seconds, z_cutoff, {BUCKET_KEYS}", "z_cutoff")})
    USING (max_seconds, z_cutoff)
    GROUP BY max_seconds, z_cutoff
"""
