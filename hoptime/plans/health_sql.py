"""Expected output of the jobs in `health`, as DuckDB SQL."""

from hoptime.plans.collecting_sql import POLLS_CTE
from hoptime.plans.common_sql import HISTORY_CTE, nearest_rank, seconds_between

POLL_OUTCOMES = f"""
    WITH {POLLS_CTE}
    SELECT collector_id, date_trunc('hour', polled_at) AS hour_start, count(*) AS poll_count,
        count(*) FILTER (http_status IS NULL) AS no_response,
        count(*) FILTER (http_status >= 400) AS http_error,
        count(*) FILTER (http_status < 400 AND failed) AS bad_json,
        count(*) FILTER (NOT failed AND len(items) = 0) AS no_activities,
        count(*) FILTER (len(items) > 0) AS with_activities
    FROM polls GROUP BY ALL
"""

OUTAGES = f"""
    WITH {POLLS_CTE},
    gaps AS (
        SELECT collector_id, polled_at AS gap_end,
            lag(polled_at) OVER (PARTITION BY collector_id ORDER BY polled_at) AS gap_start
        FROM polls WHERE NOT failed QUALIFY gap_end > gap_start + INTERVAL 300 SECOND
    )
    SELECT collector_id, gap_start, gap_end, {seconds_between("gap_start", "gap_end")} AS gap_seconds,
        count(*) FILTER (failed AND polled_at > gap_start AND polled_at < gap_end) AS failed_polls
    FROM gaps JOIN polls USING (collector_id) GROUP BY ALL
"""

ROUTE_FRESHNESS = f"""
    WITH {HISTORY_CTE}
    SELECT route_id, max(arrived) AS last_arrival,
        {seconds_between("max(arrived)", "max(newest)")} AS age_seconds,
        count(*) FILTER (arrived > newest - INTERVAL 24 HOUR) AS last_day_count,
        last_day_count = 0 AS is_stale
    FROM (SELECT *, max(arrived) OVER () AS newest FROM arrivals)
    FULL JOIN bus_routes USING (route_id) GROUP BY route_id
"""

HOURLY_VOLUME = f"""
    WITH {HISTORY_CTE},
    hourly AS (SELECT *, date_trunc('hour', arrived) AS hour_start FROM arrivals),
    hours AS (
        SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
            AS hour_start
        FROM hourly
    )
    SELECT hour_start, count(id) AS segment_count,
        count(DISTINCT nullif(route_id, '')) AS route_count,
        count(DISTINCT nullif(vehicle_ref, '')) AS vehicle_count,
        lag(count(id), 168) OVER (ORDER BY hour_start) AS week_ago_count
    FROM hours LEFT JOIN hourly USING (hour_start) GROUP BY hour_start
"""

ARRIVAL_GAPS = f"""
    WITH {HISTORY_CTE},
    scoped AS (
        SELECT 'city' AS scope, '' AS route_id, arrived, 1 AS hours FROM arrivals
        UNION SELECT 'route', route_id, arrived, 24 FROM arrivals WHERE route_id <> ''
    )
    SELECT scope, route_id,
        lag(arrived) OVER (PARTITION BY scope, route_id ORDER BY arrived) AS gap_start,
        arrived AS gap_end, {seconds_between("gap_start", "gap_end")} AS gap_seconds
    FROM scoped QUALIFY gap_end > gap_start + to_hours(hours)
"""

INGESTION_LAG = f"""
    WITH {HISTORY_CTE}
    SELECT stored::date AS stored_date, count(*) AS row_count,
        count(*) FILTER (delay > 3600) AS late_count, count(*) FILTER (delay < 0) AS early_count,
        median(delay::double) AS median_lag_seconds, {nearest_rank("delay", 9)} AS p90_lag_seconds,
        max(delay) AS max_lag_seconds
    FROM (SELECT *, {seconds_between("arrived", "stored")} AS delay FROM arrivals WHERE stored IS NOT NULL)
    GROUP BY ALL
"""
