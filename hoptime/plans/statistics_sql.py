"""DuckDB SQL reference queries for the jobs in `statistics`."""

from hoptime.plans.common_sql import (
    BUCKET_KEYS,
    HISTORY_CTE,
    PAIR_KEYS,
    PERCENTILE_AGGS,
    ROBUST_STATS_AGGS,
    SPLIT_TIMESTAMP,
)
from hoptime.settings import DEFAULT_LOCAL_TIMEZONE

BUCKET_STATS = f"WITH {HISTORY_CTE} SELECT {BUCKET_KEYS}, {ROBUST_STATS_AGGS} FROM samples GROUP BY ALL"

LABELLED_BUCKET_STATS = f"""
    WITH {HISTORY_CTE}
    SELECT {BUCKET_KEYS}, strftime(arrived, '%a-%H') AS time_bucket, {ROBUST_STATS_AGGS} FROM samples GROUP BY ALL
"""

CHANGED_BUCKET_STATS = f"""
    WITH {HISTORY_CTE}
    SELECT {BUCKET_KEYS}, if(bool_or(stored < {SPLIT_TIMESTAMP}), 'updated', 'inserted') AS change_kind, {ROBUST_STATS_AGGS}
    FROM samples GROUP BY {BUCKET_KEYS} HAVING bool_or(stored IS NULL OR stored >= {SPLIT_TIMESTAMP})
"""

STATS_WITHOUT_OUTLIERS = f"""
    WITH {HISTORY_CTE}
    SELECT {BUCKET_KEYS}, removed_count, {ROBUST_STATS_AGGS}, avg(x) AS mean_seconds
    FROM (SELECT *, count(*) FILTER (out) OVER (PARTITION BY {BUCKET_KEYS}) AS removed_count FROM marked)
    WHERE NOT out GROUP BY ALL
"""

DAY_TYPE_STATS = f"""
    WITH {HISTORY_CTE}
    SELECT {PAIR_KEYS}, if(day_of_week > 4, 'weekend', 'weekday') AS day_type, hour_of_day, {ROBUST_STATS_AGGS}
    FROM samples GROUP BY ALL
"""

STATS_BY_GRAIN = f"""
    WITH {HISTORY_CTE}
    SELECT {PAIR_KEYS}, grain, grain_value, count(*) AS sample_count, avg(x) AS mean_seconds,
        median(x) AS median_seconds, {PERCENTILE_AGGS}
    FROM (
        SELECT *, unnest(['all', 'day_type', 'day_of_week', 'hour_of_day']) AS grain,
            unnest([0, (day_of_week > 4)::int, day_of_week, hour_of_day]) AS grain_value
        FROM samples
    ) GROUP BY ALL
"""

LOCAL_TIME_STATS = f"""
    WITH {HISTORY_CTE}
    SELECT {PAIR_KEYS}, (isodow(wall) - 1)::int AS local_day_of_week, hour(wall)::int AS local_hour,
        {ROBUST_STATS_AGGS}
    FROM (SELECT *, timezone('{DEFAULT_LOCAL_TIMEZONE}', timezone('UTC', arrived)) AS wall FROM samples)
    GROUP BY ALL
"""

RECENCY_WEIGHTED_MEANS = f"""
    WITH {HISTORY_CTE}
    SELECT {BUCKET_KEYS}, count(*) AS sample_count, sum(w * x) / sum(w) AS weighted_seconds,
        sum(w) ** 2 / sum(w ** 2) AS effective_count
    FROM (
        SELECT *,
            0.5 ** ((max(arrived::date) OVER (PARTITION BY {BUCKET_KEYS}) - arrived::date) / 14) AS w
        FROM marked WHERE NOT out
    ) GROUP BY ALL
"""

MEDIAN_CONFIDENCE_INTERVALS = f"""
    WITH {HISTORY_CTE}
    SELECT * EXCLUDE (sorted, k), if(k >= 1, sorted[k], NULL)::int AS low_seconds,
        if(k >= 1, sorted[-k], NULL)::int AS high_seconds
    FROM (
        SELECT {BUCKET_KEYS}, count(*) AS sample_count, median(x) AS median_seconds,
            list_sort(list(x)) AS sorted, floor((count(*) + 1) / 2 - sqrt(count(*)))::bigint AS k
        FROM samples GROUP BY ALL
    )
"""


def _build_median_polish_query(iterations: int) -> str:
    if not iterations:
        return f"""
            SELECT {BUCKET_KEYS}, median(x) AS median_seconds, 0::double AS by_day, 0::double AS by_hour
            FROM samples GROUP BY ALL"""
    return f"""
        SELECT * REPLACE (
            median(median_seconds - by_day) OVER (PARTITION BY {PAIR_KEYS}, hour_of_day) AS by_hour)
        FROM (
            SELECT * REPLACE (
                median(median_seconds - by_hour) OVER (PARTITION BY {PAIR_KEYS}, day_of_week) AS by_day)
            FROM ({_build_median_polish_query(iterations - 1)})
        )"""


MEDIAN_POLISH = f"""
    WITH {HISTORY_CTE}, polished AS MATERIALIZED ({_build_median_polish_query(5)})
    SELECT {BUCKET_KEYS}, median_seconds, least(greatest(d.by_day + h.by_hour, 10), 1800)
        AS estimate_seconds
    FROM (SELECT DISTINCT {PAIR_KEYS}, day_of_week, by_day FROM polished) d
    JOIN (SELECT DISTINCT {PAIR_KEYS}, hour_of_day, by_hour FROM polished) h USING ({PAIR_KEYS})
    LEFT JOIN polished USING ({BUCKET_KEYS})
"""

TRIP_RUNNING_TIMES = f"""
    WITH {HISTORY_CTE},
    hops AS (
        SELECT *, arrived - INTERVAL 1 HOUR
            > lag(arrived) OVER (PARTITION BY vehicle_ref, trip_id ORDER BY arrived, id) AS starts
        FROM marked WHERE vehicle_ref <> '' AND trip_id <> ''
    )
    SELECT first(id ORDER BY arrived, id) AS first_id, vehicle_ref, trip_id,
        min(arrived) AS first_arrival, max(arrived) AS last_arrival, count(*) AS segment_count,
        sum(x)::bigint AS actual_seconds, sum(med) AS usual_seconds
    FROM (
        SELECT *, count(*) FILTER (starts)
            OVER (PARTITION BY vehicle_ref, trip_id ORDER BY arrived, id) AS trip
        FROM hops
    ) GROUP BY vehicle_ref, trip_id, trip
"""

SORTED_PAIR_DURATIONS = f"""
    WITH {HISTORY_CTE}
    SELECT {PAIR_KEYS}, list_sort(list(travel_time_seconds)) AS durations FROM samples GROUP BY ALL
"""
