"""Expected output of the jobs in `coverage`, as DuckDB SQL."""

from hoptime.plans.common_sql import (
    BUCKET_KEYS,
    HISTORY_CTE,
    PAIR_KEYS,
    ROUTE_PATTERN_CTE,
)

_BUCKET_SIZES = (
    f"(SELECT {BUCKET_KEYS}, count(*) AS sample_count FROM samples GROUP BY ALL)"
)

TOTALS = f"""
    WITH {HISTORY_CTE}
    SELECT (SELECT count(*) FROM raw_segments) AS raw_count,
        count(*) FILTER (NOT out) AS kept_count, count(*) FILTER (out) AS outlier_count,
        count(DISTINCT ({PAIR_KEYS})) FILTER (NOT out) AS distinct_pairs,
        (SELECT count(*) FROM {_BUCKET_SIZES} WHERE sample_count < 5) AS low_coverage_count
    FROM marked
"""

TOP_ROUTES = f"""
    WITH {HISTORY_CTE}
    SELECT route_id, row_number() OVER (ORDER BY count(*) DESC, route_id)::int AS route_rank,
        count(*) AS kept_count
    FROM marked WHERE NOT out GROUP BY route_id QUALIFY route_rank <= 15
"""

LOW_COVERAGE_BUCKETS = f"""
    WITH {HISTORY_CTE}
    SELECT * FROM {_BUCKET_SIZES} WHERE sample_count < 5 ORDER BY sample_count, {BUCKET_KEYS} LIMIT 20
"""

ROUTE_COVERAGE = f"""
    WITH {HISTORY_CTE}
    SELECT route_id,
        CASE WHEN count(id) = 0 THEN 'missing' WHEN count(listed) = 0 THEN 'unlisted'
            ELSE 'present' END AS status,
        count(id) AS kept_count, count(DISTINCT arrived::date) AS active_days,
        min(arrived)::date AS first_date, max(arrived)::date AS last_date,
        coalesce(last_date - first_date >= 60, false) AS enough_history
    FROM (SELECT * FROM marked WHERE NOT out)
    FULL JOIN (SELECT route_id, true AS listed FROM bus_routes) USING (route_id)
    GROUP BY route_id
"""

PAIR_COVERAGE = f"""
    WITH {HISTORY_CTE}, {ROUTE_PATTERN_CTE},
    planned AS (
        SELECT {PAIR_KEYS}, sum(sample_count) AS n, count(*) FILTER (sample_count >= 5) AS filled
        FROM (SELECT DISTINCT {PAIR_KEYS} FROM pattern) LEFT JOIN {_BUCKET_SIZES} USING ({PAIR_KEYS})
        GROUP BY ALL
    )
    SELECT route_id, direction_id, count(to_stop_id) AS planned_pairs, count(n) AS observed_pairs,
        count(*) FILTER (n >= 2) AS repeated_pairs,
        repeated_pairs / nullif(planned_pairs, 0) AS repeated_share,
        sum(filled)::bigint AS filled_buckets
    FROM planned GROUP BY route_id, direction_id
"""

EXACT_CUMULATIVE_COVERAGE = f"""
    WITH {HISTORY_CTE}
    SELECT w.week_start, count(*) AS sample_count, count(DISTINCT ({PAIR_KEYS})) AS pair_count,
        count(DISTINCT ({BUCKET_KEYS})) AS bucket_count,
        count(DISTINCT nullif(vehicle_ref, '')) AS vehicle_count
    FROM (SELECT DISTINCT week_start FROM samples) w JOIN samples s ON s.week_start <= w.week_start
    GROUP BY ALL
"""
