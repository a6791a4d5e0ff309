"""DuckDB SQL for the exactly computable parts of the jobs in `learning`, and their baselines."""

from hoptime.plans.common_sql import (
    HISTORY_CTE,
    PAIR_KEYS,
    SPLIT_TIMESTAMP,
    nearest_rank,
)

DELAY_CARRYOVER = f"""
    WITH {HISTORY_CTE},
    chained AS (
        SELECT b.id, b.route_id, ln(b.x / b.med) AS delay, arg_min(ln(a.x / a.med), a.id) AS before
        FROM marked a JOIN marked b ON a.vehicle_ref = b.vehicle_ref AND a.id <> b.id
            AND a.to_stop_id = b.from_stop_id AND a.arrived = b.departed
        WHERE b.vehicle_ref <> '' GROUP BY ALL
    )
    SELECT route_id, count(*) AS sample_count,
        if(count(DISTINCT before) > 1, covar_pop(delay, before) / var_pop(before), NULL) AS slope,
        avg(delay) - slope * avg(before) AS intercept
    FROM chained GROUP BY route_id HAVING count(*) >= 30
"""

_TIME_BLOCK_RATIOS = ", ".join(
    f"coalesce(median(x) FILTER (hour_of_day // 3 = {block}) / median(x), 1)"
    for block in range(8)
)

DAILY_PROFILES = f"""
    WITH {HISTORY_CTE}
    SELECT {PAIR_KEYS}, [{_TIME_BLOCK_RATIOS}] AS profile FROM samples GROUP BY {PAIR_KEYS} HAVING count(*) >= 20
"""

NAIVE_PREDICTIONS = f"""
    WITH {HISTORY_CTE}, train AS (SELECT * FROM samples WHERE arrived < {SPLIT_TIMESTAMP})
    SELECT id, travel_time_seconds AS actual_seconds,
        coalesce(in_pair, (SELECT median(x) FROM train)) AS predicted_seconds,
        (SELECT {nearest_rank("x", 1)} FROM train) AS low_seconds,
        (SELECT {nearest_rank("x", 9)} FROM train) AS high_seconds
    FROM samples LEFT JOIN (SELECT {PAIR_KEYS}, median(x) AS in_pair FROM train GROUP BY ALL)
    USING ({PAIR_KEYS})
    WHERE arrived >= {SPLIT_TIMESTAMP}
"""
