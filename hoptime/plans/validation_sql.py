"""DuckDB SQL reference queries for the jobs in `validation`."""

from hoptime.plans.common_sql import (
    BUCKET_KEYS,
    HISTORY_CTE,
    PAIR_KEYS,
    ROUTE_PATTERN_CTE,
    PERCENTILE_AGGS,
    SPLIT_TIMESTAMP,
    flag_outliers,
)
from hoptime.plans.prediction_sql import FALLBACK_QUERY_BODY

_TRAIN_TEST_CTE = f"""
    {HISTORY_CTE},
    train AS (SELECT * FROM samples WHERE arrived < {SPLIT_TIMESTAMP}),
    tests AS (
        SELECT * FROM samples LEFT JOIN (
            SELECT {BUCKET_KEYS}, count(*) AS n, median(x) AS guess, {PERCENTILE_AGGS}, avg(x) AS mean,
                avg(x) FILTER (NOT out) AS clean_mean
            FROM ({flag_outliers("train")}) GROUP BY ALL
        ) USING ({BUCKET_KEYS})
        WHERE arrived >= {SPLIT_TIMESTAMP}
    )
"""

_TIMETABLE = f"(SELECT * FROM pattern QUALIFY place = min(place) OVER (PARTITION BY {PAIR_KEYS}))"

_ACCURACY_AGGS = """
    count(*) AS test_count, count(guess) AS predicted_count, avg(abs(guess - x)) AS mae_seconds,
    avg(guess - x) AS bias_seconds
"""
_IN_RANGE_SHARE_AGG = (
    "avg((x BETWEEN p10_seconds AND p90_seconds)::int) AS in_range_share"
)


def _join_weekly_cutoffs(keys: str) -> str:
    return f"(SELECT DISTINCT {keys}, week_start AS cut FROM samples) JOIN samples USING ({keys})"


ACCURACY_BY_WEEK_HOUR = f"""
    WITH {_TRAIN_TEST_CTE} SELECT day_of_week, hour_of_day, {_ACCURACY_AGGS}, {_IN_RANGE_SHARE_AGG} FROM tests GROUP BY ALL
"""

ACCURACY_BY_TRAFFIC = f"""
    WITH {_TRAIN_TEST_CTE}
    SELECT route_id,
        if(day_of_week < 5 AND (hour_of_day BETWEEN 11 AND 13 OR hour_of_day BETWEEN 20 AND 22),
            'busy', 'quiet') AS traffic,
        count(*) AS predicted_count, avg(x) AS mean_actual_seconds,
        avg(guess) AS mean_predicted_seconds, avg(abs(guess - x)) AS mae_seconds,
        median(abs(guess - x)) AS median_error_seconds
    FROM tests WHERE n > 0 GROUP BY ALL
"""

ACCURACY_BY_WEEK = f"""
    WITH {HISTORY_CTE}
    SELECT route_id, week_start, {_ACCURACY_AGGS}
    FROM samples LEFT JOIN (
        SELECT {BUCKET_KEYS}, cut AS week_start, median(x) AS guess
        FROM {_join_weekly_cutoffs(BUCKET_KEYS)} WHERE samples.week_start < cut GROUP BY ALL
    ) USING ({BUCKET_KEYS}, week_start) GROUP BY ALL
"""

ACCURACY_BY_RULE = f"""
    WITH {_TRAIN_TEST_CTE}
    SELECT route_id, rule, count(*) AS test_count, avg(abs(miss)) AS mae_seconds,
        sqrt(avg(miss * miss)) AS rmse_seconds
    FROM (
        SELECT route_id,
            unnest(['bucket_median', 'bucket_mean', 'clean_mean', 'pair_median']) AS rule,
            unnest([guess, mean, clean_mean, in_pair]) - x AS miss
        FROM tests JOIN (SELECT {PAIR_KEYS}, median(x) AS in_pair FROM train GROUP BY ALL) USING ({PAIR_KEYS})
        WHERE n > 0
    ) GROUP BY ALL
"""

ACCURACY_BY_SAMPLE_COUNT = f"""
    WITH {_TRAIN_TEST_CTE}
    SELECT (2 ** floor(log2(n)))::bigint AS band_start, count(*) AS test_count,
        avg(abs(guess - x) / x) AS mean_relative_error, {_IN_RANGE_SHARE_AGG}
    FROM tests WHERE n > 0 GROUP BY ALL
"""

HISTORY_VERSUS_SCHEDULE = f"""
    WITH {_TRAIN_TEST_CTE}, {ROUTE_PATTERN_CTE}
    SELECT route_id, count(*) AS test_count, avg(abs(guess - x)) AS history_mae,
        avg(abs(scheduled_seconds - x)) AS schedule_mae,
        count(*) FILTER (abs(guess - x) < abs(scheduled_seconds - x)) AS history_wins
    FROM tests JOIN {_TIMETABLE} USING ({PAIR_KEYS})
    WHERE n > 0 AND scheduled_seconds IS NOT NULL GROUP BY ALL
"""

SCHEDULE_DEVIATIONS = f"""
    WITH {HISTORY_CTE}, {ROUTE_PATTERN_CTE}
    SELECT {PAIR_KEYS}, if(day_of_week > 4, 'weekend', 'weekday') AS day_type, hour_of_day,
        count(*) AS sample_count, scheduled_seconds, median(x) AS median_seconds,
        median(x - scheduled_seconds) AS gap_seconds,
        avg((x > scheduled_seconds)::int) AS slower_share
    FROM samples JOIN {_TIMETABLE} USING ({PAIR_KEYS})
    WHERE scheduled_seconds IS NOT NULL GROUP BY ALL
"""

ACCURACY_BY_FALLBACK_LEVEL = f"""
    WITH {HISTORY_CTE},
    known AS (SELECT * FROM samples WHERE arrived < {SPLIT_TIMESTAMP}),
    asked AS (
        SELECT id AS request_id, {BUCKET_KEYS}, arrived AS wanted, x AS actual
        FROM samples WHERE arrived >= {SPLIT_TIMESTAMP}
    )
    SELECT level, count(*) AS test_count, avg(abs(predicted_seconds - actual)) AS mae_seconds,
        avg(predicted_seconds - actual) AS bias_seconds,
        avg(abs(predicted_seconds - actual) / actual) AS mean_relative_error
    FROM asked JOIN (WITH {FALLBACK_QUERY_BODY}) USING (request_id) GROUP BY ALL
"""

SPREAD_ACROSS_HOURS = f"""
    WITH {HISTORY_CTE},
    filled AS (SELECT * FROM marked QUALIFY count(*) OVER (PARTITION BY {BUCKET_KEYS}) >= 5)
    SELECT {PAIR_KEYS}, count(DISTINCT (day_of_week, hour_of_day)) AS bucket_count,
        count(*) AS sample_count, avg(abs(x - med)) AS within_seconds,
        avg(abs(med - in_pair)) AS between_seconds, between_seconds > within_seconds AS time_matters
    FROM (SELECT *, median(x) OVER (PARTITION BY {PAIR_KEYS}) AS in_pair FROM filled)
    GROUP BY {PAIR_KEYS} HAVING bucket_count >= 2
"""

SPLIT_HALF_DIFFERENCES = f"""
    WITH {HISTORY_CTE},
    halves AS (
        SELECT {BUCKET_KEYS}, median(x) FILTER (week(arrived) % 2 = 1) AS odd,
            median(x) FILTER (week(arrived) % 2 = 0) AS even
        FROM samples GROUP BY {BUCKET_KEYS} HAVING sum(week(arrived) % 2) BETWEEN 2 AND count(*) - 2
    )
    SELECT route_id, count(*) AS bucket_count, avg(abs(odd - even)) AS mean_gap_seconds,
        max(abs(odd - even)) AS max_gap_seconds,
        avg(abs(odd - even) / ((odd + even) / 2)) AS mean_relative_gap
    FROM halves GROUP BY ALL
"""

WEEKLY_DRIFT = f"""
    WITH {HISTORY_CTE}
    SELECT {BUCKET_KEYS}, cut AS week_start, count(*) AS sample_count, median(x) AS median_seconds,
        median(x) - lag(median(x)) OVER (PARTITION BY {BUCKET_KEYS} ORDER BY cut) AS change_seconds
    FROM {_join_weekly_cutoffs(BUCKET_KEYS)} WHERE samples.week_start <= cut GROUP BY {BUCKET_KEYS}, cut
"""

LEVEL_SHIFTS = f"""
    WITH {HISTORY_CTE},
    splits AS (
        SELECT {PAIR_KEYS}, cut AS shift_week, count(*) FILTER (week_start < cut) AS before_count,
            count(*) FILTER (week_start >= cut) AS after_count,
            median(x) FILTER (week_start < cut) AS before_median,
            median(x) FILTER (week_start >= cut) AS after_median
        FROM {_join_weekly_cutoffs(PAIR_KEYS)} GROUP BY ALL
    )
    SELECT * FROM splits WHERE least(before_count, after_count) >= 10
    QUALIFY 1 = row_number() OVER (
            PARTITION BY {PAIR_KEYS}
            ORDER BY before_count * after_count * abs(before_median - after_median) DESC,
                shift_week)
        AND greatest(before_median, after_median) >= 1.25 * least(before_median, after_median)
"""
