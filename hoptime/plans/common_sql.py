"""Shared DuckDB SQL fragments. Timestamps are timezone-naive and in UTC."""

from hoptime import schemas
from hoptime.settings import DEFAULT_SPLIT

PAIR_KEYS = ", ".join(schemas.PAIR)
BUCKET_KEYS = ", ".join(schemas.BUCKET)
SPLIT_TIMESTAMP = f"TIMESTAMP '{DEFAULT_SPLIT:%Y-%m-%d %H:%M:%S}'"

_ISO_TIMESTAMP_REGEX = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-8]):[0-5]\d)"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses an ISO 8601 string to a UTC timestamp, or null if it is invalid."""
    return f"""
        CASE WHEN regexp_full_match({text}, '{_ISO_TIMESTAMP_REGEX}') AND {text} NOT LIKE '0000%'
        THEN timezone('UTC', try_cast({text} AS timestamptz)) END"""


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the number of whole seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def nearest_rank(value: str, decile: int) -> str:
    """Return SQL for a nearest-rank percentile: the value at rank ceil(n * decile / 10)."""
    return f"list_sort(list({value}))[({decile} * count({value}) + 9) // 10]"


def flag_outliers(source: str, keys: str = BUCKET_KEYS, z_cutoff: str = "6") -> str:
    """Return SQL that adds the group median, MAD and a modified z-score outlier flag to `source`."""
    return f"""
        SELECT *,
            coalesce(abs(0.6745::double * (x - med) / nullif(dev, 0)) > {z_cutoff}, false) AS out
        FROM {source}
        JOIN (SELECT {keys}, median(x) AS med, mad(x) AS dev FROM {source} GROUP BY ALL)
        USING ({keys})"""


PERCENTILE_AGGS = (
    f"{nearest_rank('x', 1)} AS p10_seconds, {nearest_rank('x', 9)} AS p90_seconds"
)

ROBUST_STATS_AGGS = f"count(*) AS sample_count, median(x) AS median_seconds, mad(x) AS mad_seconds, {PERCENTILE_AGGS}"

HISTORY_CTE = f"""
    typed AS (
        SELECT id, coalesce(route_id, '') AS route_id, coalesce(direction_id, '') AS direction_id,
            coalesce(vehicle_ref, '') AS vehicle_ref, coalesce(trip_id, '') AS trip_id,
            from_stop_id, to_stop_id, travel_time_seconds, travel_time_seconds::double AS x,
            {parse_timestamp("depart_time_utc")} AS departed,
            {parse_timestamp("arrive_time_utc")} AS arrived,
            {parse_timestamp("recorded_at_utc")} AS stored
        FROM raw_segments
    ),
    arrivals AS (
        SELECT *, (isodow(arrived) - 1)::int AS day_of_week, hour(arrived)::int AS hour_of_day,
            date_trunc('week', arrived)::date AS week_start
        FROM typed WHERE arrived IS NOT NULL
    ),
    samples AS (SELECT * FROM arrivals WHERE x BETWEEN 10 AND 1800),
    marked AS ({flag_outliers("samples")})
"""

JOIN_MEDIANS = f"""
    LEFT JOIN (SELECT {BUCKET_KEYS}, median(x) AS in_bucket FROM samples GROUP BY ALL) USING ({BUCKET_KEYS})
    LEFT JOIN (SELECT {PAIR_KEYS}, median(x) AS in_pair FROM samples GROUP BY ALL) USING ({PAIR_KEYS})
"""

ROUTE_PATTERN_CTE = """
    pattern AS (
        SELECT route_id, direction_id, stop_id AS from_stop_id, scheduled_seconds,
            lead(stop_id) OVER along AS to_stop_id, row_number() OVER along AS place
        FROM route_stops
        WINDOW along AS (PARTITION BY route_id, direction_id ORDER BY stop_sequence)
    )
"""

SEGMENT_COLS = """
    route_id, direction_id, vehicle_ref, trip_id, from_stop_id, to_stop_id,
    depart_time_utc, arrive_time_utc, travel_time_seconds
"""

SAVED_STATE_REPORTS = f"""
    SELECT vehicle_ref, coalesce(route_id, '') AS route_id,
        coalesce(direction_id, '') AS direction_id, coalesce(trip_id, '') AS trip_id,
        current_stop_id AS next_stop_id, {parse_timestamp("current_stop_first_seen_utc")} AS recorded_at
    FROM vehicle_state WHERE current_stop_id <> ''
"""


def build_tracking_ctes(
    source: str, order_by: str, partition_by: str = "vehicle_ref"
) -> str:
    """Return the CTEs `steps`, `runs`, `segments` and `final_state` for the reports in `source`."""
    window = f"WINDOW w AS (PARTITION BY {partition_by} ORDER BY {order_by})"
    return f"""
    neighbours AS (
        SELECT *, lag(next_stop_id) OVER w AS from_stop_id, lag(route_id) OVER w AS last_route,
            lag(direction_id) OVER w AS last_direction, lag(trip_id) OVER w AS last_trip,
            row_number() OVER w AS step
        FROM {source} {window}
    ),
    steps AS (
        SELECT *, count(*) FILTER (from_stop_id IS DISTINCT FROM next_stop_id) OVER w AS run
        FROM neighbours {window}
    ),
    runs AS (
        SELECT *, lag(recorded_at) OVER w AS depart_time_utc,
            {seconds_between("lag(recorded_at) OVER w", "recorded_at")} AS took
        FROM steps WHERE from_stop_id IS DISTINCT FROM next_stop_id {window}
    ),
    segments AS (
        SELECT * REPLACE (
                if(last_route = '', route_id, last_route) AS route_id,
                if(last_direction = '', direction_id, last_direction) AS direction_id,
                if(last_trip = '', trip_id, last_trip) AS trip_id
            ),
            next_stop_id AS to_stop_id, recorded_at AS arrive_time_utc,
            took::int AS travel_time_seconds
        FROM runs WHERE took BETWEEN 10 AND 3600
    ),
    final_state AS (
        SELECT vehicle_ref, s.route_id, s.direction_id, s.trip_id,
            s.next_stop_id AS current_stop_id, r.recorded_at AS first_seen
        FROM steps s JOIN runs r USING (vehicle_ref, run)
        QUALIFY s.step = max(s.step) OVER (PARTITION BY vehicle_ref)
    )"""
