"""Convert between the stored history, which has string timestamps, and typed segments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptime.functions import times
from hoptime.functions.columns import blank_if_null, prevent_pushdown
from hoptime.operators.sequences import generate_surrogate_key
from hoptime.schemas import DURATION_COL
from hoptime.settings import CleaningSettings

ARRIVAL_COL = "arrive_time_utc"
DEPARTURE_COL = "depart_time_utc"
STORED_AT_COL = "recorded_at_utc"


def parse_history(history: DataFrame) -> DataFrame:
    """Parse the three timestamp columns (null if malformed) and replace null ids with ''."""
    return history.withColumn(
        ARRIVAL_COL, prevent_pushdown(times.parse_timestamp(ARRIVAL_COL))
    ).withColumns(
        {
            DEPARTURE_COL: times.parse_timestamp(DEPARTURE_COL),
            STORED_AT_COL: times.parse_timestamp(STORED_AT_COL),
            **blank_if_null("route_id", "direction_id", "vehicle_ref", "trip_id"),
        }
    )


def get_valid_arrivals(history: DataFrame) -> DataFrame:
    """Return parsed history rows with a valid arrival timestamp, regardless of duration."""
    return parse_history(history).filter(F.isnotnull(ARRIVAL_COL))


def is_duration_in_bounds(settings: CleaningSettings) -> Column:
    """Check whether a segment's duration is within the configured bounds for one hop."""
    return F.col(DURATION_COL).between(settings.min_seconds, settings.max_seconds)


def clamp_duration(seconds: Column, settings: CleaningSettings) -> Column:
    """Clamp a duration estimate to the configured bounds for one hop."""
    return F.least(
        F.greatest(seconds, F.lit(settings.min_seconds)), F.lit(settings.max_seconds)
    )


def extract_samples(
    history: DataFrame, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Return the segments used for statistics, with the UTC weekday and hour of arrival.

    A sample has an in-bounds duration and a valid arrival timestamp. Duplicates are not removed.
    """
    return get_valid_arrivals(
        history.filter(is_duration_in_bounds(settings))
    ).withColumns(times.week_hour(ARRIVAL_COL))


def with_calendar_columns(history: DataFrame) -> DataFrame:
    """Keep segments with a duration and a valid arrival timestamp, and add calendar columns."""
    return (
        get_valid_arrivals(history.filter(F.isnotnull(DURATION_COL)))
        .withColumns(
            {"arrive_date": times.utc_date(ARRIVAL_COL), **times.week_hour(ARRIVAL_COL)}
        )
        .withColumns({"time_bucket": times.time_bucket(), "day_type": times.day_type()})
    )


def filter_stored_before(history: DataFrame, cutoff_time: datetime) -> DataFrame:
    """Return the rows with a valid ingestion timestamp before `cutoff_time`."""
    return history.filter(times.parse_timestamp(STORED_AT_COL) < cutoff_time)


def to_history_rows(segments: DataFrame, key_col: str, last_id: int) -> DataFrame:
    """Convert typed segments to the history format, assigning new ids above `last_id`.

    `key_col` must uniquely identify each segment.
    """
    return segments.withColumns(
        {
            "id": generate_surrogate_key([key_col], above=last_id),
            DEPARTURE_COL: times.format_timestamp(DEPARTURE_COL),
            ARRIVAL_COL: times.format_timestamp(ARRIVAL_COL),
            STORED_AT_COL: times.format_timestamp(F.current_timestamp()),
        }
    )
