"""Timestamp parsing, formatting and UTC calendar expressions.

Calendar fields use epoch arithmetic because built-ins such as `hour` and `to_date` depend on the
session time zone. This keeps time buckets consistent across clusters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoptime.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
HOUR = 3600
DAY = 24 * HOUR
HOURS_PER_WEEK = 168

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
_EPOCH_WEEKDAY = WEEKDAY_NAMES.index("Thursday")

_ISO_WITH_ZONE = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
    r"(?:Z|[+-]\d\d:[0-5]\d)\z"
)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a full ISO-8601 timestamp with `Z` or a UTC offset; return null for any other input.

    A plain cast would also accept partial or zoneless timestamps and infer the missing parts.
    """
    text = as_column(text)
    return F.when(text.rlike(_ISO_WITH_ZONE), text.try_cast("timestamp"))


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp in UTC as `2025-03-16T12:39:04.195000+00:00`, omitting a zero fraction."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), DAY)
    micros = F.pmod(F.unix_micros(timestamp), MICROS_PER_SECOND)
    return F.format_string(
        "%sT%02d:%02d:%02d%s+00:00",
        utc_date(timestamp).cast("string"),
        hour_of_day(timestamp),
        F.floor(second_of_day % HOUR / 60),
        second_of_day % 60,
        F.when(micros > 0, F.format_string(".%06d", micros)).otherwise(""),
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from `start` to `end`, truncating the difference toward zero."""
    return F.call_function("div", micros_between(start, end), F.lit(MICROS_PER_SECOND))


def gap_exceeds(
    start: ColumnOrName, end: ColumnOrName, seconds: int | Column
) -> Column:
    """Return whether `end` is more than `seconds` after `start`, at microsecond precision."""
    return micros_between(start, end) > seconds * MICROS_PER_SECOND


def time_slice(timestamp: ColumnOrName, window_seconds: int | Column) -> Column:
    """Return the index, counted from the epoch, of the tumbling window containing `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / window_seconds)


def slice_start(index: ColumnOrName, window_seconds: int) -> Column:
    """Return the start timestamp of the window with the given `time_slice` index."""
    return F.timestamp_seconds(as_column(index) * window_seconds)


def epoch_day(timestamp: ColumnOrName) -> Column:
    """Return the number of UTC days since 1970-01-01."""
    return time_slice(timestamp, DAY).cast("int")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(epoch_day(timestamp))


def day_of_week(timestamp: ColumnOrName) -> Column:
    """Return the UTC day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.pmod(epoch_day(timestamp) + _EPOCH_WEEKDAY, 7)


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(time_slice(timestamp, HOUR), 24).cast("int")


def week_hour(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the `day_of_week` and `hour_of_day` bucket columns as a `withColumns` mapping."""
    return {
        "day_of_week": day_of_week(timestamp),
        "hour_of_day": hour_of_day(timestamp),
    }


def hour_of_week(
    day: ColumnOrName = "day_of_week", hour: ColumnOrName = "hour_of_day"
) -> Column:
    """Combine a bucket's day and hour into an hour-of-week index, from 0 to 167."""
    return as_column(day) * 24 + as_column(hour)


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the UTC week."""
    return F.date_from_unix_date(epoch_day(timestamp) - day_of_week(timestamp))


def is_weekend(day: ColumnOrName = "day_of_week") -> Column:
    """Return whether a day-of-week index is Saturday or Sunday."""
    return as_column(day) >= WEEKDAY_NAMES.index("Saturday")


def day_type(day: ColumnOrName = "day_of_week") -> Column:
    """Classify a day-of-week index as 'weekend' or 'weekday'."""
    return F.when(is_weekend(day), "weekend").otherwise("weekday")


def hour_of_day_type() -> Column:
    """Encode a bucket's hour as 0 to 23 on weekdays and 24 to 47 on weekends."""
    return hour_of_week(day=is_weekend().cast("int"))


def weekday_name(day: ColumnOrName = "day_of_week") -> Column:
    """Return the English name for a day-of-week index, regardless of the JVM locale."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), day)


def time_bucket(
    day: ColumnOrName = "day_of_week", hour: ColumnOrName = "hour_of_day"
) -> Column:
    """Return a time bucket label such as 'Mon-07'."""
    padded_hour = F.lpad(as_column(hour).cast("string"), 2, "0")
    return F.concat(F.substring(weekday_name(day), 1, 3), F.lit("-"), padded_hour)


def format_12_hour(hour: ColumnOrName = "hour_of_day") -> Column:
    """Format an hour in 12-hour notation, such as '12 AM' or '5 PM'."""
    hour = as_column(hour)
    hour_12 = (hour + 11) % 12 + 1
    return F.concat(hour_12.cast("string"), F.when(hour < 12, " AM").otherwise(" PM"))
