from datetime import datetime, timedelta

from pyspark.sql import functions as F

from hoptime.functions import times
from tests.odd_city import INVALID_TIMESTAMPS
from tests.support import MONDAY, at, evaluate

INSTANTS = [
    at(0),
    at(-0.000001),
    at(59.195),
    at(6 * 86400 + 23.99 * 3600),
    at(-3e9 - 0.5),
    at(9e9),
]


def test_parse_timestamp_respects_utc_offset(spark):
    iso_strings = [
        "2025-03-03T00:00:00Z",
        "2025-03-02T19:00:00.5-05:00",
        "2024-02-29T23:59:59.000001+05:45",
    ]
    parsed = evaluate(spark, times.parse_timestamp("value"), "string", iso_strings)
    assert parsed == [datetime.fromisoformat(text) for text in iso_strings]


def test_parse_timestamp_returns_null_for_incomplete_or_invalid_input(spark):
    parsed = evaluate(
        spark, times.parse_timestamp("value"), "string", [*INVALID_TIMESTAMPS, None]
    )
    assert set(parsed) == {None}


def test_format_timestamp_matches_python_isoformat(spark):
    formatted = evaluate(spark, times.format_timestamp("value"), "timestamp", INSTANTS)
    assert formatted == [instant.isoformat() for instant in INSTANTS]


def test_calendar_fields_use_utc_before_and_after_epoch(spark):
    fields = F.struct(
        times.utc_date("value").alias("date"),
        times.week_start("value").alias("monday"),
        times.time_bucket(times.day_of_week("value"), times.hour_of_day("value")).alias(
            "label"
        ),
    )
    assert evaluate(spark, fields, "timestamp", INSTANTS) == [
        {
            "date": instant.date(),
            "monday": instant.date() - timedelta(instant.weekday()),
            "label": f"{times.WEEKDAY_NAMES[instant.weekday()][:3]}-{instant.hour:02d}",
        }
        for instant in INSTANTS
    ]


def test_durations_are_truncated_toward_zero_after_subtracting(spark):
    elapsed_seconds = times.seconds_between(
        F.lit(MONDAY + timedelta(seconds=0.9)), "value"
    )
    end_times = [at(11.1), at(10.8), at(0), at(-1)]
    assert evaluate(spark, elapsed_seconds, "timestamp", end_times) == [10, 9, 0, -1]


def test_formats_hours_as_am_pm(spark):
    formatted = evaluate(spark, times.format_12_hour("value"), "int", [0, 9, 12, 17])
    assert formatted == ["12 AM", "9 AM", "12 PM", "5 PM"]
