"""Data quality checks for invalid, duplicate and implausible records in the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptime.functions.columns import blank_if_null, prevent_pushdown, first_match
from hoptime.functions.times import parse_timestamp, seconds_between
from hoptime.operators.history import ARRIVAL_COL, DEPARTURE_COL
from hoptime.operators.joins import lookup
from hoptime.schemas import DURATION_COL
from hoptime.settings import CleaningSettings

MOVEMENT_KEYS = (
    "vehicle_ref",
    "from_stop_id",
    "to_stop_id",
    DEPARTURE_COL,
    ARRIVAL_COL,
)


def with_validation_errors(history: DataFrame, settings: CleaningSettings) -> DataFrame:
    """Add `reason` (the first failed check, or null for valid rows) and `dropped_by_cleaning`.

    Cleaning only drops rows with an invalid duration or arrival time, so rows that fail the other
    checks still reach the statistics unless they are quarantined here.
    """
    duration = F.col(DURATION_COL)
    from_stop = F.col("from_stop_id")
    to_stop = F.col("to_stop_id")
    cleaning_checks = {
        "no_duration": duration.isNull(),
        "too_short": duration < settings.min_seconds,
        "too_long": duration > settings.max_seconds,
        "bad_arrival": F.isnull("arrived"),
    }
    additional_checks = {
        "bad_departure": F.isnull("departed"),
        "no_stop": (from_stop == "") | (to_stop == ""),
        "same_stop": from_stop == to_stop,
        "duration_mismatch": duration != seconds_between("departed", "arrived"),
    }
    return (
        history.withColumn("arrived", prevent_pushdown(parse_timestamp(ARRIVAL_COL)))
        .withColumn("departed", prevent_pushdown(parse_timestamp(DEPARTURE_COL)))
        .withColumn("reason", first_match(cleaning_checks | additional_checks))
        .withColumn("dropped_by_cleaning", F.col("reason").isin(*cleaning_checks))
        .drop("arrived", "departed")
    )


def deduplicate_movements(df: DataFrame) -> DataFrame:
    """Deduplicate movements, keeping the row with the smallest id and summing `copies`.

    Safe to apply incrementally: the result is the same however the input is split into batches.
    """
    first_row = F.min(
        F.struct("id", "route_id", "direction_id", "trip_id", DURATION_COL)
    ).alias("first")
    return (
        df.withColumns(blank_if_null("vehicle_ref"))
        .groupBy(*MOVEMENT_KEYS)
        .agg(first_row, F.sum("copies").alias("copies"))
        .select("first.*", *MOVEMENT_KEYS, "copies")
    )


def detect_stop_flapping(history: DataFrame, max_seconds: int = 60) -> DataFrame:
    """Find movements of at most `max_seconds` that immediately return to the previous stop.

    `reversed_id` is the id of the movement being reversed, or the smallest id if it has duplicates.
    """
    from_stop = F.col("from_stop_id")
    to_stop = F.col("to_stop_id")
    movements = history.filter((F.col("vehicle_ref") != "") & (from_stop != to_stop))
    outbound_movements = (
        movements.withColumn(
            "turned_at", prevent_pushdown(parse_timestamp(ARRIVAL_COL))
        )
        .filter(F.isnotnull("turned_at"))
        .groupBy(
            "vehicle_ref",
            to_stop.alias("from_stop_id"),
            from_stop.alias("to_stop_id"),
            "turned_at",
        )
        .agg(F.min("id").alias("reversed_id"))
    )
    short_movements = movements.filter(F.col(DURATION_COL).between(0, max_seconds))
    return_candidates = short_movements.withColumn(
        "turned_at", parse_timestamp(DEPARTURE_COL)
    )
    join_keys = ["vehicle_ref", "from_stop_id", "to_stop_id", "turned_at"]
    return lookup(
        return_candidates, outbound_movements, join_keys, "inner", spread_by=["id"]
    ).select(
        "id", "reversed_id", "vehicle_ref", "from_stop_id", "to_stop_id", DURATION_COL
    )
