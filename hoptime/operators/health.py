"""Pipeline health metrics for the feed, the collectors and ingestion into storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoptime.functions import times
from hoptime.functions.columns import prevent_pushdown, first_match, null_if_blank
from hoptime.functions.times import DAY, HOUR, HOURS_PER_WEEK
from hoptime.operators import history, sequences
from hoptime.operators.feed import FIRST_ERROR_STATUS, open_polls
from hoptime.operators.history import ARRIVAL_COL, STORED_AT_COL
from hoptime.operators.sequences import SLICE_COL
from hoptime.sources.folders import materialize


def count_poll_outcomes(polls: DataFrame) -> DataFrame:
    """Count polls by outcome for each collector and hour."""
    failure_conditions = {
        "no_response": F.isnull("http_status"),
        "http_error": F.col("http_status") >= FIRST_ERROR_STATUS,
        "bad_json": F.col("failed"),
        "no_activities": F.size("activities") == 0,
    }
    hour_start = times.slice_start(times.time_slice("polled_at", HOUR), HOUR)
    return (
        open_polls(polls)
        .withColumn(
            "outcome", first_match(failure_conditions, otherwise="with_activities")
        )
        .groupBy("collector_id", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("poll_count"),
            *(
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in (*failure_conditions, "with_activities")
            ),
        )
    )


def find_collector_outages(polls: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between a collector's successful polls.

    `failed_polls` counts the attempts during the gap. Zero means the collector was not polling.
    """
    poll_times = (
        open_polls(polls)
        .groupBy("collector_id", "polled_at")
        .agg(
            F.count_if("failed").alias("failures"),
            F.bool_and("failed").alias("all_failed"),
        )
        .withColumn(SLICE_COL, times.time_slice("polled_at", threshold_seconds))
    )
    slice_window = Window.partitionBy("collector_id", SLICE_COL)
    polled_at = F.col("polled_at")
    failures = F.col("failures")
    succeeded_at = F.when(~F.col("all_failed"), polled_at)
    before_first_success = F.isnull("first_at") | (polled_at < F.col("first_at"))
    spans = (
        poll_times.withColumns(
            {
                "first_at": F.min(succeeded_at).over(slice_window),
                "last_at": F.max(succeeded_at).over(slice_window),
            }
        )
        .groupBy("collector_id", SLICE_COL, "first_at", "last_at")
        .agg(
            F.sum(F.when(before_first_success, failures).otherwise(0)).alias("leading"),
            F.sum(F.when(polled_at > F.col("last_at"), failures).otherwise(0)).alias(
                "trailing"
            ),
        )
    )

    collector_window = Window.partitionBy("collector_id").orderBy(SLICE_COL)
    boundary_failures = F.col("leading") + F.lag("trailing", default=0).over(
        collector_window
    )
    successful_spans = (
        spans.withColumn("failures", boundary_failures)
        .withColumn("failures", F.sum(failures).over(collector_window))
        .filter(F.isnotnull("first_at"))
        .withColumn("failed_polls", failures - F.lag(failures).over(collector_window))
    )
    return sequences.find_time_gaps(
        successful_spans, ["collector_id"], threshold_seconds
    ).select("collector_id", "gap_start", "gap_end", "gap_seconds", "failed_polls")


def compute_route_freshness(raw_df: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute how far each listed or observed route lags behind the latest arrival overall."""
    last_arrivals = materialize(
        history.get_valid_arrivals(raw_df)
        .groupBy("route_id")
        .agg(F.max(ARRIVAL_COL).alias("last_arrival"))
    )
    as_of = last_arrivals.agg(F.max("last_arrival")).scalar()

    # A UTC offset shifts a date by at most one day, so this string comparison keeps every row
    # from the last day while avoiding timestamp parsing for almost all other rows.
    could_be_recent = F.col(ARRIVAL_COL) >= F.date_sub(times.utc_date(as_of), 2).cast(
        "string"
    )
    last_day_counts = (
        history.get_valid_arrivals(raw_df.filter(could_be_recent))
        .filter(
            times.micros_between(ARRIVAL_COL, as_of) < DAY * times.MICROS_PER_SECOND
        )
        .groupBy("route_id")
        .agg(F.count("*").alias("last_day_count"))
    )
    return (
        last_arrivals.join(last_day_counts, "route_id", "left")
        .join(routes.select("route_id"), "route_id", "full")
        .select(
            "route_id",
            "last_arrival",
            times.seconds_between("last_arrival", as_of).alias("age_seconds"),
            F.zeroifnull("last_day_count").alias("last_day_count"),
            F.isnull("last_day_count").alias("is_stale"),
        )
    )


def compute_hourly_volume(arrivals: DataFrame) -> DataFrame:
    """Count segments, routes and vehicles for every hour of the history, including empty hours."""
    hour = F.col("hour")
    hourly_counts = materialize(
        arrivals.groupBy(times.time_slice(ARRIVAL_COL, HOUR).alias("hour")).agg(
            F.count("*").alias("segment_count"),
            F.count_distinct(null_if_blank("route_id")).alias("route_count"),
            F.count_distinct(null_if_blank("vehicle_ref")).alias("vehicle_count"),
        )
    )
    # Explode weeks first, then hours, so an outlier date centuries away cannot create a huge array.
    week_starts = F.sequence("first", "last", F.lit(HOURS_PER_WEEK))
    hours_in_week = F.sequence(hour, F.least(hour + (HOURS_PER_WEEK - 1), "last"))
    hour_spine = (
        hourly_counts.agg(F.min(hour).alias("first"), F.max(hour).alias("last"))
        .select("last", F.explode(week_starts).alias("hour"))
        .select(F.explode(hours_in_week).alias("hour"))
    )
    hour_of_week_window = Window.partitionBy(F.pmod(hour, HOURS_PER_WEEK)).orderBy(hour)
    return (
        hour_spine.join(hourly_counts, "hour", "left")
        .fillna(0)
        .select(
            times.slice_start(hour, HOUR).alias("hour_start"),
            "segment_count",
            "route_count",
            "vehicle_count",
            F.lag("segment_count").over(hour_of_week_window).alias("week_ago_count"),
        )
    )


def find_arrival_gaps(
    arrivals: DataFrame, city_seconds: int = HOUR, route_seconds: int = DAY
) -> DataFrame:
    """Find periods with no arrivals, using separate city-wide and per-route thresholds."""
    keys = ["scope", "route_id"]
    scopes = F.create_map(
        F.lit("city"), F.lit(""), F.lit("route"), null_if_blank("route_id")
    )
    scoped_arrivals = arrivals.select(
        ARRIVAL_COL, F.explode(scopes).alias(*keys)
    ).dropna(subset="route_id")
    is_city = F.col("scope") == "city"
    threshold_seconds = (
        F.when(is_city, city_seconds).otherwise(route_seconds).cast("bigint")
    )
    spans = sequences.aggregate_time_spans(
        scoped_arrivals, keys, ARRIVAL_COL, threshold_seconds
    )
    return sequences.find_time_gaps(spans, keys, threshold_seconds).select(
        *keys, "gap_start", "gap_end", "gap_seconds"
    )


def compute_ingestion_lag(
    arrivals: DataFrame, late_threshold_seconds: int = HOUR
) -> DataFrame:
    """Summarize the lag between segment arrival and ingestion, per ingestion date."""
    lag, n = F.col("lag"), F.col("n")
    lag_counts = (
        arrivals.withColumn(STORED_AT_COL, prevent_pushdown(F.col(STORED_AT_COL)))
        .filter(F.isnotnull(STORED_AT_COL))
        .groupBy(
            times.utc_date(STORED_AT_COL).alias("stored_date"),
            times.seconds_between(ARRIVAL_COL, STORED_AT_COL).alias("lag"),
        )
        .agg(F.count("*").alias("n"))
    )
    return (
        sequences.with_ranks(lag_counts, ["stored_date"], "lag")
        .groupBy("stored_date")
        .agg(
            F.sum(n).alias("row_count"),
            F.sum(F.when(lag > late_threshold_seconds, n).otherwise(0)).alias(
                "late_count"
            ),
            F.sum(F.when(lag < 0, n).otherwise(0)).alias("early_count"),
            sequences.median_from_ranks("lag").alias("median_lag_seconds"),
            sequences.value_at_rank("lag", F.col("total") * 9 / 10).alias(
                "p90_lag_seconds"
            ),
            F.max(lag).alias("max_lag_seconds"),
        )
    )
