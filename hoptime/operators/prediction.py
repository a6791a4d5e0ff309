"""Predict travel times from historical samples, along with the supporting sample counts.

A request without a direction pools all directions. Samples are therefore keyed twice, by their own
direction and by null, so that one null-safe lookup serves both kinds of request. Predictions are
computed once per distinct lookup key, so a frequently requested hop costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptime.functions import times
from hoptime.functions.columns import blank_if_null, first_match, null_if_blank
from hoptime.operators import patterns
from hoptime.operators.history import ARRIVAL_COL, STORED_AT_COL
from hoptime.operators.joins import lookup, prefilter
from hoptime.operators.statistics import (
    with_summary_stats,
    count_durations,
    build_histograms,
    compute_medians,
    aggregate_per_group,
    weighted_median,
)
from hoptime.schemas import BUCKET, LINE_KEYS, PAIR, DURATION_COL, WEEK_HOUR_KEYS
from hoptime.settings import MIN_BUCKET_SAMPLES

ESTIMATE_COLS = ("predicted_seconds", "mean_seconds", "p10_seconds", "p90_seconds")

_ESTIMATE_FIELDS = ", ".join(f"{name} double" for name in ESTIMATE_COLS)

PREDICTIONS_SCHEMA = (
    f"request_id bigint NOT NULL, sample_count bigint NOT NULL, {_ESTIMATE_FIELDS}"
)

PREDICTION_LOOKUP_SCHEMA = f"""
    route_id string NOT NULL, direction_id string,
    from_stop_id string NOT NULL, to_stop_id string NOT NULL,
    day_of_week int NOT NULL, hour_of_day int NOT NULL,
    sample_count bigint NOT NULL, {_ESTIMATE_FIELDS}
"""

HOP_KEYS = ("route_id", "from_stop_id", "to_stop_id")

_REQUEST_KEYS = ("request_id",)

# Key columns of a multi-stop request, renamed to avoid colliding with those of its individual hops.
_RIDE_KEYS = (
    "route_id",
    "asked_direction",
    "first_stop_id",
    "last_stop_id",
    *WEEK_HOUR_KEYS,
)

_FALLBACK_LEVELS = ("bucket", "day_type_hour", "hour", "pair")


def prepare_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add the UTC weekday and hour of `travel_at`."""
    return requests.distinct().withColumns(times.week_hour("travel_at"))


def add_pooled_direction_rows(df: DataFrame) -> DataFrame:
    """Add a copy of each row with a null `direction_id`, which represents all directions."""
    return df.withColumn(
        "direction_id", F.explode(F.array("direction_id", F.lit(None)))
    )


def prefilter_requested_samples(
    samples: DataFrame, prepared_requests: DataFrame
) -> DataFrame:
    """Prefilter samples by requested hop, weekday and hour. Some unmatched samples may remain."""
    return prefilter(samples, prepared_requests, [*HOP_KEYS, *WEEK_HOUR_KEYS])


def _with_pooled_histograms(buckets: DataFrame) -> DataFrame:
    """Return the bucket histograms plus all-direction histograms keyed by a null direction.

    Rows are repartitioned before being duplicated, so each histogram is shuffled once. A pooled
    histogram has one bin per duration and direction, giving the same ranks and sums as merged bins.
    """
    bins = F.sort_array(F.flatten(F.collect_list("histogram")))
    return (
        add_pooled_direction_rows(buckets.repartition(*HOP_KEYS, *WEEK_HOUR_KEYS))
        .groupBy(F.xxhash64(*BUCKET).alias("sort_key"), *BUCKET)
        .agg(bins.alias("histogram"), F.sum("sample_count").alias("sample_count"))
        .drop("sort_key")
    )


def answer_book(samples: DataFrame) -> DataFrame:
    """Build the prediction lookup table for every bucket with samples, including outliers."""
    buckets = build_histograms(count_durations(samples, BUCKET), BUCKET)
    return (
        with_summary_stats(_with_pooled_histograms(buckets))
        .withColumnRenamed("median_seconds", "predicted_seconds")
        .select(*BUCKET, "sample_count", *ESTIMATE_COLS)
    )


def lookup_predictions(lookup_df: DataFrame, prepared_requests: DataFrame) -> DataFrame:
    """Left join prepared requests to a lookup table. Unmatched rows get a `sample_count` of 0."""
    predictions = lookup(prepared_requests, lookup_df, BUCKET, spread_by=_REQUEST_KEYS)
    return predictions.withColumn("sample_count", F.zeroifnull("sample_count"))


def predict(samples: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request with the median, mean, p10, p90 and count of its matching samples."""
    prepared_requests = prepare_requests(requests)
    return lookup_predictions(
        answer_book(prefilter_requested_samples(samples, prepared_requests)),
        prepared_requests,
    )


def predict_with_new_sample_count(
    samples: DataFrame, requests: DataFrame, is_new: Column
) -> DataFrame:
    """Return each request with its median duration and its total and new sample counts."""
    prepared_requests = prepare_requests(requests)
    lookup_df = (
        add_pooled_direction_rows(
            prefilter_requested_samples(samples, prepared_requests)
        )
        .groupBy(*BUCKET)
        .agg(
            F.count("*").alias("sample_count"),
            F.count_if(is_new).alias("new_sample_count"),
            F.median(DURATION_COL).alias("predicted_seconds"),
        )
    )
    return lookup_predictions(lookup_df, prepared_requests).fillna(
        {"new_sample_count": 0}
    )


def format_predictions(
    predictions: DataFrame, routes: DataFrame, stops: DataFrame
) -> DataFrame:
    """Format each non-null prediction as a sentence for riders. Missing names fall back to ids."""
    enriched = lookup(
        predictions.filter(F.isnotnull("predicted_seconds")), routes, ["route_id"]
    )
    for prefix in ("from", "to"):
        stop_names = stops.withColumnsRenamed(
            {"stop_id": f"{prefix}_stop_id", "stop_name": f"{prefix}_name"}
        )
        enriched = lookup(enriched, stop_names, [f"{prefix}_stop_id"])

    # Medians are multiples of 0.5 seconds, so the decimal cast is exact and ties reliably round up.
    minutes = F.round(F.col("predicted_seconds").cast("decimal(12, 1)") / 60, 1)
    sentence = F.format_string(
        "%s, %s → %s, %s at %s usually takes ~%s minutes",
        F.coalesce(null_if_blank("published_name"), "route_id"),
        F.coalesce(null_if_blank("from_name"), "from_stop_id"),
        F.coalesce(null_if_blank("to_name"), "to_stop_id"),
        times.weekday_name(),
        times.format_12_hour(),
        minutes.cast("string"),
    )
    return enriched.select("request_id", "sample_count", sentence.alias("statement"))


def count_unanswered_requests(samples: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the requests per route that have no samples or fewer than `MIN_BUCKET_SAMPLES`."""
    prepared_requests = prepare_requests(requests)
    sample_counts = (
        add_pooled_direction_rows(
            prefilter_requested_samples(samples, prepared_requests)
        )
        .groupBy(*BUCKET)
        .agg(F.count("*").alias("sample_count"))
    )
    has_samples = F.col("sample_count") > 0
    return (
        lookup_predictions(sample_counts, prepared_requests)
        .withColumns(blank_if_null("route_id"))
        .groupBy("route_id")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(~has_samples).alias("unanswered_count"),
            F.count_if(
                has_samples & (F.col("sample_count") < MIN_BUCKET_SAMPLES)
            ).alias("thin_count"),
            F.avg(has_samples.cast("int")).alias("answered_share"),
        )
    )


def _explode_fallback_levels(df: DataFrame) -> DataFrame:
    """Explode to one row per fallback level, adding `width` (0 is the finest) and a time `slot`."""
    slots = F.array(
        times.hour_of_week(), times.hour_of_day_type(), "hour_of_day", F.lit(0)
    )
    return df.select("*", F.posexplode(slots).alias("width", "slot"))


def build_fallback_lookup(
    samples: DataFrame, prepared_requests: DataFrame
) -> DataFrame:
    """Compute each requested bucket's median at the finest time `level` with enough samples.

    The final fallback is the overall median of the stop pair. Pairs without samples are omitted.
    """
    level_keys = [*PAIR, "width", "slot"]
    requested_levels = _explode_fallback_levels(
        prepared_requests.select(*BUCKET).distinct()
    )
    level_histograms = _explode_fallback_levels(
        add_pooled_direction_rows(
            build_histograms(count_durations(samples, BUCKET), BUCKET)
        )
    )
    requested_histograms = lookup(
        level_histograms,
        requested_levels.select(*level_keys).distinct(),
        level_keys,
        "left_semi",
    )
    is_last_level = F.col("width") == len(_FALLBACK_LEVELS) - 1
    eligible_medians = aggregate_per_group(
        requested_histograms.select(*level_keys, F.inline("histogram")),
        level_keys,
        F.sum("n").alias("sample_count"),
        weighted_median().alias("predicted_seconds"),
    ).filter(is_last_level | (F.col("sample_count") >= MIN_BUCKET_SAMPLES))
    return (
        lookup(requested_levels, eligible_medians, level_keys, "inner")
        .groupBy(*BUCKET)
        .agg(
            F.get(F.lit(list(_FALLBACK_LEVELS)), F.min("width")).alias("level"),
            F.min_by("sample_count", "width").alias("sample_count"),
            F.min_by("predicted_seconds", "width").alias("predicted_seconds"),
        )
    )


def predict_with_fallback_levels(samples: DataFrame, requests: DataFrame) -> DataFrame:
    """Predict travel times using `build_fallback_lookup`. Unmatched requests get level 'none'."""
    prepared_requests = prepare_requests(requests)
    lookup_df = build_fallback_lookup(
        samples, prepared_requests.filter(F.isnotnull("travel_at"))
    )
    predictions = lookup_predictions(lookup_df, prepared_requests).fillna(
        {"level": "none"}
    )
    return predictions.select(
        "request_id", "level", "sample_count", "predicted_seconds"
    )


def answer_as_of(samples: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute point-in-time predictions using only samples stored before the day of each request.

    Each bucket's request days are unioned with its daily duration counts, so a running median can
    be computed in a single pass over both.
    """
    prepared_requests = prepare_requests(requests).withColumn(
        "day", times.epoch_day("asked_at")
    )
    bucket_day_keys = [*BUCKET, "day"]
    dated_samples = prefilter_requested_samples(samples, prepared_requests).withColumn(
        "day", times.epoch_day(STORED_AT_COL)
    )
    daily_counts = count_durations(
        add_pooled_direction_rows(dated_samples.filter(F.isnotnull("day"))),
        bucket_day_keys,
    )
    prior_days_window = (
        Window.partitionBy(*BUCKET)
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    as_of_predictions = (
        daily_counts.unionByName(
            prepared_requests.select(*bucket_day_keys).distinct(),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                "sample_count": F.zeroifnull(F.sum("n").over(prior_days_window)),
                "predicted_seconds": weighted_median().over(prior_days_window),
            }
        )
        .filter(F.isnull("n"))
    )
    return lookup(
        prepared_requests, as_of_predictions, bucket_day_keys, spread_by=_REQUEST_KEYS
    ).select("request_id", "sample_count", "predicted_seconds")


def get_supporting_trips(
    samples: DataFrame, requests: DataFrame, max_trips: int = 5
) -> DataFrame:
    """Return the most recent historical trips supporting each prediction.

    Spark applies the rank limit before the shuffle, so a large bucket shuffles at most `max_trips`
    rows per input partition.
    """
    prepared_requests = prepare_requests(requests)
    requested_samples = add_pooled_direction_rows(
        prefilter_requested_samples(samples, prepared_requests)
    )
    recency_window = Window.partitionBy(*BUCKET).orderBy(
        F.desc(ARRIVAL_COL), F.desc("id")
    )
    trip = F.struct(
        "recency_rank", F.col("id").alias("segment_id"), ARRIVAL_COL, DURATION_COL
    )
    recent_trips = (
        requested_samples.withColumn(
            "recency_rank", F.row_number().over(recency_window)
        )
        .filter(F.col("recency_rank") <= max_trips)
        .groupBy(*BUCKET)
        .agg(F.collect_list(trip).alias("trips"))
    )
    sample_counts = requested_samples.groupBy(*BUCKET).agg(
        F.count("*").alias("sample_count")
    )
    requests_with_trips = lookup_predictions(
        lookup(recent_trips, sample_counts, BUCKET), prepared_requests
    )
    return requests_with_trips.select("request_id", F.inline("trips"), "sample_count")


def with_baseline_duration(
    df: DataFrame, bucket_medians: DataFrame, pair_medians: DataFrame
) -> DataFrame:
    """Add `usual_seconds`: the bucket median, falling back to the stop pair median.

    Both tables come from `compute_medians`. `df` should be pre-aggregated to a few rows per bucket.
    """
    df = lookup(
        df, bucket_medians.withColumnRenamed("median_seconds", "usual_seconds"), BUCKET
    )
    return (
        lookup(df, pair_medians, PAIR)
        .withColumn("usual_seconds", F.coalesce("usual_seconds", "median_seconds"))
        .drop("median_seconds")
    )


def _find_shortest_paths(rides: DataFrame, route_stops: DataFrame) -> DataFrame:
    """Find the published path with the fewest hops for each distinct ride, if one exists."""
    direction = F.col("direction_id")
    return (
        rides.join(
            patterns.collect_stop_positions(route_stops, "first"),
            ["route_id", "first_stop_id"],
        )
        .filter(F.coalesce("asked_direction", direction) == direction)
        .join(
            patterns.collect_stop_positions(route_stops, "last"),
            [*LINE_KEYS, "last_stop_id"],
        )
        .withColumn(
            "way", patterns.find_shortest_ride("first_positions", "last_positions")
        )
        .filter(F.isnotnull("way"))
        .groupBy(*_RIDE_KEYS)
        .agg(F.min(F.struct("way.hop_count", direction, "way.start")).alias("path"))
        .select(*_RIDE_KEYS, "path.*")
    )


def predict_multi_stop_rides(
    samples: DataFrame, requests: DataFrame, route_stops: DataFrame
) -> DataFrame:
    """Predict multi-stop ride times by summing the baseline durations of the published hops.

    Requests without a path or `travel_at` are omitted. The sum is null if any hop has no samples.
    """
    timed_requests = prepare_requests(requests).filter(F.isnotnull("travel_at"))
    ride_requests = timed_requests.withColumnsRenamed(dict(zip(BUCKET, _RIDE_KEYS)))
    positions = F.sequence("start", F.col("start") + F.col("hop_count") - 1)
    legs = _find_shortest_paths(
        ride_requests.select(*_RIDE_KEYS).distinct(), route_stops
    ).withColumn("position", F.explode(positions))
    hops = lookup(
        legs, patterns.get_published_hops(route_stops), [*LINE_KEYS, "position"]
    )
    unknown_hop_count = F.count_if(F.isnull("usual_seconds"))
    ride_totals = (
        with_baseline_duration(
            hops, compute_medians(samples, BUCKET), compute_medians(samples, PAIR)
        )
        .groupBy(*_RIDE_KEYS, "direction_id", "hop_count")
        .agg(
            unknown_hop_count.cast("int").alias("unknown_hops"),
            F.when(unknown_hop_count == 0, F.sum("usual_seconds")).alias(
                "predicted_seconds"
            ),
        )
    )
    return lookup(
        ride_requests, ride_totals, _RIDE_KEYS, "inner", spread_by=_REQUEST_KEYS
    ).select(
        "request_id", "direction_id", "hop_count", "unknown_hops", "predicted_seconds"
    )


def estimate_arrivals(
    samples: DataFrame, state: DataFrame, route_stops: DataFrame
) -> DataFrame:
    """Estimate when each tracked vehicle will finish its hop, or give a `reason` if not possible.

    Uses the published hop from the current stop, or the earliest one if a loop has several. Buckets
    are keyed by arrival time, so the stop pair median is used first to pick the arrival bucket.
    """

    def add_to_first_seen(seconds_col: str) -> Column:
        micros = (F.col(seconds_col) * times.MICROS_PER_SECOND).cast("bigint")
        return F.timestamp_micros(F.unix_micros("first_seen") + micros)

    origin_keys = [*LINE_KEYS, "from_stop_id"]
    vehicle_keys = ["vehicle_ref"]
    next_stops = (
        patterns.get_published_hops(route_stops)
        .groupBy(*origin_keys)
        .agg(F.min_by("to_stop_id", "position").alias("to_stop_id"))
    )
    published_stops = (
        route_stops.select(*LINE_KEYS, "stop_id").distinct().toDF(*origin_keys)
    )
    stops = published_stops.withColumn("is_listed", F.lit(True)).join(
        next_stops, origin_keys, "left"
    )
    vehicles = state.withColumnRenamed("current_stop_id", "from_stop_id")
    hops = lookup(
        vehicles,
        lookup(stops, compute_medians(samples, PAIR, "typical"), PAIR),
        origin_keys,
        "left",
        vehicle_keys,
    )
    bucketed_hops = hops.withColumns(times.week_hour(add_to_first_seen("typical")))
    hops_with_medians = lookup(
        bucketed_hops, compute_medians(samples, BUCKET), BUCKET, spread_by=vehicle_keys
    )
    failure_reasons = {
        "no_stop": F.col("from_stop_id") == "",
        "off_pattern": F.isnull("is_listed"),
        "end_of_line": F.isnull("to_stop_id"),
        "no_history": F.isnull("typical"),
        "no_start_time": F.isnull("first_seen"),
    }
    return hops_with_medians.withColumn(
        "usual_seconds", F.coalesce("median_seconds", "typical")
    ).select(
        "vehicle_ref",
        *PAIR,
        "first_seen",
        "usual_seconds",
        add_to_first_seen("usual_seconds").alias("expected_at"),
        first_match(failure_reasons).alias("reason"),
    )
