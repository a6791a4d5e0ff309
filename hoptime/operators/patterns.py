"""Derive route stop sequences from the published timetable and from observed movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptime.functions.columns import first_match
from hoptime.operators.joins import lookup
from hoptime.schemas import LINE_KEYS, PAIR
from hoptime.sources.folders import materialize

_STOP_KEYS = (*LINE_KEYS, "stop_id")

_DOUBLINGS_PER_CHECKPOINT = 2


def get_published_stop_order(route_stops: DataFrame) -> DataFrame:
    """Add a gapless `position` and `following_stop_id` (null at the last stop) to the timetable."""
    line_window = Window.partitionBy(*LINE_KEYS).orderBy("stop_sequence")
    return route_stops.withColumns(
        {
            "position": F.row_number().over(line_window),
            "following_stop_id": F.lead("stop_id").over(line_window),
        }
    )


def get_published_hops(route_stops: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive timetable stops. Loop routes may repeat a pair."""
    return (
        get_published_stop_order(route_stops)
        .withColumnsRenamed(
            {"stop_id": "from_stop_id", "following_stop_id": "to_stop_id"}
        )
        .filter(F.isnotnull("to_stop_id"))
        .select(*PAIR, "position", "scheduled_seconds")
    )


def get_scheduled_durations(route_stops: DataFrame) -> DataFrame:
    """Return `scheduled_seconds` for each stop pair's first occurrence on its line, if not null."""
    return (
        get_published_hops(route_stops)
        .groupBy(*PAIR)
        .agg(F.min_by("scheduled_seconds", "position").alias("scheduled_seconds"))
        .filter(F.isnotnull("scheduled_seconds"))
    )


def collect_stop_positions(route_stops: DataFrame, prefix: str) -> DataFrame:
    """Collect each stop's positions per line, as `<prefix>_stop_id` and `<prefix>_positions`."""
    return (
        get_published_stop_order(route_stops)
        .groupBy(*LINE_KEYS, F.col("stop_id").alias(f"{prefix}_stop_id"))
        .agg(F.collect_list("position").alias(f"{prefix}_positions"))
    )


def find_shortest_ride(start_positions_col: str, end_positions_col: str) -> Column:
    """Find the ride with the fewest hops, given two position arrays from `collect_stop_positions`.

    Ties are broken by the earliest start. Returns a struct of `hop_count` and `start`, or null if
    no end position follows a start position.
    """

    def find_ride_from(start: Column) -> Column:
        end = F.array_min(
            F.filter(end_positions_col, lambda position: position > start)
        )
        ride = F.struct((end - start).alias("hop_count"), start.alias("start"))
        return F.when(end.isNotNull(), ride)

    return F.array_min(F.transform(start_positions_col, find_ride_from))


def classify_stop_pairs(samples: DataFrame, route_stops: DataFrame) -> DataFrame:
    """Classify each observed stop pair against the published stop order of its line."""
    pairs = samples.groupBy(*PAIR).agg(F.count("*").alias("sample_count"))
    pattern_lengths = route_stops.groupBy(*LINE_KEYS).agg(
        F.count("*").alias("pattern_length")
    )
    pairs = lookup(pairs, pattern_lengths, LINE_KEYS)
    for prefix in ("from", "to"):
        pairs = lookup(
            pairs,
            collect_stop_positions(route_stops, prefix),
            [*LINE_KEYS, f"{prefix}_stop_id"],
        )

    stops_skipped = F.col("stops_skipped")
    fit_conditions = {
        "no_pattern": F.isnull("pattern_length"),
        "off_route": F.isnull("from_positions") | F.isnull("to_positions"),
        "adjacent": stops_skipped == 0,
        "skipping": stops_skipped > 0,
    }
    hop_count = find_shortest_ride("from_positions", "to_positions")["hop_count"]
    return pairs.withColumn("stops_skipped", hop_count - 1).select(
        *PAIR,
        "sample_count",
        first_match(fit_conditions, otherwise="backward").alias("fit"),
        stops_skipped,
    )


def find_mutual_links(samples: DataFrame) -> DataFrame:
    """Return one row per line and observed stop, with its predecessor, if any, in `link`.

    A is linked to B if B is the most frequent successor of A and A is the most frequent
    predecessor of B. Ties are broken by the smallest stop id.
    """
    from_stop = F.col("from_stop_id")
    to_stop = F.col("to_stop_id")
    edges = (
        samples.filter((from_stop != to_stop) & (from_stop != "") & (to_stop != ""))
        .groupBy(*PAIR)
        .agg((-F.count("*")).alias("rarity"))
    )
    endpoints = F.stack(
        F.lit(2), from_stop, to_stop, F.lit(False), to_stop, from_stop, F.lit(True)
    )
    sort_key = F.struct("rarity", "other")
    top_neighbors = (
        edges.select(
            *LINE_KEYS, "rarity", endpoints.alias("stop_id", "other", "incoming")
        )
        .groupBy(*_STOP_KEYS)
        .agg(
            F.min(F.when(F.col("incoming"), sort_key))["other"].alias("source"),
            F.min(F.when(~F.col("incoming"), sort_key))["other"].alias("destination"),
        )
    )
    successors = top_neighbors.select(
        *LINE_KEYS, F.col("stop_id").alias("source"), "destination"
    )
    mutual_link = F.when(F.col("destination") == F.col("stop_id"), F.col("source"))
    return lookup(
        top_neighbors.drop("destination"), successors, [*LINE_KEYS, "source"]
    ).select(*_STOP_KEYS, mutual_link.alias("link"))


def order_chains(links: DataFrame) -> DataFrame:
    """Assign each stop its position in the chains and cycles produced by `find_mutual_links`.

    Each stop follows its predecessors to the chain's start: the stop with no predecessor or, in a
    cycle, the smallest id. Every join doubles the distance covered (pointer jumping), so a chain
    of any length takes a logarithmic number of joins and is never collected into a single task.
    """
    initial_start = F.struct(
        F.isnotnull("link").alias("has_link"),
        F.col("stop_id"),
        F.lit(0).alias("distance"),
    )
    stops = materialize(links.withColumn("start", initial_start))
    max_stops_per_line = (
        stops.groupBy(*LINE_KEYS).count().agg(F.max("count")).first()[0] or 1
    )

    for iteration in range((max_stops_per_line - 1).bit_length()):
        if iteration and iteration % _DOUBLINGS_PER_CHECKPOINT == 0:
            stops = materialize(stops)
        ancestor_start = F.col("start").withField(
            "distance", F.col("start.distance") + 2**iteration
        )
        ancestors = stops.select(
            *LINE_KEYS,
            F.col("stop_id").alias("link"),
            F.col("link").alias("far_link"),
            ancestor_start.alias("far_start"),
        )
        stops = lookup(stops, ancestors, [*LINE_KEYS, "link"]).select(
            *_STOP_KEYS,
            F.col("far_link").alias("link"),
            F.least("start", "far_start").alias("start"),
        )

    stop_positions = materialize(
        stops.select(
            *_STOP_KEYS,
            F.col("start.stop_id").alias("chain_start"),
            (F.col("start.distance") + 1).alias("stop_position"),
        )
    )
    chain_keys = [*LINE_KEYS, "chain_start"]
    chain_lengths = stop_positions.groupBy(*chain_keys).agg(
        F.max("stop_position").alias("chain_length")
    )
    return lookup(stop_positions, chain_lengths, chain_keys)
