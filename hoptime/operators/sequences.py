"""Order-dependent operations on skewed keys that may be too large for one task.

A window partitioned by a key sends all of the key's rows to one task. These operators split each
key into ordered *slices*, process the slices in parallel and then combine the results using one
summary row per slice. The sort in each task is bounded by the slice size or the number of slices.
Keys must not be null.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hoptime.functions.columns import bind_once
from hoptime.functions.times import gap_exceeds, seconds_between, time_slice
from hoptime.operators.joins import is_broadcastable

SLICE_COL = "slice"

# Hot slices are detected by sampling one in `ROWS_PER_SAMPLE` rows, and are split into ranges of
# `_SAMPLES_PER_RANGE` sampled rows each.
ROWS_PER_SAMPLE = 512
_SAMPLES_PER_RANGE = 8

# The sample size is capped to avoid creating more ranges than the shuffle tasks can use.
_RANGES_PER_PARTITION = 4
_MIN_RANGES = 256

_VALUES_PER_SLICE = 4096
_NUMBERING_SHARDS = 65536


class SkewProfile:
    """Sampled distribution of each key's rows over `order` (a timestamp, then integer columns).

    Slices are `seconds` long, which does not split a key whose rows are concentrated in a short
    period, as in a micro-batch. Large inputs are therefore sampled, with a sample size that grows
    with the number of shuffle partitions. The sample affects only the plan, never the result.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str], seconds: int
    ) -> None:
        self._by_time = time_slice(order[0], seconds)
        self._group = F.xxhash64(*keys, self._by_time)
        self._place = F.array(self._group, F.unix_micros(order[0]), *order[1:])
        self._hits: list[tuple[int, ...]] = []
        if not is_broadcastable(df):
            num_partitions = int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            max_ranges = max(_RANGES_PER_PARTITION * num_partitions, _MIN_RANGES)
            sample = df.select(self._place).sample(1 / ROWS_PER_SAMPLE, seed=0)
            randomized = sample.withColumn("lot", F.rand(1)).orderBy("lot")
            self._hits = sorted(
                tuple(row[0])
                for row in randomized.take(max_ranges * _SAMPLES_PER_RANGE)
            )

    def has_masses_of_copies(self) -> bool:
        """Return whether any single sort key has enough duplicates to skew a task by itself."""
        return max(Counter(self._hits).values(), default=0) >= _SAMPLES_PER_RANGE

    def slices(self) -> Column:
        """Return slice numbers that follow the sort order, splitting hot slices into even ranges."""
        boundaries = self._cuts()
        if not boundaries:
            return self._by_time
        range_index = bind_once(
            self._place, lambda sort_key: _search_sorted(sort_key, boundaries)
        )
        return self._by_time * (len(boundaries) + 1) + F.when(
            self.is_crowded(), range_index
        ).otherwise(0)

    def is_crowded(self) -> Column:
        """Return whether a row belongs to one of the few hot slices that are split into ranges."""
        hot_groups = {boundary[0] for boundary in self._cuts()}
        return self._group.isin(hot_groups) if hot_groups else F.lit(False)

    def _cuts(self) -> list[list[int]]:
        return [
            list(sort_key)
            for _, sort_keys in groupby(self._hits, itemgetter(0))
            for sort_key in list(sort_keys)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
        ]


def _search_sorted(value: Column, boundaries: list[list[int]]) -> Column:
    """Count the sorted `boundaries` that are less than or equal to `value`, using binary search."""
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<array<bigint>>")
    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance(rank: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, rank + stride - 1) <= value, rank + stride
        ).otherwise(rank)

    return F.aggregate(F.lit(strides), F.lit(0), advance)


def compute_balanced_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], seconds: int
) -> Column:
    """Return skew-aware slice numbers from a `SkewProfile` of `df`."""
    return SkewProfile(df, keys, order, seconds).slices()


def _preceding_rows_window(keys: Sequence[str], order: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_slice_number(
    df: DataFrame, output_col: str, slice_number: Column
) -> DataFrame:
    """Add slice numbers to rows that will be aggregated and then joined back to their aggregate.

    Spark would infer the not-null filter on one side only, preventing reuse of the shared subplan.
    """
    return df.withColumn(output_col, slice_number).filter(F.isnotnull(output_col))


def with_running_max(
    df: DataFrame,
    output_col: str,
    value: str,
    keys: Sequence[str],
    order: Sequence[str],
    slices: Column,
) -> DataFrame:
    """Add `output_col`, the running maximum of `value` per key, including the current row.

    `slices` gives each row's slice number and must be non-decreasing along `order`.
    """
    slice_keys = [*keys, "_slice"]
    sliced = _with_slice_number(df, "_slice", slices)
    prior_slice_maxima = (
        sliced.groupBy(*slice_keys)
        .agg(F.max(value).alias("_carried"))
        .withColumn(
            "_carried", F.max("_carried").over(_preceding_rows_window(keys, "_slice"))
        )
    )
    local_max = F.max(value).over(Window.partitionBy(*slice_keys).orderBy(*order))
    return (
        sliced.join(prior_slice_maxima, slice_keys)
        .withColumn(output_col, F.greatest(local_max, "_carried"))
        .drop("_slice", "_carried")
    )


def with_reverse_running_min(
    df: DataFrame,
    output_cols: Mapping[str, Sequence[str]],
    value: Column,
    keys: Sequence[str],
    order: Sequence[str],
    skew_profile: SkewProfile,
) -> DataFrame:
    """Add the minimum `value` over the current and following rows of each key, in one shuffle.

    Each key must fall within a single time slice of `skew_profile`. Only the ranges of hot keys
    then need to be combined, and there are few enough of those to broadcast their minima.

    Args:
        output_cols: Mapping from each output column name to its additional partition keys.
    """
    range_keys = [*keys, "_piece"]
    df = df.withColumn("_piece", skew_profile.slices())
    all_extra_keys = sorted(
        {key for extra_keys in output_cols.values() for key in extra_keys}
    )
    hot_rows = df.filter(skew_profile.is_crowded())
    range_minima = hot_rows.groupBy(*range_keys, *all_extra_keys).agg(
        F.min(value).alias("_carried")
    )

    df = df.repartition(*range_keys)
    for output_col, extra_keys in output_cols.items():
        later_ranges_window = _preceding_rows_window(
            [*keys, *extra_keys], F.desc("_piece")
        )
        later_range_minima = (
            range_minima.groupBy(*range_keys, *extra_keys)
            .agg(F.min("_carried").alias("_carried"))
            .withColumn("_carried", F.min("_carried").over(later_ranges_window))
        )
        local_window = Window.partitionBy(*range_keys, *extra_keys).orderBy(
            *map(F.desc, order)
        )
        df = (
            df.withColumn(output_col, F.min(value).over(local_window))
            .join(F.broadcast(later_range_minima), [*range_keys, *extra_keys], "left")
            .withColumn(output_col, F.least(output_col, "_carried"))
            .drop("_carried")
        )
    return df.drop("_piece")


def with_ranks(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rank unbounded integer values, such as delays, for exact quantiles.

    `counts` has one row per key and `value`, with its frequency `n`. This adds `last_rank`, the
    ascending rank of the value's last occurrence, and `total`, the sum of `n` for the key.
    """
    slice_keys = [*keys, SLICE_COL]
    sliced = _with_slice_number(
        counts, SLICE_COL, F.floor(F.col(value) / _VALUES_PER_SLICE)
    )
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(F.sum("n").alias("n"))
        .select(
            *slice_keys,
            F.zeroifnull(
                F.sum("n").over(_preceding_rows_window(keys, SLICE_COL))
            ).alias("below"),
            F.sum("n").over(Window.partitionBy(*keys)).alias("total"),
        )
    )
    local_rank = F.sum("n").over(Window.partitionBy(*slice_keys).orderBy(value))
    return (
        sliced.join(offsets, slice_keys)
        .withColumn("last_rank", F.col("below") + local_rank)
        .drop(SLICE_COL, "below")
    )


def value_at_rank(value: str, rank: Column) -> Column:
    """Aggregate `with_ranks` output to the value at ascending `rank`, rounding the rank up."""
    return F.min(F.when(F.col("last_rank") >= rank, F.col(value)))


def median_from_ranks(value: str) -> Column:
    """Aggregate `with_ranks` output to the median, averaging the middle two for even counts."""
    total = F.col("total")
    return (value_at_rank(value, total / 2) + value_at_rank(value, (total + 1) / 2)) / 2


def aggregate_time_spans(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    seconds: int | Column,
    *agg_exprs: Column,
) -> DataFrame:
    """Aggregate rows by key and time slice of `seconds` into `first_at`, `last_at` and `agg_exprs`.

    A gap longer than `seconds` cannot fit inside a slice, so every such gap falls between spans.
    """
    return df.groupBy(*keys, time_slice(timestamp_col, seconds).alias(SLICE_COL)).agg(
        F.min(timestamp_col).alias("first_at"),
        F.max(timestamp_col).alias("last_at"),
        *agg_exprs,
    )


def find_time_gaps(
    spans: DataFrame, keys: Sequence[str], seconds: int | Column
) -> DataFrame:
    """Return the spans that follow a gap longer than `seconds`, with the gap's bounds and length.

    `spans` is the output of `aggregate_time_spans`.
    """
    gap_start = F.lag("last_at").over(Window.partitionBy(*keys).orderBy(SLICE_COL))
    return (
        spans.withColumns({"gap_start": gap_start, "gap_end": F.col("first_at")})
        .filter(gap_exceeds("gap_start", "gap_end", seconds))
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )


def with_session_start(
    spans: DataFrame, keys: Sequence[str], seconds: int
) -> DataFrame:
    """Add `session_start` to possibly overlapping spans. A gap over `seconds` ends a session."""
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COL)
    previous_end = F.max("last_at").over(_preceding_rows_window(keys, SLICE_COL))
    is_same_session = ~gap_exceeds(previous_end, "first_at", seconds)
    new_session_start = F.when(is_same_session, None).otherwise(F.col("first_at"))
    return spans.withColumn("session_start", new_session_start).withColumn(
        "session_start", F.max("session_start").over(key_window)
    )


def generate_surrogate_key(keys: Sequence[str], above: int) -> Column:
    """Generate a unique id greater than `above` for each row. `keys` must be unique.

    Rows are numbered in parallel within hash shards, and the shards are interleaved. The ids are
    nearly dense and, unlike `monotonically_increasing_id`, deterministic across task retries.
    """
    shard = F.pmod(F.xxhash64(*keys), _NUMBERING_SHARDS)
    shard_row_number = (
        F.row_number().over(Window.partitionBy(shard).orderBy(*keys)).cast("bigint")
    )
    return (shard_row_number - 1) * _NUMBERING_SHARDS + shard + (above + 1)
