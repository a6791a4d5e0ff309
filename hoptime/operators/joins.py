"""Skew-aware many-to-one joins for attaching per-key results to rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptime.operators.keysets import BloomFilter

# A key with more rows than this is hot, and is salted into groups of about this size.
ROWS_PER_SALT = 50_000

_SAMPLES_PER_SALT = 50
_MAX_HOT_KEYS = 1000
_MAX_SALTS = 4096


def expected_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for `rows`, which is the file size for a stored table."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the estimated size of `rows` is within the session's broadcast threshold."""
    if rows.isStreaming:
        return False
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return expected_bytes(rows) <= threshold


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` with one or a few rows per key, using null-safe equality.

    Spark broadcasts `table` if it is small. Otherwise both sides are shuffled, and the hottest keys
    are salted: their rows are distributed across tasks and the matching table rows are replicated.
    Adaptive query execution (AQE) handles any remaining skew. Neither changes the result.

    Args:
        how: "left", "inner" or "left_semi".
        spread_by: Columns that distinguish rows within a key, hashed to get the salt. Set this
            when rows per key are unbounded; if both sides are large, sampling finds the hot keys.
        sizes: The keys with their expected row `count`, for when this is cheaper than sampling
            `rows`. Required to salt a streaming DataFrame.
    """
    right_keys = [f"_their_{key}" for key in keys]
    left_hash, right_hash = (
        f"xxhash64({', '.join(names)})" for names in (keys, right_keys)
    )
    table = table.withColumnsRenamed(dict(zip(keys, right_keys)))

    # AQE splits a skewed partition only if both sides come directly from a shuffle, which is not
    # true of a side just aggregated by the same keys. Also joining on the hash forces that shuffle.
    conditions = [
        f"{left_hash} = {right_hash}",
        *map("{} <=> {}".format, keys, right_keys),
    ]

    if spread_by and not (is_broadcastable(table) or is_broadcastable(rows)):
        key_hash = F.expr(left_hash).alias("hash")
        if sizes is None:
            fraction = min(_SAMPLES_PER_SALT / ROWS_PER_SALT, 1.0)
            sample = rows.select(*keys).sample(fraction, seed=0)
            sizes = sample.groupBy(*keys).agg((F.count("*") / fraction).alias("count"))
        hot_hashes, num_salts = _get_hot_key_hashes(sizes.select(key_hash, "count"))
        if hot_hashes:
            salt = f"pmod(hash({', '.join(spread_by)}), {num_salts})"
            all_salts = (
                f"sequence(0, if({right_hash} IN ({hot_hashes}), {num_salts - 1}, 0))"
            )
            rows = rows.withColumn(
                "_salt", F.expr(f"if({left_hash} IN ({hot_hashes}), {salt}, 0)")
            )
            table = table.withColumn("_their_salt", F.explode(F.expr(all_salts)))
            conditions.append("_salt = _their_salt")

    joined = rows.join(table, F.expr(" AND ".join(conditions)), how)
    return joined.drop(*right_keys, "_salt", "_their_salt")


def _get_hot_key_hashes(sizes: DataFrame) -> tuple[str, int]:
    """Return the hashes of the hottest keys as a SQL list, and the number of salts to use."""
    hot_keys = (
        sizes.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    num_salts = math.ceil(hot_keys[0]["count"] / ROWS_PER_SALT) if hot_keys else 1
    return ", ".join(f"{key['hash']}L" for key in hot_keys), min(num_salts, _MAX_SALTS)


def find_hot_values(
    rows: DataFrame, select_fn: Callable[[DataFrame], DataFrame]
) -> list:
    """Return the hot values of the single column `select_fn` derives from a sample of `rows`."""
    fraction = min(_SAMPLES_PER_SALT / ROWS_PER_SALT, 1.0)
    values = select_fn(rows.sample(fraction, seed=0))
    hot_counts = (
        values.groupBy(*values.columns)
        .count()
        .filter(F.col("count") > ROWS_PER_SALT * fraction)
    )
    return [
        value for value, _ in hot_counts.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    ]


def prefilter(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Use a Bloom filter to drop most rows with no key in `keys_df`, without shuffling `rows`."""
    return BloomFilter.of(keys_df, keys).caught(rows)
