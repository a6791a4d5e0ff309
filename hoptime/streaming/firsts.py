"""Deterministic streaming deduplication that scales to heavily duplicated keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Emit each key's first row by `order_cols` in the micro-batch where the key first appears.

    `dropDuplicates` would keep an arbitrary row and shuffle all duplicates of a key to one task.
    Here, partial aggregation combines them before the shuffle. The state store retains keys across
    restarts and never evicts them, so use the RocksDB state store for long-running queries.

    The result must be written in update mode.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    is_new_key = F.min("batch_time") == F.max("batch_time")
    return (
        df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min(F.struct(*order_cols, *value_cols)).alias("first"),
            is_new_key.alias("is_new"),
        )
        .filter("is_new")
        .select(*keys, "first.*")
    )
