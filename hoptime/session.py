"""Spark session setup, temporary configuration overrides and concurrent job execution."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These only affect performance and file formats; job results do not depend on the session config.
RECOMMENDED_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The prediction stream keeps state for every request, so heap size must not limit the state.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_BYTES = 16 << 20

_PARTITION_COUNT_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SMALL_PARTITION = 8 << 20

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_FILE_WRITERS = 16

_settings_lock = threading.Lock()


def build_session(
    name: str = "hoptime", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended defaults, which `config` or spark-submit can override."""
    base_conf = SparkConf().setAppName(name).set("spark.ui.enabled", "false")
    active_conf = SparkContext.getOrCreate(
        base_conf.setAll(list((config or {}).items()))
    ).getConf()
    defaults = {
        key: value
        for key, value in RECOMMENDED_SPARK_CONF.items()
        if not active_conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()


@contextmanager
def switched_on(spark: SparkSession, setting: str) -> Iterator[None]:
    """Temporarily enable a boolean setting that does not affect results, restoring it on exit."""
    with _settings_lock:
        was_disabled = spark.conf.get(setting).lower() != "true"
        if was_disabled:
            spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(setting, "false")


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size for tasks that sort their entire input.

    Rows take over ten times their on-disk size in memory, so sorting a default split would spill.
    """
    with _settings_lock:
        previous_value = spark.conf.get(_SPLIT_SIZE_KEY, None)
        split_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        if was_larger := split_bytes > _SMALL_SPLIT_BYTES:
            spark.conf.set(_SPLIT_SIZE_KEY, _SMALL_SPLIT_BYTES)
    try:
        yield
    finally:
        if was_larger and previous_value is None:
            spark.conf.unset(_SPLIT_SIZE_KEY)
        elif was_larger:
            spark.conf.set(_SPLIT_SIZE_KEY, previous_value)


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily reduce task size for a high-cardinality aggregation of `rows`.

    These tasks hold their entire input uncompressed, but Spark sizes them by compressed bytes.
    Input splits and shuffle partitions are kept small, and their count scales with the source size.
    """
    spark = rows.sparkSession
    conf = spark._jsparkSession.sessionState().conf()
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    advisory_bytes = java_utils.byteStringAsBytes(spark.conf.get(_PARTITION_SIZE_KEY))
    settings = {
        _PARTITION_SIZE_KEY: min(advisory_bytes, _SMALL_PARTITION),
        _PARTITION_COUNT_KEY: max(
            conf.numShufflePartitions(),
            _estimate_source_bytes(rows) // _SMALL_PARTITION,
        ),
    }
    with small_splits(spark), _override_conf(spark, settings):
        yield


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers to skip the sort in partitioned writes.

    Spark otherwise buffers and sorts all rows in a task, even if they span only one or two dates.
    A task with more output partitions than the writer limit still sorts its remaining rows.
    """
    with _override_conf(
        spark,
        {
            _MAX_FILE_WRITERS_KEY: int(spark.conf.get(_MAX_FILE_WRITERS_KEY))
            or _MAX_FILE_WRITERS
        },
    ):
        yield


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Temporarily override Spark settings.

    If overlapping contexts request the same value, only the one that set it restores the original.
    """
    previous_values = {}
    with _settings_lock:
        for key, value in settings.items():
            if (previous_value := spark.conf.get(key, None)) != str(value):
                previous_values[key] = previous_value
                spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, previous_value in previous_values.items():
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables of `rows`, excluding those of unknown size."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < default_size)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all steps, then returns their results or raises the first error in argument order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
