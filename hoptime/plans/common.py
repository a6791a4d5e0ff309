"""Shared helpers for the job entry points."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hoptime.operators import history
from hoptime.settings import CleaningSettings, TrackerSettings
from hoptime.sources.folders import resolve_work_dir
from hoptime.sources.inputs import read_input
from hoptime.sources.ledgers import BatchKeyLedger
from hoptime.streaming.collector import Collector
from hoptime.streaming.runner import REPLAY_SETTINGS


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw segment history."""
    return read_input(spark, data_dir, "raw_segments")


def read_samples(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings
) -> DataFrame:
    """Read the samples: history rows with a plausible duration and a parseable arrival time."""
    return history.extract_samples(read_history(spark, data_dir), cleaning)


def load_history_incrementally(
    raw: DataFrame,
    split: datetime,
    ledger_dir: str,
    process_batch: Callable[[DataFrame, str], None],
) -> str:
    """Pass each history row to `process_batch` exactly once across runs.

    The first run starts with an initial load of the rows stored before `split`. All other new rows
    in a run form one incremental batch. Return the name of the latest incremental batch, or '' if
    there has been none.
    """
    ledger = BatchKeyLedger(raw.sparkSession, ledger_dir, "id")
    if not ledger.loads():
        ledger.take_in(history.filter_stored_before(raw, split), process_batch)
    ledger.take_in(raw, process_batch)
    return max(ledger.loads()[1:], default="")


def run_collector(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    tracker: TrackerSettings,
    deliveries: int,
) -> Collector:
    """Replay the stored polls through a collector and return it so its tables can be read."""
    collector = Collector(
        spark, resolve_work_dir(spark, out_dir), tracker, REPLAY_SETTINGS
    )
    collector.replay(data_dir, "feed_polls", deliveries=deliveries)
    return collector
