"""Ledgers that track a table's ingested keys for exactly-once processing.

Previously ingested rows are skipped. New rows are accepted no matter how late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoptime.functions.times import time_slice
from hoptime.operators.keysets import IdBitmap
from hoptime.sources.folders import materialize
from hoptime.sources.tables import AppendTable, PeriodLog

_APPLIED_PREFIX = "_applied-"


class BatchKeyLedger:
    """Tracks ingested keys for batch jobs, whose input may be incremental or a full reload.

    The ledger is a write-ahead log: a load's keys are recorded before it is applied. If the job
    fails in between, the next run first completes that load with exactly the same rows.
    """

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self.key = key
        self._keys = AppendTable(spark, path, f"{key} bigint NOT NULL")
        self._began_empty = not self.loads()

    def loads(self) -> list[str]:
        """Return the names of the recorded loads, oldest first."""
        return self._keys.loads()

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are not in the ledger.

        With increasing keys, filtering on the minimum key skips the files of old loads. This costs
        a pass over `df`, so it is omitted while the only load is the one written by this run.
        """
        seen_keys_df = self._keys.read()
        if not self._began_empty or len(self.loads()) > 1:
            seen_keys_df = seen_keys_df.filter(
                F.col(self.key) >= df.agg(F.min(self.key)).scalar()
            )
        return IdBitmap(seen_keys_df, self.key).others(df)

    def take_in(
        self, df: DataFrame, apply_fn: Callable[[DataFrame, str], None]
    ) -> None:
        """Pass any unseen rows to `apply_fn` as a new load. `apply_fn` must be idempotent."""
        loads = self.loads()
        if loads:
            self._finish(df, loads[-1], apply_fn)
            df = materialize(self.unseen(df))
            if df.isEmpty():
                return
        load = f"load-{len(loads):06d}"
        self._keys.append(df, load)
        apply_fn(df, load)
        self._keys.folder.write_text(_APPLIED_PREFIX + load, "")

    def _finish(
        self, df: DataFrame, load: str, apply_fn: Callable[[DataFrame, str], None]
    ) -> None:
        if self._keys.folder.exists(_APPLIED_PREFIX + load):
            return
        pending_keys_df = self._keys.read([load])
        if not pending_keys_df.join(df, self.key, "left_anti").isEmpty():
            raise ValueError(
                f"{self._keys.folder / load} is unfinished; give its rows again"
            )
        apply_fn(df.join(pending_keys_df, self.key, "left_semi"), load)
        self._keys.folder.write_text(_APPLIED_PREFIX + load, "")


class StreamKeyLedger:
    """Tracks ingested keys for streams, partitioned by the period of the first key, a timestamp.

    Each batch reads only its own periods, and only the keys at or after its earliest timestamp. An
    in-order stream has no such keys from earlier loads, so the anti-join is skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str, key_schema: str, period_seconds: int
    ) -> None:
        self.keys = StructType.fromDDL(key_schema).names
        self.period_seconds = period_seconds
        self._log = PeriodLog(
            spark, path, f"{key_schema}, seen_in string, period bigint", "period"
        )

    def admit(self, batch_df: DataFrame, load: str) -> DataFrame:
        """Record a batch's keys and deduplicate it against loads whose names sort before `load`."""
        time_col = F.col(self.keys[0])
        metadata = {
            "seen_in": F.lit(load),
            "period": time_slice(time_col, self.period_seconds),
        }
        periods = self._log.append(batch_df.withColumns(metadata), load)
        is_prior = (F.col("seen_in") < load) & (
            time_col >= batch_df.agg(F.min(time_col)).scalar()
        )
        seen_df = self._log.read(periods).filter(is_prior)
        return (
            batch_df
            if seen_df.isEmpty()
            else batch_df.join(seen_df, self.keys, "left_anti")
        )
