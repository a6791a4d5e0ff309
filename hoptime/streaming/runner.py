"""Run streaming queries and replay stored tables through them."""

from __future__ import annotations

import logging
import math
import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property
from itertools import zip_longest

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hoptime.functions.columns import ColumnOrName
from hoptime.functions.times import HOUR, HOURS_PER_WEEK, time_slice
from hoptime.operators.joins import expected_bytes
from hoptime.settings import StreamSettings
from hoptime.sources.folders import Folder, cached
from hoptime.sources.inbox import Inbox
from hoptime.sources.inputs import read_input
from hoptime.sources.ledgers import StreamKeyLedger
from hoptime.sources.tables import DailyLog

log = logging.getLogger(__name__)

# A replayed delivery spans weeks of data, whereas a live batch spans seconds.
REPLAY_SETTINGS = StreamSettings(poll_seconds=None, period_hours=HOURS_PER_WEEK)
NUM_DELIVERIES = 3

PERIOD_COLUMN = "period"

_PERIOD_FILE = "_period_hours"
_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"

_ARRIVAL_COLUMN = {
    "feed_polls": "polled_at",
    "observations": "polled_at",
    "prediction_requests": "asked_at",
    "raw_segments": "id",
}


class StreamJob(ABC):
    """Base class for streaming jobs. Manages the output directory, checkpoint and trigger."""

    def __init__(
        self, spark: SparkSession, out_dir: str, pacing: StreamSettings
    ) -> None:
        self.spark = spark
        self.out_dir = out_dir
        self.pacing = pacing

    @abstractmethod
    def start(self, *streams: DataFrame) -> StreamingQuery:
        """Start or resume the job on its input streams."""

    def run(
        self, *streams: DataFrame, retries: int = 5, pause_seconds: float = 30
    ) -> None:
        """Run the job until it terminates, restarting it on failure.

        The error is re-raised only after `retries` consecutive retries fail to complete a batch.
        """
        failures = 0
        while True:
            query = self.start(*streams)
            try:
                query.awaitTermination()
                return
            except StreamingQueryException:
                failures = 1 if query.lastProgress else failures + 1
                if failures > retries:
                    raise
                log.exception(
                    "%s failed; restarting in %s s", type(self).__name__, pause_seconds
                )
                time.sleep(pause_seconds)

    def replay(
        self, data_dir: str, *table_names: str, deliveries: int = NUM_DELIVERIES
    ) -> None:
        """Replay stored input tables through the job in arrival order.

        Rows are written to an inbox in several deliveries. After each one, the job starts, processes
        the available data and stops, so every delivery after the first resumes from the checkpoint.
        Large tables are split into additional deliveries based on `batch_bytes`.
        """
        if self.pacing.poll_seconds is not None:
            raise ValueError("a replay needs poll_seconds=None, or it would never end")
        inboxes = [self.replay_inbox(name) for name in table_names]
        input_dfs = [read_input(self.spark, data_dir, name) for name in table_names]
        min_deliveries = math.ceil(
            sum(map(expected_bytes, input_dfs)) / self.pacing.batch_bytes
        )
        delivery_iterators = [
            inbox.deliveries(df, _ARRIVAL_COLUMN[name], max(deliveries, min_deliveries))
            for inbox, df, name in zip(inboxes, input_dfs, table_names)
        ]
        streams = [inbox.stream(batch_bytes=None) for inbox in inboxes]
        has_run = False
        for _ in zip_longest(*delivery_iterators):
            self.start(*streams).awaitTermination()
            has_run = True
        if not has_run:
            self.start(*streams).awaitTermination()

    def replay_inbox(self, table_name: str) -> Inbox:
        """Return the inbox that `replay` writes a table to."""
        return Inbox(self.spark, f"{self.out_dir}/inbox/{table_name}", table_name)

    @cached_property
    def _period_hours(self) -> int:
        """The `period_hours` setting, validated against the tables' existing partitioning."""
        folder = Folder(self.spark, self.out_dir)
        configured_hours = self.pacing.period_hours
        if not folder.exists(_PERIOD_FILE):
            folder.write_text(_PERIOD_FILE, str(configured_hours))
        elif (stored_hours := int(folder.read_text(_PERIOD_FILE))) != configured_hours:
            raise ValueError(
                f"{self.out_dir} was laid out with period_hours={stored_hours}, not {configured_hours}"
            )
        return configured_hours

    def _period(self, timestamp: ColumnOrName) -> Column:
        """Return the period partition column for a timestamp."""
        return time_slice(timestamp, self._period_hours * HOUR).alias(PERIOD_COLUMN)

    def _seen_log(self, name: str, key_fields: str) -> StreamKeyLedger:
        """Return the job's ledger of processed keys. The first key field must be a timestamp."""
        return StreamKeyLedger(
            self.spark, f"{self.out_dir}/{name}", key_fields, self._period_hours * HOUR
        )

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.pacing.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.pacing.poll_seconds} seconds"
            )
        checkpoint = f"{self.out_dir}/checkpoints/{type(self).__name__}"
        return writer.option("checkpointLocation", checkpoint).start()

    def _append_files(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Append a stateless stream to Spark's built-in exactly-once Parquet sink."""
        return self._launch(stream.writeStream.format("parquet").option("path", path))

    def _for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler` for every micro-batch. A failed batch is replayed on restart."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Stateful streams disable AQE in their session, but the handler runs plain batch queries.
            batch_df.sparkSession.conf.set(
                _AQE_ENABLED_CONF, self.spark.conf.get(_AQE_ENABLED_CONF)
            )
            handler(batch_df, batch_id)

        return self._launch(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def _append_updates(
        self,
        stream: DataFrame,
        table: DailyLog,
        transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> StreamingQuery:
        """Append the updates of a stateful stream to a table, writing each batch exactly once."""

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            load_name = format_load_name(batch_id)
            if table.has_load(load_name):
                # Even a replayed batch must be consumed for the state store to commit.
                batch_df.write.format("noop").mode("append").save()
            else:
                # Cache so that each pass doesn't rerun the stateful operator. Spark fails to cache
                # that operator's output ordering; coalesce drops the ordering without a shuffle.
                with cached(
                    batch_df.coalesce(batch_df.rdd.getNumPartitions())
                ) as updates:
                    table.append(transform(updates), load_name)

        return self._for_each_batch(stream, append_batch, mode="update")


def format_load_name(batch_id: int) -> str:
    """Return the load name for a micro-batch, zero-padded so that names sort in batch order."""
    return f"batch-{batch_id:010d}"
