"""Update statistics and score outliers over a stream of segments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoptime.operators import history, outliers, statistics
from hoptime.schemas import BUCKET, ROBUST_STATS_COLS, SEGMENT_STATS_SCHEMA
from hoptime.settings import CleaningSettings, StreamSettings
from hoptime.sources.tables import SnapshotTable
from hoptime.streaming.runner import StreamJob, format_load_name
from hoptime.warehouse.cleaned import IncrementalStats

SCORES_SCHEMA = "id bigint, history_count bigint, z_score double, is_outlier int"


class LiveStats(StreamJob):
    """Upserts exact statistics for the buckets each batch touches. Late rows are never dropped."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        settings: CleaningSettings = CleaningSettings(),
        pacing: StreamSettings = StreamSettings(),
    ) -> None:
        super().__init__(spark, out_dir, pacing)
        self.stats = IncrementalStats(spark, out_dir, settings)

    def start(self, raw_segments: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of `raw_segments`. Rows may be out of order."""
        return self._for_each_batch(raw_segments, self._fold)

    def read(self) -> DataFrame:
        """Return the statistics for all segments processed so far."""
        return self.stats.table.read().select(*BUCKET, *ROBUST_STATS_COLS)

    def _fold(self, batch_df: DataFrame, batch_id: int) -> None:
        self.stats.table.drop_superseded()
        self.stats.add(batch_df, format_load_name(batch_id))


class OutlierScorer(StreamJob):
    """Scores segments arriving at or after `since` against the statistics of earlier segments."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        since: datetime,
        settings: CleaningSettings = CleaningSettings(),
        pacing: StreamSettings = StreamSettings(),
    ) -> None:
        super().__init__(spark, out_dir, pacing)
        self.since = since
        self.settings = settings
        self.stats = SnapshotTable(
            spark, f"{out_dir}/screening_stats", SEGMENT_STATS_SCHEMA
        )
        self._path = f"{out_dir}/outlier_scores"

    def learn(self, raw_df: DataFrame) -> None:
        """Compute and store the baseline statistics. Streamed rows never update them."""
        baseline_df = history.extract_samples(raw_df, self.settings).filter(
            F.col(history.ARRIVAL_COL) < self.since
        )
        self.stats.replace(statistics.segment_stats(baseline_df))

    def start(self, raw_segments: DataFrame) -> StreamingQuery:
        """Start or resume the query on a stream of `raw_segments`."""
        samples = history.extract_samples(raw_segments, self.settings)
        incoming_df = samples.filter(F.col(history.ARRIVAL_COL) >= self.since)
        scored_df = outliers.score(
            incoming_df, self.stats.read(), self.settings.z_cutoff
        )
        return self._append_files(
            scored_df.select("id", "history_count", "z_score", "is_outlier"), self._path
        )

    def read(self) -> DataFrame:
        """Return the outlier scores written so far."""
        return self.spark.read.schema(SCORES_SCHEMA).parquet(self._path)
