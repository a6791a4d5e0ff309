"""Full and incremental builds of the cleaned history and its statistics."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptime.functions.histograms import HISTOGRAM_TYPE
from hoptime.functions.times import hour_of_week
from hoptime.operators import (
    coverage,
    history,
    incremental,
    outliers,
    prediction,
    statistics,
)
from hoptime.schemas import (
    BUCKET,
    BUCKET_FIELDS,
    ROBUST_STATS_FIELDS,
    SEGMENT_STATS_SCHEMA,
    SEGMENTS_CLEAN_SCHEMA,
)
from hoptime.session import run_concurrently, small_tasks, unsorted_writes
from hoptime.settings import CleaningSettings
from hoptime.sources.folders import cached, materialize
from hoptime.sources.results import AtomicResultFolder, overwrite_table, write_table
from hoptime.sources.tables import MergeTable

INCREMENTAL_STATS_SCHEMA = f"""
    {BUCKET_FIELDS}, {ROBUST_STATS_FIELDS}, histogram {HISTOGRAM_TYPE},
    former_median double, former_mad double,
    change_kind string NOT NULL, last_load string NOT NULL, week_hour int NOT NULL
"""

INCREMENTAL_CLEAN_SCHEMA = (
    f"{SEGMENTS_CLEAN_SCHEMA}, was_outlier int, last_load string NOT NULL"
)

_TOTALS_SCHEMA = """
    raw_count bigint, kept_count bigint, outlier_count bigint, distinct_pairs bigint,
    low_coverage_count bigint, min_seconds int, max_seconds int, z_cutoff double
"""
_TOP_ROUTES_SCHEMA = "route_id string, route_rank int, kept_count bigint"
_BUCKET_SIZES_SCHEMA = f"{BUCKET_FIELDS}, sample_count bigint"


@dataclass(frozen=True)
class CoverageReport:
    """Coverage metrics for a rebuild.

    Attributes:
        totals: One row of counts, with the duration bounds and z-score cutoff used.
        top_routes: The 15 routes with the most non-outlier samples.
        thinnest_buckets: The 20 low-coverage buckets with the fewest samples.
    """

    totals: DataFrame
    top_routes: DataFrame
    thinnest_buckets: DataFrame


class CleanedHistory:
    """The tables under `cleaned`, rebuilt from the full history and replaced atomically."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        settings: CleaningSettings = CleaningSettings(),
    ) -> None:
        self.spark = spark
        self.out_dir = out_dir
        self.settings = settings
        self._folder = AtomicResultFolder(spark, f"{out_dir}/cleaned")

    def rebuild(self, raw_df: DataFrame, with_answers: bool = False) -> None:
        """Rebuild `segment_stats`, `segments_clean` and, optionally, `answer_book`."""
        with self._folder.replacement() as staging_dir, unsorted_writes(
            raw_df.sparkSession
        ):
            samples = history.extract_samples(raw_df, self.settings)
            with small_tasks(raw_df):
                stats = materialize(
                    statistics.segment_stats(samples, also=["histogram"])
                )
            write_table(stats, f"{staging_dir}/segment_stats", SEGMENT_STATS_SCHEMA)
            clean_df = outliers.segments_clean(samples, stats, self.settings.z_cutoff)
            clean_df = write_table(
                clean_df,
                f"{staging_dir}/segments_clean",
                SEGMENTS_CLEAN_SCHEMA,
                "arrive_date",
            )
            if with_answers:
                lookup_df = prediction.answer_book(clean_df)
                write_table(
                    lookup_df,
                    f"{staging_dir}/answer_book",
                    prediction.PREDICTION_LOOKUP_SCHEMA,
                )

    def stats(self) -> DataFrame:
        """Return the statistics for each bucket."""
        return self._read("segment_stats", SEGMENT_STATS_SCHEMA)

    def clean(self) -> DataFrame:
        """Return every sample with its bucket and outlier flag, partitioned by `arrive_date`."""
        return self._read("segments_clean", SEGMENTS_CLEAN_SCHEMA)

    def answer_book(self) -> DataFrame:
        """Return the lookup table of precomputed predictions."""
        return self._read("answer_book", prediction.PREDICTION_LOOKUP_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self._folder.current()}/{name}"
        )

    def report(self, raw_df: DataFrame) -> CoverageReport:
        """Build a coverage report and write its three tables alongside the cleaned tables."""
        stats, clean_df = self.stats(), self.clean()
        applied_settings = asdict(self.settings) | {
            "z_cutoff": float(self.settings.z_cutoff)
        }
        totals = coverage.totals(raw_df, clean_df, stats).withColumns(
            {name: F.lit(value) for name, value in applied_settings.items()}
        )
        inliers = clean_df.filter(F.col("is_outlier") == 0).withColumn(
            "kept_count", F.lit(1)
        )
        prefix = f"{self.out_dir}/coverage"
        sparse_buckets = coverage.thinnest_buckets(stats)
        report_dfs = run_concurrently(
            raw_df.sparkSession,
            lambda: overwrite_table(totals, f"{prefix}_totals", _TOTALS_SCHEMA),
            lambda: overwrite_table(
                coverage.top_routes(inliers), f"{prefix}_top_routes", _TOP_ROUTES_SCHEMA
            ),
            lambda: overwrite_table(
                sparse_buckets, f"{prefix}_thinnest_buckets", _BUCKET_SIZES_SCHEMA
            ),
        )
        return CoverageReport(*report_dfs)


class IncrementalStats:
    """Exact bucket statistics, updated incrementally without rereading old segments.

    Each bucket stores its histogram. The table is partitioned by hour of the week, and a load
    rewrites only the partitions it has arrivals for.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        settings: CleaningSettings = CleaningSettings(),
    ) -> None:
        self.settings = settings
        self.table = MergeTable(
            spark, f"{out_dir}/running_stats", INCREMENTAL_STATS_SCHEMA, "week_hour"
        )

    def add(self, raw_df: DataFrame, load_name: str) -> None:
        """Merge a load of history rows into the statistics. Idempotent per load."""
        counts = statistics.count_durations(
            history.extract_samples(raw_df, self.settings), BUCKET
        )
        histograms = statistics.build_histograms(counts, BUCKET).withColumn(
            "week_hour", hour_of_week()
        )
        with cached(histograms):
            self.table.merge(
                histograms,
                load_name,
                lambda existing_df, new_df: incremental.merge_bucket_stats(
                    existing_df, new_df, load_name
                ),
            )

    def changed_by(self, load_name: str) -> DataFrame:
        """Return the buckets last modified by the given load."""
        return self.table.read_latest_of(load_name).filter(
            F.col("last_load") == load_name
        )


class IncrementalCleanedHistory:
    """The cleaned history, with outlier flags kept in sync with the statistics on each load.

    The table is partitioned by date, and a load rewrites only the partitions with new rows or
    changed flags. Existing rows are scanned only if the bucket histograms show that a flag has
    changed, and only for the affected weekdays.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        settings: CleaningSettings = CleaningSettings(),
    ) -> None:
        self.settings = settings
        self.stats = IncrementalStats(spark, f"{out_dir}/flagging", settings)
        self.table = MergeTable(
            spark, f"{out_dir}/running_clean", INCREMENTAL_CLEAN_SCHEMA, "arrive_date"
        )

    def add(self, raw_df: DataFrame, load_name: str) -> None:
        """Upsert new history rows and existing rows whose flag changes. Idempotent per load."""
        if self.table.has_load(load_name):
            return
        self.stats.add(raw_df, load_name)
        cutoff = self.settings.z_cutoff
        updated_stats = self.stats.changed_by(load_name)
        changes = outliers.segments_clean(
            history.extract_samples(raw_df, self.settings), updated_stats, cutoff
        )
        changes = changes.withColumn("was_outlier", F.lit(None).cast("int"))
        if self.table.loads():
            # Materialize because an upsert into existing rows reads the changes three times.
            changes = materialize(self._with_reflagged(changes, updated_stats))
        self.table.upsert(
            changes.withColumn("last_load", F.lit(load_name)), load_name, ["id"]
        )

    def _with_reflagged(self, new_df: DataFrame, updated_stats: DataFrame) -> DataFrame:
        """Union `new_df` with existing rows whose outlier flag changes under `updated_stats`."""
        flag_changes = materialize(
            incremental.find_outlier_flag_changes(updated_stats, self.settings.z_cutoff)
        )
        weekdays = [
            day for (day,) in flag_changes.select("day_of_week").distinct().collect()
        ]
        if not weekdays:
            return new_df
        existing_df = self.table.read().filter(F.weekday("arrive_date").isin(weekdays))
        reflagged_df = incremental.get_reflagged_rows(
            existing_df, flag_changes, outliers.get_hot_duration_counts(updated_stats)
        )
        return new_df.unionByName(reflagged_df, allowMissingColumns=True)

    def changed_by(self, load_name: str) -> DataFrame:
        """Return the rows last inserted or reflagged by the given load."""
        change_kind = F.when(F.isnull("was_outlier"), "inserted").otherwise("updated")
        changed_df = self.table.read_latest_of(load_name).filter(
            F.col("last_load") == load_name
        )
        return changed_df.withColumn("change_kind", change_kind)
