"""Jobs that organise and clean the history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hoptime.operators import outliers, patterns, quality
from hoptime.plans.common import load_history_incrementally, read_history, read_samples
from hoptime.schemas import DURATION_COL
from hoptime.settings import DEFAULT_SPLIT, CleaningSettings
from hoptime.sources.folders import resolve_work_dir
from hoptime.sources.inputs import read_input
from hoptime.streaming.runner import NUM_DELIVERIES, REPLAY_SETTINGS
from hoptime.streaming.statistics import OutlierScorer
from hoptime.warehouse.cleaned import CleanedHistory, IncrementalCleanedHistory
from hoptime.warehouse.history import (
    DeduplicatedMovements,
    archive_by_date,
    quarantine_invalid_rows,
)


def rebuild_segments_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cleaning: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Rebuild the statistics and the cleaned history, flagging outliers without removing them."""
    tables = CleanedHistory(spark, resolve_work_dir(spark, out_dir), cleaning)
    tables.rebuild(read_history(spark, data_dir))
    return tables.clean().drop("arrive_date")


def refresh_outlier_flags(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cleaning: CleaningSettings = CleaningSettings(),
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Clean rows stored before `split`, merge in the rest, and return new and reflagged rows.

    Later runs on the same `out_dir` merge only new rows and return the resulting changes.
    """
    out_dir = resolve_work_dir(spark, out_dir)
    table = IncrementalCleanedHistory(spark, out_dir, cleaning)
    latest_batch = load_history_incrementally(
        read_history(spark, data_dir), split, f"{out_dir}/cleaned_ids", table.add
    )
    return table.changed_by(latest_batch).select(
        "id", "change_kind", "was_outlier", "is_outlier"
    )


def stream_outlier_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cleaning: CleaningSettings = CleaningSettings(),
    split: datetime = DEFAULT_SPLIT,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Score streamed segments arriving at or after `split` against statistics from before it."""
    scorer = OutlierScorer(
        spark, resolve_work_dir(spark, out_dir), split, cleaning, REPLAY_SETTINGS
    )
    scorer.learn(read_history(spark, data_dir))
    scorer.replay(data_dir, "raw_segments", deliveries=deliveries)
    return scorer.read()


def archive_bucketed_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the history into a typed, date-partitioned table, overwriting the dates it covers."""
    path = f"{resolve_work_dir(spark, out_dir)}/segments_by_date"
    return archive_by_date(read_history(spark, data_dir), path)


def quarantine_broken_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cleaning: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Split the history into valid and invalid rows, and return the invalid rows with a reason."""
    _, invalid_rows = quarantine_invalid_rows(
        read_history(spark, data_dir), resolve_work_dir(spark, out_dir), cleaning
    )
    return invalid_rows.select(
        "id", "route_id", DURATION_COL, "reason", "dropped_by_cleaning"
    )


def merge_repeated_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split: datetime = DEFAULT_SPLIT,
) -> DataFrame:
    """Merge the batches stored before and after `split` into a deduplicated movements table.

    Later runs on the same `out_dir` merge only new rows.
    """
    out_dir = resolve_work_dir(spark, out_dir)
    movements = DeduplicatedMovements(spark, out_dir)
    load_history_incrementally(
        read_history(spark, data_dir), split, f"{out_dir}/merged_ids", movements.add
    )
    return movements.read()


def stop_flapping_glitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find position glitches where a vehicle appears to return immediately to its previous stop."""
    return quality.detect_stop_flapping(read_history(spark, data_dir))


def pairs_against_route_pattern(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Classify stop pairs as adjacent, skipping, backward or off-route by published stop order."""
    route_stops = read_input(spark, data_dir, "route_stops")
    return patterns.classify_stop_pairs(
        read_samples(spark, data_dir, cleaning), route_stops
    )


def infer_stop_order(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Infer the stop order for each route and direction using only the observed movements."""
    return patterns.order_chains(
        patterns.find_mutual_links(read_samples(spark, data_dir, cleaning))
    )


def outlier_rate_by_vehicle(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Compute the outlier rate per vehicle to help identify faulty positioning devices."""
    return outliers.compute_outlier_rate_by_vehicle(
        read_samples(spark, data_dir, cleaning), cleaning.z_cutoff
    )


def iterative_outlier_trim(
    spark: SparkSession, data_dir: str, cleaning: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Repeat outlier removal until convergence to find outliers masked by more extreme ones."""
    return outliers.find_outliers_iteratively(
        read_samples(spark, data_dir, cleaning), cleaning.z_cutoff
    )


def cleaning_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows retained under stricter and looser cleaning settings."""
    return outliers.sweep_settings(
        read_history(spark, data_dir),
        CleaningSettings.min_seconds,
        upper_bounds=(900, 1800, 3600),
        cutoffs=(3, 6, 9),
    )
