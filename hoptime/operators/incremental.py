"""Incrementally merge a new load into stored results, exactly matching a full rebuild."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptime.functions import histograms
from hoptime.operators.joins import lookup, prefilter
from hoptime.operators.outliers import DURATION_KEYS, explode_matching_durations
from hoptime.operators.statistics import with_summary_stats
from hoptime.schemas import BUCKET, DURATION_COL


def merge_bucket_stats(
    stored_stats: DataFrame, new_histograms: DataFrame, load_id: str
) -> DataFrame:
    """Upsert a load's `build_histograms` output into bucket statistics stored with histograms.

    Affected buckets are recomputed and tagged with `last_load`, `change_kind` and their previous
    median and MAD; the others pass through unchanged. Previously loaded segments are not read.
    """
    previous_stats = stored_stats.select(
        *BUCKET, F.struct(*stored_stats.drop(*BUCKET).columns).alias("earlier")
    )
    has_new_samples = F.isnotnull("added")
    merged_df = (
        new_histograms.withColumnRenamed("histogram", "added")
        .join(previous_stats, list(BUCKET), "full")
        .withColumns(
            {
                "histogram": histograms.merge(
                    "added", F.coalesce("earlier.histogram", F.array())
                ),
                "former_median": F.col("earlier.median_seconds"),
                "former_mad": F.col("earlier.mad_seconds"),
                "change_kind": F.when(F.isnull("earlier"), "inserted").otherwise(
                    "updated"
                ),
                "last_load": F.lit(load_id),
            }
        )
        .withColumn("sample_count", histograms.count("histogram"))
    )
    output_cols = (
        F.when(has_new_samples, F.col(name))
        .otherwise(F.col("earlier")[name])
        .alias(name)
        for name in stored_stats.drop(*BUCKET).columns
    )
    return with_summary_stats(merged_df).select(*BUCKET, *output_cols)


def find_outlier_flag_changes(stats: DataFrame, outlier_cutoff: float) -> DataFrame:
    """Return durations whose flag changed after `merge_bucket_stats`, with the new `is_outlier`."""

    def is_outlier(seconds: Column, *stat_cols: str) -> Column:
        return histograms.is_outlier(
            histograms.z_score(seconds, *stat_cols), outlier_cutoff
        )

    def has_flag_changed(seconds: Column) -> Column:
        return is_outlier(seconds) != is_outlier(seconds, "former_median", "former_mad")

    flag_changes = explode_matching_durations(
        stats.filter(F.isnotnull("former_median")), has_flag_changed
    )
    return flag_changes.select(
        *DURATION_KEYS, is_outlier(F.col(DURATION_COL)).cast("int").alias("is_outlier")
    )


def get_reflagged_rows(
    stored_df: DataFrame, flag_changes: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Return the cleaned rows reflagged by `flag_changes`, with the old flag in `was_outlier`.

    `flag_changes` comes from `find_outlier_flag_changes`. Pass the output of
    `get_hot_duration_counts` as `sizes` to avoid rescanning the stored rows for hot keys.
    """
    previous_df = stored_df.withColumn("was_outlier", F.col("is_outlier")).drop(
        "is_outlier"
    )
    updated_df = lookup(
        prefilter(previous_df, flag_changes, DURATION_KEYS),
        flag_changes,
        DURATION_KEYS,
        "inner",
        ["id"],
        sizes,
    )
    return updated_df.filter(F.col("is_outlier") != F.col("was_outlier"))
