"""Readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoptime.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, a file or directory, with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition an input across all cores if its file splits would leave at least half idle.

    This helps when per-row work is expensive: a file too small to split can hold a lot of JSON.
    Inputs with enough splits are returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism)
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `feed_polls` for parsing."""
    return repartition_if_needed(read_input(spark, data_dir, "feed_polls"))
