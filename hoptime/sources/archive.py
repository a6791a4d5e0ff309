"""Archive of raw feed polls, stored as JSON Lines and partitioned by UTC date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptime.functions.times import utc_date
from hoptime.schemas import FEED_POLLS_SCHEMA
from hoptime.sources.folders import Folder
from hoptime.sources.tables import rebalance_by_date

# Spark's JSON writer truncates timestamps to milliseconds by default, which can reorder arrivals.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"


def archive_polls(polls_df: DataFrame, path: str) -> None:
    """Append polls not yet archived, one JSON line each with payload, ID, timestamp and status."""
    if Folder(polls_df.sparkSession, path).exists():
        polls_df = polls_df.join(
            read_polls(polls_df.sparkSession, path), "poll_id", "left_anti"
        )
    rebalanced_df = rebalance_by_date(
        polls_df.withColumn("poll_date", utc_date("polled_at")), "poll_date"
    )
    rebalanced_df.write.partitionBy("poll_date").json(
        path, mode="append", timestampFormat=JSON_TIMESTAMP_FORMAT
    )


def read_polls(
    spark: SparkSession,
    path: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Read archived polls in an inclusive date range. Partition pruning skips all other dates."""
    polls_df = spark.read.schema(f"{FEED_POLLS_SCHEMA}, poll_date date").json(path)
    if start_date:
        polls_df = polls_df.filter(F.col("poll_date") >= start_date)
    if end_date:
        polls_df = polls_df.filter(F.col("poll_date") <= end_date)
    return polls_df.drop("poll_date")
