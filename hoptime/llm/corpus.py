"""Shared helpers for corpus operators: document keys, joins and sampling.

A corpus has the columns `doc_id` and `text`. Unless an operator documents otherwise:

- Each input row produces one output row, and empty input produces empty output.
- Null text is treated as an empty string. Text is never truncated.
- Rows with the same `doc_id` and text are one document and get the same result. Rows with the same
  id but different text are different documents. Null ids sort last.
- Extra columns are ignored, regardless of name. Filters pass them through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoptime.sources.folders import materialize
from hoptime.sources.inputs import repartition_if_needed

KEY = ["doc", "variant"]
KEY_SCHEMA = "doc bigint, variant bigint"

_MAX_ID = 2**63 - 1
_MIN_CHUNK_SIZE = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_columns`, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text.alias("text"),
        *extra_columns,
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text`, the input `row` as a struct, and the non-null `KEY` columns.

    `doc` is the document id. `variant` is 0 for unique ids, so it compresses well, and a hash of
    the id and text otherwise.
    """
    df = select_texts(docs, F.struct("*").alias("row"))
    df = df.withColumn("doc", F.coalesce("doc_id", F.lit(_MAX_ID)))
    duplicate_ids = df.groupBy("doc").count().filter(F.col("count") > 1)
    if duplicate_ids.isEmpty():
        return df.withColumn("variant", F.lit(0).cast("bigint"))
    variant = F.when(F.isnull("count"), 0).otherwise(
        F.xxhash64("doc_id", "text").bitwiseOR(1)
    )
    with_counts = df.join(materialize(duplicate_ids), "doc", "left")
    return with_counts.withColumn("variant", variant).drop("count")


def dedup_by_key(keyed_docs: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the output of `with_document_key`, returning `KEY` and `columns` per document.

    Only rows with duplicate ids are shuffled. The row whose JSON encoding sorts first is kept.
    """
    unique = keyed_docs.filter(F.col("variant") == 0).select(*KEY, *columns)
    values = F.struct(*columns)
    duplicate_groups = keyed_docs.filter(F.col("variant") != 0).groupBy(*KEY)
    deduplicated = duplicate_groups.agg(
        F.min_by(values, F.to_json(values)).alias("chosen")
    )
    return unique.unionByName(deduplicated.select(*KEY, "chosen.*"))


def repartition_deterministically(docs: DataFrame) -> DataFrame:
    """Repartition if needed and sort each partition so that retried tasks see the same batches."""
    return repartition_if_needed(docs).sortWithinPartitions(*KEY)


def join_by_key(
    keyed_docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join per-document `results` on `KEY`, shuffling the text once without sorting it.

    Results grow with the corpus, so they are never broadcast. They are materialized first to free
    the disk space used to compute them before the text is shuffled.
    """
    return keyed_docs.join(materialize(results).hint("shuffle_hash"), KEY, how)


def anti_join_by_key(keyed_docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of `keyed_docs` whose `KEY` is not in `excluded`."""
    return join_by_key(keyed_docs, excluded.select(*KEY), "left_anti")


def balanced_chunk_size(spark: SparkSession, num_rows: int, max_size: int) -> int:
    """Return the row count for one side of a tile, sized to fit a task's share of `num_rows`."""
    rows_per_partition = num_rows // int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(rows_per_partition // 2, _MIN_CHUNK_SIZE), max_size)


def uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(2**52)


def draw(
    df: DataFrame, sample_key: Column, size: int, *columns: Column | str
) -> DataFrame:
    """Sample `columns` from up to `size` rows with the smallest `sample_key` below 1, in key order.

    The caller scales `sample_key` so that not many more than `size` rows fall below 1. Only those
    rows reach the single sorting task, regardless of the number of partitions.
    """
    candidates = df.select(*columns, sample_key.alias("turn")).filter(F.col("turn") < 1)
    return candidates.orderBy("turn").limit(size).drop("turn")


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping nulls and ids with conflicting labels."""
    label = (F.col(column).cast("int") != 0).cast("int")
    binarized = labels.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), label.alias("given")
    )
    label_ranges = binarized.dropna().groupBy("doc_id")
    label_ranges = label_ranges.agg(
        F.min("given").alias("label"), F.max("given").alias("greatest")
    )
    return label_ranges.filter(F.col("label") == F.col("greatest")).drop("greatest")
