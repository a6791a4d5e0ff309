"""Cross-document line deduplication using only built-in Spark functions.

Lines are shuffled as 128-bit hashes, range-partitioned and sorted by document and position, so a
single pass over a partition finds each line's first occurrence and document frequency. The result
is a run-length encoded bitmap of the lines to keep in each document, rather than the text itself.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoptime.llm.corpus import KEY, join_by_key, with_document_key, dedup_by_key
from hoptime.sources.folders import materialize
from hoptime.sources.inputs import repartition_if_needed

_HASH_COLUMNS = ["hash_high", "hash_low"]
_POSITION_COLUMNS = [*KEY, "position"]

_QUANTILES_PER_RANGE = 4
_MAX_QUANTILES = 20_000


@dataclass(frozen=True)
class LineDedupConfig:
    """Criteria for dropping lines, compared after trimming ASCII whitespace and lowercasing A-Z.

    Attributes:
        min_documents: Drop a line if it appears in at least this many documents.
        min_length: Always keep lines with fewer code points than this after trimming.
        keep_first: Keep the line's first occurrence, ordered by `doc_id` and position.
    """

    min_documents: int = 10
    min_length: int = 1
    keep_first: bool = False


def compute_keep_bitmaps(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return `doc_id` and `keep_runs` for each document with at least one dropped line.

    `keep_runs` holds the lengths of alternating runs of kept and dropped lines. It starts with a
    kept run, which may be empty, and all lines after the last run are kept.
    """
    keyed_docs = with_document_key(docs)
    return (
        dedup_by_key(keyed_docs, "doc_id")
        .join(_build_bitmaps(keyed_docs, config), KEY)
        .select("doc_id", "keep_runs")
    )


def dedup_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_dropped` and the deduplicated `text` for each row.

    Texts are split on line feeds, so a null or empty text is one empty line. If every line is
    dropped, the text becomes empty. Duplicate rows count as one document; see `corpus` for other
    edge cases.
    """
    return _apply_line_dedup(docs, config).select(
        "doc_id", "n_lines", "n_dropped", "text"
    )


def drop_common_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate `text` as in `dedup_lines`, preserving all rows, columns and null texts."""
    text = F.when(F.isnotnull("row.text"), F.col("text"))
    rewritten = _apply_line_dedup(docs, config).select(
        F.col("row").withField("text", text).alias("row")
    )
    return rewritten.select("row.*")


def _apply_line_dedup(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    keyed_docs = with_document_key(docs)
    lines = F.split("text", "\n")
    runs = F.col("keep_runs")
    keep_mask = F.flatten(
        F.transform(runs, lambda run, i: F.array_repeat(i % 2 == 0, run))
    )
    kept_lines = F.zip_with(
        lines, keep_mask, lambda line, keep: F.when(keep.isNull() | keep, line)
    )
    n_dropped = F.aggregate(
        F.filter(runs, lambda _, i: i % 2 == 1), F.lit(0), lambda acc, x: acc + x
    )
    return join_by_key(keyed_docs, _build_bitmaps(keyed_docs, config)).select(
        "doc_id",
        "row",
        F.size(lines).cast("bigint").alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0)).cast("bigint").alias("n_dropped"),
        F.when(runs.isNull(), F.col("text"))
        .otherwise(F.array_join(kept_lines, "\n"))
        .alias("text"),
    )


def _build_bitmaps(keyed_docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    occurrences = _with_document_counts(
        materialize(_extract_line_occurrences(keyed_docs, config.min_length))
    )
    should_drop = F.col("documents") >= config.min_documents
    if config.keep_first:
        should_drop &= F.struct(*_POSITION_COLUMNS) != F.col("first")
    dropped = (
        occurrences.filter(should_drop)
        .groupBy(*KEY)
        .agg(F.collect_list("position").alias("gone"))
    )

    successors = F.transform("gone", lambda position: position + 1)
    run_ends = F.sort_array(
        F.concat(F.array_except("gone", successors), F.array_except(successors, "gone"))
    )
    run_starts = F.slice(F.array_prepend("flips", 0), 1, F.size("flips"))
    runs = F.zip_with("flips", run_starts, lambda end, start: end - start)
    return dropped.withColumn("flips", run_ends).select(*KEY, runs.alias("keep_runs"))


def _extract_line_occurrences(keyed_docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and hash of every line that is long enough to be dropped."""
    exploded = F.posexplode(F.split("text", "\n")).alias("position", "line")
    lines = repartition_if_needed(dedup_by_key(keyed_docs, "text")).select(
        *KEY, exploded
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(string.whitespace)))
    # `lower` is many times faster than `translate`, but would also change non-ASCII letters.
    key = F.when(F.length("line") == F.octet_length("line"), F.lower("line")).otherwise(
        F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    keyed_lines = trimmed.filter(F.length("line") >= min_length).select(
        *_POSITION_COLUMNS, key.alias("key")
    )
    hash_high = F.xxhash64("key")
    hash_low = F.xxhash64(F.lit(1), "key")
    return keyed_lines.select(
        *_POSITION_COLUMNS, hash_high.alias("hash_high"), hash_low.alias("hash_low")
    )


def _with_document_counts(occurrences: DataFrame) -> DataFrame:
    """Add the line's document frequency (`documents`) and `first` position to each occurrence.

    Quantiles are finer than the range partitions, so any hash frequent enough to skew a partition
    appears as a quantile. These hot keys are salted by document (`band`), and the partial
    aggregates are merged afterwards.
    """
    n_partitions = int(
        occurrences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_quantiles = min(_QUANTILES_PER_RANGE * n_partitions, _MAX_QUANTILES)
    # Quantiles are computed in double precision, which represents a 52-bit prefix exactly.
    hash_prefix = F.shiftright("hash_high", 12)
    fractions = F.expr(
        f"array({', '.join(f'{i / n_quantiles!r}D' for i in range(n_quantiles))})"
    )
    quantiles = occurrences.agg(
        F.percentile_approx(hash_prefix, fractions, 4 * n_quantiles)
    ).first()[0]
    is_hot_key = hash_prefix.isin(sorted(set(quantiles or [])))
    salted = occurrences.withColumn(
        "band", F.when(is_hot_key, F.pmod(F.hash(*KEY), F.lit(n_quantiles)))
    )

    line_window = Window.partitionBy(*_HASH_COLUMNS, "band").orderBy(*_POSITION_COLUMNS)
    unbounded_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_key = F.struct(*KEY)
    partial_counts = (
        salted.repartitionByRange(*_HASH_COLUMNS, "band")
        .withColumn(
            "opens_document", ~doc_key.eqNullSafe(F.lag(doc_key).over(line_window))
        )
        .withColumns(
            {
                "documents": F.count_if("opens_document").over(unbounded_window),
                "first": F.first(F.struct(*_POSITION_COLUMNS)).over(unbounded_window),
            }
        )
    )
    hot_key_totals = (
        partial_counts.filter(
            F.isnotnull("band") & (F.struct(*_POSITION_COLUMNS) == F.col("first"))
        )
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.sum("documents").alias("all_documents"),
            F.min("first").alias("very_first"),
        )
    )
    # Safe to broadcast: there is at most one row per quantile.
    return partial_counts.join(
        F.broadcast(hot_key_totals), _HASH_COLUMNS, "left"
    ).select(
        *_POSITION_COLUMNS,
        F.coalesce("all_documents", "documents").alias("documents"),
        F.coalesce("very_first", "first").alias("first"),
    )
