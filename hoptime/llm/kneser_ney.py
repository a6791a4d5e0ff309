"""Two byte-level Kneser-Ney models of words, one per class, with shared backoff counts.

An n-gram (`gram`) is one byte of a word, or its terminating space, plus the seven preceding bytes,
packed into a 64-bit integer with the last byte least significant. Words are left-padded with zeros.
Subword modelling lets inflected and misspelt forms share the statistics of their stem.

All counts are continuation counts. A word is counted once per distinct preceding word, so duplicate
texts add no weight, and a lower-order n-gram is counted once per distinct preceding byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoptime.llm.arrays import (
    split_batches,
    run_start_mask,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    find_run_offsets,
)
from hoptime.llm.exchange import (
    BLOCK_SCHEMA,
    ShuffleChannel,
    compute_corpus_stats,
    build_records,
)
from hoptime.llm.words import tokenize_alphanumeric
from hoptime.operators.joins import lookup
from hoptime.sources.folders import materialize

ORDER = 8
DISCOUNT = 0.75

# Masks out the last byte of an n-gram.
CONTEXT_MASK = ~0xFF

# For long contexts within a toxic stem, ordinary text is too sparse for a G-test. N-grams seen only
# in toxic text are kept at or above this count, so benign words with the same prefix aren't flagged.
_MIN_SINGLE_CLASS_COUNT = 8

_CLASSES = ("ordinary", "toxic")
_COUNTS_SCHEMA = "ordinary bigint, toxic bigint"

# The lowest bit of `context` is the class label; the other bits are a hash of the previous word.
_WORD_PAIR_DTYPE = np.dtype([("word", "<u8"), ("context", "<u4")])


def extract_ngrams(spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-grams of the given words and the word index of each n-gram."""
    data, offsets = flatten_bytes(spellings)
    lengths = np.diff(offsets)
    starts = offsets[:-1] + ORDER * np.arange(len(lengths))
    padded = np.zeros(len(data) + ORDER * (len(lengths) + 1), np.uint8)
    padded[concat_ranges(starts + ORDER - 1, lengths)] = data
    padded[starts + ORDER - 1 + lengths] = ord(" ")
    windows = np.ndarray(len(padded) - ORDER + 1, ">i8", padded, strides=(1,))
    return windows[concat_ranges(starts, lengths + 1)].astype(np.int64), parent_indices(
        lengths + 1
    )


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """Return the `ordinary` and `toxic` counts of each `gram`, using the texts' binary `label`."""
    channel = ShuffleChannel(
        compute_corpus_stats(labelled),
        _WORD_PAIR_DTYPE,
        lambda x: x["word"] ^ x["context"] >> 1,
    )
    pairs = labelled.mapInArrow(partial(_emit_word_pairs, channel), BLOCK_SCHEMA)
    partial_counts = channel.deliver(
        pairs, partial(_count_contexts, channel), f"word bigint, {_COUNTS_SCHEMA}"
    )
    sums = [F.sum(name).alias(name) for name in _CLASSES]
    word_counts = materialize(partial_counts.groupBy("word").agg(*sums))
    words = word_counts.join(_build_vocabulary(labelled), "word")
    return (
        words.mapInArrow(_count_batch_ngrams, f"gram bigint, {_COUNTS_SCHEMA}")
        .groupBy("gram")
        .agg(*sums)
    )


def log_ratios(counts: DataFrame, min_g: float, min_ratio: float) -> DataFrame:
    """Compute the log-probability ratios of the toxic model to the ordinary model, as `weight`.

    A byte's log-ratio is the weight of its `gram` plus the weight of its context, which is the
    n-gram with its last byte zeroed. N-grams missing from the result have weight 0.

    Class-specific probabilities are kept only for n-grams that are at least `min_ratio` times as
    likely in toxic text, with a G statistic of at least `min_g`. For rare or non-discriminative
    n-grams, both classes back off to the pooled model, scaled to their remaining probability mass.
    """
    context_window = Window.partitionBy(F.shiftrightunsigned("gram", 8))
    totals = {f"{name}_total": F.sum(name).over(context_window) for name in _CLASSES}
    distinct_counts = {
        f"{name}_kinds": F.count_if(F.col(name) > 0).over(context_window)
        for name in _CLASSES
    }
    p_ordinary, p_toxic = (F.try_divide(name, f"{name}_total") for name in _CLASSES)
    is_toxic_only = (F.col("ordinary") == 0) & (
        F.col("toxic") >= _MIN_SINGLE_CLASS_COUNT
    )
    is_discriminative = (p_toxic >= min_ratio * p_ordinary) & (
        is_toxic_only | (_g_statistic() >= min_g)
    )
    selected = materialize(
        counts.withColumns(totals | distinct_counts).filter(is_discriminative)
    )

    pooled_prob = F.col("shared")
    class_probs = {
        name: _interpolated_probability(
            F.col(name), F.col(f"{name}_total"), F.col(f"{name}_kinds"), pooled_prob
        )
        for name in _CLASSES
    }
    probs = selected.join(pooled_probabilities(counts, selected), "gram").withColumns(
        class_probs
    )
    backoff = F.log1p(-F.sum("toxic").over(context_window)) - F.log1p(
        -F.sum("ordinary").over(context_window)
    )
    with_backoff = probs.withColumn("backoff", backoff)
    ngram_weights = with_backoff.select(
        "gram", F.log(F.col("toxic") / F.col("ordinary")) - F.col("backoff")
    )
    backoff_weights = with_backoff.groupBy(F.col("gram").bitwiseAND(CONTEXT_MASK)).agg(
        F.first("backoff")
    )
    return ngram_weights.union(backoff_weights).toDF("gram", "weight")


def word_log_ratios(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the total `weight` of each distinct word in `texts`, keyed by its hash `word`."""

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "spelling"):
            ngrams, word_indices = extract_ngrams(batch["spelling"])
            for values in (ngrams, ngrams & CONTEXT_MASK):
                yield pa.record_batch(
                    {"word": batch["word"].take(word_indices), "gram": values}
                )

    ngrams = _build_vocabulary(texts).mapInArrow(
        explode_ngrams, "word bigint, gram bigint"
    )
    weighted_ngrams = lookup(ngrams, weights, ["gram"], "inner")
    return weighted_ngrams.groupBy("word").agg(F.sum("weight").alias("weight"))


def pooled_probabilities(counts: DataFrame, target_ngrams: DataFrame) -> DataFrame:
    """Return each target n-gram's interpolated Kneser-Ney probability over all texts, as `shared`."""
    ngram, order = F.col("gram"), F.col("order")

    def last_bytes(length: Column) -> Column:
        mask = F.call_function("shiftrightunsigned", F.expr("-1L"), 64 - 8 * length)
        return ngram.bitwiseAND(mask)

    def explode_orders(df: DataFrame, max_order: int) -> DataFrame:
        return df.select(
            "gram", F.explode(F.sequence(F.lit(1), F.lit(max_order))).alias("order")
        )

    extended = explode_orders(counts, ORDER - 1).select(
        order, last_bytes(order + 1).alias("gram")
    )
    lower_order_counts = (
        extended.distinct().groupBy(order, last_bytes(order).alias("suffix")).count()
    )
    suffix_stats = lower_order_counts.union(
        counts.select(F.lit(ORDER), ngram, F.col("ordinary") + F.col("toxic"))
    )
    context_window = Window.partitionBy(order, F.shiftrightunsigned("suffix", 8))
    suffix_stats = suffix_stats.withColumns(
        {
            "total": F.sum("count").over(context_window),
            "kinds": F.count("*").over(context_window),
        }
    )

    suffixes = explode_orders(target_ngrams, ORDER).withColumn(
        "suffix", last_bytes(order)
    )
    backoff_chain = F.sort_array(
        F.collect_list(F.struct("order", "count", "total", "kinds"))
    )
    pooled_prob = F.aggregate(
        backoff_chain,
        F.lit(1 / 256),
        lambda acc, stats: _interpolated_probability(
            stats["count"], stats["total"], stats["kinds"], acc
        ),
    )
    return (
        lookup(suffixes, suffix_stats, ["order", "suffix"])
        .groupBy("gram")
        .agg(pooled_prob.alias("shared"))
    )


def _interpolated_probability(
    count: Column, total: Column, n_distinct: Column, backoff_prob: Column
) -> Column:
    return (
        F.greatest(count - DISCOUNT, F.lit(0.0)) + DISCOUNT * n_distinct * backoff_prob
    ) / total


def _g_statistic() -> Column:
    """Compute the G statistic for an n-gram being equally likely in both classes, given its context."""
    pooled = (F.col("ordinary") + F.col("toxic")) / (
        F.col("ordinary_total") + F.col("toxic_total")
    )
    terms = []
    for name in _CLASSES:
        count, total = F.col(name), F.col(f"{name}_total")
        for observed, expected in (
            (count, total * pooled),
            (total - count, total * (1 - pooled)),
        ):
            terms.append(
                F.coalesce(
                    observed * F.log(F.try_divide(observed, expected)), F.lit(0.0)
                )
            )
    return 2 * sum(terms)


def _emit_word_pairs(
    channel: ShuffleChannel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = tokenize_alphanumeric(batch["text"])
        hashes = words.spelling_hashes()
        rows = parent_indices(np.diff(words.offsets))
        prev_hashes = np.where(
            run_start_mask(rows), 0, np.roll(hashes[words.codes], 1)
        ).astype(np.uint32)
        contexts = prev_hashes << 1 | batch["label"].to_numpy()[rows]
        pairs = np.sort(words.codes.astype(np.int64) << 32 | contexts)
        pairs = pairs[run_start_mask(pairs)]
        fields = {"word": hashes[pairs >> 32], "context": pairs & 0xFFFFFFFF}
        yield channel.deal(build_records(_WORD_PAIR_DTYPE, **fields))


def _count_contexts(
    channel: ShuffleChannel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = channel.gather(batches)
    words, word_indices = np.unique(records["word"], return_inverse=True)
    pairs = np.sort(word_indices << 32 | records["context"])
    pairs = pairs[run_start_mask(pairs)]
    run_offsets = find_run_offsets(pairs >> 32)
    toxic = np.add.reduceat(pairs & 1, run_offsets[:-1])
    ordinary = np.diff(run_offsets) - toxic
    yield pa.record_batch(
        {"word": words.view(np.int64), "ordinary": ordinary, "toxic": toxic}
    )


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    return texts.mapInArrow(
        _extract_spellings, "word bigint, spelling binary"
    ).distinct()


def _extract_spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, size=4 << 20):
        words = tokenize_alphanumeric(batch["text"])
        hashes = words.spelling_hashes().view(np.int64)
        yield pa.record_batch({"word": hashes, "spelling": words.spellings})


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "spelling"):
        ngrams, word_indices = extract_ngrams(batch["spelling"])
        ngrams, inverse = np.unique(ngrams, return_inverse=True)
        counts = {
            name: np.bincount(inverse, batch[name].to_numpy()[word_indices])
            for name in _CLASSES
        }
        yield pa.record_batch(
            {"gram": ngrams, **{k: v.astype(np.int64) for k, v in counts.items()}}
        )
