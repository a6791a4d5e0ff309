"""Score toxicity by comparing a text's likelihood under toxic and non-toxic language models.

`kneser_ney` estimates both models from all labelled texts. A text's *margin* is its mean per-word
log-likelihood ratio. As in Huber's robust likelihood-ratio test, each word's ratio is clipped, so
benign words cannot offset an insult and one word unseen in non-toxic text cannot outweigh several
others.

Scoring does not shuffle text. Weights are sent to the tasks in as many bounded shards as needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptime.llm.arrays import split_batches, parent_indices
from hoptime.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    binary_labels,
    with_document_key,
    dedup_by_key,
)
from hoptime.llm.kneser_ney import (
    CONTEXT_MASK,
    count_ngrams,
    log_ratios,
    extract_ngrams,
    word_log_ratios,
)
from hoptime.llm.logistic import fit_logistic
from hoptime.llm.words import Words, tokenize_alphanumeric
from hoptime.operators.joins import lookup
from hoptime.sources.folders import materialize
from hoptime.sources.inputs import repartition_if_needed

WEIGHTS_PER_SHARD = 1_000_000

# Each word's log-likelihood ratio is clipped to between 0 and this many nats.
_MAX_WORD_LOG_RATIO = 4.0

# Pseudo-count of neutral words added to each text's length, so that a single unusual word cannot
# dominate a very short text.
_SMOOTHING_WORDS = 30

# The calibration histogram bins margins to this many decimals and lengths to powers of two.
_MARGIN_DECIMALS = 3


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram weights (`gram`, `weight`) and the coefficients that map a margin to log-odds.

    A margin averaged over more words is more reliable, so `slope` increases by `length_slope` times
    the square root of the word count.
    """

    weights: DataFrame
    slope: float
    length_slope: float
    intercept: float


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, min_g: float = 15.0, min_ratio: float = 3.0
) -> ToxicityModel:
    """Fit a model of `labels.toxic` on all labelled documents, ignoring null or conflicting labels.

    With no labels, every text is scored as non-toxic. See `kneser_ney.log_ratios` for `min_g` and
    `min_ratio`.
    """
    valid_labels = binary_labels(labels, "toxic").hint("shuffle_hash")
    joined = dedup_by_key(with_document_key(docs), "doc_id", "text").join(
        valid_labels, "doc_id"
    )
    labelled = materialize(
        joined.select(*KEY, "label", F.make_valid_utf8("text").alias("text"))
    )
    counts = materialize(count_ngrams(repartition_if_needed(labelled)))
    weights = materialize(log_ratios(counts, min_g, min_ratio))

    scored = _compute_margins(labelled, weights).join(
        labelled.select(*KEY, "label"), KEY
    )
    bin_cols = (
        F.round("margin", _MARGIN_DECIMALS),
        F.pow(2, F.round(F.log2("words"))),
        "label",
    )
    histogram = sorted(scored.groupBy(*bin_cols).count().collect())
    # Add one non-toxic pseudo-observation with zero margin. It only matters if there are no labels.
    margins, word_counts, is_toxic, counts = np.array(
        [(0, 1, 0, 1), *histogram], float
    ).T
    features = np.column_stack([margins, margins * np.sqrt(word_counts)])
    slopes, intercept = fit_logistic(features, is_toxic, ridge=1e-4, counts=counts)
    return ToxicityModel(weights, *slopes.tolist(), intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `margin` in nats per word, and toxicity probability `score`.

    The score depends only on the text. Null texts and texts without words get margin 0 and thus the
    baseline score. See `corpus` for other edge cases.
    """
    keyed_docs = with_document_key(docs)
    slope = model.slope + model.length_slope * F.sqrt("words")
    score = 1 / (1 + F.exp(-model.intercept - slope * F.col("margin")))
    margins = lookup(
        keyed_docs.select(*KEY, "doc_id"),
        _compute_margins(dedup_by_key(keyed_docs, "text"), model.weights),
        KEY,
    )
    return margins.select("doc_id", "margin", score.alias("score"))


def _compute_margins(documents: DataFrame, weights: DataFrame) -> DataFrame:
    texts = repartition_if_needed(
        documents.select(*KEY, F.make_valid_utf8("text").alias("text"))
    )
    scorers = (
        partial(_score_batches, ratios=ratios)
        for ratios in _iter_shard_scorers(texts, weights)
    )
    schema = f"{KEY_SCHEMA}, words bigint, margin double"
    partial_margins = reduce(
        DataFrame.union, (materialize(texts.mapInArrow(s, schema)) for s in scorers)
    )
    return partial_margins.groupBy(*KEY, "words").agg(F.sum("margin").alias("margin"))


def _iter_shard_scorers(
    texts: DataFrame, weights: DataFrame
) -> Iterator[Callable[[Words], np.ndarray]]:
    """Yield one scorer per shard. Their outputs sum to each distinct word's log-likelihood ratio.

    A model that fits in one shard is sent as is. Larger models are first joined to the vocabulary.
    """
    if weights.count() <= WEIGHTS_PER_SHARD:
        yield partial(_score_by_ngram, weights.toArrow())
        return
    word_weights = materialize(
        word_log_ratios(texts, weights).filter(F.col("weight") > 0)
    )
    num_shards = max(math.ceil(word_weights.count() / WEIGHTS_PER_SHARD), 1)
    for shard in range(num_shards):
        yield partial(
            _score_by_word,
            word_weights.filter(F.pmod("word", F.lit(num_shards)) == shard).toArrow(),
        )


def _score_by_ngram(table: pa.Table, words: Words) -> np.ndarray:
    ngrams, word_indices = extract_ngrams(words.spellings)
    return np.bincount(
        word_indices,
        _lookup_weights(ngrams, table) + _lookup_weights(ngrams & CONTEXT_MASK, table),
    )


def _score_by_word(table: pa.Table, words: Words) -> np.ndarray:
    return _lookup_weights(words.spelling_hashes().view(np.int64), table)


def _lookup_weights(keys: np.ndarray, table: pa.Table) -> np.ndarray:
    return table["weight"].take(pc.index_in(keys, table[0])).fill_null(0).to_numpy()


def _score_batches(
    batches: Iterator[pa.RecordBatch], ratios: Callable[[Words], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = tokenize_alphanumeric(batch["text"])
        clipped_ratios = np.clip(ratios(words), 0, _MAX_WORD_LOG_RATIO)
        lengths = np.diff(words.offsets)
        sums = np.bincount(
            parent_indices(lengths), clipped_ratios[words.codes], len(batch)
        )
        smoothed_lengths = lengths + _SMOOTHING_WORDS
        keys = {name: batch[name] for name in KEY}
        yield pa.record_batch(
            {**keys, "words": smoothed_lengths, "margin": sums / smoothed_lengths}
        )
