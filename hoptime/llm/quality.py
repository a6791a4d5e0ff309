"""Score document quality from text and source site using hierarchical empirical Bayes.

A classifier maps each text to `evidence`, the log-likelihood ratio of high versus low quality. The
rate of high-quality documents has a beta prior for each host, centred on the corpus rate, and for
each path, centred on its host's rate. Both prior strengths are estimated from the corpus, so sparse
sites shrink towards the parent level, and the site has no effect if sites do not differ. The score
combines the evidence with a leave-one-out prior from the *other* documents under the same path.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptime.llm.arrays import (
    split_batches,
    flatten_bytes,
    flatten_lists,
    list_array,
    parent_indices,
    find_run_offsets,
)
from hoptime.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    binary_labels,
    draw,
    with_document_key,
    dedup_by_key,
    uniform,
    anti_join_by_key,
)
from hoptime.llm.logistic import fit_logistic
from hoptime.llm.words import tokenize_whitespace
from hoptime.operators.joins import lookup
from hoptime.sources.folders import materialize
from hoptime.sources.inputs import repartition_if_needed

SAMPLE_SIZE = 10_000

# Matches an optional scheme, the host, an optional port, and the first directory of the path.
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/:?#]*)(?::\d+)?(?:/([^/?#]*)/)?"
)

# Minimum and maximum prior strength, as pseudo-counts of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 10_000.0)

_BYTE_CLASSES = np.array(
    [
        [
            byte.isupper(),
            byte.islower(),
            byte.isdigit(),
            byte.isspace(),
            not byte.isascii(),
        ]
        for byte in map(int.to_bytes, range(256))
    ],
    float,
)
_N_FEATURES = 256 + _BYTE_CLASSES.shape[1] + 5
_RIDGE = 0.01


@dataclass(frozen=True)
class TextClassifier:
    """A linear model over `text_features`, with the positive rate of its training data."""

    weights: np.ndarray
    intercept: float
    base_rate: float

    @property
    def base_log_odds(self) -> float:
        """The prior log-odds that a document is high quality."""
        return math.log(self.base_rate / (1 - self.base_rate))


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute byte frequency, word repetition, word length and word count features for each text.

    The features are vocabulary-independent. The last column is 0 only for texts with no words.
    """
    data, offsets = flatten_bytes(texts)
    n_texts, n_bytes = len(texts), np.diff(offsets)
    byte_counts = np.bincount(
        np.repeat(256 * np.arange(n_texts), n_bytes) + data, minlength=256 * n_texts
    )
    byte_freqs = byte_counts.reshape(n_texts, 256) / np.maximum(n_bytes, 1)[:, None]

    words = tokenize_whitespace(texts)
    n_words = np.diff(words.offsets)
    word_keys = parent_indices(n_words) << 32 | words.codes
    adjacent_repeats = np.bincount(
        word_keys[1:][word_keys[1:] == word_keys[:-1]] >> 32, minlength=n_texts
    )
    word_keys.sort()
    run_offsets = find_run_offsets(word_keys)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(
        max_repeats, word_keys[run_offsets[:-1]] >> 32, np.diff(run_offsets) - 1
    )
    total_repeats = n_words - np.bincount(
        word_keys[run_offsets[:-1]] >> 32, minlength=n_texts
    )
    repeat_rates = np.array(
        [adjacent_repeats, max_repeats, total_repeats]
    ) / np.maximum(n_words, 1)
    log_word_length = np.log1p(n_bytes / np.maximum(n_words, 1))
    return np.column_stack(
        [
            np.sqrt(byte_freqs),
            byte_freqs @ _BYTE_CLASSES,
            *repeat_rates,
            log_word_length,
            np.log1p(n_words) / 10,
        ]
    )


def fit_classifier(
    docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> TextClassifier:
    """Fit a classifier for `labels.quality` on up to `sample_size` hash-sampled labelled documents.

    Null and conflicting labels are ignored. With no labels, every text gets zero evidence.
    """
    deduped_df = dedup_by_key(with_document_key(docs), "doc_id", "text")
    labelled_df = deduped_df.select(*KEY, "doc_id").join(
        binary_labels(labels, "quality"), "doc_id"
    )
    labelled_df = materialize(labelled_df)
    sample_priority = uniform(*KEY) * labelled_df.count() / sample_size
    sampled_labels_df = draw(labelled_df, sample_priority, sample_size, *KEY, "label")
    sample_df = repartition_if_needed(deduped_df).join(
        F.broadcast(sampled_labels_df), KEY
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            values = text_features(batch["text"]).astype(np.float32).ravel()
            features = list_array(values, _N_FEATURES * np.arange(len(batch) + 1))
            yield batch.select([*KEY, "label"]).append_column("features", features)

    examples = sample_df.mapInArrow(
        extract_features, f"{KEY_SCHEMA}, label int, features array<float>"
    )
    examples = examples.toArrow().sort_by([(name, "ascending") for name in KEY])
    features = flatten_lists(examples["features"])[0]
    targets = examples["label"].to_numpy()
    weights, intercept = fit_logistic(
        features.reshape(-1, _N_FEATURES), targets, _RIDGE
    )
    return TextClassifier(
        weights, intercept, float((targets.sum() + 1) / (len(targets) + 2))
    )


def score_quality(
    docs: DataFrame, classifier: TextClassifier, url_col: str = "source"
) -> DataFrame:
    """Return `doc_id`, `host`, `path`, `evidence`, `site_prior`, `score` and `keep` for each row.

    `score` is the posterior probability of high quality, and `keep` is true if it is at least 0.5.
    A text that is null or has no words gets null evidence and scores 0, but does not affect its
    site's prior. See `corpus` for other edge cases.

    Args:
        url_col: Column of URLs or bare host names. The path is a URL's first directory. Documents
            with a null URL share the host ''.
    """
    keyed_df = with_document_key(docs)
    scores_df = _with_quality_scores(keyed_df, classifier, url_col)
    return lookup(keyed_df.select(*KEY, "doc_id"), scores_df, KEY).drop(*KEY)


def drop_low_quality(
    docs: DataFrame, classifier: TextClassifier, url_col: str = "source"
) -> DataFrame:
    """Return the rows of `docs` that `score_quality` marks as `keep`."""
    keyed_df = with_document_key(docs)
    return anti_join_by_key(
        keyed_df,
        _with_quality_scores(keyed_df, classifier, url_col).filter(~F.col("keep")),
    ).select("row.*")


def _with_quality_scores(
    keyed_df: DataFrame, classifier: TextClassifier, url_col: str
) -> DataFrame:
    url = F.lower(F.coalesce(F.col("row")[url_col], F.lit("")))
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    deduped_df = dedup_by_key(
        keyed_df.withColumns({"host": host, "path": path}), "host", "path", "text"
    )
    weights = classifier.weights
    offset = classifier.intercept - classifier.base_log_odds

    def compute_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = text_features(batch["text"])
            evidence = pa.array(features @ weights + offset, mask=features[:, -1] == 0)
            yield batch.drop_columns("text").append_column("evidence", evidence)

    schema = f"{KEY_SCHEMA}, host string, path string, evidence double"
    evidence_df = materialize(
        repartition_if_needed(deduped_df).mapInArrow(compute_evidence, schema)
    )
    posterior = _sigmoid(
        F.col("evidence") + F.log(F.col("site_prior") / (1 - F.col("site_prior")))
    )
    return (
        with_site_prior(evidence_df, classifier)
        .withColumn("score", F.coalesce(posterior, F.lit(0.0)))
        .withColumn("keep", F.col("score") >= 0.5)
    )


def with_site_prior(evidence_df: DataFrame, classifier: TextClassifier) -> DataFrame:
    """Add `site_prior` to documents with `host`, `path` and `evidence` columns.

    Each document contributes its predicted probability as a soft count. All levels are sums that
    are partially aggregated before the shuffle, and the join back to documents salts hot sites.
    """
    doc_prob = _sigmoid(F.col("evidence") + classifier.base_log_odds)
    paths_df = evidence_df.groupBy("host", "path").agg(
        F.count(doc_prob).alias("n"), F.sum(doc_prob).alias("good")
    )
    paths_df = materialize(paths_df.filter(F.col("n") > 0))
    hosts_df = paths_df.groupBy("host").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good")
    )
    n, positives = (
        total or 0 for total in hosts_df.agg(F.sum("n"), F.sum("good")).first()
    )
    paths_with_host_df = lookup(
        paths_df, hosts_df.toDF("host", "parent_n", "parent_good"), ["host"]
    )
    host_strength = _estimate_prior_strength(
        hosts_df.withColumns({"parent_n": F.lit(n), "parent_good": F.lit(positives)})
    )
    path_strength = _estimate_prior_strength(paths_with_host_df)

    def shrink_rate(
        positives: Column, n: Column, prior: Column | float, strength: float
    ) -> Column:
        return (positives + strength * prior) / (n + strength)

    corpus_rate = (positives + 2 * classifier.base_rate) / (n + 2)
    other_path_counts = F.col("parent_good") - F.col("good"), F.col("parent_n") - F.col(
        "n"
    )
    sites_df = paths_with_host_df.withColumn(
        "host_rate", shrink_rate(*other_path_counts, corpus_rate, host_strength)
    )
    other_doc_counts = F.greatest(F.col("good") - doc_prob, F.lit(0.0)), F.col("n") - 1
    prior = F.when(
        doc_prob.isNotNull(),
        shrink_rate(*other_doc_counts, F.col("host_rate"), path_strength),
    )
    joined_df = lookup(evidence_df, sites_df, ["host", "path"], spread_by=KEY)
    return joined_df.select(
        *evidence_df.columns, _clip_probability(prior).alias("site_prior")
    )


def _estimate_prior_strength(groups_df: DataFrame) -> float:
    """Estimate the strength of the groups' beta prior by the method of moments.

    Group rates vary around their parent's rate. Variance beyond sampling noise is attributed to
    the intraclass correlation.
    """
    n = F.col("n")
    parent_rate = F.try_divide("parent_good", "parent_n")
    sampling_var = parent_rate * (1 - parent_rate) * (1 - n / F.col("parent_n"))
    observed_var = n * (F.col("good") / n - parent_rate) ** 2
    overdispersion = F.try_divide(
        F.sum(observed_var - sampling_var), F.sum(sampling_var * (n - 1))
    )
    (correlation,) = groups_df.agg(overdispersion).first()
    strength = 1 / correlation - 1 if correlation and correlation > 0 else math.inf
    return float(np.clip(strength, *_PRIOR_STRENGTH_BOUNDS))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _clip_probability(probability: Column, margin: float = 1e-6) -> Column:
    """Rescale a prior away from 0 and 1, where no evidence could change the posterior."""
    return margin + (1 - 2 * margin) * probability
