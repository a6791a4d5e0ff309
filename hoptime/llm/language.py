"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded-size sample and has about 25,000 weights, which are serialized
with each task. It classifies every byte, and a document's probabilities are the mean over its
bytes. Texts are split into short windows, so each matrix multiplication processes thousands of them
and memory use does not depend on text length. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptime.llm import gru
from hoptime.llm.arrays import (
    split_batches,
    flatten_bytes,
    list_array,
    parent_indices,
    concat_ranges,
)
from hoptime.llm.corpus import draw, select_texts, uniform
from hoptime.sources.inputs import repartition_if_needed

UNDETERMINED = "und"
WINDOW = 64

_MAX_LANGUAGES = 2000
_SNIPPET_BYTES = 16 * WINDOW
_WINDOWS_PER_BATCH = 1024
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the network.

    Attributes:
        sample_size: Maximum number of training documents. Each contributes 1 KiB at a random offset.
        units: Hidden state size per direction. More languages require more units.
        steps: Number of training batches.
        batch_size: Windows per batch.
        rate: Initial learning rate, which decays linearly to 0.
    """

    sample_size: int = 8000
    units: int = 16
    steps: int = 300
    batch_size: int = 96
    rate: float = 0.03


@dataclass(frozen=True)
class LanguageModel:
    """A network and the language label of each output class."""

    languages: list[str]
    network: gru.Network


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language classifier on rows with a non-null `lang` and at least one letter of text.

    The sample is roughly balanced across languages so that rare ones are learned too. If no rows
    qualify, the model only predicts `und`.
    """
    labelled = select_texts(docs, F.col("lang").cast("string").alias("lang")).filter(
        F.isnotnull("lang")
    )
    counts = dict(labelled.groupBy("lang").count().take(_MAX_LANGUAGES + 1))
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    entries = (F.lit(value) for pair in counts.items() for value in pair)
    frequency = F.create_map(*entries).cast("map<string, bigint>")
    max_offset = F.greatest(F.octet_length("text") - _SNIPPET_BYTES, F.lit(0))
    start = (uniform(F.lit(1), "doc_id") * max_offset).cast("int") + 1
    snippet = F.substring(F.col("text").cast("binary"), start, F.lit(_SNIPPET_BYTES))
    sampling_key = (
        uniform("doc_id", "text")
        * frequency[F.col("lang")]
        * len(counts)
        / config.sample_size
    )
    eligible = labelled.filter(F.col("text").rlike(_LETTER_PATTERN))
    sample = draw(
        eligible, sampling_key, config.sample_size, "lang", snippet.alias("snippet")
    ).toArrow()

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(0)
    network = gru.init_network(config.units, max(len(languages), 1), rng)
    if len(languages) > 1:
        data, offsets = flatten_bytes(sample["snippet"].combine_chunks())
        gru.train(network, _iter_training_batches(data, offsets, labels, config, rng))
    return LanguageModel(list(languages) or [UNDETERMINED], network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, by_byte: bool = False
) -> DataFrame:
    """Return `doc_id`, the predicted language `lang_pred` and its probability `score` for each row.

    `probabilities` holds one value per model language. A text that is null or has no letters is
    labelled `und` with score 0, and ties go to the language that sorts first. Predictions depend
    only on the row's text, not on its id, other columns or other rows.

    Args:
        by_byte: Also return `byte_labels`, the predicted language index for each UTF-8 byte.
    """
    network = model.network
    languages = pa.array([*model.languages, UNDETERMINED])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, offsets = flatten_bytes(batch["text"])
            doc_probs, labels = _classify_bytes(network, data, offsets, by_byte)
            has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
            n_classes = doc_probs.shape[1]
            columns = {
                "doc_id": batch["doc_id"],
                "lang_pred": languages.take(
                    np.where(has_letter, doc_probs.argmax(axis=1), n_classes)
                ),
                "score": doc_probs.max(axis=1) * has_letter,
                "probabilities": list_array(
                    doc_probs.ravel(), n_classes * np.arange(len(batch) + 1)
                ),
            }
            if by_byte:
                columns["byte_labels"] = list_array(labels, offsets)
            yield pa.record_batch(columns)

    schema = (
        "doc_id bigint, lang_pred string, score double, probabilities array<double>"
    )
    texts = repartition_if_needed(select_texts(docs)).withColumn(
        "has_letter", F.col("text").rlike(_LETTER_PATTERN)
    )
    return texts.mapInArrow(
        classify, schema + by_byte * ", byte_labels array<smallint>"
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Return the byte windows at `starts`, padding positions past the end of each text."""
    positions = starts + np.arange(WINDOW)[:, None]
    return np.where(
        positions < text_ends, data.take(positions, mode="clip"), np.intp(gru.PAD)
    )


def _iter_training_batches(
    data: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    n_starts = np.maximum(np.diff(offsets) - WINDOW, 0) + 1
    for step in range(config.steps):
        rows = rng.integers(len(labels), size=config.batch_size)
        symbols = _extract_windows(
            data, offsets[rows] + rng.integers(n_starts[rows]), offsets[rows + 1]
        )
        yield symbols, labels[rows], config.rate * (1 - step / config.steps)


def _classify_bytes(
    network: gru.Network, data: np.ndarray, offsets: np.ndarray, keep_labels: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean probabilities and, if `keep_labels`, each byte's predicted class."""
    sizes = np.diff(offsets)
    window_counts = -(-sizes // WINDOW)
    rows = parent_indices(window_counts)
    starts = offsets[rows] + WINDOW * concat_ranges(0, window_counts)
    prob_sums = np.zeros((len(sizes), len(network.bias)))
    labels = [np.empty(0, np.int16)]
    for batch_start in range(0, len(rows), _WINDOWS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        symbols = _extract_windows(
            data, starts[batch_slice], offsets[rows[batch_slice] + 1]
        )
        is_byte = symbols != gru.PAD
        probs = gru.predict_proba(network, symbols) * is_byte
        np.add.at(prob_sums, rows[batch_slice], probs.sum(axis=1).T)
        if keep_labels:
            labels.append(probs.argmax(axis=0).T[is_byte.T].astype(np.int16))
    return np.minimum(prob_sums / np.maximum(sizes, 1)[:, None], 1), np.concatenate(
        labels
    )
