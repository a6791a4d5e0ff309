"""Test Kneser-Ney models against reference formulas and toxicity scoring on held-out documents."""

import math
import random
import zlib
from collections import Counter

import pytest

from hoptime.llm import kneser_ney, queries, toxicity
from tests.llm.support import (
    collect_sorted_rows,
    make_documents_df,
    read_table_rows,
    make_edge_case_rows,
    generate_words,
    table,
)
from tests.support import data_dir

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_corpus(count):
    """Yield (text, label) pairs. Toxic texts contain inflections of two synthetic words."""
    rng = random.Random(0)
    for i in range(count):
        words = generate_words(i, 60)
        is_toxic = i % 4 == 0
        for position in rng.sample(range(60), 4 * is_toxic):
            words[position] = rng.choice(["zork", "Quux"]) + rng.choice(
                ["", "s", "ed!"]
            )
        yield " ".join(words), int(is_toxic)


def reference_ngram_counts(examples):
    word_bigrams = {
        (prev_word, word, label)
        for text, label in examples
        for words in [text.lower().replace("!", "").split()]
        for prev_word, word in zip([None, *words], words)
    }
    counts = Counter(), Counter()
    for _, word, label in word_bigrams:
        padded = b"\0" * 7 + word.encode() + b" "
        counts[label].update(
            padded[start : start + 8] for start in range(len(padded) - 7)
        )
    return counts


def interpolate_probability(counts, ngram, lower_order_prob):
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    return (
        max(counts[ngram] - 0.75, 0) + 0.75 * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def reference_shared_probability(counts, ngram):
    continuation_counts = Counter(other[1:] for other in counts)
    return interpolate_probability(
        counts,
        ngram,
        (
            reference_shared_probability(continuation_counts, ngram[1:])
            if ngram[1:]
            else 1 / 256
        ),
    )


def test_counts_and_weights_match_reference_and_ignore_duplicates(spark):
    examples = list(generate_corpus(60))
    nontoxic_counts, toxic_counts = reference_ngram_counts(examples)
    counts_df = kneser_ney.count_ngrams(
        table(spark, "text string, label int", examples + examples[:9])
    )
    assert {
        g.to_bytes(8, signed=True): (n_nontoxic, n_toxic)
        for g, n_nontoxic, n_toxic in collect_sorted_rows(counts_df)
        if n_nontoxic + n_toxic
    } == {
        ngram: (nontoxic_counts[ngram], toxic_counts[ngram])
        for ngram in nontoxic_counts + toxic_counts
    }

    weights = {
        g.to_bytes(8, signed=True): w
        for g, w in collect_sorted_rows(kneser_ney.log_ratios(counts_df, 15, 3))
    }
    start_context, remaining_mass = b"\0" * 7, [1, 1]
    assert set(weights) == {
        start_context + b"\0",
        start_context + b"q",
        start_context + b"z",
    }
    for ngram in (start_context + b"q", start_context + b"z"):
        shared_prob = reference_shared_probability(
            nontoxic_counts + toxic_counts, ngram
        )
        class_probs = [
            interpolate_probability(class_counts, ngram, shared_prob)
            for class_counts in (nontoxic_counts, toxic_counts)
        ]
        assert weights[ngram] + weights[start_context + b"\0"] == pytest.approx(
            math.log(class_probs[1] / class_probs[0])
        )
        remaining_mass = [
            remaining_mass[0] - class_probs[0],
            remaining_mass[1] - class_probs[1],
        ]
    assert weights[start_context + b"\0"] == pytest.approx(
        math.log(remaining_mass[1] / remaining_mass[0])
    )


def test_handles_unseen_inflections_edge_cases_and_sharded_weights(spark, monkeypatch):
    texts, toxic_flags = zip(*generate_corpus(200))
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (300, "ab zorkish cd quuxing ef"),
    ]
    labels = [
        *enumerate(toxic_flags[:150]),
        (0, 1),
        (1, 1),
        (2, None),
        (None, 1),
        (9000, 0),
        (9051, 0),
    ]
    docs_df = make_documents_df(spark, rows, clashing=True)
    model = toxicity.fit_toxicity(docs_df, table(spark, LABELS_SCHEMA, labels))
    scored_rows = collect_sorted_rows(toxicity.score_toxicity(docs_df, model))

    expected = [(doc_id, doc_id in range(0, 301, 4)) for doc_id, _ in rows]
    assert collect_sorted_rows(
        [(doc_id, score >= 0.5) for doc_id, _, score in scored_rows]
    ) == collect_sorted_rows(expected)
    assert [margin for doc_id, margin, _ in scored_rows if doc_id in (9000, 9001)] == [
        0,
        0,
    ]
    monkeypatch.setattr(toxicity, "WEIGHTS_PER_SHARD", 1)
    sharded_rows = collect_sorted_rows(toxicity.score_toxicity(docs_df, model))
    assert [row[2] for row in sharded_rows] == pytest.approx(
        [row[2] for row in scored_rows]
    )


def test_predicts_nontoxic_without_labels_and_handles_empty_input(spark):
    for rows in ([], [(1, "some words")]):
        docs_df = make_documents_df(spark, rows)
        model = toxicity.fit_toxicity(docs_df, table(spark, LABELS_SCHEMA, []))
        scored_df = toxicity.score_toxicity(docs_df, model)
        assert [
            score < 0.01 for (score,) in collect_sorted_rows(scored_df, "score")
        ] == [True] * len(rows)


def test_query_precision_and_recall_on_held_out_documents(spark):
    data_path = data_dir("sf0.1")
    labels = dict(read_table_rows(data_path, "labels", ("doc_id", "toxic")))
    predictions = collect_sorted_rows(queries.toxicity_scores(spark, data_path))
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, is_held_out, _, _ in predictions
    )
    assert all(
        0 <= score <= 1 and toxic_pred == (score >= 0.5)
        for _, _, score, toxic_pred in predictions
    )
    confusion_matrix = Counter(
        (labels.get(doc_id), toxic_pred)
        for doc_id, is_held_out, _, toxic_pred in predictions
        if is_held_out
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 5 * confusion_matrix[1, 0]
    )
