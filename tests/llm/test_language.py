"""Test GRU gradients and language identification on held-out documents."""

import zlib

import numpy as np
import pytest

from hoptime.llm import gru, language, queries
from tests.llm.support import (
    collect_sorted_rows,
    make_documents_df,
    read_table_rows,
    make_edge_case_rows,
    generate_text,
)

FAST_TRAINING = language.TrainingConfig(steps=60)


def to_cyrillic(text):
    return text.translate(str.maketrans("abcdefghé", "абвгдежзи"))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(3 * array.astype(float) for array in gru.init_network(3, 2, rng))
    )
    symbols = rng.integers(0, 2, (6, 4))
    labels = np.array([0, 1, 1, 0])
    symbols[4:, 0] = gru.PAD

    def compute_loss():
        probabilities = gru.predict_proba(network, symbols)[labels, :, np.arange(4)].T
        return -np.log(probabilities[symbols != gru.PAD]).mean()

    for weights, gradients in zip(
        network, gru.compute_gradients(network, symbols, labels)
    ):
        for index in np.ndindex(tuple(min(size, 3) for size in weights.shape)):
            base_loss = compute_loss()
            weights[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradients[index], abs=1e-4
            )
            weights[index] -= 1e-6


def test_padding_does_not_affect_predictions():
    network = gru.init_network(4, 3, np.random.default_rng(0))
    unpadded, padded = (np.array([[1, 2, 3] + [gru.PAD] * count]).T for count in (0, 5))
    assert np.allclose(
        gru.predict_proba(network, padded)[:, :3], gru.predict_proba(network, unpadded)
    )


def test_query_accuracy_on_held_out_documents(spark, given_data):
    true_labels = dict(read_table_rows(given_data, columns=("doc_id", "lang")))
    predictions = collect_sorted_rows(queries.language_predictions(spark, given_data))
    assert len(predictions) == len(true_labels)
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, is_held_out, _, _ in predictions
    )
    assert (
        np.mean(
            [
                true_labels[doc_id] == lang_pred
                for doc_id, is_held_out, lang_pred, _ in predictions
                if is_held_out
            ]
        )
        > 0.98
    )


def test_labels_each_byte_and_predicts_language_from_full_text(spark):
    rows = [(n, generate_text(n, 40), "la") for n in range(300)] + [
        (300, "12", "xx"),
        (301, None, "xx"),
    ]
    rows += [
        (n, to_cyrillic(generate_text(n, 40)), "cy") for n in range(400, 403)
    ] + make_edge_case_rows()
    model = language.fit_language_model(
        make_documents_df(spark, rows, True), language.TrainingConfig(12, steps=60)
    )
    assert model.languages == ["cy", "la"]

    latin_prefix = generate_text(1, 1000)
    mixed_df = make_documents_df(
        spark, [(1, latin_prefix + to_cyrillic(generate_text(2, 3000)))]
    )
    ((_, lang_pred, _, _, byte_labels),) = collect_sorted_rows(
        language.identify_languages(mixed_df, model, by_byte=True)
    )
    prefix_end = len(latin_prefix.encode())
    assert (
        lang_pred == "cy"
        and np.mean(byte_labels[:prefix_end]) > 0.95
        and np.mean(byte_labels[prefix_end:]) < 0.05
    )

    predictions_df = language.identify_languages(
        make_documents_df(spark, make_edge_case_rows(), clashing=True), model
    )
    has_letter = [
        (doc_id, any(map(str.isalpha, text or "")))
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_sorted_rows(
        predictions_df.selectExpr("doc_id", "lang_pred <> 'und'")
    ) == collect_sorted_rows(has_letter)
    assert all(
        0 <= score <= 1 for (score,) in collect_sorted_rows(predictions_df, "score")
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, "text")], [("und",)]),
        ([(1, "text", "en"), (2, "other")], [("en",)] * 2),
    ],
)
def test_fewer_than_two_languages(spark, rows, expected):
    docs_df = make_documents_df(spark, rows)
    predictions_df = language.identify_languages(
        docs_df, language.fit_language_model(docs_df, FAST_TRAINING)
    )
    assert collect_sorted_rows(predictions_df, "lang_pred") == expected
