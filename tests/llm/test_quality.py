"""Test the quality classifier on held-out labels and the site priors that adjust its scores."""

import numpy as np
import pytest

from hoptime.llm import quality, queries
from hoptime.llm.corpus import read_table
from tests.llm.support import (
    collect_sorted_rows,
    make_documents_df,
    make_edge_case_rows,
    table,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
EVIDENCE_SCHEMA = (
    "doc bigint, variant bigint, host string, path string, evidence double"
)


def compute_site_priors(spark, counts_by_site):
    """Return the prior for one neutral document per site, given its good and bad document counts."""
    rows = [
        (0, 0, host, path, evidence)
        for (host, path), (n_good, n_bad) in counts_by_site.items()
        for evidence in [30.0] * n_good + [-30.0] * n_bad + [0.0]
    ]
    neutral_classifier = quality.TextClassifier(np.zeros(0), 0, base_rate=0.5)
    priors_df = quality.with_site_prior(
        table(spark, EVIDENCE_SCHEMA, rows), neutral_classifier
    ).filter("evidence = 0")
    return {
        (host, path): prior
        for host, path, prior in collect_sorted_rows(
            priors_df, "host", "path", "site_prior"
        )
    }


def test_classifier_accuracy_on_held_out_documents(spark, given_data):
    docs_df, labels_df = (
        read_table(spark, given_data, name) for name in ("documents", "labels")
    )
    classifier = quality.fit_classifier(
        docs_df, labels_df.filter("doc_id % 3 > 0"), sample_size=250
    )
    scored_df = quality.score_quality(docs_df, classifier).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    mean_score_by_label = dict(
        collect_sorted_rows(scored_df.groupBy("quality").agg({"score": "avg"}))
    )
    assert mean_score_by_label[0] < 0.1 and mean_score_by_label[1] > 0.97
    assert scored_df.filter("keep <> (quality = 1)").count() <= 0.01 * scored_df.count()


def test_query_scores_every_document(spark, given_data):
    scored_df = queries.quality_scores(spark, given_data)
    assert collect_sorted_rows(scored_df, "doc_id") == collect_sorted_rows(
        read_table(spark, given_data, "documents"), "doc_id"
    )


def test_sparse_site_priors_shrink_toward_parent_prior(spark):
    priors = compute_site_priors(
        spark,
        {
            ("good", "news"): (300, 2),
            ("good", "forum"): (30, 70),
            ("good", "new"): (0, 0),
            ("spam", "offers"): (2, 300),
            ("spam", "new"): (0, 0),
            ("tiny", ""): (0, 1),
            ("unseen", ""): (0, 0),
        },
    )
    assert priors["unseen", ""] == pytest.approx(
        (332 + 7 / 2 + 1) / (712 + 2), abs=1e-4
    )
    assert priors["spam", "offers"] < 0.02 < priors["tiny", ""] < priors["unseen", ""]
    assert priors["spam", "new"] < 0.05 and priors["good", "new"] > 0.75
    assert priors["good", "forum"] < 0.35 and priors["good", "news"] > 0.97


def test_homogeneous_sites_have_nearly_equal_priors(spark):
    priors = compute_site_priors(
        spark, {(f"host{n}", ""): (80, 20) for n in range(8)} | {("tiny", ""): (0, 1)}
    )
    assert max(priors.values()) - min(priors.values()) < 0.002


def test_handles_edge_case_rows_and_urls(spark):
    rows = [
        (n, generate_text(n, 50) if n % 2 else f"BUY{n}!! " * 50, None, "a.test")
        for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(60)] + [
        (1, 1),
        (2, 1),
        (3, None),
        (None, 0),
        (777, 1),
    ]
    rows += [
        (100, "fine", None, "HTTPS://www.B.test:80/Docs/x/y.html?q=/"),
        *make_edge_case_rows(),
    ]
    docs_df = make_documents_df(spark, rows, clashing=True)
    classifier = quality.fit_classifier(docs_df, table(spark, LABELS_SCHEMA, labels))
    scored_df = quality.score_quality(docs_df, classifier)
    filtered_df = quality.drop_low_quality(docs_df, classifier)

    assert collect_sorted_rows(scored_df, "doc_id") == collect_sorted_rows(
        docs_df, "doc_id"
    )
    assert collect_sorted_rows(scored_df.filter("doc_id = 100"), "host", "path") == [
        ("b.test", "docs")
    ]
    assert (
        collect_sorted_rows(scored_df.filter("doc_id BETWEEN 9000 AND 9003"), "score")
        == [(0.0,)] * 4
    )
    assert scored_df.filter(
        "doc_id BETWEEN 0 AND 59 AND keep <> (doc_id % 2 = 1)"
    ).isEmpty()
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        scored_df.filter("keep"), "doc_id"
    )


def test_keeps_all_documents_without_labels_and_handles_empty_input(spark):
    for rows in ([], [(1, "some words"), (2, "!!! !!!")]):
        docs_df = make_documents_df(spark, rows)
        classifier = quality.fit_classifier(docs_df, table(spark, LABELS_SCHEMA, []))
        assert (
            collect_sorted_rows(
                quality.drop_low_quality(docs_df, classifier), "doc_id", "text"
            )
            == rows
        )
