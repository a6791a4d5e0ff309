"""Test the Jaccard similarity join against brute force across search configurations."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hoptime.llm import jaccard, queries
from hoptime.llm.components import connected_components
from hoptime.llm.jaccard import SimilarityConfig
from hoptime.llm.queries_sql import JACCARD_COMPONENTS
from hoptime.llm.shingle_sets import HASH_BITS
from tests.llm.support import (
    collect_sorted_rows,
    make_documents_df,
    replace_random_words,
    id_order,
    make_edge_case_rows,
    generate_words,
    run_sql,
    table,
)
from tests.support import assert_same_rows


def shingle_set(text, width):
    words = re.findall(rb"[^ \t-\r]+", text.encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force(rows, percent=75, width=5):
    keys = [(doc_id, text or "") for doc_id, text in rows]
    shingles = {key: shingle_set(key[1], width) for key in keys}
    components = {key: {key} for key in shingles}
    link_counts = dict.fromkeys(shingles, 0)
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            if components[a] is not components[b]:
                components.update(
                    dict.fromkeys(merged := components[a] | components[b], merged)
                )
    component_ids = {
        key: min((doc_id for doc_id, _ in components[key]), key=id_order)
        for key in shingles
    }
    return [
        (key[0], len(shingles[key]), component_ids[key], link_counts[key])
        for key in keys
    ]


def generate_near_duplicates():
    """Generate varied near-duplicates, an overlapping chain, exact duplicates and a shared passage."""
    texts = []
    for size in (5, 8, 12, 30, 60, 150, 1400):
        words = generate_words(size, size)
        texts += [
            replace_random_words(words, seed, seed % 4 * (1 + size // 100))
            for seed in range(14)
        ]
        texts += [words[: size - n_trimmed] for n_trimmed in range(1, 4)]
    texts += [generate_words(1, 400)[start : start + 60] for start in range(0, 200, 7)]
    texts += [
        replace_random_words(generate_words(2, 90), seed, seed % 5)
        for seed in range(120)
    ]
    texts += [
        generate_words(3, 30) + generate_words(100 + seed, seed % 12)
        for seed in range(50)
    ]
    ids = random.Random(0).sample(range(5000), len(texts))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]


@pytest.mark.parametrize(
    ("similarity", "count_links"),
    [
        (SimilarityConfig(), True),
        (SimilarityConfig(boundary=1, chunk_units=8), False),
        (SimilarityConfig(boundary=56, chunk_units=20), True),
        (SimilarityConfig(percent=55, width=2, boundary=200, chunk_units=8), False),
    ],
)
def test_similarity_join_matches_brute_force(spark, similarity, count_links):
    rows = generate_near_duplicates() + make_edge_case_rows()
    result_df = jaccard.find_similar_documents(
        make_documents_df(spark, rows, True), similarity, count_links
    )
    expected = brute_force(rows, similarity.percent, similarity.width)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        [row[: 3 + count_links] for row in expected]
    )


def test_matches_brute_force_with_many_partitions(spark, many_parts):
    result_df = jaccard.find_similar_documents(
        make_documents_df(spark, generate_near_duplicates()), count_links=True
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        brute_force(generate_near_duplicates())
    )


def test_star_cluster_skips_pairwise_comparison(spark, monkeypatch):
    tile_assignments = []
    assign_tiles = jaccard._tile_seats

    def assign_tiles_spy(members_df):
        tile_assignments.append(assign_tiles(members_df))
        return tile_assignments[-1]

    def make_variant(seed):
        positions = random.Random(seed).sample(range(5, 195, 5), 5)
        return [
            f"own{seed}" if i in positions else word for i, word in enumerate(original)
        ]

    monkeypatch.setattr(jaccard, "_tile_seats", assign_tiles_spy)
    original = generate_words(4, 200)
    rows = [
        (n, " ".join(original if n == 333 else make_variant(n))) for n in range(500)
    ]
    result_df = jaccard.find_similar_documents(
        make_documents_df(spark, rows), SimilarityConfig(chunk_units=16)
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        [row[:3] for row in brute_force(rows)]
    )
    assert tile_assignments[0].isEmpty()


def test_dedup_uses_inclusive_threshold_and_keeps_one_per_component(spark):
    words = generate_words(9, 8)
    rows = [(4, " ".join(words)), (2, "\t".join(words[:7])), (9, " ".join(words[:6]))]
    rows += [
        (5, "Ab Cd"),
        (6, " ab\ncd "),
        (7, "É"),
        (8, "é"),
        (1, ""),
        (3, None),
        (9, rows[2][1]),
    ]
    docs_df = make_documents_df(spark, rows, clashing=True)
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "row") == [
        (n, "my row") for n in (1, 2, 3, 5, 7, 8, 9)
    ]


def test_empty_input(spark):
    assert jaccard.find_similar_documents(make_documents_df(spark, [])).isEmpty()


def test_size_boundary_increases_with_posting_list_length(spark):
    def compute_boundary(level):
        tokens = F.sequence(
            F.lit(level << HASH_BITS), F.col("id") + (level << HASH_BITS) - 1
        )
        columns = {"n_shingles": F.col("id"), "copies": F.lit(1), "tokens": tokens}
        return jaccard.choose_size_boundary(
            spark.range(1, 300).withColumns(columns), SimilarityConfig()
        )

    assert 1 < compute_boundary(level=2) < compute_boundary(level=18) < 300


def test_connected_components_labels_long_chains_and_large_stars(spark):
    edges = (
        [(n + 1, n) for n in range(300)]
        + [(999, n) for n in range(500, 800)]
        + [(-5, -5)]
    )
    components_df = connected_components(
        table(spark, "a bigint, b bigint", edges), edges_per_task=40
    )
    expected = [(n, 0) for n in range(301)] + [
        (n, 500) for n in (*range(500, 800), 999)
    ]
    assert collect_sorted_rows(components_df) == collect_sorted_rows(
        [*expected, (-5, -5)]
    )


def test_query_matches_reference_sql(spark, given_data):
    expected = run_sql(given_data, JACCARD_COMPONENTS)
    assert_same_rows(queries.jaccard_components(spark, given_data), expected)
