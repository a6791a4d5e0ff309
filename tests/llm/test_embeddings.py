"""Test near-duplicate vector search against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from hoptime.llm import embeddings, queries
from hoptime.llm.embeddings import VectorSearchConfig, find_near_duplicate_vectors
from tests.llm.support import collect_sorted_rows, read_table_rows, table

VECTORS_SCHEMA = (
    "vec_id bigint, embedding array<float>, label int, node string, fingerprint string"
)


def brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors.astype(np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency, component_ids = (unit_vectors @ unit_vectors.T >= 0.93) & (
        labels[:, None] == labels
    ), ids
    while not np.array_equal(
        component_ids,
        updated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1),
    ):
        component_ids = updated_ids
    return list(
        zip(
            *(
                c.tolist()
                for c in (
                    ids,
                    adjacency.sum(axis=1) - 1,
                    component_ids,
                    component_ids == ids,
                )
            )
        )
    )


def make_neighbour(vector, cosine, rng):
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= vector * (orthogonal @ vector) / (vector @ vector)
    orthogonal *= math.hypot(*vector) / math.hypot(*orthogonal)
    return vector + orthogonal * math.tan(math.acos(cosine))


def test_high_recall_at_threshold_without_false_positives(spark):
    rng, rows = np.random.default_rng(0), []
    for i in range(1500):
        vector = rng.normal(size=64)
        neighbour = 3 * make_neighbour(vector, 0.9299 if i % 3 == 0 else 0.9301, rng)
        rows += [(2 * i, list(vector), i % 2), (2 * i + 1, list(neighbour), i % 2)]
    actual = dict(
        collect_sorted_rows(
            find_near_duplicate_vectors(table(spark, VECTORS_SCHEMA, rows)),
            "vec_id",
            "n_links",
        )
    )
    expected = {vec_id: n_links for vec_id, n_links, _, _ in brute_force(rows)}
    assert all(actual[vec_id] <= n_links for vec_id, n_links in expected.items())
    assert sum(actual.values()) >= 0.98 * sum(expected.values()) > 0


@pytest.mark.parametrize("chunk_size", [40, 1500])
def test_clusters_chains_and_duplicates_match_brute_force(spark, chunk_size):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=30)
    chain = [rng.normal(size=30)]
    for _ in range(40):
        chain.append(make_neighbour(chain[-1], 0.95, rng))
    cluster = [make_neighbour(centre, rng.uniform(0.93, 1), rng) for _ in range(250)]
    vectors = [*cluster, *chain, *[centre] * 100, *rng.normal(size=(100, 30))]
    rows = [
        (int(n), list(vector), 0) for n, vector in zip(rng.permutation(999), vectors)
    ]
    rows.append((1000, list(centre), 1))
    config = VectorSearchConfig(recall=1, sample_size=128, chunk_size=chunk_size)
    result_df = find_near_duplicate_vectors(table(spark, VECTORS_SCHEMA, rows), config)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(brute_force(rows))


def generate_clustered_rows(count, noise_scale, noise_dims):
    """Generate random vector rows, a third of them clustered with noise in `noise_dims` dimensions."""
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(count, 64))
    vectors[::3] = vectors[0] + noise_scale * vectors[::3] * (
        np.arange(64) < noise_dims
    )
    return [(vec_id, list(vector), 0) for vec_id, vector in enumerate(vectors)]


@pytest.mark.parametrize(
    ("scatter", "dimensions"),
    [(0.05, 64), (0.27, 64), (1.0, 6)],
    ids=["tight", "loose", "flat"],
)
def test_high_recall_with_large_cluster(spark, scatter, dimensions):
    rows = generate_clustered_rows(6000, scatter, dimensions)
    actual = dict(
        collect_sorted_rows(
            find_near_duplicate_vectors(table(spark, VECTORS_SCHEMA, rows)),
            "vec_id",
            "n_links",
        )
    )
    expected = {vec_id: n_links for vec_id, n_links, _, _ in brute_force(rows)}
    assert all(actual[vec_id] <= n_links for vec_id, n_links in expected.items())
    assert sum(actual.values()) >= 0.98 * sum(expected.values()) > 100_000


def test_counts_tight_cluster_links_without_pairwise_comparison(spark, monkeypatch):
    tile_assignments = []
    assign_tiles = embeddings._tile_seats

    def assign_tiles_spy(indexed_df, chunk_size):
        tile_assignments.append(assign_tiles(indexed_df, chunk_size))
        return tile_assignments[-1]

    monkeypatch.setattr(embeddings, "_tile_seats", assign_tiles_spy)
    cluster = generate_clustered_rows(3000, 0.05, 64)[::3]
    rows = [
        (vec_id, vector, vec_id % 2)
        for vec_id, (_, vector, _) in enumerate(cluster + cluster[:9])
    ]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(table(spark, VECTORS_SCHEMA, rows))
    ) == collect_sorted_rows(brute_force(rows))
    assert tile_assignments[0].isEmpty()


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (n, vector, 0) for n, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 0)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1.0, 1.0], 0),
        (30, [1.0, 1.0], 0),
        (31, [3e38, 3e38], 0),
        (None, [1.0, 1.1], 0),
    ]
    rows += [(40, [0.0] * 8 + [1.0], 0), (41, [0.0] * 8 + [1e-40], 0)]
    linked = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    linked += [(40, 1, 40, True), (41, 1, 40, False)]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(table(spark, VECTORS_SCHEMA, rows))
    ) == collect_sorted_rows(singletons + linked)


def test_empty_and_single_vector_inputs(spark):
    assert find_near_duplicate_vectors(table(spark, VECTORS_SCHEMA, [])).isEmpty()
    assert collect_sorted_rows(
        find_near_duplicate_vectors(table(spark, VECTORS_SCHEMA, [(1, [2.0], 0)]))
    ) == [(1, 0, 1, True)]


def test_query_matches_brute_force(spark, given_data):
    rows = read_table_rows(given_data, "embeddings", ("vec_id", "embedding", "label"))
    assert collect_sorted_rows(
        queries.embedding_dedup(spark, given_data)
    ) == collect_sorted_rows(brute_force(rows))
