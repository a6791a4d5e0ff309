"""Inverted-file product quantizer (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hoptime.llm.arrays import flatten_lists, parent_indices, concat_ranges

SUBSPACE_DIM = 4

_CODEBOOK_SIZE = 256
_KMEANS_STEPS = 8
_POINTS_PER_BATCH = 1024
_SEARCHES_PER_BATCH = 16
_TRIAL_PAIRS = 2000

# Tolerance well above the rounding error of a double-precision cosine similarity.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Quantizer:
    """Coarse centroids, one per inverted list, and a codebook for each subspace of the residuals.

    `probes` is the number of nearest inverted lists searched for a vector's neighbours.
    """

    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int

    def nearest_lists(self, points: np.ndarray) -> np.ndarray:
        """Return the list ids to probe for each point, starting with its assigned list."""
        return np.argsort(_squared_distances(points, self.centroids), axis=1)[
            :, : self.probes
        ]

    def in_core(
        self, points: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return a mask of the points within `arccos(threshold) / 2` of their list's centroid.

        By the triangle inequality, any two such points in the same list have a cosine similarity
        of at least `threshold`.
        """
        centroids = self.centroids[list_ids].astype(float)
        half_angle_cosine = math.sqrt((1 + threshold) / 2) + _EPSILON
        return (points * centroids).sum(axis=1) > half_angle_cosine * np.linalg.norm(
            centroids, axis=1
        )

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's PQ code (one byte per subspace) and its reconstruction error."""
        residuals = _split_subspaces(points - self.centroids[list_ids])
        codes = np.array(list(map(_nearest_centroids, residuals, self.codebooks)))
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Look up asymmetric distances from one list's codes (rows) to exact queries (columns)."""
        sq_distances = np.zeros((len(codes), len(queries)), np.float32)
        residuals = _split_subspaces(queries - self.centroids[list_id])
        for subvectors, codebook, code in zip(residuals, self.codebooks, codes.T):
            sq_distances += _squared_distances(codebook, subvectors)[code]
        return np.sqrt(np.maximum(sq_distances, 0))


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalize finite, non-zero vectors, then truncate or zero-pad them to `width`."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    rows = parent_indices(lengths)
    columns = concat_ranges(0, lengths)
    values = values.astype(float)
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[rows]
    values /= np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[rows]
    matrix = np.zeros((len(lengths), width))
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def fit_quantizer(
    sample: np.ndarray, max_lists: int, threshold: float, recall: float
) -> Quantizer:
    """Fit a quantizer with at most `max_lists` inverted lists to a sample of unit vectors.

    The probe count is chosen to reach `recall` both on synthetic pairs with a cosine similarity of
    exactly `threshold` and on the similar pairs found in the sample by brute force.
    """
    rng = np.random.default_rng(0)
    sample = sample.astype(np.float32)
    centroids = _merge_duplicate_centroids(
        _kmeans(sample, max_lists, rng), sample, threshold
    )
    list_ids = _nearest_centroids(sample, centroids)
    train_slice = slice(32 * _CODEBOOK_SIZE)
    residuals = _split_subspaces(sample[train_slice] - centroids[list_ids[train_slice]])
    codebooks = np.array(
        [_kmeans(subvectors, _CODEBOOK_SIZE, rng) for subvectors in residuals]
    )
    hits_by_probe = (
        _count_trial_pairs_by_probe(sample, centroids, threshold, rng),
        _count_links_by_probe(sample, list_ids, centroids, threshold),
    )
    max_rank = max(
        np.searchsorted(hits.cumsum(), recall * hits.sum()) for hits in hits_by_probe
    )
    return Quantizer(centroids, codebooks, int(max_rank) + 1)


def _merge_duplicate_centroids(
    centroids: np.ndarray, sample: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge lists whose members are near-duplicates of each other into the largest of them.

    A cluster of near-duplicates gets centroids in proportion to its size, far more than a vector
    probes. The dot product of two centroids is the mean cosine similarity between their members.
    """
    sizes = np.bincount(_nearest_centroids(sample, centroids), minlength=len(centroids))
    centroids, keep_mask = centroids[np.argsort(-sizes, kind="stable")], np.ones(
        len(centroids), bool
    )
    for i, centroid in enumerate(centroids):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= centroids[i + 1 :] @ centroid < threshold
    return _update_centroids(centroids[keep_mask], sample)


def _count_trial_pairs_by_probe(
    sample: np.ndarray,
    centroids: np.ndarray,
    threshold: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Generate synthetic pairs exactly at the threshold and count the hits at each probe rank."""
    # Training points are unusually close to the fitted centroids, so perturb them to get queries.
    queries = _rotate_randomly(
        rng.choice(sample, _TRIAL_PAIRS), min(threshold, 0.7), rng
    )
    list_ids = _nearest_centroids(_rotate_randomly(queries, threshold, rng), centroids)
    return np.bincount(
        _probe_ranks(queries, centroids)[np.arange(len(queries)), list_ids]
    )


def _count_links_by_probe(
    sample: np.ndarray, list_ids: np.ndarray, centroids: np.ndarray, threshold: float
) -> np.ndarray:
    """Count the true neighbours of the first sample points found at each probe rank.

    Unlike synthetic pairs, these reflect the actual data distribution.
    """
    hits = np.zeros(len(centroids), np.int64)
    n_queries = min(len(sample), _TRIAL_PAIRS)
    for query_indices in np.split(
        np.arange(n_queries), range(_SEARCHES_PER_BATCH, n_queries, _SEARCHES_PER_BATCH)
    ):
        is_match = sample[query_indices] @ sample.T >= threshold
        is_match[np.arange(len(query_indices)), query_indices] = False
        rows, neighbours = np.nonzero(is_match)
        ranks = _probe_ranks(sample[query_indices], centroids)[
            rows, list_ids[neighbours]
        ]
        hits += np.bincount(ranks, minlength=len(centroids))
    return hits


def _probe_ranks(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the zero-based rank of each list in each point's probe order."""
    return _squared_distances(points, centroids).argsort(axis=1).argsort(axis=1)


def _rotate_randomly(
    points: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each point in a random direction by the angle `arccos(cosine)`."""
    orthogonal = rng.normal(size=points.shape)
    orthogonal -= points * (orthogonal * points).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * points + math.sqrt(1 - cosine**2) * orthogonal


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centres = rng.choice(points, min(n_clusters, len(points)), replace=False)
    for _ in range(_KMEANS_STEPS):
        centres = _update_centroids(centres, points)
    return centres


def _update_centroids(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the mean of its assigned points. Empty clusters are unchanged."""
    assignments = _nearest_centroids(points, centres)
    sums = np.zeros_like(centres)
    np.add.at(sums, assignments, points)
    sizes = np.bincount(assignments, minlength=len(centres))[:, None]
    return np.divide(sums, sizes, out=centres.copy(), where=sizes > 0)


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_POINTS_PER_BATCH, len(points), _POINTS_PER_BATCH))
    return np.concatenate(
        [_squared_distances(batch, centres).argmin(axis=1) for batch in batches]
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between two sets of points."""
    sq_distances = left @ (-2 * right.T)
    sq_distances += (left**2).sum(axis=1)[:, None]
    sq_distances += (right**2).sum(axis=1)
    return sq_distances


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        points.reshape(len(points), -1, SUBSPACE_DIM).swapaxes(0, 1)
    )
