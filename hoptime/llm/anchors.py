"""Minimizer-based suffix sampling for exact detection of all duplicate byte windows.

A window's *anchor* is the start of its minimizer, the seed with the smallest hash. It depends only
on the window's bytes, so identical windows have their anchors at the same offset. Adjacent windows
usually share an anchor: with 50-byte windows, only one suffix in 18 is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hoptime.llm.arrays import parent_indices, concat_ranges, find_run_offsets
from hoptime.llm.string_runs import as_sort_keys, span_mask

SEED_BYTES = 16

_ANCHORS_PER_RUN = 250_000

# Windows are hashed in blocks that fit the CPU cache. The masked low bits store the offset.
_BLOCK_SIZE = 1 << 15
_OFFSET_MASK = np.uint64(2 * _BLOCK_SIZE - 1)

_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class Anchors(NamedTuple):
    """A batch of anchors, storing only the bytes their windows cover in zero-padded matrices.

    Attributes:
        positions: Byte offset of each anchor within the batch.
        before: Number of bytes from the start of the first window to the anchor.
        after: Number of bytes from the anchor to the end of the last window.
        is_dense: Whether this is a single window anchored at its start because of a hot seed.
        suffixes: Bytes starting at the anchor.
        preludes: Bytes preceding the anchor, in reverse order.
    """

    positions: np.ndarray
    before: np.ndarray
    after: np.ndarray
    is_dense: np.ndarray
    suffixes: np.ndarray
    preludes: np.ndarray

    def take(self, indices: np.ndarray) -> Anchors:
        """Return the anchors at the given row indices."""
        return Anchors(*(column.take(indices, axis=0) for column in self))

    def contexts(self) -> np.ndarray:
        """Return keys that sort by suffix and are equal only if all covered windows match."""
        sizes = np.stack([self.before, self.after], axis=1).astype(np.uint8)
        return as_sort_keys(np.hstack([self.suffixes, self.preludes, sizes]))

    def routes(self) -> np.ndarray:
        """Return each suffix's range partition key, a prefix that identical windows share."""
        width = self.suffixes.shape[1]
        lengths = np.where(self.is_dense, width, SEED_BYTES)
        return as_sort_keys(self.suffixes * span_mask(0, lengths, width))


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, window: int, hot_seeds: np.ndarray
) -> Iterator[Anchors]:
    """Yield size-bounded batches of anchors for all windows contained in a single text.

    `hot_seeds` holds the seeds that would skew a range partition, in the key format of `routes`.
    Each of their windows gets its own anchor and is partitioned on all its bytes to spread the load.
    """
    padded = sliding_window_view(np.pad(data, window), window)
    max_before = window - SEED_BYTES
    for positions, first_starts, last_starts in _iter_anchor_chunks(
        data, offsets, window
    ):
        is_dense = np.zeros(len(positions), bool)
        if len(hot_seeds):
            is_dense = np.isin(
                as_sort_keys(padded[positions + window, :SEED_BYTES]), hot_seeds
            )
            counts = np.where(is_dense, last_starts - first_starts + 1, 1)
            rows = parent_indices(counts)
            first_starts = concat_ranges(first_starts, counts)
            is_dense = is_dense[rows]
            positions, last_starts = np.where(
                is_dense, first_starts, [positions[rows], last_starts[rows]]
            )
        for start in range(0, len(positions), 2 * _ANCHORS_PER_RUN):
            chunk = slice(start, start + 2 * _ANCHORS_PER_RUN)
            pos = positions[chunk]
            before = pos - first_starts[chunk]
            after = last_starts[chunk] + window - pos
            suffixes = padded[pos + window] * span_mask(0, after, window)
            left_contexts = padded[pos][:, : SEED_BYTES - 1 : -1] * span_mask(
                0, before, max_before
            )
            yield Anchors(pos, before, after, is_dense[chunk], suffixes, left_contexts)


def _iter_anchor_chunks(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[np.ndarray]:
    """Yield arrays with three rows: anchor positions, first window starts and last window starts."""
    is_valid_start = np.ones(len(data), bool)
    tail_lengths = np.minimum(np.diff(offsets), window - 1)
    is_valid_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    buffer, count = [], 0
    for start in range(0, len(data) - window + 1, _BLOCK_SIZE):
        window_starts = np.flatnonzero(is_valid_start[start : start + _BLOCK_SIZE])
        anchors = _find_minimizers(
            data[start : start + _BLOCK_SIZE + window - 1], window
        )[window_starts]
        bounds = find_run_offsets(anchors)
        runs = [
            anchors[bounds[:-1]],
            window_starts[bounds[:-1]],
            window_starts[bounds[1:] - 1],
        ]
        buffer.append(start + np.stack(runs))
        count += len(bounds) - 1
        if count >= _ANCHORS_PER_RUN:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)


def _find_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return the offset of each window's minimum-hash seed, choosing the leftmost on ties."""
    words64 = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    hashes = words64[:-8] * _MULTIPLIERS[0]
    hashes ^= hashes >> 32
    hashes += words64[8:]
    hashes *= _MULTIPLIERS[1]
    min_keys = hashes & ~_OFFSET_MASK | np.arange(len(hashes), dtype=np.uint64)
    seeds_covered = 1
    seeds_per_window = window - SEED_BYTES + 1
    while (step := min(seeds_covered, seeds_per_window - seeds_covered)) > 0:
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        seeds_covered += step
    return (min_keys & _OFFSET_MASK).view(np.int64)
