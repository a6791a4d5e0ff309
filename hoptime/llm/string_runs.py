"""Front coding and LCP-aware loser tree merging for sorted runs of byte strings.

Strings are stored as zero-padded rows of a byte matrix. A string's *LCP* is the length of its
longest common prefix with the previous string in its run. Based on Bingmann, Eberle and Sanders,
"Engineering Parallel String Sorting" (2017).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hoptime.llm.arrays import run_start_mask, lengths_to_offsets, parent_indices, mix64

FAN_IN = 256

_STRINGS_PER_TREE = 256
_OVERSAMPLING = 16

# A tree entry packs LCP + 1 into the high bits and the row index into the low _ROW_BITS bits. A
# larger LCP with the last output string means the string sorts first. 0 marks the end of a run.
_ROW_BITS = 32
_ROW_MASK = (1 << _ROW_BITS) - 1


def as_sort_keys(strings: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that NumPy sorts lexicographically."""
    return np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length in bytes for corresponding rows of `left` and `right`."""
    is_mismatch = np.ones((len(left), left.shape[1] + 1), bool)
    np.not_equal(left, right, out=is_mismatch[:, :-1])
    return is_mismatch.argmax(axis=1)


def adjacent_lcps(strings: np.ndarray) -> np.ndarray:
    """Compute the LCP array of a sorted run."""
    lcps = np.zeros(len(strings), np.int64)
    lcps[1:] = common_prefix_lengths(strings[1:], strings[:-1])
    return lcps


def span_mask(starts: np.ndarray | int, ends: np.ndarray, width: int) -> np.ndarray:
    """Build a boolean matrix that selects columns `[start, end)` in each row."""
    prefix_masks = np.tri(width + 1, width, -1, dtype=bool)
    return prefix_masks.take(ends, axis=0) & ~prefix_masks.take(starts, axis=0)


def front_encode(
    strings: np.ndarray, lcps: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Concatenate the suffix of each string after its common prefix, excluding padding."""
    return strings[span_mask(lcps, lengths, strings.shape[1])]


def front_decode(
    suffixes: np.ndarray | bytearray, lcps: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Reconstruct the strings encoded by `front_encode`."""
    strings = np.zeros((len(lcps), width), np.uint8)
    strings[span_mask(lcps, lengths, width)] = np.frombuffer(suffixes, np.uint8)
    pending_rows = np.arange(len(lcps))
    for column in range(width):
        pending_rows = pending_rows[lcps[pending_rows] > column]
        run_starts = np.where(
            run_start_mask(pending_rows - np.arange(len(pending_rows))), pending_rows, 0
        )
        strings[pending_rows, column] = strings[
            np.maximum.accumulate(run_starts) - 1, column
        ]
    return strings


def merge_runs(
    strings: np.ndarray, lcps: np.ndarray, run_lengths: np.ndarray, fan_in: int = FAN_IN
) -> tuple[np.ndarray, np.ndarray]:
    """Merge consecutive sorted runs, returning the sort indices and the merged LCP array."""
    order = np.arange(len(strings))
    run_ids = parent_indices(run_lengths)
    lcps = lcps.astype(np.int64)
    while len(run_ids) and run_ids[-1] > 0:
        run_ids, leaf_ids = np.divmod(run_ids, fan_in)
        merge_order, lcps = _merge_groups(strings, lcps, run_ids, leaf_ids)
        order = order[merge_order]
        strings = strings.take(merge_order, axis=0)
    return order, lcps


def _merge_groups(
    strings: np.ndarray, lcps: np.ndarray, group_ids: np.ndarray, leaf_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the runs within each group, using one loser tree per range partition."""
    trees_per_group = max(len(strings) // ((group_ids[-1] + 1) * _STRINGS_PER_TREE), 1)
    tree_ids = group_ids * trees_per_group + _range_partition(strings, trees_per_group)
    is_run_start = run_start_mask(tree_ids, leaf_ids)
    entries = (np.where(is_run_start, 0, lcps) + 1) << _ROW_BITS | np.arange(
        len(strings)
    )
    next_entries = np.append(np.where(is_run_start, 0, entries)[1:], 0)

    sizes = np.bincount(tree_ids)
    initial_entries = np.zeros(
        (len(sizes), 1 << int(leaf_ids.max()).bit_length()), np.int64
    )
    initial_entries[tree_ids[is_run_start], leaf_ids[is_run_start]] = entries[
        is_run_start
    ]
    loser_trees = _LoserTrees(strings, initial_entries)

    output = np.empty(len(strings), np.int64)
    starts = lengths_to_offsets(sizes)[:-1]
    active_trees = np.arange(len(sizes))
    winners = loser_trees.first_winners
    for step in range(sizes.max()):
        active_trees = active_trees[winners > 0]
        winners = winners[winners > 0]
        output[starts[active_trees] + step] = winners
        rows = winners & _ROW_MASK
        winners = loser_trees.replay(active_trees, leaf_ids[rows], next_entries[rows])

    order = output & _ROW_MASK
    lcps = (output >> _ROW_BITS) - 1
    boundaries = starts[sizes > 0]
    boundaries = boundaries[~run_start_mask(group_ids)[boundaries]]
    lcps[boundaries] = common_prefix_lengths(
        strings[order[boundaries]], strings[order[boundaries - 1]]
    )
    return order, lcps


def _range_partition(strings: np.ndarray, n_partitions: int) -> np.ndarray:
    """Assign strings to range partitions of similar size, breaking ties by row to avoid skew."""
    rows = np.arange(len(strings))
    sort_keys = as_sort_keys(
        np.hstack([strings, rows.astype(">u4")[:, None].view(np.uint8)])
    )
    sample = np.sort(
        sort_keys[mix64(np.arange(n_partitions * _OVERSAMPLING)) % len(rows)]
    )
    return np.searchsorted(sample[_OVERSAMPLING::_OVERSAMPLING], sort_keys)


class _LoserTrees:
    """Vectorized loser trees that advance in lockstep, so each NumPy call covers every tree.

    Each node stores the loser of its comparison and its LCP with the winner. All LCPs on the path
    of the last output string are therefore relative to that string. Unequal LCPs decide a
    comparison without reading any bytes, and equal LCPs give the offset to start comparing from.
    """

    def __init__(self, strings: np.ndarray, entries: np.ndarray) -> None:
        self.width = strings.shape[1]
        self.size = entries.shape[1]
        padded = np.append(strings.ravel(), np.zeros(self.width, np.uint8))
        self.bytes_from = sliding_window_view(padded, self.width)
        losers = np.zeros_like(entries)
        while (half := entries.shape[1] // 2) > 0:
            level_winners, level_losers = self._play(
                entries[:, 0::2].ravel(), entries[:, 1::2].ravel()
            )
            entries, losers[:, half : 2 * half] = level_winners.reshape(
                -1, half
            ), level_losers.reshape(-1, half)
        self.first_winners = entries.ravel()
        self.losers = losers.ravel()

    def replay(
        self, tree_ids: np.ndarray, leaf_ids: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        """Replay comparisons from each new entry's leaf to the root and return the new winners."""
        tree_offsets = tree_ids * self.size
        nodes = leaf_ids + self.size
        for level in range(1, self.size.bit_length()):
            node_indices = tree_offsets + (nodes >> level)
            entries, self.losers[node_indices] = self._play(
                entries, self.losers[node_indices]
            )
        return entries

    def _play(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        winners = np.maximum(a, b)
        losers = np.minimum(a, b)
        tied = np.flatnonzero(((a ^ b) <= _ROW_MASK) & (losers > 0))
        known_lcps = (a[tied] >> _ROW_BITS) - 1
        rows_a = a[tied] & _ROW_MASK
        rows_b = b[tied] & _ROW_MASK
        offsets_a = rows_a * self.width + known_lcps
        offsets_b = rows_b * self.width + known_lcps
        extra_lcps = common_prefix_lengths(
            self.bytes_from[offsets_a], self.bytes_from[offsets_b]
        )
        extra_lcps = np.minimum(extra_lcps, self.width - known_lcps)
        a_wins = (
            self.bytes_from[offsets_a + extra_lcps, 0]
            <= self.bytes_from[offsets_b + extra_lcps, 0]
        )
        winners[tied] = (known_lcps + 1) << _ROW_BITS | np.where(a_wins, rows_a, rows_b)
        losers[tied] = (known_lcps + extra_lcps + 1) << _ROW_BITS | np.where(
            a_wins, rows_b, rows_a
        )
        return winners, losers
