"""Small NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

BATCH_SIZE = 2 << 20

_ROW_OVERHEAD = 128


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    """Cut batches down to about `size` bytes or elements of `column`. Rows stay whole."""
    for batch in batches:
        values = batch[column]
        measure = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        lengths = measure(values).fill_null(0).to_numpy() + _ROW_OVERHEAD
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(lengths)[:-1] // size)
        ):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges `start .. start + length - 1`, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before in any column. The first row does."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def mask_to_offsets(starts: np.ndarray) -> np.ndarray:
    """The offsets of the groups whose first rows are flagged in `starts`."""
    return np.append(np.flatnonzero(starts), len(starts))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal rows."""
    return mask_to_offsets(run_start_mask(*columns))


def group_minimum(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """For each value, the least of its group."""
    return np.repeat(np.minimum.reduceat(values, borders[:-1]), np.diff(borders))


def mix64(values: np.ndarray) -> np.ndarray:
    """64-bit integers mapped one to one onto well-mixed ones, by the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of string or binary values without nulls, and their offsets, which start at 0."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The elements of lists of numbers, and their offsets. A null list is empty."""
    lengths = pc.list_value_length(values).fill_null(0)
    return np.asarray(pc.list_flatten(values)), lengths_to_offsets(np.asarray(lengths))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The memory of `data`, cut at `offsets` counted in its elements, as binary values."""
    ends = pa.array(offsets * data.itemsize, pa.int32())
    buffers = [None, ends.buffers()[1], pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """`values` cut into lists at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
