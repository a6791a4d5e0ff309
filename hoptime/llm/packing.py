"""Pack token ids into fixed-length training sequences using best-fit decreasing.

Only documents longer than a sequence are split, and no tokens are dropped. Each task packs its own
documents in pools of bounded size. Pools of thousands of documents leave almost no padding, so
token ids are never shuffled, and a retried task overwrites only its own output.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hoptime.llm.arrays import (
    binary_array,
    split_batches,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from hoptime.llm.bpe import batch_encoder, filter_valid_texts

SEQUENCE_SCHEMA = """
    sequence_id bigint, n_tokens int, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>
"""

_TOKENS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Attributes:
        pad_id: Padding token id. Must be greater than or equal to every token id.
        length: Tokens per sequence.
        pool_tokens: Approximate number of tokens packed together. Bounds memory use per task.
    """

    pad_id: int
    length: int = 2048
    pool_tokens: int = 1 << 23

    def __post_init__(self) -> None:
        if self.length < 1 or self.pad_id < 0:
            raise ValueError("need length > 0 and pad_id >= 0")

    @property
    def dtype(self) -> np.dtype:
        """Storage dtype for ids and positions: little-endian uint16 if they fit, else uint32."""
        return np.dtype("<u2" if max(self.pad_id, self.length - 1) < 1 << 16 else "<u4")

    def matrix(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode an `input_ids` or `position_ids` column to a matrix with one row per sequence."""
        data, _ = flatten_bytes(pa.chunked_array([column]).combine_chunks())
        return data.view(self.dtype).reshape(-1, self.length)


def pack(encoded_df: DataFrame, config: PackingConfig) -> DataFrame:
    """Pack the `ids` of each `doc_id` into sequences, one per output row.

    `input_ids` and `position_ids` are binary-encoded matrix rows. Positions restart at 0 for each
    segment and are 0 in the padding. `cu_seqlens` holds 0 followed by each segment's end offset,
    `doc_ids` each segment's document, and `doc_offsets` its start offset within that document.

    Rows with null or empty `ids` produce no segments. Duplicate rows are packed once per
    occurrence, a null `doc_id` stays null, and other columns are ignored. Equal-length segments are
    placed in input order. A token id that is null, negative or above `pad_id` raises an error.
    """
    input_df = encoded_df.select(F.col("doc_id").cast("bigint"), "ids")
    return input_df.mapInArrow(
        lambda batches: _pack_batches(batches, config), SEQUENCE_SCHEMA
    )


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, config: PackingConfig
) -> DataFrame:
    """Tokenize and pack within one Python worker. Equivalent to `bpe.encode` followed by `pack`."""
    encoder = batch_encoder(tokenizer)
    valid_df = filter_valid_texts(docs)
    return valid_df.mapInArrow(
        lambda batches: _pack_batches(encoder(batches), config), SEQUENCE_SCHEMA
    )


def write_packed(sequences_df: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new Parquet directory at `path` and read them back."""
    sequences_df.write.parquet(path, compression="zstd")
    return sequences_df.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)


class _OpenBins:
    """Open bins indexed by free space, with a segment tree of bin counts for best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.bins: dict[int, list[int]] = {}

    def add(self, bin_id: int, free_space: int) -> None:
        """Register a bin with the given free space."""
        self.bins.setdefault(free_space, []).append(bin_id)
        self._count(free_space, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `size` as `(bin_id, free_space)`, or None if no bin fits."""
        node = self.leaves + size
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free_space = node - self.leaves
        self._count(free_space, -1)
        return self.bins[free_space].pop(), free_space

    def _count(self, free_space: int, delta: int) -> None:
        node = self.leaves + free_space
        while node:
            self.counts[node] += delta
            node >>= 1


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id, placing items largest first into the fullest bin that fits."""
    bin_ids = np.empty(len(sizes), np.int64)
    open_bins = _OpenBins(capacity)
    n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bin_ids[item] = bin_id
        if free_space > size:
            open_bins.add(bin_id, free_space - size)
    return bin_ids


def _pack_batches(
    batches: Iterator[pa.RecordBatch], config: PackingConfig
) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << 32
    for pool in _iter_pools(batches, config):
        for columns in _pack_pool(*pool, config):
            sequence_ids = next_id + np.arange(len(columns["n_tokens"]))
            next_id += len(sequence_ids)
            yield pa.record_batch({"sequence_id": sequence_ids, **columns})


def _iter_pools(
    batches: Iterable[pa.RecordBatch], config: PackingConfig
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield `(doc_ids, tokens, lengths)` in input order, in pools of about `pool_tokens` tokens."""
    buffer, n_buffered_tokens = [], 0

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, tokens, lengths = zip(*buffer)
        buffer.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(tokens),
            np.concatenate(lengths),
        )

    for batch in split_batches(
        batches, "ids", min(config.pool_tokens, _TOKENS_PER_BATCH)
    ):
        tokens, offsets = flatten_lists(batch["ids"])
        if not np.all((tokens >= 0) & (tokens <= config.pad_id)):
            raise ValueError(f"token ids must lie between 0 and {config.pad_id}")
        # Copy the document ids, since a slice would keep the whole batch in memory.
        doc_ids = pa.concat_arrays([batch["doc_id"]])
        buffer.append((doc_ids, tokens.astype(config.dtype), np.diff(offsets)))
        n_buffered_tokens += len(tokens)
        if n_buffered_tokens >= config.pool_tokens:
            yield flush()
            n_buffered_tokens = 0
    if buffer:
        yield flush()


def _pack_pool(
    doc_ids: pa.Array, tokens: np.ndarray, lengths: np.ndarray, config: PackingConfig
) -> Iterator[dict]:
    """Pack one pool and yield its output columns in batches of a few hundred sequences."""
    seq_len = config.length
    segments_per_doc = -(-lengths // seq_len)
    doc_indices = parent_indices(segments_per_doc)
    doc_offsets = seq_len * concat_ranges(0, segments_per_doc)
    sizes = np.minimum(lengths[doc_indices] - doc_offsets, seq_len)
    token_starts = lengths_to_offsets(lengths)[doc_indices] + doc_offsets
    bin_ids = best_fit_decreasing(sizes, seq_len)
    order = np.lexsort((-sizes, bin_ids))
    bin_offsets = lengths_to_offsets(np.bincount(bin_ids))

    batch_size = max(_TOKENS_PER_BATCH // seq_len, 1)
    for start in range(0, len(bin_offsets) - 1, batch_size):
        offsets = bin_offsets[start : start + batch_size + 1]
        segments = order[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        ends = lengths_to_offsets(sizes[segments])
        counts = np.diff(offsets)
        rows = np.arange(len(offsets))
        n_tokens = np.diff(ends[offsets])
        token_mask = (np.arange(seq_len) < n_tokens[:, None]).ravel()
        input_ids = np.full(len(token_mask), config.pad_id, config.dtype)
        input_ids[token_mask] = tokens[
            concat_ranges(token_starts[segments], sizes[segments])
        ]
        position_ids = np.zeros(len(token_mask), config.dtype)
        position_ids[token_mask] = concat_ranges(0, sizes[segments])
        cu_seqlens = ends[concat_ranges(offsets[:-1], counts + 1)] - np.repeat(
            ends[offsets[:-1]], counts + 1
        )
        yield {
            "n_tokens": n_tokens.astype(np.int32),
            "input_ids": binary_array(input_ids, seq_len * rows),
            "position_ids": binary_array(position_ids, seq_len * rows),
            "cu_seqlens": list_array(cu_seqlens.astype(np.int32), offsets + rows),
            "doc_ids": list_array(doc_ids.take(doc_indices[segments]), offsets),
            "doc_offsets": list_array(doc_offsets[segments], offsets),
        }
