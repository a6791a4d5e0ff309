"""Shuffle hundreds of small records per document without Spark's per-row overhead.

Each task groups its NumPy records by target partition (`part`) and emits one compressed block per
partition for Spark to shuffle. The partition count scales with the text size, which bounds receiver
memory for any corpus. With very many partitions, blocks would shrink to single records, so they are
first routed to an intermediate partition near the target, which merges and repartitions them.

Routing depends only on the record and the task's partition id, so a retried task sends the same
records to the same partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptime.llm.arrays import BatchTransform, find_run_offsets, mix64

BLOCK_SCHEMA = "part int, block binary"
KEY_COLUMNS = [("doc", "<i8"), ("variant", "<i8")]

TEXT_PER_PART = 8 << 20
MAX_FAN_OUT = 8192
MAX_TASKS = 100_000


class CorpusStats(NamedTuple):
    """Corpus size and the shuffle partitioning derived from it.

    Attributes:
        count: Number of texts.
        size: Total text size in bytes.
        parts: Number of logical partitions.
        strides: For each hop, the width of the partition range a record is routed to. Ends in 1.
    """

    count: int
    size: int
    parts: int
    strides: list[int]

    def sort_out(self, destinations: np.ndarray, hop: int) -> tuple[np.ndarray, ...]:
        """Group records for this hop, returning partition ids, sort indices and group offsets."""
        part_ids = destinations.astype(np.int64)
        if (stride := self.strides[hop]) > 1:
            part_ids -= part_ids % stride
            part_ids += TaskContext.get().partitionId() % np.minimum(
                stride, self.parts - part_ids
            )
        part_ids = part_ids.astype(np.min_scalar_type(self.parts))
        order = np.argsort(part_ids, kind="stable")
        offsets = find_run_offsets(part_ids[order])
        return part_ids[order[offsets[:-1]]].astype(np.int32), order, offsets

    def deliver(
        self, blocks: DataFrame, relay: Callable, reducer: BatchTransform, schema: str
    ) -> DataFrame:
        """Shuffle blocks via `relay(batches, hop)` and apply `reducer` to each target partition."""
        for hop in range(1, len(self.strides)):
            blocks = _map_partitions(
                blocks, self.parts, partial(relay, hop=hop), blocks.schema.toDDL()
            )
        return _map_partitions(blocks, self.parts, reducer, schema)


def compute_corpus_stats(df: DataFrame) -> CorpusStats:
    """Measure the `text` column and derive the shuffle partitioning from its size."""
    count, size = df.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    parts = max(
        df.sparkSession.sparkContext.defaultParallelism, math.ceil(size / TEXT_PER_PART)
    )
    num_hops = max(math.ceil(math.log(parts, MAX_FAN_OUT)), 1)
    fan_out = math.ceil(parts ** (1 / num_hops))
    return CorpusStats(
        count,
        size,
        parts,
        [fan_out**hops_left for hops_left in reversed(range(num_hops))],
    )


@dataclass(frozen=True)
class ShuffleChannel:
    """Shuffles records of one dtype, hash-partitioned by `address`."""

    extent: CorpusStats
    dtype: np.dtype
    address: Callable[[np.ndarray], np.ndarray]

    def deal(self, records: np.ndarray, hop: int = 0) -> pa.RecordBatch:
        """Partition and serialize `records` into rows of `BLOCK_SCHEMA`."""
        part_ids, order, offsets = self.extent.sort_out(
            self.address(records) % self.extent.parts, hop
        )
        return pa.record_batch(
            {"part": part_ids, "block": serialize_records(records.take(order), offsets)}
        )

    def gather(self, batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        """Deserialize a partition's blocks into a single record array."""
        chunks = [
            chunk
            for batch in batches
            for chunk in deserialize_blocks(batch["block"], self.dtype)
        ]
        return concat_records(chunks, self.dtype)

    def deliver(
        self, blocks: DataFrame, reducer: BatchTransform, schema: str
    ) -> DataFrame:
        """Shuffle blocks to their target partitions and call `reducer` once per partition."""

        def relay(
            batches: Iterator[pa.RecordBatch], hop: int
        ) -> Iterator[pa.RecordBatch]:
            yield self.deal(self.gather(batches), hop)

        return self.extent.deliver(blocks, relay, reducer, schema)


def document_address(records: np.ndarray) -> np.ndarray:
    """Hash the document key so that all records of a document go to the same partition."""
    return mix64(records["doc"] ^ records["variant"]) >> 1


def compress_blocks(arrays: Iterable[np.ndarray]) -> pa.Array:
    """Compress each array's bytes into a Zstandard block."""
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.array(
        [compressor.compress(array.tobytes()) for array in arrays], pa.binary()
    )


def decompress_blocks(blocks: pa.Array) -> list[np.ndarray]:
    """Decompress the output of `compress_blocks` into byte arrays."""
    decompressor = zstandard.ZstdDecompressor()
    return [
        np.frombuffer(decompressor.decompress(block), np.uint8)
        for block in blocks.to_pylist()
    ]


def serialize_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize records into blocks split at `offsets`, byte-transposed for better compression."""
    record_bytes = records.view(np.uint8).reshape(-1, records.itemsize)
    return compress_blocks(
        record_bytes[start:end].T for start, end in pairwise(offsets.tolist())
    )


def deserialize_blocks(blocks: pa.Array, dtype: np.dtype) -> list[np.ndarray]:
    """Deserialize each block into a byte matrix with one row per record."""
    return [data.reshape(dtype.itemsize, -1).T for data in decompress_blocks(blocks)]


def concat_records(chunks: list[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Concatenate byte matrices from `deserialize_blocks` into a structured array."""
    return (
        np.concatenate([np.empty((0, dtype.itemsize), np.uint8), *chunks])
        .ravel()
        .view(dtype)
    )


def build_keyed_records(
    batch: pa.RecordBatch, row_indices: np.ndarray, dtype: np.dtype, **fields
) -> np.ndarray:
    """Build records from `fields` and the document keys at `row_indices` in `batch`."""
    keys = {name: batch[name].to_numpy()[row_indices] for name, _ in KEY_COLUMNS}
    return build_records(dtype, **keys, **fields)


def build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from column arrays. Omitted fields default to 0."""
    records = np.zeros(len(fields[dtype.names[0]]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _map_partitions(
    blocks: DataFrame, parts: int, transform: BatchTransform, schema: str
) -> DataFrame:
    def apply_per_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, end - start)
            for batch in batches
            for start, end in pairwise(find_run_offsets(batch["part"].to_numpy()))
        )
        for _, group in groupby(chunks, lambda chunk: chunk["part"][0].as_py()):
            yield from transform(group)

    shuffled = blocks.repartitionById(min(parts, MAX_TASKS), "part")
    if parts > MAX_TASKS:
        shuffled = shuffled.sortWithinPartitions("part")
    return shuffled.mapInArrow(apply_per_partition, schema)
