"""Build each document's set of shared word shingles, ordered by document frequency.

Most shingles occur in only one document and cannot contribute to an intersection. A single pass
over the texts shuffles each shingle to the partition that counts it, and only shared shingles are
shuffled back. They are encoded as *tokens*: the top byte is a level that increases with document
frequency, and the remaining bits are the hash. Sorting tokens therefore puts rare shingles first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from hoptime.llm.arrays import (
    split_batches,
    run_start_mask,
    list_array,
    lengths_to_offsets,
    find_run_offsets,
)
from hoptime.llm.corpus import KEY_SCHEMA, repartition_deterministically
from hoptime.llm.exchange import (
    BLOCK_SCHEMA,
    KEY_COLUMNS,
    ShuffleChannel,
    document_address,
    build_keyed_records,
    compute_corpus_stats,
)
from hoptime.llm.words import hash_shingles, tokenize_whitespace

HASH_BITS = 56
LEVELS_PER_DOUBLING = 2

_POSTING_DTYPE = np.dtype([*KEY_COLUMNS, ("token", "<i8")])
_HASH_MASK = (1 << HASH_BITS) - 1

# Sentinel levels above any real frequency level. _NOTICE tells the counting partition that a
# shingle is frequent. _SIZE marks a token that holds a set size instead of a hash.
_NOTICE, _SIZE = 126, 127

# A shingle in at least this many documents of one batch is frequent and skips exact counting.
_BATCH_FREQUENCY_THRESHOLD = 8


def find_shared_tokens(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the `KEY`, `n_shingles`, shared `tokens` and `fingerprint` of each document.

    A document sharing less than `percent` percent of its shingles cannot match another, so its
    tokens are empty and its fingerprint is null. Other fingerprints are equal exactly when the
    shingle sets are equal.

    Frequent shingles would skew the counting partitions. Each batch sends a single marker per
    frequent shingle instead, and routes its postings by document at the highest frequency level.
    """
    corpus_stats = compute_corpus_stats(docs)
    top = int(_frequency_level(max(corpus_stats.count, 2)))
    shingle_channel = ShuffleChannel(
        corpus_stats, _POSTING_DTYPE, partial(_posting_partition_key, top=top)
    )
    doc_channel = ShuffleChannel(corpus_stats, _POSTING_DTYPE, document_address)
    emit_postings = partial(_emit_postings, out=shingle_channel, width=width, top=top)
    postings_df = repartition_deterministically(docs).mapInArrow(
        emit_postings, BLOCK_SCHEMA
    )
    shared_df = shingle_channel.deliver(
        postings_df, partial(_count, back=doc_channel, top=top), BLOCK_SCHEMA
    )
    schema = (
        f"{KEY_SCHEMA}, n_shingles bigint, tokens array<bigint>, fingerprint binary"
    )
    return doc_channel.deliver(
        shared_df,
        partial(_assemble_token_sets, back=doc_channel, percent=percent),
        schema,
    )


def _posting_partition_key(postings: np.ndarray, top: int) -> np.ndarray:
    """Partition postings by shingle hash, or by document if they do not need counting."""
    levels = postings["token"] >> HASH_BITS
    partition_keys = postings["token"] & _HASH_MASK
    passthrough_indices = np.flatnonzero((levels == top) | (levels == _SIZE))
    partition_keys[passthrough_indices] = document_address(
        postings.take(passthrough_indices)
    )
    return partition_keys


def _frequency_level(doc_freqs: np.ndarray | int) -> np.ndarray:
    return np.ceil(LEVELS_PER_DOUBLING * np.log2(doc_freqs)).astype(np.int64)


def _emit_postings(
    batches: Iterator[pa.RecordBatch], out: ShuffleChannel, width: int, top: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        hashes, rows = hash_shingles(tokenize_whitespace(batch["text"]), width)
        unique_hashes, ranks = np.unique(
            hashes.view(np.int64) & _HASH_MASK, return_inverse=True
        )
        pairs = np.sort(rows << 32 | ranks)
        pairs = pairs[run_start_mask(pairs)]
        rows, ranks = pairs >> 32, pairs & 0xFFFFFFFF
        is_frequent = (
            np.bincount(ranks, minlength=len(unique_hashes))
            >= _BATCH_FREQUENCY_THRESHOLD
        )

        tokens = np.where(is_frequent, unique_hashes | top << HASH_BITS, unique_hashes)[
            ranks
        ]
        markers = unique_hashes[is_frequent] | _NOTICE << HASH_BITS
        size_tokens = np.bincount(rows, minlength=len(batch)) | _SIZE << HASH_BITS
        source_rows = np.concatenate(
            [rows, np.zeros(len(markers), int), np.arange(len(batch))]
        )
        tokens = np.concatenate([tokens, markers, size_tokens])
        yield out.deal(
            build_keyed_records(batch, source_rows, _POSTING_DTYPE, token=tokens)
        )


def _count(
    batches: Iterator[pa.RecordBatch], back: ShuffleChannel, top: int
) -> Iterator[pa.RecordBatch]:
    postings = back.gather(batches)
    tokens = postings["token"]
    is_marker = tokens >> HASH_BITS == _NOTICE
    counted_indices = np.flatnonzero(is_marker | (tokens <= _HASH_MASK))
    hashes = tokens[counted_indices] & _HASH_MASK
    _, ranks, doc_freqs = np.unique(hashes, return_inverse=True, return_counts=True)
    levels = _frequency_level(doc_freqs)
    levels[ranks[is_marker[counted_indices]]] = top
    tokens[counted_indices] = hashes | levels[ranks] << HASH_BITS
    yield back.deal(postings[(tokens > _HASH_MASK) & ~is_marker])


def _assemble_token_sets(
    batches: Iterator[pa.RecordBatch], back: ShuffleChannel, percent: int
) -> Iterator[pa.RecordBatch]:
    postings = back.gather(batches)
    postings = postings.take(np.lexsort((postings["variant"], postings["doc"])))
    doc_offsets = find_run_offsets(postings["doc"], postings["variant"])
    tokens = postings["token"].copy()
    is_size = tokens >> HASH_BITS == _SIZE
    n_shingles = tokens[is_size] & _HASH_MASK
    n_shared = np.diff(doc_offsets) - 1
    is_candidate = (n_shingles > 0) & (100 * n_shared >= percent * n_shingles)
    tokens = tokens[np.repeat(is_candidate, n_shared + 1) & ~is_size]
    offsets = lengths_to_offsets(n_shared * is_candidate)
    doc_records = postings[is_size]

    fingerprints = []
    for doc_record, all_shared, (start, end) in zip(
        doc_records, n_shared == n_shingles, pairwise(offsets)
    ):
        tokens[start:end].sort()
        # A set with an unshared shingle cannot equal any other, so hash its document record.
        hash_input = tokens[start:end] if all_shared else doc_record
        fingerprints.append(
            xxhash.xxh3_128_digest(hash_input.tobytes()) if end > start else None
        )
    yield pa.record_batch(
        {
            "doc": doc_records["doc"].copy(),
            "variant": doc_records["variant"].copy(),
            "n_shingles": n_shingles,
            "tokens": list_array(tokens, offsets),
            "fingerprint": pa.array(fingerprints, pa.binary()),
        }
    )
