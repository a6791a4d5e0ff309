"""Exact substring deduplication using a sparse suffix array built by distributed merge sort.

1. Compute range boundaries for the suffix order from a bounded sample.
2. Each task sorts the anchored suffixes of its texts and sends a front-coded run to every range.
3. Each range merges its runs with LCP-aware loser trees. Equal windows are then adjacent in the
   merged order and its LCP array.
4. Shuffle the duplicate spans back to their documents and remove them.

The result is exact because it compares bytes rather than hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptime.llm import exchange, string_runs
from hoptime.llm.anchors import SEED_BYTES, Anchors, find_anchors
from hoptime.llm.arrays import (
    binary_array,
    mask_to_offsets,
    split_batches,
    run_start_mask,
    flatten_bytes,
    flatten_lists,
    group_minimum,
    list_array,
    lengths_to_offsets,
    find_run_offsets,
)
from hoptime.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    join_by_key,
    draw,
    with_document_key,
    repartition_deterministically,
    dedup_by_key,
    uniform,
)

_SPAN_DTYPE = np.dtype([*exchange.KEY_COLUMNS, ("start", "<i4"), ("end", "<i4")])

# `stretch` is the distance to the last anchor in a chain of equal, overlapping anchors.
_SUFFIX_DTYPE = np.dtype(
    [*exchange.KEY_COLUMNS, ("position", "<i4"), ("stretch", "<i4")]
    + [("before", "u1"), ("after", "u1"), ("is_dense", "?"), ("lcp", "u1")]
)

# Rows with null `text` hold resolved spans instead of a run and are forwarded to their documents.
_RUNS_SCHEMA = f"{exchange.BLOCK_SCHEMA}, text binary"

_SNIPPET_BYTES = 320
_SNIPPETS_PER_RANGE = 64
_MAX_RANGES = 2048


@dataclass(frozen=True)
class _RangePartitioner:
    """Range partitioning of the suffix order, plus the shuffle channel for the resulting `spans`.

    When there are more partitions than a bounded sample can resolve, each range is split into
    several `shards` and its seeds are hash-partitioned across them.
    """

    window: int
    splitters: np.ndarray
    shards: int
    crowded: np.ndarray
    spans: exchange.ShuffleChannel

    def parts_of(self, anchors: Anchors) -> np.ndarray:
        """Return each anchor's partition id. Anchors of equal windows share a partition."""
        routing_keys = anchors.routes()
        partition_ids = (
            np.searchsorted(self.splitters, routing_keys, "right") * self.shards
        )
        if self.shards > 1:
            partition_ids += (
                np.fromiter(map(zlib.crc32, routing_keys.tolist()), np.int64)
                % self.shards
            )
        return partition_ids


def remove_duplicate_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every `window`-byte substring that also occurs in a document with a lower id.

    For each row, returns `doc_id`, `n_bytes`, the `starts` and `ends` of the maximal removed spans,
    and the remaining UTF-8 bytes in `kept`. A span may split a character, whose leftover bytes
    become U+FFFD in `text`. Windows are matched against the original input and never cross
    documents. Duplicates within a document, or between rows with the same id, are retained. See
    `corpus` for null handling and other edge cases.
    """
    if not SEED_BYTES < window < 256:
        raise ValueError(f"need {SEED_BYTES} < window < 256")
    keyed_docs = with_document_key(docs)
    spans = _find_duplicate_spans(dedup_by_key(keyed_docs, "text"), window)
    docs_with_spans = join_by_key(keyed_docs, spans).select(
        "doc_id", "text", "starts", "ends"
    )
    schema = (
        "doc_id bigint, n_bytes bigint, starts array<int>, ends array<int>, kept binary"
    )
    valid_text = F.make_valid_utf8(F.col("kept").cast("string"))
    return docs_with_spans.mapInArrow(_remove_spans, schema).withColumn(
        "text", valid_text
    )


def _find_duplicate_spans(documents: DataFrame, window: int) -> DataFrame:
    stats = exchange.compute_corpus_stats(documents)
    ranges = _build_range_partitioner(documents, stats, window)
    runs = repartition_deterministically(documents).mapInArrow(
        partial(_sort_runs, ranges), _RUNS_SCHEMA
    )
    relay = partial(_relay_runs, ranges)
    search = partial(_search_range, ranges)
    span_blocks = stats.deliver(runs, relay, search, exchange.BLOCK_SCHEMA)
    schema = f"{KEY_SCHEMA}, starts array<int>, ends array<int>"
    return ranges.spans.deliver(
        span_blocks, partial(_group_spans_by_document, ranges.spans), schema
    )


def _build_range_partitioner(
    documents: DataFrame, stats: exchange.CorpusStats, window: int
) -> _RangePartitioner:
    """Estimate range boundaries and hot seeds from a length-weighted sample of snippets.

    Both affect only the partitioning, not the result.
    """
    num_shards = -(-stats.parts // _MAX_RANGES)
    size = F.octet_length("text")
    num_ranges = stats.parts // num_shards
    start = uniform(F.lit(1), *KEY) * F.greatest(size - _SNIPPET_BYTES, F.lit(0)) + 1
    snippet = F.substring(
        F.col("text").cast("binary"), start.cast("int"), F.lit(_SNIPPET_BYTES)
    )
    sample_size = num_ranges * _SNIPPETS_PER_RANGE
    priority = F.try_divide(uniform(*KEY) * stats.size / sample_size, size)
    sample = draw(documents, priority, sample_size, snippet).toArrow()
    data, offsets = flatten_bytes(sample[0].combine_chunks())
    empty_keys = np.empty(0, f"S{window}")

    def sample_routing_keys(hot_seeds: np.ndarray) -> np.ndarray:
        keys = [
            anchors.routes()[np.unique(anchors.contexts(), return_index=True)[1]]
            for anchors in find_anchors(data, offsets, window, hot_seeds)
        ]
        return np.sort(np.concatenate([empty_keys, *keys]))

    seeds, counts = np.unique(sample_routing_keys(empty_keys), return_counts=True)
    hot_seeds = seeds[counts > max(counts.sum() / stats.parts / 2, _SNIPPETS_PER_RANGE)]
    keys = sample_routing_keys(hot_seeds)
    splitters = (
        keys[np.arange(1, num_ranges) * len(keys) // num_ranges]
        if len(keys)
        else empty_keys
    )
    span_channel = exchange.ShuffleChannel(
        stats, _SPAN_DTYPE, exchange.document_address
    )
    return _RangePartitioner(window, splitters, num_shards, hot_seeds, span_channel)


def _sort_runs(
    ranges: _RangePartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, size=4 << 20):
        data, offsets = flatten_bytes(batch["text"])
        for anchors in find_anchors(data, offsets, ranges.window, ranges.crowded):
            anchors, records, resolved_spans = _sort_and_combine(
                batch, offsets, anchors, ranges.window
            )
            yield from _emit_runs(ranges, anchors, records, resolved_spans, hop=0)


def _sort_and_combine(
    batch: pa.RecordBatch, offsets: np.ndarray, anchors: Anchors, window: int
) -> tuple[Anchors, np.ndarray, np.ndarray]:
    """Sort a batch's anchors and resolve those duplicated in a lower-id document of the same batch.

    This map-side combine means a batch shuffles a passage for only one document, however often it
    repeats. Returns the anchors to shuffle, their records, and the resolved spans.
    """
    contexts = anchors.contexts()
    order = np.argsort(contexts, kind="stable")
    rows = (np.searchsorted(offsets, anchors.positions, "right") - 1)[order]
    positions = anchors.positions[order] - offsets[rows]
    doc_ids = batch["doc"].to_numpy()[rows]
    is_new_context = run_start_mask(contexts[order])
    is_duplicate = doc_ids > group_minimum(doc_ids, mask_to_offsets(is_new_context))

    chain_offsets = mask_to_offsets(
        is_new_context | run_start_mask(rows) | (np.diff(positions, prepend=0) > window)
    )
    chain_starts = chain_offsets[:-1]
    anchor_indices = order[chain_offsets[:-1]]
    records = exchange.build_keyed_records(
        batch,
        rows[chain_starts],
        _SUFFIX_DTYPE,
        position=positions[chain_starts],
        stretch=positions[chain_offsets[1:] - 1] - positions[chain_starts],
        before=anchors.before[anchor_indices],
        after=anchors.after[anchor_indices],
        is_dense=anchors.is_dense[anchor_indices],
    )
    emit_mask = ~is_duplicate[chain_starts]
    return (
        anchors.take(anchor_indices[emit_mask]),
        records[emit_mask],
        _build_full_spans(records[~emit_mask], window),
    )


def _emit_runs(
    ranges: _RangePartitioner,
    anchors: Anchors,
    records: np.ndarray,
    spans: np.ndarray,
    hop: int,
) -> Iterator[pa.RecordBatch]:
    """Yield `_RUNS_SCHEMA` rows: the spans, then one sorted, front-coded run per destination."""
    span_batch = ranges.spans.deal(spans, hop)
    yield span_batch.append_column("text", pa.nulls(len(span_batch), pa.binary()))

    destinations, order, run_offsets = ranges.spans.extent.sort_out(
        ranges.parts_of(anchors), hop
    )
    anchors = anchors.take(order)
    records = records.take(order)
    lcps = string_runs.adjacent_lcps(anchors.suffixes)
    lcps[run_offsets[:-1]] = 0
    records["lcp"] = lcps

    def encode_runs(
        strings: np.ndarray, prefix_lengths: np.ndarray | int, lengths: np.ndarray
    ) -> list:
        data = string_runs.front_encode(strings, prefix_lengths, lengths)
        byte_offsets = lengths_to_offsets(np.maximum(lengths - prefix_lengths, 0))[
            run_offsets
        ]
        return [data[start:end] for start, end in pairwise(byte_offsets.tolist())]

    suffix_runs = encode_runs(anchors.suffixes, lcps, anchors.after)
    left_context_runs = encode_runs(anchors.preludes, 0, anchors.before)
    # Left contexts are stored reversed. Flip them back so they compress like the preceding text.
    texts = exchange.compress_blocks(
        np.append(a, b[::-1]) for a, b in zip(suffix_runs, left_context_runs)
    )
    blocks = exchange.serialize_records(records, run_offsets)
    yield pa.record_batch({"part": destinations, "block": blocks, "text": texts})


def _merge_received_runs(
    ranges: _RangePartitioner, batches: Iterator[pa.RecordBatch]
) -> tuple[Anchors, np.ndarray, np.ndarray]:
    """Merge a partition's runs and return the sorted anchors, records and forwarded spans."""
    runs, texts, span_batches = [], [], []
    for batch in batches:
        span_batches.append(batch.filter(batch["text"].is_null()))
        runs += exchange.deserialize_blocks(
            batch["block"].filter(batch["text"].is_valid()), _SUFFIX_DTYPE
        )
        texts += exchange.decompress_blocks(batch["text"].drop_null())
    records, run_lengths = exchange.concat_records(runs, _SUFFIX_DTYPE), np.array(
        list(map(len, runs)), int
    )
    suffixes, left_contexts = _decode_runs(records, run_lengths, texts, ranges.window)
    order, lcps = string_runs.merge_runs(suffixes, records["lcp"], run_lengths)
    records = records.take(order)
    records["lcp"] = lcps
    sizes = (records[name].astype(np.int16) for name in ("before", "after"))
    strings = suffixes.take(order, axis=0), left_contexts.take(order, axis=0)
    anchors = Anchors(records["position"], *sizes, records["is_dense"], *strings)
    return anchors, records, ranges.spans.gather(span_batches)


def _decode_runs(
    records: np.ndarray, run_lengths: np.ndarray, texts: list[np.ndarray], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the suffixes and left contexts of consecutive runs. Clears `texts` to free memory."""
    left_context_sizes = np.diff(
        lengths_to_offsets(records["before"])[lengths_to_offsets(run_lengths)]
    )
    suffix_bytes = bytearray()
    left_context_bytes = bytearray()
    for text, size in zip(texts, left_context_sizes):
        suffix_bytes += text[: len(text) - size].tobytes()
        left_context_bytes += text[len(text) - size :][::-1].tobytes()
    texts.clear()
    zero_lcps = np.zeros(len(records), np.uint8)
    return (
        string_runs.front_decode(
            suffix_bytes, records["lcp"], records["after"], window
        ),
        string_runs.front_decode(
            left_context_bytes, zero_lcps, records["before"], window - SEED_BYTES
        ),
    )


def _relay_runs(
    ranges: _RangePartitioner, batches: Iterator[pa.RecordBatch], hop: int
) -> Iterator[pa.RecordBatch]:
    """Merge runs at an intermediate shuffle stage and resolve duplicates across upstream tasks."""
    anchors, records, resolved_spans = _merge_received_runs(ranges, batches)
    _, group_ids = np.unique(anchors.contexts(), return_inverse=True)
    min_doc_ids = np.full(len(records), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, records["doc"])
    emit_mask = records["doc"] == min_doc_ids[group_ids]
    spans = np.concatenate(
        [resolved_spans, _build_full_spans(records[~emit_mask], ranges.window)]
    )
    return _emit_runs(
        ranges, anchors.take(np.flatnonzero(emit_mask)), records[emit_mask], spans, hop
    )


def _search_range(
    ranges: _RangePartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchors, records, resolved_spans = _merge_received_runs(ranges, batches)
    # Only seeds shared by documents with different ids can start a duplicate.
    doc_ids = records["doc"]
    seed_offsets = mask_to_offsets(records["lcp"] < SEED_BYTES)
    is_shared = group_minimum(doc_ids, seed_offsets) != ~group_minimum(
        ~doc_ids, seed_offsets
    )
    spans = _find_duplicate_windows(
        records[is_shared], anchors.preludes[is_shared], ranges.window
    )
    yield ranges.spans.deal(np.concatenate([resolved_spans, spans]))


def _find_duplicate_windows(
    records: np.ndarray, left_contexts: np.ndarray, window: int
) -> np.ndarray:
    """Return the spans to remove, given records in suffix order.

    Windows starting `shift` bytes before their anchors are equal if the left contexts match on that
    many bytes and the suffixes match on the rest, i.e. they share an LCP interval in both orders.
    """
    left_order = np.argsort(string_runs.as_sort_keys(left_contexts))
    left_lcps = string_runs.adjacent_lcps(left_contexts[left_order])
    left_ranks = np.argsort(left_order)
    doc_ids, before, after, lcps = (
        records[name].copy() for name in ("doc", "before", "after", "lcp")
    )
    min_shift = np.full(len(records), window)
    max_shift = np.full(len(records), -1)
    for shift in range(window - SEED_BYTES + 1):
        rows = np.flatnonzero((before >= shift) & (after >= window - shift))
        suffix_group_ids = np.cumsum(lcps < window - shift)[rows]
        group_ids = (
            suffix_group_ids << 32 | np.cumsum(left_lcps < shift)[left_ranks[rows]]
        )
        order = np.argsort(group_ids)
        rows = rows[order]
        duplicates = rows[
            doc_ids[rows]
            > group_minimum(doc_ids[rows], find_run_offsets(group_ids[order]))
        ]
        min_shift[duplicates], max_shift[duplicates] = (
            np.minimum(min_shift[duplicates], shift),
            shift,
        )
    is_duplicate = max_shift >= 0
    return _build_spans(
        records[is_duplicate], min_shift[is_duplicate], max_shift[is_duplicate], window
    )


def _build_spans(
    records: np.ndarray, min_shift: np.ndarray, max_shift: np.ndarray, window: int
) -> np.ndarray:
    """Return merged spans covering each record's windows from `max_shift` to `min_shift`."""
    starts = records["position"] - max_shift
    ends = records["position"] + records["stretch"] + window - min_shift
    keys = {name: records[name] for name in KEY}
    return _merge_spans(
        exchange.build_records(_SPAN_DTYPE, **keys, start=starts, end=ends)
    )


def _build_full_spans(records: np.ndarray, window: int) -> np.ndarray:
    return _build_spans(records, window - records["after"], records["before"], window)


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans and merge overlapping or adjacent ones within each document."""
    spans = spans.take(np.lexsort((spans["start"], spans["variant"], spans["doc"])))
    base_offsets = np.cumsum(run_start_mask(spans["doc"], spans["variant"])) << 32
    running_max_end = np.maximum.accumulate(base_offsets + spans["end"])
    group_offsets = mask_to_offsets(
        base_offsets + spans["start"] > np.append(0, running_max_end)[:-1]
    )
    merged = spans.take(group_offsets[:-1])
    merged["end"] = (running_max_end - base_offsets)[group_offsets[1:] - 1]
    return merged


def _group_spans_by_document(
    channel: exchange.ShuffleChannel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    spans = _merge_spans(channel.gather(batches))
    doc_offsets = find_run_offsets(spans["doc"], spans["variant"])
    keys = {name: spans[name][doc_offsets[:-1]] for name in KEY}
    starts, ends = (
        list_array(spans[name].copy(), doc_offsets) for name in ("start", "end")
    )
    yield pa.record_batch({**keys, "starts": starts, "ends": ends})


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        (starts, span_offsets), (ends, _) = flatten_lists(
            batch["starts"]
        ), flatten_lists(batch["ends"])
        base_offsets = np.repeat(offsets[:-1], np.diff(span_offsets))
        boundaries = np.stack(
            [base_offsets + starts, base_offsets + ends], axis=1
        ).ravel()
        chunk_lengths = np.diff(boundaries, prepend=0, append=len(data))
        kept_bytes = data[
            np.repeat(np.arange(len(chunk_lengths)) % 2 == 0, chunk_lengths)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "starts": list_array(starts, span_offsets),
                "ends": list_array(ends, span_offsets),
                "kept": binary_array(
                    kept_bytes,
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )
