"""Detect benchmark contamination, including fragmented or reordered copies, by string tiling.

A *seed* is a word n-gram of the minimum tile length. Documents and benchmark items are joined on
their seeds, and each candidate pair is tiled greedily. An item has leaked if tiles cover enough of
its words.

The text is read once and never shuffled: a bounded-size Bloom filter keeps only the seeds that may
occur in the benchmark. The benchmark itself is joined, so it can be of any size. If it is too large
to broadcast, hot seeds and items that match many documents are salted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoptime.llm.arrays import split_batches, list_array, concat_ranges
from hoptime.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    with_document_key,
    dedup_by_key,
    anti_join_by_key,
)
from hoptime.llm.tiling import greedy_tiles
from hoptime.llm.words import tokenize_alphanumeric, window_hashes
from hoptime.operators.joins import lookup
from hoptime.sources.folders import materialize
from hoptime.sources.inputs import repartition_if_needed

# Maximum 64-bit slots in the Bloom filter, and offsets of the seed fields that select bits to set.
_MAX_SLOTS = 1 << 22
_BIT_FIELDS = (0, 6, 12)

_TILE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("item_start", "doc_start", "length")]
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Leak detection thresholds. Words are alphanumeric tokens, compared case-insensitively.

    Attributes:
        min_match: Minimum tile length in words. Shorter items never match.
        percent: Minimum percentage of an item's words that tiles from one document must cover.
    """

    min_match: int = 5
    percent: int = 50

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.percent <= 100:
            raise ValueError("need min_match > 0 and 0 < percent <= 100")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `item_id`, `coverage` and `tiles` for each document and item it leaks.

    Tiles hold word offsets into the item and the document. Null or too-short items never match,
    duplicate items count once, and a null `item_id` is preserved.
    """
    keyed_docs = with_document_key(docs)
    return (
        dedup_by_key(keyed_docs, "doc_id")
        .join(_match_benchmark(keyed_docs, benchmark, config), KEY)
        .drop(*KEY)
    )


def flag_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the leaked item count `n_items` for each row.

    `item_id` and `coverage` describe the item with the highest coverage, breaking ties by smallest
    id, and are null and 0 for a clean document. Null or empty text is clean; see `corpus` for the
    other input conventions.
    """
    keyed_docs = with_document_key(docs)
    leak_summary = (
        _match_benchmark(keyed_docs, benchmark, config)
        .groupBy(*KEY)
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", F.struct(-F.col("coverage"), "item_id")).alias(
                "item_id"
            ),
            F.max("coverage").alias("coverage"),
        )
    )
    flagged = lookup(keyed_docs.select(*KEY, "doc_id"), leak_summary, KEY).fillna(
        0, ["n_items", "coverage"]
    )
    contaminated = (F.col("n_items") > 0).alias("contaminated")
    return flagged.select("doc_id", contaminated, "n_items", "item_id", "coverage")


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows of `docs` that do not leak any benchmark item."""
    keyed_docs = with_document_key(docs)
    return anti_join_by_key(
        keyed_docs, _match_benchmark(keyed_docs, benchmark, config)
    ).select("row.*")


def _match_benchmark(
    keyed_docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    items = _prepare_benchmark_items(benchmark, config)
    seeds = items.select("item", "needed", F.posexplode("seeds").alias("start", "seed"))
    filter_seeds = partial(
        _apply_bloom_filter,
        bloom=_build_bloom_filter(seeds.dropna()),
        width=config.min_match,
    )
    docs = repartition_if_needed(dedup_by_key(keyed_docs, "text")).withColumn(
        "text", F.make_valid_utf8("text")
    )
    hits = materialize(
        docs.mapInArrow(filter_seeds, f"{KEY_SCHEMA}, seed bigint, place int")
    )

    selective_seeds = materialize(_prune_frequent_seeds(seeds, hits, config))
    pairs = (
        lookup(hits, selective_seeds, ["seed"], "inner", spread_by=KEY)
        .select(*KEY, "item")
        .distinct()
    )
    docs_per_item = pairs.groupBy("item").count()
    join_by_item = partial(
        lookup, keys=["item"], how="inner", spread_by=KEY, sizes=docs_per_item
    )
    distinct_seeds = (
        seeds.dropna().groupBy("item", "seed").agg(F.min("start").alias("start"))
    )
    shared_seeds = join_by_item(pairs, distinct_seeds).join(hits, [*KEY, "seed"])
    positions = F.collect_list(F.array("place", "start"))
    matches = shared_seeds.groupBy(*KEY, "item").agg(positions.alias("hits"))
    candidates = join_by_item(matches, items.drop("seeds"))
    schema = f"""
        {KEY_SCHEMA}, item_id bigint, coverage double,
        tiles array<struct<item_start: int, doc_start: int, length: int>>
    """
    eligible_pairs = candidates.filter(
        F.size("hits") * config.min_match >= F.col("needed")
    )
    return eligible_pairs.mapInArrow(
        partial(_tile_pairs, width=config.min_match), schema
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return each `item` with its hashed `words`, `seeds` and the word count `needed` to leak."""

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_alphanumeric(batch["text"])
            hashes = words.hashes()
            lengths = np.diff(words.offsets)
            seeds = window_hashes(
                np.pad(hashes, (0, config.min_match - 1)), config.min_match
            )
            out_of_bounds = concat_ranges(config.min_match - lengths, lengths) > 0
            seeds = pa.array(seeds.view(np.int64), mask=out_of_bounds)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "words": list_array(hashes.view(np.int64), words.offsets),
                    "seeds": list_array(seeds, words.offsets),
                }
            )

    valid_items = benchmark.filter(F.isnotnull("text")).select(
        F.col("item_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    schema = "item_id bigint, words array<bigint>, seeds array<bigint>"
    items = valid_items.distinct().mapInArrow(hash_items, schema)
    min_covered_words = F.expr(f"(size(words) * {config.percent}L + 99) div 100")
    indexed_items = items.withColumns(
        {"item": F.monotonically_increasing_id(), "needed": min_covered_words}
    )
    return materialize(indexed_items)


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter over `seeds`. Saturation only increases the false positive rate."""
    bloom = np.zeros(min(seeds.count() + 1, _MAX_SLOTS), np.int64)
    slot = F.shiftrightunsigned("seed", 32) % len(bloom)
    mask_expr = " | ".join(
        f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in _BIT_FIELDS
    )
    slot_masks = seeds.groupBy(slot).agg(F.bit_or(F.expr(mask_expr))).toArrow()
    bloom[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    return bloom.view(np.uint64)


def _apply_bloom_filter(
    batches: Iterator[pa.RecordBatch], bloom: np.ndarray, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = tokenize_alphanumeric(batch["text"])
        seeds = window_hashes(words.hashes(), width)
        slots = bloom[(seeds >> 32) % len(bloom)]
        bit_checks = [slots >> (seeds >> shift & 63) & 1 for shift in _BIT_FIELDS]
        starts = np.flatnonzero(np.logical_and.reduce(bit_checks))
        row_indices = np.searchsorted(words.offsets, starts, "right") - 1
        in_bounds = starts + width <= words.offsets[row_indices + 1]
        starts, row_indices = starts[in_bounds], row_indices[in_bounds]
        positions = (starts - words.offsets[row_indices]).astype(np.int32)
        keys = {name: batch[name].take(row_indices) for name in KEY}
        yield pa.record_batch(
            {**keys, "seed": seeds[starts].view(np.int64), "place": positions}
        )


def _prune_frequent_seeds(
    seeds: DataFrame, hits: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Drop each item's most frequent seeds without missing any leaks (prefix filtering).

    A phrase common to many items and documents would pair them all. As long as the dropped seeds
    cover fewer words than the threshold, every leak still contains one of the remaining seeds.
    """
    seed_counts = lookup(seeds, hits.groupBy("seed").count(), ["seed"])
    item_window = Window.partitionBy("item")
    covering_window = item_window.orderBy("start").rowsBetween(1 - config.min_match, 0)
    frequency = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "start")
    rank = F.row_number().over(item_window.orderBy(F.desc("covered_by")))
    return (
        seed_counts.withColumn("covered_by", F.max(frequency).over(covering_window))
        .withColumn("decides", F.when(rank == F.col("needed"), F.col("covered_by")))
        .withColumn("limit", F.max("decides").over(item_window))
        .filter(F.isnotnull("count") & (frequency <= F.col("limit")))
        .select("item", "seed")
        .distinct()
    )


def _tile_pairs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Tile each candidate pair, reconstructing the relevant document words from shared seeds."""
    for batch in split_batches(batches, "hits", 1 << 17):
        tilings = []
        for words, hits in zip(batch["words"].to_pylist(), batch["hits"].to_pylist()):
            doc_words = {
                pos + i: words[start + i]
                for pos, start in sorted(hits)
                for i in range(width)
            }
            tilings.append(greedy_tiles(dict(enumerate(words)), doc_words, width))
        num_covered = np.array(
            [sum(length for _, _, length in tiles) for tiles in tilings]
        )
        coverage = pa.array(num_covered / batch["words"].value_lengths().to_numpy())
        result = batch.select([*KEY, "item_id"]).append_column("coverage", coverage)
        result = result.append_column("tiles", pa.array(tilings, pa.list_(_TILE_TYPE)))
        yield result.filter(num_covered >= batch["needed"].to_numpy())
