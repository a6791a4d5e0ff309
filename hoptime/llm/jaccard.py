"""Exact Jaccard similarity self-join on word shingles, using a size-aware heavy-light join.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). If two
sets match, their two rarest common tokens fall within a short prefix of each. A *light* (small) set
enumerates the token pairs in its prefix, which are selective even for frequent tokens. A *heavy*
(large) set has too many pairs, so it scans the posting lists of its prefix tokens instead. The size
boundary between the two is chosen to minimise the estimated cost.

Document pairs are never emitted. Sets in a posting list are grouped into a *cell* keyed by the
list's minimum node id, so near-duplicates, which share most of their lists, land in only a few
cells. Each cell computes exact overlaps in bounded-size tiles, and each tile emits one spanning
edge per set.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoptime.llm.arrays import flatten_lists, parent_indices
from hoptime.llm.components import connected_components, find_local_components, relabel
from hoptime.llm.corpus import (
    KEY,
    balanced_chunk_size,
    with_document_key,
    dedup_by_key,
    anti_join_by_key,
)
from hoptime.llm.shingle_sets import HASH_BITS, LEVELS_PER_DOUBLING, find_shared_tokens
from hoptime.operators.joins import lookup
from hoptime.sources.folders import materialize
from hoptime.sources.inputs import repartition_if_needed

# A set's weight is its token count divided by this value, rounded up.
_TOKENS_PER_UNIT = 1024

# Approximate number of posting list entries a tile can scan for the cost of shuffling one row.
_ENTRIES_PER_ROW = 50

# Above this set size, the prefix token pairs would be too large for a single row.
_LARGEST_BOUNDARY = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Match threshold and tuning options for the similarity join.

    Attributes:
        percent: Jaccard threshold. Two documents match if 100 * intersection >= percent * union.
        width: Words per shingle. Words are split on ASCII whitespace, and A-Z is lowercased.
        boundary: Minimum size of a heavy set, or None to choose by cost. Does not affect results.
        chunk_units: Approximate maximum number of unit-weight sets on one side of a tile. Does not
            affect results.
    """

    percent: int = 75
    width: int = 5
    boundary: int | None = None
    chunk_units: int = 512

    def __post_init__(self) -> None:
        if not 50 < self.percent <= 100 or self.width < 1:
            raise ValueError("need 50 < percent <= 100 and width > 0")


def find_similar_documents(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Cluster similar documents, returning `doc_id`, `n_shingles` and `component_id` for each row.

    `component_id` is the minimum id in the document's connected component, or null if all its ids
    are null. A text shorter than the shingle width forms a single shingle. A text that is null or
    has no words never matches. See `corpus` for other edge cases.

    Args:
        count_links: Also return `n_links`, the number of other documents that match directly. This
            requires comparing all pairs in a near-duplicate cluster, whereas computing only the
            components skips pairs that are already connected.
    """
    keyed_docs = with_document_key(docs)
    components = _assign_components(keyed_docs, config, count_links)
    return lookup(keyed_docs.select(*KEY, "doc_id"), components, KEY).select(
        "doc_id",
        "n_shingles",
        F.when(F.col("first.doc") < F.col("doc"), F.col("first.doc"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        *["n_links"] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the minimum id in each connected component.

    Texts without words never match and are kept. Duplicate rows are kept at most once.
    """
    keyed_docs = with_document_key(docs)
    duplicates = _assign_components(keyed_docs, config, False).filter(
        F.col("first") < F.struct(*KEY)
    )
    return anti_join_by_key(dedup_by_key(keyed_docs, "row"), duplicates).select("row.*")


def _assign_components(
    keyed_docs: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each document's `n_shingles` and its component's `first` key (null for non-candidates)."""
    documents = repartition_if_needed(dedup_by_key(keyed_docs, "text"))
    documents = materialize(find_shared_tokens(documents, config.width, config.percent))
    keys = documents.select(*KEY, "n_shingles", "fingerprint")
    candidates = keys.filter(F.isnotnull("fingerprint"))
    fingerprint_groups = materialize(
        candidates.groupBy("fingerprint")
        .agg(F.min(F.struct(*KEY)).alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    # Tables joined to the token arrays scale with them, so use a shuffle hash join, not a broadcast.
    sets = documents.join(
        fingerprint_groups.select("first.*", "node", "copies").hint("shuffle_hash"), KEY
    )
    commonness = _commonness(config).alias("commonness")
    sets = materialize(
        sets.select("node", "copies", "n_shingles", "tokens", commonness)
    )

    links = _find_verified_links(sets, _assign_cells(sets, config), config, count_links)
    edges = (
        links.filter(F.col("node") != F.col("root"))
        .select("node", "root")
        .toDF("a", "b")
    )
    labelled = fingerprint_groups.withColumn("component", F.col("node"))
    labelled = relabel(labelled, "component", connected_components(edges))
    first_keys = labelled.groupBy("component").agg(F.min("first").alias("first"))
    results = lookup(labelled.drop("first"), first_keys, ["component"])
    if count_links:
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        n_links = F.col("copies") - 1 + F.zeroifnull("links")
        results = lookup(results, link_counts, ["node"]).withColumn("n_links", n_links)
    candidate_results = lookup(candidates, results, ["fingerprint"], spread_by=KEY)
    singletons = keys.filter(F.isnull("fingerprint"))
    return candidate_results.unionByName(singletons, allowMissingColumns=True).fillna(0)


def _prefix_tokens(config: SimilarityConfig, n_common: int) -> Column:
    """Return the rarest-first prefix that contains the first `n_common` tokens shared with any match."""
    min_overlap = F.expr(f"(n_shingles * {config.percent} + 99) div 100")
    return F.slice("tokens", 1, (F.size("tokens") - min_overlap + n_common).cast("int"))


def _commonness(config: SimilarityConfig) -> Column:
    """Score how frequent a set's rarest shingles are. An original outscores its edited copies."""
    level_sum = F.aggregate(
        _prefix_tokens(config, 0),
        F.lit(0.0),
        lambda acc, token: acc + F.shiftright(token, HASH_BITS),
    )
    return level_sum / F.col("n_shingles")


def choose_size_boundary(sets: DataFrame, config: SimilarityConfig) -> int:
    """Return the heavy-light boundary that minimises the cost of pair enumeration plus list scans."""

    def add_scan_cost(acc: Column, token: Column) -> Column:
        doc_frequency = F.pow(2, F.shiftright(token, HASH_BITS) / LEVELS_PER_DOUBLING)
        # A set in a long posting list is rarely compared outside its own chunk.
        n_entries = F.least(doc_frequency / F.col("copies"), F.lit(config.chunk_units))
        return acc + 1 + n_entries / _ENTRIES_PER_ROW

    prefix_length = F.size(_prefix_tokens(config, 2))
    light_cost = prefix_length * (prefix_length - 1) / 2
    heavy_cost = F.aggregate(_prefix_tokens(config, 1), F.lit(0.0), add_scan_cost)
    by_size = sets.filter(F.col("n_shingles") < _LARGEST_BOUNDARY).groupBy("n_shingles")
    cost_deltas = np.zeros(_LARGEST_BOUNDARY)
    for size, delta in by_size.agg(F.sum(light_cost - heavy_cost)).collect():
        cost_deltas[size] = delta
    return int(np.cumsum(cost_deltas).argmin()) + 1


def _build_postings(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build the inverted index: one row per set and posting `list`, keyed by token or token pair.

    `searches` flags whether the set searches that list for matches. `reach` is an upper bound on
    its overlap with any set that shares no rarer token.
    """
    boundary = config.boundary or choose_size_boundary(sets, config)
    is_heavy = F.col("n_shingles") >= boundary
    # Light sets large enough to match a heavy set must also appear in the lists heavy sets scan.
    is_token_indexed = 100 * F.col("n_shingles") >= config.percent * boundary

    def make_posting(list_key: Column, searches: Column, n_skipped: Column) -> Column:
        max_overlap = F.size("tokens") - n_skipped
        return F.struct(
            list_key.alias("list"),
            searches.alias("searches"),
            max_overlap.alias("reach"),
        )

    def make_pair_postings(token: Column, index: Column) -> Column:
        rarer = F.slice("tokens", 1, index)
        return F.transform(
            rarer, lambda x: make_posting(F.xxhash64(x, token), F.lit(True), index - 1)
        )

    pairs = F.flatten(F.transform(_prefix_tokens(config, 2), make_pair_postings))
    singles = F.transform(
        _prefix_tokens(config, 1), lambda token, i: make_posting(token, is_heavy, i)
    )
    postings = F.concat(
        F.when(~is_heavy, pairs).otherwise(F.array()),
        F.when(is_token_indexed, singles).otherwise(F.array()),
    )
    return sets.select("node", "n_shingles", F.inline(postings))


def _assign_cells(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (`cell`, `node`, `weight`) assignments such that every matching pair shares a cell.

    A posting is pruned if its overlap bound is too low even for the smallest set in the list. In a
    near-duplicate cluster, this filters out members that differ too much to match.
    """
    postings = materialize(_build_postings(sets, config))
    percent = config.percent
    list_stats = postings.groupBy("list").agg(
        F.min("node").alias("cell"),
        F.min("n_shingles").alias("smallest"),
        (F.bool_or("searches") & (F.count("*") > 1)).alias("joins"),
    )
    size_sum = F.col("n_shingles") + F.col("smallest")
    assignments = lookup(
        postings, list_stats.filter("joins"), ["list"], "inner", spread_by=["node"]
    )
    candidates = assignments.filter(
        F.col("reach").cast("bigint") * (100 + percent) >= percent * size_sum
    )
    weight = F.ceil(F.col("n_shingles") / _TOKENS_PER_UNIT).alias("weight")
    return materialize(candidates.select("cell", "node", weight).distinct())


def _find_verified_links(
    sets: DataFrame, cells: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return (`node`, `root`, `links`) rows whose edges span the connected components.

    Oversized cells first get a linear-time probe pass, which connects most of a near-duplicate
    cluster. Members of the cell's largest component are then flagged as `settled` and only need to
    be compared with the remaining members, not with each other.
    """
    chunk_size = balanced_chunk_size(
        cells.sparkSession, cells.count(), config.chunk_units
    )

    def verify_tiles(sets: DataFrame, assignments: DataFrame) -> DataFrame:
        columns = "cell", "tile", "side"
        tiles_by_node = assignments.groupBy("node").agg(
            F.collect_set(F.struct(*columns)).alias("seats")
        )
        earlier_cells = F.filter(
            "seats.cell", lambda cell: (cell < F.col("cell")) & F.lit(count_links)
        )
        assigned_sets = sets.join(tiles_by_node.hint("shuffle_hash"), "node").select(
            "*", F.inline("seats")
        )
        tiles = assigned_sets.withColumn(
            "earlier", F.array_distinct(earlier_cells)
        ).drop("seats")
        return materialize(
            tiles.groupBy("cell", "tile").applyInArrow(
                lambda tile: _verify_tile(tile, config.percent),
                "node bigint, root bigint, links bigint",
            )
        )

    def count_chunks(members: Column) -> Column:
        return F.ceil(F.sum(F.when(members, F.col("weight")).otherwise(0)) / chunk_size)

    large_cells = (
        cells.groupBy("cell")
        .agg(count_chunks(F.lit(True)).alias("chunks"))
        .filter("chunks > 2")
    )
    probe_links, members = None, cells.withColumn("settled", F.lit(False))
    if not count_links and not large_cells.isEmpty():
        probe_members = lookup(cells, large_cells, ["cell"], "inner")
        probe_sets = sets.join(
            materialize(probe_members.select("node").distinct()), "node", "left_semi"
        )
        probe_links = verify_tiles(
            probe_sets, _assign_probe_chunks(probe_members, sets)
        )
        members = _flag_largest_component(cells, large_cells, probe_links)

    chunk_counts = members.groupBy("cell").agg(
        count_chunks(~F.col("settled")).alias("open"),
        count_chunks(F.col("settled")).alias("closed"),
    )
    links = verify_tiles(
        sets, _tile_seats(lookup(members, chunk_counts, ["cell"]).filter("open > 0"))
    )
    return links if probe_links is None else links.unionByName(probe_links)


def _assign_probe_chunks(probe_members: DataFrame, sets: DataFrame) -> DataFrame:
    """Assign each member of an oversized cell to two of its `chunks`, and the cell's *hub* to all.

    Edited copies may each match their original without matching one another. The hub is the member
    most likely to be that original.
    """
    chunk_ids = (
        F.pmod(F.xxhash64("cell", "node", F.lit(salt)), "chunks") for salt in range(2)
    )
    members = probe_members.select(
        "cell", "node", F.explode(F.array(*chunk_ids)).alias("tile")
    )
    scored = probe_members.join(
        sets.select("node", "commonness").hint("shuffle_hash"), "node"
    )
    hub = F.max_by("node", F.struct("commonness", "node")).alias("node")
    all_chunks = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("tile")
    hubs = scored.groupBy("cell", "chunks").agg(hub).select("cell", "node", all_chunks)
    return members.unionByName(hubs).withColumn("side", F.lit(0))


def _flag_largest_component(
    cells: DataFrame, large_cells: DataFrame, probe_links: DataFrame
) -> DataFrame:
    """Flag members of the largest component found so far in each oversized cell as `settled`."""
    labels = connected_components(probe_links.select("node", "root").toDF("a", "b"))
    labelled = relabel(
        cells.withColumn("component", F.col("node")), "component", labels
    )
    probe_members = lookup(labelled, large_cells, ["cell"], "left_semi")
    sizes = probe_members.groupBy("cell", "component").agg(
        F.sum("weight").alias("size")
    )
    largest = sizes.groupBy("cell").agg(
        F.max(F.struct("size", "component")).alias("largest")
    )
    is_in_largest = F.col("component").eqNullSafe(F.col("largest.component"))
    joined = lookup(labelled, largest, ["cell"])
    return materialize(
        joined.select("cell", "node", "weight", is_in_largest.alias("settled"))
    )


def _tile_seats(members: DataFrame) -> DataFrame:
    """Assign each member to every tile (chunk pair) involving its chunk, unless both are `settled`."""
    node_hash = F.xxhash64("cell", "node")
    settled = F.col("settled")
    chunk = F.when(settled, F.col("open") + F.pmod(node_hash, "closed")).otherwise(
        F.pmod(node_hash, "open")
    )
    n_other_chunks = F.col("open") + F.when(settled, 0).otherwise(F.col("closed"))
    other_chunks = F.sequence(F.lit(0), n_other_chunks - 1)
    chunk_pairs = members.select(
        "cell", "node", chunk.alias("own"), F.explode(other_chunks).alias("other")
    )
    return chunk_pairs.select(
        "cell",
        "node",
        (F.shiftleft(F.least("own", "other"), 32) + F.greatest("own", "other")).alias(
            "tile"
        ),
        F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
    )


def _verify_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Find matches between a tile's two sides, or within the tile if all rows have side 0.

    Pairs that also share an `earlier` cell are skipped to avoid double counting.
    """
    nodes, copies, sizes, sides = (
        tile[name].to_numpy() for name in ("node", "copies", "n_shingles", "side")
    )
    overlap = _intersection_sizes(tile["tokens"])
    adjacency = 100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
    adjacency &= (sides[:, None] == -sides) & (
        _intersection_sizes(tile["earlier"]) == 0
    )
    np.fill_diagonal(adjacency, False)
    roots = find_local_components(len(nodes), *np.nonzero(np.triu(adjacency)))
    n_links = adjacency @ copies
    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "links": n_links[has_links],
        }
    )


def _intersection_sizes(
    sets: pa.ChunkedArray, lists_per_block: int = 4096
) -> np.ndarray:
    """Compute pairwise intersection sizes, accumulated over blocks of posting lists."""
    values, offsets = flatten_lists(sets)
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    rows = parent_indices(np.diff(offsets))[is_shared[inverse]]
    list_ids = (np.cumsum(is_shared) - 1)[inverse[is_shared[inverse]]]
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_lists := is_shared.sum(), lists_per_block):
        in_block = (list_ids >= start) & (list_ids < start + lists_per_block)
        block = np.zeros((len(sets), min(lists_per_block, n_lists - start)), np.float32)
        block[rows[in_block], list_ids[in_block] - start] = 1
        overlaps += (block @ block.T).astype(np.int64)
    return overlaps
