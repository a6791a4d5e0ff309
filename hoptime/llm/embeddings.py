"""Find near-duplicate vectors with product quantization, verified by exact cosine similarity.

Identical vectors are deduplicated and counted. Each distinct vector is assigned to the inverted
list of its nearest centroid, encoded by its residual, and probes its few nearest lists. A list's
members and queries are split into tiles of bounded size, so a skewed list is spread over many
tasks. Instead of pairs, a tile emits one row per vector with its link count and one spanning edge.

The vectors closest to a centroid, its *core*, are guaranteed to match each other. They are counted
without being compared, so a dense cluster of near-duplicates costs no more than the same number of
unrelated vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptime.llm.arrays import (
    binary_array,
    split_batches,
    flatten_bytes,
    flatten_lists,
    list_array,
)
from hoptime.llm.components import connected_components, find_local_components, relabel
from hoptime.llm.corpus import draw, balanced_chunk_size, uniform
from hoptime.llm.quantizer import (
    SUBSPACE_DIM,
    Quantizer,
    fit_quantizer,
    normalize_vectors,
)
from hoptime.operators.joins import lookup
from hoptime.sources.folders import materialize
from hoptime.sources.inputs import repartition_if_needed

_LIST_KEY = ["label", "width", "list"]
_LINKS_SCHEMA = "node bigint, root bigint, links bigint"

_SAMPLE_PER_LIST = 32
_MIN_SAMPLE_SIZE = 8192

# Allows for rounding error in the single-precision distance lookup tables.
_TOLERANCE = 5e-3


@dataclass(frozen=True)
class VectorSearchConfig:
    """Similarity threshold and tuning parameters for near-duplicate search.

    Attributes:
        cosine: Minimum cosine similarity for two vectors to be linked.
        recall: Target recall that sets the number of lists to probe. Measured on the links in the
            sample and on synthetic pairs exactly at the threshold.
        sample_size: Maximum number of vectors used to fit the index. Allows one list per 32.
        chunk_size: Approximate maximum number of vectors per tile side. Does not affect results.
    """

    cosine: float = 0.93
    recall: float = 0.99
    sample_size: int = 200_000
    chunk_size: int = 1500

    def __post_init__(self) -> None:
        if not (0 < self.cosine <= 1 and 0 < self.recall <= 1):
            raise ValueError("need cosine and recall in (0, 1]")


def find_near_duplicate_vectors(
    vectors: DataFrame, config: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    The input needs `vec_id`, `embedding` and `label` columns. Only vectors with the same dimension
    and the same non-null label are compared. Vectors that are null, empty or zero, or contain null
    or non-finite values, have no links. Duplicate rows count as separate vectors linked to each
    other. `component_id` is the smallest id in the connected component, or null if all its ids are
    null, and `kept` marks the rows with that id. Extra columns are ignored, and empty input
    produces empty output.
    """
    is_valid = (
        F.isnotnull("label")
        & F.forall("embedding", lambda value: F.abs(value) < math.inf)
        & F.exists("embedding", lambda value: value != 0)
    )
    hashes = (F.xxhash64(F.lit(seed), "label", "embedding") for seed in range(2))
    fingerprint = F.when(is_valid, F.struct(*hashes)).alias("fingerprint")
    fingerprinted = vectors.select(
        F.col("vec_id").cast("bigint"), "label", "embedding", fingerprint
    )
    distinct_vectors = materialize(
        fingerprinted.filter(F.isnotnull("fingerprint"))
        .groupBy("fingerprint", "label")
        .agg(
            F.first("embedding").alias("embedding"),
            F.min("vec_id").alias("least_id"),
            F.count("*").alias("copies"),
        )
        .withColumns(
            {"node": F.monotonically_increasing_id(), "width": F.size("embedding")}
        )
    )

    links = materialize(_find_links(distinct_vectors, config))
    edges = (
        links.filter(F.col("node") != F.col("root"))
        .select("node", "root")
        .toDF("a", "b")
    )
    components = distinct_vectors.selectExpr(
        "fingerprint", "least_id", "copies", "node", "node AS component"
    )
    components = relabel(components, "component", connected_components(edges))
    component_ids = components.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    results = lookup(
        lookup(components, component_ids, ["component"]), link_counts, ["node"]
    )

    component_id = F.coalesce("component_id", "vec_id")
    return lookup(
        fingerprinted.select("vec_id", "fingerprint"), results, ["fingerprint"]
    ).select(
        "vec_id",
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _find_links(distinct_vectors: DataFrame, config: VectorSearchConfig) -> DataFrame:
    largest_group = (
        distinct_vectors.groupBy("label", "width")
        .count()
        .orderBy(F.desc("count"), "width")
        .first()
    )
    if largest_group is None:
        return distinct_vectors.select(
            "node", F.col("node").alias("root"), F.col("copies").alias("links")
        )
    num_lists = max(
        min(math.isqrt(largest_group["count"]), config.sample_size // _SAMPLE_PER_LIST),
        1,
    )
    sample_size = min(
        max(num_lists * _SAMPLE_PER_LIST, _MIN_SAMPLE_SIZE), config.sample_size
    )
    num_vectors = distinct_vectors.count()
    sample_key = (
        uniform("fingerprint") * num_vectors / (2 * sample_size + _SAMPLE_PER_LIST)
    )
    sample = draw(distinct_vectors, sample_key, sample_size, "embedding").toArrow()
    points = normalize_vectors(
        sample["embedding"],
        SUBSPACE_DIM * math.ceil(largest_group["width"] / SUBSPACE_DIM),
    )
    quantizer = fit_quantizer(points, num_lists, config.cosine, config.recall)

    vectors = distinct_vectors.drop("fingerprint", "least_id")
    indexed = materialize(_index_vectors(vectors, quantizer, config.cosine))
    chunk_size = balanced_chunk_size(
        distinct_vectors.sparkSession, num_vectors * quantizer.probes, config.chunk_size
    )
    tiles = _tile_seats(indexed, chunk_size).groupBy(
        *_LIST_KEY, "member_chunk", "query_chunk"
    )
    tile_links = tiles.applyInArrow(
        lambda tile: _search_tile(tile, quantizer, config.cosine), _LINKS_SCHEMA
    )
    return tile_links.unionByName(_find_core_links(indexed))


def _find_core_links(indexed: DataFrame) -> DataFrame:
    """Return the links within each list's core, using the same schema as `_search_tile`."""
    assigned_list = F.col("probes")[0].alias("list")
    members = indexed.filter("in_core").select(
        "node", "copies", "label", "width", assigned_list
    )
    cores = members.groupBy(*_LIST_KEY).agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    link_count = (F.col("size") - F.col("copies")).alias("links")
    return lookup(members, cores, _LIST_KEY, "inner", spread_by=["node"]).select(
        "node", "root", link_count
    )


def _index_vectors(
    vectors: DataFrame, quantizer: Quantizer, min_cosine: float
) -> DataFrame:
    """Quantize each vector, adding the `probes`, `codes`, `error` and `in_core` columns."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "embedding", 1 << 18):
            points = normalize_vectors(batch["embedding"], quantizer.centroids.shape[1])
            probes = quantizer.nearest_lists(points).astype(np.int32)
            codes, errors = quantizer.encode(points, probes[:, 0])
            row_offsets = np.arange(len(batch) + 1)
            yield (
                batch.append_column(
                    "probes", list_array(probes.ravel(), probes.shape[1] * row_offsets)
                )
                .append_column(
                    "codes", binary_array(codes.ravel(), codes.shape[1] * row_offsets)
                )
                .append_column("error", pa.array(errors))
                .append_column(
                    "in_core",
                    pa.array(quantizer.in_core(points, probes[:, 0], min_cosine)),
                )
            )

    index_schema = "probes array<int>, codes binary, error double, in_core boolean"
    return repartition_if_needed(vectors).mapInArrow(
        encode, f"{vectors.schema.toDDL()}, {index_schema}"
    )


def _tile_seats(indexed: DataFrame, chunk_size: int) -> DataFrame:
    """Assign each vector to tiles as a member of its own list and a query of each list it probes.

    Core vectors do not query their own list, since queries from its non-core members find them.
    """
    exploded_lists = F.posexplode(F.array_prepend("probes", F.col("probes")[0])).alias(
        "turn", "list"
    )
    entries = indexed.select("node", "label", "width", "in_core", exploded_lists)
    entries = entries.filter(~F.col("in_core") | (F.col("turn") != 1))
    entries = entries.withColumn("is_member", F.col("turn") == 0)
    is_member = F.col("is_member")
    chunk_counts = entries.groupBy(*_LIST_KEY).agg(
        F.ceil(F.count_if(is_member) / chunk_size).alias("member_chunks"),
        F.ceil(F.count_if(~is_member) / chunk_size).alias("query_chunks"),
    )
    active_lists = chunk_counts.filter("member_chunks > 0 AND query_chunks > 0")
    assignments = lookup(entries, active_lists, _LIST_KEY, "inner", spread_by=["node"])
    for side, is_own_side in (("member", is_member), ("query", ~is_member)):
        num_chunks = F.col(f"{side}_chunks")
        own_chunk = F.array(F.pmod(F.xxhash64("node"), num_chunks))
        all_chunks = F.sequence(F.lit(0), num_chunks - 1)
        assignments = assignments.withColumn(
            f"{side}_chunk",
            F.explode(F.when(is_own_side, own_chunk).otherwise(all_chunks)),
        )
    assignment = F.struct("list", "is_member", "member_chunk", "query_chunk")
    assignments_by_node = assignments.groupBy("node").agg(
        F.collect_list(assignment).alias("seats")
    )
    return indexed.join(assignments_by_node, "node").select(
        *indexed.columns, F.inline("seats")
    )


def _search_tile(tile: pa.Table, quantizer: Quantizer, min_cosine: float) -> pa.Table:
    """Find the links between a tile's members and its queries.

    Approximate distances are accurate to within the quantization error, so the table lookup only
    prunes pairs that would also fail the exact cosine check.
    """
    nodes, copies, errors = (
        tile[name].to_numpy() for name in ("node", "copies", "error")
    )
    probes = flatten_lists(tile["probes"])[0].reshape(len(tile), -1)
    codes = flatten_bytes(tile["codes"].combine_chunks())[0].reshape(len(tile), -1)
    members = np.flatnonzero(tile["is_member"])
    queries = np.flatnonzero(pc.invert(tile["is_member"]))
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))

    if len(members) and len(queries):
        points = normalize_vectors(
            tile["embedding"].take(queries), quantizer.centroids.shape[1]
        )
        distances = quantizer.distances(
            points.astype("f4"), tile["list"][0].as_py(), codes[members]
        )
        is_candidate = (
            distances
            <= math.sqrt(2 - 2 * min_cosine) + errors[members, None] + _TOLERANCE
        )
        # Count a pair found in both directions only once, when the query has the smaller node id.
        probed = np.zeros((len(members), len(quantizer.centroids)), bool)
        np.put_along_axis(probed, probes[members], True, axis=1)
        probed[np.arange(len(members)), probes[members, 0]] = ~tile[
            "in_core"
        ].to_numpy()[members]
        is_candidate &= (nodes[queries] < nodes[members, None]) | ~probed[
            :, probes[queries, 0]
        ]

        member_mask = is_candidate.any(axis=1)
        query_mask = is_candidate.any(axis=0)
        members = members[member_mask]
        queries = queries[query_mask]
        vectors = normalize_vectors(tile["embedding"], tile["width"][0].as_py())
        is_linked = is_candidate[member_mask][:, query_mask] & (
            vectors[members] @ vectors[queries].T >= min_cosine
        )
        link_counts[members], link_counts[queries] = (
            is_linked @ copies[queries],
            copies[members] @ is_linked,
        )
        edges = np.nonzero(is_linked)
        roots = find_local_components(len(tile), members[edges[0]], queries[edges[1]])
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )
