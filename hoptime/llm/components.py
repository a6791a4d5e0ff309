"""Distributed connected components using randomized graph contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoptime.operators.joins import lookup
from hoptime.sources.folders import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with the minimum id in its `component`.

    Each iteration contracts every node into the neighbor that ranks first in a new pseudo-random
    order, shrinking any graph by a constant factor on average. This needs only aggregations with
    map-side combine and many-to-one joins, so it tolerates very high-degree nodes. Once at most
    `edges_per_task` edges remain, a single task computes their components. Every iteration is
    materialized to shared storage, so executor loss does not recompute earlier iterations.
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while edges.count() > edges_per_task:
        mapping = materialize(_contract_nodes(edges, seed=len(mappings)))
        mappings.append(mapping)
        contracted = relabel(relabel(edges, "a", mapping), "b", mapping).filter(
            F.col("a") != F.col("b")
        )
        canonical = contracted.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(canonical.distinct())

    labels = materialize(
        edges.coalesce(1).mapInArrow(_finish, "node bigint, component bigint")
    )
    if not mappings:
        return labels
    for mapping in reversed(mappings):
        labels = materialize(relabel(mapping, "component", labels))
    min_nodes = labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    return materialize(relabel(labels, "component", min_nodes))


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its `component` from `labels`, keeping unmatched nodes."""
    joined_df = lookup(
        df, labels.select("node", "component").toDF(column, "_label"), [column]
    )
    return joined_df.withColumn(column, F.coalesce("_label", column)).drop("_label")


def find_local_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum reachable node for each node `0 .. num_nodes - 1` of a task-local graph."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return roots


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    a_has_lower_hash = F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b")
    candidate = F.when(a_has_lower_hash, F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), candidate.alias("offer")
    )
    representative = F.min_by("offer", F.xxhash64(F.lit(seed), "offer"))
    return candidates.groupBy("node").agg(representative.alias("component"))


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]:
        nodes, node_indices = np.unique(np.hstack(edges), return_inverse=True)
        roots = find_local_components(len(nodes), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
