"""Distributed connected components for graphs too large for a single machine."""

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import Batches, map_batches
from tablewright.llm.staging import (
    Scratch,
    compute_num_partitions,
    avoid_broadcast_if_large,
    stage,
)
from tablewright.operators.joins import lookup

EDGE_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})
EDGES_PER_TASK = 1 << 19


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the same two columns, with each edge directed from the larger node to the smaller.
    Each iteration applies pointer jumping to halve long paths, then contracts each partition into
    stars, so the edges of a high-degree node never have to fit in one task. A partition holds about
    ``links_per_task`` edges; larger values need fewer iterations.
    """
    contract = functools.partial(_contract_partition, most_links=links_per_task)
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.stage(edges)
        while not _is_star_forest(edges):
            num_edges = edges.count()
            parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "ahead")
            shortcut_edges = (
                lookup(edges, avoid_broadcast_if_large(parents, num_edges), "root")
                .select("node", F.coalesce("ahead", "root").alias("root"))
                .repartition("node")
                .distinct()
                .coalesce(compute_num_partitions(num_edges, links_per_task))
                .sortWithinPartitions("node")
            )
            edges = scratch.stage(map_batches(shortcut_edges, contract, EDGE_SCHEMA))
        return stage(edges)


def contract_to_stars(
    edge_arrays: Iterable[np.ndarray], most_links: int = EDGES_PER_TASK
) -> Batches:
    """Contract edges, given as arrays of shape ``(2, n)``, into stars, preserving connectivity."""
    buffer, num_edges = [], 0
    for edges in edge_arrays:
        buffer.append(edges)
        num_edges += edges.shape[1]
        if num_edges >= most_links:
            yield _build_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _build_star_edges(np.hstack(buffer))


def _contract_partition(batches: Batches, most_links: int) -> Batches:
    def iter_edge_arrays() -> Iterator[np.ndarray]:
        for batch in batches:
            yield np.stack([column.to_numpy() for column in batch.columns])

    return contract_to_stars(iter_edge_arrays(), most_links)


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its local component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch([nodes[is_leaf], nodes[roots[is_leaf]]], schema=EDGE_SCHEMA)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every leaf has exactly one outgoing edge and no root has any."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    role_counts = endpoints.groupBy("node").agg(
        F.expr("count_if(is_leaf) + int(any(NOT is_leaf)) AS roles")
    )
    return role_counts.filter("roles > 1").isEmpty()
