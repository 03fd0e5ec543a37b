"""Cluster items by connected components and pick a representative for each cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.frames import materialize
from ratehouse.operators.components import connected_components

_EDGE_BATCH_SIZE = 1 << 20


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component. Roots get no row.

    ``edges`` has two columns of nodes. Each task first contracts its edges locally, so the
    distributed algorithm only has to merge the components that span tasks.
    """
    contracted = (
        edges.toDF("node", "root")
        .hint("rebalance")
        .mapInArrow(_contract_edges, "node long, root long")
    )
    return connected_components(contracted)


def assign_cluster_representatives(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of ``members`` the minimum ``first`` in its connected component under ``edges``."""
    roots = find_component_roots(edges)
    with_roots = members.join(roots, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"), "first"
    )
    with_roots = materialize(with_roots, "rooted")
    representatives = materialize(
        with_roots.groupBy("root").agg(F.min("first").alias("first")), "firsts"
    )
    return materialize(
        with_roots.drop("first").join(representatives, "root").select("node", "first"),
        "clusters",
    )


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same components, linking each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        return pa.record_batch(list(contract_to_stars(*endpoints)), ["node", "root"])

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGE_BATCH_SIZE:
            yield contract_buffer(buffer)
            buffer = []
    if buffer:
        yield contract_buffer(buffer)
