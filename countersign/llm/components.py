"""Distributed connected components.

Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star. Each
step is an aggregation and a join, so a node's adjacency list is never collected in one place.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersign.llm.tasks import map_batches
from countersign.stores.scratch import materialize

EDGE_SCHEMA = "node long, root long"
CONTRACTION_BATCH_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's root (smallest node), given undirected ``EDGE_SCHEMA`` edges."""
    while True:
        edges = materialize(
            map_batches(edges.distinct(), EDGE_SCHEMA, _contract_partition), "links"
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges), "links"))


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union index pairs in place. On entry and exit, ``roots`` maps each index to the smallest index in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _contract_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Contract a partition's edges into stars locally, which avoids most of the distributed iterations."""
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.column_stack([batch["node"], batch["root"]]))
        num_edges += len(batch)
        if num_edges >= CONTRACTION_BATCH_EDGES:
            yield _build_stars(np.concatenate(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _build_stars(np.concatenate(buffer))


def _build_stars(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    union_pairs(roots, *endpoints.reshape(-1, 2).T)
    is_leaf = nodes != nodes[roots]
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_leaf) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    return edges.join(min_roots, "root", "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    joined = edges.join(_get_min_roots(edges), "node")
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _get_min_roots(edges: DataFrame) -> DataFrame:
    # Materialize: Spark only splits a high-degree node's skewed join partition if both sides are plain shuffles.
    return materialize(
        edges.groupBy("node").agg(F.min("root").alias("smallest")), "roots"
    )
