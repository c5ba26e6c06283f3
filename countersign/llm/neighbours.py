"""Approximate nearest neighbour search by Euclidean distance, over a sharded graph index.

Rows are hash-partitioned by id into shards of bounded size, so duplicates and clusters spread evenly. Each task
builds one shard's Vamana graph. Blocks of queries then beam-search every shard, and Spark merges the top k.

A vector is ignored, both as a query and as a candidate, if it or its id is null, if it is empty or all zeros,
or if a component is null or not finite. Vectors of different dimensions are never compared.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from countersign.llm.arrays import sizes_to_offsets, concat_ranges
from countersign.llm.neighbour_graph import BATCH_SIZE, Graph, GraphSettings
from countersign.llm.tasks import ddl_to_arrow_schema, column, ship_package, to_batch
from countersign.stores.scratch import materialize

QUERIES_PER_BLOCK = 8192

_NODE_SCHEMA = "size int, shard int, node int, vector array<double>, ids array<long>, edges array<int>"
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class GraphIndex:
    """A materialised index with one row per node: a vector unique within its shard, its row ids and its edges."""

    nodes: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> GraphIndex:
    """Index all valid vectors in shards of about ``shard_rows`` rows. Duplicate rows are indexed once."""
    ship_package(vectors.sparkSession)
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    arrow_schema = ddl_to_arrow_schema(_NODE_SCHEMA)

    def build_group(table: pa.Table) -> pa.Table:
        return pa.table(to_batch(_build_shard(table, settings), arrow_schema))

    df = _filter_valid_vectors(vectors, id_col, vector_col).withColumn(
        "shard", F.expr(f"pmod(hash(id), {shards})")
    )
    nodes = (
        df.repartitionById(shards, "shard")
        .groupBy("shard", "size")
        .applyInArrow(build_group, _NODE_SCHEMA)
    )
    return GraphIndex(materialize(nodes, "graph-index"), shards)


def search(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 128,
    exclude_self: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query, as (query_id, rank, vec_id, score).

    The score is the exact distance in double precision, with ties broken by the smaller id. With
    ``exclude_self``, rows with the query's id are skipped. Queries that share an id are treated as one query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(queries.sparkSession)
    queries = _filter_valid_vectors(queries, id_col, vector_col).distinct()
    schema = ddl_to_arrow_schema(_RESULT_SCHEMA)
    blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))

    def search_group(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(query_block):
            return schema.empty_table()
        return pa.table(
            to_batch(
                _search_shard(
                    nodes, query_block, k, max(beam_width, k + 1), exclude_self
                ),
                schema,
            )
        )

    def group_by_cell(
        df: DataFrame, replica_col: str, num_replicas: int
    ) -> GroupedData:
        df = df.withColumn(
            replica_col, F.expr(f"explode(sequence(0, {num_replicas - 1}))")
        )
        df = df.withColumn("cell", F.expr(f"block * {index.shards} + shard"))
        return df.repartitionById(blocks * index.shards, "cell").groupBy("cell", "size")

    query_groups = group_by_cell(
        queries.withColumn("block", F.expr(f"pmod(hash(id), {blocks})")),
        "shard",
        index.shards,
    )
    hits = (
        group_by_cell(index.nodes, "block", blocks)
        .cogroup(query_groups)
        .applyInArrow(search_group, _RESULT_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        column(id_col).cast("long").alias("id"), column(vector_col).alias("vector")
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    df = df.filter(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
    return df.withColumn("size", F.size("vector"))


def _column_to_matrix(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])


def _build_shard(table: pa.Table, settings: GraphSettings) -> Sequence:
    points, node_idx = np.unique(
        _column_to_matrix(table, "vector").astype(float) + 0.0,
        axis=0,
        return_inverse=True,
    )
    # Permute the sorted points with a fixed seed, so that a retried task builds the same graph.
    order = np.random.default_rng(0).permutation(len(points))
    points, node_idx = points[order], np.argsort(order)[node_idx.ravel()]
    node_idx, ids = np.unique(np.column_stack([node_idx, table["id"]]), axis=0).T
    id_lists = pa.LargeListArray.from_arrays(
        sizes_to_offsets(np.bincount(node_idx)), ids
    )
    size, shard = (
        np.full(len(points), table[name][0].as_py()) for name in ("size", "shard")
    )
    edges = Graph.build(points, settings).edges
    return (
        size,
        shard,
        np.arange(len(points)),
        _matrix_to_list_array(points),
        id_lists,
        _matrix_to_list_array(edges),
    )


def _search_shard(
    nodes: pa.Table, query_block: pa.Table, k: int, beam_width: int, exclude_self: bool
) -> Sequence:
    nodes = nodes.sort_by("node")
    points = _column_to_matrix(nodes, "vector")
    id_lists = nodes["ids"].combine_chunks()
    graph = Graph(points, _column_to_matrix(nodes, "edges"))
    flat_ids = id_lists.flatten().to_numpy()
    id_counts = id_lists.value_lengths().to_numpy()
    offsets, results = sizes_to_offsets(id_counts), []
    for start in range(0, len(query_block), BATCH_SIZE):
        queries = query_block[start : start + BATCH_SIZE]
        query_vectors = _column_to_matrix(queries, "vector").astype(float)
        query_ids = queries["id"].to_numpy()
        beams = graph.search(query_vectors, beam_width)
        query = np.nonzero(beams >= 0)[0]
        node = beams[beams >= 0]
        scores = np.sqrt(np.square(points[node] - query_vectors[query]).sum(axis=1))
        # A node's ids are sorted and share one distance, so only the first k + 1 can reach the top k.
        n_ids = np.minimum(id_counts[node], k + 1)
        query = query.repeat(n_ids)
        scores = scores.repeat(n_ids)
        ids = flat_ids[concat_ranges(offsets[node], n_ids)]
        order = np.lexsort((ids, scores, query))
        if exclude_self:
            order = order[ids[order] != query_ids[query[order]]]
        order = order[
            np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k
        ]
        results.append((query_ids[query[order]], ids[order], scores[order]))
    return list(map(np.concatenate, zip(*results)))
