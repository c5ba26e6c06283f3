from collections import defaultdict

import numpy as np
import pytest

from countersign.llm import neighbours
from countersign.llm.neighbour_graph import Graph, GraphSettings
from tests.llm.corpus import make_df

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def test_recall_with_noise_tight_clusters_and_duplicates(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 48))
    points[0::3] = points[0]
    points[1::6] = points[1] + rng.normal(size=(500, 48)) / 100
    points = points.astype(np.float32).astype(float)
    vectors_df = make_df(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    index = neighbours.build_index(vectors_df, shard_rows=1500)
    results_by_query = defaultdict(list)
    for row in sorted(
        neighbours.search(index, vectors_df.filter("vec_id % 25 = 0")).collect()
    ):
        results_by_query[row.query_id].append(row)
    assert sum(len(row.ids) for row in index.nodes.select("ids").collect()) == len(
        points
    )

    recalls = []
    for query_id in range(0, len(points), 25):
        distances = np.sqrt(np.square(points - points[query_id]).sum(axis=1))
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        _, ranks, ids, scores = zip(*results_by_query[query_id])
        assert ranks == tuple(range(1, 11)) and sorted(zip(scores, ids)) == list(
            zip(scores, ids)
        )
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        recalls.append(len(set(ids) & set(nearest_ids)) / 10)
    assert np.mean(recalls) >= 0.97


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 2)
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (4, [1, 0]),
        (3, [1, 2]),
        (2, [1, -2]),
        (20, [1, 0, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 5), (None, [1, 0])]
    vectors_df = make_df(
        spark,
        f"{VECTOR_SCHEMA}, shard string, score int",
        [(*row, "mine", None) for row in rows],
    )
    result = neighbours.search(
        neighbours.build_index(vectors_df, shard_rows=5), vectors_df
    ).collect()
    assert sorted(row for row in result if row.query_id == 1) == [
        (1, 1, 4, 0),
        (1, 2, 2, 2),
        (1, 3, 3, 2),
    ]
    assert sorted(row.query_id for row in result) == sorted([1, 2, 3, 4] * 3)


def test_pruning_keeps_diverse_edges():
    points = np.random.default_rng(0).permutation(300)[:, None].astype(float)
    strict_edges, relaxed_edges = (
        Graph.build(points, GraphSettings(alpha=alpha)).edges[-1]
        for alpha in (1.0, 1.2)
    )
    assert sorted(points[strict_edges[strict_edges >= 0], 0] - points[-1]) == [-1, 1]
    assert (
        set(strict_edges) < set(relaxed_edges)
        and np.count_nonzero(relaxed_edges >= 0) < 12
    )


@pytest.mark.parametrize(("scale", "shift"), [(1e-60, 0), (1e60, 0), (1, 1e9)])
def test_recall_is_robust_to_scale_shift_and_outlier(scale, shift):
    points = np.random.default_rng(0).normal(size=(1050, 16)) * scale + shift
    points[-1] = 1e40 * scale
    queries, points = points[:50], points[50:]
    nearest_ids = (
        np.square(points - queries[:, None]).sum(axis=2).argsort(axis=1)[:, :10]
    )
    assert (
        np.mean(
            Graph.build(points, GraphSettings()).search(queries, 32)[:, :10]
            == nearest_ids
        )
        >= 0.97
    )
