import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.hnsw import NO_NODE, Graph, sample_levels
from skyledger.llm.neighbours import IndexSettings, build_index, find_nearest_neighbours
from skyledger.sources.scratch import materialize
from tests.llm.corpus import run_duckdb_query, table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def find_exact_neighbours(points, query_id, k):
    distances = np.linalg.norm(points - points[query_id], axis=1)
    return [n for n in np.argsort(distances, kind="stable") if n != query_id][
        :k
    ], distances


@pytest.mark.parametrize("spread", [0.01, 10])
def test_graph_is_well_formed_and_navigable(spread):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 24))
    points = centres[rng.integers(0, 12, 3000)] + spread * rng.normal(size=(3000, 24))
    graph = Graph.build(points, sample_levels(3000, 12, rng), degree=12, beam=48)
    assert graph.neighbours.ndim == 1 and len(graph.layer_sizes) > 2
    for level, size in enumerate(graph.layer_sizes):
        for node, row in enumerate(graph.layer(level)):
            neighbours = row[row != NO_NODE].tolist()
            assert (
                len(set(neighbours)) == len(neighbours)
                and node not in neighbours
                and row.max() < size
            )

    candidates, _ = graph.search(points[::15], beam=64)
    hits = [
        len(set(row) & set(find_exact_neighbours(points, 15 * n, 10)[0]))
        for n, row in enumerate(candidates)
    ]
    assert np.mean(hits) >= 9.5


@pytest.mark.parametrize(("offset", "scale"), [(1e9, 1), (0, 1e-100), (0, 1e100)])
def test_search_is_robust_to_offset_scale_and_outliers(offset, scale):
    rng = np.random.default_rng(2)
    points = offset + scale * rng.normal(size=(1000, 8))
    points[1] = 1e30 * scale
    graph = Graph.build(points, sample_levels(1000, 12, rng), degree=12, beam=48)
    candidates, squared_distances = graph.search(points[::20], beam=64)
    for i, nodes in enumerate(candidates):
        exact_neighbours, distances = find_exact_neighbours(points, 20 * i, 10)
        assert set(exact_neighbours) <= set(nodes)
        np.testing.assert_allclose(
            np.sqrt(squared_distances[i]), distances[nodes], rtol=1e-14
        )


def test_merged_shard_and_block_results_match_exact_search(spark, without_broadcast):
    points = np.random.default_rng(1).integers(1, 5, (300, 3)).astype(float)
    points[100:200] = points[0]
    vectors = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, list(enumerate(points.tolist())))
    )
    index = materialize(
        build_index(vectors.union(vectors), IndexSettings(shard_rows=150))
    )
    assert index.count() == 4
    neighbours_df = find_nearest_neighbours(
        index, vectors.union(vectors).filter("vec_id % 20 = 0"), block_queries=10
    )
    expected = []
    for query_id in range(0, 300, 20):
        exact_neighbours, distances = find_exact_neighbours(points, query_id, 10)
        expected += [
            (query_id, rank, n, distances[n])
            for rank, n in enumerate(exact_neighbours, 1)
        ]
    assert sorted(neighbours_df.collect()) == expected


def test_ignores_invalid_vectors(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_embeddings),
        (None, [1.0, 1.0]),
        (7, [1.0, 0.0]),
        (8, [4.0, 4.0]),
        (9, [1.0]),
    ]
    vectors = table(spark, VECTORS_SCHEMA, rows)
    neighbours_df = find_nearest_neighbours(materialize(build_index(vectors)), vectors)
    assert sorted(neighbours_df.collect()) == [(7, 1, 8, 5.0), (8, 1, 7, 5.0)]


def test_empty_tables(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    single_row_df = table(spark, VECTORS_SCHEMA, [(1, [1.0])])
    assert not find_nearest_neighbours(build_index(empty_df), single_row_df).collect()
    assert not find_nearest_neighbours(build_index(single_row_df), empty_df).collect()


def test_report_meets_recall_threshold(spark, data_root):
    data_dir = data_root / "sf0.1"
    points = np.array(
        run_duckdb_query(data_dir, "SELECT embedding FROM embeddings ORDER BY vec_id")
    )[:, 0]
    rows = queries.nearest_embeddings(spark, str(data_dir)).collect()
    hits = 0
    for query_id, _, neighbour_id, score in rows:
        exact_neighbours, distances = find_exact_neighbours(points, query_id, 10)
        assert score == pytest.approx(distances[neighbour_id], rel=1e-14)
        hits += neighbour_id in exact_neighbours
    assert len(rows) == len(points) // 10 and hits >= 0.97 * len(rows)
