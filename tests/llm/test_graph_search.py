"""Tests for NN-descent and greedy graph search against a brute-force baseline on random vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tests.compare import assert_same_rows
from tests.llm.helpers import get_query_plan, read_rows, with_conflicting_columns
from wellbook.llm import jobs
from wellbook.llm.best_lists import ScoredEdges
from wellbook.llm.graph_search import GraphIndex, SearchConfig
from wellbook.llm.nn_descent import NNDescentConfig, NeighbourGraph
from wellbook.small_tables import create_local_df


def vectors(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, vector array<double>")
    )


def brute_force_neighbours(queries, rows, k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in queries:
        scored = [
            (-sum(map(math.prod, zip(query, vector, strict=False))), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], 1)
        neighbours += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k
        ]
    return neighbours


def compute_recall(actual, expected) -> float:
    expected_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in expected
    }
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected_scores]
    assert len(actual) == len(expected)
    assert all(
        math.isclose(row.score, expected_scores[row.query_id, row.vec_id])
        for row in hits
    )
    return len(hits) / len(expected)


@pytest.fixture(scope="module")
def cloud():
    """Generate vectors with varying norms, so some become hubs. A third of the rows are duplicates."""
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(2000, 12)) * rng.uniform(0.8, 1.2, (2000, 1))
    return list(enumerate([*matrix.tolist(), *[matrix[7].tolist()] * 1000]))


@pytest.fixture(scope="module")
def index(spark, cloud):
    config = NNDescentConfig(degree=10, block_rows=400)
    return GraphIndex.of(
        NeighbourGraph.build(vectors(spark, cloud).repartition(5), 10, config)
    )


def test_keeps_top_k_distinct_nodes_per_owner():
    owners = np.array([1, 0, 0, 0, 0, 0, 1])
    nodes = np.array([2**40, 9, 3, 9, 4, 5, 1])
    scores = np.array([-2, 0, -0.0, 0, -1, 7, -3], "<f4")
    assert ScoredEdges(owners, nodes, scores).best(3).tolist() == [5, 2, 1, 0, 6]


def test_nn_descent_has_high_recall_and_bounded_neighbourhood_size(cloud, index):
    matrix = np.array([vector for _, vector in cloud[:2000]])
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    true_neighbours = np.argsort(-scores, axis=1)[:, :10]
    adjacency_rows = index.graph.links.collect()
    assert index.graph.size == len(adjacency_rows) == 2000
    assert (
        np.mean(
            [np.isin(true_neighbours[row.owner], row.nodes) for row in adjacency_rows]
        )
        > 0.9
    )
    assert np.bincount(true_neighbours.ravel()).max() > 100
    assert index.graph.circles(0).agg(F.max(size("members"))).first()[0] <= 22


def test_beam_width_grows_until_target_recall_with_skewed_blocks(
    spark, cloud, index, caplog
):
    unindexed_queries = enumerate(
        np.random.default_rng(1).normal(size=(40, 12)).tolist(), 5000
    )
    queries = [*cloud[::50], *unindexed_queries]
    with caplog.at_level("INFO", "wellbook"):
        config = SearchConfig(beam=1, recall=1, lane_visits=100)
        actual = index.nearest(vectors(spark, queries), 4, config).collect()
    assert caplog.text.count("A beam of") > 1
    assert (
        compute_recall(actual, brute_force_neighbours(queries, cloud, 4))
        == actual[0].recall
        == 1
    )


def test_hop_does_not_shuffle_index(index, capsys):
    plan = get_query_plan(index._hop(index.graph.links, 10, 3, 10**6), capsys)
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [2.0, 1.0]),
        (3, [-4.0]),
        (3, [1.0, 1.0]),
    ]
    valid_rows += [(-4, [0.0, 3.0, 9.0]), (5, [1e150, -1e-200]), (6, [2.0, 1.0])]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [math.nan], [math.inf]]
    vectors_df = vectors(
        spark, [*valid_rows, (None, [9.0]), *enumerate(invalid_vectors, 10)]
    )
    actual_df = GraphIndex.of(NeighbourGraph.build(vectors_df)).nearest(vectors_df, 20)
    assert_same_rows(
        actual_df.drop("recall"), brute_force_neighbours(valid_rows, valid_rows, 20)
    )


@pytest.mark.parametrize("rows", [[], [(1, [3.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    index = GraphIndex.of(NeighbourGraph.build(vectors(spark, rows)))
    assert index.nearest(vectors(spark, [(1, [1.0])]), 5).collect() == []
    assert index.nearest(vectors(spark, []), 5).collect() == []


def test_job_meets_target_recall(spark, large_dir):
    rows = read_rows(large_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force_neighbours(
        [row for row in rows if row[0] % 20 == 0], rows, 20
    )
    assert (
        compute_recall(
            jobs.approximate_neighbours(spark, large_dir).collect(), expected
        )
        >= 0.95
    )
