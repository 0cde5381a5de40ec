"""Test histogram-based top-k selection against a full sort of the scores."""

import math
import random

import pytest

from tests.compare import assert_same_rows
from tests.llm.helpers import run_duckdb_query, with_conflicting_columns
from wellbook.errors import WellbookError
from wellbook.llm import jobs, statements
from wellbook.llm.top_k import top_k
from wellbook.llm.vectors import quantize
from wellbook.small_tables import create_local_df


def vectors(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(queries, candidates, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        others = [
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        ]
        scored = sorted(
            (-sum(map(math.prod, zip(query, v, strict=False))), i) for i, v in others
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return results


@pytest.mark.parametrize(("largest", "bins"), [(2, 3), (500_000_000, 65_536)])
def test_handles_ties_and_large_scores_across_tiles(spark, spark_conf, largest, bins):
    spark_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 15)
    rng = random.Random(0)
    rows = [
        (i, [rng.randint(-largest, largest) for _ in range(4)]) for i in range(-20, 100)
    ]
    rows += [(vec_id, [largest - 1] * 4) for vec_id in range(100, 160)]
    options = {"bins": bins, "block_bytes": 300}
    result_df = top_k(vectors(spark, rows[::9]), vectors(spark, rows), 6, **options)
    assert_same_rows(result_df, brute_force_top_k(rows[::9], rows, 6))


def test_partial_last_bin_does_not_double_count_scores(spark):
    queries = [(100, [1])]
    rows = [(value, [value]) for value in range(-10, 11)]
    result_df = top_k(vectors(spark, queries), vectors(spark, rows), 7, bins=3)
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 7))


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, []),
        (3, [-4]),
        (3, [5]),
        (4, [0, 1, 9]),
    ]
    df = vectors(spark, [*valid_rows, (None, [9]), (5, None), (6, [1, None])])
    assert_same_rows(top_k(df, df, 5), brute_force_top_k(valid_rows, valid_rows, 5))


def test_query_without_candidates_returns_no_rows(spark):
    single_df = vectors(spark, [(1, [3])])
    empty_df = vectors(spark, [])
    assert [
        top_k(*inputs, 2).count()
        for inputs in (
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, single_df),
        )
    ] == [0] * 3
    assert_same_rows(top_k(single_df, single_df, 2, exclude_own=False), [(1, 1, 1, 9)])


def test_raises_only_when_a_top_k_score_overflows(spark):
    rows = [
        (0, [2**40, 2**40]),
        (1, [3, 4]),
        (2, [2**40 + 1, -(2**40)]),
        (3, [-(2**40)]),
    ]
    result_df = top_k(vectors(spark, rows[:1]), vectors(spark, rows), 2, bins=65_536)
    assert_same_rows(result_df, brute_force_top_k(rows[:1], rows, 2))

    rows = vectors(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(WellbookError, match="64 bits"):
        top_k(rows, rows, 1)


def test_quantize_scales_valid_embeddings_and_returns_null_for_invalid(spark):
    embeddings = [[0.999, -0.001, 0.0], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = create_local_df(spark, enumerate(embeddings), "n int, embedding array<float>")
    result_df = df.select("n", quantize("embedding"))
    assert_same_rows(result_df, enumerate([[255, -1, 0], [], None, None, None, None]))


def test_job_matches_reference_sql(spark, large_dir):
    expected = run_duckdb_query(large_dir, statements.NEAREST_VECTORS)
    assert_same_rows(jobs.nearest_vectors(spark, large_dir), expected)
