"""Test product quantization with adaptive bounds against naive k-means on Python integers."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.llm.helpers import run_duckdb_query, with_conflicting_columns
from wellbook.llm import adaptive_bounds, jobs, statements
from wellbook.llm.product_codes import compress
from wellbook.small_tables import create_local_df


def vectors(spark, rows):
    df = create_local_df(spark, rows, "vec_id long, vector array<long>")
    return with_conflicting_columns(df.withColumn("bounds", lit(1))).repartition(3)


def reference_quantize(
    rows, num_subspaces: int, num_centroids: int, num_iterations: int
) -> tuple[list, list[tuple]]:
    """Return the codebooks and each row's ID, code and squared reconstruction error."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    sub_dim = max(math.ceil(max(len(vector) for _, vector in rows) / num_subspaces), 1)

    def find_nearest(subvector: list, codebook: list) -> tuple[int, int]:
        sq_distances = (
            sum((x - y) ** 2 for x, y in zip(subvector, centroid, strict=True))
            for centroid in codebook
        )
        return min((distance, index) for index, distance in enumerate(sq_distances))

    codebooks, assignments = [], []
    for start in range(0, num_subspaces * sub_dim, sub_dim):
        subvectors = [
            (vector + [0] * num_subspaces * sub_dim)[start : start + sub_dim]
            for _, vector in rows
        ]
        codebook = subvectors[:num_centroids]
        for _ in range(num_iterations):
            labels = [find_nearest(subvector, codebook)[1] for subvector in subvectors]
            for index in set(labels):
                members = [
                    subvector
                    for subvector, label in zip(subvectors, labels, strict=True)
                    if label == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members, strict=True)
                ]
        codebooks.append(codebook)
        assignments.append(
            [find_nearest(subvector, codebook) for subvector in subvectors]
        )
    return codebooks, [
        (
            vec_id,
            bytes(index for _, index in nearest),
            sum(distance for distance, _ in nearest),
        )
        for (vec_id, _), *nearest in zip(rows, *assignments, strict=True)
    ]


@pytest.mark.parametrize(
    ("spread", "tracked"), [(3, 4), (60, 0), (60, 5), (10**6, 3), (500, 19)]
)
def test_bounds_stay_valid_and_sorted_as_centroids_move(spread, tracked):
    rng = np.random.default_rng(spread)
    points, centroids = (
        rng.integers(-spread, spread, (count, 3)) for count in (2000, 20)
    )
    bounds = adaptive_bounds.scan(points, centroids, tracked)
    for step in (spread // 2, spread // 8, 1, 0):
        previous = centroids
        centroids = centroids + rng.integers(-step, step + 1, centroids.shape)
        drift = adaptive_bounds.centroid_drift(previous, centroids)
        bounds, failed_bounds = adaptive_bounds.update(
            points, centroids, drift, bounds, tracked
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assert (bounds.nearest == distances.argmin(axis=1)).all()
        assert (
            bounds.upper >= distances.min(axis=1).clip(max=adaptive_bounds.MAX_DISTANCE)
        ).all()
        assert (np.diff(bounds.lower) >= 0).all()
        assert (
            bounds.lower[:, :-1] <= np.take_along_axis(distances, bounds.rivals, 1)
        ).all()
        np.put_along_axis(
            distances, np.column_stack([bounds.nearest, bounds.rivals]), np.inf, 1
        )
        assert (bounds.lower[:, -1] <= distances.min(axis=1)).all()
        tracked = adaptive_bounds.adapt_bound_count(
            tracked, np.bincount(failed_bounds, minlength=tracked + 2)
        )


def test_small_drift_skips_most_distance_computations_and_reduces_bound_count():
    rng = np.random.default_rng(0)
    points, centroids = (rng.integers(-999, 999, (count, 4)) for count in (5000, 64))
    bounds = adaptive_bounds.scan(points, centroids, 16)
    drift = adaptive_bounds.centroid_drift(centroids, centroids + 2)
    _, failed_bounds = adaptive_bounds.update(points, centroids + 2, drift, bounds, 16)
    assert np.mean(failed_bounds == 0) > 0.9
    assert (
        adaptive_bounds.adapt_bound_count(16, np.bincount(failed_bounds, minlength=18))
        <= 2
    )


@pytest.mark.parametrize(("spread", "rounds"), [(2, 2), (200, 5), (200, 0)])
def test_codes_match_reference_k_means(spark, spread, rounds):
    rng = random.Random(0)
    rows = [
        (n, [rng.randint(-spread, spread) for _ in range(6)]) for n in range(-9, 190)
    ]
    rows += [(vec_id, rows[3][1]) for vec_id in range(200, 300)]
    codebooks, codes_df = compress(
        vectors(spark, rows), parts=3, entries=12, rounds=rounds, tracked=4
    )
    expected_codebooks, expected_codes = reference_quantize(rows, 3, 12, rounds)
    assert codebooks.entries.tolist() == expected_codebooks
    assert_same_rows(codes_df.drop("row"), expected_codes)

    encoded_df = vectors(spark, rows).withColumn("coded", codebooks.encode("vector"))
    assert_same_rows(encoded_df.select("vec_id", "coded.*"), expected_codes)
    decoded_rows = encoded_df.select(
        "vector", codebooks.decode("coded.code"), "coded.error"
    ).collect()
    assert all(
        math.dist(a, b) ** 2 == pytest.approx(error) for a, b, error in decoded_rows
    )


def test_handles_edge_case_rows_and_squares_that_overflow_long(spark):
    valid_rows = [
        (1, [2**62, -(2**63)]),
        (2, []),
        (2, [5]),
        (2, [5]),
        (None, [1, 2, 3]),
        (9, [0, 0, 7]),
    ]
    input_df = vectors(spark, [*valid_rows, (0, None), (3, [1, None])])
    for num_centroids in (3, 64):
        codebooks, codes_df = compress(input_df, parts=2, entries=num_centroids)
        expected_codebooks, expected_codes = reference_quantize(
            valid_rows, 2, num_centroids, 2
        )
        assert codebooks.entries.tolist() == expected_codebooks
        assert_same_rows(codes_df.drop("row"), expected_codes)
    assert codes_df.select("row.*").columns == input_df.drop("vector").columns
    assert {
        row.error for row in compress(input_df, parts=1, entries=1)[1].collect()
    } == {None}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, rows):
    codebooks, codes_df = compress(vectors(spark, rows))
    assert codebooks.entries.size == 0 and codes_df.collect() == []


def test_job_matches_sql(spark, sample_dir, tmp_path):
    embeddings_pdf = spark.read.parquet(f"{sample_dir}/embeddings.parquet").toPandas()
    embeddings_pdf["label"] = embeddings_pdf.label.astype("Int32").mask(
        embeddings_pdf.vec_id % 7 == 0
    )
    for row_index, invalid_vector in (
        (1, None),
        (5, [math.inf] * 64),
        (99, [None] * 64),
    ):
        embeddings_pdf.at[row_index, "embedding"] = invalid_vector
    embeddings_pdf.to_parquet(tmp_path / "embeddings.parquet")
    expected = run_duckdb_query(tmp_path, statements.VECTOR_CODES, ["embeddings"])
    assert len(expected) == len(embeddings_pdf) - 3
    assert_same_rows(jobs.vector_codes(spark, str(tmp_path)), expected)
