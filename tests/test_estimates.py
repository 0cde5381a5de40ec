"""Tests that compare the sketch-based jobs with exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, connect
from wellbook.operators import sketches
from wellbook.plans import estimates, sql
from wellbook.settings import DEFAULT_SETTINGS


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, query_name: str) -> list[tuple]:
    return connect(data_dir).sql(sql.load_job_sql(query_name)).fetchall()


def test_well_counts(spark, data_dir):
    exact_rows = run_exact_query(data_dir, "exact_well_counts")
    rows = estimates.approx_well_counts(spark, data_dir).collect()
    rows_by_key = {(row.periodo, row.empresa_grupo): row for row in rows}
    assert len(rows) == len(exact_rows)
    for period, group, record_count, well_count in exact_rows:
        assert rows_by_key[period, group].registros == record_count
        assert abs(rows_by_key[period, group].pozos_aprox - well_count) <= max(
            2, 0.05 * well_count
        )
    assert rows_by_key["*", "*"].nivel == "total"


def test_efficiency_percentiles(spark, data_dir):
    exact_rows = run_exact_query(data_dir, "efficiency_values")
    values = {
        (field, "water_cut_pct"): np.sort(water_cuts)
        for field, water_cuts, _ in exact_rows
    }
    values |= {(field, "gor"): np.sort(ratios) for field, _, ratios in exact_rows}
    rows = estimates.approx_efficiency_percentiles(spark, data_dir).collect()
    assert len(rows) == len(values)
    for row in rows:
        sorted_values = values[row.yacimiento, row.medida]
        assert row.meses == len(sorted_values)
        for percentile in (10, 50, 90, 99):
            ranks = np.flatnonzero(sorted_values == row[f"p{percentile}"]) + 1
            assert (
                np.abs(ranks - percentile / 100 * row.meses).min()
                <= 0.005 * row.meses + 1
            )


def test_source_overlap(spark, data_dir):
    keys_by_rank = {rank: set() for rank in range(1, 5)}
    for rank, well_id, report_date in run_exact_query(data_dir, "source_keys"):
        keys_by_rank[rank].add((well_id, report_date))
    pairs = estimates.approx_source_overlap(spark, data_dir).collect()
    assert len(pairs) == 6
    for rank_a, rank_b, count_a, count_b, overlap_count in pairs:
        keys_a = keys_by_rank[rank_a]
        keys_b = keys_by_rank[rank_b]
        assert (count_a, count_b) == pytest.approx((len(keys_a), len(keys_b)), rel=0.03)
        assert abs(overlap_count - len(keys_a & keys_b)) <= 0.1 * min(
            len(keys_a), len(keys_b)
        )


def test_estimates_stay_accurate_beyond_sketch_capacity(spark):
    """Use a million synthetic wells, far more than a sketch can count exactly."""
    wells = spark.range(1_000_000)
    filings = wells.selectExpr("id AS idpozo", "24240 AS month", "'ALFA' AS empresa")
    for row in sketches.approx_well_counts(filings, DEFAULT_SETTINGS).collect():
        assert row.pozos_aprox == pytest.approx(1_000_000, rel=0.05)

    def make_reports(df, rank: int):
        return df.selectExpr(
            "string(id) AS pozo_id", "DATE '2024-01-01' AS fecha"
        ).withColumn("source_rank", lit(rank))

    reports = make_reports(wells, 1).union(
        make_reports(spark.range(980_000, 1_020_000), 2)
    )
    pair = sketches.approx_source_overlap(reports, [1, 2]).first()
    assert (pair.claves_a, pair.claves_b) == pytest.approx(
        (1_000_000, 40_000), rel=0.03
    )
    assert pair.claves_comunes == pytest.approx(20_000, abs=4_000)


def test_estimates_ignore_duplicates_and_row_order(spark):
    wells = spark.range(60_000).selectExpr(
        "id AS idpozo",
        "24240 + cast(id % 40 AS int) AS month",
        "if(id < 50000, 'ALFA', 'BETA') AS empresa",
        "string(id DIV 3) AS pozo_id",
        "DATE '2024-01-01' AS fecha",
        "cast(1 + id % 2 AS int) AS source_rank",
    )
    baseline_df = wells.coalesce(1)
    duplicated_df = wells.union(wells).repartition(7)
    for estimate in (
        lambda df: sketches.approx_well_counts(df, DEFAULT_SETTINGS, precision=9).drop(
            "registros"
        ),
        lambda df: sketches.approx_source_overlap(df, [1, 2], precision=9),
    ):
        assert_same_rows(estimate(duplicated_df), estimate(baseline_df))
