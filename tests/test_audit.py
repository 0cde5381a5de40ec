"""Test auditing multiple editions together. All reports are synthetic."""

from datetime import date

import pytest

from tests import builders
from tests.compare import assert_same_rows
from wellbook.publishing.audit import audit_edition, reconcile_by_source
from wellbook.publishing.catalog import DETAIL
from wellbook.publishing.export import RunReport, export_table
from wellbook.sources.accounts import SourceStats

BASELINE_ROWS = [
    {"fecha": date(2020, 1, 1)},
    {"fecha": date(2020, 1, 1)},
    {"fecha": None},
]


@pytest.fixture(scope="module")
def editions(spark, tmp_path_factory):
    """Export three editions: the second changes only 2024 and the third adds a column."""
    output_dir = str(tmp_path_factory.mktemp("edicion-"))
    new_row = {"pozo_id": None, "empresa": "BETA", "source_rank": 2}
    first_df, second_df = (
        builders.facts(spark, [*BASELINE_ROWS, {}, *extra_rows])
        for extra_rows in ([], [new_row])
    )
    third_df = second_df.selectExpr("*", "'someone' AS writer")
    return [
        export_table(DETAIL, facts_df, output_dir)
        for facts_df in (first_df, second_df, third_df)
    ]


def count_csv_scans(df) -> int:
    return df._jdf.queryExecution().sparkPlan().toString().count("FileScan csv")


def test_editions_with_same_schema_are_audited_in_one_scan(editions):
    audit_df = audit_edition(*editions)
    assert count_csv_scans(audit_df) == 2
    expected = [
        (n, partition, 1, n == 2)
        for n in (1, 2, 3)
        for partition in ("2020", "sin_fecha")
    ]
    expected += [(1, "2024", 1, False), (2, "2024", 2, False), (3, "2024", 2, False)]
    assert_same_rows(
        audit_df.select("edicion", "parte", "filas", "reutilizada"), expected
    )


def test_runs_sharing_year_partitions_are_reconciled_in_one_scan(editions):
    sources = [SourceStats(1), SourceStats(2)]
    reconciliation_df = reconcile_by_source(
        *[RunReport(edition, [], sources=sources) for edition in editions]
    )
    assert count_csv_scans(reconciliation_df) == 2
    expected = [(n, 1, 3, 1) for n in (1, 2, 3)] + [
        (1, 2, 0, 0),
        (2, 2, 1, 1),
        (3, 2, 1, 1),
    ]
    assert_same_rows(
        reconciliation_df.select("edicion", "source_rank", "registros", "empresas"),
        expected,
    )
