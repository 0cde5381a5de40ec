"""Test that tables built from a rollup match those built from the facts, using synthetic reports."""

from dataclasses import replace
from datetime import date

import pytest

from tests import builders
from tests.compare import assert_same_rows
from wellbook.operators.facts import build_facts
from wellbook.operators.month_totals import by_calendar_month, month_totals
from wellbook.operators.quality import quality_report
from wellbook.operators.rollups import can_roll_up, roll_up
from wellbook.operators.summaries import summarize
from wellbook.publishing.catalog import TABLES
from wellbook.settings import DEFAULT_SETTINGS
from wellbook.storage.workspace import materialize

OIL = {"petroleo_m3": 10.5, "gas_mm3": 2.0, "agua_m3": 3.0}
EDGE_CASE_REPORTS = [
    # Three report dates in the same month, spanning two sources and two formation values.
    OIL,
    OIL,
    OIL | {"fecha": date(2024, 1, 15), "source_rank": 2, "agua_m3": None},
    OIL | {"fecha": date(2024, 1, 20), "formacion": None, "gas_mm3": None},
    OIL | {"fecha": date(2023, 1, 1), "empresa": "BETA"},
    OIL | {"fecha": date(2025, 1, 1), "petroleo_m3": 0.1},
    OIL | {"fecha": date(2025, 12, 31)},
    {"fecha": date(2024, 2, 1)},
    {"fecha": date(2024, 3, 1), "petroleo_m3": -40.0},
    OIL | {"fecha": None},
    OIL | {"pozo_id": None},
    OIL | {"pozo_id": "undated", "fecha": None, "agua_m3": None, "gas_mm3": None},
    OIL | {"pozo_id": "no field", "yacimiento": None, "empresa": None},
    {"pozo_id": "no volumes", "petroleo_m3": None, "gas_mm3": None},
    {"pozo_id": "unnumbered", "empresa": "BETA"},
    {"pozo_id": "unnumbered", "fecha": date(2024, 2, 1)},
    {"pozo_id": "unnumbered", "fecha": date(2024, 3, 1), "row_ord": None},
]


@pytest.fixture(scope="module", params=[EDGE_CASE_REPORTS, []], ids=["odd", "empty"])
def facts_and_rollup(spark, request):
    facts = materialize(builders.facts(spark, request.param))
    return facts, materialize(roll_up(facts))


@pytest.mark.parametrize(
    "table",
    [table for table in TABLES if table.from_rollup],
    ids=lambda table: table.name,
)
def test_table_from_rollup_matches_table_from_facts(facts_and_rollup, table):
    facts, rollup = facts_and_rollup
    actual = table.from_rollup(rollup, DEFAULT_SETTINGS)
    expected = table.build(facts, DEFAULT_SETTINGS)
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected)


def test_summary_from_rollup_matches_summary_from_facts(facts_and_rollup):
    facts, rollup = facts_and_rollup
    actual = summarize(rollup, rolled_up=True)
    expected = summarize(facts)
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected)


def test_cannot_roll_up_when_required_column_is_missing(spark):
    reports = builders.reports(spark, [OIL])
    assert can_roll_up(build_facts(reports))
    for column in ("pozo_id", "fecha", "empresa", "formacion", "agua_m3"):
        assert not can_roll_up(build_facts(reports.drop(column)))


# Add a well that changes operator and reverts within one month, and a future-dated report.
EDGE_CASE_MONTHS = [
    *EDGE_CASE_REPORTS,
    OIL | {"fecha": date(2024, 1, 10), "empresa": "BETA"},
    OIL | {"fecha": date(2999, 1, 1), "agua_m3": -1.0},
]


@pytest.mark.parametrize("reports", [EDGE_CASE_MONTHS, []], ids=["odd", "empty"])
def test_tables_and_quality_report_from_month_totals_match_facts(spark, reports):
    settings = replace(DEFAULT_SETTINGS, min_curve_wells=1, max_curve_age=14)
    facts = materialize(builders.facts(spark, reports))
    months = materialize(month_totals(facts, settings))
    quality_df = quality_report(facts.limit(0), settings, by_calendar_month(months))
    assert_same_rows(quality_df, quality_report(facts, settings))
    for table in (table for table in TABLES if table.from_months):
        actual = table.from_months(months, settings)
        expected = table.build(facts, settings)
        assert actual.dtypes == expected.dtypes
        assert_same_rows(actual, expected)
