"""Tests for market, cohort and audit reports, using synthetic rows and hand-computed results."""

from datetime import date

import pytest

from tests import builders
from tests.builders import oil_series
from tests.compare import assert_same_rows
from wellbook.operators import cohorts, market, overlap, quality, scope, wells
from wellbook.settings import Factors, Settings
from wellbook.small_tables import create_local_df

# Treat one cubic metre of oil as one BOE, and require only two wells per curve point.
SIMPLE_SETTINGS = Settings(
    factors=Factors(oil_to_boe=1), min_curve_wells=2, as_of=date(2026, 6, 30)
)
JANUARY = date(2024, 1, 1)


def make_report_rows(columns: str, *values: tuple) -> list[dict]:
    """Build report rows from value tuples, assigning each a unique ``pozo_id`` unless one is given."""
    return [
        {"pozo_id": str(well)} | dict(zip(columns.split(), row, strict=True))
        for well, row in enumerate(values)
    ]


def test_gas_factor_sensitivity_reports_shares_for_both_factors(spark):
    rows = make_report_rows(
        "empresa petroleo_m3 gas_mm3 fecha",
        ("A", 0.0, 1.0, JANUARY),
        ("B", 57.0, 0.0, JANUARY),
        (None, 57.0, 0.0, JANUARY),
        ("A", 0.0, 0.0, date(2022, 1, 1)),
        ("A", 9.0, 9.0, None),
    )
    assert_same_rows(
        market.gas_factor_sensitivity(
            builders.facts(spark, rows, SIMPLE_SETTINGS), SIMPLE_SETTINGS
        ),
        [
            (2024, "A", 5886.0, 6.0, 98.1, 5.0, 1, 3),
            (2024, "B", 57.0, 57.0, 0.95, 47.5, 2, 1),
            (2024, "Nan", 57.0, 57.0, 0.95, 47.5, 2, 1),
            (2022, "A", 0.0, 0.0, None, None, 1, 1),
        ],
    )


def test_field_concentration(spark):
    rows = make_report_rows(
        "yacimiento empresa petroleo_m3",
        *(
            ("Y", "B", 20.0),
            ("Y", "A", 20.0),
            ("X", "B", 40.0),
            ("", "C", 20.0),
            (None, "A", 99.0),
        ),
    )
    assert_same_rows(
        market.field_concentration(builders.facts(spark, rows, SIMPLE_SETTINGS)),
        [
            (2024, "X", 40.0, 1, 40.0, 40.0, 1, "B"),
            (2024, "Y", 40.0, 2, 40.0, 80.0, 2, "A"),
            (2024, "", 20.0, 3, 20.0, 100.0, 1, "C"),
        ],
    )


def test_rollup_counts_well_in_multiple_groups_once(spark):
    rows = make_report_rows(
        "pozo_id fecha yacimiento empresa petroleo_m3",
        ("1", JANUARY, None, "A", 1.0),
        ("1", date(2024, 3, 1), "NAN", "B", 2.0),
        (None, JANUARY, "NAN", "B", -8.0),
        ("2", None, "X", "A", 99.0),
    )
    assert_same_rows(
        market.production_rollup(builders.facts(spark, rows, SIMPLE_SETTINGS)).drop(
            "gas_mm3", "boe"
        ),
        [
            (0, None, None, None, None, -5.0, 1),
            (1, 2024, None, None, None, -5.0, 1),
            (2, 2024, "NAN", None, None, -5.0, 1),
            (3, 2024, "NAN", "NAN", None, -5.0, 1),
            (4, 2024, "NAN", "NAN", "A", 1.0, 1),
            (4, 2024, "NAN", "NAN", "B", -6.0, 1),
        ],
    )


def test_curve_checklist(spark):
    points = [
        (2020, 0, 6, 1.0),
        (2020, 3, 5, 9.0),
        (2020, 7, 6, 9.0),
        (2023, 4, 5, 9.0),
    ]
    schema = "cohorte int, mes_vida int, pozos_en_muestra bigint, boe_prom double"
    assert_same_rows(
        cohorts.curve_checklist(
            create_local_df(spark, [*points, (2024, 0, 5, 9.5)], schema)
        ),
        [
            (2020, 3, 3, 9.0, True, 1, None),
            (2023, 1, 4, 9.0, False, 0, False),
            (2024, 1, 0, 9.5, True, 0, True),
        ],
    )


@pytest.fixture
def two_cohorts(spark):
    """Cohorts 2020 (mean curve 15, 5, missing, 4) and 2022 (30, 5, 8), plus a row with a null well ID."""
    rows = oil_series(1, [10, 10, 7, 8]) + oil_series(2, [20, 0, None, 0])
    rows += oil_series(3, [30, 5, 8], 2022) + oil_series(4, [30, 5, 8], 2022)
    return builders.months(spark, [*rows, {"idpozo": None, "prod_pet": 99.0}])


def test_cohort_uplift_compares_only_shared_ages(two_cohorts):
    assert_same_rows(
        cohorts.cohort_uplift(two_cohorts, SIMPLE_SETTINGS),
        [(2022, 2020, 2, 1, False, 1.75)],
    )


def test_percentile_curves(two_cohorts):
    curves = cohorts.percentile_curves(two_cohorts, SIMPLE_SETTINGS)
    assert_same_rows(
        curves.select(curves.columns[:6]),
        [
            (2020, 0, 2, 11.0, 15.0, 19.0),
            (2020, 1, 2, 1.0, 5.0, 9.0),
            (2020, 3, 2, 0.8, 4.0, 7.2),
            *[
                (2022, age, 2, oil, oil, oil)
                for age, oil in enumerate([30.0, 5.0, 8.0])
            ],
        ],
    )


def test_well_vs_cohort_uses_leave_one_out_baseline(two_cohorts):
    assert_same_rows(
        cohorts.well_vs_cohort(two_cohorts, SIMPLE_SETTINGS),
        [
            (1, 2020, 3, 28.0, 20.0, 1.4),
            (2, 2020, 3, 20.0, 28.0, 20 / 28),
            (3, 2022, 3, 43.0, 43.0, 1.0),
            (4, 2022, 3, 43.0, 43.0, 1.0),
        ],
    )


def test_first_year_decline_starts_from_earliest_peak(spark):
    rows = oil_series(1, [100, 100, *[None] * 10, 60, 1])
    rows += oil_series(2, [1, 1, 1, 50, 900, *[None] * 10, 0])
    rows += oil_series(3, [70, *[None] * 12, 5]) + oil_series(4, [0] * 13)
    actual = cohorts.first_year_decline(builders.months(spark, rows), SIMPLE_SETTINGS)
    assert_same_rows(actual, [(2020, 2, 75.0, 70.0, 70.0)])


def test_top_wells_per_field(spark):
    rows = [
        {"idpozo": well, "yacimiento": " x", "prod_gas": 1.0}
        for well in range(20, 0, -1)
    ]
    rows += [{"yacimiento": "X", "mes": 5}, {"yacimiento": None, "mes": 9}]
    assert_same_rows(
        wells.top_wells_per_field(builders.months(spark, rows)),
        [
            ("X", 1, 1, 5886.0, 2, 5.0),
            *[("X", well, well, 5886.0, 1, 5.0) for well in range(2, 11)],
            ("NAN", 1, 1, 0.0, 1, None),
        ],
    )


def test_stage_transitions_require_consecutive_years(spark):
    water_cuts = [(1, 2020, 10), (1, 2021, 60), (2, 2020, 29), (2, 2021, 100)]
    water_cuts += [(3, 2020, 10), (3, 2022, 30)]
    rows = [
        {
            "idpozo": well,
            "anio": year,
            "prod_pet": 100.0 - water_cut,
            "prod_agua": float(water_cut),
        }
        for well, year, water_cut in water_cuts
    ]
    assert_same_rows(
        wells.stage_transitions(builders.months(spark, rows), SIMPLE_SETTINGS),
        [
            (2021, "Temprano (<30%)", stage, 1, 0.5)
            for stage in ("Maduro (>60%)", "Sin datos")
        ],
    )


def test_scope_audit_reports_first_matching_reason(spark):
    rows = make_report_rows(
        "cuenca formacion tipo_recurso pozo_id petroleo_m3",
        (None, None, None, None, 1.0),
        ("ORZANA", "PIZARRA HONDA", None, "1", 2.0),
        ("TALMARINA", "PIZARRA HONDA", "CONVENCIONAL", "1", 3.0),
        ("TALMARINA", "PIZARRA HONDA", None, "1", 4.0),
        ("TALMARINA", "PIZARRA  HONDA", "NO CONVENCIONAL", "1", 5.0),
        ("TALMARINA", "NONE", "NO CONVENCIONAL", "1", 6.0),
        ("TALMARINA", "", "NAN", "1", 8.0),
    )
    assert_same_rows(
        scope.scope_audit(builders.reports(spark, rows), SIMPLE_SETTINGS.scope).drop(
            "source_rank"
        ),
        [
            ("sin_columnas", True, 1, 0, 1.0),
            ("otra_cuenca", False, 1, 1, 2.0),
            ("formacion", True, 2, 1, 7.0),
            ("otra_formacion", False, 1, 1, 5.0),
            ("tipo_recurso", True, 1, 1, 6.0),
            ("sin_evidencia", False, 1, 1, 8.0),
        ],
    )


def test_double_count_impact_by_date_and_by_month(spark):
    rows = make_report_rows(
        "pozo_id fecha petroleo_m3",
        *(("1", JANUARY, 10.0), ("1", JANUARY, 3.0), ("1", date(2024, 1, 31), 6.0)),
        *((None, JANUARY, 4.0), (None, JANUARY, 2.0)),
        *(("1", None, 99.0), ("1", date(2022, 1, 1), 0.0)),
    )
    assert_same_rows(
        overlap.double_count_impact(builders.reports(spark, rows), SIMPLE_SETTINGS),
        [(2024, 5, 25.0, 3, 20.0, 2, 14.0, 25.0), (2022, 1, 0.0, 1, 0.0, 1, 0.0, None)],
    )


def test_reissue_changes_detects_inserts_updates_and_deletes(spark):
    original_df, reissued_df = (
        builders.reports(spark, make_report_rows("pozo_id petroleo_m3", *values))
        for values in (
            [("same", 1.0), ("same", 7.0), ("gone", 2.0), ("fixed", 3.0), (None, 9.0)],
            [("new", 5.0), ("fixed", 4.0), ("same", 1.0)],
        )
    )
    changes = overlap.reissue_changes(original_df, reissued_df)
    assert_same_rows(
        changes.select("pozo_id", "cambio", "petroleo_antes", "petroleo_despues"),
        [
            ("gone", "baja", 2.0, None),
            ("fixed", "cambio", 3.0, 4.0),
            ("new", "alta", None, 5.0),
        ],
    )


@pytest.fixture
def faulty_facts(spark):
    rows = make_report_rows(
        "pozo_id fecha empresa yacimiento petroleo_m3 gas_mm3 agua_m3",
        ("1", date(2026, 7, 1), "A", "X", -1.0, -0.001, 2.0),
        ("1", date(2026, 7, 1), "A", "X", -9.0, -9.0, -9.0),
        ("1", date(2026, 6, 30), "A", None, 20.0, 0.0, None),
        (None, None, "NONE", "", 300.0, 0.0, 0.0),
    )
    return builders.facts(spark, rows, SIMPLE_SETTINGS)


def test_flagged_rows(faulty_facts):
    assert_same_rows(
        quality.flagged_rows(faulty_facts, SIMPLE_SETTINGS)[
            "row_ord", "chequeo", "columna", "severidad"
        ],
        [
            (0, "produccion_negativa", "petroleo_m3", "alta"),
            (0, "produccion_negativa", "gas_mm3", "alta"),
            (0, "fecha_futura", "fecha", "alta"),
            (0, "water_cut_invalido", "water_cut_pct", "baja"),
            (3, "fecha_invalida", "fecha", "media"),
            (3, "sin_empresa", "empresa", "media"),
            (3, "sin_pozo_id", "pozo_id", "alta"),
        ],
    )


def test_failed_checks_by_group(faulty_facts):
    assert_same_rows(
        quality.failed_checks_by_group(faulty_facts, SIMPLE_SETTINGS).drop(
            "source_rank", "severidad"
        ),
        [
            ("A", "produccion_negativa", 2, 2, 100.0),
            ("A", "fecha_futura", 1, 2, 50.0),
            ("A", "water_cut_invalido", 1, 2, 50.0),
            ("None", "fecha_invalida", 1, 1, 100.0),
            ("None", "sin_empresa", 1, 1, 100.0),
            ("None", "sin_pozo_id", 1, 1, 100.0),
        ],
    )


def test_output_coverage(faulty_facts):
    expected_excluded = dict.fromkeys(("01", "05", "06", "08"), (1, 300.0))
    expected_excluded |= dict.fromkeys(("02", "03", "04"), (2, 320.0))
    actual = quality.output_coverage(faulty_facts).collect()
    assert {row.tabla[:2]: row[4:] for row in actual} == expected_excluded
    assert {row[1:4] for row in actual} == {(1, 3, 313.0)}
