"""Tests for thresholds, ties and missing columns in the published tables, using synthetic rows."""

from datetime import date

import pytest

from tests.builders import facts
from tests.compare import assert_same_rows
from wellbook.errors import MissingColumnsError
from wellbook.operators import quality, summaries, tables
from wellbook.settings import Factors, Settings

UNIT_BOE_SETTINGS = Settings(factors=Factors(oil_to_boe=1.0))


def month(offset: int, year: int = 2010) -> date:
    return date(year + offset // 12, offset % 12 + 1, 1)


def test_monthly_production_rounds_oil_and_gas_but_not_water(spark):
    volumes = {"petroleo_m3": 0.125, "gas_mm3": 0.175, "agua_m3": 0.125}
    monthly = tables.monthly_production(
        facts(spark, [volumes, volumes | {"pozo_id": None}])
    )
    sums = monthly.select("petroleo_m3", "gas_mm3", "agua_m3", "pozos_activos")
    assert_same_rows(sums, [(0.2, 0.4, 0.25, 1)])


def test_top_wells_breaks_ties_by_lexicographic_well_id(spark):
    rows = [{"pozo_id": well, "petroleo_m3": 5.0} for well in ("9", "10", "100")]
    top_wells_df = tables.top_wells(facts(spark, rows), Settings(top_wells=2))
    assert_same_rows(top_wells_df.select("rank", "pozo_id"), [(1, "10"), (2, "100")])


def test_well_stage_uses_rounded_mean_water_cut(spark):
    rows = [
        {"pozo_id": "a", "petroleo_m3": 70.04, "agua_m3": 29.96},
        {"pozo_id": "b", "petroleo_m3": 10.0, "agua_m3": -10.0},
        {"pozo_id": "idle", "agua_m3": 5.0},
    ]
    stages = tables.well_efficiency(facts(spark, rows)).select(
        "water_cut_prom", "etapa_pozo"
    )
    assert_same_rows(stages, [(30.0, "Intermedio (30-60%)"), (None, "Sin datos")])


def test_year_with_fewer_than_ten_months_is_partial(spark):
    rows = [{"fecha": month(offset, 2020), "petroleo_m3": 1.0} for offset in range(9)]
    rows += [
        {"fecha": month(offset, 2021), "empresa": "AB"[offset % 2]}
        for offset in range(10)
    ]
    shares = tables.market_share(facts(spark, rows)).drop("boe")
    expected = [
        (2020, "Alfa", 100.0, True),
        (2021, "A", None, False),
        (2021, "B", None, False),
    ]
    assert_same_rows(shares, expected)


def test_new_well_is_attributed_by_file_order_by_default(spark):
    facts_df = facts(
        spark, [{"fecha": month(50), "empresa": "BUYER"}, {"fecha": month(0)}]
    )
    assert_same_rows(tables.new_wells(facts_df), [("2010-01", "Buyer", 1)])
    assert_same_rows(
        tables.new_wells(facts_df, credit_first_operator=True), [("2010-01", "Alfa", 1)]
    )


def test_decline_curve_points_require_five_wells_and_age_at_most_120(spark):
    wells_by_age = {0: 5, 1: 4, 120: 5, 121: 5}
    rows = [
        {"pozo_id": str(well), "fecha": month(age), "petroleo_m3": 6.0}
        for age, well_count in wells_by_age.items()
        for well in range(well_count)
    ]
    same_month_row = {"pozo_id": "0", "fecha": date(2010, 1, 31)}
    curves = tables.decline_curves(facts(spark, [*rows, same_month_row]))
    points = curves.select("mes_vida", "pozos_en_muestra", "petroleo_prom_m3")
    assert_same_rows(points, [(0, 5, 5.0), (120, 5, 6.0)])


def test_tables_handle_missing_columns(spark):
    facts_df = facts(spark, [{"petroleo_m3": 1.0}])
    assert tables.field_production(facts_df.drop("yacimiento")).columns[:2] == [
        "empresa_grupo",
        "anio",
    ]
    assert tables.field_production(
        facts_df.drop("yacimiento", "empresa_grupo", "anio")
    ).isEmpty()
    assert "formacion" not in tables.top_wells(facts_df.drop("formacion")).columns
    assert (
        tables.decline_curves(facts_df.drop("boe")).dtypes
        == tables.decline_curves(facts_df).dtypes
    )
    assert (
        summaries.dataset_summary(facts_df.drop("yacimiento")).first().yacimientos
        is None
    )
    with pytest.raises(MissingColumnsError, match="agua_m3"):
        tables.monthly_production(facts_df.drop("agua_m3"))


def test_monthly_jumps_flags_increase_from_zero_but_not_exactly_50_percent(spark):
    totals = [0.0, 0.0, 100.0, 150.0, 226.0]
    rows = [
        {"fecha": month(7 * step), "petroleo_m3": oil}
        for step, oil in enumerate(totals)
    ]
    rows.append({"fecha": None, "petroleo_m3": 9999.0})
    jumps = quality.monthly_jumps(facts(spark, rows, UNIT_BOE_SETTINGS)).orderBy(
        "anio_mes"
    )
    assert [row.salto for row in jumps.collect()] == [False, False, True, False, True]


def test_quality_report_counts_invalid_values_and_lists_checks_in_order(spark):
    rows = [
        {"petroleo_m3": -1.0, "gas_mm3": -1.0, "agua_m3": 3.0},
        {"pozo_id": None, "fecha": None, "empresa": "NONE"},
        {"fecha": date(2024, 1, 2)},
    ]
    report = quality.quality_report(
        facts(spark, rows), Settings(as_of=date(2024, 1, 1))
    )
    assert [row[:3] for row in report.collect()] == [
        ("produccion_negativa", 2, 66.667),
        ("fecha_futura", 1, 33.333),
        ("fecha_invalida", 1, 33.333),
        ("sin_empresa", 1, 33.333),
        ("sin_pozo_id", 1, 33.333),
        ("water_cut_invalido", 1, 33.333),
        ("salto_mensual_brusco", 0, 0.0),
    ]


def test_quality_report_handles_empty_input(spark):
    empty_df = facts(spark, [])
    assert [row[1:3] for row in quality.quality_report(empty_df).collect()] == [
        (0, 0.0)
    ] * 7
    minimal_report = quality.quality_report(empty_df.select("row_ord"))
    assert [row.chequeo for row in minimal_report.collect()] == ["produccion_negativa"]


def test_failed_checks_are_logged(spark, caplog):
    quality.run_checks(facts(spark, [{"pozo_id": None}]))
    assert [record.args[0] for record in caplog.records] == ["sin_pozo_id"]
