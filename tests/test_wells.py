"""Tests for per-well analyses, using synthetic histories and hand-computed expected results."""

from datetime import date

import pytest

from tests import builders
from tests.builders import months, oil_series
from tests.compare import assert_same_rows
from wellbook.models.first_year import first_year_forecast
from wellbook.operators import cohorts, market, wells
from wellbook.operators.history import well_months_from_facts
from wellbook.settings import DEFAULT_SETTINGS


def first(month: int) -> date:
    return date(2020, month, 1)


def test_downtime_type_change_starts_new_spell(spark):
    spells = wells.downtime_spells(
        months(spark, oil_series(1, [5, 0, 0, None, None, 0, 7, 0]))
    )
    assert_same_rows(
        spells.drop("idpozo"),
        [
            (first(2), first(3), "parado", 2, 5.0, None, False),
            (first(4), first(5), "sin_informe", 2, 0.0, 0.0, False),
            (first(6), first(6), "parado", 1, None, 7.0, False),
            (first(8), first(8), "parado", 1, 7.0, None, True),
        ],
    )


def test_outlier_baseline_excludes_current_row(spark):
    rows = oil_series(1, [10, 12, 500, 0, 14, 16]) + oil_series(2, [10, 500, 10])
    outliers = wells.production_outliers(months(spark, rows))
    assert_same_rows(outliers, [(1, first(3), "prod_pet", 500.0, 13.0, 4, "pico")])


def test_milestones_are_measured_from_first_oil(spark):
    milestones = wells.well_milestones(
        months(spark, oil_series(1, [0, 40, 80, None, 80, 0, 40]))
    )
    assert_same_rows(milestones, [(1, first(2), 80.0, 1, 120.0, None, None, 5)])


def test_returning_operator_starts_new_tenure_and_short_tenure_is_not_a_transfer(spark):
    companies = ["A", "A", None, "A", "B", "A", "A", "A", "C", "C", "C"]
    history = months(
        spark,
        [{"mes": n, "empresa": company} for n, company in enumerate(companies, 1)],
    )
    tenures = wells.operator_tenures(history, DEFAULT_SETTINGS).select(
        "empresa_grupo", "hasta", "meses"
    )
    expected = [
        ("A", first(5), 3),
        ("B", first(6), 1),
        ("A", first(9), 3),
        ("C", None, 3),
    ]
    assert_same_rows(tenures, expected)
    assert_same_rows(
        wells.operator_transfers(history, DEFAULT_SETTINGS), [(2020, "A", "C", 1)]
    )


def test_production_bridge_balances_across_missing_month(spark):
    rows = oil_series(1, [100, 50, None, 80]) + oil_series(2, [None, 10, None, 10, 30])
    bridge = market.production_bridge(months(spark, rows)).collect()
    assert len(bridge) == 5
    for row in bridge:
        gains = row.nuevos + row.reanudados + row.subas
        losses = row.bajas + row.salidas
        assert row.boe == row.boe_anterior + gains - losses


def test_well_survival_treats_producing_wells_as_censored(spark):
    oil_by_well = {
        1: [5] * 3 + [0] * 21,
        2: [5] * 6,
        3: [None] * 11 + [5] * 4,
        4: [5] * 24,
    }
    rows = [
        row
        for well, volumes in oil_by_well.items()
        for row in oil_series(well, volumes)
    ]
    curve = cohorts.well_survival(months(spark, rows)).drop("cohorte")
    assert_same_rows(
        curve, [(2, 4, 1, 0.75), (3, 3, 0, 0.75), (5, 2, 1, 0.375), (23, 1, 0, 0.375)]
    )


def test_well_analyses_run_on_fact_table(spark):
    rows = [
        {"pozo_id": "LA-1(h)", "fecha": first(n), "petroleo_m3": 10.0}
        for n in (1, 2, 3)
    ]
    rows.append(
        {
            "pozo_id": "LA-1(h)",
            "fecha": date(2020, 3, 31),
            "source_rank": 2,
            "row_ord": -1,
        }
    )
    forecast = first_year_forecast(
        well_months_from_facts(builders.facts(spark, rows))
    ).first()
    assert (forecast.idpozo, forecast.petroleo_3m) == ("LA-1(h)", 30.0)
    assert forecast.prediccion == pytest.approx(120)
