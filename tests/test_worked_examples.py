"""Tests against hand-computed results, using synthetic rows that cover ties, nulls and gaps."""

from datetime import UTC, date, datetime

from tests import builders
from tests.compare import assert_same_rows
from wellbook.operators import (
    cohorts,
    filing,
    history,
    identity,
    market,
    reconciliation,
)
from wellbook.operators.undated import undated_reports
from wellbook.settings import DEFAULT_SETTINGS, Factors, Settings
from wellbook.small_tables import create_local_df
from wellbook.sources.tables import normalize_source

# Treat one cubic metre of oil as one BOE to keep the expected values easy to compute.
SIMPLE_SETTINGS = Settings(factors=Factors(oil_to_boe=1), full_year_months=2)
BETA = {"empresa": "BETA"}


def facts(spark, rows):
    """Build a fact DataFrame from (company, well, year, month, oil) tuples."""
    records = [
        {"empresa": company, "pozo_id": well, "petroleo_m3": float(oil)}
        | {"fecha": year and date(year, month, 1)}
        for company, well, year, month, oil in rows
    ]
    return builders.facts(spark, records, SIMPLE_SETTINGS)


def filings(spark, rows):
    return history.filings(builders.history(spark, rows))


def entered(month: int, day: int, hour: int = 0) -> dict:
    return {"fechaingreso": datetime(2020, month, day, hour, tzinfo=UTC)}


def test_trailing_production(spark):
    rows = [("A", "1", 2023, 2, 10), ("A", "2", 2023, 3, 0), ("A", None, 2023, 12, 5)]
    rows += [
        ("A", "3", 2024, 2, 15),
        ("A", "3", 2024, 3, 15),
        ("A", "1", None, None, 99),
    ]
    assert_same_rows(
        market.trailing_production(facts(spark, rows)),
        [
            ("A", "2023-02", 10.0, 10.0, 10.0, 1, None, None),
            ("A", "2023-03", 0.0, 10.0, 10.0, 2, None, None),
            ("A", "2023-12", 5.0, 15.0, 15.0, 2, None, None),
            ("A", "2024-02", 15.0, 15.0, 20.0, 2, 10.0, 50.0),
            ("A", "2024-03", 15.0, 30.0, 35.0, 1, 0.0, None),
        ],
    )


def test_market_share_shift(spark):
    rows = [("A", "1", 2020, 1, 40), ("B", "2", 2020, 2, 40), ("C", "3", 2020, 2, 20)]
    rows += [("A", "1", 2021, 1, 25), ("D", None, 2021, 2, 75), ("A", "1", 2023, 1, 9)]
    assert_same_rows(
        market.market_share_shift(
            facts(spark, [*rows, ("B", "2", None, None, 9)]), SIMPLE_SETTINGS
        ),
        [
            (2021, "A", 25.0, 40.0, -15.0, 2, 1, True),
            (2021, "B", 0.0, 40.0, -40.0, None, 1, True),
            (2021, "C", 0.0, 20.0, -20.0, None, 3, True),
            (2021, "D", 75.0, 0.0, 75.0, 1, None, True),
        ],
    )


def test_restated_totals(spark):
    rows = [
        {"prod_pet": 10.0} | entered(2, 29, 23),
        {"prod_pet": 12.0} | entered(2, 29, 23),
        {"prod_pet": 9.0} | entered(3, 1),
        {"idpozo": 2, "prod_pet": 5.0} | entered(3, 1),
        {"idpozo": 3, "prod_pet": 70.0},
        {"mes": 4, "prod_pet": None} | entered(5, 2),
    ]
    assert_same_rows(
        filing.restated_totals(filings(spark, rows)),
        [
            ("2020-01", 2, 1, 1, 12.0, 5.0, -3.0, 14.0),
            ("2020-04", 1, 0, 0, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_filing_delay(spark):
    rows = [entered(2, 10), entered(2, 10) | BETA, entered(6, 1), {"idpozo": 5}]
    rows += [{"idpozo": 2} | entered(3, 2), {"idpozo": 3} | entered(3, 3)]
    rows += [{"mes": 4} | entered(4, 29)]
    actual = filing.filing_delay(filings(spark, rows), DEFAULT_SETTINGS)
    assert_same_rows(actual, [(2020, "Alfa", 4, 10, 32, 32, 1)])


def test_missing_filers(spark):
    rows = [
        {"prod_pet": 7.0},
        {"prod_pet": 99.0},
        {"idpozo": 2},
        {"idpozo": None, "mes": 9},
    ]
    rows += [{"idpozo": 2, "mes": 2, "prod_pet": None} | BETA, {"mes": 4}]
    assert_same_rows(
        filing.missing_filers(builders.months(spark, rows), DEFAULT_SETTINGS),
        [("2020-02", "Alfa", 2, 1, 7.0, False), ("2020-03", "Beta", 1, 1, 0.0, True)],
    )


def test_label_crosswalk(spark):
    filing_rows = [
        {"idpozo": 7, "mes": 2},
        {"idpozo": 6, "mes": 2},
        {"idpozo": None, "mes": 3},
    ]
    filing_rows = [
        row | {"sigla": " ab-1"} for row in (*filing_rows, {"idpozo": 8, "mes": 6})
    ]
    report_rows = [
        {"pozo_id": "Ab-1", "fecha": date(2020, month, 15)} for month in (1, 2, 5, 6)
    ]
    report_rows += [{"pozo_id": "Ab-1", "fecha": None}, {"pozo_id": "7"}]
    actual = identity.label_crosswalk(
        builders.reports(spark, report_rows), filings(spark, filing_rows)
    )
    expected = [(0, None, None), (1, 7, 0), (2, 7, 3), (3, 8, 0)]
    assert_same_rows(actual.select("row_ord", "idpozo", "meses_atras"), expected)


def test_drilling_treadmill_tolerates_outlier_and_missing_december(spark):
    rows = builders.oil_series(1, [100] * 11 + [1000] + [60] * 11)
    rows += builders.oil_series(2, [None] * 9 + [10, 20, 20], first_year=2021)
    rows += [{"idpozo": 3, "anio": 2021, "prod_pet": None}, {"anio": 2023, "mes": 12}]
    actual = cohorts.drilling_treadmill(builders.months(spark, rows))
    assert_same_rows(actual, [(2021, 100.0, 40.0, 20.0, 2, 4.0)])


def test_renumbered_new_wells(spark):
    labels = [(1, "A-1", 1), (2, "a-1", 1), (3, None, 1)]
    labels += [(4, "A-1", 5), (5, "S/D", 5), (6, "S/D", 5)]
    history_df = builders.history(
        spark, [{"idpozo": n, "sigla": s, "mes": m} for n, s, m in labels]
    )
    actual = identity.renumbered_new_wells(
        history.filings(history_df), identity.well_identity(history_df)
    )
    assert_same_rows(actual, [("2020-01", 3, 2, 1), ("2020-05", 3, 2, 1)])


def test_history_cutoff_uses_last_year_not_as_of_and_exclusions_are_counted(spark):
    history_df = builders.history(
        spark, [{}, {"anio": 2021, "prod_pet": 4.0}, {"anio": 9}, {"mes": None}]
    )
    assert history.filings(history_df, Settings(as_of=date(2019, 1, 1))).count() == 2
    assert_same_rows(
        history.history_exclusions(history_df, Settings(last_year=2020)),
        [
            ("incluida", 1, 0.0),
            ("anio_posterior", 1, 4.0),
            ("anio_anterior", 1, 0.0),
            ("sin_mes", 1, 0.0),
        ],
    )


def test_undated_reports(spark):
    reasons = {None: "ausente", " ": "ausente", "2024-1": "formato", "000000": "anio"}
    reasons |= {" 202413": "mes", "2024/00/40": "mes", "2026-02-30": "dia_hora"}
    schema = "row_ord bigint, idpozo int, empresa string, periodo string, petroleo int, gas int"
    rows = [
        (n, None, "Alfa", period, 0, 0) for n, period in enumerate([*reasons, "202401"])
    ]
    actual = undated_reports(
        normalize_source(create_local_df(spark, rows, schema), 2), [1]
    )
    expected = [(period, reason, period is None) for period, reason in reasons.items()]
    assert_same_rows(actual.select("periodo", "motivo", "conservada"), expected)


def test_reconciliation(spark):
    missing_attributes = {"cuenca": None, "formacion": "NAN", "yacimiento": ""}
    reports = builders.reports(
        spark,
        [
            {"pozo_id": "009", "yacimiento": "LOMA B", "petroleo_m3": 1.0},
            {"pozo_id": "ab-1", "fecha": date(2024, 1, 31)},
            {"pozo_id": "4", "fecha": date(2024, 3, 1)} | missing_attributes,
            {"pozo_id": "zz"} | missing_attributes,
            {"pozo_id": "5", "cuenca": None},
            {"pozo_id": None},
        ],
    )
    crosswalk = create_local_df(
        spark, [(1, 1, 4)], "source_rank int, row_ord long, idpozo long"
    )
    root_ids = create_local_df(spark, [(4, 4), (9, 4)], "idpozo long, pozo_raiz long")
    resolved_reports = reconciliation.with_physical_well(reports, crosswalk, root_ids)
    master = reconciliation.well_master(resolved_reports, SIMPLE_SETTINGS.scope)
    months = reconciliation.reconciled_months(resolved_reports, master, SIMPLE_SETTINGS)
    assert_same_rows(
        months.select("pozo", "anio_mes", "yacimiento", "informes", "boe"),
        [
            ("4", "2024-01", "LOMA A", 2, 1.0),
            ("4", "2024-03", "LOMA A", 1, 0.0),
            ("ZZ", "2024-01", None, 1, 0.0),
        ],
    )
    counts = reconciliation.reconciliation_counts(
        reports, resolved_reports, master, months
    )
    assert_same_rows(counts, [(1, 3, 1, 1, 1)])
