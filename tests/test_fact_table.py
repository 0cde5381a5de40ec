"""Tests for harmonizing, normalizing, scope filtering, deduplicating and enriching synthetic rows."""

from datetime import date

import pytest

from tests import builders
from tests.compare import assert_same_rows
from wellbook.operators.facts import build_facts, deduplicate, enrich
from wellbook.operators.harmonize import canonical_names, make_names_unique
from wellbook.operators.normalize import union_reports
from wellbook.operators.scope import filter_scope
from wellbook.settings import DEFAULT_SETTINGS, Factors, Scope, Settings
from wellbook.small_tables import create_local_df
from wellbook.sources.tables import normalize_source


def source(spark, schema: str, *rows, rank: int = 1):
    numbered_rows = [(index, *row) for index, row in enumerate(rows)]
    return normalize_source(
        create_local_df(spark, numbered_rows, f"row_ord bigint, {schema}"), rank
    )


@pytest.mark.parametrize(
    ("header", "expected"),
    [
        ([" SIGLA ", "IdPozo", "Nota de carga"], ["sigla", "pozo_id", "nota de carga"]),
        (["idpozo", "pozo_id"], ["idpozo", "pozo_id"]),
        (["AÑO", "Formación", "gas", "gas"], ["anio", "formacion", "gas_mm3", "gas"]),
    ],
)
def test_only_top_priority_column_alias_is_renamed(header, expected):
    assert canonical_names(header, DEFAULT_SETTINGS.spellings) == expected


def test_conflicting_column_names_get_a_suffix():
    names = make_names_unique(["nota", "nota", "boe", "", "empresa", "empresa"])
    assert names == ["nota", "nota_2", "boe_2", "columna_2", "empresa", "empresa_2"]


def test_missing_column_stays_null_but_null_value_gets_a_default(spark):
    full_df = source(spark, "idpozo int, campo string, agua string", (7, None, None))
    sparse_df = source(spark, "sigla string", (" 007 ",), rank=2)
    reports = union_reports([full_df, sparse_df]).select(
        "pozo_id", "yacimiento", "agua_m3"
    )
    assert_same_rows(reports, [("7", "NAN", 0.0), ("007", None, None)])


def test_passthrough_columns_with_conflicting_types_are_cast_to_string(spark):
    int_df = source(spark, "`a.b` int", (1,))
    string_df = source(spark, "`a.b` string", ("x",))
    assert_same_rows(
        union_reports([int_df, string_df]).select("`a.b`"), [("1",), ("x",)]
    )


def test_parses_integer_and_date_periods(spark):
    int_df = source(spark, "periodo int", (202403,))
    date_df = source(spark, "fecha date", (date(2024, 3, 31),))
    actual = union_reports([int_df, date_df]).select("fecha")
    assert_same_rows(actual, [(date(2024, 3, 1),), (date(2024, 3, 31),)])


@pytest.mark.parametrize(
    ("schema", "rows", "kept"),
    [
        (
            "cuenca string, formacion string, tipo_recurso string",
            [
                ("Talmarina", "pizarra honda sur", "convencional"),
                ("Talmarina", None, "no convencional"),
                ("Talmarina", "none", "no convencional"),
                ("Talmarina", "tosca", "no convencional"),
                ("Talmarina", "", None),
                ("Orzana", "pizarra honda", "no convencional"),
                (None, "pizarra honda", "no convencional"),
            ],
            [0, 1, 2],
        ),
        (
            "tipo_recurso string",
            [("No Convencional",), ("Convencional",), (None,)],
            [0],
        ),
        ("formacion string", [("pizarra honda",), (None,)], [0]),
        ("cuenca string", [("talmarina",), ("orzana",)], [0]),
        ("empresa string", [("anyone",)], [0]),
    ],
)
def test_scope_filter_uses_columns_available_in_each_source(spark, schema, rows, kept):
    source_df = source(spark, schema, *rows)
    other_df = source(
        spark, "cuenca string, formacion string, tipo_recurso string", rank=2
    )
    for reports in (source_df, union_reports([source_df, other_df])):
        assert (
            sorted(row.row_ord for row in filter_scope(reports, Scope()).collect())
            == kept
        )


def test_deduplicate_keeps_lowest_source_rank_then_earliest_row(spark):
    reports = builders.reports(
        spark,
        [
            {"source_rank": 2, "row_ord": 1},
            {"row_ord": 9},
            {"row_ord": 5},
            {"row_ord": 6, "fecha": date(2024, 1, 31)},
            {"row_ord": 7, "pozo_id": None},
            {"row_ord": 8, "pozo_id": None},
        ],
    )
    deduplicated_df = deduplicate(reports.repartition(5))
    assert_same_rows(
        deduplicated_df.select("source_rank", "row_ord"), [(1, 5), (1, 6), (1, 7)]
    )
    assert_same_rows(deduplicate(deduplicated_df), deduplicated_df)


def test_scope_filter_is_applied_before_deduplication(spark):
    facts = builders.facts(spark, [{"cuenca": "ORZANA"}, {"petroleo_m3": 5.0}])
    assert_same_rows(facts.select("petroleo_m3"), [(5.0,)])


def test_deduplication_is_skipped_without_a_well_column(spark):
    assert (
        build_facts(source(spark, "periodo string", ("202401",), ("202401",))).count()
        == 2
    )


def test_metrics(spark):
    volumes = [(50.0, 1.0, 50.0), (0.0, 3.0, 0.0), (-10.0, -1.0, 20.0), (3.0, 1.0, 6.0)]
    rows = [
        dict(zip(("petroleo_m3", "gas_mm3", "agua_m3"), row, strict=True))
        for row in volumes
    ]
    metrics = enrich(builders.reports(spark, rows)).select(
        "boe", "gas_m3", "water_cut_pct", "gor"
    )
    assert_same_rows(
        metrics,
        [
            (6200.0, 1000.0, 50.0, 20.0),
            (17658.0, 3000.0, None, None),
            (-5949.0, -1000.0, 200.0, None),
            (5905.0, 1000.0, 66.67, 333.3),
        ],
    )


def test_scope_and_factors_are_configurable(spark):
    settings = Settings(
        scope=Scope("ORZANA", "TOSCA"), factors=Factors(gas_to_boe=5.886)
    )
    rows = [{}, {"cuenca": "ORZANA", "formacion": "TOSCA RUBIA", "gas_mm3": 1000.0}]
    assert_same_rows(builders.facts(spark, rows, settings).select("boe"), [(5886.0,)])


def test_derived_columns_are_omitted_when_inputs_are_missing(spark):
    facts = enrich(source(spark, "gas string, nota string", ("1", "x")))
    assert facts.columns == ["source_rank", "row_ord", "gas_mm3", "gas_m3", "nota"]
