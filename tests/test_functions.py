"""Tests for column expressions. Malformed strings are synthetic and deliberately corrupted."""

import sys
from datetime import UTC, date, datetime

import numpy as np
import pytest

from tests.builders import evaluate_column_function
from wellbook.functions import metrics, numbers, periods, text
from wellbook.functions.companies import company_group
from wellbook.operators.rule_index import assign_name_groups
from wellbook.settings import rules_from

NBSP = chr(0xA0)


def test_whitespace_matches_unicode_definition():
    separators = set(map(chr, range(0x1C, 0x20)))
    spaces = {chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces - separators


def test_strip_matches_python_for_any_leading_and_trailing_characters(spark):
    edge_chars = [
        "",
        "a",
        "!",
        "~",
        "é",
        "à",
        "\x00",
        "\x7f",
        chr(0x200B),
        *text.WHITE_SPACE,
    ]
    values = [
        left + middle + right
        for left in edge_chars
        for middle in ("", "x y")
        for right in edge_chars
    ]
    assert evaluate_column_function(spark, text.strip, values) == [
        v.strip(text.WHITE_SPACE) for v in values
    ]


def test_clean_text_keeps_accents_and_inner_spaces(spark):
    values = [f"\t río  seco{NBSP}", None, " ", "straße"]
    assert evaluate_column_function(spark, text.clean_text, values) == [
        "RÍO  SECO",
        "NAN",
        "",
        "STRASSE",
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_number(spark, spark_conf, ansi):
    spark_conf("spark.sql.ansi.enabled", ansi)
    valid = {
        "+15": 15,
        ".5": 0.5,
        "7.": 7,
        "1.2E+03": 1200,
        "-3": -3,
        "1e308": 1e308,
        "1e-999": 0,
    }
    invalid = [
        "1,5",
        "30d",
        "1f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "",
        ".",
        "1\n",
        None,
    ]
    assert evaluate_column_function(spark, numbers.parse_number, list(valid)) == list(
        valid.values()
    )
    assert evaluate_column_function(spark, numbers.parse_number, invalid) == [
        None
    ] * len(invalid)


def test_round_even_matches_numpy(spark):
    values = (np.arange(-5000, 5000) / 1000).tolist()
    rounded = evaluate_column_function(
        spark, lambda value: numbers.round_even(value, 2), values, "double"
    )
    assert rounded == np.round(values, 2).tolist()


def test_round_aggregate_ignores_floating_point_error_at_ties(spark):
    near_tie_values = [
        float(np.nextafter(1234.25, target)) for target in (0, 1234.25, 9999)
    ]
    values = [*near_tie_values, 1234.250001, 0.0, -0.35]
    rounded = evaluate_column_function(
        spark, lambda value: numbers.round_aggregate(value, 1), values, "double"
    )
    assert rounded == [1234.2, 1234.2, 1234.2, 1234.3, 0.0, -0.4]


@pytest.mark.parametrize("ansi", [True, False])
def test_each_period_is_parsed_independently(spark, spark_conf, ansi):
    spark_conf("spark.sql.ansi.enabled", ansi)
    valid = {
        "202401": date(2024, 1, 1),
        "2024-02": date(2024, 2, 1),
        "2024/02/29": date(2024, 2, 29),
        "2024-03-10 02:30:00": date(2024, 3, 10),
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [
        "202413",
        "2023-02-29",
        "2024-1",
        "0999-12",
        "2024-01-01 24:00:00",
        "2024",
        "",
        None,
    ]
    assert evaluate_column_function(
        spark, periods.parse_period, [*valid, *invalid]
    ) == [*valid.values(), *[None] * 8]


def test_built_in_period_formats_take_precedence_over_extra_formats(spark):
    def parse(value):
        return periods.parse_period(value, ["dd/MM/yyyy", "yyyy-dd-MM"])

    values = [
        "31/01/2024",
        "2024-02-03",
        "31/02/2024",
        "1/2/2024",
        "31/01/2024 x",
        "01/01/0024",
    ]
    assert evaluate_column_function(spark, parse, values) == [
        date(2024, 1, 31),
        date(2024, 2, 3),
        *[None] * 4,
    ]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 1, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 9, tzinfo=UTC),
    ]
    assert evaluate_column_function(
        spark, periods.utc_date, timestamps, "timestamp"
    ) == [ts.date() for ts in timestamps]


def test_company_rules_match_literal_substrings_in_order(spark):
    rules = rules_from(
        {"Alfa": ["ALFA", "ASUR"], "Beta": ["BETA", "B Y C "], "Dot": ["S.L"]}
    )
    expected = {
        "BETA ASUR": ("Alfa", 2),
        "ALFABETO": ("Alfa", 1),
        "B Y C NORTE": ("Beta", 4),
        "B Y C": ("B", None),
        "SOL": ("Sol", None),
        "AB-SUR S.A.": ("Ab-sur", None),
        f"ÑANDÚ{NBSP}OIL": ("Ñandú", None),
        "": ("Otra", None),
        None: ("Nan", None),
    }
    groups = evaluate_column_function(
        spark, lambda _: company_group("value", rules), list(expected)
    )
    assert groups == [group for group, _ in expected.values()]
    assigned_df = assign_name_groups(
        spark.createDataFrame(zip(expected), "empresa string"), rules
    )
    assert {row.empresa: row[1:] for row in assigned_df.collect()} == expected


def test_water_cut_at_threshold_maps_to_later_stage(spark):
    water_cuts = [29.9, 30.0, 60.0, None]
    stages = evaluate_column_function(
        spark, lambda cut: metrics.well_stage(cut, (30, 60)), water_cuts, "double"
    )
    assert stages == [
        "Temprano (<30%)",
        "Intermedio (30-60%)",
        "Maduro (>60%)",
        "Sin datos",
    ]


def test_round_aggregate_avoids_double_rounding_of_large_sums(spark):
    sums = [30_000_000_000.13, 30_000_000_000.15]
    rounded = evaluate_column_function(
        spark, lambda value: numbers.round_aggregate(value, 1), sums, "double"
    )
    assert rounded == [30_000_000_000.1, 30_000_000_000.2]
