"""Tests for date format inference. All periods and files are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.builders import evaluate_column_function
from tests.compare import assert_same_rows
from wellbook.functions.periods import parse_day_and_month, parse_evident_date
from wellbook.settings import Settings
from wellbook.small_tables import create_local_df
from wellbook.sources.intake import SourceLoader
from wellbook.sources.landing import read_landing_folder
from wellbook.sources.tables import Source, read_reports

INFER_LAYOUT_SETTINGS = Settings(infer_date_layouts=True)


def test_parses_unambiguous_date_formats(spark):
    valid = {
        "20240229": date(2024, 2, 29),
        "jAn 1000": date(1000, 1, 1),
        "DEC 9999": date(9999, 12, 1),
    }
    invalid = [
        "20230229",
        "09991231",
        "20241301",
        "2024011",
        "ene 2024",
        "Jan  2024",
        "an  2024",
    ]
    invalid += ["January 2024", "Jan 24", "Jan 2024\n", "", None]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert (
        evaluate_column_function(spark, parse_evident_date, [*valid, *invalid])
        == expected
    )


@pytest.mark.parametrize("day_first", [True, False])
def test_parses_day_and_month_in_either_order(spark, day_first):
    cases = {
        "1/2/2024": (date(2024, 1, 2), date(2024, 2, 1)),
        "29.02.2024": (None, date(2024, 2, 29)),
        "12-31-2024": (date(2024, 12, 31), None),
        **dict.fromkeys(
            "29/2/2023 0/1/2024 1/2/24 1/2/0999 001/2/2024".split(), (None, None)
        ),
    }
    actual = evaluate_column_function(
        spark, lambda text: parse_day_and_month(text, lit(day_first)), [*cases]
    )
    assert actual == [dates[day_first] for dates in cases.values()]


def test_date_order_is_inferred_per_file_and_ambiguity_is_logged(
    spark, tmp_path, caplog
):
    period_by_file = {
        "a": "31/01/2024",
        "b": "01/31/2024",
        "c": "202403",
        "d": "99/99/2024",
    }
    for name, period in period_by_file.items():
        rows = (
            f"1, 01/02/2024 ,Talmarina,1\n2,{period},Orzana,1\n"
            if name < "d"
            else f"1,{period}"
        )
        (tmp_path / f"{name}.csv").write_text(f"idpozo,periodo,cuenca,gas\n{rows}")
    delivery = read_landing_folder(spark, str(tmp_path))
    assert_same_rows(
        delivery.reports_in_scope(INFER_LAYOUT_SETTINGS).select("source_rank", "fecha"),
        [(1, date(2024, 2, 1)), (2, date(2024, 1, 2)), (3, date(2024, 1, 2))],
    )
    assert delivery.date_orders(INFER_LAYOUT_SETTINGS) == {
        1: "dia_mes",
        2: "mes_dia",
        3: "ambiguo",
    }
    assert caplog.messages == [
        "Source 3 has ambiguous dates, which are read month first"
    ]
    assert delivery.reports_in_scope().filter("fecha IS NOT NULL").isEmpty()


def test_date_order_inference_counts_duplicates_and_out_of_scope_rows_and_is_cached(
    spark, tmp_path
):
    rows = [
        ("3/4/2024", "Talmarina"),
        ("1/20/2024", "Talmarina"),
        *[("20/1/2024", "Orzana")] * 2,
    ]
    schema = "row_ord long, idpozo long, periodo string, cuenca string"
    source = Source("s", 1, str(tmp_path / "s"))
    numbered_rows = [(n, n, *row) for n, row in enumerate(rows)]
    create_local_df(spark, numbered_rows, schema).write.parquet(source.path)
    expected = [(0, date(2024, 4, 3)), (1, None)]
    for cache_folder in (None, str(tmp_path), str(tmp_path)):
        loader = SourceLoader(spark, [source], INFER_LAYOUT_SETTINGS, cache_folder)
        assert_same_rows(loader.facts().select("row_ord", "fecha"), expected)
        assert loader.accounts[0].date_order == "dia_mes"
    reports = read_reports(spark, [source], INFER_LAYOUT_SETTINGS).filter("row_ord < 2")
    assert_same_rows(reports.select("row_ord", "fecha"), expected)
