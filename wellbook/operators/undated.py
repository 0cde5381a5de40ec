"""Classify reports with a missing or invalid date by failure reason."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    when,
)

from wellbook.columns import FILE_ORDER_COLUMNS, REPORTED_PERIOD
from wellbook.functions.periods import FIRST_YEAR, LAST_YEAR
from wellbook.functions.text import strip
from wellbook.operators.facts import deduplicate, enrich
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.storage.workspace import materialize

# Supported period formats, plus periods built from separate year and month columns.
# These patterns check the format only, not the value ranges.
_DATE_LAYOUTS_PATTERN = r"\A\d{4}(?:-?\d\d|/\d\d/\d\d|-\d\d-\d\d(?: \d\d:\d\d:\d\d)?)\z"
_LEADING_MONTH_PATTERN = r"\A(\d{4})\D?(\d\d)"
_YEAR_MONTH_PATTERN = r"\A(-?\d+)-(-?\d+)\z"


def undated_reports(
    reports: DataFrame,
    year_month_source_ranks: Collection[int],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each undated report with its raw period, failure reason and whether it is a fact row.

    Deduplication keeps one undated report per well, so the quality report counts only those
    flagged ``conservada``. ``motivo`` is the first matching reason among ``ausente``, ``formato``,
    ``anio``, ``mes`` and ``dia_hora``.

    Args:
        reports: Normalised, in-scope reports, including duplicates.
        year_month_source_ranks: Ranks of sources with year and month columns instead of a period.
        settings: The company rules and conversion factors.
    """
    required_cols = (
        *FILE_ORDER_COLUMNS,
        "pozo_id",
        "fecha",
        "empresa_grupo",
        "boe",
        REPORTED_PERIOD,
    )
    undated_df = materialize(
        enrich(reports.filter(isnull("fecha")), settings).select(*required_cols)
    )
    deduplicated_df = deduplicate(undated_df).select(
        *FILE_ORDER_COLUMNS, lit(True).alias("survives")
    )
    period = coalesce(strip(col(REPORTED_PERIOD)), lit(""))
    year_month_reason = when(
        period.rlike(_YEAR_MONTH_PATTERN),
        _invalid_date_field(period, _YEAR_MONTH_PATTERN),
    ).otherwise("ausente")
    reason = (
        when(col("source_rank").isin(*year_month_source_ranks), year_month_reason)
        .when(period == "", "ausente")
        .when(~period.rlike(_DATE_LAYOUTS_PATTERN), "formato")
        .otherwise(_invalid_date_field(period, _LEADING_MONTH_PATTERN))
    )
    return undated_df.join(deduplicated_df, list(FILE_ORDER_COLUMNS), "left").select(
        *FILE_ORDER_COLUMNS,
        "pozo_id",
        "empresa_grupo",
        "boe",
        col(REPORTED_PERIOD).alias("periodo"),
        reason.alias("motivo"),
        isnotnull("survives").alias("conservada"),
    )


def _invalid_date_field(period: Column, pattern: str) -> Column:
    year, month = (regexp_extract(period, pattern, n).cast("double") for n in (1, 2))
    return (
        when(~year.between(FIRST_YEAR, LAST_YEAR), "anio")
        .when(~month.between(1, 12), "mes")
        .otherwise("dia_hora")
    )
