"""The fact table: one enriched, in-scope row per well and date."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, pmod, year

from wellbook.columns import FILE_ORDER_COLUMNS, MEASURES, REPORT_KEY, reorder_columns
from wellbook.functions import metrics
from wellbook.functions.numbers import round_even
from wellbook.functions.periods import month_label
from wellbook.operators.keys import keep_first_per_key
from wellbook.operators.rule_index import with_company_group
from wellbook.operators.scope import filter_scope
from wellbook.settings import DEFAULT_SETTINGS, Settings

# The input columns required by each derived column.
_DERIVED_COLUMN_INPUTS = {
    "anio": {"fecha"},
    "mes": {"fecha"},
    "anio_mes": {"fecha"},
    "boe": {"petroleo_m3", "gas_mm3"},
    "gas_m3": {"gas_mm3"},
    "water_cut_pct": {"petroleo_m3", "agua_m3"},
    "gor": {"petroleo_m3", "gas_mm3"},
}

# A bucket is skewed if its row count exceeds this multiple of the mean bucket size.
_SKEW_FACTOR = 2


def build_facts(reports: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Filter normalised reports by scope, then deduplicate and enrich them, in a single shuffle."""
    return consolidate(filter_scope(reports, settings.scope), settings)


def consolidate(
    scoped_reports: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate and enrich reports that have already been filtered by scope."""
    return enrich(deduplicate(scoped_reports), settings, names=scoped_reports)


def deduplicate(reports: DataFrame) -> DataFrame:
    """Keep one report per well and date: the first row of the highest-precedence source.

    If the well or date column is missing, duplicates cannot be identified and all rows are kept.
    """
    if not set(REPORT_KEY) <= set(reports.columns):
        return reports
    return keep_first_per_key(reports, REPORT_KEY, FILE_ORDER_COLUMNS)


def deduplicate_by_well(reports: DataFrame, num_buckets: int) -> DataFrame:
    """Deduplicate reports and hash-partition them by well into ``num_buckets`` partitions.

    One shuffle does both, unless duplicates or null well IDs would skew a bucket. In that case the
    rows are first deduplicated in an extra shuffle whose key also includes the date.
    """
    if not set(REPORT_KEY) <= set(reports.columns):
        return reports
    bucket_sizes = reports.groupBy(pmod(F.hash("pozo_id"), lit(num_buckets))).count()
    max_bucket_size, total_rows = bucket_sizes.agg(
        F.max("count"), F.sum("count")
    ).first()
    if total_rows and max_bucket_size > _SKEW_FACTOR * total_rows / num_buckets:
        reports = deduplicate(reports)
    return deduplicate(reports.repartition(num_buckets, "pozo_id"))


def enrich(
    reports: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    names: DataFrame | None = None,
) -> DataFrame:
    """Add the parent company group, date parts and production metrics.

    A derived column is skipped if any of its input columns is missing. ``names`` is passed to
    ``with_company_group``.
    """
    available_columns = set(reports.columns)
    if "empresa" in available_columns:
        reports = with_company_group(reports, settings.company_rules, names)
    expressions = _derived_columns(settings)
    derived = {
        name: expressions[name]
        for name, inputs in _DERIVED_COLUMN_INPUTS.items()
        if inputs <= available_columns
    }
    return reorder_columns(reports.withColumns(derived))


@lru_cache
def _derived_columns(settings: Settings) -> dict[str, Column]:
    factors = settings.factors
    report_date = col("fecha")
    oil, gas, water = map(col, MEASURES)
    return {
        "anio": year(report_date),
        "mes": month(report_date),
        "anio_mes": month_label(report_date),
        "boe": metrics.boe(oil, gas, factors),
        "gas_m3": gas * factors.gas_to_m3,
        "water_cut_pct": round_even(metrics.water_cut(oil, water), 2),
        "gor": round_even(metrics.gas_oil_ratio(oil, gas, factors), 1),
    }
