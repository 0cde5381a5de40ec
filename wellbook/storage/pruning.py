"""Pruning filters that limit a table read to the periods affected by a change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull

from wellbook.functions.periods import LAST_YEAR
from wellbook.small_tables import collect_bounded


def collect_distinct_periods(df: DataFrame, column: str) -> list:
    """Collect the distinct non-null years or months in ``column``, in sorted order.

    The result size is bounded by the number of calendar periods.
    """
    rows = collect_bounded(
        df.select(column).distinct(), 12 * LAST_YEAR, "calendar periods"
    )
    return sorted(period for (period,) in rows if period is not None)


def build_period_filter(column: str, periods: Sequence[int | str]) -> Column:
    """Build an ``isin`` filter for ``periods``, using SQL text to avoid one JVM call per value."""
    return expr(
        f"{column} IN ({', '.join(map(repr, periods))})" if periods else "false"
    )


def build_year_filter(df: DataFrame) -> Column:
    """Build a filter matching rows whose ``anio`` is null or appears in ``df``."""
    return build_period_filter("anio", collect_distinct_periods(df, "anio")) | isnull(
        "anio"
    )
