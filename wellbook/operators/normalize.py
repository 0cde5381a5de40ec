"""Type casting and cleaning of harmonised sources, and their union into one reports table.

Normalisation never drops a row. It distinguishes a column missing from the source (null) from an
empty value (``NAN`` for text, 0 for volumes). The play filter relies on this distinction.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    upper,
    when,
)
from pyspark.sql.types import IntegralType, NumericType

from wellbook.columns import (
    DIMENSIONS,
    REPORTED_PERIOD,
    MEASURES,
    PERIOD_COLUMNS,
    RECOGNISED_COLUMNS,
    REPORT_TYPES,
    reorder_columns,
    present,
    quoted,
)
from wellbook.functions.numbers import finite_or_null, null_to_zero, parse_number
from wellbook.functions.periods import date_from_parts, parse_date_parts, parse_period
from wellbook.functions.text import normalize_case, strip
from wellbook.settings import DEFAULT_SETTINGS, Settings

# The columns that a source may provide as numeric types rather than strings.
_NUMERIC_COLUMN_TYPES = {
    **dict.fromkeys(("pozo_id", "anio", "mes_num"), IntegralType),
    **dict.fromkeys(MEASURES, NumericType),
}


def normalize(source: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Convert a harmonised source to reports with a well ID, date, clean text and numeric volumes.

    Missing columns are not added, and unrecognised ones are passed through.
    """
    return parse_cells(strip_cells(with_filed_period(source)), settings)


def with_filed_period(source: DataFrame) -> DataFrame:
    """Preserve the raw period, falling back to ``<year>-<month>`` with null parts left empty."""
    candidates = [col(name).cast("string") for name in present(source, "periodo")]
    if len(part_columns := present(source, "anio", "mes_num")) == 2:
        part_strings = [
            coalesce(col(name).cast("string"), lit("")) for name in part_columns
        ]
        candidates.append(concat_ws("-", *part_strings))
    return (
        source.withColumn(REPORTED_PERIOD, coalesce(*candidates))
        if candidates
        else source
    )


def parse_cells(
    source: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    null_means_absent: bool = False,
) -> DataFrame:
    """Parse and clean the output of ``strip_cells``, as the final step of ``normalize``.

    Set ``null_means_absent`` for rows from files with different headers, where a null means that
    the row's file lacks the column. Those nulls are then preserved.
    """
    is_text = {name: data_type == "string" for name, data_type in source.dtypes}
    cleaned = {
        name: _clean_column(name, is_text[name], null_means_absent)
        for name in present(source, "pozo_id", *DIMENSIONS, *MEASURES)
    }
    if (parsed_date := report_date(source, settings, null_means_absent)) is not None:
        cleaned["fecha"] = parsed_date
    return source.withColumns(cleaned).drop(*PERIOD_COLUMNS)


def strip_cells(source: DataFrame) -> DataFrame:
    """Cast recognised columns to trimmed strings, unless they have the expected numeric type.

    This is a separate step because parsing references each column several times. Repeating the trim
    at every reference would make the generated code too large for the JVM to compile.
    """
    stripped = {
        field.name: _strip_column(field.name)
        for field in source.schema
        if field.name in RECOGNISED_COLUMNS
        and not isinstance(field.dataType, _NUMERIC_COLUMN_TYPES.get(field.name, ()))
    }
    return source.withColumns(stripped)


def measure_value(name: str, is_text: bool) -> Column:
    """Parse a measure as a finite number, or null. Apply after ``strip_cells``."""
    return (
        parse_number(col(name)) if is_text else finite_or_null(col(name).cast("double"))
    )


def report_date(
    source: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    null_means_absent: bool = False,
) -> Column | None:
    """Parse the date from the period if present, else year and month. Apply after ``strip_cells``."""
    types = dict(source.dtypes)
    from_parts = None
    if "anio" in types and "mes_num" in types:
        from_parts = _date_from_year_month(
            "string" in (types["anio"], types["mes_num"])
        )
    if "periodo" not in types:
        return from_parts
    from_period = _date_from_period(settings.extra_period_formats)
    if null_means_absent:
        return when(isnotnull("periodo"), from_period).otherwise(from_parts)
    return from_period


def union_reports(sources: Sequence[DataFrame]) -> DataFrame:
    """Union normalised sources by column name, filling missing columns with null.

    A pass-through column whose type differs between sources is cast to string.
    """
    types_by_name = defaultdict(set)
    for source in sources:
        for name, data_type in source.dtypes:
            types_by_name[name].add(data_type)
    mixed_type_columns = [
        name for name, types in types_by_name.items() if len(types) > 1
    ]

    def align_types(source: DataFrame) -> DataFrame:
        string_casts = {
            name: col(quoted(name)).cast("string")
            for name in present(source, *mixed_type_columns)
        }
        return source.withColumns(string_casts) if string_casts else source

    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(align_types, sources),
    )
    return reorder_columns(combined)


def with_all_report_columns(reports: DataFrame) -> DataFrame:
    """Add any missing canonical columns as typed nulls."""
    missing_columns = REPORT_TYPES.keys() - set(reports.columns)
    null_columns = {
        name: lit(None).cast(REPORT_TYPES[name]) for name in missing_columns
    }
    return reorder_columns(reports.withColumns(null_columns))


# Sources share most of their columns, so each expression below is built once and cached.


@lru_cache
def _strip_column(name: str) -> Column:
    return strip(col(name).cast("string"))


@lru_cache
def _clean_column(name: str, is_text: bool, keep_null: bool) -> Column:
    if name in DIMENSIONS:
        return upper(name) if keep_null else normalize_case(col(name))
    if name in MEASURES:
        volume = null_to_zero(measure_value(name, is_text))
        return when(isnotnull(name), volume) if keep_null else volume
    return nullif(name, lit("")) if is_text else col(name).cast("string")


@lru_cache
def _date_from_period(extra_formats: tuple[str, ...]) -> Column:
    return parse_period(col("periodo"), extra_formats)


@lru_cache
def _date_from_year_month(is_text: bool) -> Column:
    year, month = col("anio"), col("mes_num")
    if is_text:
        return parse_date_parts(year.cast("string"), month.cast("string"))
    return date_from_parts(year, month)
