"""Period parsing and date arithmetic. Only the current date depends on the session time zone.

A *month index* is ``year * 12 + month - 1``, so that differences count calendar months.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    current_date,
    date_from_unix_date,
    floor,
    instr,
    lit,
    lower,
    make_date,
    regexp_replace,
    replace,
    try_to_date,
    unix_seconds,
    when,
)

FIRST_YEAR, LAST_YEAR = 1000, 9999
SECONDS_PER_DAY = 86_400

# Placeholder period label for reports that include rows with no date.
UNDATED_LABEL = "sin_fecha"

_YEAR_PATTERN = "[1-9][0-9]{3}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_COMPACT_MONTH_PATTERN = rf"\A{_YEAR_PATTERN}\d\d\z"
_DASHED_MONTH_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d\z"
_DATE_PARTS_PATTERN = rf"\A0*{_YEAR_PATTERN}-0*(?:1[0-2]|[1-9])\z"
_FULL_DATE_PATTERN = (
    rf"\A{_YEAR_PATTERN}(?:-\d\d-\d\d(?: {_TIME_PATTERN})?|/\d\d/\d\d)\z"
)
_COMPACT_DATE_PATTERN = rf"\A{_YEAR_PATTERN}\d{{4}}\z"
_MONTH_NAMES = "jan feb mar apr may jun jul aug sep oct nov dec"
_NAMED_MONTH_PATTERN = rf"\A(?i:{_MONTH_NAMES.replace(' ', '|')}) {_YEAR_PATTERN}\z"
_YEAR_LAST_PATTERN = rf"\A(\d\d?)[/.-](\d\d?)[/.-]({_YEAR_PATTERN})\z"


def parse_period(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a stripped period string as a date, or return null. The format is detected per value.

    ``yyyyMM`` and ``yyyy-MM`` give the first day of the month. ``yyyy-MM-dd``, ``yyyy/MM/dd`` and
    ``yyyy-MM-dd HH:mm:ss`` keep their day. ``extra_formats`` are tried as fallbacks.
    """
    iso_text = (
        when(
            text.rlike(_COMPACT_MONTH_PATTERN),
            concat_ws("-", text.substr(1, 4), text.substr(5, 2)),
        )
        .when(text.rlike(_DASHED_MONTH_PATTERN), text)
        .when(
            text.rlike(_FULL_DATE_PATTERN),
            replace(text.substr(1, 10), lit("/"), lit("-")),
        )
    )
    fallback_dates = [try_to_date(text, pattern) for pattern in extra_formats]
    in_range_dates = [
        when(F.year(day).between(FIRST_YEAR, LAST_YEAR), day) for day in fallback_dates
    ]
    return coalesce(iso_text.try_cast("date"), *in_range_dates)


def parse_evident_date(text: Column) -> Column:
    """Parse stripped ``yyyyMMdd`` or English ``MMM yyyy`` (as day 1) as a date, or return null."""
    month = instr(lit(_MONTH_NAMES), lower(text.substr(1, 3))) / 4 + 1
    compact = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    named = concat_ws("-", text.substr(5, 4), month.cast("int"))
    iso_text = when(text.rlike(_COMPACT_DATE_PATTERN), compact).when(
        text.rlike(_NAMED_MONTH_PATTERN), named
    )
    return iso_text.try_cast("date")


def parse_day_and_month(text: Column, day_first: Column) -> Column:
    """Parse a day-first or month-first date separated by slashes, dashes or dots, else null."""
    replacement = when(day_first, "$3-$2-$1").otherwise("$3-$1-$2")
    iso_text = regexp_replace(text, lit(_YEAR_LAST_PATTERN), replacement)
    return when(text.rlike(_YEAR_LAST_PATTERN), iso_text).try_cast("date")


def period_format(text: Column) -> Column:
    """Classify the format of a valid stripped period as ``compacto``, ``guion`` or ``libre``."""
    compact = when(text.rlike(_COMPACT_MONTH_PATTERN), "compacto")
    return compact.when(text.rlike(_DASHED_MONTH_PATTERN), "guion").otherwise("libre")


def parse_date_parts(year: Column, month: Column) -> Column:
    """Build a date like ``date_from_parts``, from stripped strings that must be all digits."""
    month_start = make_date(year.try_cast("int"), month.try_cast("int"), lit(1))
    return when(concat(year, lit("-"), month).rlike(_DATE_PARTS_PATTERN), month_start)


def date_from_parts(year: Column, month: Column) -> Column:
    """Return the first day of the month; null for an invalid month or a non-four-digit year."""
    valid_year = when(year.between(FIRST_YEAR, LAST_YEAR), year)
    return make_date(valid_year, when(month.between(1, 12), month), lit(1))


def date_or_today(day: date | None) -> Column:
    """Return ``day`` as a date literal, defaulting to the current date at query time."""
    return lit(day.isoformat()).cast("date") if day else current_date()


def month_label(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_col.cast("string").substr(1, 7)


def month_index(year: Column, month: Column) -> Column:
    """Compute the month index from a year and a month number."""
    return year * 12 + month - 1


def date_to_month_index(date_col: Column) -> Column:
    """Convert a date to a month index."""
    return month_index(F.year(date_col), F.month(date_col))


def month_index_to_year(index: Column) -> Column:
    """Extract the year from a month index."""
    return (index / 12).cast("int")


def month_index_to_date(index: Column) -> Column:
    """Convert a month index to the first day of that month."""
    return make_date(month_index_to_year(index), index % 12 + 1, lit(1))


def month_index_to_label(index: Column) -> Column:
    """Format a month index as ``yyyy-MM``."""
    return month_label(month_index_to_date(index))


def utc_date(instant: Column) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
