"""Numeric parsing, rounding and safe arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, lit, nanvl, rint, try_divide, when

# A plain cast would also accept Java literals such as "30d" and "0x1p3".
_NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"

# A sum or mean is treated as an exact rounding tie if it is within both tolerances of one:
# a relative tolerance, and an absolute tolerance in units of the last retained decimal place.
_SUMMATION_NOISE, _WIDEST_TIE = 1e-12, 1e-3


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null. (Spark orders NaN above infinity.)"""
    return when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse stripped text in decimal or scientific notation as a finite double, or return null."""
    # The modulo turns overflow into NaN and, unlike ``finite_or_null``, parses the text only once.
    parsed = nanvl(text.try_cast("double") % math.inf, lit(None))
    return when(text.rlike(_NUMBER_PATTERN), parsed)


def null_to_zero(value: Column) -> Column:
    """Replace null with 0 in a double column."""
    return coalesce(value, lit(0.0))


def total(column: Column | str) -> Column:
    """Sum a double column, returning 0 instead of null when there are no non-null values."""
    return null_to_zero(F.sum(column))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``; null if ``denominator`` is 0."""
    return try_divide(numerator, denominator) * 100


def divide_if_positive(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null unless the denominator is positive."""
    return when(denominator > 0, try_divide(numerator, denominator))


def shrinkage_estimate(
    estimate: Column, count: Column, pooled: Column, pooled_weight: float
) -> Column:
    """Shrink a group's estimate, based on ``count`` samples, towards the pooled estimate.

    A group with no samples gets the pooled estimate; if that is also missing, the result is null.
    """
    return coalesce(
        (count * estimate + pooled_weight * pooled) / (count + pooled_weight), pooled
    )


def round_even(value: Column, decimals: int) -> Column:
    """Scale the double, round half to even and scale back, as NumPy does.

    Spark's ``round`` and ``bround`` use the decimal string instead, so they differ near ties.
    """
    scale = 10.0**decimals
    return rint(value * scale) / scale


def round_aggregate(value: Column, decimals: int) -> Column:
    """Round a sum or mean like ``round_even``, but independently of summation order.

    Volumes have few decimals, so their sums often fall on a rounding tie, where floating-point
    error would decide the direction and a published value could change between runs.
    """
    scale = 10.0**decimals
    scaled = value * scale
    nearest_half = rint(scaled * 2) / 2
    tolerance = least(F.abs(scaled) * _SUMMATION_NOISE, lit(_WIDEST_TIE))
    is_tie = F.abs(scaled - nearest_half) <= tolerance
    return rint(when(is_tie, nearest_half).otherwise(scaled)) / scale
