"""Text normalisation for names and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    upper,
    when,
)

# Code points with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# The placeholder for null in a cleaned column, and the cleaned values treated as missing.
NULL_TEXT = "NAN"
MISSING_TEXT_VALUES = ("", NULL_TEXT, "NONE")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace.

    Trimming by a character set is slow, so a fast path skips it for the common case of text that
    begins and ends with a visible ASCII character.
    """
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def normalize_case(stripped: Column) -> Column:
    """Convert to upper case, preserving accents and inner spaces. Null becomes ``NAN``."""
    return coalesce(upper(stripped), lit(NULL_TEXT))


def clean_text(text: Column) -> Column:
    """Strip and upper-case a name for comparison and grouping."""
    return normalize_case(strip(text))


def is_unstated(cleaned: Column) -> Column:
    """Check whether a cleaned value is null or a missing-value placeholder."""
    return cleaned.isNull() | cleaned.isin(*MISSING_TEXT_VALUES)


def first_word(cleaned: Column) -> Column:
    """Extract the text before the first Unicode whitespace character."""
    return regexp_extract(cleaned, r"(?U)\A\S*", 0)


def skeleton(cleaned: Column) -> Column:
    """Keep only the letters and decimal digits of a name, removing punctuation and whitespace."""
    return regexp_replace(cleaned, r"[^\p{L}\p{Nd}]+", "")
