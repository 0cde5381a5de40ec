"""Column expressions for document rows, which have an integer ``doc_id`` and a ``text`` column."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    translate,
    xxhash64,
)

ASCII_SPACE = r"\x20\x09-\x0D"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def text_bytes(text: Column | str = "text") -> Column:
    """Encode text as UTF-8, treating null as empty and replacing malformed sequences with U+FFFD."""
    return make_valid_utf8(text_or_empty(text)).cast("binary")


def ascii_lower(text: Column | str) -> Column:
    """Convert A-Z to lower case, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(f"[^{ASCII_SPACE}]+")).cast("long")


def document_key() -> Column:
    """Build a compact, null-safe join key that distinguishes different texts with the same id."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))
