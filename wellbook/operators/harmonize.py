"""Mapping of source column names to the canonical schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wellbook.columns import RECOGNISED_COLUMNS, RESERVED_COLUMNS
from wellbook.functions.text import WHITE_SPACE
from wellbook.settings import ColumnAlias


def tidy_name(name: str) -> str:
    """Trim and lower-case a column name, preserving accents and inner spaces."""
    return name.strip(WHITE_SPACE).lower()


def canonical_names(header: Sequence[str], aliases: Sequence[ColumnAlias]) -> list[str]:
    """Return a header's column names with aliases resolved to their canonical names.

    Aliases are applied in priority order, and only if the canonical name is not already in use. If
    two aliases of the same column are present, only the higher-priority one is renamed.
    """
    names = [tidy_name(name) for name in header]
    for canonical, variant in aliases:
        if variant in names and canonical not in names:
            names[names.index(variant)] = canonical
    return names


def make_names_unique(names: Sequence[str], keep: Sequence[str] = ()) -> list[str]:
    """Resolve column name collisions so that every column can be carried into the fact table.

    Empty, duplicate and reserved names get a numeric suffix, so their values are passed through
    rather than lost. Names in ``keep`` are not treated as reserved.
    """
    used_names = {"", *RESERVED_COLUMNS} - {*RECOGNISED_COLUMNS, *keep}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate in used_names:
            suffix += 1
            candidate = f"{name or 'columna'}_{suffix}"
        used_names.add(candidate)
        unique_names.append(candidate)
    return unique_names


def harmonize(source: DataFrame, aliases: Sequence[ColumnAlias]) -> DataFrame:
    """Rename a source's columns to canonical names, preserving the ``row_ord`` row number."""
    names = canonical_names(source.columns, aliases)
    return source.toDF(*make_names_unique(names, keep=["row_ord"]))
