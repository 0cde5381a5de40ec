"""Predicate pushdown that lets a source scan skip data outside the play.

The play filter applies to cleaned text, so it cannot use file statistics, dictionaries or partition
pruning. However, a source has few distinct raw values for basin, formation and resource type. One
aggregation over those columns finds the raw values that pass the play filter, and an ``IN`` filter
on them can be pushed down to Parquet. The same aggregation computes the total and in-scope row
counts, which a run has to report anyway.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from wellbook.columns import present
from wellbook.functions.text import clean_text
from wellbook.operators.scope import SCOPE_COLUMNS, in_scope
from wellbook.settings import Scope

# Fall back to a full scan if more than this many combinations of raw values are in scope.
MAX_SPELLINGS = 10_000

# Invalid UTF-8 bytes reach Python as this character, which would not match them in a filter.
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


@dataclass(frozen=True)
class ScopeProfile:
    """Total and in-scope row counts, with each column's in-scope raw values in ``spellings``."""

    read: int
    in_scope: int
    spellings: Mapping[str, frozenset[str | None]]

    def narrow(self, source_df: DataFrame) -> DataFrame:
        """Filter out rows that cannot be in scope. The play filter must still be applied."""
        for name, values in self.spellings.items():
            is_allowed = col(name).isin(sorted(values - {None}))
            source_df = source_df.filter(
                is_allowed | isnull(name) if None in values else is_allowed
            )
        return source_df


def count_scope_values(source_df: DataFrame, scope: Scope) -> DataFrame:
    """Count a harmonised source's rows per combination of raw scope values and flag those in scope.

    Cleaning and the scope check run once per distinct combination rather than once per row.
    """
    scope_cols = present(source_df, *SCOPE_COLUMNS)
    counts_df = source_df.groupBy(*scope_cols).agg(F.count("*").alias("registros"))
    raw_cols = {name: col(name).cast("string") for name in scope_cols}
    null_string = lit(None).cast("string")
    raw_struct = struct(
        *[raw_cols.get(name, null_string).alias(name) for name in SCOPE_COLUMNS]
    )
    cleaned_cols = [clean_text(text).alias(name) for name, text in raw_cols.items()]
    cleaned_df = counts_df.filter("registros > 0").select(
        raw_struct.alias("raw"), *cleaned_cols, "registros"
    )
    return cleaned_df.select(
        "raw.*", in_scope(cleaned_df, scope).alias("en_alcance"), "registros"
    )


def profile_scope(source_df: DataFrame, scope: Scope) -> ScopeProfile:
    """Count a harmonised source's rows and collect its in-scope raw values in one pass."""
    is_in_scope = col("en_alcance")
    combinations_df = count_scope_values(source_df, scope)
    group_key = when(is_in_scope, struct(*SCOPE_COLUMNS))
    counts = (
        combinations_df.groupBy(group_key)
        .agg(F.sum("registros"))
        .take(MAX_SPELLINGS + 2)
    )
    in_scope_counts = [
        (values, count) for values, count in counts if values is not None
    ]
    if len(in_scope_counts) > MAX_SPELLINGS:
        totals_df = combinations_df.agg(
            F.sum("registros"), F.sum(when(is_in_scope, col("registros")))
        )
        return ScopeProfile(*totals_df.first(), {})

    string_cols = [
        name
        for name, dtype in source_df.dtypes
        if name in SCOPE_COLUMNS and dtype == "string"
    ]
    raw_values = {
        name: frozenset(values[name] for values, _ in in_scope_counts)
        for name in string_cols
    }
    pushdown_values = {
        name: raw
        for name, raw in raw_values.items()
        if _REPLACEMENT_CHAR not in "".join(raw - {None})
    }
    return ScopeProfile(
        sum(count for _, count in counts),
        sum(count for _, count in in_scope_counts),
        pushdown_values,
    )
