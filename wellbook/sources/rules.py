"""Load company rules and column aliases from tables, so adding one does not require a release.

Both are collected into the run's settings; the row limit guards against reading the wrong table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellbook.settings import CompanyRule, ColumnAlias
from wellbook.small_tables import collect_bounded

MAX_RULES = 100_000


def load_company_rules(table: DataFrame) -> tuple[CompanyRule, ...]:
    """Load company rules from a table of ``rule_id``, ``grupo`` and ``patron``, sorted by ID."""
    rows = collect_bounded(
        table.select("rule_id", "grupo", "patron"), MAX_RULES, "company rules"
    )
    return tuple(sorted(CompanyRule(*row) for row in rows))


def load_spellings(table: DataFrame) -> tuple[ColumnAlias, ...]:
    """Load aliases from a table of ``spelling_id``, ``canonico`` and ``variante``, sorted by ID."""
    aliases_df = table.select("spelling_id", "canonico", "variante")
    rows = sorted(collect_bounded(aliases_df, MAX_RULES, "column spellings"))
    return tuple(ColumnAlias(canonical, variant) for _, canonical, variant in rows)
