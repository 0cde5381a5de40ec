"""Matching any number of company rules against operator names, through an index of anchors.

Each pattern is filed under one short piece of itself, its *anchor*: the one that the fewest
patterns share. A name can hold the pattern only if it holds the anchor. So each distinct name is
cut into its pieces, those are looked up, and only the few rules found are tested. The cost follows
the names and the matches, not the rows or the rules.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    explode,
    get,
    isnotnull,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from wellbook.columns import quoted, unique_column_name
from wellbook.functions.companies import company_group, fallback_group
from wellbook.functions.text import NULL_TEXT
from wellbook.settings import CompanyRule
from wellbook.small_tables import create_local_df
from wellbook.storage.workspace import materialize

# So few rules are cheaper to test on every row than a pass over the names and a join.
MAX_INLINE_RULES = 64

# A pattern's anchor has the greatest of these lengths that fits, so a name is cut in few ways.
_ANCHOR_LENGTHS = (8, 4, 2, 1, 0)

Rules = tuple[CompanyRule, ...]


def rule_matches(names: DataFrame, rules: Rules) -> DataFrame:
    """Distinct rows with an ``empresa``, each with the rules that it holds as ``matching``.

    The rules are structs of ``rule_id`` and ``grupo``, the winning one first. A null name is
    matched as ``NAN``.
    """
    anchors = _select_anchors(rules)
    index = create_local_df(
        names.sparkSession,
        [(anchor, *rule) for anchor, rule in zip(anchors, rules, strict=True)],
        "anchor string, rule_id bigint, grupo string, patron string",
    )
    named = names.withColumn("name", _name())
    pieces = [_char_ngrams(length) for length in sorted({0, *map(len, anchors)})]
    cut = named.withColumn("piece", explode(array_distinct(concat(*pieces))))
    is_match = (col("piece") == col("anchor")) & contains("name", "patron")
    # Every name has the empty piece, and through it keeps a row even if no rule matches.
    hits = cut.join(broadcast(index), is_match, "left").filter(
        "piece = '' OR anchor IS NOT NULL"
    )
    rule = when(isnotnull("anchor"), struct("rule_id", "grupo"))
    return hits.groupBy(*names.columns).agg(
        sort_array(collect_list(rule)).alias("matching")
    )


def assign_name_groups(names: DataFrame, rules: Rules) -> DataFrame:
    """Distinct rows with an ``empresa``, with its group and the rule that decided; else null."""
    winner = get("matching", 0)
    group = coalesce(winner.grupo, fallback_group(_name())).alias("empresa_grupo")
    return rule_matches(names, rules).select(
        *names.columns, group, winner.rule_id.alias("rule_id")
    )


def with_company_group(
    rows: DataFrame, rules: Rules, names: DataFrame | None = None
) -> DataFrame:
    """The rows with the ``empresa_grupo`` of their ``empresa``, in place of any that they had.

    Args:
        rows: Rows with cleaned operator names. A stream tests every rule on every row.
        rules: The rules, of which the first that matches wins.
        names: Rows that have at least the same names, if these are cheaper to read.
    """
    if len(rules) <= MAX_INLINE_RULES or rows.isStreaming:
        return rows.withColumn("empresa_grupo", company_group("empresa", rules))
    distinct = (
        (rows if names is None else names).select(_name().alias("empresa")).distinct()
    )
    name = unique_column_name(rows, "_name")
    group = unique_column_name(rows, "_group")
    # Once its size is known, the lookup is broadcast if small, and a large operator split if not.
    lookup = materialize(
        assign_name_groups(distinct, rules).drop("rule_id").toDF(name, group)
    )
    joined = rows.join(lookup, _name() == col(name), "left")
    columns = dict.fromkeys([*rows.columns, "empresa_grupo"])
    return joined.withColumn("empresa_grupo", col(group)).select(*map(quoted, columns))


def _name() -> Column:
    return coalesce("empresa", lit(NULL_TEXT))


def _char_ngrams(length: int) -> Column:
    """All stretches of that many characters in the ``name``, overlapping ones included."""
    if not length:
        return array(lit(""))
    return regexp_extract_all("name", lit(f"(?s)(?=(.{{{length}}}))."), 1)


@lru_cache(maxsize=4)
def _select_anchors(rules: Rules) -> list[str]:
    def pieces(pattern: str) -> list[str]:
        length = next(length for length in _ANCHOR_LENGTHS if length <= len(pattern))
        return sorted(
            {pattern[at : at + length] for at in range(len(pattern) - length + 1)}
        )

    candidates = [pieces(rule.pattern) for rule in rules]
    sharing = Counter(piece for own in candidates for piece in own)
    return [min(own, key=sharing.get) for own in candidates]
