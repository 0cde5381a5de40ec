"""Map operator names to parent groups by evaluating rules sequentially.

Suitable for short rule lists; ``operators.rule_index`` gives the same result for any rule count.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, length, lit, lower, substr, when

from wellbook.functions.text import NULL_TEXT, first_word
from wellbook.settings import CompanyRule

DEFAULT_GROUP = "Otra"


@lru_cache
def company_group(column: str, rules: tuple[CompanyRule, ...]) -> Column:
    """Return the group of the first matching rule, falling back to the capitalised first word.

    Patterns are literal substrings: word boundaries are ignored, and accents and trailing spaces
    are significant. The result is never null. ``column`` is the *name* of a column of cleaned
    operator names, so that the large expression can be cached.
    """
    name = coalesce(column, lit(NULL_TEXT))
    matched_group = when(lit(False), None)
    for rule in sorted(rules):
        matched_group = matched_group.when(name.contains(rule.pattern), rule.group)
    # The literal makes the result non-nullable, so a null filter does not re-evaluate the rules.
    return coalesce(matched_group, fallback_group(name), lit(DEFAULT_GROUP))


def fallback_group(name: Column) -> Column:
    """Return the group for an unmatched name: its capitalised first word, or ``Otra`` if empty."""
    word = first_word(name)
    initial = word.substr(1, 1)
    rest = substr(word, lit(2), length(name))
    return when(name != "", concat(initial, lower(rest))).otherwise(DEFAULT_GROUP)
