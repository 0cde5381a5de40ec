"""Classify URLs using allow/block lists and association rules mined from labeled URLs.

Uses only Spark's built-in functions and its FP-growth implementation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    forall,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    split,
    startswith,
    substring_index,
    transform,
    unhex,
    when,
)

from wellbook.llm.rule_mining import mine_minimal_rules
from wellbook.llm.text import ascii_lower, text_or_empty
from wellbook.operators.keys import keep_first_per_key
from wellbook.small_tables import create_local_df
from wellbook.storage.workspace import materialize

ALLOW, BLOCK = "allow", "block"
LISTED_RULES_SCHEMA = "host string, path string, verdict string"
MINED_RULES_SCHEMA = "tokens array<array<string>>, support double, confidence double"

# Captures the host, path and query string after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_WORD_PATTERN = r"[a-z\P{ASCII}]+"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased.

    The result is empty if the URL is null or has no ``://``.
    """
    return ascii_lower(regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``. It is empty if the URL is null or has no ``://``."""
    return regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 2)


def url_tokens(url: Column | str) -> Column:
    """Return a URL's distinct words, each prefixed with its component, e.g. ``host:casino``."""

    def tokenize_component(component: str, group: int) -> Column:
        text = ascii_lower(
            regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, group)
        )
        words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_distinct(
        concat(
            tokenize_component("host", 1),
            tokenize_component("path", 2),
            tokenize_component("query", 3),
        )
    )


def mine_rules(
    labeled_df: DataFrame,
    min_support: float = 0.001,
    min_count: int = 5,
    min_confidence: float = 0.7,
) -> DataFrame:
    """Mine sets of ``tokens`` that predict a block, with their ``support`` and ``confidence``.

    Every qualifying itemset is found regardless of URL length, but only minimal ones (those with no
    qualifying subset) become rules. Tokens that always co-occur are grouped as alternatives, so a
    rule is a list of token groups, rarest first, and requires one token from each group.

    Rows with a null label are dropped, a null URL has no tokens, and duplicate rows each count.
    Empty input produces no rules.

    Args:
        labeled_df: Rows of ``url`` and a boolean ``blocked``.
        min_support: The minimum fraction of rows that must match a rule and be blocked.
        min_count: The minimum number of such rows.
        min_confidence: The minimum fraction of a rule's matches that must be blocked.
    """
    labeled_df = labeled_df.select("url", "blocked").filter(isnotnull("blocked"))
    grouped = labeled_df.groupBy(text_or_empty("url").alias("url"))
    counts_df = grouped.agg(
        count("*").alias("rows"), count_if("blocked").alias("blocks")
    )
    urls_df = materialize(
        counts_df.select(
            _url_key("url"), url_tokens("url").alias("tokens"), "rows", "blocks"
        )
    )
    (total_rows,) = urls_df.agg(coalesce(F.sum("rows"), lit(0))).first()
    min_blocked = math.ceil(max(min_support * total_rows, min_count))
    if not 0 < min_blocked <= total_rows:
        return create_local_df(labeled_df.sparkSession, [], MINED_RULES_SCHEMA)

    rules_df = mine_minimal_rules(
        labeled_df.select(_url_key("url"), "blocked"),
        urls_df,
        min_blocked,
        min_confidence,
    )
    blocked_count = col("blocks")
    metrics = (blocked_count / total_rows).alias("support"), (
        blocked_count / col("rows")
    ).alias("confidence")
    return materialize(rules_df.select("tokens", *metrics))


def classify_urls(
    pages_df: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return each ``page_id`` with its ``host``, ``path``, any listed ``rule`` and its ``verdict``.

    A listed rule matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest match wins; ties go to the longer host, then to a block. If no listed rule matches,
    the page is blocked if it matches a mined rule. ``mined_rule`` holds the URL's tokens that match
    the highest-confidence mined rule.

    Each distinct URL is classified once, regardless of length. A URL that is null or has no ``://``
    gets an empty host and path and is allowed. Rows with null or duplicate ids are all returned.
    Listed rules with a null host or verdict are ignored, as are other columns. Empty input produces
    an empty result.

    Args:
        pages_df: Rows of ``page_id`` and ``url``.
        listed_rules: Rules with schema ``LISTED_RULES_SCHEMA``. A null path matches every path.
        mined_rules: The output of ``mine_rules``.
    """
    keyed_df = pages_df.select(
        "page_id", _url_key("url"), text_or_empty("url").alias("url")
    )
    urls_df = materialize(keyed_df.drop("page_id").distinct())
    mined_matches_df = keep_first_per_key(
        _match_mined_rules(urls_df, mined_rules),
        ["key"],
        [desc("confidence"), "tokens"],
    )
    matches_df = materialize(
        _match_longest_listed_rule(urls_df, listed_rules).join(
            mined_matches_df, "key", "full"
        )
    )
    mined_verdict = when(isnull("tokens"), ALLOW).otherwise(BLOCK)
    return keyed_df.join(matches_df, "key", "left").select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        "rule",
        coalesce("verdict", mined_verdict).alias("verdict"),
        array_join("tokens", " ").alias("mined_rule"),
        "confidence",
    )


def _url_key(url: str) -> Column:
    return unhex(sha2(text_or_empty(url), 256)).alias("key")


def _match_mined_rules(urls_df: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Return the ``key``, matched ``tokens`` and ``confidence`` for each URL and matching rule.

    The rules form an inverted index. Each is indexed by its rarest tokens only and verified after
    the join, so a token common to most URLs and rules does not cause a join explosion.
    """
    postings_df = mined_rules.select(
        "tokens", "confidence", explode(get("tokens", 0)).alias("token")
    )
    tokenized_df = urls_df.select("key", url_tokens("url").alias("own"))
    candidates_df = tokenized_df.select("key", explode("own").alias("token")).join(
        postings_df, "token"
    )
    matched_tokens = transform(
        "tokens", lambda group: array_min(array_intersect(group, "own"))
    )
    checked_df = candidates_df.join(tokenized_df, "key").withColumn(
        "tokens", matched_tokens
    )
    matches_df = checked_df.filter(forall("tokens", isnotnull))
    return matches_df.select("key", array_sort("tokens").alias("tokens"), "confidence")


def _match_longest_listed_rule(
    urls_df: DataFrame, listed_rules: DataFrame
) -> DataFrame:
    """Return the ``key``, longest ``rule`` and ``verdict`` for each URL that matches a listed rule."""
    rules_df = listed_rules.filter(isnotnull("verdict")).select(
        ascii_lower("host").alias("domain"),
        text_or_empty("path").alias("prefix"),
        "verdict",
    )
    (max_labels,) = rules_df.agg(F.max(size(split("domain", r"\.")))).first()
    host_suffixes = [
        substring_index("host", ".", -num_labels)
        for num_labels in range(1, (max_labels or 1) + 1)
    ]
    parsed_df = urls_df.select(
        "key", url_host("url").alias("host"), url_path("url").alias("path")
    )
    domains_df = parsed_df.withColumn(
        "domain", explode(array_distinct(array(*host_suffixes)))
    )
    matches_df = domains_df.join(rules_df, "domain").filter(
        startswith("path", "prefix")
    )
    with_rule_df = matches_df.withColumn("rule", concat("domain", "prefix"))
    precedence = [
        length("rule").desc(),
        length("domain").desc(),
        col("verdict") != BLOCK,
    ]
    return keep_first_per_key(with_rule_df, ["key"], precedence).select(
        "key", "rule", "verdict"
    )
