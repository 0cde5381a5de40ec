"""Test URL filtering with listed and mined rules. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.ml.fpm import FPGrowth

from tests.compare import assert_same_rows
from tests.llm.helpers import get_query_plan, run_duckdb_query, with_conflicting_columns
from wellbook.llm import jobs, statements
from wellbook.llm.url_filter import (
    LISTED_RULES_SCHEMA,
    MINED_RULES_SCHEMA,
    classify_urls,
    mine_rules,
)
from wellbook.small_tables import create_local_df


def run_url_filter(spark, pages, listed=jobs.URL_RULES, mined=()):
    return classify_urls(
        with_conflicting_columns(
            create_local_df(spark, pages, "page_id long, url string")
        ),
        create_local_df(spark, listed, LISTED_RULES_SCHEMA),
        create_local_df(spark, mined, MINED_RULES_SCHEMA),
    )


def mine_rules_from_rows(spark, rows, **options):
    labelled_df = with_conflicting_columns(
        create_local_df(spark, rows, "url string, blocked boolean")
    )
    return mine_rules(labelled_df, **options)


def expand_rules(rules_df) -> list[tuple]:
    """Expand each rule into one tuple per combination of its alternative tokens."""
    rules = rules_df.collect()
    return [
        (sorted(tokens), *rule[1:])
        for rule in rules
        for tokens in product(*rule.tokens)
    ]


def test_longest_listed_rule_takes_precedence_with_mined_rules_as_fallback(
    spark, capsys
):
    long_host = "a." * 5_000 + "example.com"
    cases = [
        (
            "HTTP://WWW.Example.NET/en/A?q#f",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        (
            "http://a.org/fr/win?to=http://casino.net/",
            "a.org",
            "/fr/win",
            "org/fr/",
            "allow",
        ),
        ("http://casino.org/fr/win", "casino.org", "/fr/win", "org/fr/", "allow"),
        ("http://big-Casino.test/x/win", "big-casino.test", "/x/win", None, "block"),
        ("http://win.test/casino", "win.test", "/casino", None, "allow"),
        ("://É.net:80/\n", "É.net:80", "/\n", None, "allow"),
        (f"http://{long_host}/de/", long_host, "/de/", "example.com/de/", "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = [(page_id, case[0]) for page_id, case in cases_with_ids]
    result_df = run_url_filter(
        spark, pages, mined=[([["host:casino"], ["path:bet", "path:win"]], 0.1, 0.9)]
    )
    assert_same_rows(
        result_df.drop("mined_rule", "confidence"),
        [(i, *c[1:]) for i, c in cases_with_ids],
    )
    assert "Python" not in get_query_plan(result_df, capsys)


def test_handles_ties_and_nulls_in_listed_rules(spark):
    listed = [("test", "/ab", "block"), ("a.test", "/", "allow"), (None, "/", "block")]
    listed += [
        ("b.test", None, "allow"),
        ("B.test", "", "block"),
        ("c.test", "/", None),
    ]
    pages = enumerate(["x://a.test/ab", "x://b.test", "x://c.test/"])
    assert_same_rows(
        run_url_filter(spark, pages, listed).select("page_id", "rule", "verdict"),
        [(0, "a.test/", "allow"), (1, "b.test", "block"), (2, None, "allow")],
    )


def test_mined_rules_match_brute_force_minimal_rules(spark):
    rng, baskets = random.Random(0), []
    for _ in range(400):
        words = rng.sample("abcdef", 3)
        is_risky = {"a", "b"} <= set(words) or {"c", "d", "e"} == set(words)
        baskets.append((words, rng.random() < (0.9 if is_risky else 0.15)))
    qualifying_rules = {}
    for rule in (rule for size in (1, 2, 3) for rule in combinations("abcdef", size)):
        labels = [blocked for words, blocked in baskets if set(rule) <= set(words)]
        if sum(labels) >= 8 and sum(labels) / len(labels) >= 0.7:
            qualifying_rules[rule] = sum(labels) / 400, sum(labels) / len(labels)
    expected = [
        ([f"path:{word}" for word in rule], *metrics)
        for rule, metrics in qualifying_rules.items()
        if not any(set(other) < set(rule) for other in qualifying_rules)
    ]
    rows = [("x:///" + "/".join(words), blocked) for words, blocked in baskets]
    assert len(expected) >= 2
    rules_df = mine_rules_from_rows(
        spark, [*rows, ("x:///a/b", None)], min_support=0.02
    )
    assert_same_rows(expand_rules(rules_df), expected)


def test_long_repeated_url_avoids_combinatorial_explosion(spark):
    url = "http://spam.test/" + "/".join(
        map("".join, combinations("abcdefghijklmnop", 2))
    )
    rules_df = mine_rules_from_rows(
        spark, [(url, True)] * 9 + [("http://fine.test/", False), (None, True)] * 9
    )
    assert [
        (len(tokens), confidence) for tokens, _, confidence in expand_rules(rules_df)
    ] == [(1, 1.0)] * 121


def test_rules_for_urls_with_many_frequent_tokens_match_brute_force(spark, monkeypatch):
    original_fit, fit_calls = FPGrowth.fit, []
    monkeypatch.setattr(
        FPGrowth, "fit", lambda *args: fit_calls.append(args) or original_fit(*args)
    )
    rng = random.Random(1)
    rows = []
    match_counts = Counter()
    blocked_counts = Counter()
    for _ in range(60):
        words = rng.sample("abcdefghijklmnop", 13)
        words = sorted(words + ["z"] * ("a" in words))
        blocked = rng.random() < (0.8 if {"a", "b", "c"} <= set(words) else 0.1)
        rows.append(("x:///" + "/".join(words), blocked))
        subsets = [rule for size in range(1, 15) for rule in combinations(words, size)]
        match_counts.update(subsets)
        blocked_counts.update(subsets * blocked)
    minimal_rules = []
    for rule in sorted(blocked_counts, key=len):
        meets_thresholds = (
            blocked_counts[rule] >= 8
            and blocked_counts[rule] / match_counts[rule] >= 0.7
        )
        if meets_thresholds and not any(map(set(rule).issuperset, minimal_rules)):
            minimal_rules.append(rule)
    expected = [
        (
            [f"path:{word}" for word in rule],
            blocked_counts[rule] / 60,
            blocked_counts[rule] / match_counts[rule],
        )
        for rule in minimal_rules
    ]
    assert len(set(map(len, minimal_rules))) > 2
    assert_same_rows(
        expand_rules(mine_rules_from_rows(spark, rows * 2, min_count=16)), expected
    )
    assert len(fit_calls) == 1


def test_long_template_whose_tokens_also_occur_alone_avoids_combinatorial_explosion(
    spark,
):
    words = list(map("".join, combinations("abcdefghij", 2)))
    template = "x:///" + "/".join(words)
    rows = [
        (template, True),
        (template, False),
        (template, False),
        ("x://bad/", False),
    ] * 9
    rows += [(template.replace("///", "//bad/"), True)] * 6 + [
        (f"x:///{w}", False) for w in words
    ]
    rule_tokens = [
        tokens for tokens, *_ in expand_rules(mine_rules_from_rows(spark, rows))
    ]
    assert sorted(rule_tokens) == [["host:bad", f"path:{word}"] for word in words]


def test_jointly_predictive_templates_block_page_only_when_both_match(spark):
    left, right = ([prefix + letter for letter in "abcdefghijklmn"] for prefix in "lr")
    baskets = [(left + right, True), (left, False), (right, False)] * 6
    rules_df = mine_rules_from_rows(
        spark, [("x:///" + "/".join(words), label) for words, label in baskets]
    )
    expected = [
        ([f"path:{a}", f"path:{b}"], 1 / 3, 1.0) for a, b in product(left, right)
    ]
    assert_same_rows(expand_rules(rules_df), expected)
    assert rules_df.count() == 1
    result_df = run_url_filter(
        spark, enumerate(["x:///la/ra", "x:///la/lb"]), mined=rules_df.collect()
    )
    assert_same_rows(
        result_df.select("page_id", "verdict"), [(0, "block"), (1, "allow")]
    )


@pytest.mark.parametrize(
    "rows", [[], [("http://a.test/", False)] * 9, [(None, True)] * 9]
)
def test_uninformative_labels_produce_no_rules(spark, rows):
    assert mine_rules_from_rows(spark, rows).collect() == []


def test_empty_pages_and_rules_return_no_rows(spark):
    assert run_url_filter(spark, [], listed=[]).collect() == []


def test_job_matches_reference_sql(spark, large_dir):
    results = jobs.url_verdicts(spark, large_dir).collect()
    assert_same_rows(
        [row[:4] for row in results],
        run_duckdb_query(large_dir, statements.LISTED_URL_RULES),
    )
    verdict_by_rule = {host + path: verdict for host, path, verdict in jobs.URL_RULES}
    for row in results:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.mined_rule else "allow"
        )
