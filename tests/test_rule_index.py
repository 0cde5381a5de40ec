"""Test the company rule index against brute-force matching, using synthetic names and rules."""

import random

from pyspark.sql.functions import col, expr, format_string, lit
from tests.compare import assert_same_rows
from wellbook.operators import rule_index
from wellbook.operators.rule_index import (
    assign_name_groups,
    rule_matches,
    with_company_group,
)
from wellbook.plans.registry import Registry
from wellbook.settings import CompanyRule
from wellbook.small_tables import create_local_df


def make_company_rules(count: int) -> tuple[CompanyRule, ...]:
    return tuple(
        CompanyRule(-n, f"G{n}", f"PETROLERA {n:05} S.A.") for n in range(count)
    )


def test_indexed_matches_equal_brute_force_matches(spark):
    rng = random.Random(0)

    def make_random_text(max_length: int) -> str:
        length = rng.randint(0, max_length)
        return "".join(rng.choices("AB .\n𠀀", [9, 9, 1, 1, 1, 1], k=length))

    rules = tuple(
        CompanyRule(rng.randint(-999, 999), f"G{n}", make_random_text(12))
        for n in range(600)
    )
    names = {None, *(make_random_text(30) for _ in range(400))}
    expected = [
        (name, [rule[:2] for rule in sorted(rules) if rule.pattern in normalized_name])
        for name, normalized_name in (
            (name, "NAN" if name is None else name) for name in names
        )
    ]
    actual = rule_matches(
        create_local_df(spark, zip(names), "empresa string"), rules
    ).collect()
    assert_same_rows(
        [(name, list(map(tuple, matches))) for name, matches in actual], expected
    )


def test_names_use_fallback_group_without_rules(spark):
    names = create_local_df(spark, zip(["ALFA SUR", "", None]), "empresa string")
    expected = [("ALFA SUR", "Alfa", None), ("", "Otra", None), (None, "Nan", None)]
    assert_same_rows(assign_name_groups(names, ()), expected)


def test_similar_patterns_get_distinct_anchors():
    anchors = rule_index._select_anchors(make_company_rules(10_000))
    assert len(set(anchors)) == 10_000


def test_large_rule_set_uses_lookup_without_shuffle(spark, capsys):
    name = format_string("LA PETROLERA %05d S.A.", col("id") % 3 * col("id") % 12_000)
    input_df = spark.range(60_000).select(
        "id", name.alias("empresa"), lit(0).alias("_name")
    )
    result_df = with_company_group(input_df, make_company_rules(10_000))
    rule_number_sql = "id % 3 * id % 12000"
    expected = expr(
        f"if({rule_number_sql} < 10000, concat('G', {rule_number_sql}), 'La')"
    )
    assert result_df.columns == [*input_df.columns, "empresa_grupo"]
    assert result_df.filter(col("empresa_grupo") == expected).count() == 60_000
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Contains" not in plan and "hashpartitioning" not in plan


def test_indexed_and_inline_rules_produce_same_fact_table(
    spark, awkward_dir, monkeypatch
):
    inline_facts = Registry(spark, awkward_dir).facts()
    monkeypatch.setattr(rule_index, "MAX_INLINE_RULES", 0)
    assert_same_rows(Registry(spark, awkward_dir).facts(), inline_facts)
