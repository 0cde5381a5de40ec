"""Test the distributed algorithms against brute force on random synthetic data."""

import random
from unittest.mock import Mock

import numpy as np
import pytest

from tests.compare import assert_same_rows
from wellbook.operators import components
from wellbook.operators.identity import operator_name_clusters
from wellbook.operators.quantiles import exact_percentiles
from wellbook.small_tables import create_local_df


def merge_overlapping_groups(groups: list[set]) -> set[frozenset]:
    """Merge groups that share a member and return the resulting disjoint sets."""
    result: list[set] = []
    for group in groups:
        overlapping = [other for other in result if other & group]
        result = [other for other in result if not other & group] + [
            group.union(*overlapping)
        ]
    return set(map(frozenset, result))


def groups_from_pairs(pairs) -> set[frozenset]:
    members_by_group: dict = {}
    for member, group in pairs:
        members_by_group.setdefault(group, set()).add(member)
    return set(map(frozenset, members_by_group.values()))


def test_connected_components_on_long_chain_star_and_random_edges(spark, monkeypatch):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(500)]
    edges += [(1000, leaf) for leaf in range(1001, 1300)]
    edges += [(-rng.randrange(1, 300), -rng.randrange(1, 300)) for _ in range(140)] + [
        (9999, 9999)
    ]
    materialize_spy = Mock(wraps=components.materialize)
    monkeypatch.setattr(components, "materialize", materialize_spy)

    result_df = components.connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    assert groups_from_pairs(result_df.collect()) == merge_overlapping_groups(
        [{a, b} for a, b in edges if a != b]
    )
    assert materialize_spy.call_count < 40


def test_name_clusters_match_brute_force(spark):
    rng = random.Random(0)
    names = {
        "".join(rng.choices("AÑ1 .", k=rng.randrange(7, 14))).strip()
        for _ in range(400)
    }
    normalized = {name: "".join(filter(str.isalnum, name)) for name in names}

    def is_fuzzy_match(left: str, right: str) -> bool:
        shorter, longer = sorted((left, right), key=len)
        if len(shorter) < 6:
            return shorter == longer
        if len(shorter) == len(longer):
            return sum(map(str.__ne__, shorter, longer)) <= 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    expected = merge_overlapping_groups(
        [
            {
                other
                for other in names
                if is_fuzzy_match(normalized[name], normalized[other])
            }
            for name in names
            if normalized[name]
        ]
    )
    df = create_local_df(
        spark, [(name, 1) for name in names], "empresa string, registros bigint"
    )
    clusters = operator_name_clusters(df).select("empresa", "nombre_comun").collect()
    assert groups_from_pairs(clusters) == expected


@pytest.mark.parametrize("accuracy", [5, 50, 10_000])
def test_percentiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(accuracy)
    groups = [
        rng.lognormal(0, 4, 5001),
        1e6 + rng.random(3000) * 1e-3,
        np.where(rng.random(2000) < 0.5, 0, rng.normal(size=2000)),
        np.repeat([1.0, 2.0], 500),
        rng.normal(size=4 * min(accuracy, 50) + 1),
        np.array([7.0]),
    ]
    percentiles = {"low": 0, "p10": 10, "p11": 11, "p50": 50, "p90": 90, "high": 100}
    rows = [
        (key, value) for key, values in enumerate(groups) for value in values.tolist()
    ]
    df = create_local_df(spark, rows, "key int, value double").repartition(7)
    expected = [
        (key, len(values), *np.percentile(values, list(percentiles.values())).tolist())
        for key, values in enumerate(groups)
    ]
    assert_same_rows(
        exact_percentiles(df, ["key"], "value", percentiles, accuracy), expected
    )


def test_very_long_names_are_compared_without_truncation(spark):
    prefix = "AB" * 1500
    names = [(prefix + "X", 2), (prefix + "Y", 1), (prefix + "ZZZ", 1)]
    clusters_df = operator_name_clusters(
        create_local_df(spark, names, "empresa string, registros bigint")
    )
    actual = groups_from_pairs(clusters_df.select("empresa", "nombre_comun").collect())
    assert actual == {
        frozenset({prefix + "X", prefix + "Y"}),
        frozenset({prefix + "ZZZ"}),
    }
