"""Test SimHash and its covering LSH search against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.compare import assert_same_rows
from tests.llm.helpers import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
    tokenize_words,
)
from wellbook.llm import jobs
from wellbook.llm.covering import covering_masks, find_spanning_edges
from wellbook.llm.simhash import drop_near_duplicates, find_near_duplicates
from wellbook.small_tables import create_local_df


def reference_fingerprint(text) -> int:
    words = tokenize_words(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def partition(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_pairs_within_radius(values, radius: int):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_groups(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    groups = partition(distinct, find_pairs_within_radius(distinct, 2))
    ids = {}
    for doc_id, value in fingerprints:
        ids.setdefault(groups[value], set()).add(doc_id)
    return [
        (i, value, min(ids[groups[value]] - {None}, default=None))
        for i, value in fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("fixed", [0, 2**60 - 1, 0x5555_5555_5555_5555])
def test_masks_cover_every_difference_within_radius(radius, fixed):
    masks = covering_masks(radius, fixed)
    assert all(mask & fixed == fixed != mask for mask in masks)
    for bits in combinations(
        [1 << bit for bit in range(64) if not fixed >> bit & 1], radius
    ):
        assert any(not mask & sum(bits) for mask in masks)


@pytest.mark.parametrize(("radius", "bucket_limit"), [(2, 1024), (2, 4), (3, 16)])
def test_splitting_oversized_buckets_preserves_components(spark, radius, bucket_limit):
    rng = random.Random(radius)
    values = set()
    for center in (rng.getrandbits(64) for _ in range(4)):
        noise_bits = [1 << bit for bit in rng.sample(range(64), 16)]
        values |= {
            to_signed_int64(center ^ sum(rng.sample(noise_bits, 6))) for _ in range(120)
        }
    df = create_local_df(spark, [(value,) for value in values], "fingerprint long")
    expected = partition(values, find_pairs_within_radius(values, radius))
    assert 4 < len(set(expected.values())) < len(values)
    assert (
        partition(values, find_spanning_edges(df, radius, bucket_limit).collect())
        == expected
    )


def test_find_near_duplicates_handles_edge_cases(spark):
    result_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert_same_rows(
        result_df,
        [
            (i, to_signed_int64(value), min_id)
            for i, value, min_id in expected_groups(make_edge_case_rows())
        ],
    )
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    original = generate_text(random.Random(1), 20_000)
    rows = [
        (3, original),
        (2, original + " more"),
        (None, original.upper()),
        (2, "another text"),
    ]
    rows += [(5, None), (6, " "), (5, None), (None, "no id")]
    input_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[1], rows[3], rows[4], rows[7]]
    )


def test_job_matches_reference_on_sample_data(spark, tiny_dir):
    groups = expected_groups(read_rows(tiny_dir, "documents", "doc_id", "text"))
    expected = [(doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in groups]
    assert_same_rows(jobs.simhash_components(spark, tiny_dir), expected)
