"""Test source mixing: per-source targets, splitting-tree allocation and output shards."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, cycle

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_same_rows
from tests.llm.helpers import run_duckdb_query, with_conflicting_columns
from wellbook.llm import jobs, mixing, statements
from wellbook.llm.mixing import Mixture, compute_capped_targets, source_names
from wellbook.llm.splitting_tree import get_shard_allocation
from wellbook.small_tables import create_local_df


def make_sizes_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, source string, size long")
    )


def test_excess_from_capped_sources_is_redistributed_iteratively():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0}
    weights = {"a": 3, "b": 2, "c": 1, "d": 4}
    assert compute_capped_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
    }
    assert compute_capped_targets(sizes, {"a": 1}, 1000, 3) == {
        "a": 30,
        "b": 0,
        "c": 0,
        "d": 0,
    }


def test_shard_ranges_are_disjoint_and_sum_to_quotas():
    quotas, allocated = [500, 0, 3, 97], np.zeros(4)
    for shard in range(13):
        offsets, counts = get_shard_allocation(quotas, 13, shard, seed=1)
        assert (offsets == allocated).all() and counts.sum() in (46, 47)
        allocated += counts
    assert allocated.tolist() == quotas


def test_shard_counts_follow_hypergeometric_distribution():
    first_source_counts = [
        get_shard_allocation([30, 70], 5, 3, seed)[1][0] for seed in range(3000)
    ]
    assert np.mean(first_source_counts) == pytest.approx(20 * 0.3, abs=0.1)
    assert np.var(first_source_counts) == pytest.approx(
        20 * 0.3 * 0.7 * 80 / 99, rel=0.1
    )


def test_mix_meets_targets_with_balanced_deterministic_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_BLOCKS_PER_SEGMENT", 8)
    rng = random.Random(0)
    weights = {"big": 1, "mid": 2, None: 3}
    names = rng.choices(["big", "mid", None, "unnamed"], [70, 22, 3, 5], k=3000)
    rows = [(doc_id, name, rng.randrange(40)) for doc_id, name in enumerate(names)]

    def plan_and_sample(docs_df):
        mixture = Mixture.plan(docs_df, weights, block_words=200)
        sampled_df = mixture.draw(docs_df, blocks_per_shard=50)
        assert sampled_df.select("document.*").columns == docs_df.columns
        return (
            mixture,
            sampled_df.withColumn("partition", spark_partition_id()).collect(),
        )

    mixture, mixed_rows = plan_and_sample(make_sizes_df(spark, rows))
    assert (
        plan_and_sample(make_sizes_df(spark, rows[::-1]).repartition(5))[1]
        == mixed_rows
    )
    for source in mixture.sources:
        source_docs = [
            row.document for row in mixed_rows if row.document.source == source.source
        ]
        assert abs(sum(document.size for document in source_docs) - source.target) <= 20
        repeat_counts = Counter(document.doc_id for document in source_docs)
        assert set(repeat_counts.values()) <= {source.epochs, source.epochs + 1} & {
            1,
            2,
            3,
        }
    assert len({(row.document.doc_id, row.epoch) for row in mixed_rows}) == len(
        mixed_rows
    )
    assert all(row.shard == row.partition for row in mixed_rows)
    shard_sizes = Counter(row.shard for row in mixed_rows)
    assert len(shard_sizes) > 4 and max(shard_sizes.values()) < 1.3 * min(
        shard_sizes.values()
    )
    assert {row.document.source for row in mixed_rows[:60]} == set(weights)


def test_later_blocks_fill_shortfall_left_by_oversized_document(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_BLOCKS_PER_SEGMENT", 64)
    sizes = [100_000, *[9, 10, 11] * 400]
    rows = [
        (doc_id, name, size) for name in "abcd" for doc_id, size in enumerate(sizes)
    ]
    docs_df = make_sizes_df(spark, rows)
    mixture = Mixture.plan(
        docs_df, dict.fromkeys("abcd", 1), share=0.1, block_words=200
    )
    sampled_rows = mixture.draw(docs_df).select("document.*").collect()
    assert len(set(sampled_rows)) == len(sampled_rows)
    for source in mixture.sources:
        word_count = sum(
            row.size for row in sampled_rows if row.source == source.source
        )
        assert abs(word_count - source.target) <= 5


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", None),
        (2, "empty", 0),
        (3, None, 10**9),
    ]
    docs_df = make_sizes_df(spark, rows)
    assert source_names(docs_df) == ["a", "empty", None]
    mixture = Mixture.plan(docs_df, dict.fromkeys(source_names(docs_df), 1))
    sampled_df = mixture.draw(docs_df).select(
        "document.doc_id", "document.source", "document.size"
    )
    assert_same_rows(sampled_df, rows[:3] * 3 + rows[4:])


def test_handles_empty_input(spark):
    assert (
        Mixture.plan(make_sizes_df(spark, []), {})
        .draw(make_sizes_df(spark, []))
        .collect()
        == []
    )


def reference_targets(sizes: dict) -> dict:
    """Allocate words by weight, redistributing the excess until no source exceeds its cap."""
    weights, capped = dict(zip(sizes, cycle([1, 2, 3]))), {}
    while True:
        uncapped = {name: weights[name] for name in sizes if name not in capped}
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            name: Fraction(remaining * uncapped[name], sum(uncapped.values()))
            for name in uncapped
        }
        over_cap = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not over_cap:
            return targets | capped
        capped |= over_cap


def reference_last_epoch(
    name: str | None, sizes: dict, epochs: int, shortfall: Fraction
) -> set[int]:
    """Return the document IDs sampled in a source's last epoch, using a sequential scan."""
    num_blocks = (sum(sizes.values()) + len(sizes)) // 32_768 + 1
    factor, shift = mixing._random_affine_permutation(num_blocks, f"0 {name} {epochs}")

    def sort_key(doc_id: int) -> tuple[int, int]:
        hash_seed = xxhash.xxh64_intdigest(bytes(4), 42)
        doc_hash = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), hash_seed) >> 2
        return (factor * (doc_hash % num_blocks) + shift) % num_blocks, doc_hash

    def take_within_budget(doc_ids: list[int], budget: Fraction) -> list[int]:
        running_totals = accumulate(map(sizes.get, doc_ids))
        return [
            doc_id
            for doc_id, total in zip(doc_ids, running_totals, strict=True)
            if total < budget
        ]

    sorted_ids = sorted(filter(sizes.get, sizes), key=sort_key)
    selected = take_within_budget(sorted_ids, shortfall)
    remaining, shortfall = sorted_ids[len(selected) :], shortfall - sum(
        map(sizes.get, selected)
    )
    short_ids = take_within_budget(
        [doc_id for doc_id in remaining if sizes[doc_id] <= shortfall], shortfall
    )
    candidates = [
        short_ids,
        *({*short_ids, last} for last in remaining),
        *([last] for last in remaining),
    ]
    return {
        *selected,
        *min(candidates, key=lambda ids: abs(sum(map(sizes.get, ids)) - shortfall)),
    }


def test_job_matches_reference_mix(spark, tmp_path):
    rng = random.Random(0)
    lengths_by_source = {
        "equal": [70] * 3000,
        "uneven": [90_000, *(rng.randrange(200) for _ in range(400))],
        "ínfimo": [5, 5],
        None: [0, *(rng.randrange(900) for _ in range(100))],
    }
    targets = reference_targets(
        {name: sum(lengths) for name, lengths in lengths_by_source.items()}
    )
    assert targets["ínfimo"] == 30
    rows, expected = [], []
    for name, lengths in lengths_by_source.items():
        sizes = dict(enumerate(lengths, len(rows)))
        epochs, shortfall = divmod(targets[name], sum(lengths))
        last_epoch_ids = reference_last_epoch(name, sizes, epochs, shortfall)
        for doc_id, size in sizes.items():
            rows.append((doc_id, "w " * size or None, name))
            sampled_words = size * (epochs + (doc_id in last_epoch_ids))
            expected.append(
                (doc_id, size, sum(lengths), float(targets[name]), sampled_words, name)
            )

    for data_dir, input_rows, expected_rows in (
        (tmp_path / "all", rows, expected),
        (tmp_path / "none", [], []),
    ):
        docs_df = create_local_df(
            spark, input_rows, "doc_id long, text string, source string"
        )
        docs_df.write.parquet(str(data_dir / "documents.parquet"))
        assert_same_rows(jobs.source_mix(spark, str(data_dir)), expected_rows)


def test_job_meets_targets_on_sample_data(spark, sample_dir):
    mix_pdf = jobs.source_mix(spark, sample_dir).toPandas()
    expected = run_duckdb_query(sample_dir, statements.SOURCE_SIZES)
    assert_same_rows(
        mix_pdf[["doc_id", "size", "source_size"]].to_numpy().tolist(), expected
    )
    assert (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
    sources_pdf = mix_pdf.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    weights = np.arange(len(sources_pdf)) % 3 + 1
    assert sources_pdf.target.tolist() == pytest.approx(
        mix_pdf["size"].sum() * weights / weights.sum()
    )
    assert (
        (sources_pdf.taken - sources_pdf.target).abs() <= sources_pdf["size"] / 2
    ).all()
    assert sources_pdf.taken.tolist() == pytest.approx(
        sources_pdf.target.tolist(), rel=0.02
    )
