"""Tests for streaming deduplication across micro-batches, restarts and hash collisions."""

import os
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from tests.compare import assert_same_rows
from tests.llm.helpers import (
    LONG_TEXT,
    documents,
    make_edge_case_rows,
    run_duckdb_query,
    with_conflicting_columns,
)
from wellbook.errors import WellbookError
from wellbook.llm import exact_dedup, jobs, statements
from wellbook.llm.exact_dedup import StreamingDeduplicator, drop_exact_duplicates
from wellbook.storage.files import HadoopFileSystem

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def expected_decisions(rows) -> list[tuple]:
    groups = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), []).append(doc_id)
    return [
        (doc_id, ids[0], len(ids), index == 0)
        for ids in groups.values()
        for index, doc_id in enumerate(ids)
    ]


def write_and_deduplicate(spark, base_dir, rows, **options):
    documents(spark, rows).write.mode("append").parquet(str(base_dir / "in 100%"))
    deduplicator = StreamingDeduplicator(
        spark, str(base_dir / "in 100%"), str(base_dir / "job"), **options
    )
    return deduplicator.catch_up().decisions().select(*COLUMNS)


def weak_digest(text):
    return (length(text) % 2).cast("string").cast("binary")


@pytest.mark.parametrize("digest", [exact_dedup.sha256, weak_digest])
def test_deduplicates_against_state_from_earlier_batches(spark, tmp_path, digest):
    first_batch = [
        *make_edge_case_rows(),
        (20, "a b"),
        (21, "a\t\nb"),
        (22, " a b"),
        (23, "a\u00a0b"),
    ]
    second_batch = [
        (1, "a  b"),
        (30, LONG_TEXT + "!"),
        (31, LONG_TEXT),
        (32, "no id"),
        (33, "A b"),
    ]
    decisions_df = write_and_deduplicate(spark, tmp_path, first_batch, digest=digest)
    assert_same_rows(decisions_df, expected_decisions(first_batch))
    decisions_df = write_and_deduplicate(spark, tmp_path, second_batch, digest=digest)
    assert_same_rows(decisions_df, expected_decisions(first_batch + second_batch))

    offset_log = (tmp_path / "job" / "progress" / "state" / "offsets" / "1").read_text()
    assert "RocksDBStateStoreProvider" in offset_log
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_batch_retry_is_idempotent_after_post_commit_failure(
    spark, tmp_path, monkeypatch
):
    original_write_text = HadoopFileSystem.write_text

    def fail_after_commit(*args):
        original_write_text(*args)
        raise OSError("lost in mid-batch")

    rows = [(3, "same"), (2, "same"), (1, "same")]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="mid-batch"
    ):
        patch.setattr(HadoopFileSystem, "write_text", fail_after_commit)
        write_and_deduplicate(spark, tmp_path, rows[:2])
    assert_same_rows(
        write_and_deduplicate(spark, tmp_path, rows[2:]), expected_decisions(rows)
    )


@pytest.mark.parametrize("named_files", [0, 1000])
def test_preserves_columns_with_and_without_broadcast(spark, monkeypatch, named_files):
    monkeypatch.setattr(exact_dedup, "_NAMED_FILES", named_files)
    rows = [(doc_id, f"text {doc_id % 300}") for doc_id in range(900)] + [(0, "text 0")]
    input_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), rows[:300])


def test_reads_partitioned_directories_and_files_with_old_mtime(spark, tmp_path):
    source_dir = tmp_path / "in"
    for day, doc_id in ((1, 2), (2, 1)):
        documents(spark, [(doc_id, "same")]).write.parquet(
            str(source_dir / f"day={day}")
        )
        for file in (source_dir / "day=2").glob("*.parquet"):
            os.utime(file, (10**9, 10**9))
        deduplicator = StreamingDeduplicator(
            spark, str(source_dir), str(tmp_path / "job")
        ).catch_up()
    assert_same_rows(deduplicator.survivors(), [(1, "same", 2)])


def test_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(WellbookError, match="glob"):
        write_and_deduplicate(spark, tmp_path / "[1]", [(1, "text")])


def test_empty_input(spark, tmp_path):
    assert write_and_deduplicate(spark, tmp_path, []).collect() == []


def test_job_matches_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, statements.EXACT_DUPLICATES)
    assert_same_rows(jobs.exact_duplicates(spark, sample_dir), expected)


def test_streams_source_files_in_place_unless_input_is_filtered(spark, tmp_path):
    documents(spark, [(1, "a"), (2, "a"), (3, "b")]).write.parquet(
        str(tmp_path / "in 100%")
    )
    source_df = spark.read.parquet(str(tmp_path / "in 100%"))
    for input_df, expected in (
        (source_df, [1, 3]),
        (source_df.filter("doc_id > 1"), [2, 3]),
    ):
        deduplicated_df = drop_exact_duplicates(input_df)
        assert sorted(row.doc_id for row in deduplicated_df.collect()) == expected
        assert (set(source_df.inputFiles()) <= set(deduplicated_df.inputFiles())) == (
            input_df is source_df
        )


def test_hot_digest_uses_skew_join_after_second_batch(
    spark, spark_conf, tmp_path, capsys
):
    """A third of the rows share one digest; Spark's size thresholds are scaled down to match."""
    for start_id in (0, 15_000):
        rows = [(n, str(n if n % 3 else 0)) for n in range(start_id, start_id + 15_000)]
        decisions_df = write_and_deduplicate(spark, tmp_path, rows)
    spark_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    spark_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    spark_conf("spark.sql.shuffle.partitions", 100)
    spark_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    spark_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    decisions_df.collect()
    decisions_df.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out
