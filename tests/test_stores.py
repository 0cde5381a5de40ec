"""Tests for table storage: upserts, failed writes, compaction, refreshes and the shared workspace."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests import builders
from tests.compare import assert_same_rows
from wellbook.errors import TooManyRowsError, WellbookError
from wellbook.operators.tables import monthly_production
from wellbook.publishing.reissues import ReissuableFactStore
from wellbook.small_tables import collect_bounded, create_local_df
from wellbook.storage.files import HadoopFileSystem
from wellbook.storage.keyed_table import BucketSpec, KeyedTable
from wellbook.storage.workspace import (
    discarding_intermediates,
    materialize,
    get_shared_folder,
)

SCHEMA = "k string, year int, v int"
FEBRUARY = date(2024, 2, 1)


def rows(spark, *values):
    return create_local_df(spark, values, SCHEMA)


def fail_to_commit(*_):
    raise OSError("stopped before the marker")


def test_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "a [b]"), ["k"], partition_by="year", compact_after=2
    )
    table.replace(rows(spark, ("a", 1, 1), (None, None, 1), ("b", 2, 1)))
    table.upsert(rows(spark, (None, None, 2), ("c", 1, 2)))
    table.revise(table.read().filter("year = 1"), rows(spark, ("c", 1, 2), ("d", 1, 3)))
    table.upsert(rows(spark, ("a", 1, 4)))

    expected = [("a", 1, 4), (None, None, 2), ("b", 2, 1), ("c", 1, 2), ("d", 1, 3)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.read(2), expected[1:])
    assert_same_rows(
        table.changes_since(1).select("k", "v"), [("a", 1), ("d", 3), ("a", 4)]
    )
    superseded = [path.rpartition("version=")[2] for path in table.superseded_folders()]
    assert sorted(superseded) == ["0/year=1", "1/year=1", "2/year=1"]

    for path in table.superseded_folders():
        shutil.rmtree(path)
    assert_same_rows(table.read(), expected)
    assert table.changes_since(1) is None


def test_emptied_partition_stays_empty_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["k"], partition_by="year", compact_after=1
    )
    table.replace(rows(spark, ("a", 1, 1), ("b", 2, 1)))
    table.revise(table.read().filter("year = 1"), rows(spark))
    assert_same_rows(table.read(), [("b", 2, 1)])
    assert all("year=2" in path for path in table.read().inputFiles())


def test_reopened_table_keeps_original_bucket_count(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["id"], partition_by=BucketSpec("id", 4)).upsert(
        spark.range(40)
    )
    reopened = KeyedTable(
        spark, str(tmp_path), ["id"], partition_by=BucketSpec("id", 7)
    )
    reopened.upsert(spark.range(40))
    ids_in_bucket = [
        row.id
        for row in reopened.read(buckets=reopened.buckets_of(spark.range(1))).collect()
    ]
    assert (
        reopened.read().count() == 40 and 0 in ids_in_bucket and len(ids_in_bucket) < 20
    )


def test_small_upsert_does_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=1)
    table.replace(spark.range(100_000))
    table.upsert(spark.range(1))
    assert len(list(tmp_path.glob("snapshots/*"))) == 1


def test_changes_since_returns_none_for_incomplete_change_log(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for _ in range(3):
        table.upsert(spark.range(1))
    assert table.changes_since(0).count() == 2
    (tmp_path / "changes" / "table_version=1" / "_COMMITTED").unlink()
    assert table.changes_since(0) is None


def test_file_system_calls_per_batch_do_not_grow_with_version_count(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    checked_paths = []
    exists = HadoopFileSystem.exists
    marked_folders = HadoopFileSystem.marked_folders

    def spy_exists(fs, path):
        checked_paths.append(path)
        return exists(fs, path)

    def spy_marked_folders(fs, parent, marker):
        checked_paths.extend(fs.names(parent))
        return marked_folders(fs, parent, marker)

    def count_batch_path_checks(version: int) -> int:
        checked_paths.clear()
        table.upsert(spark.range(version, version + 1, numPartitions=1), version)
        table.read(version)
        table.changes_since(version - 1)
        return len(checked_paths)

    monkeypatch.setattr(HadoopFileSystem, "exists", spy_exists)
    monkeypatch.setattr(HadoopFileSystem, "marked_folders", spy_marked_folders)
    counts = [count_batch_path_checks(version) for version in range(8)]
    assert counts[-1] == counts[1]

    KeyedTable(spark, str(tmp_path), ["id"]).upsert(spark.range(8, 9), 20)
    assert (table.version, table.read().count()) == (20, 9)


def test_upsert_appends_when_table_has_no_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), [], SCHEMA, compact_after=2)
    assert table.read().isEmpty()
    for version in (0, 1, 1, 2):
        table.upsert(rows(spark, ("a", 1, 1)), version)
    assert table.read().count() == 3


def test_uncommitted_write_is_not_visible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.replace(rows(spark, ("a", 1, 1)))
    with monkeypatch.context() as patch:
        patch.setattr(HadoopFileSystem, "write_text", fail_to_commit)
        for write in (table.upsert, table.replace):
            with pytest.raises(OSError):
                write(rows(spark, ("a", 1, 2), ("lost", 1, 2)))
    assert_same_rows(table.read(), [("a", 1, 1)])
    table.upsert(rows(spark, ("a", 1, 3)))
    assert_same_rows(table.read(), [("a", 1, 3)])


def reissue(spark):
    reissued_rows = [
        {"pozo_id": "settled", "petroleo_m3": 9.0},
        {"pozo_id": "corrected", "petroleo_m3": 5.0},
        {"pozo_id": None, "fecha": None},
        {"pozo_id": "same"},
    ]
    return builders.reports(spark, [{"source_rank": 2} | row for row in reissued_rows])


def test_reissuable_store_can_replace_any_source(spark, tmp_path, monkeypatch):
    def make_reports(rank: int, *well_ids):
        return builders.reports(
            spark, [{"source_rank": rank, "pozo_id": well} for well in well_ids]
        )

    write_text = HadoopFileSystem.write_text
    store = ReissuableFactStore(spark, str(tmp_path))
    store.load(
        make_reports(1, "same", "withdrawn", "gone", None).union(
            make_reports(2, "withdrawn", "taken")
        )
    )
    reissued_df = make_reports(1, "same", "taken", None, "new")

    def fail_on_facts_commit(fs, path, text):
        if path.startswith(store.facts.folder):
            fail_to_commit()
        write_text(fs, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopFileSystem, "write_text", fail_on_facts_commit)
        store.replace_source(reissued_df, 1)
    assert store.facts.read().filter("pozo_id = 'gone'").count() == 1
    change_types = ("alta", "baja", "desplazada", "restituida", "reemplazada")
    assert store.replace_source(reissued_df, 1) == dict.fromkeys(change_types, 1)
    assert store.replace_source(reissued_df, 1) == {}
    expected = [("same", 1), ("taken", 1), (None, 1), ("new", 1), ("withdrawn", 2)]
    assert_same_rows(store.facts.read().select("pozo_id", "source_rank"), expected)
    assert store.replace_source(reissued_df.selectExpr("*", "'x' AS note"), 1) == {
        "igual": 4
    }


def test_write_text_overwrites_file_when_plain_rename_fails(spark, tmp_path):
    class FailingRenameFileSystem(HadoopFileSystem):
        def _resolve_unchecked(self, path):
            fs, target = super()._resolve_unchecked(path)
            methods = {
                "create": fs.create,
                "getUri": fs.getUri,
                "rename": lambda *_: False,
            }
            return SimpleNamespace(**methods), target

    path = str(tmp_path / "manifest.json")
    HadoopFileSystem(spark).write_text(path, "old")
    FailingRenameFileSystem(spark).write_text(path, "año")
    assert HadoopFileSystem(spark).read_text(path) == "año"


def test_intermediate_results_are_written_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    with discarding_intermediates():
        temp_files = materialize(materialized_df).inputFiles()
    assert not any(map(HadoopFileSystem(spark).exists, temp_files))
    assert materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    def make_session(master: str):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(get_shared_folder(make_session("local[2]"))).is_dir()
    with pytest.raises(WellbookError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session("yarn"))


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(TooManyRowsError):
        collect_bounded(spark.range(4), 3, "things")
