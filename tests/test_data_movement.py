"""Tests for how often full rows are shuffled and written. All reports are synthetic."""

import re
from datetime import date
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from tests import builders
from tests.compare import assert_same_rows
from wellbook.operators import summaries
from wellbook.operators.facts import build_facts, deduplicate, deduplicate_by_well
from wellbook.plans import runs
from wellbook.plans.registry import Registry
from wellbook.publishing.catalog import DETAIL
from wellbook.publishing.edition import Edition
from wellbook.publishing.export import export_table
from wellbook.publishing.reissues import ReissuableFactStore
from wellbook.sources.intake import SourceLoader
from wellbook.sources.tables import Source, read_reports
from wellbook.streaming.sources import FactStream


class WriteMetrics(NamedTuple):
    path: str
    plan: str


@pytest.fixture
def writes(spark, spark_conf, monkeypatch) -> list[WriteMetrics]:
    """Record each write's path and plan, with broadcasts and small-input handling disabled."""
    spark_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(
        "wellbook.storage.keyed_table._SMALL_INPUT_BYTES", 0, raising=False
    )
    recorded_writes = []
    explain = spark._jvm.PythonSQLUtils.explainString

    def with_recording(write):
        def wrapper(writer, target, *args, **kwargs):
            plan = explain(writer._df._jdf.queryExecution(), "formatted")
            recorded_writes.append(WriteMetrics(kwargs.get("path", target), plan))
            write(writer, target, *args, **kwargs)

        return wrapper

    for name in ("save", "parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_recording(getattr(DataFrameWriter, name))
        )
    return recorded_writes


def count_full_row_shuffles(writes: list[WriteMetrics]) -> int:
    """Count the shuffles that include `cuenca`. No table uses it, so only full rows contain it."""
    return sum(
        len(re.findall(r"\) Exchange\nInput .*cuenca#", plan)) for _, plan in writes
    )


def make_source(spark, folder, rank: int, well_ids: range) -> Source:
    """Write a Parquet source with one January 2024 report per well."""
    path = str(folder / f"origin-{rank}")
    literals = (
        "'TALMARINA' AS cuenca",
        "'PIZARRA HONDA' AS formacion",
        "'2024-01' AS periodo",
    )
    df = spark.range(well_ids.start, well_ids.stop).selectExpr(
        "id AS row_ord", "id AS idpozo", *literals
    )
    df.write.parquet(path)
    return Source(f"source-{rank}", rank, path)


def test_reissue_does_not_shuffle_stored_rows_of_top_priority_source(
    spark, tmp_path, writes
):
    def make_reports(oil_m3: float):
        rows = [{"fecha": date(2020, 1, 1)}, {"petroleo_m3": oil_m3}, {"fecha": None}]
        return builders.reports(spark, rows)

    store = ReissuableFactStore(spark, str(tmp_path))
    store.load(
        make_reports(1.0).union(builders.reports(spark, [{"fecha": date(2021, 1, 1)}]))
    )
    unchanged_files = {
        path for path in store.facts.read().inputFiles() if "anio=2020" in path
    }
    writes.clear()

    assert store.replace_source(make_reports(2.0), 1) == {"igual": 1, "baja": 1}
    assert (
        count_full_row_shuffles(
            [write for write in writes if "/candidates" in write.path]
        )
        == 1
    )
    (facts_plan,) = [
        plan for path, plan in writes if path.startswith(store.facts.folder)
    ]
    assert "REBALANCE" not in facts_plan and "FullOuter" not in facts_plan
    assert unchanged_files and unchanged_files < set(store.facts.read().inputFiles())
    assert_same_rows(store.facts.read(), build_facts(make_reports(2.0)))


def test_empty_reissue_deletes_all_rows_of_its_source(spark, tmp_path):
    primary_df = builders.reports(
        spark, [{}, {"fecha": None}, {"fecha": date(2020, 1, 1)}]
    )
    secondary_df = builders.reports(spark, [{"source_rank": 2}])
    store = ReissuableFactStore(spark, str(tmp_path))
    store.load(primary_df.union(secondary_df))
    assert store.replace_source(primary_df.limit(0), 1) == {"restituida": 1, "baja": 2}
    assert_same_rows(store.facts.read(), build_facts(secondary_df))


def test_detail_table_compacts_only_small_year_partitions(spark, tmp_path):
    facts = spark.range(20_000, numPartitions=4).selectExpr(
        "1 AS source_rank",
        "string(id) AS pozo_id",
        "make_date(CASE id % 500 WHEN 0 THEN 2001 WHEN 1 THEN NULL ELSE 2024 END, 1, 1) AS fecha",
    )
    edition = export_table(DETAIL, facts, str(tmp_path))
    file_counts = {
        year: len(part.files)
        for year, part in edition.listing(DETAIL.name).parts.items()
    }
    assert file_counts == {"2001": 1, "2024": 4, "sin_fecha": 1}
    assert_same_rows(edition.read(DETAIL.name), facts)


def test_detail_table_staging_files_are_compressed(spark, tmp_path, monkeypatch):
    summarize, input_files = summaries.summarize, []
    monkeypatch.setattr(
        summaries,
        "summarize",
        lambda df: input_files.extend(df.inputFiles()) or summarize(df),
    )
    export_table(DETAIL, builders.facts(spark, [{}]), str(tmp_path))
    assert input_files and all(path.endswith(".zstd.parquet") for path in input_files)


def test_caching_a_source_shuffles_it_once(spark, tmp_path, writes):
    sources = [make_source(spark, tmp_path, 1, range(400))]
    facts = SourceLoader(spark, sources, cache_folder=str(tmp_path / "cache")).facts()
    assert count_full_row_shuffles(writes) == 1
    assert_same_rows(facts, build_facts(read_reports(spark, sources)))


def test_skewed_reports_are_deduplicated_before_bucketing(spark, tmp_path, writes):
    reports = builders.reports(spark, [{"pozo_id": None}] * 50 + [{}, {"pozo_id": "2"}])
    deduplicated_df = deduplicate_by_well(reports, 8)
    deduplicated_df.write.parquet(str(tmp_path / "dealt"))
    assert count_full_row_shuffles(writes) == 2
    assert_same_rows(deduplicated_df, deduplicate(reports))


def test_cached_copies_and_prepared_reports_are_compressed(spark, tmp_path):
    SourceLoader(
        spark,
        [make_source(spark, tmp_path, 1, range(9))],
        cache_folder=str(tmp_path / "cache"),
    )
    files = list(tmp_path.glob("cache/**/*.parquet"))
    assert {"_prepared" in file.parts for file in files} == {False, True}
    assert all(file.name.endswith(".zstd.parquet") for file in files)


def test_uncached_facts_are_shuffled_once_and_stay_partitioned_by_well(
    spark, tmp_path, writes
):
    sources = [make_source(spark, tmp_path, rank, range(rank * 200)) for rank in (1, 2)]
    facts = SourceLoader(spark, sources).facts()
    facts.groupBy("pozo_id").count().write.parquet(str(tmp_path / "wells"))
    assert count_full_row_shuffles(writes) == 1 and "Exchange" not in writes[-1].plan
    assert_same_rows(facts, build_facts(read_reports(spark, sources)))


def test_top_priority_cached_source_is_not_copied_per_run(spark, tmp_path):
    sources = [
        make_source(spark, tmp_path, rank, range(90 + rank * 10)) for rank in (1, 2)
    ]
    facts = SourceLoader(spark, sources, cache_folder=str(tmp_path / "cache")).facts()
    copied_files = [path for path in facts.inputFiles() if "/cache/" not in path]
    assert spark.read.parquet(*copied_files).count() == 10
    assert_same_rows(facts, build_facts(read_reports(spark, sources)))


def test_run_comparison_reuses_unchanged_years_and_keeps_both_manifests(
    spark, awkward_dir, tmp_path
):
    comparison_df = runs.run_comparison(spark, awkward_dir, output_dir=str(tmp_path))
    previous, current = Edition.standing(spark, str(tmp_path)).history()
    assert any(map(current.took_over, current.listing(DETAIL.name).parts.values()))
    expected = [(previous.manifest["registros"], current.manifest["registros"])]
    assert_same_rows(
        comparison_df.filter("medida = 'registros'").select("antes", "despues"),
        expected,
    )


def test_edition_rollback_parses_each_source_once(spark, awkward_dir, monkeypatch):
    load, parsed_names = Source.load, []
    monkeypatch.setattr(
        Source, "load", lambda *args: parsed_names.append(args[0].name) or load(*args)
    )
    runs.edition_rollback(spark, awkward_dir)
    assert len(parsed_names) == len(set(parsed_names)) == 5


def test_run_interrupted_after_one_table_does_not_write_detail_table(
    spark, awkward_dir, writes
):
    runs.full_refresh_restart(spark, awkward_dir)
    assert sum(path.endswith(DETAIL.name) for path, _ in writes) == 1


def test_only_reissued_years_are_rebuilt(spark, awkward_dir, tmp_path, monkeypatch):
    def build_facts_spy(reports, settings):
        input_counts.append(reports.count())
        return build_facts(reports, settings)

    input_counts = []
    registry = Registry(spark, awkward_dir).with_company_rules()
    monkeypatch.setattr(runs, "build_facts", build_facts_spy)
    runs.published_changes(spark, awkward_dir, output_dir=str(tmp_path))
    updated_reports = registry.reports(*registry.sources()[:-1], registry.reissue())
    assert input_counts[1] < updated_reports.count()
    published_df = Edition.standing(spark, str(tmp_path)).read(DETAIL.name)
    assert_same_rows(published_df, build_facts(updated_reports, registry.settings))


def test_fact_micro_batch_is_not_reshuffled_on_write(spark, tmp_path, writes):
    job = FactStream(spark, str(tmp_path))
    batch = builders.reports(spark, [{}, {"fecha": None}])
    job.apply_batch(batch, 0)
    assert count_full_row_shuffles(writes) == 1
    assert_same_rows(job.output.read(), build_facts(batch))


@pytest.mark.parametrize("ranks", [[1], [1, 2]])
def test_corrupt_top_priority_cached_source_is_repaired_before_read(
    spark, tmp_path, ranks
):
    sources = [make_source(spark, tmp_path, rank, range(rank * 5)) for rank in ranks]
    loader = SourceLoader(spark, sources, cache_folder=str(tmp_path / "cache"))
    for file in tmp_path.glob("cache/*-1/*/_prepared/**/*.parquet"):
        # Simulate corruption by zeroing the file.
        file.write_bytes(bytes(file.stat().st_size))
    assert_same_rows(loader.facts(), build_facts(read_reports(spark, sources)))
    assert loader.accounts[0].error
