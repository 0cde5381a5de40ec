"""Tests for fetching, caching and merging sources, using synthetic rows and corrupted files."""

import gzip
import re
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error, spark_partition_id

from tests.compare import assert_same_rows
from wellbook.operators import tables
from wellbook.plans.registry import Registry
from wellbook.settings import DEFAULT_SETTINGS, Scope, Settings
from wellbook.sources import skipping
from wellbook.sources.cache import SourceCache
from wellbook.sources.csv_files import CsvSource
from wellbook.sources.intake import SourceLoader
from wellbook.sources.tables import Source
from wellbook.storage.files import HadoopFileSystem


def write_source(path: Path, gas: float, well_ids=range(500), **columns) -> Source:
    """Write a source with one monthly report per well. Its rank is the file stem's last digit."""
    data = {"row_ord": range(len(well_ids)), "idpozo": pa.array(well_ids, pa.int64())}
    data |= {"periodo": ["202401"] * len(well_ids), "gas": [gas] * len(well_ids)}
    options = {
        "use_dictionary": False,
        "compression": None,
        "write_page_checksum": True,
    }
    pq.write_table(pa.table(data | columns), path, **options)
    return Source(path.stem, int(path.stem[-1]), str(path))


def flip_a_value(path: Path) -> None:
    """Flip one bit of the last gas volume, a corruption that only the page checksum can detect."""
    chunk = pq.read_metadata(path).row_group(0).column(3)
    content = bytearray(path.read_bytes())
    content[chunk.data_page_offset + chunk.total_compressed_size - 1] ^= 1
    path.write_bytes(content)


def corrupt_files(paths) -> None:
    """Overwrite the start of each Parquet file's first page with zeros."""
    for path in paths:
        content = path.read_bytes()
        path.write_bytes(content[:4] + bytes(60) + content[64:])


def gas_by_source(facts) -> dict:
    return dict(facts.groupBy("source_rank").sum("gas_mm3").collect())


@pytest.fixture
def plan_of(capsys, spark_conf):
    spark_conf("spark.sql.maxMetadataStringLength", 2000)

    def explain(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_source_failing_mid_read_is_skipped_entirely(spark, spark_conf, tmp_path):
    spark_conf("spark.sql.files.ignoreCorruptFiles", True)
    folder = tmp_path / "año [1]. 100%"
    folder.mkdir()
    write_source(folder / "a1.parquet", 1.0)
    write_source(folder / "b1.parquet", 1.0, range(500, 900))
    flip_a_value(folder / "b1.parquet")

    loader = SourceLoader(
        spark,
        [Source("best", 1, str(folder)), write_source(tmp_path / "s2.parquet", 2.0)],
    )
    assert not loader.accounts[0].error
    assert gas_by_source(loader.facts()) == {2: 1000}
    status = loader.accounts[0]
    assert (status.origin, status.read) == ("omitida", 0) and re.search(
        "b1.parquet: .*CRC", status.error
    )


def test_error_unrelated_to_sources_fails_the_run(spark, tmp_path):
    loader = SourceLoader(spark, [write_source(tmp_path / "s1.parquet", 1.0)])
    with pytest.raises(Exception, match="disk is full"):
        loader.store_facts(
            lambda facts: facts.select(raise_error("disk is full")).collect()
        )
    assert not loader.accounts[0].error


def test_cached_copy_is_replaced_only_by_a_successful_refresh(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "s1.parquet"
    cache = SourceCache(spark, str(tmp_path / "cache"))

    def load_source(refresh: bool = False) -> tuple:
        status, reports, _ = cache.contribution(source, refresh)
        return status.origin, reports and reports.first().gas_mm3, bool(status.error)

    def simulate_interrupted_fetch() -> None:
        with monkeypatch.context() as patch, pytest.raises(AttributeError):
            patch.delattr(HadoopFileSystem, "write_text")
            load_source(refresh=True)

    source = write_source(path, 1.0)
    simulate_interrupted_fetch()
    flip_a_value(path)
    assert load_source() == ("omitida", None, True)
    assert not list(tmp_path.glob("cache/*/*"))
    write_source(path, 2.0)
    assert load_source() == ("fuente", 2, False)
    write_source(path, 3.0)
    simulate_interrupted_fetch()
    assert load_source() == ("cache", 2, False)
    assert load_source(refresh=True) == ("fuente", 3, False)
    for break_source in (
        flip_a_value,
        lambda _: path.write_text("not Parquet"),
        Path.unlink,
    ):
        break_source(path)
        assert load_source(refresh=True) == ("respaldo", 3, True)


def test_corrupt_cache_entries_are_quarantined_and_rebuilt(spark, tmp_path):
    def run() -> tuple:
        loader = SourceLoader(spark, [source], cache_folder=str(cache_folder))
        return (
            gas_by_source(loader.facts()),
            loader.accounts[0].origin,
            loader.accounts[0].error,
        )

    source = write_source(tmp_path / "s1.parquet", 1.0)
    cache_folder = tmp_path / "the cache's [folder] 100%"
    assert run() == ({1: 500}, "fuente", None)
    write_source(tmp_path / "s1.parquet", 2.0)

    corrupt_files(cache_folder.glob("*/*/_prepared/**/*.parquet"))
    gas, origin, error = run()
    assert (gas, origin) == ({1: 500}, "cache") and "_prepared" in error

    corrupt_files(cache_folder.glob("**/*.parquet"))
    assert run()[:2] == ({1: 1000}, "fuente")
    assert len(list(cache_folder.glob("**/_QUARANTINED"))) == 3
    assert run() == ({1: 1000}, "cache", None)


def test_republish_does_not_parse_or_shuffle_unchanged_sources(
    spark, awkward_dir, tmp_path, plan_of, monkeypatch
):
    registry = Registry(spark, awkward_dir).with_company_rules()
    sources = registry.sources()
    settings = replace(registry.settings, well_buckets=5)
    SourceLoader(spark, sources, settings, str(tmp_path))

    load, parsed_names = Source.load, []
    monkeypatch.setattr(
        Source, "load", lambda *args: parsed_names.append(args[0].name) or load(*args)
    )
    loader = SourceLoader(
        spark, sources, settings, str(tmp_path), refresh=["prod_2026"]
    )
    assert parsed_names == ["prod_2026"]
    plan = plan_of(loader.plan_facts().repartition(5, "pozo_id"))
    assert "Exchange" not in plan and plan.count("Bucketed: true") == 4

    facts = loader.facts()
    assert_same_rows(facts, registry.facts())
    for aggregate_by_well in (
        tables.well_totals,
        tables.well_efficiency,
        tables.well_first_seen,
    ):
        assert "Exchange" not in plan_of(aggregate_by_well(facts))
    assert (
        "Exchange" not in plan_of(tables.decline_curves(facts)).partition("Window")[2]
    )


def test_sources_with_same_schema_merge_in_either_priority_order(spark, tmp_path):
    first = write_source(tmp_path / "s1.parquet", 1.0)
    second = write_source(tmp_path / "s2.parquet", 2.0, range(600))
    swapped = [replace(second, rank=1), replace(first, rank=2)]
    for sources, expected in (
        ([first, second], {1: 500, 2: 200}),
        (swapped, {1: 1200}),
    ):
        assert (
            gas_by_source(
                SourceLoader(spark, sources, DEFAULT_SETTINGS, str(tmp_path)).facts()
            )
            == expected
        )


def test_source_without_well_column_is_deduplicated_only_if_another_source_has_it(
    spark, tmp_path
):
    pq.write_table(
        pa.table({"row_ord": [1, 2], "periodo": ["202401"] * 2}), tmp_path / "s1"
    )
    sources = [
        Source("s1", 1, str(tmp_path / "s1")),
        write_source(tmp_path / "s2.parquet", 1.0, []),
    ]
    counts = [
        SourceLoader(spark, sources[:n], DEFAULT_SETTINGS, str(tmp_path))
        .facts()
        .count()
        for n in (1, 2)
    ]
    assert counts == [2, 1]


def test_null_well_ids_do_not_skew_buckets(spark, tmp_path):
    well_ids = [None if i % 3 == 0 else i // 12 for i in range(36_000)]
    periods = [f"2024{i % 12 + 1:02}" for i in range(36_000)]
    source = write_source(tmp_path / "s1.parquet", 1.0, well_ids, periodo=periods)
    facts = SourceLoader(
        spark, [source], Settings(well_buckets=6), str(tmp_path)
    ).facts()
    sizes = [size for _, size in facts.groupBy(spark_partition_id()).count().collect()]
    assert sum(sizes) == 24_004 and len(sizes) == 6 and max(sizes) < 1.2 * min(sizes)


def test_new_scope_is_prepared_from_cache_without_refetching(spark, tmp_path):
    source = write_source(
        tmp_path / "s1.parquet", 1.0, range(3), cuenca=["Talmarina", "orzana", "Orzana"]
    )
    for scope, expected in (
        (Scope(), ("fuente", 1)),
        (Scope(basin="ORZANA"), ("cache", 2)),
    ):
        loader = SourceLoader(spark, [source], Settings(scope=scope), str(tmp_path))
        assert (loader.accounts[0].origin, loader.facts().count()) == expected


def test_csv_file_is_cached_byte_for_byte_by_multiple_tasks(
    spark, spark_conf, tmp_path
):
    spark_conf("spark.sql.files.maxPartitionBytes", 64)
    spark_conf("spark.sql.files.maxPartitionNum", 5)
    records = "".join(f'{n % 20};202401;{n};"a;\r\n""b""\n"\r\n\n' for n in range(40))
    content = f"idpozo;periodo;gas;nota\r\n{records}".encode()
    (tmp_path / "año 1.csv").write_bytes(content)
    source = CsvSource("a/b", 1, str(tmp_path / "año 1.csv"))

    facts = SourceLoader(
        spark, [source], DEFAULT_SETTINGS, str(tmp_path / "cache")
    ).facts()
    part_files = sorted(tmp_path.glob("cache/*/*/año 1.csv/*/part-*"))
    assert (
        len(part_files) > 10 and b"".join(map(Path.read_bytes, part_files)) == content
    )
    expected = [(2 * n + 1, float(n), 'a;\r\n"b"\n') for n in range(20)]
    assert_same_rows(facts.select("row_ord", "gas_mm3", "nota"), expected)


def test_incomplete_transfer_is_not_cached_and_is_retried(spark, tmp_path):
    def load_source() -> tuple:
        status = (
            SourceCache(spark, str(tmp_path / "cache")).contribution(source).account
        )
        return status.origin, status.state, status.read, any(tmp_path.glob("cache/*/*"))

    parts_folder = tmp_path / "a.csv"
    gzipped_part = gzip.compress(b"2,202401,1,1\n" * 99)
    source = CsvSource("a", 1, str(parts_folder))
    parts_folder.mkdir()
    (parts_folder / "1").write_text("idpozo,periodo,gas,agua\n1,202401,1,1\n")
    assert load_source() == ("omitida", "incompleto", 0, False)
    (parts_folder / "2.gz").write_bytes(gzipped_part[:-12])
    (parts_folder / "COMPLETE").touch()
    assert load_source() == ("omitida", "incompleto", 0, False)
    (parts_folder / "2.gz").write_bytes(gzipped_part)
    assert load_source() == ("fuente", "cargado", 100, True)


@pytest.mark.parametrize("bound", [skipping.MAX_SPELLINGS, 1])
def test_scope_predicate_pushdown_preserves_rows_and_counts(
    spark, spark_conf, awkward_dir, plan_of, monkeypatch, bound
):
    monkeypatch.setattr(skipping, "MAX_SPELLINGS", bound)
    registry = Registry(spark, awkward_dir).with_company_rules()
    loader = SourceLoader(spark, registry.sources(), registry.settings)
    assert_same_rows(loader.plan_facts(), registry.facts())
    assert [(status.read, status.in_scope) for status in loader.accounts] == [
        tuple(df.filter(f"source_rank = {rank}").count() for df in report_dfs)
        for report_dfs in [(registry.reports(), registry.reports_in_scope())]
        for rank in (1, 2, 3, 4)
    ]
    spark_conf("spark.sql.adaptive.enabled", False)
    pushed_columns = re.findall(r"(?:In|EqualTo)\((\w+),", plan_of(loader.plan_facts()))
    expected_columns = (
        "cuenca formacion tipo_recurso cuenca tiporecurso cuenca formacion".split()
    )
    assert sorted(pushed_columns) == (sorted(expected_columns) if bound > 1 else [])
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(loader.plan_facts(), "codegen")
    )
    assert max(map(int, method_sizes)) < 8000


def test_out_of_scope_partitions_and_row_groups_are_pruned(spark, tmp_path):
    """Corrupt the out-of-scope data after profiling, so that any attempt to read it fails."""
    formations = ["tosca", "tosca", " Pizarra Honda", "pizarra honda sur"]
    for basin in ("talmarina ", "Orzana"):
        (tmp_path / f"cuenca={basin}").mkdir()
        table = pa.table(
            {"row_ord": range(4), "idpozo": range(4), "formacion": formations}
        )
        pq.write_table(
            table, tmp_path / f"cuenca={basin}" / "rows.parquet", row_group_size=2
        )
    status, reports, _ = Source("s", 1, str(tmp_path)).load(spark)
    corrupt_files(tmp_path.glob("*/rows.parquet"))
    (tmp_path / "cuenca=Orzana" / "rows.parquet").write_text("not Parquet")
    assert (status.read, status.in_scope) == (8, 2)
    assert_same_rows(
        reports.select("row_ord", "cuenca"), [(2, "TALMARINA"), (3, "TALMARINA")]
    )


def test_scope_pushdown_keeps_values_with_invalid_utf8(spark):
    df = spark.range(1).selectExpr("concat('TALMARINA', string(X'FF')) AS cuenca")
    profile = skipping.profile_scope(df, Scope())
    assert profile.in_scope == profile.narrow(df).count() == 1
