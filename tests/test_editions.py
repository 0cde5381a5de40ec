"""Tests that editions are published atomically and that unchanged years reuse their files."""

import csv
import json
from datetime import date
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tests import builders
from tests.compare import assert_same_rows
from tests.test_publishing import read_manifest, read_table
from wellbook.errors import NoDataError, WellbookError
from wellbook.operators import summaries
from wellbook.publishing.catalog import DETAIL, FIELD_PRODUCTION, NEW_WELLS, TOP_WELLS
from wellbook.publishing.edition import Edition
from wellbook.publishing.export import export_all, export_table
from wellbook.storage.files import HadoopFileSystem
from wellbook.storage.workspace import materialize


def wells(spark, num_wells: int):
    return materialize(
        builders.facts(spark, [{"pozo_id": str(well)} for well in range(num_wells)])
    )


def get_verified_row_counts(folder) -> list[int]:
    """Return the row count of each table after asserting that it matches the manifest."""
    manifest_counts = read_manifest(folder)["tablas"]
    assert manifest_counts == {
        name: len(read_table(folder, name)) for name in manifest_counts
    }
    return list(manifest_counts.values())


def test_crash_at_any_step_leaves_a_complete_edition(spark, tmp_path, monkeypatch):
    """Crash the run just before and after each write and rename in turn, with cleanup disabled."""
    export_all(wells(spark, 1), str(tmp_path), tables=[TOP_WELLS, NEW_WELLS, DETAIL])
    new_facts = wells(spark, 2)
    make_folder = HadoopFileSystem.make_unique_folder
    counts_after_crash = []

    def make_folder_without_cleanup(*args):
        return make_folder(*args)._replace(remove=lambda: None)

    def inject_crash(crash_step: int, step_counter: count, func):
        def maybe_crash() -> None:
            if next(step_counter) >= crash_step:
                raise KeyboardInterrupt

        def wrapper(*args, **kwargs):
            maybe_crash()
            func(*args, **kwargs)
            maybe_crash()

        return wrapper

    for crash_step in count():
        step_counter = count()
        with monkeypatch.context() as patch:
            for cls, names in (
                (HadoopFileSystem, "move write_text"),
                (DataFrameWriter, "save parquet"),
            ):
                for name in names.split():
                    patch.setattr(
                        cls,
                        name,
                        inject_crash(crash_step, step_counter, getattr(cls, name)),
                    )
            patch.setattr(
                HadoopFileSystem, "make_unique_folder", make_folder_without_cleanup
            )
            try:
                export_all(
                    new_facts, str(tmp_path), tables=[TOP_WELLS, DETAIL], concurrency=1
                )
                break
            except KeyboardInterrupt:
                counts_after_crash.append(get_verified_row_counts(tmp_path))

    assert counts_after_crash == [[1, 1, 1]] * 11 + [[2, 1, 2]]
    assert get_verified_row_counts(tmp_path) == [2, 1, 2]


def test_manifest_lists_exactly_the_published_tables(spark, tmp_path):
    def interrupt(_):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        export_all(
            wells(spark, 5), str(tmp_path), tables=[TOP_WELLS], on_table=interrupt
        )
    assert not list(tmp_path.iterdir())

    export_table(TOP_WELLS, wells(spark, 1), str(tmp_path))
    assert (get_verified_row_counts(tmp_path), read_manifest(tmp_path)["pozos"]) == (
        [1],
        None,
    )
    export_table(DETAIL, wells(spark, 2), str(tmp_path))
    export_table(TOP_WELLS, wells(spark, 4), str(tmp_path))
    assert (get_verified_row_counts(tmp_path), read_manifest(tmp_path)["pozos"]) == (
        [4, 2],
        2,
    )

    report = export_all(
        wells(spark, 3).drop("fecha"), str(tmp_path), tables=[DETAIL, TOP_WELLS]
    )
    assert (get_verified_row_counts(tmp_path), list(report.failures)) == (
        [3],
        [TOP_WELLS.name],
    )
    with pytest.raises(NoDataError):
        report.edition.read(TOP_WELLS.name)


def test_only_changed_year_partitions_are_written(spark, tmp_path, monkeypatch):
    def make_facts(notes_by_year: dict):
        rows = [
            {"fecha": year and date(year, 1, 1), "row_ord": year or 0}
            for year in notes_by_year
        ]
        note_rows = [(year or 0, *values) for year, values in notes_by_year.items()]
        notes_df = spark.createDataFrame(
            note_rows, "row_ord long, parte string, `no.te` string"
        )
        return builders.facts(spark, rows).join(notes_df, "row_ord")

    def export_and_get_written_years(df) -> list[str]:
        edition = export_table(DETAIL, df, str(tmp_path))
        assert_same_rows(edition.read(DETAIL.name), df)
        partitions = edition.tables[DETAIL.name].parts
        return [
            year
            for year, partition in partitions.items()
            if not edition.took_over(partition)
        ]

    monkeypatch.delattr(HadoopFileSystem, "move")
    initial = dict.fromkeys([2021, 2022, 2023, 2024, None], ("a", None))
    assert export_and_get_written_years(make_facts(initial)) == [
        "2021",
        "2022",
        "2023",
        "2024",
        "sin_fecha",
    ]
    previous_edition = Edition.standing(spark, str(tmp_path))

    updated = initial | {2023: (None, "a"), 2024: ("a", ""), 2025: ("a", None)}
    del updated[2022]
    assert export_and_get_written_years(make_facts(updated).repartition(3)) == [
        "2023",
        "2024",
        "2025",
    ]
    assert_same_rows(previous_edition.read(DETAIL.name), make_facts(initial))

    current_edition = Edition.standing(spark, str(tmp_path))
    assert current_edition.read(DETAIL.name, ["2021", "2025"]).count() == 2
    assert [path.rpartition("/")[2] for path in current_edition.superseded()] == [
        *("_parte=2022", "_parte=2023", "_parte=2024", "resumen")
    ]

    (tmp_path / current_edition.tables[DETAIL.name].parts["2021"].files[0]).unlink()
    assert export_and_get_written_years(make_facts(updated)) == ["2021"]
    assert (
        len(
            export_and_get_written_years(
                make_facts(updated).withColumnRenamed("parte", "otra")
            )
        )
        == 5
    )


def test_summary_table_is_one_sorted_file_regardless_of_session_config(
    spark, spark_conf, tmp_path
):
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    spark_conf("spark.sql.files.maxRecordsPerFile", 3)
    rows = [
        {"pozo_id": str(n), "yacimiento": f"F{n}", "gas_mm3": n * 7.0 % 40}
        for n in range(40)
    ]
    for facts, expected_count in (
        (builders.facts(spark, rows), 40),
        (builders.facts(spark, []), 0),
    ):
        export_table(FIELD_PRODUCTION, facts, str(tmp_path))
        (name,) = read_manifest(tmp_path)["archivos"][FIELD_PRODUCTION.name]
        path = tmp_path / name
        assert [file.name for file in path.parent.glob("[!.]*")] == [
            "02_por_yacimiento.csv"
        ]
        assert path.read_bytes().startswith(b"\xef\xbb\xbfyacimiento,")
        boe = [
            float(row["boe"]) for row in csv.DictReader(path.read_text().splitlines())
        ]
        assert len(boe) == expected_count and boe == sorted(boe, reverse=True)


def test_empty_detail_table_has_no_partitions(spark, tmp_path):
    edition = export_table(DETAIL, builders.facts(spark, []), str(tmp_path))
    assert (
        edition.read(DETAIL.name).collect() == [] and edition.manifest["registros"] == 0
    )


def test_published_summary_gives_exact_counts_for_any_year_range(spark, tmp_path):
    well_ids = [
        None,
        "7",
        "007",
        "70",
        "71",
        "135",
        "P-7",
        "P-",
        "ñ7",
        "9" * 30,
        "8" + "9" * 29,
        "٧",
    ]
    rows = [
        {
            "pozo_id": well_id,
            "fecha": date(2020 + (index + offset) % 4, 2, 1),
            "yacimiento": well_id,
        }
        for index, well_id in enumerate(well_ids)
        for offset in (0, 1)
    ]
    facts = builders.facts(spark, rows)
    summary = export_table(DETAIL, facts, str(tmp_path)).summary()
    for years in ([2020], [2021, 2022], [2020, 2021, 2022, 2023]):
        distinct_counts = map(
            count_distinct, ("row_ord", "pozo_id", "empresa_grupo", "yacimiento")
        )
        expected = facts.filter(col("anio").isin(years)).agg(
            F.min("anio_mes"), F.max("anio_mes"), *distinct_counts
        )
        filtered_summary = summary.filter(col("parte").isin(*map(str, years)))
        assert_same_rows(summaries.summary_totals(filtered_summary), expected)


def test_numeric_well_ids_are_packed_into_shared_summary_rows(spark):
    facts = spark.range(6400).selectExpr(
        "1 AS source_rank", "string(100032 + id) AS pozo_id"
    )
    assert summaries.summarize(facts).filter("columna = 'pozo_id'").count() == 100


def test_run_does_not_overwrite_concurrently_published_edition(spark, tmp_path):
    def publish_concurrently(_):
        (tmp_path / "manifest.json").write_text(json.dumps({"edicion": 1}))

    with pytest.raises(WellbookError, match="in the meantime"):
        export_all(
            wells(spark, 1),
            str(tmp_path),
            tables=[TOP_WELLS],
            on_table=publish_concurrently,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["manifest.json"]
