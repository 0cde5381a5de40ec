"""Test edition verification, diffing and rollback with synthetic reports and simulated corruption."""

import json
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests import builders
from tests.compare import assert_same_rows
from wellbook import cli
from wellbook.errors import CorruptEditionError, NoDataError
from wellbook.publishing.catalog import DETAIL, NEW_WELLS, TOP_WELLS
from wellbook.publishing.edition import MANIFEST_FILE, UNPARTITIONED_PART, Edition
from wellbook.publishing.export import export_all, export_table
from wellbook.publishing.integrity import FILES_DIFFER, ROWS_DIFFER, find_damaged_tables
from wellbook.publishing.revisions import diff_detail_tables, roll_back
from wellbook.settings import DEFAULT_SETTINGS
from wellbook.storage.files import HadoopFileSystem
from wellbook.storage.workspace import materialize


def report(well_id, year, oil=100.0, **overrides) -> dict:
    return {
        "pozo_id": well_id,
        "fecha": year and date(year, 1, 1),
        "petroleo_m3": oil,
        **overrides,
    }


UNCHANGED_REPORTS = [
    report("1", 2021),
    report("1", 2022, yacimiento='A, "B"\r\nC'),
    report("1", 2023),
]
FIRST_REPORTS = [
    *UNCHANGED_REPORTS,
    report("1", 2024),
    report("2", 2024),
    report("3", 2025),
    report(None, None),
]
SECOND_REPORTS = [
    *UNCHANGED_REPORTS,
    report("2", 2024),
    report("1", 2024, 200.0),
    report("4", 2026),
    report(None, None, yacimiento=None),
    report("5", 2026),
]


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("published")
    for rows, extra_tables, incidents in (
        (FIRST_REPORTS, [], {}),
        (SECOND_REPORTS, [NEW_WELLS], {"a.csv": "cut off"}),
    ):
        facts = materialize(builders.facts(spark, rows))
        export_all(
            facts,
            str(output_dir),
            tables=[TOP_WELLS, DETAIL, *extra_tables],
            incidents=incidents,
        )
    return output_dir


@pytest.fixture
def folder(published, tmp_path) -> str:
    """Return a per-test copy of an output folder with two editions that is safe to modify."""
    return str(shutil.copytree(published, tmp_path / "year=2026 [a]"))


def get_partition_file(edition: Edition, table, partition: str) -> Path:
    return Path(edition.folder, edition.tables[table.name].parts[partition].files[0])


def tamper_with_file(path: Path, transform, keep_checksum: bool = False) -> None:
    path.write_bytes(transform(path.read_bytes()))
    if not keep_checksum:
        path.with_name(f".{path.name}.crc").unlink()


def other_oil(content: bytes) -> bytes:
    return content.replace(b"100.0", b"101.0")


def delete_paths(paths: list[str]) -> None:
    for path in map(Path, paths):
        (shutil.rmtree if path.is_dir() else Path.unlink)(path)


def test_reports_each_corruption_type_by_partition(spark, folder):
    edition = Edition.standing(spark, folder)
    assert find_damaged_tables(edition) == {}

    get_partition_file(edition, DETAIL, "2021").unlink()
    get_partition_file(edition, DETAIL, "2022").with_name("stray.csv").write_text("a\n")
    tamper_with_file(
        get_partition_file(edition, DETAIL, "2023"), other_oil, keep_checksum=True
    )
    tamper_with_file(
        get_partition_file(edition, DETAIL, "2024"), lambda content: content[:-30]
    )
    tamper_with_file(get_partition_file(edition, DETAIL, "sin_fecha"), other_oil)
    tamper_with_file(
        get_partition_file(edition, TOP_WELLS, UNPARTITIONED_PART), other_oil
    )
    get_partition_file(edition, NEW_WELLS, UNPARTITIONED_PART).unlink()

    file_mismatches = {
        DETAIL.name: dict.fromkeys(["2021", "2022"], FILES_DIFFER),
        NEW_WELLS.name: {UNPARTITIONED_PART: FILES_DIFFER},
    }
    row_mismatches = dict.fromkeys(["2023", "2024", "sin_fecha"], ROWS_DIFFER)
    assert find_damaged_tables(edition, read_rows=False) == file_mismatches
    assert find_damaged_tables(edition) == file_mismatches | {
        DETAIL.name: file_mismatches[DETAIL.name] | row_mismatches,
        TOP_WELLS.name: {UNPARTITIONED_PART: ROWS_DIFFER},
    }


def test_header_mismatch_is_reported_as_corruption(spark, folder):
    def swap_oil_and_gas(content: bytes) -> bytes:
        swapped = content.replace(b"petroleo_m3,gas_mm3", b"gas_mm3,petroleo_m3", 1)
        assert swapped != content
        return swapped

    edition = Edition.standing(spark, folder)
    tamper_with_file(get_partition_file(edition, DETAIL, "2022"), swap_oil_and_gas)
    tamper_with_file(
        get_partition_file(edition, TOP_WELLS, UNPARTITIONED_PART),
        lambda content: content.replace(b"pozo_id", b"id"),
    )
    expected = {
        DETAIL.name: {"2022": ROWS_DIFFER},
        TOP_WELLS.name: {UNPARTITIONED_PART: ROWS_DIFFER},
    }
    assert find_damaged_tables(edition) == expected


def test_invalid_utf8_and_special_column_names_pass_verification(spark, tmp_path):
    # Invalid UTF-8: a Latin-1 character, a surrogate and a truncated multi-byte sequence.
    note_expr = "CAST(X'61F16FEDA08020E282' AS STRING) AS ` año, \"nota\"\n1.a `"
    facts = builders.facts(spark, UNCHANGED_REPORTS).selectExpr("*", note_expr)
    edition = export_table(DETAIL, facts, str(tmp_path))
    assert find_damaged_tables(edition) == {}


def test_export_with_verification_rewrites_corrupt_partition(spark, folder):
    tamper_with_file(
        get_partition_file(Edition.standing(spark, folder), DETAIL, "2022"), other_oil
    )
    settings = replace(DEFAULT_SETTINGS, verify_reused_years=True)
    edition = export_table(
        DETAIL, builders.facts(spark, SECOND_REPORTS), folder, settings
    )
    partitions = edition.tables[DETAIL.name].parts
    assert [
        year
        for year, partition in partitions.items()
        if not edition.took_over(partition)
    ] == ["2022"]
    assert find_damaged_tables(edition) == {}


def test_diff_reads_only_changed_partitions(spark, folder):
    first, second = Edition.standing(spark, folder).history()
    delete_paths(
        [
            get_partition_file(second, DETAIL, year).parent
            for year in ("2021", "2022", "2023")
        ]
    )
    assert_same_rows(
        diff_detail_tables(first, second),
        [
            ("1", date(2024, 1, 1), "cambio", "petroleo_m3,boe", 629.0, 1258.0),
            ("3", date(2025, 1, 1), "baja", None, 629.0, None),
            ("4", date(2026, 1, 1), "alta", None, None, 629.0),
            ("5", date(2026, 1, 1), "alta", None, None, 629.0),
            (None, None, "cambio", "yacimiento", 629.0, 629.0),
        ],
    )
    assert diff_detail_tables(second, second).collect() == []


def test_diff_treats_missing_column_as_null(spark, tmp_path):
    facts = builders.facts(
        spark, [report("1", 2021), report("2", 2021, yacimiento=None)]
    )
    with_column = export_table(DETAIL, facts, str(tmp_path))
    without_column = export_table(DETAIL, facts.drop("yacimiento"), str(tmp_path))
    changes = diff_detail_tables(with_column, without_column).select(
        "pozo_id", "columnas"
    )
    assert_same_rows(changes, [("1", "yacimiento")])


def test_rollback_restores_tables_and_totals_and_is_reversible(spark, folder):
    first, second = Edition.standing(spark, folder).history()
    files_before = sorted(Path(folder).rglob("*.csv"))
    third = roll_back(spark, folder, 1)
    assert (third.number, third.manifest["restaura"], third.tables) == (
        3,
        1,
        first.tables,
    )
    assert (third.manifest["registros"], third.manifest["incidencias"]) == (
        len(FIRST_REPORTS),
        {},
    )
    assert_same_rows(third.read(DETAIL.name), builders.facts(spark, FIRST_REPORTS))

    assert roll_back(spark, folder, 2, read_rows=False).tables == second.tables
    assert [
        edition.number for edition in Edition.standing(spark, folder).history()
    ] == [1, 2, 3, 4]
    assert sorted(Path(folder).rglob("*.csv")) == files_before


def test_rollback_interrupted_before_manifest_commit_has_no_effect(
    spark, folder, monkeypatch
):
    original_write_text = HadoopFileSystem.write_text

    def interrupt_manifest_write(fs, path, text):
        if path.endswith(MANIFEST_FILE):
            raise KeyboardInterrupt
        original_write_text(fs, path, text)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(HadoopFileSystem, "write_text", interrupt_manifest_write)
        roll_back(spark, folder, 1, read_rows=False)
    assert [
        edition.number for edition in Edition.standing(spark, folder).history()
    ] == [1, 2]
    assert roll_back(spark, folder, 1, read_rows=False).number == 3


def test_rollback_rejects_missing_corrupt_or_expired_edition(spark, folder):
    first, second = Edition.standing(spark, folder).history()
    with pytest.raises(NoDataError):
        roll_back(spark, folder, 7)
    assert second.superseded(keep=2) == []

    tamper_with_file(get_partition_file(first, DETAIL, "2025"), other_oil)
    with pytest.raises(CorruptEditionError, match=ROWS_DIFFER):
        roll_back(spark, folder, 1)
    delete_paths(second.superseded())
    with pytest.raises(CorruptEditionError, match=FILES_DIFFER):
        roll_back(spark, folder, 1, read_rows=False)
    assert Edition.standing(spark, folder).manifest == second.manifest
    assert find_damaged_tables(second, read_rows=False) == {}


def test_cli_detects_corruption_and_rolls_back(spark, folder, tmp_path, capsys):
    assert cli.main(["changes", folder, "--save", str(tmp_path / "changes")]) == cli.OK
    assert spark.read.parquet(str(tmp_path / "changes")).count() == 5
    assert cli.main(["verify", str(tmp_path / "nothing")]) == cli.FAILED

    tamper_with_file(
        get_partition_file(Edition.standing(spark, folder), DETAIL, "2026"), other_oil
    )
    assert cli.main(["verify", folder]) == cli.FAILED
    assert json.loads(capsys.readouterr().out) == {DETAIL.name: {"2026": ROWS_DIFFER}}
    assert cli.main(["rollback", folder, "1"]) == cli.main(["verify", folder]) == cli.OK

    capsys.readouterr()
    assert cli.main(["editions", folder]) == cli.OK
    editions = map(json.loads, capsys.readouterr().out.splitlines())
    assert [(edition["edicion"], edition["registros"]) for edition in editions] == [
        (1, 7),
        (2, 8),
        (3, 7),
    ]
