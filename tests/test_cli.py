"""Test the CLI and the settings file. All input files are synthetic."""

import json
from datetime import date
from pathlib import Path

from tests.awkward_registry import write_table
from tests.test_publishing import read_table
from wellbook import cli
from wellbook.settings import DEFAULT_SETTINGS, CompanyRule, Settings, ColumnAlias

ROOT = Path(__file__).resolve().parents[1]
EXAMPLE_SETTINGS = str(ROOT / "examples" / "settings.toml")


def test_loads_example_settings():
    settings = Settings.from_toml(EXAMPLE_SETTINGS)
    assert settings.as_of == date(2026, 6, 30)
    assert (settings.factors.oil_to_boe, settings.factors.gas_to_boe) == (6.29, 5.886)
    assert settings.company_rules[1] == CompanyRule(2, "QZL", "QUELSUR")
    added_aliases = set(settings.spellings) - set(DEFAULT_SETTINGS.spellings)
    assert added_aliases == {ColumnAlias("yacimiento", "areayacimiento")}


def test_publish_exit_code_reflects_outcome(spark, tmp_path, capsys):
    args = [
        "publish",
        str(tmp_path),
        str(tmp_path / "out"),
        "--settings",
        EXAMPLE_SETTINGS,
    ]
    assert cli.main(args) == cli.FAILED

    header = "idpozo,empresa,areayacimiento,fecha,petroleo,gas"
    (tmp_path / "a.csv").write_text(f"{header}\n1,Quelsur,Loma A,31/01/2024,1,1\n")
    assert cli.main([*args, "--adapt-keys"]) == cli.PARTLY_PUBLISHED
    manifest = json.loads(capsys.readouterr().out)
    assert (manifest["periodo_desde"], manifest["yacimientos"]) == ("2024-01", 1)


def test_publish_accepts_rule_tables_and_reports_stats_per_file(
    spark, tmp_path, capsys, caplog
):
    write_table(tmp_path, "company_rules", [(1, "Holding", "ALFA")])
    column_aliases = [(1, "pozo_id", "well"), (2, "empresa", "firm")]
    write_table(tmp_path, "column_spellings", column_aliases)
    header = "well,firm,cuenca,periodo\n"
    (tmp_path / "a.csv").write_text(
        f"{header}1,Alfa,Talmarina, 2024-13\n2,Alfa,Orzana,202401\n"
    )
    (tmp_path / "b.csv").write_text(
        f"{header}1,Beta,Talmarina,\n3,Beta,Talmarina,202401\n"
    )
    table_args = [
        f"--{name.replace('_', '-')}={tmp_path / name}.parquet"
        for name in ("company_rules", "column_spellings")
    ]
    assert (
        cli.main(["publish", str(tmp_path), str(tmp_path / "out"), *table_args])
        == cli.OK
    )
    source_stats = json.loads(capsys.readouterr().out)["fuentes"]
    counts = [
        (stats["name"], stats["read"], stats["in_scope"], stats["duplicates"])
        for stats in source_stats
    ]
    assert counts == [("a.csv", 2, 1, 0), ("b.csv", 2, 2, 1)]
    detail_rows = read_table(
        tmp_path / "out", "07_raw_filtrado", "empresa_grupo", "periodo_informado"
    )
    assert sorted(detail_rows) == [("Beta", "202401"), ("Holding", " 2024-13")]
    assert "no company rules" not in caplog.text


def test_republish_refetches_cached_source_only_on_refresh(
    spark, tiny_dir, tmp_path, capsys, caplog
):
    def republish_and_get_origins(*options: str) -> list[str]:
        sources = [
            f"{name}={tiny_dir}/prod_{name}.parquet" for name in ("2024", "2025")
        ]
        path_args = [
            str(tmp_path / "out"),
            *sources,
            "--cache",
            str(tmp_path / "cache"),
        ]
        assert cli.main(["republish", *path_args, *options]) == cli.OK
        return [
            source["origin"]
            for source in json.loads(capsys.readouterr().out)["fuentes"]
        ]

    assert republish_and_get_origins() == ["fuente", "fuente"]
    assert republish_and_get_origins("--refresh", "2025") == ["cache", "fuente"]
    assert "no company rules" in caplog.text


def test_republish_caches_two_csv_dialects_and_refreshes_one(spark, tmp_path, capsys):
    def republish(*options: str) -> tuple:
        sources = [f"{name}={tmp_path / name}.csv" for name in ("old", "new", "absent")]
        path_args = [
            str(tmp_path / "out"),
            *sources,
            "--cache",
            str(tmp_path / "cache"),
        ]
        assert cli.main(["republish", *path_args, "--infer-dates", *options]) == cli.OK
        report = json.loads(capsys.readouterr().out)
        detail_rows = read_table(
            tmp_path / "out", "07_raw_filtrado", "fecha", "gas_mm3"
        )
        assert len(report["tablas"]) == 9
        return (
            [source["origin"] for source in report["fuentes"]],
            list(report["incidencias"]),
            detail_rows,
        )

    (tmp_path / "old.csv").write_text("idpozo,anio,mes,prod_gas\n1,2023,5,1\n")
    (tmp_path / "new.csv").write_text("Pozoid;Fecha;Gas;Nota\n1;01/02/2024;2;a, b\n")
    expected_rows = [("2023-05-01", "1.0"), ("2024-01-02", "2.0")]
    assert republish() == (
        ["fuente", "fuente", "omitida"],
        ["new", "absent"],
        expected_rows,
    )

    (tmp_path / "old.csv").write_text("")
    (tmp_path / "new.csv").write_text("gas,sigla,agua,periodo\n3,1,0,31/01/2024\n")
    expected_rows[1] = ("2024-01-31", "3.0")
    assert republish("--refresh", "new") == (
        ["cache", "fuente", "omitida"],
        ["absent"],
        expected_rows,
    )

    assert cli.main(["superseded", str(tmp_path / "out")]) == cli.OK
    (superseded_path,) = capsys.readouterr().out.splitlines()
    assert "/out/edicion-000001-" in superseded_path


def test_run_saves_result(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(["run", "source_row_counts", tiny_dir, "--save", output_path])
        == cli.OK
    )
    assert spark.read.parquet(output_path).count() == 4
    assert (
        cli.main(["run", "source_row_counts", tiny_dir, "--output-dir", output_path])
        == cli.FAILED
    )


def test_every_job_is_listed_and_documented(capsys):
    assert cli.main(["jobs"]) == cli.OK
    job_docs = (ROOT / "docs" / "jobs.md").read_text("utf-8")
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert job_names == list(cli.jobs())
    assert [name for name in job_names if f"`{name}`" not in job_docs] == []
