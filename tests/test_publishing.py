"""End-to-end tests. The two small input files are synthetic, with hand-computed expected results."""

import csv
import json
import re
from dataclasses import replace

import pytest

from tests import builders
from tests.compare import connect
from wellbook.plans import published, runs, sql
from wellbook.publishing import catalog
from wellbook.publishing.export import export_all
from wellbook.settings import Settings, rules_from

FIRST_FILE = """\
idpozo,empresa,cuenca,formacion,tipo_recurso,yacimiento,anio,mes,prod_pet,prod_gas,prod_agua
1,Alfa S.A.,Talmarina,pizarra honda,NO CONVENCIONAL, Loma A ,2024,1,100,2,25
1,Alfa S.A.,Talmarina,pizarra honda,NO CONVENCIONAL,LOMA A,2024,2,50,1,50
2,acme oil,TALMARINA,,no convencional,Loma B,2024,1,x,3,0
3,Gama,TALMARINA,tosca,NO CONVENCIONAL,Loma B,2024,1,10,1,1
4,Gama,ORZANA,pizarra honda,NO CONVENCIONAL,Loma C,2024,1,10,1,1
"""
SECOND_FILE = """\
 ID_POZO ;Operadora;Cuenca;TipoRecurso;Campo;Periodo;Petroleo;Gas;Agua;Nota
1;ALFA SA;Talmarina;No Convencional;Loma A;202402;999;9;9;
1;Beta Oil;Talmarina;No Convencional;Loma A;202403;40;1;60;"sold; see deed"
5;Asur Beta;Talmarina;No Convencional;Loma B;202403;-10;-1;20;
6;Gama;Talmarina;Convencional;Loma B;202403;10;1;1;
"""
SETTINGS = Settings(
    company_rules=rules_from({"Alfa": ["ALFA", "ASUR"], "Beta Energy": ["BETA"]})
)


def read_table(output_dir, name: str, *columns: str) -> list[tuple]:
    rows = []
    for path in read_manifest(output_dir)["archivos"][name]:
        with open(output_dir / path, encoding="utf-8-sig", newline="") as file:
            rows += [
                tuple(row[column] for column in columns) for row in csv.DictReader(file)
            ]
    return rows


def read_manifest(output_dir) -> dict:
    return json.loads((output_dir / "manifest.json").read_text("utf-8"))


def test_table_failure_aborts_export_only_if_essential(spark, tmp_path):
    def build_failing_table(facts, _):
        return facts.selectExpr("cast(raise_error('no good') AS double) AS boe")

    failing_table = catalog.PublishedTable("broken", build_failing_table, control="boe")
    facts = builders.facts(spark, [{}])
    report = export_all(facts, str(tmp_path), tables=[failing_table, catalog.DETAIL])
    assert "no good" in report.failures["broken"]
    assert read_manifest(tmp_path)["tablas"] == {"07_raw_filtrado": 1}

    with pytest.raises(Exception, match="no good"):
        export_all(
            facts,
            str(tmp_path / "strict"),
            tables=[replace(failing_table, essential=True)],
        )
    assert not (tmp_path / "strict" / "manifest.json").exists()


def test_sort_order_is_preserved_across_output_files(
    spark, spark_conf, sample_dir, tmp_path
):
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    published.field_production(spark, sample_dir, output_dir=str(tmp_path))
    boe = [
        float(value) for (value,) in read_table(tmp_path, "02_por_yacimiento", "boe")
    ]
    assert len(list(tmp_path.glob("*/*/*.csv"))) > 1
    assert boe == sorted(boe, reverse=True)
