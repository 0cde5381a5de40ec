"""Helpers for building small synthetic test inputs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wellbook.columns import REPORT_TYPES
from wellbook.operators.facts import build_facts
from wellbook.operators.history import well_months
from wellbook.plans.registry import SOURCE_SCHEMAS
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.small_tables import create_local_df

_REPORT_DEFAULTS = {
    "source_rank": 1,
    "pozo_id": "1",
    "fecha": date(2024, 1, 1),
    "empresa": "ALFA S.A.",
    "cuenca": "TALMARINA",
    "yacimiento": "LOMA A",
    "formacion": "PIZARRA HONDA",
    "petroleo_m3": 0.0,
    "gas_mm3": 0.0,
    "agua_m3": 0.0,
}
_HISTORY_DEFAULTS = {
    "idpozo": 1,
    "empresa": "ALFA S.A.",
    "yacimiento": "LOMA A",
    "anio": 2020,
    "mes": 1,
    "prod_pet": 0.0,
    "prod_gas": 0.0,
    "prod_agua": 0.0,
}


def evaluate_column_function(
    spark: SparkSession, func, values: list, dtype: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_local_df(spark, enumerate(values), f"position int, value {dtype}")
    result: Column = func(col("value"))
    return [value for _, value in sorted(df.select("position", result).collect())]


def reports(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build normalised in-scope reports in file order; each dict overrides the default values."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in REPORT_TYPES.items())
    return _table(spark, rows, _REPORT_DEFAULTS, schema)


def facts(
    spark: SparkSession, rows: list[dict], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the fact table from the given report rows."""
    return build_facts(reports(spark, rows), settings)


def history(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build production history rows in file order; each dict overrides the default values."""
    return _table(spark, rows, _HISTORY_DEFAULTS, SOURCE_SCHEMAS["prod_history"])


def oil_series(well_id: int, volumes, first_year: int = 2020) -> list[dict]:
    """Build history rows for consecutive months from January, skipping months with a None volume."""
    return [
        {
            "idpozo": well_id,
            "anio": first_year + month_offset // 12,
            "mes": month_offset % 12 + 1,
        }
        | {"prod_pet": float(volume)}
        for month_offset, volume in enumerate(volumes)
        if volume is not None
    ]


def months(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build the well-month table from the given history rows."""
    return well_months(history(spark, rows))


def _table(
    spark: SparkSession, rows: list[dict], defaults: dict, schema: str
) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(", ")]
    records = [{"row_ord": index} | defaults | row for index, row in enumerate(rows)]
    return create_local_df(
        spark, [[row.get(name) for name in column_names] for row in records], schema
    )
