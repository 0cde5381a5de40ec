"""Jobs that each publish one table as CSV and return it as read back from the files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wellbook.plans.registry import EDITION_SETTINGS, Registry
from wellbook.publishing import catalog
from wellbook.publishing.export import export_table
from wellbook.settings import Settings
from wellbook.storage.workspace import new_output_path

# These two tables grow with the number of fields and wells, so standalone jobs write them in parallel.
_PARTITIONED_SETTINGS = replace(
    EDITION_SETTINGS,
    split_tables=(catalog.FIELD_PRODUCTION.name, catalog.WELL_EFFICIENCY.name),
)

_DETAIL_COLUMNS = (
    "source_rank row_ord pozo_id fecha empresa empresa_grupo yacimiento petroleo_m3 gas_mm3 "
    "agua_m3 boe sigla profundidad fechaingreso observaciones notes"
).split()


def monthly_production(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the main table: oil, gas, water, BOE and reporting wells per month and company group."""
    return _publish(
        catalog.MONTHLY_PRODUCTION, Registry(spark, data_dir, settings), output_dir
    )


def field_production(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = _PARTITIONED_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish annual production per field and company group, sorted by descending BOE."""
    return _publish(
        catalog.FIELD_PRODUCTION, Registry(spark, data_dir, settings), output_dir
    )


def top_wells(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the top wells by cumulative BOE, with their totals and active date range."""
    return _publish(catalog.TOP_WELLS, Registry(spark, data_dir, settings), output_dir)


def well_efficiency(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = _PARTITIONED_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each well's mean water cut, mean gas-oil ratio and maturity stage."""
    return _publish(
        catalog.WELL_EFFICIENCY, Registry(spark, data_dir, settings), output_dir
    )


def market_share(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each company group's share of annual BOE, flagging partial years."""
    return _publish(
        catalog.MARKET_SHARE, Registry(spark, data_dir, settings), output_dir
    )


def new_wells(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish well counts by first reported month and company group, as a proxy for drilling."""
    return _publish(catalog.NEW_WELLS, Registry(spark, data_dir, settings), output_dir)


def decline_curves(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish type curves: mean production per well by start year and well age in months."""
    return _publish(
        catalog.DECLINE_CURVES, Registry(spark, data_dir, settings), output_dir
    )


def quality_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish seven data quality checks on the facts. Violations are logged without failing the job."""
    return _publish(
        catalog.QUALITY_REPORT, Registry(spark, data_dir, settings), output_dir
    )


def detail_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export every fact row with all columns, including unrecognised ones.

    Returns the main and unrecognised columns, with empty strings read as null to match how a
    spreadsheet loads them.
    """
    registry = Registry(spark, data_dir, settings)
    return _publish(catalog.DETAIL, registry, output_dir, empty_as_null=True).select(
        *_DETAIL_COLUMNS
    )


def _publish(
    table: catalog.PublishedTable,
    registry: Registry,
    output_dir: str | None,
    empty_as_null: bool = False,
) -> DataFrame:
    folder = output_dir or new_output_path(registry.spark, "published")
    edition = export_table(table, registry.facts(), folder, registry.settings)
    return edition.read(table.name, empty_as_null=empty_as_null)
