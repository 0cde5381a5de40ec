"""Ingestion jobs that normalise source data into reports and write the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellbook.columns import FACT_COLUMNS, REPORT_COLUMNS
from wellbook.operators import deliveries
from wellbook.plans.registry import EDITION_SETTINGS, Registry
from wellbook.publishing.stores import fact_store, load_facts, load_sources
from wellbook.settings import Settings
from wellbook.sources.intake import SourceLoader
from wellbook.storage.workspace import discarding_intermediates, new_output_path


def normalize_sources(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Union all rows from the four sources into one typed table with canonical column names."""
    return Registry(spark, data_dir, settings).reports().select(*REPORT_COLUMNS)


def fact_table(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and write the fact table, with one enriched, in-scope row per well and date.

    Logs rows read and retained per source, and duplicates removed. A rerun overwrites the table.
    """
    registry = Registry(spark, data_dir, settings).with_company_rules()
    store = fact_store(spark, output_dir or new_output_path(spark, "fact_table"))
    load_sources(store, SourceLoader(spark, registry.sources(), registry.settings))
    return store.read().select(*FACT_COLUMNS)


def csv_scan(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Parse the input CSV files into cells, detecting each file's delimiter from its header."""
    return Registry(spark, data_dir, settings).delivery().scan()


def csv_column_mapping(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Report each column's canonical name and completeness per input file to detect schema drift."""
    registry = Registry(spark, data_dir, settings).with_spellings()
    return deliveries.column_mapping(registry.delivery(), registry.settings)


def csv_load_report(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Report what was loaded from each input file, or why the file was skipped."""
    registry = Registry(spark, data_dir, settings).with_spellings()
    return deliveries.load_report(registry.delivery(), registry.settings)


def csv_fact_table(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and write the fact table from the input CSV files.

    The stored table retains unrecognised columns; the returned DataFrame has only canonical ones.
    """
    registry = Registry(spark, data_dir, settings).with_spellings().with_company_rules()
    store = fact_store(spark, output_dir or new_output_path(spark, "csv_fact_table"))
    delivery = registry.delivery()
    settings = registry.settings
    with discarding_intermediates():
        load_facts(
            store, delivery.reports_in_scope(settings), settings, delivery.rows_read
        )
    facts = store.read().select(*FACT_COLUMNS)
    return facts.withColumnsRenamed({"source_rank": "file_id", "row_ord": "record_id"})
