"""Audit jobs that provide supporting detail for the quality report and the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellbook.operators import quality, summaries, tables, undated
from wellbook.plans.registry import EDITION_SETTINGS, Registry
from wellbook.publishing.catalog import DETAIL
from wellbook.publishing.export import export_table
from wellbook.settings import Settings
from wellbook.storage.workspace import new_output_path


def dataset_summary(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Summarise the months, rows, wells, groups and fields in the fact table."""
    return summaries.dataset_summary(Registry(spark, data_dir, settings).facts())


def annual_summary(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compute exact annual row, well, new well, group and field counts from mergeable summaries."""
    return summaries.by_year(
        summaries.summarize(Registry(spark, data_dir, settings).facts())
    )


def year_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Count the months with data in each year and flag partial years."""
    return tables.year_coverage(Registry(spark, data_dir, settings).facts(), settings)


def failed_checks(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return the failed data quality checks, for alerting."""
    facts = Registry(spark, data_dir, settings).facts()
    return quality.failed_checks(quality.quality_report(facts, settings))


def flagged_rows(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return the records flagged by the quality report, with lineage to their source rows."""
    return quality.flagged_rows(Registry(spark, data_dir, settings).facts(), settings)


def failed_checks_by_group(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Report failed checks by source and company group, so corrections can be requested."""
    return quality.failed_checks_by_group(
        Registry(spark, data_dir, settings).facts(), settings
    )


def monthly_jumps(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compute monthly BOE totals and changes, flagging months that may be partially loaded."""
    return quality.monthly_jumps(Registry(spark, data_dir, settings).facts(), settings)


def output_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Report the fact rows and BOE excluded from each published table by null grouping keys."""
    return quality.output_coverage(Registry(spark, data_dir, settings).facts())


def undated_reports(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return undated reports with failure reasons, and publish the detail table with raw periods."""
    registry = Registry(spark, data_dir, settings).with_company_rules()
    output_path = output_dir or new_output_path(spark, "published")
    export_table(DETAIL, registry.facts(), output_path, registry.settings)
    columns_by_source = {name: df.columns for name, df in registry.harmonized().items()}
    year_month_source_ranks = [
        source.rank
        for source in registry.sources()
        if "periodo" not in columns_by_source[source.name]
    ]
    return undated.undated_reports(
        registry.reports_in_scope(), year_month_source_ranks, registry.settings
    )
