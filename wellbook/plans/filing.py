"""Jobs that measure the completeness and timeliness of historical filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellbook.operators import filing, history
from wellbook.plans.registry import EDITION_SETTINGS, Registry
from wellbook.settings import Settings


def missing_filers(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Report missing wells that filed in the previous month, by month and company group."""
    registry = Registry(spark, data_dir, settings).with_company_rules()
    return filing.missing_filers(registry.well_months(), registry.settings)


def filing_delay(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Measure filing delay by company group to assess when a month's data is reliable."""
    registry = Registry(spark, data_dir, settings).with_company_rules()
    return filing.filing_delay(registry.filings(), registry.settings)


def restated_totals(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compare each month's oil total as of one month later with its final value."""
    return filing.restated_totals(Registry(spark, data_dir, settings).filings())


def open_month_estimates(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Estimate oil for the latest months, adjusting for expected wells that have not yet filed."""
    return filing.open_month_estimates(
        Registry(spark, data_dir, settings).filings(), settings
    )


def history_exclusions(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Report the historical rows excluded from the well analyses, by reason."""
    return history.history_exclusions(
        Registry(spark, data_dir, settings).history(), settings
    )
