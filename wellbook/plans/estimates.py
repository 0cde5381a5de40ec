"""Approximate aggregation jobs that trade a small, bounded error for a much smaller shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellbook.operators import sketches
from wellbook.plans.registry import EDITION_SETTINGS, Registry
from wellbook.settings import Settings


def approx_well_counts(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Estimate the number of distinct reporting wells by month, year and company group."""
    registry = Registry(spark, data_dir, settings).with_company_rules()
    return sketches.approx_well_counts(registry.filings(), registry.settings)


def approx_efficiency_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Estimate percentiles of monthly water cut and gas-oil ratio for each field."""
    registry = Registry(spark, data_dir, settings)
    return sketches.approx_efficiency_percentiles(registry.well_months(), settings)


def approx_source_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Estimate the number of (well, date) keys shared by each pair of sources."""
    registry = Registry(spark, data_dir, settings)
    source_ranks = [source.rank for source in registry.sources()]
    return sketches.approx_source_overlap(registry.reports(), source_ranks)
