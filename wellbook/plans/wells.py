"""Jobs that compute well-level metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellbook.operators import tables, wells
from wellbook.plans.registry import EDITION_SETTINGS, Registry
from wellbook.settings import Settings


def well_totals(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compute lifetime totals and the active date range for all wells, not just the top producers."""
    return tables.well_totals(Registry(spark, data_dir, settings).facts())


def well_first_seen(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return each well's first month and compare its attributed group with its first operator."""
    return tables.well_first_seen(Registry(spark, data_dir, settings).facts())


def well_age_series(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Build a gap-filled series for each well by age in months, with cumulative BOE."""
    return wells.well_age_series(Registry(spark, data_dir, settings).well_months())


def top_wells_per_field(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return the top ten wells in each field by cumulative BOE."""
    return wells.top_wells_per_field(Registry(spark, data_dir, settings).well_months())


def operator_tenures(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Return each well's operator history as validity periods, showing every transfer."""
    registry = Registry(spark, data_dir, settings).with_company_rules()
    return wells.operator_tenures(registry.well_months(), registry.settings)


def well_milestones(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compute first oil, peak, and cumulative oil at 3, 12 and 24 months for each oil well."""
    return wells.well_milestones(Registry(spark, data_dir, settings).well_months())


def intervention_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compute recent water-cut and gas-oil ratio trends, flagging candidate wells for intervention."""
    registry = Registry(spark, data_dir, settings)
    return wells.intervention_candidates(registry.well_months(), settings)


def stage_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Summarise year-over-year well transitions between water-cut stages."""
    return wells.stage_transitions(
        Registry(spark, data_dir, settings).well_months(), settings
    )


def downtime_spells(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Find the periods in which a well was idle or had no reports."""
    return wells.downtime_spells(Registry(spark, data_dir, settings).well_months())


def production_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Detect per-well spikes and drops that aggregates hide, such as misplaced decimal points."""
    return wells.production_outliers(Registry(spark, data_dir, settings).well_months())


def operator_transfers(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Summarise well transfers by year, previous company group and new company group."""
    registry = Registry(spark, data_dir, settings).with_company_rules()
    return wells.operator_transfers(registry.well_months(), registry.settings)
