"""Cohort analysis jobs that compare wells by start year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellbook.operators import cohorts, tables
from wellbook.plans.registry import EDITION_SETTINGS, Registry
from wellbook.settings import Settings


def curve_checklist(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Check type curves for an early peak, decreasing sample size and uplift on the prior cohort."""
    facts = Registry(spark, data_dir, settings).facts()
    return cohorts.curve_checklist(tables.decline_curves(facts, settings))


def vintage_production(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Aggregate monthly BOE by start year to show how much output depends on recent drilling."""
    return cohorts.vintage_production(Registry(spark, data_dir, settings).well_months())


def cohort_uplift(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compare each cohort's production with every earlier cohort at the same well ages."""
    return cohorts.cohort_uplift(
        Registry(spark, data_dir, settings).well_months(), settings
    )


def percentile_curves(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Build low, median and high percentile type curves to show the spread across wells."""
    return cohorts.percentile_curves(
        Registry(spark, data_dir, settings).well_months(), settings
    )


def first_year_decline(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compute production decline in the twelve months after each well's initial peak, by cohort."""
    return cohorts.first_year_decline(
        Registry(spark, data_dir, settings).well_months(), settings
    )


def well_vs_cohort(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Score each well against the other wells in its cohort at the same ages."""
    return cohorts.well_vs_cohort(
        Registry(spark, data_dir, settings).well_months(), settings
    )


def well_survival(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compute the share of wells still producing beyond each age, by cohort."""
    return cohorts.well_survival(
        Registry(spark, data_dir, settings).well_months(), settings
    )


def drilling_treadmill(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Estimate how many new wells are needed each year to offset the decline of existing wells."""
    return cohorts.drilling_treadmill(Registry(spark, data_dir, settings).well_months())
