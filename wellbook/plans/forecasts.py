"""Jobs that fit models to the well histories."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wellbook.models import base_production, classifiers, decline, first_year, shapes
from wellbook.plans.registry import EDITION_SETTINGS, Registry
from wellbook.settings import Settings

# The latest December that leaves a full year of actuals in this edition for backtesting.
BACKTEST_CUTOFF = date(2024, 12, 1)


def vintage_field_effects(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Estimate cohort and field effects on first-year oil to separate well quality from geology."""
    return first_year.vintage_field_effects(
        Registry(spark, data_dir, settings).well_months()
    )


def first_year_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Predict each well's first-year oil from its first three months."""
    return first_year.first_year_forecast(
        Registry(spark, data_dir, settings).well_months()
    )


def decline_shape_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Cluster wells by the shape of their first-year production curve, independent of scale."""
    return shapes.decline_shape_clusters(
        Registry(spark, data_dir, settings).well_months()
    )


def water_maturity_risk(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Predict the probability that a well is mature in its third year from its first six months."""
    registry = Registry(spark, data_dir, settings)
    return classifiers.water_maturity_risk(registry.well_months(), settings)


def formation_imputation(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Predict the probability that each well, labelled or not, is in the play's formation."""
    return classifiers.formation_imputation(
        Registry(spark, data_dir, settings).history(), settings
    )


def hyperbolic_decline_fit(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Fit a hyperbolic decline curve to each oil well's post-peak history."""
    return decline.hyperbolic_decline_fit(
        Registry(spark, data_dir, settings).well_months()
    )


def ultimate_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Estimate each well's remaining oil and ultimate recovery, with a backtested range."""
    return decline.ultimate_recovery(
        Registry(spark, data_dir, settings).well_months(), settings
    )


def base_production_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    cutoff: date = BACKTEST_CUTOFF,
) -> DataFrame:
    """Forecast twelve months of oil from wells producing at the cutoff, alongside actuals."""
    months = Registry(spark, data_dir, settings).well_months()
    return base_production.base_production_forecast(months, cutoff)
