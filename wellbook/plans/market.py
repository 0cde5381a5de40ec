"""Jobs that analyse market share and production trends by company group and location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellbook.operators import market
from wellbook.plans.registry import EDITION_SETTINGS, Registry
from wellbook.settings import Settings


def market_share_shift(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compute each company group's year-on-year change in market share."""
    return market.market_share_shift(
        Registry(spark, data_dir, settings).facts(), settings
    )


def gas_factor_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compare market shares and ranks under the two possible interpretations of the gas unit."""
    return market.gas_factor_sensitivity(
        Registry(spark, data_dir, settings).facts(), settings
    )


def field_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Rank fields by BOE within each year, with cumulative share and top company group."""
    return market.field_concentration(Registry(spark, data_dir, settings).facts())


def production_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Roll up totals and exact well counts for drill-down by year, province, field and group."""
    return market.production_rollup(Registry(spark, data_dir, settings).facts())


def trailing_production(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Compute each group's monthly BOE with year-to-date, trailing-year and year-on-year metrics."""
    return market.trailing_production(Registry(spark, data_dir, settings).facts())


def production_bridge(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Attribute monthly BOE changes to new, returning, rising, declining and missing wells."""
    return market.production_bridge(Registry(spark, data_dir, settings).well_months())
