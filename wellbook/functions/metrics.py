"""Production metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import rint, when

from wellbook.functions.numbers import divide_if_positive
from wellbook.settings import Factors

UNKNOWN_STAGE = "Sin datos"


def boe(oil: Column, gas: Column, factors: Factors) -> Column:
    """Compute barrels of oil equivalent, rounded half to even. Whole values keep sums exact."""
    return rint(oil * factors.oil_to_boe + gas * factors.gas_to_boe)


def water_cut(oil: Column, water: Column) -> Column:
    """Compute water as a percentage of total liquids; null unless that total is positive."""
    return divide_if_positive(water, oil + water) * 100


def gas_oil_ratio(oil: Column, gas: Column, factors: Factors) -> Column:
    """Compute cubic metres of gas per cubic metre of oil; null unless oil is positive."""
    return divide_if_positive(gas * factors.gas_to_m3, oil)


def well_stage(water_cut_pct: Column, thresholds: tuple[float, float]) -> Column:
    """Classify well maturity by water cut. A value equal to a threshold gets the later stage."""
    early, mature = thresholds
    return (
        when(water_cut_pct.isNull(), UNKNOWN_STAGE)
        .when(water_cut_pct < early, f"Temprano (<{early:g}%)")
        .when(water_cut_pct < mature, f"Intermedio ({early:g}-{mature:g}%)")
        .otherwise(f"Maduro (>{mature:g}%)")
    )
