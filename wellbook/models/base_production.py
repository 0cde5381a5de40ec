"""Forecast oil from currently producing wells, based on the historical decline of earlier wells."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    get,
    inline,
    lit,
    log,
    log2,
    map_from_entries,
    rint,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from wellbook.functions.numbers import shrinkage_estimate
from wellbook.operators.history import since_first_oil, well_timeline_window
from wellbook.operators.quantiles import value_at, with_cumulative_counts
from wellbook.storage.workspace import materialize

# A well's current rate is the median over this many months, so one bad report cannot skew it.
RATE_MONTHS = 3

# Histogram bin width for the log ratios.
_LOG_STEP = 0.002

# Weight of the pooled (all-ages) median in an age band's estimate, as a number of observations.
_POOLED_WEIGHT = 10


def base_production_forecast(
    well_months: DataFrame, cutoff: date, horizon: int = 12
) -> DataFrame:
    """Forecast monthly oil after ``cutoff`` for the wells producing in the cutoff month.

    Takes the output of ``history.well_months``. A forecast is the well's current rate times the
    median ratio of future oil to current rate across all earlier well-months of similar age.
    Medians minimise the absolute error and are robust to misreported volumes. Those of sparse age
    bands are shrunk towards the pooled median. A flat rate is forecast only for horizons with no
    historical observations. Data after the cutoff is used only to report the actual value.
    """
    cutoff_month = cutoff.year * 12 + cutoff.month - 1
    month, oil = col("month"), col("prod_pet")
    origins = _forecast_origins(well_months, horizon).filter(
        (month <= cutoff_month) & (oil > 0)
    )

    # The medians are small enough to broadcast: at most one per age band and horizon.
    histogram = materialize(_ratio_histogram(origins, cutoff_month))
    band_ratios = _median_ratios(histogram, "band", "horizonte")
    pooled_ratios = _median_ratios(histogram, "horizonte")
    pooled_ratios = pooled_ratios.select("horizonte", col("ratio").alias("pooled"))
    ratio = shrinkage_estimate(col("ratio"), col("size"), col("pooled"), _POOLED_WEIGHT)
    horizons = explode(sequence(lit(1), lit(horizon)))
    targets = origins.filter(month == cutoff_month).withColumn("horizonte", horizons)
    actual = try_element_at(map_from_entries("ahead"), month + col("horizonte"))
    with_band_ratios = targets.join(
        broadcast(band_ratios), ["band", "horizonte"], "left"
    )
    return with_band_ratios.join(broadcast(pooled_ratios), "horizonte", "left").select(
        "idpozo",
        "horizonte",
        oil.alias("petroleo_corte_m3"),
        actual.alias("petroleo_real_m3"),
        (col("rate") * coalesce(ratio, lit(1.0))).alias("prediccion"),
    )


def _forecast_origins(well_months: DataFrame, horizon: int) -> DataFrame:
    """Return each well-month with its age ``band``, current ``rate`` and the months ``ahead``."""
    oil = col("prod_pet")
    recent_oil = collect_list(when(oil > 0, oil)).over(
        well_timeline_window().rangeBetween(1 - RATE_MONTHS, 0)
    )
    future_point = struct(col("month").alias("later_month"), oil.alias("later_oil"))
    return (
        since_first_oil(well_months)
        .withColumns(
            {
                "recent": sort_array(recent_oil),
                "ahead": collect_list(future_point).over(
                    well_timeline_window().rangeBetween(1, horizon)
                ),
            }
        )
        .withColumn("rate", _median(col("recent")))
        .select("idpozo", "month", oil, _age_band(), "rate", "ahead")
    )


def _age_band() -> Column:
    """Bin ages on a log scale, since decline slows with age. The first months get one band each."""
    return floor(log2(col("age") + 1) * 3).alias("band")


def _median(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    lower, upper = (
        get(sorted_values, (count / 2).cast("int")) for count in (size - 1, size)
    )
    return (lower + upper) / 2


def _ratio_histogram(origins: DataFrame, cutoff_month: int) -> DataFrame:
    """Count the outcomes known at the cutoff by age band, horizon and log-ratio bin (``steps``)."""
    ratio = col("later_oil") / col("rate")
    ratio_bin = when(ratio > 0, rint(log(ratio) / _LOG_STEP)).otherwise(-math.inf)
    horizon = (col("later_month") - col("month")).alias("horizonte")
    return (
        origins.select("band", "month", "rate", inline("ahead"))
        .filter(col("later_month") <= cutoff_month)
        .groupBy("band", horizon, ratio_bin.alias("steps"))
        .count()
    )


def _median_ratios(histogram: DataFrame, *keys: str) -> DataFrame:
    """Return the median ``ratio`` and the sample ``size`` for each group."""
    median = exp(value_at("steps", ceil(col("size") / 2)) * _LOG_STEP)
    cumulative_counts = with_cumulative_counts(histogram, keys, "steps")
    return cumulative_counts.groupBy(*keys).agg(
        median.alias("ratio"), F.max("size").alias("size")
    )
