"""Per-well hyperbolic decline curves and estimated ultimate recovery (EUR).

Both public functions take the output of ``history.well_months``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    expm1,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    reverse,
    sort_array,
    struct,
    try_divide,
    when,
)

from wellbook.columns import with_pushdown_barrier
from wellbook.functions.numbers import null_to_zero, shrinkage_estimate
from wellbook.functions.periods import month_index_to_date, month_index_to_year
from wellbook.models import arps
from wellbook.operators.history import current_month, latest_covered_month
from wellbook.operators.quantiles import exact_percentiles
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.storage.workspace import materialize

# Serialise the fitting code with the tasks, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(arps)

PEAK_WINDOW = 6
MIN_FIT_POINTS = 12

OWN_CURVE = "ajuste_propio"
COHORT_CURVE = "curva_cohorte"
NO_CURVE, INACTIVE = "sin_curva", "inactivo"

_PERCENTILES = {"p10": 10, "p50": 50, "p90": 90}


@dataclass(frozen=True)
class RecoveryAssumptions:
    """Model assumptions for ``ultimate_recovery``.

    Attributes:
        economic_limit_m3: Monthly oil volume below which a well is shut in.
        max_life_months: Maximum number of months a well produces after its peak.
        inactive_after_months: Months without oil after which a well's remaining volume is zero.
        anchor_points: Number of most recent points that a well's curve is anchored to.
        backtest_months: Months of history held out to measure the forecast error.
        pooled_weight: Weight of the all-wells estimate, as a number of wells, when shrinking a
            cohort's curve or a method's error towards it.
        horizon_months: If set, limits the forecast to this many months after the latest covered
            month.
    """

    economic_limit_m3: float = 15.0
    max_life_months: int = 360
    inactive_after_months: int = 12
    anchor_points: int = 6
    backtest_months: int = 36
    pooled_weight: float = 5.0
    horizon_months: int | None = None


def hyperbolic_decline_fit(months: DataFrame) -> DataFrame:
    """Fit ``q(t) = qi / (1 + b di t) ** (1 / b)`` to each well's oil from its peak onwards.

    Wells with fewer than twelve producing months since the peak are excluded. ``error_log`` is the
    root mean square error in log space, which the fit minimises.
    """
    wells = _decline_points(months).filter(F.size("points") >= MIN_FIT_POINTS)
    return wells.withColumn("fit", _fit_arps_curve(col("points"))).select(
        "idpozo",
        month_index_to_date(col("peak")).alias("fecha_pico"),
        F.size("points").cast("bigint").alias("puntos"),
        "fit.*",
    )


def ultimate_recovery(
    months: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    assumptions: RecoveryAssumptions = RecoveryAssumptions(),
) -> DataFrame:
    """Estimate each oil well's produced, remaining and lifetime oil, from P10 (low) to P90.

    Every well is forecast from its own last report, so months not yet reported count as remaining.
    Wells with enough history use their own fitted curve, and younger wells use their cohort's
    (``metodo``). The range comes from a backtest: the same forecast is made from a truncated
    history, and percentiles of the actual-to-forecast ratio across ``pozos_prueba`` wells are
    applied to the curve's volume. It therefore reflects downtime and early abandonment, but not
    errors that only appear beyond ``assumptions.backtest_months``.

    The range is null if no well could be backtested, and the curve's volume is also null if no well
    could be fitted. Reports dated after ``settings.as_of`` count as produced but are excluded from
    fitting and backtesting.
    """
    months = materialize(months.select("idpozo", "month", "prod_pet"))
    latest_month = latest_covered_month(months, settings)
    observed_months = months.filter(col("month") <= current_month(settings))
    forecasts = _forecast_remaining_oil(
        observed_months, latest_month, assumptions.horizon_months, assumptions
    )
    wells = (
        months.filter(col("prod_pet") > 0)
        .groupBy("idpozo")
        .agg(
            month_index_to_year(F.min("month")).alias("cohorte"),
            month_index_to_date(F.max("month")).alias("ultimo_mes"),
            F.sum("prod_pet").alias("acumulado_m3"),
        )
    )
    # Small enough to broadcast: one row of error percentiles per method.
    errors = broadcast(_backtest(observed_months, latest_month, assumptions))
    forecast = col("forecast")
    produced = col("acumulado_m3")
    remaining = {
        level: when(forecast == 0, 0.0).otherwise(forecast * errors[level])
        for level in _PERCENTILES
    }
    return (
        wells.join(forecasts, "idpozo", "left")
        .join(errors, "metodo", "left")
        .select(
            "idpozo",
            "cohorte",
            coalesce("metodo", lit(NO_CURVE)).alias("metodo"),
            "ultimo_mes",
            produced,
            forecast.alias("remanente_curva_m3"),
            coalesce("size", lit(0)).alias("pozos_prueba"),
            *[
                volume.alias(f"remanente_{level}_m3")
                for level, volume in remaining.items()
            ],
            *[
                (produced + volume).alias(f"total_{level}_m3")
                for level, volume in remaining.items()
            ],
        )
    )


def _fit_arps_curve(points: Column) -> Column:
    return arrow_udf(arps.fit_curves, arps.FIT_SCHEMA)(points)


def _decline_points(months: DataFrame) -> DataFrame:
    """Return each oil well's ``peak`` month and its producing months from then on as ``points``."""
    wells = (
        months.filter(col("prod_pet") > 0)
        .repartition("idpozo")
        .groupBy("idpozo")
        .agg(
            sort_array(collect_list(struct("month", "prod_pet"))).alias("series"),
            month_index_to_year(F.min("month")).alias("cohorte"),
        )
    )
    early_oil = F.slice("series", 1, PEAK_WINDOW)["prod_pet"]
    from_peak = F.slice(
        "series", array_position(early_oil, array_max(early_oil)), F.size("series")
    )
    with_points = with_pushdown_barrier(
        wells.withColumn("points", from_peak).drop("series"), "points"
    )
    return with_points.withColumn("peak", get("points", 0)["month"])


def _forecast_remaining_oil(
    months: DataFrame,
    latest_month: int,
    horizon: int | None,
    assumptions: RecoveryAssumptions,
) -> DataFrame:
    """Return each well's forecast method and forecast oil volume after its own last report.

    Both the inactivity check and the ``horizon`` are relative to ``latest_month``.
    """
    wells = materialize(
        _decline_points(months)
        .withColumns(
            {
                "fit": when(
                    F.size("points") >= MIN_FIT_POINTS, _fit_arps_curve(col("points"))
                ),
                "recent": F.slice(reverse("points"), 1, assumptions.anchor_points),
            }
        )
        .drop("points")
        .join(months.groupBy("idpozo").agg(F.max("month").alias("reported")), "idpozo")
    )
    curves = wells.join(
        broadcast(_cohort_curves(wells, assumptions)), "cohorte"
    ).withColumns({"di": coalesce("fit.di", "di"), "b": coalesce("fit.b", "b")})
    di, b, qi = col("di"), col("b"), col("qi")

    def add_implied_log_qi(acc: Column, point: Column) -> Column:
        t = point["month"] - col("peak")
        return acc + log(point["prod_pet"]) + log1p(b * di * t) / b

    def cumulative_volume(t: Column) -> Column:
        log_term = log1p(b * di * t)
        hyperbolic_term = expm1((1 - 1 / b) * log_term) / (b - 1)
        return qi / di * when(b == 1, log_term).otherwise(hyperbolic_term)

    # A month's volume is the area under the curve from half a month before it to half after.
    start, cutoff = (
        month - col("peak") + 0.5 for month in (col("reported"), latest_month)
    )
    economic_life = (F.pow(qi / assumptions.economic_limit_m3, b) - 1) / (b * di)
    end = least(economic_life, lit(assumptions.max_life_months), cutoff + lit(horizon))
    is_inactive = (
        get("recent", 0)["month"] <= latest_month - assumptions.inactive_after_months
    )
    method = (
        when(is_inactive, INACTIVE)
        .when(isnotnull("fit"), OWN_CURVE)
        .when(di.isNotNull(), COHORT_CURVE)
    )
    remaining_volume = cumulative_volume(greatest(start, end)) - cumulative_volume(
        start
    )
    forecast = when(is_inactive, 0.0).otherwise(remaining_volume)
    anchored_qi = exp(
        aggregate("recent", lit(0.0), add_implied_log_qi) / F.size("recent")
    )
    return curves.withColumn("qi", anchored_qi).select(
        "idpozo", method.alias("metodo"), forecast.alias("forecast")
    )


def _cohort_curves(wells: DataFrame, assumptions: RecoveryAssumptions) -> DataFrame:
    """Return the typical ``di`` and ``b`` per start year, the fallback for wells without a fit."""
    cohorts = wells.groupBy("cohorte").agg(
        count("fit").alias("fits"),
        avg(log("fit.di")).alias("log_di"),
        avg("fit.b").alias("b"),
    )
    fit_count = col("fits")
    global_window = Window.partitionBy()

    def shrunk_mean(name: str) -> Column:
        pooled = try_divide(
            F.sum(fit_count * col(name)).over(global_window),
            F.sum(fit_count).over(global_window),
        )
        return shrinkage_estimate(
            col(name), fit_count, pooled, assumptions.pooled_weight
        )

    return cohorts.select(
        "cohorte", exp(shrunk_mean("log_di")).alias("di"), shrunk_mean("b").alias("b")
    )


def _backtest(
    months: DataFrame, latest_month: int, assumptions: RecoveryAssumptions
) -> DataFrame:
    """Return actual-to-forecast percentiles per method for forecasts ending at ``latest_month``."""
    month = col("month")
    cutoff = latest_month - assumptions.backtest_months
    forecasts = _forecast_remaining_oil(
        months.filter(month <= cutoff), cutoff, latest_month - cutoff, assumptions
    )
    holdout = months.filter(
        month.between(cutoff + 1, latest_month) & (col("prod_pet") > 0)
    )
    actuals = holdout.groupBy("idpozo").agg(F.sum("prod_pet").alias("actual"))
    ratio = (null_to_zero(col("actual")) / col("forecast")).alias("ratio")
    with_actuals = forecasts.filter(col("forecast") > 0).join(actuals, "idpozo", "left")
    # Count each well under its own method and in the pooled group, keyed by an empty string.
    ratios = with_actuals.select(
        explode(array("metodo", lit(""))).alias("metodo"), ratio
    )
    percentiles = materialize(
        exact_percentiles(materialize(ratios), ["metodo"], "ratio", _PERCENTILES)
    )
    methods = explode(lit([OWN_CURVE, COHORT_CURVE])).alias("metodo")
    pooled = percentiles.filter("metodo = ''").select(
        methods, struct(*_PERCENTILES).alias("pooled")
    )
    size = col("size")
    weight = assumptions.pooled_weight
    estimates = {
        name: shrinkage_estimate(col(name), size, col("pooled")[name], weight)
        for name in _PERCENTILES
    }
    return (
        pooled.join(percentiles, "metodo", "left").withColumns(estimates).drop("pooled")
    )
