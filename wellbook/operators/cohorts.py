"""Cohort analyses: performance of newer versus older wells, and their share of production.

Unless stated otherwise, functions take the output of ``history.well_months``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lag,
    max_by,
    median,
    product,
    struct,
    try_divide,
    when,
)

from wellbook.functions.numbers import percentage, divide_if_positive, total
from wellbook.functions.periods import month_index_to_label, month_index_to_year
from wellbook.operators.history import (
    latest_covered_month,
    well_window,
    with_cohort_age,
)
from wellbook.operators.quantiles import exact_percentiles
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.storage.workspace import materialize

# A shale well is expected to reach peak production by this age, in months.
MAX_PEAK_AGE = 3

_CURVE_POINT_KEY = ["cohorte", "mes_vida"]
_NEGLIGIBLE_OIL = 1e-6


def curve_checklist(curves: DataFrame) -> DataFrame:
    """Run type curve sanity checks on each cohort of ``tables.decline_curves``.

    A curve should peak early, its sample size should never grow with age, and its peak should
    exceed the previous cohort's. The checks are reported, not enforced.
    """
    age_window = Window.partitionBy("cohorte").orderBy("mes_vida")
    sample_grew = col("pozos_en_muestra") > lag("pozos_en_muestra").over(age_window)
    peak_age = max_by("mes_vida", struct("boe_prom", -col("mes_vida")))
    cohorts = (
        curves.withColumn("grew", sample_grew)
        .groupBy("cohorte")
        .agg(
            count("*").alias("celdas"),
            peak_age.alias("mes_pico"),
            F.max("boe_prom").alias("boe_pico"),
            (peak_age <= MAX_PEAK_AGE).alias("pico_temprano"),
            count_if("grew").alias("aumentos_muestra"),
        )
    )
    # The unpartitioned window is safe because there is only one row per start year.
    previous_peak = lag("boe_pico").over(Window.orderBy("cohorte"))
    return cohorts.withColumn("supera_anterior", col("boe_pico") > previous_peak)


def vintage_production(months: DataFrame) -> DataFrame:
    """Aggregate well counts and BOE by month and vintage (the well's start year)."""
    vintages = (
        with_cohort_age(months)
        .groupBy("month", "cohorte")
        .agg(
            count("*").alias("pozos"),
            count_if(col("boe") > 0).alias("pozos_productivos"),
            F.sum("boe").alias("boe"),
        )
    )
    share = percentage(col("boe"), F.sum("boe").over(Window.partitionBy("month")))
    label = month_index_to_label(col("month")).alias("anio_mes")
    return vintages.select(label, "*", share.alias("cuota_pct")).drop("month")


def cohort_uplift(
    months: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each cohort's mean oil curve with every earlier cohort's at their common ages.

    The comparison runs on aggregated curve points, at most one per start year and age.
    """
    mean_oil = col("oil") / col("wells")
    cohort_window = Window.partitionBy("mes_vida").orderBy("cohorte")
    baseline = struct(col("cohorte").alias("cohorte_base"), mean_oil.alias("base_mean"))
    baselines = collect_list(baseline).over(
        cohort_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    comparisons = (
        _curve_points(_curve_months(months, settings), settings)
        .select("cohorte", mean_oil.alias("mean"), baselines.alias("bases"))
        .select("cohorte", "mean", inline("bases"))
    )
    exceeds_baseline = col("mean") - col("base_mean") > _NEGLIGIBLE_OIL
    return comparisons.groupBy("cohorte", "cohorte_base").agg(
        count("*").alias("edades"),
        count_if(exceeds_baseline).alias("edades_mejor"),
        bool_and(exceeds_baseline).alias("siempre_mejor"),
        divide_if_positive(F.sum("mean"), F.sum("base_mean")).alias("razon"),
    )


def percentile_curves(
    months: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute exact low (P10), median and high (P90) oil and gas curves per cohort."""
    percentiles = {"p10": 10, "p50": 50, "p90": 90}
    fluids = {"petroleo": "prod_pet", "gas": "prod_gas"}
    volumes = materialize(
        _curve_months(months, settings).select(*_CURVE_POINT_KEY, *fluids.values())
    )
    unpivoted = volumes.unpivot(
        _CURVE_POINT_KEY, list(fluids.values()), "measure", "volume"
    )
    percentiles_df = exact_percentiles(
        unpivoted, [*_CURVE_POINT_KEY, "measure"], "volume", percentiles
    )
    pivot_columns = [
        F.max(when(col("measure") == measure, col(name))).alias(f"{fluid}_{name}")
        for fluid, measure in fluids.items()
        for name in percentiles
    ]
    points = percentiles_df.groupBy(*_CURVE_POINT_KEY).agg(
        F.max("size").alias("pozos_en_muestra"), *pivot_columns
    )
    return points.filter(col("pozos_en_muestra") >= settings.min_curve_wells)


def first_year_decline(
    months: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each cohort's mean and median oil decline twelve months after the initial peak."""
    age, oil = col("mes_vida"), col("prod_pet")
    candidate = struct(oil.alias("oil"), (-age).alias("earliness"), age.alias("age"))
    peak = F.max(when(age <= MAX_PEAK_AGE, candidate)).over(well_window())
    wells = materialize(
        with_cohort_age(months)
        .withColumn("peak", peak)
        .filter((col("peak.oil") > 0) & (age == col("peak.age") + 12))
        .select(
            "cohorte", "peak.oil", ((1 - oil / col("peak.oil")) * 100).alias("decline")
        )
    )
    means = wells.groupBy("cohorte").agg(
        count("*").alias("pozos"),
        avg("oil").alias("pico_prom_m3"),
        avg("decline").alias("declinacion_prom_pct"),
    )
    medians = exact_percentiles(
        wells, ["cohorte"], "decline", {"declinacion_mediana_pct": 50}
    )
    cohorts = means.join(medians.drop("size"), "cohorte")
    return cohorts.filter(col("pozos") >= settings.min_curve_wells)


def well_vs_cohort(
    months: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each well's oil with the leave-one-out mean of its cohort at the same ages."""
    curve_months = _curve_months(months, settings)
    # The curve points are small enough to broadcast: at most one per start year and age.
    joined = curve_months.join(
        broadcast(_curve_points(curve_months, settings)), _CURVE_POINT_KEY
    )
    actual = F.sum("prod_pet")
    expected = F.sum(try_divide(col("oil") - col("prod_pet"), col("wells") - 1))
    return joined.groupBy("idpozo", "cohorte").agg(
        count("*").alias("meses"),
        actual.alias("petroleo_m3"),
        expected.alias("petroleo_esperado_m3"),
        divide_if_positive(actual, expected).alias("indice"),
    )


def well_survival(
    months: DataFrame, settings: Settings = DEFAULT_SETTINGS, quiet_months: int = 12
) -> DataFrame:
    """Compute Kaplan-Meier curves: the share of each cohort still producing beyond each age.

    A type curve averages only the wells that still report; this shows how many it excludes. A well
    counts as closed if it has had no production for ``quiet_months`` as of the latest month that
    most wells have filed. All other wells are right-censored at their last producing month.
    The result has one row per cohort and age at which a well closes or is censored.
    """
    latest_month = latest_covered_month(months, settings)
    wells = (
        with_cohort_age(months)
        .filter(col("boe") > 0)
        .groupBy("idpozo", "cohorte")
        .agg(F.max("mes_vida").alias("mes_vida"), F.max("month").alias("last"))
        .withColumn("closed", col("last") <= latest_month - quiet_months)
    )
    exit_counts = wells.groupBy(*_CURVE_POINT_KEY).agg(
        count("*").alias("leaving"), count_if("closed").alias("pozos_cerrados")
    )
    cohort_window = Window.partitionBy("cohorte")
    at_risk = F.sum("leaving").over(cohort_window.orderBy(desc("mes_vida")))
    survival_rate = 1 - col("pozos_cerrados") / col("pozos_en_riesgo")
    curve = exit_counts.select(
        *_CURVE_POINT_KEY, at_risk.alias("pozos_en_riesgo"), "pozos_cerrados"
    )
    return curve.withColumn(
        "supervivencia", product(survival_rate).over(cohort_window.orderBy("mes_vida"))
    )


def drilling_treadmill(months: DataFrame, closing_months: int = 3) -> DataFrame:
    """Compute the number of new wells needed each year to offset the decline of existing wells.

    Oil rates are compared between consecutive year ends. A well's year-end rate is its median over
    the last ``closing_months``, which is robust to a missing December or a misplaced decimal point.
    ``pozos_necesarios`` is the existing wells' decline divided by the average rate of a new well.
    """
    closing_oil = when(col("month") % 12 >= 12 - closing_months, col("prod_pet"))
    is_new = col("cohorte") == col("anio")
    yearly_totals = (
        with_cohort_age(months)
        .groupBy("idpozo", "cohorte", month_index_to_year(col("month")).alias("anio"))
        .agg(median(closing_oil).alias("rate"))
        .groupBy("anio")
        .agg(
            F.sum("rate").alias("closing"),
            count_if(is_new).alias("pozos_nuevos"),
            total(when(is_new, col("rate"))).alias("aporte_m3"),
        )
    )
    # The unpartitioned window is safe because there is only one row per year.
    opening_rate = F.sum("closing").over(Window.orderBy("anio").rangeBetween(-1, -1))
    decline = opening_rate - (col("closing") - col("aporte_m3"))
    wells_needed = divide_if_positive(decline, col("aporte_m3")) * col("pozos_nuevos")
    return yearly_totals.select(
        "anio",
        opening_rate.alias("petroleo_inicial_m3"),
        decline.alias("declinacion_m3"),
        "aporte_m3",
        "pozos_nuevos",
        wells_needed.alias("pozos_necesarios"),
    ).filter(isnotnull("declinacion_m3"))


def _curve_months(months: DataFrame, settings: Settings) -> DataFrame:
    return with_cohort_age(months).filter(col("mes_vida") <= settings.max_curve_age)


def _curve_points(curve_months: DataFrame, settings: Settings) -> DataFrame:
    """Count wells and sum oil per cohort and age, dropping groups below ``min_curve_wells``."""
    points = curve_months.groupBy(*_CURVE_POINT_KEY).agg(
        count("*").alias("wells"), F.sum("prod_pet").alias("oil")
    )
    return points.filter(col("wells") >= settings.min_curve_wells)
