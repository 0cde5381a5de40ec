"""Market share, concentration and production trends by company group and location.

Unless noted otherwise, each function takes the fact table and ignores rows without a date.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    grouping_id,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from wellbook.functions import metrics
from wellbook.functions.numbers import (
    null_to_zero,
    percentage,
    divide_if_positive,
    total,
)
from wellbook.functions.periods import (
    month_index_to_label,
    date_to_month_index,
    month_index_to_year,
)
from wellbook.functions.text import NULL_TEXT
from wellbook.operators.history import well_timeline_window
from wellbook.operators.standings import with_standing
from wellbook.operators.tables import annual_group_boe, is_partial_year
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.storage.workspace import materialize

# BOE per unit of gas if that unit is a thousand cubic metres rather than a million.
GAS_FACTOR_FOR_THOUSANDS = 5.886

_HIERARCHY = ("anio", "provincia", "yacimiento", "empresa_grupo")


def market_share_shift(
    facts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each group's share and rank year over year, including market entries and exits."""
    annual = materialize(annual_group_boe(facts))
    groups = with_standing(annual, "anio", "boe", "standing").select(
        "anio", "empresa_grupo", struct("boe", "standing.place").alias("group")
    )
    year_summary = struct(
        F.sum("boe").alias("boe"), is_partial_year(settings).alias("partial")
    )
    years = annual.groupBy("anio").agg(year_summary.alias("year"))

    def lag_one_year(df: DataFrame, name: str) -> DataFrame:
        return df.withColumn("anio", col("anio") + 1).withColumnRenamed(
            name, f"last_{name}"
        )

    # Safe to broadcast: at most one row per calendar year.
    year_pairs = broadcast(years.join(lag_one_year(years, "year"), "anio"))
    group_pairs = groups.join(
        lag_one_year(groups, "group"), ["anio", "empresa_grupo"], "full"
    )
    share = percentage(null_to_zero(col("group.boe")), col("year.boe"))
    previous_share = percentage(
        null_to_zero(col("last_group.boe")), col("last_year.boe")
    )
    return group_pairs.join(year_pairs, "anio").select(
        "anio",
        "empresa_grupo",
        share.alias("cuota_pct"),
        previous_share.alias("cuota_anterior_pct"),
        (share - previous_share).alias("cambio_pp"),
        col("group.place").alias("puesto"),
        col("last_group.place").alias("puesto_anterior"),
        (~col("year.partial") & ~col("last_year.partial")).alias("comparable"),
    )


def gas_factor_sensitivity(
    facts: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    gas_factor: float = GAS_FACTOR_FOR_THOUSANDS,
) -> DataFrame:
    """Compare each group's annual BOE, share and rank as published and under another gas factor."""
    factors = replace(settings.factors, gas_to_boe=gas_factor)
    alternative_boe = metrics.boe(col("petroleo_m3"), col("gas_mm3"), factors)
    keys = ["anio", "empresa_grupo"]
    sums = [total("boe").alias("boe"), total(alternative_boe).alias("boe_alt")]
    annual = materialize(_filter_dated(facts).groupBy(*keys).agg(*sums))
    published_ranks = with_standing(annual.drop("boe_alt"), "anio", "boe", "published")
    alternative_ranks = with_standing(annual.drop("boe"), "anio", "boe_alt", "other")
    return published_ranks.join(alternative_ranks, keys).select(
        *annual.columns,
        percentage(col("boe"), col("published.total")).alias("cuota_pct"),
        percentage(col("boe_alt"), col("other.total")).alias("cuota_alt_pct"),
        col("published.place").alias("puesto"),
        col("other.place").alias("puesto_alt"),
    )


def field_concentration(facts: DataFrame) -> DataFrame:
    """Rank each year's fields by BOE, with cumulative share and each field's leading group."""
    fields = materialize(
        _filter_dated(facts)
        .filter(col("yacimiento").isNotNull())
        .groupBy("anio", "yacimiento", "empresa_grupo")
        .agg(total("boe").alias("boe"))
        .groupBy("anio", "yacimiento")
        .agg(
            F.sum("boe").alias("boe"),
            count("*").alias("grupos"),
            F.min(struct(-col("boe"), "empresa_grupo"))["empresa_grupo"].alias(
                "grupo_lider"
            ),
        )
    )
    year_boe = col("standing.total")
    return with_standing(
        fields, "anio", "boe", "standing", tie_break=["yacimiento"]
    ).select(
        "anio",
        "yacimiento",
        "boe",
        col("standing.place").alias("puesto"),
        percentage(col("boe"), year_boe).alias("cuota_pct"),
        percentage(col("standing.running"), year_boe).alias("cuota_acumulada_pct"),
        "grupos",
        "grupo_lider",
    )


def production_rollup(facts: DataFrame) -> DataFrame:
    """Roll up totals and exact well counts by year, province, field and company group.

    Rows are pre-aggregated per well and year, so the five rollup levels expand well-years rather
    than fact rows.
    """
    sums = [total(name).alias(name) for name in ("petroleo_m3", "gas_mm3", "boe")]
    filled_facts = _filter_dated(facts).fillna(NULL_TEXT, ["provincia", "yacimiento"])
    well_years = filled_facts.groupBy(*_HIERARCHY, "pozo_id").agg(*sums)
    level = (len(_HIERARCHY) - bit_count(grouping_id())).alias("nivel")
    rolled_up = well_years.rollup(*_HIERARCHY).agg(
        level, *sums, count_distinct("pozo_id").alias("pozos")
    )
    return rolled_up.select(
        "nivel", *_HIERARCHY, "petroleo_m3", "gas_mm3", "boe", "pozos"
    )


def trailing_production(facts: DataFrame) -> DataFrame:
    """Return each group's monthly BOE with year-to-date, trailing-year and year-over-year figures.

    The rolling distinct well count avoids collecting sets. Each report emits +1 in its own month
    and -1 at the well's next report or after twelve months, whichever comes first. The count is the
    running sum of these events.
    """
    month, boe = col("month"), col("boe")
    reports = _filter_dated(facts).select(
        "empresa_grupo",
        "pozo_id",
        date_to_month_index(col("fecha")).alias("month"),
        "boe",
    )
    next_report_month = lead(month).over(
        Window.partitionBy("empresa_grupo", "pozo_id").orderBy(month)
    )
    well_delta = col("pozo_id").isNotNull().cast("int")
    entry_event = struct(
        month, well_delta.alias("wells"), null_to_zero(boe).alias("boe")
    )
    exit_event = struct(
        col("expiry").alias("month"),
        (-well_delta).alias("wells"),
        lit(None).alias("boe"),
    )
    months = (
        reports.withColumn("expiry", least(next_report_month, month + 12))
        .select("empresa_grupo", inline(array(entry_event, exit_event)))
        .groupBy("empresa_grupo", "month")
        .agg(F.sum("wells").alias("wells"), F.sum(boe).alias("boe"))
    )

    group_window = Window.partitionBy("empresa_grupo").orderBy(month)
    ytd_window = Window.partitionBy(
        "empresa_grupo", month_index_to_year(month)
    ).orderBy(month)
    previous_year_boe = F.sum(boe).over(group_window.rangeBetween(-12, -12))
    return months.select(
        "empresa_grupo",
        month_index_to_label(month).alias("anio_mes"),
        boe,
        F.sum(boe).over(ytd_window).alias("boe_anio"),
        F.sum(boe).over(group_window.rangeBetween(-11, 0)).alias("boe_12m"),
        F.sum("wells").over(group_window).alias("pozos_12m"),
        previous_year_boe.alias("boe_anio_anterior"),
        (divide_if_positive(boe - previous_year_boe, previous_year_boe) * 100).alias(
            "interanual_pct"
        ),
    ).filter(boe.isNotNull())


def production_bridge(months: DataFrame) -> DataFrame:
    """Break down the monthly BOE change by well activity, from ``history.well_months``.

    On every row, ``boe = boe_anterior + nuevos + reanudados + subas - bajas - salidas``.
    """
    month = col("month")
    boe = col("boe")
    month_gap = col("gap")
    boe_delta = col("step")
    well_changes = months.withColumns(
        {
            "gap": month - lag(month).over(well_timeline_window()),
            "step": boe - lag(boe).over(well_timeline_window()),
            "stays": lead(month).over(well_timeline_window()).eqNullSafe(month + 1),
        }
    )
    flows = {
        "nuevos": when(month_gap.isNull(), boe),
        "reanudados": when(month_gap > 1, boe),
        "subas": when((month_gap == 1) & (boe_delta > 0), boe_delta),
        "bajas": when((month_gap == 1) & (boe_delta < 0), -boe_delta),
        "leaving": when(~col("stays"), boe),
        "boe": boe,
    }
    totals = well_changes.groupBy(month).agg(
        *[total(flow).alias(name) for name, flow in flows.items()]
    )

    # Unpartitioned windows are safe from here on because there is only one row per month.
    month_window = Window.orderBy(month)
    fill_end_month = coalesce(lead(month).over(month_window) - 1, month)
    is_reported = col("current") == month
    gap_filled = (
        totals.withColumn("until", fill_end_month)
        .withColumn("current", explode(sequence(month, "until")))
        .select(
            col("current").alias("month"),
            *[
                when(is_reported, col(name)).otherwise(0.0).alias(name)
                for name in flows
            ],
        )
    )

    def lag_one_month(name: str) -> Column:
        return lag(name, 1, 0.0).over(month_window)

    return gap_filled.select(
        month_index_to_label(month).alias("anio_mes"),
        lag_one_month("boe").alias("boe_anterior"),
        "nuevos",
        "reanudados",
        "subas",
        "bajas",
        lag_one_month("leaving").alias("salidas"),
        "boe",
    )


def _filter_dated(facts: DataFrame) -> DataFrame:
    return facts.filter(col("fecha").isNotNull())
