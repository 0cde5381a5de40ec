"""Operator filing analyses: missing reports, filing delays and restated totals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    isnull,
    last_day,
    lead,
    least,
    lit,
    min_by,
    percentile,
    sequence,
    struct,
    unix_micros,
    when,
)

from wellbook.functions.numbers import finite_or_null, divide_if_positive, total
from wellbook.functions.periods import (
    UNDATED_LABEL,
    date_from_parts,
    date_or_today,
    month_index_to_date,
    month_index_to_label,
    month_index_to_year,
    utc_date,
)
from wellbook.functions.text import clean_text, is_unstated
from wellbook.operators.history import (
    VOLUMES,
    current_month,
    reported_month,
    well_timeline_window,
    with_parent_group,
)
from wellbook.operators.keys import keep_first_per_key
from wellbook.operators.quantiles import value_at, with_cumulative_counts
from wellbook.settings import DEFAULT_SETTINGS, Settings

# A filing session ends when an operator is inactive for longer than this gap.
SESSION_GAP = timedelta(minutes=30)


def missing_filers(months: DataFrame, settings: Settings) -> DataFrame:
    """Count the wells per month and group that reported the previous month but are now missing.

    Takes the output of ``history.well_months``.
    """
    month = col("month")
    is_missing = col("missing")
    reports_next_month = lead(month).over(well_timeline_window()).eqNullSafe(month + 1)
    monthly_counts = (
        with_parent_group(months.withColumn("missing", ~reports_next_month), settings)
        .groupBy(month, "empresa_grupo")
        .agg(
            count("*").alias("pozos_esperados"),
            count_if(is_missing).alias("pozos_faltantes"),
            total(when(is_missing, col("prod_pet"))).alias("petroleo_faltante_m3"),
            bool_and(is_missing).alias("sin_entrega"),
        )
    )
    latest_month = months.select(F.max(month)).scalar()
    due_months = monthly_counts.filter(month < latest_month)
    return due_months.select(
        month_index_to_label(month + 1).alias("anio_mes"), "*"
    ).drop("month")


def filing_delay(
    filings: DataFrame, settings: Settings, grace_days: int = 31
) -> DataFrame:
    """Summarise the days from month end to a well's first filing, per year and group.

    Takes the output of ``history.filings``. Delays are whole days, so exact percentiles can be
    computed from a histogram.
    """
    timestamped = filings.filter(col("fechaingreso").isNotNull())
    first_filings = keep_first_per_key(
        timestamped, ["idpozo", "month"], ["fechaingreso", "row_ord"]
    )
    month_end = last_day(month_index_to_date(col("month")))
    delay_counts = (
        with_parent_group(first_filings, settings)
        .groupBy(
            month_index_to_year(col("month")).alias("anio"),
            "empresa_grupo",
            datediff(utc_date(col("fechaingreso")), month_end).alias("delay"),
        )
        .count()
    )
    group_keys = ["anio", "empresa_grupo"]
    group_size = col("size")
    late_count = when(col("delay") > grace_days, col("count")).otherwise(0)
    return (
        with_cumulative_counts(delay_counts, group_keys, "delay")
        .groupBy(*group_keys)
        .agg(
            F.max(group_size).alias("informes"),
            value_at("delay", ceil(group_size / 2)).alias("demora_p50"),
            value_at("delay", ceil(group_size * 9 / 10)).alias("demora_p90"),
            F.max("delay").alias("demora_max"),
            F.sum(late_count).alias("tardios"),
        )
    )


def restated_totals(filings: DataFrame) -> DataFrame:
    """Compare each month's oil total as of the end of the following month with its final total.

    Takes the output of ``history.filings``. The difference is split into late filings and
    corrections.
    """
    month = col("month")
    filing = struct("fechaingreso", "row_ord", "prod_pet")
    is_on_time = utc_date(col("fechaingreso")) < month_index_to_date(month + 2)
    wells = (
        filings.filter(col("fechaingreso").isNotNull())
        .groupBy("idpozo", month)
        .agg(
            F.max(when(is_on_time, filing))["prod_pet"].alias("early"),
            F.max(filing)["prod_pet"].alias("final"),
        )
    )
    initial_oil = col("early")
    final_oil = col("final")
    totals = wells.groupBy(month).agg(
        count("*").alias("pozos"),
        count_if(initial_oil.isNull()).alias("pozos_tardios"),
        count_if(initial_oil != final_oil).alias("pozos_corregidos"),
        total(initial_oil).alias("petroleo_inicial"),
        total(when(initial_oil.isNull(), final_oil)).alias("petroleo_tardio"),
        total(final_oil - initial_oil).alias("correccion"),
        total(final_oil).alias("petroleo_final"),
    )
    return totals.select(month_index_to_label(month).alias("anio_mes"), "*").drop(
        "month"
    )


def open_month_estimates(
    filings: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    settled_after: int = 12,
    carry_forward_months: int = 3,
) -> DataFrame:
    """Estimate total oil for recent months, adjusting for wells that have not filed yet.

    Takes the output of ``history.filings`` and ignores entries made after ``settings.as_of``.
    Returns a row for each of the ``settled_after`` months up to that date that has a report. A
    well's last reported oil is carried forward as expected oil for up to ``carry_forward_months``.
    The estimate adds the expected oil of the missing wells, less the share that stays missing in a
    median settled month, scaled by the median decline of the wells that did file. It is null if no
    month is settled yet.
    """
    month, oil = col("month"), col("oil")
    is_filed_by_cutoff = utc_date(col("fechaingreso")) <= date_or_today(settings.as_of)
    next_report = lead(struct(month, oil)).over(well_timeline_window())
    wells = (
        filings.filter(isnull("fechaingreso") | is_filed_by_cutoff)
        .groupBy("idpozo", month)
        .agg(min_by("prod_pet", "row_ord").alias("oil"))
        .withColumn("next", next_report)
    )
    # Explode each report into its own month and each later month in which its well is expected.
    target_month = explode(
        sequence(month, least(month + carry_forward_months, "next.month"))
    ).alias("target")
    is_report_month = col("target") == month
    has_filed = col("target").eqNullSafe(col("next.month"))
    is_missing = ~is_report_month & ~has_filed
    last_oil = greatest(oil, lit(0.0))
    monthly_totals = (
        wells.select("*", target_month)
        .groupBy("target")
        .agg(
            count_if(is_report_month).alias("pozos_informados"),
            count_if(is_missing).alias("pozos_ausentes"),
            total(when(is_report_month, oil)).alias("oil"),
            total(when(is_missing, last_oil)).alias("absent"),
            total(when(has_filed, last_oil)).alias("present"),
            total(when(has_filed, greatest("next.oil", lit(0.0)))).alias("delivered"),
        )
    )
    age = current_month(settings) - col("target")
    missing_oil = col("absent")
    expected_oil = col("absent") + col("present")

    def settled_median(ratio: Column) -> Column:
        # The unpartitioned window is safe because there is only one row per month.
        return percentile(when(age >= settled_after, ratio), 0.5).over(
            Window.partitionBy()
        )

    pending_oil = greatest(
        missing_oil
        - settled_median(divide_if_positive(missing_oil, expected_oil)) * expected_oil,
        lit(0),
    )
    decline_factor = settled_median(
        divide_if_positive(col("delivered"), col("present"))
    )
    estimates = monthly_totals.filter("pozos_informados > 0").withColumn(
        "estimate", oil + decline_factor * pending_oil
    )
    return estimates.filter(age.between(0, settled_after - 1)).select(
        month_index_to_label(col("target")).alias("anio_mes"),
        age.alias("meses_transcurridos"),
        "pozos_informados",
        "pozos_ausentes",
        oil.alias("petroleo_informado_m3"),
        divide_if_positive(oil, col("estimate")).alias("completitud"),
        col("estimate").alias("petroleo_estimado_m3"),
    )


def daily_violations(history: DataFrame) -> DataFrame:
    """Count rows and rule violations per UTC entry date. Supports batch and streaming input."""
    entry_date = utc_date(col("fechaingreso"))
    period = date_from_parts(col("anio"), col("mes"))
    negative_counts = [count_if(finite_or_null(col(name)) < 0) for name in VOLUMES]
    return history.groupBy(
        coalesce(entry_date.cast("string"), lit(UNDATED_LABEL)).alias("dia")
    ).agg(
        count("*").alias("registros"),
        sum(negative_counts).alias("produccion_negativa"),
        count_if(period > entry_date).alias("fecha_futura"),
        count_if(period.isNull()).alias("fecha_invalida"),
        count_if(is_unstated(clean_text(col("empresa")))).alias("sin_empresa"),
        count_if(isnull("idpozo")).alias("sin_pozo_id"),
    )


def filing_bursts(
    history: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Pre-aggregate each operator's entries into tumbling windows of length ``gap``.

    Entries in the same window always belong to the same session, so this does not affect
    sessionisation, and it limits even the busiest operator to one row per window.
    """
    window_index = floor(
        unix_micros("fechaingreso") / (gap // timedelta(microseconds=1))
    )
    month = reported_month(settings)
    return (
        history.filter(col("fechaingreso").isNotNull())
        .groupBy(
            clean_text(col("empresa")).alias("empresa"), window_index.alias("slot")
        )
        .agg(
            F.min("fechaingreso").alias("inicio"),
            F.max("fechaingreso").alias("fin"),
            count("*").alias("registros"),
            month_index_to_label(F.min(month)).alias("periodo_desde"),
            month_index_to_label(F.max(month)).alias("periodo_hasta"),
        )
        .drop("slot")
    )


def merge_sessions(bursts: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge an operator's bursts or existing sessions that overlap or are at most ``gap`` apart."""
    operator_window = Window.partitionBy("empresa").orderBy("inicio")
    previous_end = F.max("fin").over(
        operator_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("inicio") - unix_micros(previous_end)
    return (
        bursts.withColumn("opens", idle_micros > gap // timedelta(microseconds=1))
        .withColumn("session", count_if("opens").over(operator_window))
        .groupBy("empresa", "session")
        .agg(
            F.min("inicio").alias("inicio"),
            F.max("fin").alias("fin"),
            F.sum("registros").alias("registros"),
            F.min("periodo_desde").alias("periodo_desde"),
            F.max("periodo_hasta").alias("periodo_hasta"),
        )
        .drop("session")
    )
