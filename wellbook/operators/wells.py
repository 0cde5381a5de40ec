"""Well lifecycle analyses: age series, milestones, operator history, downtime and alerts.

The analyses take the output of ``history.well_months`` and add one shuffle by well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    get,
    inline,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    regr_slope,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    year,
)

from wellbook.functions import metrics
from wellbook.functions.numbers import divide_if_positive, round_aggregate
from wellbook.functions.periods import month_index_to_date, month_index_to_year
from wellbook.functions.text import is_unstated
from wellbook.operators.history import (
    VOLUMES,
    is_valid_oil_month,
    well_window,
    since_first_oil,
    well_timeline_window,
    with_parent_group,
)
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.storage.workspace import materialize

MILESTONE_MONTHS = (3, 12, 24)

_FLAT_SLOPE = 1e-9

# Minimum number of consecutive months with a mature-stage water cut to trigger an alert.
MIN_HIGH_WATER_CUT_RUN = 3


def well_age_series(months: DataFrame) -> DataFrame:
    """Return cumulative BOE for every calendar month from each well's first report to its last.

    For unreported months, ``boe`` is null rather than 0 and cumulative BOE is forward-filled.
    """
    report_month = col("month")
    current_month = col("current")
    start_month = col("start")
    intervals_df = months.withColumns(
        {
            "start": F.min(report_month).over(well_timeline_window()),
            "until": coalesce(
                lead(report_month).over(well_timeline_window()) - 1, report_month
            ),
            "boe_acumulado": F.sum("boe").over(well_timeline_window()),
        }
    )
    return intervals_df.withColumn(
        "current", explode(sequence(report_month, "until"))
    ).select(
        "idpozo",
        month_index_to_date(current_month).alias("fecha"),
        month_index_to_year(start_month).alias("cohorte"),
        (current_month - start_month).alias("mes_vida"),
        (current_month == report_month).alias("informado"),
        when(current_month == report_month, col("boe")).alias("boe"),
        "boe_acumulado",
    )


def top_wells_per_field(months: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each field's top wells by cumulative BOE, with their share of field production."""
    totals_df = materialize(
        months.groupBy("yacimiento", "idpozo").agg(
            F.sum("boe").alias("boe_acumulado"), count("*").alias("meses_activo")
        )
    )
    # Spark applies the top-N limit within each partition before shuffling by field.
    rank_window = Window.partitionBy("yacimiento").orderBy(
        desc("boe_acumulado"), "idpozo"
    )
    ranked_df = totals_df.withColumn("puesto", row_number().over(rank_window))
    field_totals_df = totals_df.groupBy("yacimiento").agg(
        F.sum("boe_acumulado").alias("field_boe")
    )
    top_df = ranked_df.filter(col("puesto") <= top_n).join(
        field_totals_df, "yacimiento"
    )
    share_pct = divide_if_positive(col("boe_acumulado"), col("field_boe")) * 100
    return top_df.select(
        "yacimiento",
        "puesto",
        "idpozo",
        "boe_acumulado",
        "meses_activo",
        share_pct.alias("cuota_pct"),
    )


def operator_tenures(months: DataFrame, settings: Settings) -> DataFrame:
    """Collapse each well's consecutive reports under one company group into validity periods.

    Months with no operator are ignored. ``hasta`` is exclusive: the next tenure's first month.
    """
    with_operator_df = with_parent_group(
        months.filter(~is_unstated(col("empresa"))), settings
    )
    group_changed = ~col("empresa_grupo").eqNullSafe(
        lag("empresa_grupo").over(well_timeline_window())
    )
    tenures_df = (
        with_operator_df.withColumn("changed", group_changed)
        .withColumn(
            "tramo", count_if("changed").over(well_timeline_window()).cast("int")
        )
        .groupBy("idpozo", "tramo", "empresa_grupo")
        .agg(
            month_index_to_date(F.min("month")).alias("desde"),
            count("*").alias("meses"),
            F.sum("prod_pet").alias("petroleo_m3"),
        )
    )
    tenure_window = well_window().orderBy("tramo")
    return tenures_df.select(
        "idpozo",
        "tramo",
        "empresa_grupo",
        lag("empresa_grupo").over(tenure_window).alias("grupo_anterior"),
        "desde",
        lead("desde").over(tenure_window).alias("hasta"),
        "meses",
        "petroleo_m3",
    )


def operator_transfers(
    months: DataFrame, settings: Settings, min_months: int = 3
) -> DataFrame:
    """Count transferred wells by year, previous company group and new company group.

    Tenures shorter than ``min_months`` are ignored, since a misspelt name appears as a short tenure.
    """
    tenures_df = operator_tenures(months, settings).filter(col("meses") >= min_months)
    prev_group = lag("empresa_grupo").over(well_window().orderBy("tramo"))
    return (
        tenures_df.withColumn("grupo_anterior", prev_group)
        .filter(col("grupo_anterior") != col("empresa_grupo"))
        .groupBy(year("desde").alias("anio"), "grupo_anterior", "empresa_grupo")
        .agg(count_distinct("idpozo").alias("pozos"))
    )


def well_milestones(months: DataFrame) -> DataFrame:
    """Compute each oil well's first oil, peak, cumulative oil at fixed ages and age at half peak.

    Each cumulative total is null until the well is old enough to cover the full period.
    """
    oil, age = col("prod_pet"), col("age")
    with_peak_df = since_first_oil(months).withColumns(
        {
            "pico_m3": F.max(oil).over(well_window()),
            "mes_pico": max_by(age, struct(oil, -age)).over(well_window()),
        }
    )
    cumulative_exprs = [
        when(F.max(age) >= span - 1, F.sum(when(age < span, oil))).alias(
            f"acum_{span}m"
        )
        for span in MILESTONE_MONTHS
    ]
    is_rate_halved = (age > col("mes_pico")) & (oil > 0) & (oil <= col("pico_m3") / 2)
    return with_peak_df.groupBy("idpozo").agg(
        month_index_to_date(F.min("month")).alias("primer_petroleo"),
        F.max("pico_m3").alias("pico_m3"),
        F.max("mes_pico").alias("mes_pico"),
        *cumulative_exprs,
        F.min(when(is_rate_halved, age)).alias("mes_mitad"),
    )


def intervention_candidates(
    months: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    span: int = 12,
    min_months: int = 6,
) -> DataFrame:
    """Compute water cut and gas-oil ratio means and slopes over each well's latest ``span`` months.

    A high and rising water cut is costly to treat; a rising gas-oil ratio signals pressure loss.
    """
    oil, gas, water = map(col, VOLUMES)
    month_offset = col("month") - F.max("month").over(well_window())
    valid_df = months.filter(is_valid_oil_month()).withColumn("offset", month_offset)

    def compute_mean_and_slope(prefix: str, ratio: Column) -> list[Column]:
        slope = regr_slope(ratio, "offset")
        trend = when(F.abs(slope) <= _FLAT_SLOPE, 0.0).otherwise(slope)
        return [avg(ratio).alias(f"{prefix}_prom"), trend.alias(f"{prefix}_pendiente")]

    wells_df = (
        valid_df.filter(col("offset") > -span)
        .groupBy("idpozo")
        .agg(
            month_index_to_date(F.max("month")).alias("ultimo_mes"),
            count("*").alias("meses"),
            *compute_mean_and_slope("water_cut", metrics.water_cut(oil, water)),
            *compute_mean_and_slope(
                "gor", metrics.gas_oil_ratio(oil, gas, settings.factors)
            ),
        )
    )
    is_mature = col("water_cut_prom") >= settings.stage_limits[1]
    return wells_df.filter(col("meses") >= min_months).withColumns(
        {
            "candidato_agua": is_mature & (col("water_cut_pendiente") > 0),
            "gor_creciente": col("gor_pendiente") > 0,
        }
    )


def stage_transitions(
    months: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count wells for each water-cut stage transition between consecutive years."""
    oil, water = col("prod_pet"), col("prod_agua")
    mean_water_cut = avg(when((oil > 0) & (water >= 0), metrics.water_cut(oil, water)))
    annual_df = (
        months.repartition("idpozo")
        .groupBy("idpozo", month_index_to_year(col("month")).alias("anio"))
        .agg(round_aggregate(mean_water_cut, 1).alias("cut"))
        .withColumn("etapa", metrics.well_stage(col("cut"), settings.stage_limits))
    )
    prev_year_window = well_window().orderBy("anio").rangeBetween(-1, -1)
    transitions_df = (
        annual_df.withColumn("etapa_anterior", first("etapa").over(prev_year_window))
        .filter(col("etapa_anterior").isNotNull())
        .groupBy("anio", "etapa_anterior", "etapa")
        .agg(count("*").alias("pozos"))
    )
    prev_stage_total = F.sum("pozos").over(Window.partitionBy("anio", "etapa_anterior"))
    return transitions_df.withColumn("proporcion", col("pozos") / prev_stage_total)


def downtime_spells(months: DataFrame) -> DataFrame:
    """Find each well's intervals of idle (``parado``) or unreported (``sin_informe``) months.

    Gaps are detected from adjacent reports, without generating rows for the missing months.
    """
    month = col("month")
    oil = col("prod_pet")
    is_idle = col("idle")
    report = struct(month, oil, is_idle)
    prev_report = lag(report).over(well_timeline_window())
    next_report = lead(report).over(well_timeline_window())
    timeline_df = months.withColumn(
        "idle", (oil == 0) & (col("prod_gas") == 0) & (col("prod_agua") == 0)
    ).withColumns({"before": prev_report, "after": next_report})

    prev_month_row = when(col("before.month") == month - 1, col("before"))
    next_month_row = when(col("after.month") == month + 1, col("after"))
    is_idle_start = is_idle & ~coalesce(prev_month_row["idle"], lit(False))
    is_idle_end = is_idle & ~coalesce(next_month_row["idle"], lit(False))
    idle_start = when(
        is_idle_start, struct(month, prev_month_row["prod_pet"].alias("oil_before"))
    )
    timeline_df = timeline_df.withColumn(
        "stop", last(idle_start, ignorenulls=True).over(well_timeline_window())
    )

    def build_interval(
        downtime_type: str,
        start: Column,
        end: Column,
        oil_before: Column,
        oil_after: Column,
    ):
        return struct(
            month_index_to_date(start).alias("desde"),
            month_index_to_date(end).alias("hasta"),
            lit(downtime_type).alias("tipo"),
            (end - start + 1).alias("meses"),
            oil_before.alias("petroleo_antes"),
            oil_after.alias("petroleo_despues"),
            isnull("after").alias("abierto"),
        )

    next_report_month = col("after.month")
    has_gap_after = next_report_month > month + 1
    idle_interval = build_interval(
        "parado",
        col("stop.month"),
        month,
        col("stop.oil_before"),
        next_month_row["prod_pet"],
    )
    gap_interval = build_interval(
        "sin_informe", month + 1, next_report_month - 1, oil, col("after.prod_pet")
    )
    intervals = array_compact(
        array(when(is_idle_end, idle_interval), when(has_gap_after, gap_interval))
    )
    return timeline_df.filter(is_idle_end | has_gap_after).select(
        "idpozo", inline(intervals)
    )


def production_outliers(
    months: DataFrame, reach: int = 3, min_neighbours: int = 3, factor: float = 5.0
) -> DataFrame:
    """Find positive volumes more than ``factor`` times above or below their neighbours' median.

    Neighbours are the same well's other positive values within ``reach`` calendar months.
    """
    rolling_window = well_timeline_window().rangeBetween(-reach, reach)
    readings = [
        struct(
            lit(name).alias("medida"),
            col(name).alias("valor"),
            collect_list(when(col(name) > 0, col(name)))
            .over(rolling_window)
            .alias("nearby"),
        )
        for name in VOLUMES
    ]
    value = col("valor")
    neighbour_count = col("vecinos")
    candidates_df = (
        months.select("idpozo", "month", array(*readings).alias("readings"))
        .select("idpozo", "month", inline("readings"))
        .withColumn("vecinos", size("nearby") - 1)
        .filter((value > 0) & (neighbour_count >= min_neighbours))
        # The min and max bound the median, so most values can be filtered out before sorting.
        .filter(
            (value > factor * array_min("nearby"))
            | (value < array_max("nearby") / factor)
        )
        .withColumn("nearby", sort_array("nearby"))
    )

    def get_neighbour(index: Column) -> Column:
        """Return the neighbour at a zero-based sorted index, excluding the current value."""
        index = index.cast("int")
        candidate = get("nearby", index)
        return when(candidate < value, candidate).otherwise(get("nearby", index + 1))

    median = col("mediana")
    outlier_type = when(value > factor * median, "pico").when(
        value < median / factor, "caida"
    )
    return (
        candidates_df.withColumn(
            "mediana",
            (
                get_neighbour((neighbour_count - 1) / 2)
                + get_neighbour(neighbour_count / 2)
            )
            / 2,
        )
        .withColumns({"fecha": month_index_to_date(col("month")), "tipo": outlier_type})
        .filter(col("tipo").isNotNull())
        .select("idpozo", "fecha", "medida", "valor", "mediana", "vecinos", "tipo")
    )


def water_alerts(
    months: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    min_run: int = MIN_HIGH_WATER_CUT_RUN,
) -> DataFrame:
    """Find each well's runs of at least ``min_run`` consecutive months of mature-stage water cut."""
    return high_water_cut_runs(high_water_cut_months(months, settings), min_run)


def high_water_cut_months(
    months: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``idpozo``, ``month`` and ``cut`` for months with oil and a mature-stage water cut."""
    oil, water = col("prod_pet"), col("prod_agua")
    high_water_cut_df = months.withColumn("cut", metrics.water_cut(oil, water)).filter(
        (oil > 0) & (water > 0) & (col("cut") >= settings.stage_limits[1])
    )
    return high_water_cut_df.select("idpozo", "month", "cut")


def high_water_cut_runs(
    high_water_cut_df: DataFrame, min_run: int = MIN_HIGH_WATER_CUT_RUN
) -> DataFrame:
    """Group ``high_water_cut_months`` rows into alerts of at least ``min_run`` consecutive months."""
    runs_df = (
        high_water_cut_df.withColumn(
            "run", col("month") - row_number().over(well_timeline_window())
        )
        .groupBy("idpozo", "run")
        .agg(
            month_index_to_date(F.min("month")).alias("desde"),
            month_index_to_date(F.max("month")).alias("hasta"),
            count("*").cast("int").alias("meses"),
            F.max("cut").alias("water_cut_max"),
        )
    )
    return runs_df.filter(col("meses") >= min_run).drop("run")
