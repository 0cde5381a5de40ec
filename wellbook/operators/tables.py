"""Analytical tables derived solely from the fact table.

Rows with a null grouping key are excluded from the affected table; ``quality.output_coverage``
measures what is dropped. A grouping column that no source provides is omitted from the key
instead. Missing measure columns raise ``MissingColumnsError``.

Set ``rolled_up`` when the input is a rollup of the facts; see ``operators.rollups``. Set
``totalled`` when it is pre-aggregated by ``operators.month_totals``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    flatten,
    lit,
    min_by,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from wellbook.columns import FILE_ORDER_COLUMNS, present, require_columns
from wellbook.functions.metrics import well_stage
from wellbook.functions.numbers import (
    null_to_zero,
    percentage,
    round_aggregate,
    round_even,
    total,
)
from wellbook.functions.periods import (
    date_to_month_index,
    month_index_to_year,
    month_label,
)
from wellbook.operators.month_totals import (
    CURVE_VOLUMES,
    by_calendar_month,
    by_month_of_life,
)
from wellbook.operators.rollups import decode_month_bits
from wellbook.operators.standings import with_period_totals
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.small_tables import create_local_df
from wellbook.storage.workspace import materialize

_WELL_KEY = ("pozo_id", "empresa_grupo", "yacimiento", "formacion")
_FIELD_MEASURES_SCHEMA = "petroleo_m3 double, gas_mm3 double, boe double, pozos bigint"
_CURVE_SCHEMA = (
    "cohorte int, mes_vida int, pozos_en_muestra bigint, "
    "petroleo_prom_m3 double, gas_prom_mm3 double, boe_prom double"
)


def monthly_production(facts: DataFrame, totalled: bool = False) -> DataFrame:
    """Aggregate oil, gas, water, BOE and well counts (including idle) by month and company group."""
    keys = ["anio_mes", "anio", "mes", "empresa_grupo"]
    volume_cols = ["petroleo_m3", "gas_mm3", "agua_m3", "boe"]
    if totalled:
        monthly_df = _drop_nulls(by_calendar_month(facts), keys)
    else:
        require_columns(facts, *keys, "pozo_id", "petroleo_m3", "gas_mm3", "agua_m3")
        sum_exprs = [F.sum(name).alias(name) for name in volume_cols]
        monthly_df = _group_by_non_null(facts, keys).agg(
            *sum_exprs, count_distinct("pozo_id").alias("pozos")
        )
    oil, gas, water, boe = (null_to_zero(col(name)) for name in volume_cols)
    return monthly_df.select(
        *keys,
        round_aggregate(oil, 1).alias("petroleo_m3"),
        round_aggregate(gas, 1).alias("gas_mm3"),
        water.alias("agua_m3"),
        boe.alias("boe"),
        col("pozos").alias("pozos_activos"),
    )


def field_production(facts: DataFrame) -> DataFrame:
    """Aggregate oil, gas, BOE and reporting well counts by field, company group and year."""
    keys = present(facts, "yacimiento", "empresa_grupo", "anio")
    if not keys:
        return create_local_df(facts.sparkSession, [], _FIELD_MEASURES_SCHEMA)
    require_columns(facts, "pozo_id", "petroleo_m3", "gas_mm3")
    return _group_by_non_null(facts, keys).agg(
        total("petroleo_m3").alias("petroleo_m3"),
        total("gas_mm3").alias("gas_mm3"),
        total("boe").alias("boe"),
        count_distinct("pozo_id").alias("pozos"),
    )


def well_totals(facts: DataFrame, rolled_up: bool = False) -> DataFrame:
    """Compute lifetime totals and the active date range for each well.

    A well that changed company group, field or formation has one row per combination.
    """
    keys = present(facts, *_WELL_KEY) or ["pozo_id"]
    require_columns(facts, *keys, "fecha", "petroleo_m3", "gas_mm3")
    return _group_by_non_null(facts, keys).agg(
        total("petroleo_m3").alias("petroleo_total_m3"),
        total("gas_mm3").alias("gas_total_mm3"),
        total("boe").alias("boe_acumulado"),
        _count_distinct_months("month_bits" if rolled_up else None).alias(
            "meses_activo"
        ),
        F.min("fecha").alias("primer_mes"),
        F.max("hasta" if rolled_up else "fecha").alias("ultimo_mes"),
    )


def top_wells(
    facts: DataFrame, settings: Settings = DEFAULT_SETTINGS, rolled_up: bool = False
) -> DataFrame:
    """Return the top ``settings.top_wells`` rows of ``well_totals`` by BOE, ranked from 1."""
    totals_df = well_totals(facts, rolled_up)
    sort_cols = [desc("boe_acumulado"), *present(totals_df, *_WELL_KEY)]
    top_df = totals_df.orderBy(*sort_cols).limit(settings.top_wells)
    return top_df.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("rank"), "*"
    )


def well_efficiency(
    facts: DataFrame, settings: Settings = DEFAULT_SETTINGS, rolled_up: bool = False
) -> DataFrame:
    """Compute each well's mean water cut, mean gas-oil ratio and stage over oil-producing months."""
    keys = present(facts, "pozo_id", "empresa_grupo", "yacimiento") or ["pozo_id"]
    if rolled_up:
        producing_df = facts.filter(col("petroleo_m3_count") > 0)
        mean_fn = _pooled_mean
        month_count = _count_distinct_months("oil_month_bits")
    else:
        require_columns(facts, *keys, "fecha", "petroleo_m3", "gas_mm3", "agua_m3")
        producing_df = facts.filter(col("petroleo_m3") > 0)
        mean_fn = avg
        month_count = _count_distinct_months()
    means_df = _group_by_non_null(producing_df, keys).agg(
        round_aggregate(mean_fn("water_cut_pct"), 1).alias("water_cut_prom"),
        round_aggregate(mean_fn("gor"), 1).alias("gor_prom"),
        mean_fn("petroleo_m3").alias("petroleo_prom_m3"),
        month_count.alias("meses"),
    )
    stage = well_stage(col("water_cut_prom"), settings.stage_limits)
    return means_df.withColumn("etapa_pozo", stage)


def annual_group_boe(facts: DataFrame, rolled_up: bool = False) -> DataFrame:
    """Sum BOE by year and company group. Bit *m* of ``month_bits`` is set if month *m* has rows."""
    require_columns(facts, "anio", "empresa_grupo", "boe")
    month_mask = col("month_bits") if rolled_up else expr("shiftleft(1, mes)")
    return _group_by_non_null(facts, ["anio", "empresa_grupo"]).agg(
        total("boe").alias("boe"), bit_or(month_mask).alias("month_bits")
    )


def is_partial_year(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return an aggregate that flags a year of ``annual_group_boe`` with too few months of data."""
    return bit_count(bit_or("month_bits")) < settings.full_year_months


def year_coverage(facts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Count the months with data in each year and flag partial years."""
    require_columns(facts, "anio")
    coverage_df = _group_by_non_null(facts, ["anio"]).agg(
        count_distinct("mes").alias("meses")
    )
    return coverage_df.withColumn(
        "anio_parcial", col("meses") < settings.full_year_months
    )


def market_share(
    facts: DataFrame, settings: Settings = DEFAULT_SETTINGS, rolled_up: bool = False
) -> DataFrame:
    """Compute each company group's percentage of annual BOE and flag partial years."""
    annual_df = with_period_totals(
        materialize(annual_group_boe(facts, rolled_up)),
        "anio",
        year_boe=F.sum("boe"),
        anio_parcial=is_partial_year(settings),
    )
    share_pct = round_even(percentage(col("boe"), col("year_boe")), 2)
    return annual_df.select(
        "anio",
        "empresa_grupo",
        "boe",
        share_pct.alias("market_share_pct"),
        "anio_parcial",
    )


def well_first_seen(facts: DataFrame) -> DataFrame:
    """Return each well's earliest date, first group and field in file order, and initial operator.

    Files are not sorted by month, so the group on the first *row* (``empresa_grupo``) can differ
    from the group that operated the well on its earliest *date* (``grupo_inicial``).
    """
    require_columns(facts, "pozo_id", "fecha", "empresa_grupo")
    file_order = struct(*FILE_ORDER_COLUMNS)
    first_non_null_exprs = [
        min_by(name, when(col(name).isNotNull(), file_order)).alias(name)
        for name in present(facts, "empresa_grupo", "yacimiento")
    ]
    wells_df = _group_by_non_null(facts, ["pozo_id"]).agg(
        F.min("fecha").alias("primer_mes"),
        *first_non_null_exprs,
        min_by("empresa_grupo", "fecha").alias("grupo_inicial"),
    )
    group_differs = coalesce(col("grupo_inicial") != col("empresa_grupo"), lit(False))
    return wells_df.withColumn("difiere", group_differs)


def new_wells(facts: DataFrame, credit_first_operator: bool = False) -> DataFrame:
    """Count wells by first reporting month and company group, as a proxy for drilling activity.

    A well is attributed to the group on its first row in file order or, with
    ``credit_first_operator``, to the group that operated it on its earliest date.
    """
    group_col = "grupo_inicial" if credit_first_operator else "empresa_grupo"
    first_seen_df = well_first_seen(facts).select(
        month_label(col("primer_mes")).alias("anio_mes_inicio"),
        col(group_col).alias("empresa_grupo"),
    )
    return _group_by_non_null(first_seen_df, first_seen_df.columns).agg(
        count("*").alias("pozos_nuevos")
    )


def decline_curves(
    facts: DataFrame, settings: Settings = DEFAULT_SETTINGS, totalled: bool = False
) -> DataFrame:
    """Build type curves: mean production per well by start year (``cohorte``) and age in months.

    Using means rather than sums separates well performance from cohort size. Points below the
    minimum well count or above the maximum age are excluded.
    """
    if totalled:
        points_df = by_month_of_life(facts)
    elif {"pozo_id", "fecha", "boe"} <= set(facts.columns):
        points_df = _curve_totals(facts, settings)
    else:
        return create_local_df(facts.sparkSession, [], _CURVE_SCHEMA)
    mean_oil, mean_gas, mean_boe = (
        try_divide(name, f"{name}_count") for name in CURVE_VOLUMES
    )
    return points_df.filter(col("pozos") >= settings.min_curve_wells).select(
        "cohorte",
        "mes_vida",
        col("pozos").alias("pozos_en_muestra"),
        round_aggregate(mean_oil, 1).alias("petroleo_prom_m3"),
        round_aggregate(mean_gas, 1).alias("gas_prom_mm3"),
        round_even(mean_boe, 1).alias("boe_prom"),
    )


def _curve_totals(facts: DataFrame, settings: Settings) -> DataFrame:
    month = date_to_month_index(col("fecha"))
    start_month = F.min(month).over(Window.partitionBy("pozo_id"))
    with_age_df = _drop_nulls(facts, ["pozo_id", "fecha"]).withColumns(
        {"cohorte": month_index_to_year(start_month), "mes_vida": month - start_month}
    )
    in_age_range_df = with_age_df.filter(col("mes_vida") <= settings.max_curve_age)
    return in_age_range_df.groupBy("cohorte", "mes_vida").agg(
        count_distinct("pozo_id").alias("pozos"),
        *[F.sum(name).alias(name) for name in CURVE_VOLUMES],
        *[count(name).alias(f"{name}_count") for name in CURVE_VOLUMES],
    )


def _drop_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    # Derived calendar columns are null exactly when the date is, and the date is cheaper to check.
    non_null_cols = {
        "fecha" if name in ("anio", "mes", "anio_mes") else name for name in columns
    }
    return df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in sorted(non_null_cols))
    )


def _group_by_non_null(df: DataFrame, keys: list[str]) -> GroupedData:
    return _drop_nulls(df, keys).groupBy(*keys)


def _pooled_mean(name: str) -> Column:
    return try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))


def _count_distinct_months(bitmask_col: str | None = None) -> Column:
    """Return an aggregate counting distinct months in fact rows or a rollup's ``bitmask_col``."""
    # The set is bounded by the number of months and avoids the extra shuffle of a distinct count.
    if bitmask_col:
        distinct_months = array_distinct(
            flatten(collect_list(decode_month_bits(bitmask_col)))
        )
    else:
        distinct_months = collect_set(date_to_month_index(col("fecha")))
    return size(distinct_months).cast("bigint")
