"""Single-pass aggregation of the fact table by calendar month and by well age in months.

The monthly table, the decline curves and the quality report need a monthly grain, which the rollup
per well and year does not keep. The result has two grouping sets: month and company group,
including nulls, and ``cohorte`` and ``mes_vida`` up to ``settings.max_curve_age``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    lag,
    trunc,
    when,
    year,
)

from wellbook.columns import MEASURES, present
from wellbook.functions.periods import (
    date_to_month_index,
    month_index_to_year,
    month_label,
)
from wellbook.operators.quality import cell_checks, check_counts
from wellbook.settings import DEFAULT_SETTINGS, Settings

# The volumes that a decline curve averages, using their sum and their ``_count`` column.
CURVE_VOLUMES = ("petroleo_m3", "gas_mm3", "boe")


def month_totals(facts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Compute volume totals, distinct ``pozos`` and ``check_counts`` for both grouping sets.

    Finding a well's first month already sorts its rows. That order is reused to flag and count the
    well's first row in each month, so the aggregation needs no per-well state.
    """
    well_window = Window.partitionBy("pozo_id").orderBy("month", "empresa_grupo")
    month = col("month")
    has_well = isnotnull("pozo_id")

    def differs_from_previous(name: str) -> Column:
        return has_well & ~lag(name).over(well_window).eqNullSafe(col(name))

    checked_columns = [
        name for check in cell_checks(facts, settings) for name in check.columns
    ]
    required_columns = ("pozo_id", "fecha", "empresa_grupo", *MEASURES, "boe")
    selected_columns = dict.fromkeys(
        [*required_columns, *present(facts, *checked_columns)]
    )
    flagged = facts.select(
        *selected_columns, trunc("fecha", "month").alias("month")
    ).withColumns(
        {
            "start": F.min(month).over(well_window),
            "new_month": differs_from_previous("month"),
            "new_group": differs_from_previous("month")
            | differs_from_previous("empresa_grupo"),
        }
    )
    first_month = date_to_month_index(col("start"))
    age = date_to_month_index(month) - first_month
    in_curve_range = has_well & (age <= settings.max_curve_age)
    with_age = flagged.withColumns(
        {
            "cohorte": when(in_curve_range, month_index_to_year(first_month)),
            "mes_vida": when(in_curve_range, age),
        }
    )
    calendar_keys = ["month", "empresa_grupo"]
    curve_keys = ["cohorte", "mes_vida"]
    is_calendar_row = grouping("month") == 0
    well_count = when(is_calendar_row, count_if("new_group")).otherwise(
        count_if("new_month")
    )
    totals = with_age.groupingSets(
        [calendar_keys, curve_keys], *calendar_keys, *curve_keys
    ).agg(
        is_calendar_row.alias("by_calendar"),
        well_count.alias("pozos"),
        *[F.sum(name).alias(name) for name in (*MEASURES, "boe")],
        *[count(name).alias(f"{name}_count") for name in CURVE_VOLUMES],
        *check_counts(facts, settings),
    )
    return totals.filter("by_calendar OR cohorte IS NOT NULL").withColumns(
        {"anio_mes": month_label(month), "anio": year(month), "mes": F.month(month)}
    )


def by_calendar_month(totals: DataFrame) -> DataFrame:
    """Return the totals per month and company group. ``fecha`` is the first day of the month."""
    return totals.filter("by_calendar").withColumnRenamed("month", "fecha")


def by_month_of_life(totals: DataFrame) -> DataFrame:
    """Return the totals per ``cohorte`` and ``mes_vida``."""
    return totals.filter("NOT by_calendar")
