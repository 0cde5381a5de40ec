"""Data quality checks on the fact table. They report violations and never drop rows."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from wellbook.columns import FILE_ORDER_COLUMNS, MEASURES, REPORT_KEY, present
from wellbook.functions.numbers import null_to_zero, percentage, round_even, total
from wellbook.functions.periods import date_or_today
from wellbook.functions.text import is_unstated
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.small_tables import create_local_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Check:
    """Metadata for a check listed in the quality report."""

    name: str
    severity: str
    description: str


@dataclass(frozen=True)
class CellCheck(Check):
    """A row-level check evaluated independently on each column in ``columns``."""

    columns: tuple[str, ...]
    is_broken: Callable[[Column], Column]
    always_listed: bool = False


MONTHLY_JUMP = Check(
    "salto_mensual_brusco",
    "media",
    "Months whose BOE is far from the month before, which suggests an incomplete delivery",
)

# Required columns per published table. A null in any of them excludes the fact row from that table.
_REQUIRED_BY_TABLE = {
    "01_produccion_mensual": ("fecha",),
    "02_por_yacimiento": ("fecha", "yacimiento"),
    "03_top_pozos": ("pozo_id", "yacimiento", "formacion"),
    "04_eficiencia_pozos": ("pozo_id", "yacimiento"),
    "05_market_share": ("fecha",),
    "06_nuevos_pozos": ("pozo_id", "fecha"),
    "08_declinacion_cohortes": ("pozo_id", "fecha"),
}


def cell_checks(
    facts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> list[CellCheck]:
    """Return the row-level checks that apply to the columns of ``facts``, in report order."""
    checks = [
        CellCheck(
            "produccion_negativa",
            "alta",
            "Oil, gas or water volumes below zero",
            MEASURES,
            lambda volume: volume < 0,
            always_listed=True,
        ),
        CellCheck(
            "fecha_futura",
            "alta",
            "Reports dated after the as-of day",
            ("fecha",),
            lambda report_date: report_date > date_or_today(settings.as_of),
        ),
        CellCheck(
            "fecha_invalida",
            "media",
            "Reports whose period is not a date, which no time series can show",
            ("fecha",),
            isnull,
        ),
        CellCheck(
            "sin_empresa",
            "media",
            "Reports that name no operator, so that no group gets their output",
            ("empresa",),
            is_unstated,
        ),
        CellCheck(
            "sin_pozo_id",
            "alta",
            "Reports that name no well, of which only one per date is kept",
            ("pozo_id",),
            isnull,
        ),
        CellCheck(
            "water_cut_invalido",
            "baja",
            "Water cuts below 0% or above 100%",
            ("water_cut_pct",),
            lambda water_cut: ~water_cut.between(0, 100),
        ),
    ]
    return [
        check
        for check in checks
        if check.always_listed or present(facts, *check.columns)
    ]


def check_counts(
    facts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> list[Column]:
    """Build aggregates for the row count (``registros``) and each row-level check's violation
    count, aliased to the check name."""
    checks = cell_checks(facts, settings)
    return [
        F.count("*").alias("registros"),
        *[_violation_count(facts, check) for check in checks],
    ]


def quality_report(
    facts: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Return one row per check, with its violations as a count and a percentage of all fact rows.

    All checks run in a single pass: violations are counted per month, then summed. ``facts`` is not
    scanned if ``counted`` provides ``boe`` and ``check_counts`` pre-aggregated by ``anio_mes``.
    """
    checks: list[Check] = list(cell_checks(facts, settings))
    if counted is None:
        input_df = facts
        count_exprs = check_counts(facts, settings)
    else:
        sum_columns = ["registros", *[check.name for check in checks]]
        input_df = counted
        count_exprs = [F.sum(name).alias(name) for name in sum_columns]
    if {"anio_mes", "boe"} <= set(facts.columns):
        monthly_totals = input_df.groupBy("anio_mes").agg(
            total("boe").alias("boe"), *count_exprs
        )
        jump_count = col("salto").cast("bigint")
        partial_counts = _with_jump_flags(monthly_totals, settings).withColumn(
            MONTHLY_JUMP.name, jump_count
        )
        checks.append(MONTHLY_JUMP)
    else:
        partial_counts = input_df.agg(*count_exprs)

    count_columns = ["registros", *[check.name for check in checks]]
    totals = partial_counts.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns]
    )
    violation_pct = percentage(col("registros_afectados"), col("registros"))
    return totals.select("registros", _unpivot_checks(checks)).select(
        "chequeo",
        "registros_afectados",
        null_to_zero(round_even(violation_pct, 3)).alias("pct_del_total"),
        "severidad",
        "descripcion",
    )


def run_checks(
    facts: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Eagerly evaluate and return ``quality_report``, logging a warning for each failed check."""
    report = quality_report(facts, settings, counted)
    results = report.collect()
    for name, count, pct, severity, _ in results:
        if count:
            log.warning(
                "Check %s (%s) found %d cases, %s%% of rows", name, severity, count, pct
            )
    return create_local_df(facts.sparkSession, results, report.schema.toDDL()).coalesce(
        1
    )


def failed_checks(report: DataFrame) -> DataFrame:
    """Filter a report to the checks with at least one violation."""
    return report.filter(col("registros_afectados") > 0)


def failed_checks_by_group(
    facts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return failed row-level checks per source and company group, to route correction requests."""
    checks = cell_checks(facts, settings)
    keys = ["source_rank", "empresa_grupo"]
    counts = facts.groupBy(*keys).agg(
        F.count("*").alias("registros"),
        *[_violation_count(facts, check) for check in checks],
    )
    failures = failed_checks(counts.select(*keys, "registros", _unpivot_checks(checks)))
    violation_pct = percentage(col("registros_afectados"), col("registros")).alias(
        "pct_del_grupo"
    )
    return failures.select(
        *keys, "chequeo", "severidad", "registros_afectados", "registros", violation_pct
    )


def flagged_rows(facts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return one row per cell that fails a check, traceable to its source row."""
    violation_structs = [
        when(
            check.is_broken(col(name)),
            struct(
                lit(check.name).alias("chequeo"),
                lit(name).alias("columna"),
                lit(check.severity).alias("severidad"),
            ),
        )
        for check in cell_checks(facts, settings)
        for name in present(facts, *check.columns)
    ]
    exploded = facts.select(
        *FILE_ORDER_COLUMNS,
        inline(array(*violation_structs)),
        *present(facts, *REPORT_KEY),
    )
    return exploded.filter(col("chequeo").isNotNull())


def monthly_jumps(facts: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return total BOE per month, its change from the previous month with data, and a jump flag."""
    dated_facts = facts.filter(col("fecha").isNotNull())
    return _with_jump_flags(
        dated_facts.groupBy("anio_mes").agg(total("boe").alias("boe")), settings
    )


def output_coverage(facts: DataFrame) -> DataFrame:
    """Return the row count and BOE excluded by null grouping keys, per published table and source."""
    exclusion_stats = []
    for table, required_columns in _REQUIRED_BY_TABLE.items():
        is_excluded = lit(False)
        for name in present(facts, *required_columns):
            is_excluded |= isnull(name)
        exclusion_stats.append(
            struct(
                lit(table).alias("tabla"),
                count_if(is_excluded).alias("registros_perdidos"),
                total(when(is_excluded, col("boe"))).alias("boe_perdido"),
            )
        )
    source_totals = facts.groupBy("source_rank").agg(
        F.count("*").alias("registros"),
        total("boe").alias("boe"),
        array(*exclusion_stats).alias("losses"),
    )
    return source_totals.select("*", inline("losses")).select(
        "tabla", "source_rank", "registros", "boe", "registros_perdidos", "boe_perdido"
    )


def _violation_count(facts: DataFrame, check: CellCheck) -> Column:
    counts = [
        count_if(check.is_broken(col(name))) for name in present(facts, *check.columns)
    ]
    return sum(counts, lit(0).cast("bigint")).alias(check.name)


def _unpivot_checks(checks: list[Check]) -> Column:
    """Build a generator expression that unpivots the per-check count columns into rows."""
    check_structs = [
        struct(
            lit(check.name).alias("chequeo"),
            col(check.name).alias("registros_afectados"),
            lit(check.severity).alias("severidad"),
            lit(check.description).alias("descripcion"),
        )
        for check in checks
    ]
    return inline(array(*check_structs))


def _with_jump_flags(monthly_totals: DataFrame, settings: Settings) -> DataFrame:
    # An unpartitioned window is safe here because there is only one row per month.
    month_window = Window.orderBy(asc_nulls_last("anio_mes"))
    boe = col("boe")
    previous_boe = col("boe_anterior")
    change = F.abs(try_divide(boe, previous_boe) - 1)
    is_jump = when(previous_boe == 0, boe != 0).otherwise(
        change > settings.jump_threshold
    )
    return monthly_totals.select(
        "*",
        lag("anio_mes").over(month_window).alias("mes_anterior"),
        lag("boe").over(month_window).alias("boe_anterior"),
    ).select(
        "*",
        change.alias("cambio"),
        coalesce(is_jump & col("anio_mes").isNotNull(), lit(False)).alias("salto"),
    )
