"""Source reconciliation: overlapping reports, conflicting values and deduplication impact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    row_number,
    struct,
    trunc,
    when,
    year,
)

from wellbook.columns import FILE_ORDER_COLUMNS, MEASURES, REPORT_KEY
from wellbook.functions import metrics
from wellbook.functions.numbers import percentage, total
from wellbook.operators.facts import deduplicate
from wellbook.operators.keys import UNCHANGED, diff_snapshots, null_safe_join
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.storage.workspace import materialize

# Volumes are reported to three decimals, so smaller differences are not treated as conflicts.
VOLUME_TOLERANCE = 0.0005


def filter_complete_keys(reports: DataFrame) -> DataFrame:
    """Return the reports with a non-null well ID and date."""
    return reports.filter(col("pozo_id").isNotNull() & col("fecha").isNotNull())


def duplicates_removed(reports: DataFrame) -> DataFrame:
    """Count the rows that deduplication drops, by their source and the retained row's source."""
    dropped = _superseded_reports(reports, contested=count("*") > 1, carried=[])
    return dropped.groupBy(
        "source_rank",
        col("winner.source_rank").alias("source_rank_ganador"),
        (isnull("pozo_id") | isnull("fecha")).alias("clave_nula"),
    ).agg(
        count("*").alias("eliminados"),
        count_distinct(struct(*REPORT_KEY)).alias("claves"),
        total("petroleo_m3").alias("petroleo_m3"),
    )


def overlap_conflicts(
    reports: DataFrame, tolerance: float = VOLUME_TOLERANCE
) -> DataFrame:
    """Return the dropped duplicates whose volumes differ from those of the retained report.

    Each ``dif_`` column is the dropped value minus the retained one, or null if either is missing.
    """
    max_range = greatest(*[F.max(name) - F.min(name) for name in MEASURES])
    dropped = _superseded_reports(
        filter_complete_keys(reports), contested=max_range > tolerance, carried=MEASURES
    )
    differences = {
        f"dif_{name}": col(name) - col(f"winner.{name}") for name in MEASURES
    }
    return dropped.filter(
        greatest(*map(F.abs, differences.values())) > tolerance
    ).select(
        *FILE_ORDER_COLUMNS,
        *REPORT_KEY,
        *[
            col(f"winner.{name}").alias(f"{name}_ganador")
            for name in FILE_ORDER_COLUMNS
        ],
        *[difference.alias(name) for name, difference in differences.items()],
    )


def double_count_impact(
    reports: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare annual row counts and BOE: raw, deduplicated by date, and deduplicated by month.

    The difference between the last two is production that is double-counted because two sources
    date the same monthly report on different days.
    """
    boe = metrics.boe(col("petroleo_m3"), col("gas_mm3"), settings.factors)
    dated_reports = reports.filter(col("fecha").isNotNull()).withColumn("boe", boe)
    well_days = dated_reports.groupBy(*REPORT_KEY).agg(
        count("*").alias("registros_brutos"),
        F.sum("boe").alias("boe_bruto"),
        F.min(struct(*FILE_ORDER_COLUMNS, "boe")).alias("first"),
    )
    well_month_window = Window.partitionBy("pozo_id", trunc("fecha", "month")).orderBy(
        "first"
    )
    well_days = well_days.withColumn(
        "wins_month", row_number().over(well_month_window) == 1
    )
    annual_totals = well_days.groupBy(year("fecha").alias("anio")).agg(
        F.sum("registros_brutos").alias("registros_brutos"),
        total("boe_bruto").alias("boe_bruto"),
        count("*").alias("registros"),
        total("first.boe").alias("boe"),
        count_if("wins_month").alias("registros_por_mes"),
        total(when(col("wins_month"), col("first.boe"))).alias("boe_por_mes"),
    )
    excess_boe = col("boe_bruto") - col("boe")
    return annual_totals.withColumn("inflacion_pct", percentage(excess_boe, col("boe")))


def reissue_changes(original: DataFrame, reissue: DataFrame) -> DataFrame:
    """Return the reports inserted, deleted or updated in a new snapshot of a source."""
    compared_columns = {
        "empresa": "empresa",
        "petroleo": "petroleo_m3",
        "gas": "gas_mm3",
    }
    old, new = (
        deduplicate(filter_complete_keys(snapshot)).select(
            *REPORT_KEY, *compared_columns.values()
        )
        for snapshot in (original, reissue)
    )
    before_after_columns = [
        col(f"{side}.{column}").alias(f"{label}_{side}")
        for label, column in compared_columns.items()
        for side in ("antes", "despues")
    ]
    changes = diff_snapshots(old, new, REPORT_KEY).filter(col("cambio") != UNCHANGED)
    return changes.select(*REPORT_KEY, "cambio", *before_after_columns)


def match_reports(
    historical: DataFrame, annual: DataFrame, tolerance: float = VOLUME_TOLERANCE
) -> DataFrame:
    """Join historical and annual reports on well and date, and flag whether their volumes match."""

    def nest_values(reports: DataFrame, name: str) -> DataFrame:
        return reports.select(*REPORT_KEY, struct("row_ord", *MEASURES).alias(name))

    abs_differences = [
        F.abs(col(f"historical.{name}") - col(f"annual.{name}")) for name in MEASURES
    ]
    pairs = nest_values(historical, "historical").join(
        nest_values(annual, "annual"), list(REPORT_KEY)
    )
    return pairs.select(
        col("historical.row_ord").alias("row_ord_historico"),
        col("annual.row_ord").alias("row_ord_anual"),
        *REPORT_KEY,
        col("historical.petroleo_m3").alias("petroleo_historico"),
        col("annual.petroleo_m3").alias("petroleo_anual"),
        (greatest(*abs_differences) <= tolerance).alias("coincide"),
    )


def _superseded_reports(
    reports: DataFrame, contested: Column, carried: Sequence[str]
) -> DataFrame:
    """Return the dropped duplicates of keys that satisfy the aggregate condition ``contested``.

    The ``winner`` struct holds the retained row's file order and ``carried`` columns.

    A window would send all duplicates of a key to one task. Here they are partially aggregated
    before the shuffle, and the join back is either broadcast or eligible for skew join handling.
    """
    key_summary = reports.groupBy(*REPORT_KEY).agg(
        F.min(struct(*FILE_ORDER_COLUMNS, *carried)).alias("winner"),
        contested.alias("contested"),
    )
    retained = materialize(key_summary.filter("contested").drop("contested"))
    retained_order = struct(*[col(f"winner.{name}") for name in FILE_ORDER_COLUMNS])
    duplicates = null_safe_join(reports, retained, REPORT_KEY, "inner")
    return duplicates.filter(struct(*FILE_ORDER_COLUMNS) != retained_order)
