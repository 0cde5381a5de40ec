"""Reconcile production to one row per physical well and month, across labels, IDs and sources.

The fact table uses each source's well ID and descriptive columns as reported. This module first
resolves IDs to the physical well, then decides whether each well is in the play using all sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    regexp_replace,
    struct,
    upper,
    when,
)

from wellbook.columns import FILE_ORDER_COLUMNS, MEASURES
from wellbook.functions.periods import month_label
from wellbook.functions.text import is_unstated
from wellbook.operators.facts import enrich
from wellbook.operators.overlap import filter_complete_keys
from wellbook.operators.scope import in_scope
from wellbook.settings import Scope, Settings

ATTRIBUTES = ("cuenca", "yacimiento", "formacion", "tipo_recurso")


def with_physical_well(
    reports: DataFrame, crosswalk: DataFrame, identities: DataFrame
) -> DataFrame:
    """Return the reports that have a well and a date, adding the physical well ID as ``pozo``.

    Args:
        reports: Normalised reports, whether or not they are in scope.
        crosswalk: ``source_rank``, ``row_ord`` and ``idpozo`` of reports that use a well label.
        identities: The result of ``identity.well_identity``.
    """
    normalised_id = regexp_replace(upper("pozo_id"), r"\A0+(?=[0-9]+\z)", "")
    resolved_id = coalesce(col("idpozo").cast("string"), normalised_id)
    root_ids = identities.selectExpr(
        "string(idpozo) AS number", "string(pozo_raiz) AS root"
    )
    return (
        filter_complete_keys(reports)
        .select(
            *FILE_ORDER_COLUMNS, "pozo_id", "fecha", "empresa", *ATTRIBUTES, *MEASURES
        )
        .join(
            crosswalk.select(*FILE_ORDER_COLUMNS, "idpozo"),
            list(FILE_ORDER_COLUMNS),
            "left",
        )
        .withColumn("number", resolved_id)
        .join(root_ids, "number", "left")
        .withColumn("pozo", coalesce("root", "number"))
        .drop("pozo_id", "idpozo", "number", "root")
    )


def well_master(resolved_reports: DataFrame, scope: Scope) -> DataFrame:
    """Return each attribute's most frequent non-missing value per ``pozo``, plus an inclusion flag.

    Ties resolve to the lowest value. ``conservado`` is true for wells in the play and for wells
    with no basin, formation or resource type in any source.
    """
    combination_counts = resolved_reports.groupBy("pozo", *ATTRIBUTES).count()
    value_counts = (
        combination_counts.unpivot(
            ["pozo", "count"], list(ATTRIBUTES), "attribute", "value"
        )
        .groupBy("pozo", "attribute", "value")
        .agg(F.sum("count").alias("votes"))
    )
    sort_key = when(~is_unstated(col("value")), struct(-col("votes"), "value"))
    mode_exprs = [
        F.min(when(col("attribute") == name, sort_key)).value for name in ATTRIBUTES
    ]
    wells = value_counts.groupBy("pozo").agg(*mode_exprs).toDF("pozo", *ATTRIBUTES)
    # For reports, a null skips the scope condition; here it means the well fails that condition.
    has_basin = isnotnull("cuenca")
    has_geology = isnotnull(coalesce("formacion", "tipo_recurso"))
    in_play = has_basin & has_geology & in_scope(wells, scope)
    return wells.withColumn("conservado", in_play | ~(has_basin | has_geology))


def reconciled_months(
    resolved_reports: DataFrame, master: DataFrame, settings: Settings
) -> DataFrame:
    """Return the highest-precedence report and the report count per retained well and month."""
    value_columns = ("fecha", "empresa", *MEASURES)
    deduplicated = resolved_reports.groupBy("pozo", month_label(col("fecha"))).agg(
        count("*").alias("informes"),
        F.min(struct(*FILE_ORDER_COLUMNS, *value_columns)).alias("first"),
    )
    retained_months = deduplicated.select("pozo", "informes", "first.*").join(
        master.filter("conservado"), "pozo"
    )
    return enrich(retained_months, settings).select(
        "pozo",
        "anio_mes",
        *ATTRIBUTES,
        "informes",
        *FILE_ORDER_COLUMNS,
        "empresa_grupo",
        *MEASURES,
        "boe",
    )


def reconciliation_counts(
    reports: DataFrame,
    resolved_reports: DataFrame,
    master: DataFrame,
    well_months: DataFrame,
) -> DataFrame:
    """Count the rows retained, merged, out of scope, and missing a well or date, per source."""
    stages = {
        "read": reports,
        "placed": resolved_reports,
        "in_play": resolved_reports.join(master.filter("conservado"), "pozo", "semi"),
        "kept": well_months,
    }
    counts, *remaining_counts = (
        df.groupBy("source_rank").agg(count("*").alias(name))
        for name, df in stages.items()
    )
    for stage_counts in remaining_counts:
        counts = counts.join(stage_counts, "source_rank", "left")
    return counts.fillna(0).selectExpr(
        "source_rank",
        "kept AS conservadas",
        "in_play - kept AS fusionadas",
        "placed - in_play AS fuera_de_alcance",
        "read - placed AS sin_clave",
    )
