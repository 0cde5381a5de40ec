"""Filter reports to the target play: the basin and formation of interest.

A condition is skipped if the source lacks its column. In normalised reports that is the only case
where a descriptive column is null, so one predicate works for any mix of sources, and Spark
constant-folds it per source.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from wellbook.columns import REPORT_KEY, with_pushdown_barrier, present
from wellbook.functions.numbers import total
from wellbook.functions.text import is_unstated
from wellbook.settings import Scope

SCOPE_COLUMNS = ("cuenca", "formacion", "tipo_recurso")


class _ScopeEvidence(NamedTuple):
    """Predicates that determine whether a report is in scope. They never evaluate to null."""

    in_basin: Column
    in_formation: Column
    formation_unstated: Column
    right_resource: Column
    no_rock_columns: Column


def in_scope(reports: DataFrame, scope: Scope) -> Column:
    """Build a predicate for reports that match the basin and either the formation or, when no
    formation is given, the play's resource type."""
    predicates = _scope_evidence(reports, scope)
    resource_fallback = predicates.formation_unstated & predicates.right_resource
    return predicates.in_basin & (
        predicates.in_formation | resource_fallback | predicates.no_rock_columns
    )


def filter_scope(reports: DataFrame, scope: Scope) -> DataFrame:
    """Filter to in-scope reports. Well IDs and dates are parsed only for rows that pass."""
    scoped_reports = reports.filter(in_scope(reports, scope))
    key_columns = present(reports, *REPORT_KEY)
    return (
        with_pushdown_barrier(scoped_reports, *key_columns)
        if key_columns
        else scoped_reports
    )


def source_row_counts(reports: DataFrame, scope: Scope) -> DataFrame:
    """Count total and in-scope rows per source."""
    return reports.groupBy("source_rank").agg(
        count("*").alias("filas_leidas"),
        count_if(in_scope(reports, scope)).alias("filas_en_alcance"),
    )


def scope_audit(reports: DataFrame, scope: Scope) -> DataFrame:
    """Aggregate rows, wells and oil by source and inclusion or exclusion reason (``motivo``)."""
    predicates = _scope_evidence(reports, scope)
    reason = (
        when(~predicates.in_basin, "otra_cuenca")
        .when(predicates.no_rock_columns, "sin_columnas")
        .when(predicates.in_formation, "formacion")
        .when(~predicates.formation_unstated, "otra_formacion")
        .when(predicates.right_resource, "tipo_recurso")
        .otherwise("sin_evidencia")
    )
    counts = reports.groupBy("source_rank", reason.alias("motivo")).agg(
        count("*").alias("registros"),
        count_distinct("pozo_id").alias("pozos"),
        total("petroleo_m3").alias("petroleo_m3"),
    )
    is_in_scope = col("motivo").isin("sin_columnas", "formacion", "tipo_recurso")
    return counts.select(
        "source_rank",
        "motivo",
        is_in_scope.alias("en_alcance"),
        "registros",
        "pozos",
        "petroleo_m3",
    )


def _scope_evidence(reports: DataFrame, scope: Scope) -> _ScopeEvidence:
    basin, formation, resource = (
        col(name) if name in reports.columns else lit(None).cast("string")
        for name in SCOPE_COLUMNS
    )
    return _ScopeEvidence(
        in_basin=coalesce(basin.contains(scope.basin), lit(True)),
        in_formation=coalesce(formation.contains(scope.formation), lit(False)),
        formation_unstated=is_unstated(formation),
        right_resource=coalesce(resource.contains(scope.resource_type), lit(False)),
        no_rock_columns=formation.isNull() & resource.isNull(),
    )
