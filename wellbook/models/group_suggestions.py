"""Suggest parent groups and new rules for operator names that match no existing rule.

Each candidate group is scored on three kinds of evidence, each ranging from 0 to 1:

* **spelling**: the group's share of the rows in the name's cluster of misspellings;
* **wells**: the share of the name's reports that fall between two reports by the group for the
  same well;
* **fields**: the share of the name's reports in fields where the group operates. Sharing a field
  is weak evidence, so this only scales the score from the other two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lag,
    lead,
    left,
    length,
    lit,
    sequence,
    struct,
    substr,
    when,
)

from wellbook.functions.text import is_unstated
from wellbook.operators.companies import company_grouping
from wellbook.operators.facts import deduplicate
from wellbook.operators.identity import operator_name_clusters
from wellbook.operators.overlap import filter_complete_keys
from wellbook.operators.rule_index import with_company_group
from wellbook.settings import Settings
from wellbook.storage.workspace import materialize

# Maximum confidence from one kind of evidence, and the share of it that depends on field evidence.
_RELIABILITY = 0.9
_FIELD_WEIGHT = 0.25

# A shorter pattern would not be distinctive.
MIN_PATTERN_LENGTH = 4

_CANDIDATE_KEY = ["empresa", "candidate"]


def operator_group_suggestions(
    reports: DataFrame, settings: Settings, min_confidence: float = 0.5
) -> DataFrame:
    """Return one row per unmatched name, with the best other group reaching ``min_confidence``.

    ``patron_sugerido`` is the shortest whole-word prefix of the name that, added as the last rule,
    would assign no name to the wrong group. It is null if there is no such prefix. Both it and
    ``grupo_sugerido`` are null for a name that appears to be an independent operator.
    """
    named_reports = reports.filter(~is_unstated(col("empresa"))).select(
        "source_rank", "row_ord", "pozo_id", "fecha", "empresa", "yacimiento"
    )
    reports = materialize(with_company_group(named_reports, settings.company_rules))
    names = materialize(company_grouping(reports, settings))
    unmatched = names.filter(isnull("rule_id")).drop("rule_id")

    candidates = materialize(
        _spelling_evidence(names)
        .join(_well_evidence(reports), _CANDIDATE_KEY, "full")
        .join(unmatched, "empresa")
        .filter(col("candidate") != col("empresa_grupo"))
        .select(*_CANDIDATE_KEY, "evidencia_nombre", "evidencia_pozos")
    )
    scored = candidates.join(
        _field_evidence(reports, candidates), _CANDIDATE_KEY, "left"
    ).fillna(0.0)
    spelling_score, well_score, field_score = (
        col(f"evidencia_{kind}") for kind in ("nombre", "pozos", "campos")
    )
    base_confidence = 1 - (1 - _RELIABILITY * spelling_score) * (
        1 - _RELIABILITY * well_score
    )
    confidence = base_confidence * (1 - _FIELD_WEIGHT + _FIELD_WEIGHT * field_score)
    match_struct = struct(
        confidence.alias("confianza"),
        "candidate",
        spelling_score,
        well_score,
        field_score,
    )
    confident_matches = scored.filter(confidence >= min_confidence)
    best_matches = confident_matches.groupBy("empresa").agg(
        F.max(match_struct).alias("best")
    )

    suggestions = materialize(
        unmatched.join(best_matches, "empresa", "left")
        .select(
            "empresa", "registros", col("empresa_grupo").alias("grupo_actual"), "best.*"
        )
        .withColumnRenamed("candidate", "grupo_sugerido")
    )
    return suggestions.join(_safe_patterns(suggestions), "empresa", "left").select(
        "empresa",
        "registros",
        "grupo_actual",
        "grupo_sugerido",
        "patron_sugerido",
        "confianza",
        spelling_score,
        well_score,
        field_score,
    )


def _spelling_evidence(names: DataFrame) -> DataFrame:
    """Return the largest group in each name's cluster, preferring groups that have a rule."""
    clusters = operator_name_clusters(names.select("empresa", "registros"))
    members = names.join(clusters.select("empresa", "nombre_comun"), "empresa")
    groups = members.groupBy("nombre_comun", "empresa_grupo").agg(
        (count("rule_id") > 0).alias("has_rule"), F.sum("registros").alias("rows")
    )
    top_group = F.max(struct("has_rule", "rows", "empresa_grupo"))
    cluster_candidates = groups.groupBy("nombre_comun").agg(
        top_group["empresa_grupo"].alias("candidate"),
        (top_group["rows"] / F.sum("rows")).alias("evidencia_nombre"),
    )
    name_candidates = members.join(materialize(cluster_candidates), "nombre_comun")
    return name_candidates.select(*_CANDIDATE_KEY, "evidencia_nombre")


def _well_evidence(reports: DataFrame) -> DataFrame:
    """Return the other group that most often reports a well just before and after each name."""
    well_window = Window.partitionBy("pozo_id").orderBy("fecha")
    group = col("empresa_grupo")
    prev_group = lag(group).over(well_window)
    next_group = lead(group).over(well_window)
    candidate_counts = (
        deduplicate(filter_complete_keys(reports))
        .withColumn(
            "candidate",
            when((prev_group == next_group) & (prev_group != group), prev_group),
        )
        .groupBy(*_CANDIDATE_KEY)
        .count()
    )
    top_group = F.max(when(col("candidate").isNotNull(), struct("count", "candidate")))
    name_candidates = candidate_counts.groupBy("empresa").agg(
        top_group["candidate"].alias("candidate"),
        (top_group["count"] / F.sum("count")).alias("evidencia_pozos"),
    )
    return name_candidates.filter(col("candidate").isNotNull())


def _field_evidence(reports: DataFrame, candidates: DataFrame) -> DataFrame:
    reports_with_field = reports.filter(~is_unstated(col("yacimiento")))
    group_fields = reports_with_field.select(
        col("empresa_grupo").alias("candidate"), "yacimiento", lit(True).alias("shared")
    ).distinct()
    shared_count = F.sum(when(col("shared"), col("count")))
    return (
        reports_with_field.groupBy("empresa", "yacimiento")
        .count()
        .join(candidates.select(*_CANDIDATE_KEY), "empresa")
        .join(group_fields, ["candidate", "yacimiento"], "left")
        .groupBy(*_CANDIDATE_KEY)
        .agg((shared_count / F.sum("count")).alias("evidencia_campos"))
    )


def _safe_patterns(suggestions: DataFrame) -> DataFrame:
    """Return the shortest unambiguous pattern for each name with a suggestion.

    A rule added last can only match currently unmatched names. Names containing a pattern are found
    by an equi-join on their substrings, which avoids a cross join of patterns and names. A
    substring is extracted only where some pattern has the same prefix and length.
    """
    name = col("empresa")
    start = col("start")
    size = col("size")
    target_group = coalesce("grupo_sugerido", "grupo_actual").alias("target")
    eligible_names = suggestions.filter(length(name) >= MIN_PATTERN_LENGTH)
    candidate_patterns = (
        eligible_names.filter(col("grupo_sugerido").isNotNull())
        .withColumn("size", explode(sequence(lit(MIN_PATTERN_LENGTH), length(name))))
        .filter(substr(name, size + 1, lit(1)).isin("", " "))
        .withColumn("pattern", left(name, size))
    )
    blocking_keys = candidate_patterns.select(
        name.substr(1, MIN_PATTERN_LENGTH).alias("opening"), size
    ).distinct()
    substrings = (
        eligible_names.withColumn("start", explode(sequence(lit(1), length(name))))
        .withColumn("opening", substr(name, start, lit(MIN_PATTERN_LENGTH)))
        .join(blocking_keys, "opening")
        .withColumn("pattern", substr(name, start, size))
    )
    unambiguous_patterns = (
        substrings.select("pattern", target_group)
        .join(candidate_patterns, "pattern", "left_semi")
        .groupBy("pattern")
        .agg((F.min("target") == F.max("target")).alias("is_safe"))
        .filter("is_safe")
    )
    safe_candidates = candidate_patterns.join(
        unambiguous_patterns, "pattern", "left_semi"
    )
    return safe_candidates.groupBy("empresa").agg(
        F.min("pattern").alias("patron_sugerido")
    )
