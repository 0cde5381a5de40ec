"""Jobs that audit how cleaning, grouping, scope filtering and deduplication affect the sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wellbook.operators import companies, overlap, profiling, scope
from wellbook.plans.registry import EDITION_SETTINGS, Registry
from wellbook.settings import Settings
from wellbook.sources import skipping


def period_parsing(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """List each raw period value in the sources with its parsed date."""
    return profiling.period_parsing(
        Registry(spark, data_dir, settings).harmonized(), settings
    )


def measure_coercion(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Count the raw volumes that are numeric and the blank or invalid values coerced to zero."""
    return profiling.measure_coercion(Registry(spark, data_dir, settings).harmonized())


def dimension_cleanup(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Profile the cleaned dimension values and the raw variants that map to each."""
    return profiling.dimension_cleanup(
        Registry(spark, data_dir, settings).harmonized().values()
    )


def company_grouping(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """List each operator name with its parent group and the rule that assigned it."""
    registry = Registry(spark, data_dir, settings).with_company_rules()
    return companies.company_grouping(registry.reports(), registry.settings)


def company_rule_audit(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Find company rules that are unused, shadowed, or in conflict with another group's rule."""
    registry = Registry(spark, data_dir, settings).with_company_rules()
    return companies.company_rule_audit(registry.reports(), registry.settings)


def source_row_counts(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Count input rows and in-scope rows per source."""
    return scope.source_row_counts(
        Registry(spark, data_dir, settings).reports(), settings.scope
    )


def scope_audit(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Summarise the rows that the scope filter keeps or drops, by source and reason."""
    return scope.scope_audit(
        Registry(spark, data_dir, settings).reports(), settings.scope
    )


def scope_spellings(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Count each source's raw basin, formation and resource values, flagging those in scope."""
    value_counts = [
        skipping.count_scope_values(df, settings.scope).select(
            lit(name).alias("fuente"), "*"
        )
        for name, df in Registry(spark, data_dir, settings).harmonized().items()
    ]
    return reduce(DataFrame.union, value_counts)


def duplicates_removed(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Summarise dropped duplicates by their source and the source of the retained row."""
    return overlap.duplicates_removed(
        Registry(spark, data_dir, settings).reports_in_scope()
    )


def overlap_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Find duplicate reports whose volumes differ from the retained report."""
    return overlap.overlap_conflicts(
        Registry(spark, data_dir, settings).reports_in_scope()
    )


def double_count_impact(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Measure annual BOE inflation from overlaps and the double counting left after deduplication."""
    registry = Registry(spark, data_dir, settings)
    return overlap.double_count_impact(registry.reports_in_scope(), settings)


def reissue_changes(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """List the reports that the reissued current year inserts, deletes or updates."""
    registry = Registry(spark, data_dir, settings)
    original = registry.sources()[-1]
    reissue = registry.reissue()
    return overlap.reissue_changes(
        registry.reports(original), registry.reports(reissue)
    )
