"""Entity resolution jobs for wells and operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wellbook.models import group_suggestions
from wellbook.operators import companies, identity
from wellbook.plans.registry import EDITION_SETTINGS, SOURCE_NAMES, Registry
from wellbook.publishing.stores import store_reconciliation
from wellbook.settings import Settings
from wellbook.storage.workspace import discarding_intermediates, new_output_path

# Rank of the source in which some operators identify wells by label instead of numeric ID.
_LABELED_SOURCE_RANK = SOURCE_NAMES.index("prod_2025") + 1


def label_crosswalk(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Map each 2025 report filed under a well label to its numeric well ID."""
    registry = Registry(spark, data_dir, settings)
    labeled_source = next(
        source for source in registry.sources() if source.rank == _LABELED_SOURCE_RANK
    )
    return identity.label_crosswalk(
        registry.reports(labeled_source), registry.filings()
    )


def well_identity(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Resolve each well ID to a physical well, so renumbered wells are not counted as new."""
    return identity.well_identity(Registry(spark, data_dir, settings).history())


def reconciled_production(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a well master table and one row per physical well and month, and return those rows."""
    registry = Registry(spark, data_dir, settings).with_company_rules()
    with discarding_intermediates():
        crosswalk_df = label_crosswalk(spark, data_dir, settings)
        store = store_reconciliation(
            output_dir or new_output_path(spark, "reconciled_production"),
            registry.reports(),
            crosswalk_df.withColumn("source_rank", lit(_LABELED_SOURCE_RANK)),
            identity.well_identity(registry.history()),
            registry.settings,
        )
    return store.read()


def operator_name_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Cluster spelling variants of operator names and assign each cluster a canonical name."""
    names_df = companies.company_names(Registry(spark, data_dir, settings).reports())
    return identity.operator_name_clusters(names_df)


def operator_group_suggestions(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Suggest parent groups and new rules for operator names that match no existing rule."""
    registry = Registry(spark, data_dir, settings).with_company_rules()
    return group_suggestions.operator_group_suggestions(
        registry.reports(), registry.settings
    )


def renumbered_new_wells(
    spark: SparkSession, data_dir: str, settings: Settings = EDITION_SETTINGS
) -> DataFrame:
    """Count the new well IDs in each month that belong to existing, renumbered wells."""
    registry = Registry(spark, data_dir, settings)
    identities_df = identity.well_identity(registry.history())
    return identity.renumbered_new_wells(registry.filings(), identities_df)
