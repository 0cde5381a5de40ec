"""Jobs that store tables and then merge the reissued current year into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wellbook.operators.keys import diff_snapshots
from wellbook.plans.registry import EDITION_SETTINGS, Registry
from wellbook.publishing import stores
from wellbook.settings import Settings
from wellbook.storage.keyed_table import KeyedTable
from wellbook.storage.workspace import new_output_path

_REFRESHED_COLUMNS = (
    "source_rank row_ord pozo_id fecha empresa_grupo yacimiento petroleo_m3 gas_mm3 agua_m3 boe "
    "water_cut_pct gor"
).split()


def current_year_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the fact table, merge the reissue into it, and return the stored rows."""
    registry = Registry(spark, data_dir, settings).with_company_rules()
    fact_table = stores.fact_store(
        spark, output_dir or new_output_path(spark, "current_year_refresh")
    )
    stores.load_facts(fact_table, registry.reports(), registry.settings)
    _merge_reissue(fact_table, registry)
    return fact_table.read().select(*_REFRESHED_COLUMNS)


def monthly_production_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the monthly table, refresh it after the reissue, and return a diff of the two snapshots."""
    registry = Registry(spark, data_dir, settings).with_company_rules()
    folder = output_dir or new_output_path(spark, "monthly_production_refresh")
    fact_table = stores.fact_store(spark, folder)
    monthly_table = stores.monthly_store(spark, folder)
    diff_columns = [*monthly_table.key, "boe", "pozos_activos"]

    stores.load_facts(fact_table, registry.reports(), registry.settings)
    stores.refresh_monthly_production(monthly_table, fact_table)
    before_df = monthly_table.read().select(*diff_columns)

    _merge_reissue(fact_table, registry)
    stores.refresh_monthly_production(monthly_table, fact_table)
    return diff_snapshots(
        before_df, monthly_table.read().select(*diff_columns), monthly_table.key
    ).select(
        *monthly_table.key,
        col("antes.boe").alias("boe_antes"),
        col("antes.pozos_activos").alias("pozos_antes"),
        "despues.*",
        "cambio",
    )


def _merge_reissue(fact_table: KeyedTable, registry: Registry) -> None:
    reissue = registry.reissue()
    stores.merge_reissue(
        fact_table, registry.reports(reissue), reissue.rank, registry.settings
    )
