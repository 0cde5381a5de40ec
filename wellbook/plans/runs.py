"""Jobs that publish all nine tables with a manifest, and jobs that simulate failure and recovery."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from wellbook.columns import with_pushdown_barrier
from wellbook.errors import WellbookError
from wellbook.operators.facts import build_facts
from wellbook.plans.registry import EDITION_SETTINGS, Registry
from wellbook.publishing.audit import audit_edition
from wellbook.publishing.catalog import DETAIL
from wellbook.publishing.edition import Edition
from wellbook.publishing.export import TableWriteResult, export_table
from wellbook.publishing.manifest import compare_manifests, read_manifest
from wellbook.publishing.revisions import diff_detail_tables, roll_back
from wellbook.publishing.runs import publish_landing_folder, publish_sources
from wellbook.settings import Settings
from wellbook.sources.landing import restore_delivery
from wellbook.sources.tables import Source
from wellbook.storage.files import join
from wellbook.storage.pruning import build_year_filter
from wellbook.storage.workspace import (
    discarding_intermediates,
    materialize,
    new_output_path,
    new_scratch_path,
)


def csv_full_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Restore the archived CSV files into a landing folder and publish all tables from it.

    Returns the row count and control total of each table written.
    """
    registry = Registry(spark, data_dir, settings).with_spellings().with_company_rules()
    folder = output_dir or new_output_path(spark, "csv_full_run")
    with discarding_intermediates():
        landing_dir = new_scratch_path(spark)
        restore_delivery(registry.delivery(), landing_dir)
        run_report = publish_landing_folder(
            spark, landing_dir, folder, registry.settings
        )
    return run_report.to_frame(spark).drop("estado")


def run_manifest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all tables from the four sources and return the run's manifest."""
    registry = Registry(spark, data_dir, settings).with_company_rules()
    folder = output_dir or new_output_path(spark, "run_manifest")
    publish_sources(spark, registry.sources(), folder, registry.settings)
    return read_manifest(spark, folder)


def run_comparison(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish before and after the current year is reissued, and compare the two manifests.

    The runs share a cache and an output folder, so the historical sources are prepared once and
    unchanged years of the detail table are written once. The previous manifest is retained in the
    output folder's history.
    """
    registry = Registry(spark, data_dir, settings).with_company_rules()
    folder = output_dir or new_output_path(spark, "run_comparison")
    first_edition = _publish_before_and_after_reissue(registry, folder)
    previous_df = read_manifest(spark, folder, first_edition.number)
    current_df = read_manifest(spark, folder)
    return compare_manifests(previous_df, current_df)


def full_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate a restart: fail a full refresh after its first table, then rerun it.

    The failed run publishes nothing, and the retry reuses the cached sources. Returns the row
    count and control total of each table, computed from the published files.
    """
    registry = Registry(spark, data_dir, settings).with_company_rules()
    folder = output_dir or new_output_path(spark, "full_refresh_restart")
    run = partial(
        publish_sources,
        spark,
        registry.sources(),
        join(folder, "published"),
        registry.settings,
        cache_folder=join(folder, "cache"),
    )
    with suppress(_SimulatedFailure):
        run(on_table=_raise_simulated_failure, concurrency=1)
    audit_df = audit_edition(run().edition)
    return audit_df.groupBy("tabla").agg(
        *[F.sum(name).alias(name) for name in ("filas", "control")]
    )


def dashboard_publication(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish an edition, then fail and retry a second edition for the reissued current year.

    The failure is injected after the second edition's detail table is written. Returns an audit of
    both editions' files by table and year, showing which years reused their files. The first
    edition is loaded after the failure.
    """
    registry = Registry(spark, data_dir, settings).with_company_rules()
    folder = output_dir or new_output_path(spark, "dashboard_publication")
    published_dir = join(folder, "published")
    cache_dir = join(folder, "cache")
    *historical, current_year = registry.sources()

    def publish(last_source: Source, **options) -> Edition:
        with suppress(_SimulatedFailure):
            publish_sources(
                spark,
                [*historical, last_source],
                published_dir,
                registry.settings,
                cache_dir,
                **options,
            )
        return Edition.standing(spark, published_dir)

    def fail_after_detail(table: TableWriteResult) -> None:
        if table.name == DETAIL.name:
            _raise_simulated_failure(table)

    publish(current_year)
    first_edition = publish(registry.reissue(), on_table=fail_after_detail)
    return audit_edition(first_edition, publish(registry.reissue()))


def published_changes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the published reports inserted, deleted or updated by reissuing the current year.

    The detail table is published before and after the reissue, and only changed years are read back.
    Changes masked by the play filter or a higher-precedence source are therefore excluded.
    """
    registry = Registry(spark, data_dir, settings).with_company_rules()
    folder = output_dir or new_output_path(spark, "published_changes")
    *historical, current_year = registry.sources()

    def read_with_year(*sources: Source) -> DataFrame:
        reports_df = with_pushdown_barrier(registry.reports(*sources), "fecha")
        return reports_df.withColumn("anio", year("fecha"))

    def materialize_facts(reports_df: DataFrame) -> DataFrame:
        return materialize(build_facts(reports_df, registry.settings), "zstd")

    def publish(facts_df: DataFrame) -> Edition:
        return export_table(DETAIL, facts_df, folder, registry.settings, stored=True)

    # Reports are deduplicated only within a date, so years absent from both the original and the
    # reissued source do not need their facts rebuilt.
    is_reissued = build_year_filter(read_with_year(current_year)) | build_year_filter(
        read_with_year(registry.reissue())
    )
    with discarding_intermediates():
        original_df = materialize_facts(registry.reports(*historical, current_year))
        rebuilt_df = materialize_facts(
            read_with_year(*historical, registry.reissue())
            .filter(is_reissued)
            .drop("anio")
        )
        return diff_detail_tables(
            publish(original_df),
            publish(original_df.filter(~is_reissued).union(rebuilt_df)),
        )


def edition_rollback(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate a rollback: publish before and after a reissue, then restore the first edition.

    Returns an audit of the restored edition's files by table and year.
    """
    registry = Registry(spark, data_dir, settings).with_company_rules()
    folder = output_dir or new_output_path(spark, "edition_rollback")
    first_edition = _publish_before_and_after_reissue(registry, folder)
    return audit_edition(roll_back(spark, folder, first_edition.number))


def degraded_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate an outage: publish the tables that can be built when only the last source is available.

    That source has no water, field or formation data, so some keys have fewer columns and some
    tables fail. Returns the status, row count and control total of each table.
    """
    registry = Registry(spark, data_dir, settings).with_company_rules()
    *other_sources, last_source = registry.sources()
    missing_sources = [
        replace(source, path=new_output_path(spark, source.name))
        for source in other_sources
    ]
    folder = output_dir or new_output_path(spark, "degraded_run")
    return publish_sources(
        spark, [*missing_sources, last_source], folder, registry.settings
    ).to_frame(spark)


@discarding_intermediates()
def _publish_before_and_after_reissue(registry: Registry, folder: str) -> Edition:
    """Publish both editions using a shared temporary cache, and return the first edition."""
    spark = registry.spark
    sources = registry.sources()
    cache_dir = new_scratch_path(registry.spark)
    first_edition = publish_sources(
        spark, sources, folder, registry.settings, cache_dir
    ).edition
    publish_sources(
        spark, [*sources[:-1], registry.reissue()], folder, registry.settings, cache_dir
    )
    return first_edition


class _SimulatedFailure(WellbookError):
    """Raised to abort the first attempt in a restart simulation."""


def _raise_simulated_failure(table: TableWriteResult) -> None:
    raise _SimulatedFailure(f"stopped after {table.name}")
