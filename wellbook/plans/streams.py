"""Jobs that replay the stored tables through a streaming job and return its persisted output.

Rows arrive out of order and in batches, and the job is stopped and resumed between batches. The
``output_dir`` must be new, because it also holds the stream's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellbook.plans.registry import EDITION_SETTINGS, Registry
from wellbook.settings import Settings
from wellbook.small_tables import create_local_df
from wellbook.sources.landing import build_landing_names
from wellbook.storage.files import join
from wellbook.storage.workspace import new_output_path
from wellbook.streaming import filing, landing, sources, wells
from wellbook.streaming.job import StreamJob
from wellbook.streaming.replay import replay_delivery, replay_tables

# Rows are pre-aggregated by day before the shuffle, so a few state stores suffice on any cluster.
_DAILY_STATE_PARTITIONS = 4

_FACT_COLUMNS = (
    "source_rank row_ord pozo_id fecha empresa_grupo petroleo_m3 gas_mm3 agua_m3 boe"
).split()


def stream_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert rows from the four sources into the fact table as they arrive in any order."""
    registry = Registry(spark, data_dir, settings).with_company_rules()
    job = sources.FactStream(
        spark, output_dir or new_output_path(spark, "stream"), registry.settings
    )
    facts_df = replay_tables(
        job, *[source.read(spark) for source in registry.sources()]
    )
    return facts_df.select(*_FACT_COLUMNS)


def stream_source_match(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Join historical and 2024 reports on well and month, flagging mismatches."""
    registry = Registry(spark, data_dir, settings)
    job = sources.SourceMatchStream(
        spark, output_dir or new_output_path(spark, "stream"), settings
    )
    return replay_tables(job, registry.history(), registry.table("prod_2024"))


def stream_csv_landing(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest each CSV file once as it lands, and summarise the loaded rows by file and month."""
    registry = Registry(spark, data_dir, settings).with_spellings()
    folder = output_dir or new_output_path(spark, "stream")
    job = landing.LandingStream(
        spark, join(folder, "landing"), folder, registry.settings
    )
    delivery = registry.delivery()
    summary_df = landing.summarize_loads_by_month(replay_delivery(job, delivery))
    landing_names = build_landing_names(delivery.files).items()
    files_df = create_local_df(spark, landing_names, "file_id bigint, file_name string")
    return files_df.join(summary_df, "file_name").drop("file_name")


def stream_monthly_production(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain monthly production per company group, handling duplicate and late reports."""
    registry = Registry(spark, data_dir, settings).with_company_rules()
    return _replay_history(wells.MonthlyProductionStream, registry, output_dir)


def stream_new_wells(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain new-well counts, reassigning a well when a report for an earlier month arrives late."""
    registry = Registry(spark, data_dir, settings).with_company_rules()
    return _replay_history(wells.NewWellsStream, registry, output_dir)


def stream_well_state(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each well's latest month and cumulative volumes, applying corrections."""
    registry = Registry(spark, data_dir, settings)
    return _replay_history(wells.WellStateStream, registry, output_dir)


def stream_water_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain alerts for wells in the mature water-cut stage for three consecutive months."""
    registry = Registry(spark, data_dir, settings)
    return _replay_history(wells.WaterAlertStream, registry, output_dir)


def stream_quality_windows(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain counts of rule violations per entry date."""
    stream_session = spark.newSession()
    stream_session.conf.set("spark.sql.shuffle.partitions", _DAILY_STATE_PARTITIONS)
    folder = output_dir or new_output_path(spark, "stream")
    job = filing.QualityWindowStream(stream_session, folder, settings)
    replay_tables(job, Registry(spark, data_dir, settings).history())
    return filing.QualityWindowStream(spark, folder, settings).output.read()


def stream_filing_sessions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EDITION_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain each operator's filing sessions to identify partial and catch-up deliveries."""
    registry = Registry(spark, data_dir, settings)
    return _replay_history(filing.FilingSessionStream, registry, output_dir)


def _replay_history(
    job_cls: type[StreamJob], registry: Registry, output_dir: str | None
) -> DataFrame:
    folder = output_dir or new_output_path(registry.spark, "stream")
    return replay_tables(
        job_cls(registry.spark, folder, registry.settings), registry.history()
    )
