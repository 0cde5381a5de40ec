"""Write the published tables and the manifest from one set of fact rows."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, as_completed
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from wellbook.columns import unique_column_name
from wellbook.errors import NoDataError, summarize_error
from wellbook.operators import summaries
from wellbook.operators.month_totals import by_calendar_month
from wellbook.operators.quality import run_checks
from wellbook.operators.summaries import FactStats
from wellbook.publishing.catalog import DETAIL, QUALITY_REPORT, TABLES, PublishedTable
from wellbook.publishing.edition import (
    UNPARTITIONED_PART,
    EditionDraft,
    Edition,
    TableEntry,
    TablePart,
    next_edition,
)
from wellbook.publishing.integrity import damaged_parts
from wellbook.session import CONCURRENT_JOBS, concurrent_jobs
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.small_tables import create_local_df
from wellbook.sources.accounts import SourceStats
from wellbook.storage.csv_table import write_csv_file, write_csv_folder
from wellbook.storage.files import HadoopFileSystem, join, literal
from wellbook.storage.pruning import build_period_filter
from wellbook.storage.workspace import (
    MAX_OPEN_FILES,
    discarding_intermediates,
    materialize,
    unsorted_writes,
)

log = logging.getLogger(__name__)

# A year with fewer rows per task than this is rebalanced before writing, to avoid small files.
_MIN_FILE_ROWS = 1000


@dataclass(frozen=True)
class TableWriteResult:
    """The result of writing one table: its manifest entry and control total, or the error."""

    name: str
    listing: TableEntry | None = None
    control: float | None = None
    error: str | None = None


@dataclass(frozen=True)
class RunReport:
    """The result of a run: published tables, per-source statistics and skipped sources.

    ``kept`` is the fact row count per ``source_rank``.
    """

    edition: Edition
    tables: Sequence[TableWriteResult]
    kept: Mapping[int, int] = field(default_factory=dict)
    sources: Sequence[SourceStats] = ()

    @property
    def manifest(self) -> Mapping[str, object]:
        """The manifest that the run wrote."""
        return self.edition.manifest

    @property
    def skipped_sources(self) -> dict[str, str]:
        """The failure reason for each source that produced no rows."""
        return {source.name: source.incident for source in self.sources if source.fault}

    @property
    def failures(self) -> dict[str, str]:
        """The error message for each table that failed to write."""
        return {table.name: table.error for table in self.tables if table.error}

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per table with its status, row count and control total."""
        rows = [
            (
                (table.name, "fallida", None, None)
                if table.error
                else (table.name, "escrita", table.listing.rows, table.control)
            )
            for table in self.tables
        ]
        return create_local_df(
            spark, rows, "tabla string, estado string, filas bigint, control double"
        )


class _FactSummary(NamedTuple):
    """Manifest metadata, per-year stats and per-source stats from the stored fact summary."""

    entries: dict[str, object]
    years: dict[str, FactStats]
    sources: dict[int, FactStats]


@discarding_intermediates()
def export_table(
    table: PublishedTable,
    facts: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    stored: bool = False,
) -> Edition:
    """Publish an edition that adds or replaces one table and leaves the others unchanged.

    The manifest totals describe the detail table and change only when it is exported. That export
    scans the facts several times, so it materialises them unless they are already ``stored``.
    """
    spark = facts.sparkSession
    metadata = {"fuente": settings.origin}
    with next_edition(spark, folder) as draft:
        if table is DETAIL:
            facts = facts if stored else materialize(facts, "zstd")
            with concurrent_jobs(spark) as submit:
                summary = submit(_write_summary, facts, draft)
                result = _write_detail(facts, draft, summary, settings)
            metadata |= summary.result().entries
        else:
            result = _write_table(table, facts, draft, settings)
        return draft.publish(
            draft.previous.tables | {table.name: result.listing}, metadata
        )


@discarding_intermediates()
def export_all(
    facts: DataFrame,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    tables: Sequence[PublishedTable] = TABLES,
    on_table: Callable[[TableWriteResult], None] = lambda _: None,
    concurrency: int = CONCURRENT_JOBS,
    incidents: Mapping[str, str] | None = None,
    rollup: DataFrame | None = None,
    months: DataFrame | None = None,
) -> RunReport:
    """Run quality checks on the facts, write every table, and commit the new edition.

    An aborted run leaves the previous edition intact. Unchanged year partitions of the detail table
    are reused. An analytical table that fails is reported and omitted from the new edition.
    Published tables that are not in ``tables`` are carried over.

    Args:
        facts: The fact rows, stored or materialised, since every table reads them.
        folder: The output folder for the editions and the manifest.
        settings: The run's parameters.
        tables: The tables to publish.
        on_table: Called as each table finishes; an exception from it aborts the run.
        concurrency: The number of tables written in parallel, so that one table's small final
            stages do not leave the cluster idle.
        incidents: Issues by source name; defaults to those in the previous manifest.
        rollup: The stored rollup of the facts, which must be non-empty. If given, the summary and
            the tables that can be derived from it read it instead of the facts.
        months: The stored monthly totals of the facts, computed with the same settings. If given,
            the checks and the tables that can be derived from them read them instead of the facts.

    Raises:
        NoDataError: If there are no fact rows. Nothing is written.
    """
    if rollup is None and facts.isEmpty():
        raise NoDataError("no row is in scope")
    monthly_totals = None if months is None else by_calendar_month(months)
    spark = facts.sparkSession
    check_results = run_checks(facts, settings, monthly_totals)

    def try_write(
        table: PublishedTable, draft: EditionDraft, summary: Future[_FactSummary]
    ) -> TableWriteResult:
        if table is DETAIL:
            return _write_detail(facts, draft, summary, settings)
        if table is QUALITY_REPORT:
            table = replace(table, build=lambda *_: check_results)
        elif table.from_rollup and rollup is not None:
            table = replace(table, build=lambda *_: table.from_rollup(rollup, settings))
        elif table.from_months and months is not None:
            table = replace(table, build=lambda *_: table.from_months(months, settings))
        try:
            return _write_table(table, facts, draft, settings)
        except Exception as error:
            if table.essential:
                raise
            log.warning("Table %s failed: %s", table.name, summarize_error(error))
            return TableWriteResult(table.name, error=summarize_error(error))

    with next_edition(spark, folder) as draft:
        with concurrent_jobs(spark, concurrency) as submit:
            summary = submit(_write_summary, facts, draft, rollup)
            # The detail table is the slowest, so start it first when writing in parallel. When
            # writing sequentially, put it last so that an early failure does not waste that work.
            write_order = sorted(
                tables, key=lambda table: table is DETAIL, reverse=concurrency > 1
            )
            futures = {
                table: submit(try_write, table, draft, summary) for table in write_order
            }
            for future in as_completed(futures.values()):
                on_table(future.result())
            metadata, _, source_stats = summary.result()

        results = [futures[table].result() for table in tables]
        table_entries = draft.previous.tables | {
            result.name: result.listing for result in results
        }
        if incidents is not None:
            metadata["incidencias"] = dict(incidents)
        edition = draft.publish(
            {name: entry for name, entry in table_entries.items() if entry},
            metadata | {"fuente": settings.origin},
        )
    return RunReport(
        edition, results, {rank: stats.rows for rank, stats in source_stats.items()}
    )


def _write_summary(
    facts: DataFrame, draft: EditionDraft, rollup: DataFrame | None = None
) -> _FactSummary:
    path = join(draft.name, "resumen")
    if rollup is None:
        df = summaries.summarize(facts)
    else:
        df = summaries.summarize(rollup, rolled_up=True)
    df.write.parquet(draft.locate(path))
    stored_df = facts.sparkSession.read.schema(df.schema).parquet(
        literal(draft.locate(path))
    )
    metadata = summaries.summary_totals(stored_df).first().asDict() | {"resumen": path}
    return _FactSummary(metadata, *summaries.collect_fact_stats(stored_df))


def _write_table(
    table: PublishedTable, facts: DataFrame, draft: EditionDraft, settings: Settings
) -> TableWriteResult:
    """Build a summary table and write it sorted, collecting metrics during the write."""
    df = table.build(facts, settings)
    observation = Observation()
    sort_cols = table.sort_order(df)
    metrics = (*table.measures(df), summaries.digest(df))
    if table.name in settings.split_tables:
        path = join(draft.name, table.name)
        sorted_df = df.orderBy(*sort_cols) if sort_cols else df
        write_csv_folder(sorted_df.observe(observation, *metrics), draft.locate(path))
        files = _list_output_files(draft, [path])[0]
    else:
        path = join(draft.name, f"{table.name}.csv")
        # The shuffle keeps the aggregation parallel; only its result passes through one task.
        sorted_df = (
            df.repartition(1).sortWithinPartitions(*sort_cols) if sort_cols else df
        )
        write_csv_file(sorted_df.observe(observation, *metrics), draft.locate(path))
        files = [path]
    row_count = observation.get["filas"]
    control_total = observation.get["control"]
    log.info("Wrote %s: %d rows", table.name, row_count)
    entry = TableEntry(
        _columns(df),
        {
            UNPARTITIONED_PART: TablePart(
                path, files, row_count, observation.get["huella"]
            )
        },
    )
    return TableWriteResult(table.name, entry, control_total)


def _write_detail(
    facts: DataFrame,
    draft: EditionDraft,
    summary: Future[_FactSummary],
    settings: Settings,
) -> TableWriteResult:
    """Write the year partitions that changed since the previous edition and reuse the rest."""
    schema_ddl = _columns(facts)
    partition_col = unique_column_name(facts, "parte")
    df, parts = facts.withColumn(partition_col, summaries.year_partition(facts)), {}
    previous_entry = draft.previous.tables.get(DETAIL.name)
    year_stats = summary.result().years
    if previous_entry and previous_entry.columns == schema_ddl:
        parts = _find_reusable_parts(
            draft.previous, year_stats, settings.verify_reused_years
        )

    folder = join(draft.name, DETAIL.name)
    new_paths = {
        year: join(folder, f"{partition_col}={year}")
        for year in year_stats
        if year not in parts
    }
    with unsorted_writes(facts.sparkSession):
        write_csv_folder(
            _repartition_for_write(df, partition_col, year_stats, list(new_paths)),
            draft.locate(folder),
            partition_col,
        )
    for year, files in zip(
        new_paths, _list_output_files(draft, new_paths.values()), strict=True
    ):
        parts[year] = TablePart(
            new_paths[year], files, year_stats[year].rows, year_stats[year].digest
        )
    log.info("Wrote %s: %d of %d years", DETAIL.name, len(new_paths), len(year_stats))
    entry = TableEntry(schema_ddl, dict(sorted(parts.items())))
    return TableWriteResult(
        DETAIL.name, entry, sum(stats.boe for stats in year_stats.values())
    )


def _repartition_for_write(
    df: DataFrame,
    partition_col: str,
    year_stats: Mapping[str, FactStats],
    years: Sequence[str],
) -> DataFrame:
    """Filter to the given years and distribute their rows across write tasks.

    Large years are written without a shuffle. Only small years are rebalanced, since they would
    otherwise produce a tiny file per task.
    """
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows = sum(stats.rows for stats in year_stats.values())
    min_rows = max(num_tasks * _MIN_FILE_ROWS, total_rows / MAX_OPEN_FILES)
    large_years = [year for year in years if year_stats[year].rows >= min_rows]
    small_df = df.filter(
        build_period_filter(
            partition_col, [year for year in years if year not in large_years]
        )
    )
    return df.filter(build_period_filter(partition_col, large_years)).union(
        small_df.hint("rebalance", col(partition_col))
    )


def _find_reusable_parts(
    previous: Edition, year_stats: Mapping[str, FactStats], read_rows: bool
) -> dict[str, TablePart]:
    """Return the previous year partitions that are unchanged and pass the integrity check."""
    unchanged = {
        year: part
        for year, part in previous.listing(DETAIL.name).parts.items()
        if year in year_stats
        and (part.rows, part.digest) == (year_stats[year].rows, year_stats[year].digest)
    }
    if corrupt_parts := damaged_parts(previous, DETAIL.name, unchanged, read_rows):
        log.warning(
            "Damaged years of %s are written again: %s", DETAIL.name, corrupt_parts
        )
    return {year: part for year, part in unchanged.items() if year not in corrupt_parts}


def _list_output_files(draft: EditionDraft, folders: Iterable[str]) -> list[list[str]]:
    """List each folder's files, ordered by the task that wrote them."""
    fs = HadoopFileSystem(draft.previous.spark)
    return [
        [join(folder, name) for name in sorted(fs.names(draft.locate(folder)), key=len)]
        for folder in folders
    ]


def _columns(df: DataFrame) -> str:
    return df.schema.toNullable().toDDL()
