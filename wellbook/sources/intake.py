"""Ingest multiple sources into one fact table without letting a failed source fail the run."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wellbook.columns import REPORT_KEY
from wellbook.errors import NoDataError, UnreadableSourceError, WellbookError
from wellbook.operators.facts import (
    consolidate,
    deduplicate,
    deduplicate_by_well,
    enrich,
)
from wellbook.operators.normalize import union_reports, with_all_report_columns
from wellbook.operators.rule_index import MAX_INLINE_RULES
from wellbook.session import concurrent_jobs
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.sources.accounts import SourceStats
from wellbook.sources.cache import SourceCache, write_bucketed_by_well, well_buckets
from wellbook.sources.damage import ReadFailure, blaming, parse_read_failure
from wellbook.sources.tables import LoadedSource, Source
from wellbook.storage.files import HadoopFileSystem
from wellbook.storage.workspace import new_scratch_path, unsorted_writes

log = logging.getLogger(__name__)

# If a source's prepared reports are still unreadable after this many rebuilds, the cache storage
# itself is faulty and the run fails.
_MAX_RECOVERY_ATTEMPTS = 2

_Stored = TypeVar("_Stored")


class SourceLoader:
    """Fetches, counts and prepares a run's sources concurrently.

    Args:
        spark: The Spark session.
        sources: Parquet tables and CSV files, with distinct names and ranks.
        settings: The run configuration.
        cache_folder: Where sources are cached between runs; if unset, they are read in place.
        refresh: The names of the cached sources to fetch again.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Sequence[Source],
        settings: Settings = DEFAULT_SETTINGS,
        cache_folder: str | None = None,
        refresh: Collection[str] = (),
    ) -> None:
        names = {source.name for source in sources}
        if len(names) < len(sources):
            raise WellbookError("two sources have the same name")
        if unknown := set(refresh) - names:
            raise WellbookError(f"no source is called {', '.join(sorted(unknown))}")
        self._spark = spark
        self._settings = settings
        self._files = HadoopFileSystem(spark)
        self._cache = (
            SourceCache(spark, cache_folder, settings) if cache_folder else None
        )
        with unsorted_writes(spark), concurrent_jobs(spark) as submit:
            futures = {
                source: submit(self._take, source, source.name in refresh)
                for source in sources
            }
            self._contributions = {
                source: future.result() for source, future in futures.items()
            }

    @property
    def accounts(self) -> list[SourceStats]:
        """The current stats for each source, in input order."""
        return [loaded.account for loaded in self._contributions.values()]

    def plan_facts(self, adapt_keys: bool = True) -> DataFrame:
        """Build the fact DataFrame from the sources that have not failed so far.

        A column missing from every source is omitted if ``adapt_keys`` is set, and null otherwise.

        Raises:
            NoDataError: If no source can be read or no row is in scope.
        """
        return consolidate(self._reports(adapt_keys), self._settings)

    def store_facts(
        self, write_fn: Callable[[DataFrame], _Stored], adapt_keys: bool = True
    ) -> _Stored:
        """Pass the fact rows to ``write_fn``, which must write them atomically.

        A source that fails mid-read is replaced or omitted entirely, and the write is retried.
        Rows from the failed read are not counted and do not affect deduplication.
        """
        return self._with_repairs(lambda: write_fn(self.plan_facts(adapt_keys)))

    def facts(self, adapt_keys: bool = True) -> DataFrame:
        """Return the fact rows, materialised and bucketed by well to avoid downstream shuffles."""
        with unsorted_writes(self._spark):
            return self._with_repairs(
                lambda: self._stored_facts(self._reports(adapt_keys))
            )

    def _reports(self, adapt_keys: bool) -> DataFrame:
        report_dfs = [
            loaded.reports
            for loaded in self._contributions.values()
            if loaded.reports is not None
        ]
        if not report_dfs:
            reasons = {stats.name: stats.incident for stats in self.accounts}
            raise NoDataError(f"no source can be read: {reasons}")
        if not any(stats.in_scope for stats in self.accounts):
            raise NoDataError("no row is in scope")
        reports_df = union_reports(report_dfs)
        return reports_df if adapt_keys else with_all_report_columns(reports_df)

    def _stored_facts(self, reports_df: DataFrame) -> DataFrame:
        settings = self._settings
        num_buckets = well_buckets(self._spark, self._settings)
        path = self._files.qualified(new_scratch_path(self._spark))
        if not self._cache:
            facts_df = enrich(
                deduplicate_by_well(reports_df, num_buckets), settings, names=reports_df
            )
            return write_bucketed_by_well(facts_df, path, num_buckets)
        usable = [
            loaded
            for loaded in self._contributions.values()
            if loaded.reports is not None
        ]
        primary = min(usable, key=lambda loaded: loaded.account.rank)
        num_secondary = sum(
            loaded.account.rank > primary.account.rank for loaded in usable
        )
        keeps_all_primary_rows = num_secondary == len(usable) - 1 and set(
            REPORT_KEY
        ) <= set(primary.reports.columns)
        if (
            not (num_secondary and keeps_all_primary_rows)
            or len(settings.company_rules) > MAX_INLINE_RULES
        ):
            return write_bucketed_by_well(
                consolidate(reports_df, settings), path, num_buckets
            )
        # Deduplication keeps all of the primary source's prepared reports, and enriching them needs
        # no join, so read them from the cache and write only the rows that other sources add. The
        # merge still reads every cell, so any corruption surfaces here.
        is_primary = col("source_rank") == primary.account.rank
        secondary_df = write_bucketed_by_well(
            deduplicate(reports_df).filter(~is_primary), path, num_buckets
        )
        return enrich(reports_df.filter(is_primary).union(secondary_df), settings)

    def _with_repairs(self, write_fn: Callable[[], _Stored]) -> _Stored:
        recovery_attempts = Counter()
        while True:
            try:
                return write_fn()
            except Exception as error:
                failure = parse_read_failure(error)
                source = failure and self._source_of(failure)
                if not source or recovery_attempts[source] == _MAX_RECOVERY_ATTEMPTS:
                    raise
                recovery_attempts[source] += 1
                log.warning("Source %s: %s", source.name, failure)
                self._contributions[source] = self._stand_in(source, failure)

    def _take(self, source: Source, refresh: bool) -> LoadedSource:
        if self._cache:
            return self._cache.contribution(source, refresh)
        try:
            source.check(self._spark)
            with blaming(self._files, source.path):
                return source.load(self._spark, self._settings)
        except UnreadableSourceError as error:
            log.warning("Source %s: %s", source.name, error)
            return source.omitted(error)

    def _source_of(self, failure: ReadFailure) -> Source | None:
        for source, loaded in self._contributions.items():
            if loaded.path and failure.concerns(self._files, loaded.path):
                return source
        return None

    def _stand_in(self, source: Source, failure: ReadFailure) -> LoadedSource:
        if not self._cache:
            return source.omitted(failure)
        self._cache.quarantine(self._contributions[source].path, failure)
        reloaded = self._cache.contribution(source)
        return reloaded._replace(account=replace(reloaded.account, error=str(failure)))
