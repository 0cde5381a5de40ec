"""Per-source load status and row counts: read, in scope and dropped as duplicates."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from wellbook.operators.date_layouts import AMBIGUOUS
from wellbook.operators.scope import source_row_counts
from wellbook.settings import Scope
from wellbook.small_tables import collect_bounded
from wellbook.sources.delivery import LOADED, MAX_FILES, OUT_OF_SCOPE

log = logging.getLogger(__name__)

# How a source was loaded: from upstream, from the cache, from a cached fallback, or not at all.
FETCHED = "fuente"
CACHED = "cache"
FALLBACK = "respaldo"
OMITTED = "omitida"


@dataclass(frozen=True)
class SourceStats:
    """Stats for one source in one run. It contributes ``in_scope - duplicates`` fact rows.

    Attributes:
        origin: Where the rows were loaded from.
        fault: The reason the source produced no rows, if applicable.
        error: The read error, recorded even if a cached copy was used as a fallback.
        date_order: The inferred day/month order, if inference is on and the source has such dates.
    """

    rank: int
    read: int = 0
    in_scope: int = 0
    duplicates: int = 0
    name: str | None = None
    origin: str = FETCHED
    fault: str | None = None
    error: str | None = None
    date_order: str | None = None

    @property
    def state(self) -> str:
        """The load status: the fault if set, otherwise ``LOADED`` or ``OUT_OF_SCOPE``."""
        return self.fault or (LOADED if self.in_scope else OUT_OF_SCOPE)

    @property
    def incident(self) -> str | None:
        """The error, fault or warning that needs investigation, if any."""
        warning = (
            "the order of day and month is ambiguous"
            if self.date_order == AMBIGUOUS
            else None
        )
        return self.error or self.fault or warning


def count_source_rows(
    reports_df: DataFrame, scope: Scope, rows_read: Mapping[int, int] | None = None
) -> list[SourceStats]:
    """Count the rows read and in scope for each ``source_rank``, sorted by rank.

    Args:
        reports_df: The normalised reports. Only the columns used by the scope filter are read.
        scope: The target play.
        rows_read: Row counts per source, if ``reports_df`` is already filtered to the scope.
    """
    counts = collect_bounded(source_row_counts(reports_df, scope), MAX_FILES, "sources")
    in_scope = {rank: in_scope_count for rank, _, in_scope_count in counts}
    rows_read = {rank: total for rank, total, _ in counts} | dict(rows_read or {})
    sorted_counts = sorted(rows_read.items())
    return [
        SourceStats(rank, total, in_scope.get(rank, 0)) for rank, total in sorted_counts
    ]


def finalize_source_stats(
    source_stats: Iterable[SourceStats], fact_counts: Mapping[int, int]
) -> list[SourceStats]:
    """Derive duplicate counts from the fact row counts per rank, then log and return the stats."""
    final_stats = [
        replace(stats, duplicates=stats.in_scope - fact_counts.get(stats.rank, 0))
        for stats in source_stats
    ]
    for stats in final_stats:
        log.info(
            "Source %d: %d rows read, %d in scope, %d duplicates removed",
            *(stats.rank, stats.read, stats.in_scope, stats.duplicates),
        )
    return final_stats
