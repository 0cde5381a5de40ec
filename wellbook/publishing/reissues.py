"""A stored fact table in which any source, not only the last, can be replaced by a reissue."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, year

from wellbook.columns import FILE_ORDER_COLUMNS, REPORT_KEY
from wellbook.errors import NoDataError
from wellbook.operators.facts import deduplicate, enrich
from wellbook.operators.keys import (
    DELETED,
    INSERTED,
    UNCHANGED,
    changed_keys,
    diff_snapshots,
    null_safe_join,
    keep_first_per_key,
)
from wellbook.operators.normalize import union_reports, with_all_report_columns
from wellbook.operators.scope import filter_scope
from wellbook.publishing.stores import fact_store
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.storage.files import join
from wellbook.storage.keyed_table import KeyedTable
from wellbook.storage.pruning import collect_distinct_periods, build_year_filter
from wellbook.storage.workspace import discarding_intermediates, materialize

log = logging.getLogger(__name__)

DISPLACED = "desplazada"
RESTORED = "restituida"
REPLACED = "reemplazada"
_CANDIDATE_KEY = ("source_rank", *REPORT_KEY)


class ReissuableFactStore:
    """The fact table, plus a candidate table with each source's best report per well and date.

    The facts are derived from the candidates and share their version. When a reissue deletes a
    report, the one it had overridden is therefore restored without fetching any source, and a
    refresh interrupted between the two table writes is completed by the next one.

    A reissue overwrites its source's candidates, and the years with changed candidates are then
    recomputed. For the highest-priority source's stored rows, only keys and hashes are shuffled.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.facts = fact_store(spark, folder, settings)
        self._settings = settings
        self._candidates = KeyedTable(
            spark,
            join(folder, "candidates_by_source"),
            _CANDIDATE_KEY,
            partition_by="source_rank",
            in_place=True,
        )

    def load(self, reports: DataFrame) -> None:
        """Run a full load from all sources' normalised reports, overwriting any existing facts."""
        if filter_scope(reports, self._settings.scope).isEmpty():
            raise NoDataError("no row is in scope")
        version = max(self.facts.version, self._candidates.version) + 1
        self._candidates.replace(self._best_per_source(reports), version)
        self._catch_up()

    @discarding_intermediates()
    def replace_source(self, reports: DataFrame, rank: int) -> dict[str, int]:
        """Replace source ``rank`` with normalised reports; count affected keys by change type."""
        old_facts = self.facts.read()
        old_candidates = self._candidates.read()
        new_candidates = self._best_per_source(
            reports.withColumn("source_rank", lit(rank))
        )
        version = max(self.facts.version, self._candidates.version) + 1
        self._candidates.replace(
            union_reports([old_candidates.limit(0), new_candidates]), version, [rank]
        )
        affected_keys = self._catch_up()
        snapshots = (
            _filter_by_keys(df, affected_keys) for df in (old_facts, self.facts.read())
        )
        changes = diff_facts(
            *[df.select(*REPORT_KEY, *FILE_ORDER_COLUMNS) for df in snapshots]
        )
        counts = dict(changes.groupBy("cambio").count().collect())
        log.info("Replaced source %d: %s", rank, counts)
        return counts

    def _best_per_source(self, reports: DataFrame) -> DataFrame:
        scoped_df = filter_scope(with_all_report_columns(reports), self._settings.scope)
        return keep_first_per_key(scoped_df, _CANDIDATE_KEY, ["row_ord"]).withColumn(
            "anio", year("fecha")
        )

    def _catch_up(self) -> DataFrame | None:
        """Recompute facts for changed candidates and return their keys; ``None`` means all keys."""
        candidates = self._candidates.read()
        affected_keys = None
        years = None
        if snapshots := self._candidates.revised_since(self.facts.version):
            changed_df = changed_keys(*snapshots, _CANDIDATE_KEY)
            affected_keys = materialize(
                changed_df.select(*REPORT_KEY, year("fecha").alias("anio"))
            )
            years = [*collect_distinct_periods(affected_keys, "anio"), None]
            candidates = candidates.filter(build_year_filter(affected_keys))
        facts = enrich(
            _deduplicate_candidates(candidates), self._settings, names=candidates
        )
        self.facts.replace(facts, self._candidates.version, years)
        return affected_keys


def diff_facts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two fact tables by well and date, returning ``antes``, ``despues`` and ``cambio``.

    Besides being inserted or deleted, a row can be displaced by a higher-priority source, restored
    from a lower-priority source, or replaced by another row from the same source.
    """
    old, new = col("antes"), col("despues")
    change_type = (
        when(old.isNull(), INSERTED)
        .when(new.isNull(), DELETED)
        .when(new.source_rank < old.source_rank, DISPLACED)
        .when(new.source_rank > old.source_rank, RESTORED)
        .when(new.row_ord != old.row_ord, REPLACED)
        .otherwise(UNCHANGED)
    )
    return diff_snapshots(old_df, new_df, REPORT_KEY).withColumn("cambio", change_type)


def _deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Deduplicate candidates. The top-priority source's rows are all kept, so skip their shuffle."""
    (top_rank,) = candidates.agg(F.min("source_rank")).first()
    is_top_source = col("source_rank") == top_rank
    top_df = candidates.filter(is_top_source)
    other_df = candidates.filter(~is_top_source)
    top_keys = top_df.filter(build_year_filter(other_df)).select(*REPORT_KEY)
    return top_df.unionByName(
        deduplicate(null_safe_join(other_df, top_keys, REPORT_KEY, "anti"))
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Filter to the given keys, scanning only their years; return all rows for ``None``."""
    if keys is None:
        return df
    return null_safe_join(
        df.filter(build_year_filter(keys)), keys.select(*REPORT_KEY), REPORT_KEY, "semi"
    )
