"""Streaming jobs that combine overlapping sources, each a stream with its own schema."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from wellbook.columns import FILE_ORDER_COLUMNS, MEASURES, REPORT_KEY
from wellbook.operators.facts import deduplicate, enrich
from wellbook.operators.normalize import union_reports, with_all_report_columns
from wellbook.operators.overlap import match_reports, filter_complete_keys
from wellbook.operators.scope import filter_scope
from wellbook.publishing.stores import fact_store
from wellbook.settings import Settings
from wellbook.sources.tables import normalize_source
from wellbook.storage.keyed_table import KeyedTable
from wellbook.storage.pruning import build_year_filter
from wellbook.storage.workspace import materialize
from wellbook.streaming.job import StreamJob, upsert_by_precedence


class FactStream(StreamJob):
    """Incrementally updates the fact table. Pass the input streams in order of precedence."""

    @cached_property
    def output(self) -> KeyedTable:
        return fact_store(self.spark, self.folder, self.settings)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return filter_scope(_reports(streams, self.settings), self.settings.scope)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(enrich(deduplicate(batch_df), self.settings), "zstd")

        def read_affected_years(version: int) -> DataFrame:
            return self.output.read(version).filter(build_year_filter(incoming_df))

        upsert_by_precedence(
            self.output, incoming_df, FILE_ORDER_COLUMNS, read_affected_years, batch_id
        )


class SourceMatchStream(StreamJob):
    """Matches reports from the historical and annual streams on well and date.

    A pair is appended by the micro-batch in which its second report arrives. Joining each batch to
    stored rows, instead of using a stream-stream join, lets Spark split skewed keys across tasks.
    """

    @cached_property
    def output(self) -> KeyedTable:
        schema = (
            "row_ord_historico bigint, row_ord_anual bigint, pozo_id string, fecha date, "
            "petroleo_historico double, petroleo_anual double, coincide boolean"
        )
        return self.table("pairs", [], schema)

    @cached_property
    def _seen(self) -> KeyedTable:
        schema = (
            "source_rank int, row_ord bigint, pozo_id string, fecha date, "
            "petroleo_m3 double, gas_mm3 double, agua_m3 double, anio int"
        )
        return self.table("reports", [], schema, partition_by="anio")

    def prepare(self, historical_df: DataFrame, annual_df: DataFrame) -> DataFrame:
        reports_df = filter_complete_keys(
            _reports([historical_df, annual_df], self.settings)
        )
        return reports_df.select(
            *FILE_ORDER_COLUMNS, *REPORT_KEY, *MEASURES, year("fecha").alias("anio")
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._seen.upsert(batch_df, batch_id)
        new_df = self._seen.changes_since(batch_id - 1).select(*batch_df.columns)
        old_df = self._seen.read(batch_id - 1).filter(build_year_filter(new_df))
        is_historical = col("source_rank") == 1
        is_annual = col("source_rank") == 2
        new_historical_pairs_df = match_reports(
            new_df.filter(is_historical), old_df.union(new_df).filter(is_annual)
        )
        old_historical_pairs_df = match_reports(
            old_df.filter(is_historical), new_df.filter(is_annual)
        )
        self.output.upsert(
            new_historical_pairs_df.union(old_historical_pairs_df), batch_id
        )


def _reports(streams, settings: Settings) -> DataFrame:
    sources = [
        normalize_source(stream, rank, settings)
        for rank, stream in enumerate(streams, 1)
    ]
    return with_all_report_columns(union_reports(sources))
