"""Streaming jobs that monitor data quality and filing activity for historical reports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from wellbook.operators.filing import (
    SESSION_GAP,
    daily_violations,
    filing_bursts,
    merge_sessions,
)
from wellbook.operators.history import VOLUMES
from wellbook.storage.keyed_table import KeyedTable
from wellbook.storage.workspace import materialize
from wellbook.streaming.job import StreamJob


class QualityWindowStream(StreamJob):
    """Maintains counts of rule violations per entry date.

    The running counts are kept in Spark's state store, one row per day. Spark creates one state
    store per shuffle partition, so prefer reading the stream in a session with few of them.
    """

    output_mode = "update"
    reads = ("idpozo", "empresa", "fechaingreso", "anio", "mes", *VOLUMES)

    @cached_property
    def output(self) -> KeyedTable:
        schema = (
            "dia string, registros bigint, produccion_negativa bigint, fecha_futura bigint, "
            "fecha_invalida bigint, sin_empresa bigint, sin_pozo_id bigint"
        )
        return self.table("days", ["dia"], schema)

    def prepare(self, history_df: DataFrame) -> DataFrame:
        return daily_violations(history_df)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.output.version:
            # The batch is already committed, but Spark only saves its state if it is evaluated.
            batch_df.write.format("noop").mode("append").save()
        self.output.upsert(batch_df, batch_id)


class FilingSessionStream(StreamJob):
    """Maintains each operator's filing sessions. A late report can merge two existing sessions."""

    reads = ("empresa", "fechaingreso", "anio", "mes")

    @cached_property
    def output(self) -> KeyedTable:
        schema = (
            "empresa string, inicio timestamp_ltz, fin timestamp_ltz, registros bigint, "
            "periodo_desde string, periodo_hasta string"
        )
        layout = {"partition_by": self.by_hash_of("empresa"), "sort_by": ["fin"]}
        return self.table("sessions", ["empresa", "inicio"], schema, **layout)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        bursts_df = materialize(filing_bursts(batch_df, self.settings))
        gap_seconds = SESSION_GAP.total_seconds()
        bounds_df = bursts_df.groupBy("empresa").agg(
            (unix_seconds(F.min("inicio")) - gap_seconds).alias("earliest"),
            (unix_seconds(F.max("fin")) + gap_seconds).alias("latest"),
        )
        overlaps_bounds = (unix_seconds("fin") >= col("earliest")) & (
            unix_seconds("inicio") <= col("latest")
        )
        (lower_bound,) = bounds_df.agg(F.min("earliest")).first()
        stored_df = self.output.read(batch_id - 1, self.output.buckets_of(bursts_df))
        stored_df = stored_df.filter(col("fin") >= timestamp_seconds(lit(lower_bound)))
        affected_df = (
            stored_df.join(bounds_df, "empresa")
            .filter(overlaps_bounds)
            .select(*stored_df.columns)
        )
        self.output.revise(
            affected_df, merge_sessions(affected_df.union(bursts_df)), batch_id
        )
