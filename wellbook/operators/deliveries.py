"""Audit reports for a CSV delivery: schema drift and per-file row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    posexplode,
    struct,
    when,
)

from wellbook.columns import REPORT_KEY
from wellbook.operators.harmonize import canonical_names
from wellbook.operators.normalize import with_all_report_columns
from wellbook.operators.scope import in_scope
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.small_tables import create_local_df
from wellbook.sources.delivery import LOADED, OUT_OF_SCOPE, Delivery


def column_mapping(
    delivery: Delivery, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each source column's mapped name, whether it is canonical, and its value counts."""
    canonical = {alias.canonical for alias in settings.spellings}
    header_rows = []
    for file in delivery.files:
        if file.is_readable:
            renamed = canonical_names(file.columns, settings.spellings)
            for position, (name, mapped_name) in enumerate(
                zip(file.columns, renamed, strict=True), 1
            ):
                header_rows.append(
                    (
                        file.file_id,
                        position,
                        name,
                        mapped_name,
                        mapped_name in canonical,
                    )
                )
    headers = create_local_df(
        delivery.records.sparkSession,
        header_rows,
        "file_id bigint, posicion int, nombre string, nombre_final string, reconocida boolean",
    )
    column_stats = (
        delivery.scan()
        .select("file_id", posexplode("valores").alias("index", "value"))
        .groupBy("file_id", (col("index") + 1).alias("posicion"))
        .agg(
            count("value").alias("con_valor"),
            count_distinct("value").alias("distintos"),
        )
    )
    return headers.join(column_stats, ["file_id", "posicion"], "left").fillna(0)


def load_report(delivery: Delivery, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Report each file's load status and its row counts: read, in scope and after deduplication."""
    reports = with_all_report_columns(delivery.reports(settings))
    scoped_key = when(in_scope(reports, settings.scope), struct(*REPORT_KEY))
    # One row per file and key; out-of-scope rows are grouped under the null key.
    key_counts = reports.groupBy("source_rank", scoped_key.alias("key")).count()
    is_in_scope = isnotnull("key")
    file_id = col("source_rank")
    has_precedence = is_in_scope & (
        file_id == F.min(file_id).over(Window.partitionBy("key"))
    )
    file_counts = (
        key_counts.withColumn("wins", has_precedence)
        .groupBy(file_id.alias("file_id"))
        .agg(
            F.sum("count").alias("filas_leidas"),
            F.sum(when(is_in_scope, col("count"))).alias("filas_en_alcance"),
            count_if("wins").alias("filas_finales"),
        )
    )
    files = create_local_df(
        reports.sparkSession,
        [
            (file.file_id, file.name, delivery.skipped.get(file.file_id))
            for file in delivery.files
        ],
        "file_id bigint, file_name string, estado string",
    )
    status = when(col("filas_en_alcance") > 0, LOADED).otherwise(OUT_OF_SCOPE)
    report = files.join(file_counts, "file_id", "left")
    return report.fillna(0).withColumn("estado", coalesce("estado", status))
