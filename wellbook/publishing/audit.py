"""Audit an edition against its files, reading them as a dashboard would."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, count_distinct, lit

from wellbook.functions.numbers import total
from wellbook.publishing.catalog import DETAIL, TABLES, PublishedTable
from wellbook.publishing.edition import Edition, part_writer_column
from wellbook.publishing.export import RunReport
from wellbook.small_tables import create_local_df


def audit_edition(
    *editions: Edition, tables: Sequence[PublishedTable] = TABLES
) -> DataFrame:
    """Compute row counts and control totals from the files, per ``edicion``, ``tabla`` and ``parte``.

    ``archivo`` is the file name of a single-file partition, and ``reutilizada`` flags partitions
    reused from an earlier edition. Editions in the same output folder share a scan per table, so
    files they have in common are read once.
    """
    metric_dfs = [
        df.groupBy(lit(table.name).alias("tabla"), *partition_keys).agg(
            *table.measures(df)
        )
        for table in tables
        for df, partition_keys in _scan_by_schema(editions, table.name)
    ]
    partition_rows = []
    for edition in editions:
        for table in (spec.name for spec in tables if spec.name in edition.tables):
            for name, partition in edition.tables[table].parts.items():
                file_name = (
                    partition.path.rpartition("/")[2]
                    if partition.files == [partition.path]
                    else None
                )
                is_reused = edition.took_over(partition)
                partition_rows.append(
                    (
                        edition.number,
                        table,
                        name,
                        partition.writer,
                        file_name,
                        is_reused,
                    )
                )
    partitions_df = create_local_df(
        editions[0].spark,
        partition_rows,
        "edicion int, tabla string, parte string, writer string, archivo string, "
        "reutilizada boolean",
    )
    audit_df = partitions_df.join(
        reduce(DataFrame.union, metric_dfs), ["tabla", "parte", "writer"], "left"
    )
    return audit_df.fillna(0).select(
        "edicion", "tabla", "parte", "archivo", "filas", "control", "reutilizada"
    )


def reconcile_by_source(*reports: RunReport) -> DataFrame:
    """Join each source's load statistics to its row count, group count and BOE in the detail table.

    Runs that share an output folder are distinguished by ``edicion``. Year partitions whose files
    they share are read once.
    """
    editions = [report.edition for report in reports]
    spark = editions[0].spark
    detail_dfs = [
        df.select(*partition_keys, "source_rank", "empresa_grupo", "boe")
        for df, partition_keys in _scan_by_schema(editions, DETAIL.name)
    ]
    partitions_df = create_local_df(
        spark,
        [
            (edition.number, name, partition.writer)
            for edition in editions
            for name, partition in edition.listing(DETAIL.name).parts.items()
        ],
        "edicion int, parte string, writer string",
    )
    published_stats_df = (
        reduce(DataFrame.union, detail_dfs)
        .join(broadcast(partitions_df), ["parte", "writer"])
        .groupBy("edicion", "source_rank")
        .agg(
            count("*").alias("registros"),
            count_distinct("empresa_grupo").alias("empresas"),
            total("boe").alias("boe"),
        )
    )
    source_stats_df = create_local_df(
        spark,
        [
            (run_edition.number, source.rank, source.origin, source.state)
            + (source.read, source.in_scope, source.duplicates)
            for run_edition, report in zip(editions, reports, strict=True)
            for source in report.sources
        ],
        "edicion int, source_rank int, origen string, estado string, filas_leidas bigint, "
        "filas_en_alcance bigint, duplicados bigint",
    )
    return source_stats_df.join(
        published_stats_df, ["edicion", "source_rank"], "left"
    ).fillna(0)


def _scan_by_schema(
    editions: Sequence[Edition], table: str
) -> Iterator[tuple[DataFrame, list[Column]]]:
    """Yield a DataFrame and its partition key columns for each schema the table has across editions."""
    editions_by_schema: dict[str, list[Edition]] = {}
    for edition in editions:
        if table in edition.tables:
            editions_by_schema.setdefault(edition.tables[table].columns, []).append(
                edition
            )
    for first_edition, *other_editions in editions_by_schema.values():
        df = first_edition.read(table, along_with=other_editions)
        yield df, [first_edition.part_name(table, df), part_writer_column(df)]
