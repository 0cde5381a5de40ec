"""Detect files that were deleted, added, truncated or modified after publishing.

The manifest records each part's files, row count and digest (the sum of its row hashes). Counts and
digests are additive, so a table is verified in one scan that shuffles one row per task and part.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.functions import count

from wellbook.operators.summaries import digest
from wellbook.publishing.edition import Edition
from wellbook.session import concurrent_jobs

FILES_DIFFER = "archivos_distintos"
ROWS_DIFFER = "filas_distintas"


def damaged_parts(
    edition: Edition,
    table: str,
    parts: Collection[str] | None = None,
    read_rows: bool = True,
) -> dict[str, str]:
    """Return the mismatch reason for each part of a table that does not match the manifest.

    Args:
        edition: The edition whose manifest is the source of truth.
        table: The name of the table to verify.
        parts: The parts to verify; defaults to all.
        read_rows: Whether to compare row contents, ignoring order, as well as file names. A header
            with different column names counts as a row mismatch, regardless of the values.
    """
    all_parts = edition.listing(table).parts
    selected_parts = {
        name: all_parts[name] for name in (all_parts if parts is None else parts)
    }
    complete_parts = {
        name: part
        for name, part in selected_parts.items()
        if edition.has_files_of(part)
    }
    mismatches = {
        name: FILES_DIFFER for name in selected_parts if name not in complete_parts
    }
    if not (read_rows and complete_parts):
        return mismatches

    df = edition.read(table, complete_parts, strict=False)
    stats_df = df.groupBy(edition.part_name(table, df)).agg(count("*"), digest(df))
    actual_stats = {name: stats for name, *stats in stats_df.collect()}
    for name, part in complete_parts.items():
        actual_count, actual_digest = actual_stats.get(name, (0, None))
        if actual_count != part.rows or part.digest not in (None, actual_digest):
            mismatches[name] = ROWS_DIFFER
    return mismatches


def find_damaged_tables(
    edition: Edition, read_rows: bool = True
) -> dict[str, dict[str, str]]:
    """Return the ``damaged_parts`` of each corrupt table; empty if the edition is intact."""
    with concurrent_jobs(edition.spark) as submit:
        futures = {
            table: submit(damaged_parts, edition, table, None, read_rows)
            for table in edition.tables
        }
        return {
            table: future.result()
            for table, future in futures.items()
            if future.result()
        }
