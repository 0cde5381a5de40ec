"""Diff two editions, or roll back to an earlier one.

Both operations start from the manifests, so year partitions shared by the editions are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, equal_null, lit, when

from wellbook.columns import DIMENSIONS, MEASURES, REPORT_KEY, require_columns
from wellbook.errors import CorruptEditionError
from wellbook.operators.keys import UNCHANGED, UPDATED, diff_snapshots
from wellbook.publishing.catalog import DETAIL
from wellbook.publishing.edition import Edition, TableEntry, next_edition
from wellbook.publishing.integrity import damaged_parts

# A report's business columns, excluding its position in the source file.
_COMPARED_COLUMN_TYPES = {
    **dict.fromkeys((*DIMENSIONS, "empresa_grupo"), "string"),
    **dict.fromkeys((*MEASURES, "boe"), "double"),
}


def diff_detail_tables(earlier: Edition, later: Edition) -> DataFrame:
    """Return the reports inserted, deleted or updated in ``later``, by well and date.

    ``cambio`` is the change type, ``columnas`` lists the updated columns, and ``boe_antes`` and
    ``boe`` are the old and new BOE. The dimensions, company group, volumes and BOE are compared,
    with missing columns treated as null. A report that only moved within its file is unchanged.

    Raises:
        MissingColumnsError: If an edition lacks the well or date column of the join key.
    """
    years = _find_changed_parts(
        earlier.listing(DETAIL.name), later.listing(DETAIL.name)
    )
    old_df, new_df = (
        _select_compared_columns(edition.read(DETAIL.name, years))
        for edition in (earlier, later)
    )
    changed_df = diff_snapshots(old_df, new_df, REPORT_KEY).filter(
        col("cambio") != UNCHANGED
    )
    updated_cols = [
        when(~equal_null(f"antes.{name}", f"despues.{name}"), name)
        for name in _COMPARED_COLUMN_TYPES
    ]
    return changed_df.select(
        *REPORT_KEY,
        "cambio",
        when(col("cambio") == UPDATED, concat_ws(",", *updated_cols)).alias("columnas"),
        col("antes.boe").alias("boe_antes"),
        col("despues.boe").alias("boe"),
    )


def roll_back(
    spark: SparkSession, folder: str, number: int, read_rows: bool = True
) -> Edition:
    """Republish the tables of edition ``number`` as a new edition, without rewriting any data.

    A rollback is a regular commit, so it can itself be undone. Cached sources and stored facts are
    not reverted: a faulty source must be refreshed before the next run.

    Args:
        spark: The Spark session.
        folder: The output folder.
        number: The edition to restore. The new manifest records it as ``restaura``.
        read_rows: Whether to verify the restored parts by row contents, or only by file name.

    Raises:
        CorruptEditionError: If a part to restore was deleted or modified. Nothing is published.
    """
    target = Edition.numbered(spark, folder, number)
    with next_edition(spark, folder) as draft:
        current_paths = draft.previous.paths
        for table, entry in target.tables.items():
            parts_to_restore = [
                name
                for name, part in entry.parts.items()
                if part.path not in current_paths
            ]
            if corrupt_parts := damaged_parts(
                target, table, parts_to_restore, read_rows
            ):
                raise CorruptEditionError(
                    f"{table} of edition {number} is damaged: {corrupt_parts}"
                )
        return draft.publish(target.tables, target.description | {"restaura": number})


def _find_changed_parts(old_entry: TableEntry, new_entry: TableEntry) -> set[str]:
    old_parts, new_parts = (
        {
            (name, part.rows, part.digest, entry.columns)
            for name, part in entry.parts.items()
        }
        for entry in (old_entry, new_entry)
    )
    return {name for name, *_ in old_parts ^ new_parts}


def _select_compared_columns(df: DataFrame) -> DataFrame:
    require_columns(df, *REPORT_KEY)
    missing_cols = _COMPARED_COLUMN_TYPES.keys() - set(df.columns)
    aligned_df = df.withColumns(
        {name: lit(None).cast(_COMPARED_COLUMN_TYPES[name]) for name in missing_cols}
    )
    return aligned_df.select(*REPORT_KEY, *_COMPARED_COLUMN_TYPES)
