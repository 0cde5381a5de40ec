"""CSV tables that open correctly in spreadsheet and BI tools and round-trip without data loss.

A table is a single file, or a folder of part files written in parallel whose names sort in row
order. Every file has a byte-order mark and a header. Invalid UTF-8 bytes are written as U+FFFD.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wellbook.columns import valid_utf8_exprs
from wellbook.storage.files import HadoopFileSystem, join, literal

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # With the default value, the reader drops NUL characters from quoted cells.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

_STRICT_OPTIONS = {"mode": "FAILFAST"}
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreCorruptFiles": True,
    "enforceSchema": False,
}

# Nulls are written as empty cells and empty strings as "". Spark's reader distinguishes them only
# when nullValue is set to some other string.
_NULL_SENTINEL = "\x01no value\x01"


def write_csv_folder(
    table: DataFrame, path: str, partition_by: str | None = None, **options
) -> None:
    """Write a table to a new CSV folder, optionally partitioned by ``partition_by``."""
    first_col, *other_cols = table.columns
    utf8_df = table.selectExpr(*valid_utf8_exprs(table).values())
    writer = utf8_df.toDF(BYTE_ORDER_MARK + first_col, *other_cols).write
    writer.save(path, "csv", partitionBy=partition_by, **_CSV_OPTIONS, **options)


def write_csv_file(table: DataFrame, path: str) -> None:
    """Write a table, even an empty one, to one new CSV file using a single task."""
    fs = HadoopFileSystem(table.sparkSession)
    staging_folder = fs.make_transient_folder(path.rpartition("/")[0])
    try:
        staging_path = join(staging_folder.path, "table")
        write_csv_folder(table.coalesce(1), staging_path, maxRecordsPerFile=0)
        (part_file,) = fs.names(staging_path)
        fs.move(join(staging_path, part_file), path)
    finally:
        staging_folder.remove()


def read_csv_table(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    empty_as_null: bool = False,
    strict: bool = True,
) -> DataFrame:
    """Read CSV files or folders written by this module.

    With ``empty_as_null``, empty strings are read as null, matching spreadsheet behaviour. If
    ``strict`` is false, corrupt data is tolerated: malformed cells become null, unreadable files
    are read up to the failure, and files whose header does not match the schema yield no rows.
    """
    null_marker = "" if empty_as_null else _NULL_SENTINEL
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=null_marker
    )
    reader = reader.options(**(_STRICT_OPTIONS if strict else _PERMISSIVE_OPTIONS))
    return reader.csv(list(map(literal, paths)), recursiveFileLookup=True)
