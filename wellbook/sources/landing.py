"""Read delivered CSV files from the landing folder.

* ``name.csv`` is a complete file. A very large file may instead be a folder with that name holding
  consecutive chunks, with the header in the first. The folder is complete only once it contains a
  ``COMPLETE`` marker file. Each chunk is a file or a folder containing a single file.
* ``name.csv.part`` is an unfinished transfer; it is reported but never read.
* Names starting with a dot or an underscore are hidden from Spark; they are reported but not read.
* A file that fails to read is reported with its error, and all of its records are discarded.
* Precedence follows file name order unless the caller specifies an order.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import closing
from dataclasses import replace
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    min_by,
    struct,
    substring_index,
)

from wellbook.errors import TooManyRowsError
from wellbook.functions.csv_cells import is_header_incomplete
from wellbook.small_tables import create_local_df
from wellbook.sources.damage import ReadFailure, parse_read_failure
from wellbook.sources.delivery import (
    IGNORED,
    MALFORMED,
    MAX_FILES,
    UNREADABLE,
    Delivery,
    LandedFile,
)
from wellbook.sources.records import (
    COMPLETION_MARKER,
    InputFile,
    extract_chunk_name,
    read_records,
)
from wellbook.storage.csv_table import BYTE_ORDER_MARK
from wellbook.storage.files import FileEntry, HadoopFileSystem, is_hidden, join, literal

log = logging.getLogger(__name__)

COMPLETE_SUFFIX = ".csv"
INCOMPLETE_SUFFIX = ".csv.part"

# A file is malformed if its header still has an unclosed quote after this many characters.
_MAX_HEADER_LENGTH = 100_000


def list_landed_files(fs: HadoopFileSystem, folder: str) -> list[str]:
    """Return the sorted names of the complete and incomplete files in a landing folder."""
    suffixes = (COMPLETE_SUFFIX, INCOMPLETE_SUFFIX)
    return [
        name
        for name in fs.names(folder, hidden=True)
        if name.lower().endswith(suffixes)
    ]


def is_awaiting_chunks(fs: HadoopFileSystem, entry: FileEntry) -> bool:
    """Return whether a landed file is a folder of chunks with no completion marker yet."""
    return entry.is_folder and not fs.exists(join(entry.path, COMPLETION_MARKER))


def is_complete(fs: HadoopFileSystem, entry: FileEntry) -> bool:
    """Return whether a landed file has been fully transferred."""
    return entry.name.lower().endswith(COMPLETE_SUFFIX) and not is_awaiting_chunks(
        fs, entry
    )


def read_landing_folder(
    spark: SparkSession, folder: str, precedence: Sequence[str] = ()
) -> Delivery:
    """Read a landing folder as a delivery. Files in ``precedence`` come first, in that order."""
    names = list_landed_files(HadoopFileSystem(spark), folder)
    ranks = {name: position for position, name in enumerate(precedence)}
    for name in sorted(ranks.keys() - set(names)):
        log.warning("File %s has not landed", name)
    return read_landed_files(
        spark, folder, sorted(names, key=lambda name: ranks.get(name, len(ranks)))
    )


def read_landed_files(
    spark: SparkSession, folder: str, names: Sequence[str], first_id: int = 1
) -> Delivery:
    """Read the named files as a delivery, assigning file IDs in the order given."""
    if len(names) > MAX_FILES:
        raise TooManyRowsError(f"expected at most {MAX_FILES} files in one delivery")
    fs = HadoopFileSystem(spark)
    entries = [fs.entry(folder, name) for name in names]
    complete = {entry for entry in entries if is_complete(fs, entry)}
    header_paths = _find_first_chunks(
        spark, [entry for entry in complete if not is_hidden(entry.name)]
    )
    landed_files = {}
    for file_id, entry in enumerate(entries, first_id):
        fault = IGNORED if is_hidden(entry.name) else None
        landed_files[entry] = LandedFile(
            file_id, entry.name, None, entry in complete, fault
        )
        if entry.path in header_paths:
            landed_files[entry] = _attach_header(
                fs, landed_files[entry], header_paths[entry.path]
            )

    while True:
        readable = {
            entry: InputFile(
                entry.path, entry.uri, file.file_id, file.delimiter, len(file.columns)
            )
            for entry, file in landed_files.items()
            if file.is_readable
        }
        try:
            return Delivery(
                list(landed_files.values()),
                *read_records(spark, list(readable.values())),
            )
        except Exception as error:
            failure = parse_read_failure(error)
            failed = [
                candidate
                for candidate in readable
                if failure and failure.concerns(fs, candidate.path)
            ]
            if not failed:
                raise
            landed_files[failed[0]] = _mark_unreadable(landed_files[failed[0]], failure)


def build_landing_names(files: Sequence[LandedFile]) -> dict[int, str]:
    """Map each ``file_id`` to a portable file name that sorts in precedence order."""
    names = {}
    for position, file in enumerate(sorted(files, key=lambda file: file.file_id), 1):
        stem = quote(file.name.removesuffix(COMPLETE_SUFFIX), safe="")
        suffix = COMPLETE_SUFFIX if file.is_complete else INCOMPLETE_SUFFIX
        names[file.file_id] = f"{position:06d}-{stem}{suffix}"
    return names


def restore_delivery(delivery: Delivery, folder: str) -> None:
    """Restore an archived delivery into a landing folder.

    Records are range-partitioned and written in parallel. Each file is moved to its final path
    only after it has been fully written.
    """
    spark = delivery.records.sparkSession
    fs = HadoopFileSystem(spark)
    headers_df = create_local_df(
        spark,
        [(file.file_id, None, file.header) for file in delivery.files if file.header],
        "file_id bigint, record_id bigint, record_text string",
    )
    records_df = delivery.records.join(broadcast(headers_df), "file_id", "left_semi")
    sort_cols = [col("file_id"), col("record_id").asc_nulls_first()]
    lines_df = (
        headers_df.unionByName(records_df)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    staging_path = join(fs.make_transient_folder(folder).path, "files")
    lines_df.drop("record_id").write.partitionBy("file_id").text(staging_path)

    names = build_landing_names(delivery.files)
    for file in delivery.files:
        partition_path = join(staging_path, f"file_id={file.file_id}")
        destination = join(folder, names[file.file_id])
        match fs.names(partition_path):
            case []:
                fs.write_text(destination, "")
            case [part_file]:
                fs.move(join(partition_path, part_file), destination)
            case _:
                fs.move(partition_path, destination)
                fs.write_text(join(destination, COMPLETION_MARKER), "")


def _find_first_chunks(
    spark: SparkSession, entries: Sequence[FileEntry]
) -> dict[str, str]:
    """Map the path of each non-empty landed file to the physical file containing its header.

    The number of chunks is unbounded, so Spark lists them and only the first chunk of each folder
    is collected to the driver.
    """
    header_paths = {
        entry.path: entry.path
        for entry in entries
        if entry.size and not entry.is_folder
    }
    if folders := [entry.path for entry in entries if entry.is_folder]:
        path = col("path")
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        listing_df = reader.load(list(map(literal, folders)))
        chunks_df = listing_df.filter(
            (col("length") > 0) & ~path.endswith(f"/{COMPLETION_MARKER}")
        )
        chunk_name = extract_chunk_name(path, folders[0])
        landed_path = substring_index(path, "/", folders[0].count("/") + 1)
        first_chunk = min_by(path, struct(length(chunk_name), chunk_name))
        header_paths.update(chunks_df.groupBy(landed_path).agg(first_chunk).collect())
    return header_paths


def _attach_header(fs: HadoopFileSystem, file: LandedFile, path: str) -> LandedFile:
    try:
        header = _read_header(fs, path)
    except Py4JJavaError as error:
        return _mark_unreadable(
            file, ReadFailure(path, error.java_exception.getMessage())
        )
    return replace(file, header=header, fault=MALFORMED if header is None else None)


def _mark_unreadable(file: LandedFile, failure: ReadFailure) -> LandedFile:
    return replace(file, header=None, fault=UNREADABLE, error=str(failure))


def _read_header(fs: HadoopFileSystem, path: str) -> str | None:
    """Return the full header, or ``None`` if it contains an unclosed quote."""
    with closing(fs.read_lines(path)) as lines:
        header = next(lines, "")
        while is_header_incomplete(header.removeprefix(BYTE_ORDER_MARK)):
            if len(header) > _MAX_HEADER_LENGTH or (line := next(lines, None)) is None:
                return None
            header += "\n" + line
    return header
