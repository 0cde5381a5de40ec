"""Parallel reading of CSV records that may contain line breaks.

Spark's ``multiLine`` option assigns each file to a single task, and one file can hold most of a
delivery. This module reads files as ordinary text splits instead. A task cannot tell whether its
split starts inside a quoted cell, so it numbers the records under both assumptions; one summary row
per split then resolves the actual state. (Ge et al., "Speculative Distributed CSV Data Parsing for
Big Data Analytics", SIGMOD 2019, discuss this two-pass approach.)
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    floor,
    lag,
    last,
    left,
    length,
    lit,
    lpad,
    max_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
)

from wellbook.errors import RecordTooLargeError
from wellbook.functions.csv_cells import (
    count_unquoted_delimiters,
    ends_in_open_quote,
    record_width,
)
from wellbook.small_tables import collect_bounded, create_local_df
from wellbook.sources import quote_trace
from wellbook.sources.damage import STRICT_READ_OPTIONS
from wellbook.storage.files import FileEntry, HadoopFileSystem, join, literal
from wellbook.storage.workspace import materialize

log = logging.getLogger(__name__)

# Serialize the tracing code with the tasks, so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(quote_trace)

# Marker file indicating that all chunks of a chunked file are present.
COMPLETION_MARKER = "COMPLETE"

# Spark rows are limited to 2 GiB, and one row must hold both a record and its parsed cells.
MAX_RECORD_BYTES = 1 << 30

# Records spanning more lines than this are accepted, but a warning is logged.
SUSPICIOUS_LINE_COUNT = 100

_LINES_PER_BLOCK = 4096

_RECORD_SCHEMA = "file_id bigint, record_id bigint, record_text string"
_FILE_POSITION_COLUMNS = ["name_length", "piece", "offset"]
_SPLIT_KEY = ["file_id", *_FILE_POSITION_COLUMNS]
_RECORD_KEY = ["file_id", "record_id"]


class InputFile(NamedTuple):
    """A delivered file: one physical file, or a folder of chunks holding consecutive lines."""

    path: str
    uri: str
    file_id: int
    delimiter: str
    width: int


def read_records(
    spark: SparkSession, files: Sequence[InputFile]
) -> tuple[DataFrame, frozenset[int]]:
    """Return the non-header records with their ``width``, and the IDs of files found malformed.

    Chunks are ordered by name length, then by name. ``record_id`` numbers each file's records from
    1, regardless of how it was split. A file yields no records if it ends inside a quoted cell or
    has a multiline record with too many cells. Size alone never makes a file malformed.

    Raises:
        RecordTooLargeError: If an otherwise valid file has a record exceeding ``MAX_RECORD_BYTES``.
    """
    if not files:
        return create_local_df(spark, [], _RECORD_SCHEMA), frozenset()
    lines_df = materialize(_read_lines_with_quote_state(spark, files))
    splits_df = materialize(_resolve_split_states(lines_df))
    numbered_df = lines_df.join(splits_df, _SPLIT_KEY).withColumn(
        "record_id", col("records_before") + _select_by_quote_state("ended")
    )
    is_fragment = _select_by_quote_state("open") | _select_by_quote_state("continues")
    fragments_df = numbered_df.filter(is_fragment)
    malformed_ids = _find_malformed_files(
        fragments_df, numbered_df.filter(~is_fragment), files
    )
    is_valid_data = ~col("file_id").isin(*malformed_ids) & (col("record_id") > 0)
    multiline_df = materialize(
        _assemble_multiline_records(fragments_df.filter(is_valid_data))
    )
    single_line_df = numbered_df.filter(~is_fragment & is_valid_data)
    record_text = _strip_trailing_cr(col("text")).alias("record_text")
    return (
        single_line_df.select(*_RECORD_KEY, record_text, "width").union(multiline_df),
        malformed_ids,
    )


def copy_lines(spark: SparkSession, file: FileEntry, destination: str) -> None:
    """Copy a delivered file into a new folder with one chunk per split, without a shuffle.

    Concatenating the chunks in order reproduces the file's bytes, except that a leading byte-order
    mark is dropped and every chunk ends with a line feed.
    """
    chunk_name = concat(F.hex("piece"), lit("-"), lpad("offset", 19, "0")).alias(
        "piece"
    )
    line_id = monotonically_increasing_id().alias("line")
    lines_df = (
        _read_lines(spark, [file])
        .select(chunk_name, line_id, "text")
        .sortWithinPartitions("piece", "line")
    )
    writer = (
        lines_df.drop("line").write.partitionBy("piece").option("maxRecordsPerFile", 0)
    )
    writer.text(destination, compression="none", lineSep="\n")
    HadoopFileSystem(spark).write_text(join(destination, COMPLETION_MARKER), "")


def extract_chunk_name(path: Column, landed_path: str) -> Column:
    """Extract the chunk name from a physical path, given the path of any file in its delivery."""
    return substring_index(
        substring_index(path, "/", landed_path.count("/") + 2), "/", -1
    )


def _read_lines(
    spark: SparkSession, files: Sequence[InputFile | FileEntry]
) -> DataFrame:
    """Read the physical lines of the given files, preserving order within each split."""
    reader = spark.read.options(
        **STRICT_READ_OPTIONS, recursiveFileLookup=True, lineSep="\n"
    )
    path = col("_metadata.file_path")
    lines_df = reader.text([literal(file.path) for file in files])
    return lines_df.filter(col("_metadata.file_name") != COMPLETION_MARKER).select(
        path.alias("path"),
        extract_chunk_name(path, files[0].uri).alias("piece"),
        col("_metadata.file_block_start").alias("offset"),
        col("value").alias("text"),
    )


def _read_lines_with_quote_state(
    spark: SparkSession, files: Sequence[InputFile]
) -> DataFrame:
    """Read each physical line with its position, its width as a record, and its quote state."""
    # Delivered files share a parent folder, so their paths all have the same number of segments.
    landed_path = substring_index("path", "/", files[0].uri.count("/") + 1)
    listing_df = create_local_df(
        spark,
        [file[1:4] for file in files],
        "uri string, file_id bigint, delimiter string",
    )
    text = col("text")
    delimiter = col("delimiter")
    unlisted_error = raise_error(
        concat(lit("line from a file that was not listed: "), "path")
    )
    transitions = struct(
        xxhash64("file_id", "piece", "offset").alias("split"),
        ends_in_open_quote(text, delimiter, starts_in_quote=False).alias(
            "open_if_outside"
        ),
        ends_in_open_quote(text, delimiter, starts_in_quote=True).alias(
            "open_if_inside"
        ),
    )
    lines_df = (
        _read_lines(spark, files)
        .join(broadcast(listing_df), landed_path == listing_df.uri, "left")
        .select(
            coalesce("file_id", unlisted_error).alias("file_id"),
            length("piece").alias("name_length"),
            *("piece", "offset", "delimiter", "text"),
            octet_length(text).alias("bytes"),
            record_width(_strip_trailing_cr(text), delimiter).alias("width"),
            transitions.alias("quotes"),
        )
    )
    trace_udf = arrow_udf(
        quote_trace.trace_quotes, quote_trace.QUOTE_TRACE_SCHEMA
    ).asNondeterministic()
    return (
        lines_df.withColumn("quotes", trace_udf("quotes"))
        .select("*", "quotes.*")
        .drop("quotes")
    )


def _resolve_split_states(lines_df: DataFrame) -> DataFrame:
    """Compute each split's starting quote state and the number of earlier records in its file.

    A split preserves the quote state, toggles it, or resets it to a fixed value. The state after a
    split is therefore the last reset value with all later toggles applied.
    """
    summaries_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        max_by("open_if_outside", "line").alias("open_if_outside"),
        max_by("open_if_inside", "line").alias("open_if_inside"),
        count_if(~col("open_if_outside")).alias("ended_if_outside"),
        count_if(~col("open_if_inside")).alias("ended_if_inside"),
    )
    file_window = Window.partitionBy("file_id").orderBy(*_FILE_POSITION_COLUMNS)
    unbounded_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    open_if_outside = col("open_if_outside")
    open_if_inside = col("open_if_inside")
    toggle_count = count_if(open_if_outside & ~open_if_inside).over(file_window)
    toggled = col("flipped")
    reset_state = when(open_if_outside == open_if_inside, open_if_outside != toggled)
    last_reset = coalesce(
        last(reset_state, ignorenulls=True).over(file_window), lit(False)
    )
    return (
        summaries_df.withColumn("flipped", toggle_count % 2 == 1)
        .withColumn("ends_inside", last_reset != toggled)
        .withColumn("starts_inside", lag("ends_inside", 1, False).over(file_window))
        .select(
            *_SPLIT_KEY,
            "starts_inside",
            (
                F.sum(_select_by_quote_state("ended")).over(file_window)
                - _select_by_quote_state("ended")
            ).alias("records_before"),
            last("ends_inside").over(unbounded_window).alias("file_unclosed"),
        )
    )


def _select_by_quote_state(name: str) -> Column:
    """Select the ``_if_inside`` or ``_if_outside`` column matching the split's start state."""
    inside = col(f"{name}_if_inside")
    outside = col(f"{name}_if_outside")
    return when(col("starts_inside"), inside).otherwise(outside)


def _find_malformed_files(
    fragments_df: DataFrame, single_line_df: DataFrame, files: Sequence[InputFile]
) -> frozenset[int]:
    """Find malformed files by counting delimiters in multiline records before assembling them.

    The text between two stray quotes can span most of a file, so the check must not concatenate it.
    """
    quote_states = _select_by_quote_state("continues"), _select_by_quote_state("open")
    delimiter_count = count_unquoted_delimiters(
        col("text"), col("delimiter"), *quote_states
    )
    record_stats_df = fragments_df.groupBy(*_RECORD_KEY, "file_unclosed").agg(
        count("*").alias("lines"),
        F.sum(col("bytes") + 1).alias("bytes"),
        (F.sum(delimiter_count) + 1).alias("cells"),
    )
    max_stats_df = record_stats_df.groupBy("file_id", "file_unclosed").max(
        "lines", "bytes", "cells"
    )
    files_by_id = {file.file_id: file for file in files}
    malformed_ids = set()
    for file_id, is_unclosed, max_lines, max_bytes, max_cells in collect_bounded(
        max_stats_df, len(files), "files"
    ):
        file = files_by_id[file_id]
        if max_lines > SUSPICIOUS_LINE_COUNT:
            log.warning(
                "In %s, quotes join %d lines into one record", file.path, max_lines
            )
        if is_unclosed or max_cells > file.width:
            malformed_ids.add(file_id)
        elif max_bytes > MAX_RECORD_BYTES:
            if single_line_df.filter(
                f"file_id = {file_id} AND width > {file.width}"
            ).isEmpty():
                raise RecordTooLargeError(
                    f"{file.path} has a record of {max_bytes} bytes"
                )
            malformed_ids.add(file_id)
    return frozenset(malformed_ids)


def _assemble_multiline_records(fragments_df: DataFrame) -> DataFrame:
    """Assemble multiline records, shuffling only the lines that belong to them.

    Lines are concatenated in blocks first to avoid per-line memory overhead in very long records.
    """

    def concat_lines(*sort_cols: str) -> Column:
        return array_join(
            sort_array(collect_list(struct(*sort_cols, "text")))["text"], "\n"
        )

    block_id = floor(col("line") / _LINES_PER_BLOCK).alias("stretch")
    by_block = fragments_df.groupBy(
        *_RECORD_KEY, "delimiter", *_FILE_POSITION_COLUMNS, block_id
    )
    by_record = by_block.agg(concat_lines("line").alias("text")).groupBy(
        *_RECORD_KEY, "delimiter"
    )
    text = _strip_trailing_cr(concat_lines(*_FILE_POSITION_COLUMNS, "stretch")).alias(
        "record_text"
    )
    width = record_width(col("record_text"), col("delimiter")).alias("width")
    return by_record.agg(text).select(*_RECORD_KEY, "record_text", width)


def _strip_trailing_cr(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
