"""Validate and parse a delivery of CSV files with different delimiters, headers and columns.

Only the headers are collected to the driver. Their metadata is broadcast-joined to the records, so
any number of dialects is parsed in one scan, and the plan does not grow with the number of files.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, broadcast, col, concat, count, lit, size

from wellbook.columns import (
    DIMENSIONS,
    FILE_ORDER_COLUMNS,
    RECOGNISED_COLUMNS,
    with_pushdown_barrier,
)
from wellbook.functions.csv_cells import (
    cell_values,
    detect_delimiter,
    parse_header,
    record_width,
)
from wellbook.functions.text import NULL_TEXT, strip
from wellbook.operators.date_layouts import infer_date_orders, with_inferred_dates
from wellbook.operators.harmonize import canonical_names, make_names_unique, tidy_name
from wellbook.operators.normalize import parse_cells, strip_cells, with_filed_period
from wellbook.operators.scope import filter_scope
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.small_tables import collect_bounded, create_local_df
from wellbook.storage.csv_table import BYTE_ORDER_MARK
from wellbook.storage.workspace import materialize

log = logging.getLogger(__name__)

# Caps the per-file tables that are collected and broadcast. A file may have any number of parts.
MAX_FILES = 100_000

INCOMPLETE = "incompleto"
EMPTY = "vacio"
MALFORMED = "malformado"
IGNORED = "ignorado"
UNREADABLE = "ilegible"
LOADED = "cargado"
OUT_OF_SCOPE = "sin_datos"


@dataclass(frozen=True)
class LandedFile:
    """Metadata for one landed file. Where files overlap, the lowest ``file_id`` takes precedence.

    ``fault`` is the rejection reason, set if the file's name or header is invalid or if reading it
    failed with an ``error``.
    """

    file_id: int
    name: str
    header: str | None
    is_complete: bool = True
    fault: str | None = None
    error: str | None = None

    @cached_property
    def delimiter(self) -> str:
        """The delimiter detected from the header."""
        return detect_delimiter(self._header_line)

    @cached_property
    def columns(self) -> list[str]:
        """The header's column names, stripped and lower-cased."""
        return [
            tidy_name(cell) for cell in parse_header(self._header_line, self.delimiter)
        ]

    @property
    def is_readable(self) -> bool:
        """Whether the file is complete and has a header."""
        return self.is_complete and bool(self.header)

    @property
    def _header_line(self) -> str:
        return (self.header or "").removeprefix(BYTE_ORDER_MARK)


@dataclass(frozen=True, eq=False)
class Delivery:
    """Landed files and their unparsed records (``file_id``, ``record_id``, ``record_text``).

    The records may include a precomputed ``width`` (see ``record_width``), which lets validation
    skip reading their text. ``malformed`` holds the IDs of files already known to be malformed.
    """

    files: Sequence[LandedFile]
    records: DataFrame
    malformed: frozenset[int] = frozenset()
    _date_orders: dict[Settings, dict[int, str]] = field(
        default_factory=dict, init=False
    )

    @classmethod
    def from_tables(cls, files_df: DataFrame, records_df: DataFrame) -> Delivery:
        """Build a delivery from its archived file and record tables."""
        metadata_df = files_df.select(
            "file_id", "file_name", "header_text", "is_complete"
        )
        rows = collect_bounded(metadata_df, MAX_FILES, "files in one delivery")
        rows.sort(key=lambda row: row.file_id)
        return cls([LandedFile(*row) for row in rows], records_df)

    @cached_property
    def skipped(self) -> dict[int, str]:
        """The skip reason for each invalid file, by ``file_id``. Scans the records once.

        A single record with more cells than the header invalidates its file, because the columns of
        the other records can no longer be trusted either. So does a record that is not UTF-8.
        """
        reasons = {}
        for file in self.files:
            if reason := self._fault(file):
                reasons[file.file_id] = reason
                log.warning("Skipping file %s: %s", file.name, file.error or reason)
        return reasons

    @property
    def accepted(self) -> list[LandedFile]:
        """The files that pass validation."""
        return [file for file in self.files if file.file_id not in self.skipped]

    @property
    def rows_read(self) -> dict[int, int]:
        """The number of non-blank records in each accepted file."""
        return {
            file.file_id: self._census[file.file_id].records for file in self.accepted
        }

    def scan(self) -> DataFrame:
        """Return the accepted files' records with their delimiter, column names and cell values."""
        padding = array_repeat(
            lit(None).cast("string"), size("columnas") - size("cells")
        )
        values = concat("cells", padding).alias("valores")
        return self._cells().select(
            "record_id", "file_id", "separador", "columnas", values
        )

    def reports(self, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
        """Parse the accepted files' records into normalised reports.

        ``file_id`` and ``record_id`` become ``source_rank`` and ``row_ord``.
        """
        # Selecting, stripping and parsing every column of every dialect generates too much code
        # for a single codegen method, so each step gets its own.
        stripped_df = with_pushdown_barrier(strip_cells(self._harmonized(settings)))
        reports_df = parse_cells(stripped_df, settings, null_means_absent=True)
        return with_inferred_dates(reports_df, self.date_orders(settings), settings)

    def reports_in_scope(self, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
        """Return the in-scope reports, materialised so that they are parsed only once."""
        return materialize(filter_scope(self.reports(settings), settings.scope))

    def date_orders(self, settings: Settings) -> dict[int, str]:
        """Infer the day/month order per ``file_id``, if inference is on. Scans the records once."""
        if settings.infer_date_layouts and settings not in self._date_orders:
            self._date_orders[settings] = infer_date_orders(
                self._harmonized(settings), settings
            )
        return self._date_orders.get(settings, {})

    def _harmonized(self, settings: Settings) -> DataFrame:
        """Map the accepted records' cells to their canonical column names."""
        headers = {
            file.file_id: make_names_unique(
                canonical_names(file.columns, settings.spellings)
            )
            for file in self.accepted
        }
        names = list(
            dict.fromkeys(name for header in headers.values() for name in header)
        )
        positions_df = create_local_df(
            self.records.sparkSession,
            [
                (
                    file_id,
                    *[header.index(name) if name in header else None for name in names],
                )
                for file_id, header in headers.items()
            ],
            "file_id bigint"
            + "".join(f", position_{index} int" for index in range(len(names))),
        )
        cells_df = self._cells().join(broadcast(positions_df), "file_id")
        cell_exprs = [_build_cell_sql(name, index) for index, name in enumerate(names)]
        harmonized_df = cells_df.selectExpr("file_id", "record_id", *cell_exprs).toDF(
            *FILE_ORDER_COLUMNS, *names
        )
        return with_filed_period(with_pushdown_barrier(harmonized_df))

    @cached_property
    def _census(self) -> dict[int, Row]:
        """The non-blank record count (``records``) and max width (``widest``) per non-empty file."""
        records_df = self._records_of([file for file in self.files if file.is_readable])
        if "width" not in records_df.columns:
            width = record_width(col("record_text"), col("separador"))
            records_df = records_df.withColumn("width", width)
        file_stats_df = records_df.groupBy("file_id").agg(
            count("width").alias("records"), F.max("width").alias("widest")
        )
        rows = collect_bounded(file_stats_df, MAX_FILES, "files in one delivery")
        return {row.file_id: row for row in rows if row.records}

    def _fault(self, file: LandedFile) -> str | None:
        if not file.is_complete:
            return INCOMPLETE
        if file.fault or file.file_id in self.malformed:
            return file.fault or MALFORMED
        if file.file_id not in self._census:
            return EMPTY
        return (
            MALFORMED if self._census[file.file_id].widest > len(file.columns) else None
        )

    def _records_of(self, files: Sequence[LandedFile]) -> DataFrame:
        """Return the records of ``files``, joined to each file's delimiter and column names."""
        headers_df = create_local_df(
            self.records.sparkSession,
            [(file.file_id, file.delimiter, file.columns) for file in files],
            "file_id bigint, separador string, columnas array<string>",
        )
        return self.records.join(broadcast(headers_df), "file_id")

    def _cells(self) -> DataFrame:
        cells = cell_values(col("record_text"), col("separador"))
        non_blank_df = self._records_of(self.accepted).filter(
            strip(col("record_text")) != ""
        )
        return non_blank_df.withColumn("cells", cells)


def _build_cell_sql(name: str, index: int) -> str:
    """Build the SQL expression that extracts one column from ``cells``.

    In a recognised column, null is reserved for files that lack the column, so a missing cell is
    replaced with a placeholder that normalises the same way as null.
    """
    position_col = f"position_{index}"
    cell_expr = f"get(cells, {position_col})"
    if name not in RECOGNISED_COLUMNS:
        return cell_expr
    placeholder = NULL_TEXT if name in DIMENSIONS else ""
    return f"if({position_col} IS NULL, NULL, coalesce({cell_expr}, '{placeholder}'))"
