"""Parse CSV records whose delimiter and cell count vary from row to row.

Spark's CSV reader fixes both per scan, and cannot distinguish a missing cell from an extra empty
one. A double-quoted cell may contain delimiters, line breaks and doubled quotes. Backslashes, and
quotes that do not open a cell, are treated as literal characters.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    is_valid_utf8,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

from wellbook.functions.text import strip

COMMA, SEMICOLON = ",", ";"
_INVALID_RECORD_WIDTH = 2**31 - 1

# Null markers written by spreadsheets and statistics packages.
MISSING_MARKERS = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "<NA>",
        "NULL",
        "null",
        "None",
    ),
    *("NaN", "nan", "1.#IND", "1.#QNAN", "-NaN", "-nan", "-1.#IND", "-1.#QNAN"),
)

# Regex templates; {d} is the placeholder for the delimiter.
_DELIMITED_CELL_PATTERN = '{d}((?:"[^"]*+")*+[^{d}]*+)'
_OPEN_QUOTE_PATTERN = r'\A(?:(?:"[^"]*+")*+(?!")[^{d}]*+{d})*+(?:"[^"]*+")*+"[^"]*+\z'


def cell_count(record: Column, delimiter: Column) -> Column:
    """Count the cells in a record."""
    quote_aware_count = when(
        record.contains('"'), size(_split_raw_cells(record, delimiter))
    )
    delimiter_count = octet_length(record) - octet_length(replace(record, delimiter))
    return quote_aware_count.otherwise(delimiter_count + 1)


def record_width(record: Column, delimiter: Column) -> Column:
    """Return the header width a record needs: null if blank, the maximum int if invalid UTF-8."""
    invalid_width = when(~is_valid_utf8(record), _INVALID_RECORD_WIDTH)
    return invalid_width.when(strip(record) != "", cell_count(record, delimiter))


def count_unquoted_delimiters(
    line: Column, delimiter: Column, starts_in_quote: Column, ends_in_quote: Column
) -> Column:
    """Count the unquoted delimiters in one line of a record; the maximum int if invalid UTF-8."""
    prefix, suffix = (
        when(in_quote, '"').otherwise("")
        for in_quote in (starts_in_quote, ends_in_quote)
    )
    num_cells = cell_count(concat(prefix, line, suffix), delimiter)
    return when(is_valid_utf8(line), num_cells - 1).otherwise(_INVALID_RECORD_WIDTH)


def cell_values(record: Column, delimiter: Column) -> Column:
    """Split a record into unquoted, untrimmed cells, replacing missing-value markers with null."""

    def unquote(cell: Column) -> Column:
        inner = substr(cell, lit(2), length(cell) - 2)
        is_quoted = cell.startswith('"') & cell.endswith('"')
        return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(cell)

    unquoted_cells = transform(_split_raw_cells(record, delimiter), unquote)
    cells = when(record.contains('"'), unquoted_cells).otherwise(
        split(record, delimiter)
    )
    return transform(cells, lambda cell: when(~cell.isin(*MISSING_MARKERS), cell))


def ends_in_open_quote(
    line: Column, delimiter: Column, starts_in_quote: bool
) -> Column:
    """Check whether a physical line ends inside a quoted cell, meaning its record continues."""
    text = concat(lit('"'), line) if starts_in_quote else line
    is_open = _dispatch_on_delimiter(
        delimiter, lambda d: text.rlike(_OPEN_QUOTE_PATTERN.format(d=d))
    )
    return when(line.contains('"'), is_open).otherwise(starts_in_quote)


def parse_header(header: str, delimiter: str) -> list[str]:
    """Split a header line into unquoted cells, using the same rules as for records."""
    cells = re.findall(_DELIMITED_CELL_PATTERN.format(d=delimiter), delimiter + header)
    return [
        (
            cell[1:-1].replace('""', '"')
            if len(cell) > 1 and cell[0] == cell[-1] == '"'
            else cell
        )
        for cell in cells
    ]


def detect_delimiter(header: str) -> str:
    """Return semicolon if only it splits the header into more than three cells, else comma."""
    comma_width, semicolon_width = (
        len(parse_header(header, d)) for d in (COMMA, SEMICOLON)
    )
    return SEMICOLON if comma_width <= 3 < semicolon_width else COMMA


def is_header_incomplete(header: str) -> bool:
    """Check whether the header read so far ends inside a quoted cell, for either delimiter."""
    patterns = (
        _OPEN_QUOTE_PATTERN.format(d=d).removesuffix(r"\z") for d in (COMMA, SEMICOLON)
    )
    return any(re.fullmatch(pattern, header) for pattern in patterns)


def _split_raw_cells(record: Column, delimiter: Column) -> Column:
    """Split a record into cells, preserving their quotes."""

    def extract_cells(d: str) -> Column:
        pattern = lit(_DELIMITED_CELL_PATTERN.format(d=d))
        return regexp_extract_all(concat(lit(d), record), pattern, 1)

    return _dispatch_on_delimiter(delimiter, extract_cells)


def _dispatch_on_delimiter(
    delimiter: Column, build_expr: Callable[[str], Column]
) -> Column:
    # One branch per delimiter keeps each regex a literal, so it is compiled only once.
    return when(delimiter == SEMICOLON, build_expr(SEMICOLON)).otherwise(
        build_expr(COMMA)
    )
