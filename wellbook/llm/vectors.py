"""Helpers for vectors stored as Spark arrays, Arrow arrays and NumPy matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, transform, when

from wellbook.llm.buffers import pack_strings, unpack_strings


def is_finite(vector: Column | str) -> Column:
    """Return whether every component is finite. Never true if the vector or a component is null."""
    return forall(vector, lambda x: F.abs(x) < math.inf)


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` for each component, or null unless all components are finite.

    Values outside the range of a long are clamped to that range.
    """
    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite(vector), quantized)


def to_arrow_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a table or record batch column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def padded(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type, fill: int = 0
) -> np.ndarray:
    """Convert lists of at most ``width`` numbers to matrix rows, right-padded with ``fill``."""
    lists = to_arrow_array(lists)
    matrix = np.full((len(lists), width), fill, dtype)
    has_value = np.arange(width) < lists.value_lengths().to_numpy()[:, None]
    matrix[has_value] = lists.flatten().to_numpy()
    return matrix


def pack_rows(matrix: np.ndarray, dtype: str) -> pa.BinaryArray:
    """Pack each row into one binary value, which Spark transfers much faster than an array."""
    data = np.ascontiguousarray(matrix, dtype)
    row_bytes = data.itemsize * math.prod(data.shape[1:])
    return pack_strings(
        data.reshape(-1).view(np.uint8), np.arange(len(data) + 1) * row_bytes
    )


def unpack_rows(rows: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Unpack the output of ``pack_rows`` into a matrix. Requires at least one row."""
    return unpack_values(rows, dtype).reshape(len(rows), -1)


def pack_by_destination(
    key_column: str, destinations: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Group rows by destination and pack each column into one binary value per group.

    The result has one row per destination, identified by ``key_column``.
    """
    order = np.argsort(destinations, kind="stable")
    keys, group_starts = np.unique(destinations[order], return_index=True)
    offsets = np.append(group_starts, len(order))
    packed = {}
    for name, values in columns.items():
        row_bytes = values.itemsize * math.prod(values.shape[1:])
        packed[name] = pack_strings(
            values[order].reshape(-1).view(np.uint8), offsets * row_bytes
        )
    return pa.table({key_column: keys.astype(np.int32), **packed})


def unpack_values(packed: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Unpack binary values into a single flat array of ``dtype``."""
    return unpack_strings(to_arrow_array(packed))[0].view(dtype)
