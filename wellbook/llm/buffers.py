"""Split and concatenate byte strings in Arrow buffers without creating a Python object per word."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Approximate amount of text a task processes at a time, which bounds its memory usage.
BLOCK_BYTES = 20 << 20

# Token ids are passed between operators as binary columns of this dtype.
TOKEN_ID = np.dtype("<u4")


def unpack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the ``len(strings) + 1`` offsets that delimit them."""
    strings = strings.cast(pa.binary())
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_strings(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from ``data`` and byte ``offsets``; inverse of ``unpack_strings``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the offsets that delimit consecutive items of the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def cut(data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray) -> pa.ListArray:
    """Split each string into a list of substrings before every byte flagged in ``split_mask``."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    list_offsets = np.searchsorted(boundaries, offsets).astype(np.int32)
    return pa.ListArray.from_arrays(list_offsets, pack_strings(data, boundaries))


def gather_and_concat(
    table: pa.Array, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.BinaryArray:
    """Gather ``table`` strings at ``indices`` and concatenate each run delimited by ``offsets``."""
    data, byte_offsets = unpack_strings(table.take(indices))
    return pack_strings(data, byte_offsets[offsets])


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield evenly sized, non-empty slices of at most ``block_bytes`` of ``text`` plus one row."""
    for batch in batches:
        _, offsets = unpack_strings(batch["text"])
        split_targets = np.linspace(0, offsets[-1], offsets[-1] // block_bytes + 2)[
            1:-1
        ]
        boundaries = np.unique(
            [0, *np.searchsorted(offsets, split_targets), len(batch)]
        )
        for start, end in itertools.pairwise(boundaries):
            yield batch[start:end]
            # Arrow would otherwise retain each block's peak memory, even in idle workers.
            pa.default_memory_pool().release_unused()
