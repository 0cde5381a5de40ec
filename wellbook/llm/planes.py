"""Compress integer blocks by transposing them into byte planes or bit planes.

A plane holds the same byte, or the same bit, of every value in the block. The high planes of token
ids are nearly constant and the low planes nearly random, so zstandard compresses them better
separately than interleaved. All-zero planes above the largest value are not stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

import numpy as np
import zstandard

from wellbook.llm.buffers import TOKEN_ID

PlaneUnit = Literal["byte", "bit"]


def compress_planes(
    values: np.ndarray, unit: PlaneUnit = "byte", level: int = 1
) -> list[bytes]:
    """Compress uint32 ``values`` into one zstandard frame per plane, least significant first."""
    n_bits = int(values.max(initial=0)).bit_length()
    if unit == "byte":
        planes = ((values >> shift).astype(np.uint8) for shift in range(0, n_bits, 8))
    else:
        planes = (
            np.packbits((values >> shift).astype(np.uint8) & 1)
            for shift in range(n_bits)
        )
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    return [compressor.compress(plane) for plane in planes]


def decompress_planes(
    frames: Sequence[bytes], count: int, unit: PlaneUnit = "byte"
) -> np.ndarray:
    """Decompress ``count`` values from ``compress_planes`` output. Raises on a corrupt frame."""
    values = np.zeros(count, TOKEN_ID)
    decompressor = zstandard.ZstdDecompressor()
    for plane_index, frame in enumerate(frames):
        plane = np.frombuffer(decompressor.decompress(frame), np.uint8)
        if unit == "byte":
            values.view(np.uint8)[plane_index :: TOKEN_ID.itemsize] = plane
        else:
            values |= np.unpackbits(plane, count=count).astype(TOKEN_ID) << plane_index
    return values
