r"""Pre-tokenization for byte-level BPE: split texts into the spans within which merges apply.

``split`` returns the matches of ``PATTERN``. It finds their boundaries with vectorized operations
on character classes, which is several times faster than a regex that creates a Python object per
match.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import tiktoken

from wellbook.llm.buffers import cut, unpack_strings

# GPT-2's pre-tokenization pattern and the contraction suffixes it matches after an apostrophe.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_SURROGATES = 0xD800, 0xE000
_CHAR_BATCH_SIZE = 1 << 14


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses tiktoken's own regex engine, because libraries support different Unicode versions.
    """
    code_points = np.delete(
        np.arange(sys.maxunicode + 1, dtype="<u4"), slice(*_SURROGATES)
    )
    alphabet = code_points.tobytes().decode("utf-32-le")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        for start in range(0, len(alphabet), _CHAR_BATCH_SIZE):
            matches = matcher.encode_ordinary(
                alphabet[start : start + _CHAR_BATCH_SIZE]
            )
            classes[list(map(ord, matcher.decode(matches)))] = char_class
    return classes


def split(texts: pa.BinaryArray, classes: np.ndarray) -> pa.ListArray:
    """Split each valid UTF-8 text into pre-tokens, using the ``character_classes`` lookup table."""
    data, offsets = unpack_strings(texts)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    byte_classes = _byte_classes(data, classes)
    starts = is_text_start.copy()
    starts[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split the last whitespace character before a word from its run. A plain space becomes the
    # word's prefix; any other whitespace character becomes its own pre-token.
    is_last_space = (byte_classes[:-1] == _SPACE) & starts[1:-1] & ~is_text_start[1:-1]
    is_prefix_space = is_last_space & (data[:-1] == ord(" "))
    starts[1:-1] &= ~is_prefix_space
    starts[:-2] |= is_prefix_space
    standalone_spaces = np.flatnonzero(is_last_space & ~is_prefix_space)
    while (is_continuation_byte := data[standalone_spaces] & 0xC0 == 0x80).any():
        standalone_spaces -= is_continuation_byte
    starts[standalone_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & starts[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, byte in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + distance]]
            matches = matches[data[matches + distance] == byte]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
    return cut(data, offsets, starts[:-1])


def _byte_classes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Map each byte to the class of the UTF-8 character it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(classes[:256].tobytes()), np.uint8
    )
    lead_positions = np.flatnonzero(data >= 0xC0)
    lengths = 2 + np.searchsorted([0xE0, 0xF0], data[lead_positions], "right")
    for length in (2, 3, 4):
        char_starts = lead_positions[lengths == length]
        code_points = data[char_starts].astype(np.int32) & (0x7F >> length)
        for offset in range(1, length):
            code_points = code_points << 6 | data[char_starts + offset] & 0x3F
        byte_classes[char_starts[:, None] + np.arange(length)] = classes[code_points][
            :, None
        ]
    return byte_classes
