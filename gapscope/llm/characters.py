"""Conversion of text to code point arrays, and Unicode character classification."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gapscope.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes

OTHER, LETTER, NUMBER, WHITE = range(4)

# The code points with Unicode's White_Space property.
_WHITESPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


def build_char_class_table() -> np.ndarray:
    """Build a code point to character class lookup table from Arrow's Unicode categories."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary_array(
        data, np.append(utf8_char_offsets(data), len(data))
    ).view(pa.string())
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    table[code_points[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)]] = (
        LETTER
    )
    table[
        code_points[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)]
    ] = NUMBER
    table[_WHITESPACE] = WHITE
    return table


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat code points and offsets of a string array, which must have no nulls."""
    data, _ = flatten_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def utf8_char_offsets(data: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each character in UTF-8 data."""
    return np.flatnonzero((data & 0xC0) != 0x80)
