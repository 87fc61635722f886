"""Tokenize texts into hashed words for the word n-gram models."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from filingforge.llm.arrays import (
    SLICE_BYTES,
    flatten_bytes,
    iter_packed_ranges,
    hash_spans,
)

_BLANK, _LETTER, _SYMBOL, _LINE_BREAK, _UNSPACED = range(5)

# Unicode character name prefixes of scripts that are written without spaces between words.
_UNSPACED_SCRIPTS = (
    "CJK",
    "HALFWIDTH KATAKANA",
    "HIRAGANA",
    "KATAKANA",
    "KHMER",
    "LAO",
    "MYANMAR",
    "THAI",
    "TIBETAN",
)


def _classify_code_point(code_point: int) -> int:
    character = chr(min(code_point, 0x10FFFF))
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _BLANK
    if unicodedata.category(character)[0] not in "LMN":
        return _SYMBOL
    return (
        _UNSPACED
        if unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
        else _LETTER
    )


_BYTE_CLASSES = np.array(
    [_classify_code_point(byte) if byte < 0x80 else _SYMBOL for byte in range(256)],
    np.uint8,
)


class TokenizedTexts(NamedTuple):
    """Flattened tokens for a batch of texts. The tokens of text ``i`` span ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    first_bytes: np.ndarray
    last_bytes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts in any script into runs of alphanumerics, runs of other symbols and runs of line breaks.

    In scripts without spaces, such as Japanese, each character is a separate token.
    """
    data, offsets = flatten_bytes(texts)
    classes, lead_indices = _classify_bytes(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = is_boundary[
        lead_indices[classes[lead_indices] == _UNSPACED]
    ] = True
    starts = np.flatnonzero(is_boundary[:-1] & (classes != _BLANK))
    stops = np.flatnonzero(is_boundary[1:] & (classes != _BLANK)) + 1
    hashes = np.empty(len(starts), np.uint64)
    for first, last in iter_packed_ranges(np.diff(stops, prepend=0), SLICE_BYTES):
        base, batch = starts[first], slice(first, last)
        hashes[batch] = hash_spans(
            data[base : stops[last - 1]], starts[batch] - base, stops[batch] - base
        )
    return TokenizedTexts(
        hashes,
        data[starts],
        data[stops - 1],
        stops - starts,
        np.searchsorted(starts, offsets),
    )


def _classify_bytes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the character class of each UTF-8 byte and the lead byte indices of multi-byte characters."""
    classes = _BYTE_CLASSES[data]
    lead_indices = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_indices] >= 0xE0) + (data[lead_indices] >= 0xF0)
    code_points = data[lead_indices] & (0x7F >> widths)
    for i in range(1, 4):
        code_points = np.where(
            i < widths,
            code_points << 6 | data.take(lead_indices + i, mode="clip") & 0x3F,
            code_points,
        )
    unique_points, inverse = np.unique(code_points, return_inverse=True)
    char_classes = np.array(
        [_classify_code_point(point) for point in unique_points.tolist()], np.uint8
    )[inverse]
    for i in range(4):
        classes.put(lead_indices[i < widths] + i, char_classes[i < widths], mode="clip")
    return classes, lead_indices
