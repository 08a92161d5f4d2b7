"""Offset-preserving case and punctuation normalization of UTF-8 text, and word boundary detection."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np

from fundflow.llm.arrays import sliding_64bit_view, expand_lengths

# There are no cased, punctuation or space characters above this code point.
_LAST_CODE_POINT = 0x1FFFF
# Inclusive code point ranges of the Unicode blocks for scripts written without spaces between words.
_UNSPACED_SCRIPT_RANGES = {
    "Thai, Lao, Tibetan and Myanmar": (0x0E00, 0x109F),
    "Khmer": (0x1780, 0x17FF),
    "Hiragana, Katakana and Bopomofo": (0x3040, 0x312F),
    "Han": (0x3400, 0x9FFF),
    "Han compatibility forms": (0xF900, 0xFAFF),
    "Half-width Katakana": (0xFF66, 0xFF9F),
    "Rare Han": (0x20000, 0x3FFFF),
}


def _iter_replacements() -> Iterator[tuple[int, list[int]]]:
    """Yield the non-ASCII replacements in order, as (original bytes as an integer, new bytes padded to four)."""
    for char in map(chr, range(0x80, _LAST_CODE_POINT + 1)):
        is_separator = unicodedata.category(char)[0] in "PZ"
        if is_separator or char.casefold() != char:
            old = char.encode()
            new = b" " * len(old) if is_separator else char.casefold().encode()
            if len(new) == len(old):
                yield int.from_bytes(old, "big"), list(new.ljust(4))


_OLD, _NEW = (np.array(column, np.uint64) for column in zip(*_iter_replacements()))
_UNSPACED_BOUNDS = np.array(
    [
        int.from_bytes(chr(bound).encode(), "big")
        for first, last in _UNSPACED_SCRIPT_RANGES.values()
        for bound in (first, last + 1)
    ],
    np.uint64,
)


def fold_text(data: bytes) -> bytes:
    """Case-fold ``data`` and replace non-ASCII punctuation and spaces with ASCII spaces.

    Every character keeps its byte offset and length, so the few letters whose folded form has a different length,
    such as U+0130, are left unchanged. Invalid UTF-8 bytes are also left unchanged.
    """
    byte_values = np.frombuffer(data.lower(), np.uint8).copy()
    starts, lengths, chars = _find_multibyte_chars(data)
    table_indices = np.searchsorted(_OLD, chars, "right") - 1
    char_indices, byte_offsets = expand_lengths(
        lengths * (_OLD[table_indices] == chars)
    )
    byte_values[starts[char_indices] + byte_offsets] = _NEW[
        table_indices[char_indices], byte_offsets
    ]
    return byte_values.tobytes()


def find_unspaced_boundaries(data: bytes) -> np.ndarray:
    """Return the start and end byte offsets of characters from scripts written without spaces."""
    starts, lengths, chars = _find_multibyte_chars(data)
    is_unspaced = np.searchsorted(_UNSPACED_BOUNDS, chars, "right") % 2 == 1
    return np.concatenate([starts[is_unspaced], (starts + lengths)[is_unspaced]])


def _find_multibyte_chars(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each multibyte character's start offset, byte length, and bytes packed into an integer."""
    byte_values = np.frombuffer(data, np.uint8)
    starts = np.flatnonzero(byte_values >= 0xC0)
    lengths = 2 + (byte_values[starts] >= 0xE0) + (byte_values[starts] >= 0xF0)
    return (
        starts,
        lengths,
        sliding_64bit_view(data + bytes(8), ">u8")[starts]
        >> (64 - 8 * lengths).astype(np.uint64),
    )
