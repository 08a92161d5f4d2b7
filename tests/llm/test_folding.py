"""Test in-place case folding of UTF-8 bytes against a per-character reference implementation."""

from __future__ import annotations

import sys
import unicodedata

import pytest

from fundflow.llm.folding import fold_text


def plainly_folded(character: str) -> bytes:
    original = character.encode()
    if not character.isascii() and unicodedata.category(character)[0] in "PZ":
        return b" " * len(original)
    folded = character.casefold().encode()
    return folded if len(folded) == len(original) else original


def test_folding_matches_reference_for_all_unicode_characters():
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert fold_text("".join(characters).encode()) == b"".join(
        map(plainly_folded, characters)
    )


@pytest.mark.parametrize(
    "text", ["año très größer", "λόγος", "вопрос", "tiếng việt", ""]
)
def test_uppercase_and_lowercase_fold_identically(text):
    assert fold_text(text.upper().encode()) == fold_text(text.encode())


@pytest.mark.parametrize("data", [b"\xc3", b"\xc3\n\x89", b"\xe2\x80", b"\xff\xfe\x89"])
def test_preserves_invalid_utf8_bytes(data):
    # These malformed byte sequences are synthetic.
    assert fold_text(data) == data
