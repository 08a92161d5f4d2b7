"""Expressions for normalizing fund labels and codes so that name variants match."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    concat,
    lit,
    lower,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    when,
)

# Common label suffixes that do not distinguish managers, as they appear after punctuation is stripped.
LEGAL_FORMS = ("co", "corp", "inc", "l p", "limited", "llc", "llp", "lp", "ltd", "plc")
BUSINESS_WORDS = (
    "advisers",
    "advisors",
    "asset",
    "capital",
    "family",
    "fund",
    "funds",
    "group",
    "holdings",
    "ii",
    "iii",
    "investment",
    "investments",
    "investors",
    "management",
    "office",
    "partners",
    "trust",
    "value",
)
# Placeholder values that fund directories use for missing codes and missing names, respectively.
CODE_PLACEHOLDERS = ("", "n a", "none", "null", "tba", "tbd", "unassigned", "unknown")
PLACEHOLDERS = (
    *CODE_PLACEHOLDERS,
    *(
        "anonymous",
        "closed",
        "confidential",
        "defunct",
        "deleted",
        "dissolved",
        "inactive",
        "liquidated",
        "merged",
    ),
    *(
        "na",
        "no name",
        "not available",
        "not disclosed",
        "pending",
        "removed",
        "undisclosed",
        "unnamed",
        "withheld",
    ),
)

# Translation table from accented Latin letters to their base letters.
_ACCENTED = "".join(
    c for c in map(chr, range(0xC0, 0x250)) if unicodedata.normalize("NFD", c) != c
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)

_PARENTHETICAL_PATTERN = r"\([^)]*\)?"
_PART_SEPARATOR = r"\s[-–—]\s|,"


def _words(text: Column, suffixes: tuple[str, ...]) -> Column:
    """Lowercase ``text`` and strip accents, punctuation and ``suffixes``. Empty or placeholder results are null."""
    unaccented = regexp_replace(
        translate(lower(text), _ACCENTED, _UNACCENTED), r"\p{M}", ""
    )
    space_delimited = regexp_replace(
        concat(lit(" "), unaccented), r"[^\p{L}\p{N}]+", " "
    )
    normalized = trim(
        regexp_replace(space_delimited, f"(?: (?:{'|'.join(suffixes)}))+ ?$", "")
    )
    return when(~normalized.isin(*PLACEHOLDERS), normalized)


def plain_label(label: Column) -> Column:
    """Lowercase a label and strip accents, punctuation, parentheticals and legal suffixes."""
    return _words(regexp_replace(label, _PARENTHETICAL_PATTERN, " "), LEGAL_FORMS)


def label_names(label: Column) -> Column:
    """Extract the distinctive names from a label such as ``Manager - Firm Capital``, manager first."""
    parts = split(regexp_replace(label, _PARENTHETICAL_PATTERN, " "), _PART_SEPARATOR)
    return array_compact(
        transform(parts, lambda part: _words(part, LEGAL_FORMS + BUSINESS_WORDS))
    )


def is_placeholder_code(code: Column) -> Column:
    """Return whether ``code`` is a missing-value placeholder, ignoring case and punctuation."""
    return trim(regexp_replace(lower(code), r"[\s\p{Punct}]+", " ")).isin(
        *CODE_PLACEHOLDERS
    )


def code_stem(code: Column) -> Column:
    """Lowercase a code and strip any leading path and any suffix, such as ``-offshore`` or the ``b`` in ``AB1b``."""
    return regexp_replace(lower(code), r"^/.*/|(?<=[0-9])[a-z]$|-[a-z]+$", "")
