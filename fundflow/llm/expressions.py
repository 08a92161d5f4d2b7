"""Column expressions shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sequence,
    translate,
    when,
)


def text_or_empty(name: str) -> Column:
    """Cast the column ``name`` to string, replacing nulls with empty strings."""
    return coalesce(col(name).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern`` in ``text``, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)
