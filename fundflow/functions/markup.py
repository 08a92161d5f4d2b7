"""Expressions for extracting substrings from markup using literal delimiters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
)


def _escape_regex(literal: Column | str) -> Column:
    """Return a regex that matches ``literal`` exactly, escaping any special characters."""
    return concat(
        lit(r"\Q"), replace(lit(literal), lit(r"\E"), lit(r"\E\\E\Q")), lit(r"\E")
    )


def between(text: Column, opening: Column | str, closing: Column | str) -> Column:
    """Extract every substring of ``text`` between ``opening`` and the next ``closing``, in order.

    Matches may be empty or multiline, and never overlap. An unclosed ``opening`` is ignored.
    """
    pattern = concat(
        lit("(?s)"), _escape_regex(opening), lit("(.*?)"), _escape_regex(closing)
    )
    return regexp_extract_all(text, pattern, 1)


def split_after_marker(text: Column, marker: str) -> Column:
    """Split ``text`` on ``marker``, dropping everything before the first occurrence."""
    return F.filter(split(text, _escape_regex(marker)), lambda _, i: i > 0)


def every_second(items: Column) -> Column:
    """Return every other element, starting with the second."""
    return F.filter(items, lambda _, i: i % 2 == 1)


def link_code(href: Column) -> Column:
    """Return the value of a URL's last query parameter, or the whole URL if it has none."""
    return substring_index(href, "=", -1)
