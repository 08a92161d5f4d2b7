"""Strict parsers for human-readable numbers. They return null on malformed input or overflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    lit,
    regexp_extract,
    replace,
    rpad,
    when,
)
from pyspark.sql.types import DataType, NumericType

_DOLLAR_AMOUNT_PATTERN = r"\A\$([0-9]+)(?:\.([0-9]+))? *([KMBT]?)\z"
# Thousand, million, billion, trillion.
_UNITS = ["K", "M", "B", "T"]


def _strip_commas(text: Column) -> Column:
    return replace(text, lit(","))


def share_count(text: Column) -> Column:
    """Parse an integer with an optional sign, thousands separators and surrounding spaces, e.g. `` -1,250 ``."""
    cleaned = _strip_commas(text)
    return when(cleaned.rlike(r"\A *[+-]?[0-9]+ *\z"), cleaned.try_cast("bigint"))


def plain_count(text: Column) -> Column:
    """Parse an unsigned integer with optional thousands separators, e.g. ``1,250``."""
    cleaned = _strip_commas(text)
    return when(cleaned.rlike(r"\A[0-9]+\z"), cleaned.try_cast("bigint"))


def whole_dollars(text: Column) -> Column:
    """Parse an amount such as ``$1.15 B``, rounding down to whole dollars.

    The decimal point is shifted in the string because floating-point multiplication would give 1149999999.
    """
    integer, fraction, unit = (
        regexp_extract(_strip_commas(text), _DOLLAR_AMOUNT_PATTERN, group)
        for group in (1, 2, 3)
    )
    exponent = (3 * array_position(lit(_UNITS), unit)).cast("int")
    return concat(integer, rpad(fraction, exponent, "0")).try_cast("bigint")


def parse_integer(value: Column, source_type: DataType, target_type: str) -> Column:
    """Cast a number or a string such as `` 2024`` or ``12.0`` to an integer type. Fractional values become null."""
    if isinstance(source_type, NumericType):
        return when(value % 1 == 0, value.try_cast(target_type))
    return regexp_extract(
        value.cast("string"), r"\A *([+-]?[0-9]+)(?:\.0*)? *\z", 1
    ).try_cast(target_type)
