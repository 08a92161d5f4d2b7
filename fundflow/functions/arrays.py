"""Helpers for writing array expressions that avoid quadratic runtime."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    greatest,
    length,
    lit,
    sequence,
    size,
    transform,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once (a let binding).

    Spark re-evaluates an expression inside a ``transform`` or ``filter`` lambda for every element, and may even
    inline it there from an earlier projection. On long arrays this causes quadratic runtime.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def running_max(numbers: Column) -> Column:
    """Return the cumulative maximum of an array, using a prefix scan that doubles its offset on each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda x, i: greatest(x, get(acc, i - offset)))

    def prefix_scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(values))) - 1), values, scan_step
        )

    return bind(numbers, prefix_scan)
