"""Partition a database table into ranges with roughly equal row counts for parallel JDBC reads.

Spark's built-in partitioned read uses equal strides between two bounds, so a single outlier id can put nearly all
rows in one task. Here the database computes the boundaries from the actual data distribution and returns only those.

The table does not need a primary key, an index or a numeric column. A skewed value, including null, is split
further on the next column. Predicates are evaluated only by the database, under its own collation, and every
possible row matches exactly one of them. Inaccurate or stale boundaries can therefore cause skew, but never missing
or duplicate rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

# Smaller ranges do not justify the overhead of a separate connection.
MIN_ROWS_PER_RANGE = 1_000

_NUMBER_PATTERN = re.compile(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_MAX_BOUND_LENGTH = 255

Conditions = tuple[str, ...]


@dataclass(frozen=True)
class SortKey:
    """An SQL expression that the database can order by."""

    sql: str
    is_text: bool = False

    def literal(self, value: str) -> str | None:
        """Format ``value`` as an SQL literal, or return None if it is not portable, such as NaN or a backslash."""
        if not self.is_text:
            return value if _NUMBER_PATTERN.fullmatch(value) else None
        is_portable = (
            value.isprintable()
            and "\\" not in value
            and len(value) <= _MAX_BOUND_LENGTH
        )
        return "'" + value.replace("'", "''") + "'" if is_portable else None


@dataclass(frozen=True)
class RangeFinder:
    """Computes row counts and partition ranges for the table ``source``.

    ``fetch`` runs a query and returns its small result set as strings. Set ``ordered_windows`` to False for databases
    that do not support ORDER BY in a window and can only number rows in input order.
    """

    fetch: Callable[[str], list[tuple[str, ...]]]
    source: str
    ordered_windows: bool = True

    def ranges(
        self, keys: Sequence[SortKey], n_ranges: int, scope: Conditions = ()
    ) -> list[str]:
        """Return predicates that split ``scope`` into about ``n_ranges`` ranges, using later ``keys`` only for skew."""
        n_rows = self.count(scope)
        rows_per_range = max(MIN_ROWS_PER_RANGE, math.ceil(n_rows / n_ranges))
        return list(
            map(_combine_conditions, self._divided(scope, n_rows, keys, rows_per_range))
        )

    def count(self, scope: Conditions = ()) -> int:
        """Count the rows that match all predicates in ``scope``."""
        [(n_rows,)] = self.fetch(
            f"SELECT COUNT(*) FROM {self.source} WHERE {_combine_conditions(scope)}"
        )
        return int(n_rows)

    def _divided(
        self, scope: Conditions, n_rows: int, keys: Sequence[SortKey], size: int
    ) -> Iterator[Conditions]:
        """Recursively split the ``n_rows`` rows matching ``scope`` into ranges of about ``size`` rows."""
        if n_rows <= size or not keys:
            yield scope
            return
        key, *remaining_keys = keys
        lower_predicate = f"{key.sql} IS NOT NULL"
        n_non_null = self.count((*scope, lower_predicate))
        for bound, n_equal in self._bounds(
            (*scope, lower_predicate), key, range(size + 1, n_non_null + 1, size)
        ):
            yield *scope, lower_predicate, f"{key.sql} < {bound}"
            if 2 * n_equal > size:
                yield from self._divided(
                    (*scope, f"{key.sql} = {bound}"), n_equal, remaining_keys, size
                )
                lower_predicate = f"{key.sql} > {bound}"
            else:
                lower_predicate = f"{key.sql} >= {bound}"
        yield *scope, lower_predicate
        yield from self._divided(
            (*scope, f"{key.sql} IS NULL"), n_rows - n_non_null, remaining_keys, size
        )

    def _bounds(
        self, scope: Conditions, key: SortKey, ranks: Sequence[int]
    ) -> list[tuple[str, int]]:
        """Return the distinct values of ``key`` at ``ranks`` in sort order, as (SQL literal, row count) pairs."""
        if not ranks:
            return []
        values_sql = f"SELECT {key.sql} AS v FROM {self.source} WHERE {_combine_conditions(scope)}"
        window_order, subquery_order = (
            ("ORDER BY v", "") if self.ordered_windows else ("", "ORDER BY 1")
        )
        ranked_sql = f"SELECT ROW_NUMBER() OVER ({window_order}) AS n, v FROM ({values_sql} {subquery_order}) ordered"
        boundary_rows = self.fetch(
            f"SELECT v FROM ({ranked_sql}) numbered WHERE n IN ({', '.join(map(str, ranks))})"
        )
        if not (
            in_list := ", ".join(
                filter(None, (key.literal(value) for (value,) in boundary_rows))
            )
        ):
            return []
        value_counts = self.fetch(
            f"SELECT v, COUNT(*) FROM ({values_sql}) scoped WHERE v IN ({in_list}) GROUP BY v ORDER BY v"
        )
        return [
            (bound, int(n_rows))
            for value, n_rows in value_counts
            if (bound := key.literal(value))
        ]


def _combine_conditions(conditions: Conditions) -> str:
    return " AND ".join(conditions) or "1 = 1"
