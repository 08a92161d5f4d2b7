"""Locate the constituent table among the tables on an index page.

A list's table is configured by index, so inserting a table above it makes the load read the wrong one. This module
identifies the table by its headers instead. Candidates must have a symbol column and are ranked by the number of
company columns mapped from their first row. Ties go to the table nearest the configured index, then the lowest
index. Ticker-only tables are common on these pages, so one qualifies only if it is at the configured index.

The Python worker returns only header rows, and ranking happens within each page's row, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    exists,
    inline,
    struct,
    transform,
    when,
)

from fundflow.extract.html_tables import with_table_titles
from fundflow.extract.mapping import CompanyMapping
from fundflow.schemas import COMPANIES


def locate_tables(pages: DataFrame, mapping: CompanyMapping) -> DataFrame:
    """Replace ``html`` with the best-matching table's index (``found_idx``) and mapped column count (``n_columns``).

    ``state`` is ``in_place`` if the index equals ``table_idx``, ``moved`` if not, and ``absent`` if nothing matches.
    """
    best_match = inline(array(_best_matching_table(mapping)))
    located = with_table_titles(pages).select("*", best_match).fillna({"n_columns": 0})
    state = (
        when(col("distance") == 0, "in_place")
        .when(col("distance") > 0, "moved")
        .otherwise("absent")
    )
    return located.select(
        *pages.drop("html").columns, "found_idx", "n_columns", state.alias("state")
    )


def resolve_table_index(pages: DataFrame, mapping: CompanyMapping) -> DataFrame:
    """Set each page's ``table_idx`` to the best-matching table, leaving it unchanged if none matches."""
    resolved_idx = coalesce(_best_matching_table(mapping)["found_idx"], "table_idx")
    return (
        with_table_titles(pages, keep_html=True)
        .withColumn("table_idx", resolved_idx)
        .drop("titles")
    )


def _best_matching_table(mapping: CompanyMapping) -> Column:
    """Return a struct of ``found_idx``, ``n_columns`` and ``distance`` from ``table_idx``, or null if none matches."""

    def score_table(titles: Column, index: Column) -> Column:
        def has_column(column: str) -> Column:
            return exists(
                titles,
                lambda title: title.isin(mapping.titles(column)).eqNullSafe(True),
            )

        n_columns = sum(has_column(column).cast("int") for column in COMPANIES.columns)
        distance = F.abs(index - col("table_idx"))
        sort_keys = (
            (-n_columns).alias("misfit"),
            distance.alias("distance"),
            index.alias("found_idx"),
        )
        is_candidate = has_column("symbol") & ((n_columns > 1) | (distance == 0))
        return when(is_candidate, struct(*sort_keys, n_columns.alias("n_columns")))

    return array_min(transform("titles", score_table))
