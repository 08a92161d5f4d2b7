"""Extract companies from the saved pages of several index constituent lists.

The lists overlap and differ in column order, headers and sector names. ``table_sources`` configures which table
to read for each list and which list takes precedence on conflict. A
:class:`~fundflow.extract.mapping.CompanyMapping` normalizes their headers and sector names.

A parsed page stores its table as a grid of unexpanded cells (see :mod:`fundflow.functions.grids`). Companies are
read directly from the grid, so cost scales with page size regardless of declared spans. Only
:func:`extract_table_rows` expands the spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from fundflow.extract import locations
from fundflow.extract.fetches import select_best_fetch, is_success, with_fetch_status
from fundflow.extract.html_tables import repartition_for_parsing, with_table_grid
from fundflow.extract.mapping import BUILT_IN_MAPPING, CompanyMapping
from fundflow.functions import grids
from fundflow.operators.joins import lookup
from fundflow.operators.ranking import first_per_key
from fundflow.schemas import COMPANIES

PAGE_KEY = ("list_name", "page")
PRECEDENCE_COLUMNS = ("source_rank", "page", "row_pos")


class MissingColumnsError(ValueError):
    """Raised when a company column is missing from every list, most likely because its header was renamed."""


def latest_pages(
    index_pages: DataFrame,
    table_sources: DataFrame,
    mapping: CompanyMapping = BUILT_IN_MAPPING,
) -> DataFrame:
    """Parse the best fetch of each page of the configured lists."""
    return _parse_tables(
        select_best_fetch(with_fetch_status(index_pages), PAGE_KEY),
        table_sources,
        mapping,
    )


def all_versions(
    index_pages: DataFrame,
    table_sources: DataFrame,
    mapping: CompanyMapping = BUILT_IN_MAPPING,
) -> DataFrame:
    """Parse every successful fetch of the configured lists. Duplicate fetches are kept."""
    return _parse_tables(
        with_fetch_status(index_pages.filter(is_success())), table_sources, mapping
    )


def get_table_locations(
    index_pages: DataFrame,
    table_sources: DataFrame,
    mapping: CompanyMapping = BUILT_IN_MAPPING,
) -> DataFrame:
    """Locate the constituent table in the best fetch of each configured list page, skipping those with no body."""
    valid_fetches = select_best_fetch(with_fetch_status(index_pages), PAGE_KEY).filter(
        col("fault").isNull()
    )
    return locations.locate_tables(
        _join_table_sources(valid_fetches, table_sources).select(
            *PAGE_KEY, "table_idx", "html"
        ),
        mapping,
    )


def _join_table_sources(fetches: DataFrame, table_sources: DataFrame) -> DataFrame:
    return lookup(
        repartition_for_parsing(fetches), table_sources, ["list_name"], "inner"
    )


def _parse_tables(
    fetches: DataFrame, table_sources: DataFrame, mapping: CompanyMapping
) -> DataFrame:
    """Parse each page's configured table into a ``grid`` and add the ``positions`` of its company columns."""
    configured_fetches = _join_table_sources(fetches, table_sources).drop(
        "url", "status", "succeeded"
    )
    if mapping.follow_moved_tables:
        configured_fetches = locations.resolve_table_index(configured_fetches, mapping)
    pages = with_table_grid(configured_fetches)
    grid = col("grid")
    positions = struct(
        *(
            grids.find_header_index(grid, mapping.titles(name)).alias(name)
            for name in COMPANIES.columns
        )
    )
    fault = coalesce("fault", when(grid.isNull(), "table_missing"))
    return pages.withColumns({"positions": positions, "fault": fault}).drop("table_idx")


def column_values(column: str) -> Column:
    """Return a company column's value for each body row of a parsed page, or nulls if the column is missing."""
    return grids.drop_header_row(grids.column_at(col("grid"), col("positions")[column]))


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """Explode parsed ``pages`` into body rows, expanding spans and padding with nulls to the header length."""
    grid = col("grid")
    body = posexplode(grids.drop_header_row(grids.cells_by_row(grid))).alias(
        "row_pos", "cells"
    )
    rows = pages.select(*PAGE_KEY, get(grid, 0).alias("header"), body)
    rows = rows.withColumns(
        {name: grids.expand_colspans(col(name)) for name in ("header", "cells")}
    )
    padding = array_repeat(lit(None).cast("string"), size("header") - size("cells"))
    return rows.select(
        *PAGE_KEY, "row_pos", "header", concat("cells", padding).alias("cells")
    )


def summarize_header_usage(pages: DataFrame) -> DataFrame:
    """Count pages with data rows per list, header ``title`` and mapped company column (null if unmapped)."""
    headers = pages.filter(size("grid") > 1).select(
        *PAGE_KEY, "positions", inline(get("grid", 0))
    )
    # Only the first column under a spanning header can be read, so the second represents all remaining ones.
    span_positions = sequence("left", least(col("left") + 1, col("right") - 1))
    target_column = coalesce(
        *(
            when(col("positions")[name] == col("position"), name)
            for name in COMPANIES.columns
        )
    )
    header_positions = headers.withColumn("position", explode(span_positions))
    grouped = header_positions.groupBy(
        "list_name", col("value").alias("title"), target_column.alias("column_name")
    )
    return grouped.agg(count_distinct("page").alias("n_pages"))


def extract_company_rows(pages: DataFrame) -> DataFrame:
    """Extract the body rows of all lists using the warehouse column names. Missing columns are null."""
    body = arrays_zip(*(column_values(name).alias(name) for name in COMPANIES.columns))
    rows = pages.select(
        "source_rank", *PAGE_KEY, posexplode(body).alias("row_pos", "company")
    )
    return rows.select("source_rank", *PAGE_KEY, "row_pos", "company.*")


def deduplicate_by_precedence(pages: DataFrame) -> DataFrame:
    """Keep the highest-precedence row for each symbol. Its nulls are not filled from other rows."""
    return first_per_key(
        extract_company_rows(pages).dropna(subset="symbol"),
        ["symbol"],
        PRECEDENCE_COLUMNS,
    )


def normalize_industries(
    df: DataFrame, mapping: CompanyMapping = BUILT_IN_MAPPING
) -> DataFrame:
    """Map ``industry`` values to their canonical names by exact match. Replacements are not chained."""
    return df.replace(dict(mapping.synonyms), subset=["industry"])


def companies(
    pages: DataFrame, mapping: CompanyMapping = BUILT_IN_MAPPING
) -> DataFrame:
    """Build one ``companies`` row per symbol from the parsed ``pages``."""
    return normalize_industries(deduplicate_by_precedence(pages), mapping).select(
        *COMPANIES.columns
    )


def rejects(pages: DataFrame) -> DataFrame:
    """Return the parsed ``pages`` from which no company can be extracted, with the rejection reason."""
    no_symbol_reason = when(col("positions.symbol").isNull(), "no_symbol_column")
    reason = coalesce("fault", no_symbol_reason.when(size("grid") <= 1, "no_data_rows"))
    return pages.select(*PAGE_KEY, "fetch_id", reason.alias("reason")).dropna(
        subset="reason"
    )


def require_columns(pages: DataFrame) -> None:
    """Raise if tables were found but a company column is in none of them, to avoid loading it as all nulls."""
    count_exprs = [
        count(col("positions")[name]).alias(name) for name in COMPANIES.columns
    ]
    counts = pages.agg(
        count_if(col("fault").isNull()).alias("n_tables"), *count_exprs
    ).first()
    missing = ", ".join(name for name in COMPANIES.columns if not counts[name])
    if counts["n_tables"] and missing:
        raise MissingColumnsError(
            f"none of {counts['n_tables']} tables has a header that is mapped to {missing}"
        )
