"""Parse activity pages into sections.

A page has one section per quarter. Each trade in a section has a link containing its symbol and two cells whose
CSS class is the side: an action label and a share count. Symbols and counts are paired by position, so a length
mismatch invalidates the section and the rest of its page.

These pages make up most of a crawl's data volume. They are machine-generated, so Spark's string functions can
parse them in the scan stage without shuffling page bodies or serializing them to Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    substring,
    transform,
    when,
)

from fundflow.extract.fetches import with_fetch_status
from fundflow.functions.markup import between, every_second, split_after_marker
from fundflow.functions.numbers import share_count

# Markers and 1-based offsets for the trade site's page layout.
SECTION_START = 'colspan="5"><b>'
QUARTER_OFFSET, YEAR_OFFSET = 2, 16
SYMBOL_START = "/m/hist/hist.php?f={}&s="
SYMBOL_END = '" title="Holding/activity history'
CELL_START, CELL_END = '<td class="{}">', "</td>"


def parse_pages(activity_pages: DataFrame, with_cells: bool = False) -> DataFrame:
    """Replace each fetch's ``html`` with its validated sections. Supports batch and streaming DataFrames.

    ``sections`` contains the sections before the first invalid one, ``n_sections`` is the total count, and
    ``fault`` is the error code of the fetch or its first invalid section. ``with_cells`` also keeps the text
    of each section's cells.
    """
    output_columns = {
        "sections": F.slice("sections", 1, "n_good"),
        "n_sections": size("sections"),
        "fault": coalesce("fault", get("faults", "n_good")),
    }
    return (
        read_sections(activity_pages, with_cells)
        .withColumns(output_columns)
        .drop("faults", "n_good")
    )


def read_sections(activity_pages: DataFrame, with_cells: bool) -> DataFrame:
    """Parse each fetch into ``sections``, their ``faults`` and ``n_good``, the count before the first fault."""
    section_texts = split_after_marker(coalesce("html", lit("")), SECTION_START)
    fault_flags = transform("faults", isnotnull)
    return (
        with_fetch_status(activity_pages)
        .withColumn(
            "sections",
            transform(section_texts, lambda text: _parse_section(text, with_cells)),
        )
        .withColumn("faults", transform("sections", _section_fault))
        .withColumn("n_good", array_position(array_append(fault_flags, True), True) - 1)
        .drop("url", "status", "html")
    )


def _format_marker(template: str, column: str) -> Column:
    prefix, suffix = template.split("{}")
    return concat(lit(prefix), col(column), lit(suffix))


def _parse_section(text: Column, with_cells: bool) -> Column:
    """Parse a section into its period and parallel arrays of trade values. Unparseable values are null."""
    quarter = substring(text, QUARTER_OFFSET, 1)
    year = substring(text, YEAR_OFFSET, 4)
    cells = between(text, _format_marker(CELL_START, "side"), CELL_END)
    return struct(
        when(quarter.isin("1", "2", "3", "4"), quarter.try_cast("int")).alias(
            "quarter"
        ),
        when(year.rlike("[0-9]{4}"), year.try_cast("int")).alias("year"),
        between(text, _format_marker(SYMBOL_START, "fund_code"), SYMBOL_END).alias(
            "symbols"
        ),
        transform(every_second(cells), share_count).alias("shares"),
        *([cells.alias("cells")] if with_cells else []),
    )


def _section_fault(section: Column) -> Column:
    return (
        when(size(section["symbols"]) != size(section["shares"]), "length_mismatch")
        .when(exists(section["shares"], isnull), "bad_number")
        .when(section["quarter"].isNull() | section["year"].isNull(), "bad_period")
    )
