"""Expressions for reading tables with unexpanded rowspans and colspans.

A grid is an array of rows, and each row is an array of the cells that start in it. A cell has a ``value`` and spans
the half-open ranges ``[top, bottom)`` of rows and ``[left, right)`` of columns, so it is stored once regardless of
its span. Where cells overlap, the one that starts in the earlier row takes precedence.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_prepend,
    array_repeat,
    array_union,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from fundflow.functions.arrays import bind, running_max


def find_header_index(grid: Column, header_names: Collection[str]) -> Column:
    """Return the zero-based index of the first column whose header is in ``header_names``, or null if none is."""
    return get(
        F.filter(get(grid, 0), lambda cell: cell["value"].isin(list(header_names))), 0
    )["left"]


def column_at(grid: Column, column_index: Column) -> Column:
    """Return each row's value at ``column_index``. Cost scales with the number of cells, not with their spans."""

    def get_starting_cells(col_idx: Column) -> Column:
        return transform(grid, lambda cells: _first_covering_cell(cells, col_idx))

    def fill_down(cells: Column) -> Column:
        # Each cell fills the rows from the end of the cells above it to the end of its own rowspan.
        def repeat_values(ends: Column) -> Column:
            heights = transform(
                ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(0))
            )
            return flatten(
                zip_with(
                    cells,
                    heights,
                    lambda cell, height: array_repeat(cell["value"], height),
                )
            )

        return bind(
            running_max(
                transform(cells, lambda cell, i: coalesce(cell["bottom"], i + 1))
            ),
            repeat_values,
        )

    return bind(bind(column_index, get_starting_cells), fill_down)


def cells_by_row(grid: Column) -> Column:
    """Return the cells covering each row: rowspans from earlier rows first, then the cells that start in it.

    Emits one entry per cell and covered row, sorts the entries, and splits them on a sentinel placed before each row.
    Cost scales with the output size, whereas scanning all multi-row cells for every row would be quadratic.
    """

    def make_entry(row_idx: Column, order: Column, cell: Column) -> Column:
        return struct(
            row_idx.cast("int").alias("row"), order.alias("order"), cell.alias("cell")
        )

    def expand_rowspan(cell: Column, order: Column) -> Column:
        row_indices = sequence(cell["top"], least(cell["bottom"], size(grid)) - 1)
        return transform(row_indices, lambda row_idx: make_entry(row_idx, order, cell))

    def split_on_sentinels(cells: Column) -> Column:
        def slice_rows(bounds: Column) -> Column:
            return transform(
                grid,
                lambda _, i: F.slice(
                    cells, bounds[i] + 2, bounds[i + 1] - bounds[i] - 1
                ),
            )

        sentinel_indices = array_compact(
            transform(cells, lambda cell, i: when(cell.isNull(), i))
        )
        return bind(array_append(sentinel_indices, size(cells)), slice_rows)

    sentinels = transform(
        grid, lambda row, i: make_entry(i, lit(-1), get(row, size(row)))
    )
    entries = sort_array(
        concat(sentinels, flatten(transform(flatten(grid), expand_rowspan)))
    )
    has_rowspan = exists(flatten(grid), lambda cell: cell["bottom"] > cell["top"] + 1)
    return when(has_rowspan, bind(entries["cell"], split_on_sentinels)).otherwise(grid)


def expand_colspans(cells: Column) -> Column:
    """Expand a row from :func:`cells_by_row` to one value per column, up to its last cell. Gaps are null."""
    edges = array_prepend(cells["right"], lit(0).cast("bigint"))

    def fill_span(value: Column, left: Column, right: Column) -> Column:
        return array_repeat(value, (right - left).cast("int"))

    def fill_segments(bounds: Column) -> Column:
        starts = F.slice(bounds, 1, size(bounds) - 1)
        return transform(
            starts,
            lambda left, i: fill_span(
                _first_covering_cell(cells, left)["value"], left, bounds[i + 1]
            ),
        )

    is_contiguous = cells["left"] == F.slice(edges, 1, size(cells))
    expanded_cells = transform(
        cells, lambda cell: fill_span(cell["value"], cell["left"], cell["right"])
    )
    expanded_segments = bind(
        sort_array(array_union(edges, cells["left"])), fill_segments
    )
    return flatten(when(is_contiguous, expanded_cells).otherwise(expanded_segments))


def drop_header_row(rows: Column) -> Column:
    """Drop the first (header) element from an array with one element per row."""
    return F.slice(rows, 2, size(rows))


def _first_covering_cell(cells: Column, col_idx: Column) -> Column:
    return get(
        F.filter(
            cells, lambda cell: (cell["left"] <= col_idx) & (col_idx < cell["right"])
        ),
        0,
    )
