"""Parse the tables of an HTML page into arrays of cells.

Directory and index pages are hand-edited markup, with entities, comments, omitted end tags, nesting and
spanning cells, which Spark's built-in functions cannot parse. This step alone therefore runs in Python, on Arrow
batches in the executors. The cells are interpreted downstream in Spark.

A few bytes of markup can declare a span covering billions of positions. Each cell is therefore stored once with
its bounding box instead of being expanded, which keeps memory usage proportional to page size.
"""

from __future__ import annotations

import itertools
import re
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from fundflow.operators.sizing import repartition_if_small

# Tokenizes a page. Tags capture their name and attributes; comments and scripts capture nothing.
# Only a few tags matter here, which makes this several times faster than ``html.parser``.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | (?:script|style)\b.*?(?:</(?:script|style)\s*>|\Z) | [!?][^>]*>?
           | (/?[a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Matches the leading digits of a span value. The 100-digit cap is far too high to affect the result.
_SPAN_PATTERN = re.compile(r"\s*0*([1-9][0-9]{0,99})")
_COMPRESSED_BYTES_PER_TASK = 128 << 10
# Exclusive upper bound on array length.
_ARRAY_SIZE_LIMIT = 1 << 31

_DATA_CELL = pa.struct(
    {"text": pa.string(), "link_text": pa.string(), "href": pa.string()}
)
_GRID_CELL = pa.struct(
    {
        "top": pa.int32(),
        "bottom": pa.int32(),
        "left": pa.int64(),
        "right": pa.int64(),
        "value": pa.string(),
    }
)


class Cell(NamedTuple):
    """A cell value with its 0-based row and column bounds. ``bottom`` and ``right`` are exclusive."""

    top: int
    bottom: int
    left: int
    right: int
    value: str | None


@dataclass(slots=True)
class _Element:
    """A cell or link containing the page's text nodes ``[first:end]``. A cell also references its first link."""

    tag: str
    attributes: str
    first: int = 0
    end: int | None = None
    link: _Element | None = None
    holds_table: bool = False

    def attribute(self, attribute_name: str) -> str | None:
        """Return an attribute's value. Only complete entities are decoded, since ``&reg=1`` can be part of a URL."""
        for name, *value in _ATTRIBUTE_PATTERN.findall(self.attributes):
            if name.lower() == attribute_name:
                return re.sub(
                    r"&#?\w+;", lambda entity: unescape(entity[0]), "".join(value)
                )
        return None

    def span(self, attribute_name: str) -> int:
        """Return the cell's ``rowspan`` or ``colspan``, defaulting to 1 unless it is a positive number."""
        match = self.attributes and _SPAN_PATTERN.match(
            self.attribute(attribute_name) or ""
        )
        return int(match[1]) if match else 1


@dataclass(slots=True)
class _Table:
    """Parser state for a table: the rows parsed so far and the currently open row, cell and link."""

    hidden: bool = False
    has_text: bool = False
    rows: list[list[_Element]] = field(default_factory=list)
    row: list[_Element] | None = None
    cell: _Element | None = None
    link: _Element | None = None

    def take_tag(self, tag: str, attributes: str, page: _Page) -> None:
        """Process a tag. End tags are optional: a cell closes at the next cell or the end of its row or table."""
        node_idx = len(page.nodes)
        ends_cell = tag in ("tr", "td", "th", "/td", "/th", "/tr")
        if self.link and (ends_cell or tag == "/a"):
            self.link.end, self.link = node_idx, None
        if self.cell and ends_cell:
            self.cell.end, self.cell = node_idx, None
        if tag == "tr" or (self.row is None and tag in ("td", "th")):
            self.row = []
            self.rows.append(self.row)
            page.rows.append(self.row)
        if tag in ("td", "th"):
            self.cell = _Element(tag, attributes, node_idx)
            self.row.append(self.cell)
        elif tag == "/tr":
            self.row = None
        elif tag == "a" and self.cell and not self.cell.link:
            self.cell.link = self.link = _Element(tag, attributes, node_idx)


class _Page:
    """A parsed page with its ``tables``, ``rows`` and text ``nodes`` in document order."""

    def __init__(self, html: str):
        self.tables: list[_Table] = []
        self.rows: list[list[_Element]] = []
        self.nodes: list[str] = []
        # The sentinel at the bottom of the stack collects rows outside any table.
        table_stack = [_Table()]
        tokens = _MARKUP_PATTERN.split(html)
        for name, attributes, text in zip(tokens[1::3], tokens[2::3], tokens[3::3]):
            tag = (name or "").lower()
            if tag == "table":
                if parent_cell := table_stack[-1].cell:
                    parent_cell.holds_table = True
                style = _Element(tag, attributes).attribute("style") or ""
                self.tables.append(
                    _Table(hidden=bool(_HIDDEN_STYLE_PATTERN.search(style)))
                )
                table_stack.append(self.tables[-1])
            elif tag == "/table" and len(table_stack) > 1:
                table_stack.pop().take_tag("/tr", "", self)
            else:
                table_stack[-1].take_tag(tag, attributes, self)
            if text:
                self._take_text(unescape(text), table_stack)

    def nodes_in(self, element: _Element) -> list[str]:
        """Return the text nodes inside a cell or link, including those of nested tables."""
        return self.nodes[element.first : element.end]

    def value_of(self, cell: _Element) -> str | None:
        """Return a cell's text with whitespace collapsed, or None if it is empty."""
        return " ".join("".join(self.nodes_in(cell)).split()) or None

    def shown_tables(self) -> list[_Table]:
        """Return the visible tables that contain text."""
        return [table for table in self.tables if table.has_text and not table.hidden]

    def _take_text(self, text: str, table_stack: list[_Table]) -> None:
        self.nodes.append(text)
        if not table_stack[-1].has_text and text.strip():
            for table in itertools.takewhile(
                lambda table: not table.has_text, reversed(table_stack)
            ):
                table.has_text = True


class _RowspanTracker:
    """Tracks how far rowspans from earlier rows extend, per interval of columns."""

    def __init__(self) -> None:
        self.edges = [0]
        self.bottoms = np.zeros(1, np.int32)
        self.lowest = 0

    def first_free(self, column: int, row: int) -> int:
        """Return the first unoccupied column in ``row`` at or after ``column``."""
        if (
            row >= self.lowest
            or self.bottoms[interval_idx := bisect_right(self.edges, column) - 1] <= row
        ):
            return column
        return self.edges[interval_idx + np.argmax(self.bottoms[interval_idx:] <= row)]

    def cover(self, cell: Cell) -> None:
        """Mark the positions that ``cell`` spans in later rows as occupied."""
        intervals = slice(self._cut(cell.left), self._cut(cell.right))
        self.bottoms[intervals] = np.maximum(self.bottoms[intervals], cell.bottom)
        self.lowest = max(self.lowest, cell.bottom)

    def _cut(self, column: int) -> int:
        """Return the index of the interval starting at ``column``, splitting an existing interval if needed."""
        interval_idx = bisect_left(self.edges, column)
        if self.edges[interval_idx : interval_idx + 1] != [column]:
            self.edges.insert(interval_idx, column)
            self.bottoms = np.insert(
                self.bottoms, interval_idx, self.bottoms[interval_idx - 1]
            )
        return interval_idx


def data_cells(html: str) -> list[list[tuple[str, str | None, str | None]]]:
    """Return each row's ``td`` cells as ``(text, link_text, href)``, using the first link in each cell.

    Text nodes are stripped individually and joined with no separator.
    """
    page = _Page(html)

    def get_text(element: _Element) -> str:
        return "".join(map(str.strip, page.nodes_in(element)))

    def parse_cell(cell: _Element) -> tuple[str, str | None, str | None]:
        return (
            get_text(cell),
            cell.link and get_text(cell.link),
            cell.link and cell.link.attribute("href"),
        )

    return [[parse_cell(cell) for cell in row if cell.tag == "td"] for row in page.rows]


def table_titles(html: str) -> list[list[str | None]]:
    """Return the first-row values of each table, using the same table indexes as :func:`table_grid`.

    Cells containing a nested table are treated as layout and skipped, so no text is duplicated.
    """
    page = _Page(html)
    header_rows = [table.rows[0] if table.rows else [] for table in page.shown_tables()]
    return [
        [page.value_of(cell) for cell in row if not cell.holds_table]
        for row in header_rows
    ]


def table_grid(html: str, index: int) -> list[list[Cell]] | None:
    """Return the cells of the table at ``index``, grouped by starting row. Hidden and empty tables are not counted.

    Each cell starts in the first unoccupied column of its row, and rowspans are clipped to the last row.
    Whitespace is collapsed, and an empty cell's value is None.
    """
    page = _Page(html)
    visible_tables = page.shown_tables()
    if not 0 <= index < len(visible_tables):
        return None
    rows = visible_tables[index].rows
    rowspan_tracker = _RowspanTracker()
    grid = []
    for top, row in enumerate(rows):
        cells, right = [], 0
        for element in row:
            left = rowspan_tracker.first_free(right, top)
            right = left + element.span("colspan")
            bottom = min(top + element.span("rowspan"), len(rows))
            cells.append(Cell(top, bottom, left, right, page.value_of(element)))
            if bottom > top + 1:
                rowspan_tracker.cover(cells[-1])
        grid.append(cells)
    return _compress_columns_to_int64(grid)


def _compress_columns_to_int64(grid: list[list[Cell]]) -> list[list[Cell]]:
    """Cap column interval widths at the array size limit, keeping every cell aligned with its headers."""
    if all(cells[-1].right <= _ARRAY_SIZE_LIMIT for cells in grid if cells):
        return grid
    edges = sorted(
        {
            0,
            *(
                edge
                for cells in grid
                for cell in cells
                for edge in (cell.left, cell.right)
            ),
        }
    )
    widths = (
        min(right - left, _ARRAY_SIZE_LIMIT)
        for left, right in itertools.pairwise(edges)
    )
    edge_map = dict(zip(edges, itertools.accumulate(widths, initial=0)))
    return [
        [
            cell._replace(left=edge_map[cell.left], right=edge_map[cell.right])
            for cell in cells
        ]
        for cells in grid
    ]


def repartition_for_parsing(pages: DataFrame) -> DataFrame:
    """Repartition a small crawl across all cores. HTML compresses so well that Spark would otherwise use one task."""
    return repartition_if_small(pages, _COMPRESSED_BYTES_PER_TASK)


def with_data_cells(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``rows``, parsed by :func:`data_cells`."""
    return _parse_pages(
        pages, data_cells, [], pa.field("rows", pa.list_(pa.list_(_DATA_CELL)))
    )


def with_table_grid(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``grid``, the table at ``table_idx`` parsed by :func:`table_grid`."""
    return _parse_pages(
        pages,
        table_grid,
        ["table_idx"],
        pa.field("grid", pa.list_(pa.list_(_GRID_CELL))),
    )


def with_table_titles(pages: DataFrame, keep_html: bool = False) -> DataFrame:
    """Add ``titles``, parsed by :func:`table_titles`. The Python worker drops ``html`` unless ``keep_html`` is set."""
    return _parse_pages(
        pages,
        table_titles,
        [],
        pa.field("titles", pa.list_(pa.list_(pa.string()))),
        keep_html,
    )


def _parse_pages(
    pages: DataFrame,
    parse_fn: Callable,
    arg_columns: list[str],
    output_field: pa.Field,
    keep_html: bool = False,
) -> DataFrame:
    """Call ``parse_fn`` once per page with a body. A UDF could be inlined into filters and evaluated again."""
    columns_to_drop = [] if keep_html else ["html"]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[name].to_pylist() for name in ["html", *arg_columns]))
            parsed = [
                None if html is None else parse_fn(html, *args) for html, *args in rows
            ]
            yield batch.drop_columns(columns_to_drop).append_column(
                output_field, pa.array(parsed, output_field.type)
            )

    # Pickle this module by value so executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = StructType(
        [
            *pages.drop(*columns_to_drop).schema,
            StructField(output_field.name, from_arrow_type(output_field.type)),
        ]
    )
    return pages.mapInArrow(parse_batches, schema)
