"""Test the HTML table parser without Spark. All pages are synthetic, and several are intentionally malformed."""

from __future__ import annotations

import tracemalloc
from html import escape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fundflow.extract.html_tables import data_cells, table_grid
from tests.support import html_table


def extract_cell_values(page: str, table_index: int) -> list[list[str | None]] | None:
    """Return a table's cell values with spans expanded, or None if the table is not found."""
    if (grid := table_grid(page, table_index)) is None:
        return None
    rows = [{} for _ in grid]
    for cell in reversed([cell for cells in grid for cell in cells]):
        for row in rows[cell.top : cell.bottom]:
            row.update(dict.fromkeys(range(cell.left, cell.right), cell.value))
    return [
        [row.get(column) for column in range(max(row, default=-1) + 1)] for row in rows
    ]


@pytest.mark.parametrize(
    ("body", "grid"),
    [
        ("<tr><td>a<td>b<tr><TH>c</th>stray<td>d", [["a", "b"], ["c", "d"]]),
        (
            "<tr><td> a&nbsp;\n <i>b</i>c <sup>&#91;1]</sup><td> <td>NA",
            [["a bc [1]", None, "NA"]],
        ),
        ("<tr><td>1 < 2 &amp;amp; &lt;b&gt;", [["1 < 2 &amp; <b>"]]),
        (
            "<tr><td>a<!-- <td>no --><script>x='<td>'</script><style>b{}</style>b",
            [["ab"]],
        ),
        (
            '<tr><td colspan="2" rowspan=2>a<td>b<tr><td>c',
            [["a", "a", "b"], ["a", "a", "c"]],
        ),
        (
            "<tr><td>a<td>b<td rowspan='9'>c<tr><td>d<tr></tr>",
            [["a", "b", "c"], ["d", None, "c"], [None, None, "c"]],
        ),
        (
            '<tr><td colspan="x">a<td colspan="0">b<td data-colspan="3">c',
            [["a", "b", "c"]],
        ),
        ("<thead><tr><th>a</thead><tbody><tr><td>b</tbody>", [["a"], ["b"]]),
    ],
    ids=[
        "unclosed",
        "text",
        "brackets",
        "not text",
        "spans",
        "short rows",
        "bad spans",
        "sections",
    ],
)
def test_table_grid(body, grid):
    assert extract_cell_values(f"<table>{body}</table>", 0) == grid


def test_large_colspan_preserves_column_alignment():
    page = f"<table><tr><th colspan=1200>Notes<th>Symbol<tr>{'<td>b' * 1200}<td>AAA</table>"
    header, row = extract_cell_values(page, 0)
    assert (
        header == ["Notes"] * 1200 + ["Symbol"] and row[header.index("Symbol")] == "AAA"
    )


@pytest.mark.parametrize(
    "body",
    [
        "<tr><td colspan=1000000000>a",
        f"<tr><td colspan={'9' * 5000} rowspan={'9' * 5000}>a<td>b<tr><td>c",
        "<tr>" + "<td rowspan=9999>a" * 2000 + "<tr><td>b" * 2000,
        "<tr><td>a<table>" * 3000,
    ],
    ids=["wide", "beyond 64 bits", "many tall cells", "deeply nested"],
)
def test_parser_memory_is_linear_in_page_size(body):
    tracemalloc.start()
    grid = table_grid(f"<table>{body}</table>", 0)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 20_000 + 100 * len(body)
    assert all(cell.right < 2**63 for cells in grid for cell in cells)


def test_tables_are_indexed_in_document_order_skipping_hidden_and_textless():
    page = (
        '<table STYLE="color: red; Display : None"><tr><td>hidden</td></tr></table>'
        "<table><tr><td>&nbsp;<img src=x></td></tr></table>"
        f"{html_table(['outer ' + html_table(['inner'])])}{html_table(['last'])}"
    )
    assert [extract_cell_values(page, n) for n in range(-1, 4)] == [
        None,
        [["outer inner"]],
        [["inner"]],
        [["last"]],
        None,
    ]


def test_data_cells_extracts_only_first_link():
    page = html_table(
        [
            "new <A title='a > b' HREF='/h?x=1&amp;m=BI&reg=2'> Birch <b>Capital</b></A> <a href=other>x</a>",
            '<a name="top">Cedar</a><a href="later">y</a>',
            "&nbsp;plain\n",
        ]
    )
    assert data_cells(f"<tr><th>title</th></tr>{page}") == [
        [],
        [
            ("newBirchCapitalx", "BirchCapital", "/h?x=1&m=BI&reg=2"),
            ("Cedary", "Cedar", None),
            ("plain", None, None),
        ],
    ]


@given(st.lists(st.lists(st.text(), min_size=1, max_size=4), max_size=4))
def test_arbitrary_text_round_trips_through_html(rows):
    page = html_table(["header"], *([escape(text) for text in row] for row in rows))
    assert extract_cell_values(page, 0)[1:] == [
        [" ".join(text.split()) or None for text in row] for row in rows
    ]
    assert [[cell[0] for cell in row] for row in data_cells(page)[1:]] == [
        [t.strip() for t in row] for row in rows
    ]


@given(
    st.lists(
        st.sampled_from(
            '<table> </table> <tr> </tr> <td <th> </td> <a </a> > " = <!-- &# x'.split()
        )
    )
)
def test_parser_tolerates_malformed_html(tokens):
    page = " ".join(tokens)
    assert isinstance(data_cells(page), list)
    assert isinstance(extract_cell_values(page, 0), list | None)
