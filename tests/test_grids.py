"""Test rowspan and colspan expansion in Spark against a dense reference grid. All pages are synthetic."""

from __future__ import annotations

import random

import pytest

from fundflow.extract import constituents
from fundflow.extract.mapping import CompanyMapping
from fundflow.plans import audits, extracts, loads
from fundflow.schemas import INDEX_PAGES, TABLE_SOURCES
from fundflow.scratch import materialize
from tests.support import (
    create_table_df,
    sort_rows,
    index_fetch,
    collect_sorted,
    write_inputs,
)

HEADERS = ["Symbol", "Security", "GICS Sector", "GICS Sub-Industry"]
SOURCES = [("large", 0, 0)]


def render_table(rows: list[list[tuple]]) -> str:
    """Render an HTML table from rows of ``(text, colspan, rowspan)`` cells."""
    lines = (
        "".join(
            f"<td colspan={colspan} rowspan={rowspan}>{text}"
            for text, colspan, rowspan in row
        )
        for row in rows
    )
    return "<table><tr>" + "<tr>".join(lines) + "</table>"


def filled(rows: list[list[tuple]]) -> list[list[str | None]]:
    grid = [{} for _ in rows]
    for top, row in enumerate(rows):
        left = 0
        for text, colspan, rowspan in row:
            while left in grid[top]:
                left += 1
            for spanned_row in grid[top : top + rowspan]:
                for column in range(left, left + colspan):
                    spanned_row.setdefault(column, text or None)
    return [
        [row.get(column) for column in range(max([*row, *grid[0]]) + 1)] for row in grid
    ]


def random_table(rng: random.Random) -> list[list[tuple]]:
    def make_cell(text: str) -> tuple:
        return text, rng.choice([1, 1, 1, 2, 4]), rng.choice([1, 1, 1, 2, 3, 30])

    header = [make_cell(title) for title in rng.choices([*HEADERS, "Notes"], k=5)]
    body = [
        rng.choices(["", *"abcdefghijklmnop"], k=rng.randint(0, 5))
        for _ in range(rng.randint(0, 12))
    ]
    return [header, *(list(map(make_cell, texts)) for texts in body)]


def test_extracted_rows_and_company_columns_match_reference_grid(spark):
    rng = random.Random(1)
    tables = [random_table(rng) for _ in range(150)]
    fetches_df = create_table_df(
        spark,
        INDEX_PAGES,
        [
            index_fetch(render_table(rows), page=page)
            for page, rows in enumerate(tables)
        ],
    )
    pages_df = materialize(
        constituents.latest_pages(
            fetches_df, create_table_df(spark, TABLE_SOURCES, SOURCES)
        )
    )
    expected = [
        ("large", page, position, header, cells)
        for page, (header, *body) in enumerate(map(filled, tables))
        for position, cells in enumerate(body)
    ]
    assert collect_sorted(constituents.extract_table_rows(pages_df)) == expected
    assert collect_sorted(constituents.extract_company_rows(pages_df)) == [
        (
            0,
            *key,
            *(
                cells[header.index(title)] if title in header else None
                for title in HEADERS
            ),
        )
        for *key, header, cells in expected
    ]


def test_expands_rowspans_in_large_table(spark):
    rows = [
        [("Symbol", 1, 1), ("Security", 1, 1)],
        *([(f"S{n}", 1, 2)] for n in range(20_000)),
    ]
    fetches_df = create_table_df(spark, INDEX_PAGES, [index_fetch(render_table(rows))])
    expanded_df = constituents.extract_table_rows(
        constituents.latest_pages(
            fetches_df, create_table_df(spark, TABLE_SOURCES, SOURCES)
        )
    )
    assert collect_sorted(expanded_df.select("row_pos", "cells")) == list(
        enumerate(filled(rows)[1:])
    )


def test_loads_companies_from_pages_with_very_large_spans(spark, tmp_path):
    def make_fetch(page_number: int, span: int) -> tuple:
        def make_cells(*texts: str) -> list[tuple]:
            return [(text, 1, 1) for text in texts]

        rows = [
            [("Notes", span, 1), *make_cells(*HEADERS)],
            [
                ("", span - 1, 1),
                *make_cells("", f"A{page_number}", "Aaa"),
                ("Materials", 1, span),
                *make_cells("Ore"),
            ],
            [("", span, 1), *make_cells(f"B{page_number}"), ("Wide", span, 1)],
        ]
        return index_fetch(render_table(rows), page=page_number)

    data_dir = write_inputs(
        tmp_path,
        index_pages=[make_fetch(0, 10**9), make_fetch(1, 10**30)],
        table_sources=SOURCES,
    )
    companies = [
        ("A", "Aaa", "Basic Materials", "Ore"),
        ("B", "Wide", "Basic Materials", "Wide"),
    ]
    expected = sort_rows(
        (f"{letter}{page_number}", *rest)
        for letter, *rest in companies
        for page_number in (0, 1)
    )
    assert collect_sorted(loads.load_companies(spark, data_dir)) == expected
    assert ("large", "Notes", None, 2) in collect_sorted(
        extracts.header_usage(spark, data_dir)
    )
    assert audits.index_membership_changes(spark, data_dir).isEmpty()


def test_mapping_merge_validation_and_json_round_trip():
    mapping = CompanyMapping({"Code": "symbol", "Firm": "symbol"}) | CompanyMapping(
        {"Firm": "name"}, {"a": "b"}
    )
    assert (
        mapping.titles("symbol") == ["Code"]
        and CompanyMapping.from_json(mapping.to_json()) == mapping
    )
    with pytest.raises(ValueError, match="sector"):
        CompanyMapping({"Branch": "sector"})
