"""Tests for locating and loading a constituent table that has moved within its page. All pages are synthetic."""

from __future__ import annotations

import pytest

from fundflow.extract.html_tables import table_titles
from fundflow.extract.mapping import BUILT_IN_MAPPING, CompanyMapping
from fundflow.plans.extracts import index_table_locations
from fundflow.plans.loads import load_companies
from tests.support import (
    assert_matches_definition,
    html_table,
    index_fetch,
    collect_sorted,
    write_inputs,
)

FOLLOW_MOVED_MAPPING = CompanyMapping(follow_moved_tables=True)
NOTICE_TABLE = html_table(["Notice", ""], ["This list is out of date", ""])
CHANGES_TABLE = html_table(["Ticker", "Security"], ["GONE", "Removed Inc."])
HIDDEN_TABLE = (
    '<table style="display:none"><tr><td>Symbol</td><td>Company</td></tr></table>'
)


def render_members_table(symbol: str) -> str:
    return html_table(
        ["", "Symbol", "Company", "GICS Sector", "Industry [10]"],
        ["1", symbol, "Co", "Energy", "Oil"],
    )


# Pages of a source configured with table index 1: (HTML, expected table index, matched column count, status).
PAGES = [
    (NOTICE_TABLE + render_members_table("A") + CHANGES_TABLE, 1, 4, "in_place"),
    (
        NOTICE_TABLE + HIDDEN_TABLE + NOTICE_TABLE + render_members_table("B"),
        2,
        4,
        "moved",
    ),
    (
        NOTICE_TABLE + CHANGES_TABLE + NOTICE_TABLE + render_members_table("C"),
        3,
        4,
        "moved",
    ),
    (
        render_members_table("D") + NOTICE_TABLE + render_members_table("LATER"),
        0,
        4,
        "moved",
    ),
    (render_members_table("EARLIER") + render_members_table("E"), 1, 4, "in_place"),
    (NOTICE_TABLE + html_table(["Symbol"], ["F"]), 1, 1, "in_place"),
    (html_table(["Symbol"], ["BARE"]) + NOTICE_TABLE, None, 0, "absent"),
    (html_table(["Code", "Company"], ["G", "Co"]), None, 0, "absent"),
    ("Down for maintenance", None, 0, "absent"),
]


def write_crawl_inputs(directory, *pages: str | None) -> str:
    fetches = [
        index_fetch(html, page=page_number, minute=1)
        for page_number, html in enumerate(pages)
    ]
    ignored_fetches = [
        index_fetch(render_members_table("STALE")),
        index_fetch(render_members_table("ERROR"), status=503, minute=2),
    ]
    return write_inputs(
        directory,
        index_pages=[*fetches, fetches[0], *ignored_fetches],
        table_sources=[("large", 1, 1)],
    )


@pytest.fixture
def data_dir(tmp_path):
    return write_crawl_inputs(tmp_path, *(html for html, *_ in PAGES), None)


def test_locates_best_matching_table_on_each_page(spark, data_dir):
    locations = index_table_locations(spark, data_dir).toArrow()
    assert collect_sorted(locations) == [
        ("large", page_number, 1, *expected)
        for page_number, (_, *expected) in enumerate(PAGES)
    ]
    assert_matches_definition(locations, "index_table_locations", data_dir)


def test_load_follows_moved_tables_only_when_enabled(spark, data_dir):
    def load_symbols(mapping: CompanyMapping) -> list[str]:
        return [
            symbol
            for symbol, *_ in collect_sorted(
                load_companies(spark, data_dir, mapping=mapping)
            )
        ]

    assert load_symbols(CompanyMapping()) == ["A", "E", "F", "GONE"]
    assert load_symbols(
        FOLLOW_MOVED_MAPPING | CompanyMapping({"Code": "symbol"})
    ) == list("ABCDEFG")


def test_load_follows_moved_table_with_large_colspan(spark, tmp_path):
    data_dir = write_crawl_inputs(
        tmp_path,
        render_members_table("A").replace("<tr><td>", "<tr><td colspan=1000000000>"),
    )
    assert collect_sorted(
        load_companies(spark, data_dir, mapping=FOLLOW_MOVED_MAPPING)
    ) == [("A", "Co", "Energy", "Oil")]


def test_table_titles_skips_layout_cells_to_avoid_duplicating_nested_text():
    assert table_titles(html_table(["Menu", f"Members {CHANGES_TABLE}"])) == [
        ["Menu"],
        ["Ticker", "Security"],
    ]
    assert table_titles("<table><caption>No rows</table>") == [[]]
    assert table_titles("<table><tr><td>a" * 3000) == [[]] * 2999 + [["a"]]


def test_follow_moved_tables_is_serialized_and_can_be_overridden():
    assert (
        CompanyMapping.from_json(FOLLOW_MOVED_MAPPING.to_json()) == FOLLOW_MOVED_MAPPING
    )
    assert (FOLLOW_MOVED_MAPPING | BUILT_IN_MAPPING).follow_moved_tables
    assert not (
        FOLLOW_MOVED_MAPPING | CompanyMapping(follow_moved_tables=False)
    ).follow_moved_tables
    assert (
        BUILT_IN_MAPPING | FOLLOW_MOVED_MAPPING
    ).fingerprint() != BUILT_IN_MAPPING.fingerprint()
    with pytest.raises(ValueError, match="true or false"):
        CompanyMapping.from_json('{"follow_moved_tables": "no"}')
