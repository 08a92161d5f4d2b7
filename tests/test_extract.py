"""Test extraction from hand-written pages. All pages are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import pytest

from fundflow.extract import activity, constituents
from fundflow.schemas import (
    ACTIVITY_PAGES,
    FUNDS,
    INDEX_PAGES,
    MANAGER_PAGES,
    TABLE_SOURCES,
)
from tests.support import (
    activity_fetch,
    create_table_df,
    quarter_heading,
    html_table,
    index_fetch,
    collect_sorted,
    trade_row,
)

Q1 = quarter_heading(1, 2024)
Q2 = quarter_heading(2, 2024)

# Each case: HTML of fund AL's buys, expected trades as (symbol, shares, quarter), expected rejects as (section, reason).
ACTIVITY_CASES = {
    "two quarters": (
        Q2 + trade_row("NV", "3,000,000,000") + Q1 + trade_row("B.B", 42),
        [("B.B", 42, 1), ("NV", 3_000_000_000, 2)],
        [],
    ),
    "trades before the first heading": (
        trade_row("OLD", 9) + Q1 + trade_row("A", 7),
        [("A", 7, 1)],
        [],
    ),
    "empty section": (Q2 + Q1 + trade_row("A", 8), [("A", 8, 1)], []),
    "repeats stay": (Q1 + trade_row("A", 4) * 2, [("A", 4, 1)] * 2, []),
    "symbols stay as spelt": (Q1 + trade_row(" a&amp;b", 1), [(" a&amp;b", 1, 1)], []),
    "link names another fund": (
        Q2
        + trade_row("A", 1)
        + Q1
        + trade_row("B", 2, fund="ZZ")
        + Q1
        + trade_row("C", 3),
        [("A", 1, 2)],
        [(2, "length_mismatch"), (3, "after_bad_section")],
    ),
    "bad number outranks bad period": (
        quarter_heading(5, 2024) + trade_row("A", "n/a"),
        [],
        [(1, "bad_number")],
    ),
    "shifted year": (
        Q1.replace("&nbsp", "&nbsp;") + trade_row("A", 1),
        [],
        [(1, "bad_period")],
    ),
    "cut inside a count": (
        Q1 + trade_row("A", 1000)[:-13],
        [],
        [(1, "length_mismatch")],
    ),
    "cut after a marker": (
        Q1 + trade_row("A", 1) + 'colspan="5"><b>',
        [("A", 1, 1)],
        [(2, "bad_period")],
    ),
    "maintenance notice": ("<p>Back soon</p>", [], []),
    "no body": (None, [], [(0, "no_body")]),
}


def load(spark, *fetches, fund_ids=("AL",)):
    funds_df = create_table_df(spark, FUNDS, [(code, "A fund") for code in fund_ids])
    return activity.latest_pages(
        create_table_df(spark, ACTIVITY_PAGES, fetches), funds_df
    )


@pytest.mark.parametrize(
    ("html", "trades", "rejects"), ACTIVITY_CASES.values(), ids=ACTIVITY_CASES
)
def test_parses_activity_page(spark, html, trades, rejects):
    pages_df = load(spark, activity_fetch(html))
    assert collect_sorted(activity.trades(pages_df)) == [
        (symbol, shares, "buy", quarter, 2024, "AL")
        for symbol, shares, quarter in trades
    ]
    assert (
        collect_sorted(activity.rejects(pages_df).select("section_pos", "reason"))
        == rejects
    )


def test_deduplicates_to_latest_successful_fetch(spark):
    def create_fetch(symbol, **fetch_kwargs):
        return activity_fetch(Q1 + trade_row(symbol, 1), **fetch_kwargs)

    latest_fetch = create_fetch("WINS", minute=5, fetch_id=3)
    superseded_fetches = [
        create_fetch("EARLY", minute=4, fetch_id=9),
        create_fetch("TIED", minute=5, fetch_id=2),
    ]
    failed_fetches = [
        create_fetch("ERROR", minute=6, status=500),
        create_fetch("GONE", page=1, status=None, fetch_id=7),
    ]
    pages_df = load(
        spark,
        latest_fetch,
        latest_fetch,
        *superseded_fetches,
        *failed_fetches,
        fund_ids=["AL", "AL", None],
    )
    assert collect_sorted(activity.trades(pages_df).select("symbol")) == [("WINS",)]
    assert collect_sorted(activity.rejects(pages_df)) == [
        ("AL", "buy", 1, 0, 7, "http_status")
    ]


def test_loads_only_first_five_pages_of_known_funds(spark):
    expected = [("A+(B*\\E", 0), ("AL", 4)]
    fetches = [
        activity_fetch(Q1 + trade_row("X", 1, fund), fund, page=page)
        for fund, page in [*expected, ("AL", 5), ("AL", -1), ("al", 0), (None, 0)]
    ]
    pages_df = load(spark, *fetches, fund_ids=[fund for fund, _ in expected])
    assert (
        collect_sorted(activity.trades(pages_df, "page").select("fund_code", "page"))
        == expected
    )


def index_pages(spark, *fetches):
    sources_df = create_table_df(
        spark, TABLE_SOURCES, [("large", 0, 0), ("north", 1, 1)]
    )
    return constituents.latest_pages(
        create_table_df(spark, INDEX_PAGES, fetches), sources_df
    )


def test_keeps_first_listing_per_symbol_without_merging_fields(spark):
    large_html = html_table(
        ("Symbol", "Security", "GICS Sector", "GICS Sub-Industry", "Ticker"),
        ("AAA", "Aaa Inc", "Financials", "Banks", "IGNORED"),
        ("BBB", "Bbb Inc", "Materials"),
        ("DDD", "Ddd Inc", "Consumer Staples", "Shops"),
    )
    north_html = html_table(["decoy"]) + html_table(
        ("Company", "Ticker", "Sector [10]", "Industry [10]"),
        ("Bbb Ltd", "BBB", "Energy", "Pipelines"),
        ("Ccc Ltd", "CCC", "Healthcare", "Clinics"),
        ("No Ticker Ltd", "", "Energy", "Coal"),
        ("Na Ltd", "NA", "Consumer Cyclical", "Retail"),
        ("Lower Ltd", "bbb", "materials", "Ore"),
    )
    pages_df = index_pages(
        spark,
        index_fetch(north_html, "north"),
        index_fetch(large_html, "large", page=7),
    )
    assert collect_sorted(constituents.companies(pages_df)) == [
        ("AAA", "Aaa Inc", "Financial Services", "Banks"),
        ("BBB", "Bbb Inc", "Basic Materials", None),
        ("CCC", "Ccc Ltd", "Health Care", "Clinics"),
        ("DDD", "Ddd Inc", "Consumer Defensive", "Shops"),
        ("NA", "Na Ltd", "Consumer Discretionary", "Retail"),
        ("bbb", "Lower Ltd", "materials", "Ore"),
    ]


def test_index_pages_without_companies_are_rejected_with_a_reason(spark):
    valid_html = html_table(["Symbol"], ["AAA"])
    pages_df = index_pages(
        spark,
        index_fetch(valid_html, page=0, status=503),
        index_fetch(None, page=1),
        index_fetch(valid_html, "north", page=2),
        index_fetch(html_table(["symbol"], ["AAA"]), page=3),
        index_fetch(html_table(["Symbol"]), page=4),
    )
    reasons = [
        "http_status",
        "no_body",
        "table_missing",
        "no_symbol_column",
        "no_data_rows",
    ]
    assert collect_sorted(
        constituents.rejects(pages_df).select("page", "reason")
    ) == list(enumerate(reasons))
