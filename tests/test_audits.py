"""Test the crawl audits against hand-computed results. All pages are synthetic."""

from __future__ import annotations

import pytest

from fundflow.plans import audits
from tests.support import (
    activity_fetch,
    crawl_timestamp,
    directory_page,
    quarter_heading,
    html_table,
    index_fetch,
    manager_fetch,
    collect_sorted,
    trade_row,
    write_inputs,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def audit(spark, tmp_path):
    def run_audit(job, **tables):
        funds = [("AL", "Alder"), ("BI", "Birch"), ("CE", "Cedar")]
        return collect_sorted(
            job(
                spark,
                write_inputs(
                    tmp_path, funds=funds, table_sources=[("large", 0, 0)], **tables
                ),
            )
        )

    return run_audit


def create_page_fetch(page, symbols, fund="AL", shares=10, **fetch_kwargs):
    html = quarter_heading(1, 2024) + "".join(
        trade_row(symbol, shares, fund) for symbol in symbols
    )
    return activity_fetch(html, fund, page=page, **fetch_kwargs)


def test_reverted_fund_name_creates_new_version(audit):
    names = [(0, "/1", "Old"), (1, "/2", "Old"), (2, "/1", "New"), (4, "/1", "Old")]
    pages = [
        manager_fetch(directory_page(("AL", name), ("AL", "Zed")), url, minute=minute)
        for minute, url, name in names
    ]
    failed_fetch = manager_fetch(directory_page(("AL", "Wrong")), status=500, minute=3)
    assert audit(
        audits.fund_name_history, manager_pages=[*pages, pages[0], failed_fetch]
    ) == [
        ("AL", 1, "Old", crawl_timestamp(0), crawl_timestamp(2), 2),
        ("AL", 2, "New", crawl_timestamp(2), crawl_timestamp(4), 1),
        ("AL", 3, "Old", crawl_timestamp(4), None, 1),
    ]


def test_membership_changes_ignore_moves_between_pages(audit):
    versions = [
        (0, 0, "AB"),
        (0, 1, "AX"),
        (0, 2, "AD"),
        (0, 3, ""),
        (1, 0, "C"),
        (1, 2, "B"),
    ]
    pages = [
        index_fetch(html_table(["Symbol"], *symbols), page=page, minute=minute)
        for page, minute, symbols in versions
    ]
    changes = audit(audits.index_membership_changes, index_pages=pages)
    assert changes == [("large", "C", "left"), ("large", "D", "joined")]


def test_trades_beyond_five_page_cap_are_counted_as_lost(audit):
    long_history = [
        create_page_fetch(0, "AB"),
        create_page_fetch(5, "C"),
        create_page_fetch(5, "CD", minute=1),
        create_page_fetch(6, "E"),
        create_page_fetch(7, ""),
        create_page_fetch(8, "F", status=500),
    ]
    pages = [
        *long_history,
        create_page_fetch(3, "A", "BI"),
        create_page_fetch(4, "A", "UNLISTED"),
    ]
    losses = audit(audits.page_cap_losses, activity_pages=pages)
    assert losses == [("AL", "buy", 2, 3, 30, 6), ("UNLISTED", "buy", 1, 0, 0, 4)]


def test_duplicate_pages_require_same_trades_in_same_order(audit):
    alder_pages = [
        create_page_fetch(0, "AB"),
        create_page_fetch(0, "AB", minute=1),
        create_page_fetch(1, "BA"),
        create_page_fetch(2, "AB"),
        create_page_fetch(3, "AB", shares=11),
    ]
    pages = [
        *alder_pages,
        create_page_fetch(0, "", "BI"),
        create_page_fetch(1, "", "BI"),
        create_page_fetch(2, "AB", "BI"),
    ]
    assert audit(audits.repeated_pages, activity_pages=pages) == [
        ("AL", "buy", 2, 0, 2, 20)
    ]


def test_history_is_inconsistent_when_nonempty_pages_are_fetched_over_a_day_apart(
    audit,
):
    pages = [
        *(
            create_page_fetch(0, "AB"),
            create_page_fetch(1, "C", minute=MINUTES_PER_DAY + 1),
        ),
        *(
            create_page_fetch(0, "A", "BI"),
            create_page_fetch(1, "B", "BI", minute=MINUTES_PER_DAY),
            create_page_fetch(2, "", "BI", minute=9 * MINUTES_PER_DAY),
        ),
    ]
    assert audit(audits.torn_histories, activity_pages=pages) == [
        ("AL", "buy", 2, 3, crawl_timestamp(0), crawl_timestamp(MINUTES_PER_DAY + 1))
    ]


def test_detects_duplicate_and_missing_trades_from_pagination_drift(audit):
    # Two new trades push B and C off the refetched first page.
    pages_with_gap = [
        create_page_fetch(0, "ABC", shares=4),
        create_page_fetch(1, "DE"),
        create_page_fetch(0, "XYA", minute=31),
    ]
    # A new trade pushes B onto the refetched second page.
    pages_with_overlap = [
        create_page_fetch(0, "AB", "BI"),
        create_page_fetch(1, "CD", "BI"),
        create_page_fetch(1, "BC", "BI", shares=3, minute=31),
    ]
    # The failed fetch in between keeps all three fetches in the same crawl session.
    single_session_pages = [
        create_page_fetch(0, "AB", "CE"),
        create_page_fetch(0, "", "CE", minute=30, status=500),
        create_page_fetch(1, "BC", "CE", minute=60),
    ]
    assert audit(
        audits.torn_history_trades,
        activity_pages=pages_with_gap + pages_with_overlap + single_session_pages,
    ) == [
        ("AL", "buy", "B", 2024, 1, "missing", 0, 0, 4),
        ("AL", "buy", "C", 2024, 1, "missing", 0, 0, 4),
        ("BI", "buy", "B", 2024, 1, "doubled", 2, 13, 3),
    ]
