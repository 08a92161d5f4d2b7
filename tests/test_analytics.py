"""Test the most error-prone analytics logic against hand-computed results."""

from __future__ import annotations

import pytest

from fundflow.analytics import (
    crowds,
    dimensions,
    funds,
    holdings,
    networks,
    positions,
    sectors,
    stocks,
)
from fundflow.schemas import ACTIVITY, COMPANIES, FUNDS
from tests.support import create_table_df, collect_sorted, trade


def create_trade_history(fund, symbol, *net_changes):
    """Create one trade per quarter from Q1 2020: a buy if positive, otherwise a sell. None skips the quarter."""
    return [
        trade(
            fund,
            symbol,
            abs(net),
            "buy" if net > 0 else "sell",
            2020 + offset // 4,
            1 + offset % 4,
        )
        for offset, net in enumerate(net_changes)
        if net is not None
    ]


@pytest.fixture
def activity(spark):
    return lambda *histories: create_table_df(
        spark, ACTIVITY, [row for rows in histories for row in rows]
    )


def test_duplicate_dimension_rows_do_not_cause_join_fanout(spark, activity):
    funds_df = create_table_df(
        spark, FUNDS, [("AL", "Birch"), ("AL", "Alder"), ("AL", None), (None, "Nobody")]
    )
    companies_df = create_table_df(
        spark,
        COMPANIES,
        [("A", "First", None, "x"), ("A", "Second", "Energy", None)] * 2,
    )
    enriched_df = dimensions.enrich_trades(
        activity([trade("AL", "A"), trade(None, None)]), funds_df, companies_df
    )
    assert [row[6:] for row in collect_sorted(enriched_df)] == [
        (None, None, "Unknown", "Unknown"),
        ("Alder", "Second", "Energy", "Unknown"),
    ]


def test_trend_treats_missing_quarter_as_zero_per_group(activity):
    trades_df = activity(
        create_trade_history("AL", "A", 5, None, None, 7, -2),
        create_trade_history("AL", "B", 1),
    )
    trend_df = sectors.compute_quarterly_trend(trades_df, by=["symbol"])
    assert collect_sorted(
        trend_df.select("symbol", "year", "quarter", "net_change")
    ) == [
        ("A", 2020, 1, 5),
        ("A", 2020, 4, 7),
        ("A", 2021, 1, -9),
        ("B", 2020, 1, 1),
    ]


def test_tied_funds_share_rank_and_rank_change_is_null_after_gap(activity):
    trades_df = activity(
        create_trade_history("AL", "A", 5, None, 9),
        create_trade_history("BI", "A", 5, 1),
        create_trade_history("CE", "A", 2, 3),
    )
    assert collect_sorted(
        funds.compute_fund_rank_changes(trades_df).select(
            "quarter", "fund_code", "fund_rank", "places_gained"
        )
    ) == [
        (1, "AL", 1, None),
        (1, "BI", 1, None),
        (1, "CE", 3, None),
        (2, "BI", 2, -1),
        (2, "CE", 1, 2),
        (3, "AL", 1, None),
    ]


def test_iqr_outlier_threshold_is_exclusive_and_does_not_overflow(activity):
    trades_df = activity(
        create_trade_history("AL", "A", 1, 2, 3, 3, 3, 4, 10, 11),
        create_trade_history("BI", "A", 1, 2**62, 2**62, 2**63 - 1),
    )
    outliers_df = funds.find_outlier_trades(trades_df).select(
        "share_change", "lower_quartile", "upper_quartile"
    )
    assert collect_sorted(outliers_df) == [(11, 2, 4)]


def test_sales_match_only_prior_lots_in_fifo_order(activity):
    # 4 sold shares are unmatched; then 10 shares are held for 3 quarters and 2 for 1, leaving 3 unsold.
    holding_periods_df = positions.compute_holding_periods(
        activity(create_trade_history("AL", "A", -4, 10, None, 5, -12))
    )
    assert collect_sorted(holding_periods_df) == [
        ("AL", 12, 4, 3, pytest.approx(32 / 12))
    ]


def test_streak_spans_years_and_ends_at_net_zero_quarter(activity):
    offsetting_trades = [trade("AL", "B", 1, "buy", 2021, 1)]
    trades_df = activity(
        create_trade_history("AL", "A", None, 1, 1, 1, 1, -1),
        create_trade_history("AL", "B", *[-1] * 8),
        offsetting_trades,
    )
    assert collect_sorted(positions.find_trading_streaks(trades_df)) == [
        ("AL", "A", 2020, 2, "buy", 4, 4, True),
        ("AL", "B", 2020, 1, "sell", 4, -4, False),
    ]


def test_trailing_year_flow_counts_distinct_funds_within_window(activity):
    trades_df = activity(
        create_trade_history("AL", "A", 1, 1),
        create_trade_history("BI", "A", None, None, None, -5),
        create_trade_history("CE", "B", *[1] * 6),
    )
    flow_df = stocks.compute_trailing_year_flow(trades_df).filter("symbol = 'A'")
    assert [(row[4], row[6]) for row in collect_sorted(flow_df)] == [
        (1, 1),
        (2, 1),
        (2, 1),
        (-3, 2),
        (-4, 2),
        (-5, 1),
    ]


def test_contrarian_stats_exclude_own_trade_from_consensus(activity):
    trades_df = activity(
        create_trade_history("AL", "A", 1),
        create_trade_history("BI", "A", 1),
        create_trade_history("CE", "A", -900),
    )
    actual = collect_sorted(crowds.compute_contrarian_stats(trades_df))
    assert actual == [("AL", 0, 0, 1, None), ("BI", 0, 0, 1, None), ("CE", 0, 1, 0, 1)]


def test_clusters_similar_funds_transitively(activity):
    portfolios = {
        "D": "abc",
        "C": "bcd",
        "twin of C": "bcd",
        "B": "cde",
        "alone": "aez",
    }
    clusters_df = networks.cluster_similar_funds(
        activity(
            [trade(fund, s) for fund, symbols in portfolios.items() for s in symbols]
        )
    )
    assert collect_sorted(clusters_df) == [
        ("B", "B", 4, 2),
        ("C", "B", 4, 3),
        ("D", "B", 4, 2),
        ("alone", "alone", 1, 0),
        ("twin of C", "B", 4, 3),
    ]


@pytest.fixture
def companies(spark):
    rows = [
        ("A", "a", "Energy", "Oil"),
        ("B", "b", "Energy", "Gas"),
        ("C", "c", "Mining", None),
    ]
    return create_table_df(spark, COMPANIES, rows)


def test_sector_rotation_is_from_lowest_to_highest_net_flow(activity, companies):
    trades_df = activity(
        *(
            create_trade_history("AL", "A", -5, 1),
            create_trade_history("AL", "B", 2),
            create_trade_history("AL", "C", 4, 1),
            create_trade_history("AL", "UNLISTED", 99),
        ),
        *(create_trade_history("BI", "A", -1), create_trade_history("BI", "C", 6)),
        *(
            create_trade_history("CE", "A", -1),
            create_trade_history("CE", "UNLISTED", 6),
        ),
    )
    assert collect_sorted(sectors.compute_sector_rotation(trades_df, companies)) == [
        (2020, 1, "Energy", "Mining", 2, 3 + 1, 4 + 6)
    ]


def test_rollup_counts_distinct_funds_at_each_level(activity, companies):
    trades_df = activity(
        create_trade_history("AL", "A", 5, None, None, None, -2),
        create_trade_history("AL", "B", 1),
        create_trade_history("BI", "C", 7, 0),
    )
    metrics_by_group = {
        row[:4]: row[4:]
        for row in collect_sorted(sectors.build_industry_rollup(trades_df, companies))
    }
    assert len(metrics_by_group) == 3 + 5 + 7
    assert metrics_by_group["market", None, None, None] == (13, 2, 4, 2, 3)
    assert metrics_by_group["industry", "Energy", None, 2020] == (6, 0, 2, 1, 2)
    assert metrics_by_group["sub_industry", "Energy", "Oil", None] == (5, 2, 2, 1, 1)
    assert metrics_by_group["sub_industry", "Mining", "Unknown", 2020] == (
        7,
        0,
        1,
        1,
        1,
    )


def test_consensus_counts_funds_not_shares(activity, companies):
    net_changes_by_symbol = {
        "A": (1, 1, -900),
        "B": (1, 1, 1),
        "C": (5, -5),
        "D": (-1,),
    }
    histories = [
        create_trade_history(f"F{n}", symbol, net)
        for symbol, net_changes in net_changes_by_symbol.items()
        for n, net in enumerate(net_changes)
    ]
    offsetting_trades = create_trade_history("EVEN", "D", 3) + create_trade_history(
        "EVEN", "D", -3
    )
    assert collect_sorted(
        crowds.find_consensus_picks(activity(*histories, offsetting_trades), companies)
    ) == [
        (2020, 1, "A", "buy", 2, 2, 1, "Energy"),
        (2020, 1, "B", "buy", 1, 3, 0, "Energy"),
        (2020, 1, "D", "sell", 1, 0, 1, "Unknown"),
    ]


def test_buyer_is_new_once_and_continuing_only_in_consecutive_quarters(activity):
    trades_df = activity(
        create_trade_history("AL", "A", 1, 1, None, 1),
        create_trade_history("BI", "A", -1, 1),
        create_trade_history("BI", "A", None, 1),
    )
    assert collect_sorted(stocks.count_first_time_buyers(trades_df)) == [
        ("A", 2020, 1, 1, 1, 0, 1),
        ("A", 2020, 2, 2, 1, 1, 2),
        ("A", 2020, 4, 1, 0, 0, 2),
    ]


def test_adjustment_is_compared_with_previous_across_gaps(activity):
    trades_df = activity(
        create_trade_history("AL", "A", 5, None, -1),
        create_trade_history("AL", "B", 2, 3, 4),
        create_trade_history("AL", "B", None, -3),
    )
    assert collect_sorted(positions.count_portfolio_adjustments(trades_df)) == [
        ("AL", 2020, 1, 2, 0, 2, 0, 0),
        ("AL", 2020, 3, 1, 1, 0, 1, 1),
    ]


def test_holdings_are_inferred_from_percentages_and_propagated_to_other_quarters(spark):
    def create_labelled_trades(symbol, *changes):
        trades = create_trade_history("AL", symbol, *(net for net, _ in changes))
        return [(*row, label) for row, (_, label) in zip(trades, changes)]

    rows = [
        *create_labelled_trades(
            "A",
            (30, "Add"),
            (-20, "Reduce 0%"),
            (7, " Add 0.07%\n"),
            (-1, "sell"),
            (-5, "Sell 100.0%"),
        ),
        *create_labelled_trades(
            "B", (8, "Buy"), (1, f"Add 33.{'3' * 50}%"), (1, f"Add 50.{'0' * 50}1%")
        )
        * 2,
        *create_labelled_trades("C", (4, "Buy")),
        *create_labelled_trades("C", (5, "Buy")),
        *create_labelled_trades("D", (2**62, "Add 1%")),
    ]
    holdings_df = holdings.infer_holdings(
        spark.createDataFrame(rows, f"{ACTIVITY.ddl}, label string")
    )
    assert [(row[1], *row[4:]) for row in collect_sorted(holdings_df)] == [
        ("A", 30, 10_020, "carried"),
        ("A", -20, 10_000, "carried"),
        ("A", 7, 10_007, "stated"),
        ("A", -1, 10_006, "carried"),
        ("A", -5, 0, "stated"),
        ("B", 8, 8, "stated"),
        ("B", 1, 4, "stated"),
        ("B", 1, 2, "stated"),
        ("C", 9, None, "unknown"),
        ("D", 2**62, None, "unknown"),
    ]
