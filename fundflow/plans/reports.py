"""Reports over stored trades. See :mod:`fundflow.analytics` for exact definitions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from fundflow.analytics import (
    crowds,
    funds,
    holdings,
    networks,
    positions,
    sectors,
    sketches,
    stocks,
)
from fundflow.extract import activity, constituents, directory
from fundflow.scratch import materialize
from fundflow.sources.tables import Inputs
from fundflow.sources.warehouse import Warehouse

Selection = Collection[str] | None


def top_funds(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` funds by shares traded, with their names."""
    inputs = Inputs(spark, data_dir)
    return funds.top_funds(inputs.activity, inputs.funds, n)


def pages_to_top_funds(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Compute the most active funds and each one's most traded industry directly from saved pages."""
    inputs = Inputs(spark, data_dir)
    listed_funds = materialize(
        directory.funds(directory.latest_pages(inputs.manager_pages))
    )
    index_pages = constituents.latest_pages(inputs.index_pages, inputs.table_sources)
    trades = activity.trades(
        materialize(activity.latest_pages(inputs.activity_pages, listed_funds))
    )
    return funds.get_top_funds_with_industry(
        trades, listed_funds, materialize(constituents.companies(index_pages)), n
    )


def fund_quarterly_activity(
    spark: SparkSession, data_dir: str, fund_codes: Selection = None
) -> DataFrame:
    """Aggregate buys and sells per fund and quarter."""
    return funds.fund_quarterly_activity(Inputs(spark, data_dir).activity, fund_codes)


def fund_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all funds by shares traded per quarter and compute their rank changes."""
    return funds.compute_fund_rank_changes(Inputs(spark, data_dir).activity)


def fund_size_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fund's trading activity with its portfolio value and stock count from the directory."""
    inputs = Inputs(spark, data_dir)
    entries = directory.entries(directory.latest_pages(inputs.manager_pages))
    return funds.compare_fund_size_and_activity(entries, inputs.activity)


def fund_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of each fund's yearly trading across stocks."""
    return funds.compute_fund_concentration(Inputs(spark, data_dir).activity)


def unusual_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers far above their fund's typical trade size, which may indicate high conviction or data errors."""
    return funds.find_outlier_trades(Inputs(spark, data_dir).activity)


def position_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positions opened, increased, reduced and closed per fund and quarter, using labels on saved pages."""
    inputs = Inputs(spark, data_dir)
    pages = activity.latest_pages(inputs.activity_pages, inputs.funds, with_cells=True)
    return funds.count_position_actions(activity.trades(pages, activity.trade_label()))


def implied_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer shares held per fund and stock over time from the percentages on saved pages."""
    inputs = Inputs(spark, data_dir)
    pages = activity.latest_pages(inputs.activity_pages, inputs.funds, with_cells=True)
    return holdings.infer_holdings(activity.trades(pages, activity.trade_label()))


def top_funds_per_symbol(
    spark: SparkSession, data_dir: str, symbols: Selection = None
) -> DataFrame:
    """Return the top three funds by shares traded for each stock."""
    inputs = Inputs(spark, data_dir)
    return stocks.top_funds_per_symbol(inputs.activity, inputs.funds, symbols)


def top_funds_timeline(
    spark: SparkSession, data_dir: str, symbols: Selection = None
) -> DataFrame:
    """Return quarterly buys and sells for each stock's top three funds."""
    return stocks.top_funds_timeline(Inputs(spark, data_dir).activity, symbols)


def first_time_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time and returning buyers per stock and quarter."""
    return stocks.count_first_time_buyers(Inputs(spark, data_dir).activity)


def trailing_year_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's net flow and active fund count over a rolling four-quarter window."""
    return stocks.compute_trailing_year_flow(Inputs(spark, data_dir).activity)


def quarterly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate market-wide buys and sells per quarter, with quarter-over-quarter changes."""
    return sectors.compute_quarterly_trend(Inputs(spark, data_dir).activity)


def sector_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buys, sells and net flow per industry and quarter."""
    inputs = Inputs(spark, data_dir)
    return sectors.compute_sector_trend(inputs.activity, inputs.companies)


def industry_breakdown(
    spark: SparkSession, data_dir: str, fund_codes: Selection = None
) -> DataFrame:
    """Compute each sub-industry's shares traded and its fraction of the industry total."""
    inputs = Inputs(spark, data_dir)
    return sectors.industry_breakdown(inputs.activity, inputs.companies, fund_codes)


def fund_specialization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank industries by their fraction of each fund's traded shares to show its specialization."""
    inputs = Inputs(spark, data_dir)
    return sectors.compute_fund_specialization(inputs.activity, inputs.companies)


def sector_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report funds rotating from one industry into another, per quarter."""
    inputs = Inputs(spark, data_dir)
    return sectors.compute_sector_rotation(inputs.activity, inputs.companies)


def industry_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals at the market, industry and sub-industry levels, per year and overall."""
    inputs = Inputs(spark, data_dir)
    return sectors.build_industry_rollup(inputs.activity, inputs.companies)


def cumulative_position(
    spark: SparkSession, data_dir: str, fund_codes: Selection = None
) -> DataFrame:
    """Compute the cumulative position per fund and stock over time."""
    return positions.cumulative_position(Inputs(spark, data_dir).activity, fund_codes)


def portfolio_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly traded stocks, same-direction continuations and reversals per fund and quarter."""
    return positions.count_portfolio_adjustments(Inputs(spark, data_dir).activity)


def trading_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buy or sell streaks of at least a year per fund and stock, and whether a reversal followed."""
    return positions.find_trading_streaks(Inputs(spark, data_dir).activity)


def holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's holding periods by matching sales to earlier purchases in FIFO order."""
    return positions.compute_holding_periods(Inputs(spark, data_dir).activity)


def consensus_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's ten most bought and ten most sold stocks by fund count."""
    inputs = Inputs(spark, data_dir)
    return crowds.find_consensus_picks(inputs.activity, inputs.companies)


def contrarian_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each fund trades against the majority of other funds in the same stock and quarter."""
    return crowds.compute_contrarian_stats(Inputs(spark, data_dir).activity)


def stock_herding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure herding: whether funds trade a stock in the same direction more than expected by chance."""
    return crowds.compute_stock_herding(Inputs(spark, data_dir).activity)


def similar_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of funds with a high overlap in traded stocks."""
    return networks.find_similar_funds(Inputs(spark, data_dir).activity)


def approx_nearest_funds(
    spark: SparkSession, data_dir: str, exact: bool = False
) -> DataFrame:
    """Find up to five nearest neighbors per fund, sacrificing some recall for speed unless ``exact`` is set."""
    return networks.find_nearest_funds(Inputs(spark, data_dir).activity, exact=exact)


def fund_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster funds into connected components, linking those with a high overlap in traded stocks."""
    return networks.cluster_similar_funds(Inputs(spark, data_dir).activity)


def follower_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds that repeat another fund's trades with a one-quarter lag."""
    return networks.find_follower_funds(Inputs(spark, data_dir).activity)


def co_bought_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock pairs that several funds bought in the same quarter, with their lift over chance."""
    return networks.find_co_bought_stocks(Inputs(spark, data_dir).activity)


def fund_stock_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stocks by the funds that accumulated them, and funds by the stocks they accumulated."""
    return networks.compute_fund_stock_influence(Inputs(spark, data_dir).activity)


def crowded_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dense core of the bipartite fund-stock graph of accumulated positions."""
    return networks.find_bipartite_core(Inputs(spark, data_dir).activity)


def approx_active_funds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the compact ``fund_sketches`` table and estimate distinct funds per industry from the sketches alone."""
    inputs = Inputs(spark, data_dir)
    quarterly_sketches = sketches.fund_sketches(inputs.activity, inputs.companies)
    return sketches.approx_active_funds(
        Warehouse(spark, warehouse_dir).replace("fund_sketches", quarterly_sketches)
    )


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade size quantiles per industry, year and side."""
    inputs = Inputs(spark, data_dir)
    return sketches.approx_trade_size_quantiles(inputs.activity, inputs.companies)


def approx_most_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's most frequently traded stocks (heavy hitters) without keeping a counter per stock."""
    return sketches.approx_most_traded(Inputs(spark, data_dir).activity)
