"""Fund activity per stock and its trends over time."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    posexplode,
    when,
)

from fundflow.analytics.dimensions import with_fund_name
from fundflow.analytics.trades import get_latest_period, filter_by_values, valid_trades
from fundflow.functions.measures import (
    BUY,
    buy_shares,
    n_trades,
    net_shares,
    sell_shares,
    sum_or_zero,
    total_shares,
)
from fundflow.functions.periods import QUARTERS_PER_YEAR, year_and_quarter
from fundflow.operators.joins import lookup
from fundflow.operators.ranking import top_k

_SYMBOL_FUND_KEYS = ["symbol", "fund_code"]


def _rank_top_traders(activity: DataFrame, k: int) -> DataFrame:
    totals = (
        activity.dropna(subset=_SYMBOL_FUND_KEYS)
        .groupBy(*_SYMBOL_FUND_KEYS)
        .agg(total_shares(), n_trades())
    )
    return top_k(
        totals, ["symbol"], [desc("total_shares"), "fund_code"], k, "fund_rank"
    )


def top_funds_per_symbol(
    activity: DataFrame,
    funds: DataFrame,
    symbols: Collection[str] | None = None,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` funds per stock by shares traded, breaking ties by ascending fund code."""
    with_names = with_fund_name(
        _rank_top_traders(filter_by_values(activity, "symbol", symbols), k),
        funds,
        costly=True,
    )
    return with_names.select(
        *_SYMBOL_FUND_KEYS, "fund", "fund_rank", "total_shares", "n_trades"
    )


def top_funds_timeline(
    activity: DataFrame, symbols: Collection[str] | None = None, k: int = 3
) -> DataFrame:
    """Aggregate quarterly buys and sells for each stock and fund pair in :func:`top_funds_per_symbol`."""
    trades = filter_by_values(activity, "symbol", symbols)
    top_fund_trades = lookup(
        trades,
        _rank_top_traders(trades, k).select(*_SYMBOL_FUND_KEYS),
        _SYMBOL_FUND_KEYS,
        "left_semi",
    )
    return top_fund_trades.groupBy(*_SYMBOL_FUND_KEYS, "year", "quarter").agg(
        buy_shares(), sell_shares(), net_shares(), n_trades()
    )


def count_first_time_buyers(activity: DataFrame) -> DataFrame:
    """Count buyers per stock and quarter: total, first-time, retained from the previous quarter, and cumulative."""
    buys = (
        valid_trades(activity)
        .filter(col("transaction_type") == BUY)
        .select(*_SYMBOL_FUND_KEYS, "period")
        .distinct()
    )
    gap = col("period") - lag("period").over(
        Window.partitionBy(*_SYMBOL_FUND_KEYS).orderBy("period")
    )
    quarterly = (
        buys.withColumn("gap", gap)
        .groupBy("symbol", "period")
        .agg(
            count("*").alias("n_buyers"),
            count_if(col("gap").isNull()).alias("n_new"),
            count_if(col("gap") == 1).alias("n_continuing"),
        )
    )
    buyers_to_date = (
        F.sum("n_new")
        .over(Window.partitionBy("symbol").orderBy("period"))
        .alias("buyers_to_date")
    )
    return quarterly.select(
        "symbol",
        *year_and_quarter(),
        "n_buyers",
        "n_new",
        "n_continuing",
        buyers_to_date,
    )


def compute_trailing_year_flow(activity: DataFrame) -> DataFrame:
    """Compute each stock's net flow, trade count and distinct fund count over a rolling four-quarter window.

    Each fund is counted only at its latest trade in the window. This makes the distinct count additive,
    so quarters are exploded only after aggregating across funds.
    """
    trades = valid_trades(activity)
    offsets = range(QUARTERS_PER_YEAR)
    by_fund = trades.groupBy(*_SYMBOL_FUND_KEYS, "period").agg(net_shares(), n_trades())
    gap_to_next = lead("period").over(
        Window.partitionBy(*_SYMBOL_FUND_KEYS).orderBy("period")
    ) - col("period")
    with_gaps = by_fund.withColumn(
        "until_next", coalesce(gap_to_next, lit(QUARTERS_PER_YEAR))
    )
    quarterly = with_gaps.groupBy("symbol", "period").agg(
        F.sum("net_shares").alias("net_shares"),
        F.sum("n_trades").alias("n_trades"),
        array(*(count_if(col("until_next") > offset) for offset in offsets)).alias(
            "funds_by_age"
        ),
    )
    exploded = quarterly.select("*", posexplode("funds_by_age").alias("age", "n_funds"))
    shifted = exploded.withColumn("period", col("period") + col("age"))
    measures = {
        "net_shares": sum_or_zero(when(col("age") == 0, col("net_shares"))),
        "trailing_net_shares": F.sum("net_shares"),
        "trailing_trades": F.sum("n_trades"),
        "trailing_funds": F.sum("n_funds"),
    }
    return (
        shifted.filter(col("period") <= get_latest_period(trades))
        .groupBy("symbol", "period")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select("symbol", *year_and_quarter(), *measures)
    )
