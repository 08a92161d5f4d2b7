"""Position changes over time, per fund and stock.

Windows are partitioned by fund and stock after aggregating by quarter or year, so partition size is bounded
by the number of periods.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    signum,
    try_divide,
)

from fundflow.analytics.trades import filter_by_values, compute_quarterly_net_shares
from fundflow.functions.measures import trade_direction, n_trades, net_shares
from fundflow.functions.periods import year_and_quarter

_POSITION_KEYS = ["fund_code", "symbol"]


def cumulative_position(
    activity: DataFrame, fund_codes: Collection[str] | None = None
) -> DataFrame:
    """Compute net shares per fund, stock and year, with a running total from the start of the data (not a holding)."""
    trades = filter_by_values(activity, "fund_code", fund_codes).dropna(
        subset=[*_POSITION_KEYS, "year"]
    )
    yearly = trades.groupBy(*_POSITION_KEYS, "year").agg(net_shares(), n_trades())
    running_window = Window.partitionBy(*_POSITION_KEYS).orderBy("year")
    return yearly.withColumn(
        "cumulative_net_shares", F.sum("net_shares").over(running_window)
    )


def count_portfolio_adjustments(activity: DataFrame) -> DataFrame:
    """Count the stocks each fund net bought or net sold per quarter, by type of adjustment.

    A stock is new if the fund has no earlier net trade in it. Otherwise the trade continues or reverses the last one.
    """
    side = signum("net_shares")
    agreement = side * lag(side).over(
        Window.partitionBy(*_POSITION_KEYS).orderBy("period")
    )
    adjustments = (
        compute_quarterly_net_shares(activity)
        .filter(side != 0)
        .withColumn("agreement", agreement)
    )
    return adjustments.groupBy("fund_code", *year_and_quarter()).agg(
        count_if(side > 0).alias("n_bought"),
        count_if(side < 0).alias("n_sold"),
        count_if(col("agreement").isNull()).alias("n_new"),
        count_if(col("agreement") > 0).alias("n_continued"),
        count_if(col("agreement") < 0).alias("n_reversed"),
    )


def find_trading_streaks(activity: DataFrame, min_quarters: int = 4) -> DataFrame:
    """Find streaks of consecutive net-buy or net-sell quarters, flagging those reversed in the next quarter."""
    position_window = Window.partitionBy(*_POSITION_KEYS).orderBy("period")
    current_period = col("period")
    sign = signum("net_shares")
    continues_streak = (
        lag(current_period).over(position_window) == current_period - 1
    ) & (lag(sign).over(position_window) == sign)
    reverses_next = (
        lead(current_period).over(position_window) == current_period + 1
    ) & (lead(sign).over(position_window) == -sign)

    quarterly = compute_quarterly_net_shares(activity).filter(sign != 0)
    flagged = quarterly.withColumns(
        {
            "starts": ~continues_streak.eqNullSafe(True),
            "turns": reverses_next.eqNullSafe(True),
        }
    )
    with_streak_id = flagged.withColumn(
        "streak", count_if("starts").over(position_window)
    )
    streaks = with_streak_id.groupBy(*_POSITION_KEYS, "streak").agg(
        F.min("period").alias("period"),
        count("*").cast("int").alias("n_quarters"),
        F.sum("net_shares").alias("net_shares"),
        bool_or("turns").alias("reversed"),
    )
    return streaks.filter(col("n_quarters") >= min_quarters).select(
        *_POSITION_KEYS,
        *year_and_quarter(prefix="start_"),
        trade_direction(col("net_shares")),
        "n_quarters",
        "net_shares",
        "reversed",
    )


def compute_holding_periods(activity: DataFrame) -> DataFrame:
    """Compute each fund's mean holding period by matching sales to earlier purchases in FIFO order.

    No lot queue is needed. Unmatched sales equal the amount by which the running net falls to a new minimum
    below zero, and the shares still open at the end are the most recently bought. Total holding time is then
    the sum of the matched shares' sale periods minus the sum of their purchase periods.
    """
    position_window = Window.partitionBy(*_POSITION_KEYS)
    running_window = position_window.orderBy("period")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    zero = lit(0)
    net = col("net_shares")
    running_net = col("running")
    bought = greatest(net, zero)
    sold = greatest(-net, zero)

    quarterly = compute_quarterly_net_shares(activity).withColumns(
        {
            "running": F.sum(net).over(running_window),
            "bought_later": F.sum(bought).over(position_window)
            - F.sum(bought).over(running_window),
        }
    )
    open_at_end = F.sum(net).over(position_window) - least(
        F.min(running_net).over(position_window), zero
    )
    allocated = quarterly.withColumns(
        {
            "unmatched": greatest(
                least(F.min(running_net).over(preceding_window), zero) - running_net,
                zero,
            ),
            "still_open": least(
                greatest(open_at_end - col("bought_later"), zero), bought
            ),
        }
    )
    matched_sells = sold - col("unmatched")
    matched_buys = bought - col("still_open")
    share_quarters = F.sum(
        (matched_sells - matched_buys).cast("decimal(19, 0)") * col("period")
    )
    return allocated.groupBy("fund_code").agg(
        F.sum(matched_sells).alias("matched_shares"),
        F.sum("unmatched").alias("unmatched_shares"),
        F.sum("still_open").alias("open_shares"),
        try_divide(share_quarters.cast("double"), F.sum(matched_sells)).alias(
            "mean_quarters_held"
        ),
    )
