"""The views of ``activity`` that analyses start from."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fundflow.functions.measures import SIDES, net_shares
from fundflow.functions.periods import has_valid_period, period


def filter_by_values(
    activity: DataFrame, column: str, values: Collection[str] | None
) -> DataFrame:
    """The rows whose ``column`` is among ``values``; all rows if no selection is given."""
    return (
        activity if values is None else activity.filter(col(column).isin(list(values)))
    )


def is_valid_trade() -> Column:
    """Whether a row is a buy or sell of some shares of a named stock, by a named fund, in a real quarter."""
    return (
        col("fund_code").isNotNull()
        & col("symbol").isNotNull()
        & col("transaction_type").isin(*SIDES)
        & (col("share_change") > 0)
        & has_valid_period()
    )


def valid_trades(activity: DataFrame) -> DataFrame:
    """The valid rows, repeats included, each with its ``period``."""
    return activity.filter(is_valid_trade()).withColumn("period", period())


def get_invalid_trades(activity: DataFrame) -> DataFrame:
    """Exactly the rows that :func:`valid_trades` leaves out."""
    return activity.filter(~is_valid_trade().eqNullSafe(True))


def compute_quarterly_net_shares(activity: DataFrame) -> DataFrame:
    """``net_shares`` per fund, symbol and period with a valid trade.

    However often a fund trades a stock, this leaves one row per quarter, so a window over the pair is small.
    """
    return (
        valid_trades(activity)
        .groupBy("fund_code", "symbol", "period")
        .agg(net_shares())
    )


def get_latest_period(trades: DataFrame) -> Column:
    """The greatest ``period`` of ``trades`` as a literal, null if there are none. This runs a small job."""
    return lit(trades.agg(F.max("period")).first()[0]).cast("bigint")
