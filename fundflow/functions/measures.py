"""Aggregate expressions shared across reports, aliased to their standard column names.

Sell amounts are stored unsigned. Duplicate rows are counted, null amounts are ignored and an empty sum is 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

BUY, SELL = SIDES = ("buy", "sell")


def sum_or_zero(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def _side_shares(side: str) -> Column:
    return sum_or_zero(when(col("transaction_type") == side, col("share_change")))


def total_shares() -> Column:
    """Return the total shares traded across buys and sells."""
    return sum_or_zero("share_change").alias("total_shares")


def buy_shares() -> Column:
    """Return the total shares bought."""
    return _side_shares(BUY).alias("buy_shares")


def sell_shares() -> Column:
    """Return the total shares sold."""
    return _side_shares(SELL).alias("sell_shares")


def net_shares() -> Column:
    """Return shares bought minus shares sold."""
    return (_side_shares(BUY) - _side_shares(SELL)).alias("net_shares")


def n_trades() -> Column:
    """Return the number of reported trades."""
    return count("*").alias("n_trades")


def trade_direction(net_amount: Column) -> Column:
    """Map a non-zero net amount to ``buy`` if positive or ``sell`` if negative."""
    return when(net_amount > 0, BUY).otherwise(SELL).alias("direction")
