"""Infer holdings, which are not stored in any table, from the percentages reported on trade pages."""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ArrowUDFType,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    count,
    first,
    last,
    length,
    lit,
    nullif,
    regexp_extract,
    repeat,
    replace,
    try_add,
    try_divide,
    try_subtract,
    when,
)

from fundflow.functions.measures import net_shares
from fundflow.scratch import materialize

_PERCENT_LABEL_PATTERN = r"\A(Add|Reduce|Sell) ((?=[0-9.]*[1-9])[0-9]+(?:\.[0-9]+)?)%\z"
_POSITION_QUARTER_KEYS = ["fund_code", "symbol", "year", "quarter"]


def infer_holdings(labelled_trades: DataFrame) -> DataFrame:
    """Infer each fund's ``holding`` of a stock after every quarter it traded it, from trades with a ``label``.

    A quarter with a single trade can state the holding: ``Buy`` opens a position, and ``Add p%``, ``Reduce p%`` and
    ``Sell p%`` give the trade as a percentage of the prior position. Other quarters are forward-filled from the
    nearest stated holding, or else backfilled, and adjusted by the net shares in between. ``basis`` is ``stated``,
    ``carried`` or ``unknown``. Identical trades are deduplicated, and those without a positive amount are dropped.
    """
    label = btrim("label", lit(" \t\n\x0b\x0c\r"))
    trades = (
        labelled_trades.filter(col("share_change") > 0)
        .withColumn("label", label)
        .distinct()
    )
    single_trade_label = when(count("*") == 1, F.min("label")).alias("label")
    quarterly = trades.groupBy(*_POSITION_QUARTER_KEYS).agg(
        net_shares(), F.min("share_change").alias("shares"), single_trade_label
    )
    action = regexp_extract("label", _PERCENT_LABEL_PATTERN, 1)
    shares = col("shares")
    prior_position = col("before")
    stated_holding = when(col("label") == "Buy", shares).otherwise(
        try_add(prior_position, when(action == "Add", shares).otherwise(-shares))
    )

    # Each stated holding implies an opening balance. Adding any quarter's running total gives that quarter's holding.
    running_window = Window.partitionBy("fund_code", "symbol").orderBy(
        "year", "quarter"
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = _with_prior_position(materialize(quarterly)).withColumn(
        "total", F.sum("net_shares").over(running_window)
    )
    opening_balance = try_subtract(stated_holding, "total")
    filled_balance = coalesce(
        last(opening_balance, True).over(running_window),
        first(opening_balance, True).over(full_window),
    )
    basis = (
        when(stated_holding.isNotNull(), "stated")
        .when(filled_balance.isNotNull(), "carried")
        .otherwise("unknown")
    )
    return totals.select(
        *_POSITION_QUARTER_KEYS,
        "net_shares",
        try_add(filled_balance, "total").alias("holding"),
        basis.alias("basis"),
    )


def _with_prior_position(quarterly: DataFrame) -> DataFrame:
    """Add ``before``: ``100 * shares`` floor-divided by the label's percentage, using exact arithmetic."""
    percent = nullif(regexp_extract("label", _PERCENT_LABEL_PATTERN, 2), lit(""))
    n_decimals = length(regexp_extract(percent, r"\.(.*)", 1))
    numerator = _to_wide_decimal(
        concat(col("shares").cast("string"), repeat(lit("0"), n_decimals + 2))
    )
    denominator = _to_wide_decimal(replace(percent, lit("."), lit("")))
    quotient = try_divide(numerator - numerator % denominator, denominator).try_cast(
        "bigint"
    )
    fits_in_decimal = percent.isNull() | (
        numerator.isNotNull() & denominator.isNotNull()
    )
    if quarterly.filter(~fits_in_decimal).isEmpty():
        return quarterly.withColumn("before", quotient)

    @arrow_udf("string", ArrowUDFType.SCALAR)
    def divide_arbitrary_precision(shares, percents):
        pairs = zip(shares.to_pylist(), percents.to_pylist())
        return pa.array(
            [str(100 * n // Fraction(percent)) for n, percent in pairs], pa.string()
        )

    overflow_rows = quarterly.filter(~fits_in_decimal).withColumn(
        "before", divide_arbitrary_precision("shares", percent).try_cast("bigint")
    )
    return (
        quarterly.filter(fits_in_decimal)
        .withColumn("before", quotient)
        .union(overflow_rows)
    )


def _to_wide_decimal(digits: Column) -> Column:
    return digits.try_cast("decimal(38, 0)")
