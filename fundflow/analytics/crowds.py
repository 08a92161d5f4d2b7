"""Consensus and herding metrics. Each fund counts once per stock and quarter, by the sign of its net shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, signum, try_divide

from fundflow.analytics.dimensions import with_industry
from fundflow.analytics.trades import compute_quarterly_net_shares
from fundflow.functions.measures import trade_direction
from fundflow.functions.periods import year_and_quarter
from fundflow.functions.probability import binomial_mean_deviation
from fundflow.operators.joins import lookup
from fundflow.operators.ranking import top_k
from fundflow.scratch import materialize


def get_net_trade_directions(activity: DataFrame) -> DataFrame:
    """Return ``stance`` per fund, symbol and period: 1 for a net buyer, -1 for a net seller. Zero nets are omitted."""
    net_trades = compute_quarterly_net_shares(activity).filter(col("net_shares") != 0)
    return net_trades.withColumn("stance", signum("net_shares").cast("int"))


def _count_buyers_and_sellers(directions: DataFrame) -> DataFrame:
    return directions.groupBy("symbol", "period").agg(
        count_if(col("stance") > 0).alias("n_buyers"),
        count_if(col("stance") < 0).alias("n_sellers"),
        count("*").alias("n_funds"),
        F.sum("stance").alias("margin"),
    )


def find_consensus_picks(
    activity: DataFrame, companies: DataFrame, k: int = 10
) -> DataFrame:
    """Return each quarter's top ``k`` stocks per direction, ranked by the margin between buyer and seller counts."""
    margin = col("margin")
    candidates = (
        _count_buyers_and_sellers(get_net_trade_directions(activity))
        .filter(margin != 0)
        .select("*", trade_direction(margin))
    )
    picks = top_k(
        candidates,
        ["period", "direction"],
        [F.abs(margin).desc(), "symbol"],
        k,
        "pick_rank",
    )
    return with_industry(picks, companies, costly=True).select(
        *year_and_quarter(),
        "symbol",
        "direction",
        "pick_rank",
        "n_buyers",
        "n_sellers",
        "industry",
    )


def compute_contrarian_stats(activity: DataFrame) -> DataFrame:
    """Count how often each fund trades with or against the majority of other funds in a stock and quarter."""
    directions = materialize(get_net_trade_directions(activity).drop("net_shares"))
    with_margin = lookup(
        directions,
        _count_buyers_and_sellers(directions).select("symbol", "period", "margin"),
        ["symbol", "period"],
        "inner",
    )
    agreement = (col("margin") - col("stance")) * col("stance")
    counts = with_margin.groupBy("fund_code").agg(
        count_if(agreement > 0).alias("n_with"),
        count_if(agreement < 0).alias("n_against"),
        count_if(agreement == 0).alias("n_undecided"),
    )
    n_decided = col("n_with") + col("n_against")
    return counts.withColumn("contrarian_ratio", try_divide("n_against", n_decided))


def compute_stock_herding(activity: DataFrame, min_funds: int = 5) -> DataFrame:
    """Compute the two terms of the Lakonishok, Shleifer and Vishny (1992) herding measure.

    ``observed_gap`` is the absolute difference between a stock's buyer ratio and the market's in that quarter.
    ``expected_gap`` is the expected value of that difference if the stock's funds traded independently.
    """
    counts = materialize(
        _count_buyers_and_sellers(get_net_trade_directions(activity)).select(
            "symbol", "period", "n_funds", "n_buyers"
        )
    )
    market = counts.groupBy("period").agg(
        (F.sum("n_buyers") / F.sum("n_funds")).alias("market_ratio")
    )
    n_funds = col("n_funds")
    market_ratio = col("market_ratio")
    return lookup(
        counts.filter(n_funds >= min_funds), market, ["period"], "inner"
    ).select(
        "symbol",
        *year_and_quarter(),
        "n_funds",
        "n_buyers",
        "market_ratio",
        F.abs(col("n_buyers") / n_funds - market_ratio).alias("observed_gap"),
        binomial_mean_deviation(n_funds, market_ratio).alias("expected_gap"),
    )
