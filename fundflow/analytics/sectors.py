"""Trade flows at the market and industry level.

Window functions run over industries or sub-industries, after trades have been aggregated.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    min_by,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
)

from fundflow.analytics.dimensions import UNKNOWN, with_company, with_industry
from fundflow.analytics.trades import filter_by_values, valid_trades
from fundflow.functions.measures import (
    buy_shares,
    n_trades,
    net_shares,
    sell_shares,
    total_shares,
)
from fundflow.functions.periods import has_valid_period, period


def compute_quarterly_trend(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate buys and sells per quarter, optionally also grouping by the columns in ``by``.

    ``net_change`` is relative to the previous calendar quarter, which counts as 0 if it has no trades.
    """
    active_funds = count_distinct("fund_code").alias("active_funds")
    grouped = activity.filter(has_valid_period()).groupBy(*by, "year", "quarter")
    quarterly = grouped.agg(
        buy_shares(), sell_shares(), net_shares(), n_trades(), active_funds
    )
    # Emit each quarter's net twice: added to its own change and subtracted from the next quarter's.
    contributions = quarterly.select(
        "*", posexplode(array("net_shares", -col("net_shares"))).alias("ahead", "entry")
    )
    changes = contributions.groupBy(*by, period() + col("ahead")).agg(
        F.max(when(col("ahead") == 0, struct(*quarterly.columns))).alias("own"),
        F.sum("entry").alias("net_change"),
    )
    return changes.dropna(subset="own").select("own.*", "net_change")


def compute_sector_trend(activity: DataFrame, companies: DataFrame) -> DataFrame:
    """Aggregate buys, sells and net flow per industry and quarter."""
    grouped = with_industry(activity.filter(has_valid_period()), companies).groupBy(
        "industry", "year", "quarter"
    )
    return grouped.agg(buy_shares(), sell_shares(), net_shares(), n_trades())


def industry_breakdown(
    activity: DataFrame, companies: DataFrame, fund_codes: Collection[str] | None = None
) -> DataFrame:
    """Compute shares traded per sub-industry and their fraction of the industry total."""
    by_symbol = (
        filter_by_values(activity, "fund_code", fund_codes)
        .groupBy("symbol")
        .agg(total_shares(), n_trades())
    )
    grouped = with_company(by_symbol, companies, costly=True).groupBy(
        "industry", "sub_industry"
    )
    totals = grouped.agg(
        F.sum("total_shares").alias("total_shares"), F.sum("n_trades").alias("n_trades")
    )
    industry_shares = F.sum("total_shares").over(Window.partitionBy("industry"))
    return totals.withColumn(
        "industry_fraction", try_divide("total_shares", industry_shares)
    )


def compute_fund_specialization(activity: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each industry's fraction of a fund's traded shares and its rank within the fund."""
    enriched = with_industry(activity.dropna(subset="fund_code"), companies)
    totals = enriched.groupBy("fund_code", "industry").agg(total_shares(), n_trades())
    fund_window = Window.partitionBy("fund_code")
    return totals.withColumns(
        {
            "fund_fraction": try_divide(
                "total_shares", F.sum("total_shares").over(fund_window)
            ),
            "industry_rank": row_number().over(
                fund_window.orderBy(desc("total_shares"), "industry")
            ),
        }
    )


def compute_sector_rotation(activity: DataFrame, companies: DataFrame) -> DataFrame:
    """Count funds per quarter whose largest net sale was in one industry and largest net purchase in another."""
    enriched = with_industry(valid_trades(activity), companies).filter(
        col("industry") != UNKNOWN
    )
    net_flows = enriched.groupBy("fund_code", "year", "quarter", "industry").agg(
        net_shares()
    )
    net = col("net_shares")
    largest_flows = net_flows.groupBy("fund_code", "year", "quarter").agg(
        min_by("industry", struct(net, "industry")).alias("from_industry"),
        min_by("industry", struct(-net, "industry")).alias("to_industry"),
        F.max(-net).alias("sold"),
        F.max(net).alias("bought"),
    )
    rotations = largest_flows.filter((col("sold") > 0) & (col("bought") > 0))
    return rotations.groupBy("year", "quarter", "from_industry", "to_industry").agg(
        count("*").alias("n_funds"),
        F.sum("sold").alias("shares_out"),
        F.sum("bought").alias("shares_in"),
    )


def build_industry_rollup(activity: DataFrame, companies: DataFrame) -> DataFrame:
    """Roll up totals by market, industry and sub-industry, per year and across all years (null ``year``).

    Two distinct counts over six grouping sets would expand every trade into eighteen rows. Instead, trades are
    pre-aggregated to one row per stock and year, and to one row per fund, sub-industry and year.
    """
    trades = valid_trades(activity)
    group_keys = ["industry", "sub_industry", "year"]
    sums = [
        F.sum(name).alias(name) for name in ("buy_shares", "sell_shares", "n_trades")
    ]

    stock_totals = trades.groupBy("symbol", "year").agg(
        buy_shares(), sell_shares(), n_trades()
    )
    stock_totals = with_company(stock_totals, companies, costly=True)
    totals = _group_by_industry_levels(stock_totals).agg(
        *sums, count_distinct("symbol").alias("n_symbols")
    )
    active_funds = with_company(
        trades.select("symbol", "year", "fund_code"), companies
    ).select(*group_keys, "fund_code")
    fund_counts = _group_by_industry_levels(active_funds.distinct()).agg(
        count_distinct("fund_code").alias("n_funds")
    )

    level = when(col("industry").isNull(), "market").when(
        col("sub_industry").isNull(), "industry"
    )
    combined = totals.unionByName(fund_counts, allowMissingColumns=True)
    return combined.groupBy(
        level.otherwise("sub_industry").alias("level"), *group_keys
    ).agg(
        *sums, F.max("n_funds").alias("n_funds"), F.max("n_symbols").alias("n_symbols")
    )


def _group_by_industry_levels(df: DataFrame) -> GroupedData:
    levels = [[], ["industry"], ["industry", "sub_industry"]]
    return df.groupingSets(
        levels + [[*level, "year"] for level in levels],
        "industry",
        "sub_industry",
        "year",
    )
