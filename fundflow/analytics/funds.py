"""Trading volume and behaviour metrics per fund."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    regexp_extract,
    struct,
    try_add,
    try_divide,
    try_multiply,
)

from fundflow.analytics.dimensions import get_fund_names, with_industry
from fundflow.analytics.trades import filter_by_values, valid_trades
from fundflow.functions.measures import buy_shares, n_trades, sell_shares, total_shares
from fundflow.functions.numbers import plain_count, whole_dollars
from fundflow.functions.periods import has_valid_period, year_and_quarter
from fundflow.operators.joins import lookup
from fundflow.operators.quantiles import exact_quantiles
from fundflow.operators.ranking import first_per_key, rank_within, top_k

# Maps the first word of a trade's label on the source site to its count column.
POSITION_ACTIONS = {
    "Buy": "n_opened",
    "Add": "n_added",
    "Reduce": "n_reduced",
    "Sell": "n_closed",
}


def top_funds(activity: DataFrame, funds: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` funds by shares traded across all sides and dates, breaking ties by ascending fund code."""
    totals = (
        activity.dropna(subset="fund_code").groupBy("fund_code").agg(total_shares())
    )
    return _select_top_funds(totals, funds, n)


def get_top_funds_with_industry(
    activity: DataFrame, funds: DataFrame, companies: DataFrame, n: int = 20
) -> DataFrame:
    """Return the funds from :func:`top_funds` with their trade count and top industry by shares traded."""
    enriched = with_industry(activity.dropna(subset="fund_code"), companies)
    by_industry = enriched.groupBy("fund_code", "industry").agg(
        total_shares(), n_trades()
    )
    totals = by_industry.groupBy("fund_code").agg(
        F.sum("total_shares").alias("total_shares"),
        F.sum("n_trades").alias("n_trades"),
        min_by("industry", struct(-col("total_shares"), "industry")).alias(
            "top_industry"
        ),
        F.max("total_shares").alias("top_industry_shares"),
    )
    return _select_top_funds(totals, funds, n)


def _select_top_funds(totals: DataFrame, funds: DataFrame, n: int) -> DataFrame:
    with_names = totals.join(get_fund_names(funds), "fund_code", "left")
    projected = with_names.select(
        "fund_code", "fund", *totals.drop("fund_code").columns
    )
    return projected.orderBy(desc("total_shares"), "fund_code").limit(n)


def fund_quarterly_activity(
    activity: DataFrame, fund_codes: Collection[str] | None = None
) -> DataFrame:
    """Aggregate buys and sells per fund and quarter. Null keys and invalid quarters form their own groups."""
    grouped = filter_by_values(activity, "fund_code", fund_codes).groupBy(
        "fund_code", "year", "quarter"
    )
    return grouped.agg(buy_shares(), sell_shares(), total_shares(), n_trades())


def fund_summary(activity: DataFrame) -> DataFrame:
    """Apply :func:`fund_quarterly_activity` to batch or streaming rows with a fund code and valid period."""
    return fund_quarterly_activity(
        activity.filter(col("fund_code").isNotNull() & has_valid_period())
    )


def quarterly_leaders(
    summary: DataFrame, fund_names: DataFrame, n: int = 20
) -> DataFrame:
    """Return each quarter's top ``n`` funds by shares traded from the output of :func:`fund_summary`.

    ``fund_names`` must have at most one row per fund.
    """
    top_funds = top_k(
        summary,
        ["year", "quarter"],
        [desc("total_shares"), "fund_code"],
        n,
        "fund_rank",
    )
    with_names = top_funds.join(fund_names, "fund_code", "left")
    return with_names.select(
        "year", "quarter", "fund_code", "fund", "fund_rank", "total_shares", "n_trades"
    )


def compute_fund_rank_changes(activity: DataFrame) -> DataFrame:
    """Rank funds by shares traded in each quarter and compute the change from the previous calendar quarter."""
    totals = valid_trades(activity).groupBy("period", "fund_code").agg(total_shares())
    ranked = rank_within(totals, ["period"], "total_shares", descending=True)
    previous_quarter_window = (
        Window.partitionBy("fund_code").orderBy("period").rangeBetween(-1, -1)
    )
    return ranked.select(
        *year_and_quarter(),
        "fund_code",
        "total_shares",
        col("first_rank").alias("fund_rank"),
        F.max("first_rank").over(previous_quarter_window).alias("previous_rank"),
    ).withColumn("places_gained", col("previous_rank") - col("fund_rank"))


def count_trades_by_fund(activity: DataFrame) -> DataFrame:
    """Return ``n_trades`` per ``fund_code``."""
    return activity.groupBy("fund_code").agg(n_trades())


def compare_fund_size_and_activity(
    directory_entries: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return each listed fund's trade count and portfolio size, for comparing large and small funds.

    ``size_percentile`` is the fraction of funds with a known portfolio value that are no larger than this one.
    """
    listed_funds = first_per_key(
        directory_entries.dropna(subset="id"), ["id"], ["url", "row_pos"]
    ).select(
        col("id").alias("fund_code"),
        whole_dollars(col("portfolio_value")).alias("portfolio_usd"),
        plain_count(col("n_stocks")).alias("n_stocks"),
    )
    with_counts = listed_funds.join(
        count_trades_by_fund(activity), "fund_code", "left"
    ).fillna({"n_trades": 0})
    with_value_flag = with_counts.withColumn(
        "is_valued", col("portfolio_usd").isNotNull()
    )
    return rank_within(with_value_flag, ["is_valued"], "portfolio_usd").select(
        *with_counts.columns,
        try_divide("n_trades", "n_stocks").alias("trades_per_stock"),
        (col("last_rank") / col("group_size")).alias("size_percentile"),
    )


def compute_fund_concentration(activity: DataFrame) -> DataFrame:
    """Compute trading concentration per fund and year: the Herfindahl index and the top five stocks' volume share."""
    group_keys = ["fund_code", "year"]
    stock_totals = (
        valid_trades(activity).groupBy(*group_keys, "symbol").agg(total_shares())
    )
    yearly_totals = stock_totals.groupBy(*group_keys).agg(
        count("*").alias("n_symbols"),
        F.sum("total_shares").alias("year_shares"),
        F.sum(col("total_shares") ** 2).alias("squares"),
    )
    top5_totals = (
        top_k(stock_totals, group_keys, [desc("total_shares"), "symbol"], 5)
        .groupBy(*group_keys)
        .agg(
            min_by("symbol", "rank").alias("top_symbol"),
            F.sum("total_shares").alias("top5_shares"),
        )
    )
    return yearly_totals.join(top5_totals, group_keys).select(
        *group_keys,
        "n_symbols",
        (col("squares") / col("year_shares") ** 2).alias("concentration"),
        "top_symbol",
        (col("top5_shares") / col("year_shares")).alias("top5_fraction"),
    )


def find_outlier_trades(activity: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return trades more than ``iqr_multiplier`` interquartile ranges above their fund's upper quartile."""
    trades = valid_trades(activity)
    probabilities = {"lower_quartile": 0.25, "upper_quartile": 0.75}
    quartiles = exact_quantiles(trades, ["fund_code"], "share_change", probabilities)
    iqr = col("upper_quartile") - col("lower_quartile")
    upper_bound = try_add("upper_quartile", try_multiply(iqr, lit(iqr_multiplier)))
    outliers = lookup(trades, quartiles, ["fund_code"], "inner").filter(
        col("share_change") > upper_bound
    )
    return outliers.select(*activity.columns, *probabilities)


def count_position_actions(labelled_trades: DataFrame) -> DataFrame:
    """Count positions opened, added to, reduced and closed per fund and quarter, based on each trade's ``label``."""
    actions = labelled_trades.withColumn(
        "action", regexp_extract("label", "[A-Za-z]+", 0)
    )
    action = col("action")
    return actions.groupBy("fund_code", "year", "quarter").agg(
        *(
            count_if(action == keyword).alias(name)
            for keyword, name in POSITION_ACTIONS.items()
        ),
        count_if(~action.isin(*POSITION_ACTIONS)).alias("n_other"),
    )
