"""Infer a stock's industry from the funds that trade it.

Funds specialise, so each fund that trades a stock is evidence for the industries of its other stocks. The
model is naive Bayes over those funds. Because it is count-based, each stock's own label can be subtracted,
which gives exact leave-one-out predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    exp,
    greatest,
    inline,
    lit,
    log,
    log1p,
    min_by,
    struct,
    try_divide,
)

from fundflow.analytics.dimensions import get_symbol_industries
from fundflow.analytics.trades import valid_trades
from fundflow.operators.joins import lookup
from fundflow.scratch import materialize

# Pseudo-count, in stocks, that smooths each fund's industry distribution towards the market's.
SMOOTHING = 30


def infer_industries(activity: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each traded symbol's ``known_industry``, if any, and ``predicted_industry`` with its ``confidence``."""
    labels = get_symbol_industries(companies).withColumnRenamed(
        "industry", "known_industry"
    )
    fund_symbols = valid_trades(activity).select("fund_code", "symbol").distinct()
    holdings = materialize(lookup(fund_symbols, labels, ["symbol"], costly=True))
    symbols = holdings.select("symbol", "known_industry").distinct()
    industry = col("known_industry").alias("industry")
    market_counts = materialize(
        symbols.dropna().groupBy(industry).agg(count("*").alias("in_market"))
    )
    n_labelled = market_counts.agg(F.sum("in_market")).first()[0] or 0

    is_own_label = col("known_industry").eqNullSafe(col("industry")).cast("int")
    prior = try_divide(
        col("in_market") - is_own_label,
        n_labelled - col("known_industry").isNotNull().cast("int"),
    )
    counts = (
        _build_industry_counts(holdings, symbols, market_counts)
        .withColumn("prior", prior)
        .filter(col("prior") > 0)
    )
    n_other_stocks = greatest(col("in_fund") - is_own_label, lit(0))
    log_odds = log("prior") + F.sum(log1p(n_other_stocks / (SMOOTHING * col("prior"))))
    scores = counts.groupBy("symbol", "industry", "prior").agg(log_odds.alias("score"))
    return symbols.join(_select_best_industry(scores), "symbol", "left")


def held_out_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model and of the majority-class baseline on labelled symbols."""
    industries = (
        predictions.dropna(subset="known_industry")
        .groupBy("known_industry")
        .agg(
            count("*").alias("n"),
            count_if(col("known_industry") == col("predicted_industry")).alias("right"),
        )
    )
    return industries.agg(
        F.sum("n").alias("n_labelled"),
        (F.sum("right") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("baseline_accuracy"),
    )


def _build_industry_counts(
    holdings: DataFrame, symbols: DataFrame, market_counts: DataFrame
) -> DataFrame:
    """Return the stock counts ``in_fund`` and ``in_market`` per symbol, fund and industry that the fund trades."""
    fund_counts = holdings.groupBy(
        "fund_code", col("known_industry").alias("industry")
    ).count()
    count_struct = struct("industry", col("count").alias("in_fund"), "in_market")
    by_fund = (
        lookup(fund_counts, market_counts, ["industry"], "inner")
        .groupBy("fund_code")
        .agg(collect_list(count_struct).alias("mix"))
    )
    from_funds = lookup(holdings, by_fund, ["fund_code"], "inner").select(
        *symbols.columns, inline("mix")
    )

    # A symbol whose funds give no evidence falls back to the most common industry. The second is included too,
    # in case leaving out the symbol's own label changes the ranking.
    top_industries = (
        market_counts.orderBy(desc("in_market"), "industry")
        .limit(2)
        .withColumn("count", lit(0))
    )
    fallbacks = top_industries.agg(collect_list(count_struct)).scalar()
    return from_funds.union(
        symbols.withColumn("mix", fallbacks).select(*symbols.columns, inline("mix"))
    )


def _select_best_industry(scores: DataFrame) -> DataFrame:
    """Return each symbol's top-scoring industry and its posterior. Unscored industries contribute only their prior."""
    with_max_score = scores.withColumn(
        "best", F.max("score").over(Window.partitionBy("symbol"))
    )
    unscored_mass = greatest(1 - F.sum("prior"), lit(0.0)) * exp(-F.max("best"))
    return with_max_score.groupBy("symbol").agg(
        min_by("industry", struct(-F.round("score", 9), "industry")).alias(
            "predicted_industry"
        ),
        (1 / (F.sum(exp(col("score") - col("best"))) + unscored_mass)).alias(
            "confidence"
        ),
    )
