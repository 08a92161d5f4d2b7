"""Approximate aggregations using mergeable sketches, which scan trades once and shuffle fixed-size summaries."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from fundflow.analytics.dimensions import with_industry
from fundflow.analytics.trades import valid_trades
from fundflow.functions.measures import n_trades
from fundflow.scratch import materialize
from fundflow.session import default_settings

# 2 ** 14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
FUND_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Number of counters in the frequent-items sketch. Regardless of row order, the count error is at most
# 3.5 / SYMBOL_COUNTERS of all trades.
SYMBOL_COUNTERS = 10_000

# A task with more groups than this falls back from hash-based to sort-based aggregation.
# Spark's default of 128 is below the number of industry-quarter combinations.
SKETCHES_IN_MEMORY = 1_024

TRADE_SIZE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def fund_sketches(activity: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the trade count and a HyperLogLog sketch of fund codes per industry and quarter."""
    grouped = with_industry(valid_trades(activity), companies).groupBy(
        "industry", "year", "quarter"
    )
    return _aggregate_sketches(
        grouped,
        n_trades(),
        hll_sketch_agg("fund_code", FUND_SKETCH_BITS).alias("funds"),
    )


def approx_active_funds(sketches: DataFrame) -> DataFrame:
    """Estimate distinct funds per industry by quarter (``2023Q4``), year and ``all`` from :func:`fund_sketches`."""
    periods = array(
        format_string("%dQ%d", "year", "quarter"),
        col("year").cast("string"),
        lit("all"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("industry", "period")
        .agg(
            F.sum("n_trades").alias("n_trades"),
            hll_sketch_estimate(hll_union_agg("funds")).alias("approx_funds"),
        )
    )


def approx_trade_size_quantiles(activity: DataFrame, companies: DataFrame) -> DataFrame:
    """Estimate trade size quantiles per industry, year and side. The count and maximum are exact."""
    quantiles = percentile_approx(
        "share_change", list(TRADE_SIZE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    grouped = with_industry(valid_trades(activity), companies).groupBy(
        "industry", "year", "transaction_type"
    )
    size_stats = _aggregate_sketches(
        grouped,
        n_trades(),
        F.max("share_change").alias("max_shares"),
        quantiles.alias("quantiles"),
    )
    quantile_cols = {
        name: col("quantiles")[index] for index, name in enumerate(TRADE_SIZE_QUANTILES)
    }
    return size_stats.withColumns(quantile_cols).drop("quantiles")


def approx_most_traded(activity: DataFrame, min_fraction: float = 0.005) -> DataFrame:
    """Estimate which stocks account for at least ``min_fraction`` of each year's trades.

    The threshold is lowered by the sketch's error bound, so there are no false negatives, and any false
    positive is within twice that bound of ``min_fraction``.
    """
    error_bound = 3.5 / SYMBOL_COUNTERS
    if min_fraction <= 3 * error_bound:
        raise ValueError(
            f"the sketch cannot tell fractions as small as {min_fraction} from noise"
        )
    max_items = math.ceil(1 / (min_fraction - 2 * error_bound))
    frequent_items = call_function(
        "approx_top_k", col("symbol"), lit(max_items), lit(SYMBOL_COUNTERS)
    )
    yearly = (
        valid_trades(activity)
        .groupBy("year")
        .agg(frequent_items.alias("top"), count("*").alias("year_trades"))
    )
    candidates = yearly.select(
        "year", inline("top").alias("symbol", "approx_trades"), "year_trades"
    )
    return candidates.filter(
        col("approx_trades") >= (min_fraction - error_bound) * col("year_trades")
    )


def _aggregate_sketches(grouped: GroupedData, *aggregates: Column) -> DataFrame:
    sketches = grouped.agg(*aggregates)
    conf = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            SKETCHES_IN_MEMORY
        )
    }
    with default_settings(sketches.sparkSession, conf):
        return materialize(sketches)
