"""Forecast a fund's trade count for the next quarter with a linear regression on its moving averages."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from fundflow.analytics.trades import get_latest_period, valid_trades
from fundflow.functions.measures import n_trades, sum_or_zero
from fundflow.operators.joins import even_join
from fundflow.scratch import materialize

# Window lengths, in quarters, of the trade count moving averages used as features.
SPANS = (1, 2, 4, 8)
REGULARISATION = 1e-3


def forecast_fund_activity(activity: DataFrame) -> DataFrame:
    """Return the latest quarter's actual trade count and two forecasts for each fund that traded before it.

    ``baseline_trades`` is the fund's lifetime average. ``forecast_trades`` comes from a linear model fitted
    to the earlier quarters of all funds. It has no intercept, so a long-inactive fund gets a forecast of zero.
    """
    counts = materialize(
        valid_trades(activity).groupBy("fund_code", "period").agg(n_trades())
    )
    test_period = get_latest_period(counts)
    examples = materialize(
        _build_examples(counts.filter(col("period") < test_period), test_period)
    )
    weights = _fit_weights(examples.filter(col("period") < test_period - 1))
    prediction = sum(
        weight * col("averages")[index] for index, weight in enumerate(weights)
    )
    forecasts = examples.filter(col("period") == test_period - 1).select(
        "fund_code", prediction.alias("forecast")
    )

    actual = sum_or_zero(when(col("period") == test_period, col("n_trades")))
    funds = counts.groupBy("fund_code").agg(
        actual.alias("actual_trades"),
        try_divide(F.sum("n_trades") - actual, test_period - F.min("period")).alias(
            "baseline_trades"
        ),
    )
    joined = even_join(
        funds.dropna(subset="baseline_trades"), forecasts, ["fund_code"], "left"
    )
    return joined.select(
        *funds.columns, greatest("forecast", lit(0.0)).alias("forecast_trades")
    )


def evaluate_holdout(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and of the baseline."""
    errors = [
        avg(F.abs(col(f"{model}_trades") - col("actual_trades"))).alias(
            f"{model}_error"
        )
        for model in ("forecast", "baseline")
    ]
    return forecasts.agg(count("*").alias("n_funds"), *errors)


def _build_examples(counts: DataFrame, end_period: Column) -> DataFrame:
    """Build a row per fund and quarter with its moving ``averages`` and the next quarter's trade count as ``label``.

    Inactive quarters are zero-filled as long as a moving average still covers a trade. After that all features
    are zero, and such a row could not affect a model that has no intercept.
    """
    fund_window = Window.partitionBy("fund_code").orderBy("period")
    period = col("period")
    fill_end = (
        least(lead(period).over(fund_window), period + max(SPANS), end_period) - 1
    )
    filled = counts.withColumn("until", fill_end).withColumn(
        "filled", explode(sequence(period, "until"))
    )
    trade_count = when(col("filled") == period, col("n_trades")).otherwise(0)
    quarters = filled.select(
        "fund_code", col("filled").alias("period"), trade_count.alias("n_trades")
    )

    age = period - F.min(period).over(fund_window) + 1
    averages = [
        F.sum("n_trades").over(fund_window.rangeBetween(1 - span, 0))
        / least(age, lit(span))
        for span in SPANS
    ]
    label = coalesce(F.sum("n_trades").over(fund_window.rangeBetween(1, 1)), lit(0))
    return quarters.select(
        "fund_code", "period", array(*averages).alias("averages"), label.alias("label")
    )


def _fit_weights(train_df: DataFrame) -> list[float]:
    """Fit the weight of each moving average, falling back to equal weights if the labels do not vary."""
    if not train_df.agg(F.max("label") > F.min("label")).first()[0]:
        return [1 / len(SPANS)] * len(SPANS)
    # The variance of a count grows with its mean. Without sample weights, one very large fund would dominate the fit.
    weighted = train_df.withColumns(
        {
            "features": array_to_vector(col("averages")),
            "weight": 1 / (1 + array_max("averages")),
        }
    )
    regression = LinearRegression(
        fitIntercept=False, weightCol="weight", regParam=REGULARISATION
    )
    return regression.fit(weighted).coefficients.toArray().tolist()
