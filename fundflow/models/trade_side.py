"""Predict whether a fund's trade in a stock is a buy or a sell, using logistic regression on lagged features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, lag, lit

from fundflow.analytics.crowds import get_net_trade_directions
from fundflow.analytics.dimensions import with_industry
from fundflow.analytics.trades import get_latest_period, valid_trades
from fundflow.operators.joins import lookup
from fundflow.scratch import materialize

FEATURES = (
    "last_stance",
    "stance_before_last",
    "is_new",
    "is_held",
    "symbol_lean",
    "industry_lean",
)
# Neutral pseudo-count that shrinks the mean trade direction towards zero, so one or two funds do not make a trend.
SMOOTHING = 4
REGULARISATION = 1e-3


def predict_trade_side(activity: DataFrame, companies: DataFrame) -> DataFrame:
    """Train on earlier quarters and return ``is_buy`` and ``buy_probability`` for the latest quarter's net trades."""
    test_period = get_latest_period(valid_trades(activity))
    examples = materialize(_build_examples(activity, companies))
    examples = examples.withColumn("features", array_to_vector(array(*FEATURES)))
    train_df = examples.filter(col("period") < test_period)
    test_df = examples.filter(col("period") == test_period)
    if train_df.isEmpty():
        scored = test_df.withColumn("buy_probability", lit(0.5))
    else:
        model = LogisticRegression(
            family="binomial", regParam=REGULARISATION, tol=1e-4
        ).fit(train_df)
        scored = model.transform(test_df).withColumn(
            "buy_probability", vector_to_array(col("probability"))[1]
        )
    return scored.select(
        "fund_code", "symbol", (col("label") == 1).alias("is_buy"), "buy_probability"
    )


def held_out_quality(predictions: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: prediction count, ROC AUC, accuracy and the buy fraction as a baseline."""
    labelled = predictions.withColumn("label", col("is_buy").cast("double"))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="buy_probability", numBins=0
    )
    auc = None if labelled.isEmpty() else evaluator.evaluate(labelled)
    is_correct = (col("buy_probability") > 0.5) == col("is_buy")
    return labelled.agg(
        count("*").alias("n_predictions"),
        lit(auc).cast("double").alias("area_under_roc"),
        avg(is_correct.cast("double")).alias("accuracy"),
        avg("label").alias("buy_fraction"),
    )


def _build_examples(activity: DataFrame, companies: DataFrame) -> DataFrame:
    """Build a ``label`` and ``FEATURES`` for each net trade. Features use only earlier quarters to avoid leakage."""
    window = Window.partitionBy("fund_code", "symbol").orderBy("period")
    quarters_since = col("period") - lag("period").over(window)
    net_trades = with_industry(
        materialize(get_net_trade_directions(activity)), companies
    )
    examples = net_trades.withColumns(
        {
            "label": col("stance") > 0,
            "last_stance": lag("stance").over(window) / quarters_since,
            "stance_before_last": lag("stance", 2).over(window),
            "is_new": quarters_since.isNull(),
            "is_held": F.sum("net_shares").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
            > 0,
        }
    )
    for group_col in ("symbol", "industry"):
        mean_direction = (F.sum("stance") / (count("*") + SMOOTHING)).alias(
            f"{group_col}_lean"
        )
        previous_quarter = net_trades.groupBy(
            group_col, (col("period") + 1).alias("period")
        ).agg(mean_direction)
        examples = lookup(examples, previous_quarter, [group_col, "period"])
    numeric_cols = [
        coalesce(col(name).cast("double"), lit(0.0)).alias(name)
        for name in ("label", *FEATURES)
    ]
    return examples.select("fund_code", "symbol", "period", *numeric_cols)
