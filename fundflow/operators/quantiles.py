"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, exists, floor, lit, log2, when

from fundflow.operators.joins import lookup
from fundflow.operators.ranking import number_within
from fundflow.scratch import materialize

# Histogram bands per power of two. Positive 64-bit values span at most 64 times this many bands.
BANDS_PER_DOUBLING = 4


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute one column per quantile for each group: the ``ceil(fraction * n)``-th smallest of its n values.

    Values must be positive. Spark's ``percentile`` would hold a whole group in one task's memory, so this
    uses a log-scale histogram to locate the band containing each quantile and sorts only those bands.
    """
    band = floor(log2(value_col) * BANDS_PER_DOUBLING).alias("band")
    banded = df.select(*group_cols, band, value_col)
    band_key = [*group_cols, "band"]

    group_window = Window.partitionBy(*group_cols)
    n_values = F.sum("count").over(group_window)
    n_below = F.sum("count").over(group_window.orderBy("band")) - col("count")
    positions = {
        name: ceil(n_values * lit(fraction).cast("decimal(10, 9)")).cast("bigint")
        - n_below
        for name, fraction in quantiles.items()
    }
    histogram = banded.groupBy(*band_key).count().withColumns(positions)
    contains_quantile = exists(
        array(*quantiles), lambda position: position.between(1, col("count"))
    )
    target_bands = materialize(histogram.filter(contains_quantile).drop("count"))

    numbered = number_within(
        lookup(banded, target_bands, band_key, "inner"), band_key, [value_col]
    )
    aggregates = [
        F.max(when(col("position") == col(name), col(value_col))).alias(name)
        for name in quantiles
    ]
    return numbered.groupBy(*group_cols).agg(*aggregates)
