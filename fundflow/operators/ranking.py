"""Ranking and row numbering without shuffling an entire group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from fundflow.operators.joins import lookup
from fundflow.scratch import materialize

Order = Sequence[Column | str]


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans a row number with a limit as a ``WindowGroupLimit`` (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``): each map task emits only its local top ``k``
    rows per group, so large groups are reduced before the shuffle.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= k)


def first_per_key(df: DataFrame, key_cols: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``. Unlike ``dropDuplicates``, this is deterministic."""
    return top_k(df, key_cols, order_by, 1, "_rank").drop("_rank")


def number_rows(
    df: DataFrame, order_by: Order, output_col: str = "position", start: int = 1
) -> DataFrame:
    """Assign consecutive global row numbers, sorted by ``order_by``.

    Rows are range-partitioned, numbered within each partition and materialized. One count per partition is
    collected to offset it by the number of preceding rows. Sampling the range bounds costs an extra scan of ``df``.
    """
    partitioned = materialize(
        # Use the source partition ID as the last sort key so that heavily skewed keys can span several partitions.
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
        .drop("_source")
    )
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    for partition_id, first_row_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = start - first_row_id
        start += n_rows
    offset = expr(f"array({', '.join(map(str, offsets))})")[col("_range")]
    return partitioned.withColumn(output_col, col("_serial") + offset).drop(
        "_range", "_serial"
    )


def number_within(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, *aggregates: Column
) -> DataFrame:
    """Add ``position`` (1-based, sorted by ``order_by``) and ``group_size`` within groups of any size.

    ``aggregates`` are also computed per group and attached to each of its rows. Group keys must not be null.
    """
    numbered = number_rows(df, [*group_cols, *order_by])
    group_stats = numbered.groupBy(*group_cols).agg(
        F.min("position").alias("_first"), count("*").alias("group_size"), *aggregates
    )
    joined = lookup(numbered, group_stats, group_cols, "inner")
    return joined.withColumn("position", col("position") - col("_first") + 1).drop(
        "_first"
    )


def rank_within(
    df: DataFrame, group_cols: Sequence[str], value_col: str, descending: bool = False
) -> DataFrame:
    """Add ``first_rank`` and ``last_rank``, the first and last positions of the rows tied on ``value_col``.

    ``first_rank`` equals SQL's ``rank()``, and ``last_rank / group_size`` equals ``cume_dist()``. Null values
    get a null rank.
    """
    numbered = number_within(
        df,
        group_cols,
        [desc_nulls_last(value_col) if descending else asc_nulls_last(value_col)],
    )
    rank_bounds = numbered.groupBy(*group_cols, value_col).agg(
        F.min("position").alias("first_rank"), F.max("position").alias("last_rank")
    )
    return lookup(numbered, rank_bounds, [*group_cols, value_col]).drop("position")
