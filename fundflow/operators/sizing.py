"""Size-based heuristics for broadcasting and partitioning DataFrames."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Spark broadcasts based on size on disk, but 10 MB of Parquet can be five million rows and 500 MB in memory.
MAX_BROADCAST_ROWS = 1_000_000
_COMPRESSION_FACTOR = 5
# Spark assigns each task at least a few megabytes of compressed input, regardless of per-row processing cost.
_MAX_REPARTITION_BYTES_PER_CORE = 16 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's estimate: size on disk for a scan, or a loose upper bound after an aggregate or join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_tiny(df: DataFrame) -> bool:
    """Return whether ``df`` is far enough below Spark's broadcast threshold to skip the row count check."""
    return estimated_bytes(df) * _COMPRESSION_FACTOR <= _broadcast_threshold(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table is within both Spark's broadcast threshold and ``MAX_BROADCAST_ROWS``."""
    return (
        estimated_bytes(df) <= _broadcast_threshold(df)
        and df.count() <= MAX_BROADCAST_ROWS
    )


def prevent_broadcast_unless_tiny(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if ``df`` might fit the broadcast threshold only because it compresses well."""
    if df.isStreaming:
        return df
    size_bytes = estimated_bytes(df)
    return (
        df.hint("merge")
        if size_bytes <= _broadcast_threshold(df) < size_bytes * _COMPRESSION_FACTOR
        else df
    )


def estimate_parallelism(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the number of parallel tasks for ``df``, capped at the number of cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(cores, math.ceil(estimated_bytes(df) / bytes_per_task)))


def repartition_if_small(df: DataFrame, bytes_per_task: int) -> DataFrame:
    """Repartition a small input to increase parallelism before an expensive step. Large inputs are not shuffled."""
    n_partitions = estimate_parallelism(df, bytes_per_task)
    return (
        df.repartition(n_partitions)
        if n_partitions > estimate_parallelism(df, _MAX_REPARTITION_BYTES_PER_CORE)
        else df
    )


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance sparse partitions to avoid writing many small files."""
    return df.hint("rebalance")


def _broadcast_threshold(df: DataFrame) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is turned off."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
