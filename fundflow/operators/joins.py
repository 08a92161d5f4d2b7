"""Salted joins for skewed data, where one fund or stock accounts for a large share of the rows.

Join keys are counted on the left side first. The left rows of a hot key are then salted into several slices, one
per salt value, and its right rows are replicated to every slice. All other rows are joined as usual.

Spark's adaptive (AQE) skew join is not a substitute: it does not apply when the other side ends in an aggregate or
a window, as nearly every dimension here does.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from fundflow.operators.sizing import (
    fits_broadcast,
    is_tiny,
    prevent_broadcast_unless_tiny,
)
from fundflow.scratch import is_materialized, materialize
from fundflow.session import shuffle_partitions

# Minimum row count for a key to be treated as skewed.
ROWS_PER_SLICE = 100_000
# In a many-to-many join a task's work is the product of its two sides, so slices are much smaller.
ROWS_PER_PAIR_SLICE = 500
# Slices are hash-partitioned, so a few per task are needed to spread a key evenly. More would bring no benefit.
SLICES_PER_TASK = 4
# All keys in a hash bucket are salted together, so buckets are kept much smaller than a slice.
BUCKETS_PER_SLICE = 32
# Maximum number of counts to collect or broadcast, regardless of key cardinality.
MAX_SKEWED_GROUPS = 1 << 16
# A stream's keys cannot be counted in advance, so every key is salted into this many slices.
STREAM_SLICES = 16

SALT_COLUMN = "_slice"


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    costly: bool = False,
) -> DataFrame:
    """Join ``facts``, whose keys may be heavily skewed or null, to a ``dimension`` with few rows per key.

    Spark broadcasts a tiny dimension automatically. Any other is materialized and broadcast if it fits, with a
    salted shuffle join as the fallback. Salting reads ``facts`` twice, so set ``costly`` to materialize them first
    if they are expensive to recompute.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    _require_same_key_types(facts, dimension, keys)
    if is_tiny(dimension):
        return facts.join(dimension, list(keys), how)
    dimension = dimension if is_materialized(dimension) else materialize(dimension)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), list(keys), how)
    facts = materialize(facts) if costly else facts
    salting_plan = (
        SaltingPlan(keys, usual=STREAM_SLICES)
        if facts.isStreaming
        else SaltingPlan.by_rows(facts, keys)
    )
    return even_join(*salting_plan.apply(facts, dimension), how).drop(SALT_COLUMN)


def pair_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a salted many-to-many inner join. ``left`` should have more rows per key, and is read twice."""
    _require_same_key_types(left, right, keys)
    salting_plan = SaltingPlan.by_pairs(left, keys)
    # The output can be far larger than the input, so the partition count and join strategy must not depend on
    # the input size.
    n_partitions = (
        shuffle_partitions(left.sparkSession)
        if salting_plan.heavy is None
        else _max_slices(left)
    )
    salted, replicated, join_keys = salting_plan.apply(left, right)
    return (
        salted.repartition(n_partitions, *join_keys)
        .join(replicated.hint("merge"), join_keys)
        .drop(SALT_COLUMN)
    )


def even_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two potentially large DataFrames on keys known not to be skewed, broadcasting only a tiny side."""
    return prevent_broadcast_unless_tiny(left).join(
        prevent_broadcast_unless_tiny(right), list(keys), how
    )


@dataclass(frozen=True)
class SaltingPlan:
    """The number of slices (salt values) for each join key. A plan can be computed once and reused across joins.

    ``heavy`` holds the slice counts for skewed values of ``group``, a hash of the keys. ``usual`` is the default.
    """

    keys: Sequence[str]
    group: Column | None = None
    heavy: DataFrame | None = None
    usual: int = 1

    @classmethod
    def by_rows(cls, df: DataFrame, keys: Sequence[str]) -> SaltingPlan:
        """Build a plan that salts the keys large enough to fill a sizeable part of one shuffle partition of ``df``."""
        # Count by hash bucket, which stays cheap even when nearly all keys are distinct.
        bucket = pmod(
            xxhash64(*keys), min(BUCKETS_PER_SLICE * _max_slices(df), MAX_SKEWED_GROUPS)
        )
        counts = _collect_skewed_counts(df, bucket, above=ROWS_PER_SLICE)
        rows_per_slice = max(ROWS_PER_SLICE, sum(counts.values()) // _max_slices(df))
        return cls(keys, bucket, _compute_slice_counts(df, counts, rows_per_slice))

    @classmethod
    def by_pairs(cls, df: DataFrame, keys: Sequence[str]) -> SaltingPlan:
        """Build a plan that salts every key that could produce many pairs, however small its share of ``df``."""
        key_hash = xxhash64(*keys)
        counts = _collect_skewed_counts(df, key_hash, above=ROWS_PER_PAIR_SLICE)
        return cls(
            keys, key_hash, _compute_slice_counts(df, counts, ROWS_PER_PAIR_SLICE)
        )

    def apply(
        self, left: DataFrame, right: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt ``left`` and replicate ``right`` for every salt value. Return both sides and the join keys."""
        if self.heavy is None and self.usual == 1:
            return left, right, list(self.keys)
        # The salt must be deterministic across task retries, so use a hash rather than a random number. Including
        # the partition ID spreads out duplicate rows.
        salt = pmod(xxhash64(*left.columns, spark_partition_id()), "_slices")
        all_salts = explode(sequence(lit(0), col("_slices") - 1))
        return (
            self._with_slice(left, salt),
            self._with_slice(right, all_salts),
            [*self.keys, SALT_COLUMN],
        )

    def _with_slice(self, df: DataFrame, salt: Column) -> DataFrame:
        n_slices = lit(self.usual).cast("bigint")
        if self.heavy is not None:
            df = df.withColumn("_group", self.group).join(
                broadcast(self.heavy), "_group", "left"
            )
            n_slices = coalesce("_slices", n_slices)
        return (
            df.withColumn("_slices", n_slices)
            .withColumn(SALT_COLUMN, salt)
            .drop("_group", "_slices")
        )


def _require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise ``TypeError`` if a join key's type differs between the two sides.

    Equal values of different types hash differently. Small inputs would mask the problem, so they are checked too.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"the key {key} is {left_types[key]} on one side and {right_types[key]} on the other"
            )


def _max_slices(df: DataFrame) -> int:
    """Return the maximum number of slices per key.

    The cap keeps a slice at least twice the size of an average bucket, so evenly distributed keys are not salted.
    """
    return min(
        SLICES_PER_TASK * shuffle_partitions(df.sparkSession), MAX_SKEWED_GROUPS // 2
    )


def _collect_skewed_counts(df: DataFrame, group: Column, above: int) -> dict[int, int]:
    """Collect the row counts of the ``group`` values with more than ``above`` rows.

    Only the largest ``MAX_SKEWED_GROUPS`` are returned. The rest are simply left unsalted.
    """
    counts = df.groupBy(group.alias("group")).count().filter(col("count") > above)
    top_counts = counts.orderBy(desc("count")).limit(MAX_SKEWED_GROUPS).toArrow()
    return dict(zip(top_counts["group"].to_pylist(), top_counts["count"].to_pylist()))


def _compute_slice_counts(
    df: DataFrame, counts: Mapping[int, int], rows_per_slice: int
) -> DataFrame | None:
    """Return the slice count of each group with more than ``rows_per_slice`` rows, or None if there are none."""
    max_slices = _max_slices(df)
    slice_counts = {
        group: min(math.ceil(n / rows_per_slice), max_slices)
        for group, n in counts.items()
        if n > rows_per_slice
    }
    if not slice_counts:
        return None
    return df.sparkSession.createDataFrame(
        pa.table({"_group": list(slice_counts), "_slices": list(slice_counts.values())})
    )
