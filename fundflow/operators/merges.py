"""DataFrame unions, diffs and keyed merges of incoming rows into existing data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    stack,
    struct,
    when,
)

from fundflow.operators.joins import lookup


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def replace_groups(
    existing: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return all incoming rows plus the existing rows for all other keys. Keys containing a null never match."""
    retained = lookup(
        existing, incoming.select(*key_cols).distinct(), key_cols, "left_anti"
    )
    return incoming.unionByName(retained)


def classify_keys(
    existing: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Label each incoming key with an ``origin``: replaced if it already exists, otherwise inserted.

    ``is_changed`` is true if the key's rows differ from the existing ones, counting duplicates and ignoring order.
    """
    grouped = _union_with_source_flag(existing, incoming, incoming.columns).groupBy(
        *incoming.columns
    )
    row_counts = grouped.agg(
        count_if("is_fresh").alias("n_fresh"),
        count_if(~col("is_fresh")).alias("n_stored"),
    )
    key_status = row_counts.groupBy(*key_cols).agg(
        F.max("n_fresh").alias("n_fresh"),
        when(F.max("n_stored") > 0, "replaced").otherwise("inserted").alias("origin"),
        bool_or(col("n_fresh") != col("n_stored")).alias("is_changed"),
    )
    return key_status.filter(col("n_fresh") > 0).drop("n_fresh")


def find_changed_keys(
    existing: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the incoming keys whose rows differ from the existing ones."""
    return (
        classify_keys(existing, incoming, key_cols)
        .filter("is_changed")
        .select(*key_cols)
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with ``surplus`` as the new count minus the old. Comparison is null-safe."""
    count_delta = F.sum(when(col("is_fresh"), 1).otherwise(-1)).alias("surplus")
    return (
        _union_with_source_flag(old, new, new.columns)
        .groupBy(*new.columns)
        .agg(count_delta)
        .filter(col("surplus") != 0)
    )


def diff_values(old: DataFrame, new: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``old_value`` and ``new_value`` for each changed value. Expects one row per key.

    Comparison is null-safe, and a key missing from one side is treated as all nulls on that side.
    """
    value_cols = new.drop(*key_cols).columns
    before, after = (
        df.select(*key_cols, struct(*value_cols).alias(side))
        for df, side in ((old, "old"), (new, "new"))
    )
    stack_args = [
        arg
        for name in value_cols
        for arg in (lit(name), col("old")[name], col("new")[name])
    ]
    unpivoted = before.join(after, list(key_cols), "full").select(
        *key_cols, stack(lit(len(value_cols)), *stack_args)
    )
    return unpivoted.toDF(*key_cols, "column_name", "old_value", "new_value").filter(
        "NOT (old_value <=> new_value)"
    )


def upsert_rows(
    existing: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert by key, overwriting whole rows, including with nulls. Both inputs must have one row per key.

    ``outcome`` records whether the row was inserted, updated, unchanged or kept (no incoming row).
    """
    values = struct(*incoming.drop(*key_cols).columns)
    joined = existing.select(*key_cols, values.alias("old")).join(
        incoming.select(*key_cols, values.alias("new")), list(key_cols), "full"
    )
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return joined.withColumn("row", coalesce(new, old)).select(
        *key_cols, "row.*", outcome.alias("outcome")
    )


def _union_with_source_flag(
    existing: DataFrame, incoming: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return existing.select(*columns, lit(False).alias("is_fresh")).union(
        incoming.select(*columns, lit(True))
    )
