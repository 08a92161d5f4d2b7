"""Reconcile newly extracted rows against stored rows, and track fund directory changes during a crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from fundflow.analytics.dimensions import get_fund_names
from fundflow.analytics.funds import count_trades_by_fund
from fundflow.functions.measures import sum_or_zero
from fundflow.operators.joins import even_join, lookup
from fundflow.operators.ranking import number_within
from fundflow.schemas import FETCH_ORDER, TRADE_KEY
from fundflow.scratch import materialize


def activity_reconciliation(stored_df: DataFrame, fresh_df: DataFrame) -> DataFrame:
    """Return the trade keys that a full reload would change, with stored and fresh row counts and share totals.

    A key found only in ``stored_df`` is ``withdrawn`` if the pages still cover that fund, side and quarter, and
    ``not_covered`` otherwise. ``fresh_df`` is read twice.
    """
    is_fresh = col("is_fresh")
    shares = col("share_change")
    combined_df = stored_df.dropna(subset=TRADE_KEY).withColumn("is_fresh", lit(False))
    combined_df = combined_df.unionByName(fresh_df.withColumn("is_fresh", lit(True)))
    key_totals_df = combined_df.groupBy(*TRADE_KEY).agg(
        count_if(~is_fresh).alias("stored_rows"),
        count_if(is_fresh).alias("fresh_rows"),
        sum_or_zero(when(~is_fresh, shares)).alias("stored_shares"),
        sum_or_zero(when(is_fresh, shares)).alias("fresh_shares"),
    )
    stored_rows = col("stored_rows")
    fresh_rows = col("fresh_rows")
    section_key = [name for name in TRADE_KEY if name != "symbol"]
    covered_sections_df = materialize(
        fresh_df.select(*section_key, lit(True).alias("is_shown")).distinct()
    )
    changed_df = key_totals_df.filter(
        (stored_rows != fresh_rows) | (col("stored_shares") != col("fresh_shares"))
    )
    change_type = (
        when(stored_rows == 0, "added")
        .when(fresh_rows > 0, "amended")
        .when(col("is_shown"), "withdrawn")
        .otherwise("not_covered")
    )
    measure_cols = key_totals_df.drop(*TRADE_KEY).columns
    compared_df = lookup(changed_df, covered_sections_df, section_key, costly=True)
    return compared_df.select(
        *TRADE_KEY, change_type.alias("difference"), *measure_cols
    )


def fund_directory_changes(
    stored_df: DataFrame, fresh_df: DataFrame, activity_df: DataFrame
) -> DataFrame:
    """Return fund IDs ``added``, ``removed`` or ``renamed`` between two directories, with their stored trade counts."""
    old_df = (
        get_fund_names(stored_df).toDF("id", "old_fund").withColumn("in_old", lit(True))
    )
    new_df = (
        get_fund_names(fresh_df).toDF("id", "new_fund").withColumn("in_new", lit(True))
    )
    change_type = (
        when(col("in_old").isNull(), "added")
        .when(col("in_new").isNull(), "removed")
        .when(~col("old_fund").eqNullSafe(col("new_fund")), "renamed")
    )
    compared_df = old_df.join(new_df, "id", "full").select(
        "id", change_type.alias("difference"), "old_fund", "new_fund"
    )
    trade_counts_df = count_trades_by_fund(activity_df).withColumnRenamed(
        "fund_code", "id"
    )
    return (
        compared_df.dropna(subset="difference")
        .join(trade_counts_df, "id", "left")
        .fillna({"n_trades": 0})
    )


def fund_name_history(entries_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history per fund ID, with one row per run of consecutive fetches with the same name.

    ``entries_df`` holds the directory rows from every fetch. A page may be polled indefinitely, so each ID's
    observations are numbered with a distributed sort and matched to adjacent rows with a self-join, not a window.
    """
    deduplicated_df = (
        entries_df.dropna(subset="id")
        .groupBy("id", *FETCH_ORDER)
        .agg(F.min("fund").alias("fund"))
    )
    observations_df = number_within(deduplicated_df, ["id"], FETCH_ORDER)
    position = col("position")
    previous_df = observations_df.select("id", "fund", (position + 1).alias("position"))
    version_starts_df = even_join(
        observations_df, previous_df, previous_df.columns, "left_anti"
    ).select(
        "id",
        "fund",
        col("fetched_at").alias("valid_from"),
        position.alias("start"),
        (col("group_size") + 1).alias("end_of_sightings"),
    )
    versions_df = number_within(version_starts_df, ["id"], ["start"])
    next_df = versions_df.select("id", position - 1, "valid_from", "start").toDF(
        "id", "position", "valid_to", "end"
    )
    return even_join(versions_df, next_df, ["id", "position"], "left").select(
        "id",
        position.cast("int").alias("version"),
        "fund",
        "valid_from",
        "valid_to",
        (coalesce("end", "end_of_sightings") - col("start")).alias("n_sightings"),
    )
