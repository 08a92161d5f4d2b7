"""Detect pagination drift: trades loaded incorrectly because a history's pages come from different visits.

When a trade is added or withdrawn between two visits, the others shift across page boundaries. Combining pages from
both visits then duplicates some trades and skips others. Each visit's *snapshot* of the history (its latest
successful fetch of every page) is internally consistent, so it can be used to identify the affected trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    posexplode,
    when,
)

from fundflow.extract import activity, manifest
from fundflow.extract.fetches import select_best_fetch
from fundflow.extract.visits import half_hour_bucket, with_visit
from fundflow.functions.measures import sum_or_zero
from fundflow.operators.joins import even_join
from fundflow.schemas import REQUEST_KEY, TRADE_KEY
from fundflow.scratch import materialize

_HISTORY_KEY = ["fund_code", "side"]
_SNAPSHOT_KEY = [*_HISTORY_KEY, "visit"]
_TRADE_KEY = [*_HISTORY_KEY, "symbol", "year", "quarter"]


def detect_pagination_drift(
    activity_pages_df: DataFrame, funds_df: DataFrame
) -> DataFrame:
    """Return one row per fund, side, symbol and quarter affected by pagination drift.

    ``verdict`` is ``doubled`` if the key is loaded more often than it appears in any single snapshot, and ``missing``
    if it was skipped at a boundary between snapshots. ``loaded_rows`` and ``loaded_shares`` are the loaded totals;
    ``shown_shares`` is the total in the latest snapshot that contains the key.
    """
    pages_df = materialize(_get_snapshot_pages(activity_pages_df, funds_df))
    exploded_df = pages_df.select(
        "*", posexplode(activity.page_content()).alias("row", "trade")
    )
    trades_df = exploded_df.select(
        *_SNAPSHOT_KEY, "page", "is_loaded", "row", "trade.*"
    )
    snapshot_totals_df = trades_df.groupBy(*_TRADE_KEY, "visit").agg(
        count("*").alias("n_shown"),
        F.sum("share_change").alias("shown_shares"),
        count_if("is_loaded").alias("loaded_rows"),
        sum_or_zero(when(col("is_loaded"), col("share_change"))).alias("loaded_shares"),
    )
    key_totals_df = materialize(
        snapshot_totals_df.groupBy(*_TRADE_KEY).agg(
            F.max("n_shown").alias("most_shown"),
            max_by("shown_shares", "visit").alias("shown_shares"),
            F.sum("loaded_rows").alias("loaded_rows"),
            F.sum("loaded_shares").alias("loaded_shares"),
        )
    )
    duplicated_df = key_totals_df.filter(
        col("loaded_rows") > col("most_shown")
    ).withColumn("verdict", lit("doubled"))
    missing_df = _find_skipped_keys(
        _find_snapshot_boundaries(pages_df), trades_df, key_totals_df
    ).withColumn("verdict", lit("missing"))
    flagged_df = duplicated_df.unionByName(missing_df).withColumnRenamed(
        "side", "transaction_type"
    )
    key_cols = dict.fromkeys(["fund_code", "transaction_type", *TRADE_KEY])
    return flagged_df.select(
        *key_cols, "verdict", "loaded_rows", "loaded_shares", "shown_shares"
    )


def _get_snapshot_pages(activity_pages_df: DataFrame, funds_df: DataFrame) -> DataFrame:
    """Return the parsed pages of every snapshot that contributes at least one loaded page (``is_loaded``)."""
    buckets = activity_pages_df.dropna(subset="fund_code").groupBy(
        "fund_code", half_hour_bucket()
    )
    visits_df = with_visit(
        buckets.agg(F.min("fetched_at").alias("from"), F.max("fetched_at").alias("to")),
        "from",
        "to",
    )
    parsed_df = activity.parse_history_pages(
        activity_pages_df.filter(manifest.is_loadable_page())
    ).select("*", half_hour_bucket())
    deduplicated_df = select_best_fetch(parsed_df, [*REQUEST_KEY, "half_hour"])
    visit_fetches_df = even_join(
        deduplicated_df, visits_df.drop("from", "to"), ["fund_code", "half_hour"]
    )
    pages_df = select_best_fetch(
        manifest.filter_requested_pages(visit_fetches_df, funds_df),
        [*REQUEST_KEY, "visit"],
    )
    pages_df = pages_df.withColumn(
        "is_loaded",
        col("visit") == F.max("visit").over(Window.partitionBy(*REQUEST_KEY)),
    )
    return pages_df.withColumn(
        "supplies", bool_or("is_loaded").over(Window.partitionBy(*_SNAPSHOT_KEY))
    ).filter("supplies")


def _find_snapshot_boundaries(pages_df: DataFrame) -> DataFrame:
    """Find adjacent loaded pages that come from different visits.

    Each row has the earlier ``visit``, its boundary page (``edge``) and the ``direction`` of the adjacent page.
    """
    loaded_df = pages_df.filter("is_loaded").select(
        *_SNAPSHOT_KEY, col("page").alias("edge")
    )
    adjacent_df = loaded_df.withColumn(
        "direction", explode(lit([-1, 1]))
    ).withColumnRenamed("visit", "other_visit")
    adjacent_df = adjacent_df.withColumn("edge", col("edge") - col("direction"))
    return even_join(loaded_df, adjacent_df, [*_HISTORY_KEY, "edge"]).filter(
        col("visit") < col("other_visit")
    )


def _find_skipped_keys(
    boundaries_df: DataFrame, trades_df: DataFrame, key_totals_df: DataFrame
) -> DataFrame:
    """Return the trade keys in the earlier snapshot that lie between a boundary and the first loaded key past it."""
    direction = col("direction")
    past_boundary_df = even_join(trades_df, boundaries_df, _SNAPSHOT_KEY).filter(
        direction * (col("page") - col("edge")) > 0
    )
    window = Window.partitionBy(*_SNAPSHOT_KEY, "edge", direction).orderBy(
        direction * col("page"), direction * col("row")
    )
    running_max_df = even_join(past_boundary_df, key_totals_df, _TRADE_KEY).withColumn(
        "loaded_so_far", F.max("loaded_rows").over(window)
    )
    return (
        running_max_df.filter(col("loaded_so_far") == 0)
        .select(*key_totals_df.columns)
        .distinct()
    )
