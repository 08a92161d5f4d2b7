"""Shared maintenance operations for upserting incoming trades and archiving old ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fundflow.functions.periods import QUARTERS_PER_YEAR, has_valid_period, period
from fundflow.operators.joins import lookup
from fundflow.operators.merges import classify_keys, replace_groups
from fundflow.operators.sizing import compact_partitions
from fundflow.schemas import (
    ACTIVITY,
    ACTIVITY_ARCHIVE,
    ACTIVITY_UNDATED,
    TRADE_KEY,
    Table,
)
from fundflow.scratch import materialize
from fundflow.sources.warehouse import Warehouse, get_target_partitions


def upsert_trades(
    warehouse: Warehouse, table: Table, incoming: DataFrame, token: str | None = None
) -> DataFrame:
    """Upsert ``incoming`` trades by fund, stock, side and quarter, skipping keys whose rows are unchanged.

    Only the partitions in ``incoming`` are read, and only files containing an amended trade are rewritten. If nothing
    changed, no rows are written, but a new ``token`` is still recorded. Returns the result of :func:`classify_keys`.
    """
    existing = warehouse.read(table.name, get_target_partitions(table, incoming))
    classified_keys = materialize(classify_keys(existing, incoming, TRADE_KEY))
    changed_keys = classified_keys.filter("is_changed")
    partitions = get_target_partitions(table, changed_keys)
    if partitions or (token and not warehouse.has_seen(table.name, token)):
        replaced_keys = changed_keys.filter(col("origin") == "replaced").select(
            *TRADE_KEY
        )
        changed_rows = lookup(
            incoming, changed_keys.select(*TRADE_KEY), TRADE_KEY, "left_semi"
        )
        warehouse.exchange(table, replaced_keys, changed_rows, partitions, token)
    return classified_keys


def in_latest_years(trades: DataFrame, years: int) -> Column:
    """Return a null-safe predicate matching the ``years`` that end with the latest quarter in ``trades``."""
    latest_period = trades.filter(has_valid_period()).agg(F.max(period())).first()[0]
    return has_valid_period() & (
        period() > (latest_period or 0) - years * QUARTERS_PER_YEAR
    )


def archive_stale_trades(warehouse: Warehouse, is_live: Column) -> None:
    """Move trades that fail ``is_live`` to the archive, or to the undated table if they have no valid quarter.

    They replace archived trades with the same fund, stock, side and quarter. Live partitions are not rewritten.
    """
    partitions = get_target_partitions(
        ACTIVITY, warehouse.read(ACTIVITY.name).filter(~is_live)
    )
    existing = warehouse.read(ACTIVITY.name, partitions)
    stale = existing.filter(has_valid_period() & ~is_live)
    undated = existing.filter(~has_valid_period())

    # Copy rows before deleting them. The idempotency token prevents a restart from copying them again.
    token = f"from{warehouse.revision(ACTIVITY.name)}"
    archive_partitions = get_target_partitions(ACTIVITY_ARCHIVE, stale)
    if archive_partitions and not warehouse.holds(ACTIVITY_ARCHIVE.name, token):
        warehouse.create(ACTIVITY_ARCHIVE)
        archived = warehouse.read(ACTIVITY_ARCHIVE.name, archive_partitions)
        warehouse.patch(
            ACTIVITY_ARCHIVE,
            replace_groups(archived, stale, TRADE_KEY),
            archive_partitions,
            token,
        )
    if not undated.isEmpty():
        warehouse.append(ACTIVITY_UNDATED.name, compact_partitions(undated), token)
    if partitions:
        warehouse.patch(ACTIVITY, existing.filter(is_live), partitions)
