"""Jobs that update multiple warehouse tables and commit them atomically.

Readers see no changes until a job succeeds, so an interrupted run can simply be restarted. Reject and
constraint violation reports are written outside the transaction so they remain available if the job fails.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from fundflow.analytics.dimensions import deduplicate_companies
from fundflow.extract.manifest import PAGES_PER_SIDE
from fundflow.extract.mapping import EMPTY_MAPPING, CompanyMapping
from fundflow.functions.measures import sum_or_zero, total_shares
from fundflow.operators.merges import diff_rows, union_by_name, upsert_rows, diff_values
from fundflow.operators.sizing import compact_partitions
from fundflow.plans.intake import (
    extract_companies,
    extract_funds,
    extract_trades,
    save_amendments,
    write_violations,
)
from fundflow.plans.upkeep import in_latest_years, upsert_trades, archive_stale_trades
from fundflow.schemas import (
    ACTIVITY,
    ACTIVITY_ARCHIVE,
    ACTIVITY_PAGES,
    ACTIVITY_UNDATED,
    COMPANIES,
    COMPANY_CHANGES,
    CORE_TABLES,
    FUNDS,
    Table,
)
from fundflow.scratch import materialize, released_afterwards
from fundflow.sources.tables import Inputs
from fundflow.sources.warehouse import Warehouse

# Tables published by a refresh, keyed by their label in the summary report.
REFRESHED_TABLES = {
    "funds": FUNDS,
    "companies": COMPANIES,
    "activity": ACTIVITY,
    "archive": ACTIVITY_ARCHIVE,
    "undated": ACTIVITY_UNDATED,
}

log = logging.getLogger(__name__)


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pages_per_side: int = PAGES_PER_SIDE,
    years: int = 5,
    mapping: CompanyMapping = EMPTY_MAPPING,
) -> DataFrame:
    """Run the routine refresh: update the whole warehouse from a crawl and archive old trades.

    Funds are overwritten unless the crawled directory is empty. Companies are upserted. Trades are merged for
    currently listed funds and retained for funds no longer listed. Only the latest ``years`` stay in the live table.
    Unchanged tables are not rewritten. Returns each table's row counts before and after, the number of rows added
    and removed, and total shares.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as before:
        for table in CORE_TABLES:
            inputs.working_copy(table, before)
        before.create(*REFRESHED_TABLES.values())

    with released_afterwards(), warehouse.transaction() as staged:
        funds = extract_funds(inputs, warehouse)
        if funds.isEmpty():
            log.warning("The manager pages list no fund; keeping the stored directory.")
        else:
            _replace_if_changed(staged, FUNDS, funds)
        existing = deduplicate_companies(staged.read(COMPANIES.name))
        incoming = extract_companies(inputs, warehouse, mapping)
        _replace_if_changed(
            staged, COMPANIES, materialize(upsert_rows(existing, incoming, ["symbol"]))
        )

        # Route incoming trades directly to their target table to avoid re-archiving old trades on every run.
        incoming_trades = extract_trades(
            inputs, warehouse, pages_per_side, staged.read(FUNDS.name)
        )
        is_live = in_latest_years(
            union_by_name(staged.read(ACTIVITY.name), incoming_trades), years
        )
        archive_stale_trades(staged, is_live)
        upsert_trades(
            staged,
            ACTIVITY,
            incoming_trades.filter(is_live),
            inputs.fingerprint(ACTIVITY_PAGES),
        )
        upsert_trades(staged, ACTIVITY_ARCHIVE, incoming_trades.filter(~is_live))
        for table in CORE_TABLES:
            write_violations(warehouse, table, staged.read(table.name))

    return _summarize_table_changes(before, warehouse.snapshot())


def backfill_company_mapping(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    mapping: CompanyMapping = EMPTY_MAPPING,
) -> DataFrame:
    """Reload companies with additional headers and sector synonyms, and record every changed value.

    ``mapping`` is persisted on top of earlier mappings and applies to all later company loads. The changes are
    returned and appended to ``companies_changes`` with the resulting table ``revision``.
    An added or removed symbol is treated as all nulls on the side where it is missing.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    existing = inputs.working_copy(COMPANIES, warehouse)
    backfilled = materialize(extract_companies(inputs, warehouse, mapping))
    changes = materialize(
        compact_partitions(
            diff_values(deduplicate_companies(existing), backfilled, ["symbol"])
        )
    )
    write_violations(warehouse, COMPANIES, backfilled)
    with warehouse.transaction() as staged:
        save_amendments(staged, mapping)
        staged.create(COMPANY_CHANGES)
        if _replace_if_changed(staged, COMPANIES, backfilled):
            staged.append(
                COMPANY_CHANGES.name,
                changes.withColumn("revision", lit(staged.revision(COMPANIES.name))),
            )
    return changes


def _replace_if_changed(warehouse: Warehouse, table: Table, df: DataFrame) -> bool:
    """Overwrite the table with ``df`` if their rows differ, and return whether it was overwritten."""
    has_changes = not diff_rows(warehouse.read(table.name), table.conform(df)).isEmpty()
    if has_changes:
        warehouse.replace(table.name, df)
    return has_changes


def _summarize_table_changes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Summarize the changes to each refreshed table, diffing only files that the two snapshots do not share."""
    count_delta, summaries = col("surplus"), []
    for name, table in REFRESHED_TABLES.items():
        share_aggs = [total_shares()] if "share_change" in table.columns else []
        row_diff = diff_rows(
            before.read_unshared(table, after), after.read_unshared(table, before)
        )
        table_stats = union_by_name(
            before.read(table.name).agg(count("*").alias("old_rows")),
            after.read(table.name).agg(count("*").alias("new_rows"), *share_aggs),
            row_diff.select(count_delta),
        )
        summaries.append(table_stats.withColumn("table_name", lit(name)))
    return (
        union_by_name(*summaries)
        .groupBy("table_name")
        .agg(
            sum_or_zero("old_rows").alias("old_rows"),
            sum_or_zero("new_rows").alias("new_rows"),
            sum_or_zero(when(count_delta > 0, count_delta)).alias("n_added"),
            sum_or_zero(when(count_delta < 0, -count_delta)).alias("n_removed"),
            F.sum("total_shares").alias("total_shares"),
        )
    )
