"""Jobs that update stored tables in place: merging new crawls, deduplicating and archiving.

Each job is idempotent: rerunning it after completion or interruption does not lose or duplicate rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from fundflow.analytics.dimensions import deduplicate_companies
from fundflow.analytics.funds import fund_summary
from fundflow.extract.manifest import PAGES_PER_SIDE
from fundflow.extract.mapping import EMPTY_MAPPING, CompanyMapping
from fundflow.functions.measures import total_shares
from fundflow.operators.joins import lookup
from fundflow.operators.merges import replace_groups, union_by_name, upsert_rows
from fundflow.plans.intake import (
    validate_and_replace,
    extract_companies,
    extract_trades,
)
from fundflow.plans.upkeep import in_latest_years, upsert_trades, archive_stale_trades
from fundflow.quality.crawl import archive_savings
from fundflow.quality.stored import company_versions
from fundflow.schemas import (
    ACTIVITY,
    ACTIVITY_ARCHIVE,
    ACTIVITY_PAGES,
    ACTIVITY_UNDATED,
    COMPANIES,
    FUND_SUMMARY,
    PAGE_FEEDS,
    TRADE_KEY,
)
from fundflow.scratch import materialize
from fundflow.sources.page_archive import PageArchive
from fundflow.sources.tables import Inputs
from fundflow.sources.warehouse import Warehouse, get_target_partitions

# Maps each retention destination to its target table.
DESTINATIONS = {
    "live": ACTIVITY.name,
    "archive": ACTIVITY_ARCHIVE.name,
    "undated": ACTIVITY_UNDATED.name,
}

log = logging.getLogger(__name__)


class UnmergedCrawlError(RuntimeError):
    """The fund summary includes a crawl not yet merged into activity, which applying another crawl would lose."""


def merge_activity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pages_per_side: int = PAGES_PER_SIDE,
) -> DataFrame:
    """Merge a crawl into the stored trades, preserving history that no longer appears on its pages.

    Incoming rows replace existing rows with the same fund, stock, side and quarter. New trades go into new files,
    and only files containing an amended trade are rewritten, so a crawl with no changes writes no rows.
    Returns the merged table with each row's ``origin``.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    inputs.working_copy(ACTIVITY, warehouse)
    incoming = extract_trades(inputs, warehouse, pages_per_side)
    classified_keys = upsert_trades(
        warehouse, ACTIVITY, incoming, inputs.fingerprint(ACTIVITY_PAGES)
    )
    merged = lookup(warehouse.read(ACTIVITY.name), classified_keys, TRADE_KEY)
    return merged.select(
        *ACTIVITY.columns, coalesce("origin", lit("kept")).alias("origin")
    )


def refresh_fund_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pages_per_side: int = PAGES_PER_SIDE,
) -> DataFrame:
    """Incrementally refresh the quarterly fund summary from a crawl, rewriting only the affected groups.

    Run this before or after the matching ``merge_activity``. A new crawl is rejected while the previous one
    is still unmerged. The first run summarizes all stored trades.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    _require_last_crawl_merged(
        warehouse, crawl_id := inputs.fingerprint(ACTIVITY_PAGES)
    )
    incoming = extract_trades(inputs, warehouse, pages_per_side)

    def summarize(trades: DataFrame) -> DataFrame:
        return fund_summary(trades).withColumn(
            "revision", lit(warehouse.revision(FUND_SUMMARY.name))
        )

    existing = inputs.stored(ACTIVITY, warehouse)
    warehouse.seed(FUND_SUMMARY.name, summarize(existing))
    revision = warehouse.revision(FUND_SUMMARY.name)
    if warehouse.is_loaded(ACTIVITY.name):
        existing = warehouse.read(
            ACTIVITY.name, get_target_partitions(ACTIVITY, incoming)
        )
    affected_trades = lookup(
        existing,
        incoming.select(*FUND_SUMMARY.key).distinct(),
        FUND_SUMMARY.key,
        "left_semi",
    )
    is_merged = warehouse.has_seen(ACTIVITY.name, crawl_id)
    token = (
        None
        if is_merged
        else f"{crawl_id}_ahead_of_{warehouse.revision(ACTIVITY.name)}"
    )
    warehouse.upsert(
        FUND_SUMMARY,
        summarize(replace_groups(affected_trades, incoming, TRADE_KEY)),
        token,
    )
    return (
        warehouse.read(FUND_SUMMARY.name)
        .withColumn("touched", col("revision") == revision)
        .drop("revision")
    )


def upsert_companies(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    mapping: CompanyMapping = EMPTY_MAPPING,
) -> DataFrame:
    """Upsert companies from the index lists by symbol, retaining those no longer on the lists."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    existing = deduplicate_companies(inputs.working_copy(COMPANIES, warehouse))
    merged = materialize(
        upsert_rows(existing, extract_companies(inputs, warehouse, mapping), ["symbol"])
    )
    validate_and_replace(warehouse, COMPANIES, merged)
    return merged


def compact_companies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the companies table after repeated appends, keeping one intact row per symbol."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    deduplicated = materialize(
        company_versions(inputs.working_copy(COMPANIES, warehouse))
    )
    warehouse.replace(COMPANIES.name, deduplicated)
    return deduplicated


def retain_five_years(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, years: int = 5
) -> DataFrame:
    """Retain the latest ``years`` of trades, archive older ones and move undated ones to a separate table.

    The retention window ends at the latest stored quarter, not today. Live partitions are not rewritten.
    Old trades reintroduced by a merge replace their archived versions, as they would in the live table.
    Restart an interrupted run before any other job writes to the activity table. Returns yearly row counts and
    total shares for each of the three tables.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    archive_stale_trades(
        warehouse, in_latest_years(inputs.working_copy(ACTIVITY, warehouse), years)
    )
    outputs = [
        warehouse.read(name).withColumn("destination", lit(destination))
        for destination, name in DESTINATIONS.items()
        if warehouse.exists(name)
    ]
    return (
        union_by_name(*outputs)
        .groupBy("destination", "year")
        .agg(count("*").alias("n_rows"), total_shares())
    )


def compact_page_archive(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Archive a crawl, deduplicating unchanged page bodies, and return the storage savings per page.

    Every fetch is restored and verified against its original before the job ends. The warehouse can then replace
    the crawl as the input to any job.
    """
    inputs = Inputs(spark, data_dir)
    archive = PageArchive(Warehouse(spark, warehouse_dir))
    feeds = {feed.name: inputs.read(feed) for feed in PAGE_FEEDS}
    archive.add(feeds)
    archive.verify(feeds)
    return archive_savings(archive.fetches, archive.bodies)


def _require_last_crawl_merged(warehouse: Warehouse, crawl_id: str) -> None:
    """Check for an unmerged crawl, using the crawl ID and activity revision recorded by a pre-merge refresh."""
    last_crawl_id, _, revision = (
        warehouse.last_token(FUND_SUMMARY.name) or crawl_id
    ).partition("_ahead_of_")
    if last_crawl_id == crawl_id or warehouse.has_seen(ACTIVITY.name, last_crawl_id):
        return
    if int(revision) == warehouse.revision(ACTIVITY.name):
        raise UnmergedCrawlError(
            "run merge_activity on the crawl of the last refresh before taking another crawl"
        )
    log.warning(
        "No merge of the last refresh's crawl is on record; the summary may not match the activity table."
    )
