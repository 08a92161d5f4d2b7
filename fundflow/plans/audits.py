"""Data quality audits of the crawl, the stored tables and the changes a load would make."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundflow.extract import activity, constituents, directory
from fundflow.extract.manifest import PAGES_PER_SIDE
from fundflow.extract.mapping import BUILT_IN_MAPPING, EMPTY_MAPPING, CompanyMapping
from fundflow.operators.merges import union_by_name
from fundflow.plans.intake import write_rejects
from fundflow.quality import changes, constraints, crawl, lists, stored, tears
from fundflow.schemas import ACTIVITY, CORE_TABLES
from fundflow.scratch import materialize
from fundflow.sources.tables import Inputs
from fundflow.sources.warehouse import Warehouse


def activity_rejects(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pages_per_side: int = PAGES_PER_SIDE,
) -> DataFrame:
    """Write ``activity_rejects``: every page and section that the activity load skips, with the reason."""
    inputs = Inputs(spark, data_dir)
    pages = activity.latest_pages(
        inputs.activity_pages, inputs.funds, pages_per_side=pages_per_side
    )
    return write_rejects(
        Warehouse(spark, warehouse_dir), ACTIVITY, activity.rejects(pages)
    )


def refetch_list(
    spark: SparkSession, data_dir: str, pages_per_side: int = PAGES_PER_SIDE
) -> DataFrame:
    """List pages that the activity load requires but the crawl has not successfully fetched."""
    inputs = Inputs(spark, data_dir)
    return crawl.refetch_list(inputs.activity_pages, inputs.funds, pages_per_side)


def page_cap_losses(
    spark: SparkSession, data_dir: str, pages_per_side: int = PAGES_PER_SIDE
) -> DataFrame:
    """Report fund histories that reach the load's page limit and the crawled trades that the limit excludes."""
    return crawl.page_cap_losses(Inputs(spark, data_dir).activity_pages, pages_per_side)


def repeated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate pages served under different page numbers, whose trades the activity load double-counts."""
    inputs = Inputs(spark, data_dir)
    return crawl.repeated_pages(inputs.activity_pages, inputs.funds)


def torn_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fund histories with pages fetched days apart, which may drop or duplicate trades at page boundaries."""
    inputs = Inputs(spark, data_dir)
    return crawl.find_inconsistent_histories(inputs.activity_pages, inputs.funds)


def torn_history_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that a load duplicates or misses because of pagination drift between crawl visits."""
    inputs = Inputs(spark, data_dir)
    return tears.detect_pagination_drift(inputs.activity_pages, inputs.funds)


def unlisted_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds whose crawled trades are never loaded because the fund is missing from the stored directory."""
    inputs = Inputs(spark, data_dir)
    return crawl.unlisted_funds(inputs.activity_pages, inputs.funds)


def distinct_industries(
    spark: SparkSession, data_dir: str, mapping: CompanyMapping = EMPTY_MAPPING
) -> DataFrame:
    """List the distinct industries after a company load, with their spellings, to identify unmapped synonyms."""
    inputs = Inputs(spark, data_dir)
    pages = constituents.latest_pages(
        inputs.index_pages, inputs.table_sources, BUILT_IN_MAPPING | mapping
    )
    return lists.distinct_industries(pages, BUILT_IN_MAPPING | mapping)


def constituent_conflicts(
    spark: SparkSession, data_dir: str, mapping: CompanyMapping = EMPTY_MAPPING
) -> DataFrame:
    """Report companies with conflicting industries across index lists and the value that the load keeps."""
    inputs = Inputs(spark, data_dir)
    pages = constituents.latest_pages(
        inputs.index_pages, inputs.table_sources, BUILT_IN_MAPPING | mapping
    )
    return lists.constituent_conflicts(pages, BUILT_IN_MAPPING | mapping)


def index_membership_changes(
    spark: SparkSession, data_dir: str, mapping: CompanyMapping = EMPTY_MAPPING
) -> DataFrame:
    """Report companies added to or removed from each index list during the crawl."""
    inputs = Inputs(spark, data_dir)
    versions = constituents.all_versions(
        inputs.index_pages, inputs.table_sources, BUILT_IN_MAPPING | mapping
    )
    return lists.index_membership_changes(versions)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that violate a length constraint or the unique constraint on fund names."""
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        *(constraints.violations(inputs.read(table), table) for table in CORE_TABLES)
    )


def duplicate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate trade rows inflate each fund's totals."""
    return stored.duplicate_trades(Inputs(spark, data_dir).activity)


def unmatched_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List traded tickers that match no company, with their volume and the most likely listed ticker."""
    inputs = Inputs(spark, data_dir)
    return stored.unmatched_symbols(inputs.activity, inputs.companies)


def warehouse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored column: nulls, distinct values, most frequent value and orphaned references."""
    inputs = Inputs(spark, data_dir)
    return stored.warehouse_profile(inputs.activity, inputs.funds, inputs.companies)


def activity_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a full reload would change: trades added, amended, withdrawn or no longer on the pages."""
    inputs = Inputs(spark, data_dir)
    incoming = activity.trades(
        materialize(activity.latest_pages(inputs.activity_pages, inputs.funds))
    )
    return changes.activity_reconciliation(inputs.activity, incoming)


def fund_directory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List funds that ``load_funds`` would add, remove or rename, with their stored trade counts."""
    inputs = Inputs(spark, data_dir)
    incoming = materialize(
        directory.funds(directory.latest_pages(inputs.manager_pages))
    )
    refreshed = inputs.funds if incoming.isEmpty() else incoming
    return changes.fund_directory_changes(inputs.funds, refreshed, inputs.activity)


def fund_name_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write ``fund_name_history``: each fund's names over time, from all saved versions of the directory."""
    entries = directory.entries(
        directory.all_versions(Inputs(spark, data_dir).manager_pages)
    )
    return Warehouse(spark, warehouse_dir).replace(
        "fund_name_history", changes.fund_name_history(entries)
    )
