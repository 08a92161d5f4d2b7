"""Jobs that load the warehouse from saved pages.

Each load parses its pages once into a scratch table. It then writes ``TABLE_rejects`` (skipped records with
reasons), ``TABLE_violations`` (values that violate a constraint but are still loaded) and finally the target table.
"""

from __future__ import annotations

import logging
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, length, lit

from fundflow.extract import activity
from fundflow.extract.fetches import select_best_fetch, is_success, with_fetch_status
from fundflow.extract.manifest import PAGES_PER_SIDE, filter_requested_pages
from fundflow.extract.mapping import EMPTY_MAPPING, CompanyMapping
from fundflow.extract.sections import parse_pages
from fundflow.functions.measures import total_shares
from fundflow.operators.merges import union_by_name
from fundflow.plans.intake import (
    validate_and_replace,
    extract_companies,
    extract_funds,
    extract_trades,
    get_effective_mapping,
    get_funds_to_load,
    write_rejects,
    write_violations,
)
from fundflow.schemas import (
    ACTIVITY,
    ACTIVITY_PAGES,
    COMPANIES,
    CORE_TABLES,
    FUNDS,
    INDEX_PAGES,
    MANAGER_PAGES,
    PAGE_LISTING,
    REQUEST_KEY,
    TABLE_SOURCES,
    Table,
)
from fundflow.scratch import materialize, create_scratch_dir
from fundflow.sources import page_files
from fundflow.sources.tables import Inputs
from fundflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def create_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Create missing core tables, seeded from the input where available, and return a summary of all three."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for table in CORE_TABLES:
        inputs.working_copy(table, warehouse)
    return _summarize_core_tables(warehouse)


def load_funds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the fund directory from saved pages, keeping the existing rows if no funds are extracted."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    inputs.working_copy(FUNDS, warehouse)
    _refresh_funds(inputs, warehouse)
    return warehouse.read(FUNDS.name)


def load_companies(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    mapping: CompanyMapping = EMPTY_MAPPING,
) -> DataFrame:
    """Overwrite the companies table with one row per symbol from the saved index lists.

    ``mapping`` extends the built-in headers and sector synonyms for this run only.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return validate_and_replace(
        warehouse, COMPANIES, extract_companies(inputs, warehouse, mapping)
    )


def load_activity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pages_per_side: int = PAGES_PER_SIDE,
) -> DataFrame:
    """Overwrite the activity table with the trades from the saved pages of every stored fund."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    trades = extract_trades(inputs, warehouse, pages_per_side)
    return validate_and_replace(
        warehouse, ACTIVITY, trades, inputs.fingerprint(ACTIVITY_PAGES)
    )


def create_and_append_companies(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    mapping: CompanyMapping = EMPTY_MAPPING,
) -> DataFrame:
    """Create any missing core tables, then append the companies from the saved index lists.

    Existing symbols are duplicated. Use ``upsert_companies`` to avoid duplicates, or
    ``compact_companies`` to remove them.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    inputs.working_copy(COMPANIES, warehouse)
    warehouse.create(*CORE_TABLES)
    incoming = extract_companies(inputs, warehouse, mapping)
    write_violations(warehouse, COMPANIES, incoming)
    warehouse.append(COMPANIES.name, incoming)
    return warehouse.read(COMPANIES.name)


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pages_per_side: int = PAGES_PER_SIDE,
    mapping: CompanyMapping = EMPTY_MAPPING,
) -> DataFrame:
    """Build all three core tables from saved pages only, register them as views and return a summary.

    Each table is tagged with a fingerprint of its input files, so a restart loads only incomplete tables
    and a later run reloads only those whose input has changed.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.create(*CORE_TABLES)

    token = inputs.fingerprint(MANAGER_PAGES)
    if not warehouse.holds(FUNDS.name, token):
        _refresh_funds(inputs, warehouse, token)
    token = f"{inputs.fingerprint(INDEX_PAGES, TABLE_SOURCES)}_{get_effective_mapping(warehouse, mapping).fingerprint()}"
    if not warehouse.holds(COMPANIES.name, token):
        validate_and_replace(
            warehouse, COMPANIES, extract_companies(inputs, warehouse, mapping), token
        )
    token = f"{inputs.fingerprint(ACTIVITY_PAGES)}_{warehouse.revision(FUNDS.name)}_{pages_per_side}"
    if not warehouse.holds(ACTIVITY.name, token):
        trades = extract_trades(
            inputs, warehouse, pages_per_side, warehouse.read(FUNDS.name)
        )
        validate_and_replace(warehouse, ACTIVITY, trades, token)

    warehouse.register_views(*(table.name for table in CORE_TABLES))
    return _summarize_core_tables(warehouse)


def load_activity_from_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pages_dir: str | None = None,
    pages_per_side: int = PAGES_PER_SIDE,
) -> DataFrame:
    """Overwrite the activity table with trades from a directory of HTML files and return per-file statistics.

    Unless ``pages_dir`` contains a complete export, the latest successful fetch of each page is exported first.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    html_dir = pages_dir or create_scratch_dir(spark)
    if not page_files.is_complete(spark, html_dir):
        successful_fetches = with_fetch_status(
            inputs.activity_pages.filter(is_success()).dropna(subset="fund_code")
        )
        page_files.save_pages(
            select_best_fetch(successful_fetches, REQUEST_KEY), html_dir
        )

    requested = filter_requested_pages(
        page_files.read_listing(spark, html_dir),
        get_funds_to_load(inputs, warehouse),
        pages_per_side,
    )
    documents = page_files.read_pages(requested, html_dir).withColumns(
        {"status": lit(HTTPStatus.OK.value), "n_chars": length("html").cast("bigint")}
    )
    pages = materialize(parse_pages(documents))
    write_rejects(warehouse, ACTIVITY, activity.rejects(pages))
    validate_and_replace(warehouse, ACTIVITY, activity.trades(pages))
    return pages.select(*PAGE_LISTING.columns, "n_chars", *activity.page_totals())


def _refresh_funds(
    inputs: Inputs, warehouse: Warehouse, token: str | None = None
) -> None:
    incoming = extract_funds(inputs, warehouse)
    if incoming.isEmpty():
        log.warning("The manager pages list no fund; keeping the stored directory.")
    else:
        validate_and_replace(warehouse, FUNDS, incoming, token)


def _summarize_core_tables(warehouse: Warehouse) -> DataFrame:
    """Return row and distinct key counts for each core table, plus total shares for activity."""

    def summarize(table: Table, key: str, *extra_aggs: Column) -> DataFrame:
        counts = count("*").alias("n_rows"), count_distinct(key).alias("n_keys")
        return warehouse.read(table.name).agg(
            lit(table.name).alias("table_name"), *counts, *extra_aggs
        )

    return union_by_name(
        summarize(FUNDS, "id"),
        summarize(COMPANIES, "symbol"),
        summarize(ACTIVITY, "fund_code", total_shares()),
    )
