"""Jobs that build the crawl manifest and expose the raw page data that loads read before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from fundflow.extract import activity, constituents, directory, manifest
from fundflow.extract.fetches import select_best_fetch, build_page_inventory
from fundflow.extract.mapping import BUILT_IN_MAPPING, EMPTY_MAPPING, CompanyMapping
from fundflow.operators.merges import union_by_name
from fundflow.operators.ranking import number_rows
from fundflow.schemas import (
    ACTIVITY_PAGES,
    FETCH_ORDER,
    INDEX_PAGES,
    MANAGER_PAGES,
    REQUEST_KEY,
)
from fundflow.scratch import materialize
from fundflow.sources.tables import Inputs

DEFAULT_HOST = "https://filings.example"


def request_manifest(
    spark: SparkSession,
    data_dir: str,
    host: str = DEFAULT_HOST,
    pages_per_side: int = manifest.PAGES_PER_SIDE,
) -> DataFrame:
    """List the URLs that a crawl must fetch for every stored fund."""
    requests = manifest.build_requests(Inputs(spark, data_dir).funds, pages_per_side)
    return requests.withColumn("url", manifest.request_url(host))


def page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every page that the crawl attempted, with the fetch that a load would select."""
    inputs = Inputs(spark, data_dir)
    feeds = (
        (MANAGER_PAGES, directory.PAGE_KEY),
        (INDEX_PAGES, constituents.PAGE_KEY),
        (ACTIVITY_PAGES, REQUEST_KEY),
    )
    return union_by_name(
        *(
            build_page_inventory(inputs.read(feed), key).select(
                lit(feed.name).alias("source"), "*"
            )
            for feed, key in feeds
        )
    )


def manager_link_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the label, link code, portfolio value and stock count from each table row of the manager pages."""
    return directory.link_rows(
        directory.latest_pages(Inputs(spark, data_dir).manager_pages)
    ).drop(*FETCH_ORDER)


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rows of each index page's constituent table, with its header and with spanning cells expanded."""
    inputs = Inputs(spark, data_dir)
    return constituents.extract_table_rows(
        constituents.latest_pages(inputs.index_pages, inputs.table_sources)
    )


def stacked_constituents(
    spark: SparkSession, data_dir: str, mapping: CompanyMapping = EMPTY_MAPPING
) -> DataFrame:
    """Union all index lists under a common schema, numbering rows from 0 in order of precedence."""
    inputs = Inputs(spark, data_dir)
    pages = constituents.latest_pages(
        inputs.index_pages, inputs.table_sources, BUILT_IN_MAPPING | mapping
    )
    company_rows = materialize(constituents.extract_company_rows(pages))
    numbered = number_rows(
        company_rows, constituents.PRECEDENCE_COLUMNS, "ordinal", start=0
    )
    return numbered.select("ordinal", *company_rows.columns).drop("source_rank")


def header_usage(
    spark: SparkSession, data_dir: str, mapping: CompanyMapping = EMPTY_MAPPING
) -> DataFrame:
    """Report how each index list's headers map to company columns, to detect renamed headers."""
    inputs = Inputs(spark, data_dir)
    pages = constituents.latest_pages(
        inputs.index_pages, inputs.table_sources, BUILT_IN_MAPPING | mapping
    )
    return constituents.summarize_header_usage(pages)


def index_table_locations(
    spark: SparkSession, data_dir: str, mapping: CompanyMapping = EMPTY_MAPPING
) -> DataFrame:
    """Report whether each index page's constituent table is at its configured position, or where it has moved."""
    inputs = Inputs(spark, data_dir)
    return constituents.get_table_locations(
        inputs.index_pages, inputs.table_sources, BUILT_IN_MAPPING | mapping
    )


def company_origins(
    spark: SparkSession, data_dir: str, mapping: CompanyMapping = EMPTY_MAPPING
) -> DataFrame:
    """Report the source list, page and row for each symbol in the company load, with the raw source values."""
    inputs = Inputs(spark, data_dir)
    pages = constituents.latest_pages(
        inputs.index_pages, inputs.table_sources, BUILT_IN_MAPPING | mapping
    )
    return constituents.deduplicate_by_precedence(pages).drop("source_rank")


def activity_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each quarterly section that the activity load reads, with its period, entry counts and load status."""
    inputs = Inputs(spark, data_dir)
    sections = activity.extract_sections(inputs.activity_pages, inputs.funds)
    size_cols = size("section.symbols").alias("n_symbols"), size(
        "section.shares"
    ).alias("n_counts")
    return sections.select("*", "section.year", "section.quarter", *size_cols).drop(
        "section"
    )


def section_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw trades from all activity sections, including skipped ones, to debug rejected sections."""
    inputs = Inputs(spark, data_dir)
    return activity.extract_raw_trades(
        activity.extract_sections(inputs.activity_pages, inputs.funds, with_cells=True)
    )


def page_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all trades and their fetch metadata from the latest saved pages, with no fund filter or page limit."""
    pages = select_best_fetch(
        activity.parse_history_pages(Inputs(spark, data_dir).activity_pages),
        REQUEST_KEY,
    )
    return activity.trades(pages, "page", "fetch_id", "fetched_at")
