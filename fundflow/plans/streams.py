"""Streaming jobs. Each processes the input that has arrived since its last run on the same warehouse.

Each job returns its updated output table. Given a trigger ``interval`` such as ``"1 minute"``, it runs indefinitely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundflow.extract.manifest import PAGES_PER_SIDE
from fundflow.plans.intake import get_funds_to_load
from fundflow.schemas import (
    ACTIVITY,
    ACTIVITY_PAGES,
    COMPANIES,
    CRAWL_VISITS,
    FETCH_RECOVERIES,
    FUNDS,
    PAGE_FEEDS,
    TRADE_SIGHTINGS,
)
from fundflow.sources.tables import Inputs
from fundflow.sources.warehouse import Warehouse
from fundflow.streaming import crawl, pages, trades
from fundflow.streaming.runner import StreamRunner


def stream_activity_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
    pages_per_side: int = PAGES_PER_SIDE,
) -> DataFrame:
    """Update the activity table as pages arrive. A newer version of a page replaces its earlier trades."""
    inputs = Inputs(spark, data_dir)
    runner = StreamRunner(Warehouse(spark, warehouse_dir), interval)
    funds = get_funds_to_load(inputs, runner.warehouse)
    pages.sync_activity(
        runner, runner.read(inputs, ACTIVITY_PAGES), funds, pages_per_side
    )
    runner.wait()
    return pages.read_live_trades(runner.warehouse)


def stream_new_trades(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Detect new and amended trades in incoming pages, tracking first-seen times and changes in amount."""
    inputs = Inputs(spark, data_dir)
    runner = StreamRunner(Warehouse(spark, warehouse_dir), interval)
    pages.track_sightings(runner, runner.read(inputs, ACTIVITY_PAGES))
    return _when_done(runner, TRADE_SIGHTINGS.name)


def stream_top_funds(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of each quarter's 20 most active funds, accounting for late-arriving trades."""
    inputs = Inputs(spark, data_dir)
    runner = StreamRunner(Warehouse(spark, warehouse_dir), interval)
    trades.publish_leaders(
        runner, runner.read(inputs, ACTIVITY), inputs.stored(FUNDS, runner.warehouse)
    )
    return _when_done(runner, trades.QUARTERLY_LEADERS)


def stream_sector_flow(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate incoming trades and maintain running totals of flows, buyers and sellers per industry and quarter."""
    inputs = Inputs(spark, data_dir)
    runner = StreamRunner(Warehouse(spark, warehouse_dir), interval)
    trades.track_sector_flow(
        runner,
        runner.read(inputs, ACTIVITY),
        inputs.stored(COMPANIES, runner.warehouse),
    )
    return _when_done(runner, trades.SECTOR_FLOW)


def stream_crawl_health(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor the three page feeds by hour for failures, throttling and timeouts."""
    inputs = Inputs(spark, data_dir)
    runner = StreamRunner(Warehouse(spark, warehouse_dir), interval)
    feeds = {table.name: runner.read(inputs, table) for table in PAGE_FEEDS}
    crawl.track_health(runner, feeds)
    return _when_done(runner, crawl.CRAWL_HEALTH)


def stream_crawl_visits(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize incoming fetches into visits per fund and flag visits that fetched all ten pages."""
    inputs = Inputs(spark, data_dir)
    runner = StreamRunner(Warehouse(spark, warehouse_dir), interval)
    crawl.track_visits(runner, runner.read(inputs, ACTIVITY_PAGES))
    return _when_done(runner, CRAWL_VISITS.name).drop("page_bits", "revision")


def stream_retry_recovery(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Match each failed fetch to its successful retry within the following hour, if any."""
    inputs = Inputs(spark, data_dir)
    runner = StreamRunner(Warehouse(spark, warehouse_dir), interval)
    crawl.track_recoveries(runner, runner.read(inputs, ACTIVITY_PAGES))
    return _when_done(runner, FETCH_RECOVERIES.name).drop("revision")


def _when_done(runner: StreamRunner, table_name: str) -> DataFrame:
    runner.wait()
    return runner.warehouse.read(table_name)
