"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fundflow.plans import streams
from fundflow.schemas import ACTIVITY, ACTIVITY_PAGES, COMPANIES, FUNDS
from fundflow.sources.tables import Inputs
from fundflow.sources.warehouse import Warehouse
from fundflow.streaming import trades
from fundflow.streaming.runner import StreamRunner
from tests.awkward import write_awkward_inputs
from tests.support import (
    activity_fetch,
    create_arrow_table,
    assert_matches_definition,
    crawl_timestamp,
    quarter_heading,
    sort_rows,
    collect_sorted,
    trade,
    trade_row,
    write_inputs,
)

# Maps each streaming job to a table it writes in every micro-batch.
STREAMS = {
    "stream_activity_load": "live_pages",
    "stream_new_trades": "trade_sightings",
    "stream_top_funds": "quarterly_leaders",
    "stream_sector_flow": "sector_flow",
    "stream_crawl_health": "crawl_health",
    "stream_crawl_visits": "crawl_visits",
    "stream_retry_recovery": "fetch_log",
}


@pytest.fixture
def land(tmp_path):
    """Provide a function that appends rows to an input table as a new file and returns the landing directory."""

    def write_landing_file(table, *rows):
        table_dir = tmp_path / "landing" / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        filename = f"{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(create_arrow_table(table, rows), table_dir / f"_{filename}")
        # Spark processes files in modification time order, so offset the times to avoid ties in fast tests.
        os.utime(
            table_dir / f"_{filename}",
            (time.time(), time.time() + len(list(table_dir.iterdir()))),
        )
        Path(table_dir, f"_{filename}").rename(table_dir / filename)
        return str(table_dir.parent)

    write_landing_file(FUNDS, ("AL", "Alder"))
    return write_landing_file


def crash_after_second_write(monkeypatch, table_name):
    """Inject a worst-case failure: after the table's second write, but before the micro-batch is committed."""
    original_write = Warehouse._write
    written_tables = []

    def write_then_crash(self, name, *args):
        result = original_write(self, name, *args)
        written_tables.append(name)
        if name == table_name and written_tables.count(name) == 2:
            raise RuntimeError("made-up crash")
        return result

    monkeypatch.setattr(Warehouse, "_write", write_then_crash)


@pytest.mark.parametrize(("name", "table_name"), STREAMS.items())
def test_stream_resumes_after_crash(
    spark, warehouse, tmp_path, monkeypatch, name, table_name
):
    job = getattr(streams, name)
    data_dir = write_awkward_inputs(tmp_path / "input", seed=2)
    crash_after_second_write(monkeypatch, table_name)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job(spark, data_dir, warehouse.root)
    assert not warehouse.read(table_name).isEmpty()
    assert not spark.streams.active
    assert_matches_definition(job(spark, data_dir, warehouse.root), name, data_dir)
    if job is streams.stream_activity_load:
        assert_matches_definition(warehouse.read("activity"), "load_activity", data_dir)
        assert_matches_definition(
            warehouse.read("live_rejects"), "activity_rejects", data_dir
        )


def test_each_batch_updates_activity_without_rewriting_other_quarters(
    spark, warehouse, land, monkeypatch
):
    def make_page_fetch(page_number, year, symbol, minute=0):
        return activity_fetch(
            quarter_heading(1, year) + trade_row(symbol, 1),
            page=page_number,
            minute=minute,
        )

    def upsert_and_snapshot(self, *args):
        original_upsert(self, *args)
        snapshots.append(
            dict(
                self.read("activity").select("symbol", "_metadata.file_path").collect()
            )
        )

    snapshots, original_upsert = [], Warehouse.upsert
    monkeypatch.setattr(Warehouse, "upsert", upsert_and_snapshot)
    for fetch in (
        make_page_fetch(1, 2020, "OLD"),
        make_page_fetch(0, 2023, "GONE"),
        make_page_fetch(0, 2024, "NEW", minute=9),
    ):
        data_dir = land(ACTIVITY_PAGES, fetch)
    streams.stream_activity_load(spark, data_dir, warehouse.root)
    assert list(map(sorted, snapshots)) == [["OLD"], ["GONE", "OLD"], ["NEW", "OLD"]]
    assert len({path_by_symbol["OLD"] for path_by_symbol in snapshots}) == 1


@pytest.mark.parametrize(
    ("job", "table_name"),
    [
        (streams.stream_top_funds, "fund_totals"),
        (streams.stream_crawl_visits, "crawl_visits"),
        (streams.stream_retry_recovery, "fetch_recoveries"),
    ],
)
def test_incremental_batch_reads_and_writes_only_affected_partitions(
    spark, warehouse, land, monkeypatch, job, table_name
):
    def make_row(index):
        if table_name == "fund_totals":
            return trade("AL", "A", year=2000 + index)
        return activity_fetch("", status=500, minute=index * 3 * 24 * 60)

    input_table = ACTIVITY if table_name == "fund_totals" else ACTIVITY_PAGES
    scanned_folders = []
    original_scan = Warehouse._scan
    job(spark, land(input_table, *map(make_row, range(10))), warehouse.root)
    initial_folders = warehouse.folders(table_name)
    monkeypatch.setattr(
        Warehouse,
        "_scan",
        lambda *args: scanned_folders.append(args[-1]) or original_scan(*args),
    )
    monkeypatch.setattr(
        streams, "_when_done", lambda runner, _: runner.wait() or spark.range(0)
    )
    job(spark, land(input_table, make_row(9)), warehouse.root)
    [new_folder] = set(warehouse.folders(table_name)) - set(initial_folders)
    assert len(initial_folders) == 10
    assert {Path(folder).name for folders in scanned_folders for folder in folders} == {
        Path(new_folder).name
    }


def test_fund_outside_batch_ranks_first_when_top_fund_total_decreases(
    spark, warehouse, land
):
    def ingest_and_get_top_fund(*new_trades):
        inputs = Inputs(spark, land(ACTIVITY, *new_trades))
        runner = StreamRunner(warehouse)
        trades.publish_leaders(runner, runner.read(inputs, ACTIVITY), inputs.funds, n=1)
        runner.wait()
        return collect_sorted(
            warehouse.read("quarterly_leaders").select("fund_code", "total_shares")
        )

    assert ingest_and_get_top_fund(trade("AL", "A", 5), trade("BI", "A", 6)) == [
        ("BI", 6)
    ]
    assert ingest_and_get_top_fund(trade("BI", "A", -2)) == [("AL", 5)]


def test_replaying_modified_file_raises_error(spark, warehouse, tmp_path):
    runner = StreamRunner(warehouse)
    runner.read(
        Inputs(spark, write_inputs(tmp_path, activity=[trade("AL", "A")])), ACTIVITY
    )
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile", None) is None
    with pytest.raises(ValueError, match="has changed"):
        runner.read(
            Inputs(spark, write_inputs(tmp_path, activity=[trade("BI", "B")] * 2)),
            ACTIVITY,
        )


def test_newer_page_replaces_trades_and_late_older_page_is_ignored(
    spark, warehouse, land
):
    def ingest_and_get_symbols(*fetches):
        streams.stream_activity_load(
            spark, land(ACTIVITY_PAGES, *fetches), warehouse.root
        )
        return [symbol for symbol, *_ in collect_sorted(warehouse.read("activity"))]

    def make_page_fetch(symbol, **fetch_kwargs):
        return activity_fetch(
            quarter_heading(1, 2024) + trade_row(symbol, 1), **fetch_kwargs
        )

    assert ingest_and_get_symbols(make_page_fetch("FIRST", minute=5)) == ["FIRST"]
    assert ingest_and_get_symbols(
        make_page_fetch("LATE", minute=1),
        make_page_fetch("FAILED", minute=9, status=500),
    ) == ["FIRST"]
    assert ingest_and_get_symbols(activity_fetch(None, minute=6)) == []
    assert collect_sorted(warehouse.read("live_rejects").select("reason")) == [
        ("no_body",)
    ]


def test_late_fetch_merges_two_sessions(spark, warehouse, land):
    def ingest_and_get_sessions(*minutes):
        data_dir = land(
            ACTIVITY_PAGES, *(activity_fetch("", minute=minute) for minute in minutes)
        )
        sessions_df = streams.stream_crawl_visits(spark, data_dir, warehouse.root)
        return collect_sorted(
            sessions_df.select("visit_start", "visit_end", "n_fetches")
        )

    assert ingest_and_get_sessions(0, 60, 91) == [
        (crawl_timestamp(0), crawl_timestamp(0), 1),
        (crawl_timestamp(60), crawl_timestamp(60), 1),
        (crawl_timestamp(91), crawl_timestamp(91), 1),
    ]
    assert ingest_and_get_sessions(30) == [
        (crawl_timestamp(0), crawl_timestamp(60), 3),
        (crawl_timestamp(91), crawl_timestamp(91), 1),
    ]


def test_recovery_uses_earliest_success_even_if_it_arrives_late(spark, warehouse, land):
    def ingest_and_get_recoveries(*responses):
        fetches = [
            activity_fetch("", minute=minute, status=status)
            for minute, status in responses
        ]
        recoveries_df = streams.stream_retry_recovery(
            spark, land(ACTIVITY_PAGES, *fetches), warehouse.root
        )
        return collect_sorted(recoveries_df.select("failed_at", "recovered_at"))

    assert ingest_and_get_recoveries((110, 200)) == []
    assert ingest_and_get_recoveries((49, 429), (49, 200), (50, None)) == [
        (crawl_timestamp(49), None),
        (crawl_timestamp(50), crawl_timestamp(110)),
    ]
    assert ingest_and_get_recoveries((61, 200)) == [
        (crawl_timestamp(49), crawl_timestamp(61)),
        (crawl_timestamp(50), crawl_timestamp(61)),
    ]


def test_invalid_trades_are_quarantined_once(spark, warehouse, land, monkeypatch):
    invalid_trades = [
        trade(None, "A"),
        trade("AL", "A", None),
        trade("AL", "A", quarter=5),
    ]
    data_dir, *_ = [land(ACTIVITY, row, trade("AL", "A")) for row in invalid_trades]
    Warehouse(spark, data_dir).create(COMPANIES)
    crash_after_second_write(monkeypatch, "quarantined_trades")
    with pytest.raises(StreamingQueryException):
        streams.stream_sector_flow(spark, data_dir, warehouse.root)
    sector_flow_df = streams.stream_sector_flow(spark, data_dir, warehouse.root)
    assert collect_sorted(sector_flow_df) == [("Unknown", 2023, 1, 300, 3, 1, 0)]
    assert collect_sorted(warehouse.read("quarantined_trades")) == sort_rows(
        invalid_trades
    )


def test_fund_can_reenter_top_n_in_running_stream(spark, warehouse, land):
    def wait_for_top_fund(expected):
        deadline = time.monotonic() + 90
        while not (
            warehouse.exists("quarterly_leaders")
            and collect_sorted(
                warehouse.read("quarterly_leaders").select("fund_code", "total_shares")
            )
            == [expected]
        ):
            assert time.monotonic() < deadline, f"{expected} never took the lead"
            time.sleep(0.2)

    inputs = Inputs(spark, land(ACTIVITY, trade("AL", "A", 5), trade("BI", "A", 6)))
    runner = StreamRunner(warehouse, interval="200 milliseconds")
    trades.publish_leaders(runner, runner.read(inputs, ACTIVITY), inputs.funds, n=1)
    try:
        wait_for_top_fund(("BI", 6))
        land(ACTIVITY, trade("AL", "B", 2))
        wait_for_top_fund(("AL", 7))
    finally:
        runner.stop()
