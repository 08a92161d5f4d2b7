"""Test the warehouse state after write jobs succeed, fail, are interrupted or are rerun."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path

import pytest

from fundflow.definitions import build_definition_sql
from fundflow.extract.constituents import MissingColumnsError
from fundflow.plans import extracts, loads, resumable, updates
from fundflow.schemas import ACTIVITY, FUNDS, PAGE_FEEDS
from fundflow.sources.page_archive import ArchiveError
from fundflow.sources.tables import Inputs
from fundflow.sources.warehouse import Warehouse
from tests.awkward import write_awkward_inputs
from tests.support import (
    activity_fetch,
    assert_matches_definition,
    directory_page,
    quarter_heading,
    html_table,
    sort_rows,
    index_fetch,
    manager_fetch,
    collect_sorted,
    run_sql,
    trade,
    trade_row,
    write_inputs,
)

HEADER = ("Symbol", "Security", "GICS Sector", "GICS Sub-Industry")
OVERLONG_SYMBOL = "ELEVENCHARS"

STORED_TRADES = [
    trade("AL", "AAA", 1),
    trade("AL", "AAA", 2),
    trade("AL", "OLD", year=2010),
    trade("AL", "UNDATED", year=None),
]
INCOMING_TRADES = [
    trade("AL", "AAA", 5),
    trade("AL", "AAA", 5),
    trade("AL", OVERLONG_SYMBOL, 7),
]
TABLES = {
    "funds": [("AL", "Old Alder"), ("GO", "Gone")],
    "companies": [
        ("AAA", "Old", None, None),
        ("AAA", "Older", "Energy", None),
        ("ZZZ", "Left", None, None),
    ],
    "activity": STORED_TRADES,
    "table_sources": [("large", 0, 0)],
    "manager_pages": [
        manager_fetch(directory_page(("AL", "Alder"), ("BI", "Alder"))),
        manager_fetch(None, "/2"),
    ],
    "index_pages": [
        index_fetch(html_table(HEADER, ("AAA", "Aaa", "Materials", "Ore")))
    ],
    "activity_pages": [
        activity_fetch(
            quarter_heading(1, 2023) + trade_row("AAA", 5) * 2, page=0, fetch_id=1
        ),
        activity_fetch(
            quarter_heading(1, 2023)
            + trade_row(OVERLONG_SYMBOL, 7)
            + quarter_heading(9, 2023),
            page=1,
            fetch_id=2,
        ),
        activity_fetch("", page=2, fetch_id=3),
        activity_fetch(
            quarter_heading(1, 2023) + trade_row("NEW", 9, "BI"), "BI", fetch_id=4
        ),
    ],
}


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Return a function that runs a job against the test warehouse, using ``TABLES`` with optional overrides."""
    default_dir = write_inputs(tmp_path / "input", **TABLES)

    def run_job(job, overrides=None, **options):
        data_dir = (
            write_inputs(tmp_path / "swapped", **TABLES | overrides)
            if overrides
            else default_dir
        )
        return job(spark, data_dir, warehouse_dir=warehouse.root, **options)

    return run_job


@contextmanager
def stopped_before_writing(table_name, after=0):
    """Allow ``after`` writes to the table, interrupt the job before the next, and assert it was interrupted."""
    original_write = Warehouse._write
    allowed_writes = iter(range(after))

    def write_or_interrupt(self, name, *args):
        if name == table_name and next(allowed_writes, None) is None:
            raise KeyboardInterrupt
        return original_write(self, name, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Warehouse, "_write", write_or_interrupt)
        yield


def get_revisions(warehouse):
    return {name: warehouse.revision(name) for name in warehouse.table_names()}


def test_load_funds_records_rejects_and_violations_without_dropping_rows(
    run, warehouse
):
    assert collect_sorted(run(loads.load_funds)) == [("AL", "Alder"), ("BI", "Alder")]
    assert collect_sorted(warehouse.read("funds_rejects").select("url", "reason")) == [
        ("/2", "no_body")
    ]
    assert collect_sorted(warehouse.read("funds_violations")) == [
        ("funds", "fund", "not_unique", "Alder", 2)
    ]


def test_header_only_directory_page_preserves_existing_funds(run):
    assert (
        collect_sorted(
            run(loads.load_funds, {"manager_pages": [manager_fetch(directory_page())]})
        )
        == TABLES["funds"]
    )


def test_renamed_header_fails_company_load_and_preserves_existing_rows(run, warehouse):
    loaded = collect_sorted(run(loads.load_companies))
    renamed_header_page = index_fetch(
        html_table((*HEADER[:3], "Subsector"), ("BBB", "Bbb", "Energy", "Coal"))
    )
    with pytest.raises(MissingColumnsError, match="sub_industry"):
        run(loads.load_companies, {"index_pages": [renamed_header_page]})
    assert (
        collect_sorted(warehouse.read("companies"))
        == loaded
        == [("AAA", "Aaa", "Basic Materials", "Ore")]
    )


def test_load_activity_uses_warehouse_funds_once_loaded(run, warehouse):
    assert collect_sorted(run(loads.load_activity)) == INCOMING_TRADES
    assert collect_sorted(warehouse.read("activity_rejects")) == [
        ("AL", "buy", 1, 2, 2, "bad_period")
    ]
    assert collect_sorted(warehouse.read("activity_violations")) == [
        ("activity", "symbol", "too_long", OVERLONG_SYMBOL, 1)
    ]
    run(loads.load_funds)
    assert collect_sorted(run(loads.load_activity)) == [
        *INCOMING_TRADES,
        trade("BI", "NEW", 9),
    ]


def test_repeated_appends_duplicate_companies_until_compaction(run, warehouse):
    assert [run(loads.create_and_append_companies).count() for _ in range(2)] == [4, 5]
    assert warehouse.read("funds").isEmpty() and warehouse.read("activity").isEmpty()
    assert collect_sorted(
        run(updates.compact_companies).select("n_copies", "n_versions")
    ) == [(1, 1), (4, 3)]
    assert collect_sorted(warehouse.read("companies").select("symbol", "name")) == [
        ("AAA", "Aaa"),
        ("ZZZ", "Left"),
    ]


def test_unpopulated_tables_do_not_shadow_input_tables(spark, run, warehouse, tmp_path):
    run(loads.create_and_append_companies)
    assert (
        collect_sorted(Inputs(spark, f"{warehouse.root},{tmp_path / 'input'}").funds)
        == TABLES["funds"]
    )
    assert Inputs(spark, warehouse.root).funds.isEmpty()
    assert (
        collect_sorted(run(updates.merge_activity).drop("origin"))
        == INCOMING_TRADES + STORED_TRADES[2:]
    )
    assert collect_sorted(run(loads.load_activity)) == INCOMING_TRADES


def test_load_activity_logs_when_no_funds_are_listed(run, caplog):
    assert run(loads.load_activity, {"funds": [(None, "No code")]}).isEmpty()
    assert "lists no fund" in caplog.text


def test_page_limit_is_configurable(spark, run, tmp_path):
    overrides = {
        "activity_pages": [
            activity_fetch(quarter_heading(1, 2023) + trade_row("DEEP", 3), page=7)
        ]
    }
    assert run(loads.load_activity, overrides).isEmpty()
    assert collect_sorted(run(loads.load_activity, overrides, pages_per_side=8)) == [
        trade("AL", "DEEP", 3)
    ]
    assert (
        extracts.request_manifest(
            spark, str(tmp_path / "input"), pages_per_side=8
        ).count()
        == 2 * 2 * 8
    )


def test_restarted_build_skips_completed_tables(spark, run, warehouse):
    with stopped_before_writing("activity", after=1):
        run(loads.build_warehouse)
    interrupted_revisions = get_revisions(warehouse)
    expected = [
        ("activity", 4, 2, 26),
        ("companies", 1, 1, None),
        ("funds", 2, 2, None),
    ]
    assert collect_sorted(run(loads.build_warehouse)) == expected
    final_revisions = get_revisions(warehouse)
    assert all(
        final_revisions[name] == interrupted_revisions[name]
        for name in ("funds", "companies")
    )
    assert collect_sorted(run(loads.build_warehouse)) == expected
    assert get_revisions(warehouse) == final_revisions
    assert (
        spark.sql("SELECT count(*) FROM activity JOIN funds ON fund_code = id").first()[
            0
        ]
        == 4
    )


def test_build_reloads_tables_downstream_of_changed_pages(run):
    run(loads.build_warehouse, {"manager_pages": TABLES["manager_pages"]})
    report = run(
        loads.build_warehouse,
        {"manager_pages": [manager_fetch(directory_page(("BI", "Birch")))]},
    )
    assert collect_sorted(report)[0] == ("activity", 1, 1, 9)


def test_load_activity_from_files_reads_only_requested_files(run, warehouse, tmp_path):
    pages_dir = str(tmp_path / "pages")
    run(loads.load_activity_from_files, pages_dir=pages_dir)
    assert sorted(path.name for path in Path(pages_dir, "html").iterdir()) == [
        f"{n}.html" for n in range(1, 5)
    ]
    report = run(
        loads.load_activity_from_files, {"activity_pages": []}, pages_dir=pages_dir
    )
    assert collect_sorted(report.select("fetch_id", "n_trades", "total_shares")) == [
        (1, 2, 10),
        (2, 1, 7),
        (3, 0, 0),
    ]
    assert collect_sorted(warehouse.read("activity")) == INCOMING_TRADES


def test_resumable_load_publishes_only_on_completion(run, warehouse):
    with stopped_before_writing("loaded_pages", after=2):
        run(resumable.load_activity_in_steps, steps=3)
    run(resumable.load_activity_in_steps, steps=2, stop_after=1)
    assert not warehouse.exists("activity")
    report = run(resumable.load_activity_in_steps)
    assert collect_sorted(report.select("page", "n_trades", "attempt")) == [
        (0, 2, 1),
        (1, 1, 2),
        (2, 0, 3),
    ]
    assert collect_sorted(warehouse.read("activity")) == INCOMING_TRADES

    final_revisions = get_revisions(warehouse)
    run(resumable.load_activity_in_steps)
    assert get_revisions(warehouse) == final_revisions


def test_resumable_load_processes_only_new_fetches_from_later_crawl(run, warehouse):
    assert collect_sorted(
        run(resumable.resume_activity_load).select("page", "attempt")
    ) == [(0, 1), (1, 1), (2, 2)]
    empty_refetch = activity_fetch("", page=0, minute=9, fetch_id=5)
    report = run(
        resumable.load_activity_in_steps,
        {"activity_pages": [*TABLES["activity_pages"], empty_refetch]},
    )
    assert collect_sorted(report.select("page", "attempt")) == [(0, 3), (1, 1), (2, 2)]
    assert collect_sorted(warehouse.read("activity")) == INCOMING_TRADES[2:]


def test_load_steps_are_balanced_with_skewed_fetch_ids(run):
    pages = [
        activity_fetch("", page=page, fetch_id=fetch_id)
        for page, fetch_id in enumerate([1, 2, 3, 10**15])
    ]
    report = run(resumable.resume_activity_load, {"activity_pages": pages})
    assert collect_sorted(report.select("page", "attempt")) == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 2),
    ]


def test_resumed_load_matches_uninterrupted_load(spark, warehouse, tmp_path):
    data_dir = write_awkward_inputs(tmp_path / "input")
    report = resumable.resume_activity_load(spark, data_dir, warehouse.root)
    assert_matches_definition(warehouse.read("activity"), "load_activity", data_dir)
    assert_matches_definition(
        warehouse.read("activity_rejects"), "activity_rejects", data_dir
    )
    expected = run_sql(
        build_definition_sql("load_activity_from_files"), data_dir
    ).select(report.drop("attempt").columns)
    assert collect_sorted(report.drop("attempt")) == collect_sorted(expected)
    assert collect_sorted(report.select("attempt").distinct()) == [(1,), (2,)]


def test_merge_is_restartable_and_idempotent(run, warehouse):
    with stopped_before_writing("activity", after=1):
        run(updates.merge_activity)
    assert collect_sorted(warehouse.read("activity")) == STORED_TRADES
    origins = [origin for *_, origin in collect_sorted(run(updates.merge_activity))]
    assert origins == ["replaced", "replaced", "inserted", "kept", "kept"]
    run(updates.merge_activity)
    assert (
        collect_sorted(warehouse.read("activity"))
        == INCOMING_TRADES + STORED_TRADES[2:]
    )


def test_merge_and_retention_do_not_rewrite_unaffected_partitions(run, warehouse):
    def list_files(quarter):
        return warehouse.read("activity", [quarter]).inputFiles()

    run(loads.create_tables)
    old, undated, current = map(list_files, (20101, 0, 20231))
    run(updates.merge_activity)
    assert (
        old == list_files(20101)
        and undated == list_files(0)
        and current != (current := list_files(20231))
    )
    assert warehouse.obsolete_folders("activity") == [
        f"{warehouse.root}/activity/000001-full/partition=20231"
    ]
    run(updates.retain_five_years)
    assert warehouse.read("activity").inputFiles() == current


def test_alternating_merge_and_retention_archives_old_trade_once(run, warehouse):
    for shares in (7, 7, 8):
        run(
            updates.merge_activity,
            {
                "activity_pages": [
                    activity_fetch(
                        quarter_heading(1, 2010) + trade_row("SHOWN", shares)
                    )
                ]
            },
        )
        run(updates.retain_five_years)
        archived = collect_sorted(warehouse.read("activity_archive"))
        assert archived == [STORED_TRADES[2], trade("AL", "SHOWN", shares, year=2010)]


def test_fund_summary_rejects_new_crawl_until_previous_is_merged(
    spark, warehouse, tmp_path
):
    def prepare_crawl(symbol, shares):
        pages = [activity_fetch(quarter_heading(1, 2023) + trade_row(symbol, shares))]
        return (
            spark,
            write_inputs(tmp_path / symbol, **TABLES | {"activity_pages": pages}),
            warehouse.root,
        )

    first_args = prepare_crawl("B", 5)
    second_args = prepare_crawl("C", 7)
    updates.refresh_fund_summary(*first_args)
    with pytest.raises(updates.UnmergedCrawlError):
        updates.refresh_fund_summary(*second_args)
    updates.merge_activity(*first_args)
    assert (
        updates.refresh_fund_summary(*second_args).filter("touched").first().buy_shares
        == 1 + 2 + 5 + 7
    )


def test_fund_summary_rewrites_only_affected_groups_and_ignores_repeated_crawl(
    spark, run, warehouse
):
    expected = [("AL", 2010, 1, 100, 0, 1, False), ("AL", 2023, 1, 17, 0, 3, True)]
    assert collect_sorted(run(updates.refresh_fund_summary)) == expected
    run(updates.merge_activity)
    assert collect_sorted(run(updates.refresh_fund_summary)) == expected
    assert spark.read.parquet(warehouse.folders("fund_summary")[0]).count() == 1


def test_upsert_companies_is_idempotent(run, warehouse):
    assert collect_sorted(run(updates.upsert_companies).select("outcome")) == [
        ("kept",),
        ("updated",),
    ]
    first_run_rows = collect_sorted(warehouse.read("companies"))
    assert collect_sorted(run(updates.upsert_companies).select("outcome")) == [
        ("kept",),
        ("unchanged",),
    ]
    assert collect_sorted(warehouse.read("companies")) == first_run_rows


@pytest.mark.parametrize(
    ("table_name", "after"), [("activity_undated", 0), ("activity", 1)]
)
def test_interrupted_retention_does_not_lose_or_duplicate_rows(
    run, warehouse, table_name, after
):
    with stopped_before_writing(table_name, after):
        run(updates.retain_five_years)
    expected = sort_rows(
        [("live", 2023, 2, 3), ("archive", 2010, 1, 100), ("undated", None, 1, 100)]
    )
    assert collect_sorted(run(updates.retain_five_years)) == expected
    final_revisions = get_revisions(warehouse)
    assert collect_sorted(run(updates.retain_five_years)) == expected
    assert get_revisions(warehouse) == final_revisions


def test_page_archive_recovers_from_interruption_and_is_readable_as_input(
    spark, run, warehouse
):
    refetches = [
        activity_fetch(html, "CE", minute=n)
        for n, html in enumerate(["a\r\n", "a\r\n", None, "a\n", ""])
    ]
    crawl = TABLES | {
        "activity_pages": [*TABLES["activity_pages"], *refetches, refetches[0]]
    }
    with stopped_before_writing("archived_fetches"):
        run(updates.compact_page_archive)
    report = collect_sorted(run(updates.compact_page_archive, crawl))
    assert ("activity_pages", "/CE/buy/0", 5, 3, 8, 5, 2) in report
    final_revisions = get_revisions(warehouse)
    assert (
        collect_sorted(run(updates.compact_page_archive, crawl)) == report
        and get_revisions(warehouse) == final_revisions
    )
    for feed in PAGE_FEEDS:
        assert collect_sorted(Inputs(spark, warehouse.root).read(feed)) == sort_rows(
            set(crawl[feed.name])
        )
    with pytest.raises(ArchiveError):
        run(
            updates.compact_page_archive,
            {"activity_pages": [activity_fetch("changed", page=2, fetch_id=3)]},
        )
