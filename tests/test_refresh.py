"""Test that multi-table jobs publish atomically and that merges rewrite only the affected files."""

from __future__ import annotations

import pytest

from fundflow.cli import main
from fundflow.extract.constituents import MissingColumnsError
from fundflow.extract.mapping import CompanyMapping
from fundflow.plans import loads, refresh
from fundflow.plans.upkeep import upsert_trades
from fundflow.schemas import ACTIVITY, COMPANIES, FUNDS
from fundflow.sources import warehouse as warehouse_module
from fundflow.sources.tables import Inputs
from tests.support import (
    activity_fetch,
    create_table_df,
    quarter_heading,
    html_table,
    sort_rows,
    index_fetch,
    collect_sorted,
    trade,
    trade_row,
    write_inputs,
)
from tests.test_plans import (
    INCOMING_TRADES,
    HEADER,
    STORED_TRADES,
    TABLES,
    stopped_before_writing,
)


def test_transaction_commits_tables_atomically(spark, warehouse):
    def write_tables(target, name):
        target.replace("funds", create_table_df(spark, FUNDS, [("AL", name)]))
        target.replace(
            "companies", create_table_df(spark, COMPANIES, [("AAA", name, None, None)])
        )

    write_tables(warehouse, "old")
    with pytest.raises(KeyboardInterrupt), warehouse.transaction() as staged:
        write_tables(staged, "lost")
        raise KeyboardInterrupt
    with warehouse.transaction() as staged:
        write_tables(staged, "new")
        reader = Inputs(spark, warehouse.root)
        assert (staged.read("funds").first().fund, reader.funds.first().fund) == (
            "new",
            "old",
        )
    assert (
        reader.companies.first().name,
        warehouse.read("companies").first().name,
    ) == ("old", "new")
    assert (
        warehouse.table_names() == ["companies", "funds"]
        and len(warehouse.obsolete_folders("funds")) == 2
    )


def test_upsert_rewrites_only_files_with_updated_trades(spark, warehouse, monkeypatch):
    def upsert_and_list_files(*trades):
        upsert_trades(warehouse, ACTIVITY, create_table_df(spark, ACTIVITY, trades))
        return set(warehouse.read("activity").inputFiles())

    existing_df = create_table_df(
        spark, ACTIVITY, [trade("AL", "X", 1), trade("AL", "Y", 2), trade("BI", "X", 3)]
    ).coalesce(1)
    writer = existing_df.selectExpr("*", "20231 AS partition").write.option(
        "maxRecordsPerFile", 2
    )
    writer.parquet(f"{warehouse.root}/activity/000001-full", partitionBy="partition")
    first_file, second_file = sorted(warehouse.read("activity").inputFiles())
    assert (
        upsert_and_list_files(trade("AL", "X", 1)) == {first_file, second_file}
        and warehouse.revision("activity") == 1
    )
    files_after_insert = upsert_and_list_files(trade("CE", "X", 4))
    assert files_after_insert > {first_file, second_file}
    assert files_after_insert - upsert_and_list_files(
        trade("AL", "X", 9), trade("BI", "X", 3)
    ) == {first_file}
    assert [
        first_file.endswith(path) for path in warehouse.obsolete_folders("activity")
    ] == [True]
    monkeypatch.setattr(warehouse_module, "MAX_UPSERT_PARTS", 3)
    assert len(upsert_and_list_files(trade("DO", "X", 5))) == 1
    assert collect_sorted(warehouse.read("activity").select("share_change")) == [
        (2,),
        (3,),
        (4,),
        (5,),
        (9,),
    ]


def test_refresh_is_atomic_and_idempotent(spark, warehouse, tmp_path):
    def collect_tables():
        return {
            name: collect_sorted(warehouse.read(table.name))
            for name, table in refresh.REFRESHED_TABLES.items()
        }

    def get_revisions():
        return [
            warehouse.revision(table.name)
            for table in refresh.REFRESHED_TABLES.values()
        ]

    delisted_fund_trade = trade("GO", "AAA")
    old_page = activity_fetch(quarter_heading(1, 2010) + trade_row("OLD", 8), page=3)
    pages = [
        *TABLES["activity_pages"],
        old_page,
        activity_fetch(quarter_heading(1, 2023) + trade_row("AAA", 1, "GO"), "GO"),
    ]
    tables = TABLES | {
        "activity": [*STORED_TRADES, delisted_fund_trade],
        "activity_pages": pages,
    }
    job_args = spark, write_inputs(tmp_path / "input", **tables), warehouse.root
    with stopped_before_writing("activity_violations"):
        refresh.refresh_warehouse(*job_args)
    assert collect_tables() == {
        name: sort_rows(tables.get(name, [])) for name in refresh.REFRESHED_TABLES
    }

    assert collect_sorted(refresh.refresh_warehouse(*job_args)) == [
        ("activity", 5, 5, 4, 4, 126),
        ("archive", 0, 1, 1, 0, 8),
        ("companies", 3, 2, 1, 2, None),
        ("funds", 2, 2, 2, 2, None),
        ("undated", 0, 1, 1, 0, 100),
    ]
    assert collect_tables()["activity"] == sort_rows(
        [*INCOMING_TRADES, trade("BI", "NEW", 9), delisted_fund_trade]
    )
    assert (
        warehouse.read("funds_violations").count()
        == warehouse.read("activity_rejects").count()
        == 1
    )
    published_revisions = get_revisions()
    assert (
        collect_sorted(
            refresh.refresh_warehouse(*job_args).select("n_added", "n_removed")
        )
        == [(0, 0)] * 5
    )
    assert get_revisions() == published_revisions


def test_mapping_file_resolves_renamed_header(spark, warehouse, tmp_path):
    page = index_fetch(
        html_table(
            ("Symbol", "Company", "Sector [11]", "Industry [10]"),
            ("AAA", "Aaa", "Oil", "Gas"),
        )
    )
    data_dir = write_inputs(tmp_path / "input", **TABLES | {"index_pages": [page]})
    with pytest.raises(MissingColumnsError, match="industry"):
        loads.load_companies(spark, data_dir, warehouse.root)
    mapping_path = tmp_path / "mapping.json"
    mapping_path.write_text(
        CompanyMapping(
            {"Sector [11]": "industry"}, {"Oil": "Energy", "Energy": "Fuel"}
        ).to_json()
    )
    main(
        [
            "load_companies",
            "--input",
            data_dir,
            "--warehouse",
            warehouse.root,
            "--mapping",
            str(mapping_path),
        ]
    )
    assert collect_sorted(warehouse.read("companies")) == [
        ("AAA", "Aaa", "Energy", "Gas")
    ]


def test_backfill_logs_changes_and_persists_mapping(spark, warehouse, tmp_path):
    pages = [
        index_fetch(html_table(HEADER, ("AAA", "Aaa", "materials", "Ore"))),
        index_fetch(
            html_table(
                ("Symbol", "Firm", "Company", "Sector [11]"),
                ("BBB", "", "Bbb", "Healthcare"),
            ),
            page=1,
        ),
    ]
    job_args = (
        spark,
        write_inputs(tmp_path / "input", **TABLES | {"index_pages": pages}),
        warehouse.root,
    )
    mapping = CompanyMapping(
        {"Sector [11]": "industry", "Firm": "name"}, {"materials": "Basic Materials"}
    )
    original_rows = collect_sorted(loads.load_companies(*job_args))
    with stopped_before_writing("companies_changes", after=1):
        refresh.backfill_company_mapping(*job_args, mapping)
    assert collect_sorted(
        warehouse.read("companies")
    ) == original_rows and not warehouse.exists("companies_amendments")

    changes = [
        ("AAA", "industry", "materials", "Basic Materials"),
        ("BBB", "industry", None, "Health Care"),
        ("BBB", "name", "Bbb", None),
    ]
    assert (
        collect_sorted(refresh.backfill_company_mapping(*job_args, mapping)) == changes
    )
    backfilled_rows = collect_sorted(warehouse.read("companies"))
    revision = warehouse.revision("companies")
    assert (
        refresh.backfill_company_mapping(*job_args, mapping).isEmpty()
        and warehouse.revision("companies") == revision
    )
    assert collect_sorted(warehouse.read("companies_changes")) == [
        (*change, revision) for change in changes
    ]
    assert (
        collect_sorted(loads.load_companies(*job_args))
        == backfilled_rows
        != original_rows
    )
