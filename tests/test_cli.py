"""Test the CLI in-process, using the test Spark session."""

from __future__ import annotations

import json
import re

import pytest

from fundflow.cli import build_parser, main
from fundflow.plans.catalog import discover_jobs
from fundflow.schemas import ACTIVITY, FUNDS
from tests.support import (
    activity_fetch,
    create_table_df,
    quarter_heading,
    collect_sorted,
    trade,
    trade_row,
    write_inputs,
)


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_default_job_creates_tables_and_appends_companies(spark, warehouse, data_root):
    main(["--input", str(data_root / "sf0.001"), "--warehouse", warehouse.root])
    existing_df = spark.read.parquet(str(data_root / "sf0.001" / "companies.parquet"))
    assert warehouse.read("companies").count() > existing_df.count()
    assert warehouse.read("activity").isEmpty()


def test_built_warehouse_supports_reports_and_sql_queries(
    spark, warehouse, data_root, tmp_path, capsys
):
    data_dir = str(data_root / "sf0.001")
    main(["build_warehouse", "--input", data_dir, "--warehouse", warehouse.root])
    main(
        [
            "top_funds",
            "--input",
            warehouse.root,
            "--top",
            "3",
            "--output",
            str(tmp_path / "top"),
        ]
    )
    expected_df = discover_jobs()["pages_to_top_funds"](spark, data_dir, n=3).select(
        "fund_code", "fund", "total_shares"
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "top"))) == collect_sorted(
        expected_df
    )

    capsys.readouterr()
    main(
        [
            "sql",
            "--warehouse",
            warehouse.root,
            "--statement",
            "SELECT DISTINCT reason FROM activity_rejects",
        ]
    )
    assert "http_status" in capsys.readouterr().out

    main(["warehouse_folders", "--warehouse", warehouse.root])
    assert re.search(r"activity/000001-full-created *\|true", capsys.readouterr().out)


def test_reconciliation_finds_no_differences_after_merge(spark, warehouse, tmp_path):
    def run_reconciliation(output_name):
        main(
            [
                "activity_reconciliation",
                "--input",
                f"{warehouse.root},{crawl_dir}",
                "--output",
                str(tmp_path / output_name),
            ]
        )
        return collect_sorted(
            spark.read.parquet(str(tmp_path / output_name)).select(
                "symbol", "difference"
            )
        )

    warehouse.replace("funds", create_table_df(spark, FUNDS, [("AL", "Alder")]))
    warehouse.replace(
        "activity", create_table_df(spark, ACTIVITY, [trade("AL", "X", 1)])
    )
    crawl_dir = write_inputs(
        tmp_path / "crawl",
        activity_pages=[activity_fetch(quarter_heading(1, 2023) + trade_row("X", 2))],
    )
    assert run_reconciliation("before") == [("X", "amended")]
    main(["merge_activity", "--input", crawl_dir, "--warehouse", warehouse.root])
    assert run_reconciliation("after") == []


@pytest.mark.parametrize(
    ("job", "selection"),
    [
        ("fund_quarterly_activity", ["--funds", "AL", "CE"]),
        ("cumulative_position", ["--funds", "AL", "CE"]),
        ("industry_breakdown", ["--funds", "AL", "CE"]),
        ("top_funds_per_symbol", ["--symbols", "X"]),
        ("top_funds_timeline", ["--symbols", "X"]),
    ],
)
def test_reports_filter_by_funds_or_symbols(spark, tmp_path, job, selection):
    data_dir = write_inputs(
        tmp_path, activity=[trade("AL", "X"), trade("BI", "Y"), trade("CE", "X")]
    )
    main(
        [
            job,
            "--input",
            data_dir,
            *selection,
            "--output",
            str(tmp_path / "out"),
            "--format",
            "csv",
        ]
    )
    output_df = spark.read.csv(str(tmp_path / "out"), header=True, inferSchema=True)
    assert output_df.groupBy().sum("n_trades").first()[0] == 2


def test_write_job_requires_warehouse_argument(capsys):
    with pytest.raises(SystemExit):
        main(["load_funds", "--input", "anywhere"])
    assert "--warehouse" in capsys.readouterr().err
