"""Regression tests for physical plan properties that scalability depends on and that small edits can break."""

from __future__ import annotations

import re

import pytest

from fundflow.extract import activity
from fundflow.plans import audits, extracts, reports
from fundflow.sources.tables import Inputs
from tests.support import physical_plan


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


def test_activity_pages_are_parsed_once_in_scan_stage_and_shuffled_once(
    spark, data_dir
):
    inputs = Inputs(spark, data_dir)
    plan = physical_plan(
        activity.trades(activity.latest_pages(inputs.activity_pages, inputs.funds))
    )
    downstream, upstream = re.split(".*regexp_extract_all.*", plan)
    assert plan.count("regexp_extract_all") == 2
    assert downstream.count("Exchange") == 1 and "html" not in downstream
    assert "Exchange" not in upstream.partition("FileScan")[0]
    assert not re.search("Python|Arrow|Broadcast", plan)


@pytest.mark.parametrize(
    "job",
    [extracts.manager_link_rows, extracts.html_table_rows, audits.distinct_industries],
)
def test_fetches_are_deduplicated_before_single_python_pass(spark, data_dir, job):
    downstream, upstream = physical_plan(job(spark, data_dir)).split("MapInArrow")
    assert "html#" not in downstream and "row_number(), 1, Partial" in upstream


@pytest.mark.parametrize(
    "job",
    [reports.top_funds_per_symbol, reports.consensus_picks, reports.fund_concentration],
)
def test_top_k_applies_partial_limit_before_shuffle(spark, data_dir, job):
    assert re.search(
        r"WindowGroupLimit .*, Partial", physical_plan(job(spark, data_dir))
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir):
    plan = physical_plan(reports.top_funds(spark, data_dir))
    assert (
        "ReadSchema: struct<share_change:bigint,fund_code:string>" in plan
        and "TakeOrderedAndProject" in plan
    )
    assert "In(fund_code, [AL,BI])" in physical_plan(
        reports.fund_quarterly_activity(spark, data_dir, ["AL", "BI"])
    )


@pytest.mark.parametrize(
    "job",
    [
        extracts.request_manifest,
        extracts.stacked_constituents,
        reports.quarterly_trend,
        reports.fund_size_activity,
    ],
)
def test_plan_has_no_single_partition_exchange_or_cross_join(spark, data_dir, job):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop", physical_plan(job(spark, data_dir))
    )
