"""Tests for the warehouse, scratch tables, page file storage and the database sink."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from fundflow import filesystem, scratch
from fundflow.schemas import ACTIVITY, COMPANIES, FUND_SUMMARY, FUND_TOTALS, FUNDS
from fundflow.sources import page_files
from fundflow.sources import warehouse as warehouse_module
from fundflow.sources.database import Database, PublishError
from fundflow.sources.tables import Inputs
from tests.support import (
    create_table_df,
    sort_rows,
    collect_sorted,
    trade,
    write_inputs,
)

OLD, NEW = [("AL", "Alder")], [("BI", "Birch")]


def create_failing_funds_df(spark):
    fund_col = when(col("id") == 7, raise_error("made-up failure")).otherwise(
        "half-written"
    )
    return spark.range(0, 8, 1, 8).withColumn("fund", fund_col)


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_preserves_existing_rows_and_allows_next_write(
    spark, warehouse, write
):
    warehouse.replace("funds", create_table_df(spark, FUNDS, OLD))
    with pytest.raises(Exception, match="made-up failure"):
        getattr(warehouse, write)("funds", create_failing_funds_df(spark), token="t")
    assert collect_sorted(warehouse.read("funds")) == OLD
    warehouse.append("funds", create_table_df(spark, FUNDS, NEW), token="t")
    assert collect_sorted(warehouse.read("funds")) == OLD + NEW


def test_read_ignores_files_without_success_marker(spark, warehouse):
    warehouse.replace("funds", create_table_df(spark, FUNDS, OLD))
    no_marker_writer = create_table_df(spark, FUNDS, NEW).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{warehouse.root}/funds/000002-full")
    assert collect_sorted(warehouse.read("funds")) == OLD


def test_replace_from_same_table_preserves_reader_snapshot(spark, warehouse):
    snapshot_df = warehouse.replace("funds", create_table_df(spark, FUNDS, OLD + NEW))
    warehouse.replace("funds", snapshot_df.filter("id = 'BI'"))
    assert collect_sorted(warehouse.read("funds")) == NEW
    assert collect_sorted(snapshot_df) == OLD + NEW
    assert warehouse.obsolete_folders("funds") == [
        f"{warehouse.root}/funds/000001-full"
    ]


def test_append_matches_columns_by_name_and_is_idempotent_per_token(spark, warehouse):
    reordered_df = create_table_df(spark, FUNDS, OLD).select(
        "fund", "id", lit(1).alias("undeclared")
    )
    for token in ("a", "a", "b"):
        warehouse.append("funds", reordered_df, token)
    assert collect_sorted(warehouse.read("funds")) == OLD * 2
    with pytest.raises(ValueError, match="token"):
        warehouse.append("funds", reordered_df, "../elsewhere")


def test_create_adds_only_missing_tables(spark, warehouse):
    warehouse.replace("funds", create_table_df(spark, FUNDS, OLD))
    warehouse.create(FUNDS, ACTIVITY)
    assert warehouse.table_names() == ["activity", "funds"]
    assert collect_sorted(warehouse.read("funds")) == OLD
    assert (
        dict(spark.read.parquet(*warehouse.folders("activity")).dtypes)
        == ACTIVITY.columns
    )


def test_upserts_keep_latest_revision_and_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_UPSERT_PARTS", 3)
    for fund, revision in [("A", 1), ("B", 5), ("A", 2), ("B", 4), ("C", 1)]:
        warehouse.upsert(
            FUND_SUMMARY,
            create_table_df(spark, FUND_SUMMARY, [(fund, 2024, 1, 0, 0, 0, revision)]),
        )
    assert collect_sorted(
        warehouse.read("fund_summary").select("fund_code", "revision")
    ) == [("A", 2), ("B", 5), ("C", 1)]
    assert len(warehouse.folders("fund_summary")) == 2


def test_compacts_only_frequently_upserted_partitions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_UPSERT_PARTS", 2)
    for fund, year, n_trades in [
        ("A", 2020, 1),
        ("A", 2024, 1),
        ("B", 2024, 1),
        ("A", 2024, 2),
    ]:
        warehouse.upsert(
            FUND_TOTALS,
            create_table_df(spark, FUND_TOTALS, [(fund, year, 1, 0, n_trades)]),
        )
    assert collect_sorted(
        warehouse.read("fund_totals", [2024]).select("fund_code", "n_trades")
    ) == [("A", 2), ("B", 1)]
    assert [
        folder.removeprefix(f"{warehouse.root}/fund_totals/")
        for folder in warehouse.folders("fund_totals")
    ] == [
        "000004-patch/partition=2024",
        "000001-patch/partition=2020",
    ]


def test_patch_is_atomic_and_partitions_unpartitioned_rows(spark, warehouse):
    existing_rows = [trade("AL", "A", year=year) for year in (None, 2021, 2022)]
    create_table_df(spark, ACTIVITY, existing_rows).write.parquet(
        f"{warehouse.root}/activity/000001-full"
    )
    assert collect_sorted(warehouse.read("activity", [20221])) == existing_rows[2:]
    failing_df = warehouse.read("activity").withColumn(
        "symbol", raise_error("made-up failure")
    )
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.patch(ACTIVITY, failing_df, [0])
    warehouse.patch(ACTIVITY, ACTIVITY.empty(spark), [20211])
    assert collect_sorted(warehouse.read("activity")) == existing_rows[
        ::2
    ] and warehouse.partitions("activity") == [0, 20221]
    warehouse.patch(ACTIVITY, ACTIVITY.empty(spark), [0, 20221])
    assert warehouse.is_loaded("activity") and warehouse.read("activity").isEmpty()


def test_inputs_read_from_warehouse(spark, warehouse):
    warehouse.replace("funds", create_table_df(spark, FUNDS, OLD))
    warehouse.append("funds", create_table_df(spark, FUNDS, NEW))
    inputs = Inputs(spark, warehouse.root)
    assert collect_sorted(inputs.funds) == OLD + NEW
    with pytest.raises(FileNotFoundError, match="activity"):
        inputs.read(ACTIVITY)


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_dir = scratch.shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in path for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_release_deletes_only_scratch_tables(spark, warehouse):
    def has_files(df):
        return any(Path(urlparse(path).path).exists() for path in df.inputFiles())

    with scratch.released_afterwards() as retained_dfs:
        temp_df, retained_df = (scratch.materialize(spark.range(3)) for _ in range(2))
        retained_dfs.append(retained_df)
    assert not has_files(temp_df) and has_files(retained_df)
    warehouse_df = warehouse.replace("funds", create_table_df(spark, FUNDS, OLD))
    scratch.release(retained_df, warehouse_df)
    assert not has_files(retained_df) and has_files(warehouse_df)
    with pytest.raises(ValueError, match="not a temporary folder"):
        filesystem.remove_temporary_folder(spark, warehouse.root)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.shared_folder(configured_spark) == "hdfs:///shared"


def test_page_files_round_trip_exactly(spark, tmp_path):
    folder = str(tmp_path / "saved pages 100%")
    bodies = ["one\r\ntwo\n", "\ufeff𠮷\x00", "", None]
    rows = [(n, "A/B", "buy", n, body) for n, body in enumerate(bodies)]
    pages_df = spark.createDataFrame(
        rows, "fetch_id bigint, fund_code string, side string, page int, html string"
    )
    assert not page_files.is_complete(spark, folder)
    page_files.save_pages(pages_df, folder)
    assert page_files.is_complete(spark, folder)
    assert Path(folder, "html", "0.html").read_bytes() == b"one\r\ntwo\n"
    actual_df = page_files.read_pages(page_files.read_listing(spark, folder), folder)
    assert collect_sorted(actual_df) == [(*row[:4], row[4] or "") for row in rows]


@pytest.fixture
def database(spark):
    embedded_db = Database.embedded(spark)
    embedded_db.create(FUNDS, COMPANIES, ACTIVITY)
    return embedded_db


def test_database_round_trips_edge_case_values(spark, database):
    texts = [None, "", " a ", "a", "A", "𠮷'\"", "x" * 40_000]
    rows = [
        trade(text, text, shares)
        for text in texts
        for shares in (None, -(2**63), 2**63 - 1, 5, 5)
    ]
    database.replace(ACTIVITY, create_table_df(spark, ACTIVITY, rows))
    assert collect_sorted(database.read(ACTIVITY)) == sort_rows(rows)


def test_inputs_read_from_database_in_multiple_partitions(spark, database, tmp_path):
    database.replace(FUNDS, spark.range(20_000).selectExpr("id", "'Alder' AS fund"))
    config_path = tmp_path / "database.json"
    config_path.write_text(json.dumps(database.options))
    funds_df = Inputs(spark, f"{config_path},{write_inputs(tmp_path, funds=NEW)}").funds
    partition_sizes = [
        n for _, n in funds_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 2 and sum(partition_sizes) == 20_000


def test_database_appends_replaces_and_preserves_rows_on_failed_write(spark, database):
    database.append(FUNDS, create_table_df(spark, FUNDS, OLD))
    database.append(FUNDS, create_table_df(spark, FUNDS, OLD))
    database.create(FUNDS)
    with pytest.raises(Exception, match="made-up failure"):
        database.replace(FUNDS, create_failing_funds_df(spark))
    assert collect_sorted(database.read(FUNDS)) == OLD * 2
    database.replace(FUNDS, create_table_df(spark, FUNDS, NEW))
    assert collect_sorted(database.read(FUNDS)) == NEW


def test_duplicates_from_task_retries_are_not_published(spark, database, monkeypatch):
    original_fill = database._fill
    duplicate_flags = iter([True, False, True, True, True])
    monkeypatch.setattr(
        database,
        "_fill",
        lambda name, df: original_fill(
            name, df.union(df) if next(duplicate_flags) else df
        ),
    )
    database.append(FUNDS, create_table_df(spark, FUNDS, OLD))
    with pytest.raises(PublishError):
        database.append(FUNDS, create_table_df(spark, FUNDS, NEW))
    assert collect_sorted(database.read(FUNDS)) == OLD
