"""Tests for reading and importing externally created tables in an embedded database. All data is synthetic."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import spark_partition_id
from fundflow.schemas import ACTIVITY, FUNDS
from fundflow.sources import ranges
from fundflow.sources.database import Database
from fundflow.sources.ranges import RangeFinder, SortKey
from tests.support import (
    create_table_df,
    sort_rows,
    physical_plan,
    collect_sorted,
    trade,
)

DECLARED_DDL = """CREATE TABLE activity (id INTEGER, symbol VARCHAR(10), share_change INTEGER, transaction_type VARCHAR(10),
    quarter INTEGER, "YEAR" INTEGER, fund_code VARCHAR(10))"""
RELOADED_DDL = """CREATE TABLE activity (symbol VARCHAR(99), share_change DOUBLE, transaction_type VARCHAR(99),
    quarter VARCHAR(99), "year" VARCHAR(99), fund_code VARCHAR(99))"""


@pytest.fixture
def database(spark, monkeypatch):
    monkeypatch.setattr(ranges, "MIN_ROWS_PER_RANGE", 1)
    return Database(spark, {"url": Database.embedded(spark).url, "numPartitions": "4"})


def insert(database: Database, table_name: str, rows: list[tuple]) -> None:
    def to_sql_literal(value) -> str:
        if isinstance(value, str):
            return "'" + value.replace("'", "''") + "'"
        return "NULL" if value is None else str(value)

    row_literals = [f"({', '.join(map(to_sql_literal, row))})" for row in rows]
    for offset in range(0, len(rows), 50):
        database.execute(
            f"INSERT INTO {table_name} VALUES {', '.join(row_literals[offset : offset + 50])}"
        )


def max_partition_fraction(df) -> float:
    counts = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def test_read_balances_range_partitions_with_skewed_ids(database):
    ids = [None, -(2**31), *range(150), *range(10**6, 10**6 + 47), 2**31 - 1]
    trades = [trade("AL", f"S{n}", n) for n in range(len(ids))]
    database.execute(DECLARED_DDL)
    insert(
        database,
        "activity",
        random.Random(1).sample([(i, *row) for i, row in zip(ids, trades)], len(ids)),
    )
    result_df = database.read(ACTIVITY)
    assert (
        collect_sorted(result_df) == sort_rows(trades)
        and max_partition_fraction(result_df) == 0.25
    )


def test_read_partitions_table_without_id_despite_skewed_and_null_amounts(database):
    amounts = [100] * 120 + [None] * 60 + list(range(20))
    trades = [trade("AL", f"S{n}", shares) for n, shares in enumerate(amounts)]
    database.execute(RELOADED_DDL)
    insert(database, "activity", [(*row[:3], "1", "2023", row[5]) for row in trades])
    result_df = database.read(ACTIVITY)
    assert (
        collect_sorted(result_df) == sort_rows(trades)
        and max_partition_fraction(result_df) <= 0.5
    )


@pytest.mark.parametrize("kind", ["VARCHAR(99)", "LONG VARCHAR"])
def test_read_partitions_string_only_table_with_custom_name(spark, database, kind):
    codes = [
        None,
        "",
        "a",
        "a ",
        "A",
        "it's",
        "x' OR '1'='1",
        "back\\",
        "𠮷",
        *("c" * n for n in range(1, 30)),
    ]
    funds = [(code, f"Fund {n}") for code in codes for n in range(3)]
    database.execute(f'CREATE TABLE old."Managers" (fund {kind}, id {kind})')
    insert(database, 'old."Managers"', [row[::-1] for row in funds])
    result_df = Database(
        spark, Database(spark, database.options, {"funds": 'old."Managers"'}).options
    ).read(FUNDS)
    assert (
        collect_sorted(result_df) == sort_rows(funds)
        and max_partition_fraction(result_df) < 0.4
    )
    with pytest.raises(ValueError, match="not the name of a table"):
        Database(spark, database.options, {"funds": "funds; DROP TABLE activity"}).read(
            FUNDS
        )


def test_numeric_filters_are_pushed_down_and_string_filters_match_exactly(database):
    database.execute(DECLARED_DDL)
    trades = [
        trade("AL", "X", year=2024),
        trade("AL ", "X", year=2024),
        trade("AL", "X", year=2020),
    ]
    insert(database, "activity", [(n, *row) for n, row in enumerate(trades)])
    filtered_df = database.read(ACTIVITY).filter(
        "year > 2022 AND share_change < 500 AND fund_code = 'AL'"
    )
    assert collect_sorted(filtered_df) == trades[:1]
    assert "GreaterThan(YEAR,2022)" in physical_plan(
        database.read(ACTIVITY).filter("year > 2022")
    )
    assert "LessThan(SHARE_CHANGE,5)" in physical_plan(
        database.read(ACTIVITY).filter("share_change < 5")
    )


def test_string_value_filters_are_pushed_down_before_partitioning(
    database, monkeypatch
):
    trades = [
        trade(fund, f"S{n}", n)
        for fund in ("AL", "AL ", "al", "it's", "a\\b", None)
        for n in range(20)
    ]
    database.execute(DECLARED_DDL)
    insert(database, "activity", [(n, *row) for n, row in enumerate(trades)])
    jdbc_dfs, read_jdbc = [], DataFrameReader.jdbc

    def jdbc_spy(*args, **kwargs):
        jdbc_dfs.append(read_jdbc(*args, **kwargs))
        return jdbc_dfs[-1]

    monkeypatch.setattr(DataFrameReader, "jdbc", jdbc_spy)
    for codes, n_fetched in ((["AL"], 40), (["it's"], 20), (["al", "a\\b"], 120)):
        filtered_df = database.read(ACTIVITY, fund_code=codes)
        assert collect_sorted(filtered_df) == sort_rows(
            row for row in trades if row[-1] in codes
        )
        assert jdbc_dfs[-1].count() == n_fetched
    assert max_partition_fraction(database.read(ACTIVITY, fund_code=["it's"])) == 0.25
    assert collect_sorted(database.read(ACTIVITY, fund_code=["AL"], symbol=["S3"])) == [
        trades[3]
    ]
    assert database.read(ACTIVITY, fund_code=[]).isEmpty()
    with pytest.raises(TypeError, match="as a list"):
        database.read(ACTIVITY, fund_code="AL")


def test_string_value_filters_support_non_comparable_column_types(spark, database):
    database.create(FUNDS)
    database.append(
        FUNDS,
        create_table_df(
            spark, FUNDS, [("AL", "Alder"), ("BI", "Birch"), (None, "Cedar")]
        ),
    )
    assert collect_sorted(database.read(FUNDS, id=["BI"])) == [("BI", "Birch")]


def test_standard_sql_range_predicates_match_each_row_once_including_later_inserts(
    monkeypatch,
):
    monkeypatch.setattr(ranges, "MIN_ROWS_PER_RANGE", 1)
    with duckdb.connect() as connection:
        connection.sql(
            "CREATE TABLE t AS SELECT if(i % 2 = 0, 7, i ** 3) AS a, 'k' || i AS b FROM range(800) r(i)"
        )
        finder = RangeFinder(
            lambda query: [
                tuple(map(str, row)) for row in connection.sql(query).fetchall()
            ],
            "t",
        )
        predicates = finder.ranges([SortKey("a"), SortKey("b", is_text=True)], 8)
        assert max(finder.count((predicate,)) for predicate in predicates) <= 150
        connection.sql(
            "INSERT INTO t VALUES (NULL, NULL), (7, NULL), (7, ''), ('NaN', 'z'), ('-Infinity', 'z')"
        )
        match_count_sql = " + ".join(
            f"coalesce({predicate}, false)::INT" for predicate in predicates
        )
        assert connection.sql(
            f"SELECT DISTINCT {match_count_sql} FROM t"
        ).fetchall() == [(1,)]


@pytest.mark.parametrize(
    ("kind", "value"),
    [("INTEGER", None), ("INTEGER", 7), ("INTEGER", 10**6), ("VARCHAR(9)", "thin")],
)
def test_read_ignores_slice_column_unsuitable_for_partitioning(
    database, monkeypatch, kind, value
):
    monkeypatch.setattr("fundflow.sources.database._ROWS_PER_RUN", 1)
    trades = [trade("AL", f"S{n}", n) for n in range(100)]
    database.execute(DECLARED_DDL, f"ALTER TABLE activity ADD COLUMN slice {kind}")
    insert(database, "activity", [(n, *row, value) for n, row in enumerate(trades)])
    result_df = database.read(ACTIVITY)
    assert (
        collect_sorted(result_df) == sort_rows(trades)
        and max_partition_fraction(result_df) == 0.25
    )
