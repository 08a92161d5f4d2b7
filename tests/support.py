"""Helpers for building small test tables and pages and comparing results. All data is synthetic."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from fundflow import schemas
from fundflow.definitions import build_definition_sql
from fundflow.operators import baskets, graphs, joins
from fundflow.schemas import Table

INPUT_TABLES = (
    *schemas.CORE_TABLES,
    schemas.ACTIVITY_PAGES,
    schemas.MANAGER_PAGES,
    schemas.INDEX_PAGES,
    schemas.TABLE_SOURCES,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_fetch_ids = itertools.count(1_000)


def create_cluster_like_session(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> SparkSession:
    """Create a session with auto-broadcast disabled and thresholds lowered so small inputs use large-scale code paths."""
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 7)
    monkeypatch.setattr(joins, "ROWS_PER_PAIR_SLICE", 3)
    monkeypatch.setattr(graphs, "EDGES_FOR_ONE_TASK", 3)
    monkeypatch.setattr(baskets, "WIDE_BASKET", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


def create_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def create_table_df(
    spark: SparkSession, table: Table, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows))


def write_inputs(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Tables not given in ``rows`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table, rows.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def trade(fund, symbol, shares=100, side="buy", year=2023, quarter=1) -> tuple:
    return symbol, shares, side, quarter, year, fund


def crawl_timestamp(minutes: float) -> datetime:
    """Return the UTC timestamp ``minutes`` after the start of the test crawl."""
    return datetime(2024, 10, 1, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def quarter_heading(quarter, year) -> str:
    return f'<tr><td colspan="5"><b>Q{quarter}</b> &nbsp<b>{year}</b></td></tr>\n'


def trade_row(symbol, shares, fund="AL", side="buy", label="Add 1.5%") -> str:
    link = f'<a href="/m/hist/hist.php?f={fund}&s={symbol}" title="Holding/activity history">log</a>'
    return f'<tr><td>{link}</td><td class="{side}">{label}</td><td class="{side}">{shares}</td></tr>\n'


def activity_fetch(
    html, fund="AL", side="buy", page=0, status=200, minute=0, fetch_id=None
) -> tuple:
    return (
        fetch_id or next(_fetch_ids),
        f"/{fund}/{side}/{page}",
        fund,
        side,
        page,
        status,
        crawl_timestamp(minute),
        html,
    )


def manager_fetch(html, url="/managers", status=200, minute=0) -> tuple:
    return next(_fetch_ids), url, status, crawl_timestamp(minute), html


def index_fetch(html, list_name="large", page=0, status=200, minute=0) -> tuple:
    return (
        next(_fetch_ids),
        f"/{list_name}/{page}",
        list_name,
        page,
        status,
        crawl_timestamp(minute),
        html,
    )


def html_table(*rows: Sequence[str]) -> str:
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>\n" for row in rows
    )
    return f"<table>\n{body}</table>"


def directory_page(*funds: Sequence[str]) -> str:
    """Build a manager page from ``(code, label)`` or ``(code, label, value, stocks)`` entries."""
    rows = [
        (f'<a href="/p?m={code}">{label}</a>', *(stats or ("$1 M", "1")))
        for code, label, *stats in funds
    ]
    return html_table(
        ("Portfolio Manager - Firm", "Portfolio value", "No. of stocks"), *rows
    )


def collect_sorted(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def get_sort_key(value):
        if isinstance(value, list):
            return True, [get_sort_key(element) for element in value]
        return value is not None, round(value, 7) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: [get_sort_key(value) for value in row])


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return conn.sql(query).to_arrow_table()


def assert_matches_definition(
    result: DataFrame | pa.Table, name: str, data_dir: str | Path
) -> None:
    """Assert that ``result`` matches the SQL definition ``name``. See :func:`assert_matches_sql`."""
    assert_matches_sql(result, build_definition_sql(name), data_dir)


def assert_matches_sql(
    result: DataFrame | pa.Table, query: str, data_dir: str | Path
) -> None:
    """Assert that ``result`` has the schema and rows returned by ``query``. Doubles are compared with a tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(query, data_dir)
    assert _get_schema_string(actual) == _get_schema_string(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def _get_schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
