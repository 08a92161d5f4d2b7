"""Table definitions: schemas, constraints and upsert keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Table:
    """A table's name and ordered column types.

    ``max_lengths`` and ``unique`` are validated before a write; violations are reported but never drop a row.
    A table with a ``key`` supports upserts: the row with the highest ``version`` is current for its key, unless it
    matches the SQL predicate ``deleted``. ``partition`` is a SQL expression that assigns each row an integer partition
    value. Each partition is stored separately and can be read or overwritten independently. In a keyed table, all
    rows with the same key must fall in the same partition. Each file in a partition is sorted by the ``sorted_by``
    columns, so that filters on them can skip most of its data.
    """

    name: str
    columns: Mapping[str, str]
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    deleted: str = "false"
    partition: str | None = None
    sorted_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string accepted by ``DataFrameReader.schema``."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` by name, in schema order, and cast them to the declared types."""
        return df.select(
            [col(name).cast(dtype).alias(name) for name, dtype in self.columns.items()]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        return self.conform(
            spark.range(0).select([lit(None).alias(name) for name in self.columns])
        )


REQUEST_KEY = ("fund_code", "side", "page")
FETCH_ORDER = ("fetched_at", "fetch_id")
TRADE_KEY = ("fund_code", "symbol", "transaction_type", "year", "quarter")

# 20243 is Q3 2024. Rows with a null or out-of-range year or quarter go to partition 0.
_QUARTER_PARTITION = (
    "if(quarter BETWEEN 1 AND 4 AND year BETWEEN 1950 AND 2099, year * 10 + quarter, 0)"
)
_YEAR_PARTITION = "if(year BETWEEN 1950 AND 2099, year, 0)"
_FUND_PARTITION = "pmod(xxhash64(fund_code), 16)"
# Days since the Unix epoch, in UTC.
_DAY_PARTITION = "floor(unix_seconds({}) / 86400)"

# Core warehouse tables: one fact table and two dimensions.

FUNDS = Table(
    "funds",
    {"id": "string", "fund": "string"},
    max_lengths={"id": 30, "fund": 255},
    unique=("fund",),
)
COMPANIES = Table(
    "companies",
    {
        "symbol": "string",
        "name": "string",
        "industry": "string",
        "sub_industry": "string",
    },
    max_lengths={"symbol": 10, "name": 255, "industry": 255, "sub_industry": 255},
)
ACTIVITY = Table(
    "activity",
    {
        "symbol": "string",
        "share_change": "bigint",
        "transaction_type": "string",
        "quarter": "int",
        "year": "int",
        "fund_code": "string",
    },
    max_lengths={"symbol": 10, "transaction_type": 10, "fund_code": 10},
    partition=_QUARTER_PARTITION,
)
CORE_TABLES = (FUNDS, COMPANIES, ACTIVITY)
ACTIVITY_ARCHIVE = Table(
    "activity_archive", ACTIVITY.columns, partition=_QUARTER_PARTITION
)
ACTIVITY_UNDATED = Table("activity_undated", ACTIVITY.columns)
# Headers and synonyms added by backfills (stored as a single JSON row), and a log of the values they changed.
COMPANY_AMENDMENTS = Table("companies_amendments", {"mapping": "string"})
COMPANY_CHANGES = Table(
    "companies_changes",
    {
        "symbol": "string",
        "column_name": "string",
        "old_value": "string",
        "new_value": "string",
        "revision": "bigint",
    },
)
# The activity table for databases that assign each trade a serial ID.
NUMBERED_ACTIVITY = Table(
    ACTIVITY.name, {"id": "bigint", **ACTIVITY.columns}, key=("id",)
)

# Crawl landing tables (one row per response) and configuration for the company load.

_FETCH_COLUMNS = {"fetch_id": "bigint", "url": "string"}
_REQUEST_COLUMNS = {"fund_code": "string", "side": "string", "page": "int"}
_RESPONSE_COLUMNS = {"status": "int", "fetched_at": "timestamp", "html": "string"}

MANAGER_PAGES = Table("manager_pages", {**_FETCH_COLUMNS, **_RESPONSE_COLUMNS})
INDEX_PAGES = Table(
    "index_pages",
    {**_FETCH_COLUMNS, "list_name": "string", "page": "int", **_RESPONSE_COLUMNS},
)
ACTIVITY_PAGES = Table(
    "activity_pages", {**_FETCH_COLUMNS, **_REQUEST_COLUMNS, **_RESPONSE_COLUMNS}
)
TABLE_SOURCES = Table(
    "table_sources",
    {"list_name": "string", "table_idx": "int", "source_rank": "bigint"},
)
PAGE_FEEDS = (ACTIVITY_PAGES, MANAGER_PAGES, INDEX_PAGES)
PAGE_LISTING = Table("page_listing", {"fetch_id": "bigint", **_REQUEST_COLUMNS})

# Tables maintained by incremental jobs through upserts.

_PARSED_PAGE_COLUMNS = {
    **_REQUEST_COLUMNS,
    "fetch_id": "bigint",
    "fetched_at": "timestamp",
    "succeeded": "boolean",
    "sections": "array<struct<quarter: int, year: int, symbols: array<string>, shares: array<bigint>>>",
    "n_sections": "int",
    "fault": "string",
}

LOADED_PAGES = Table(
    "loaded_pages",
    {**_PARSED_PAGE_COLUMNS, "attempt": "int"},
    key=REQUEST_KEY,
    version=("attempt",),
)
LIVE_PAGES = Table(
    "live_pages",
    _PARSED_PAGE_COLUMNS,
    key=REQUEST_KEY,
    version=("succeeded", *FETCH_ORDER),
    partition=_FUND_PARTITION,
    sorted_by=("fund_code",),
)
LIVE_REJECTS = Table(
    "live_rejects",
    {
        **_REQUEST_COLUMNS,
        "section_pos": "int",
        "fetch_id": "bigint",
        "reason": "string",
    },
    partition=_FUND_PARTITION,
)
FUND_TOTALS = Table(
    "fund_totals",
    {
        "fund_code": "string",
        "year": "int",
        "quarter": "int",
        "total_shares": "bigint",
        "n_trades": "bigint",
    },
    key=("fund_code", "year", "quarter"),
    version=("n_trades",),
    partition=_YEAR_PARTITION,
)
FUND_SUMMARY = Table(
    "fund_summary",
    {
        "fund_code": "string",
        "year": "int",
        "quarter": "int",
        "buy_shares": "bigint",
        "sell_shares": "bigint",
        "n_trades": "bigint",
        "revision": "bigint",
    },
    key=("fund_code", "year", "quarter"),
    version=("revision",),
)
TRADE_SIGHTINGS = Table(
    "trade_sightings",
    {
        **{name: ACTIVITY.columns[name] for name in TRADE_KEY},
        "first_seen": "timestamp",
        "first_shares": "bigint",
        "last_seen": "timestamp",
        "last_shares": "bigint",
        "n_sightings": "bigint",
        "amended": "boolean",
    },
    key=TRADE_KEY,
    version=("n_sightings",),
)
FETCH_RECOVERIES = Table(
    "fetch_recoveries",
    {
        **_FETCH_COLUMNS,
        "status": "int",
        "failed_at": "timestamp",
        "recovery_fetch_id": "bigint",
        "recovered_at": "timestamp",
        "revision": "bigint",
    },
    key=("fetch_id",),
    version=("revision",),
    partition=_DAY_PARTITION.format("failed_at"),
)
FETCH_LOG = Table(
    "fetch_log",
    {**_FETCH_COLUMNS, "status": "int", "fetched_at": "timestamp"},
    partition=_DAY_PARTITION.format("fetched_at"),
)
CRAWL_VISITS = Table(
    "crawl_visits",
    {
        "fund_code": "string",
        "visit_start": "timestamp",
        "visit_end": "timestamp",
        "n_fetches": "bigint",
        "n_pages_ok": "int",
        "complete": "boolean",
        "page_bits": "int",
        "revision": "bigint",
    },
    key=("fund_code", "visit_end"),
    version=("revision",),
    deleted="n_fetches IS NULL",
    partition=_DAY_PARTITION.format("visit_end"),
)

DECLARED_TABLES = {
    table.name: table
    for table in (
        *CORE_TABLES,
        ACTIVITY_ARCHIVE,
        ACTIVITY_UNDATED,
        COMPANY_AMENDMENTS,
        COMPANY_CHANGES,
        LOADED_PAGES,
        LIVE_PAGES,
        LIVE_REJECTS,
        FUND_TOTALS,
        FUND_SUMMARY,
        TRADE_SIGHTINGS,
        FETCH_RECOVERIES,
        FETCH_LOG,
        CRAWL_VISITS,
    )
}
