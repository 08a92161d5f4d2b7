"""Read and write relational database tables over JDBC.

Spark commits JDBC writes per task, so a failed job leaves a partial write, and a task that is retried after
committing inserts duplicates. Rows are therefore written to a staging table first, and copied to the target table
in a single transaction once the row count is validated. Target tables are never dropped, which preserves their
views, grants and indexes.

Tables created here have one extra column beyond the declared schema: an indexed ``slice`` number, used as the
partition column for parallel reads. Any other table or view is profiled first and range-partitioned on its
existing columns (see :mod:`fundflow.sources.ranges`). The same applies to a table whose slices have become skewed,
for example because another application inserted rows.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager, suppress
from pathlib import Path
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, floor, monotonically_increasing_id, pmod

from fundflow.schemas import Table
from fundflow.scratch import materialize, release
from fundflow.session import is_local
from fundflow.sources.ranges import Conditions, RangeFinder, SortKey

DEFAULT_CONNECTIONS = 8
JDBC_BATCH_SIZE = 10_000
STAGING_ATTEMPTS = 3

SLICE, N_SLICES = "slice", 1024
# Assign this many consecutive rows to the same slice, so that each slice spans few database pages.
_ROWS_PER_RUN = 1000
# Partition by slice only if no connection would read more than this multiple of the average row count.
_MAX_SKEW_FACTOR = 2
# Some databases reject longer IN lists. Above this size, the filter is applied only in Spark.
_MAX_IN_LIST_SIZE = 1000

_TABLE_OPTION_PREFIX = "table."
_TABLE_NAME_PATTERN = re.compile(
    r'(?:(?P<schema>\w+|"[^"]+")\.)?(?P<table>\w+|"[^"]+")'
)
# java.sql.Types codes usable for range partitioning. Long text values are not comparable, but their lengths are.
_NUMERIC_TYPES = {
    -6: "TINYINT",
    -5: "BIGINT",
    2: "NUMERIC",
    3: "DECIMAL",
    4: "INTEGER",
    5: "SMALLINT",
    8: "DOUBLE",
}
_TEXT_TYPES = {-15: "NCHAR", -9: "NVARCHAR", 1: "CHAR", 12: "VARCHAR"}
_LONG_TEXT_TYPES = {-1: "LONGVARCHAR", 2005: "CLOB"}


def read_options(path: str) -> dict[str, str]:
    """Read JDBC options from a local JSON file."""
    return {
        name: str(value)
        for name, value in json.loads(Path(path).read_text(encoding="utf-8")).items()
    }


class PublishError(RuntimeError):
    """Raised when the rows read back from the database do not match the rows written."""


class StoredColumn(NamedTuple):
    """A column's exact name in the database and its JDBC type code."""

    name: str
    kind: int


class Database:
    """A database configured by Spark JDBC ``options``: ``url`` and, optionally, ``user``, ``password``, ``driver``.

    The ``numPartitions`` option limits the number of concurrent connections. ``table_names``, or options such as
    ``table.funds``, map logical table names to their SQL identifiers in the database.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        table_names: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.properties = {
            "numPartitions": str(DEFAULT_CONNECTIONS),
            "batchsize": str(JDBC_BATCH_SIZE),
            "fetchsize": str(JDBC_BATCH_SIZE),
            **{
                option: value
                for option, value in options.items()
                if not option.startswith(_TABLE_OPTION_PREFIX)
            },
        }
        self.url = self.properties.pop("url")
        self._names = {
            option: value
            for option, value in options.items()
            if option.startswith(_TABLE_OPTION_PREFIX)
        }
        self._names |= {
            _TABLE_OPTION_PREFIX + table: name
            for table, name in dict(table_names or {}).items()
        }
        self._is_derby = self.url.startswith("jdbc:derby:")

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an empty in-memory Derby database in this process, for trial runs in local mode."""
        if not is_local(spark):
            raise ValueError(
                "executors cannot see an embedded database; pass JDBC options for a real one"
            )
        # Prevent Derby from writing its log to the working directory.
        system_properties = spark.sparkContext._jvm.java.lang.System.getProperties()
        system_properties.putIfAbsent(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        # Concurrent writers to a Derby table mostly block each other, so more connections would only slow it down.
        return cls(
            spark,
            {
                "url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
                "numPartitions": "2",
            },
        )

    @property
    def options(self) -> dict[str, str]:
        """The connection options for this database, including table name overrides."""
        return {"url": self.url, **self.properties, **self._names}

    def exists(self, table: Table) -> bool:
        """Return whether a table or view with this name exists."""
        return bool(self.columns(table))

    def create(self, *tables: Table) -> None:
        """Create any ``tables`` that do not exist. Text columns have no length limit, to avoid truncation."""
        sql_types = {"string": "CLOB" if self._is_derby else "TEXT", "int": "INTEGER"}
        for table in tables:
            if not self.exists(table):
                columns = [
                    f'"{name}" {sql_types.get(dtype, dtype.upper())}'
                    for name, dtype in table.columns.items()
                ]
                columns.append(f'"{SLICE}" INTEGER')
                if table.key:
                    columns.append(f"PRIMARY KEY ({_quote_columns(*table.key)})")
                self.execute(
                    f"CREATE TABLE {self._name(table)} ({', '.join(columns)})",
                    f'CREATE INDEX {table.name}_{SLICE} ON {self._name(table)} ("{SLICE}")',
                )

    def columns(self, table: Table) -> dict[str, StoredColumn]:
        """Return the table's database columns keyed by lowercase name, or an empty dict if it does not exist."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            schema, name = (
                _normalize_identifier(part, metadata)
                for part in _TABLE_NAME_PATTERN.fullmatch(self._name(table)).groups()
            )
            result_set = metadata.getColumns(
                None, schema or connection.getSchema(), name, None
            )
            columns = []
            while result_set.next():
                if result_set.getString("TABLE_NAME") == name:
                    columns.append(
                        StoredColumn(
                            result_set.getString("COLUMN_NAME"),
                            result_set.getInt("DATA_TYPE"),
                        )
                    )
        return {column.name.lower(): column for column in columns}

    def count(self, table: Table) -> int:
        """Return the table's row count, computed in the database."""
        return self._measure(self._name(table)).count()

    def read(self, table: Table, **filters: Collection[str]) -> DataFrame:
        """Read the table with :meth:`scan` and conform it to the declared schema."""
        return table.conform(self.scan(table, **filters))

    def scan(self, table: Table, **filters: Collection[str]) -> DataFrame:
        """Read a table or view over parallel connections, keeping its source types and lowercasing column names.

        Numeric filters and column pruning are pushed down. String filters are not, because databases may ignore
        case or surrounding spaces. The connections do not share a snapshot, so avoid concurrent writes.

        To push down a string filter, pass a column's allowed values in ``filters``, as in ``fund_code=["AL", "BI"]``.
        Only rows that match under the database's collation are profiled and fetched, and Spark keeps the exact matches.
        """
        columns = self._require(table)
        name = self._name(table)
        pushdown_predicates = _build_pushdown_predicates(columns, filters)
        if not pushdown_predicates and self._is_sliced(name, columns):
            partition_options = {
                "partitionColumn": columns[SLICE].name,
                "lowerBound": "0",
                "upperBound": str(N_SLICES),
            }
            df = self.spark.read.jdbc(
                self.url, name, properties=self.properties | partition_options
            )
        else:
            n_connections = int(self.properties["numPartitions"])
            ranges = self._measure(name).ranges(
                _get_partition_key_candidates(columns),
                n_connections,
                pushdown_predicates,
            )
            df = self.spark.read.jdbc(
                self.url, name, predicates=ranges, properties=self.properties
            )
            df = df.coalesce(n_connections)
        # Wrap string columns to block predicate pushdown: Spark only pushes down filters on bare columns.
        wrapped_columns = {
            column: concat(df[f"`{column}`"])
            for column, dtype in df.dtypes
            if dtype == "string"
        }
        df = df.withColumns(wrapped_columns).toDF(*map(str.lower, df.columns))
        for column, values in filters.items():
            df = df.filter(col(column).isin(list(values)))
        return df

    def append(self, table: Table, df: DataFrame) -> None:
        """Atomically append ``df`` to the table."""
        with self.inserting(table, df) as insert_sql:
            self.execute(insert_sql)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``. Existing rows are preserved on failure."""
        with self.inserting(table, df) as insert_sql:
            self.execute(f"DELETE FROM {self._name(table)}", insert_sql)

    @contextmanager
    def inserting(self, table: Table, df: DataFrame) -> Iterator[str]:
        """Stage ``df`` and yield an INSERT statement for :meth:`execute` that loads it into the table."""
        columns = self._require(table)
        run_index = floor(monotonically_increasing_id() / _ROWS_PER_RUN)
        sliced_df = table.conform(df).withColumn(
            SLICE, pmod(F.hash(run_index), N_SLICES)
        )
        column_names = [name for name in sliced_df.columns if name in columns]
        with self._staged(table, sliced_df) as staging_table:
            target = f"{self._name(table)} ({_quote_columns(*(columns[name].name for name in column_names))})"
            yield f"INSERT INTO {target} SELECT {_quote_columns(*column_names)} FROM {staging_table}"

    @contextmanager
    def deleting(self, table: Table, df: DataFrame) -> Iterator[str]:
        """Stage the single-column keys of ``df`` and yield a DELETE of the matching rows for :meth:`execute`."""
        [key] = table.key
        target_key = self._require(table)[key].name
        with self._staged(table, df.select(key)) as staging_table:
            yield f'DELETE FROM {self._name(table)} WHERE "{target_key}" IN (SELECT "{key}" FROM {staging_table})'

    def execute(self, *statements: str) -> None:
        """Execute ``statements`` in a single transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    @contextmanager
    def _staged(self, table: Table, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a new staging table, yield its name, and drop it on exit.

        ``df`` is materialized first, so a retried task writes the same rows and can only add duplicates, which the
        row count check detects.
        """
        df = materialize(df)
        staging_table = f"{table.name}_staging_{uuid.uuid4().hex[:12]}"
        try:
            for _ in range(STAGING_ATTEMPTS):
                self._fill(staging_table, df)
                if self._measure(staging_table).count() == df.count():
                    yield staging_table
                    return
            raise PublishError(
                f"{table.name} did not read back as written in {STAGING_ATTEMPTS} attempts"
            )
        finally:
            release(df)
            with suppress(Py4JJavaError):
                self.execute(f"DROP TABLE {staging_table}")

    def _is_sliced(self, name: str, columns: Mapping[str, StoredColumn]) -> bool:
        """Return whether the slice column partitions the table without excessive skew.

        Other applications may leave it null, or use the same column name for another purpose.
        """
        if SLICE not in columns or _NUMERIC_TYPES.get(columns[SLICE].kind) != "INTEGER":
            return False
        slice_col = _quote_columns(columns[SLICE].name)
        n_connections = int(self.properties["numPartitions"])
        in_range = f"{slice_col} BETWEEN 0 AND {N_SLICES - 1}"
        slice_counts = self._fetch(
            f"SELECT {slice_col}, COUNT(*) FROM {name} WHERE {in_range} GROUP BY {slice_col}"
        )
        partition_sizes = Counter(
            {
                0: self._measure(name).count(
                    (f"({slice_col} IS NULL OR NOT {in_range})",)
                )
            }
        )
        for slice_number, n_rows in slice_counts:
            partition_sizes[int(slice_number) * n_connections // N_SLICES] += int(
                n_rows
            )
        return max(partition_sizes.values()) <= _MAX_SKEW_FACTOR * max(
            _ROWS_PER_RUN, partition_sizes.total() / n_connections
        )

    def _fill(self, staging_table: str, df: DataFrame) -> None:
        df.write.jdbc(self.url, staging_table, "overwrite", self.properties)

    def _measure(self, name: str) -> RangeFinder:
        return RangeFinder(self._fetch, name, ordered_windows=not self._is_derby)

    def _fetch(self, query: str) -> list[tuple[str, ...]]:
        """Run ``query`` and return its rows as tuples of strings. Intended for small results: counts or bounds."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            rows = []
            n_columns = result_set.getMetaData().getColumnCount()
            while result_set.next():
                rows.append(
                    tuple(result_set.getString(i + 1) for i in range(n_columns))
                )
        return rows

    def _name(self, table: Table) -> str:
        """Resolve and validate the table's SQL identifier."""
        name = self._names.get(_TABLE_OPTION_PREFIX + table.name, table.name)
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"{name!r} is not the name of a table, with or without its schema"
            )
        return name

    def _require(self, table: Table) -> dict[str, StoredColumn]:
        """Return :meth:`columns`, raising ``LookupError`` if any declared column is missing."""
        columns = self.columns(table)
        if missing := [name for name in table.columns if name not in columns]:
            raise LookupError(
                f"the database has no table {self._name(table)} with the columns {', '.join(missing)}"
            )
        return columns

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Yield a JDBC connection. On exit, roll back uncommitted changes and close it."""
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


def _build_pushdown_predicates(
    columns: Mapping[str, StoredColumn], filters: Mapping[str, Collection[str]]
) -> Conditions:
    """Build IN predicates for the ``filters`` that can be pushed down without excluding any matching rows."""
    predicates = []
    for column, values in filters.items():
        if isinstance(values, str):
            raise TypeError(
                f"give the wanted values of {column} as a list, not as the text {values!r}"
            )
        key = SortKey(_quote_columns(columns[column].name), is_text=True)
        literals = [key.literal(value) for value in values]
        if (
            columns[column].kind in _TEXT_TYPES
            and 0 < len(literals) <= _MAX_IN_LIST_SIZE
            and all(literals)
        ):
            predicates.append(f"{key.sql} IN ({', '.join(literals)})")
    return tuple(predicates)


def _get_partition_key_candidates(columns: Mapping[str, StoredColumn]) -> list[SortKey]:
    """Return partition keys in order of preference: numeric ``id``, other numerics, text, then long text lengths."""
    sorted_columns = sorted(
        columns.values(), key=lambda column: column.name.lower() != "id"
    )
    return [
        *(
            SortKey(_quote_columns(name))
            for name, jdbc_type in sorted_columns
            if jdbc_type in _NUMERIC_TYPES
        ),
        *(
            SortKey(_quote_columns(name), is_text=True)
            for name, jdbc_type in sorted_columns
            if jdbc_type in _TEXT_TYPES
        ),
        *(
            SortKey(f"LENGTH({_quote_columns(name)})")
            for name, jdbc_type in sorted_columns
            if jdbc_type in _LONG_TEXT_TYPES
        ),
    ]


def _normalize_identifier(identifier: str | None, metadata: JavaObject) -> str | None:
    """Convert an SQL identifier to the case used in the database catalog. Quoted identifiers are only unquoted."""
    if identifier is None or identifier.startswith('"'):
        return identifier and identifier.strip('"')
    if metadata.storesUpperCaseIdentifiers():
        return identifier.upper()
    return identifier.lower() if metadata.storesLowerCaseIdentifiers() else identifier


def _quote_columns(*columns: str) -> str:
    return ", ".join('"' + column.replace('"', '""') + '"' for column in columns)
