"""Read input tables with their declared schemas."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from fundflow import filesystem, schemas
from fundflow.schemas import Table
from fundflow.scratch import materialize
from fundflow.sources.database import Database, read_options
from fundflow.sources.page_archive import PageArchive
from fundflow.sources.warehouse import Warehouse


class Inputs:
    """The input tables in ``data_dir``, each stored as a ``NAME.parquet`` file or directory, or in a warehouse.

    ``data_dir`` may be a comma-separated list of sources, such as a warehouse and a new crawl. Each table is read
    from the first source that contains it. A source ending in ``.json`` is a JDBC options file and provides the
    tables of that database. Tables that a warehouse published together are read from a consistent snapshot.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.sources = [
            source.rstrip("/") for source in str(data_dir).split(",") if source
        ]
        self._snapshots: dict[str, Warehouse] = {}

    def landing_folder(self, table: Table) -> str | None:
        """Return the ``NAME.parquet`` path if it is a directory where new files can land, otherwise None."""
        source = self._origin(table)
        return (
            source
            if isinstance(source, str) and filesystem.is_folder(self.spark, source)
            else None
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table using its declared schema, without schema inference."""
        match self._origin(table):
            case None:
                raise FileNotFoundError(
                    f"there is no table {table.name!r} in {' or '.join(self.sources)}"
                )
            case str(path):
                return self.spark.read.schema(table.ddl).parquet(path)
            case Warehouse() as warehouse:
                return table.conform(warehouse.read(table.name))
            case archive_or_database:
                return archive_or_database.read(table)

    def read_with_places(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but add each row's file path as ``file`` and its index within that file as ``row``."""
        df = (
            self.read(table)
            if isinstance(self._origin(table), str)
            else materialize(self.read(table))
        )
        return df.selectExpr(
            "*", "_metadata.file_path AS file", "_metadata.row_index AS row"
        )

    def stored(self, table: Table, warehouse: Warehouse) -> DataFrame:
        """Read the table from ``warehouse``, falling back to the inputs if it has not been loaded there yet."""
        if warehouse.is_loaded(table.name) or (
            warehouse.exists(table.name) and not self._origin(table)
        ):
            return warehouse.read(table.name)
        return self.read(table)

    def working_copy(self, table: Table, warehouse: Warehouse) -> DataFrame:
        """Return the table's writable copy in ``warehouse``. Inputs are never modified.

        On first use, the table is copied from the inputs, or created empty if it is missing there too.
        """
        if not warehouse.is_loaded(table.name) and self._origin(table):
            return warehouse.replace(table.name, self.read(table))
        warehouse.create(table)
        return warehouse.read(table.name)

    def fingerprint(self, *tables: Table) -> str:
        """Return a hash that is stable as long as the files backing ``tables`` are unchanged."""
        paths = [path for table in tables for path in self._paths(table)]
        fingerprints = "\n".join(
            filesystem.get_content_fingerprint(self.spark, path) for path in paths
        )
        return hashlib.sha256(fingerprints.encode()).hexdigest()[:16]

    def _origin(self, table: Table) -> str | Warehouse | PageArchive | Database | None:
        """Resolve the table's source. A warehouse table that was created but never loaded is only a fallback."""
        fallback_warehouse = None
        for source in self.sources:
            if source.endswith(".json"):
                if (database := Database(self.spark, read_options(source))).exists(
                    table
                ):
                    return database
                continue
            if filesystem.exists(
                self.spark, parquet_path := f"{source}/{table.name}.parquet"
            ):
                return parquet_path
            if source not in self._snapshots:
                self._snapshots[source] = Warehouse(self.spark, source).snapshot()
            warehouse = self._snapshots[source]
            if warehouse.is_loaded(table.name):
                return warehouse
            if (
                table in schemas.PAGE_FEEDS
                and (archive := PageArchive(warehouse)).folders()
            ):
                return archive
            if not fallback_warehouse and warehouse.exists(table.name):
                fallback_warehouse = warehouse
        return fallback_warehouse

    def _paths(self, table: Table) -> list[str]:
        match self._origin(table):
            case str(path):
                return [path]
            case Warehouse() as warehouse:
                return warehouse.folders(table.name)
            case PageArchive() as archive:
                return archive.folders()
            case Database():
                raise ValueError(
                    f"this job tracks the files of {table.name}, so it cannot take it from a database"
                )
        return []

    @property
    def activity(self) -> DataFrame:
        """Stored trades."""
        return self.read(schemas.ACTIVITY)

    @property
    def funds(self) -> DataFrame:
        """The stored fund directory."""
        return self.read(schemas.FUNDS)

    @property
    def companies(self) -> DataFrame:
        """Stored index constituents."""
        return self.read(schemas.COMPANIES)

    @property
    def activity_pages(self) -> DataFrame:
        """Saved pages of each fund's buys and sells."""
        return self.read(schemas.ACTIVITY_PAGES)

    @property
    def manager_pages(self) -> DataFrame:
        """Saved pages of the fund directory."""
        return self.read(schemas.MANAGER_PAGES)

    @property
    def index_pages(self) -> DataFrame:
        """Saved pages of index constituent lists."""
        return self.read(schemas.INDEX_PAGES)

    @property
    def table_sources(self) -> DataFrame:
        """Configuration for each index list: the HTML table containing its constituents, and its precedence."""
        return self.read(schemas.TABLE_SOURCES)
