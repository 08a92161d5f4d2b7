"""A directory of Parquet tables with atomic writes.

Spark's overwrite mode deletes a table before the new rows are written, so a failed job loses data. Here every write
goes to a new numbered folder and is committed only once Spark has written its ``_SUCCESS`` marker there::

    ROOT/activity/000001-full    superseded
    ROOT/activity/000002-full    the table is the last committed "full" write ...
    ROOT/activity/000003-part    ... plus the committed "part" writes after it
    ROOT/activity/000004-full    no marker: a failed write, invisible to readers

A write to a partitioned table has a subfolder per partition. A "patch" is a full write that reuses most of its
partitions, or individual data files, from earlier writes by listing them in a manifest instead of copying them.

Writes to several tables can be committed atomically in a transaction. Their folder names then end in the
transaction ID, and they also require a shared commit marker::

    ROOT/funds/000002-full.5e1f
    ROOT/activity/000005-patch.5e1f
    ROOT/_published/5e1f

A write may carry an idempotency token, which lets a restarted job detect that it is already committed. Nothing is
ever deleted. Each table supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, substring_index

from fundflow import filesystem
from fundflow.operators.joins import lookup
from fundflow.operators.ranking import first_per_key
from fundflow.schemas import DECLARED_TABLES, Table
from fundflow.scratch import (
    is_materialized,
    materialize,
    released_afterwards,
    create_scratch_dir,
)

# An upserted partition, or an unpartitioned table, is compacted once a reader would have to merge this many writes.
MAX_UPSERT_PARTS = 16

# Token of the empty write that creates a table.
_CREATED = "created"
_RETAINED_FOLDERS = "_KEPT"
_PUBLISHED = "_published"
_WRITE_FOLDER_PATTERN = re.compile(
    r"(?P<number>\d+)-(?P<kind>full|part|patch)(?:-(?P<token>\w+))?(?:\.(?P<transaction>\w+))?"
)
_PARTITION_FOLDER_PATTERN = re.compile(r"partition=(-?\d+)$")


class _Write(NamedTuple):
    number: int
    kind: str
    token: str | None
    transaction: str | None
    path: str


class Warehouse:
    """Reads and writes the tables under ``root``, by default a scratch directory scoped to the application."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else create_scratch_dir(spark)
        self._transaction: str | None = None
        self._visible: set[str] | None = None

    def snapshot(self) -> Warehouse:
        """Return a snapshot that ignores transactions committed later, for consistent reads across tables."""
        snapshot = Warehouse(self.spark, self.root)
        snapshot._visible = self._visible
        if snapshot._visible is None:
            snapshot._visible = set(
                filesystem.list_child_names(self.spark, f"{self.root}/{_PUBLISHED}")
            )
        return snapshot

    @contextmanager
    def transaction(self) -> Iterator[Warehouse]:
        """Yield a snapshot whose writes are committed atomically on exit, or never if the block raises."""
        staged = self.snapshot()
        staged._transaction = uuid.uuid4().hex
        staged._visible = {*staged._visible, staged._transaction}
        yield staged
        filesystem.write_text(
            self.spark, f"{self.root}/{_PUBLISHED}/{staged._transaction}", ""
        )

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed write."""
        return bool(self._current(name))

    def is_loaded(self, name: str) -> bool:
        """Return whether the table has been written to since it was created, even by an empty write."""
        return any(write.token != _CREATED for write in self._current(name))

    def revision(self, name: str) -> int:
        """Return the table's revision, which increases with every committed write, or 0 if there is none."""
        return max((write.number for write in self._current(name)), default=0)

    def holds(self, name: str, token: str) -> bool:
        """Return whether the table's last full write, or a part after it, was committed with ``token``."""
        return any(write.token == token for write in self._current(name))

    def has_seen(self, name: str, token: str) -> bool:
        """Return whether any committed write, even a superseded one, has a token that starts with ``token``."""
        return any(
            (write.token or "").startswith(token) and self._is_finished(write)
            for write in self._writes(name)
        )

    def last_token(self, name: str) -> str | None:
        """Return the token of the table's latest committed write, if it has one."""
        return next((write.token for write in self._current(name)), None)

    def folders(self, name: str) -> list[str]:
        """List the table's active data folders, newest first. Partially rewritten folders are listed by file."""
        return [
            folder
            for write in self._current(name)
            for folder in self._folders_of(name, write)
        ]

    def table_names(self) -> list[str]:
        """List all tables that have a committed write."""
        return [
            name
            for name in filesystem.list_child_names(self.spark, self.root)
            if self.exists(name)
        ]

    def obsolete_folders(self, name: str) -> list[str]:
        """List superseded and failed writes, partitions and files, which can be vacuumed once no job reads them."""
        active_paths = set(self.folders(name))
        current_writes = self._current(name)
        obsolete_paths = []
        in_use = set(map(_get_data_folder, active_paths))
        for write in self._writes(name):
            if (
                write not in current_writes
                and current_writes
                and write.number < current_writes[0].number
            ):
                write_folders = self._own_folders(name, write.path)
                for folder in (
                    write_folders
                    if in_use.intersection(write_folders)
                    else [write.path]
                ):
                    if folder not in active_paths:
                        obsolete_paths += (
                            sorted(set(self._files(folder)) - active_paths)
                            if folder in in_use
                            else [folder]
                        )
        return obsolete_paths

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current table, optionally pruned to ``partitions``. Later writes do not affect the result."""
        folders, table = self.folders(name), DECLARED_TABLES.get(name)
        if not folders and not self.exists(name):
            raise FileNotFoundError(f"there is no table {name!r} in {self.root}")
        if table is None:
            return self.spark.read.parquet(*folders)
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition(folder) in {None, *partitions}
            ]
        df = self._scan(table, folders)
        if partitions is not None and None in map(_parse_partition, folders):
            df = df.filter(expr(table.partition).isin(list(partitions)))
        return (get_latest_per_key(table, df) if len(folders) > 1 else df).filter(
            f"NOT ({table.deleted})"
        )

    def read_unshared(self, table: Table, other: Warehouse) -> DataFrame:
        """Read the table's folders that are not referenced by ``other``, an earlier or later snapshot."""
        return self._scan(
            table,
            sorted(set(self.folders(table.name)) - set(other.folders(table.name))),
        )

    def partitions(self, name: str) -> list[int]:
        """List the table's non-empty partitions."""
        return sorted(
            {_parse_partition(folder) for folder in self.folders(name)} - {None}
        )

    def register_views(self, *names: str) -> None:
        """Register the named tables, or all tables by default, as temporary views for ``spark.sql``."""
        snapshot = self.snapshot()
        for name in names or snapshot.table_names():
            snapshot.read(name).createOrReplaceTempView(name)

    def create(self, *tables: Table) -> None:
        """Create each of ``tables`` as an empty table if it does not exist."""
        for table in tables:
            if not self.exists(table.name):
                self.replace(table.name, table.empty(self.spark), _CREATED)

    def seed(self, name: str, df: DataFrame) -> DataFrame:
        """Return the table, first seeding it with ``df`` if it has never been loaded."""
        return self.read(name) if self.is_loaded(name) else self.replace(name, df)

    def replace(self, name: str, df: DataFrame, token: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame that reads the written files."""
        return self._write(name, df, "full", token)

    def append(self, name: str, df: DataFrame, token: str | None = None) -> None:
        """Append ``df``, matching columns by name, unless a current write already has ``token``."""
        if token is None or not self.holds(name, token):
            self._write(name, df, "part", token)

    def patch(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[int],
        token: str | None = None,
    ) -> None:
        """Atomically clear ``partitions`` and insert ``df``, leaving the other files unchanged."""
        folders = self.folders(table.name) if self.is_loaded(table.name) else []
        df = table.conform(df)
        # Migrate any unpartitioned data into partitions as part of this write.
        if unpartitioned := [
            folder for folder in folders if _parse_partition(folder) is None
        ]:
            df = df.union(
                self._scan(table, unpartitioned).filter(
                    ~expr(table.partition).isin(list(partitions))
                )
            )
        retained = [
            folder
            for folder in folders
            if _parse_partition(folder) not in {None, *partitions}
        ]
        self._write(table.name, df, "patch", token, retained)

    def exchange(
        self,
        table: Table,
        delete_keys: DataFrame,
        df: DataFrame,
        partitions: Collection[int],
        token: str | None = None,
    ) -> None:
        """Atomically delete the rows that match ``delete_keys`` on all its columns and insert ``df``.

        Both must fall within ``partitions``. This is copy-on-write: only files containing a matched row are
        rewritten. Any of these partitions that is fragmented across too many writes is also compacted.
        """
        paths = self.folders(table.name) if self.is_loaded(table.name) else []
        write_counts = Counter(map(_parse_partition, set(map(_get_data_folder, paths))))
        to_compact = {
            None,
            *(
                partition
                for partition in partitions
                if write_counts[partition] >= MAX_UPSERT_PARTS
            ),
        }
        with released_afterwards():
            delete_keys = (
                delete_keys
                if is_materialized(delete_keys)
                else materialize(delete_keys)
            )
            candidate_paths = [
                path
                for path in paths
                if _parse_partition(path) in set(partitions) - to_compact
            ]
            matched_files = self._files_holding(table, candidate_paths, delete_keys)
            retained = []
            to_rewrite = []
            matched_folders = set(map(_get_data_folder, matched_files))
            for path in paths:
                for entry in self._files(path) if path in matched_folders else [path]:
                    (
                        to_rewrite
                        if entry in matched_files
                        or _parse_partition(entry) in to_compact
                        else retained
                    ).append(entry)
            unmatched_df = lookup(
                self._scan(table, to_rewrite),
                delete_keys,
                delete_keys.columns,
                "left_anti",
            )
            self._write(
                table.name,
                table.conform(df).unionByName(unmatched_df),
                "patch",
                token,
                retained,
            )

    def upsert(self, table: Table, df: DataFrame, token: str | None = None) -> None:
        """Upsert ``df``, which must have at most one row per key. The cost scales with the size of ``df``."""
        write_counts = Counter(map(_parse_partition, self.folders(table.name)))
        if table.partition:
            del write_counts[None]
        to_compact = [
            partition
            for partition, count in write_counts.items()
            if count >= MAX_UPSERT_PARTS
        ]
        if to_compact:
            existing_df = self.read(table.name, to_compact if table.partition else None)
            df = get_latest_per_key(table, existing_df.unionByName(table.conform(df)))
        if table.partition:
            self.patch(table, df, to_compact, token)
        else:
            self._write(table.name, df, "full" if to_compact else "part", token)

    def _write(
        self,
        name: str,
        df: DataFrame,
        kind: str,
        token: str | None,
        kept: Collection[str] = (),
    ) -> DataFrame:
        revision = 1 + max((write.number for write in self._writes(name)), default=0)
        if token and not re.fullmatch(r"\w+", token):
            raise ValueError(
                f"a token may hold only letters, digits and underscores, not {token!r}"
            )
        folder = f"{revision:06d}-{kind}-{token}" if token else f"{revision:06d}-{kind}"
        folder += f".{self._transaction}" if self._transaction else ""
        table = DECLARED_TABLES.get(name)
        table_path = f"{self.root}/{name}/"
        df = table.conform(df) if table else df
        writer = df.write
        if table and table.partition and token != _CREATED:
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            rebalanced_df = df.withColumn("partition", expr(table.partition)).hint(
                "rebalance", "partition"
            )
            writer = rebalanced_df.sortWithinPartitions(
                "partition", *table.sorted_by
            ).write.partitionBy("partition")
        if kind == "patch":
            manifest = "".join(f"{path.removeprefix(table_path)}\n" for path in kept)
            filesystem.write_text(
                self.spark, f"{table_path}{folder}/{_RETAINED_FOLDERS}", manifest
            )
            writer = writer.mode("append")
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(table_path + folder)
        if table:
            return self._scan(table, self._own_folders(name, table_path + folder))
        return self.spark.read.schema(df.schema).parquet(table_path + folder)

    def _scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        return (
            self.spark.read.schema(table.ddl).parquet(*folders)
            if folders
            else table.empty(self.spark)
        )

    def _files(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in filesystem.list_child_names(self.spark, folder)
            if name.endswith(".parquet")
        ]

    def _files_holding(
        self, table: Table, paths: Collection[str], keys: DataFrame
    ) -> set[str]:
        """Find the files in ``paths`` that contain a row matching ``keys``. All paths must be within partitions."""
        if not paths:
            return set()
        file_col = substring_index("_metadata.file_path", "/", -3).alias("file")
        matched_df = lookup(
            self._scan(table, paths).select(*keys.columns, file_col),
            keys,
            keys.columns,
            "left_semi",
        )
        names = matched_df.select("file").distinct().collect()
        return {f"{self.root}/{table.name}/{unquote(name)}" for (name,) in names}

    def _folders_of(self, name: str, write: _Write) -> list[str]:
        """List a write's own folders, followed by the paths it retains from earlier writes."""
        manifest = (
            filesystem.read_text(self.spark, f"{write.path}/{_RETAINED_FOLDERS}")
            if write.kind == "patch"
            else ""
        )
        return self._own_folders(name, write.path) + [
            f"{self.root}/{name}/{path}" for path in manifest.split()
        ]

    def _own_folders(self, name: str, path: str) -> list[str]:
        """List a write's partition folders, or just ``path`` if the write is unpartitioned."""
        if name not in DECLARED_TABLES or not DECLARED_TABLES[name].partition:
            return [path]
        children = filesystem.list_child_names(self.spark, path)
        if any(child.endswith(".parquet") for child in children):
            return [path]
        return [
            f"{path}/{child}"
            for child in children
            if _PARTITION_FOLDER_PATTERN.fullmatch(child)
        ]

    def _is_finished(self, write: _Write) -> bool:
        return self._is_published(write.transaction) and filesystem.exists(
            self.spark, f"{write.path}/_SUCCESS"
        )

    def _is_published(self, transaction_id: str | None) -> bool:
        if transaction_id is None:
            return True
        if self._visible is not None:
            return transaction_id in self._visible
        return filesystem.exists(
            self.spark, f"{self.root}/{_PUBLISHED}/{transaction_id}"
        )

    def _writes(self, name: str) -> list[_Write]:
        """List all writes to the table, committed or not, oldest first."""
        table_path = f"{self.root}/{name}"
        matches = filter(
            None,
            map(
                _WRITE_FOLDER_PATTERN.fullmatch,
                filesystem.list_child_names(self.spark, table_path),
            ),
        )
        writes = [
            _Write(int(m["number"]), *m.groups()[1:], f"{table_path}/{m[0]}")
            for m in matches
        ]
        return sorted(writes, key=lambda write: write.number)

    def _current(self, name: str) -> list[_Write]:
        """List the committed writes that make up the current table, newest first."""
        current_writes = []
        for write in reversed(self._writes(name)):
            if self._is_finished(write):
                current_writes.append(write)
                if write.kind != "part":
                    break
        return current_writes


def get_target_partitions(table: Table, df: DataFrame) -> list[int]:
    """Return the partitions of ``table`` that ``df`` would be written to."""
    return sorted(
        partition
        for (partition,) in df.selectExpr(table.partition).distinct().collect()
    )


def get_latest_per_key(table: Table, df: DataFrame) -> DataFrame:
    """Return the row with the highest version for each key of ``table``, or all rows if it has no key."""
    return (
        first_per_key(df, table.key, [desc(name) for name in table.version])
        if table.key
        else df
    )


def _get_data_folder(path: str) -> str:
    """Return the parent folder if ``path`` is a data file, otherwise ``path`` itself."""
    return path.rpartition("/")[0] if path.endswith(".parquet") else path


def _parse_partition(path: str) -> int | None:
    match = _PARTITION_FOLDER_PATTERN.search(_get_data_folder(path))
    return int(match[1]) if match else None
