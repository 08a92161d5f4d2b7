"""Read input tables as streams and run checkpointed streaming queries that can stop and resume."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fundflow.operators.sizing import estimate_parallelism
from fundflow.schemas import Table
from fundflow.scratch import materialize, released_afterwards
from fundflow.session import default_settings, is_local
from fundflow.sources.tables import Inputs
from fundflow.sources.warehouse import Warehouse

# Process a backlog in about this many micro-batches (more if it is large) to limit the work lost on interruption.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
_MIN_REPLAY_FILE_BYTES = 1 << 19

# These jobs accept arbitrarily late data, so there are no watermarks and state is never evicted. State is stored
# on disk in RocksDB, with changelog checkpointing so that each batch uploads only its changes.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


class StreamRunner:
    """Runs streaming queries that store both their output and their checkpoints in ``warehouse``.

    By default a query processes all available data and stops; the next run resumes from its checkpoint. With a
    trigger ``interval`` such as ``"1 minute"`` it keeps running.
    """

    def __init__(self, warehouse: Warehouse, interval: str | None = None):
        self.warehouse = warehouse
        self.interval = interval
        self._queries: list[StreamingQuery] = []

    def read(self, inputs: Inputs, table: Table) -> DataFrame:
        """Read an input table as a stream.

        A landing folder is monitored for new files. Any other input is replayed once: Spark cannot split one file
        across micro-batches, so it is first copied into the warehouse as several files.
        """
        folder = inputs.landing_folder(table) or self._replay_folder(inputs, table)
        reader = self.warehouse.spark.readStream.schema(table.ddl)
        return reader.option(
            "maxFilesPerTrigger", self._files_per_batch(folder, table)
        ).parquet(folder)

    def start(
        self,
        name: str,
        df: DataFrame,
        mode: str,
        process_batch: Callable[[DataFrame, int], object],
    ) -> None:
        """Start or resume the query ``name``, calling ``process_batch`` with each micro-batch of ``df`` and its ID.

        The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
        """
        spark = self.warehouse.spark
        settings = dict(STREAM_SETTINGS)
        if is_local(spark):
            # State store partitions are never coalesced, and each one is committed in every batch.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with default_settings(spark, settings):
            self._queries.append(
                writer.start(
                    checkpointLocation=f"{self.warehouse.root}/_streams/{name}"
                )
            )

    def start_stored(
        self,
        name: str,
        df: DataFrame,
        mode: str,
        process_batch: Callable[[DataFrame, int], object],
    ) -> None:
        """Like :meth:`start`, but materialize each batch as a scratch table so ``process_batch`` can reread it."""

        def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
            with released_afterwards():
                process_batch(materialize(batch_df, self.warehouse.spark), batch_id)

        self.start(name, df, mode, materialize_and_process)

    def keep_replaced(self, name: str, aggregated_df: DataFrame) -> None:
        """Overwrite the table ``name`` with the complete result of a streaming aggregation after each batch."""
        self.start(
            name,
            aggregated_df,
            "complete",
            lambda batch_df, _: self.warehouse.replace(name, batch_df),
        )

    def keep_upserted(self, table: Table, aggregated_df: DataFrame) -> None:
        """Upsert the updated groups of a streaming aggregation into ``table`` after each batch."""
        self.start(
            table.name,
            aggregated_df,
            "update",
            lambda batch_df, _: self.warehouse.upsert(table, batch_df),
        )

    def wait(self) -> None:
        """Block until all started queries terminate. If one fails, stop the others and raise its error."""
        try:
            while self._queries:
                self._queries = [
                    query
                    for query in self._queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all started queries."""
        while self._queries:
            self._queries.pop().stop()

    def _files_per_batch(self, folder: str, table: Table) -> int:
        if self.interval:
            return MAX_FILES_PER_BATCH
        n_files = len(
            self.warehouse.spark.read.schema(table.ddl).parquet(folder).inputFiles()
        )
        return max(1, min(math.ceil(n_files / BACKLOG_BATCHES), MAX_FILES_PER_BATCH))

    def _replay_folder(self, inputs: Inputs, table: Table) -> str:
        name = f"replayed_{table.name}"
        token = inputs.fingerprint(table)
        if not self.warehouse.exists(name):
            df = inputs.read(table)
            n_files = BACKLOG_BATCHES * estimate_parallelism(
                df, BACKLOG_BATCHES * _MIN_REPLAY_FILE_BYTES
            )
            write_settings = {
                "spark.sql.files.maxRecordsPerFile": str(
                    math.ceil(df.count() / n_files)
                )
            }
            with default_settings(self.warehouse.spark, write_settings):
                self.warehouse.replace(name, df, token)
        elif not self.warehouse.holds(name, token):
            raise ValueError(
                f"{table.name} has changed since it was replayed; let new rows land in a folder instead"
            )
        return self.warehouse.folders(name)[0]
