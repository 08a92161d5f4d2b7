"""Read and write pages as HTML files, one per fetch, with a listing that maps each file to its request::

    FOLDER/html/FETCH_ID.html
    FOLDER/page_listing.parquet

A crawler may write this layout directly. The directory can contain millions of files, and Spark's file source would
keep an entry for each in driver memory. The directory is therefore never enumerated: each task opens the files
referenced by its listing rows through Arrow's filesystem API. Stores that Arrow cannot open fall back to Spark's
file source, which is given a bounded batch of paths at a time.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    substring_index,
)

from fundflow import filesystem
from fundflow.operators.joins import even_join
from fundflow.schemas import PAGE_LISTING
from fundflow.scratch import materialize, create_scratch_dir
from fundflow.session import default_settings
from fundflow.sources.arrow_stores import can_open, open_store

FILES_PER_TASK = 20_000
# A task flushes its output batch once the documents reach this size. Larger documents are never split.
BYTES_PER_BATCH = 8 << 20
# Maximum number of paths passed to Spark's file source per scan.
FILES_PER_SCAN = 10_000

log = logging.getLogger(__name__)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether :func:`save_pages` has finished in ``folder``. The listing is committed after the last file."""
    return filesystem.exists(spark, f"{_listing_path(folder)}/_SUCCESS")


def save_pages(pages: DataFrame, folder: str) -> None:
    """Write each row's ``html`` to a UTF-8 file (empty if null), along with a listing of all files.

    Spark has no writer that controls both file names and exact contents, so tasks use an Arrow filesystem configured
    to match the session. Task retries are idempotent: they write the same bytes to the same paths.
    """
    fs, directory = open_store(pages.sparkSession, f"{folder}/html")
    fs.create_dir(directory)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fetch_id, html in zip(
                batch["fetch_id"].to_pylist(), batch["html"].to_pylist()
            ):
                with fs.open_output_stream(f"{directory}/{fetch_id}.html") as file:
                    file.write(html or b"")
            yield batch.drop_columns("html")

    documents_df = pages.select(*PAGE_LISTING.columns, col("html").cast("binary"))
    documents_df.mapInArrow(write_files, PAGE_LISTING.ddl).write.mode("append").parquet(
        _listing_path(folder)
    )


def read_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Read the listing that maps each file to its request."""
    return spark.read.schema(PAGE_LISTING.ddl).parquet(_listing_path(folder))


def read_pages(listing_df: DataFrame, folder: str) -> DataFrame:
    """Add each file's full contents to its row in ``listing_df`` as ``html``, preserving line endings.

    Raises ``FileNotFoundError`` if any file in the folder's own listing is missing.
    """
    spark = listing_df.sparkSession
    path = f"{folder}/html"
    fetch_ids_df = read_listing(spark, folder).select("fetch_id").dropna()
    requested_df = materialize(PAGE_LISTING.conform(listing_df))
    if can_open(spark, path):
        fs, directory = open_store(spark, path)
        _require_files(fetch_ids_df, fs, directory)
        files_df = _repartition_by_file_count(requested_df).mapInArrow(
            _make_file_reader(fs, directory), f"{PAGE_LISTING.ddl}, html binary"
        )
    else:
        log.warning(
            "Arrow cannot open %s; reading it more slowly, %d files at a time.",
            path,
            FILES_PER_SCAN,
        )
        files_df = even_join(
            requested_df, _scan_files(fetch_ids_df, path), ["fetch_id"], "left"
        )
    return files_df.withColumn(
        "html", make_valid_utf8(coalesce(col("html").cast("string"), lit("")))
    )


def _repartition_by_file_count(listing_df: DataFrame) -> DataFrame:
    """Repartition a listing by file count. Spark would partition it by byte size, which underestimates the work."""
    n_files = listing_df.count()
    n_cores = listing_df.sparkSession.sparkContext.defaultParallelism
    return listing_df.repartition(
        max(1, min(n_files, n_cores), math.ceil(n_files / FILES_PER_TASK)), "fetch_id"
    )


def _require_files(fetch_ids_df: DataFrame, fs: FileSystem, directory: str) -> None:
    def find_missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_infos = fs.get_file_info(
                [
                    f"{directory}/{fetch_id}.html"
                    for fetch_id in batch["fetch_id"].to_pylist()
                ]
            )
            yield batch.filter(
                pa.array([not info.is_file for info in file_infos], pa.bool_())
            )

    missing_df = _repartition_by_file_count(fetch_ids_df).mapInArrow(
        find_missing, fetch_ids_df.schema
    )
    n_missing, example_id = missing_df.agg(count("*"), F.min("fetch_id")).first()
    if n_missing:
        raise FileNotFoundError(
            f"{directory} lacks {n_missing} of the files in its listing, such as {example_id}.html"
        )


def _make_file_reader(
    fs: FileSystem, directory: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> Callable:
    """Return a ``mapInArrow`` function that appends each row's file contents as a binary ``html`` column."""

    def read_file(fetch_id: int) -> bytes:
        with fs.open_input_file(f"{directory}/{fetch_id}.html") as file:
            return file.read()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, n_bytes = [], 0
            for end, fetch_id in enumerate(batch["fetch_id"].to_pylist(), 1):
                bodies.append(b"" if fetch_id is None else read_file(fetch_id))
                n_bytes += len(bodies[-1])
                if n_bytes >= bytes_per_batch or end == batch.num_rows:
                    yield batch[end - len(bodies) : end].append_column(
                        "html", pa.array(bodies, pa.binary())
                    )
                    bodies, n_bytes = [], 0

    return read_files


def _scan_files(fetch_ids_df: DataFrame, directory: str) -> DataFrame:
    """Read the ``fetch_id`` and bytes of each listed file using Spark's file source, which skips empty files."""
    spark = fetch_ids_df.sparkSession
    scratch_dir = create_scratch_dir(spark)
    n_cores = spark.sparkContext.defaultParallelism
    paths = (
        f"{directory}/{row.fetch_id}.html"
        for row in _repartition_by_file_count(fetch_ids_df).distinct().toLocalIterator()
    )
    fetch_id = substring_index("_metadata.file_name", ".", 1).cast("bigint")
    with default_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_cores)},
    ):
        while path_batch := list(islice(paths, FILES_PER_SCAN)):
            try:
                files_df = spark.read.format("binaryFile").load(path_batch)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                raise FileNotFoundError(
                    f"{directory} lacks a file that its listing names"
                ) from error
            files_df.select(fetch_id, "content").toDF("fetch_id", "html").coalesce(
                n_cores
            ).write.parquet(scratch_dir, "append")
    return spark.read.schema("fetch_id bigint, html binary").parquet(scratch_dir)


def _listing_path(folder: str) -> str:
    return f"{folder}/{PAGE_LISTING.name}.parquet"
