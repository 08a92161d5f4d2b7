"""Test reading page files from a directory using its listing. All pages are synthetic."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.fs
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import spark_partition_id

from fundflow.schemas import PAGE_LISTING
from fundflow.sources import page_files
from tests.support import create_table_df, collect_sorted

PAGES = [
    (n, "AL", "buy", n, body)
    for n, body in enumerate(["one\r\ntwo\n", "", "\ufeff𠮷\x00", "four", "five"])
]


@pytest.fixture
def saved(spark, tmp_path):
    page_files.save_pages(
        spark.createDataFrame(PAGES, f"{PAGE_LISTING.ddl}, html string"),
        str(tmp_path / "pages"),
    )
    return tmp_path / "pages"


@pytest.fixture
def local(saved):
    return str(saved)


@pytest.fixture
def mounted(spark, saved):
    """Mount the saved pages directory at a ViewFS path that only Hadoop can open."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    mount_table = f"mount{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./pages"
    hadoop_conf.set(link_key, saved.as_uri())
    yield f"viewfs://{mount_table}/pages"
    hadoop_conf.unset(link_key)


@pytest.fixture(params=["local", "mounted"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def files_per_scan(monkeypatch):
    """Record the number of files in the driver's file index for each ``DataFrameReader.load`` call."""
    counts, original_load = [], DataFrameReader.load

    def load_spy(*args, **kwargs):
        df = original_load(*args, **kwargs)
        counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(DataFrameReader, "load", load_spy)
    return counts


def read_all(spark, pages_dir):
    return page_files.read_pages(page_files.read_listing(spark, pages_dir), pages_dir)


def test_driver_does_not_index_page_files(spark, local, files_per_scan):
    pages_df = read_all(spark, local)
    assert collect_sorted(pages_df) == PAGES
    assert [path for path in pages_df.inputFiles() if path.endswith(".html")] == []
    assert files_per_scan == []


def test_hadoop_only_filesystem_is_read_in_batches(
    spark, mounted, files_per_scan, monkeypatch
):
    monkeypatch.setattr(page_files, "FILES_PER_SCAN", 2)
    assert collect_sorted(read_all(spark, mounted)) == PAGES
    assert files_per_scan == [2, 2, 1]


def test_unlisted_file_does_not_mask_missing_file(spark, saved, folder):
    listing = create_table_df(spark, PAGE_LISTING, [(5, "AL", "sell", 0)])
    listing.write.mode("append").parquet(str(saved / "page_listing.parquet"))
    (saved / "html" / "99.html").write_text("stray")
    with pytest.raises(FileNotFoundError):
        read_all(spark, folder)


def test_read_pages_returns_one_document_per_listing_row(spark, saved, folder):
    # Synthetic content with deliberately invalid UTF-8.
    (saved / "html" / "3.html").write_bytes(b"caf\xe9")
    expected = [
        (None, "AL", "buy", 0, ""),
        PAGES[1],
        *[(3, None, None, None, "caf\ufffd")] * 2,
    ]
    listing = create_table_df(spark, PAGE_LISTING, [row[:4] for row in expected])
    assert collect_sorted(page_files.read_pages(listing, folder)) == expected
    assert (
        collect_sorted(page_files.read_pages(PAGE_LISTING.empty(spark), folder)) == []
    )


def test_single_partition_listing_is_read_in_parallel(spark, local):
    pages_df = page_files.read_pages(
        page_files.read_listing(spark, local).coalesce(1), local
    )
    assert pages_df.select(spark_partition_id()).distinct().count() > 1


def test_file_reader_yields_batch_on_reaching_byte_limit(saved):
    listing = pa.record_batch({"fetch_id": range(len(PAGES))})
    read_files = page_files._make_file_reader(
        pyarrow.fs.LocalFileSystem(), str(saved / "html"), bytes_per_batch=9
    )
    assert [batch["fetch_id"].to_pylist() for batch in read_files([listing])] == [
        [0],
        [1, 2, 3],
        [4],
    ]
