"""Test dataset verification against a manifest. All rows are synthetic, and some are deliberately tampered with."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit

from fundflow.llm.merkle import build_manifest
from fundflow.llm.verification import ManifestIntegrityError, verify
from tests.llm.corpora import create_df
from tests.llm.test_merkle import COLUMNS, ROWS, hash_leaf
from tests.support import sort_rows, collect_sorted


@pytest.fixture(scope="module")
def entries(spark):
    return spark.createDataFrame(
        build_manifest(create_df(spark, ROWS, **COLUMNS)).toArrow()
    )


@pytest.fixture(scope="module")
def root(entries):
    return entries.first()["root"]


def test_detects_removed_added_modified_and_duplicated_rows(spark, entries, root):
    modified_row = (*ROWS[1][:4], "another text")
    added_row = (777, None, None, None, None)
    delivered_rows = [modified_row, added_row, ROWS[2], *ROWS[2:]]
    documents_df = create_df(spark, delivered_rows, **COLUMNS).withColumns(
        {"leaf": lit(1), "state": lit(2)}
    )
    delivered_counts = Counter(delivered_rows)
    manifest_counts = Counter(ROWS)
    states = {
        ROWS[0]: "missing",
        ROWS[1]: "missing",
        modified_row: "unlisted",
        added_row: "unlisted",
        ROWS[2]: "unlisted",
    }
    expected = [
        (
            hash_leaf(row),
            row[0],
            delivered_counts[row],
            manifest_counts[row],
            states.get(row, "intact"),
        )
        for row in delivered_counts | manifest_counts
    ]
    assert collect_sorted(
        verify(documents_df, entries.union(entries), root)
    ) == sort_rows(expected)


@pytest.mark.parametrize("doc_id", [37, 300], ids=["one of many", "a whole shard"])
def test_raises_when_row_and_manifest_entry_are_both_removed(
    spark, entries, root, doc_id
):
    is_other_doc = ~col("doc_id").eqNullSafe(doc_id)
    with pytest.raises(ManifestIntegrityError, match="left out"):
        verify(
            create_df(spark, ROWS, **COLUMNS).filter(is_other_doc),
            entries.filter(is_other_doc),
            root,
        )


@pytest.mark.parametrize(
    ("column", "forgery"),
    [
        ("leaf", "sha2(leaf, 256)"),
        ("sides", "replace(sides, 'R', 'r')"),
        ("siblings", "NULL"),
    ],
)
def test_rejects_tampered_manifest_entry(spark, entries, root, column, forgery):
    tampered_df = entries.withColumn(
        column, expr(f"if(doc_id = 37, {forgery}, {column})")
    )
    with pytest.raises(ManifestIntegrityError, match="1 entries do not lead"):
        verify(create_df(spark, ROWS, **COLUMNS), tampered_df, root)


def test_empty_manifest_is_valid_only_with_null_root(spark, entries, root):
    empty_df = create_df(spark, [], **COLUMNS)
    assert verify(empty_df, entries.limit(0), None).count() == 0
    with pytest.raises(ManifestIntegrityError, match="left out"):
        verify(empty_df, entries.limit(0), root)
