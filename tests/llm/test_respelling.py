"""Test replacing words with their canonical (root) spelling. All texts are synthetic and deliberately misspelled."""

from __future__ import annotations

import pyarrow as pa
import pytest

from fundflow.llm.respelling import normalize_spellings
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, create_df
from tests.support import sort_rows, collect_sorted

GROUPS = [
    ("seperate", "separate"),
    ("separate", "separate"),
    ("éléfant", "éléphant"),
    ("unknown", None),
    (None, "x"),
]
REWRITES = [
    (
        "seperate, Seperate;\nSEPERATE sepErate",
        "separate, Separate;\nSEPARATE separate",
    ),
    (
        "seperately inseperate unknown SePaRaTe",
        "seperately inseperate unknown SePaRaTe",
    ),
    ("l'éléfant 😀 1seperate_", "l'éléphant 😀 1separate_"),
    ("a seperate word " * 30_000, "a separate word " * 30_000),
]


def groups(spark, rows=GROUPS):
    return create_df(spark, rows, word=pa.string(), root=pa.string())


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_normalizes_whole_words_and_preserves_other_content(request, session):
    spark = request.getfixturevalue(session)
    colliding_columns = ("word", "root", "corrections", "_doc")
    cases = [
        *enumerate(REWRITES),
        (0, REWRITES[0]),
        (0, REWRITES[2]),
        (None, REWRITES[2]),
    ]
    input_rows, expected_rows = (
        [*((i, texts[index]) for i, texts in cases), *EDGE_CASE_ROWS]
        for index in (0, 1)
    )
    normalized_df = normalize_spellings(
        create_corpus(spark, input_rows, *colliding_columns), groups(spark)
    )
    assert collect_sorted(normalized_df) == sort_rows(
        (*row, *colliding_columns) for row in expected_rows
    )


def test_preserves_invalid_utf8_bytes(spark):
    invalid_utf8_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'FF' AS STRING) || ' seperate' AS text"
    )
    assert collect_sorted(
        normalize_spellings(invalid_utf8_df, groups(spark)).selectExpr(
            "CAST(text AS BINARY)"
        )
    ) == [(b"\xff separate",)]


def test_empty_corpus_or_groups_is_noop(spark):
    assert normalize_spellings(create_corpus(spark, []), groups(spark)).count() == 0
    assert collect_sorted(
        normalize_spellings(create_corpus(spark, EDGE_CASE_ROWS), groups(spark, []))
    ) == sort_rows(EDGE_CASE_ROWS)
