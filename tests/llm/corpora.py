"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import physical_plan

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()
_STOP_WORDS = "the of and to in is that it".split()

# Nulls, blank texts, a duplicate row, an ID with conflicting texts, and non-ASCII characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, "a row without an id"),
    (None, None),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9005, "one id"),
    (9005, "with two texts"),
    (-9006, "Ünï cödé İ K 😀 漢字\n\nÜnï cödé İ K 😀 漢字"),
]


def words(seed: int, n: int) -> list[str]:
    """Generate ``n`` lowercase words, mixing synthetic words with English stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n)
    ]


def generate_text(seed: int, n: int = 80) -> str:
    """Generate a text of ``n`` words, split into ten-word sentences."""
    tokens = words(seed, n)
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, n, 10)
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))


def create_corpus(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, filling each extra column with its own name."""
    documents_df = create_df(spark, rows, doc_id=pa.int64(), text=pa.string())
    return documents_df.withColumns({name: lit(name) for name in extra_columns})


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        keyword in physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )
