"""Pipeline that turns raw documents into packed training sequences using the ``fundflow.llm`` operators.

Each stage consumes the full output of the previous stage. Every stage except the last preserves its input columns,
including any added by the caller, and all stages accept an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fundflow.llm.decontamination import drop_contaminated
from fundflow.llm.jobs import SEQUENCE_CAPACITY, read_table, tokenize_into_pieces
from fundflow.llm.line_dedup import drop_repeated_lines
from fundflow.llm.packing import pack
from fundflow.llm.quality_rules import drop_low_quality
from fundflow.llm.simhash import drop_near_duplicates
from fundflow.scratch import materialized, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all with null or empty text.

    Long texts are not truncated. Duplicate rows get the same result, and the 0.5 probability threshold is inclusive.
    """
    return drop_low_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each repeated line only in its first document, and drop documents left with no content.

    ``n_chars``, if present, is recomputed from the cleaned text. Null and empty texts pass through unchanged.
    Duplicate rows count as one document and are cleaned identically. Ties on id are broken by a hash of the text,
    and long texts are not truncated.
    """
    cleaned = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Duplicate rows form one cluster, as do all blank and null texts.

    The row with the smallest id is kept, with ties broken by row content. Long texts are fingerprinted in full.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing any item from the ``benchmark`` table, however short. Null and empty texts are kept.

    Long texts are searched in full. Duplicate rows get the same result; rows that only share an id are checked
    independently.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a training sequence.

    Null or empty text yields one chunk containing only the end token. ``doc_id`` is the only input column retained.
    Long texts are split into full chunks plus a remainder, duplicate rows are each packed, and ties are broken by
    the smaller id.
    """
    return pack(tokenize_into_pieces(docs), SEQUENCE_CAPACITY)


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``PIPELINE_STAGES`` on the ``documents`` table, materializing each output as Parquet on shared storage.

    Once a stage's output is written, its intermediate tables and the previous stage's output are released.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        previous_docs = docs
        docs = materialized(stage)(spark, docs, sf_dir)
        release(previous_docs)
    return docs
