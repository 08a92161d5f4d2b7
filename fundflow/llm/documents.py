"""Document keys, and helpers for joining per-document findings back to the source rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, struct, xxhash64

from fundflow.llm.bloom import BloomFilter
from fundflow.llm.expressions import text_or_empty
from fundflow.operators.joins import even_join
from fundflow.operators.sizing import fits_broadcast, is_tiny, repartition_if_small
from fundflow.scratch import is_materialized, materialize

# Ids may be null or duplicated, so the join key combines the document id with a hash of its text.
DOC_KEY = "_doc"
DOC_KEY_FIELD = f"{DOC_KEY} struct<id: bigint, text_hash: bigint>"
# Text processing is expensive enough that even this small amount of stored input justifies its own task.
BYTES_PER_TASK = 1 << 20

_INPUT_COLUMNS = ("doc_id", "text")


def document_key() -> Column:
    """Build the ``DOC_KEY`` column from ``doc_id`` and ``text``."""
    fields = col("doc_id").cast("bigint").alias("id"), xxhash64(
        text_or_empty("text")
    ).alias("text_hash")
    return struct(*fields).alias(DOC_KEY)


def get_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``DOC_KEY`` and a non-null ``text``, repartitioning small inputs for parallelism."""
    return repartition_if_small(
        documents.select("doc_id", "text"), BYTES_PER_TASK
    ).select(document_key(), text_or_empty("text").alias("text"))


def get_keyed_bytes(documents: DataFrame) -> DataFrame:
    """Like :func:`get_keyed_texts`, but with ``text`` as UTF-8 bytes."""
    return get_keyed_texts(documents).withColumn("text", col("text").cast("binary"))


def join_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings``, which must have at most one row per ``DOC_KEY``. Unmatched documents get nulls.

    The findings are materialized first so that both sides of the join are plain scans, which lets Spark split
    skewed partitions caused by heavily duplicated rows.
    """
    materialized = findings if is_materialized(findings) else materialize(findings)

    def join(df: DataFrame) -> DataFrame:
        return even_join(
            df.withColumn(DOC_KEY, document_key()), materialized, [DOC_KEY], "left"
        ).drop(DOC_KEY)

    return apply_adding_columns(documents, join)


def join_findings_to_texts(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Like :func:`join_findings`, for results that retain the text. Scans twice to shuffle only possible matches."""
    materialized = findings if is_materialized(findings) else materialize(findings)
    if is_tiny(materialized):
        return join_findings(documents, materialized)

    def join(df: DataFrame) -> DataFrame:
        unmatched, candidates = split_by_possible_match(
            df.withColumn(DOC_KEY, document_key()), materialized
        )
        return (
            even_join(candidates, materialized, [DOC_KEY], "left")
            .unionByName(unmatched, allowMissingColumns=True)
            .drop(DOC_KEY)
        )

    return apply_adding_columns(documents, join)


def exclude_documents(keyed_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti join ``keyed_df`` with ``excluded_df`` on ``DOC_KEY``, avoiding a shuffle of the retained texts.

    If the excluded keys are too large to broadcast, the input is scanned twice: rows that a Bloom filter rules out
    bypass the join, and only the possible matches are joined.
    """
    excluded_df = materialize(excluded_df.select(DOC_KEY).distinct())
    if fits_broadcast(excluded_df):
        return keyed_df.join(broadcast(excluded_df), [DOC_KEY], "left_anti")
    unmatched, candidates = split_by_possible_match(keyed_df, excluded_df)
    return unmatched.unionByName(
        even_join(candidates, excluded_df, [DOC_KEY], "left_anti")
    )


def split_by_possible_match(
    keyed_df: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``keyed_df`` into rows whose ``DOC_KEY`` is definitely not in ``lookup_df`` and the rest, without a shuffle."""
    key_hash = xxhash64(DOC_KEY)
    might_match = BloomFilter.of(lookup_df, key_hash).might_contain(
        keyed_df.sparkSession, col("_key")
    )
    # Wrapping the key in a generator stops Spark from rehashing the text for each reference to it in the filter.
    hashed = keyed_df.withColumn("_key", explode(array(key_hash)))
    return hashed.filter(~might_match).drop("_key"), hashed.filter(might_match).drop(
        "_key"
    )


def apply_preserving_columns(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that filters rows or edits texts, and return the original columns of ``documents``."""
    temp_names = _make_placeholder_names(documents, _INPUT_COLUMNS)
    return (
        transform(documents.toDF(*temp_names))
        .select(*temp_names)
        .toDF(*documents.columns)
    )


def apply_adding_columns(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    read: Sequence[str] = _INPUT_COLUMNS,
) -> DataFrame:
    """Apply a ``transform`` that adds columns, replacing any existing columns of the same name.

    Columns not listed in ``read`` are temporarily renamed to avoid collisions inside the transform.
    """
    temp_names = _make_placeholder_names(df, read)
    result, original_names = transform(df.toDF(*temp_names)), dict(
        zip(temp_names, df.columns)
    )
    added_names = {
        name.lower() for name in result.columns if name not in original_names
    }
    result = result.drop(
        *(
            temp_name
            for temp_name, name in original_names.items()
            if name.lower() in added_names
        )
    )
    return result.toDF(*(original_names.get(name, name) for name in result.columns))


def _make_placeholder_names(df: DataFrame, read: Sequence[str]) -> list[str]:
    return [
        name if name in read else f"_column{i}" for i, name in enumerate(df.columns)
    ]
