"""Deduplication of streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fundflow.operators.merges import union_by_name


def deduplicate_stream(
    stream: DataFrame, key_cols: list[str] | None = None
) -> DataFrame:
    """Deduplicate a stream on ``key_cols`` (default: all columns), which must determine the other columns.

    On a stream, ``dropDuplicates`` shuffles every row, so a heavily duplicated key would overload one task. To
    limit this skew, each Arrow batch is deduplicated map-side first.
    """
    key_cols = key_cols or stream.columns

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                batch.select(key_cols).append_column(
                    "_row", pa.array(np.arange(len(batch)))
                )
            )
            first_occurrences = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_occurrences["_row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_cols
    )


def deduplicate_fetches(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union the streams, tagging each with its name as ``source``, and deduplicate on ``source`` and ``fetch_id``."""
    tagged_streams = [
        stream.withColumn("source", lit(name)) for name, stream in streams.items()
    ]
    return deduplicate_stream(union_by_name(*tagged_streams), ["source", "fetch_id"])
