"""Conversion of benchmark items into weighted shingles for near-duplicate search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count_distinct,
    explode,
    least,
    lit,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from fundflow.llm.arrays import running_sum
from fundflow.llm.expressions import text_or_empty
from fundflow.llm.folding import fold_text, find_unspaced_boundaries
from fundflow.llm.texts import PUNCTUATION_DROPPED, TextBlock, Words, iter_text_blocks
from fundflow.operators.joins import lookup
from fundflow.scratch import materialize

_SHINGLED_SCHEMA = "item_id bigint, item bigint, is_whole boolean, text binary, n_words bigint, shingles array<bigint>"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a text window to a benchmark item.

    A window matches if its fingerprint is within Hamming distance ``radius`` of the item's and their shingles of
    ``shingle_words`` words have a similarity of at least ``min_similarity``. A shorter item is a single shingle, so
    it must match word for word. ``hamming_blocks`` affects only speed and memory.

    The search covers every item with at least ``min_item_words`` words. Because a question often leaks without its
    answer, it also covers each line with at least ``shingle_words`` words, unless the line appears in multiple items
    and has fewer than ``min_shared_line_words`` words.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    hamming_blocks: int = 6
    min_item_words: int = 1
    min_shared_line_words: int = 13


def extract_normalized_words(block: TextBlock) -> Words:
    """Tokenize a block, ignoring case and punctuation. In scripts without spaces, each character is a word."""
    block.data = fold_text(block.data)
    return Words(block, PUNCTUATION_DROPPED, find_unspaced_boundaries(block.data))


def split_benchmark_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Shingle each distinct item and each of its lines that contains a word.

    Returns ``_SHINGLED_SCHEMA`` rows with an exclusion ``reason``, which is null for parts included in the search.
    """
    items = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty("text").alias("whole")
    ).distinct()
    is_whole = col("is_whole")
    n_words = col("n_words")
    texts = items.withColumn(
        "text", explode(array_union(array("whole"), split("whole", "\n")))
    )
    texts = texts.selectExpr(
        "item_id",
        "xxhash64(whole) AS item",
        "text = whole AS is_whole",
        "binary(text) AS text",
    )
    shingled = texts.mapInArrow(
        partial(_shingle_batches, n=config.shingle_words), _SHINGLED_SCHEMA
    )
    parts = materialize(
        shingled.filter(is_whole | (n_words > 0)).withColumn(
            "part", xxhash64("shingles")
        )
    )
    shared_parts = (
        parts.groupBy("part")
        .agg(count_distinct("item").alias("n_items"))
        .filter("n_items > 1")
    )
    min_words = when(is_whole, max(1, config.min_item_words)).otherwise(
        config.shingle_words
    )
    is_boilerplate = (
        ~is_whole
        & col("n_items").isNotNull()
        & (n_words < config.min_shared_line_words)
    )
    reason = when(n_words < min_words, "too_short").when(
        is_boilerplate, "shared_by_items"
    )
    return materialize(
        lookup(parts, shared_parts, ["part"]).withColumn("reason", reason)
    )


def build_weighted_passages(parts: DataFrame, config: MatchConfig) -> DataFrame:
    """Return ``item_id``, ``shingle_words``, and the ``shingles`` and ``weights`` arrays for non-excluded ``parts``."""
    n = least("n_words", lit(config.shingle_words)).cast("int").alias("shingle_words")
    key_cols = ["item_id", "item", "part"]
    eligible_parts = parts.filter(col("reason").isNull()).dropDuplicates(key_cols)
    shingles = eligible_parts.select(*key_cols, n, explode("shingles").alias("shingle"))
    weights = shingles.groupBy("shingle").agg(
        (1 / count_distinct("item")).alias("weight")
    )
    weighted = lookup(shingles, weights.filter(col("weight") < 1), ["shingle"]).fillna(
        {"weight": 1.0}
    )
    terms = sort_array(collect_list(struct("shingle", "weight"))).alias("terms")
    passages = weighted.groupBy(*key_cols, "shingle_words").agg(terms)
    return passages.selectExpr(
        "item_id",
        "shingle_words",
        "terms.shingle AS shingles",
        "terms.weight AS weights",
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    for batch, block in iter_text_blocks(batches):
        words = extract_normalized_words(block)
        n_words = np.diff(words.bounds)
        batch_with_counts = batch.append_column("n_words", pa.array(n_words))
        shingle_sizes = np.clip(n_words, 1, n)
        for size in np.unique(shingle_sizes).tolist():
            text_idx, _, shingles = words.ngrams(size)
            offsets = running_sum(np.bincount(text_idx, minlength=len(batch))).astype(
                np.int32
            )
            shingle_lists = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
            yield batch_with_counts.append_column("shingles", shingle_lists).filter(
                shingle_sizes == size
            )
