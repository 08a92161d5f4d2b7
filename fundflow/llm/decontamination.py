"""Detect benchmark contamination in training documents using sliding-window SimHash.

For each item size, a window slides over every document with a stride of one word. Its fingerprint is looked up in a
multi-index hash table (Norouzi, Punjani and Fleet 2012), which returns every item within the Hamming radius. These
candidates are then verified using the exact weighted Jaccard similarity of their shingles.

The corpus is scanned once, regardless of benchmark size. A Bloom filter of benchmark shingles identifies windows
that could pass verification, and only excerpts containing them are kept. The benchmark is partitioned into blocks of
bounded size, and each excerpt is routed to the blocks it shares a shingle with. Each task then builds its block's
index and searches it. Only the Bloom filter and the distinct item sizes are collected to the driver.
"""

from __future__ import annotations

import logging
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    least,
    length,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from fundflow.llm.bloom import BloomFilter
from fundflow.llm.documents import (
    DOC_KEY,
    join_findings,
    document_key,
    exclude_documents,
    apply_preserving_columns,
    get_keyed_bytes,
)
from fundflow.llm.passages import (
    MatchConfig,
    split_benchmark_items,
    build_weighted_passages,
)
from fundflow.llm.window_search import (
    EXCERPT_SCHEMA,
    MATCH_ARROW_SCHEMA,
    MATCH_SCHEMA,
    HammingIndex,
    cut_excerpts,
    search_excerpts,
)
from fundflow.operators.joins import even_join, lookup
from fundflow.scratch import materialize, materialized

# Target number of index entries and shingles per benchmark block (roughly 40 MB).
ENTRIES_PER_BLOCK = 4_000_000
# A block's excerpts are split into one slice per core, subject to these bounds on the text size per slice.
MIN_SLICE_BYTES = 64 << 10
MAX_SLICE_BYTES = 16 << 20

log = logging.getLogger(__name__)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``matches`` column with the best window for each ``benchmark`` item (``item_id``, ``text``) found.

    Each match has ``item_id``, ``similarity``, the Hamming ``distance``, and the window's ``start`` and ``end`` as
    UTF-8 byte offsets. Matches are sorted by item, and ties are broken by the earliest window.

    Matching is Unicode-aware and ignores case and punctuation. In scripts without spaces, each character counts as a
    word. A shingle shared by ``n`` items has weight ``1 / n`` in each, so a common instruction prefix cannot trigger
    a match on its own. Null or empty items and documents never match, and duplicate items count once. Logs a warning
    if any items or lines are skipped; see :func:`get_skipped_items`.
    """
    best_match = min_by(
        struct(*MATCH_ARROW_SCHEMA.names),
        struct(-col("similarity"), "start", "end", "distance"),
    )
    best_per_item = (
        _find_matches(documents, benchmark, matching)
        .groupBy(DOC_KEY, "item_id")
        .agg(best_match.alias("best"))
    )
    annotated = join_findings(
        documents,
        best_per_item.groupBy(DOC_KEY).agg(
            sort_array(collect_list("best")).alias("matches")
        ),
    )
    return annotated.withColumn("matches", coalesce("matches", array()))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination`, leaving the remaining rows unchanged."""

    def drop_matched(df: DataFrame) -> DataFrame:
        return exclude_documents(
            df.withColumn(DOC_KEY, document_key()),
            _find_matches(df, benchmark, matching),
        )

    return apply_preserving_columns(documents, drop_matched)


def get_skipped_items(
    benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the benchmark items and lines that are not searched for individually, such as one-word answers.

    The result has ``item_id``, ``text``, ``is_whole`` and ``reason`` (``too_short`` or ``shared_by_items``) columns.
    """
    skipped = split_benchmark_items(benchmark, matching).dropna(subset="reason")
    return skipped.select("item_id", col("text").cast("string"), "is_whole", "reason")


@materialized
def _find_matches(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the best window for each distinct matching document-passage pair, as ``MATCH_SCHEMA`` rows."""
    passages = _assign_passage_blocks(benchmark, matching)
    shingles = passages.select("block", explode("shingles").alias("shingle"))
    window_sizes = dict(
        passages.groupBy("shingle_words").agg(collect_set(size("shingles"))).collect()
    )
    bloom = BloomFilter.of(shingles, col("shingle"))
    extract_excerpts = partial(
        cut_excerpts,
        bloom=bloom,
        sizes=window_sizes,
        min_similarity=matching.min_similarity,
    )
    excerpts = materialize(
        get_keyed_bytes(documents)
        .mapInArrow(extract_excerpts, EXCERPT_SCHEMA)
        .dropDuplicates([DOC_KEY])
    )

    candidate_shingles = excerpts.select(DOC_KEY, explode("known").alias("shingle"))
    doc_blocks = (
        lookup(candidate_shingles, shingles.distinct(), ["shingle"], "inner")
        .select(DOC_KEY, "block")
        .distinct()
    )
    return _search_blocks(
        materialize(even_join(excerpts.drop("known"), doc_blocks, [DOC_KEY])),
        passages,
        matching,
    )


def _assign_passage_blocks(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """Build the benchmark's passages with :func:`build_weighted_passages` and hash each to a ``block``."""
    parts = split_benchmark_items(benchmark, matching)
    if n_skipped := parts.dropna(subset="reason").count():
        log.warning(
            "%d benchmark items or lines are not sought on their own; unsought() lists them.",
            n_skipped,
        )
    passages = materialize(build_weighted_passages(parts, matching))
    index_entries = sum(
        len(flip_masks)
        for _, flip_masks in HammingIndex.layout(
            matching.radius, matching.hamming_blocks
        )
    )
    n_entries = passages.agg(F.sum(size("shingles") + index_entries)).first()[0] or 0
    return passages.withColumn(
        "block",
        pmod(xxhash64("item_id", "shingles"), n_entries // ENTRIES_PER_BLOCK + 1),
    )


def _search_blocks(
    excerpts: DataFrame, passages: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Cogroup each slice of a block's ``excerpts`` with all of the block's ``passages`` and search for matches."""

    def search_slice(slice_excerpts: pa.Table, block_passages: pa.Table) -> pa.Table:
        return search_excerpts(slice_excerpts, block_passages, matching)

    n_bytes = F.sum(length("text"))
    n_cores = lit(excerpts.sparkSession.sparkContext.defaultParallelism)
    n_slices = greatest(
        ceil(n_bytes / MAX_SLICE_BYTES), least(ceil(n_bytes / MIN_SLICE_BYTES), n_cores)
    )
    slice_counts = materialize(
        excerpts.groupBy("block").agg(n_slices.alias("n_slices"))
    )
    # Slices are hash-partitioned, so use extra partitions to reduce the chance that two share a task.
    n_partitions = 4 * (slice_counts.agg(F.sum("n_slices")).first()[0] or 1)

    def group_by_slice(df: DataFrame, slice_expr: Column) -> GroupedData:
        sliced_df = (
            lookup(df, slice_counts, ["block"], "inner")
            .withColumn("slice", slice_expr)
            .drop("n_slices")
        )
        return sliced_df.repartition(n_partitions, "block", "slice").groupBy(
            "block", "slice"
        )

    hashed_slice = pmod(xxhash64(DOC_KEY), "n_slices")
    all_slices = explode(sequence(lit(0), col("n_slices") - 1))
    return (
        group_by_slice(excerpts, hashed_slice)
        .cogroup(group_by_slice(passages, all_slices))
        .applyInArrow(search_slice, MATCH_SCHEMA)
    )
