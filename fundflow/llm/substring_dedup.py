"""Exact substring deduplication (Lee et al. 2022): remove every long repeated passage using suffix arrays.

Duplicates appear as adjacent suffix array entries with a long common prefix. The full array would not fit on one
machine, so suffixes are partitioned into buckets that co-locate those with a long common prefix, and each bucket's
array is built by deep-shallow sorting. Hashes are used only for bucketing; equality is checked on the bytes.

1. Texts are split into chunks, which are runs of suffixes in the same bucket. Only their offsets are stored.
2. A chunk that is alone in its bucket has nothing to be compared with. Bytes are fetched for the other chunks.
3. Each bucket is sorted. Oversized buckets are salted into slices, and each slice's distinct content is split into
   finer buckets and goes through steps 2 and 3 again. Each pass reduces duplicates roughly a hundredfold and
   separates chunks that only share a passage, so the group held by any task stays bounded.

The byte length of a passage varies widely with word length. To find passages by word count, the same steps run on
texts in which every word has been replaced by a fixed-width code.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    floor,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fundflow.functions.arrays import bind
from fundflow.llm.documents import (
    DOC_KEY,
    join_findings_to_texts,
    get_keyed_bytes,
    split_by_possible_match,
)
from fundflow.llm.expressions import text_or_empty
from fundflow.llm.suffix_pieces import (
    CODE_BYTES,
    CHUNK_SCHEMA,
    SORT_RESULT_SCHEMA,
    code_words,
    list_pieces,
    sort_pieces,
)
from fundflow.operators.joins import even_join, lookup
from fundflow.operators.merges import union_by_name
from fundflow.scratch import materialize, materialized, release, released_afterwards

MIN_BYTES = 400
# Buckets with more chunks than this are sorted in slices of roughly this size.
PIECES_PER_SLICE = 128
# Each additional pass shortens chunks by this factor, down to single suffixes.
_NARROWING_FACTOR = 7


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = MIN_BYTES, min_words: int | None = None
) -> DataFrame:
    """Add ``spans``, the duplicated UTF-8 byte ranges of each text, and ``kept``, the bytes outside them.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs elsewhere in the input, even
    in the same document or overlapping itself. All occurrences are removed, and matches never cross documents.
    ``spans`` holds sorted, maximal ``(start, end)`` ranges. ``kept`` is binary because a range may end mid-character.

    If ``min_words`` is set, also add ``passages``: the maximal zero-based word ranges covered by duplicated runs of
    that many words. Passages are reported but not removed. Words are split on ASCII whitespace and compared by a
    24-bit hash, so no passage is missed, but a rare collision may extend one by a word.

    Null and empty texts have no spans and an empty ``kept``. Duplicate rows match each other, so both lose their
    entire text if it is at least ``min_bytes`` long.
    """
    if min_bytes < 1 or (min_words is not None and min_words < 1):
        raise ValueError(
            f"min_bytes and min_words must be positive, not {min_bytes} and {min_words}"
        )
    texts = get_keyed_bytes(documents)
    duplicates = _find_duplicate_byte_spans(texts, min_bytes)
    if min_words:
        duplicates = even_join(
            duplicates, _find_duplicate_passages(texts, min_words), [DOC_KEY], "full"
        )
    annotated = join_findings_to_texts(documents, duplicates)
    annotated = annotated.withColumns(
        {name: coalesce(name, array()) for name in duplicates.drop(DOC_KEY).columns}
    )
    return annotated.withColumn(
        "kept",
        bind(
            text_or_empty("text").cast("binary"), partial(_remove_spans, col("spans"))
        ),
    )


@materialized
def _find_duplicate_byte_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the duplicated byte ``spans`` for each ``DOC_KEY`` that has any."""
    return _merge_ranges(_find_duplicate_ranges(texts, min_bytes, lambda df: df))


@materialized
def _find_duplicate_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the duplicated ``passages`` for each candidate ``DOC_KEY``, excluding words whose code only partly matches."""

    def to_word_range(span: Column) -> Column:
        return struct(
            ceil(span["start"] / CODE_BYTES).alias("start"),
            floor(span["end"] / CODE_BYTES).alias("end"),
        )

    ranges = _find_duplicate_ranges(
        texts, CODE_BYTES * min_words, lambda df: df.mapInArrow(code_words, df.schema)
    )
    passages = F.filter(
        transform("spans", to_word_range),
        lambda passage: passage["end"] - passage["start"] >= min_words,
    )
    return _merge_ranges(ranges).select(DOC_KEY, passages.alias("passages"))


def _find_duplicate_ranges(
    texts: DataFrame, length: int, encode: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``(DOC_KEY, start, end)`` ranges that cover exactly the duplicated substrings of ``length`` bytes.

    Ranges may overlap, and their offsets refer to the texts after ``encode`` is applied.
    """
    reach = length - length // 3
    with released_afterwards() as retained:
        chunk_index = materialize(
            encode(texts).mapInArrow(
                partial(list_pieces, length=length, reach=reach), CHUNK_SCHEMA
            )
        )
        retained.append(
            texts_with_chunks := materialize(
                _join_texts_with_chunks(texts, _assign_sort_groups(chunk_index), encode)
            )
        )
    chunks = _extract_chunk_bytes(texts_with_chunks)
    range_dfs = []
    while True:
        reach = max(1, reach // _NARROWING_FACTOR)
        # Range partitioning balances tasks by chunk count; hash partitioning could put several full slices in one task.
        partitioned = (
            chunks.drop("bucket")
            .repartitionByRange("group")
            .sortWithinPartitions("group")
        )
        results = materialize(
            partitioned.mapInArrow(
                partial(sort_pieces, length=length, next_reach=reach),
                SORT_RESULT_SCHEMA,
            )
        )
        release(texts_with_chunks)
        range_dfs.append(
            results.filter(col("end").isNotNull()).select(DOC_KEY, "start", "end")
        )
        unresolved = results.filter(col("end").isNull()).drop("end")
        if not unresolved.count():
            return union_by_name(*range_dfs)
        chunks = _assign_sort_groups(
            unresolved.withColumns({"echo": lit(0), "twice": lit(False)})
        )


def _assign_sort_groups(chunks: DataFrame) -> DataFrame:
    """Keep chunks whose bucket may contain duplicates, adding a salted ``group`` key and whether the bucket is ``sliced``."""
    buckets = chunks.groupBy("bucket").agg(
        count("*").alias("size"), F.max("echo").alias("echo")
    )
    candidate_buckets = buckets.filter((col("size") > 1) | (col("echo") > 0))
    slice_counts = candidate_buckets.select(
        "bucket", ceil(col("size") / PIECES_PER_SLICE).alias("n_slices")
    )
    salted_key = xxhash64(
        "bucket", pmod(xxhash64(DOC_KEY, "start", "n_slices"), "n_slices")
    )
    candidate_chunks = lookup(chunks, slice_counts, ["bucket"], "inner")
    return candidate_chunks.withColumns(
        {"group": salted_key, "sliced": col("n_slices") > 1}
    ).drop("n_slices")


def _join_texts_with_chunks(
    texts: DataFrame, chunks: DataFrame, encode: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Inner-join each distinct text to its distinct chunks (``pieces``) and its total chunk count (``n_listed``)."""
    chunk = struct("start", "n_bytes", "lead", "echo", "group", "sliced")
    chunks_by_doc = materialize(
        chunks.groupBy(DOC_KEY).agg(
            collect_set(chunk).alias("pieces"), count("*").alias("n_listed")
        )
    )
    _, candidate_texts = split_by_possible_match(texts, chunks_by_doc)
    # Materialized keys are nullable. Cast up front, as an implicit cast in the join would shuffle the texts again.
    keyed = encode(candidate_texts).withColumn(
        DOC_KEY, col(DOC_KEY).cast(chunks_by_doc.schema[DOC_KEY].dataType)
    )
    return even_join(keyed.dropDuplicates([DOC_KEY]), chunks_by_doc, [DOC_KEY])


def _extract_chunk_bytes(texts: DataFrame) -> DataFrame:
    """Return one row per chunk with its ``text``. ``twice`` flags known duplicates (``echo > 0`` or a duplicate row)."""
    is_duplicate_row = col("n_listed") > size("pieces")

    def populate_chunk(text: Column, chunk: Column) -> Column:
        with_text = chunk.withField(
            "text", substring(text, chunk["start"] + 1, chunk["n_bytes"])
        )
        return with_text.withField(
            "twice", is_duplicate_row | (chunk["echo"] > 0)
        ).dropFields("n_bytes")

    return texts.select(
        DOC_KEY,
        inline(
            bind(
                col("text"),
                lambda text: transform("pieces", partial(populate_chunk, text)),
            )
        ),
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into a sorted ``spans`` array."""
    doc_window = Window.partitionBy(DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    with_span_start = ranges.withColumn("opening", span_start).withColumn(
        "start", F.max("opening").over(doc_window)
    )
    spans = with_span_start.groupBy(DOC_KEY, "start").agg(F.max("end").alias("end"))
    return spans.groupBy(DOC_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(spans: Column, data: Column) -> Column:
    """Return ``data`` with the byte ranges in ``spans`` removed."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(data))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return concat_ws("", gaps).cast("binary")
