"""Near-duplicate detection with SimHash (Charikar 2002), using single-wildcard segment variants as join keys.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least one segment
differs by at most one bit (Zhang et al. 2013). Masking that bit makes the two segments equal, so an equi-join on
the masked variants finds every matching pair. The segments are longer than exact segment matching would allow,
which produces far fewer false candidates.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from fundflow.llm.arrays import from_bits, to_bits
from fundflow.llm.documents import (
    DOC_KEY,
    DOC_KEY_FIELD,
    document_key,
    exclude_documents,
    apply_preserving_columns,
    get_keyed_bytes,
)
from fundflow.operators.graphs import connected_components
from fundflow.operators.joins import even_join, lookup
from fundflow.operators.merges import union_by_name
from fundflow.operators.ranking import first_per_key
from fundflow.scratch import materialize, materialized

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Buckets with more fingerprints than this are subdivided on their remaining bits before pairwise comparison.
CROWDED_BUCKET = 128


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the unsigned SimHash of ``text``: the bits set in more than half of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace, and every occurrence of a shingle counts. A text
    shorter than a shingle is treated as a single shingle. A text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), np.uint64
    )
    return int(
        from_bits(to_bits(hashes).sum(axis=0, dtype=np.uint32) > len(hashes) // 2)[0]
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id`` for each input row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. ``component_id`` is
    the smallest id in the document's connected component, and is null only if all ids in the component are null.
    Null, empty and blank texts have fingerprint 0 and are linked like any others, as are duplicate rows.
    """
    return _assign_components(documents, shingle_words, max_distance).select(
        col(DOC_KEY)["id"].alias("doc_id"),
        "fingerprint",
        col("first")["id"].alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicates` component: the one with the smallest id, nulls last.

    Ties on id are broken by row content, so the result is deterministic. The retained texts are shuffled only if
    there is such a tie.
    """

    @materialized
    def find_duplicate_keys(df: DataFrame) -> DataFrame:
        """Return each ``DOC_KEY`` with rows to drop. ``stays`` is true if one row with that key is retained."""
        is_canonical = (col(DOC_KEY) == col("first")).alias("stays")
        key_counts = (
            _assign_components(df, shingle_words, max_distance)
            .groupBy(DOC_KEY, is_canonical)
            .count()
        )
        return key_counts.filter(~col("stays") | (col("count") > 1)).drop("count")

    def deduplicate(df: DataFrame) -> DataFrame:
        duplicate_keys = find_duplicate_keys(df)
        keyed = df.withColumn(DOC_KEY, document_key())
        if not duplicate_keys.filter("stays").isEmpty():
            keyed = first_per_key(
                keyed, [DOC_KEY], [to_json(struct(*df.drop("text").columns))]
            )
        return exclude_documents(keyed, duplicate_keys.filter(~col("stays")))

    return apply_preserving_columns(documents, deduplicate)


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return all ``(low, high)`` pairs within ``max_distance`` bits, given materialized, distinct ``fingerprint`` values.

    A bucket holds the fingerprints that share a segment value, either exactly or through a masked variant. Oversized
    buckets skip pairwise comparison, and the search is repeated within them on the bits outside that segment. This
    misses no pairs and bounds the number of fingerprints each variant is compared with.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must be from 0 to 63, not {max_distance}")
    n_segments = max_distance // 2 + 1
    width = 64
    pair_dfs = []
    candidates = fingerprints.select(
        "fingerprint", lit(0).alias("bucket"), col("fingerprint").alias("bits")
    )
    while True:
        segments = _split_into_segments(candidates, width, n_segments)
        variants = _masked_segment_variants(segments, math.ceil(width / n_segments))
        unmasked = segments.select(
            col("fingerprint").alias("other"), _bucket_hash(col("value"))
        )
        width -= width // n_segments
        oversized = materialize(
            unmasked.groupBy("bucket")
            .count()
            .filter(col("count") > CROWDED_BUCKET)
            .drop("count")
        )
        is_last_pass = width < n_segments or oversized.isEmpty()
        segment_index = (
            unmasked
            if is_last_pass
            else materialize(lookup(unmasked, oversized, ["bucket"], "left_anti"))
        )
        distance = bit_count(col("fingerprint").bitwiseXOR(col("other")))
        pairs = variants.join(segment_index.hint("merge"), "bucket").filter(
            distance.between(1, max_distance)
        )
        pair_dfs.append(
            pairs.select(
                least("fingerprint", "other"), greatest("fingerprint", "other")
            )
        )
        if is_last_pass:
            return union_by_name(*pair_dfs).toDF("low", "high").distinct()
        candidates = materialize(lookup(variants, oversized, ["bucket"], "left_semi"))


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``DOC_KEY`` and ``fingerprint``, with its component's canonical ``DOC_KEY`` as ``first``."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [fingerprint(text.as_py(), shingle_words) for text in batch["text"]],
                np.uint64,
            )
            yield pa.record_batch(
                {DOC_KEY: batch[DOC_KEY], "fingerprint": values.view(np.int64)}
            )

    doc_fingerprints = materialize(
        get_keyed_bytes(documents).mapInArrow(
            fingerprint_batches, f"{DOC_KEY_FIELD}, fingerprint bigint"
        )
    )
    sort_key = struct(col(DOC_KEY)["id"].isNull().alias("nameless"), col(DOC_KEY))
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("precedence"))
    )
    components = connected_components(
        materialize(find_hamming_pairs(distinct_fingerprints, max_distance))
    )
    labelled = even_join(
        distinct_fingerprints,
        components.toDF("fingerprint", "component"),
        ["fingerprint"],
        "left",
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    canonical_keys = labelled.groupBy("component").agg(
        F.min("precedence")[DOC_KEY].alias("first")
    )
    return lookup(
        doc_fingerprints,
        lookup(labelled, canonical_keys, ["component"]).select("fingerprint", "first"),
        ["fingerprint"],
    )


def _split_into_segments(
    candidates: DataFrame, width: int, n_segments: int
) -> DataFrame:
    """Split the low ``width`` bits of ``bits`` into one row per segment, with its ``value`` and the remaining ``bits``."""
    bits = col("bits")
    boundaries = [width * i // n_segments for i in range(n_segments + 1)]
    segments = [
        struct(
            lit(start).alias("segment"),
            _extract_bits(bits, start, end).alias("value"),
            _extract_bits(bits, 0, start)
            .bitwiseOR(shiftleft(_extract_bits(bits, end, width), start))
            .alias("bits"),
        )
        for start, end in itertools.pairwise(boundaries)
    ]
    return candidates.select("fingerprint", "bucket", inline(array(*segments)))


def _masked_segment_variants(segments: DataFrame, width: int) -> DataFrame:
    """Assign each segment to the ``bucket`` of its value and of every variant with one bit masked.

    Masking clears the bit. Masking a bit that is already 0 gives the original value, which is emitted only once.
    """
    value, mask = col("value"), col("blank")
    one = lit(1).cast("bigint")
    masks = array(lit(0), *(shiftleft(one, bit) for bit in range(width)))
    with_masks = segments.withColumn("blank", explode(masks)).filter(
        value.bitwiseAND(mask) == mask
    )
    return with_masks.select(
        "fingerprint", _bucket_hash(value.bitwiseXOR(mask)), "bits"
    )


def _bucket_hash(value: Column) -> Column:
    return xxhash64("bucket", "segment", value).alias("bucket")


def _extract_bits(bits: Column, start: int, end: int) -> Column:
    """Extract the bit range ``[start, end)`` as an integer."""
    if start == end:
        return lit(0).cast("bigint")
    return shiftrightunsigned(shiftleft(bits, 64 - end), 64 - end + start)
