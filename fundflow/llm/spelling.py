"""Group spelling variants by mapping rare words to a much more frequent word at edit distance 1.

Candidate pairs are generated by pivotal prefix filtering. Each word's two pivots are joined to the bigram prefixes
of the other words (see :mod:`fundflow.llm.pivots`), and the candidates are verified character by character.

Bigrams have low cardinality, so joining on the bigram alone would match a fixed fraction of the vocabulary.
Positional filtering makes the join key more selective. If the edit comes after the shared bigram, both words have
the bigram at the same offset and are identical up to it; otherwise the same holds from the end. The remainder is
the *edit span*, which must contain the edit, and a posting list holds the words that match outside it. Oversized
lists are subdivided by splitting their edit span, first in Spark until each fits in a task, then within the task
until each is small. This misses no pairs and keeps the work proportional to the vocabulary and the pairs found.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    lit,
    make_valid_utf8,
    pmod,
    right,
    sequence,
    struct,
    when,
    xxhash64,
)

from fundflow.llm import pivots
from fundflow.llm.documents import BYTES_PER_TASK
from fundflow.llm.expressions import ascii_lower, matches, text_or_empty
from fundflow.llm.posting_lists import NEAR_PAIRS_SCHEMA, near_in_lists
from fundflow.operators.joins import even_join, lookup
from fundflow.operators.merges import union_by_name
from fundflow.operators.ranking import first_per_key
from fundflow.operators.sizing import repartition_if_small
from fundflow.scratch import materialize, materialized

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
# Longer posting lists are too large for one task, so their edit span is first split into ``_NUM_SPLITS`` parts.
POSTINGS_PER_LIST = 20_000
_NUM_SPLITS = 4
# Posting list sizes are estimated by sampling one word in this many. This only affects which lists are split.
_WORDS_PER_COUNT_BATCH = 64


def extract_word_occurrences(
    documents: DataFrame, letters: str = LETTERS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return ``doc_id`` and the ASCII-lowercased ``word`` for each maximal run of at least ``min_length`` ``letters``.

    ``letters`` is the body of a regex character class. Null and empty texts produce no rows, and duplicate input
    rows each contribute their words.
    """
    texts = repartition_if_small(documents.select("doc_id", "text"), BYTES_PER_TASK)
    tokens = texts.select(
        "doc_id",
        explode(matches(text_or_empty("text"), f"[{letters}]{{{min_length},}}")).alias(
            "word"
        ),
    )
    word = col("word")
    return tokens.withColumn(
        "word", when(word.rlike("[A-Z]"), ascii_lower(word)).otherwise(word)
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    dominance: float = 10,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the occurrence count. ``n_near`` counts the word's neighbours: words that differ by exactly one inserted,
    deleted or substituted code point. ``form`` is the most frequent neighbour (the smallest on ties), provided its
    count ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is the canonical
    spelling reached by following ``form`` transitively, so words that share a root are variants of one spelling.

    Null words are ignored, long words are compared in full, and only the ``word`` column is read. Invalid UTF-8
    bytes are treated as the replacement character. If there are no words, the result is empty.
    """
    if min_length < pivots.GRAM_SIZE * pivots.N_PIVOTS:
        raise ValueError(
            f"a word of {min_length} code points has no two disjoint bigrams"
        )
    if dominance <= 1:
        raise ValueError(
            f"with a dominance of {dominance}, two words could be each other's form"
        )
    word_counts = occurrences.groupBy(make_valid_utf8("word").alias("word")).agg(
        count("*").alias("n")
    )
    vocabulary = materialize(word_counts.filter(col("n") >= min_count)).filter(
        F.length("word") >= min_length
    )

    edge_structs = [
        struct(col(f"{src}.*"), col(dst).alias("near")) for src, dst in ("ab", "ba")
    ]
    edges = near_pairs(vocabulary).select(inline(array(*edge_structs)))
    dominant_edges = edges.filter(col("near.n") >= dominance * col("n"))
    candidate_forms = dominant_edges.selectExpr(
        "word", "near.word AS form", "near.n AS form_n"
    )
    forms = _with_roots(
        materialize(first_per_key(candidate_forms, ["word"], [desc("form_n"), "form"]))
    )
    neighbour_counts = even_join(
        vocabulary,
        edges.groupBy("word").agg(count("*").alias("n_near")),
        ["word"],
        "left",
    )
    words = even_join(neighbour_counts.fillna({"n_near": 0}), forms, ["word"], "left")
    return words.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


@materialized
def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Return each unordered pair of words at edit distance 1 once, as structs ``a`` and ``b``.

    ``vocabulary`` must have distinct ``word`` values of at least four code points, each with a count ``n``.
    """
    grams = vocabulary.mapInArrow(
        partial(pivots.prefix_grams, counts=_count_bigrams(vocabulary)),
        pivots.PREFIX_GRAMS_SCHEMA,
    )
    postings = _with_posting_list_key(_build_postings(materialize(grams)))
    bounded_dfs = []
    while not (oversized := _find_oversized_lists(postings)).isEmpty():
        bounded_dfs.append(lookup(postings, oversized, ["list"], "left_anti"))
        postings = materialize(
            _with_posting_list_key(
                _split_edit_spans(lookup(postings, oversized, ["list"], "left_semi"))
            )
        )
    posting_lists = (
        union_by_name(*bounded_dfs, postings)
        .drop("gram")
        .repartition("list")
        .sortWithinPartitions("list")
    )
    word_structs = struct("word", "n"), struct(
        col("other").alias("word"), col("other_n").alias("n")
    )
    pairs = posting_lists.mapInArrow(near_in_lists, NEAR_PAIRS_SCHEMA)
    return pairs.select(
        least(*word_structs).alias("a"), greatest(*word_structs).alias("b")
    ).distinct()


def _count_bigrams(vocabulary: DataFrame) -> np.ndarray:
    """Count the occurrences of each bigram code in the vocabulary, as an array of length ``pivots.N_CODES``."""
    partial_counts = vocabulary.select("word").mapInArrow(
        pivots.count_grams, pivots.GRAM_COUNTS_SCHEMA
    )
    totals = partial_counts.groupBy("code").sum("count").toArrow()
    counts = np.zeros(pivots.N_CODES, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _build_postings(grams: DataFrame) -> DataFrame:
    """Build up to four postings per prefix bigram: one per side of the edit and possible length of the other word.

    ``head`` and ``tail`` count the characters before and after the edit span. ``base`` is the length of the shorter
    word in a pair, so each word is indexed under both its own length and its length minus one.
    """
    position = col("place")
    length = F.length("word")
    zero = lit(0)
    span_bounds = [
        struct(head.alias("head"), tail.alias("tail"))
        for head, tail in [
            (position + pivots.GRAM_SIZE, zero),
            (zero, length - position),
        ]
    ]
    postings = grams.select("*", inline(array(*span_bounds))).withColumn(
        "base", explode(array(length, length - 1))
    )
    return postings.filter(_edit_span_length() >= 0).drop("place")


def _edit_span_length() -> Column:
    return col("base") - col("head") - col("tail")


def _with_posting_list_key(postings: DataFrame) -> DataFrame:
    """Add the ``list`` key: a hash of the bigram, the edit span bounds and the characters outside the span."""
    affixes = left("word", "head"), right("word", "tail")
    return postings.withColumn(
        "list", xxhash64("gram", "base", "head", "tail", *affixes)
    )


def _find_oversized_lists(postings: DataFrame) -> DataFrame:
    """Find posting lists too large for one task. Single-character edit spans are skipped, as the alphabet bounds them."""
    sample = postings.filter(
        (pmod(xxhash64("word"), _WORDS_PER_COUNT_BATCH) == 0)
        & (_edit_span_length() > 1)
    )
    sizes = sample.groupBy("list").count()
    return materialize(
        sizes.filter(col("count") * _WORDS_PER_COUNT_BATCH > POSTINGS_PER_LIST).select(
            "list"
        )
    )


def _split_edit_spans(postings: DataFrame) -> DataFrame:
    """Split each edit span and emit one posting per part. The edit falls in one part, and the words match on the rest."""
    length = _edit_span_length().cast("bigint")
    n_parts = least(_edit_span_length(), lit(_NUM_SPLITS))
    parts = postings.withColumn("part", explode(sequence(lit(0), n_parts - 1)))
    start, end = (floor(length * (col("part") + offset) / n_parts) for offset in (0, 1))
    span_bounds = {
        "head": (col("head") + start).cast("int"),
        "tail": (col("tail") + length - end).cast("int"),
    }
    return parts.withColumns(span_bounds).drop("part")


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add the ``root`` of each ``word`` with a ``form`` by pointer jumping, doubling the hops followed on each pass."""
    resolved = forms.withColumn("root", col("form"))
    while True:
        joined = lookup(
            resolved, resolved.selectExpr("word AS root", "root AS further"), ["root"]
        )
        updated = materialize(joined.withColumn("root", coalesce("further", "root")))
        resolved = updated.drop("further")
        if updated.filter(col("further").isNotNull()).isEmpty():
            return resolved
