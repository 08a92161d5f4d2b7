"""Detect license texts in documents by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is joined to its occurrences in the templates. A copy of a template produces many
matches with the same difference between document position and template offset: one diagonal of their dot plot
(Lipman and Pearson 1985). Inserting or deleting a word shifts later matches to a neighbouring diagonal, so the
diagonal with the most votes is merged with its neighbours before the span is verified.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode_outer,
    flatten,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    regexp_count,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fundflow.functions.arrays import bind
from fundflow.llm.documents import DOC_KEY, join_findings, get_keyed_texts
from fundflow.llm.expressions import ascii_lower, matches, text_or_empty
from fundflow.llm.license_templates import TEMPLATES, LicenseTemplate
from fundflow.operators.sizing import MAX_BROADCAST_ROWS

NGRAM_WORDS = 4

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TEMPLATE_COLUMNS = (
    "template",
    "label",
    "min_similarity",
    "length",
    "drift",
    "gram_words",
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, a sorted array of the verified license spans in each text.

    Each span has zero-based ``start`` and ``end`` word offsets, a ``template`` index, a ``label`` and a
    ``similarity``: the number of words matched in order, divided by the span or template length, whichever is greater.

    Text is ASCII-lowercased and split on non-alphanumeric ASCII characters. Templates are matched on n-grams of
    ``gram_words`` words; shorter templates use shorter n-grams. Spans of different templates may overlap, and ties
    between neighbouring diagonals go to the earliest. Null and empty texts have no words and no spans, and
    duplicate rows get identical results.
    """
    index, sizes = _build_ngram_index(documents.sparkSession, templates, gram_words)
    spans = _verify_candidates(
        _merge_nearby_diagonals(
            _collect_diagonal_votes(
                _extract_ngrams(get_keyed_texts(documents), sizes), index
            )
        )
    )
    sorted_spans = sort_array(
        collect_set(struct("start", "end", "template", "label", "similarity"))
    )
    with_word_counts = documents.withColumn(
        "n_words",
        regexp_count(text_or_empty("text"), lit(_WORD_PATTERN)).cast("bigint"),
    )
    with_licenses = join_findings(
        with_word_counts, spans.groupBy(DOC_KEY).agg(sorted_spans.alias("licenses"))
    )
    return with_licenses.withColumn("licenses", coalesce("licenses", array()))


def _build_ngram_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> tuple[DataFrame, list[int]]:
    """Return a DataFrame of every template ``gram`` with its ``hash`` and ``offset``, and the distinct n-gram sizes."""
    template_words = [
        re.findall(_WORD_PATTERN, template.text.encode().lower().decode())
        for template in templates
    ]
    if not template_words or not all(template_words):
        raise ValueError("a license scan needs templates, each with at least one word")
    rows, sizes = [], set()
    for template_id, (template, words) in enumerate(zip(templates, template_words)):
        size = gram_words if len(words) >= gram_words else min(map(len, template_words))
        # With more inserted words than this, a span would be too long to reach min_similarity.
        max_drift = math.floor(round(len(words) / template.min_similarity, 6)) - len(
            words
        )
        metadata = (
            template_id,
            template.label,
            float(template.min_similarity),
            len(words),
            max_drift,
            size,
        )
        rows += [
            (*metadata, offset, words[offset : offset + size])
            for offset in range(len(words) - size + 1)
        ]
        sizes.add(size)
    if len(rows) > MAX_BROADCAST_ROWS:
        raise ValueError(
            f"templates are sent to every task, so they may have at most {MAX_BROADCAST_ROWS} words"
        )
    schema = "template int, label string, min_similarity double, length int, drift int, gram_words int, offset int"
    records = [dict(zip((*_TEMPLATE_COLUMNS, "offset", "gram"), row)) for row in rows]
    entries = from_json(
        lit(json.dumps(records)), f"array<struct<{schema}, gram array<string>>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(entries)).withColumn(
        "hash", xxhash64("gram")
    ), sorted(sizes)


def _extract_ngrams(texts: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """For each word position (``place``), emit the words starting there (``run``) and one ``hash`` per n-gram size."""
    field_names = [f"word{i}" for i in range(max(sizes))]

    def zip_ngrams(words: Column) -> Column:
        return arrays_zip(
            *(
                F.slice(words, i + 1, F.size(words)).alias(name)
                for i, name in enumerate(field_names)
            )
        )

    ngrams = posexplode_outer(
        bind(matches(ascii_lower(col("text")), _WORD_PATTERN), zip_ngrams)
    ).alias("place", "run")
    words = [col("run")[name] for name in field_names]
    hashes = explode_outer(array(*(xxhash64(*words[:size]) for size in sizes)))
    return texts.select(DOC_KEY, ngrams).select(
        DOC_KEY, "place", hashes.alias("hash"), array(*words).alias("run")
    )


def _collect_diagonal_votes(ngrams: DataFrame, index: DataFrame) -> DataFrame:
    """Collect the template ``offsets`` that vote for each ``diagonal``, comparing words to rule out hash collisions."""
    votes = ngrams.join(broadcast(index), "hash").filter(
        F.slice("run", 1, col("gram_words")) == col("gram")
    )
    diagonal = (col("place") - col("offset")).alias("diagonal")
    return votes.groupBy(DOC_KEY, *_TEMPLATE_COLUMNS, diagonal).agg(
        collect_set("offset").alias("offsets")
    )


def _merge_nearby_diagonals(diagonals: DataFrame) -> DataFrame:
    """Keep each diagonal with the most votes among those within ``drift``, merging their ``votes`` in template order."""
    diagonal = col("diagonal")
    window = (
        Window.partitionBy(DOC_KEY, "template")
        .orderBy(floor(diagonal / (col("drift") + 1)))
        .rangeBetween(-1, 1)
    )
    with_neighbours = diagonals.withColumn(
        "around", collect_list(struct("diagonal", "offsets")).over(window)
    )
    neighbours = F.filter(
        "around", lambda other: F.abs(other["diagonal"] - diagonal) <= col("drift")
    )
    best = array_min(
        transform(
            neighbours,
            lambda other: array(-F.size(other["offsets"]), other["diagonal"]),
        )
    )

    def get_votes(neighbour: Column) -> Column:
        def make_vote(offset: Column) -> Column:
            distance = F.abs(neighbour["diagonal"] - diagonal)
            position = neighbour["diagonal"] + offset
            return struct(
                offset.alias("offset"),
                distance.alias("detour"),
                position.alias("place"),
            )

        return transform(neighbour["offsets"], make_vote)

    local_maxima = with_neighbours.filter(best[1] == diagonal)
    return local_maxima.select(
        DOC_KEY,
        *_TEMPLATE_COLUMNS,
        sort_array(flatten(transform(neighbours, get_votes))).alias("votes"),
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Chain the votes that advance in both document and template, and keep candidates that reach ``min_similarity``."""
    ngram_size = col("gram_words")
    first_vote = col("votes")[0]

    def extend_chain(chain: Column, vote: Column) -> Column:
        n_new_words = least(
            vote["offset"] - chain["offset"], vote["place"] - chain["place"], ngram_size
        )
        return when(
            n_new_words > 0, vote.withField("matched", chain["matched"] + n_new_words)
        ).otherwise(chain)

    chained = candidates.withColumn(
        "chain",
        aggregate("votes", first_vote.withField("matched", ngram_size), extend_chain),
    )
    spans = chained.withColumns(
        {"start": first_vote["place"], "end": col("chain.place") + ngram_size}
    )
    similarity = col("chain.matched") / greatest("length", col("end") - col("start"))
    return spans.withColumn("similarity", similarity).filter(
        col("similarity") >= col("min_similarity")
    )
