"""Boilerplate line removal using a log-template tree, including lines that differ in a date, name or number.

As in log parsers (He et al. 2017), a line is routed through a fixed-depth tree: by token count, then by each leading
token. Tokens containing a digit or an ``@`` are treated as variables up front and take the wildcard branch. Only
lines that reach the same leaf can share a template.

The remaining tokens of each line are split evenly into fields. Lines share a template if they match in all but a
few fields and enough of the line stays constant. A sequential parser would merge lines one at a time, making the
result order-dependent. Here each line emits all of its most general templates and Spark counts them, so the result
is independent of input order and size, and no leaf has to fit in a single task.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    inline,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from fundflow.functions.arrays import bind
from fundflow.llm.arrays import (
    mix_hash,
    range_sums,
    run_starts,
    running_sum,
    find_runs,
    expand_lengths,
)
from fundflow.llm.documents import (
    DOC_KEY,
    DOC_KEY_FIELD,
    join_findings_to_texts,
    apply_preserving_columns,
    get_keyed_bytes,
    get_keyed_texts,
)
from fundflow.llm.expressions import index_range, matches
from fundflow.llm.texts import PUNCTUATION_ATTACHED, TextBlock, Words, iter_text_blocks
from fundflow.operators.joins import even_join, lookup
from fundflow.scratch import materialize, materialized, release

MIN_DOCUMENTS = 5
WILDCARD = "<*>"

_IS_VARIABLE_MARKER = np.isin(np.arange(256), list(b"0123456789@"))
_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_PARSED_LINES_SCHEMA = (
    f"{DOC_KEY_FIELD}, line int, leaf bigint, templates array<bigint>"
)


@dataclass(frozen=True)
class TemplateTree:
    """Line template parser. Up to ``variable_fields`` of the ``fields`` after the ``leading_tokens`` may vary.

    ``similarity`` is the minimum fraction of constant tokens in a template, so a mostly numeric line only matches
    exact duplicates. Fields are generalised only if at least ``min_constants`` constant tokens remain, because short
    sentences can be similar by chance.
    """

    leading_tokens: int = 2
    fields: int = 5
    variable_fields: int = 2
    similarity: float = 0.5
    min_constants: int = 5

    def parse(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the document key, line number, and ``leaf`` and ``templates`` hashes of each non-blank line."""
        for batch, block in iter_text_blocks(batches):
            words = Words(block, PUNCTUATION_ATTACHED)
            newlines = np.flatnonzero(np.frombuffer(block.data, np.uint8) == ord("\n"))
            newlines_before = np.searchsorted(newlines, words.starts)
            line_starts, n_tokens = find_runs(run_starts(newlines_before))
            text_idx = block.text_at(words.starts[line_starts])
            line_numbers = (
                newlines_before[line_starts]
                - np.searchsorted(newlines, block.starts)[text_idx]
            )

            hashes, n_constant = self._parts(block, words, line_starts, n_tokens)
            leaf = mix_hash(hashes[:, 0], n_tokens)
            yield pa.record_batch(
                {
                    DOC_KEY: batch[DOC_KEY].take(text_idx),
                    "line": line_numbers.astype(np.int32),
                    "leaf": leaf.view(np.int64),
                    "templates": self._templates(hashes, n_constant, n_tokens),
                }
            )

    def _parts(
        self,
        block: TextBlock,
        words: Words,
        line_starts: np.ndarray,
        n_tokens: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and count of the constant tokens in each line's leading tokens and in each of its fields."""
        marker_offsets = np.flatnonzero(
            _IS_VARIABLE_MARKER.take(np.frombuffer(block.data, np.uint8))
        )
        is_constant = np.ones(len(words.starts), bool)
        is_constant[np.searchsorted(words.starts, marker_offsets, "right") - 1] = False
        line_idx, token_pos = expand_lengths(n_tokens)
        is_constant |= (
            range_sums(is_constant, line_starts, line_starts + n_tokens)
            < self.similarity * n_tokens
        )[line_idx]

        n_leading = np.minimum(n_tokens, self.leading_tokens)[:, None]
        ends = (
            line_starts[:, None]
            + n_leading
            + (n_tokens[:, None] - n_leading)
            * np.arange(self.fields + 1)
            // self.fields
        )
        starts = np.column_stack([line_starts, ends[:, :-1]])
        return range_sums(
            mix_hash(words.hashes, token_pos) * is_constant, starts, ends
        ), range_sums(is_constant, starts, ends)

    def _templates(
        self, hashes: np.ndarray, n_constant: np.ndarray, n_tokens: np.ndarray
    ) -> pa.ListArray:
        """Return the hashes of each line's most general templates, in which no further field can be wildcarded."""
        sizes = range(self.variable_fields + 1)
        parts = range(self.fields + 1)
        wildcard_sets = [
            set(fields)
            for size in sizes
            for fields in itertools.combinations(parts[1:], size)
        ]
        keep_mask = np.array(
            [[part not in wildcards for wildcards in wildcard_sets] for part in parts]
        )
        is_superset = np.array(
            [
                [other > wildcards for wildcards in wildcard_sets]
                for other in wildcard_sets
            ]
        )

        is_valid = (
            n_constant @ keep_mask
            >= np.maximum(self.similarity * n_tokens, self.min_constants)[:, None]
        )
        is_valid[:, 0] = True
        is_maximal = is_valid & ~(is_valid @ is_superset)
        templates = mix_hash(hashes @ keep_mask.astype(np.uint64), n_tokens[:, None])[
            is_maximal
        ]
        return pa.ListArray.from_arrays(
            running_sum(is_maximal.sum(axis=1)).astype(np.int32),
            templates.view(np.int64),
        )


def dedup_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` that match a template found in at least ``min_documents`` documents.

    Adds ``dropped_lines``, the zero-based numbers of the removed lines. With ``keep_first``, each template's lines
    are retained in the document with the smallest id, so frequently copied text is not lost entirely.

    Lines are split on line feeds. Blank lines are always kept, and text with no dropped lines, including null, is
    unchanged. Duplicates within a document count once, as do rows with the same id and text.
    """
    dropped = col("dropped_lines")
    annotated = join_findings_to_texts(
        documents, _find_lines_to_drop(documents, min_documents, tree, keep_first)
    )

    def remove_dropped_lines(all_lines: Column) -> Column:
        retained_indices = array_except(index_range(F.size(all_lines)), dropped)
        return concat_ws("\n", transform(retained_indices, lambda i: all_lines[i]))

    text = when(dropped.isNull(), col("text")).otherwise(
        bind(split("text", "\n"), remove_dropped_lines)
    )
    return annotated.withColumns(
        {"text": text, "dropped_lines": coalesce(dropped, array())}
    )


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Apply :func:`dedup_lines` with ``keep_first`` and drop documents that become blank as a result."""

    def clean(df: DataFrame) -> DataFrame:
        cleaned = dedup_lines(df, min_documents, tree, keep_first=True)
        return cleaned.filter(
            (F.size("dropped_lines") == 0) | col("text").rlike(_TOKEN_PATTERN)
        )

    return apply_preserving_columns(documents, clean)


def find_recurring_templates(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Return each ``template`` that :func:`dedup_lines` removes, with its document count ``n_documents``.

    Tokens that vary between lines are shown as ``WILDCARD``. Null and empty texts have no lines, and duplicate rows
    count once. The result is empty if no template recurs.
    """
    lines = _find_recurring_lines(documents, min_documents, tree)
    lines_by_doc = lines.groupBy(DOC_KEY).agg(
        collect_set(struct("line", "template", "n_documents")).alias("lines")
    )

    def resolve_line_text(all_lines: Column) -> Column:
        return transform(
            "lines", lambda line: line.withField("line", all_lines[line["line"]])
        )

    texts = even_join(get_keyed_texts(documents), materialize(lines_by_doc), [DOC_KEY])
    tokens = texts.select(inline(bind(split("text", "\n"), resolve_line_text))).select(
        "template",
        "n_documents",
        posexplode(matches(col("line"), _TOKEN_PATTERN)).alias("place", "token"),
    )
    token = when(F.min("token") == F.max("token"), F.min("token")).otherwise(WILDCARD)
    template_tokens = tokens.groupBy("template", "n_documents", "place").agg(
        token.alias("token")
    )
    template_text = concat_ws(
        " ", sort_array(collect_list(struct("place", "token")))["token"]
    )
    rendered = template_tokens.groupBy("template", "n_documents").agg(
        template_text.alias("spelling")
    )
    return rendered.groupBy(col("spelling").alias("template")).agg(
        F.max("n_documents").alias("n_documents")
    )


@materialized
def _find_lines_to_drop(
    documents: DataFrame, min_documents: int, tree: TemplateTree, keep_first: bool
) -> DataFrame:
    """Return ``DOC_KEY`` and ``dropped_lines`` for each document that has lines to remove."""
    lines = _find_recurring_lines(documents, min_documents, tree)
    lines = lines.filter(col(DOC_KEY) != col("first")) if keep_first else lines
    return lines.groupBy(DOC_KEY).agg(
        sort_array(collect_set("line")).alias("dropped_lines")
    )


def _find_recurring_lines(
    documents: DataFrame, min_documents: int, tree: TemplateTree
) -> DataFrame:
    """Return a row per ``line`` and recurring ``template``, with its ``n_documents`` and ``first`` document key."""
    lines = materialize(
        get_keyed_bytes(documents).mapInArrow(tree.parse, _PARSED_LINES_SCHEMA)
    )
    frequent_leaves = (
        lines.groupBy("leaf")
        .count()
        .filter(col("count") >= min_documents)
        .select("leaf")
    )
    candidates = materialize(
        lookup(lines, frequent_leaves, ["leaf"], "left_semi").drop("leaf")
    )
    release(lines)
    occurrences = candidates.select(
        DOC_KEY, "line", explode(array_distinct("templates")).alias("template")
    )
    doc_counts = occurrences.groupBy("template").agg(
        count_distinct(DOC_KEY).alias("n_documents"), F.min(DOC_KEY).alias("first")
    )
    return lookup(
        occurrences,
        doc_counts.filter(col("n_documents") >= min_documents),
        ["template"],
        "inner",
    )
