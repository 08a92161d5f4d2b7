"""Quality filtering by weak supervision, using only built-in Spark functions.

Heuristic rules vote for or against a document, or abstain. A label model estimates each rule's accuracy from their
agreement, and a document is kept if it is likely to be good. A single false positive therefore does not drop a
document, as it would if every rule had to pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from fundflow.functions.arrays import bind
from fundflow.llm.documents import BYTES_PER_TASK, apply_preserving_columns
from fundflow.llm.expressions import matches, text_or_empty, total
from fundflow.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from fundflow.operators.sizing import repartition_if_small
from fundflow.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# The most common function words (stop words) in English, German, French and Spanish.
FUNCTION_WORDS = (
    *("the", "of", "and", "to", "a", "in", "is", "that", "it", "was", "for", "with"),
    *("der", "die", "das", "und", "ist", "den", "von", "zu", "mit", "nicht"),
    *("le", "la", "les", "de", "des", "et", "un", "une", "que", "en"),
    *("el", "los", "y", "del", "por", "se"),
)

_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
# Signals computed as regex match counts.
_SIGNAL_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_mark_runs": r"[!?#*$%&|<>~^=]{2,}",
    "n_sentence_ends": r"[.!?](?<=\p{Ll}.)(?!\S)",
}
_PLAIN_WORD_PATTERN = r"[(\"']?+\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+[)\"']?+[.,;:!?]?+[)\"']?+"
# Matches the whitespace before a non-plain word. Most words are lowercase ASCII, so that case is checked first.
_NON_PLAIN_WORD_START_PATTERN = rf"\s(?![a-z]++\s)(?!{_PLAIN_WORD_PATTERN}(?!\S))\S"
# A window key packs the start index into this many low bits and the window's hash into the high bits.
_START_BITS = 32


@dataclass(frozen=True)
class QualityRule:
    """A labelling function defined by SQL predicates on a document's signals. ``bad`` takes precedence over ``good``."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        """Return a column that evaluates to ``BAD``, ``GOOD`` or ``ABSTAIN``."""
        return (
            when(F.expr(self.bad), BAD).when(F.expr(self.good), GOOD).otherwise(ABSTAIN)
        )


QUALITY_RULES = (
    QualityRule(
        "plain_words",
        bad="n_plain_words < 0.6 * n_words",
        good="n_plain_words > 0.8 * n_words",
    ),
    QualityRule(
        "function_words",
        bad="n_function_words < 0.02 * n_words - 1",
        good="n_function_words > 0.1 * n_words",
    ),
    QualityRule(
        "sentences",
        good="n_sentence_ends > 0.025 * n_words AND n_symbols < 0.1 * n_words",
    ),
    QualityRule("symbols", bad="n_symbols > 0.1 * n_words"),
    QualityRule("mark_runs", bad="n_mark_runs > 0.1 * n_words"),
    QualityRule("capitals", bad="n_capitals > 0.4 * word_chars"),
    QualityRule("digits", bad="n_digits > 0.3 * word_chars"),
    QualityRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
    ),
    QualityRule("vocabulary", bad="n_distinct_words < 2 * sqrt(n_words)"),
    QualityRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    QualityRule("repeated_phrases", bad="n_repeat_words > 0.15 * n_words"),
)


def assess_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
    carry: Sequence[str] = ("doc_id",),
) -> tuple[DataFrame, LabelModel]:
    """Score every document and return the results with the label model fitted on the full input.

    Each result row has the passthrough columns in ``carry``, the signals from :func:`compute_quality_signals`, and:

    * ``base_failed``: the text has fewer than ``MIN_WORDS`` words, or over ``MAX_REPEATED_PERCENT`` of them are in
      repeated phrases. This hard filter overrides the votes. Null and empty texts fail it, with all counts 0.
    * ``votes``: one vote per rule in ``rules``.
    * ``probability``: the posterior probability that the document is good, or the class prior if all rules abstain.
    * ``kept``: ``base_failed`` is false and ``probability`` is at least ``min_probability``.

    Duplicate rows are each scored and each count in the fit. Empty input returns no rows and the prior model.
    """
    votes = array(*(rule.vote() for rule in rules)).cast("array<int>")
    with_votes = materialize(
        compute_quality_signals(documents, carry).withColumn("votes", votes)
    )
    model = fit_label_model(with_votes, col("votes"), len(rules))
    n_words = col("n_words")
    probability = model.posterior(col("votes"))
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    result_columns = {
        "base_failed": failed,
        "probability": probability,
        "kept": ~failed & (probability >= min_probability),
    }
    return with_votes.withColumns(result_columns), model


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, unchanged."""

    def filter_by_quality(df: DataFrame) -> DataFrame:
        scored, _ = assess_quality(df, rules, min_probability, carry=df.columns)
        return scored.filter("kept")

    return apply_preserving_columns(documents, filter_by_quality)


def compute_quality_signals(
    documents: DataFrame, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns and the counts that the rules vote on. Computing the counts needs no shuffle.

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that
    duplicate an earlier line. ``n_repeat_words`` counts the words in sliding windows of ``REPEAT_WINDOW`` words
    that occur more than once in the text, including the first occurrence.
    """
    text = text_or_empty("text")
    words = col("_words")
    lines = col("_lines")
    signals = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_distinct_words": size(array_distinct(words)),
        "n_plain_words": size(words)
        - regexp_count(concat(lit(" "), text), lit(_NON_PLAIN_WORD_START_PATTERN)),
        "n_function_words": size(
            F.filter(words, lambda word: word.isin(*FUNCTION_WORDS))
        ),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, col("_keys")),
        **{
            name: regexp_count(text, lit(pattern))
            for name, pattern in _SIGNAL_PATTERNS.items()
        },
    }
    tokenized = repartition_if_small(
        documents.select(*dict.fromkeys([*carry, "text"])), BYTES_PER_TASK
    ).withColumns(
        {
            "_words": matches(text, f"{_NON_WHITESPACE_PATTERN}+"),
            "_lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE_PATTERN)
            ),
        }
    )
    with_keys = tokenized.withColumn("_hashes", _window_hashes(words)).withColumn(
        "_keys", _window_keys(col("_hashes"))
    )
    passthrough_columns = [name for name in carry if name not in signals]
    return with_keys.select(
        *passthrough_columns,
        *(expr.cast("bigint").alias(name) for name, expr in signals.items()),
    )


def _window_hashes(words: Column) -> Column:
    """Return a 32-bit hash of each sliding window over ``words``."""
    windows = arrays_zip(
        *(F.slice(words, offset + 1, size(words)) for offset in range(REPEAT_WINDOW))
    )
    n_windows = greatest(size(words) - REPEAT_WINDOW + 1, lit(0))
    return transform(F.slice(windows, 1, n_windows), lambda window: F.hash(window))


def _window_keys(hashes: Column) -> Column:
    """Return the window keys, sorted so equal hashes are adjacent, or an empty array if all hashes are distinct."""
    keys = transform(
        hashes,
        lambda value, start: shiftleft(value.cast("bigint"), _START_BITS).bitwiseOR(
            start
        ),
    )
    return when(
        size(array_distinct(hashes)) < size(hashes), sort_array(keys)
    ).otherwise(array())


def _count_repeated_words(words: Column, keys: Column) -> Column:
    """Count the ``words`` covered by a repeated window. Hash matches are verified by text to rule out collisions."""

    def decode_window(key: Column) -> Column:
        start = key.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        # Inside a higher-order function, ``slice`` would copy the whole word array for every window.
        text = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(text.alias("text"), start.alias("start"))

    def find_duplicate_starts(windows: Column) -> Column:
        return sort_array(
            _find_adjacent_duplicates(windows, lambda window: window["text"])["start"]
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
            )
        )

    candidate_keys = _find_adjacent_duplicates(
        keys, lambda key: shiftright(key, _START_BITS)
    )
    return bind(
        bind(
            sort_array(transform(candidate_keys, decode_window)), find_duplicate_starts
        ),
        count_covered_words,
    )


def _find_adjacent_duplicates(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the elements of the sorted array ``items`` that share their ``key_fn`` value with an adjacent element."""
    return F.filter(
        items,
        lambda item, i: key_fn(item).isin(
            key_fn(get(items, i - 1)), key_fn(get(items, i + 1))
        ),
    )
