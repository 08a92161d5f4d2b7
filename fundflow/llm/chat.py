"""Format conversations into training windows within a token budget, using only native Spark functions.

Turns are bucketed by their cumulative token count within the conversation. Turns that end in the same bucket form a
window, so windows align with turn boundaries and no turn-by-turn iteration is needed. Each window repeats the system
turn and some recent history as context. The loss mask covers only non-context assistant turns, so each assistant
turn contributes to the loss exactly once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    first,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    when,
)

from fundflow.functions.arrays import bind
from fundflow.llm.expressions import matches, text_or_empty, total
from fundflow.operators.joins import even_join, lookup
from fundflow.scratch import materialize, release

TOKEN_BUDGET = 2048
HISTORY_TOKENS = 256
# Per-turn overhead: three delimiters plus the role.
TOKENS_PER_TURN = 4
# Conversations with more turns than this are split across tasks. This adds shuffles but produces the same windows.
TURNS_FOR_ONE_TASK = 10_000

_TURN_ORDER = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, role, ``separator``, text, ``closing``.

    Delimiters and ``reserved`` strings in a role or text are escaped by inserting a backslash after their first
    character, and existing backslashes are doubled. This prevents text from closing its turn or spoofing a role.
    """

    opening: str = "<s>"
    separator: str = "<|says|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        suffixes = [control[1:] for control in self.controls]
        if (
            not all(suffixes)
            or "\\" in first_chars
            or (first_chars | {"\\"}) & set("".join(suffixes))
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and initials found nowhere inside"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return self.opening, self.separator, self.closing, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in ``text``."""
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore text escaped by :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns, each with its original ``role`` and ``text``."""

        def parse_turn(parts: Column) -> Column:
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        bodies = matches(
            formatted,
            f"(?s)(?<={re.escape(self.opening)}).*?(?={re.escape(self.closing)})",
        )
        return transform(
            bodies,
            lambda body: bind(split(body, re.escape(self.separator), 2), parse_turn),
        )


def estimate_tokens(text: Column) -> Column:
    """Estimate the subword token count: one per four letters or digits in a word, plus one per other symbol."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]{1,4}|\S"))


def format_conversations(
    conversations: DataFrame,
    budget: int = TOKEN_BUDGET,
    history: int = HISTORY_TOKENS,
    template: ChatTemplate = ChatTemplate(),
    tokens: Column | None = None,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows into windows of at most ``budget`` tokens.

    Each window has ``conv_id``, ``first_turn`` (zero-based index of its first non-context turn), ``n_context``
    (number of leading context turns), ``n_tokens``, ``text`` and ``loss_spans`` (``start`` and ``length``, in code
    points, of each non-context assistant text). The context is the conversation's first turn if its role is
    ``system``, plus as many complete trailing turns of the previous window as fit in both ``history`` tokens and
    the budget. Pass ``tokens`` to use per-row counts from a real tokenizer; the default is :func:`estimate_tokens`.

    Turns are never truncated or dropped. A turn too long to fit with the system turn gets its own window, whose
    ``n_tokens`` exceeds the budget. Turns are ordered by ``turn`` (nulls last), then by role and text, and duplicate
    rows are kept as separate turns. Null roles and texts are treated as empty, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces no windows.
    """
    if budget < 1 or history < 0:
        raise ValueError(
            "the budget must be positive and the history must not be negative"
        )
    role = template.escape(text_or_empty("role"))
    text = template.escape(text_or_empty("text"))
    token_count = estimate_tokens(text) if tokens is None else greatest(tokens, lit(0))
    turns = conversations.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        (token_count + TOKENS_PER_TURN).cast("bigint").alias("tokens"),
    )
    # Wrap the ID in a struct to make the join key null-safe.
    keyed_turns = turns.withColumn("conv_id", struct(col("conv_id").alias("id")))
    skewed_ids = materialize(
        keyed_turns.groupBy("conv_id")
        .count()
        .filter(col("count") > TURNS_FOR_ONE_TASK)
        .drop("count")
    )
    if skewed_ids.isEmpty():
        return _render_windows(
            _with_context(_build_spans_by_conversation(turns, budget, history)),
            template,
        )
    unskewed_turns = lookup(
        keyed_turns, skewed_ids, ["conv_id"], "left_anti"
    ).withColumn("conv_id", col("conv_id.id"))
    spans = _build_spans_by_range(
        lookup(keyed_turns, skewed_ids, ["conv_id"], "left_semi"), budget, history
    )
    spans = spans.withColumn("conv_id", col("conv_id.id")).unionByName(
        _build_spans_by_conversation(unskewed_turns, budget, history)
    )
    return _render_windows(_with_context(spans), template)


def extract_non_context_turns(template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a window's text and return its turns, excluding the repeated context."""
    return F.filter(template.parse(col("text")), lambda _, i: i >= col("n_context"))


def extract_loss_texts(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text of each loss span in a window."""
    return transform(
        "loss_spans",
        lambda span: template.unescape(
            substring("text", span["start"] + 1, span["length"])
        ),
    )


def _build_spans_by_conversation(
    turns: DataFrame, budget: int, history: int
) -> DataFrame:
    """Run :func:`_build_spans` with one shuffle by conversation, adding the previous span's turns as ``before``."""
    first_turn = first(struct("role", "text", "tokens")).over(
        _cumulative_turn_window("conv_id")
    )
    with_offsets = turns.withColumns(
        {
            "turns_before": lit(0),
            "tokens_before": lit(0),
            "system": _system_turn_or_empty(first_turn),
        }
    )
    spans = _build_spans(_with_prefix_sums(with_offsets, "conv_id"), budget, history)
    return spans.withColumn(
        "before", lag("turns").over(Window.partitionBy("conv_id").orderBy("first_turn"))
    )


def _build_spans_by_range(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Build the same spans as :func:`_build_spans_by_conversation`, for conversations of any length.

    Turns are range-partitioned. Prefix sums are computed per partition and offset by the totals of earlier ones.
    """
    # Use the source partition ID as the final sort key, so heavily duplicated rows can span several ranges.
    repartitioned = turns.withColumn("source", spark_partition_id()).repartitionByRange(
        "conv_id", *_TURN_ORDER, "source"
    )
    ranged_turns = materialize(repartitioned.withColumn("range", spark_partition_id()))
    partition_cols = ["conv_id", "range"]
    range_totals = ranged_turns.groupBy(*partition_cols).agg(
        count("*").alias("n"),
        F.sum("tokens").alias("sum"),
        F.min(struct(*_TURN_ORDER, "tokens")).alias("head"),
    )
    range_window = Window.partitionBy("conv_id").orderBy("range")
    first_turn = first("head").over(range_window).dropFields("unnumbered", "turn")
    offsets = range_totals.select(
        *partition_cols,
        (F.sum("n").over(range_window) - col("n")).alias("turns_before"),
        (F.sum("sum").over(range_window) - col("sum")).alias("tokens_before"),
        _system_turn_or_empty(first_turn).alias("system"),
    )
    spans = materialize(
        _build_spans(
            _with_prefix_sums(
                even_join(ranged_turns, offsets, partition_cols), *partition_cols
            ),
            budget,
            history,
        )
    )
    release(ranged_turns)
    next_span_start = (col("first_turn") + size("turns")).alias("first_turn")
    previous_spans = spans.select(
        "conv_id", next_span_start, col("turns").alias("before")
    )
    return even_join(spans, previous_spans, ["conv_id", "first_turn"], "left")


def _system_turn_or_empty(turn: Column) -> Column:
    """Return ``[turn]`` if it is a system turn, otherwise an empty array."""
    return F.filter(array(turn), lambda x: x["role"] == "system")


def _cumulative_turn_window(*partition_cols: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*_TURN_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _with_prefix_sums(turns: DataFrame, *partition_cols: str) -> DataFrame:
    """Add ``place`` (turn index in the conversation) and ``end`` (cumulative tokens, excluding the system turn)."""
    n_turns, n_tokens = (
        agg.over(_cumulative_turn_window(*partition_cols))
        for agg in (count("*"), F.sum("tokens"))
    )
    end_offset = col("tokens_before") + n_tokens - total(col("system.tokens"))
    return turns.withColumns(
        {"place": col("turns_before") + n_turns - 1, "end": end_offset}
    )


def _build_spans(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Group ``turns`` into one span per window, with the token budget left for history as ``room``.

    The first bucket's size is the budget minus the system turn; later buckets are smaller by the history overlap. A
    turn that starts more than that overlap before its bucket would overflow the window, so it gets its own span.
    """
    capacity = greatest(budget - total(col("system.tokens")), lit(1))
    overlap = least(lit(history), floor(capacity / 2))
    stride = capacity - overlap
    bucket = greatest(ceil((col("end") - overlap) / stride) - 1, lit(0))
    needs_own_span = (bucket > 0) & (col("end") - col("tokens") < bucket * stride)
    indexed_turn = struct("place", struct("role", "text", "tokens").alias("turn"))
    spans = turns.groupBy("conv_id", bucket, needs_own_span).agg(
        F.min("place").alias("first_turn"),
        sort_array(collect_list(indexed_turn))["turn"].alias("turns"),
        first("system").alias("system"),
        least(first(capacity) - F.sum("tokens"), lit(history)).alias("room"),
    )
    return spans.select("conv_id", "first_turn", "turns", "system", "room")


def _with_context(spans: DataFrame) -> DataFrame:
    """Prepend the system turn and history to each span's ``turns``, and record their count as ``n_context``."""

    def trim_history(offsets: Column) -> Column:
        return F.filter(
            "before", lambda _, i: element_at(offsets, -1) - offsets[i] <= col("room")
        )

    context = coalesce(
        concat("system", bind(_prefix_sums(col("before.tokens")), trim_history)),
        array(),
    )
    return spans.withColumn("context", context).select(
        "conv_id",
        "first_turn",
        size("context").alias("n_context"),
        concat("context", "turns").alias("turns"),
    )


def _render_windows(windows: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        opening, separator, closing = map(lit, template.controls[:3])
        return concat(opening, turn["role"], separator, turn["text"], closing)

    def build_loss_spans(offsets: Column) -> Column:
        def get_loss_span(turn: Column, i: Column) -> Column:
            length = F.length(turn["text"])
            span = struct(
                (offsets[i + 1] - len(template.closing) - length).alias("start"),
                length.alias("length"),
            )
            return when((i >= col("n_context")) & (turn["role"] == "assistant"), span)

        return array_compact(transform("turns", get_loss_span))

    return windows.withColumn("written", transform("turns", render_turn)).select(
        "conv_id",
        "first_turn",
        "n_context",
        total(col("turns.tokens")).alias("n_tokens"),
        concat_ws("", "written").alias("text"),
        bind(
            _prefix_sums(transform("written", lambda turn: F.length(turn))),
            build_loss_spans,
        ).alias("loss_spans"),
    )


def _prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of a short array, with a leading zero."""
    initial = array(lit(0)).cast("array<bigint>")
    return aggregate(
        numbers, initial, lambda acc, x: array_append(acc, element_at(acc, -1) + x)
    )
