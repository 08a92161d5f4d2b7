"""Test chat windowing with round trips and hand-computed examples. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fundflow.llm import chat
from fundflow.llm.chat import ChatTemplate, format_conversations
from fundflow.llm.jobs import compute_chat_digests
from tests.llm.corpora import generate_text, uses_python_udf, create_df
from tests.support import sort_rows, physical_plan, collect_sorted

TEMPLATE = ChatTemplate()


def create_conversations(spark, rows):
    return create_df(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(9)
    parts = [
        *TEMPLATE.controls,
        "\\",
        "<",
        "<\\s>",
        "/s>",
        "$1",
        "\n",
        "😀",
        "word ",
        "more words here ",
    ]
    generated_rows = [
        (
            conv_id,
            turn,
            "system" if turn == conv_id % 2 == 0 else rng.choice(["user", "assistant"]),
            text,
        )
        for conv_id, n_turns in enumerate([400, 30, 30, 12, 1, 1])
        for turn, text in enumerate(
            "".join(rng.choices(parts, k=rng.choice([0, 1, 3, 8])))
            for _ in range(n_turns)
        )
    ]
    edge_case_rows = [
        (None, 0, "user", "no conversation"),
        (None, 1, "assistant", None),
        (20, None, "assistant", "last"),
        (20, 5, None, "no role"),
        (20, 7, "</s>", "a control string as the role"),
        (20, 9, "system", "not the first turn"),
        *[(21, 0, "assistant", "again")] * 90,
        (22, 0, "user", "tied"),
        (22, 0, "assistant", "tied"),
        (23, 0, "system", "s" * 300),
        (23, 1, "user", "q"),
        (23, 2, "assistant", generate_text(1, 30_000)),
    ]
    return rng.sample(
        generated_rows + edge_case_rows, len(generated_rows + edge_case_rows)
    )


def group_turns_by_conversation(
    rows: list[tuple],
) -> dict[int | None, list[tuple[str, str]]]:
    turns = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2] or "")
    ):
        turns[conv_id].append((role or "", text or ""))
    return turns


def test_windows_respect_token_budget_and_round_trip_each_turn_once(strained, rows):
    input_df = create_conversations(strained, rows).withColumns(
        {"tokens": F.length("text"), "range": lit("clash")}
    )
    windows_df = format_conversations(
        input_df.repartition(4), budget=100, history=30, tokens=col("tokens")
    )
    assert not uses_python_udf(windows_df)
    parsed_df = windows_df.withColumns(
        {"turns": TEMPLATE.parse(col("text")), "loss": chat.extract_loss_texts()}
    )

    def count_tokens(turns: list[tuple[str, str]]) -> int:
        return sum(len(text) + chat.TOKENS_PER_TURN for _, text in turns)

    expected = group_turns_by_conversation(rows)
    actual = defaultdict(list)
    n_with_history = 0
    for window in parsed_df.orderBy("first_turn").collect():
        turns, previous_turns = list(map(tuple, window.turns)), actual[window.conv_id]
        context, new_turns = turns[: window.n_context], turns[window.n_context :]
        system_turns = [turn for turn in previous_turns[:1] if turn[0] == "system"]
        history = context[len(system_turns) :]
        assert (
            window.first_turn == len(previous_turns)
            and context[: len(system_turns)] == system_turns
        )
        assert (
            history
            == previous_turns[len(system_turns) :][len(previous_turns) - len(context) :]
            and count_tokens(history) <= 30
        )
        assert window.n_tokens == count_tokens(turns)
        assert window.n_tokens <= 100 or (len(new_turns) == 1 and not history)
        assert window.loss == [text for role, text in new_turns if role == "assistant"]
        assert window.text.count("</s>") == len(turns) and "[INST]" not in window.text
        previous_turns += new_turns
        n_with_history += bool(history)
    assert actual == expected and n_with_history > 20


def reference_windows(
    token_counts: list[int], has_system: bool, budget: int, history: int
) -> list[tuple[int, int, int]]:
    """Scan the turns sequentially and return each window's first new turn, context turn count and token count."""
    system_tokens = token_counts[0] if has_system else 0
    capacity = max(budget - system_tokens, 1)
    stride = capacity - min(history, capacity // 2)
    windows = []
    limit = capacity
    offset = -system_tokens
    force_new_window = False
    for turn, turn_tokens in enumerate(token_counts):
        overflows = offset + turn_tokens > limit
        while offset + turn_tokens > limit:
            limit += stride
        if not windows or overflows or force_new_window:
            windows.append([])
        windows[-1].append(turn)
        force_new_window = overflows and offset < limit - capacity
        offset = offset + turn_tokens

    window_stats = []
    for previous_turns, new_turns in zip([[], *windows], windows):
        n_tokens = sum(token_counts[turn] for turn in new_turns)
        history_lengths = [
            token_counts[turn] for turn in previous_turns if turn or not has_system
        ]
        while history_lengths and sum(history_lengths) > min(
            history, capacity - n_tokens
        ):
            history_lengths.pop(0)
        context_lengths = [system_tokens] * (
            has_system and bool(previous_turns)
        ) + history_lengths
        window_stats.append(
            (new_turns[0], len(context_lengths), n_tokens + sum(context_lengths))
        )
    return window_stats


def test_windows_match_sequential_reference(spark, rows):
    windows_df = format_conversations(
        create_conversations(spark, rows),
        budget=100,
        history=30,
        tokens=F.length("text"),
    )
    expected = []
    for conv_id, turns in group_turns_by_conversation(rows).items():
        token_counts = [len(text) + chat.TOKENS_PER_TURN for _, text in turns]
        expected += [
            (conv_id, *window)
            for window in reference_windows(
                token_counts, turns[0][0] == "system", 100, 30
            )
        ]
    assert collect_sorted(
        windows_df.select("conv_id", "first_turn", "n_context", "n_tokens")
    ) == sort_rows(expected)


def test_splitting_long_conversations_across_tasks_preserves_windows(
    strained, monkeypatch, rows
):
    input_df = create_conversations(
        strained, [*rows, *((None, turn, "user", "unnamed") for turn in range(2, 40))]
    )
    single_task_df = format_conversations(input_df, budget=60, history=20)
    assert physical_plan(single_task_df).count("Exchange") == 1
    monkeypatch.setattr(chat, "TURNS_FOR_ONE_TASK", 20)
    assert Counter(
        map(repr, format_conversations(input_df, 60, 20).collect())
    ) == Counter(map(repr, single_task_df.collect()))


def test_text_and_loss_spans_match_hand_computed_example(spark):
    turns = [
        ("system", "S"),
        ("user", "a"),
        ("assistant", "b"),
        ("user", "c"),
        ("assistant", "</s>"),
    ]
    input_df = create_conversations(
        spark, [(1, turn, *row) for turn, row in enumerate(turns)]
    )
    first, second = (
        format_conversations(input_df, 40, 20, tokens=lit(6))
        .orderBy("first_turn")
        .collect()
    )
    assert (
        first.text
        == "<s>system<|says|>S</s><s>user<|says|>a</s><s>assistant<|says|>b</s><s>user<|says|>c</s>"
    )
    assert second.text == (
        "<s>system<|says|>S</s><s>assistant<|says|>b</s><s>user<|says|>c</s><s>assistant<|says|><\\/s></s>"
    )
    assert [
        [window.text[start : start + length] for start, length in window.loss_spans]
        for window in (first, second)
    ] == [
        ["b"],
        ["<\\/s>"],
    ]


def test_digests_match_input_digests(spark, rows):
    def compute_digests(turns: list[tuple[str, str]]) -> tuple:
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        return len(turns), full_digest, len(loss_text), loss_digest

    result_df = compute_chat_digests(create_conversations(spark, rows)).drop(
        "formatted_chars"
    )
    assert collect_sorted(result_df) == sort_rows(
        (conv_id, *compute_digests(turns))
        for conv_id, turns in group_turns_by_conversation(rows).items()
    )


def test_empty_input_produces_no_windows(spark):
    assert format_conversations(create_conversations(spark, [])).count() == 0


@pytest.mark.parametrize("closing", ["", "<", "<<END>>", "\\end"])
def test_rejects_unescapable_markers(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
