"""Test token counts against the tokenizer libraries run on unsplit texts."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fundflow.llm.token_counts import (
    TextPart,
    batch_by_size,
    count_tokens,
    get_counter_class,
)
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, generate_text
from tests.support import sort_rows, physical_plan, collect_sorted

TOKENIZER_FILES = [
    "piece_bpe_32k.model",
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "byte_bpe_50k.tiktoken",
]
FRAGMENTS = [
    *"ab é́▁\n\t.'漢😀\x00İﬁ",
    "  ",
    " the",
    "ing ",
    "'s",
    "12",
    "<s>",
    "</s>",
    "<|endoftext|>",
    "==",
]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def whole_text_counter(name: str):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=path(name))
        return lambda text: len(model.encode(text or ""))
    # The .tiktoken ranks file has the same vocabulary as the matching .json file, minus the special token.
    tokenizer = Tokenizer.from_file(path(name.replace(".tiktoken", ".json")))
    tokenizer.encode_special_tokens = name.endswith(".tiktoken")
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@cache
def counter(name: str):
    return get_counter_class(name)(Path(path(name)).read_bytes())


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_whole_text_tokenization(spark, name):
    long_texts = [
        generate_text(1, 20_000),
        "漢字かな交じり文。" * 900,
        " " * 5_000,
        "a" * 5_000,
        "<s> x </s><|endoftext|> " * 300,
    ]
    rows = [*enumerate(long_texts), *EDGE_CASE_ROWS]
    counts_df = count_tokens(
        create_corpus(spark, rows, "n_tokens", "parts"),
        path(name),
        batch_bytes=3_000,
        part_chars=100,
    )
    expected = [
        (i, "parts", len((text or "").encode()), whole_text_counter(name)(text))
        for i, text in rows
    ]
    assert collect_sorted(
        counts_df.select("doc_id", "parts", "n_bytes", "n_tokens")
    ) == sort_rows(expected)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=12, max_size=60).map("".join),
    st.integers(1, 9),
)
def test_splitting_at_safe_boundaries_preserves_token_count(name, text, part_chars):
    parts = list(counter(name).parts([text], part_chars))
    lengths = counter(name).lengths([part.text for part in parts])
    assert sum(part.sign * n for part, n in zip(parts, lengths)) == whole_text_counter(
        name
    )(text)


@pytest.mark.parametrize(
    ("name", "text"),
    [
        *((name, generate_text(2, 5_000)) for name in TOKENIZER_FILES),
        *(
            (name, "漢字かな交じり文。" * 900)
            for name in (TOKENIZER_FILES[0], TOKENIZER_FILES[-1])
        ),
    ],
    ids=[*TOKENIZER_FILES, "pieces without spaces", "ranks without spaces"],
)
def test_splits_long_texts_into_short_parts(name, text):
    assert max(len(part.text) for part in counter(name).parts([text], 200)) < 260


def test_batches_by_byte_size_not_row_count():
    parts = [
        TextPart(0, 1, text) for text in ["é" * 5, "a", "b", "c" * 8, "d" * 25, "e"]
    ]
    assert [
        [len(part.text) for part in batch] for batch in batch_by_size(parts, 10)
    ] == [[5], [1, 1, 8], [25], [1]]


def test_invalid_utf8_counts_as_replacement_character(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    invalid_utf8_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text"
    )
    counts_df = count_tokens(invalid_utf8_df, path(TOKENIZER_FILES[0])).select(
        "n_bytes", "n_tokens"
    )
    assert collect_sorted(counts_df) == [
        (3, whole_text_counter(TOKENIZER_FILES[0])("a�b"))
    ]


def test_handles_empty_input_and_avoids_shuffle(spark):
    assert count_tokens(create_corpus(spark, []), path(TOKENIZER_FILES[0])).count() == 0
    plan = physical_plan(
        count_tokens(create_corpus(spark, EDGE_CASE_ROWS), path(TOKENIZER_FILES[0]))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="must end in"):
        count_tokens(create_corpus(spark, []), "ranks.txt")
