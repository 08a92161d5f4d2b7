"""Test vectorized word splitting and hashing against a regex reference."""

from __future__ import annotations

import re
import string

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fundflow.llm import texts
from fundflow.llm.texts import TextBlock, Words, iter_text_blocks

ESCAPED_PUNCTUATION = re.escape(string.punctuation).encode()
PATTERNS = {
    texts.PUNCTUATION_ATTACHED: rb"\S+",
    texts.PUNCTUATION_DROPPED: rb"[^\s%s]+" % ESCAPED_PUNCTUATION,
    texts.PUNCTUATION_ISOLATED: rb"[^\s%s]+|[%s]+"
    % (ESCAPED_PUNCTUATION, ESCAPED_PUNCTUATION),
}
FRAGMENTS = st.sampled_from(
    [b"a", b"b", b" ", b"\n", b".", b"\x00", "é".encode(), b"abcdefgh", b"hgfedcba"]
)
TEXTS = st.lists(st.lists(FRAGMENTS, max_size=25).map(b"".join), max_size=5)


@pytest.mark.parametrize("classes", PATTERNS, ids=["attached", "dropped", "apart"])
@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_match_iff_words_match(classes, input_texts, n):
    tokenized_texts = [re.findall(PATTERNS[classes], text) for text in input_texts]
    expected_ngrams = [
        (i, tuple(words[pos : pos + n]))
        for i, words in enumerate(tokenized_texts)
        for pos in range(len(words) - n + 1)
    ]
    block = TextBlock(input_texts)
    words = Words(block, classes)
    text_indices, first_word_indices, hashes = words.ngrams(n)
    assert [
        (i, block.data[words.starts[pos] : words.ends[pos]])
        for i, pos in zip(text_indices, first_word_indices)
    ] == [(i, ngram[0]) for i, ngram in expected_ngrams]
    ngrams = [ngram for _, ngram in expected_ngrams]
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


def test_texts_are_not_split_across_blocks(monkeypatch):
    monkeypatch.setattr(texts, "BLOCK_BYTES", 10)
    input_texts = [b"", b"abc", b"x" * 50, b"", b"defgh", b"ijklmn", b"o"]
    blocks = list(iter_text_blocks([pa.record_batch({"text": input_texts})]))
    assert len(blocks) > 1
    assert [
        block.data[start:end]
        for _, block in blocks
        for start, end in zip(block.starts, block.ends)
    ] == input_texts
    assert [
        text for rows, _ in blocks for text in rows["text"].to_pylist()
    ] == input_texts
