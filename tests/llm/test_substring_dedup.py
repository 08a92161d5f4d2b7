"""Test deep-shallow suffix sorting against ``sorted``, and substring deduplication against brute-force n-gram counts."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundflow.llm import substring_dedup, suffix_pieces
from fundflow.llm.substring_dedup import remove_duplicate_substrings
from fundflow.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, generate_text, words

FRAGMENTS = st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"ab" * 20, b"a" * 30])


@settings(deadline=None)
@given(
    st.lists(FRAGMENTS, max_size=12).map(b"".join),
    st.integers(1, 60),
    st.integers(1, 3),
)
def test_sorts_suffixes_by_bucket_and_prefix(text, depth, n_buckets):
    starts = np.arange(max(0, len(text) - depth + 1))
    order, is_new_key = sort_suffixes(
        text + bytes(8), starts, starts % n_buckets, depth
    )
    keys = [(start % n_buckets, text[start : start + depth]) for start in order]
    assert sorted(order) == list(starts) and keys == sorted(keys)
    assert list(is_new_key) == [
        key != previous_key for previous_key, key in zip([None, *keys], keys)
    ]


def reference_substring_dedup(rows: list[tuple], length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    ngram_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if ngram_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        results[
            doc_id,
            tuple(zip(boundaries[::2], boundaries[1::2])),
            bytes(itertools.compress(text, ~duplicate_mask)),
        ] += 1
    return results


def reference_passages(rows: list[tuple], length: int) -> Counter:
    tokenized_docs = [tuple((text or "").encode().split()) for _, text in rows]
    ngram_counts = Counter(
        tokens[i : i + length]
        for tokens in tokenized_docs
        for i in range(len(tokens) - length + 1)
    )
    results = Counter()
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        duplicate_mask = np.zeros(len(tokens), bool)
        for i in range(len(tokens) - length + 1):
            if ngram_counts[tokens[i : i + length]] > 1:
                duplicate_mask[i : i + length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        results[doc_id, tuple(zip(boundaries[::2], boundaries[1::2]))] += 1
    return results


def collect_dedup_results(documents, *length: int) -> Counter:
    results = remove_duplicate_substrings(documents, *length).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in results
    )


def test_removes_400_byte_duplicates_at_any_offset(spark):
    passage = generate_text(1, 200)
    other_passage = generate_text(2, 200)
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"<{passage[:400]}>"),
        (2, f"[{passage[:400]}]"),
        (3, f"<{other_passage[:399]}>"),
        (4, f"[{other_passage[:399]}]"),
        (5, generate_text(3, 100) + generate_text(4, 100) + generate_text(3, 100)),
        (6, "z" * 400),
        (7, "y" * 401),
        (8, "ha " * 5_000 + generate_text(5)),
        # A passage split across adjacent documents does not count as an occurrence.
        (9, generate_text(6, 100)[:300]),
        (10, generate_text(6, 100)[300:600]),
        (11, generate_text(6, 100)),
        # The last characters of these texts share only their first UTF-8 byte.
        (12, generate_text(7) + "é"),
        (13, generate_text(7) + "è"),
        (14, generate_text(8)),
        (14, generate_text(8)),
        (None, generate_text(9, 25_000)),
        (15, generate_text(9, 25_000)[60_000:140_000]),
    ]
    assert collect_dedup_results(
        create_corpus(spark, rows, "spans", "kept", "start")
    ) == reference_substring_dedup(rows, 400)


@pytest.mark.parametrize("length", [1, 10, 90])
def test_splitting_skewed_buckets_preserves_results(spark, monkeypatch, length):
    monkeypatch.setattr(substring_dedup, "PIECES_PER_SLICE", 16 if length == 1 else 5)
    monkeypatch.setattr(suffix_pieces, "_PIECES_AT_ONCE", 50)
    rng = random.Random(length)

    def generate_noise() -> str:
        return "".join(rng.choices("abc", k=rng.randint(0, 60)))

    shared_passages = [generate_text(1, 30), generate_text(2, 10), ""]
    rows = [
        (i, generate_noise() + rng.choice(shared_passages) + generate_noise())
        for i in range(90)
    ] + [(90 + i, generate_text(3)) for i in range(12)]
    rows.append((200, "a unique Q"))
    assert collect_dedup_results(
        create_corpus(spark, rows).repartition(3), length
    ) == reference_substring_dedup(rows, length)


def test_min_words_finds_duplicate_passages_below_byte_threshold(strained):
    short_words = [word[:3] for word in words(1, 51)]
    fifty_word_text = " ".join(word[:3] for word in words(2, 50))
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"one {' '.join(short_words)} two"),
        (2, "three four " + " \n".join(short_words)),
        (3, f"five {fifty_word_text} six"),
        (4, f"seven {fifty_word_text} eight"),
        (5, "a " * 51),
        (6, "b " * 52),
        (7, generate_text(3)),
        (7, generate_text(3)),
        (None, generate_text(4, 20_000)),
        (8, generate_text(4, 20_000)[5_000:9_000]),
    ]
    results = remove_duplicate_substrings(
        create_corpus(strained, rows, "passages", "_key"), min_words=51
    ).collect()
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.passages))) for row in results
    ) == reference_passages(rows, 51)
    assert Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in results
    ) == reference_substring_dedup(rows, 400)
    assert {row.doc_id for row in results if row.passages and not row.spans} == {
        1,
        2,
        6,
    }
    assert {row["_key"] for row in results} == {"_key"}


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_duplicate_substrings(create_corpus(spark, []), min_words=51).count() == 0
    )
