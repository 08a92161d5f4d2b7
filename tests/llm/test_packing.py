"""Test encoding against the tokenizer library, and packing against a reference best-fit and a round trip."""

from __future__ import annotations

import functools
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundflow.llm import packing, tokenization
from fundflow.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack,
)
from fundflow.llm.texts import TextBlock
from fundflow.llm.tokenization import Encoder, tokenize_documents
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, generate_text, create_df
from tests.support import collect_sorted

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t.,'#\x00\x1c ́Σ7aJİǅßé", "'s", "word", "<|endoftext|>"]
)
TEXTS = st.lists(
    st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=2), max_size=20).map("".join),
    min_size=1,
    max_size=4,
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def encoder(name: str) -> Encoder:
    return Encoder(Tokenizer.from_file(tokenizer_file(name)))


def encode_text(text: str | None, name: str = WORD_LEVEL) -> list[int]:
    return encoder(name).tokenizer.encode(text or "", add_special_tokens=False).ids


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(deadline=None, max_examples=400)
@given(TEXTS)
def test_encoder_matches_tokenizer(name, texts):
    assert encoder(name).by_word == (name == WORD_LEVEL)
    encoded, _ = encoder(name).encode(
        [TextBlock([text.encode() for text in texts]), TextBlock([b""])]
    )
    assert list(map(unpacked, encoded)) == [encode_text(text, name) for text in texts]


def reference_best_fit(lengths: list[int], capacity: SequenceCapacity) -> list[int]:
    bins, assignments = [], []

    def compute_residuals(items: list[int]) -> list[int]:
        return [
            int(limit - used)
            for limit, used in zip(
                capacity.limits, (sum(items), len(items), sum(n * n for n in items))
            )
        ]

    def compute_residual_norm(items: list[int]) -> float:
        return sum(
            w * (r / limit) ** 2
            for w, r, limit in zip(
                capacity.weights, compute_residuals(items), capacity.limits
            )
        )

    for length in lengths:
        candidates = [
            (compute_residual_norm([*items, length]), i)
            for i, items in enumerate(bins)
            if min(compute_residuals([*items, length])) >= 0
        ]
        if not candidates:
            bins.append([])
        assignments.append(min(candidates)[1] if candidates else len(bins) - 1)
        bins[assignments[-1]].append(length)
    return assignments


@given(
    st.lists(st.integers(0, 16), max_size=40),
    st.tuples(*[st.sampled_from([0.0, 0.5, 4.0])] * 3),
)
def test_best_fit_picks_bin_with_least_residual_capacity(lengths, weights):
    capacity = SequenceCapacity(tokens=32, documents=4, attention=256, weights=weights)
    assert pack_best_fit(np.array(lengths, np.int64), capacity)[
        0
    ].tolist() == reference_best_fit(lengths, capacity)


def test_enforces_each_capacity_limit():
    def count_sequences(capacity: SequenceCapacity) -> int:
        return pack_best_fit(np.full(8, 4), capacity)[0].max() + 1

    assert [
        count_sequences(SequenceCapacity(32, *limits))
        for limits in [(), (2,), (None, 64)]
    ] == [1, 4, 2]
    with pytest.raises(ValueError, match="fits no sequence"):
        count_sequences(SequenceCapacity(32, attention=15))


def test_documents_round_trip_through_packed_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", 200)
    monkeypatch.setattr(tokenization, "BYTES_AT_ONCE", 3_000)
    monkeypatch.setattr("fundflow.llm.texts.BLOCK_BYTES", 1_000)
    rows = [
        *EDGE_CASE_ROWS,
        (500, generate_text(1, 20_000)),
        (501, "a " * 127),
        *((i, generate_text(i, i)) for i in range(120)),
    ]
    pieces = tokenize_documents(
        create_corpus(spark, rows, "length", "ids"),
        tokenizer_file(WORD_LEVEL),
        128,
        end_id=1,
    )
    packed = pack(pieces, SequenceCapacity(128))
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    actual = Counter()
    offsets_by_sequence = defaultdict(list)
    for row in packed.collect():
        ids = unpacked(sequences[row.sequence_id].ids)[
            row.offset : row.offset + row.length
        ]
        actual[row.doc_id, row.piece, row.start, tuple(ids)] += 1
        offsets_by_sequence[row.sequence_id].append(row.offset)

    encoded_docs = [(doc_id, [*encode_text(text), 1]) for doc_id, text in rows]
    piece_starts = [
        (doc_id, ids, start)
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 128)
    ]
    assert actual == Counter(
        (doc_id, start // 128, start, tuple(ids[start : start + 128]))
        for doc_id, ids, start in piece_starts
    )
    assert all(
        row.length <= 128 and row.offsets == sorted(offsets_by_sequence[sequence_id])
        for sequence_id, row in sequences.items()
    )
    assert len(sequences) <= 1.02 * math.ceil(
        sum(len(ids) for _, ids in encoded_docs) / 128
    )


def test_packing_does_not_depend_on_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", 40)
    rng = random.Random(4)
    rows = [(i, 0, rng.randint(1, 30), -1) for i in range(100)] + [(None, 0, None, -1)]
    pieces = create_df(
        spark,
        rows,
        doc_id=pa.int64(),
        piece=pa.int32(),
        length=pa.int64(),
        offset=pa.int64(),
    )
    assert collect_sorted(pack(pieces, SequenceCapacity(32))) == collect_sorted(
        pack(pieces.repartition(5), SequenceCapacity(32))
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack(
            tokenize_documents(
                create_corpus(spark, []), tokenizer_file(WORD_LEVEL), 8, 1
            ),
            SequenceCapacity(8),
        ).count()
        == 0
    )


def test_preserves_columns_that_collide_with_internal_names(spark):
    pieces = spark.sql(
        "SELECT 1L AS doc_id, 0 AS piece, 3L AS length, 'mine' AS _row, 'old' AS offset"
    )
    assert pack(pieces, SequenceCapacity(tokens=4)).select(
        "_row", "offset"
    ).collect() == [("mine", 0)]
