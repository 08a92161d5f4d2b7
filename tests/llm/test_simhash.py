"""Test SimHash fingerprints, Hamming pair search and near-duplicate grouping against brute force."""

from __future__ import annotations

import itertools
import random
import re

import pyarrow as pa
import pytest
import xxhash

from fundflow.llm import simhash
from fundflow.llm.simhash import (
    find_hamming_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, generate_text, create_df
from tests.support import sort_rows, physical_plan, collect_sorted


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    group_ids = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if distance(fingerprints[i], fingerprints[j]) <= 2:
            group_ids = [group_ids[i] if g == group_ids[j] else g for g in group_ids]
    member_ids = [
        [
            doc_id
            for (doc_id, _), g in zip(rows, group_ids)
            if g == group_id and doc_id is not None
        ]
        for group_id in group_ids
    ]
    return sort_rows(
        (doc_id, fingerprint, min(ids, default=None))
        for (doc_id, _), fingerprint, ids in zip(rows, fingerprints, member_ids)
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    # Each text appends a word to the previous one, so the first and last are only connected transitively.
    chain = [
        (100 - i, generate_text(1, 600) + "".join(f" extra{n}" for n in range(i)))
        for i in range(40)
    ]
    unrelated_rows = [(200 + i, generate_text(i + 2)) for i in range(20)]
    return [
        *chain,
        *unrelated_rows,
        (300, generate_text(2).upper()),
        (301, generate_text(50, 20_000)),
        *EDGE_CASE_ROWS,
    ]


def test_groups_match_brute_force(spark, rows):
    expected = reference_groups(rows)
    assert any(
        a[2] == b[2] and distance(a[1], b[1]) > 2
        for a, b in itertools.combinations(expected, 2)
    )
    assert (
        collect_sorted(
            find_near_duplicates(
                create_corpus(spark, rows, "fingerprint", "component_id")
            )
        )
        == expected
    )


def test_keeps_one_row_per_group(spark, rows):
    deduplicated_df = drop_near_duplicates(create_corpus(spark, rows, "first", "_doc"))
    representatives = {
        (min_id, fingerprint)
        for doc_id, fingerprint, min_id in reference_groups(rows)
        if doc_id == min_id
    }
    assert collect_sorted(deduplicated_df.drop("text")) == sort_rows(
        (min_id, "first", "_doc") for min_id, _ in representatives
    )


def test_skips_window_ranking_when_retained_rows_are_unique(spark):
    rows = [
        (None, generate_text(1)),
        (2, generate_text(2)),
        (None, generate_text(2)),
        *[(3, generate_text(2).upper())] * 2,
    ]
    deduplicated_df = drop_near_duplicates(create_corpus(spark, rows, "stays", "count"))
    assert collect_sorted(deduplicated_df) == [
        (*row, "stays", "count") for row in rows[:2]
    ]
    assert "Window" not in physical_plan(deduplicated_df)


@pytest.mark.parametrize(
    ("max_distance", "crowd"), [(0, 128), (1, 128), (2, 3), (3, 128), (4, 40)]
)
def test_finds_all_hamming_pairs_with_skewed_buckets(
    spark, monkeypatch, max_distance, crowd
):
    monkeypatch.setattr(simhash, "CROWDED_BUCKET", crowd)
    rng = random.Random(3)
    bits = [0, 1, 2, 3, 20, 21, 31, 32, 42, 43, 62, 63]
    base_fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4))) for _ in range(450)
    )
    fingerprints = sorted(
        {to_signed_int64(rng.choice(base_fingerprints) ^ mask) for mask in flip_masks}
    )
    pairs_df = find_hamming_pairs(
        create_df(spark, [(value,) for value in fingerprints], fingerprint=pa.int64()),
        max_distance,
    )
    assert collect_sorted(pairs_df) == [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_corpus(spark, [])).count() == 0
