"""Test spelling variant grouping against pairwise comparison of words sharing a prefix or suffix. All words are synthetic."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fundflow.llm import pivots, posting_lists, spelling
from fundflow.llm.pivots import select_min_cost_disjoint_bigrams
from fundflow.llm.spelling import group_variants, extract_word_occurrences
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, create_df
from tests.support import sort_rows, collect_sorted


def are_within_one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    prefix_length = len(os.path.commonprefix([a, b]))
    return (
        a[prefix_length + (len(a) >= len(b)) :]
        == b[prefix_length + (len(b) >= len(a)) :]
    )


def plain_groups(words: list[str], min_length: int = 7) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(words).items()
        if word and len(word) >= min_length and n >= 2
    }
    # Use the prefix and suffix as blocking keys: a single edit cannot change both.
    blocking_keys = {
        word: (word[: min_length // 2], word[-(min_length // 2) :]) for word in counts
    }
    words_by_key = defaultdict(set)
    for word, (prefix, suffix) in blocking_keys.items():
        words_by_key[prefix].add(word)
        words_by_key[suffix].add(word)
    neighbors = {
        w: [
            other
            for other in words_by_key[a] | words_by_key[b]
            if are_within_one_edit(w, other)
        ]
        for w, (a, b) in blocking_keys.items()
    }
    most_frequent_neighbor = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: form
        for word, form in most_frequent_neighbor.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return sort_rows(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def create_words_df(spark, words):
    return create_df(spark, [(word,) for word in words], word=pa.string())


def generate_similar_words(seed: int, alphabet: str, n: int) -> list[str]:
    """Generate words from a small alphabet, so many are one edit apart and most contain a repeated bigram."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(n)]
    return [
        word
        for word in vocabulary
        for _ in range(rng.choice([1, 2, 2, 2, 3, 20, 20, 200]))
    ]


@pytest.mark.parametrize("alphabet", ["ab", "aé😀"])
def test_groups_match_pairwise_reference(spark, alphabet):
    words = [*generate_similar_words(1, alphabet, 700), None, None, "", ""]
    assert collect_sorted(
        group_variants(create_words_df(spark, words), min_length=4)
    ) == plain_groups(words, 4)


def test_finds_all_pairs_with_oversized_posting_lists(strained, monkeypatch):
    monkeypatch.setattr(spelling, "POSTINGS_PER_LIST", 1)
    strained.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    words = generate_similar_words(2, "abc", 400)
    assert collect_sorted(
        group_variants(create_words_df(strained, words), min_length=4)
    ) == plain_groups(words, 4)


def test_resolves_roots_transitively_and_breaks_ties_lexicographically(spark):
    counts = {
        "spelling": 20_000,
        "speling": 2_000,
        "spelink": 200,
        "spelinks": 20,
        "spelunks": 2,
    }
    counts |= {
        "tiebreak": 3,
        "tiebreaks": 30,
        "tiébreak": 30,
        "narrowly": 3,
        "narrowlx": 29,
        "singular": 1,
    }
    grouped = group_variants(create_words_df(spark, Counter(counts).elements()))
    assert collect_sorted(
        grouped.filter("word IN ('spelunks', 'tiebreak', 'narrowly', 'singular')")
    ) == [
        ("narrowly", None, "narrowly", 3, 1, None),
        ("spelunks", "spelinks", "spelling", 2, 1, 20),
        ("tiebreak", "tiebreaks", "tiebreaks", 3, 2, 30),
    ]


def test_long_words_are_compared_without_truncation(spark):
    base_word = "".join(random.Random(3).choices("abcdef", k=3_000))
    words = [
        base_word,
        base_word[:1700] + base_word[1701:],
        base_word[:-1] + "x",
        "x" + base_word[1:-1] + "y",
        "a" * 900,
        "a" * 901,
    ] * 2
    assert collect_sorted(
        group_variants(create_words_df(spark, words))
    ) == plain_groups(words)


def test_candidate_count_is_proportional_to_vocabulary_size(spark, monkeypatch):
    candidate_counts = []
    original_verify = posting_lists._HashedWords.one_edit_apart

    def count_and_verify(self, a, b):
        candidate_counts.append(len(a))
        return original_verify(self, a, b)

    monkeypatch.setattr(posting_lists._HashedWords, "one_edit_apart", count_and_verify)
    rng = random.Random(4)
    words = sorted({"".join(rng.choices("abcdef", k=12)) for _ in range(20_000)})
    [ngrams] = pivots.prefix_grams(
        [pa.record_batch({"word": words, "n": [2] * len(words)})],
        np.ones(pivots.N_CODES),
    )
    postings = spelling._with_posting_list_key(
        spelling._build_postings(spark.createDataFrame(pa.table(ngrams)))
    )
    list(posting_lists.near_in_lists(postings.toArrow().sort_by("list").to_batches()))
    assert 0 < sum(candidate_counts) < 40 * len(words)


def test_pivots_are_min_cost_disjoint_bigrams():
    rng = np.random.default_rng(5)
    positions = np.array([rng.permutation(7)[:5] for _ in range(300)])
    costs = rng.integers(1, 6, positions.shape).astype(float)
    for row_positions, row_costs, selected_mask in zip(
        positions, costs, select_min_cost_disjoint_bigrams(positions, costs, 3)
    ):
        subsets = map(list, itertools.combinations(range(5), 3))
        disjoint = [
            subset
            for subset in subsets
            if np.diff(np.sort(row_positions[subset])).min() >= 2
        ]
        assert np.flatnonzero(selected_mask).tolist() in disjoint
        assert row_costs[selected_mask].sum() == min(
            row_costs[subset].sum() for subset in disjoint
        )


def test_extracts_maximal_letter_runs_and_lowercases_ascii_only(spark):
    documents = create_corpus(
        spark, [(1, "ÉCOLIÈRE, short; well-BEHAVED12letters"), *EDGE_CASE_ROWS], "word"
    )
    expected = [(None, "without"), (1, "behaved"), (1, "letters"), (1, "ÉcoliÈre")]
    assert collect_sorted(extract_word_occurrences(documents)) == expected


def test_empty_input_returns_no_words(spark):
    grouped = group_variants(extract_word_occurrences(create_corpus(spark, [])))
    assert (
        grouped.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and grouped.count() == 0
    )
