"""Test quality signals against a Python reference, and the label model on simulated rules. Low-quality texts are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, format_string, size, split, xxhash64

from fundflow.llm import label_model
from fundflow.llm.label_model import fit_label_model
from fundflow.llm.quality_rules import (
    assess_quality,
    drop_low_quality,
    compute_quality_signals,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus,
    generate_text,
    uses_python_udf,
    create_df,
    words,
)
from tests.support import sort_rows, collect_sorted

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_ROWS = [(i, generate_text(i)) for i in range(40)]
LOW_QUALITY_ROWS = [
    (100, " ".join(f"{word}###" for word in words(1, 80))),
    (101, " ".join(f"{word.upper()}!!" for word in words(2, 80))),
    (102, " | ".join(word for word in words(3, 120) if len(word) > 4)),
    (103, "Again and again. " * 30),
    (104, "Too short to keep."),
]


def reference_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rng = random.Random(1)
    random_rows = [
        (i, "".join(rng.choices(["a ", "b ", "a\n", "\n", "#\t", "a \r\n"], k=i)))
        for i in range(120)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *LOW_QUALITY_ROWS,
        *random_rows,
        (500, generate_text(5, 30_000) + "\n" + generate_text(5, 30_000)),
    ]
    signals = compute_quality_signals(
        create_corpus(spark, rows, "n_words", "_words", "_keys")
    )
    assert collect_sorted(signals.select("doc_id", *COUNT_COLUMNS)) == sort_rows(
        (i, *reference_counts(text)) for i, text in rows
    )
    assert not uses_python_udf(signals)


def test_ngram_hash_collisions_do_not_count_as_repeats(spark):
    phrases = spark.range(300_000).select(
        format_string("a b c d w%x", xxhash64("id")).alias("text")
    )
    by_hash = phrases.groupBy(F.hash(split("text", " "))).agg(
        collect_set("text").alias("texts")
    )
    first, second = by_hash.filter(size("texts") == 2).first().texts
    signals = compute_quality_signals(
        create_corpus(
            spark, [(1, f"{first} {second}"), (2, f"{first} x {second} y {first}")]
        )
    )
    assert collect_sorted(signals.select("doc_id", "n_repeat_words")) == [
        (1, 0),
        (2, 10),
    ]


def test_plain_words_allow_initial_capital_quotes_and_one_punctuation_mark(spark):
    plain = ["word", "Word", "l'été", "well-known,", '(Said)."', "漢字", "a"]
    non_plain = ["WORD", "woRd", "w0rd", "word!!", "#word", "-", "(", "a.b"]
    rows = [
        *enumerate(plain + non_plain),
        (100, "\t".join(plain) + " \r\n" + "\n".join(non_plain) + " "),
    ]
    expected = [*enumerate([1] * len(plain) + [0] * len(non_plain)), (100, len(plain))]
    assert (
        collect_sorted(
            compute_quality_signals(create_corpus(spark, rows)).select(
                "doc_id", "n_plain_words"
            )
        )
        == expected
    )


def test_accuracies_are_recovered_without_labels(spark):
    rng = random.Random(2)
    accuracies = [0.95, 0.85, 0.75, 0.6]

    def simulate_votes(label: int) -> list[int]:
        return [
            0 if rng.random() < 0.3 else label if rng.random() < accuracy else -label
            for accuracy in accuracies
        ]

    rows = [(simulate_votes(1 if rng.random() < 0.65 else -1),) for _ in range(20_000)]
    votes_df = create_df(spark, rows, votes=pa.list_(pa.int32()))
    model = fit_label_model(votes_df, col("votes"), 4)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.65, abs=0.02)
    # The most accurate rule outweighs the two least accurate rules combined.
    assert model.probability([1, 0, -1, -1]) > 0.5
    for pattern, posterior in (
        votes_df.distinct().select("votes", model.posterior(col("votes"))).collect()
    ):
        assert posterior == pytest.approx(model.probability(pattern))


def reference_em_fit(
    votes: list[list[int]], n_iterations: int
) -> tuple[list[float], list[float]]:
    """Run expectation-maximization row by row. Return the parameters (class prior, then accuracies) and row posteriors."""
    prior, accuracies = 0.8, [0.8] * len(votes[0])

    def compute_posterior(row: list[int]) -> float:
        good_likelihood, bad_likelihood = (
            math.prod(a if v == label else 1 - a for v, a in zip(row, accuracies) if v)
            for label in (1, -1)
        )
        return (
            prior
            * good_likelihood
            / (prior * good_likelihood + (1 - prior) * bad_likelihood)
        )

    for _ in range(n_iterations):
        posteriors = list(map(compute_posterior, votes))
        correct_probs = [
            [
                p if vote == 1 else 1 - p
                for vote, p in zip(rule_votes, posteriors)
                if vote
            ]
            for rule_votes in zip(*votes)
        ]
        prior, *rates = (
            (sum(probs) + 8) / (len(probs) + 10)
            for probs in [posteriors, *correct_probs]
        )
        accuracies = [max(0.5, rate) for rate in rates]
    return [prior, *accuracies], list(map(compute_posterior, votes))


@pytest.mark.parametrize("fetched_patterns", [0, label_model.FETCHED_PATTERNS])
def test_fit_with_twenty_rules_matches_reference_em(
    spark, monkeypatch, fetched_patterns
):
    monkeypatch.setattr(label_model, "FETCHED_PATTERNS", fetched_patterns)
    monkeypatch.setattr(label_model, "_MAX_ITERATIONS", 4)
    rng = random.Random(3)
    votes = [
        rng.choices([label, 0, -label], [4, 3, 2], k=20)
        for label in rng.choices([1, 1, -1], k=200)
    ] * 2
    model = fit_label_model(
        create_df(spark, zip(votes), votes=pa.list_(pa.int32())), col("votes"), 20
    )
    assert [model.good_share, *model.accuracies] == pytest.approx(
        reference_em_fit(votes, 4)[0]
    )


def test_rejects_low_quality_documents_but_tolerates_one_negative_vote(spark):
    row_with_symbols = (200, generate_text(7) + " It costs " + "$" * 12)
    assessed_df, _ = assess_quality(
        create_corpus(
            spark, [*CLEAN_ROWS, *LOW_QUALITY_ROWS, *EDGE_CASE_ROWS, row_with_symbols]
        )
    )
    assert (
        assessed_df.count() == len(CLEAN_ROWS + LOW_QUALITY_ROWS + EDGE_CASE_ROWS) + 1
    )
    votes_by_retained_id = {
        row.doc_id: row.votes for row in assessed_df.filter("kept").collect()
    }
    assert set(votes_by_retained_id) == {*range(40), 200}
    assert -1 in votes_by_retained_id[200]
    rows = assessed_df.collect()
    _, posteriors = reference_em_fit([row.votes for row in rows], 500)
    assert [row.probability for row in rows] == pytest.approx(posteriors)
    assert [row.kept for row in rows] == [
        p >= 0.5 and not row.base_failed for row, p in zip(rows, posteriors)
    ]
    assert collect_sorted(
        assessed_df.filter("NOT kept AND NOT base_failed").select("doc_id")
    ) == [(100,), (101,), (102,)]


def test_hard_limits_require_ten_words_and_at_most_20_percent_repetition(spark):
    def build_text_with_repeat(n_words: int) -> str:
        return " ".join(
            ["a b c d e", *(f"w{i}" for i in range(n_words - 10)), "a b c d e"]
        )

    rows = [
        (1, generate_text(1, 9)),
        (2, generate_text(1, 10)),
        (3, build_text_with_repeat(50)),
        (4, build_text_with_repeat(49)),
    ]
    assessed_df, _ = assess_quality(create_corpus(spark, rows))
    assert collect_sorted(assessed_df.select("doc_id", "base_failed")) == [
        (1, True),
        (2, False),
        (3, False),
        (4, True),
    ]


def test_drop_low_quality_preserves_duplicate_rows_and_colliding_columns(spark):
    rows = [*CLEAN_ROWS, CLEAN_ROWS[0], (None, generate_text(99))]
    filtered_df = drop_low_quality(
        create_corpus(
            spark, [*rows, *LOW_QUALITY_ROWS, *EDGE_CASE_ROWS], "kept", "votes"
        )
    )
    assert collect_sorted(filtered_df) == sort_rows(
        (*row, "kept", "votes") for row in rows
    )


def test_empty_input_returns_no_rows_and_default_prior(spark):
    assessed_df, model = assess_quality(create_corpus(spark, []))
    assert assessed_df.count() == 0 and model.good_share == pytest.approx(0.8)
