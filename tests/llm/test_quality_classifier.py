"""Test FTRL against the textbook update rule, and the classifier on held-out texts. Low-quality texts are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from fundflow.llm import quality_classifier
from fundflow.llm.quality_classifier import (
    HashingVectorizer,
    FtrlOptimizer,
    train_classifier,
)
from fundflow.llm.texts import PUNCTUATION_ISOLATED, TextBlock, Words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus,
    generate_text,
    create_df,
    words,
)


def labels(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), label=pa.int32())


def generate_document_text(doc_id: int) -> str:
    if doc_id % 4 == 1:
        return " ".join(f"{word}***" for word in words(doc_id, 50))
    if doc_id % 4 == 3:
        return " ".join(f"{word} " * 10 for word in words(doc_id, 5))
    return generate_text(doc_id, 50)


def test_ftrl_updates_match_reference():
    rng = random.Random(7)
    ftrl = FtrlOptimizer(alpha=0.3, beta=1.0, l1=0.4, l2=0.2)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6

    def compute_weight(i: int) -> float:
        thresholded = 0 if abs(z[i]) <= ftrl.l1 else z[i] - math.copysign(ftrl.l1, z[i])
        return -thresholded / ((ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2)

    for _ in range(200):
        example = {i: rng.random() for i in rng.sample(range(6), 3)}
        label, weights = int(0 in example), {i: compute_weight(i) for i in example}
        error = (
            1 / (1 + math.exp(-sum(weights[i] * x for i, x in example.items()))) - label
        )
        for i, x in example.items():
            z[i] += (
                error * x
                - (math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i]))
                / ftrl.alpha
                * weights[i]
            )
            n[i] += (error * x) ** 2
        ftrl.update(
            state, np.array(list(example)), np.array(list(example.values())), label
        )
    assert ftrl.weights(*state) == pytest.approx([compute_weight(i) for i in range(6)])


def test_vectors_are_l2_normalized_and_independent_of_other_rows():
    texts = [b"one two two", b"two, three", b"", b"three"]
    row_indices, feature_indices, values = HashingVectorizer().of(TextBlock(texts))
    assert np.bincount(row_indices, values**2) == pytest.approx([2, 2, 1, 2])
    for i, text in enumerate(texts):
        assert (
            feature_indices[row_indices == i].tolist()
            == HashingVectorizer().of(TextBlock([text])).feature.tolist()
        )


def test_classifies_held_out_texts_and_scores_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "EXAMPLES_PER_SHARD", 100)
    rows = [
        *((i, generate_document_text(i)) for i in range(400)),
        (500, generate_text(1, 50_000)),
        *EDGE_CASE_ROWS,
    ]
    label_rows = [(i, 1 - i % 2) for i in range(300)]
    label_rows += [(0, 1), (2, 0), (4, None), (None, 1), (9001, 1), (9005, 0), (777, 0)]
    documents = create_corpus(spark, rows, "label", "score")
    classifier = train_classifier(documents, labels(spark, label_rows))
    scored = classifier.score(documents).collect()
    scores = dict(scored)
    assert len(scored) == len(rows) and all(0 <= score <= 1 for _, score in scored)
    assert sum((scores[i] >= 0.5) == (i % 2 == 0) for i in range(300, 400)) >= 98
    assert scores[500] > 0.5 and scores[9001] == scores[9002] == scores[9003]
    assert np.count_nonzero(classifier.weights) < 2_000

    retrained = train_classifier(documents.repartition(3), labels(spark, label_rows))
    assert retrained.weights == pytest.approx(classifier.weights)


def test_max_examples_limits_training_sample(spark):
    documents = create_corpus(spark, [(i, f"word{i}") for i in range(50)])
    labels_df = labels(spark, [(i, 1) for i in range(99)])
    classifier = train_classifier(
        documents, labels_df, max_examples=7, ftrl=FtrlOptimizer(l1=0, epochs=1)
    )
    assert np.count_nonzero(classifier.weights) == 1 + 7


def test_scores_default_to_half_without_training_examples(spark):
    classifier = train_classifier(create_corpus(spark, []), labels(spark, []))
    assert classifier.score(create_corpus(spark, [])).count() == 0
    assert {
        row.score
        for row in classifier.score(create_corpus(spark, EDGE_CASE_ROWS)).collect()
    } == {0.5}


def reference_vector(text: str, bits: int) -> np.ndarray:
    """Return a dense vector of hashed unigram and bigram features. Assumes no consecutive repeated words."""
    tokens = re.findall(r"\w+|[^\w\s]+", text)
    vector = np.zeros(1 << bits)
    for ngram, count in Counter([*zip(tokens), *zip(tokens, tokens[1:])]).items():
        [ngram_hash] = (
            Words(TextBlock([" ".join(ngram).encode()]), PUNCTUATION_ISOLATED)
            .ngrams(len(ngram))[2]
            .tolist()
        )
        vector[max(1, ngram_hash >> 64 - bits)] += count
    return np.append(1, vector[1:] / max(1, np.linalg.norm(vector)))


def test_scores_match_dense_per_shard_training(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "EXAMPLES_PER_SHARD", 10)
    rng = random.Random(8)
    ftrl = FtrlOptimizer(epochs=2)
    bits = 8
    texts = [
        "",
        *(
            " ".join(rng.sample("Good good poor text !! ? of it".split(), 5))
            for _ in range(29)
        ),
    ]
    documents = create_corpus(spark, enumerate(texts))
    targets = [int("!!" not in text) for text in texts]
    vectors, state = [reference_vector(text, bits) for text in texts], np.zeros(
        (2, 1 << bits)
    )
    for epoch in range(ftrl.epochs):
        shard_states = [state.copy() for _ in range(3)]
        training_order = documents.select(
            xxhash64("doc_id", lit(epoch)), pmod(xxhash64("doc_id"), 3), "doc_id"
        )
        for _, shard, doc_id in sorted(training_order.collect()):
            ftrl.update(
                shard_states[shard],
                np.arange(1 << bits),
                vectors[doc_id],
                targets[doc_id],
            )
        state = np.mean(shard_states, axis=0)
    classifier = train_classifier(
        documents,
        labels(spark, enumerate(targets)),
        features=HashingVectorizer(bits=bits),
        ftrl=ftrl,
    )
    expected = [
        1 / (1 + math.exp(-vector @ ftrl.weights(*state))) for vector in vectors
    ]
    assert [
        score for _, score in sorted(classifier.score(documents).collect())
    ] == pytest.approx(expected)
