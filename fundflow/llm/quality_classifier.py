"""A document classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al. 2013) uses per-feature learning rates, and its L1 term produces sparse
weights. Shards of the training set are trained in parallel, and their optimizer states are averaged after each
epoch (McDonald, Hall and Mann 2010). Feature hashing keeps the model size independent of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, lit, pmod, xxhash64

from fundflow.llm.arrays import run_starts
from fundflow.llm.documents import DOC_KEY, get_keyed_bytes
from fundflow.llm.expressions import text_or_empty
from fundflow.llm.texts import PUNCTUATION_ISOLATED, TextBlock, Words, iter_text_blocks
from fundflow.operators.sizing import fits_broadcast
from fundflow.scratch import materialize, release

EXAMPLES_PER_SHARD = 5_000
# Replaces a word that repeats the previous one, so repetition is learned as one feature rather than per word.
_REPEAT_MARKER = np.uint64(1)


class SparseRows(NamedTuple):
    """Sparse feature vectors in coordinate (COO) format, sorted by ``row``."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class HashingVectorizer:
    """Hashes word n-grams up to ``max_ngram`` into L2-normalised count vectors of ``2 ** bits`` features.

    Case is preserved and punctuation runs are separate tokens, as both are strong quality signals. Feature 0 is the
    intercept, which is 1 for every text.
    """

    max_ngram: int = 2
    bits: int = 18

    def of(self, block: TextBlock) -> SparseRows:
        """Return the feature vector of each text in ``block``."""
        words = Words(block, PUNCTUATION_ISOLATED)
        words.hashes[
            ~run_starts(words.hashes) & ~run_starts(block.text_at(words.starts))
        ] = _REPEAT_MARKER
        flat_indices = [np.arange(len(block.starts)) << self.bits]
        for n in range(1, self.max_ngram + 1):
            text_indices, _, hashes = words.ngrams(n)
            flat_indices.append(
                text_indices << self.bits
                | np.maximum((hashes >> np.uint64(64 - self.bits)).view(np.int64), 1)
            )
        unique_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        row = unique_indices >> self.bits
        feature = unique_indices & ((1 << self.bits) - 1)
        norms = np.sqrt(np.maximum(np.bincount(row, counts**2) - 1, 1))
        return SparseRows(
            row, feature, np.where(feature == 0, 1.0, counts / norms[row])
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer with learning rate ``alpha / (beta + sqrt(n))``, L1/L2 penalties and an epoch count.

    The state has two rows: each feature's adjusted gradient sum ``z`` and its sum of squared gradients ``n``.
    """

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.1
    l2: float = 0.1
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def update(
        self, state: np.ndarray, feature: np.ndarray, value: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place with one training example."""
        z, n = state[:, feature]
        weights = self.weights(z, n)
        gradient = (_sigmoid((weights * value).sum()) - label) * value
        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha
        state[:, feature] = z + gradient - sigma * weights, n + gradient**2


@dataclass(frozen=True, eq=False)
class Classifier:
    """A trained logistic regression model with one weight per hashed feature."""

    features: HashingVectorizer
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each input row without a shuffle.

        The score depends only on the text. Null and empty texts are scored on the intercept alone.
        """
        vectorizer, weights = self.features, self.weights

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, block in iter_text_blocks(batches):
                row, feature, value = vectorizer.of(block)
                margins = np.bincount(row, weights[feature] * value)
                yield pa.record_batch(
                    {"doc_id": batch[DOC_KEY].field("id"), "score": _sigmoid(margins)}
                )

        return get_keyed_bytes(documents).mapInArrow(
            score_batches, "doc_id bigint, score double"
        )


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    features: HashingVectorizer = HashingVectorizer(),
    ftrl: FtrlOptimizer = FtrlOptimizer(),
) -> Classifier:
    """Fit a classifier to ``labels`` (``doc_id``, ``label`` of 0 or 1).

    Training uses at most ``max_examples`` labelled ids, sampled deterministically by hash. Null ids and labels are
    ignored. Multiple labels for an id are averaged, and an id with multiple texts uses the first in sort order.
    If there are no training examples, every score is 0.5.
    """
    examples = _build_training_set(documents, labels, max_examples)
    n_shards = max(1, math.ceil(examples.count() / EXAMPLES_PER_SHARD))
    sharded = examples.withColumn(
        "shard", pmod(xxhash64("doc_id"), n_shards)
    ).repartition(n_shards, "shard")
    state = np.zeros((2, 1 << features.bits))
    for epoch in range(ftrl.epochs):
        epoch_examples = sharded.sortWithinPartitions(
            "shard", xxhash64("doc_id", lit(epoch))
        )
        train_partition = partial(
            _train_shards, start=state, features=features, ftrl=ftrl
        )
        deltas = epoch_examples.mapInArrow(
            train_partition, "feature bigint, z double, n double"
        )
        # Collects at most one row per feature to the driver.
        delta_sums = (
            deltas.groupBy("feature")
            .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
            .toArrow()
        )
        state[:, delta_sums["feature"].to_numpy()] += (
            np.array([delta_sums["z"], delta_sums["n"]]) / n_shards
        )
    release(examples)
    return Classifier(features, ftrl.weights(*state))


def _build_training_set(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample and materialize the training set: ``doc_id``, ``label`` and binary ``text``."""
    mean_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    matched_labels = mean_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sample = materialize(
        matched_labels.orderBy(xxhash64("doc_id", lit("sample")), "doc_id").limit(
            max_examples
        )
    )
    texts = documents.select(
        "doc_id", text_or_empty("text").cast("binary").alias("text")
    )
    joined = texts.join(
        broadcast(sample) if fits_broadcast(sample) else sample.hint("merge"), "doc_id"
    )
    return materialize(
        joined.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )


def _train_shards(
    batches: Iterator[pa.RecordBatch],
    start: np.ndarray,
    features: HashingVectorizer,
    ftrl: FtrlOptimizer,
) -> Iterator[pa.RecordBatch]:
    """Train each shard in the partition for one epoch from state ``start`` and yield the summed state deltas."""
    delta = np.zeros_like(start)
    state = start
    current_shard = None
    for batch, block in iter_text_blocks(batches):
        row, feature, value = features.of(block)
        offsets = np.searchsorted(row, np.arange(len(batch) + 1))
        for begin, end, shard, label in zip(
            offsets, offsets[1:], batch["shard"].tolist(), batch["label"].tolist()
        ):
            if shard != current_shard:
                delta += state - start
                state, current_shard = start.copy(), shard
            ftrl.update(state, feature[begin:end], value[begin:end], label)
    delta += state - start
    updated_features = np.flatnonzero(delta[1])
    yield pa.record_batch(
        {
            "feature": updated_features,
            "z": delta[0, updated_features],
            "n": delta[1, updated_features],
        }
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
