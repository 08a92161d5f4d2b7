"""Estimate the accuracy of noisy labelling rules from their votes alone (Dawid and Skene 1979; Ratner et al. 2016).

Each row has a latent label, good or bad. A rule either abstains or votes, and each vote is correct with a
rule-specific probability, independently of the other rules.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, exp, lit, posexplode, when

from fundflow.scratch import materialize, released_afterwards

GOOD, ABSTAIN, BAD = 1, 0, -1
# Collect up to this many vote patterns to the driver to avoid a Spark job per iteration. The result is the same.
FETCHED_PATTERNS = 100_000

# Smooth every estimate with this many pseudo-observations at this rate, to stabilize it on small datasets.
_PRIOR_ROWS, _PRIOR_RATE = 10.0, 0.8
_TOLERANCE, _MAX_ITERATIONS = 1e-9, 500


@dataclass(frozen=True)
class LabelModel:
    """The class prior (fraction of good rows) and the accuracy of each rule when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a row with these votes is good."""
        evidence = sum(
            vote * _log_odds(accuracy) for vote, accuracy in zip(votes, self.accuracies)
        )
        return float(_logistic(_log_odds(self.good_share) + evidence))

    def posterior(self, votes: Column) -> Column:
        """Compute :meth:`probability` for a column of vote arrays."""
        evidence = sum(
            (
                votes[i] * _log_odds(accuracy)
                for i, accuracy in enumerate(self.accuracies)
            ),
            lit(0.0),
        )
        return 1 / (1 + exp(-_log_odds(self.good_share) - evidence))


def fit_label_model(df: DataFrame, votes: Column, n_rules: int) -> LabelModel:
    """Fit the model to the ``votes`` of all rows in ``df`` by expectation-maximization.

    Rows with identical votes are equivalent to the model, so Spark counts the vote patterns in one pass and EM
    iterates on those counts. Any number of rules is supported.
    """
    with released_afterwards():
        patterns = materialize(df.groupBy(votes.alias("votes")).count())
        if patterns.count() <= FETCHED_PATTERNS:
            collected = np.array(
                sorted([n, *pattern] for pattern, n in patterns.collect())
            ).reshape(-1, 1 + n_rules)
            e_step = partial(_e_step_local, collected[:, 1:], collected[:, 0])
        else:
            e_step = partial(_e_step_distributed, patterns)
        model = LabelModel(_PRIOR_RATE, (_PRIOR_RATE,) * n_rules)
        for _ in range(_MAX_ITERATIONS):
            good_share, *accuracies = (
                _smoothed_rate(successes, trials) for successes, trials in e_step(model)
            )
            # Ignore rules that are worse than chance instead of inverting them, to prevent label switching.
            previous, model = model, LabelModel(
                good_share, tuple(max(0.5, accuracy) for accuracy in accuracies)
            )
            if (
                math.dist(
                    (previous.good_share, *previous.accuracies),
                    (good_share, *model.accuracies),
                )
                < _TOLERANCE
            ):
                break
    return model


def _e_step_local(
    votes: np.ndarray, counts: np.ndarray, model: LabelModel
) -> list[tuple[float, float]]:
    """Return expected counts under ``model``: (good rows, all rows), then (correct votes, votes cast) for each rule."""
    p_good = _logistic(
        _log_odds(model.good_share)
        + votes @ np.array(list(map(_log_odds, model.accuracies)))
    )
    n_correct = (counts * p_good) @ (votes == GOOD) + (counts * (1 - p_good)) @ (
        votes == BAD
    )
    return [
        (float(counts @ p_good), float(counts.sum())),
        *zip(n_correct.tolist(), (counts @ (votes != ABSTAIN)).tolist()),
    ]


def _e_step_distributed(
    patterns: DataFrame, model: LabelModel
) -> list[tuple[float, float]]:
    """Spark version of :func:`_e_step_local`. A prepended dummy rule that always votes ``GOOD`` yields the row counts."""
    with_posterior = patterns.withColumn("good", model.posterior(col("votes")))
    rule_votes = with_posterior.select(
        "count", "good", posexplode(array_prepend("votes", GOOD)).alias("rule", "vote")
    )
    p_correct = (
        when(col("vote") == GOOD, col("good"))
        .when(col("vote") == BAD, 1 - col("good"))
        .otherwise(0)
    )
    totals = rule_votes.groupBy("rule").agg(
        F.sum(col("count") * p_correct), F.sum(col("count") * F.abs("vote"))
    )
    return [(successes, trials) for _, successes, trials in sorted(totals.collect())]


def _logistic(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _smoothed_rate(successes: float, trials: float) -> float:
    return (successes + _PRIOR_ROWS * _PRIOR_RATE) / (trials + _PRIOR_ROWS)


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
