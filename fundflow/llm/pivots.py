"""Selection of the rare bigrams used to index each word, vectorized within a task.

Bigrams are globally ordered by ascending frequency. A word's *prefix* is its first three bigrams in that order, and
its *pivots* are two non-overlapping prefix bigrams (Deng, Li and Feng 2014). A single edit cannot affect both
pivots, so for two words at edit distance 1, the one whose prefix ends earlier has a pivot in the other's prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundflow.llm.arrays import mix_hash, running_sum, expand_lengths

GRAM_SIZE = 2
N_PIVOTS = 2
PREFIX_LENGTH = GRAM_SIZE * (N_PIVOTS - 1) + 1
# Bigrams are counted and ordered by hash bucket, so the frequency table has a fixed size for any alphabet.
N_CODES = 1 << 16

GRAM_COUNTS_SCHEMA = "code bigint, count bigint"
PREFIX_GRAMS_SCHEMA = (
    "word string, n bigint, gram int, place int, is_pivot boolean, last_gram int"
)

_INFINITE_COST = np.inf


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each bigram code in a partition's ``word`` column, yielding ``GRAM_COUNTS_SCHEMA`` rows."""
    counts = np.zeros(N_CODES, np.int64)
    for batch in batches:
        counts += np.bincount(_extract_bigrams(batch["word"])[2], minlength=N_CODES)
    yield pa.record_batch({"code": np.flatnonzero(counts), "count": counts[counts > 0]})


def prefix_grams(
    batches: Iterator[pa.RecordBatch], counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a ``PREFIX_GRAMS_SCHEMA`` row per bigram in each word's prefix, given the ``counts`` of all codes.

    ``gram`` is the bigram's rank, ``place`` its zero-based position, and ``last_gram`` the last rank in the prefix.
    Words too short to have both pivots produce no rows.
    """
    ranks = np.argsort(np.argsort(counts, kind="stable"))
    costs = np.append(np.sort(counts), _INFINITE_COST)
    for batch in batches:
        # An edit adds up to two bigrams, which can push a duplicate of the last prefix bigram two slots past the prefix.
        grams, positions = _select_rarest_bigrams(
            batch["word"], ranks, PREFIX_LENGTH + GRAM_SIZE
        )
        is_pivot = np.zeros(grams.shape, bool)
        is_pivot[:, :PREFIX_LENGTH] = select_min_cost_disjoint_bigrams(
            positions[:, :PREFIX_LENGTH], costs[grams[:, :PREFIX_LENGTH]], N_PIVOTS
        )
        last_gram = grams[:, PREFIX_LENGTH - 1]
        word_idx, slot = np.nonzero(
            (grams <= last_gram[:, None]) & (last_gram < N_CODES)[:, None]
        )
        gram_cols = {
            "gram": grams[word_idx, slot],
            "place": positions[word_idx, slot],
            "is_pivot": is_pivot[word_idx, slot],
        }
        word_cols = {name: batch[name].take(word_idx) for name in ("word", "n")}
        yield pa.record_batch(
            {**word_cols, **gram_cols, "last_gram": last_gram[word_idx]}
        )


def select_min_cost_disjoint_bigrams(
    positions: np.ndarray, costs: np.ndarray, n_select: int
) -> np.ndarray:
    """Return a mask of the ``n_select`` non-overlapping bigrams with the lowest total cost in each row, if any exist.

    Uses dynamic programming over bigrams sorted by ``positions``. ``best[k, i]`` is the minimum cost of selecting
    ``k`` of the first ``i``: either skip the last one, or add its cost to the best ``k - 1`` that end before it.
    """
    rows = np.arange(len(positions))
    n_grams = positions.shape[1]
    order = np.argsort(positions, axis=1, kind="stable")
    positions, costs = (
        np.take_along_axis(values, order, axis=1) for values in (positions, costs)
    )
    n_before = (positions[:, None, :] + GRAM_SIZE <= positions[:, :, None]).sum(axis=2)
    best = np.full((n_select + 1, n_grams + 1, len(rows)), _INFINITE_COST)
    best[0] = 0
    for k in range(1, n_select + 1):
        for i in range(n_grams):
            best[k, i + 1] = np.minimum(
                best[k, i], costs[:, i] + best[k - 1, n_before[:, i], rows]
            )

    mask = np.zeros(positions.shape, bool)
    k = np.where(best[-1, -1] < _INFINITE_COST, n_select, 0)
    n_eligible = np.full(len(rows), n_grams)
    for i in reversed(range(n_grams)):
        is_selected = (i < n_eligible) & (best[k, i + 1, rows] < best[k, i, rows])
        mask[rows, order[:, i]] = is_selected
        k = k - is_selected
        n_eligible = np.where(is_selected, n_before[:, i], n_eligible)
    return mask


def to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``words`` and the length of each word."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
        0
    ].as_py()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return code_points.astype(np.uint64), pc.utf8_length(words).to_numpy().astype(
        np.int64
    )


def _extract_bigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, position within the word and hash code of every bigram in ``words``, in order."""
    code_points, lengths = to_code_points(words)
    word_idx, gram_pos = expand_lengths(np.maximum(lengths - 1, 0))
    starts = running_sum(lengths)[word_idx] + gram_pos
    return (
        word_idx,
        gram_pos,
        (
            mix_hash(code_points[starts] << np.uint64(32) | code_points[starts + 1])
            % np.uint64(N_CODES)
        ).astype(np.int64),
    )


def _select_rarest_bigrams(
    words: pa.Array, ranks: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranks and positions of each word's first ``n`` bigrams, ordered by rank and then position.

    Ranks are padded with ``N_CODES``.
    """
    word_idx, gram_pos, codes = _extract_bigrams(words)
    order = np.argsort(word_idx * N_CODES + ranks[codes], kind="stable")
    # Sorting keeps each word's bigrams contiguous, so ``gram_pos`` also indexes them in sorted order.
    in_top_n = gram_pos < n
    grams = np.full((len(words), n), N_CODES, np.int32)
    positions = np.zeros((len(words), n), np.int32)
    grams[word_idx[in_top_n], gram_pos[in_top_n]] = ranks[codes[order[in_top_n]]]
    positions[word_idx[in_top_n], gram_pos[in_top_n]] = gram_pos[order[in_top_n]]
    return grams, positions
