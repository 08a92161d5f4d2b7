"""Search for word pairs at edit distance 1 in posting lists, vectorized within a task.

Words in a list share their first ``head`` and last ``tail`` characters. A single edit leaves one half of the span
between them unchanged, so a list with more than a few words is recursively replaced by sublists keyed on each half.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from fundflow.llm.arrays import (
    in_repeated_run,
    mix_hash,
    run_starts,
    running_sum,
    find_runs,
    expand_lengths,
)
from fundflow.llm.pivots import to_code_points

NEAR_PAIRS_SCHEMA = "word string, n bigint, other string, other_n bigint"
# In lists of up to this many words, each pivot is verified directly against the other words.
VERIFIED_WORDS = 4

_CHARS_PER_BATCH = 1 << 20


def near_in_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield pivot-prefix word pairs at edit distance 1 within each ``list``, as ``NEAR_PAIRS_SCHEMA`` rows.

    The postings must be sorted by ``list``.
    """
    for batch in _align_batches_to_lists(batches):
        postings = batch.filter(in_repeated_run(run_starts(batch["list"].to_numpy())))
        words = _HashedWords(postings["word"])
        for pivot_rows, prefix_rows in _candidates(postings, words):
            is_match = words.one_edit_apart(pivot_rows, prefix_rows)
            columns = [
                postings[name].take(rows[is_match])
                for rows in (pivot_rows, prefix_rows)
                for name in ("word", "n")
            ]
            yield pa.record_batch(columns, ["word", "n", "other", "other_n"])


class _HashedWords:
    """Concatenated code points of a batch of words, with cumulative prefix and suffix hashes."""

    def __init__(self, words: pa.Array):
        self.points, self.lengths = to_code_points(words)
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        word_idx, char_pos = expand_lengths(self.lengths)
        self.forward = running_sum(mix_hash(self.points, 2 * char_pos))
        self.backward = running_sum(
            mix_hash(self.points, 2 * (self.lengths[word_idx] - char_pos) + 1)
        )

    def outer_hashes(
        self, rows: np.ndarray, head: np.ndarray, tail: np.ndarray
    ) -> np.ndarray:
        """Hash the first ``head`` and last ``tail`` characters of each word indexed by ``rows``."""
        starts, ends = self.starts[rows], self.ends[rows]
        return (
            self.forward[starts + head]
            - self.forward[starts]
            + self.backward[ends]
            - self.backward[ends - tail]
        )

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Check for edit distance 1: the words differ, but their common prefix and suffix omit at most one character."""
        min_len = np.minimum(self.lengths[a], self.lengths[b])
        max_len = np.maximum(self.lengths[a], self.lengths[b])
        pair_idx, char_pos = expand_lengths(min_len)

        def get_match_length(origins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            is_equal = (
                self.points[origins[a][pair_idx] + offsets]
                == self.points[origins[b][pair_idx] + offsets]
            )
            return np.minimum.reduceat(
                np.where(is_equal, min_len[pair_idx], char_pos),
                running_sum(min_len)[:-1],
            )

        prefix_len = get_match_length(self.starts, char_pos)
        suffix_len = get_match_length(self.ends - 1, -char_pos)
        return (prefix_len < max_len) & (
            np.minimum(prefix_len + suffix_len, min_len) >= max_len - 1
        )


def _candidates(
    postings: pa.RecordBatch, words: _HashedWords
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split oversized posting lists and yield the row indices of pivot-prefix pairs that still share a list."""
    names = "list", "head", "tail", "base", "is_pivot", "last_gram"
    list_ids, head, tail, base, is_pivot, last_gram = (
        postings[name].to_numpy(zero_copy_only=False) for name in names
    )
    rows, keys, is_base = np.arange(len(postings)), list_ids, words.lengths == base
    while len(rows):
        starts, sizes = find_runs(run_starts(keys))
        list_start, list_size, span = (
            np.repeat(starts, sizes),
            np.repeat(sizes, sizes),
            base[rows] - head - tail,
        )
        # With a one-character span, all words of the same length are within one edit, so splitting would not help.
        should_split = (list_size > VERIFIED_WORDS) & (span > 1)
        probes = np.flatnonzero(~should_split & (list_size > 1) & is_pivot[rows])
        char_offsets = running_sum(list_size[probes] * words.lengths[rows[probes]])[:-1]
        for chunk in np.split(
            probes, np.flatnonzero(run_starts(char_offsets // _CHARS_PER_BATCH))[1:]
        ):
            probe_idx, offset = expand_lengths(list_size[chunk])
            a = rows[chunk][probe_idx]
            b = rows[list_start[chunk][probe_idx] + offset]
            if (
                is_candidate := (a != b)
                & (last_gram[a] <= last_gram[b])
                & (is_base[a] | is_base[b])
            ).any():
                yield a[is_candidate], b[is_candidate]

        rows, head, tail, span = (
            values[should_split] for values in (rows, head, tail, span)
        )
        half = span // 2
        rows, head, tail = (
            np.tile(rows, 2),
            np.append(head + half, head),
            np.append(tail, tail + span - half),
        )
        keys = list_ids[rows].view(np.uint64) + words.outer_hashes(rows, head, tail)
        order = np.argsort(keys)
        rows, head, tail, keys = (values[order] for values in (rows, head, tail, keys))


def _align_batches_to_lists(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no posting list is split across batches."""
    pending = []
    for batch in filter(len, batches):
        list_ids = batch["list"].to_numpy()
        if split_idx := int(np.searchsorted(list_ids, list_ids[-1])):
            yield pa.concat_batches([*pending, batch.slice(0, split_idx)])
            pending = []
        pending.append(batch.slice(split_idx))
    if pending:
        yield pa.concat_batches(pending)
