"""Deep-shallow suffix sorting (Manzini and Ferragina 2004) for the buckets in a single task.

Multikey quicksort orders suffixes by their first few bytes. It is slow on long common prefixes, so remaining ties
are resolved with blind tries, which read each suffix in full only once. Both steps are vectorized across all
groups with NumPy.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fundflow.llm.arrays import (
    sliding_64bit_view,
    in_repeated_run,
    run_starts,
    find_runs,
)

SHALLOW_BYTES = 24
# Batch size for full suffix comparisons. They copy the suffixes, so this limits memory use.
_COMPARISONS = 2048


def sort_suffixes(
    data: bytes, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their bucket and then by their first ``depth`` bytes.

    Returns the suffix array, as indexes into ``starts``, and a mask of entries that differ from the previous one.
    Every suffix must be at least ``depth`` bytes long.
    """
    order = np.argsort(buckets, kind="stable")
    group_starts = run_starts(buckets[order])
    _multikey_quicksort(
        data, starts, order, group_starts, min(SHALLOW_BYTES, depth - depth % 8)
    )
    tied = np.flatnonzero(in_repeated_run(group_starts))
    if len(tied):
        ranks = _BlindTries(
            data, starts[order[tied]], group_starts[tied], depth
        ).ranks()
        sort_idx = np.argsort(ranks, kind="stable")
        order[tied], group_starts[tied] = order[tied][sort_idx], run_starts(
            ranks[sort_idx]
        )
    return order, group_starts


def _multikey_quicksort(
    data: bytes,
    starts: np.ndarray,
    order: np.ndarray,
    group_starts: np.ndarray,
    depth: int,
) -> None:
    """Refine ``order`` and the ``group_starts`` mask in place until each group shares a ``depth``-byte prefix.

    Keys are eight bytes wide. Each group is partitioned three ways around the key of its middle suffix, and only
    the partition equal to the pivot advances to the next key (Bentley and Sedgewick 1997).
    """
    key_view = sliding_64bit_view(data, ">u8")
    active = np.arange(len(order))
    prefix_lengths = np.zeros(len(order), np.int64)
    while True:
        needs_sort = in_repeated_run(group_starts[active]) & (prefix_lengths < depth)
        active = active[needs_sort]
        prefix_lengths = prefix_lengths[needs_sort]
        if not len(active):
            return
        group_offsets, sizes = find_runs(group_starts[active])
        keys = key_view[starts[order[active]] + prefix_lengths].astype(np.uint64)
        pivot = np.repeat(keys[group_offsets + sizes // 2], sizes)
        partition_ids = (
            np.repeat(3 * group_offsets, sizes) + (keys >= pivot) + (keys > pivot)
        )
        sort_idx = np.argsort(partition_ids, kind="stable")
        order[active], group_starts[active] = order[active[sort_idx]], run_starts(
            partition_ids[sort_idx]
        )
        prefix_lengths += 8 * (keys[sort_idx] == pivot)


class _BlindTries:
    """One binary blind (Patricia) trie per group of suffixes. A node stores only the bit position it branches on.

    Inserting suffix ``i`` creates node ``i``, whose children are in ``links[2 * i]`` and ``links[2 * i + 1]``. Root
    links are stored after the child links. A link holds a node index, or ``~i`` for the leaf of suffix ``i``.
    """

    def __init__(
        self, data: bytes, starts: np.ndarray, group_starts: np.ndarray, depth: int
    ):
        self.data = np.frombuffer(data, np.uint8)
        self.starts = starts
        self.n_bits = 8 * depth
        self.prefixes = sliding_window_view(self.data, depth)
        self.heads, sizes = find_runs(group_starts)
        self.links = np.concatenate([np.zeros(2 * len(starts), np.int64), ~self.heads])
        self.roots = 2 * len(starts) + np.arange(len(self.heads))
        self.branch_bit = np.zeros(len(starts), np.int64)
        self.n_leaves = np.zeros(len(starts), np.int64)
        self.leaf = np.arange(len(starts))
        groups = np.arange(len(sizes))
        for offset in range(1, sizes.max()):
            groups = groups[sizes[groups] > offset]
            self._insert(self.heads[groups] + offset, self.roots[groups])

    def ranks(self) -> np.ndarray:
        """Return the sort rank of each suffix. Equal suffixes within a group share a rank."""
        ranks = np.zeros(len(self.starts), np.int64)
        nodes = self.links[self.roots]
        min_ranks = self.heads
        while len(nodes):
            is_leaf = nodes < 0
            ranks[~nodes[is_leaf]] = min_ranks[is_leaf]
            nodes = nodes[~is_leaf]
            min_ranks = min_ranks[~is_leaf]
            left = self.links[2 * nodes]
            right = self.links[2 * nodes + 1]
            nodes = np.concatenate([left, right])
            min_ranks = np.concatenate([min_ranks, min_ranks + self._size(left)])
        return ranks[self.leaf]

    def _insert(self, suffixes: np.ndarray, roots: np.ndarray) -> None:
        """Insert one suffix into each given trie. A blind search finds the leaf with the longest common prefix."""
        nearest = ~self.links[
            self._descend(suffixes, roots, np.full(len(suffixes), self.n_bits))
        ]
        mismatch_bits = np.concatenate(
            [
                self._first_difference(
                    suffixes[i : i + _COMPARISONS], nearest[i : i + _COMPARISONS]
                )
                for i in range(0, len(suffixes), _COMPARISONS)
            ]
        )
        is_duplicate = mismatch_bits == self.n_bits
        self.leaf[suffixes[is_duplicate]] = nearest[is_duplicate]
        suffixes, mismatch_bits = suffixes[~is_duplicate], mismatch_bits[~is_duplicate]
        slots = self._descend(
            suffixes, roots[~is_duplicate], mismatch_bits, adding=True
        )
        side = self._bit(suffixes, mismatch_bits)
        siblings = self.links[slots]
        self.links[2 * suffixes + side], self.links[2 * suffixes + 1 - side] = (
            ~suffixes,
            siblings,
        )
        self.branch_bit[suffixes], self.n_leaves[suffixes] = (
            mismatch_bits,
            self._size(siblings) + 1,
        )
        self.links[slots] = suffixes

    def _descend(
        self,
        suffixes: np.ndarray,
        roots: np.ndarray,
        limits: np.ndarray,
        adding: bool = False,
    ) -> np.ndarray:
        """Return the link index where each suffix reaches a leaf or a node branching at or after its bit limit."""
        slots = roots.copy()
        active = np.arange(len(roots))
        while len(active):
            nodes = self.links[slots[active]]
            can_descend = (nodes >= 0) & (self.branch_bit[nodes] < limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = 2 * nodes + self._bit(
                suffixes[active], self.branch_bit[nodes]
            )
            if adding:
                self.n_leaves[nodes] += 1
        return slots

    def _first_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the first differing bit position for each pair of suffixes, or ``n_bits`` if they are equal."""
        left = self.starts[left]
        right = self.starts[right]
        byte_offset = (self.prefixes[left] != self.prefixes[right]).argmax(axis=1)
        xor = self.data[left + byte_offset] ^ self.data[right + byte_offset]
        bit_offset = np.unpackbits(xor).reshape(-1, 8).argmax(axis=1)
        return np.where(xor == 0, self.n_bits, 8 * byte_offset + bit_offset)

    def _bit(self, suffixes: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
        return (
            self.data[self.starts[suffixes] + (bit_offsets >> 3)]
            >> (7 - (bit_offsets & 7))
        ) & 1

    def _size(self, links: np.ndarray) -> np.ndarray:
        return np.where(links < 0, 1, self.n_leaves[links])
