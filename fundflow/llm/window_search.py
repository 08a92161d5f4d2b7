"""Task-local sliding-window search that matches passage-sized text windows to passages by SimHash."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa

from fundflow.llm.arrays import from_bits, running_sum, to_bits, expand_lengths
from fundflow.llm.bloom import BloomFilter
from fundflow.llm.documents import DOC_KEY, DOC_KEY_FIELD
from fundflow.llm.passages import MatchConfig, extract_normalized_words
from fundflow.llm.texts import iter_text_blocks

EXCERPT_SCHEMA = f"{DOC_KEY_FIELD}, offset bigint, text binary, known array<bigint>"
MATCH_ARROW_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "distance": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
MATCH_SCHEMA = f"{DOC_KEY_FIELD}, item_id bigint, similarity double, distance int, start bigint, end bigint"

_FILTER_BITS = 24
_WINDOW_BATCH_SIZE = 4096


def cut_excerpts(
    batches: Iterable[pa.RecordBatch],
    bloom: BloomFilter,
    sizes: Mapping[int, Collection[int]],
    min_similarity: float,
) -> Iterator[pa.RecordBatch]:
    """Yield the span of each text that covers all its candidate windows, as ``EXCERPT_SCHEMA``. Most texts have none.

    ``bloom`` holds the shingles of all passages, and ``sizes`` maps words per shingle to the passages' shingle counts.
    An excerpt starts at byte ``offset`` of its text, and ``known`` lists the text's shingles that pass the filter.
    """
    for batch, block in iter_text_blocks(batches):
        words, starts, ends, bloom_hits = (
            extract_normalized_words(block),
            block.ends.copy(),
            block.starts.copy(),
            [],
        )
        for n, shingle_counts in sizes.items():
            text_idx, first_word, shingles = words.ngrams(n)
            hits = bloom.find(shingles)
            bloom_hits.append(
                (
                    np.searchsorted(text_idx[hits], np.arange(len(batch) + 1)),
                    shingles[hits].view(np.int64),
                )
            )
            for _, windows in _iter_candidates_by_size(
                text_idx, hits, shingle_counts, min_similarity
            ):
                first, last = windows[:, 0], windows[:, 1] - 1
                np.minimum.at(starts, text_idx[first], words.starts[first_word[first]])
                np.maximum.at(
                    ends, text_idx[first], words.ends[first_word[last] + n - 1]
                )
        if len(candidates := np.flatnonzero(starts < ends)):
            hits = [
                np.unique(
                    np.concatenate(
                        [
                            hashes[bounds[i] : bounds[i + 1]]
                            for bounds, hashes in bloom_hits
                        ]
                    )
                )
                for i in candidates
            ]
            yield pa.record_batch(
                {
                    DOC_KEY: batch[DOC_KEY].take(candidates),
                    "offset": (starts - block.starts)[candidates],
                    "text": pa.array(
                        [block.data[starts[i] : ends[i]] for i in candidates],
                        pa.binary(),
                    ),
                    "known": pa.array(hits, pa.list_(pa.int64())),
                }
            )


def search_excerpts(
    excerpts: pa.Table, passages: pa.Table, config: MatchConfig
) -> pa.Table:
    """Return the best window for each matching excerpt and passage, as ``MATCH_SCHEMA``."""
    results = []
    shingle_words = passages["shingle_words"].to_numpy()
    for n in np.unique(shingle_words).tolist() if len(excerpts) else []:
        results += _PassageSearcher(
            passages.filter(shingle_words == n), n, config
        ).search(excerpts.to_batches())
    return pa.Table.from_batches(
        results, MATCH_ARROW_SCHEMA.insert(0, pa.field(DOC_KEY, excerpts[DOC_KEY].type))
    )


class HammingIndex:
    """An index for finding all stored 64-bit fingerprints within Hamming distance ``radius`` of a query.

    When split into ``n_blocks``, two such fingerprints have a block that differs in at most ``radius // n_blocks``
    bits. Each stored block is indexed under all values within that distance, so a query needs one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, n_blocks: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self.tables = []
        for mask, flips in self.layout(radius, n_blocks):
            keys = ((fingerprints & mask)[:, None] ^ flips).ravel()
            order = np.argsort(keys)
            self.tables.append(
                (
                    mask,
                    keys[order],
                    (order // len(flips)).astype(np.min_scalar_type(len(fingerprints))),
                )
            )

    @staticmethod
    def layout(radius: int, n_blocks: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
        """Yield each block's bit mask and the XOR masks that flip at most ``radius // n_blocks`` of its bits."""
        for bits in np.array_split(1 << np.arange(64, dtype=np.uint64), n_blocks):
            subsets = (
                itertools.combinations(bits.tolist(), n)
                for n in range(radius // n_blocks + 1)
            )
            yield bits.sum(), np.array(
                [sum(subset) for subset in itertools.chain(*subsets)], np.uint64
            )

    def near(self, queries: np.ndarray) -> list[tuple[int, int, int]]:
        """Return the query index, fingerprint index and Hamming distance of each distinct pair within the radius."""
        pairs = set()
        for mask, keys, postings in self.tables:
            start, end = (
                np.searchsorted(keys, queries & mask, side)
                for side in ("left", "right")
            )
            query_idx, offsets = expand_lengths(end - start)
            stored_idx = postings[start[query_idx] + offsets]
            distance = np.bitwise_count(
                queries[query_idx] ^ self.fingerprints[stored_idx]
            )
            in_range = distance <= self.radius
            pairs.update(
                zip(
                    query_idx[in_range].tolist(),
                    stored_idx[in_range].tolist(),
                    distance[in_range].tolist(),
                )
            )
        return sorted(pairs)


def compute_window_fingerprints(
    shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each ``shingles[start:end]`` from prefix sums. ``starts`` and ``ends`` must be sorted."""
    disjoint_starts = np.maximum(starts, np.concatenate([[0], ends[:-1]]))
    window_idx, offsets = expand_lengths(ends - disjoint_starts)
    bit_counts = np.zeros((len(offsets) + 1, 64), np.int32)
    np.cumsum(
        to_bits(shingles[disjoint_starts[window_idx] + offsets]),
        axis=0,
        out=bit_counts[1:],
    )
    end_idx = np.cumsum(ends - disjoint_starts)
    sizes = ends - starts
    return from_bits(
        2 * (bit_counts[end_idx] - bit_counts[end_idx - sizes]) > sizes[:, None]
    )


class _PassageSearcher:
    """Searches excerpts for passages with shingles of ``n`` words."""

    def __init__(self, passages: pa.Table, n: int, config: MatchConfig):
        self.n = n
        self.matching = config
        self.item_ids = passages["item_id"].to_pylist()
        shingle_lists = passages["shingles"].combine_chunks()
        self.shingles = shingle_lists.flatten().to_numpy().view(np.uint64)
        self.weights = passages["weights"].combine_chunks().flatten().to_numpy()
        sizes = shingle_lists.value_lengths().to_numpy()
        self.bounds = running_sum(sizes)
        passage_shingles = np.split(self.shingles, self.bounds[1:-1])
        fingerprints = np.concatenate(
            [
                from_bits(to_bits(hashes).mean(axis=0) > 0.5)
                for hashes in passage_shingles
            ]
        )
        self.by_size = {}
        for size in np.unique(sizes).tolist():
            indices = np.flatnonzero(sizes == size)
            self.by_size[size] = indices, HammingIndex(
                fingerprints[indices], config.radius, config.hamming_blocks
            )

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the best window for each matching excerpt and passage, as ``MATCH_SCHEMA``."""
        shift = np.uint64(64 - _FILTER_BITS)
        prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
        prefix_filter[self.shingles >> shift] = True
        for batch, block in iter_text_blocks(batches):
            words = extract_normalized_words(block)
            offsets = batch["offset"].to_numpy() - block.starts
            text_idx, first_word, shingles = words.ngrams(self.n)
            hits = np.flatnonzero(prefix_filter[(shingles >> shift).view(np.int64)])
            best = {}
            for passage_idx, start, end, distance in self._candidates(
                shingles, text_idx, hits
            ):
                similarity = self._similarity(passage_idx, shingles[start:end])
                key = (text_idx[start], passage_idx)
                if similarity >= self.matching.min_similarity and (
                    key not in best or similarity > best[key][1]
                ):
                    last_word = first_word[end - 1] + self.n - 1
                    span = (
                        np.array(
                            [words.starts[first_word[start]], words.ends[last_word]]
                        )
                        + offsets[key[0]]
                    )
                    best[key] = (
                        self.item_ids[passage_idx],
                        similarity,
                        distance,
                        *span.tolist(),
                    )
            if best:
                matches = pa.record_batch(list(zip(*best.values())), MATCH_ARROW_SCHEMA)
                yield matches.add_column(
                    0, DOC_KEY, batch[DOC_KEY].take([row_idx for row_idx, _ in best])
                )

    def _candidates(
        self, shingles: np.ndarray, text_idx: np.ndarray, hits: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield ``(passage_idx, start, end, distance)`` for each passage-sized window within the Hamming radius."""
        for size, windows in _iter_candidates_by_size(
            text_idx, hits, self.by_size, self.matching.min_similarity
        ):
            passage_indices, index = self.by_size[size]
            for batch_start in range(0, len(windows), _WINDOW_BATCH_SIZE):
                starts, ends = windows[batch_start : batch_start + _WINDOW_BATCH_SIZE].T
                for window_idx, stored_idx, distance in index.near(
                    compute_window_fingerprints(shingles, starts, ends)
                ):
                    yield passage_indices[stored_idx], starts[window_idx], ends[
                        window_idx
                    ], distance

    def _similarity(self, passage_idx: int, window: np.ndarray) -> float:
        """Compute the weighted multiset Jaccard similarity. Window shingles not in the passage have weight 1."""
        passage_slice = slice(self.bounds[passage_idx], self.bounds[passage_idx + 1])
        unmatched = Counter(window.tolist())
        shared_weight = 0.0
        n_shared = 0
        weights = self.weights[passage_slice].tolist()
        for shingle, weight in zip(self.shingles[passage_slice].tolist(), weights):
            if unmatched.get(shingle):
                unmatched[shingle] -= 1
                shared_weight = shared_weight + weight
                n_shared = n_shared + 1
        return round(shared_weight / (sum(weights) + len(weights) - n_shared), 12)


def _iter_candidates_by_size(
    text_idx: np.ndarray, hits: np.ndarray, sizes: Iterable[int], min_similarity: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each size with its :func:`_find_candidate_windows` result, if any. ``text_idx`` maps shingles to texts."""
    text_starts, text_ends = (
        np.searchsorted(text_idx, text_idx[hits], side) for side in ("left", "right")
    )
    for size in sizes:
        min_hits = max(1, math.floor(min_similarity * size))
        if min_hits <= len(hits) and len(
            windows := _find_candidate_windows(
                hits, text_starts, text_ends, size, min_hits
            )
        ):
            yield size, windows


def _find_candidate_windows(
    hits: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
    size: int,
    min_hits: int,
) -> np.ndarray:
    """Return ``(start, end)`` for each window of ``size`` that covers at least ``min_hits`` positions in ``hits``.

    No other window could pass verification, so skipping them does not affect results. A text shorter than ``size`` is
    one window. Each window is generated once, from the first hit it contains.
    """
    n = max(0, len(hits) - min_hits + 1)
    first_hit = hits[:n]
    last_hit = hits[min_hits - 1 :]
    text_starts = text_starts[:n]
    text_ends = text_ends[:n]
    after_previous_hit = np.concatenate([[0], hits + 1])[:n]
    min_start = np.maximum.reduce(
        [last_hit - size + 1, after_previous_hit, text_starts]
    )
    max_start = np.minimum(first_hit, np.maximum(text_ends - size, text_starts))
    hit_idx, offsets = expand_lengths(
        np.maximum(max_start - min_start + 1, 0) * (last_hit < text_ends)
    )
    starts = min_start[hit_idx] + offsets
    return np.column_stack([starts, np.minimum(starts + size, text_ends[hit_idx])])
