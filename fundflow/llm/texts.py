"""Vectorized word splitting and hashing for batches of texts within a task."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from fundflow.llm.arrays import (
    sliding_64bit_view,
    mix_hash,
    run_starts,
    running_sum,
    find_runs,
    expand_lengths,
)

# Intermediate arrays are tens of times larger than the text, so Arrow batches are processed in blocks of this size.
BLOCK_BYTES = 1 << 19


def _build_byte_classes(punctuation_class: int) -> bytes:
    """Build a byte lookup table: 0 for ASCII whitespace, ``punctuation_class`` for ASCII punctuation, otherwise 1."""
    overrides = {
        **dict.fromkeys(string.whitespace, 0),
        **dict.fromkeys(string.punctuation, punctuation_class),
    }
    return bytes(overrides.get(chr(code), 1) for code in range(256))


# Word-splitting modes. A word is a run of bytes with the same nonzero class.
PUNCTUATION_DROPPED = _build_byte_classes(0)
PUNCTUATION_ATTACHED = _build_byte_classes(1)
PUNCTUATION_ISOLATED = _build_byte_classes(2)


class TextBlock:
    """Texts concatenated in ``data`` with newlines around each. Text ``i`` is at ``starts[i]:ends[i]``."""

    def __init__(self, texts: Sequence[bytes]):
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        # Pad the buffer so an eight-byte read from any position in a text stays in bounds.
        self.data = b"\n".join([b"", *texts, b"\n" * 8])
        self.ends = np.cumsum(lengths + 1)
        self.starts = self.ends - lengths

    def text_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte offset."""
        return np.searchsorted(self.starts, offsets, "right") - 1


class Words:
    """The ``starts``, ``ends`` and ``hashes`` of a block's words. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    Words are split wherever the byte class changes and at any additional ``split_points``.
    """

    def __init__(
        self,
        block: TextBlock,
        byte_classes: bytes,
        split_points: Sequence[int] | np.ndarray = (),
    ):
        classes = np.frombuffer(block.data.translate(byte_classes), np.uint8)
        is_boundary = run_starts(classes)
        is_boundary[np.asarray(split_points, np.int64)] = True
        boundaries = np.flatnonzero(is_boundary)
        start_idx = np.flatnonzero(classes[boundaries])
        self.starts = boundaries[start_idx]
        self.ends = boundaries[start_idx + 1]
        self.bounds = np.append(
            np.searchsorted(self.starts, block.starts), len(self.starts)
        )
        self.hashes = _hash_ranges(block.data, self.starts, self.ends)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of every word n-gram within each text, in order."""
        text_idx, offsets = expand_lengths(np.maximum(np.diff(self.bounds) - n + 1, 0))
        first_word_idx = self.bounds[text_idx] + offsets
        combined = self.hashes.copy()
        for step in range(1, n):
            combined[:-step] = (
                combined[:-step] * np.uint64(0x100000001B3) + self.hashes[step:]
            )
        return text_idx, first_word_idx, mix_hash(combined[first_word_idx], n)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Split batches with a binary ``text`` column into blocks of about ``BLOCK_BYTES``, keeping each text intact."""
    for batch in batches:
        texts = batch["text"].to_pylist()
        byte_offsets = running_sum(np.fromiter(map(len, texts), np.int64, len(texts)))[
            :-1
        ]
        for start, count in zip(*find_runs(run_starts(byte_offsets // BLOCK_BYTES))):
            yield batch.slice(start, count), TextBlock(texts[start : start + count])


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading eight bytes at a time."""
    n_chunks = (ends - starts + 7) // 8
    range_idx, chunk_idx = expand_lengths(n_chunks)
    offsets = starts[range_idx] + 8 * chunk_idx
    unused_bits = 8 * np.maximum(offsets + 8 - ends[range_idx], 0).astype(np.uint64)
    chunks = sliding_64bit_view(data)[offsets] << unused_bits
    return np.diff(
        running_sum(mix_hash(chunks, ends[range_idx] - offsets))[running_sum(n_chunks)]
    )
