"""Task-level steps of substring deduplication: splitting texts into pieces and suffix-sorting each bucket.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* (minimizer) is one of its first ``reach``
positions and depends only on the window's content. Its *bucket* is a hash of the bytes from the anchor to the end
of the earliest window that could have that anchor. Identical windows therefore have the same bucket and anchor
offset. Adjacent windows usually share an anchor and are shuffled together as a *piece*, a chunk of text that
stores their overlapping bytes once.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from fundflow.llm.arrays import (
    sliding_64bit_view,
    in_repeated_run,
    run_starts,
    find_runs,
    expand_lengths,
)
from fundflow.llm.documents import DOC_KEY, DOC_KEY_FIELD
from fundflow.llm.suffix_sort import sort_suffixes
from fundflow.llm.texts import PUNCTUATION_ATTACHED, TextBlock, Words, iter_text_blocks

# A piece spans ``n_bytes`` from ``start``, with its anchor at ``start + lead``. Periodic text produces runs of
# identical pieces. Each run is emitted as one row, and ``echo`` counts the windows in the dropped duplicates.
CHUNK_SCHEMA = f"{DOC_KEY_FIELD}, start bigint, bucket bigint, lead bigint, n_bytes bigint, echo bigint"
# Rows with a non-null ``end`` are duplicate byte ranges. Rows with a non-null ``text`` need another sort pass.
SORT_RESULT_SCHEMA = f"{DOC_KEY_FIELD}, start bigint, end bigint, bucket bigint, lead bigint, text binary"
# Number of hash bytes used to encode each word.
CODE_BYTES = 3

_WINDOW_BATCH_SIZE = 1 << 16
_PIECES_AT_ONCE = 4096


def code_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each ``text`` with its concatenated word hashes, each truncated to ``CODE_BYTES`` bytes."""
    for batch, block in iter_text_blocks(batches):
        words = Words(block, PUNCTUATION_ATTACHED)
        codes = (
            words.hashes.astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, -CODE_BYTES:]
            .tobytes()
        )
        texts = [
            codes[start:end]
            for start, end in itertools.pairwise((CODE_BYTES * words.bounds).tolist())
        ]
        yield pa.record_batch(
            {DOC_KEY: batch[DOC_KEY], "text": pa.array(texts, pa.binary())}
        )


def list_pieces(
    batches: Iterable[pa.RecordBatch], length: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Group the windows of each text into pieces and yield them as ``CHUNK_SCHEMA`` batches."""
    for batch, block in iter_text_blocks(batches):
        offsets = range(0, len(block.data) - 8 - length, _WINDOW_BATCH_SIZE)
        parts = [
            _cut(
                block.data,
                *_find_window_anchors(block, pos, length, reach),
                length,
                reach,
            )
            for pos in offsets
        ]
        if parts:
            pieces = {
                name: np.concatenate([part[name] for part in parts])
                for name in parts[0]
            }
            pieces = _collapse_consecutive_duplicates(block.data, pieces, length)
            text_idx = block.text_at(pieces["start"])
            pieces["start"] -= block.starts[text_idx]
            yield pa.record_batch({DOC_KEY: batch[DOC_KEY].take(text_idx), **pieces})


def sort_pieces(
    batches: Iterable[pa.RecordBatch], length: int, next_reach: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows in pieces already sorted by ``group`` and yield ``SORT_RESULT_SCHEMA`` batches.

    A group is a whole bucket, or one slice of a bucket if ``sliced`` is set. Identical pieces are sorted only
    once. A slice's distinct pieces must still be compared with those of the other slices, so they are split into
    smaller pieces and emitted for the next pass.
    """
    for batch in _rebatch_by_group(batches):
        start, lead, echo, group, sliced, twice = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("start", "lead", "echo", "group", "sliced", "twice")
        )
        encoded = batch["text"].dictionary_encode()
        dict_idx = encoded.indices.to_numpy()
        _, first_rows, n_copies = np.unique(
            dict_idx, return_index=True, return_counts=True
        )
        block = TextBlock(encoded.dictionary.to_pylist())
        piece_idx, offsets = expand_lengths(block.ends - block.starts - length + 1)
        windows = block.starts[piece_idx] + offsets
        row_idx = first_rows[piece_idx]
        anchor_offsets = lead[row_idx] - offsets

        buckets = np.cumsum(run_starts(group))[row_idx] * length + anchor_offsets
        order, group_starts = sort_suffixes(block.data, windows, buckets, length)
        is_duplicate = ((n_copies > 1) | twice[first_rows])[piece_idx]
        is_duplicate[order[in_repeated_run(group_starts)]] = True

        # All windows in a piece overlap, so its first and last duplicate windows bound one contiguous range.
        first, last = _first_and_last_positions(
            piece_idx[is_duplicate], offsets[is_duplicate], len(first_rows)
        )
        matches = np.flatnonzero(first[dict_idx] >= 0)
        ends = start + last[dict_idx] + echo + length
        yield _build_result_batch(
            batch[DOC_KEY].take(matches),
            start=(start + first[dict_idx])[matches],
            end=ends[matches],
        )

        in_slice = sliced[row_idx]
        subpieces = _cut(
            block.data,
            windows[in_slice],
            windows[in_slice] + anchor_offsets[in_slice] % next_reach,
            length,
            next_reach,
        )
        spans = zip(subpieces["start"].tolist(), subpieces.pop("n_bytes").tolist())
        texts = [block.data[pos : pos + n_bytes] for pos, n_bytes in spans]
        parent_idx = block.text_at(subpieces["start"])
        subpieces["start"] += start[first_rows[parent_idx]] - block.starts[parent_idx]
        yield _build_result_batch(
            batch[DOC_KEY].take(first_rows[parent_idx]),
            **subpieces,
            text=pa.array(texts, pa.binary()),
        )


def _find_window_anchors(
    block: TextBlock, start: int, length: int, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch of window positions from ``start`` and their anchors (leftmost minimum-hash positions)."""
    count = min(_WINDOW_BATCH_SIZE, len(block.data) - 8 - length - start)
    positions = np.arange(start, start + count + reach - 1)
    unused_bits = np.uint64(8 * max(0, 8 - (length - reach + 1)))
    hashes = (
        sliding_64bit_view(block.data)[start : start + len(positions)] << unused_bits
    ) * np.uint64(0x9E3779B97F4A7C15)
    rolling_min = (hashes.view(np.int64) & -(1 << 32)) | positions
    width = 1
    while width < reach:
        step = min(width, reach - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    lows, highs = (
        np.clip(bounds - start, 0, count)
        for bounds in (block.starts, block.ends - length + 1)
    )
    text_idx, offsets = expand_lengths(np.maximum(highs - lows, 0))
    valid_idx = lows[text_idx] + offsets
    return start + valid_idx, rolling_min[valid_idx] & ((1 << 32) - 1)


def _cut(
    data: bytes, windows: np.ndarray, anchors: np.ndarray, length: int, reach: int
) -> dict[str, np.ndarray]:
    """Merge consecutive windows with the same anchor into one piece."""
    first_idx, n_windows = find_runs(run_starts(anchors))
    key_length = length - reach + 1
    buckets = [
        xxhash.xxh3_64_intdigest(data[anchor : anchor + key_length])
        for anchor in anchors[first_idx].tolist()
    ]
    return {
        "start": windows[first_idx],
        "bucket": np.array(buckets, np.uint64).view(np.int64),
        "lead": anchors[first_idx] - windows[first_idx],
        "n_bytes": n_windows + length - 1,
    }


def _collapse_consecutive_duplicates(
    data: bytes, pieces: dict[str, np.ndarray], length: int
) -> dict[str, np.ndarray]:
    """Keep the first of each run of identical pieces and record the number of dropped windows in ``echo``."""
    start = pieces["start"]
    n_windows = pieces["n_bytes"] - length + 1
    is_new = (
        run_starts(pieces["bucket"])
        | run_starts(n_windows)
        | (np.diff(start, prepend=0) != n_windows)
    )
    candidates = np.flatnonzero(~is_new)
    is_new[candidates] = [
        data[pos - n : pos + length - 1] != data[pos : pos + n + length - 1]
        for pos, n in zip(start[candidates].tolist(), n_windows[candidates].tolist())
    ]
    first_idx, n_copies = find_runs(is_new)
    return {name: values[first_idx] for name, values in pieces.items()} | {
        "echo": n_windows[first_idx] * (n_copies - 1)
    }


def _first_and_last_positions(
    piece_idx: np.ndarray, positions: np.ndarray, n_pieces: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's first and last position, or -1 if it has none. Input must be sorted by piece and position."""
    first = np.full(n_pieces, -1)
    last = np.full(n_pieces, -1)
    starts, sizes = find_runs(run_starts(piece_idx))
    first[piece_idx[starts]], last[piece_idx[starts]] = (
        positions[starts],
        positions[starts + sizes - 1],
    )
    return first, last


def _build_result_batch(
    documents: pa.Array, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a ``SORT_RESULT_SCHEMA`` batch, filling missing columns with nulls."""
    null_columns = dict.fromkeys(
        ("start", "end", "bucket", "lead"), pa.nulls(len(documents), pa.int64())
    )
    return pa.record_batch(
        {
            DOC_KEY: documents,
            **null_columns,
            "text": pa.nulls(len(documents), pa.binary()),
            **columns,
        }
    )


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``group`` to about ``_PIECES_AT_ONCE`` rows per batch without splitting a group."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        group_offsets = np.flatnonzero(run_starts(combined["group"].to_numpy()))
        split_points = group_offsets[run_starts(group_offsets // _PIECES_AT_ONCE)]
        yield from (
            combined[start:end] for start, end in zip(split_points, split_points[1:])
        )
        pending = [combined[split_points[-1] :]]
    yield from pending
