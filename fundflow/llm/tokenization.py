"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import re
import string
import struct
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fundflow.llm.arrays import expand_lengths
from fundflow.llm.documents import DOC_KEY, get_keyed_bytes
from fundflow.llm.texts import TextBlock, iter_text_blocks

ID_TYPE = np.dtype("<u4")
# Bytes of text to buffer before encoding its distinct words. Larger values are faster but use more memory.
BYTES_AT_ONCE = 32 << 20

_WORD_BATCH_SIZE = 20_000
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
_PROBE_TEXT = b"It's  2 o'clock,\n\tsaid Dr. Who... (again)!\r\ncaf\xc3\xa9, e.g. a.b "
_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def tokenize_documents(
    documents: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of ``max_tokens``; the last may be shorter.

    Returns one row per chunk with ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset),
    ``length`` and ``ids`` (binary, little-endian uint32). ``tokenizer_file`` is a local ``tokenizers`` JSON file,
    read once on the driver and sent to the tasks. ``end_id`` is the only special token added, and the only token
    produced for a null or empty text. Duplicate rows each produce their own chunks.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_size = ID_TYPE.itemsize

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Tokenizer.from_str(tokenizer_json))
        for doc_ids, packed_ids in _encode_blocks(batches, encoder):
            encoded = [ids + _pack_ids([end_id]) for ids in packed_ids]
            n_tokens = np.array([len(ids) // id_size for ids in encoded])
            text_idx, chunk_idx = expand_lengths(
                (n_tokens + max_tokens - 1) // max_tokens
            )
            start = chunk_idx * max_tokens
            ids = [
                encoded[i][id_size * pos : id_size * (pos + max_tokens)]
                for i, pos in zip(text_idx, start)
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(text_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": start,
                    "length": np.minimum(n_tokens[text_idx] - start, max_tokens),
                    "ids": pa.array(ids, pa.binary()),
                }
            )

    return get_keyed_bytes(documents).mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class Encoder:
    """Tokenizer wrapper that produces the same ids, several times faster when words can be encoded independently.

    If a tokenizer drops whitespace and splits letters from a following period or comma, a word's ids do not depend
    on its context. Each distinct word is then encoded only once, and words containing only Latin letters are
    normalized with a lookup table and passed directly to the model. Other tokenizers fall back to full-text encoding.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        pretokenized = {letter: self._prepared(letter) for letter in _LATIN_LETTERS}
        self.spelling = {
            ord(letter): parts[0]
            for letter, parts in pretokenized.items()
            if len(parts) == 1
        }
        alphabet = "".join(map(chr, self.spelling))
        self.plain_word = re.compile(f"[ \n]?([{alphabet}]+)" if alphabet else "(?!)")
        token_probes = [
            f"{token.content} a{token.content}a"
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = TextBlock([_PROBE_TEXT, *map(str.encode, [alphabet, *token_probes])])
        self.by_word = next(self._word_by_word([probe])) == self._text_by_text(probe)

    def encode(self, blocks: Sequence[TextBlock]) -> Iterator[list[bytes]]:
        """Yield the packed token ids of each block's texts. Invalid UTF-8 is tokenized as the replacement character."""
        return (
            self._word_by_word(blocks)
            if self.by_word
            else map(self._text_by_text, blocks)
        )

    def _text_by_text(self, block: TextBlock) -> list[bytes]:
        texts = (
            block.data[start:end].decode(errors="replace")
            for start, end in zip(block.starts, block.ends)
        )
        return list(map(self._ids, texts))

    def _word_by_word(self, blocks: Sequence[TextBlock]) -> Iterator[list[bytes]]:
        pretokenized = [_pretokenize(block) for block in blocks]
        words = pa.chunked_array(
            [words for words, _ in pretokenized]
        ).dictionary_encode()
        unique_words = words.chunk(0).dictionary
        word_batches = (
            unique_words[i : i + _WORD_BATCH_SIZE]
            for i in range(0, len(unique_words), _WORD_BATCH_SIZE)
        )
        encoded_words = pa.concat_arrays(list(map(self._encode_words, word_batches)))
        for chunk, (_, bounds) in zip(words.chunks, pretokenized, strict=True):
            _, offsets, ids = encoded_words.take(chunk.indices).buffers()
            byte_ranges = np.frombuffer(offsets, np.int64, len(chunk) + 1)[bounds]
            yield [ids[start:end].to_pybytes() for start, end in byte_ranges.tolist()]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        tokenize = self.tokenizer.model.tokenize
        encoded = []
        for word in words.to_numpy(zero_copy_only=False).tolist():
            text = word.decode(errors="replace")
            if match := self.plain_word.fullmatch(text):
                encoded.append(
                    _pack_ids(
                        [
                            token.id
                            for token in tokenize(match[1].translate(self.spelling))
                        ]
                    )
                )
            else:
                encoded.append(self._ids(text))
        return pa.array(encoded, pa.large_binary())

    def _prepared(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into the strings passed to the tokenizer's model."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _ids(self, text: str) -> bytes:
        return _pack_ids(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Yield the document ids and packed token ids for each block."""
    doc_ids, blocks = [], []
    for batch, block in iter_text_blocks(batches):
        # Copy the document ids so the batch's memory can be released.
        doc_ids.append(batch[DOC_KEY].field("id").take(np.arange(len(batch))))
        blocks.append(block)
        if sum(len(buffered.data) for buffered in blocks) >= BYTES_AT_ONCE:
            yield from zip(doc_ids, encoder.encode(blocks))
            doc_ids, blocks = [], []
    if blocks:
        yield from zip(doc_ids, encoder.encode(blocks))


def _pretokenize(block: TextBlock) -> tuple[pa.Array, np.ndarray]:
    """Split before whitespace and between a letter and a period or comma. Return words and each text's word range."""
    data = np.frombuffer(block.data, np.uint8)
    is_boundary = _IS_SPACE.take(data)
    punctuation_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation_idx] = _IS_LETTER[data[punctuation_idx - 1]]
    is_boundary[block.starts] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(block.data)],
    )
    return words, np.searchsorted(offsets, np.column_stack([block.starts, block.ends]))


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
