"""Count tokens per document to budget a training run or find texts that exceed the context window.

An Arrow UDF encodes texts within their partition and returns one count per text, so token ids never leave the
Python worker and counting needs no shuffle. A tokenizer uses about 100 times its input size in working memory.
Input is therefore batched by byte size, and long texts are split into parts, but only at positions that no token
can span.
"""

from __future__ import annotations

import base64
import itertools
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ArrowUDFType, arrow_udf, length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fundflow.llm.documents import BYTES_PER_TASK
from fundflow.llm.expressions import text_or_empty
from fundflow.operators.sizing import repartition_if_small

BATCH_BYTES = 256 << 10
PART_CHARS = 2048
# Characters of context checked on each side of a candidate split point.
_CONTEXT = 8
# Pre-tokenization regex for GPT-2-style byte-level BPE.
_BYTE_BPE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Characters that end a run of letters: ASCII whitespace and punctuation, plus Chinese and Japanese punctuation.
_WORD_DELIMITERS = " \t\n.,;:!?。、，！？"


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    batch_bytes: int = BATCH_BYTES,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size) and ``n_tokens``, which matches the tokenizer library's count for the full text.

    ``tokenizer_file`` is a local ``.model`` (``sentencepiece``), ``.json`` (``tokenizers``) or ``.tiktoken``
    (BPE ranks) file. It is read once on the driver and sent to the tasks. No special tokens, truncation or
    padding are applied. ``batch_bytes`` and ``part_chars`` affect only speed and memory.

    Null and empty texts have zero bytes and tokens. Invalid UTF-8 is tokenized as the replacement character.
    Duplicate rows are counted independently, and all other columns pass through.
    """
    if min(batch_bytes, part_chars) < 1:
        raise ValueError(
            f"batches and parts must not be empty, but have the sizes {batch_bytes} and {part_chars}"
        )
    counter_cls = get_counter_class(tokenizer_file)
    tokenizer_bytes = Path(tokenizer_file).read_bytes()

    @arrow_udf("bigint", ArrowUDFType.SCALAR_ITER)
    def count_tokens_udf(text_batches):
        counter = counter_cls(tokenizer_bytes)
        for texts in text_batches:
            decoded = (text.as_py().decode(errors="replace") for text in texts)
            counts = np.zeros(len(texts), np.int64)
            for batch in batch_by_size(counter.parts(decoded, part_chars), batch_bytes):
                text_idx, signs, parts = zip(*batch)
                np.add.at(
                    counts,
                    np.array(text_idx),
                    np.multiply(signs, counter.lengths(parts)),
                )
            yield pa.array(counts)

    text_bytes = text_or_empty("text").cast("binary")
    count_columns = {
        "n_bytes": length(text_bytes).cast("bigint"),
        "n_tokens": count_tokens_udf(text_bytes),
    }
    return repartition_if_small(documents, BYTES_PER_TASK).withColumns(count_columns)


class TextPart(NamedTuple):
    """A substring whose token count, times ``sign`` (1 or -1), is added to the total for text index ``owner``."""

    owner: int
    sign: int
    text: str


class TokenCounter(ABC):
    """Minimal tokenizer interface for counting tokens."""

    @abstractmethod
    def lengths(self, texts: Sequence[str]) -> list[int]:
        """Return the token count of each text using a single library call."""

    @abstractmethod
    def can_cut(self, before: str, after: str) -> bool:
        """Return True if no token can span from ``before`` into ``after``, regardless of the surrounding text."""

    def parts(self, texts: Iterable[str], part_chars: int) -> Iterator[TextPart]:
        """Split each text at the first safe position after every ``part_chars`` characters, if there is one.

        Tokenizers treat the start of a text specially, often by adding a prefix space. Each part after the first
        is therefore encoded with a few characters of left context, whose token count is then subtracted.
        """
        for text_idx, text in enumerate(texts):
            start = 0
            while start < len(text):
                end = self._next_cut(text, start + part_chars)
                context_start = max(0, start - _CONTEXT)
                yield TextPart(text_idx, 1, text[context_start:end])
                if start:
                    yield TextPart(text_idx, -1, text[context_start:start])
                start = end

    def _next_cut(self, text: str, min_pos: int) -> int:
        for pos in range(max(min_pos, _CONTEXT), len(text) - _CONTEXT):
            if self.can_cut(text[pos - _CONTEXT : pos], text[pos : pos + _CONTEXT]):
                return pos
        return len(text)


class SentencePieceCounter(TokenCounter):
    """Token counter for ``sentencepiece``. Splits between characters that are not adjacent in any vocabulary piece.

    Such split points occur at the end of nearly every word and are common in scripts without spaces.
    """

    def __init__(self, tokenizer_bytes: bytes):
        self.model = SentencePieceProcessor(model_proto=tokenizer_bytes)
        ids = list(range(self.model.get_piece_size()))
        self.neighbours = {
            pair
            for piece in self.model.id_to_piece(ids)
            for pair in itertools.pairwise(piece)
        }
        self.spells_bytes = any(map(self.model.is_byte, ids))

    def lengths(self, texts: Sequence[str]) -> list[int]:
        return list(map(len, self.model.encode(list(texts), num_threads=1)))

    def can_cut(self, before: str, after: str) -> bool:
        if before[-1].isspace() or (before[-1], after[0]) in self.neighbours:
            return False
        left = self.model.normalize(before)
        combined = self.model.normalize(before + after)
        if not left or combined == left or not combined.startswith(left):
            return False
        # Without byte fallback, consecutive unknown characters merge into a single token.
        is_known = (
            self.spells_bytes or self.model.piece_to_id(left[-1]) != self.model.unk_id()
        )
        return is_known and (left[-1], combined[len(left)]) not in self.neighbours


class HuggingFaceCounter(TokenCounter):
    """Token counter for ``tokenizers``. Splits between words if the tokenizer encodes each word independently."""

    def __init__(self, tokenizer_bytes: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        spans_words = any(
            len(token.content.split()) > 1 or token.content[-1:].isalpha()
            for token in added_tokens
        )
        self.splitter = None if spans_words else self.tokenizer.pre_tokenizer

    def lengths(self, texts: Sequence[str]) -> list[int]:
        return list(
            map(
                len,
                self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False),
            )
        )

    def can_cut(self, before: str, after: str) -> bool:
        if (
            self.splitter is None
            or after[0] != " "
            or not (before[-1] + after[1]).isalpha()
        ):
            return False
        words = self._words(before)
        return self._words(before + after)[: len(words)] == words

    def _words(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return [word for word, _ in self.splitter.pre_tokenize_str(text)]


class TiktokenCounter(TokenCounter):
    """Token counter for ``tiktoken``. Rank files have no pre-tokenization pattern, so the GPT-2 pattern is used.

    Splits at the end of a run of letters, since that pattern never joins the run to the characters after it.
    """

    def __init__(self, tokenizer_bytes: bytes):
        # Import lazily because tiktoken is only needed for this file format.
        from tiktoken import Encoding

        entries = filter(None, map(bytes.split, tokenizer_bytes.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.encoding = Encoding(
            "ranks", pat_str=_BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def lengths(self, texts: Sequence[str]) -> list[int]:
        return list(
            map(len, self.encoding.encode_ordinary_batch(list(texts), num_threads=1))
        )

    def can_cut(self, before: str, after: str) -> bool:
        return after[0] in _WORD_DELIMITERS and before[-1].isalpha()


def get_counter_class(
    tokenizer_file: str,
) -> type[SentencePieceCounter | HuggingFaceCounter | TiktokenCounter]:
    """Return the counter class for ``tokenizer_file`` based on its extension."""
    counter_classes = {
        ".model": SentencePieceCounter,
        ".json": HuggingFaceCounter,
        ".tiktoken": TiktokenCounter,
    }
    if (extension := Path(tokenizer_file).suffix) not in counter_classes:
        raise ValueError(
            f"a tokenizer file must end in {' or '.join(counter_classes)}, unlike {tokenizer_file}"
        )
    return counter_classes[extension]


def batch_by_size(
    parts: Iterable[TextPart], batch_bytes: int
) -> Iterator[list[TextPart]]:
    """Group ``parts`` into batches of up to ``batch_bytes`` UTF-8 bytes. An oversized part gets its own batch."""
    batch, size = [], 0
    for part in parts:
        n_bytes = len(part.text.encode())
        if batch and size + n_bytes > batch_bytes:
            yield batch
            batch, size = [], 0
        batch.append(part)
        size += n_bytes
    if batch:
        yield batch
