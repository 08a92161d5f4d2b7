"""Apply the spelling groups from :mod:`fundflow.llm.spelling` to document text.

A large corpus has too many variants to broadcast. Each document is instead joined to the few variants it contains,
and only texts with at least one variant are sent to the Python UDF.
"""

from __future__ import annotations

import string

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ArrowUDFType,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    struct,
    when,
)

from fundflow.llm.documents import (
    DOC_KEY,
    join_findings_to_texts,
    apply_preserving_columns,
    get_keyed_texts,
)
from fundflow.llm.expressions import ascii_lower, matches
from fundflow.llm.spelling import LETTERS, MIN_LENGTH
from fundflow.operators.joins import lookup

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TO_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def normalize_spellings(
    documents: DataFrame,
    groups: DataFrame,
    letters: str = LETTERS,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Replace each word in ``documents`` with its ``root`` from ``groups``, which has one row per ``word``.

    Tokenization matches :func:`~fundflow.llm.spelling.extract_word_occurrences` with the same ``letters`` and
    ``min_length``. Uppercase and capitalised words keep their casing, for ASCII letters only. All other content is
    preserved byte for byte, including invalid UTF-8.

    Null and empty texts are unchanged, long texts are processed in full, and duplicate rows are preserved. Groups
    with a null word or root are ignored. The schema is unchanged, and columns derived from the text are not recomputed.
    """
    pattern = f"[{letters}]{{{min_length},}}"
    variants = groups.filter(col("word") != col("root")).select("word", "root")
    tokens = get_keyed_texts(documents).select(
        DOC_KEY, explode(array_distinct(matches(col("text"), pattern))).alias("run")
    )
    matched_variants = lookup(
        tokens.select(DOC_KEY, ascii_lower(col("run")).alias("word")),
        variants,
        ["word"],
        "inner",
    )
    corrections = matched_variants.groupBy(DOC_KEY).agg(
        collect_set(struct("word", "root")).alias("corrections")
    )

    @arrow_udf("binary", ArrowUDFType.SCALAR)
    def correct_texts(texts, correction_lists):
        rows = zip(texts.to_pylist(), correction_lists.to_pylist())
        return pa.array(
            [
                text and _apply_corrections(text, doc_corrections, pattern)
                for text, doc_corrections in rows
            ],
            pa.binary(),
        )

    def rewrite_text_column(df: DataFrame) -> DataFrame:
        text_to_correct = when(
            col("corrections").isNotNull(), col("text").cast("binary")
        )
        text = coalesce(
            correct_texts(text_to_correct, "corrections").cast("string"), "text"
        )
        return join_findings_to_texts(df, corrections).withColumn("text", text)

    return apply_preserving_columns(documents, rewrite_text_column)


def _apply_corrections(
    text: bytes, corrections: list[dict[str, str]], pattern: str
) -> bytes:
    root_by_word = {
        correction["word"]: correction["root"] for correction in corrections
    }

    def replace_match(match: regex.Match) -> str:
        root = root_by_word.get(match[0].translate(_TO_LOWER))
        return match[0] if root is None else _match_case(match[0], root)

    return regex.sub(
        pattern, replace_match, text.decode(errors="surrogateescape")
    ).encode(errors="surrogateescape")


def _match_case(original: str, root: str) -> str:
    n_uppercase = len(root) if original.isupper() else int(original[0].isupper())
    return root[:n_uppercase].translate(_TO_UPPER) + root[n_uppercase:]
