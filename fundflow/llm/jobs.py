"""Jobs that apply each operator to a full table in ``data_dir`` and return a compact report.

The directory contains ``documents``, ``labels``, ``pages`` and ``benchmark``, each stored as ``NAME.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    flatten,
    format_string,
    greatest,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    reverse,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fundflow.llm import chat
from fundflow.llm.decontamination import find_contamination
from fundflow.llm.expressions import text_or_empty
from fundflow.llm.license_templates import MAJOR_NAME_TEMPLATES, TEMPLATES
from fundflow.llm.licenses import scan_licenses
from fundflow.llm.line_dedup import dedup_lines
from fundflow.llm.merkle import build_manifest
from fundflow.llm.packing import SequenceCapacity, pack
from fundflow.llm.quality_classifier import train_classifier
from fundflow.llm.quality_rules import assess_quality
from fundflow.llm.simhash import find_near_duplicates
from fundflow.llm.spelling import group_variants, extract_word_occurrences
from fundflow.llm.substring_dedup import remove_duplicate_substrings
from fundflow.llm.token_counts import count_tokens
from fundflow.llm.tokenization import tokenize_documents
from fundflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_rules,
    parse_urls,
)
from fundflow.operators.joins import lookup

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)
SEQUENCE_CAPACITY = SequenceCapacity(tokens=4096)
TOKENIZER_FILE = "word_bpe_49k.json"
COUNTING_TOKENIZER_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_TOKEN_ID = 1
# One fold is held out of classifier training for evaluation.
N_FOLDS = 5
MIN_QUALITY_SCORE = 0.3
# A repeated passage of at least this many words flags a document, regardless of its length in bytes.
PASSAGE_WORDS = 51


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit ``SEQUENCE_CAPACITY``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return tokenize_documents(
        documents,
        _resolve_tokenizer_path(tokenizer_dir, TOKENIZER_FILE),
        SEQUENCE_CAPACITY.tokens,
        END_OF_DOCUMENT_TOKEN_ID,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is kept, along with its main counts and the probability that it is good."""
    verdicts, _ = assess_quality(read_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts.select(
        "doc_id", *count_columns, "base_failed", "kept", "probability"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``SITE_RULES``, falling back to rules mined from the labelled pages.

    A page is labelled by its matching site rule. Otherwise it is labelled from its document, whose id is the last
    number in the URL path: the label is ``BLOCK`` if that document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    should_block = greatest(F.max("toxic") == 1, F.min("quality") == 0)
    reviews = read_table(spark, data_dir, "labels").groupBy(
        col("doc_id").cast("bigint").alias("doc_id")
    )
    reviews = reviews.agg(
        when(should_block, BLOCK).when(~should_block, ALLOW).alias("review")
    )
    doc_id = reverse(regexp_extract(reverse("path"), "[0-9]+", 0)).try_cast("bigint")
    parsed = parse_urls(pages, SITE_RULES).select(
        "url", "verdict", doc_id.alias("doc_id")
    )
    with_reviews = lookup(parsed, reviews, ["doc_id"])
    mined_rules = mine_rules(
        with_reviews.select("url", coalesce("verdict", "review").alias("verdict"))
    )
    classified = classify_urls(pages, mined_rules, SITE_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence", "url"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and report the remaining text and dropped line count."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "text", size("dropped_lines").cast("bigint").alias("n_dropped_lines")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_CAPACITY
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on ``labels.quality``, excluding the ``held_out`` fold from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0
    train_labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    scores = train_classifier(documents, train_labels).score(documents)
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and their highest similarity.

    The ``base`` columns and the word positions cover only spans that name one of the three major licenses.
    """

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    all_spans = col("licenses")
    base_spans = F.filter(
        all_spans,
        lambda span: span["template"].isin(
            [TEMPLATES.index(template) for template in MAJOR_NAME_TEMPLATES]
        ),
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("bigint").alias("n_base"),
        array_min(base_spans["start"]).cast("bigint").alias("first_word"),
        array_max(base_spans["start"]).cast("bigint").alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(all_spans).alias("labels"),
        coalesce(array_max(all_spans["similarity"]), lit(0.0)).alias("score"),
    )


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format the conversations, parse them back from the windows, and hash their turns and loss texts.

    The digests verify that no turn was lost or changed and that each assistant text counts toward the loss once.
    SHA-256 cannot be partially aggregated, so unlike the formatting, this report collects each conversation into one row.
    """
    turns = transform(
        chat.extract_non_context_turns(),
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    parsed_window = struct(
        "first_turn",
        turns.alias("turns"),
        concat_ws("", chat.extract_loss_texts()).alias("loss"),
    )
    windows = chat.format_conversations(conversations).groupBy("conv_id")
    per_conversation = windows.agg(
        sort_array(collect_list(parsed_window)).alias("windows"),
        F.sum(length("text")).alias("n"),
    )
    all_turns = flatten("windows.turns")
    loss_text = concat_ws("", "windows.loss")
    return per_conversation.select(
        "conv_id",
        size(all_turns).cast("bigint").alias("n_turns"),
        sha2(concat_ws("", all_turns), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        col("n").alias("formatted_chars"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, with their count, ids and highest similarity."""
    with_matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return with_matches.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("bigint").alias("n_items"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long duplicate substrings, and report the amount removed and the remaining text for each document.

    The digest covers the remaining bytes. In ``text``, a partially removed character becomes a replacement character.
    ``n_passage_words`` counts the words in repeated passages of at least ``PASSAGE_WORDS`` words, which may be too short
    in bytes to be removed. ``has_repeats`` is true if any bytes were removed or the document has such a passage.
    """
    n_bytes = octet_length(text_or_empty("text")).cast("bigint")
    n_passage_words = aggregate(
        "passages",
        lit(0).cast("bigint"),
        lambda acc, passage: acc + passage["end"] - passage["start"],
    )
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        (size("spans") + size("passages") > 0).alias("has_repeats"),
        n_passage_words.alias("n_passage_words"),
        make_valid_utf8(col("kept").cast("string")).alias("text"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word that occurs at least twice in the documents to its more frequent spelling."""
    return group_variants(
        extract_word_occurrences(read_table(spark, data_dir, "documents"))
    )


def token_totals(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds ``SEQUENCE_CAPACITY``."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    token_counts = count_tokens(
        documents, _resolve_tokenizer_path(tokenizer_dir, COUNTING_TOKENIZER_FILE)
    )
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > SEQUENCE_CAPACITY.tokens).alias("over_limit"),
    )


def audit_manifest(documents: DataFrame, edits: DataFrame | None = None) -> DataFrame:
    """Report each document's manifest digests, and whether it still verifies against the Merkle root after its edit."""
    return build_manifest(documents, edits).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        sha2("siblings", 256).alias("proof_sha256"),
        col("version_root").alias("folded_root"),
        (col("version_root") == col("root")).alias("verified"),
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
