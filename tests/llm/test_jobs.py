"""Test the jobs on the sample corpus, and the pipeline on a corpus with one injected case per stage."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fundflow.llm import jobs
from fundflow.llm.line_dedup import dedup_lines
from fundflow.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, words
from tests.llm.test_licenses import tokenize_words
from tests.llm.test_packing import encode_text
from tests.llm.test_simhash import reference_groups
from tests.llm.test_spelling import plain_groups as plain_variants
from tests.llm.test_substring_dedup import reference_substring_dedup, reference_passages
from tests.llm.test_token_counts import whole_text_counter
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return read_column_by_id(sample, "documents", "text")


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def test_quality_rules_and_classifier_agree_with_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = read_column_by_id(data_dir, "labels", "quality")
    rule_predictions_df = (
        jobs.quality_verdicts(spark, data_dir)
        .filter("n_words >= 10")
        .select("doc_id", "kept")
    )
    classifier_predictions = (
        jobs.quality_scores(spark, data_dir)
        .filter("held_out")
        .select("doc_id", "predicted")
        .collect()
    )
    assert all(
        zlib.crc32(str(doc_id).encode()) % 5 == 0
        for doc_id, _ in classifier_predictions
    )
    for predictions in (rule_predictions_df.collect(), classifier_predictions):
        assert (
            np.mean(
                [
                    predicted == labels[doc_id]
                    for doc_id, predicted in predictions
                    if doc_id in labels
                ]
            )
            > 0.92
        )


def test_url_filter_classifies_every_page(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    verdicts = jobs.url_verdicts(spark, data_dir).collect()
    assert {row.page_id: row.url for row in verdicts} == read_column_by_id(
        data_dir, "pages", "url"
    )
    assert {row.verdict for row in verdicts} == {"allow", "block"}
    assert any(row.mined_rule for row in verdicts)


def test_fingerprints_are_formatted_as_hex(spark, sample, texts):
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_groups(list(texts.items()))
    ]
    assert collect_sorted(jobs.near_duplicate_groups(spark, sample)) == expected


def test_packed_chunks_match_token_id_checksums_and_fill_sequences(
    spark, sample, texts
):
    chunks = jobs.packed_pieces(spark, sample).collect()
    token_ids = {
        doc_id: np.array([*encode_text(text), 1], "<u4")
        for doc_id, text in texts.items()
    }
    n_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in chunks) == n_tokens
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start : row.start + 4096])
        for row in chunks
    )
    assert len({row.sequence_id for row in chunks}) <= math.ceil(n_tokens / 4096) + 1


def test_license_findings_have_expected_labels_and_positions(spark, sample, texts):
    findings = jobs.license_findings(spark, sample).collect()
    assert any(row.n_base for row in findings)
    for row in findings:
        assert ("mit" in row.base_labels) == (
            "mit license" in texts[row.doc_id].lower()
        )
        assert ("cc-by-nc" in row.labels) == ("cc by-nc" in texts[row.doc_id].lower())
        assert (row.first_word is None) == (row.n_base == 0) and row.score == bool(
            row.labels
        )
        tokens, names = tokenize_words(texts[row.doc_id]), [
            "mit license",
            "apache license",
            "general public license",
        ]
        starts = [
            i
            for i in range(len(tokens))
            for name in map(str.split, names)
            if tokens[i : i + len(name)] == name
        ]
        assert row[1:5] == (
            len(tokens),
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
        )


def test_line_dedup_removes_only_reported_lines(spark, sample, texts):
    dropped_lines = dict(
        dedup_lines(jobs.read_table(spark, sample, "documents"))
        .select("doc_id", "dropped_lines")
        .collect()
    )
    expected = [
        (
            i,
            "\n".join(
                line
                for n, line in enumerate(text.split("\n"))
                if n not in dropped_lines[i]
            ),
            len(dropped_lines[i]),
        )
        for i, text in sorted(texts.items())
    ]
    assert (
        any(dropped_lines.values())
        and collect_sorted(jobs.deduplicated_lines(spark, sample)) == expected
    )


def test_token_totals_flag_texts_exceeding_sequence_length(spark, sample, texts):
    counts = {
        i: whole_text_counter(jobs.COUNTING_TOKENIZER_FILE)(text)
        for i, text in texts.items()
    }
    expected = [
        (i, len(texts[i].encode()), n, n > 4096) for i, n in sorted(counts.items())
    ]
    assert collect_sorted(jobs.token_totals(spark, sample)) == expected


def test_spelling_variants_match_all_pairs_reference(spark, sample, texts):
    tokens = [
        token.encode().lower().decode()
        for text in texts.values()
        for token in re.findall("[A-Za-zÀ-ÿ]+", text)
    ]
    assert collect_sorted(jobs.spelling_variants(spark, sample)) == plain_variants(
        tokens
    )


def test_contamination_flags_only_documents_containing_benchmark_items(
    spark, sample, texts
):
    items = read_column_by_id(sample, "benchmark", "text").values()
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        collect_sorted(
            jobs.contamination(spark, sample).select("doc_id", "contaminated")
        )
        == expected
    )


def test_repeated_substring_stats_and_digests_match_reference(spark, sample, texts):
    expected = []
    passages = dict(reference_passages(list(texts.items()), 51).keys())
    for i, spans, deduped_bytes in reference_substring_dedup(list(texts.items()), 400):
        span_stats = (
            len(texts[i].encode()),
            sum(end - start for start, end in spans),
            len(spans),
        )
        duplicate_stats = bool(spans or passages[i]), sum(
            end - start for start, end in passages[i]
        )
        expected.append(
            (
                i,
                *span_stats,
                hashlib.sha256(deduped_bytes).hexdigest(),
                *duplicate_stats,
                deduped_bytes.decode(errors="replace"),
            )
        )
    assert collect_sorted(jobs.repeated_substrings(spark, sample)) == sorted(expected)


def write_corpus(data_dir, rows: list[tuple], *extra_columns: str) -> str:
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    null_arrays = {
        "lang": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.nulls(len(rows), pa.int64()),
    }
    extra_arrays = {
        name: pa.array([name] * len(rows), pa.string()) for name in extra_columns
    }
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, **null_arrays, **extra_arrays}),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_text(99, 30)]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_its_injected_case_and_preserves_columns(spark, tmp_path):
    footer = "\nAll rights reserved by the publisher."
    clean_rows = [(i, generate_text(i) + footer) for i in range(10)] + [
        (None, generate_text(10, 20_000))
    ]
    # The low-quality text is synthetic.
    low_quality, near_duplicate, contaminated = (
        (20, "### ".join(words(1, 50))),
        (21, generate_text(3).lower()),
        (22, f"{generate_text(11)} {generate_text(99, 30)}"),
    )
    rows = [
        *clean_rows,
        clean_rows[5],
        low_quality,
        near_duplicate,
        contaminated,
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_corpus(
        tmp_path, rows, "kept", "dropped_lines", "first", "matches", "length", "_doc"
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))

    retained_ids = [None, *range(10)]
    assert [
        [doc_id for (doc_id,) in collect_sorted(df.select("doc_id"))]
        for df in stage_dfs[1:]
    ] == [
        [None, *range(6), *range(5, 10), 21, 22],
        [None, *range(6), *range(5, 10), 21, 22],
        [*retained_ids, 22],
        retained_ids,
        [None] * (math.ceil(len(encode_text(clean_rows[-1][1])) / 4096) - 1)
        + retained_ids,
    ]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    for row in stage_dfs[-2].collect():
        assert (footer in row.text) == (row.doc_id == 0) and row.n_chars == len(
            row.text
        )
        assert list(row[4:]) == stage_dfs[0].columns[4:]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0


def test_pipeline_leaves_only_final_output_on_shared_storage(
    spark, tmp_path, shared_storage
):
    chunks_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, [(i, generate_text(i % 3)) for i in range(6)])
    )
    assert len(list(shared_storage.iterdir())) == 1
    assert collect_sorted(chunks_df.select("doc_id")) == [(0,), (1,), (2,)]
