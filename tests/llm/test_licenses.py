"""Test license name detection against a naive search, and fuzzy matching on deliberately edited notices."""

from __future__ import annotations

import random
import re
from difflib import SequenceMatcher

import pytest

from fundflow.llm.license_templates import (
    MAJOR_NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    TEMPLATES,
    LicenseTemplate,
)
from fundflow.llm.licenses import scan_licenses
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, generate_text
from tests.support import sort_rows


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
    )


def test_matches_license_names_on_consecutive_words(spark):
    rng = random.Random(8)
    parts = [
        "MIT",
        "mit",
        "License",
        "license",
        "apache",
        "General Public",
        "general",
        "public",
        "licensé",
        "MİT",
    ]
    rows = [
        (i, "".join(rng.choice(parts) + rng.choice(" _\n-") for _ in range(i)))
        for i in range(60)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *[(70, "mit license")] * 2,
        (None, generate_text(1, 30_000) + " MIT License" * 3_000),
    ]

    def reference_matches(text: str | None) -> tuple:
        tokens = tokenize_words(text)
        phrases = [
            (tokenize_words(name.text), name.label) for name in MAJOR_NAME_TEMPLATES
        ]
        matches = [
            (i, label)
            for i in range(len(tokens))
            for name, label in phrases
            if tokens[i : i + len(name)] == name
        ]
        return len(tokens), matches

    results = scan_licenses(
        create_corpus(spark, rows, "licenses", "n_words", "hash")
    ).collect()
    major_name_matches = [
        (
            r.doc_id,
            r.n_words,
            [(s.start, s.label) for s in r.licenses if s.template < 3],
        )
        for r in results
    ]
    assert sort_rows(major_name_matches) == sort_rows(
        (doc_id, *reference_matches(text)) for doc_id, text in rows
    )


def test_edited_notice_matches_are_chained_across_diagonals_and_verified(spark):
    notice = tokenize_words(NOTICE_TEMPLATES[0].text)
    n = len(notice)
    texts = {
        "whole": notice,
        "changed": [*notice[:20], "other", *notice[21:]],
        "inserted": [*notice[:20], "three", "more", "words", *notice[20:]],
        "shortened": notice[:15] + notice[17:33] + notice[34:],
        "twice": notice + notice,
        "half": notice[: n // 2],
        "torn": [*notice[: n // 2], *["gap"] * 30, *notice[n // 2 :]],
        "swapped": notice[n // 2 :] + notice[: n // 2],
    }
    rows = [
        (i, " ".join(["two", "words", *text, "after"]))
        for i, text in enumerate(texts.values())
    ]
    results = scan_licenses(create_corpus(spark, rows)).collect()
    assert {
        list(texts)[r.doc_id]: [(s.start, s.end, s.similarity) for s in r.licenses]
        for r in results
    } == {
        "whole": [(2, 2 + n, 1.0)],
        "changed": [(2, 2 + n, (n - 1) / n)],
        "inserted": [(2, 5 + n, n / (n + 3))],
        "shortened": [(2, n - 1, (n - 3) / n)],
        "twice": [(2, 2 + n, 1.0), (2 + n, 2 + 2 * n, 1.0)],
        "half": [],
        "torn": [],
        "swapped": [],
    }


def test_spans_in_edited_long_template_match_reference_alignment(spark):
    rng = random.Random(9)
    template = [f"w{i}" for i in range(200)]
    variants = [
        [*template[:90], *["new"] * n, *template[90:]] for n in (12, 13, 40, 50, 51)
    ]
    for _ in range(60):
        variants.append(list(template))
        for position in sorted(rng.sample(range(10, 180, 25), 4), reverse=True):
            variants[-1][position : position + rng.randint(0, 15)] = [
                "new"
            ] * rng.randint(0, 20)

    def reference_spans(variant: list[str]) -> list[tuple]:
        blocks = SequenceMatcher(
            None, template, variant, autojunk=False
        ).get_matching_blocks()
        similarity = sum(block.size for block in blocks) / max(
            len(template), len(variant)
        )
        return [(1, 1 + len(variant), similarity)] if similarity >= 0.8 else []

    documents_df = create_corpus(
        spark,
        [
            (i, " ".join(["before", *variant, "after"]))
            for i, variant in enumerate(variants)
        ],
        "_doc",
    )
    results = (
        scan_licenses(documents_df, [LicenseTemplate("long", " ".join(template), 0.8)])
        .orderBy("doc_id")
        .collect()
    )
    assert [
        [(s.start, s.end, s.similarity) for s in row.licenses] for row in results
    ] == list(map(reference_spans, variants))
    assert [bool(row.licenses) for row in results[:5]] == [
        True,
        True,
        True,
        True,
        False,
    ]
    assert results[0]["_doc"] == "_doc"


def test_every_template_matches_its_own_text(spark):
    result_df = scan_licenses(
        create_corpus(
            spark,
            [
                (i, f"{generate_text(i)} {t.text} {generate_text(i)}")
                for i, t in enumerate(TEMPLATES)
            ],
        )
    )
    for row in result_df.collect():
        assert (row.doc_id, 80, 1.0) in [
            (span.template, span.start, span.similarity) for span in row.licenses
        ]


def test_accepts_empty_input_but_rejects_empty_template(spark):
    assert scan_licenses(create_corpus(spark, [])).count() == 0
    with pytest.raises(ValueError):
        scan_licenses(create_corpus(spark, []), [LicenseTemplate("none", "...")])
