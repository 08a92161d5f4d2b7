"""Test template-based line deduplication on handwritten boilerplate and against a reference. Names and addresses are synthetic."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

from fundflow.llm.line_dedup import (
    TemplateTree,
    dedup_lines,
    drop_repeated_lines,
    find_recurring_templates,
)
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus, generate_text
from tests.support import sort_rows, collect_sorted

NAMES = ["ann", "bob", "cy", "dee", "eve", "flo"]
PAGES = [
    (
        i,
        f"Page {i} of 60\n{generate_text(i, 20)}\n\nPosted by {name} in the forum for {name}s and friends\n{i} {i * 7} {i * 9}",
    )
    for i, name in enumerate(NAMES)
]


def reference_templates(line: str, tree: TemplateTree) -> set[tuple]:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", line)
    masked = [None if re.search("[0-9@]", token) else token for token in tokens]
    if sum(token is not None for token in masked) < tree.similarity * len(tokens):
        masked = tokens
    prefix_length = min(tree.leading_tokens, len(tokens))
    boundaries = [
        prefix_length + (len(tokens) - prefix_length) * i // tree.fields
        for i in range(tree.fields + 1)
    ]
    templates = {tuple(masked)} if tokens else set()
    for size in range(1, tree.variable_fields + 1):
        for fields in itertools.combinations(itertools.pairwise(boundaries), size):
            template = tuple(
                None if any(start <= i < end for start, end in fields) else t
                for i, t in enumerate(masked)
            )
            if sum(token is not None for token in template) >= max(
                tree.similarity * len(tokens), tree.min_constants
            ):
                templates.add(template)
    return templates


def test_line_dedup_matches_brute_force_template_counts(strained):
    rng = random.Random(5)
    tree = TemplateTree(min_constants=3)

    def generate_line() -> str:
        return " ".join(
            rng.choices(["a", "b", "c", "d", "x1", "7"], k=rng.randint(0, 9))
        )

    rows = [(i, "\n".join(generate_line() for _ in range(8))) for i in range(150)]
    rows += [
        *EDGE_CASE_ROWS,
        (500, "\n".join(["a b", generate_text(1, 5_000)] + ["a"] * 20_000)),
    ]
    docs_by_template = defaultdict(set)
    for row in rows:
        for text in set((row[1] or "").split("\n")):
            for template in reference_templates(text, tree):
                docs_by_template[template].add(row)

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        lines = dict(enumerate((text or "").split("\n")))
        lines_to_drop = {
            text
            for text in set(lines.values())
            if any(
                len(docs_by_template[t]) >= 3 for t in reference_templates(text, tree)
            )
        }
        deduped_text = "\n".join(
            line for line in lines.values() if line not in lines_to_drop
        )
        return (
            doc_id,
            text and deduped_text,
            [
                line_number
                for line_number, line in lines.items()
                if line in lines_to_drop
            ],
        )

    result_df = dedup_lines(
        create_corpus(strained, rows, "dropped_lines").repartition(3),
        min_documents=3,
        tree=tree,
    )
    assert collect_sorted(result_df) == sort_rows(
        itertools.starmap(build_expected_row, rows)
    )


def test_removes_boilerplate_with_variable_fields(spark):
    documents_df = create_corpus(spark, PAGES)
    assert collect_sorted(dedup_lines(documents_df)) == [
        (i, f"{generate_text(i, 20)}\n\n{i} {i * 7} {i * 9}", [0, 3]) for i in range(6)
    ]
    assert collect_sorted(find_recurring_templates(documents_df)) == [
        ("Page <*> of 60", 6),
        ("Posted by <*> in the forum for <*> and friends", 6),
    ]


def test_document_frequency_ignores_in_document_repeats_and_duplicate_rows(spark):
    rows = [(1, "again\n" * 9), *[(2, "twice over")] * 9]
    assert collect_sorted(dedup_lines(create_corpus(spark, rows))) == [
        (*row, []) for row in rows
    ]


def test_keeps_first_occurrence_of_duplicate_text_intact(spark):
    duplicate_rows = [(i, generate_text(1)) for i in range(10, 16)] + [
        (20, generate_text(1) + "\nits own line")
    ]
    deduped_df = drop_repeated_lines(
        create_corpus(spark, [*duplicate_rows, *EDGE_CASE_ROWS], "dropped_lines")
    )
    assert collect_sorted(deduped_df) == sort_rows(
        (*row, "dropped_lines")
        for row in [duplicate_rows[0], (20, "its own line"), *EDGE_CASE_ROWS]
    )


def test_empty_input_produces_empty_output(spark):
    assert drop_repeated_lines(create_corpus(spark, [])).count() == 0
