"""Test the Hamming index and window search against brute force and on injected benchmark items (all synthetic)."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fundflow.llm import decontamination
from fundflow.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    get_skipped_items,
)
from fundflow.llm.passages import MatchConfig
from fundflow.llm.texts import PUNCTUATION_DROPPED, TextBlock, Words
from fundflow.llm.window_search import HammingIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus,
    generate_text,
    create_df,
    words,
)
from tests.support import sort_rows, collect_sorted


def create_benchmark(spark, rows):
    return create_df(spark, rows, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize(("radius", "n_blocks"), [(0, 1), (3, 4), (9, 4), (17, 6)])
def test_hamming_index_finds_all_neighbors_within_radius(radius, n_blocks):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n))
        for n in [radius, radius + 1] * 100
    ]
    queries = [rng.choice(fingerprints) ^ mask for mask in flip_masks]
    pairs = [
        (i, j, (a ^ b).bit_count())
        for i, a in enumerate(queries)
        for j, b in enumerate(fingerprints)
    ]
    actual = HammingIndex(np.array(fingerprints, np.uint64), radius, n_blocks).near(
        np.array(queries, np.uint64)
    )
    assert actual == [pair for pair in pairs if pair[2] <= radius]


def get_shingle_hashes(text: str) -> list[int]:
    return Words(TextBlock([text.encode()]), PUNCTUATION_DROPPED).ngrams(5)[2].tolist()


def compute_simhash(shingles: list[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in shingles) > len(shingles)
    )


def test_matches_agree_with_brute_force_window_search(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ENTRIES_PER_BLOCK", 1_000)
    monkeypatch.setattr(decontamination, "MAX_SLICE_BYTES", 5_000)
    rng = random.Random(6)
    shared_prefix = words(0, 12)
    items = [
        (shared_prefix if i % 2 else []) + words(i + 1, 15 + 9 * i) for i in range(10)
    ]
    rows = []
    for doc_id in range(150):
        leaked_words = rng.choice(items)[rng.choice([0, 0, 2, 9]) :]
        for _ in range(rng.choice([0, 1, 1, 2])):
            position = rng.randrange(len(leaked_words))
            leaked_words[position : position + rng.randint(0, 1)] = [
                "edit"
            ] * rng.randint(0, 1)
        rows.append(
            (
                doc_id,
                " ".join(
                    words(100 + doc_id, rng.choice([0, 20]))
                    + leaked_words
                    + ["end"] * rng.randint(0, 3)
                ),
            )
        )

    shingles_by_item = [get_shingle_hashes(" ".join(item)) for item in items]
    item_frequency = Counter(
        shingle for item_shingles in shingles_by_item for shingle in set(item_shingles)
    )
    similar_pairs, expected = set(), {}
    for doc_id, text in rows:
        text_shingles = get_shingle_hashes(text)
        for item_id, item_shingles in enumerate(shingles_by_item):
            for start in range(max(1, len(text_shingles) - len(item_shingles) + 1)):
                window = text_shingles[start : start + len(item_shingles)]
                intersection = list(
                    (Counter(window) & Counter(item_shingles)).elements()
                )
                union_weight = (
                    sum(1 / item_frequency[shingle] for shingle in item_shingles)
                    + len(item_shingles)
                    - len(intersection)
                )
                similarity = round(
                    sum(1 / item_frequency[shingle] for shingle in intersection)
                    / union_weight,
                    12,
                )
                if similarity >= 0.8:
                    similar_pairs.add((doc_id, item_id))
                    if (
                        compute_simhash(window) ^ compute_simhash(item_shingles)
                    ).bit_count() <= MatchConfig().radius:
                        expected[doc_id, item_id] = max(
                            similarity, expected.get((doc_id, item_id), 0)
                        )

    result_df = find_contamination(
        create_corpus(spark, rows),
        create_benchmark(spark, enumerate(map(" ".join, items))),
    )
    actual = {
        (row.doc_id, match.item_id): match.similarity
        for row in result_df.collect()
        for match in row.matches
    }
    assert actual == pytest.approx(expected)
    assert sum(similarity < 1 for similarity in actual.values()) > 15
    assert len(actual) >= 0.98 * len(similar_pairs)


BENCHMARK_ITEMS = [
    (1, generate_text(1, 30)),
    (1, generate_text(1, 30)),
    (2, f"{generate_text(2, 20)}\n{generate_text(3, 20)}"),
    (None, generate_text(4, 20)),
    (3, None),
    (4, "the same old row"),
]


def test_match_reports_byte_offsets_of_leaked_text(spark):
    leaked_text = generate_text(1, 30).upper().replace(" ", ",\n").rstrip(".")
    prefix = f"{generate_text(9, 40_000)} é "
    documents_df = create_corpus(spark, [(1, f"{prefix}{leaked_text} more")], "matches")
    [row] = find_contamination(
        documents_df, create_benchmark(spark, BENCHMARK_ITEMS)
    ).collect()
    start = len(prefix.encode())
    assert list(map(tuple, row.matches)) == [
        (1, 1.0, 0, start, start + len(leaked_text))
    ]


def test_matching_ignores_case_and_typographic_variants(spark):
    item = "Où l'élève a-t-il caché la clé du \"grand\" théâtre près de l'étang gelé"
    typeset_item = (
        item.replace("'", "’")
        .replace('"grand"', "«\u00a0grand\u00a0»")
        .replace("-", "\u2011")
    )
    variants = [item.upper(), typeset_item]
    documents_df = create_corpus(
        spark, [(i, f"É {variant} fin") for i, variant in enumerate(variants)]
    )
    matches_df = find_contamination(
        documents_df, create_benchmark(spark, [(7, item)])
    ).selectExpr("doc_id", "inline(matches)")
    assert collect_sorted(matches_df) == [
        (i, 7, 1.0, 0, 3, 3 + len(variant.encode()))
        for i, variant in enumerate(variants)
    ]


def test_matches_short_items_cjk_items_and_short_questions_and_reports_skipped_items(
    spark, caplog
):
    cjk_question = "中国最长的河流是哪一条？"
    boilerplate = "Choose the best answer below"
    items = [
        (1, "Name the largest moon"),
        (2, cjk_question),
        (3, f"{boilerplate}\nWho built the old mill?\nAnn"),
        (4, "..."),
    ]
    items.append((5, f"{boilerplate}\n{generate_text(5, 10)}"))
    texts = [
        "So: name the LARGEST moon!",
        f"请问{cjk_question}谢谢",
        "I ask who built the old mill",
        "name the largest",
    ]
    texts += [f"{boilerplate}, Ann", "中国最长的铁路是哪一条？"]
    result_df = find_contamination(
        create_corpus(spark, enumerate(texts), "_doc"), create_benchmark(spark, items)
    )
    expected = [(0, [1]), (1, [2]), (2, [3]), (3, []), (4, []), (5, [])]
    assert collect_sorted(result_df.select("doc_id", "matches.item_id", "_doc")) == [
        (*row, "_doc") for row in expected
    ]
    assert "4 benchmark items or lines are not sought" in caplog.text
    assert collect_sorted(get_skipped_items(create_benchmark(spark, items))) == [
        (3, "Ann", False, "too_short"),
        (3, boilerplate, False, "shared_by_items"),
        (4, "...", True, "too_short"),
        (5, boilerplate, False, "shared_by_items"),
    ]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_drops_only_contaminated_documents(request, session):
    spark = request.getfixturevalue(session)
    contaminated_rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (2, f"{generate_text(8)} {generate_text(3, 20)}"),
        (None, generate_text(4, 20)),
    ]
    # Matches must not cross document boundaries: an item split across adjacent documents contaminates neither.
    clean_rows = [
        (3, generate_text(1, 30)[:90]),
        (4, generate_text(1, 30)[90:]),
        (1, generate_text(8)),
        *EDGE_CASE_ROWS,
    ]
    clean_df = drop_contaminated(
        create_corpus(spark, contaminated_rows + clean_rows, "matches").coalesce(1),
        create_benchmark(spark, BENCHMARK_ITEMS),
    )
    assert collect_sorted(clean_df) == sort_rows(
        (*row, "matches") for row in clean_rows
    )


def test_empty_corpus_or_benchmark_produces_no_matches(spark):
    assert (
        drop_contaminated(
            create_corpus(spark, []), create_benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert drop_contaminated(
        create_corpus(spark, EDGE_CASE_ROWS), create_benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
