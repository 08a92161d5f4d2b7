"""Test the Merkle manifest against reference trees built in full, level by level."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, get, lit, sha2, struct

from fundflow.llm import hash_tree
from fundflow.llm.jobs import audit_manifest
from fundflow.llm.merkle import TreeLayout, compute_root_from_proof, build_manifest
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, create_df
from tests.support import sort_rows, collect_sorted

COLUMNS = {
    "doc_id": pa.int64(),
    "source": pa.string(),
    "lang": pa.string(),
    "n_chars": pa.int64(),
    "text": pa.string(),
}
ROWS = [
    *((i * 37 % 101, "web", "en", i, generate_text(i, 5)) for i in range(37)),
    *(
        (200 + i, None, ["de", "", None, "é", "Z"][i % 5], None, f"text {i}")
        for i in range(21)
    ),
    *((doc_id, "odd", "fr", 3, text) for doc_id, text in EDGE_CASE_ROWS),
    (300, "books", "alone", 0, generate_text(0, 50_000)),
]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_tree_levels(nodes: list[str]) -> list[list[str]]:
    parents = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return [nodes] if len(nodes) == 1 else [nodes, *build_tree_levels(parents)]


def siblings(tree: list[list[str]], index: int) -> list[str]:
    return [
        level[index >> height ^ 1]
        for height, level in enumerate(tree)
        if index >> height ^ 1 < len(level)
    ]


def compute_root_with_replacement(nodes: list[str], index: int, node: str) -> str:
    return build_tree_levels([*nodes[:index], node, *nodes[index + 1 :]])[-1][0]


def reference_audit(rows: list[tuple], edit) -> list[tuple]:
    """Compute the expected audit by rebuilding the shard tree and top-level tree for each edited row."""
    langs = [lang for (lang,) in sort_rows({(row[2],) for row in rows})]
    shards = [
        sort_rows(
            (row[0], hash_leaf(row), hash_leaf(edit(row)))
            for row in rows
            if row[2] == lang
        )
        for lang in langs
    ]
    trees = [build_tree_levels([leaf for _, leaf, _ in shard]) for shard in shards]
    top_tree = build_tree_levels([tree[-1][0] for tree in trees])
    audit = []
    for shard_index, (shard, tree) in enumerate(zip(shards, trees)):
        for leaf_index, (doc_id, leaf, edited_leaf) in enumerate(shard):
            proof = digest(
                *siblings(tree, leaf_index), *siblings(top_tree, shard_index)
            )
            new_root = compute_root_with_replacement(
                top_tree[0],
                shard_index,
                compute_root_with_replacement(tree[0], leaf_index, edited_leaf),
            )
            audit.append(
                (
                    doc_id,
                    leaf,
                    tree[-1][0],
                    top_tree[-1][0],
                    proof,
                    new_root,
                    new_root == top_tree[-1][0],
                )
            )
    return sort_rows(audit)


def relabel(row: tuple) -> tuple:
    return (row[0], "odd", *row[2:]) if row[0] is not None and row[0] % 3 == 0 else row


def create_label_edits(documents):
    row = struct(*COLUMNS)
    edit_columns = row.alias("before"), row.withField("source", lit("odd")).alias(
        "after"
    )
    return documents.filter("doc_id % 3 = 0").select(*edit_columns)


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[:2]], ids=["many", "one", "two"])
def test_audit_matches_full_tree_rebuild(spark, rows):
    documents = create_df(spark, rows, **COLUMNS).withColumns(
        {name: lit(1) for name in ("tree", "digest", "position")}
    )
    assert collect_sorted(
        audit_manifest(documents, create_label_edits(documents))
    ) == reference_audit(rows, relabel)


def test_multi_tier_layout_produces_same_digests(strained):
    documents = create_df(strained, ROWS, **COLUMNS).repartition(3)
    entries = build_manifest(
        documents, create_label_edits(documents), TreeLayout(block_height=2)
    )
    digests = entries.select(
        "doc_id", "leaf", "subroot", "root", sha2("siblings", 256), "version_root"
    )
    assert collect_sorted(digests) == [
        row[:-1] for row in reference_audit(ROWS, relabel)
    ]


def test_proofs_reproduce_root_and_edits_copy_one_node_per_level(spark):
    documents = create_df(spark, ROWS, **COLUMNS)
    proof = col("sides"), col("siblings")
    root_columns = {
        "intact": compute_root_from_proof(col("leaf"), *proof),
        "edited": compute_root_from_proof(get("copied_nodes", 0), *proof),
    }
    entries = (
        build_manifest(documents, create_label_edits(documents))
        .withColumns(root_columns)
        .collect()
    )
    assert sum(bool(entry.copied_nodes) for entry in entries) == sum(
        relabel(row) != row for row in ROWS
    )
    assert {entry.shard for entry in entries} == {row[2] for row in ROWS}
    for entry in entries:
        assert entry.intact == entry.root
        if entry.copied_nodes:
            assert len(entry.copied_nodes) == len(entry.sides) + 1
            assert (
                entry.edited
                == entry.version_root
                == entry.copied_nodes[-1]
                != entry.root
            )


def test_replace_leaf_shares_nodes_outside_leaf_to_root_path():
    def collect_node_ids(node):
        return {id(node)}.union(*map(collect_node_ids, node.children))

    leaves = [digest(str(i)) for i in range(11)]
    root = hash_tree.build_tree(leaves, 4)
    for leaf_index, proof in enumerate(
        hash_tree.get_leaf_proofs(root, hash_tree.Proof())
    ):
        copied_nodes = hash_tree.replace_leaf(root, proof.sides, digest("new"))
        assert copied_nodes[-1].digest == compute_root_with_replacement(
            leaves, leaf_index, digest("new")
        )
        assert collect_node_ids(copied_nodes[-1]) - collect_node_ids(root) == set(
            map(id, copied_nodes)
        )
    assert root.digest == build_tree_levels(leaves)[-1][0]


def test_audit_verifies_unedited_rows_and_handles_empty_input(spark):
    assert collect_sorted(
        audit_manifest(create_df(spark, ROWS, **COLUMNS))
    ) == reference_audit(ROWS, lambda row: row)
    assert audit_manifest(create_df(spark, [], **COLUMNS)).count() == 0
