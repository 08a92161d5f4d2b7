"""Merkle manifest of a dataset: a root hash that commits to every row, and a short inclusion proof per row.

Each shard, such as a language, has a binary tree over its rows, and a top-level tree combines the shard roots. Any
of these may be too large for one machine, so trees are partitioned into tiers of aligned blocks. A bottom-up pass
sends each block's root digest to the next tier. A top-down pass gives every block member its proof to the root.

Each leaf block therefore receives all the siblings along its path to the root. It can then compute the version of
the whole tree in which one of its leaves has changed by path copying, first within the block and then above it.
This keeps versions distributed across the leaf blocks and avoids skew in the few blocks near the root.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fundflow.llm.hash_tree import (
    Proof,
    build_tree,
    build_root_from_proof,
    get_leaf_proofs,
    replace_leaf,
)
from fundflow.operators.joins import even_join, lookup
from fundflow.operators.ranking import number_within
from fundflow.scratch import materialize

_NODE_SCHEMA = pa.schema(
    {
        "tree": pa.string(),
        "position": pa.int64(),
        "size": pa.int64(),
        "digest": pa.string(),
    }
)
_PROOF_FIELDS = dict.fromkeys(["sides", "siblings", "subroot", "root"], pa.string())
_PROOF_SCHEMA = pa.schema(
    {"tree": pa.string(), "position": pa.int64(), **_PROOF_FIELDS}
)
_MANIFEST_ENTRY_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shard": pa.string(),
        "position": pa.int64(),
        "leaf": pa.string(),
        **_PROOF_FIELDS,
        "copied_nodes": pa.list_(pa.string()),
        "version_root": pa.string(),
    }
)


@dataclass(frozen=True)
class TreeLayout:
    """Merkle tree configuration: the ``fields`` hashed into each leaf and the ``shard`` column.

    A block has ``2 ** block_height`` members. This bounds memory per task and does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    shard: str = "lang"
    block_height: int = 10

    def leaf(self, row: Column | None = None) -> Column:
        """Return the SHA-256 of a row or the struct ``row``, encoding fields as ``BYTES:VALUE``, or ``-`` if null."""
        values = [
            (col(name) if row is None else row[name]).cast("string")
            for name in self.fields
        ]
        encoded = [
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        ]
        return sha2(concat(*encoded), 256)


def build_manifest(
    documents: DataFrame,
    edits: DataFrame | None = None,
    layout: TreeLayout = TreeLayout(),
) -> DataFrame:
    """Return one row per document with its tree position, inclusion proof and the tree version its edit produces.

    * ``doc_id``, ``shard`` and zero-based ``position``. Leaves are sorted by id within a shard, and shards bytewise.
    * ``leaf``, ``subroot`` and ``root``. A node is the SHA-256 of the hex digests of its one or two children.
    * ``siblings``, the sibling digests concatenated from the leaf up, and ``sides``, with ``L``, ``R`` or ``-`` (no
      sibling) for each level. Use :func:`compute_root_from_proof` to verify a row against these.
    * ``copied_nodes`` and ``version_root``. ``edits`` has ``before`` and ``after`` structs, like a change feed.
      Each edited row gets its own version, in which only that row changes and its position is preserved. The version
      has one new node per level, listed from the leaf up, and shares all others. Unedited rows copy no nodes.

    Null ids and shards sort first, and rows with the same id are ordered by leaf digest. Duplicate rows are separate
    leaves, and an edit applies to each. Conflicting edits resolve to the one with the smallest digest, and unmatched
    edits are ignored. Null and empty text hash differently. Texts are hashed in full and never shuffled. An empty
    input has no root and returns no rows.
    """
    if layout.block_height < 1:
        raise ValueError(f"block_height must be positive, not {layout.block_height}")
    # The "+" prefix distinguishes the empty-string shard from the null shard and preserves sort order.
    tree_key = coalesce(concat(lit("+"), col(layout.shard).cast("string")), lit(""))
    leaves = documents.select(
        tree_key.alias("tree"),
        col("doc_id").cast("bigint"),
        layout.leaf().alias("digest"),
    )
    indexed_leaves = _with_positions(
        _with_edits(materialize(leaves), edits, layout), ["doc_id", "digest"]
    )
    builder = _TierBuilder(layout.block_height)
    blocks = builder.connected_blocks(
        indexed_leaves, _get_max_tree_size(indexed_leaves), builder.join_shards
    )
    return blocks.mapInArrow(
        _build_manifest_entries, from_arrow_schema(_MANIFEST_ENTRY_SCHEMA)
    )


def compute_root_from_proof(leaf: Column, sides: Column, siblings: Column) -> Column:
    """Compute the root from ``leaf`` and its :func:`build_manifest` proof. An intact row yields the known root."""

    def hash_level(state: Column, side: Column) -> Column:
        n_chars = when(side == "-", 0).otherwise(length(state["digest"]))
        sibling = substring(siblings, state["read"] + 1, n_chars)
        children = when(side == "L", concat(sibling, state["digest"])).otherwise(
            concat(state["digest"], sibling)
        )
        return struct(
            sha2(children, 256).alias("digest"), (state["read"] + n_chars).alias("read")
        )

    levels = regexp_extract_all(sides, lit("."), 0)
    return aggregate(
        levels,
        struct(leaf, lit(0)).cast("struct<digest: string, read: int>"),
        hash_level,
    )["digest"]


def _with_edits(
    leaves: DataFrame, edits: DataFrame | None, layout: TreeLayout
) -> DataFrame:
    """Add ``edited``, the row's digest after its edit, or null if it has no edit."""
    if edits is None:
        return leaves.withColumn("edited", lit(None).cast("string"))
    digests = edits.select(
        layout.leaf(col("before")).alias("digest"),
        layout.leaf(col("after")).alias("edited"),
    )
    changes = (
        materialize(digests)
        .where("digest != edited")
        .groupBy("digest")
        .agg(F.min("edited").alias("edited"))
    )
    return lookup(leaves, changes, ["digest"])


def _with_positions(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's zero-based ``position`` in its ``tree`` and the ``size`` of that tree level."""
    numbered = number_within(nodes, ["tree"], order_by).withColumnRenamed(
        "group_size", "size"
    )
    return numbered.withColumn("position", col("position") - 1)


def _get_max_tree_size(nodes: DataFrame) -> int:
    return nodes.agg(F.max("size")).first()[0] or 0


@dataclass(frozen=True)
class _TierBuilder:
    """Builds Merkle trees ``height`` levels at a time. Each tier is a DataFrame with ``_NODE_SCHEMA``."""

    height: int

    def connected_blocks(
        self,
        nodes: DataFrame,
        max_size: int,
        root_proof_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Group a tier into blocks, each with its ``members`` and the inclusion proof of its block root.

        ``max_size`` bounds the node count per tree in this tier. ``root_proof_fn`` returns proofs for the tree roots.
        """
        block_size = 1 << self.height
        member = struct(
            "position",
            *(
                name
                for name in nodes.columns
                if name not in ("tree", "position", "size")
            ),
        )
        grouped = nodes.groupBy(
            "tree", "size", shiftright("position", self.height).alias("block")
        )
        blocks = materialize(
            grouped.agg(sort_array(collect_list(member)).alias("members"))
        )
        # Only a tree's top tier may have fewer levels. In lower tiers, partial blocks are hashed to the full height.
        levels_left = when(col("size") > 1, length(F.bin(col("size") - 1))).otherwise(0)
        blocks = blocks.withColumn("height", least(levels_left, lit(self.height)))
        digests = blocks.select(
            "tree", "block", "size", "height", col("members.digest").alias("digests")
        )
        block_roots = materialize(
            digests.mapInArrow(_compute_block_roots, from_arrow_schema(_NODE_SCHEMA))
        )
        proofs = self.ways_up(
            block_roots, math.ceil(max_size / block_size), root_proof_fn
        ).withColumnRenamed("position", "block")
        return even_join(blocks, materialize(proofs), ["tree", "block"])

    def ways_up(
        self,
        nodes: DataFrame,
        max_size: int,
        root_proof_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the inclusion proof of each node in a tier, as ``_PROOF_SCHEMA`` rows."""
        if max_size <= 1:
            return root_proof_fn(nodes).select(*_PROOF_SCHEMA.names)
        return self.connected_blocks(nodes, max_size, root_proof_fn).mapInArrow(
            _compute_member_proofs, from_arrow_schema(_PROOF_SCHEMA)
        )

    def join_shards(self, subroots: DataFrame) -> DataFrame:
        """Build the top-level tree over the shards' ``subroots`` and return an inclusion proof for each."""
        leaves = _with_positions(
            subroots.select(
                col("tree").alias("shard"), lit("").alias("tree"), "digest"
            ),
            ["shard"],
        )
        proofs = self.ways_up(
            leaves.drop("shard"), subroots.count(), _with_root_proof
        ).drop("tree", "subroot")
        shards = leaves.select(
            col("shard").alias("tree"), col("digest").alias("subroot"), "position"
        )
        return even_join(shards, proofs, ["position"]).withColumn(
            "position", lit(0).cast("bigint")
        )


def _with_root_proof(root: DataFrame) -> DataFrame:
    empty = lit("")
    return root.withColumns(
        {"sides": empty, "siblings": empty, "subroot": empty, "root": col("digest")}
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _compute_block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's root as a node of the next tier."""
    for block in _iter_rows(batches):
        size = ((block["size"] - 1) >> block["height"]) + 1
        block_root = build_tree(block["digests"], block["height"])
        yield pa.record_batch(
            [[block["tree"]], [block["block"]], [size], [block_root.digest]],
            _NODE_SCHEMA,
        )


def _compute_member_proofs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in _iter_rows(batches):
        block_root = build_tree(
            [member["digest"] for member in block["members"]], block["height"]
        )
        proofs = get_leaf_proofs(block_root, Proof(block["sides"], block["siblings"]))
        proof_rows = [
            block | member | proof._asdict()
            for member, proof in zip(block["members"], proofs, strict=True)
        ]
        yield pa.RecordBatch.from_pylist(proof_rows, _PROOF_SCHEMA)


def _build_manifest_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the manifest rows for each leaf block."""
    for block in _iter_rows(batches):
        block_proof = Proof(block["sides"], block["siblings"])
        block_root = build_tree(
            [member["digest"] for member in block["members"]], block["height"]
        )
        root = build_root_from_proof(block_root, block_proof)
        shard = block["tree"][1:] if block["tree"] else None
        entries = []
        for member, proof in zip(
            block["members"], get_leaf_proofs(block_root, block_proof), strict=True
        ):
            copied_nodes = (
                replace_leaf(root, proof.sides, member["edited"])
                if member["edited"]
                else []
            )
            leaf_fields = member["doc_id"], shard, member["position"], member["digest"]
            version_fields = [node.digest for node in copied_nodes], (
                copied_nodes[-1] if copied_nodes else root
            ).digest
            entries.append(
                (*leaf_fields, *proof, block["subroot"], block["root"], *version_fields)
            )
        yield pa.record_batch(list(zip(*entries)), _MANIFEST_ENTRY_SCHEMA)
