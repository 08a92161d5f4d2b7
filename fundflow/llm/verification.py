"""Verify a whole delivered dataset against its Merkle manifest, trusting only the published root.

An inclusion proof shows that an entry is in the tree, but not that the manifest is complete. Completeness follows from
the proof lengths: a leaf with ``k`` siblings on its path has weight ``2 ** -k``, and the weights of distinct leaves sum
to one only if all are present (Kraft's equality). Counting entries by ``k`` thus avoids rebuilding the tree.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    translate,
    when,
)

from fundflow.llm.hash_tree import DIGEST_CHARS, LEFT, NONE, RIGHT
from fundflow.llm.merkle import TreeLayout, compute_root_from_proof
from fundflow.operators.merges import union_by_name
from fundflow.scratch import materialize


class ManifestIntegrityError(ValueError):
    """The manifest does not match the root: entries are forged or missing, or it belongs to another root."""


def verify(
    documents: DataFrame,
    entries: DataFrame,
    root: str | None,
    layout: TreeLayout = TreeLayout(),
) -> DataFrame:
    """Reconcile ``documents`` with the ``entries`` of :func:`~fundflow.llm.merkle.build_manifest`, per ``leaf``.

    ``n_found`` counts the documents with that leaf, and ``n_listed`` its positions in the tree. Its ``state`` is
    ``intact`` if the two agree, ``missing`` if fewer are found and ``unlisted`` if more are. An altered document thus
    gives one missing and one unlisted leaf. A missing leaf's ``doc_id`` comes from the manifest; no proof covers it.

    Duplicate documents each count, whereas entries are deduplicated. Null and empty values differ, texts are hashed
    whole and never shuffled, and columns outside the ``layout`` are ignored. The root of an empty dataset is None.
    """
    expected = _verify_entries(entries, root).select(
        "leaf", col("doc_id").alias("listed_id"), lit(True).alias("is_listed")
    )
    actual = documents.select(layout.leaf().alias("leaf"), col("doc_id").cast("bigint"))
    aggregations = (
        coalesce(F.min("doc_id"), F.min("listed_id")).alias("doc_id"),
        count_if(col("is_listed").isNull()).alias("n_found"),
        count("is_listed").alias("n_listed"),
    )
    count_diff = col("n_found") - col("n_listed")
    state = (
        when(count_diff < 0, "missing")
        .when(count_diff > 0, "unlisted")
        .otherwise("intact")
    )
    return (
        union_by_name(actual, expected)
        .groupBy("leaf")
        .agg(*aggregations)
        .withColumn("state", state)
    )


def _verify_entries(entries: DataFrame, root: str | None) -> DataFrame:
    """Return the ``leaf`` and ``doc_id`` per tree position. Raise if entries are invalid or incomplete for ``root``."""
    leaf = col("leaf")
    sides = col("sides")
    siblings = col("siblings")
    n_siblings = length(translate(sides, NONE, ""))
    # Without these checks, one position could be encoded in several ways and mask missing entries.
    is_well_formed = (
        (translate(sides, LEFT + RIGHT + NONE, "") == "")
        & (length(siblings) == n_siblings * DIGEST_CHARS)
        & (length(leaf) == DIGEST_CHARS)
    )
    is_proven = (
        is_well_formed & (compute_root_from_proof(leaf, sides, siblings) == lit(root))
    ).eqNullSafe(True)
    checked = entries.select("leaf", "sides", "doc_id", is_proven.alias("is_proven"))
    positions = materialize(
        checked.groupBy("leaf", "sides", "is_proven").agg(
            F.min("doc_id").alias("doc_id")
        )
    )

    counts = positions.groupBy(when(col("is_proven"), n_siblings)).count()
    counts_by_depth = dict(counts.collect())
    if None in counts_by_depth:
        raise ManifestIntegrityError(
            f"{counts_by_depth[None]} entries do not lead to the root {root}"
        )
    if (
        root is not None
        and sum(Fraction(n, 2**depth) for depth, n in counts_by_depth.items()) != 1
    ):
        raise ManifestIntegrityError(
            f"some entries of the tree with the root {root} have been left out"
        )
    return positions
