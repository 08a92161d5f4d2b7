"""Guessing each set's nearest others at a cost in proportion to the number of sets, by a MinHash forest.

A tree orders all sets by one MinHash, ties by a second and so on, so a crowded bucket is split by further hashes
for as long as it takes (Bawa, Condie and Ganesan 2005). That order is cut into leaves of equal size, and each leaf
is compared within itself. Every set then also tries the neighbours of its neighbours (Dong, Charikar and Li 2011).

Fresh trees are independent of earlier ones, so what they still add shows what was still missing. Passes go on
until that is little, however many the data takes.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    size,
    xxhash64,
)

from fundflow.operators.joins import even_join, lookup
from fundflow.operators.ranking import number_rows, top_k
from fundflow.scratch import materialize, materialized, release

LEAF_SETS = 256
TREES_PER_PASS = 8
TREE_DEPTH = 12
# The search ends with a pass that supplies no more than this share of all neighbours.
SETTLED_SHARE = 0.1
# A larger set is represented by the sample of its tokens that have the smallest hashes.
SKETCH_TOKENS = 256

_PAIR_COLUMNS = ["owner", "other", "size", "other_size"]


def find_approx_neighbours(
    members: DataFrame, min_similarity: float, k: int
) -> DataFrame:
    """Up to ``k`` rows of ``other``, ``size``, ``other_size`` and estimated ``similarity`` for each ``owner``.

    ``members`` has a row per ``owner`` and token ``hash``. A set has ``n_listed`` such rows, and a ``size`` that may
    count further tokens, which are taken to be shared with nobody.
    """
    # This module travels with the tasks, so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    sampled = top_k(members, ["owner"], ["hash"], SKETCH_TOKENS).groupBy(
        "owner", "size"
    )
    rate = (count("*") / F.max("n_listed")).alias("rate")
    sketches = materialize(sampled.agg(collect_list("hash").alias("sketch"), rate))
    best = None
    for number in itertools.count():
        earlier = best
        best = _refine_neighbours(sketches, best, number, min_similarity, k)
        if earlier is not None:
            release(earlier)
        n_new, n_all = best.agg(count_if(col("pass") == number), count("*")).first()
        if n_new <= SETTLED_SHARE * n_all:
            return best.drop("pass")


def leaves(sketches: DataFrame, trees: range) -> DataFrame:
    """Each of ``sketches`` once per tree, with the number of its ``leaf``."""
    keyed = sketches.mapInArrow(
        partial(_with_paths, trees=trees), sketches.withColumn("path", lit(b"")).schema
    )
    placed = number_rows(keyed, ["path", xxhash64("path", "owner"), "owner"], start=0)
    return placed.withColumn("leaf", floor(col("position") / LEAF_SETS)).drop(
        "path", "position"
    )


@materialized
def _refine_neighbours(
    sketches: DataFrame,
    best: DataFrame | None,
    number: int,
    min_similarity: float,
    k: int,
) -> DataFrame:
    """The ``best`` neighbours so far, improved by new trees and then by their own neighbours."""

    def nearest(offers: DataFrame) -> DataFrame:
        pairs = offers.groupBy(*_PAIR_COLUMNS).agg(
            F.max("similarity").alias("similarity"), F.min("pass").alias("pass")
        )
        return top_k(pairs, ["owner"], [desc("similarity"), "pass", "other"], k).drop(
            "rank"
        )

    def compare(leaf: pa.Table) -> pa.Table:
        return _nearest_in_leaf(leaf, min_similarity, k)

    kind = dict(sketches.dtypes)["owner"]
    planted = leaves(
        sketches, range(number * TREES_PER_PASS, (number + 1) * TREES_PER_PASS)
    ).groupBy("leaf")
    schema = (
        f"owner {kind}, other {kind}, size bigint, other_size bigint, similarity double"
    )
    offers = planted.applyInArrow(compare, schema).withColumn("pass", lit(number))
    best = materialize(nearest(offers if best is None else offers.unionByName(best)))
    further = _find_two_hop_neighbours(best, sketches).filter(
        col("similarity") >= min_similarity
    )
    return nearest(best.unionByName(further.withColumn("pass", lit(number))))


def _find_two_hop_neighbours(best: DataFrame, sketches: DataFrame) -> DataFrame:
    """Each set paired with its neighbours' neighbours, and their estimated ``similarity``."""
    links = best.select("owner", "other")
    pairs = lookup(
        links.toDF("owner", "via"), links.toDF("via", "other"), ["via"], "inner"
    ).drop("via")
    others = sketches.select("owner", "size", "sketch", "rate").toDF(
        "other", "other_size", "theirs", "other_rate"
    )
    met = lookup(
        pairs.filter("owner != other").distinct(),
        others,
        ["other"],
        "inner",
        costly=True,
    )
    in_samples = size(array_intersect("sketch", "theirs"))
    n_shared = least(in_samples / least("rate", "other_rate"), "size", "other_size")
    similarity = n_shared / (col("size") + col("other_size") - n_shared)
    return even_join(met, sketches, ["owner"]).select(
        *_PAIR_COLUMNS, similarity.alias("similarity")
    )


def _with_paths(
    batches: Iterator[pa.RecordBatch], trees: range
) -> Iterator[pa.RecordBatch]:
    """Each row once per tree, with a ``path`` of the tree's number and two bytes of each of its MinHashes."""
    for batch in filter(len, batches):
        lengths = batch["sketch"].value_lengths().to_numpy()
        hashes, starts = (
            batch["sketch"].flatten().to_numpy().view(np.uint64),
            np.cumsum(lengths) - lengths,
        )
        for tree in trees:
            factors = np.random.default_rng(tree).integers(
                2**64, size=TREE_DEPTH, dtype=np.uint64
            ) | np.uint64(1)
            levels = [
                np.minimum.reduceat(hashes * factor, starts).astype(np.uint16)
                for factor in factors
            ]
            paths = np.column_stack([np.full(len(batch), tree, np.uint16), *levels])
            yield batch.append_column(
                "path", pa.array(list(map(bytes, paths)), pa.binary())
            )


def _nearest_in_leaf(leaf: pa.Table, min_similarity: float, k: int) -> pa.Table:
    """Each set's ``k`` nearest in the leaf, by one matrix product."""
    # A leaf in which one tree ends and the next begins may have a set twice.
    leaf = leaf.take(np.unique(leaf["owner"].to_numpy(), return_index=True)[1])
    sketches = leaf["sketch"].combine_chunks()
    sizes = leaf["size"].to_numpy()
    rates = leaf["rate"].to_numpy()
    tokens, column = np.unique(sketches.flatten().to_numpy(), return_inverse=True)
    holds = np.zeros((len(leaf), len(tokens)), np.float32)
    holds[sketches.value_parent_indices().to_numpy(), column] = 1
    holds = holds[:, holds.sum(axis=0) > 1]
    n_shared = np.minimum(
        holds @ holds.T / np.minimum.outer(rates, rates), np.minimum.outer(sizes, sizes)
    )
    similarity = n_shared / (np.add.outer(sizes, sizes) - n_shared)
    np.fill_diagonal(similarity, 0)
    closest = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
    owner, place = np.nonzero(
        np.take_along_axis(similarity, closest, axis=1) >= min_similarity
    )
    other = closest[owner, place]
    names = leaf["owner"]
    found = [
        names.take(owner),
        names.take(other),
        sizes[owner],
        sizes[other],
        similarity[owner, other],
    ]
    return pa.table(found, [*_PAIR_COLUMNS, "similarity"])
