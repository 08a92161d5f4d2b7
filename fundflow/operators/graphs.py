"""Iterative graph algorithms.

Edges are read several times, so they should be materialized. Intermediate results are checkpointed to shared
storage, which truncates lineage and avoids recomputing from the start when an executor is lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from fundflow.operators.joins import SaltingPlan, even_join, lookup
from fundflow.operators.merges import union_by_name
from fundflow.scratch import materialize, release, released_afterwards

# Each HITS iteration multiplies scores by at most the number of edges, so normalizing once per this many
# iterations is enough to avoid overflowing a double.
PASSES_PER_SCALING = 5
# Once the graph is contracted to this many edges, finish in a single task to avoid many more tiny jobs.
EDGES_FOR_ONE_TASK = 100_000


def symmetrize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return every edge in both directions, in a single pass over ``edges``."""
    swapped = struct(col(dst_col).alias(src_col), col(src_col).alias(dst_col))
    return edges.select(
        inline(array(struct(src_col, dst_col), swapped)),
        *edges.drop(src_col, dst_col).columns,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another with its ``component``, the smallest reachable node.

    ``edges`` has two columns, one per endpoint. Uses randomised contraction (Bögeholz, Brand and Todor 2018):
    every node merges into whichever of itself and its neighbours has the lowest hash, until few edges are
    left. The graph shrinks geometrically, so even a long chain needs only a logarithmic number of iterations.
    """
    edges = edges.toDF("node", "other").filter(col("node") != col("other"))
    label_history = []
    while not label_history or edges.count() > EDGES_FOR_ONE_TASK:
        priorities = [
            struct(xxhash64(lit(len(label_history)), column), col(column).alias("id"))
            for column in edges.columns
        ]
        representative = F.min(least(*priorities))["id"].alias("label")
        labels = materialize(
            symmetrize_edges(edges, "node", "other").groupBy("node").agg(representative)
        )
        relabelled = _relabel(_relabel(edges, "node", labels), "other", labels)
        contracted = relabelled.select(
            least("node", "other").alias("node"),
            greatest("node", "other").alias("other"),
        )
        previous, edges = edges, materialize(
            contracted.filter(col("node") != col("other")).distinct()
        )
        release(previous)
        label_history.append(labels)

    labels = _union_find(edges)
    for previous in reversed(label_history):
        labels = _relabel(previous, "label", labels)
    labels = materialize(labels)
    release(edges, *label_history)
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return lookup(labels, component_ids, ["label"], "inner").select("node", "component")


def _union_find(edges: DataFrame) -> DataFrame:
    """Run union-find on a small graph in one task, giving each ``node`` its component's root as its ``label``."""

    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents, node_type = {}, None

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            node_type = batch["node"].type
            for node, other in zip(
                batch["node"].to_pylist(), batch["other"].to_pylist()
            ):
                min_root, max_root = sorted((find_root(node), find_root(other)))
                parents[max_root] = min_root
        if nodes := list(parents):
            yield pa.record_batch(
                {
                    "node": pa.array(nodes, node_type),
                    "label": pa.array(map(find_root, nodes), node_type),
                }
            )

    return materialize(
        edges.coalesce(1).mapInArrow(label_nodes, edges.toDF("node", "label").schema)
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = lookup(
        df,
        labels.select(col("node").alias(column), col("label").alias("_new")),
        [column],
    )
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def degrees(edges: DataFrame) -> DataFrame:
    """Return each node of a bipartite graph with its ``kind`` (column name), ``code`` and degree (``n_links``)."""
    endpoints = edges.unpivot([], edges.columns, "kind", "code")
    return endpoints.groupBy("kind", "code").agg(count("*").alias("n_links"))


def find_dense_core(edges: DataFrame, min_degrees: Mapping[str, int]) -> DataFrame:
    """Return the :func:`degrees` of the largest subgraph in which each node meets ``min_degrees`` for its column.

    Low-degree nodes are pruned iteratively, since removing one can push its neighbours below the threshold. Each
    iteration only decrements a degree table. The edges are rewritten once half of them have been removed.
    """
    min_degree = create_map(
        *(lit(part) for item in min_degrees.items() for part in item)
    )[col("kind")]
    degree = col("n_links")
    nodes, remaining_edges, stored_degree_sum = (
        materialize(degrees(edges)),
        edges.select("*"),
        0,
    )
    while True:
        n_low_degree, degree_sum = nodes.agg(
            count_if(degree < min_degree), F.sum(degree)
        ).first()
        if not n_low_degree:
            return nodes
        stored_degree_sum = max(stored_degree_sum, degree_sum)
        with released_afterwards() as retained:
            previous = [nodes, remaining_edges]
            if 2 * degree_sum < stored_degree_sum:
                for kind in edges.columns:
                    remaining_edges = _get_incident_links(remaining_edges, nodes, kind)
                remaining_edges, stored_degree_sum = (
                    materialize(remaining_edges),
                    degree_sum,
                )
            nodes = materialize(
                _prune_low_degree_nodes(nodes, remaining_edges, degree < min_degree)
            )
            retained += [nodes, remaining_edges]
        release(*(table for table in previous if table is not remaining_edges))


def _prune_low_degree_nodes(
    nodes: DataFrame, edges: DataFrame, is_low_degree: Column
) -> DataFrame:
    """Drop the nodes matching ``is_low_degree`` and decrement the degrees of their remaining neighbours."""
    decrements = [
        _get_incident_links(edges, nodes.filter(is_low_degree), kind).select(
            lit(other_kind), other_kind, lit(-1), lit(False)
        )
        for kind, other_kind in (edges.columns, edges.columns[::-1])
    ]
    changes = (
        nodes.filter(~is_low_degree)
        .withColumn("stays", lit(True))
        .union(decrements[0])
        .union(decrements[1])
    )
    updated = changes.groupBy("kind", "code").agg(
        F.sum("n_links").alias("n_links"), bool_or("stays").alias("stays")
    )
    return updated.filter("stays").drop("stays")


def _get_incident_links(edges: DataFrame, nodes: DataFrame, kind: str) -> DataFrame:
    """Return the edges whose endpoint in column ``kind`` is one of ``nodes``."""
    return lookup(
        edges,
        nodes.filter(col("kind") == kind).select(col("code").alias(kind)),
        [kind],
        "left_semi",
    )


def compute_hits_scores(edges: DataFrame, n_iterations: int) -> DataFrame:
    """Return the :func:`degrees` of a bipartite graph with each node's HITS ``score`` (Kleinberg 1999).

    Hubs (the first column) start at 1. Each iteration sets the score of every authority (the second column) to the
    sum of its neighbours' scores, then does the same for every hub. Each column's scores are normalized to sum to 1.
    """
    if n_iterations < 1:
        raise ValueError("mutual reinforcement needs at least one pass")
    hub_col, authority_col = edges.columns
    salting_plans = {kind: SaltingPlan.by_rows(edges, [kind]) for kind in edges.columns}

    def propagate(scores: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        # The edge side of this join is the same in every iteration, so Spark shuffles it once and reuses the exchange.
        salted, replicated, join_keys = salting_plans[src_col].apply(edges, scores)
        return (
            salted.join(replicated.hint("shuffle_hash"), join_keys)
            .groupBy(dst_col)
            .agg(F.sum("score").alias("score"))
        )

    authorities = edges.groupBy(authority_col).agg(
        count("*").cast("double").alias("score")
    )
    for iteration in range(1, n_iterations):
        if iteration % PASSES_PER_SCALING == 0:
            authorities = _normalize_scores(authorities)
        authorities = propagate(
            propagate(authorities, authority_col, hub_col), hub_col, authority_col
        )
    authorities = _normalize_scores(authorities)
    hubs = _normalize_scores(propagate(authorities, authority_col, hub_col))

    scores = [
        df.toDF("code", "score").withColumn("kind", lit(kind))
        for kind, df in ((hub_col, hubs), (authority_col, authorities))
    ]
    return even_join(degrees(edges), union_by_name(*scores), ["kind", "code"])


def _normalize_scores(scores: DataFrame) -> DataFrame:
    """Materialize ``scores`` and normalize them to sum to 1."""
    materialized_scores = materialize(scores)
    total = materialized_scores.agg(F.sum("score")).first()[0]
    return materialized_scores.withColumn(
        "score", col("score") / lit(total).cast("double")
    )
