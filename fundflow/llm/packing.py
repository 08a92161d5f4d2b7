"""Bin packing of document pieces into training sequences using vector best-fit decreasing.

Unlike concatenating and chunking, packing never splits a document that fits in a sequence (Ding et al. 2024). Each
sequence has three capacity limits: tokens, documents, and attention cost (the sum of its pieces' squared lengths).
Among the sequences that satisfy all three, each piece is assigned to the one that minimises the weighted norm of
the residual capacity (Panigrahy et al. 2011).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from fundflow.llm.documents import apply_adding_columns
from fundflow.operators.joins import even_join
from fundflow.operators.ranking import number_rows
from fundflow.scratch import materialize

# Number of pieces packed per task. Each shard leaves about one partially filled sequence out of several thousand.
PIECES_PER_SHARD = 20_000


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one sequence. A limit of None defaults to the maximum implied by ``tokens``.

    ``weights`` set the importance of residual token, document and attention capacity when choosing a sequence.
    """

    tokens: int
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    @property
    def limits(self) -> np.ndarray:
        """The token, document and attention limits as a vector."""
        return np.array(
            [
                self.tokens,
                self.documents or self.tokens,
                self.attention or self.tokens**2,
            ]
        )


def pack(pieces: DataFrame, capacity: SequenceCapacity) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Pieces are ranked by length and assigned to shards round-robin, so shards are balanced in size and length
    distribution regardless of source or id. Only lengths are shuffled to the packing tasks.

    Every row is assigned exactly once, including duplicates and null ids, and a null length counts as zero tokens.
    Ties are broken by smallest id and earliest sequence. A piece that exceeds the capacity fails the job.
    """
    return apply_adding_columns(
        pieces,
        lambda df: _assign_sequences(df, capacity),
        read=["doc_id", "piece", "length"],
    )


def _assign_sequences(pieces: DataFrame, capacity: SequenceCapacity) -> DataFrame:
    keyed_pieces = materialize(pieces.withColumn("_row", monotonically_increasing_id()))
    n_shards = max(1, math.ceil(keyed_pieces.count() / PIECES_PER_SHARD))
    lengths = keyed_pieces.select(
        "_row",
        "doc_id",
        "piece",
        coalesce("length", lit(0)).cast("bigint").alias("length"),
    )
    ranked = number_rows(
        lengths, [desc("length"), "doc_id", "piece", "_row"], "rank", start=0
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        local_sequence_id, offset = pack_best_fit(shard["length"].to_numpy(), capacity)
        sequence_id = local_sequence_id * n_shards + shard["rank"][0].as_py()
        return pa.table(
            {"_row": shard["_row"], "sequence_id": sequence_id, "offset": offset}
        )

    shards = ranked.select("_row", "length", "rank").groupBy(col("rank") % n_shards)
    assignments = shards.applyInArrow(
        pack_shard, "_row bigint, sequence_id bigint, offset bigint"
    )
    return even_join(keyed_pieces, materialize(assignments), ["_row"]).drop("_row")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with ``length``, ``doc_ids``, ``offsets`` and ``ids``.

    ``offsets`` holds each document's start position, which a trainer needs to mask cross-document attention.
    Null and duplicate ids are preserved. An empty input returns no sequences.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return each piece's zero-based sequence index and offset in that sequence."""
    limits = capacity.limits
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
    if (demands > limits).any():
        raise ValueError(
            f"a piece of {lengths.max()} tokens fits no sequence of {capacity}"
        )
    scale = np.array(capacity.weights) / limits.astype(float) ** 2
    free_capacity = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    n_open = 0
    for piece_idx, demand in enumerate(demands):
        feasible = np.flatnonzero(
            (free_capacity[:, :n_open] >= demand[:, None]).all(axis=0)
        )
        if len(feasible):
            residuals = (free_capacity[:, feasible] - demand[:, None]).astype(float)
            sequence_id = feasible[
                np.argmin((scale[:, None] * residuals**2).sum(axis=0))
            ]
        else:
            sequence_id, n_open = n_open, n_open + 1
        sequence_ids[piece_idx], offsets[piece_idx] = (
            sequence_id,
            limits[0] - free_capacity[0, sequence_id],
        )
        free_capacity[:, sequence_id] -= demand
    return sequence_ids, offsets
