"""Per-owner top-k neighbour lists, updated by both neighbour graph construction and search.

Each list is a row of ``NEIGHBOUR_LIST_SCHEMA``. Its ``nodes`` are sorted by descending ``scores``,
with ties broken by the smaller node id, and ``fresh`` holds the nodes not yet expanded. A candidate
is a node proposed for an owner's list. Owners are partitioned into groups by id, and all candidates
from one task to one group are shuffled as a single row of ``CANDIDATE_SCHEMA``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit

from wellbook.llm.vectors import unpack_values, pack_by_destination, to_arrow_array

NEIGHBOUR_LIST_SCHEMA = "owner long, nodes array<long>, scores array<float>, fresh array<long>, vector binary"
CANDIDATE_SCHEMA = "group int, owner binary, node binary, score binary"

# The search uses single-precision vectors and scores; final results are rescored exactly.
FLOAT_DTYPE = "<f4"
NODE_ID_DTYPE = "<i8"


class ScoredEdges(NamedTuple):
    """Scored owner-to-node edges. Owners are zero-based indices local to a task."""

    owner: np.ndarray
    node: np.ndarray
    score: np.ndarray

    @classmethod
    def concatenate(cls, parts: list[ScoredEdges]) -> ScoredEdges:
        """Concatenate the edges of all parts, preserving order."""
        empty = cls(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, FLOAT_DTYPE)
        )
        return cls(*map(np.concatenate, zip(empty, *parts, strict=True)))

    def take(self, indices: np.ndarray) -> ScoredEdges:
        """Return the edges at the given indices."""
        return ScoredEdges(*(field[indices] for field in self))

    def best(self, k: int) -> np.ndarray:
        """Return indices of each owner's top ``k`` edges by rank, keeping the first duplicate."""
        pair_keys = (
            self.owner.astype(np.int64) * (int(self.node.max(initial=0)) + 1)
            + self.node
        )
        order = np.argsort(pair_keys)
        indices = np.minimum.reduceat(
            order, np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
        )
        # Sorting on one integer key is several times faster than on two. A float's bit pattern
        # sorts in numeric order once the bits of negative values are flipped.
        owners = self.owner[indices].astype(np.int64)
        bits = (self.score[indices] + 0).view(np.int32)
        indices = indices[
            np.argsort((owners << 32) - (bits ^ bits >> 31 & 2**31 - 1), kind="stable")
        ]
        is_top_k = np.ones(len(indices), bool)
        is_top_k[k:] = owners[k:] != owners[:-k]
        return indices[is_top_k]

    def per_owner(self, values: np.ndarray, num_owners: int) -> pa.ListArray:
        """Group per-edge values into one list per owner. Edges must be sorted by owner."""
        return pa.ListArray.from_arrays(
            np.searchsorted(self.owner, np.arange(num_owners + 1)), values
        )

    def offers(self, owner_ids: np.ndarray, k: int, num_groups: int) -> pa.Table:
        """Return each owner's top ``k`` edges as ``CANDIDATE_SCHEMA`` rows."""
        top_k = self.take(self.best(k))
        owner = owner_ids[top_k.owner]
        return pack_by_destination(
            "group", owner % num_groups, owner=owner, node=top_k.node, score=top_k.score
        )


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise row inner products of two (batched) matrices, finite even on overflow."""
    with np.errstate(all="ignore"):
        scores = left @ right.swapaxes(-1, -2)
    return scores if np.isfinite(scores).all() else np.nan_to_num(scores)


def floor(k: int) -> Column:
    """Return the minimum score a candidate needs to enter a top-``k`` list."""
    return coalesce(get("scores", k - 1), lit("-Infinity").cast("float")).alias("floor")


def merge_candidates(
    neighbour_lists: DataFrame, candidates: DataFrame, k: int, num_groups: int
) -> DataFrame:
    """Merge candidates into the lists, keeping the top ``k`` and marking new nodes as ``fresh``.

    ``num_groups`` must match the grouping of the candidates, and each group must fit in a task's
    memory.
    """

    def merge_group(group_lists: pa.Table, group_candidates: pa.Table) -> pa.Table:
        group_lists = group_lists.sort_by("owner")
        owner_ids = group_lists["owner"].to_numpy()
        existing = _edges_from_lists(group_lists)
        edges = ScoredEdges.concatenate(
            [existing, _edges_from_candidates(group_candidates, owner_ids)]
        )
        indices = edges.best(k)
        top_k = edges.take(indices)
        added = edges.take(indices[indices >= len(existing.node)])
        return pa.table(
            {
                "owner": owner_ids,
                "nodes": top_k.per_owner(top_k.node, len(owner_ids)),
                "scores": top_k.per_owner(top_k.score, len(owner_ids)),
                "fresh": added.per_owner(added.node, len(owner_ids)),
                "vector": group_lists["vector"],
            }
        )

    keyed_lists = neighbour_lists.withColumn(
        "group", (col("owner") % num_groups).cast("int")
    )
    return (
        keyed_lists.groupBy("group")
        .cogroup(candidates.groupBy("group"))
        .applyInArrow(merge_group, NEIGHBOUR_LIST_SCHEMA)
    )


def _edges_from_lists(neighbour_lists: pa.Table) -> ScoredEdges:
    nodes = to_arrow_array(neighbour_lists["nodes"])
    scores = to_arrow_array(neighbour_lists["scores"])
    owner = np.arange(len(neighbour_lists)).repeat(nodes.value_lengths())
    return ScoredEdges(owner, nodes.flatten().to_numpy(), scores.flatten().to_numpy())


def _edges_from_candidates(candidates: pa.Table, owner_ids: np.ndarray) -> ScoredEdges:
    owner = np.searchsorted(
        owner_ids, unpack_values(candidates["owner"], NODE_ID_DTYPE)
    )
    return ScoredEdges(
        owner,
        unpack_values(candidates["node"], NODE_ID_DTYPE),
        unpack_values(candidates["score"], FLOAT_DTYPE),
    )
