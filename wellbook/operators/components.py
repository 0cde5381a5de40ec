"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to its lowest-hash neighbour and relabels the edges. This shrinks the
graph by a constant factor regardless of topology, so even a long chain takes O(log n) iterations.
Each iteration is materialised, which also lets Spark split the skewed join on a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from wellbook.storage.workspace import materialize


def components_by_shared_key(memberships: DataFrame) -> DataFrame:
    """Group the nodes that share a key, directly or transitively.

    Nodes are linked to their key's minimum node rather than pairwise, so there is at most one edge
    per input row.

    Args:
        memberships: Rows of ``node`` and ``key``. Null keys create no edges.

    Returns:
        ``node`` and ``component`` for each node that is linked to another. The component ID is one
        of the component's nodes.
    """
    key_bounds = memberships.groupBy("key").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    shared_keys = materialize(key_bounds.filter(col("hub") != col("last")).drop("last"))
    edges = memberships.join(shared_keys, "key").select("node", "hub").toDF("a", "b")
    return connected_components(edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node with an edge (``a``, ``b``) to another."""
    edges = _simplify_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_min_hash_neighbours(edges, seed=len(mappings)))
        mappings.append(mapping)
        relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges = _simplify_edges(
            relabelled.select(col("new_a").alias("a"), col("new_b").alias("b"))
        )

    components = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(components.toDF("target", "component"), "target", "left")
        components = joined.select(
            "node", coalesce("component", "target").alias("component")
        )
    return components


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate the undirected edges."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter(col("a") != col("b")).distinct())


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``target`` with the lowest hash among itself and its neighbours."""

    def seeded_hash(column: str):
        return xxhash64(lit(seed), column)

    min_endpoint = when(seeded_hash("a") <= seeded_hash("b"), col("a")).otherwise(
        col("b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("target")
    )
    return candidates.groupBy("node").agg(
        min_by("target", seeded_hash("target")).alias("target")
    )
