"""Build an approximate nearest neighbour graph by inner product, using NN-descent.

NN-descent relies on a neighbour of a neighbour being likely to be a neighbour too (Dong, Charikar
and Li, WWW 2011). Starting from a random graph, each iteration combines a node's forward and
reverse neighbours into its *neighbourhood* and joins the members with their vectors. A local join
then scores the members pairwise, and each receives as candidates the best members it has not yet
been compared with in that neighbourhood.

Nodes are partitioned into blocks, and the vectors or candidates exchanged between two blocks are
packed into one row. A vector is sent once to each block whose neighbourhoods contain it, so shuffle
volume per node grows with the number of blocks, up to the neighbourhood size. For nodes with a high
in-degree, reverse neighbours are resampled in every iteration. Identical vectors are deduplicated
into one node.
"""

from __future__ import annotations

import io
import itertools
import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wellbook.llm import best_lists
from wellbook.llm.best_lists import (
    FLOAT_DTYPE,
    NODE_ID_DTYPE,
    CANDIDATE_SCHEMA,
    ScoredEdges,
)
from wellbook.llm.vectors import (
    unpack_values,
    is_finite,
    pack_rows,
    padded,
    pack_by_destination,
    unpack_rows,
    to_arrow_array,
)
from wellbook.small_tables import create_local_df
from wellbook.storage.workspace import (
    IterationCheckpointer,
    materialize,
    eager_shuffle_cleanup,
)

log = logging.getLogger(__name__)

# Memory budget for the vectors of one block's neighbourhoods.
BLOCK_BYTES = 128 << 20

_CANDIDATES_PER_LOCAL_JOIN = 8
_NEIGHBOURHOODS_PER_MATMUL = 32
_GROUPS_PER_BLOCK = 8

# monotonically_increasing_id() starts the ids of partition p at p << 33.
_PARTITION_SHIFT = 33


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for building a graph with NN-descent.

    Attributes:
        degree: Neighbours per node. A neighbourhood also holds up to this many reverse neighbours.
        settled: Convergence threshold. Stop once an iteration replaces at most this fraction of
            the edges.
        max_rounds: Maximum number of iterations.
        block_rows: Nodes per block. Defaults to as many as fit in ``BLOCK_BYTES``.
        seed: Random seed for the initial graph and for sampling.
    """

    degree: int = 32
    settled: float = 0.05
    max_rounds: int = 30
    block_rows: int | None = None
    seed: int = 0

    @property
    def circle_size(self) -> int:
        """Maximum neighbourhood size: forward and reverse neighbours, the node and the next one."""
        return 2 * self.degree + 2


@dataclass(frozen=True)
class NeighbourGraph:
    """An approximate nearest neighbour graph with one node per distinct vector.

    Attributes:
        points: One row per ``node`` (0 to ``size - 1``, ordered by smallest id), with its
            ``vector`` and ``rows``, an array of ``vec_id`` and duplicate count (``copies``).
        links: The neighbour list of each node, keyed by ``owner``; see ``best_lists``.
        size: Number of nodes.
        width: Dimension of the longest vector.
        max_k: Maximum number of results a query can request.
        descent: Configuration used to build the graph.
    """

    points: DataFrame
    links: DataFrame
    size: int
    width: int
    max_k: int
    descent: NNDescentConfig

    @classmethod
    def build(
        cls, vectors: DataFrame, max_k: int = 100, config: NNDescentConfig | None = None
    ) -> NeighbourGraph:
        """Build the graph deterministically from a DataFrame of ``vec_id`` and ``vector``.

        Rows are dropped if the id is null, or if the vector is null, all zeros, or has a null or
        non-finite component. Shorter vectors are zero-padded. Rows with duplicate ids or vectors
        are all counted, but a node stores only the ids that can appear in the top ``max_k``, since
        ties are broken by smallest id. Extra columns are ignored, and empty input gives an empty
        graph.
        """
        config = config or NNDescentConfig()
        link_checkpointer = IterationCheckpointer()
        neighbourhood_checkpointer = IterationCheckpointer()
        with eager_shuffle_cleanup(vectors.sparkSession):
            points, size, width = _build_nodes(filter_valid_vectors(vectors), max_k)
            random_nodes = sample_random_nodes(
                config.degree, size, "node", lit(config.seed)
            )
            links = link_checkpointer.advance(
                init_neighbour_lists(points, "node", random_nodes, width)
            )
            graph = cls(points, links, size, width, max_k, config)
            for iteration in range(config.max_rounds):
                neighbourhoods = neighbourhood_checkpointer.advance(
                    graph.circles(iteration).filter("n_fresh > 0")
                )
                graph = replace(
                    graph,
                    links=link_checkpointer.advance(graph._descended(neighbourhoods)),
                )
                (n_replaced,) = graph.links.agg(F.sum(F.size("fresh"))).first()
                log.info(
                    "Round %d of the descent replaced %s links",
                    iteration + 1,
                    n_replaced,
                )
                if (n_replaced or 0) <= config.settled * size * config.degree:
                    break
        return graph

    @property
    def block_rows(self) -> int:
        """The number of nodes per block."""
        neighbourhood_bytes = self.descent.circle_size * 4 * max(self.width, 64)
        return self.descent.block_rows or max(BLOCK_BYTES // neighbourhood_bytes, 1)

    @property
    def blocks(self) -> int:
        """The number of blocks."""
        return max(-(-self.size // self.block_rows), 1)

    def block_of(self, node_col: str) -> Column:
        """Return the id of the block that holds a node's neighbourhood."""
        return (col(node_col) % self.blocks).cast("int").alias("block")

    def circles(self, sample: int) -> DataFrame:
        """Return the neighbourhood ``members`` of each ``node``; the first ``n_fresh`` are new.

        Each neighbourhood also includes the node with the next id, which keeps the graph connected.
        """
        edges = self.links.select(
            "owner", "fresh", explode(array_union("nodes", "fresh"))
        )
        reverse_edges = edges.select(
            col("col").alias("node"),
            "owner",
            expr("array_contains(fresh, col) AS is_fresh"),
        )
        sort_key = F.hash("owner", "node", lit(sample), lit(self.descent.seed))
        rank = row_number().over(Window.partitionBy("node").orderBy(sort_key, "owner"))
        sampled = reverse_edges.withColumn("place", rank).filter(
            col("place") <= self.descent.degree
        )
        reverse_lists = sampled.groupBy("node").agg(
            collect_list("owner").alias("back"),
            collect_list(when(col("is_fresh"), col("owner"))).alias("fresh_back"),
        )
        forward_lists = self.links.select(col("owner").alias("node"), "nodes", "fresh")
        ring = array("node", (col("node") + 1) % max(self.size, 1))
        fresh = array_union("fresh", sort_array(coalesce("fresh_back", array())))
        others = concat("nodes", sort_array(coalesce("back", array())), ring)
        return forward_lists.join(reverse_lists, "node", "left").select(
            "node",
            array_union(fresh, others).alias("members"),
            F.size(fresh).alias("n_fresh"),
        )

    def map_blocks(
        self,
        neighbourhoods: DataFrame,
        func: Callable[[NeighbourhoodBlock], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Join neighbourhoods with their members' vectors and apply ``func`` to each block."""
        n_blocks = self.blocks

        def build_requests(block_table: pa.Table) -> pa.Table:
            nodes = np.unique(to_arrow_array(block_table["members"]).flatten())
            requests = pack_by_destination("home", nodes % n_blocks, wanted=nodes)
            return requests.append_column(
                "asker", pa.repeat(block_table["block"][0], len(requests))
            )

        def lookup_vectors(requests: pa.Table, stored: pa.Table) -> pa.Table:
            nodes = unpack_values(requests["wanted"], NODE_ID_DTYPE)
            stored = stored.sort_by("owner")
            counts = pc.binary_length(requests["wanted"]).to_numpy() // nodes.itemsize
            return pack_by_destination(
                "block",
                requests["asker"].to_numpy().repeat(counts),
                nodes=nodes,
                vectors=unpack_rows(stored["vector"], FLOAT_DTYPE)[nodes // n_blocks],
                floors=stored["floor"].to_numpy()[nodes // n_blocks],
            )

        def process_block(block_table: pa.Table, fetched: pa.Table) -> pa.Table:
            return func(NeighbourhoodBlock.of(block_table, fetched, max_members))

        def group_by_block(df: DataFrame):
            return df.repartitionById(n_blocks, "block").groupBy("block")

        max_members = self.descent.circle_size
        min_score = best_lists.floor(self.descent.degree)
        grouped = group_by_block(neighbourhoods.select(self.block_of("node"), "*"))
        requests = grouped.applyInArrow(
            build_requests, "home int, wanted binary, asker int"
        ).groupBy("home")
        node_vectors = self.links.select(
            self.block_of("owner").alias("home"), "owner", "vector", min_score
        )
        responses = requests.cogroup(node_vectors.groupBy("home")).applyInArrow(
            lookup_vectors, "block int, nodes binary, vectors binary, floors binary"
        )
        return grouped.cogroup(group_by_block(responses)).applyInArrow(
            process_block, schema
        )

    def _descended(self, neighbourhoods: DataFrame) -> DataFrame:
        degree = self.descent.degree
        n_groups = self.blocks * _GROUPS_PER_BLOCK

        def generate_candidates(block: NeighbourhoodBlock) -> pa.Table:
            return _local_join(block).offers(block.nodes, degree, n_groups)

        candidates = self.map_blocks(
            neighbourhoods, generate_candidates, CANDIDATE_SCHEMA
        )
        return best_lists.merge_candidates(self.links, candidates, degree, n_groups)


class NeighbourhoodBlock(NamedTuple):
    """One block's neighbourhoods. ``members`` holds indices into ``nodes``, padded with -1."""

    centres: np.ndarray
    members: np.ndarray
    n_fresh: np.ndarray
    nodes: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray

    @classmethod
    def of(
        cls, neighbourhoods: pa.Table, fetched: pa.Table, max_members: int
    ) -> NeighbourhoodBlock:
        """Build a block from its neighbourhoods and the packed rows fetched for their members."""
        neighbourhoods = neighbourhoods.sort_by("node")
        nodes = unpack_values(fetched["nodes"], NODE_ID_DTYPE)
        members = padded(neighbourhoods["members"], max_members, np.int64, fill=-1)
        indices = pc.index_in(members.ravel(), pa.array(nodes)).fill_null(-1).to_numpy()
        return cls(
            neighbourhoods["node"].to_numpy(),
            indices.reshape(members.shape),
            neighbourhoods["n_fresh"].to_numpy(),
            nodes,
            unpack_values(fetched["vectors"], FLOAT_DTYPE).reshape(len(nodes), -1),
            unpack_values(fetched["floors"], FLOAT_DTYPE),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> NeighbourhoodBlock:
        """Deserialize a block written by ``to_bytes``."""
        stream = io.BytesIO(data)
        return cls(*(np.load(stream) for _ in cls._fields))

    def to_bytes(self) -> bytes:
        """Serialize the fields as consecutive arrays in NumPy's ``.npy`` format."""
        stream = io.BytesIO()
        for field in self:
            np.save(stream, field)
        return stream.getvalue()


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector`` from rows with a non-null id and a finite nonzero vector."""
    df = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<double>"))
    is_nonzero = exists("vector", lambda x: x != 0)
    return df.filter(isnotnull("vec_id") & is_finite("vector") & is_nonzero)


def pack_float32_vector(vector_col: str, width: int) -> Column:
    """Pack a vector as float32 bytes, truncated or padded to ``width`` components."""

    def pack_batch(vectors: pa.Array) -> pa.Array:
        limit = np.finfo(FLOAT_DTYPE).max
        return pack_rows(
            padded(vectors, width, np.float64).clip(-limit, limit), FLOAT_DTYPE
        )

    return arrow_udf(pack_batch, "binary")(F.slice(vector_col, 1, width))


def init_neighbour_lists(
    df: DataFrame, owner_col: str, fresh: Column, width: int
) -> DataFrame:
    """Create an empty neighbour list per ``vector``, with ``fresh`` as the nodes to explore."""
    return df.select(
        col(owner_col).alias("owner"),
        array().cast("array<long>").alias("nodes"),
        array().cast("array<float>").alias("scores"),
        array_distinct(fresh).alias("fresh"),
        pack_float32_vector("vector", width).alias("vector"),
    )


def sample_random_nodes(count: int, n_nodes: int, *seeds: Column | str) -> Column:
    """Sample ``count`` node ids with replacement by hashing ``seeds``."""
    indices = sequence(lit(1), lit(count))
    return transform(indices, lambda i: pmod(xxhash64(*seeds, i), lit(max(n_nodes, 1))))


def _build_nodes(df: DataFrame, max_k: int) -> tuple[DataFrame, int, int]:
    """Deduplicate vectors into numbered nodes; return them, their count and the max dimension."""
    id_counts = df.groupBy("vector", "vec_id").agg(F.count("*").alias("copies"))
    rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    smallest_ids = id_counts.withColumn("place", rank).filter(col("place") <= max_k + 1)
    id_list = sort_array(collect_list(struct("vec_id", "copies"))).alias("rows")
    ordered = (
        smallest_ids.groupBy("vector")
        .agg(id_list)
        .orderBy(col("rows.vec_id")[0], "vector")
    )
    indexed = materialize(ordered.withColumn("place", monotonically_increasing_id()))
    indexed = indexed.withColumn("partition", shiftright("place", _PARTITION_SHIFT))

    partition_stats = indexed.groupBy("partition").agg(
        F.count("*"), F.max(F.size("vector"))
    )
    partitions, counts, widths = zip(
        (-1, 0, 1), *sorted(partition_stats.collect()), strict=True
    )
    offsets = zip(partitions[1:], itertools.accumulate(counts), strict=False)
    offsets = create_local_df(df.sparkSession, offsets, "partition long, start long")
    node_id = (col("start") + col("place") % (1 << _PARTITION_SHIFT)).alias("node")
    points = indexed.join(broadcast(offsets), "partition").select(
        node_id, "vector", "rows"
    )
    return points, sum(counts), max(widths)


def _local_join(block: NeighbourhoodBlock) -> ScoredEdges:
    """Score the members of each neighbourhood pairwise and return the best candidate edges."""
    indices = np.arange(block.members.shape[1])
    top_k = min(_CANDIDATES_PER_LOCAL_JOIN, len(indices))
    edges = []
    for start in range(0, len(block.centres), _NEIGHBOURHOODS_PER_MATMUL):
        members = block.members[start : start + _NEIGHBOURHOODS_PER_MATMUL]
        is_fresh = (
            indices < block.n_fresh[start : start + _NEIGHBOURHOODS_PER_MATMUL, None]
        )
        min_scores = np.where(members < 0, np.inf, block.floors[members])
        vectors = block.vectors[members]
        scores = best_lists.inner_products(vectors, vectors)
        pair_mask = (is_fresh[:, :, None] | is_fresh[:, None, :]) & (members >= 0)[
            :, None, :
        ]
        pair_mask[:, indices, indices] = False
        scores[~pair_mask] = -np.inf
        thresholds = np.maximum(
            np.partition(scores, -top_k, axis=2)[:, :, -top_k], min_scores
        )
        row, src, dst = np.nonzero(pair_mask & (scores >= thresholds[:, :, None]))
        nodes = block.nodes[members[row, dst]]
        edges.append(ScoredEdges(members[row, src], nodes, scores[row, src, dst]))
    return ScoredEdges.concatenate(edges)
