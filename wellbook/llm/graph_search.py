"""Approximate nearest neighbours by greedy beam search in a neighbour graph.

Each distinct query vector keeps a beam of the best nodes seen so far. Every hop expands the
neighbourhoods of the frontier nodes, i.e. those just added to a beam, and a query has converged
when its frontier is empty. Neighbourhoods are stored bucketed by block and read in place, so only
the query vectors and the candidates that can improve a beam are shuffled.

The required beam width depends on the data. A sample of probe queries is therefore also solved by
brute force, and the beam width is doubled until they reach the target recall.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from wellbook.llm import best_lists
from wellbook.llm.best_lists import FLOAT_DTYPE, CANDIDATE_SCHEMA, ScoredEdges
from wellbook.llm.nn_descent import (
    NeighbourhoodBlock,
    NeighbourGraph,
    sample_random_nodes,
    init_neighbour_lists,
    filter_valid_vectors,
)
from wellbook.llm.vectors import unpack_rows
from wellbook.small_tables import create_local_df
from wellbook.storage.workspace import (
    IterationCheckpointer,
    materialize,
    materialize_bucketed,
    eager_shuffle_cleanup,
)

log = logging.getLogger(__name__)

_RANDOM_STARTS = 8
_VISITS_PER_MATMUL = 64
_CHUNK_BYTES = 256 << 10
_MAX_BUCKETS = 100_000

# Approximate total number of beam slots per group of queries.
_BEAM_SLOTS_PER_GROUP = 1 << 14

# Relative tolerance: single-precision scores of the same pair can vary between computations.
_SCORE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SearchConfig:
    """Graph search parameters.

    Attributes:
        beam: Initial beam width. The width used is at least twice the number of results.
        recall: Target recall, measured on the probe queries.
        probes: Number of queries, sampled by hash, to check by brute force.
        lane_visits: Skew threshold. A block with more visits in one hop is split across tasks.
    """

    beam: int = 160
    recall: float = 0.93
    probes: int = 256
    lane_visits: int = 100_000


@dataclass(frozen=True)
class GraphIndex:
    """A reusable search index that stores each neighbourhood with its members' vectors."""

    graph: NeighbourGraph
    blocks: DataFrame

    @classmethod
    def of(cls, graph: NeighbourGraph) -> GraphIndex:
        """Build the index for a graph and materialize it in the shared folder."""
        num_blocks = graph.blocks

        def serialize_block(block: NeighbourhoodBlock) -> pa.Table:
            serialized = block.to_bytes()
            offsets = range(0, len(serialized), _CHUNK_BYTES)
            chunks = [serialized[offset : offset + _CHUNK_BYTES] for offset in offsets]
            block_ids = np.full(len(chunks), block.centres[0] % num_blocks, np.int32)
            return pa.table({"block": block_ids, "start": offsets, "piece": chunks})

        neighbourhoods = materialize(graph.circles(sample=-1))
        chunks_df = graph.map_blocks(
            neighbourhoods, serialize_block, "block int, start long, piece binary"
        )
        # Use more buckets than blocks, or hash collisions would give most tasks several blocks.
        num_buckets = min(4 * num_blocks, _MAX_BUCKETS)
        return cls(graph, materialize_bucketed([chunks_df], "block", num_buckets))

    def nearest(
        self, queries: DataFrame, k: int, config: SearchConfig | None = None
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the exact inner product in double precision. Ranks start at 1 and ties are
        broken by the smaller ``vec_id``. Rows with the query's id are excluded, and if fewer than
        ``k`` others exist, all are returned. The ``recall`` column is measured on the probes.

        ``queries`` has ``vec_id`` and ``vector`` columns. Its rows are filtered as in
        ``NeighbourGraph.build`` and need not be in the graph. Duplicate queries each get results.
        The result is empty if there are no queries or the graph is empty.
        """
        if not 1 <= k <= self.graph.max_k:
            raise ValueError(f"this graph answers for k from 1 to {self.graph.max_k}")
        config = config or SearchConfig()
        queries = filter_valid_vectors(queries)
        checkpointer = IterationCheckpointer()
        with eager_shuffle_cleanup(queries.sparkSession):
            node_lookup = self.graph.points.select("vector", col("node").alias("home"))
            distinct_queries = (
                queries.select("vector").distinct().join(node_lookup, "vector", "left")
            )
            distinct_queries = materialize(
                distinct_queries.withColumn("owner", monotonically_increasing_id())
            )
            random_nodes = sample_random_nodes(
                _RANDOM_STARTS, self.graph.size, xxhash64("vector")
            )
            entry_points = concat(array_compact(array("home")), random_nodes)
            beams = checkpointer.advance(
                init_neighbour_lists(
                    distinct_queries, "owner", entry_points, self.graph.width
                )
            )

            num_queries, beam_width = distinct_queries.count(), max(config.beam, 2 * k)
            ground_truth = self._wanted_scores(beams, config.probes, k + 1)
            while True:
                num_groups = num_queries * beam_width // _BEAM_SLOTS_PER_GROUP + 1
                while (
                    candidates := self._hop(
                        beams, beam_width, num_groups, config.lane_visits
                    )
                ) is not None:
                    beams = checkpointer.advance(
                        best_lists.merge_candidates(
                            beams, candidates, beam_width, num_groups
                        )
                    )
                recall = _estimate_recall(beams, ground_truth)
                log.info(
                    "A beam of %d finds %.3f of the nearest nodes", beam_width, recall
                )
                if recall >= config.recall or beam_width >= self.graph.size:
                    break
                beams, beam_width = (
                    beams.withColumn("fresh", col("nodes")),
                    2 * beam_width,
                )
            results = materialize(self._rescored(beams, distinct_queries, 2 * k))
        return _rank_results(queries, results, k).withColumn("recall", lit(recall))

    def _hop(
        self, beams: DataFrame, beam_width: int, num_groups: int, skew_threshold: int
    ) -> DataFrame | None:
        """Expand the frontier (``fresh``) nodes into candidates; return ``None`` if there are none."""

        def score_block(visits: pa.Table, chunks: pa.Table) -> pa.Table:
            owners, query_indices = np.unique(
                visits["owner"].to_numpy(), return_inverse=True
            )
            if not (len(visits) and len(chunks)):
                return ScoredEdges.concatenate([]).offers(
                    owners, beam_width, num_groups
                )
            serialized = b"".join(chunks.sort_by("start")["piece"].to_pylist())
            edges = _score_visited_neighbourhoods(
                NeighbourhoodBlock.from_bytes(serialized), visits, query_indices
            )
            return edges.offers(owners, beam_width, num_groups)

        def generate_candidates(
            visits: DataFrame, blocks: DataFrame, *keys: str
        ) -> DataFrame:
            return (
                visits.groupBy(*keys)
                .cogroup(blocks.groupBy(*keys))
                .applyInArrow(score_block, CANDIDATE_SCHEMA)
            )

        node = explode("fresh").alias("node")
        visits = beams.select("owner", "vector", best_lists.floor(beam_width), node)
        visits = visits.select("*", self.graph.block_of("node"))
        salt_counts = visits.groupBy("block").agg(
            ceil(count("*") / skew_threshold).alias("lanes")
        )
        (max_salt_count,) = salt_counts.agg(F.max("lanes")).first()
        if not max_salt_count:
            return None
        if max_salt_count == 1:
            return generate_candidates(visits, self.blocks, "block")

        # All queries may converge on the same few nodes. Salt the visits to skewed blocks and
        # replicate those blocks for each extra salt value (`lane`).
        skewed_blocks = materialize(salt_counts.filter("lanes > 1"))
        salt = pmod(xxhash64("owner"), coalesce("lanes", lit(1)))
        visits = visits.join(skewed_blocks, "block", "left").withColumn("lane", salt)
        extra_salts = skewed_blocks.selectExpr(
            "block", "explode(sequence(1, lanes - 1)) AS lane"
        )
        replicas = self.blocks.join(extra_salts, "block")
        base_candidates = generate_candidates(
            visits.filter("lane = 0"), self.blocks, "block"
        )
        return base_candidates.union(
            generate_candidates(visits.filter("lane > 0"), replicas, "block", "lane")
        )

    def _wanted_scores(self, beams: DataFrame, num_probes: int, k: int) -> DataFrame:
        """Compute the lowest top-``k`` score (``least``) of each probe ``owner`` by brute force."""
        probes = (
            beams.orderBy(xxhash64("vector")).select("owner", "vector").take(num_probes)
        )
        owners = np.array([row.owner for row in probes], np.int64)
        vectors = np.frombuffer(b"".join(row.vector for row in probes), FLOAT_DTYPE)
        vectors = vectors.reshape(len(probes), self.graph.width)

        def compute_partition_top_k(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scores = np.empty((len(owners), 0), FLOAT_DTYPE)
            for batch in filter(len, batches):
                batch_scores = best_lists.inner_products(
                    vectors, unpack_rows(batch["vector"], FLOAT_DTYPE)
                )
                scores = np.sort(np.hstack([scores, batch_scores]), axis=1)[:, -k:]
            owner = owners.repeat(scores.shape[1])
            yield pa.record_batch({"owner": owner, "score": scores.ravel()})

        scores = self.graph.links.select("vector").mapInArrow(
            compute_partition_top_k, "owner long, score float"
        )
        rank = row_number().over(Window.partitionBy("owner").orderBy(desc("score")))
        top_scores = scores.withColumn("place", rank).filter(col("place") <= k)
        thresholds = top_scores.groupBy("owner").agg(
            F.min("score").alias("least"), F.max("place").alias("n")
        )
        return create_local_df(
            beams.sparkSession, thresholds.collect(), thresholds.schema
        )

    def _rescored(
        self, beams: DataFrame, distinct_queries: DataFrame, num_nodes: int
    ) -> DataFrame:
        """Rescore each query ``vector``'s top nodes and collect their rows as ``found``, best first."""
        query_vectors = distinct_queries.select("owner", col("vector").alias("asked"))
        node = explode(F.slice("nodes", 1, num_nodes)).alias("node")
        pairs = beams.join(query_vectors, "owner").select("owner", "asked", node)
        products = zip_with("asked", "vector", lambda x, y: coalesce(x * y, lit(0.0)))
        score = aggregate(products, lit(0.0), lambda acc, x: acc + x)
        scored = pairs.join(self.graph.points, "node").select(
            "owner", score.alias("score"), "rows"
        )
        row = struct((-col("score")).alias("order"), "vec_id", "score", "copies")
        rows = scored.select("owner", "score", inline("rows"))
        neighbours = rows.groupBy("owner").agg(
            sort_array(collect_list(row)).alias("found")
        )
        return neighbours.join(distinct_queries, "owner").select("vector", "found")


def _score_visited_neighbourhoods(
    block: NeighbourhoodBlock, visits: pa.Table, query_indices: np.ndarray
) -> ScoredEdges:
    """Score the visited neighbourhoods and keep the members that could enter the query's beam."""
    centre_indices = np.searchsorted(block.centres, visits["node"].to_numpy())
    vectors = unpack_rows(visits["vector"], FLOAT_DTYPE)
    min_scores = visits["floor"].to_numpy()
    edges = []
    for start in range(0, len(visits), _VISITS_PER_MATMUL):
        batch = slice(start, start + _VISITS_PER_MATMUL)
        members = block.members[centre_indices[batch]]
        scores = best_lists.inner_products(
            vectors[batch, None], block.vectors.take(members, 0)
        )[:, 0]
        selected = np.nonzero((members >= 0) & (scores >= min_scores[batch, None]))
        edges.append(
            ScoredEdges(
                query_indices[batch][selected[0]],
                block.nodes[members[selected]],
                scores[selected],
            )
        )
    return ScoredEdges.concatenate(edges)


def _estimate_recall(beams: DataFrame, ground_truth: DataFrame) -> float:
    """Return the mean recall of the probes' beams, counting tied scores as hits."""
    threshold = col("least") - F.abs("least") * _SCORE_TOLERANCE
    hits = least(size(F.filter("scores", lambda score: score >= threshold)), "n")
    (recall,) = (
        beams.join(broadcast(ground_truth), "owner").agg(avg(hits / col("n"))).first()
    )
    return 1.0 if recall is None else recall


def _rank_results(queries: DataFrame, results: DataFrame, k: int) -> DataFrame:
    neighbours = F.filter("found", lambda row: row.vec_id != col("query_id"))
    with_duplicates = transform(
        F.slice(neighbours, 1, k),
        lambda row: array_repeat(row, least(row.copies, lit(k)).cast("int")),
    )
    top_rows = posexplode(F.slice(flatten(with_duplicates), 1, k)).alias("place", "row")
    joined = queries.withColumnRenamed("vec_id", "query_id").join(results, "vector")
    rank = (col("place") + 1).alias("rank")
    return joined.select("query_id", top_rows).select(
        "query_id", rank, "row.vec_id", "row.score"
    )
