"""Exact top-k inner product search, using histogram-based selection instead of sorting scores.

Candidates are materialized once and never shuffled. Queries are broadcast in blocks of bounded
size, and the full set of scores stays in the task that computes it. Each pass aggregates, per
query, a histogram of the scores in the bin that contains its k-th highest score, then narrows the
search to one sub-bin. Once the bin is a single value, a final pass keeps the scores above it and as
many ties as are needed, lowest ids first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    sqrt,
    xxhash64,
)

from wellbook.errors import WellbookError
from wellbook.llm.vectors import padded
from wellbook.storage.files import literal
from wellbook.storage.workspace import materialize, new_scratch_path

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_QUERY_BATCH_SIZE = 64

# Integer sums below _EXACT_IN_DOUBLE are exact in float64. Scores are clamped to _LARGEST_SCORE.
_EXACT_IN_DOUBLE = 2**53
_LARGEST_SCORE = 2**63 - 1


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own: bool = True,
    bins: int = 1024,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Ties are broken by the smaller ``vec_id``. A query with fewer than ``k`` candidates gets them
    all. Rows with a null id, vector or component are dropped. Neither queries nor candidates are
    deduplicated by id. Shorter vectors, including empty ones, are zero-padded. Other columns are
    ignored, and the result is empty if either input is empty.

    Args:
        queries: Rows of ``vec_id`` and an integer array ``vector`` (see ``quantize``).
        candidates: Rows with the same schema as ``queries``.
        k: The number of results per query.
        exclude_own: Whether to exclude candidates with the same id as the query.
        bins: The number of histogram bins. More bins need fewer passes.
        block_bytes: The approximate memory size of a query block.

    Raises:
        WellbookError: If a top-k score overflows 64 bits.
    """
    if k < 1 or bins < 2:
        raise ValueError("need k >= 1 and bins >= 2")
    spark = queries.sparkSession
    scratch_path = new_scratch_path(queries.sparkSession)
    queries = materialize(
        _usable(queries).withColumn("row", monotonically_increasing_id())
    )
    candidates = materialize(_usable(candidates))
    (num_queries, query_norm, query_dim), (_, norm, dim) = _get_vector_stats(
        queries
    ), _get_vector_stats(candidates)
    dim, bin_widths = max(query_dim, dim), [1]
    while bin_widths[0] * bins <= min(query_norm * norm, _LARGEST_SCORE):
        bin_widths.insert(0, bin_widths[0] * bins)

    num_blocks = num_queries * (dim + 1) * 8 // block_bytes + 1
    for block_id in range(num_blocks):
        query_block = queries.filter(
            pmod(xxhash64("row"), lit(num_blocks)) == block_id
        ).toArrow()
        query_arrays = query_block["vec_id"].to_numpy(), padded(
            query_block["vector"], dim, np.int64
        )
        scorer = _Scorer(spark.sparkContext.broadcast(query_arrays), exclude_own)
        _search_query_block(
            scorer, candidates, len(query_block), k, bin_widths
        ).write.parquet(scratch_path, "append")
        scorer.queries.destroy()

    results_df = spark.read.schema(_RESULT_SCHEMA).parquet(literal(scratch_path))
    if not results_df.filter(F.abs("score") == _LARGEST_SCORE).isEmpty():
        raise WellbookError("one of the highest scores does not fit in 64 bits")
    return results_df


# Maps (query index, candidate ids, candidate scores) to two output columns.
_ScoreSummarizer = Callable[
    [int, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class _Scorer:
    """Scores candidates against ``queries``, a broadcast block of query ids and their matrix."""

    queries: Broadcast
    exclude_own: bool

    def scan(
        self, candidates: DataFrame, summarize: _ScoreSummarizer, *columns: str
    ) -> DataFrame:
        """Score all candidates and return the output of ``summarize`` for each query and batch."""
        column_names = ["query", "query_id", *columns]

        def summarize_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_ids, query_matrix = self.queries.value
            for batch in filter(len, batches):
                batch = batch.sort_by("vec_id")
                summaries = [np.empty((len(column_names), 0), np.int64)]
                ids = batch["vec_id"].to_numpy()
                candidate_matrix = padded(
                    batch["vector"], query_matrix.shape[1], np.int64
                )
                for query, scores in enumerate(
                    _dot_products(query_matrix, candidate_matrix)
                ):
                    eligible = (
                        ids != query_ids[query] if self.exclude_own else slice(None)
                    )
                    summary = summarize(query, ids[eligible], scores[eligible])
                    summaries.append(
                        np.stack(np.broadcast_arrays(query, query_ids[query], *summary))
                    )
                yield pa.record_batch(list(np.hstack(summaries)), column_names)

        return candidates.mapInArrow(
            summarize_batches, ", ".join(f"{name} long" for name in column_names)
        )


def _search_query_block(
    scorer: _Scorer,
    candidates: DataFrame,
    num_queries: int,
    k: int,
    bin_widths: list[int],
) -> DataFrame:
    """Return the top-k results for one block of queries."""
    # Invariant: a query's k-th score has rank `target_ranks[query]` among the scores
    # with `score // parent_width == target_bins[query]`.
    target_bins = np.zeros(num_queries, np.int64)
    target_ranks = np.full(num_queries, k)
    parent_width = None
    for bin_width in bin_widths:
        histogram_fn = partial(
            _top_score_histogram, target_bins, target_ranks, parent_width, bin_width
        )
        counts_df = scorer.scan(candidates, histogram_fn, "cell", "count")
        totals_df = counts_df.groupBy("query", "cell").agg(F.sum("count").alias("n"))
        num_above = F.sum("n").over(
            Window.partitionBy("query").orderBy(desc("cell"))
        ) - col("n")
        top_bins = (
            totals_df.select("query", "cell", num_above.alias("above"))
            .filter(f"above < {k}")
            .toArrow()
        )
        query_indices, bin_ids, num_above = (
            column.to_numpy() for column in top_bins.columns
        )
        # Narrow each query to the bin with its target rank, or its lowest bin if it has too few scores.
        within_rank = num_above < target_ranks[query_indices]
        target_bins = np.full(num_queries, _LARGEST_SCORE)
        num_skipped = np.zeros(num_queries, np.int64)
        np.minimum.at(target_bins, query_indices[within_rank], bin_ids[within_rank])
        np.maximum.at(num_skipped, query_indices[within_rank], num_above[within_rank])
        target_ranks = target_ranks - num_skipped
        parent_width = bin_width

    top_df = scorer.scan(
        candidates,
        partial(_select_top_candidates, target_bins, target_ranks),
        "vec_id",
        "score",
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return top_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _dot_products(
    query_matrix: np.ndarray, candidate_matrix: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each query's exact scores, using Python ints only for pairs too large for float64."""
    float_candidates = candidate_matrix.astype(np.float64)
    norms = np.linalg.norm(float_candidates, axis=1)
    for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
        query_batch = query_matrix[start : start + _QUERY_BATCH_SIZE]
        products = (
            (query_batch @ float_candidates.T)
            .clip(-_EXACT_IN_DOUBLE, _EXACT_IN_DOUBLE)
            .astype(np.int64)
        )
        for query, scores in zip(query_batch, products, strict=True):
            if (
                large_indices := np.flatnonzero(
                    norms * np.linalg.norm(query) > _EXACT_IN_DOUBLE / 2
                )
            ).size:
                exact_scores = candidate_matrix[large_indices].astype(
                    object
                ) @ query.astype(object)
                scores[large_indices] = exact_scores.clip(
                    -_LARGEST_SCORE, _LARGEST_SCORE
                )
            yield scores


def _top_score_histogram(
    cells, wanted, outer: int | None, step: int, query: int, _, scores: np.ndarray
):
    """Return a batch's score histogram within the query's target bin.

    Bins below the batch's own ``wanted``-th score cannot affect the result and are pruned.
    """
    bin_ids = (scores[scores // outer == cells[query]] if outer else scores) // step
    min_bin = bin_ids.min(initial=_LARGEST_SCORE)
    counts = np.bincount(bin_ids - min_bin)
    bin_offsets = np.flatnonzero(counts)[::-1]
    bin_offsets = bin_offsets[
        np.cumsum(counts[bin_offsets]) - counts[bin_offsets] < wanted[query]
    ]
    return min_bin + bin_offsets, counts[bin_offsets]


def _select_top_candidates(
    kths, wanted, query: int, ids: np.ndarray, scores: np.ndarray
):
    """Return a batch's ids and scores above the k-th score, plus its first ``wanted`` ties."""
    is_tie = scores == kths[query]
    is_selected = (scores > kths[query]) | is_tie & (np.cumsum(is_tie) <= wanted[query])
    return ids[is_selected], scores[is_selected]


def _usable(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed_df.filter(isnotnull("vec_id") & forall("vector", isnotnull))


def _get_vector_stats(df: DataFrame) -> tuple[int, float, int]:
    """Return the vector count, maximum L2 norm and maximum dimension."""
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    count, norm, max_dim = df.agg(
        F.count("*"), F.max(norm), F.max(size("vector"))
    ).first()
    return count, norm or 0.0, max_dim or 0
