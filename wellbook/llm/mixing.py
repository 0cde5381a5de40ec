"""Mix sources to target weights, assigning blocks to shards with a hypergeometric splitting tree.

Each source's documents are hashed into blocks. The blocks are sampled once per epoch, in a
different permutation each time, until the source reaches its target. Each sampled block is a
*draw*, and the number of draws is the source's quota. The splitting tree assigns every output shard
a range of each source's draws, so shards are disjoint, equally sized and representative of the
overall mix. Each shard then only needs a local shuffle.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import astuple, dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from wellbook.errors import WellbookError
from wellbook.llm.splitting_tree import MAX_ITEMS, get_shard_allocation
from wellbook.operators.keys import null_safe_join
from wellbook.small_tables import collect_bounded, create_local_df
from wellbook.storage.workspace import materialize

# Weights are configured per source, so a corpus with more sources than this is rejected.
MAX_SOURCES = 100_000

_BLOCKS_PER_SEGMENT = 4096

_SOURCE_SCHEMA = (
    "source string, number int, source_size long, target double, blocks long, "
    "permutations array<struct<factor: long, shift: long>>, epochs int, remainder double, "
    "end_position long, end_lot long"
)

# A source's cutoff document and the number of words still needed just before it.
_CUTOFF_SCHEMA = "number int, end_position long, end_lot long, missing double"


@dataclass(frozen=True)
class SourcePlan:
    """The sampling plan for one source.

    The plan covers ``epochs`` full passes over the source's blocks, plus a partial epoch of about
    ``remainder`` words. The partial epoch stops before the cutoff document, identified by its hash
    ``end_lot`` and its block position ``end_position``.
    """

    source: str | None
    number: int
    size: int
    target: float
    blocks: int
    permutations: list[tuple[int, int]]
    epochs: int
    remainder: float
    end_position: int = -1
    end_lot: int = 0

    @property
    def quota(self) -> int:
        """The number of blocks sampled across all epochs."""
        return self.epochs * self.blocks + self.end_position + 1


def source_names(documents: DataFrame) -> list[str | None]:
    """Return the distinct ``source`` values, sorted by code point with nulls last."""
    names = documents.select("source").distinct().orderBy(asc_nulls_last("source"))
    return [name for (name,) in collect_bounded(names, MAX_SOURCES, "sources")]


def compute_capped_targets(
    sizes: Mapping, weights: Mapping, total: float, max_epochs: float
) -> dict:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed to the other sources. Sources without a positive weight get 0. If
    the caps sum to less than ``total``, the targets fall short of it.
    """
    active = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    budget = Fraction(total)
    weight_sum = sum(active.values())
    for name in sorted(active, key=lambda name: sizes[name] / active[name]):
        targets[name] = min(
            budget * active[name] / weight_sum, Fraction(max_epochs) * sizes[name]
        )
        budget -= targets[name]
        weight_sum -= active[name]
    return targets


@dataclass(frozen=True)
class Mixture:
    """A reproducible sample and ordering of documents that meets each source's target.

    ``fillers`` holds the source ``number`` and hash (``lot``) of the documents selected from beyond
    a source's cutoff to close the gap to its target. They are assigned to the cutoff block.
    """

    sources: tuple[SourcePlan, ...]
    seed: int
    fillers: DataFrame | None = None

    @classmethod
    def plan(
        cls,
        doc_sizes: DataFrame,
        weights: Mapping[str | None, float],
        share: float = 1.0,
        max_epochs: int = 3,
        block_words: int = 32_768,
        seed: int = 0,
    ) -> Mixture:
        """Compute the target and exact block quota of each source.

        Documents are never split, regardless of length. Sampling stops before the document that
        would overshoot the target. The remaining gap is filled with subsequent documents no longer
        than the gap, followed by the best-fitting document, or with a single best-fitting document
        if that is closer. A source therefore misses its target by at most half the size of any
        document that is too long for the gap.

        A null source is treated like any other, and a null size counts as 0. Empty documents are
        sampled with their block, and a source with no words is skipped. Within a source, rows with
        duplicate or null ids are all counted and are included or excluded together. Extra columns
        are ignored, and empty input gives an empty mixture.

        Args:
            doc_sizes: DataFrame of ``doc_id``, ``source`` and ``size`` in words. Read five times.
            weights: Weight of each source. Unlisted sources are not sampled.
            share: Size of the mix relative to the corpus.
            max_epochs: Maximum number of times a document can be sampled.
            block_words: Mean block size in words.
            seed: Random seed for block assignment, block order and sharding.
        """
        totals = doc_sizes.groupBy("source").agg(
            coalesce(F.sum("size"), lit(0)), count("*")
        )
        ordered = totals.orderBy(asc_nulls_last("source"))
        totals = collect_bounded(ordered, MAX_SOURCES, "sources")
        sizes = {name: size for name, size, _ in totals}
        targets = compute_capped_targets(
            sizes, weights, share * sum(sizes.values()), max_epochs
        )
        sources = []
        for source_id, (name, size, n_rows) in enumerate(totals):
            n_blocks = (size + n_rows) // block_words + 1
            epochs, remainder = divmod(targets[name], size or 1)
            permutations = [
                _random_affine_permutation(n_blocks, f"{seed} {name} {epoch}")
                for epoch in range(epochs + 1)
            ]
            target = float(targets[name])
            remainder = float(remainder)
            sources.append(
                SourcePlan(
                    name,
                    source_id,
                    size,
                    target,
                    n_blocks,
                    permutations,
                    epochs,
                    remainder,
                )
            )
        return cls(tuple(sources), seed)._with_ends(doc_sizes)

    def targets(self, spark: SparkSession) -> DataFrame:
        """Return the ``source_size`` and ``target`` of each ``source``, in words."""
        return self._table(spark).select("source", "source_size", "target")

    def draw(self, documents: DataFrame, blocks_per_shard: int = 256) -> DataFrame:
        """Return ``shard``, ``epoch`` and the input row as ``document``, once per time sampled.

        ``documents`` must be the documents used for planning, with ``doc_id``, ``source`` and any
        other columns. Each shard is one partition in random order, ready to be written as one file.
        """
        shards = max(
            math.ceil(sum(source.quota for source in self.sources) / blocks_per_shard),
            1,
        )
        epoch = explode(sequence(lit(0), "epochs")).alias("epoch")
        epoch_rows = self._planned(documents, struct("*").alias("document")).select(
            "*", epoch
        )
        fillers = self.fillers.withColumn("fills", lit(True))
        epoch_rows = epoch_rows.join(fillers, ["number", "lot"], "left")
        position = _position("epoch")
        cutoff = col("end_position")
        is_selected = _is_before_cutoff(position) | isnotnull("fills")
        is_full_epoch = col("epoch") < col("epochs")
        draw_position = when(is_full_epoch, position).otherwise(least(position, cutoff))
        sampled = epoch_rows.filter(is_full_epoch | is_selected).withColumn(
            "draw", col("epoch") * col("blocks") + draw_position
        )
        return (
            sampled.join(
                self._shard_of_draw(documents.sparkSession, shards), ["number", "draw"]
            )
            .select("shard", "epoch", "lot", "document")
            .repartitionById(shards, "shard")
            .sortWithinPartitions(xxhash64("lot", "epoch"))
            .drop("lot")
        )

    def _table(self, spark: SparkSession) -> DataFrame:
        return broadcast(
            create_local_df(spark, map(astuple, self.sources), _SOURCE_SCHEMA)
        )

    def _planned(self, df: DataFrame, carried: Column | str) -> DataFrame:
        """Add a seeded hash of ``doc_id`` as ``lot`` and join each row to its source's plan."""
        doc_hash = shiftrightunsigned(
            xxhash64(lit(self.seed), col("doc_id").cast("long")), 2
        )
        projected = df.select("source", doc_hash.alias("lot"), carried)
        return null_safe_join(
            projected, self._table(df.sparkSession), ["source"], "inner"
        )

    def _with_ends(self, doc_sizes: DataFrame) -> Mixture:
        """Return a copy with each partial epoch's cutoff and the fillers for its remaining gap."""
        df = self._planned(doc_sizes, "size").filter("remainder > 0 and size > 0")
        df = df.select("number", "size", "lot", _position("epochs").alias("position"))
        cutoffs = _find_cutoffs(
            df, [(source.number, source.remainder) for source in self.sources]
        )
        cutoffs_df = broadcast(
            create_local_df(doc_sizes.sparkSession, cutoffs, _CUTOFF_SCHEMA)
        )
        past_cutoff = df.join(cutoffs_df, "number").filter(
            ~_is_before_cutoff(col("position"))
        )
        by_document = past_cutoff.groupBy("number", "position", "lot", "missing")
        candidates = materialize(by_document.agg(F.sum("size").alias("size")))
        fillers = _select_fillers(
            candidates, [(source_id, gap) for source_id, _, _, gap in cutoffs]
        )

        sources = list(self.sources)
        for source_id, position, doc_hash, _ in cutoffs:
            sources[source_id] = replace(
                sources[source_id], end_position=position, end_lot=doc_hash
            )
        return replace(self, sources=tuple(sources), fillers=materialize(fillers))

    def _shard_of_draw(self, spark: SparkSession, shards: int) -> DataFrame:
        """Build the lookup table from source ``number`` and ``draw`` to ``shard``."""
        quotas = [source.quota for source in self.sources]
        seed = self.seed
        if sum(quotas) >= MAX_ITEMS:
            raise WellbookError(
                f"a mix must have under {MAX_ITEMS} blocks; raise block_words"
            )

        def assign_draws(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                offsets, counts = get_shard_allocation(quotas, shards, shard, seed)
                source_ids = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
                draws = (
                    np.arange(len(source_ids))
                    + (offsets - np.cumsum(counts) + counts)[source_ids]
                )
                shard_ids = np.full(len(source_ids), shard, np.int32)
                yield pa.record_batch(
                    {"number": source_ids, "draw": draws, "shard": shard_ids}
                )

        draws = spark.range(shards).mapInArrow(
            assign_draws, "number int, draw long, shard int"
        )
        return materialize(draws)


def _is_before_cutoff(position: Column) -> Column:
    """Check whether a row at ``position`` in the partial epoch precedes its source's cutoff."""
    cutoff = col("end_position")
    return (position < cutoff) | (position == cutoff) & (col("lot") < col("end_lot"))


def _find_cutoffs(df: DataFrame, wanted: list[tuple[int, float]]) -> list[tuple]:
    """Find the document at which each source's cumulative size reaches its ``wanted`` size.

    Returns tuples matching ``_CUTOFF_SCHEMA``. Narrowing the search by segment, then block, then
    document keeps the window for each running total small.
    """
    df = df.select("number", "position", "lot", "size")
    df = df.withColumn("segment", floor(col("position") / _BLOCKS_PER_SEGMENT))
    cutoffs, key_cols = wanted, []
    for level in ("segment", "position", "lot"):
        schema = ", ".join(
            ["number int", *[f"{name} long" for name in key_cols], "missing double"]
        )
        cutoffs_df = create_local_df(
            df.sparkSession, (row[: len(key_cols) + 2] for row in cutoffs), schema
        )
        matched = df.join(broadcast(cutoffs_df), ["number", *key_cols])
        key_cols.append(level)
        totals = matched.groupBy("number", *key_cols, "missing").agg(
            F.sum("size").alias("size")
        )
        window = Window.partitionBy("number").orderBy(level)
        preceding_size = F.sum("size").over(window) - col("size")
        candidates = totals.withColumn(
            "missing", col("missing") - preceding_size
        ).filter("missing <= size")
        ranked = candidates.withColumn("later", row_number().over(window) - 1)
        cutoffs = ranked.filter("later = 0").collect()
    return [(row.number, row.position, row.lot, row.missing) for row in cutoffs]


def _select_fillers(candidates: DataFrame, gaps: list[tuple[int, float]]) -> DataFrame:
    """Return ``number`` and ``lot`` of the candidates selected to fill each source's gap."""
    fits_gap = col("size") <= col("missing")
    gap = col("gap")
    cutoffs = create_local_df(
        candidates.sparkSession,
        _find_cutoffs(candidates.filter(fits_gap), gaps),
        _CUTOFF_SCHEMA,
    )
    with_cutoffs = candidates.join(broadcast(cutoffs.drop("missing")), "number", "left")
    # Compare two strategies: a prefix of the documents that fit plus the best fit for the remaining
    # gap, or the best-fitting document alone.
    trials = with_cutoffs.withColumn("alone", explode(lit([False, True])))
    in_prefix = (
        ~col("alone")
        & fits_gap
        & coalesce(_is_before_cutoff(col("position")), lit(True))
    )

    prefix_size = F.sum(when(in_prefix, col("size")).otherwise(0))
    residuals = trials.groupBy("number", "alone").agg(
        (F.max("missing") - prefix_size).alias("gap")
    )
    error = when(in_prefix, gap).otherwise(least(F.abs(col("size") - gap), gap))
    last_filler = when(error < gap, struct("position", "lot")).alias("last")
    by_source = trials.join(broadcast(residuals), ["number", "alone"]).groupBy("number")
    best = by_source.agg(F.min(struct(error, "alone", last_filler)).alias("best"))
    with_best = with_cutoffs.join(broadcast(best.select("number", "best.*")), "number")
    return with_best.filter(in_prefix | (col("lot") == col("last.lot"))).select(
        "number", "lot"
    )


def _random_affine_permutation(n_blocks: int, seed: str) -> tuple[int, int]:
    """Return the factor and shift of a random affine permutation of ``range(n_blocks)``."""
    rng = random.Random(seed)
    while math.gcd(factor := rng.randint(1, n_blocks), n_blocks) != 1:
        pass
    return factor, rng.randrange(n_blocks)


def _position(epoch_col: str) -> Column:
    """Return the position of a row's block in an epoch's permutation. Requires the plan columns."""
    perm = col("permutations")[col(epoch_col)]
    return (perm.factor * (col("lot") % col("blocks")) + perm.shift) % col("blocks")
