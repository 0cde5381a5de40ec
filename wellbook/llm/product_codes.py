"""Product quantisation (Jégou et al., 2011): compress vectors to one byte per subvector.

Each subspace has a codebook trained by k-means in exact integer arithmetic. Between iterations,
each subvector's distance bounds (see ``adaptive_bounds``) are stored alongside its vector, so rows
are updated without a shuffle. Only each task's partial sums per centroid are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    forall,
    isnotnull,
    size,
    struct,
)

from wellbook.llm import adaptive_bounds
from wellbook.llm.adaptive_bounds import Bounds
from wellbook.llm.vectors import pack_rows, padded, unpack_rows
from wellbook.storage.workspace import IterationCheckpointer

MAX_ENTRIES = 256

# Storage dtypes for a subvector's bounds and its count of failed bounds.
_STATE_DTYPES = {
    "nearest": "u1",
    "upper": "<u2",
    "rivals": "u1",
    "lower": "<u2",
    "failed": "<u2",
}


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, stored in ``entries`` with shape (subspace, centroid, dimension)."""

    entries: np.ndarray

    @property
    def digest(self) -> str:
        """Model identifier: the SHA-256 of the comma-separated decimal centroid components."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()

    def encode(self, vector: Column | str) -> Column:
        """Encode new vectors as a struct of ``code`` and ``error``.

        Vectors must contain no nulls and must not exceed the codebooks' total dimension.
        """
        return _AssignmentRound(self).final_code(vector)

    def decode(self, code: Column | str) -> Column:
        """Reconstruct the integer vector for a code, including padding."""

        def decode_batch(codes: pa.Array) -> pa.Array:
            return pa.array(
                list(self.vectors(unpack_rows(codes, "u1"))), pa.list_(pa.int64())
            )

        return arrow_udf(decode_batch, "array<long>")(code)

    def vectors(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct vectors from a matrix of codes."""
        return self.entries[np.arange(len(self.entries)), codes].reshape(len(codes), -1)

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Pad and split vectors into an array of shape (row, subspace, dimension)."""
        parts, _, subvector_dim = self.entries.shape
        return padded(vectors, parts * subvector_dim, np.int64).reshape(
            -1, parts, subvector_dim
        )


def compress(
    vectors_df: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    tracked: int = 8,
) -> tuple[Codebooks, DataFrame]:
    """Train codebooks on all vectors and encode each vector.

    Codebooks are initialised from the vectors with the smallest ids. Each iteration assigns every
    subvector to its nearest centroid (ties go to the lower index), then updates each centroid to
    the floor of its cluster mean. Centroids of empty clusters are unchanged. The result has
    ``vec_id``, a binary ``code``, the squared reconstruction ``error`` (null if it overflows a
    long), and all other columns in the struct ``row``.

    Rows with a null vector or component are dropped. Shorter vectors, including empty ones, are
    zero-padded to a multiple of ``parts`` that fits the longest. Duplicate rows are all counted,
    equal ids are ordered by vector, and null ids sort last. With fewer rows than ``entries``, each
    codebook has one centroid per row. Empty input produces empty codebooks and no codes.

    Args:
        vectors_df: Rows with ``vec_id`` and an integer array ``vector`` (see ``quantize``).
        parts: Number of equal-length, contiguous subvectors, which is also the code size in bytes.
        entries: Number of centroids per codebook.
        rounds: Number of k-means iterations.
        tracked: Initial number of competing centroids tracked per subvector. Later iterations
            drop those that are not needed.
    """
    if not 0 < entries <= MAX_ENTRIES or parts < 1 or tracked < 0:
        raise ValueError(
            f"need 1 to {MAX_ENTRIES} entries, parts >= 1 and tracked >= 0"
        )
    checkpointer = IterationCheckpointer()
    vector = col("vector").cast("array<long>").alias("vector")
    state_df = vectors_df.select(
        "vec_id", vector, struct("*").dropFields("vector").alias("row")
    )
    state_df = checkpointer.advance(state_df.filter(forall("vector", isnotnull)))

    codebooks = _initial_codebooks(state_df, parts, entries)
    current_round = _AssignmentRound(
        codebooks, min(tracked, max(codebooks.entries.shape[1] - 1, 0))
    )
    for _ in range(rounds if codebooks.entries.size else 0):
        state_df = checkpointer.advance(
            state_df.withColumn("bounds", current_round.bounds())
        )
        current_round = current_round.next(state_df)
    encoded_df = state_df.withColumn("coded", current_round.final_code("vector"))
    return current_round.codebooks, encoded_df.select("vec_id", "coded.*", "row")


@dataclass(frozen=True)
class _AssignmentRound:
    """One k-means assignment step. ``moved`` is the centroid drift since the bounds were stored."""

    codebooks: Codebooks
    tracked: int = 0
    moved: np.ndarray | None = None

    def bounds(self) -> Column:
        """Return a struct of the ``_STATE_DTYPES`` fields for each row's subvectors."""

        def assign_batch(*columns: pa.Array) -> pa.Array:
            fields = self._assign(self.codebooks.cut(columns[0]), *columns[1:])
            packed = [
                pack_rows(fields[name], dtype) for name, dtype in _STATE_DTYPES.items()
            ]
            return pa.StructArray.from_arrays(packed, list(_STATE_DTYPES))

        schema = ", ".join(f"{name} binary" for name in _STATE_DTYPES)
        return arrow_udf(assign_batch, schema)("vector", *self._earlier_bounds)

    def final_code(self, vector: Column | str) -> Column:
        """Encode a vector as a struct of ``code`` and ``error``."""

        def encode_batch(*columns: pa.Array) -> pa.Array:
            subvectors = self.codebooks.cut(columns[0])
            codes = self._assign(subvectors, *columns[1:])["nearest"]
            decoded = self.codebooks.vectors(codes)
            errors = adaptive_bounds.squared_distances(
                subvectors.reshape(decoded.shape), decoded
            )
            errors = pa.array(errors, pa.int64(), mask=errors > np.iinfo(np.int64).max)
            return pa.StructArray.from_arrays(
                [pack_rows(codes, "u1"), errors], ["code", "error"]
            )

        return arrow_udf(encode_batch, "code binary, error long")(
            vector, *self._earlier_bounds
        )

    def next(self, assigned_df: DataFrame) -> _AssignmentRound:
        """Update each centroid to its cluster mean and adapt the number of tracked bounds."""
        old_centroids = self.codebooks.entries
        projected_df = assigned_df.select("vector", "bounds.nearest", "bounds.failed")
        partial_sums_df = projected_df.mapInArrow(
            self._tally, "cell long, total decimal(38, 0)"
        )
        totals = sorted(partial_sums_df.groupBy("cell").agg(F.sum("total")).collect())
        flat_totals = np.array([int(total) for _, total in totals], object)
        sums, counts, failures = np.split(
            flat_totals, [old_centroids.size, -(self.tracked + 2)]
        )
        counts = counts.reshape(*old_centroids.shape[:2], 1)
        means = sums.reshape(old_centroids.shape) // np.maximum(counts, 1)
        new_centroids = np.where(counts > 0, means, old_centroids).astype(np.int64)
        tracked = adaptive_bounds.adapt_bound_count(
            self.tracked, failures.astype(np.int64)
        )
        return _AssignmentRound(
            Codebooks(new_centroids),
            tracked,
            adaptive_bounds.centroid_drift(old_centroids, new_centroids),
        )

    @property
    def _earlier_bounds(self) -> list[str]:
        return (
            [] if self.moved is None else [f"bounds.{name}" for name in Bounds._fields]
        )

    def _assign(
        self, subvectors: np.ndarray, *stored_bounds: pa.Array
    ) -> dict[str, np.ndarray]:
        """Assign subvectors to centroids and return ``_STATE_DTYPES`` fields by row and subspace."""
        previous_fields = [
            unpack_rows(column, dtype).reshape(*subvectors.shape[:2], -1)
            for column, dtype in zip(
                stored_bounds, _STATE_DTYPES.values(), strict=False
            )
        ]
        subspace_results = []
        for subspace, centroids in enumerate(self.codebooks.entries):
            if previous_fields:
                nearest, upper, rivals, lower = (
                    field[:, subspace] for field in previous_fields
                )
                previous_bounds = Bounds(nearest[:, 0], upper[:, 0], rivals, lower)
                bounds, failed = adaptive_bounds.update(
                    subvectors[:, subspace],
                    centroids,
                    self.moved[subspace],
                    previous_bounds,
                    self.tracked,
                )
            else:
                bounds = adaptive_bounds.scan(
                    subvectors[:, subspace], centroids, self.tracked
                )
                failed = np.full(len(subvectors), self.tracked + 1)
            subspace_results.append((*bounds, failed))
        fields = (
            np.stack(field, axis=1) for field in zip(*subspace_results, strict=True)
        )
        return dict(zip(_STATE_DTYPES, fields, strict=True))

    def _tally(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a task's cluster sums, cluster sizes and failed-bound histogram, keyed by ``cell``."""
        shape, totals = self.codebooks.entries.shape, 0
        for batch in filter(len, batches):
            (subvectors,) = adaptive_bounds.upcast_for_distances(
                self.codebooks.cut(batch["vector"])
            )
            indices = np.arange(shape[0]), unpack_rows(
                batch["nearest"], _STATE_DTYPES["nearest"]
            )
            sums = np.zeros(shape, subvectors.dtype)
            counts = np.zeros(shape[:2], np.int64)
            np.add.at(sums, indices, subvectors)
            np.add.at(counts, indices, 1)
            failed = unpack_rows(batch["failed"], _STATE_DTYPES["failed"])
            failures = np.bincount(failed.ravel(), minlength=self.tracked + 2)
            totals += np.concatenate([sums.ravel(), counts.ravel(), failures]).astype(
                object
            )
        if np.ndim(totals):
            decimal_totals = pa.array(map(Decimal, map(int, totals)), pa.decimal128(38))
            yield pa.record_batch(
                {"cell": np.arange(len(totals)), "total": decimal_totals}
            )


def _initial_codebooks(df: DataFrame, parts: int, entries: int) -> Codebooks:
    (max_length,) = df.agg(F.max(size("vector"))).first()
    subvector_dim = max(-(-(max_length or 0) // parts), 1)
    seed_rows = (
        df.orderBy(asc_nulls_last("vec_id"), "vector").select("vector").take(entries)
    )
    vectors = pa.array([row.vector for row in seed_rows], pa.list_(pa.int64()))
    centroids = padded(vectors, parts * subvector_dim, np.int64).reshape(
        len(seed_rows), parts, subvector_dim
    )
    return Codebooks(centroids.transpose(1, 0, 2).copy())
