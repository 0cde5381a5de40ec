"""Element-wise summation of fixed-size arrays across all tasks of a job."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TERM_SCHEMA = "term binary"

# Per-task arrays are reduced in this many partitions before being collected to the driver.
_NUM_REDUCE_GROUPS = 8


def term(values: np.ndarray) -> pa.RecordBatch:
    """Serialise an array as a single-row batch with schema ``TERM_SCHEMA``."""
    return pa.record_batch({"term": [values.astype(np.float64).tobytes()]})


def sum_terms(terms_df: DataFrame, max_rows: int | None = None) -> np.ndarray | int:
    """Return the flattened element-wise sum of ``TERM_SCHEMA`` rows, or 0 if there are none.

    The shuffle is skipped if ``max_rows``, a known upper bound on the row count, is small enough.
    """

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        return sum(np.frombuffer(row.as_py()) for row in batch["term"])

    if max_rows is None or max_rows > _NUM_REDUCE_GROUPS:
        terms_df = _sum_per_partition(
            terms_df.repartition(_NUM_REDUCE_GROUPS), sum_batch
        )
    return sum(np.frombuffer(row.term) for row in terms_df.collect())


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    num_partitions: int | None = None,
) -> np.ndarray | int:
    """Return the flattened element-wise sum of ``batch_fn`` over all batches, or 0 if ``df`` is empty.

    ``num_partitions`` is the partition count of ``df``, if known.
    """
    return sum_terms(_sum_per_partition(df, batch_fn), num_partitions)


def _sum_per_partition(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if np.ndim(total := sum(map(batch_fn, filter(len, batches)))):
            yield term(total)

    return df.mapInArrow(sum_partition, TERM_SCHEMA)
