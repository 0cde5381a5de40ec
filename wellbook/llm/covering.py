"""Linking 64-bit fingerprints within a Hamming radius, by covering LSH (Pagh, SODA 2016).

Give every bit a non-zero label of ``radius + 1`` bits, and for each non-zero vector ``v`` of that
length take as a mask the bits whose label has an odd inner product with ``v``. The labels of any
``radius`` bits span a proper subspace, so some ``v`` is orthogonal to them all and its mask hides
every difference. No pair within the radius is missed.

The members of a bucket agree on its mask. A crowded bucket is therefore covered again on the other
bits, until none is crowded; this bounds every group without losing a link.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, explode, lit

from wellbook.small_tables import collect_bounded, create_local_df
from wellbook.storage.workspace import materialize

FINGERPRINT_BITS = 64
MAX_RADIUS = 5
_MAX_SKEWED_BUCKET_MASKS = 100_000


def covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Masks that contain ``fixed``, such that any ``radius`` other bits are all outside one."""
    vectors = range(1, 2 ** (radius + 1))
    free = [bit for bit in range(FINGERPRINT_BITS) if not fixed >> bit & 1]
    # The unit vectors come first, so that every mask gains a bit while over `radius` are free.
    labels = dict(zip(free, itertools.cycle(sorted(vectors, key=int.bit_count))))
    return [
        fixed
        | sum(
            ((label & vector).bit_count() & 1) << bit for bit, label in labels.items()
        )
        for vector in vectors
    ]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int = 1024
) -> DataFrame:
    """Edges (``a``, ``b``) that connect exactly what all pairs within ``radius`` bits would.

    A bucket gives at most one edge per member, however many of its pairs are close.

    Args:
        fingerprints: Distinct values in a column ``fingerprint``.
        radius: The largest Hamming distance that links two fingerprints.
        bucket_limit: The most members that are compared in one task; larger buckets are split.
    """
    if not 0 <= radius <= MAX_RADIUS or bucket_limit < 2**radius:
        raise ValueError(
            f"need 0 <= radius <= {MAX_RADIUS} and bucket_limit >= 2 ** radius"
        )
    crowded = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    masks, settled = [0], []
    while masks:
        entries = _assign_buckets(crowded, masks, radius)
        sizes = materialize(
            entries.groupBy("mask", "bucket").count().filter(col("count") > 1)
        )
        too_large = col("count") > bucket_limit
        settled.append(
            entries.join(sizes.filter(~too_large), ["mask", "bucket"], "semi")
        )
        crowded = entries.join(sizes.filter(too_large), ["mask", "bucket"], "semi")
        still_open = sizes.filter(too_large).select("mask").distinct()
        masks = [
            mask
            for (mask,) in collect_bounded(
                still_open, _MAX_SKEWED_BUCKET_MASKS, "masks"
            )
        ]
        if masks:
            crowded = materialize(crowded)
    # Storing the members first leaves the joins above free to be split where a bucket is hot.
    members = materialize(reduce(DataFrame.union, settled))
    buckets = members.groupBy("mask", "bucket").agg(
        collect_list("fingerprint").alias("members")
    )
    return buckets.select("members").mapInArrow(
        partial(_link_bucket_members, radius=radius), "a long, b long"
    )


def _assign_buckets(rows: DataFrame, masks: Iterable[int], radius: int) -> DataFrame:
    """Each fingerprint's bucket under every mask that refines the one it has."""
    finer = {
        mask: list(
            map(_to_signed_int64, covering_masks(radius, mask % 2**FINGERPRINT_BITS))
        )
        for mask in masks
    }
    if len(finer) == 1:
        rows = rows.withColumn("finer", lit(*finer.values()).cast("array<long>"))
    else:
        table = create_local_df(
            rows.sparkSession, finer.items(), "mask long, finer array<long>"
        )
        rows = rows.join(broadcast(table), "mask")
    entries = rows.select("fingerprint", explode("finer").alias("mask"))
    entries = entries.withColumn("bucket", col("fingerprint").bitwiseAND(col("mask")))
    reached = list(itertools.chain.from_iterable(finer.values()))
    return entries.distinct() if len(set(reached)) < len(reached) else entries


def _to_signed_int64(mask: int) -> int:
    return mask - 2**FINGERPRINT_BITS if mask >> (FINGERPRINT_BITS - 1) else mask


def _link_bucket_members(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Tie each member of a bucket to the first one that it is connected with inside the bucket."""
    for batch in batches:
        values = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        left = np.arange(len(values))
        root = np.arange(len(values))
        for gap in range(1, sizes.max(initial=0)):
            left = left[left + gap < bucket_end[left]]
            differing = np.bitwise_count(
                (values[left] ^ values[left + gap]).view(np.uint64)
            )
            close = left[differing <= radius]
            root = _union_roots(root, close, close + gap)
        tied = root != np.arange(len(values))
        yield pa.record_batch({"a": values[root[tied]], "b": values[tied]})


def _union_roots(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Each node's root once the nodes ``left`` are joined, pair by pair, with ``right``."""
    while (root[left] != root[right]).any():
        ends = root[left], root[right]
        np.minimum.at(root, np.maximum(*ends), np.minimum(*ends))
        while ((above := root[root]) != root).any():
            root = above
    return root
