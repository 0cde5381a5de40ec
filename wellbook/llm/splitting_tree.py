"""Allocate exact quotas across shards as if all items were randomly permuted and split evenly.

The shards are the leaves of a binary tree. Each node assigns a multivariate hypergeometric sample
of its items to its left child and the remainder to its right child. Every node seeds its own random
generator, so a task can compute any shard's allocation independently by descending from the root.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# NumPy's multivariate hypergeometric sampler requires a population smaller than this.
MAX_ITEMS = 10**9


def get_shard_allocation(
    quotas: Sequence[int], num_shards: int, shard_index: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard's per-source offsets (items in earlier shards) and item counts."""
    counts = np.array(quotas, np.int64)
    offsets = np.zeros_like(counts)
    total = int(counts.sum())
    start, end = 0, num_shards
    while end - start > 1:
        middle = (start + end) // 2
        left_size = total * middle // num_shards - total * start // num_shards
        left_counts = np.random.default_rng(
            [seed, start, end]
        ).multivariate_hypergeometric(counts, left_size)
        if shard_index < middle:
            counts, end = left_counts, middle
        else:
            offsets = offsets + left_counts
            counts = counts - left_counts
            start = middle
    return offsets, counts
