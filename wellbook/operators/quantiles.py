"""Exact percentiles for groups too large for a single task.

Spark's ``percentile`` holds all of a group's values in memory. This module first uses a sketch to
find lower and upper bounds for each requested percentile. Values outside those intervals only need
to be counted, so they are clamped to a bound, which preserves their order relative to the values
inside. Only a small fraction of the group is left to sort, regardless of its distribution, and the
result is exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    floor,
    get,
    greatest,
    isnull,
    percentile_approx,
    when,
)

SKETCH_ACCURACY = 10_000


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative count (``reached``) and group total (``size``), given a ``count`` per
    distinct value."""
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "reached": F.sum("count").over(running_window),
            "size": F.sum("count").over(group_window),
        }
    )


def value_at(value_col: str, position: Column) -> Column:
    """Build an aggregate over ``with_cumulative_counts`` for the value at a 1-based position."""
    return F.min(when(col("reached") >= position, col(value_col)))


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute each group's ``size`` and the linearly interpolated percentiles of ``value_col``.

    Args:
        df: Input with no nulls in ``keys`` or ``value_col``. It is scanned more than once.
        keys: Grouping columns with bounded cardinality, such as calendar periods. One row per
            large group is broadcast.
        value_col: Name of the numeric column.
        percentiles: Mapping from output column name to percentile (0-100).
        accuracy: Sketch accuracy. About ``4 / accuracy`` of a large group is sorted for each
            percentile.
    """
    clamped = _clamp_to_brackets(
        df.select(*keys, value_col),
        keys,
        value_col,
        sorted(percentiles.values()),
        accuracy,
    )
    cumulative_counts = with_cumulative_counts(
        clamped.groupBy(*keys, value_col).count(), keys, value_col
    )

    def interpolate(percentile: int) -> Column:
        offset = (col("size") - 1) * percentile / 100
        lower, upper = (
            value_at(value_col, round_fn(offset) + 1) for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * F.max(offset - floor(offset))

    percentile_exprs = [
        interpolate(percentile).alias(name) for name, percentile in percentiles.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(
        F.max("size").alias("size"), *percentile_exprs
    )


def _clamp_to_brackets(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int,
) -> DataFrame:
    # The sketch's rank error is at most size / accuracy. Doubling it covers both interpolation
    # endpoints once a group has a few times ``accuracy`` rows; smaller groups are not clamped.
    margin = 2 / accuracy
    fractions = [
        min(1.0, max(0.0, percentile / 100 + sign * margin))
        for percentile in percentiles
        for sign in (-1, 1)
    ]
    large_groups = df.groupBy(*keys).count().filter(col("count") > 4 * accuracy)
    group_bounds = (
        df.join(broadcast(large_groups), list(keys), "semi")
        .groupBy(*keys)
        .agg(percentile_approx(value_col, fractions, accuracy).alias("edges"))
    )
    bounds = [get("edges", index) for index in range(len(fractions))]
    original = col(value_col)
    clamped = when(isnull("edges"), original)
    for lower, upper in zip(bounds[::2], bounds[1::2], strict=True):
        clamped = clamped.when(original <= upper, greatest(original, lower))
    joined = df.join(broadcast(group_bounds), list(keys), "left")
    return joined.select(*keys, clamped.otherwise(bounds[-1]).alias(value_col))
