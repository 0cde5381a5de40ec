"""Deduplication, joins and table diffs on nullable keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, expr, isnull, struct, when

from wellbook.columns import quoted, unique_column_name

INSERTED = "alta"
UPDATED = "cambio"
DELETED = "baja"
UNCHANGED = "igual"


def keep_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Null keys compare as equal.

    Spark applies the window group limit both before and after the shuffle, so each key shuffles at
    most one row per input partition, however many duplicates it has.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    temp_column = unique_column_name(df, "_position")
    return (
        df.withColumn(temp_column, row_number)
        .filter(col(temp_column) == 1)
        .drop(temp_column)
    )


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    never_null: Sequence[str] = (),
) -> DataFrame:
    """Join on shared columns using null-safe equality. Each key column appears once in the result.

    ``never_null`` lists additional join keys that use plain equality, so Spark can propagate
    filters on them to the other side.
    """
    right_aliases = {
        name: unique_column_name(left, f"_other_{name}") for name in (*key, *never_null)
    }
    condition = [equal_null(name, right_aliases[name]) for name in key]
    condition += [col(name) == col(right_aliases[name]) for name in never_null]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {name: coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def diff_snapshots(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key in either snapshot, with its change type in ``cambio``.

    The structs ``antes`` and ``despues`` hold the non-key columns, and are null where that snapshot
    lacks the key. Keys must be unique within each snapshot. A column that exists only in ``new`` is
    treated as null in ``old``.
    """
    old = old.unionByName(new.limit(0), allowMissingColumns=True)
    values = struct(*[quoted(name) for name in new.columns if name not in key])
    joined = null_safe_join(
        old.select(*key, values.alias("antes")),
        new.select(*key, values.alias("despues")),
        key,
        "full",
    )
    change_type = (
        when(isnull("antes"), INSERTED)
        .when(isnull("despues"), DELETED)
        .when(equal_null("antes", "despues"), UNCHANGED)
        .otherwise(UPDATED)
    )
    return joined.select(*key, change_type.alias("cambio"), "antes", "despues")


def changed_keys(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ between two snapshots with the same columns.

    Only the key and a 64-bit row hash are shuffled.
    """
    # xxhash64 skips nulls, so include a null flag for each column.
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL" for name in map(quoted, new.columns)
    )
    hashed = (
        df.select(*key, expr(f"xxhash64({hash_inputs}) AS _hash")) for df in (old, new)
    )
    return diff_snapshots(*hashed, key).filter(col("cambio") != UNCHANGED).select(*key)
