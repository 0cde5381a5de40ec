"""Pre-aggregate the fact table by well and year so that several tables can share a single scan.

A rollup has one row per well, year, source, company group, field and formation, including null
keys. Volume columns keep their names and hold sums; ``fecha`` and ``row_ord`` hold the minimum.
Operators that need nothing else accept a rollup in place of facts; others take ``rolled_up``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    count,
    every,
    expr,
    isnotnull,
    lit,
    sequence,
    when,
)

from wellbook.functions.periods import month_index
from wellbook.operators.summaries import hash_sum

_ROLLUP_KEY = (
    "pozo_id",
    "anio",
    "source_rank",
    "empresa_grupo",
    "yacimiento",
    "formacion",
)
_VOLUMES = ("petroleo_m3", "gas_mm3", "boe")

# Columns averaged over oil-producing rows, using their ``_sum`` and ``_count`` aggregates.
_AVERAGED_COLUMNS = ("water_cut_pct", "gor", "petroleo_m3")


def can_roll_up(facts: DataFrame) -> bool:
    """Return whether ``facts`` has all the columns required to build a rollup."""
    return {
        *_ROLLUP_KEY,
        *_VOLUMES,
        *_AVERAGED_COLUMNS,
        "row_ord",
        "fecha",
        "mes",
    } <= set(facts.columns)


def roll_up(facts: DataFrame) -> DataFrame:
    """Aggregate fact rows into a rollup. No shuffle is needed if they are partitioned by well.

    Bit *m* is set in ``month_bits`` if month *m* has rows, and in ``oil_month_bits`` if it has oil.
    """
    month_bit = expr("shiftleft(1, mes)")
    has_oil = col("petroleo_m3") > 0
    oil_row_values = {name: when(has_oil, col(name)) for name in _AVERAGED_COLUMNS}
    return facts.groupBy(*_ROLLUP_KEY).agg(
        # Nulls sort first in file order, so any null makes the minimum null.
        when(every(isnotnull("row_ord")), F.min("row_ord")).alias("row_ord"),
        F.min("fecha").alias("fecha"),
        F.max("fecha").alias("hasta"),
        count("*").alias("registros"),
        hash_sum(facts).alias("hash"),
        bit_or(month_bit).alias("month_bits"),
        bit_or(when(has_oil, month_bit)).alias("oil_month_bits"),
        *[F.sum(name).alias(name) for name in _VOLUMES],
        *[F.sum(value).alias(f"{name}_sum") for name, value in oil_row_values.items()],
        *[
            count(value).alias(f"{name}_count")
            for name, value in oil_row_values.items()
        ],
    )


def decode_month_bits(bitmask_col: str) -> Column:
    """Decode a rollup row's ``bitmask_col`` into an array of month indexes."""
    month_indexes = sequence(
        *[month_index(col("anio"), lit(month)) for month in (1, 12)]
    )
    return F.filter(
        month_indexes, lambda index: bit_get(bitmask_col, index % 12 + 1) == 1
    )
