"""Exact per-year summaries of the fact table that can be merged across any set of years.

A summary is a narrow table computed in one pass over the facts. For each year (``parte``) it holds:

* per source, the row count, first and last date, total BOE and a sum of row hashes. This checksum
  shows whether two versions of the year match in every column, regardless of row order;
* the sets of distinct wells, company groups and fields. Most well IDs end in a number, so each row
  holds a bitmap of 64 consecutive numeric suffixes for a common prefix.

Summaries are regular query output rather than accumulators, so retried tasks are counted only once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    concat,
    least,
    left,
    length,
    lit,
    right,
    rtrim,
    shiftright,
    stack,
    when,
)

from wellbook.columns import present, quoted, valid_utf8_exprs
from wellbook.functions.numbers import total
from wellbook.functions.periods import UNDATED_LABEL, month_label

# Maps each column to the alias of its distinct count.
_DISTINCT_COUNT_ALIASES = {
    "pozo_id": "pozos",
    "empresa_grupo": "empresas",
    "yacimiento": "yacimientos",
}
_SOURCE_COLUMN = "source_rank"

# Wide enough to sum 64-bit hashes without overflow.
_HASH_SUM_TYPE = "decimal(28, 0)"


class FactStats(NamedTuple):
    """Row count, total BOE and checksum for a set of fact rows."""

    rows: int
    boe: float
    digest: str


def year_partition(facts: DataFrame) -> Column:
    """Return a row's year as a string, or ``sin_fecha`` if it has no date."""
    return coalesce(
        F.year(_column_or_null(facts, "fecha", "date")).cast("string"),
        lit(UNDATED_LABEL),
    )


def digest(df: DataFrame) -> Column:
    """Build the order-independent checksum aggregate used in ``FactStats``; null for empty input."""
    return hash_sum(df).cast("string").alias("huella")


def hash_sum(df: DataFrame) -> Column:
    """Return the ``digest`` as a number that can be summed across groups of rows."""
    return F.sum(_row_hash(df).cast(_HASH_SUM_TYPE))


def summarize(facts: DataFrame, rolled_up: bool = False) -> DataFrame:
    """Build the summary table, in which each row describes one ``valor`` of one ``columna``.

    Set ``rolled_up`` if ``facts`` is already a rollup; see ``operators.rollups``.
    """
    report_date = _column_or_null(facts, "fecha", "date")
    if rolled_up:
        stat_columns = ["hasta", "registros", "hash"]
    else:
        stat_columns = [
            report_date.alias("hasta"),
            lit(1).alias("registros"),
            _row_hash(facts).alias("hash"),
        ]
    projected = facts.select(
        year_partition(facts).alias("parte"),
        report_date.alias("fecha"),
        _column_or_null(facts, "boe", "double").alias("boe"),
        *stat_columns,
        *present(facts, _SOURCE_COLUMN, *_DISTINCT_COUNT_ALIASES),
    )
    dimensions = present(facts, _SOURCE_COLUMN, *_DISTINCT_COUNT_ALIASES)
    stack_expr = stack(
        lit(len(dimensions)),
        *[expr for name in dimensions for expr in _encode_set_member(name)],
    )
    stacked = projected.select("*", stack_expr.alias("columna", "valor", "number"))

    def when_source_row(name: str) -> Column:
        return when(col("columna") == _SOURCE_COLUMN, col(name))

    word_index = shiftright("number", 6).alias("palabra")
    return stacked.groupBy("parte", "columna", "valor", word_index).agg(
        F.expr("bit_or(if(valor IS NULL, 0, shiftleft(1L, int(number % 64))))").alias(
            "bits"
        ),
        F.sum(when_source_row("registros").otherwise(0)).alias("registros"),
        F.min(when_source_row("fecha")).alias("desde"),
        F.max(when_source_row("hasta")).alias("hasta"),
        F.sum(when_source_row("boe")).alias("boe"),
        F.sum(when_source_row("hash").cast(_HASH_SUM_TYPE)).alias("huella"),
    )


def summary_totals(summary: DataFrame) -> DataFrame:
    """Merge all years into one row with the month range and row, well, group and field counts."""
    merged = summary.groupBy("columna", "valor", "palabra").agg(
        bit_count(bit_or("bits")).alias("members"),
        F.sum("registros").alias("registros"),
        F.min("desde").alias("desde"),
        F.max("hasta").alias("hasta"),
    )
    return merged.agg(
        month_label(F.min("desde")).alias("periodo_desde"),
        month_label(F.max("hasta")).alias("periodo_hasta"),
        coalesce(F.sum("registros"), lit(0)).alias("registros"),
        *[
            F.sum(when(col("columna") == name, col("members"))).alias(alias)
            for name, alias in _DISTINCT_COUNT_ALIASES.items()
        ],
    )


def dataset_summary(facts: DataFrame) -> DataFrame:
    """Return one row with the month range and row, well, group and field counts.

    A value is null if its input column is missing.
    """
    return summary_totals(summarize(facts)).fillna(
        0,
        [
            _DISTINCT_COUNT_ALIASES[name]
            for name in present(facts, *_DISTINCT_COUNT_ALIASES)
        ],
    )


def by_year(summary: DataFrame) -> DataFrame:
    """Return each year's total BOE and its row, well, group, field and new-well counts.

    New wells appear in no earlier year. Undated rows sort last, so their new wells are those that
    never have a date.
    """
    year_window = Window.partitionBy("columna", "valor", "palabra").orderBy("parte")
    seen_bits = bit_or("bits").over(
        year_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_bits = col("bits").bitwiseAND(bitwise_not(coalesce(seen_bits, lit(0))))

    def count_members(name: str, bitmap_col: str) -> Column:
        return F.sum(when(col("columna") == name, bit_count(bitmap_col)))

    return (
        summary.withColumn("unseen", new_bits)
        .groupBy("parte")
        .agg(
            F.sum("registros").alias("registros"),
            total("boe").alias("boe"),
            *[
                count_members(name, "bits").alias(alias)
                for name, alias in _DISTINCT_COUNT_ALIASES.items()
            ],
            count_members("pozo_id", "unseen").alias("pozos_nuevos"),
        )
    )


def collect_fact_stats(
    summary: DataFrame,
) -> tuple[dict[str, FactStats], dict[int, FactStats]]:
    """Collect ``FactStats`` by year and by source rank."""
    source_rows = summary.filter(col("columna") == _SOURCE_COLUMN)
    grouped = source_rows.groupingSets([["parte"], ["valor"]], "parte", "valor")
    results = grouped.agg(
        F.sum("registros"), total("boe"), F.sum("huella").cast("string")
    ).collect()
    return (
        {year: FactStats(*stats) for year, _, *stats in results if year},
        {int(rank): FactStats(*stats) for _, rank, *stats in results if rank},
    )


def _row_hash(df: DataFrame) -> Column:
    # Hash strings in their published form. xxhash64 skips nulls, so also hash a null flag per column.
    hash_inputs = (
        f"{expr}, {quoted(name)} IS NULL" for name, expr in valid_utf8_exprs(df).items()
    )
    return F.expr(f"xxhash64({', '.join(hash_inputs)})")


def _encode_set_member(name: str) -> tuple[Column, Column, Column]:
    """Return the column name, plus a prefix and a number that together identify its value."""
    value = col(name).cast("string")
    if name != "pozo_id":
        return lit(name), value, lit(0).cast("long")
    # Prepend a 1 so that "007" and "7" encode to different numbers.
    suffix_length = least(
        length(value) - length(rtrim(value, lit("0123456789"))), lit(17)
    )
    number = concat(lit("1"), right(value, suffix_length)).cast("long")
    return lit(name), left(value, length(value) - suffix_length), number


def _column_or_null(facts: DataFrame, name: str, data_type: str) -> Column:
    return col(name) if name in facts.columns else lit(None).cast(data_type)
