"""Date format inference for periods that match no configured format.

``20240131`` and ``Jan 2024`` are unambiguous, but ``01/02/2024`` is not. A source uses one format
throughout, so its day/month order is inferred by majority vote: each row counts towards every order
that yields a valid date. Per-row inference could swap day and month whenever the day is 12 or less.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from wellbook.columns import REPORTED_PERIOD, with_pushdown_barrier, unique_column_name
from wellbook.functions.numbers import total
from wellbook.functions.periods import parse_day_and_month, parse_evident_date
from wellbook.functions.text import strip
from wellbook.operators.keys import null_safe_join
from wellbook.settings import Settings
from wellbook.small_tables import create_local_df
from wellbook.storage.pruning import build_period_filter

log = logging.getLogger(__name__)

# A source with a tied vote is ambiguous and is parsed month first.
DAY_FIRST = "dia_mes"
MONTH_FIRST = "mes_dia"
AMBIGUOUS = "ambiguo"


def date_order_votes(reports: DataFrame) -> DataFrame:
    """Count the rows per ``source_rank`` that parse day first (``dia_mes``) and month first.

    Periods are aggregated before parsing, so each distinct string is parsed only once.
    """
    period_counts = reports.groupBy("source_rank", REPORTED_PERIOD).count()
    stripped = period_counts.withColumn(REPORTED_PERIOD, strip(col(REPORTED_PERIOD)))

    def count_votes(order: str) -> Column:
        parsed_date = parse_day_and_month(col(REPORTED_PERIOD), lit(order == DAY_FIRST))
        return F.sum(when(parsed_date.isNotNull(), col("count")).otherwise(0)).alias(
            order
        )

    return stripped.groupBy("source_rank").agg(
        count_votes(DAY_FIRST), count_votes(MONTH_FIRST)
    )


def infer_date_orders(reports: DataFrame, settings: Settings) -> dict[int, str]:
    """Infer the date order of each source with day/month dates; empty if inference is disabled.

    ``reports`` must contain all source rows, including those out of scope. Logs a warning for each
    ambiguous source.
    """
    if not settings.infer_date_layouts or REPORTED_PERIOD not in reports.columns:
        return {}
    orders = {}
    for rank, day_first_votes, month_first_votes in date_order_votes(reports).collect():
        if day_first_votes != month_first_votes:
            orders[rank] = (
                DAY_FIRST if day_first_votes > month_first_votes else MONTH_FIRST
            )
        elif day_first_votes:
            orders[rank] = AMBIGUOUS
            log.warning(
                "Source %d has ambiguous dates, which are read month first", rank
            )
    return orders


def with_inferred_dates(
    reports: DataFrame, orders: Mapping[int, str], settings: Settings
) -> DataFrame:
    """If inference is enabled, parse the periods that match no built-in or configured format."""
    if not settings.infer_date_layouts or REPORTED_PERIOD not in reports.columns:
        return reports
    temp_column = unique_column_name(reports, "_undated")
    unparsed_period = when(isnull("fecha"), strip(col(REPORTED_PERIOD)))
    df = with_pushdown_barrier(
        with_pushdown_barrier(reports, "fecha").withColumn(
            temp_column, unparsed_period
        ),
        temp_column,
    )
    is_day_first = build_period_filter(
        "source_rank", [rank for rank in orders if orders[rank] == DAY_FIRST]
    )
    inferred_dates = parse_evident_date(col(temp_column)), parse_day_and_month(
        col(temp_column), is_day_first
    )
    return df.withColumn("fecha", coalesce("fecha", *inferred_dates)).drop(temp_column)


def date_layout_report(
    reports: DataFrame, orders: Mapping[int, str], facts: DataFrame
) -> DataFrame:
    """Report the parsed date, input row count and fact row count per source and raw period."""
    key_columns = ["source_rank", REPORTED_PERIOD]
    report_counts = reports.groupBy(*key_columns, "fecha").agg(
        count("*").alias("registros")
    )
    fact_totals = facts.groupBy(*key_columns).agg(
        count("*").alias("conservados"), total("boe").alias("boe")
    )
    orders_df = create_local_df(
        reports.sparkSession,
        [
            (rank, MONTH_FIRST if order == AMBIGUOUS else order, order == AMBIGUOUS)
            for rank, order in orders.items()
        ],
        "source_rank int, orden string, ambigua boolean",
    )
    joined = null_safe_join(report_counts, fact_totals, key_columns, "left").join(
        orders_df, "source_rank", "left"
    )
    return joined.fillna({"ambigua": False, "conservados": 0, "boe": 0.0}).select(
        "source_rank",
        col(REPORTED_PERIOD).alias("periodo"),
        *("fecha", "orden", "ambigua", "registros", "conservados", "boe"),
    )
