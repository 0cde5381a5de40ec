"""Approximate aggregations using mergeable sketches, where exact results need a full shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_element_at,
    xxhash64,
)

from wellbook.columns import REPORT_KEY
from wellbook.functions import metrics
from wellbook.functions.periods import month_index_to_label, month_index_to_year
from wellbook.operators.history import VOLUMES, is_valid_oil_month, with_parent_group
from wellbook.operators.overlap import filter_complete_keys
from wellbook.settings import DEFAULT_SETTINGS, Settings

ALL = "*"


def approx_well_counts(
    filings: DataFrame, settings: Settings, precision: int = 13
) -> DataFrame:
    """Count rows and estimate distinct wells in ``history.filings`` by month, year and group.

    One theta sketch per month and group is merged into the coarser levels, so the input is scanned
    once. Counts up to ``2 ** precision`` are exact; above that the standard error is
    ``2 ** (-precision / 2)``. Unlike HyperLogLog, the estimate does not depend on row order.
    """
    monthly_sketches = (
        with_parent_group(filings, settings)
        .groupBy("month", "empresa_grupo")
        .agg(
            count("*").alias("rows"),
            theta_sketch_agg("idpozo", precision).alias("wells"),
        )
    )
    month = month_index_to_label(col("month"))
    year = month_index_to_year(col("month")).cast("string")
    group = col("empresa_grupo")
    wildcard = lit(ALL)
    levels = {
        "mes_grupo": (month, group),
        "anio_grupo": (year, group),
        "anio": (year, wildcard),
        "grupo": (wildcard, group),
        "total": (wildcard, wildcard),
    }
    grouping_keys = [
        struct(
            lit(level).alias("nivel"),
            period.alias("periodo"),
            group_expr.alias("empresa_grupo"),
        )
        for level, (period, group_expr) in levels.items()
    ]
    return (
        monthly_sketches.select("rows", "wells", inline(array(*grouping_keys)))
        .groupBy("nivel", "periodo", "empresa_grupo")
        .agg(
            F.sum("rows").alias("registros"),
            theta_sketch_estimate(theta_union_agg("wells", precision)).alias(
                "pozos_aprox"
            ),
        )
    )


def approx_efficiency_percentiles(
    well_months: DataFrame, settings: Settings = DEFAULT_SETTINGS, accuracy: int = 1000
) -> DataFrame:
    """Estimate water cut and gas-oil ratio percentiles per field from ``history.well_months``.

    Each estimate is an observed monthly value with a relative rank error of at most ``1 / accuracy``.
    """
    oil, gas, water = map(col, VOLUMES)
    ratios = {
        "water_cut_pct": metrics.water_cut(oil, water),
        "gor": metrics.gas_oil_ratio(oil, gas, settings.factors),
    }
    percentiles = (10, 50, 90, 99)
    fractions = [percentile / 100 for percentile in percentiles]
    distributions = [
        struct(
            lit(name).alias("medida"),
            count("*").alias("meses"),
            percentile_approx(ratio, fractions, accuracy).alias("values"),
        )
        for name, ratio in ratios.items()
    ]
    by_field = well_months.filter(is_valid_oil_month()).groupBy("yacimiento")
    field_stats = by_field.agg(array(*distributions).alias("spreads")).select(
        "yacimiento", inline("spreads")
    )
    columns = {
        f"p{percentile}": get("values", index)
        for index, percentile in enumerate(percentiles)
    }
    return field_stats.withColumns(columns).drop("values")


def approx_source_overlap(
    reports: DataFrame, source_ranks: Sequence[int], precision: int = 16
) -> DataFrame:
    """Estimate distinct (well, date) keys per source in ``source_ranks`` and their pairwise overlap.

    Keys from different years cannot match, so one theta sketch is built per source and year. A
    single-year source is then intersected with that year of the history rather than with a sparse
    sample of the full history.
    """
    sketches = (
        filter_complete_keys(reports)
        .groupBy(F.year("fecha").alias("anio"), "source_rank")
        .agg(theta_sketch_agg(xxhash64(*REPORT_KEY), precision).alias("keys"))
    )
    yearly_sketches = sketches.groupBy("anio").agg(
        map_from_entries(collect_list(struct("source_rank", "keys"))).alias("sketches")
    )

    def estimate_count(sketch: Column) -> Column:
        return coalesce(F.sum(theta_sketch_estimate(sketch)), lit(0))

    pairs = []
    for rank_a, rank_b in combinations(sorted(source_ranks), 2):
        sketch_a, sketch_b = (
            try_element_at("sketches", lit(rank)) for rank in (rank_a, rank_b)
        )
        overlap_count = estimate_count(theta_intersection(sketch_a, sketch_b))
        pairs.append(
            struct(
                lit(rank_a).alias("source_rank_a"),
                lit(rank_b).alias("source_rank_b"),
                estimate_count(sketch_a).alias("claves_a"),
                estimate_count(sketch_b).alias("claves_b"),
                least(
                    overlap_count, estimate_count(sketch_a), estimate_count(sketch_b)
                ).alias("claves_comunes"),
            )
        )
    return yearly_sketches.agg(array(*pairs).alias("pairs")).select(inline("pairs"))
