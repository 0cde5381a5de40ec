"""Data profiling of how normalisation affects raw periods, volumes and names.

The inputs are harmonised sources. Raw values are counted before they are parsed, so the expensive
expressions run once per distinct value, not once per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    inline,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from wellbook.columns import DIMENSIONS, MEASURES, present
from wellbook.functions.numbers import total
from wellbook.functions.periods import period_format
from wellbook.functions.text import clean_text
from wellbook.operators.normalize import measure_value, report_date, strip_cells
from wellbook.settings import DEFAULT_SETTINGS, Settings


def period_parsing(
    sources: Mapping[str, DataFrame], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each source's distinct raw periods with their format, parsed date and row count."""
    profiles = [
        parsed.withColumn("fuente", lit(name))
        for name, source in sources.items()
        if (parsed := _period_spellings(source, settings)) is not None
    ]
    raw_period = coalesce("written", lit("")).alias("periodo")
    detected_format = (
        when(isnull("fecha"), "invalido").otherwise(col("formato")).alias("formato")
    )
    grouped = _union_all(profiles).groupBy(
        "fuente", raw_period, detected_format, "fecha"
    )
    return grouped.agg(F.sum("count").alias("registros"))


def measure_coercion(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count the positive, zero, negative, blank and invalid values per source and measure."""
    unpivoted = []
    for name, source in sources.items():
        stripped = strip_cells(source)
        measures = [
            _inspect_measure(measure, is_text=data_type == "string")
            for measure, data_type in stripped.dtypes
            if measure in MEASURES
        ]
        if measures:
            unpivoted.append(
                stripped.select(lit(name).alias("fuente"), inline(array(*measures)))
            )
    value = col("value")
    category = (
        when(value > 0, "positivo")
        .when(value < 0, "negativo")
        .when(value.isNotNull(), "cero")
        .when(col("is_blank"), "vacio")
        .otherwise("basura")
    )
    grouped = _union_all(unpivoted).groupBy("fuente", "medida", category.alias("clase"))
    return grouped.agg(count("*").alias("celdas"), total(value).alias("total"))


def dimension_cleanup(sources: Iterable[DataFrame]) -> DataFrame:
    """Summarise each cleaned dimension value and the raw variants that map to it."""
    unpivoted = []
    for source in sources:
        values = [
            struct(lit(name).alias("columna"), col(name).cast("string").alias("raw"))
            for name in present(source, *DIMENSIONS)
        ]
        if values:
            unpivoted.append(source.select("source_rank", inline(array(*values))))
    variants = (
        _union_all(unpivoted)
        .groupBy("columna", "raw", "source_rank")
        .count()
        .groupBy("columna", "raw")
        .agg(F.sum("count").alias("rows"), collect_list("source_rank").alias("sources"))
        .select("*", posexplode("sources").alias("position", "source_rank"))
    )
    is_first_source = col("position") == 0
    frequency_order = when(col("raw").isNotNull(), struct(-col("rows"), "raw"))
    return variants.groupBy("columna", clean_text(col("raw")).alias("valor")).agg(
        F.sum(when(is_first_source, col("rows"))).alias("registros"),
        count(when(is_first_source, col("raw"))).alias("grafias"),
        size(collect_set("source_rank")).alias("fuentes"),
        min_by("raw", frequency_order).alias("grafia_comun"),
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _period_spellings(source: DataFrame, settings: Settings) -> DataFrame | None:
    if "periodo" in source.columns:
        period_columns, detected_format = ["periodo"], period_format(col("periodo"))
        raw_period = col("periodo").cast("string")
    elif {"anio", "mes_num"} <= set(source.columns):
        period_columns, detected_format = ["anio", "mes_num"], lit("partes")
        year, month = (col(name).cast("string") for name in period_columns)
        raw_period = concat(year, lit("-"), month)
    else:
        return None
    period_counts = strip_cells(
        source.groupBy(*period_columns).count().withColumn("written", raw_period)
    )
    parsed_date = report_date(period_counts, settings)
    return period_counts.select(
        "written", detected_format.alias("formato"), parsed_date.alias("fecha"), "count"
    )


def _inspect_measure(name: str, is_text: bool) -> Column:
    is_blank = isnull(name) | (col(name) == "") if is_text else isnull(name)
    value = measure_value(name, is_text)
    return struct(
        lit(name).alias("medida"), value.alias("value"), is_blank.alias("is_blank")
    )
