"""Monthly well histories, the shared input of the per-well analyses.

The input is the registry's historical table with its original column names. ``month`` is a month
index (see ``functions.periods``). After deduplication to one row per well and month, a well's row
count is bounded by the date range, so per-well windows and arrays stay small regardless of the
number of duplicate reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_date,
    isnull,
    lit,
    min_by,
    percentile,
    struct,
    when,
)

from wellbook.columns import FILE_ORDER_COLUMNS, MEASURES, present
from wellbook.functions import metrics
from wellbook.functions.numbers import finite_or_null, null_to_zero, total
from wellbook.functions.periods import (
    date_or_today,
    date_to_month_index,
    month_index_to_year,
    month_index,
)
from wellbook.functions.text import clean_text
from wellbook.operators.rule_index import with_company_group
from wellbook.settings import DEFAULT_SETTINGS, Settings

VOLUMES = ("prod_pet", "prod_gas", "prod_agua")
_NAME_COLUMNS = ("empresa", "yacimiento")


def has_valid_month(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return whether ``anio`` and ``mes`` form a valid month in the configured year range."""
    is_valid_year = col("anio").between(settings.first_year, _last_year(settings))
    return is_valid_year & col("mes").between(1, 12)


def history_exclusions(
    history: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Total the rows and oil that ``filings`` includes (``incluida``) or excludes, by reason."""
    year = col("anio")
    reason = (
        when(isnull("idpozo"), "sin_pozo")
        .when(has_valid_month(settings), "incluida")
        .when(col("mes").between(1, 12) & (year < settings.first_year), "anio_anterior")
        .when(
            col("mes").between(1, 12) & (year > _last_year(settings)), "anio_posterior"
        )
        .otherwise("sin_mes")
    )
    return history.groupBy(reason.alias("motivo")).agg(
        count("*").alias("registros"),
        total(finite_or_null(col("prod_pet"))).alias("petroleo_m3"),
    )


def current_month(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return the month index of ``settings.as_of``."""
    return date_to_month_index(date_or_today(settings.as_of))


def latest_covered_month(
    months: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> int:
    """Return the latest month up to ``as_of`` with sufficient well coverage, or 0 if there is none.

    A month qualifies if its well count is at least 80% of the median over the previous twelve
    reported months. This keeps partially reported months and misdated reports from affecting the
    result.
    """
    counts = (
        months.filter(col("month") <= current_month(settings)).groupBy("month").count()
    )
    # An unpartitioned window is safe here because there is only one row per month.
    trailing_median = percentile("count", 0.5).over(
        Window.orderBy("month").rowsBetween(-12, -1)
    )
    covered = counts.withColumn("usual", null_to_zero(trailing_median)).filter(
        "5 * count >= 4 * usual"
    )
    return covered.agg(F.max("month")).first()[0] or 0


def reported_month(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Return the row's month index, or null if its year or month is invalid."""
    return when(has_valid_month(settings), month_index(col("anio"), col("mes")))


def filings(history: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return the rows with a well ID and a valid month, including duplicates.

    Names are cleaned, and null or non-finite volumes become 0.
    """
    valid_rows = history.filter(col("idpozo").isNotNull() & has_valid_month(settings))
    return valid_rows.withColumns(
        {
            "month": reported_month(settings),
            **{
                name: null_to_zero(finite_or_null(col(name)))
                for name in present(history, *VOLUMES)
            },
            **{
                name: clean_text(col(name)) for name in present(history, *_NAME_COLUMNS)
            },
        }
    )


def well_months(history: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Deduplicate filings by well and month, keeping the lowest ``row_ord``, and add BOE."""
    value_columns = present(history, *VOLUMES, *_NAME_COLUMNS)
    first_values = [min_by(name, "row_ord").alias(name) for name in value_columns]
    grouped = filings(history, settings).groupBy("idpozo", "month")
    months = grouped.agg(F.min("row_ord").alias("row_ord"), *first_values)
    boe = metrics.boe(col("prod_pet"), col("prod_gas"), settings.factors)
    return months.withColumn("boe", boe)


def well_months_from_facts(
    facts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build ``well_months`` from a fact table, to run the same analyses on all sources in the play.

    ``idpozo`` is a string in the result. If a well has several fact rows in one month, the one with
    the highest precedence is used.
    """
    column_mapping = {"pozo_id": "idpozo", **dict(zip(MEASURES, VOLUMES, strict=True))}
    history = facts.select(
        struct(*FILE_ORDER_COLUMNS).alias("row_ord"),
        *column_mapping,
        "anio",
        "mes",
        *present(facts, *_NAME_COLUMNS),
    )
    return well_months(history.withColumnsRenamed(column_mapping), settings)


def well_window() -> WindowSpec:
    """Return a window partitioned by well."""
    return Window.partitionBy("idpozo")


def well_timeline_window() -> WindowSpec:
    """Return a window partitioned by well and ordered by month."""
    return well_window().orderBy("month")


def with_parent_group(df: DataFrame, settings: Settings) -> DataFrame:
    """Add the operator's parent group as ``empresa_grupo``."""
    return with_company_group(df, settings.company_rules)


def with_cohort_age(months: DataFrame) -> DataFrame:
    """Add ``cohorte`` and ``mes_vida``, counted from a well's first report, producing or not."""
    first_month = F.min("month").over(well_window())
    return months.withColumns(
        {
            "cohorte": month_index_to_year(first_month),
            "mes_vida": col("month") - first_month,
        }
    )


def since_first_oil(months: DataFrame) -> DataFrame:
    """Keep each well's months from first oil onward, adding ``first_oil`` and a zero-based ``age``.

    Wells that never produced oil are excluded.
    """
    first_oil = F.min(when(col("prod_pet") > 0, col("month"))).over(well_window())
    with_first_oil = months.withColumn("first_oil", first_oil)
    return with_first_oil.withColumn("age", col("month") - col("first_oil")).filter(
        col("age") >= 0
    )


def is_valid_oil_month() -> Column:
    """Return whether a month has oil and no negative volumes, so that its ratios are meaningful."""
    return (col("prod_pet") > 0) & (col("prod_gas") >= 0) & (col("prod_agua") >= 0)


def _last_year(settings: Settings) -> Column:
    return lit(settings.last_year) if settings.last_year else F.year(current_date())
