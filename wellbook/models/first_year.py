"""Models of a well's first-year oil production: volume, monthly profile and explanatory factors.

The models take the output of ``history.well_months``. Age is measured from the first month with oil.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    broadcast,
    col,
    collect_list,
    count,
    exp,
    get,
    greatest,
    lit,
    log,
    map_from_entries,
    min_by,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from wellbook.functions.numbers import total
from wellbook.functions.periods import month_index_to_year
from wellbook.models.training import clamp, is_held_out, linear_estimate
from wellbook.operators.history import since_first_oil
from wellbook.small_tables import create_local_df
from wellbook.storage.pruning import collect_distinct_periods
from wellbook.storage.workspace import materialize

MONTHS_PER_YEAR = 12
OBSERVED_MONTHS = 3

# A month further than this factor from its neighbours is treated as a decimal point error.
_MAX_LOG_DEVIATION = float(np.log(3.0))


def first_year_production(months: DataFrame) -> DataFrame:
    """Return each oil well's cohort, field, latest age and first twelve monthly volumes (``oil``).

    Missing and negative volumes are set to 0.
    """
    oil, age = col("prod_pet"), col("age")
    volumes = [
        total(when((age == month) & (oil > 0), oil)) for month in range(MONTHS_PER_YEAR)
    ]
    return (
        since_first_oil(months)
        .groupBy("idpozo")
        .agg(
            month_index_to_year(F.min("month")).alias("cohorte"),
            min_by("yacimiento", age).alias("yacimiento"),
            F.max(age).alias("last_age"),
            array(*volumes).alias("oil"),
        )
    )


def oil_in_first_months(month_count: int) -> Column:
    """Sum the oil in the first ``month_count`` months of a ``first_year_production`` row."""
    return aggregate(
        F.slice("oil", 1, month_count), lit(0.0), lambda acc, oil: acc + oil
    )


def has_full_first_year() -> Column:
    """Check whether a ``first_year_production`` well has reported to the end of its first year."""
    return col("last_age") >= MONTHS_PER_YEAR - 1


def first_year_forecast(months: DataFrame) -> DataFrame:
    """Predict each well's first-year oil from its first three months.

    The model is log-linear. It scales the well's median early rate according to the early trend,
    since a well that is still ramping up will produce more than one that is already declining.
    """
    early_oil = F.slice("oil", 1, OBSERVED_MONTHS)
    nonzero_oil = sort_array(array_remove(early_oil, 0.0))
    median = get(nonzero_oil, ((size(nonzero_oil) - 1) / 2).cast("int"))
    rate = col("rate")
    features = {"log_rate": log(rate)}
    for age in range(OBSERVED_MONTHS):
        log_deviation = log(get("oil", age) / rate)
        features[f"swing_{age}"] = clamp(
            log_deviation, -_MAX_LOG_DEVIATION, _MAX_LOG_DEVIATION
        )
        if age:
            features[f"idle_{age}"] = (get("oil", age) == 0).cast("double")

    eligible_wells = first_year_production(months).filter(
        col("last_age") >= OBSERVED_MONTHS - 1
    )
    wells = materialize(
        eligible_wells.withColumn("rate", median).select(
            "idpozo",
            is_held_out().alias("prueba"),
            oil_in_first_months(OBSERVED_MONTHS).alias("petroleo_3m"),
            when(has_full_first_year(), oil_in_first_months(MONTHS_PER_YEAR)).alias(
                "petroleo_12m"
            ),
            rate,
            *[value.alias(name) for name, value in features.items()],
        )
    )
    log_multiplier = linear_estimate(
        wells,
        list(features),
        log(col("petroleo_12m") / rate),
        prior=float(np.log(MONTHS_PER_YEAR)),
    )
    forecast = greatest(rate * exp(log_multiplier), "petroleo_3m")
    return wells.withColumn("prediccion", forecast).drop("rate", *features)


def vintage_field_effects(months: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Estimate cohort and field multipliers on first-year oil, separating vintage from geology.

    This is a ridge regression of log oil on both factors at once, solved exactly. Given the cohort
    effects, each field's effect has a closed form, so fields are eliminated in Spark and only a
    system with one equation per start year is solved on the driver.
    """
    wells = first_year_production(months).filter(has_full_first_year())
    cells = materialize(
        wells.groupBy("yacimiento", "cohorte").agg(
            count("*").alias("wells"),
            F.sum(log(oil_in_first_months(MONTHS_PER_YEAR))).alias("log_oil"),
        )
    )
    mean_log_oil = (
        cells.agg(try_divide(F.sum("log_oil"), F.sum("wells"))).first()[0] or 0.0
    )
    cells = cells.withColumn("y", col("log_oil") - col("wells") * mean_log_oil)
    cohort_effects = _solve_cohort_effects(cells, penalty)

    field_effect = F.sum(col("y") - col("wells") * col("effect")) / (
        F.sum("wells") + penalty
    )
    field_effects = (
        cells.join(broadcast(cohort_effects), "cohorte")
        .groupBy("yacimiento")
        .agg(F.sum("wells").alias("pozos"), field_effect.alias("effect"))
    )

    def format_effects(effects: DataFrame, factor: str) -> DataFrame:
        return effects.select(
            lit(factor).alias("factor"),
            col(factor).cast("string").alias("nivel"),
            "pozos",
            exp("effect").alias("multiplicador"),
        )

    return format_effects(cohort_effects, "cohorte").union(
        format_effects(field_effects, "yacimiento")
    )


def _solve_cohort_effects(cells: DataFrame, penalty: float) -> DataFrame:
    """Solve the normal equations for cohort effects via the Schur complement of the field block."""
    schema = "cohorte int, pozos bigint, effect double"
    years = collect_distinct_periods(cells, "cohorte")
    if not years:
        return create_local_df(cells.sparkSession, [], schema)

    # A field has at most one cell per start year.
    field_window = Window.partitionBy("yacimiento")
    weighted_cells = cells.withColumns(
        {
            "weight": col("wells") / (F.sum("wells").over(field_window) + penalty),
            "field_y": F.sum("y").over(field_window),
            "by_year": map_from_entries(
                collect_list(struct("cohorte", "wells")).over(field_window)
            ),
        }
    )
    weight = col("weight")
    coupling_terms = [
        total(weight * try_element_at("by_year", lit(year))) for year in years
    ]
    equations = weighted_cells.groupBy("cohorte").agg(
        F.sum("wells"),
        F.sum(col("y") - weight * col("field_y")),
        array(*coupling_terms),
    )
    _, counts, rhs, coupling_matrix = zip(*sorted(equations.collect()), strict=True)
    effects = np.linalg.solve(
        np.diag(np.add(counts, penalty)) - np.array(coupling_matrix), rhs
    )
    rows = zip(years, counts, effects.tolist(), strict=True)
    return create_local_df(cells.sparkSession, rows, schema)
