"""Well classifiers for early water maturity and membership of the play's formation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    log1p,
    max_by,
    min_by,
    regr_slope,
    when,
)

from wellbook.functions import metrics
from wellbook.functions.numbers import finite_or_null, null_to_zero, total
from wellbook.functions.text import clean_text, is_unstated
from wellbook.models.training import clamp, is_held_out, probability_estimate
from wellbook.operators.history import VOLUMES, since_first_oil
from wellbook.settings import DEFAULT_SETTINGS, Settings
from wellbook.storage.workspace import materialize

FIRST_HALF_YEAR = (0, 5)
THIRD_YEAR = (24, 35)

# Prior weight, in wells, used to shrink a field's statistics towards the global means.
_FIELD_PRIOR_WELLS = 1.0


def water_maturity_risk(
    months: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the probability that an initially immature well is mature in its third year.

    Takes the output of ``history.well_months``. The features are the level and trend of the water
    cut in the first six months.
    """
    oil = col("prod_pet")
    water = col("prod_agua")
    age = col("age")
    maturity_threshold = settings.stage_limits[1]

    def period_water_cut(age_range: tuple[int, int]) -> Column:
        in_range = age.between(*age_range)
        return F.sum(when(in_range, water)) / F.sum(when(in_range, oil + water)) * 100

    early_cut = when(age.between(*FIRST_HALF_YEAR), metrics.water_cut(oil, water))
    features = {
        "mean_cut": avg(early_cut),
        "lowest_cut": F.min(early_cut),
        "latest_cut": max_by(early_cut, when(early_cut.isNotNull(), age)),
        "cut_trend": regr_slope(early_cut, age),
    }
    wells = materialize(
        since_first_oil(months)
        .filter((oil > 0) & (water >= 0))
        .groupBy("idpozo")
        .agg(
            is_held_out().alias("prueba"),
            period_water_cut(FIRST_HALF_YEAR).alias("water_cut_inicial"),
            (period_water_cut(THIRD_YEAR) >= maturity_threshold).alias("maduro"),
            *[clamp(value, -100, 100).alias(name) for name, value in features.items()],
        )
        .filter(col("water_cut_inicial") < maturity_threshold)
    )
    probability = probability_estimate(
        wells, ["water_cut_inicial", *features], col("maduro")
    )
    return wells.withColumn("probabilidad", probability).drop(*features)


def formation_imputation(
    history: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the probability that each well is in the play's formation.

    The features exclude the well's own label. They are the resource type, the volumes, and the
    depth relative to the field's other wells known to be in the formation. For comparison,
    ``regla_actual`` holds the result of the resource-type fallback that the play filter uses.
    """
    wells = materialize(_well_profiles(history, settings))
    is_training = ~is_held_out() & col("en_formacion").isNotNull()
    is_positive = is_training & col("en_formacion")
    known_depth = when(is_positive, col("depth"))
    well_stats = {
        "examples": is_training.cast("double"),
        "inside": is_positive.cast("double"),
        "depths": known_depth.isNotNull().cast("double"),
        "depth_sum": null_to_zero(known_depth),
    }
    global_rate, global_depth = wells.agg(
        null_to_zero(avg(when(is_training, well_stats["inside"]))),
        null_to_zero(avg(known_depth)),
    ).first()
    field_stats = wells.groupBy("field").agg(
        *[total(value).alias(name) for name, value in well_stats.items()]
    )

    def leave_one_out_mean(sum_col: str, count_col: str, prior_mean: float) -> Column:
        smoothed_sum = (
            col(sum_col) - well_stats[sum_col] + _FIELD_PRIOR_WELLS * prior_mean
        )
        return smoothed_sum / (
            col(count_col) - well_stats[count_col] + _FIELD_PRIOR_WELLS
        )

    depth_km = (col("depth") - global_depth) / 1000
    offset_km = (
        col("depth") - leave_one_out_mean("depth_sum", "depths", global_depth)
    ) / 1000
    features = {
        "field_rate": leave_one_out_mean("inside", "examples", global_rate),
        "relative_depth": clamp(depth_km, -2, 2),
        "above_formation": clamp(-offset_km, 0, 2),
        "below_formation": clamp(offset_km, 0, 2),
        "depth_unknown": isnull("depth").cast("double"),
        "other_resource": clamp(1 - col("resource_share"), 0, 1),
        **{f"log_{name}": null_to_zero(col(name)) for name in VOLUMES},
    }
    well_features = materialize(
        wells.join(materialize(field_stats), "field").select(
            "idpozo",
            is_held_out().alias("prueba"),
            "en_formacion",
            "regla_actual",
            *[value.alias(name) for name, value in features.items()],
        )
    )
    probability = probability_estimate(
        well_features, list(features), col("en_formacion")
    )
    return well_features.withColumn("probabilidad", probability).drop(*features)


def _well_profiles(history: DataFrame, settings: Settings) -> DataFrame:
    """Return each well's label, first reported field and mean feature values."""

    def null_if_unstated(name: str) -> Column:
        return when(~is_unstated(col(name)), col(name))

    def first_stated(name: str) -> Column:
        return min_by(name, when(null_if_unstated(name).isNotNull(), col("row_ord")))

    text_columns = ("formacion", "tipo_recurso", "yacimiento")
    cleaned = history.filter(col("idpozo").isNotNull()).withColumns(
        {name: clean_text(col(name)) for name in text_columns}
    )
    matches_resource = null_if_unstated("tipo_recurso").contains(
        settings.scope.resource_type
    )
    return cleaned.groupBy("idpozo").agg(
        first_stated("formacion")
        .contains(settings.scope.formation)
        .alias("en_formacion"),
        (count_if(matches_resource) > 0).alias("regla_actual"),
        avg(matches_resource.cast("double")).alias("resource_share"),
        coalesce(first_stated("yacimiento"), lit("")).alias("field"),
        avg(finite_or_null(col("profundidad"))).alias("depth"),
        *[avg(log1p(F.abs(finite_or_null(col(name))))).alias(name) for name in VOLUMES],
    )
