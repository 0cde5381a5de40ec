"""Test the models against brute-force references and holdout data, and check for label leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import coalesce, col, expr, md5, upper, when, xxhash64

from tests import builders
from tests.compare import assert_same_rows, connect
from wellbook.models import (
    base_production,
    classifiers,
    decline,
    first_year,
    shapes,
    training,
)
from wellbook.models.group_suggestions import operator_group_suggestions
from wellbook.operators.cohorts import well_survival
from wellbook.operators.filing import open_month_estimates
from wellbook.operators.history import well_months
from wellbook.plans import forecasts, identity, sql
from wellbook.plans.registry import EDITION_SETTINGS, Registry
from wellbook.settings import Settings, rules_from

CUTOFF = date(2024, 12, 1)
CUTOFF_MONTH = 2024 * 12 + 11


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_monthly_pandas(data_dir) -> pd.DataFrame:
    rows = connect(data_dir).sql(
        sql.load_job_sql("well_months") + " ORDER BY idpozo, m"
    )
    return pd.DataFrame(rows.fetchall(), columns=rows.columns)


def get_first_year_oil(months: pd.DataFrame, min_age: int = 11) -> pd.DataFrame:
    """Pivot non-negative oil by well and age (months 0-11) for wells that reached ``min_age``."""
    eligible = months[months.groupby("idpozo").oil_age.transform("max") >= min_age]
    first_year_rows = eligible[eligible.oil_age.between(0, 11)]
    by_age = first_year_rows.pivot(index="idpozo", columns="oil_age", values="oil")
    return by_age.reindex(columns=range(12)).fillna(0).clip(lower=0)


def to_pandas_by_well(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("idpozo").sort_index()


def brier_ratio(scored: pd.DataFrame, label: str) -> float:
    """Return the holdout Brier score relative to always predicting the training base rate."""
    labeled = scored[scored[label].notna()].astype({label: float})
    holdout = labeled[labeled.prueba]
    base_rate = labeled[label][~labeled.prueba].mean()
    brier_score = ((holdout.probabilidad - holdout[label]) ** 2).mean()
    return brier_score / ((base_rate - holdout[label]) ** 2).mean()


def test_vintage_field_effects_match_dense_ridge_regression(spark, data_dir):
    months = load_monthly_pandas(data_dir)
    y = np.log(get_first_year_oil(months).sum(axis=1))
    first_months = months[months.oil_age == 0].set_index("idpozo").loc[y.index]
    factors = pd.DataFrame(
        {
            "cohorte": first_months.anio.astype(str),
            "yacimiento": first_months.yacimiento,
        }
    )
    design = pd.get_dummies(factors, prefix_sep="=", dtype=float)
    regularized_gram = design.T @ design + np.eye(design.shape[1])
    effects = np.linalg.solve(regularized_gram, design.T @ (y - y.mean()))
    expected = [
        (*name.split("=", 1), int(design[name].sum()), float(np.exp(effect)))
        for name, effect in zip(design.columns, effects, strict=True)
    ]
    assert_same_rows(forecasts.vintage_field_effects(spark, data_dir), expected)


def test_decline_fit_is_no_worse_than_grid_search(spark, data_dir):
    fits = to_pandas_by_well(forecasts.hyperbolic_decline_fit(spark, data_dir))
    di = np.geomspace(0.001, 2, 120)[:, None, None]
    b = np.linspace(0.1, 2, 40)[:, None]
    fit_count = 0
    for well, rows in load_monthly_pandas(data_dir).query("oil > 0").groupby("idpozo"):
        points = rows.iloc[int(np.argmax(rows.oil[:6])) :]
        if len(points) < 12:
            continue
        fit_count += 1
        fit = fits.loc[well]
        t = (points.m - points.m.iloc[0]).to_numpy()
        log_oil = np.log(points.oil.to_numpy())
        assert (fit.fecha_pico, fit.puntos) == (points.fecha.iloc[0], len(points))
        assert 0.001 <= fit.di <= 2 and 0.1 <= fit.b <= 2
        residuals = log_oil - np.log(fit.qi / (1 + fit.b * fit.di * t) ** (1 / fit.b))
        assert fit.error_log == pytest.approx(np.sqrt(np.mean(residuals**2)), abs=1e-9)
        assert (
            fit.error_log
            <= (log_oil + np.log1p(b * di * t) / b).std(axis=2).min() + 1e-4
        )
    assert fit_count == len(fits) > 0


def test_decline_fit_recovers_noiseless_curve_parameters(spark):
    oil = [300.0, *(900 / (1 + 0.8 * 0.25 * t) ** (1 / 0.8) for t in range(60))]
    oil[20], oil[21] = None, 0
    months = builders.months(spark, builders.oil_series(1, oil))
    fit = decline.hyperbolic_decline_fit(months).first()
    assert (fit.fecha_pico, fit.puntos) == (date(2020, 2, 1), 58)
    assert (fit.qi, fit.di, fit.b) == pytest.approx((900, 0.25, 0.8), rel=1e-3)


def test_first_year_forecast_matches_reference(spark, data_dir):
    months = load_monthly_pandas(data_dir)
    scored = to_pandas_by_well(forecasts.first_year_forecast(spark, data_dir))
    oil_3m = get_first_year_oil(months, min_age=2).iloc[:, :3].sum(axis=1)
    assert scored.petroleo_3m.to_dict() == pytest.approx(oil_3m.to_dict())
    oil_12m = get_first_year_oil(months).sum(axis=1)
    assert scored.petroleo_12m.dropna().to_dict() == pytest.approx(oil_12m.to_dict())
    assert list(scored.prueba) == list(scored.index % 5 == 0)
    assert np.isfinite(scored.prediccion).all() and (scored.prediccion >= 0).all()


def test_first_year_forecast_beats_fixed_ratio_baseline(spark, large_dir):
    labeled = to_pandas_by_well(
        forecasts.first_year_forecast(spark, large_dir)
    ).dropna()
    train = labeled[~labeled.prueba]
    holdout = labeled[labeled.prueba]
    baseline = holdout.petroleo_3m * train.petroleo_12m.sum() / train.petroleo_3m.sum()
    mae = (holdout.prediccion - holdout.petroleo_12m).abs().mean()
    assert mae < 0.9 * (baseline - holdout.petroleo_12m).abs().mean()


def test_water_maturity_risk_matches_reference(spark, data_dir):
    months = load_monthly_pandas(data_dir).query("oil > 0 and water >= 0")

    def compute_water_cut(start_age: int, end_age: int) -> pd.Series:
        sums = (
            months[months.oil_age.between(start_age, end_age)]
            .groupby("idpozo")[["oil", "water"]]
            .sum()
        )
        return sums.water / (sums.oil + sums.water) * 100

    initial_cut = compute_water_cut(0, 5).loc[lambda water_cut: water_cut < 60]
    scored = to_pandas_by_well(forecasts.water_maturity_risk(spark, data_dir))
    assert scored.water_cut_inicial.to_dict() == pytest.approx(initial_cut.to_dict())
    assert (
        scored.maduro.dropna().to_dict()
        == (compute_water_cut(24, 35).filter(initial_cut.index) >= 60).to_dict()
    )
    assert scored.probabilidad.between(0, 1).all()


def test_formation_imputation_matches_reference(spark, data_dir):
    labels, rule_labels = {}, {}
    query = "SELECT idpozo, formacion, tipo_recurso FROM prod_history ORDER BY row_ord"
    for well, formation, resource in connect(data_dir).sql(query).fetchall():
        rule_labels[well] = (
            rule_labels.get(well, False)
            or "NO CONVENCIONAL" in (resource or "").upper()
        )
        if (formation or "").strip().upper() not in ("", "NAN", "NONE"):
            labels.setdefault(well, "PIZARRA HONDA" in formation.upper())
    expected = [
        (w, w % 5 == 0, labels.get(w), rule_labels[w])
        for w in rule_labels
        if w is not None
    ]
    scored = forecasts.formation_imputation(spark, data_dir)
    assert_same_rows(scored.drop("probabilidad"), expected)
    assert to_pandas_by_well(scored).probabilidad.between(0, 1).all()


def test_classifiers_beat_base_rate(spark, large_dir):
    assert (
        brier_ratio(
            to_pandas_by_well(forecasts.water_maturity_risk(spark, large_dir)), "maduro"
        )
        < 0.5
    )
    imputed = to_pandas_by_well(forecasts.formation_imputation(spark, large_dir))
    assert brier_ratio(imputed, "en_formacion") < 0.6


@pytest.mark.parametrize(
    ("model", "last_seen_age", "column"),
    [
        (first_year.first_year_forecast, 2, "prediccion"),
        (classifiers.water_maturity_risk, 5, "probabilidad"),
    ],
)
def test_later_months_of_holdout_wells_do_not_leak_into_predictions(
    spark, sample_dir, model, last_seen_age, column
):
    months = Registry(spark, sample_dir).well_months()
    age = expr("month - min(if(prod_pet > 0, month, NULL)) OVER (PARTITION BY idpozo)")
    is_held_out = (col("idpozo") % 5 == 0) & (age > last_seen_age)
    perturbed_df = months.withColumn(
        "prod_pet", col("prod_pet") * when(is_held_out, 9).otherwise(1)
    )
    before, after = (
        to_pandas_by_well(model(df))[column].to_dict() for df in (months, perturbed_df)
    )
    assert after == pytest.approx(before, rel=1e-9)


def test_formation_of_holdout_wells_does_not_leak_into_predictions(spark, sample_dir):
    history = Registry(spark, sample_dir).history()
    perturbed_df = history.withColumn(
        "formacion", expr("if(idpozo % 5 = 0, 'tosca', formacion)")
    )
    before, after = (
        to_pandas_by_well(classifiers.formation_imputation(df))
        for df in (history, perturbed_df)
    )
    assert after.probabilidad.to_dict() == pytest.approx(
        before.probabilidad.to_dict(), rel=1e-9
    )


def test_shape_clusters_converge_and_beat_peak_month_baseline(spark, data_dir):
    oil = get_first_year_oil(load_monthly_pandas(data_dir))
    shape = oil.div(oil.sum(axis=1), axis=0)
    clusters = to_pandas_by_well(forecasts.decline_shape_clusters(spark, data_dir))
    assert clusters.mes_pico.to_dict() == oil.idxmax(axis=1).to_dict()
    assert set(clusters.forma) == {0, 1, 2, 3}

    centroids = shape.groupby(clusters.forma).mean().to_numpy()
    distances = ((shape.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert clusters.distancia.to_numpy() == pytest.approx(
        distances[range(len(clusters)), clusters.forma]
    )
    assert (distances.argmin(axis=1) == clusters.forma).mean() >= 0.99
    baseline_centroids = shape.groupby(clusters.mes_pico.clip(upper=3)).transform(
        "mean"
    )
    assert (
        clusters.distancia.sum() < ((shape - baseline_centroids) ** 2).to_numpy().sum()
    )


def test_no_empty_clusters_when_all_wells_share_peak_month(spark):
    rows = []
    for well in range(24):
        rows += builders.oil_series(
            well, [100 * (0.5 + well / 50) ** age for age in range(12)]
        )
    clusters = to_pandas_by_well(
        shapes.decline_shape_clusters(builders.months(spark, rows))
    )
    assert set(clusters.forma) == {0, 1, 2, 3}


def test_base_forecast_matches_reference(spark, data_dir):
    oil = load_monthly_pandas(data_dir).set_index(["idpozo", "m"]).oil.to_dict()
    expected = [
        (well, horizon, cutoff_oil, oil.get((well, month + horizon)))
        for (well, month), cutoff_oil in oil.items()
        if month == CUTOFF_MONTH and cutoff_oil > 0
        for horizon in range(1, 13)
    ]
    forecast = forecasts.base_production_forecast(spark, data_dir)
    assert_same_rows(forecast.drop("prediccion"), expected)
    assert (
        to_pandas_by_well(forecast)
        .prediccion.between(0, np.inf, inclusive="left")
        .all()
    )


@pytest.mark.parametrize("registry", ["sample_dir", "large_dir"])
def test_base_forecast_beats_last_value_baseline(spark, request, registry):
    forecast = to_pandas_by_well(
        forecasts.base_production_forecast(spark, request.getfixturevalue(registry))
    )
    error = (forecast.prediccion - forecast.petroleo_real_m3).abs().sum()
    assert (
        error
        < 0.75 * (forecast.petroleo_corte_m3 - forecast.petroleo_real_m3).abs().sum()
    )


def test_base_forecast_ignores_data_after_cutoff(spark, sample_dir):
    months = Registry(spark, sample_dir).well_months()
    full, truncated = (
        base_production.base_production_forecast(df, CUTOFF).drop("petroleo_real_m3")
        for df in (months, months.where(col("month") <= CUTOFF_MONTH))
    )
    assert_same_rows(truncated, full)


def test_ultimate_recovery_totals_are_consistent(spark, data_dir):
    cumulative_oil = (
        load_monthly_pandas(data_dir).query("oil > 0").groupby("idpozo").oil.sum()
    )
    wells = to_pandas_by_well(forecasts.ultimate_recovery(spark, data_dir))
    assert wells.acumulado_m3.to_dict() == pytest.approx(cumulative_oil.to_dict())
    totals = wells[
        ["acumulado_m3", "total_p10_m3", "total_p50_m3", "total_p90_m3"]
    ].to_numpy()
    assert np.isfinite(totals).all() and (np.diff(totals) >= 0).all()
    assert (wells[wells.metodo == decline.INACTIVE].remanente_p90_m3 == 0).all()


def test_well_with_short_history_falls_back_to_cohort_curve(spark):
    curve = [1000 / (1 + 0.5 * 0.1 * t) ** 2 for t in range(360)]
    rows = [row for well in range(5) for row in builders.oil_series(well, curve[:30])]
    rows += builders.oil_series(9, curve[:6], first_year=2022)
    wells = to_pandas_by_well(decline.ultimate_recovery(builders.months(spark, rows)))
    assert list(wells.metodo) == [decline.OWN_CURVE] * 5 + [decline.COHORT_CURVE]
    recoverable_oil = sum(oil for oil in curve if oil >= 15)
    lifetime_oil = wells.acumulado_m3 + wells.remanente_curva_m3
    assert list(lifetime_oil) == pytest.approx([recoverable_oil] * 6, rel=0.005)
    assert wells.total_p50_m3.isna().all() and not wells.pozos_prueba.any()


@pytest.mark.parametrize("count", [3, 25])
def test_recovery_interval_is_estimated_for_small_and_large_samples(spark, count):
    """All wells follow their curve exactly; one has not reported its last two months."""
    curve = [1000 / (1 + 0.5 * 0.1 * t) ** 2 for t in range(360)]
    series = [
        builders.oil_series(well, curve[: 60 if well else 58]) for well in range(count)
    ]
    wells = to_pandas_by_well(
        decline.ultimate_recovery(builders.months(spark, sum(series, [])))
    )
    recoverable_oil = sum(oil for oil in curve if oil >= 15)
    assert set(wells.pozos_prueba) == {count}
    assert wells[["total_p10_m3", "total_p90_m3"]].to_numpy() == pytest.approx(
        recoverable_oil, rel=0.002
    )


def test_recovery_is_null_when_no_curve_can_be_fitted(spark):
    months = builders.months(spark, builders.oil_series(1, [90, 80]))
    (well,) = decline.ultimate_recovery(months).collect()
    assert well.metodo == decline.NO_CURVE
    assert well.remanente_curva_m3 is None and well.total_p50_m3 is None


@pytest.mark.parametrize("month", [6, 12])
@pytest.mark.parametrize("analysis", [decline.ultimate_recovery, well_survival])
def test_future_dated_report_does_not_affect_other_wells(
    spark, sample_dir, analysis, month
):
    registry = Registry(spark, sample_dir)
    future_df = builders.history(
        spark, [{"idpozo": -1, "anio": 2026, "mes": month, "prod_pet": 1.0}]
    )
    before, after = (
        analysis(well_months(df, EDITION_SETTINGS), EDITION_SETTINGS).where(
            "cohorte < 2026"
        )
        for df in (registry.history(), registry.history().union(future_df))
    )
    assert_same_rows(after, before)


def test_open_month_estimate_compensates_for_missing_operator_filings(spark, large_dir):
    """Drop the filings of operators covering at least a third of the wells in one closed month."""
    filings = Registry(spark, large_dir).filings()
    is_dropped = expr("anio = 2025 AND mes = 9 AND crc32(left(empresa, 2)) % 2 = 0")
    bad_timestamp_df = filings.limit(1).withColumn(
        "fechaingreso", expr("TIMESTAMP '2062-01-01'")
    )
    complete, partial = (
        open_month_estimates(df, EDITION_SETTINGS).where("anio_mes = '2025-09'").first()
        for df in (filings, filings.where(~is_dropped).union(bad_timestamp_df))
    )
    assert partial.pozos_informados < 2 / 3 * complete.pozos_informados
    assert partial.petroleo_estimado_m3 == pytest.approx(
        complete.petroleo_informado_m3, rel=0.05
    )


@pytest.mark.parametrize("count", [3, 30])
def test_models_fit_small_and_large_training_sets(spark, count):
    wells = spark.range(count).selectExpr(
        "5 * id + 1 AS idpozo", "double(id) AS x", "1.0D AS y"
    )
    prediction = training.linear_estimate(wells, ["x", "y"], col("x"), prior=0.0)
    probability = training.probability_estimate(
        wells, ["x", "y"], col("x") >= count / 2
    )
    first, *_, last = wells.orderBy("x").select(prediction, probability).collect()
    assert last[0] - first[0] > (count - 1) / 2 and last[1] > 2 * first[1]


@pytest.mark.parametrize("factor", [0.5, 20.0])
def test_base_forecast_learns_ratio_from_single_example(spark, factor):
    rows = builders.oil_series(1, [100, 100 * factor]) + builders.oil_series(
        2, [10], 2021
    )
    forecast = base_production.base_production_forecast(
        builders.months(spark, rows), date(2021, 1, 1)
    )
    assert forecast.where("horizonte = 1").first().prediccion == pytest.approx(
        10 * factor, rel=0.002
    )


def test_recovery_interval_is_calibrated_on_holdout_period(spark, large_dir):
    cutoff, horizon = 2022 * 12 + 11, 36
    train_df = Registry(spark, large_dir).well_months().where(col("month") <= cutoff)
    assumptions = decline.RecoveryAssumptions(horizon_months=horizon)
    wells = to_pandas_by_well(
        decline.ultimate_recovery(train_df, assumptions=assumptions)
    )
    holdout = load_monthly_pandas(large_dir).query(
        f"oil > 0 and {cutoff} < m <= {cutoff + horizon}"
    )
    wells["actual"] = holdout.groupby("idpozo").oil.sum()
    for method in (decline.OWN_CURVE, decline.COHORT_CURVE):
        group = wells[(wells.metodo == method) & (wells.remanente_p90_m3 > 0)].fillna(
            {"actual": 0}
        )
        covered = group.actual.between(group.remanente_p10_m3, group.remanente_p90_m3)
        assert 0.7 < covered.mean() < 0.9
        assert 0.4 < (group.actual < group.remanente_p50_m3).mean() < 0.6


@pytest.mark.parametrize(
    "model",
    [
        first_year.first_year_forecast,
        first_year.vintage_field_effects,
        shapes.decline_shape_clusters,
        classifiers.water_maturity_risk,
        decline.hyperbolic_decline_fit,
        decline.ultimate_recovery,
    ],
)
def test_models_handle_empty_and_single_well_input(spark, model):
    assert model(builders.months(spark, [])).collect() == []
    rows = model(builders.months(spark, builders.oil_series(1, [5] * 40))).collect()
    assert rows and all(value is not None for row in rows for value in row)


def test_suggests_groups_for_typos_and_aliases_but_not_buyers(spark):
    """Use synthetic operators: a typo, an interleaved alias, and an actual buyer of one well."""
    settings = Settings(company_rules=rules_from({"Alfanorte": ["ALFANORTE"]}))
    canonical = "ALFANORTE S.A."
    typo = "ALFANRTE S.A."
    alias = "PETROLERA AN"
    buyer = "PETROLERA SUR"
    names_by_well = [
        [canonical, canonical, typo],
        [canonical, alias, canonical, alias, canonical],
        [canonical, canonical, buyer, buyer, buyer],
    ]
    rows = [
        {"pozo_id": str(well), "fecha": date(2024, month, 1), "empresa": name}
        for well, names in enumerate(names_by_well)
        for month, name in enumerate(names, 1)
    ]
    suggestions = operator_group_suggestions(builders.reports(spark, rows), settings)
    assert_same_rows(
        suggestions.select("empresa", "grupo_sugerido", "patron_sugerido"),
        [
            (typo, "Alfanorte", "ALFANRTE"),
            (alias, "Alfanorte", alias),
            (buyer, None, None),
        ],
    )


def test_suggests_pattern_for_name_with_long_common_prefix(spark):
    settings = Settings(company_rules=rules_from({"Alfa": ["ALFA"]}))
    alias, other = (
        f"{'COMPANIA GENERAL ' * 4}{region} S.A." for region in ("NORTE", "SUR")
    )
    names = enumerate(["ALFA", alias, "ALFA", other], 1)
    rows = [{"fecha": date(2024, month, 1), "empresa": name} for month, name in names]
    suggestions = operator_group_suggestions(builders.reports(spark, rows), settings)
    expected = [(alias, alias.removesuffix(" S.A.")), (other, None)]
    assert_same_rows(suggestions.select("empresa", "patron_sugerido"), expected)


def test_suggestions_recover_groups_of_masked_names(spark, sample_dir):
    """Replace the operator name in one report out of fifty with a hash of its true group."""
    registry = Registry(spark, sample_dir).with_company_rules()
    group = col("empresa_grupo")
    has_rule = group.isin([rule.group for rule in registry.settings.company_rules])
    masked_name = when(has_rule & (xxhash64("row_ord") % 50 == 0), upper(md5(group)))
    facts = registry.facts()
    true_groups = dict(facts.select(masked_name, group).dropna().distinct().collect())
    masked_df = facts.withColumn("empresa", coalesce(masked_name, "empresa"))
    suggestions = operator_group_suggestions(masked_df, registry.settings)
    suggested_groups = dict(suggestions.select("empresa", "grupo_sugerido").collect())
    assert (
        np.mean([suggested_groups[name] == true_groups[name] for name in true_groups])
        >= 0.85
    )
    assert all(
        suggested_groups[name] in (true_groups[name], None) for name in true_groups
    )


def test_suggested_patterns_do_not_match_names_in_other_groups(spark, data_dir):
    rows = identity.operator_group_suggestions(spark, data_dir).collect()
    assert len({row.empresa for row in rows}) == len(rows) > 0
    for rule in filter(lambda row: row.patron_sugerido, rows):
        matched = [row for row in rows if rule.patron_sugerido in row.empresa]
        assert {row.grupo_sugerido or row.grupo_actual for row in matched} == {
            rule.grupo_sugerido
        }
