"""Test the per-series models against known synthetic effects and brute-force reference solutions."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from gridweek.models import quantile_regression, regression
from gridweek.models.arima import Arima
from gridweek.models.base import forecast_single_model
from gridweek.operators.panel import held_out
from gridweek.plans.next_week import forecast_with_ensemble, build_horizon_covariates
from gridweek.queries import forecasts, series_sql
from gridweek.settings import MEASURES
from gridweek.sources.series import announced_hours, measured_hours
from tests.support import (
    NAN,
    assert_valid_deciles,
    rows,
    run_sql,
    series,
    to_pandas,
    make_weather_driven_series,
    write_tables,
)

COEFFICIENTS = list(regression.TERMS)
COVARIATES = list(regression.TERMS.values())


def reference_smoothing_rmse(
    values: np.ndarray, alpha: np.ndarray, gamma: np.ndarray
) -> np.ndarray:
    """Return the one-step RMSE of the textbook seasonal smoothing recursion, vectorized over (alpha, gamma) pairs."""
    level, sse = values[:24].mean(), 0.0
    seasonals = list(values[:24] - level)
    for value in values[24:]:
        error = value - level - seasonals[-24]
        level, sse = level + alpha * error, sse + error**2
        seasonals.append(seasonals[-24] + gamma * error)
    return np.sqrt(sse / (len(values) - 24))


def pinball(errors: np.ndarray, level: float) -> np.ndarray:
    return np.maximum(level * errors, (level - 1) * errors).mean(axis=-1)


def test_regression_recovers_true_coefficients_and_handles_collinearity(
    spark, tmp_path
):
    ramp = np.arange(96.0) % 17
    collinear = series(
        2, 0.5 - 0.01 * ramp, volume_sun=1000 * ramp, air_temperature=ramp
    )
    folder = write_tables(
        tmp_path, series_hours=make_weather_driven_series(1, 400, noise=0) + collinear
    )

    fits = to_pandas(forecasts.fit_covariate_regression(spark, folder), "item_id")

    expected = [[0.6, -0.0004, -0.03, -0.002], [0.5, -0.000005, 0, -0.005]]
    np.testing.assert_allclose(fits[["intercept", *COEFFICIENTS]], expected, rtol=1e-5)
    assert fits.rmse.max() < 1e-9


def test_stored_coefficients_apply_only_to_compatible_series(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        series_hours=[
            row
            for item in (1, 2, 3)
            for row in make_weather_driven_series(item, 600, 0)
        ],
    )
    different_slopes = "(1, -0.001D, -0.03D, -0.002D)"
    no_temperature = "(2, -0.001D, -0.03D, 0D)"
    stored_df = spark.sql(
        f"VALUES {different_slopes}, {no_temperature} AS t(item_id, {', '.join(COEFFICIENTS)})"
    )

    panel = regression.with_stored_fit(
        held_out(measured_hours(spark, folder)), stored_df
    )
    predictions = to_pandas(forecast_single_model(panel, regression.Regression()))

    is_exact = (predictions["mean"] - predictions.actual).abs().groupby(
        predictions.item_id
    ).max() < 1e-8
    assert is_exact.to_dict() == {1: False, 2: True, 3: True}


def test_series_without_a_forecast_are_reported(spark, tmp_path, reports):
    short = make_weather_driven_series(1, 200)
    late = make_weather_driven_series(2, 200)
    no_target = make_weather_driven_series(3, 200, emissionfactor=None)
    history_rows = short[:32] + late[:32] + no_target[:32]
    future_rows = short[32:] + late[34:] + no_target[32:]
    folder = write_tables(
        tmp_path, series_hours=history_rows, covariate_hours=future_rows
    )
    inputs = measured_hours(spark, folder), announced_hours(spark, folder)

    assert (
        rows(build_horizon_covariates(*inputs, reports), "item_id")
        == [(1,)] * 168 + [(3,)] * 168
    )
    assert rows(reports["uncovered_hours"], "item_id", "time") == [
        (2, row["hour_start"]) for row in late[32:34]
    ]
    assert forecast_with_ensemble(*inputs, reports).isEmpty()
    assert rows(reports["skipped_series"], "item_id", "reason") == [
        (1, "no series could validate the blend"),
        (2, "the covariates do not cover the week"),
        (3, "no emission factor"),
    ]


def test_tuned_smoothing_is_at_least_as_good_as_grid_search(spark, sample_folder):
    filled = (
        run_sql(sample_folder, series_sql.FILL_MISSING)
        .dropna(subset="emissionfactor")
        .sort_values("time")
    )
    targets = {
        item: hours.to_numpy()
        for item, hours in filled.groupby("item_id").emissionfactor
        if len(hours) >= 48
    }
    alphas, gammas = np.array(
        [(a / 20, g / 20) for a in range(21) for g in range(21 - a)]
    ).T

    tuned = to_pandas(forecasts.tune_smoothing(spark, sample_folder))

    assert dict(zip(tuned.item_id, tuned.n_hours)) == {
        item: len(values) for item, values in targets.items()
    }
    for fit in tuned.itertuples():
        values = targets[fit.item_id]
        assert min(fit.alpha, fit.gamma) >= 0 and fit.alpha + fit.gamma <= 1
        assert fit.rmse == pytest.approx(
            reference_smoothing_rmse(values, fit.alpha, fit.gamma), abs=1e-12
        )
        assert (
            fit.rmse <= reference_smoothing_rmse(values, alphas, gammas).min() + 1e-12
        )


def test_quantile_regression_matches_brute_force_optimum(spark, tmp_path):
    ramp = np.arange(50.0) % 7
    input_rows = [
        *make_weather_driven_series(1, 50, start=pd.Timestamp("2024-03-08")),
        *make_weather_driven_series(2, 50, noise=0),
        *make_weather_driven_series(
            3, 50, air_temperature=NAN, emissionfactor=[0.2] * 48 + [9.0, None]
        ),
        *make_weather_driven_series(
            4, 50, volume_sun=1e7 * ramp, volume_land_wind=0.0, air_temperature=ramp
        ),
        *series(5, [0.3] * 48),
        *series(6, [0.3] * 47 + [None] * 9),
    ]
    folder = write_tables(tmp_path, series_hours=input_rows)
    observed = run_sql(folder, series_sql.FILL_MISSING).query("observed")

    fits = to_pandas(
        forecasts.fit_quantile_regression(spark, folder), "item_id", "level_pct"
    )

    assert list(zip(fits.item_id, fits.level_pct)) == [
        (item, level) for item in range(1, 6) for level in (10, 50, 90)
    ]
    for item, item_fits in fits.groupby("item_id"):
        hours = observed[observed.item_id == item]
        target = hours.emissionfactor.to_numpy()
        covariates = hours[COVARIATES].astype(float).fillna(0).to_numpy()
        is_varying = np.ptp(covariates, axis=0) > 0
        # At least one optimal fit interpolates as many observations as it has parameters, so try every such subset.
        design = np.column_stack(
            [
                np.ones(len(hours)),
                covariates[:, is_varying] / covariates[:, is_varying].std(axis=0),
            ]
        )
        subsets = np.array(
            list(combinations(range(len(hours)), np.linalg.matrix_rank(design)))
        )
        candidates = (
            np.linalg.pinv(design[subsets], rcond=1e-10) @ target[subsets][..., None]
        )[..., 0] @ design.T
        for _, fit in item_fits.iterrows():
            level, slopes = fit.level_pct / 100, fit[COEFFICIENTS].to_numpy()
            assert fit.n_hours == len(hours) and not slopes[~is_varying].any()
            assert fit.pinball == pytest.approx(
                pinball(target - fit.intercept - covariates @ slopes, level), abs=1e-12
            )
            assert (
                fit.pinball
                <= 1.0001 * pinball(target - candidates, level).min() + 1e-10
            )


def test_pooled_regression_equals_least_squares_with_a_dummy_per_series(
    spark, sample_folder
):
    hours = (
        run_sql(sample_folder, series_sql.MEASURED_HOURS)
        .dropna(subset=list(MEASURES))
        .query("total_volume > 0")
    )
    green_share = hours.volume_green / hours.groupby("item_id").total_volume.transform(
        "mean"
    )
    design = np.column_stack(
        [
            green_share,
            hours.weekend,
            hours.air_temperature,
            pd.get_dummies(hours.item_id),
        ]
    ).astype(float)
    solution = np.linalg.lstsq(design, hours.emissionfactor)[0]
    squared_errors = ((hours.emissionfactor - design @ solution) ** 2).groupby(
        hours.item_id
    )

    fits = to_pandas(forecasts.fit_pooled_regression(spark, sample_folder), "item_id")

    assert list(fits.n_hours) == list(squared_errors.size())
    np.testing.assert_allclose(
        fits[COEFFICIENTS].drop_duplicates(), [solution[:3]], rtol=1e-8
    )
    np.testing.assert_allclose(fits.intercept, solution[3:], rtol=1e-8)
    np.testing.assert_allclose(fits.rmse, np.sqrt(squared_errors.mean()), atol=1e-9)


def test_pooled_regression_ignores_covariates_constant_within_each_series(
    spark, tmp_path
):
    input_rows = series(1, [0.2, 0.4, 0.3], air_temperature=0.1) + series(
        2, [0.7], volume_sun=333.0
    )
    fits = to_pandas(
        forecasts.fit_pooled_regression(
            spark, write_tables(tmp_path, series_hours=input_rows)
        ),
        "item_id",
    )
    np.testing.assert_allclose(
        fits[["intercept", *COEFFICIENTS]], [[0.3, 0, 0, 0], [0.7, 0, 0, 0]]
    )


def test_arima_identifies_simulated_processes(spark, tmp_path):
    shocks = np.random.default_rng(3).normal(0, 0.01, 3000)
    ar1_values = 0.4 + np.convolve(shocks, 0.8 ** np.arange(200))[:3000]
    cycle = 0.4 + 0.1 * np.sin(np.arange(3000 + 168) * 2 * np.pi / 24)
    simulated = {
        1: ar1_values,
        2: 0.4 + shocks.cumsum(),
        3: cycle[:3000] + shocks,
        4: cycle[:48],
        5: [0.3] * 99,
        6: [0.2],
    }
    input_rows = [
        row for item, values in simulated.items() for row in series(item, values)
    ]
    folder = write_tables(tmp_path, series_hours=input_rows)

    result = to_pandas(forecasts.forecast_arima(spark, folder), "item_id", "step")

    assert_valid_deciles(result)
    ar1, random_walk, seasonal, noiseless, constant, single_point = (
        group for _, group in result.groupby("item_id")
    )
    np.testing.assert_allclose(
        ar1["mean"], 0.4 + (ar1_values[-1] - 0.4) * 0.8 ** np.arange(1, 169), atol=0.003
    )
    np.testing.assert_allclose(ar1.sigma.iloc[[0, -1]], [0.01, 0.01 / 0.6], rtol=0.1)
    np.testing.assert_allclose(
        random_walk.sigma, 0.01 * np.sqrt(random_walk.step), rtol=0.15
    )
    np.testing.assert_allclose(seasonal["mean"], cycle[3000:], atol=0.005)
    np.testing.assert_allclose(noiseless["mean"], cycle[48:216], atol=1e-9)
    np.testing.assert_allclose(constant[["q10", "q90"]], 0.3)
    assert set(single_point["mean"]) == {0.2} and single_point.orders.isna().all()


def test_solvers_report_non_convergence_at_iteration_limit(spark, tmp_path):
    panel = held_out(
        measured_hours(
            spark,
            write_tables(tmp_path, series_hours=make_weather_driven_series(1, 600)),
        )
    )
    for max_iterations, converged in ((1, False), (200, True)):
        assert rows(
            quantile_regression.fit(panel, [50], max_iterations), "converged"
        ) == [(converged,)]
        assert set(
            rows(forecast_single_model(panel, Arima(max_iterations)), "converged")
        ) == {(converged,)}


def make_short_random_walks(length: int) -> list[dict]:
    """Return random walks whose first 49 hours leave one day after differencing, on which the seasonal factors cancel."""
    shocks_by_seed = {
        seed: np.random.default_rng(seed).normal(0, 0.01, length)
        for seed in (30, 45, 177, 207)
    }
    return [
        row
        for item, shocks in shocks_by_seed.items()
        for row in series(item, (0.4 + shocks.cumsum()).round(4))
    ]


def test_arima_fits_series_whose_factors_cancel(spark, tmp_path):
    predictions = to_pandas(
        forecasts.forecast_arima(
            spark, write_tables(tmp_path, series_hours=make_short_random_walks(49))
        )
    )
    assert_valid_deciles(predictions)
    assert len(predictions) == 4 * 168 and predictions.orders.notna().all()
    assert predictions.query("step == 1")["mean"].between(0.1, 0.7).all()


def test_arima_fits_no_seasonal_factor_to_a_single_day(spark, tmp_path):
    walks = 0.4 + np.random.default_rng(0).normal(0, 0.01, (200, 49)).cumsum(axis=1)
    folder = write_tables(
        tmp_path,
        series_hours=[
            row for item, walk in enumerate(walks) for row in series(item, walk)
        ],
    )
    first_steps = to_pandas(forecasts.forecast_arima(spark, folder).where("step = 1"))
    seasonally_differenced = first_steps[first_steps.orders.str.contains(r",1,\d\)$")]

    assert (
        len(seasonally_differenced) > 3
        and seasonally_differenced.orders.str.endswith("(0,1,0)").all()
    )
    assert len(first_steps) == 200 and first_steps.sigma.between(0.004, 0.04).all()
